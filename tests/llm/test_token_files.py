"""Token files: exact round trips, from single words to whole tables."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitlane.llm.jobs import rank_file
from pitlane.llm.token_files import BITS, BLOCK, COUNTS, NO_ID, pack_ids, read_token_files, segment, segments, unpack_ids, write_token_files


@pytest.mark.parametrize("top", [1, 2, 60, 5000, 50_257, 1 << 32])
def test_ids_of_any_size_come_back(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, 239, 240, BLOCK, BLOCK + 1, 5 * BLOCK + 17):
        ids = np.minimum(rng.integers(0, top, n), rng.integers(0, top, n)).astype("<u4")
        words, blocks = pack_ids(ids)
        assert (unpack_ids(words) == ids).all()
        assert len(blocks) == -(-n // BLOCK)
        for i, (a, b) in enumerate(zip(blocks, [*blocks[1:], len(words)])):
            assert (unpack_ids(words[a:b]) == ids[i * BLOCK : (i + 1) * BLOCK]).all()


def test_words_take_as_many_ids_as_fit():
    assert len(pack_ids(np.zeros(240))[0]) == 1
    for count, bits in zip(COUNTS.tolist(), BITS.tolist()):
        if 0 < bits <= 30:
            assert len(pack_ids(np.full(count, (1 << bits) - 1))[0]) == 1


def test_damage_is_noticed():
    good = segment(np.array([1]), np.array([3]), np.array([7, 8, 9])) + b"s8b-end\n"
    assert [x.tolist() for x in next(segments(good))] == [[1], [3], [7, 8, 9]]
    with pytest.raises(ValueError):
        list(segments(good[:-8] + b"\0" * 8))


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    """Documents made up for the test, in no order, one without an id and one twice."""
    texts = {7: "Hello, wörld! 12  \n\n x", -3: "", 5: None, 9: "it's <|endoftext|> fine", None: "no id", 2: "\n", **{i: f"word{i} " * i for i in range(20, 900, 37)}}
    rows = [*texts.items(), (7, texts[7])]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), rank_file(), str(tmp_path / "files"))
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    found = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((k for k, _ in rows), key=lambda k: NO_ID if k is None else k)
    start = 0
    for r in found:
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.ids, r.start, r.n_tokens, r.ids_crc32) == (ids, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


def test_no_documents_give_no_rows(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), rank_file(), str(tmp_path / "files"))
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
