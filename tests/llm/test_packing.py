import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitlane.llm.jobs import rank_file
from pitlane.llm.packing import pack_documents, plan_sequences


@pytest.mark.parametrize("rows", [0, 1, 40, 20_000])
def test_plan_uses_every_document_in_hardly_more_sequences_than_tokens_need(rows):
    sizes = np.minimum(256, np.random.default_rng(1).lognormal(4, 1, rows).astype(int) + 1)
    plan, used = plan_sequences(Counter(sizes.tolist()), 256), Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 256 and times > 0
        for size in pattern:
            used[size] += times
    assert used == Counter(sizes.tolist())
    assert sum(times for _, times in plan) <= 1.02 * sizes.sum() / 256 + 1


def test_sequences_hold_the_tokenizers_ids_without_gaps(spark):
    texts = [None, "", "a", "Hello, wörld! 12  \n\n x", "it's <|endoftext|> fine", *(f"word{i} " * i for i in range(0, 400, 7))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, rank_file(), length=128).collect():
        parts[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = [x for _, _, part in sorted(parts[doc]) for x in part]
        assert ids == known.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(len(part) == 128 for _, _, part in sorted(parts[doc])[1:])
        assert [start for _, start, _ in sorted(parts[doc])] == [sum(len(p) for _, _, p in sorted(parts[doc])[:i]) for i in range(len(parts[doc]))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
