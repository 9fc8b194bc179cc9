import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.llm import repeats
from pitlane.llm.repeats import bucket_count, crowded_minimisers, packed_strings, remove_repeats
from pitlane.llm.words import Words, window_hashes


def plain(rows, n):
    seen, out = set(), {}
    for doc, text in sorted(set(rows)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            if window in seen:
                gone[i : i + n] = [True] * n
            seen.add(window)
        out[doc] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    return out


@pytest.mark.parametrize("window", [3, 20])
def test_repeated_passages_match_a_plain_search(spark, window):
    rng = random.Random(3)
    passages = [" ".join(rng.choice("abcdefghij") for _ in range(60)) for _ in range(5)]

    def piece():
        return rng.choice(passages)[rng.randint(0, 60) : rng.randint(30, 119)] if rng.random() < 0.5 else rng.choice("abc ") * rng.randint(0, 40)

    rows = [(i * 3, "  ".join(piece() for _ in range(5))) for i in range(200)]
    rows += [(7, ""), (10, "x " * 50), (10, "x " * 50)]
    rng.shuffle(rows)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), window).collect()
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found} == plain(rows, window)
    assert len(found) == len(rows)


def test_passages_around_a_common_phrase_are_spread_and_still_found(spark):
    rng = random.Random(4)
    phrases = [f"dear{i} valued customer" for i in range(20_000)]
    phrase = phrases[int(np.argmin(window_hashes(Words(pa.array(phrases)).hashes(), 3)[::3]))]

    def words():
        return " ".join(f"w{rng.randrange(10_000)}" for _ in range(25))

    rows = [(i, f"{words()} {phrase} {words()}") for i in range(600)]
    rows += [(1000 + i, f"new {rows[i * 7][1]} end") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert len(crowded_minimisers(docs, 20, 100)) == 1
    assert _largest_share(docs, 100) < 3
    found = remove_repeats(docs, 20, 64, crowd=100).collect()
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found} == plain(rows, 20)


def _largest_share(docs, crowd):
    """The strings in the fullest of 64 buckets against the mean."""
    sent = packed_strings(docs, 20, 64, crowded_minimisers(docs, 20, crowd)).where("packed is not null")
    sizes = sent.groupBy("bucket").agg(F.sum(F.size("starts")).alias("n"))
    return sizes.agg(F.max("n") / F.avg("n")).first()[0]


def test_a_passage_in_every_document_fills_no_bucket(spark, monkeypatch):
    """With chunks of one text each, as many equal strings travel as there are documents."""
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 1)
    rng = random.Random(6)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, " ".join([*(f"w{rng.randrange(10_000)}" for _ in range(30)), passage])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert _largest_share(docs, 10**9) > 5 and _largest_share(docs, 200) < 3
    found = remove_repeats(docs, 20, 64, crowd=200).collect()
    assert {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in found} == plain(rows, 20)


def test_buckets_follow_the_size_of_the_text(spark):
    text = spark.range(1000).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    assert bucket_count(text.limit(0)) == 32 and bucket_count(text) == 250
