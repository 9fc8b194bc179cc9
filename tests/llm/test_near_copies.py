import random
import re

import numpy as np
import pytest
import xxhash

from pitlane.llm import near_copies
from pitlane.llm.components import components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain(rows):
    marks = {doc: fingerprint(text) for doc, text in rows}
    root = {doc: doc for doc in marks}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in marks:
        for b in marks:
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (marks[doc], find(doc)) for doc in marks}


@pytest.mark.parametrize("crowd", [32, 2])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijk") * rng.randint(1, 3) for _ in range(rng.choice([0, 1, 2, 5, 300, 900]))] for _ in range(40)]
    rows = [(0, None)]
    for i in range(250):
        words = list(base[i % 7 if i % 2 else i % 40])
        if words and rng.random() < 0.7:
            words[rng.randrange(len(words))] = f"Xé{rng.randint(0, 99)}"
        rows.append((i * 2 + 1, " \n".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain(rows)
    found = near_copies.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in found} == expected
    kept = near_copies.drop_near_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for _, group in expected.values()})


def test_limits_of_bit_groups_find_every_pair():
    for rows in (10**3, 10**10):
        both = np.full((64, 64), rows / 4)
        np.fill_diagonal(both, rows / 2)
        plan = near_copies.plan_groups(both, rows, 2)
        # Two changed bits that avoid the limits would have to exceed each of them.
        assert sum(limit + 1 for _, limit in plan) > 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 140)] + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {x: 100 for x in range(101, 140)}
