import random
import re

from pitlane.llm.phrase_index import contamination, drop_contaminated, phrase_matches


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, n):
    out = {}
    for doc, text in docs:
        words, hit, ids = split(text), set(), set()
        for item, passage in items:
            passage = split(passage)
            size = min(n, len(passage))
            for s in range(len(passage) - size + 1 if passage else 0):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == passage[s : s + size]:
                        hit.update(range(i, i + size))
                        ids.add(str(item))
        out[doc] = (len(words), len(hit), sorted(ids), bool(hit))
    return out


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(4)
    vocabulary = ["Ab", "b", "ç", "d1", "e"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 3, 6, 9])))) for i in range(12)] + [(1, "b b"), (50, None)]
    docs = [(i, "-".join(rng.choices([*vocabulary, "zz"], k=rng.choice([0, 1, 4, 20, 60])))) for i in range(60)] + [(100, None), (101, "b")]
    corpus, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for n in (4, 10):
        found = contamination(corpus, benchmark, n).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == plain(docs, items, n)
    clean = {doc for doc, x in plain(docs, items, 4).items() if not x[3]}
    assert {r.doc_id for r in drop_contaminated(corpus, benchmark, 4).collect()} == clean


def test_proximity_allows_another_order_and_words_between(spark):
    corpus = spark.createDataFrame([(1, "one two x four three"), (2, "one x x x x x x x two"), (3, "one two three four")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    assert {r.doc_id for r in phrase_matches(corpus, benchmark, 4).collect()} == {3}
    assert {r.doc_id for r in phrase_matches(corpus, benchmark, 4, reach=2).collect()} == {1, 3}
