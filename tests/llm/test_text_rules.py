import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pitlane.llm import text_rules
from pitlane.llm.text_rules import MEASURES, cell_levels, likelihood_ratios, measures, ngram_counts, ngram_score, rule_verdicts


def plain(text, n):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    count, covered, seen, doubled = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        covered |= set(range(i, i + n)) if count[window] > 1 else set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(covered))


def test_measures_match_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n \n", *("".join(rng.choice("aab b \n#é|") for _ in range(rng.randint(0, 200))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n in (2, 8):
        found = docs.select("doc_id", measures("text", n).alias("m")).select("doc_id", "m.*").collect()
        assert {r.doc_id: tuple(r[x] for x in MEASURES) for r in found} == {i: plain(t, n) for i, t in enumerate(texts)}


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    rng = random.Random(2)
    good, bad = [f"good{i}" for i in range(60)], [f"bad{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=40))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int")
    found = rule_verdicts(docs, likelihood_ratios(docs, labels)).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in found)


def test_ratios_match_plain_counts(spark):
    """Every word and pair of all documents counts, in cells of their hashes."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(8)], k=rng.randint(0, 60)))) for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = [[*(text or "").split(), *zip((text or "").split(), (text or "").split()[1:])] for _, text in rows]
    corpus, trusted = Counter(g for x in grams for g in x), Counter(g for i, x in enumerate(grams) if i % 3 == 0 for g in x)
    assert ngram_counts(docs, 1 << 20).sum() == corpus.total()
    ratios = likelihood_ratios(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality")))
    # So few n-grams have a cell each, and the score is the mean of plain ratios.
    cells, total = len(ratios), corpus.total() + len(ratios)
    share = {g: (n + 1) / total for g, n in corpus.items()}
    ratio = {g: np.log((trusted[g] + cells * p) / (trusted.total() + cells) / p) for g, p in share.items()}
    expected = [np.mean([ratio[g] for g in x]) if x else 0 for x in grams]
    found = [r.s for r in docs.select("doc_id", ngram_score("text", ratios).alias("s")).orderBy("doc_id").collect()]
    assert np.allclose(found, expected, atol=1e-5) and np.std(found) > 0.01


def test_cells_grow_with_the_root_of_the_text(spark):
    """Both sides of a step give the same weights: all on the coarser cells."""
    def sized(n):
        return cell_levels(spark.range(n).select(F.repeat(F.lit("x"), 1 << 20).alias("text")))

    assert sized(0) == sized(1) == sized(256) == (1 << 14, 1.0)
    cells, weight = sized(257)
    assert cells == 1 << 15 and 0 < weight < 0.01
    assert sized(1024) == (1 << 15, 1.0)


def test_no_verdict_jumps_at_a_step(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices([f"w{j}" for j in range(i % 7 * 40, 900)], k=80))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 7 < 3).cast("int").alias("quality"))
    scores = []
    for level in ((1 << 14, 1.0), (1 << 15, 0.001)):
        monkeypatch.setattr(text_rules, "cell_levels", lambda _: level)
        scored = docs.select("doc_id", ngram_score("text", likelihood_ratios(docs, labels)).alias("s")).orderBy("doc_id").collect()
        scores.append(np.array([r.s for r in scored]))
    assert np.abs(scores[0] - scores[1]).max() < 1e-3 < scores[0].std()
