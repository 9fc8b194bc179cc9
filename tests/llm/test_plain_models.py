"""Toxic words and languages against plain versions that enumerate or count everything."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from pitlane.llm.language import TOP, fit_languages
from pitlane.llm.toxicity import ToxicityModel
from pitlane.llm.words import Words


def test_toxic_words_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    known = ["bad", "so", "one"]
    hashes = Words(pa.array(known)).hashes()
    order = np.argsort(hashes)
    for n in range(1, 8):
        weights, moves = rng.normal(size=4), rng.normal(size=(2, 2))
        model = ToxicityModel(hashes[order], np.append(weights[:3][order], weights[3]), moves, np.zeros(3))
        text = rng.choice([*known, "new"], n).tolist()
        own = [weights[3] + (weights[known.index(w)] if w in known else 0) for w in text]
        total, toxic = 0.0, np.zeros(n)
        for tags in itertools.product((0, 1), repeat=n):
            weight = np.exp(np.dot(own, tags) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(model.tag(pa.array([" ".join(text)]))[1], toxic / total)


def _ranked(texts):
    """Letter groups, most frequent first; ties: fewer letters, then the smaller ones."""
    seen = Counter()
    for text in texts:
        line = "\x01" + "\x01".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + "\x01"
        for i in range(1, len(line) - 1):
            if line[i] != "\x01":
                seen.update([line[i], line[i - 1 : i + 1], line[i - 1 : i + 2]] + ([line[i : i + 2]] if line[i + 1] == "\x01" else []))
    return sorted(seen, key=lambda g: (-seen[g], len(g), g))[:TOP]


def test_languages_equal_a_plain_comparison_of_ranks(spark):
    rng = random.Random(8)
    letters = {"x": "aaabcdeé", "y": "aabbcdfß", "z": "abcddeff"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=rng.randint(1, 6))) for _ in range(rng.randint(1, 25))) + rng.choice(["", ".", " 12!"])
    rows = [(lang, text(lang)) for lang in "xyz" for _ in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string").repartition(3))
    profiles = {lang: _ranked([t for x, t in rows if x == lang]) for lang in "xyz"}
    packed = lambda g: sum(ord(c) << 21 * i for i, c in enumerate(reversed(g)))
    assert model.profiles == [[packed(g) for g in profiles[lang]] for lang in "xyz"]

    texts = [text(lang) for lang in "xyz" for _ in range(20)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", model.predict("text").alias("p")).collect()
    for r in found:
        groups = _ranked([r.text])
        far = {x: sum(abs(p.index(g) - i) if g in p else TOP for i, g in enumerate(groups)) for x, p in profiles.items()}
        assert r.p.lang_pred == min(far, key=lambda x: (far[x], x))
