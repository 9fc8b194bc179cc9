"""Toxic spans by a linear-chain conditional random field over the words of a text.

Documents are labelled, words are not. So words are labelled first: in toxic documents, those with a
feature (the word, or how it begins) that clean documents hardly ever have. The field learns from these
how much each feature says and how toxic words follow each other. Its marginals give the spans and,
summed up, the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.labelled import fit_logistic, labelled_sample
from pitlane.llm.words import Words, groups, mix

#: Words are runs of letters: all other ASCII characters part them.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(65, 91), *range(97, 123)]] = False

#: Bytes of the beginnings that serve as features, for words that are longer than that.
BEGINNINGS = (4, 5, 6, 7, 8)

#: Words in a chain for training. Longer texts are several chains there, so that many are worked on at once.
CHAIN = 64


def _features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, and their features: the word's index and the feature's hash."""
    words = Words(pc.utf8_lower(texts.cast(pa.string())), NO_LETTER)
    size = words.end - words.start
    eight = np.ndarray((len(words.data),), "<u8", np.concatenate([words.data, np.zeros(8, np.uint8)]), strides=(1,))[words.start]
    at, found = [np.arange(len(words))], [words.hashes()]
    for k in BEGINNINGS:
        longer = np.flatnonzero(size > k)
        at.append(longer)
        found.append(mix((eight[longer] & np.uint64((1 << 8 * k) - 1)) + np.uint64(k)))
    return words, np.concatenate(at), np.concatenate(found)


def _known(found: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are among the sorted features, and which feature each is."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rough = np.zeros(1 << 20, bool)
    rough[features >> np.uint64(44)] = True
    maybe = np.flatnonzero(rough[found >> np.uint64(44)])
    which = np.minimum(np.searchsorted(features, found[maybe]), len(features) - 1)
    same = features[which] == found[maybe]
    return maybe[same], which[same]


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For documents of so many words: chain and place of each word, and the number of chains."""
    first = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(first, counts)
    many = -(-counts // CHAIN)
    return np.repeat(np.cumsum(many) - many, counts) + place // CHAIN, place % CHAIN, int(many.sum())


def _marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains side by side (a column each).

    ``odds`` has each word's own odds of being toxic, ``moves[i, j]`` the weight of state j after i.
    Returns the probability that each word is toxic, and both messages as odds.
    """
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (moves[0, 1] + ahead[t - 1] * moves[1, 1]) / (moves[0, 0] + ahead[t - 1] * moves[1, 0])
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * behind[t + 1]
        behind[t] = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
    both = ahead * behind
    return both / (1 + both), ahead, behind


def _tagged(own: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic, by forward-backward over whole documents of so many words.

    ``own`` has each word's own log-odds. All documents take a step at once, those that are at an end drop out.
    """
    odds = np.exp(np.clip(own, -30, 30))
    order = np.argsort(-counts, kind="stable")
    first, sizes = (np.cumsum(counts) - counts)[order], -counts[order]
    longest = int(counts.max(initial=0))
    reach = np.searchsorted(sizes, -np.arange(longest), "left").tolist()
    ahead, behind = odds.copy(), np.ones_like(odds)
    for t in range(1, longest):
        at = first[: reach[t]] + t
        before = ahead[at - 1]
        ahead[at] = odds[at] * (moves[0, 1] + before * moves[1, 1]) / (moves[0, 0] + before * moves[1, 0])
    for t in range(longest - 1, 0, -1):
        at = first[: reach[t]] + t
        after = odds[at] * behind[at]
        behind[at - 1] = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
    both = ahead * behind
    return both / (1 + both)


def _train(at: np.ndarray, which: np.ndarray, toxic: np.ndarray, counts: np.ndarray, features: int, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (bias last) and log-weights of the moves that make the word labels likeliest.

    Gradient ascent with Adam steps and a small penalty on the weights.
    """
    chain, place, many = _chains(counts)
    # Chains of one length without any feature are all alike: one stands for the rest.
    busy = np.zeros(many, bool)
    busy[chain[at]] = True
    idle = np.flatnonzero(~busy)
    _, one, times = np.unique(np.bincount(chain, minlength=many)[idle], return_index=True, return_counts=True)
    kept = np.concatenate([np.flatnonzero(busy), idle[one]])
    weight, number = np.concatenate([np.ones(busy.sum()), times]), np.full(many, -1)
    many, number[kept] = len(kept), np.arange(len(kept))
    used = number[chain] >= 0
    at, toxic = (np.cumsum(used) - 1)[at], (np.cumsum(used) - 1)[toxic]
    chain, place = number[chain[used]], place[used]

    real, labels = np.zeros((CHAIN, many)), np.zeros((CHAIN, many))
    real[place, chain] = weight[chain]
    labels[place[toxic], chain[toxic]] = 1
    pairs = real[1:]
    seen = np.array([[(pairs * (labels[:-1] == i) * (labels[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    w = np.zeros(features + 5)
    w[features] = -4.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        moves = np.exp(w[features + 1 :].reshape(2, 2))
        own = np.full(len(chain), w[features])
        np.add.at(own, at, w[which])
        odds = np.ones((CHAIN, many))
        odds[place, chain] = np.exp(np.clip(own, -30, 30))
        p, ahead, behind = _marginals(odds, moves)
        rest = real * (labels - p)
        after = odds[1:] * behind[1:]
        joint = np.array([np.ones_like(after) * moves[0, 0], after * moves[0, 1], ahead[:-1] * moves[1, 0], ahead[:-1] * after * moves[1, 1]])
        joint = (pairs * joint / joint.sum(axis=0)).sum(axis=(1, 2))
        slope = np.concatenate([np.bincount(which, rest[place[at], chain[at]], features), [rest.sum()], seen.ravel() - joint])
        slope = slope / max(len(toxic), 1) - 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w += 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[: features + 1], w[features + 1 :].reshape(2, 2)


def _summary(p: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What a document's score rests on: its surest word, and the toxic words expected in it."""
    return np.column_stack([p, np.log1p(words)])


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights (bias last), log-weights of moves, and the calibration."""

    features: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    calibration: np.ndarray

    def tag(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts and the probability that each is toxic."""
        words, at, found = _features(texts)
        hit, which = _known(found, self.features)
        own = np.full(len(words), self.weights[-1])
        np.add.at(own, at[hit], self.weights[which])
        return words, _tagged(own, words.counts(), np.exp(self.moves))

    def score(self, text: Column | str, least: float = 0.5) -> Column:
        """A struct of the document's ``score`` (0 to 1) and the toxic ``spans``: characters ``start`` to ``stop``.

        Spans are words at least ``least`` likely to be toxic. A null or empty text has no spans, and the
        score of a text without a toxic word.
        """
        model = self

        def scored(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            for texts in parts:
                scores, spans = [np.zeros(0)], []
                for rows in groups(texts):
                    words, p = model.tag(texts[rows])
                    most, total = np.zeros(words.rows), np.bincount(words.doc, p, words.rows)
                    np.maximum.at(most, words.doc, p)
                    line = np.column_stack([_summary(most, total), np.ones(words.rows)]) @ model.calibration
                    scores.append(1 / (1 + np.exp(-np.clip(line, -50, 50))))
                    found = [[] for _ in range(words.rows)]
                    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                    for i in np.flatnonzero(p >= least):
                        zero = chars[words.offsets[words.doc[i]]]
                        found[words.doc[i]].append({"start": int(chars[words.start[i]] - zero), "stop": int(chars[words.end[i]] - zero)})
                    spans += found
                yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["score", "spans"])

        return F.arrow_udf(scored, "score double, spans array<struct<start: int, stop: int>>")(text)


def _toxic_features(sample: DataFrame, seen: int, ratio: float, most: int) -> np.ndarray:
    """Features that toxic documents have ``ratio`` times as often as clean ones, in ``seen`` contexts or more.

    A context is the word before. Copies of a document repeat its contexts, so they don't make its
    words look typical.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in groups(batch["text"]):
                words, at, found = _features(batch["text"][rows])
                before = np.concatenate([[0], words.hashes()[:-1]]).astype(np.uint64)
                pair = mix(found + mix(before)[at]).astype(np.int64)
                label = batch["label"][rows].to_numpy()[words.doc[at]]
                yield pa.record_batch([pa.array(found.astype(np.int64)), pa.array(pair), pa.array(label, pa.int32())], names=["feature", "pair", "label"])

    pairs = sample.select("text", "label").mapInArrow(contexts, "feature long, pair long, label int")
    each = pairs.groupBy("feature", "pair").agg(F.max("label").alias("toxic"), F.min("label").alias("only"))
    each = each.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("only")).alias("clean"))
    share = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    odds = (F.col("toxic") / max(share.get(1, 0), 1)) / ((F.col("clean") + 0.5) / max(share.get(0, 0), 1))
    chosen = each.where(F.col("toxic") >= seen).withColumn("odds", odds).where(F.col("odds") >= ratio)
    chosen = chosen.orderBy(F.desc("toxic"), "feature").limit(most)
    return np.sort(np.array([r.feature for r in chosen.collect()], np.int64).astype(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 2500, seen: int = 6, ratio: float = 12.0, most: int = 5000) -> ToxicityModel:
    """Fit on up to ``rows`` labelled documents of each class. ``labels`` has ``doc_id`` and the label, 1 for toxic.

    ``seen``, ``ratio`` and ``most`` limit the features (see ``_toxic_features``). Null labels are
    ignored. Without toxic documents, every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, label, rows)
    features = _toxic_features(sample, seen, ratio, most)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, at, found = _features(batch["text"][i : i + 1])
                hit, which = _known(found, features)
                columns = [pa.array([batch["label"][i].as_py()], pa.int32()), pa.array([len(words)], pa.int32()), pa.array([at[hit].astype(np.int32)]), pa.array([which.astype(np.int32)])]
                yield pa.record_batch(columns, names=["label", "n", "at", "which"])

    known = sample.select("text", "label").mapInArrow(hits, "label int, n int, at array<int>, which array<int>").collect()
    counts, toxic = np.array([r.n for r in known], np.int64), np.array([r.label for r in known], np.int64)
    first = np.cumsum(counts) - counts
    flat = [(np.array(r["at"], np.int64) + f, np.array(r.which, np.int64), r.label) for r, f in zip(known, first)]
    at, which = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in flat)]) for i in (0, 1))
    marked = np.unique(np.concatenate([np.zeros(0, np.int64), *(x[0] for x in flat if x[2])]))
    weights, moves = _train(at, which, marked, counts, len(features))
    model = ToxicityModel(features, weights, moves, np.zeros(3))

    own = np.full(counts.sum(), weights[-1])
    np.add.at(own, at, weights[which])
    p = _tagged(own, counts, np.exp(moves))
    doc, best = np.repeat(np.arange(len(counts)), counts), np.zeros(len(counts))
    np.maximum.at(best, doc, p)
    calibration = fit_logistic(_summary(best, np.bincount(doc, p, len(counts))), toxic)
    return ToxicityModel(model.features, model.weights, model.moves, calibration)
