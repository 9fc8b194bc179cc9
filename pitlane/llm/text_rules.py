"""Rules on a text's form, and a comparison of its word n-grams with trusted text.

Words and word pairs are hashed into cells, whose number grows with the square root of the corpus: 16 million
for 100 TB, few enough to send to every task. One multinomial over the cells comes from trusted documents, one
from the whole corpus. A document whose n-grams fit the corpus much better than the trusted text, by the mean
log-likelihood ratio of an n-gram, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.words import Words, groups, in_groups, mix, unused, window_hashes

#: Characters that mark markup, tables and code.
SYMBOLS = "#*$%&|<>"

#: Cells for a small corpus.
LEAST_CELLS = 1 << 14

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of marks between each two neighbouring edges."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[edges])


def _again(values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values that occur more than once in their document, and which of these are not the first."""
    own = mix(values + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(own)
    double = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(double):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    at = np.flatnonzero(double[np.minimum(np.searchsorted(double, own), len(double) - 1)] == own)
    later = np.ones(len(at), bool)
    later[np.unique(own[at], return_index=True)[1]] = False
    return at, later


def _measures(texts: pa.Array, window: int) -> pa.Array:
    words = Words(texts)
    inside = ~words.blank[words.data]
    chars = _sums(inside & ((words.data & 0xC0) != 0x80), words.offsets)
    symbols = _sums(np.isin(words.data, np.frombuffer(SYMBOLS.encode(), np.uint8)), words.offsets)

    newline = np.zeros(256, bool)
    newline[10] = True
    lines = Words(texts, newline)
    filled = np.concatenate([[0], np.cumsum(inside)])
    filled = np.flatnonzero(filled[lines.end] > filled[lines.start])
    at, later = _again(lines.hashes()[filled], lines.doc[filled])
    doubled = np.bincount(lines.doc[filled[at[later]]], minlength=words.rows)

    last = max(0, len(words) - window + 1)
    whole = np.flatnonzero(words.doc[:last] == words.doc[window - 1 :][:last])
    at = whole[_again(window_hashes(words.hashes(), window)[whole], words.doc[whole])[0]]
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
    repeated = _sums(np.cumsum(change)[:-1] > 0, words.first)
    columns = [words.counts(), chars, symbols, doubled, repeated]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], MEASURES)


def measures(text: Column | str, window: int = 8) -> Column:
    """A struct of whole numbers about a text; all are 0 for a null or empty one.

    ``n_words``: runs of characters other than ASCII white space. ``word_chars``: code points in them.
    ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words inside windows of ``window`` words that the text has twice or more.
    """
    kind = ", ".join(f"{x} long" for x in MEASURES)
    return F.arrow_udf(lambda texts: in_groups(lambda part: _measures(part, window), texts), kind)(text)


def _cells(words: Words, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every word and every pair of neighbouring words, and the row it belongs to."""
    h = words.hashes()
    pair = np.flatnonzero(words.doc[1:] == words.doc[:-1])
    both = np.concatenate([h, window_hashes(h, 2)[pair]])
    return (both % np.uint64(cells)).astype(np.int64), np.concatenate([words.doc, words.doc[pair]])


def cell_levels(docs: DataFrame) -> tuple[int, float]:
    """Number of cells for a corpus, a power of two, and the weight of these against half as many.

    Between two powers of two the finer cells gain weight little by little, so that no document's score
    jumps when the corpus grows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(LEAST_CELLS, size**0.5)
    cells = 1 << int(np.ceil(np.log2(wanted)))
    return cells, float(1 - np.log2(cells / wanted))


def ngram_counts(docs: DataFrame, cells: int) -> np.ndarray:
    """How many n-grams of all the documents fall into each of ``cells`` cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.uint32)
        for batch in batches:
            for part in groups(batch["text"]):
                np.add.at(total, _cells(Words(batch["text"][part]), cells)[0], np.uint32(1))
        filled = np.flatnonzero(total).astype(np.int32)
        for at in range(0, len(filled), 1 << 18):
            cell = filled[at : at + (1 << 18)]
            yield pa.record_batch([pa.array(cell), pa.array(total[cell].astype(np.int64))], names=["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(cells)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def _log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """The trusted counts start from one n-gram a cell, spread as in the corpus."""
    share = (corpus + 1) / (corpus + 1).sum()
    return np.log((trusted + len(share) * share) / (trusted.sum() + len(share))) - np.log(share)


def likelihood_ratios(docs: DataFrame, labels: DataFrame, label: str = "quality") -> np.ndarray:
    """Log-likelihood ratio of each cell, trusted text over corpus.

    Trusted are all documents whose label is 1; the corpus counts cover every document. Little trusted
    text says little, and none says nothing.
    """
    cells, weight = cell_levels(docs)
    corpus = ngram_counts(docs, cells)
    # Only ids are hashed for the join, so texts need no sorting.
    good = labels.where(F.col(label) == 1).select(F.col("doc_id").alias("_doc")).hint("shuffle_hash")
    trusted = ngram_counts(docs.select("doc_id", "text").join(good, F.col("doc_id") == F.col("_doc"), "left_semi"), cells)
    # A hash falls into the same of half as many cells whether it is in the first or the second half.
    coarse = _log_ratios(*(x.reshape(2, -1).sum(axis=0) for x in (trusted, corpus)))
    return weight * _log_ratios(trusted, corpus) + (1 - weight) * np.tile(coarse, 2)


def ngram_score(text: Column | str, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for a text without words."""
    sent = SparkSession.active().sparkContext.broadcast(ratios.astype(np.float32))

    def score(texts: pa.Array) -> pa.Array:
        words, ratio = Words(texts), sent.value
        cell, row = _cells(words, len(ratio))
        return pa.array(np.bincount(row, ratio[cell], words.rows) / np.maximum(np.bincount(row, minlength=words.rows), 1))

    return F.arrow_udf(lambda texts: in_groups(score, texts), "double")(text)


def rule_verdicts(docs: DataFrame, ratios: np.ndarray, least: float = -0.12, min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Every document with its measures, ``ngram_score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` per cent of them in
    repeated windows. ``kept``: neither that nor a score below ``least``. Columns that carry a new name
    are replaced.
    """
    new = [*MEASURES, "ngram_score", "base_failed", "kept"]
    named = docs.drop(*new)
    made = unused(named, "measured")
    scored = named.withColumns({made: measures("text"), "ngram_score": ngram_score("text", ratios)})
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    scored = scored.select(*named.columns, f"{made}.*", "ngram_score").withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("ngram_score") >= least))
