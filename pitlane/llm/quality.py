"""Text quality from compression: which of two dictionaries shortens a document more?

One zstandard dictionary is built from pieces of good text, one from pieces of bad text. A document is
compressed with each, and the difference of the sizes, divided by the length of the text, is turned
into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.labelled import fit_logistic, labelled_sample

#: Texts are compressed in pieces of this many bytes: over a longer stretch, what the text itself has
#: said already helps more than the dictionary.
PIECE = 1000

DICTIONARY_BYTES = 110 << 10

#: Bytes of text from which a dictionary can be built.
LEAST_TEXT = 10_000


def _pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]


def _gains(texts: Iterator[pa.Array], dictionaries: tuple[bytes, bytes]) -> Iterator[np.ndarray]:
    """Bytes saved by the good dictionary over the bad one, for each byte of text."""
    squeeze = []
    for raw in dictionaries:
        known = zstandard.ZstdCompressionDict(raw) if raw else None
        if known:
            known.precompute_compress(level=3)
        plain = {"write_content_size": False, "write_dict_id": False, "write_checksum": False}
        squeeze.append(zstandard.ZstdCompressor(level=3, dict_data=known, **plain).compress)
    good, bad = squeeze
    for part in texts:
        raw = (x.as_buffer() for x in part.fill_null("").cast(pa.large_binary()))
        yield np.array([sum(len(bad(p)) - len(good(p)) for p in _pieces(x)) / max(len(x), 1) for x in map(memoryview, raw)], float)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text, and the line that turns a gain into log-odds."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is good. An empty or null text has no gain, and the score of that."""
        dictionaries, slope, intercept = self.dictionaries, self.slope, self.intercept

        def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for gain in _gains(texts, dictionaries):
                yield pa.array(1 / (1 + np.exp(-np.clip(slope * gain + intercept, -50, 50))))

        return F.arrow_udf(scored, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 6000, pieces: int = 12000) -> QualityModel:
    """Fit on labelled documents: up to ``rows`` of each class, half for the dictionaries, half to calibrate.

    The dictionaries see up to ``pieces`` pieces of each class. ``labels`` has ``doc_id`` and the label,
    1 for good text; null labels are ignored. If a class has too little text for a dictionary, texts can't be
    told apart: all get the same score, the share of good labels (0.5 without labels).
    """
    sample = labelled_sample(docs, labels, label, rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                made = _pieces(row["text"].encode())
                yield pa.record_batch([pa.array([row["label"]] * len(made), pa.int32()), pa.array(made, pa.binary())], names=["label", "piece"])

    cuts = sample.where("half = 0").select("text", "label").mapInArrow(cut, "label int, piece binary")
    dictionaries = []
    for x in (1, 0):
        chosen = cuts.where(F.col("label") == x).orderBy(F.xxhash64("piece"), "piece").limit(pieces)
        seen = [bytes(r.piece) for r in chosen.select("piece").collect()]
        if sum(map(len, seen)) < LEAST_TEXT:
            dictionaries = [b"", b""]
            break
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, seen)) // 8))
        dictionaries.append(zstandard.train_dictionary(size, seen).as_bytes())
    pair = (dictionaries[0], dictionaries[1])

    def gained(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pa.array, _gains(texts, pair))

    known: pd.DataFrame = sample.where("half = 1").select(F.arrow_udf(gained, "double")("text").alias("gain"), "label").toPandas()
    slope, intercept = fit_logistic(known[["gain"]].to_numpy() * 10, known["label"].to_numpy())
    return QualityModel(pair, 10 * float(slope), float(intercept))


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they are."""
    return docs.where(model.score("text") >= least)
