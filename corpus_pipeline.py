"""From raw documents to packed training sequences: filter, clean, de-duplicate, decontaminate, pack.

Each stage takes the session, the documents that the stage before kept, and the folder with the other
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.boilerplate import drop_boilerplate
from pitlane.llm.jobs import rank_file
from pitlane.llm.near_copies import drop_near_copies
from pitlane.llm.packing import pack_documents
from pitlane.llm.phrase_index import drop_contaminated
from pitlane.llm.quality import drop_low_quality, fit_quality
from pitlane.session import materialize
from pitlane.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text compresses like good text."""
    return drop_low_quality(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(docs)
    sized = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return (cleaned if sized is None else cleaned.withColumn("n_chars", sized)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", remove_shared_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
