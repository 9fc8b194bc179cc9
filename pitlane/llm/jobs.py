"""Corpus jobs: each applies one operator to the whole ``documents`` table of a folder.

The tables are Parquet files or folders named ``documents``, ``labels`` and ``benchmark``. Tokenizer
files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.boilerplate import drop_boilerplate
from pitlane.llm.divergence import source_divergence
from pitlane.llm.filter_overlap import audit_text_filters
from pitlane.llm.language import fit_languages
from pitlane.llm.near_copies import near_copy_groups
from pitlane.llm.packing import pack_documents
from pitlane.llm.phrase_index import contamination
from pitlane.llm.quality import fit_quality
from pitlane.llm.repeats import remove_repeats
from pitlane.llm.text_rules import likelihood_ratios, rule_verdicts
from pitlane.llm.token_counts import learn_weights, token_counts
from pitlane.llm.token_files import read_token_files, write_token_files
from pitlane.llm.toxicity import fit_toxicity
from pitlane.session import output_path
from pitlane.sources.tables import read_table


def rank_file() -> str:
    """Path of the byte-level vocabulary of 50,257 tokens."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> Column:
    """A document's fold, by its id alone; models learn from some folds and are judged on another."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document outside passages of 20 words that the corpus had before, as a checksum."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(4) != 2))
    return docs.select("doc_id", (fold(4) == 2).alias("held_out"), model.predict("text").alias("found")).select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good text, learned from the labels of four of five folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def rule_filter(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the text rules and resemble trusted text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return rule_verdicts(docs, likelihood_ratios(docs, read_table(spark, root, "labels"))).drop("text")


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that ten or more sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents"), rank_file(), keep_ids=False)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document with the offending spans, learned from the labels of four of five folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), model.score("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of pre-tokens and unigram tokens of each document, with weights learned from all of them."""
    docs = read_table(spark, root, "documents")
    found = token_counts("text", rank_file(), learn_weights(docs, rank_file()))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = near_copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """What sets the sources of each language apart: distances between sources, and their typical words."""
    return source_divergence(read_table(spark, root, "documents"))


def training_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to binary files and returns what the files hold for each document."""
    path = output_path(spark, "token_files", unique=True)
    write_token_files(read_table(spark, root, "documents"), rank_file(), path)
    return read_token_files(spark, path, keep_ids=False)


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source in every order in which they could run."""
    return audit_text_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
