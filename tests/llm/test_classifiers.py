"""Held-out accuracy on the labelled documents, and hand-made cases."""

import os

from pyspark.sql import functions as F

from pitlane.llm import jobs
from pitlane.llm.language import fit_languages
from tests.conftest import data_root


def held_out(spark, job, label):
    root = os.path.join(data_root(), "sf0.1")
    truth = spark.read.parquet(f"{root}/{'documents' if label == 'lang' else 'labels'}.parquet").select("doc_id", label)
    return job(spark, root).where("held_out").join(truth, "doc_id").where(F.col(label).isNotNull())


def test_quality_separates_held_out_documents(spark):
    rows = held_out(spark, jobs.document_quality, "quality").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)
    assert sum(r.predicted for r in rows if r.quality) >= 0.97 * len(good)


def test_toxicity_separates_held_out_documents(spark):
    rows = held_out(spark, jobs.document_toxicity, "toxic").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)
    assert all(r.spans for r in rows if r.predicted and r.score > 0.9)


def test_languages_of_held_out_documents(spark):
    rows = held_out(spark, jobs.document_languages, "lang").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_language_profiles_rank_frequent_letters_first(spark):
    docs = spark.createDataFrame([("x", "aaa ab"), ("y", "ccc cb"), (None, "zzz"), ("x", None)], "lang string, text string")
    model = fit_languages(docs)
    assert model.languages == ["x", "y"] and model.profiles[0][0] == ord("a")
    texts = spark.createDataFrame([("AAA",), ("c",), ("12 !",), ("",), (None,)], "text string")
    assert [r.p.lang_pred for r in texts.select(model.predict("text").alias("p")).collect()] == ["x", "y", "und", "und", "und"]
