"""Every operator on rows with nulls, repeats, long texts and clashing column names, and on no rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitlane.llm.boilerplate import drop_boilerplate
from pitlane.llm.divergence import source_divergence
from pitlane.llm.filter_overlap import audit_text_filters
from pitlane.llm.jobs import rank_file
from pitlane.llm.language import fit_languages
from pitlane.llm.near_copies import drop_near_copies, near_copy_groups
from pitlane.llm.packing import pack_documents
from pitlane.llm.phrase_index import contamination, drop_contaminated
from pitlane.llm.quality import drop_low_quality, fit_quality
from pitlane.llm.repeats import remove_repeats
from pitlane.llm.text_rules import likelihood_ratios, rule_verdicts
from pitlane.llm.token_counts import token_counts
from pitlane.llm.token_files import read_token_files, write_token_files
from pitlane.llm.toxicity import fit_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _doc int, cut string, id int, n_words string, start int, measured int"
ROWS = [
    (1, "some words here", "en", "a"), (1, "some words here", "en", "a"), (2, None, None, None), (3, "", "en", None),
    (None, "no id at all", "de", "b"), (4, "word " * 60_000, None, "a"), (5, "\n\n  \n", "en", "c"),
]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame([(*r, 0, 1, "x", 2, "y", 3, 4) for r in ROWS] if request.param == "odd" else [], COLUMNS)


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (3, None, 1), (None, 0, None), (99, 0, 1)], "doc_id long, quality int, toxic int")


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame([(1, "words here"), (None, "no id at"), (2, None), (2, "")], "item_id long, text string")


def test_operators_answer_for_every_row(docs, labels, benchmark):
    rows = docs.count()
    assert remove_repeats(docs).count() == rows
    assert drop_boilerplate(docs).count() == rows
    assert near_copy_groups(docs).count() == rows
    assert contamination(docs, benchmark).count() == rows
    assert rule_verdicts(docs, likelihood_ratios(docs, labels)).where("kept is not null").count() == rows
    scores = [fit_languages(docs).predict("text")["score"], fit_quality(docs, labels).score("text"), fit_toxicity(docs, labels).score("text")["score"]]
    for score in scores:
        assert docs.select(score.alias("s")).where(F.col("s").between(0, 1)).count() == rows
    assert docs.select(token_counts("text", rank_file())["n_tokens"].alias("n")).where("n >= 0").count() == rows
    assert pack_documents(docs, rank_file()).where("piece = 0").count() == rows


def test_filters_keep_columns_and_rows_without_an_id(docs, labels, benchmark):
    for kept in (drop_near_copies(docs), drop_contaminated(docs, benchmark), drop_low_quality(docs, fit_quality(docs, labels))):
        assert kept.columns == docs.columns
    if docs.count():
        assert drop_near_copies(docs).where("doc_id is null").count() == 1
        assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5}


@pytest.mark.parametrize("kind", ["long", "int", "string"])
def test_rows_without_an_id_are_searched_too(spark, kind):
    rows = [(7, "one two three four"), (None, "One two  three four"), (None, "five six seven"), (None, "five six seven"), (9, "Five six seven"), (None, "eight")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == ["Five six seven", "eight", "one two three four"]
    items = spark.createDataFrame([("a", "five six")], "item_id string, text string")
    assert sorted(r.text for r in drop_contaminated(docs, items).collect()) == ["One two  three four", "eight", "one two three four"]


def test_pipeline_runs_through(spark, docs, labels, benchmark, tmp_path):
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns)


def test_audits_and_token_files_answer_for_every_row(spark, docs, labels, tmp_path):
    rows = docs.count()
    write_token_files(docs, rank_file(), str(tmp_path / "files"))
    assert read_token_files(spark, str(tmp_path / "files")).count() == rows
    steps = audit_text_filters(docs, labels).where("step = 1 and filter_order = 'ABCDE'").collect()
    assert sum(r.kept + r.removed for r in steps) == rows
    pairs = source_divergence(docs, min_docs=1).where("part = 'pair'").select("lang", "source").distinct()
    assert pairs.count() == (5 if rows else 0)
