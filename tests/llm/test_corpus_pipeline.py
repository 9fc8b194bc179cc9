"""The pipeline on documents with planted faults, all made up for the test."""

import random

import corpus_pipeline
from pitlane.session import materialize

SHARED = "all content on this page belongs to the example network"


def test_planted_faults_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(400)]
    junk = ["".join(rng.choices("0123456789#$%_", k=rng.randint(3, 9))) for _ in range(400)]
    text = lambda known: "\n".join(" ".join(rng.choices(known, k=12)) for _ in range(8))
    good, bad = {i: text(words) for i in range(200)}, {i: text(junk) for i in range(200, 400)}
    passage = " ".join(rng.choices(words, k=14))
    shared = {i: f"{text(words)}\n{SHARED}" for i in range(400, 415)}
    copies = {500: good[3], 501: good[3].replace(" ", "  "), 502: good[4].replace("\n", " \n")}
    leaks = {600: f"{good[5][:200]}\n{passage}\n{text(words)}", 601: f"{text(words)} {passage.upper()}"}
    docs = [(i, t, "en", f"site{i % 15}", len(t)) for i, t in (good | bad | shared | copies | leaks).items()]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    tables = {
        "labels": spark.createDataFrame([(i, int(i < 200), 0) for i in range(400) if i % 5], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", passage), ("q2", text(junk))], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "tested")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "line dedup":
            assert [r.doc_id for r in docs.where(docs.text.contains(SHARED)).collect()] == [400]
            assert docs.where("n_chars != length(text)").isEmpty()
    every = good.keys() | shared.keys() | copies.keys() | leaks.keys()
    assert left["quality classifier"] == left["line dedup"] == every
    assert left["near-copy dedup"] == every - copies.keys()
    assert left["benchmark decontamination"] == left["best-fit packing"] == good.keys() | shared.keys()
