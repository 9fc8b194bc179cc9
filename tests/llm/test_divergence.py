"""Source divergence: the SQL statement of its result, and the filter that keeps only terms that can rank."""

from pathlib import Path

import numpy as np
import pytest

from pitlane.llm import divergence, jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir


def _duck(folder):
    con = duck_for(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con


def _sql():
    return Path(divergence.__file__).with_suffix(".sql").read_text()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, name):
    folder = tables_dir(name)
    assert_same_rows(jobs.source_audit(spark, folder), _duck(folder).execute(_sql()).df())


def test_many_sources_in_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", 300)
    monkeypatch.setattr(divergence, "_SHARE", 7)
    folder = tables_dir("sf0.001")
    assert_same_rows(jobs.source_audit(spark, folder), _duck(folder).execute(_sql()).df())


@pytest.mark.parametrize("k", [1, 3, 40])
def test_skyband_drops_exactly_the_rows_that_k_others_beat(k):
    rng = np.random.default_rng(k)
    n, lower, rank = -np.sort(-rng.integers(1, 9, 700)), rng.integers(1, 30, 700), rng.permutation(700)
    order = np.lexsort((rank, lower, -n))
    n, lower, rank = n[order], lower[order], rank[order]
    beaten = [sum((n >= n[i]) & (lower <= lower[i]) & (rank < rank[i])) for i in range(700)]
    assert (divergence.skyband(lower, rank, k) == (np.array(beaten) < k)).all()


def test_terms_end_at_ascii_that_is_no_letter(spark):
    """Texts made up for the test."""
    docs = spark.createDataFrame([("en", "a", "Don't STOP, Äpfel-2x  stop")], "lang string, source string, text string")
    found = {r.term: (r.n, r.docs) for r in divergence.term_counts(docs).collect()}
    assert found == {"don": (1, 1), "t": (1, 1), "stop": (2, 1), "Äpfel": (1, 1), "x": (1, 1)}
