"""Filter overlap: the SQL statement of its result, and small corpora followed by hand."""

from math import factorial
from pathlib import Path

import pytest

from pitlane.llm import filter_overlap, jobs
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, name):
    folder = tables_dir(name)
    con = duck_for(folder)
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    sql = Path(filter_overlap.__file__).with_suffix(".sql").read_text()
    assert_same_rows(jobs.filter_audit(spark, folder), con.execute(sql).df())


def test_path_counts_add_up_to_all_orders():
    reach, leave = filter_overlap.orders_through(4)
    for state in range(16):
        size = state.bit_count()
        assert reach[state] == factorial(size) and leave[state] == factorial(4 - size)


def test_filters_of_other_names_and_numbers(spark):
    """Faults made up for the test: x and y overlap in one document."""
    rows = [("s", True, True), ("s", True, False), ("s", False, None), (None, False, True)]
    found = filter_overlap.filter_overlap(spark.createDataFrame(rows, "part string, x boolean, y boolean"), ["x", "y"]).collect()
    assert len(found) == 4 * 1 + 4
    of = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in found}
    assert of["s", "xy", 1] == (1, 2, 0, 1, 3) and of["s", "xy", 2] == (1, 0, 1, 0, 1)
    assert of["s", "yx", 1] == (2, 1, 0, 0, 1) and of["s", "yx", 2] == (1, 1, 1, 1, 3)
    assert of[None, "xy", 2] == (0, 1, 0, 1, 2)


def test_copies_are_told_apart_by_id(spark):
    """Documents made up for the test: a repeated row is no copy of itself, a row without an id none at all."""
    rows = [(1, "same"), (1, "same"), (2, "same"), (None, "same"), (3, None), (4, ""), (5, "other")]
    faults = filter_overlap.text_faults(spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, source string"))
    assert sorted((r.doc_id or 0, r.E) for r in faults.collect()) == [(0, False), (1, False), (1, False), (2, True), (3, False), (4, True), (5, False)]
