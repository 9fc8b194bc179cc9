"""Physical-plan properties that keep the jobs scalable, read from ``explain()``."""

import contextlib
import io
from pitlane.plans import explore, laps, race
from tests.conftest import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_single_purpose_jobs_read_only_their_columns(spark):
    plan = _plan(laps.stint_summary(spark, tables_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("Sector1Time" not in s and "SpeedI1" not in s for s in schemas)


def test_copies_are_combined_before_the_shuffle(spark):
    plan = _plan(laps.stint_summary(spark, tables_dir("sf0.001")))
    # A partial_min step is the map-side half of the aggregate, run before rows are exchanged.
    assert "partial_min" in plan and "Exchange" in plan


def test_top_k_limits_each_group_before_ranking(spark):
    plan = _plan(explore.top_drivers_by_pace(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_flagship_has_no_cross_or_nested_loop_joins(spark):
    plan = _plan(race.race_table(spark, tables_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
