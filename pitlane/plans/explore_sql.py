"""Expected results stated in SQL (DuckDB dialect) for the exploration jobs in ``pitlane.plans.explore``."""

from pitlane.plans.laps_sql import LAPS_CTE
from pitlane.schema import DOUBLE_FIELDS

_profile_parts = "\nUNION ALL\n".join(
    f"""SELECT RaceId, '{c}' AS ColumnName, count({c}) AS Count, avg({c}) AS Mean, stddev_samp({c}) AS Std,
  min({c}) AS Min, quantile_cont({c}, 0.25) AS Q25, quantile_cont({c}, 0.5) AS Median,
  quantile_cont({c}, 0.75) AS Q75, max({c}) AS Max FROM laps GROUP BY RaceId"""
    for c in DOUBLE_FIELDS
)

LAP_PROFILE_SQL = f"WITH {LAPS_CTE}\n{_profile_parts}"

DRIVER_PERFORMANCE_SQL = f"""
WITH {LAPS_CTE}
SELECT RaceId, Driver, avg(LapTime) AS AvgLapTime, min(LapTime) AS BestLapTime, max(LapTime) AS WorstLapTime,
  stddev_samp(LapTime) AS LapTimeStdDev
FROM laps WHERE LapTime IS NOT NULL GROUP BY RaceId, Driver
"""

TOP_DRIVERS_BY_PACE_SQL = f"""
WITH {LAPS_CTE},
p AS (SELECT RaceId, Driver, avg(LapTime) AS AvgLapTime, min(LapTime) AS BestLapTime, max(LapTime) AS WorstLapTime,
        stddev_samp(LapTime) AS LapTimeStdDev
      FROM laps WHERE LapTime IS NOT NULL GROUP BY RaceId, Driver),
r AS (SELECT *, row_number() OVER (PARTITION BY RaceId ORDER BY AvgLapTime, Driver)::INTEGER AS Rank FROM p)
SELECT RaceId, Rank, Driver, AvgLapTime, BestLapTime, WorstLapTime, LapTimeStdDev FROM r WHERE Rank <= 10
"""

TOP_PIT_TIMES_SQL = f"""
WITH {LAPS_CTE},
stops AS (
  SELECT i.RaceId, i.Driver, o.PitOutTime - i.PitInTime AS d
  FROM laps i JOIN laps o ON i.RaceId = o.RaceId AND i.Driver = o.Driver AND o.LapNumber = i.LapNumber + 1
  WHERE i.PitInTime IS NOT NULL AND o.PitOutTime IS NOT NULL),
s AS (SELECT RaceId, Driver, avg(d) AS AvgPitStopTime, min(d) AS BestPitStopTime, count(*) AS PitStopCount
      FROM stops GROUP BY RaceId, Driver),
r AS (SELECT *, row_number() OVER (PARTITION BY RaceId ORDER BY AvgPitStopTime, Driver)::INTEGER AS Rank FROM s)
SELECT RaceId, Rank, Driver, AvgPitStopTime, BestPitStopTime, PitStopCount FROM r WHERE Rank <= 10
"""


def _box_sql(values_cte: str, keys: str, value: str) -> str:
    return f"""
WITH {values_cte},
st AS (SELECT {keys}, count(*) AS Count, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.5) AS Median,
         quantile_cont(v, 0.75) AS Q3 FROM vals GROUP BY {keys}),
b AS (SELECT st.*, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM st)
SELECT {", ".join("b." + k.strip() for k in keys.split(","))}, b.Count, b.Q1, b.Median, b.Q3,
  min(CASE WHEN v >= lo THEN v END) AS LowerWhisker, max(CASE WHEN v <= hi THEN v END) AS UpperWhisker,
  count(CASE WHEN v < lo OR v > hi THEN 1 END) AS Outliers
FROM vals JOIN b USING ({keys})
GROUP BY {", ".join("b." + k.strip() for k in keys.split(","))}, b.Count, b.Q1, b.Median, b.Q3
"""


LAP_TIME_BOX_BY_DRIVER_SQL = _box_sql(
    f"{LAPS_CTE}, vals AS (SELECT RaceId, Driver, LapTime AS v FROM laps WHERE LapTime IS NOT NULL)",
    "RaceId, Driver", "LapTime",
)

DEGRADATION_BOX_BY_COMPOUND_SQL = _box_sql(
    f"""{LAPS_CTE},
g AS (SELECT RaceId, Driver, Stint, Compound, count(*) AS n, arg_min(LapTime, LapNumber) AS f, arg_max(LapTime, LapNumber) AS l
      FROM laps WHERE Stint IS NOT NULL AND Compound IS NOT NULL AND LapTime IS NOT NULL
      GROUP BY RaceId, Driver, Stint, Compound),
vals AS (SELECT RaceId, Compound, (l - f) / n AS v FROM g)""",
    "RaceId, Compound", "DegradationPerLap",
)

STINT_LENGTH_BOX_BY_COMPOUND_SQL = _box_sql(
    f"""{LAPS_CTE},
vals AS (SELECT RaceId, Compound, max(LapNumber) - min(LapNumber) + 1 AS v
         FROM laps WHERE Stint IS NOT NULL AND Compound IS NOT NULL GROUP BY RaceId, Driver, Stint, Compound)""",
    "RaceId, Compound", "StintLength",
)

LAP_TIME_DENSITY_SQL = f"""
WITH {LAPS_CTE},
v AS (SELECT RaceId, LapTime AS x FROM laps WHERE LapTime IS NOT NULL),
st AS (SELECT RaceId, count(*) AS n, stddev_samp(x) AS s, min(x) AS mn, max(x) AS mx FROM v GROUP BY RaceId
       HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT st.*, s * pow(n::DOUBLE, -0.2) AS h, p.Point, mn + p.Point * ((mx - mn) / 199.0) AS X
      FROM st, (SELECT range::INTEGER AS Point FROM range(200)) p)
SELECT g.RaceId, g.Point, g.X,
  sum(exp(-pow(g.X - v.x, 2) / (2.0 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS Density
FROM g JOIN v USING (RaceId)
GROUP BY g.RaceId, g.Point, g.X, g.n, g.h
"""

LAP_TIME_HISTOGRAM_SQL = f"""
WITH {LAPS_CTE},
v AS (SELECT RaceId, LapTime AS x FROM laps WHERE LapTime IS NOT NULL),
st AS (SELECT RaceId, count(*) AS n, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY RaceId),
w AS (SELECT *, (mx - mn) / (log2(n::DOUBLE) + 1.0) AS sturges, 2.0 * iqr * pow(n::DOUBLE, -1.0 / 3.0) AS fd FROM st),
k AS (SELECT *, CASE WHEN mx - mn > 0 THEN
          ceil((mx - mn) / CASE WHEN fd > 0 THEN least(sturges, fd) ELSE sturges END)::INTEGER ELSE 1 END AS k
      FROM w),
b AS (SELECT RaceId, mn, mx, k, (mx - mn) / k AS bw, range::INTEGER AS Bin FROM k, range(1, k + 1)),
e AS (SELECT RaceId, Bin, k,
        CASE WHEN bw > 0 THEN mn + (Bin - 1) * bw ELSE mn - 0.5 END AS BinStart,
        CASE WHEN bw > 0 THEN mn + Bin * bw ELSE mn + 0.5 END AS BinEnd FROM b)
SELECT e.RaceId, e.Bin, e.BinStart, e.BinEnd, count(v.x) AS Count
FROM e LEFT JOIN v ON v.RaceId = e.RaceId AND v.x >= e.BinStart AND (v.x < e.BinEnd OR e.Bin = e.k)
GROUP BY e.RaceId, e.Bin, e.BinStart, e.BinEnd
"""

# The exploration job's index: each written table with its row count.
_EXPLORE_TABLES = {
    "lap_profile": LAP_PROFILE_SQL,
    "driver_performance": DRIVER_PERFORMANCE_SQL,
    "lap_time_histogram": LAP_TIME_HISTOGRAM_SQL,
    "lap_time_density": LAP_TIME_DENSITY_SQL,
    "lap_time_box_by_driver": LAP_TIME_BOX_BY_DRIVER_SQL,
    "degradation_box_by_compound": DEGRADATION_BOX_BY_COMPOUND_SQL,
    "stint_length_box_by_compound": STINT_LENGTH_BOX_BY_COMPOUND_SQL,
}
EXPLORE_LAPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"Table\", count(*) AS Rows FROM ({sql})" for name, sql in _EXPLORE_TABLES.items()
)
