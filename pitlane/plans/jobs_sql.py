"""Expected results stated in SQL (DuckDB dialect) for the cleaning jobs in ``pitlane.plans.jobs``."""

from pitlane.plans.laps_sql import IMPUTED_CTE, LAPS_CTE, TYPED_SELECT, _imputed_col
from pitlane.plans.race_sql import _COMPARISON, COMPONENTS_CTE, IMPACT_CTE, KEPT_CTE, PACE_CTE, WEATHER_CTE
from pitlane.plans.topic_sql import _FIRST_COPIES
from pitlane.schema import LAP_FIELDS, MEDIAN_FIELDS, MODE_FIELDS, PIT_FIELDS


def _sector_cols(src: str, spread: bool = True) -> str:
    ratios = ", ".join(
        f"CASE WHEN {src}.LapTime = 0 THEN NULL ELSE {src}.Sector{i}Time / {src}.LapTime END AS Sector{i}Ratio"
        for i in (1, 2, 3)
    )
    if not spread:
        return ratios
    n = " + ".join(f"CASE WHEN {src}.Sector{i}Time IS NULL THEN 0 ELSE 1 END" for i in (1, 2, 3))
    total = " + ".join(f"coalesce({src}.Sector{i}Time, 0.0)" for i in (1, 2, 3))
    mean = f"(({total}) / ({n})::DOUBLE)"
    sq = " + ".join(f"coalesce(({src}.Sector{i}Time - {mean}) * ({src}.Sector{i}Time - {mean}), 0.0)" for i in (1, 2, 3))
    return f"{ratios}, CASE WHEN ({n}) >= 2 THEN sqrt(({sq}) / (({n}) - 1)) END AS SectorConsistency"


def _with_stints(src: str, spread: bool = True, full_stats: bool = True) -> str:
    stats = "count(*) AS StintLaps"
    picked = "st.StintLaps"
    if full_stats:
        stats += ", avg(LapTime) AS StintAvgLapTime, stddev_samp(LapTime) AS StintLapTimeStd, min(LapTime) AS StintBestLap"
        picked += ", st.StintAvgLapTime, st.StintLapTimeStd, st.StintBestLap"
    return f"""st AS (SELECT RaceId, Driver, Stint, {stats} FROM {src} WHERE Stint IS NOT NULL GROUP BY RaceId, Driver, Stint)
SELECT {src}.*, {_sector_cols(src, spread)}, {picked}
FROM {src} LEFT JOIN st ON {src}.RaceId = st.RaceId AND {src}.Driver = st.Driver AND {src}.Stint = st.Stint"""


CLEAN_LAPS_SQL = f"WITH {KEPT_CTE},\n{_with_stints('rated')}"

CLEAN_LAPS_V1_SQL = f"WITH {IMPUTED_CTE},\n{_with_stints('imputed', spread=False, full_stats=False)}"

# Legacy definitions: every stored copy, pit times median-filled too, rates starting at 0.
_LEGACY_MEDIANS = [*MEDIAN_FIELDS, *PIT_FIELDS]
_legacy_fills = ",\n    ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in _LEGACY_MEDIANS)
_legacy_modes = ",\n".join(
    f"""mode_{c} AS (
  SELECT RaceId, arg_min({c}, (-cnt, {c})) AS v FROM (
    SELECT RaceId, {c}, count(*) AS cnt FROM laps WHERE {c} IS NOT NULL GROUP BY RaceId, {c})
  GROUP BY RaceId)"""
    for c in MODE_FIELDS
)


def _legacy_col(c: str) -> str:
    if c in PIT_FIELDS:
        return f"coalesce(l.{c}, f.m_{c}) AS {c}"
    return _imputed_col(c)


_LEGACY_IMPUTED = f"""laps AS (SELECT {{typed}} FROM lap_documents),
fills AS (SELECT RaceId,
    {_legacy_fills}
  FROM laps GROUP BY RaceId),
{_legacy_modes},
imputed AS (
  SELECT l.RaceId, {", ".join(_legacy_col(c) for c in LAP_FIELDS)}
  FROM laps l LEFT JOIN fills f USING (RaceId)
  {" ".join(f"LEFT JOIN mode_{c} ON mode_{c}.RaceId = l.RaceId" for c in MODE_FIELDS)})"""


def _legacy_cte() -> str:
    rest = KEPT_CTE[KEPT_CTE.index("thr AS ("):]
    rest = rest.replace("coalesce(s.rate, c.rate, 0.05) AS TireDegradationRate", "coalesce(s.rate, 0.0) AS TireDegradationRate")
    return _LEGACY_IMPUTED.replace("{typed}", TYPED_SELECT) + ",\n" + rest


CLEAN_LAPS_COMPAT_SQL = f"WITH {_legacy_cte()},\n{_with_stints('rated')}"


def _legacy_race_sql() -> str:
    pace = PACE_CTE[PACE_CTE.index("pace AS ("):]
    weather = WEATHER_CTE + """,
forced AS (
  SELECT RaceId, circuit, 25.5 AS temperature, 45.0 AS humidity, 8.5 AS wind_speed, 0.0 AS precipitation,
    'Clear' AS weather_condition, clouds, pressure, FALSE AS is_default
  FROM weather)"""
    impact = IMPACT_CTE[IMPACT_CTE.index("impact AS ("):].replace("FROM weather w", "FROM forced w")
    components = COMPONENTS_CTE[COMPONENTS_CTE.index("nlaps AS ("):COMPONENTS_CTE.index(",\nranked AS (")]
    return f"""WITH {_legacy_cte()},
{pace}, {weather},
{impact},
{components},
res AS (SELECT DISTINCT RaceId, Driver, position, CASE WHEN isnan(gap) THEN NULL ELSE gap END AS gap FROM race_results),
anchor AS (SELECT RaceId, min(Driver) AS a FROM res WHERE position = 1 GROUP BY RaceId),
base AS (SELECT c.RaceId, c.BaseTime AS ab FROM components c JOIN anchor an ON c.RaceId = an.RaceId AND c.Driver = an.a),
gaps AS (SELECT RaceId, Driver, min(gap) AS g FROM res WHERE gap IS NOT NULL GROUP BY RaceId, Driver),
j AS (SELECT c.*, (b.ab IS NOT NULL AND g.g IS NOT NULL) AS Anchored,
        CASE WHEN b.ab IS NOT NULL AND g.g IS NOT NULL THEN b.ab + g.g ELSE c.TheoreticalRaceTime END AS AnchoredTime
      FROM components c LEFT JOIN base b ON c.RaceId = b.RaceId
      LEFT JOIN gaps g ON c.RaceId = g.RaceId AND c.Driver = g.Driver)
SELECT RaceId, Driver, LapTime_mean, LapTime_std, LapTime_count,
  coalesce(Sector1Time_min, 0.0) + coalesce(Sector2Time_min, 0.0) + coalesce(Sector3Time_min, 0.0) AS TheoreticalBestLap,
  Team_first AS TeamName, BaseTime, WeatherImpact, DegradationImpact, ConsistencyImpact, TeamImpact, DriverImpact,
  TheoreticalRaceTime, AnchoredTime, Anchored,
  row_number() OVER (PARTITION BY RaceId ORDER BY AnchoredTime ASC NULLS LAST, Driver)::BIGINT AS PredictedPosition,
  AnchoredTime - min(AnchoredTime) OVER (PARTITION BY RaceId) AS GapToLeader
FROM j"""


RACE_PREDICTION_COMPAT_SQL = _legacy_race_sql()

# Distinct laps from the topic in place of those from the store.
_TOPIC_LAPS = f"""{_FIRST_COPIES.replace("ranked AS (", "sent_laps AS (")},
laps AS (SELECT * EXCLUDE (rn, "partition", "offset") FROM sent_laps WHERE rn = 1)"""

TOPIC_RACE_ANALYSIS_SQL = f"""WITH {_COMPARISON.replace(LAPS_CTE, _TOPIC_LAPS)},
scored AS (SELECT RaceId, count(*) AS Compared, count_if(Match) AS Matches FROM comparison GROUP BY RaceId),
stints AS (SELECT DISTINCT RaceId, Driver, Stint, Compound FROM laps WHERE Stint IS NOT NULL AND Compound IS NOT NULL),
stops AS (
  SELECT i.RaceId FROM laps i JOIN laps o ON o.RaceId = i.RaceId AND o.Driver = i.Driver AND o.LapNumber = i.LapNumber + 1
  WHERE i.PitInTime IS NOT NULL AND o.PitOutTime IS NOT NULL)
SELECT l.RaceId, count(*) AS Laps, count(DISTINCT Driver) AS Drivers,
  (SELECT count(*) FROM stints s WHERE s.RaceId = l.RaceId) AS Stints,
  (SELECT count(*) FROM stops s WHERE s.RaceId = l.RaceId) AS PitStops,
  (SELECT any_value(r.Driver) FROM ranked r WHERE r.RaceId = l.RaceId AND r.PredictedPosition = 1) AS PredictedWinner,
  coalesce(any_value(s.Compared), 0) AS Compared, coalesce(any_value(s.Matches), 0) AS Matches,
  100.0 * any_value(s.Matches) / any_value(s.Compared) AS AccuracyPct
FROM laps l LEFT JOIN scored s ON s.RaceId = l.RaceId GROUP BY l.RaceId"""
