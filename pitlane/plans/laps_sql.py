"""Expected results stated in SQL (DuckDB dialect) for the lap-level jobs.

Each constant states, over the raw tables registered as views under their own
names, what the matching job in ``pitlane.plans.laps`` returns.  The tests
compare the two on real tables.
"""

from pitlane.schema import (
    BOOLEAN_FIELDS,
    DOUBLE_FIELDS,
    LAP_FIELDS,
    MEDIAN_FIELDS,
    MODE_FIELDS,
    STRING_FIELDS,
    TEXT_NUMBER_FIELDS,
)


def _typed(name: str) -> str:
    if name in TEXT_NUMBER_FIELDS:
        return f"CASE WHEN isnan(TRY_CAST({name} AS DOUBLE)) THEN NULL ELSE TRY_CAST({name} AS DOUBLE) END AS {name}"
    if name in DOUBLE_FIELDS:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}"
    if name in STRING_FIELDS:
        return f"nullif({name}, '') AS {name}"
    if name in BOOLEAN_FIELDS:
        return name
    return (
        f"try_strptime({name}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS {name}"
    )


TYPED_SELECT = "RaceId, " + ", ".join(_typed(f) for f in LAP_FIELDS)

# Typed laps of every stored document, copies included.
STORE_CTE = f"store AS (SELECT {TYPED_SELECT} FROM lap_documents)"
# Distinct typed laps: the copy with the smallest doc_id per (RaceId, Driver, LapNumber).
LAPS_CTE = f"""kept_docs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY RaceId, Driver, LapNumber ORDER BY doc_id) AS rn
    FROM lap_documents) WHERE rn = 1),
laps AS (SELECT {TYPED_SELECT} FROM kept_docs)"""

_fill_aggs = ",\n    ".join(
    [f"quantile_cont({c}, 0.5) AS m_{c}" for c in MEDIAN_FIELDS]
)
_mode_ctes = ",\n".join(
    f"""mode_{c} AS (
  SELECT RaceId, arg_min({c}, (-cnt, {c})) AS v FROM (
    SELECT RaceId, {c}, count(*) AS cnt FROM laps WHERE {c} IS NOT NULL GROUP BY RaceId, {c})
  GROUP BY RaceId)"""
    for c in MODE_FIELDS
)


def _imputed_col(c: str) -> str:
    if c in MEDIAN_FIELDS:
        return f"coalesce(l.{c}, f.m_{c}) AS {c}"
    if c in MODE_FIELDS:
        return f"coalesce(l.{c}, mode_{c}.v, 'Unknown') AS {c}"
    return f"l.{c}"


# Distinct laps with race medians (numbers) and most frequent values (text) filled in.
IMPUTED_CTE = f"""{LAPS_CTE},
fills AS (SELECT RaceId,
    {_fill_aggs}
  FROM laps GROUP BY RaceId),
{_mode_ctes},
imputed AS (
  SELECT l.RaceId, {", ".join(_imputed_col(c) for c in LAP_FIELDS)}
  FROM laps l LEFT JOIN fills f USING (RaceId)
  {" ".join(f"LEFT JOIN mode_{c} ON mode_{c}.RaceId = l.RaceId" for c in MODE_FIELDS)})"""

DEDUPE_LAPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY RaceId, Driver, LapNumber ORDER BY doc_id) AS rn
  FROM lap_documents)
WHERE rn = 1
"""

LOAD_LAP_STORE_SQL = f"SELECT {TYPED_SELECT} FROM lap_documents"

IMPUTE_RACE_MEDIANS_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"

LAP_SECTOR_FEATURES_SQL = f"""
WITH {LAPS_CTE},
s AS (
  SELECT RaceId, Driver, LapNumber, LapTime, Sector1Time AS a, Sector2Time AS b, Sector3Time AS c,
    (CASE WHEN Sector1Time IS NULL THEN 0 ELSE 1 END + CASE WHEN Sector2Time IS NULL THEN 0 ELSE 1 END
     + CASE WHEN Sector3Time IS NULL THEN 0 ELSE 1 END)::DOUBLE AS n
  FROM laps),
m AS (SELECT *, (coalesce(a, 0.0) + coalesce(b, 0.0) + coalesce(c, 0.0)) / n AS mean FROM s)
SELECT RaceId, Driver, LapNumber,
  CASE WHEN LapTime = 0 THEN NULL ELSE a / LapTime END AS Sector1Ratio,
  CASE WHEN LapTime = 0 THEN NULL ELSE b / LapTime END AS Sector2Ratio,
  CASE WHEN LapTime = 0 THEN NULL ELSE c / LapTime END AS Sector3Ratio,
  CASE WHEN n >= 2 THEN sqrt((coalesce((a - mean) * (a - mean), 0.0) + coalesce((b - mean) * (b - mean), 0.0)
    + coalesce((c - mean) * (c - mean), 0.0)) / (n - 1)) END AS SectorConsistency
FROM m
"""

STINT_FEATURES_SQL = f"""
WITH {LAPS_CTE},
st AS (SELECT RaceId, Driver, Stint, count(*) AS StintLaps, avg(LapTime) AS StintAvgLapTime,
         stddev_samp(LapTime) AS StintLapTimeStd, min(LapTime) AS StintBestLap
       FROM laps WHERE Stint IS NOT NULL GROUP BY RaceId, Driver, Stint)
SELECT l.RaceId, l.Driver, l.LapNumber, l.Stint, st.StintLaps, st.StintAvgLapTime, st.StintLapTimeStd, st.StintBestLap
FROM laps l LEFT JOIN st ON l.RaceId = st.RaceId AND l.Driver = st.Driver AND l.Stint = st.Stint
"""

ASSIGN_TEAM_SQL = f"""
WITH {LAPS_CTE}
SELECT l.RaceId, l.Driver, l.LapNumber, coalesce(d.Team, l.Team) AS Team
FROM laps l LEFT JOIN (SELECT Driver, Team FROM drivers WHERE Team IS NOT NULL) d ON l.Driver = d.Driver
"""

LAP_RATINGS_SQL = f"""
WITH {LAPS_CTE},
t AS (SELECT l.RaceId, l.Driver, l.LapNumber, coalesce(d.Team, l.Team) AS Team
      FROM laps l LEFT JOIN (SELECT Driver, Team FROM drivers WHERE Team IS NOT NULL) d ON l.Driver = d.Driver)
SELECT t.RaceId, t.Driver, t.LapNumber, t.Team, tm.TeamPerformance::BIGINT AS TeamPerformance,
  coalesce(CASE WHEN isnan(d.DriverPerformance) THEN NULL ELSE d.DriverPerformance END, 10.0) AS DriverPerformance
FROM t LEFT JOIN teams tm ON t.Team = tm.Team LEFT JOIN drivers d ON t.Driver = d.Driver
"""

_THRESHOLD = "thr AS (SELECT RaceId, quantile_cont(LapTime, 0.95) AS q FROM {src} WHERE LapTime IS NOT NULL GROUP BY RaceId)"

TRIM_SLOW_LAPS_SQL = f"""
WITH {LAPS_CTE}, {_THRESHOLD.format(src="laps")}
SELECT laps.* FROM laps JOIN thr USING (RaceId) WHERE laps.LapTime < thr.q
"""

DEGRADATION_LAPS_SQL = f"""
WITH {LAPS_CTE}, {_THRESHOLD.format(src="laps")}
SELECT laps.* FROM laps JOIN thr USING (RaceId) WHERE laps.LapTime < thr.q AND laps.PitInTime IS NULL
"""

STINT_SUMMARY_SQL = f"""
WITH {LAPS_CTE}
SELECT RaceId, Driver, Stint, Compound, min(LapNumber) AS LapNumber_min, max(LapNumber) AS LapNumber_max,
  count(LapNumber) AS LapNumber_count, avg(LapTime) AS LapTime_mean, min(LapTime) AS LapTime_min,
  max(LapTime) AS LapTime_max, max(LapNumber) - min(LapNumber) + 1 AS StintLength,
  max(LapTime) - min(LapTime) AS LapTimeDegradation
FROM laps WHERE Stint IS NOT NULL AND Compound IS NOT NULL
GROUP BY RaceId, Driver, Stint, Compound
"""

STINT_ENDPOINT_DEGRADATION_SQL = f"""
WITH {LAPS_CTE},
g AS (SELECT RaceId, Driver, Stint, Compound, count(*) AS StintLength,
        arg_min(LapTime, LapNumber) AS FirstLapTime, arg_max(LapTime, LapNumber) AS LastLapTime
      FROM laps WHERE Stint IS NOT NULL AND Compound IS NOT NULL AND LapTime IS NOT NULL
      GROUP BY RaceId, Driver, Stint, Compound)
SELECT *, LastLapTime - FirstLapTime AS TimeDegradation, (LastLapTime - FirstLapTime) / StintLength AS DegradationPerLap
FROM g
"""

_SLOPES = """slopes AS (
  SELECT {src}.RaceId, Driver, Stint, count(*) AS Laps,
    coalesce(CASE WHEN isnan(regr_slope(LapTime, TyreLife)) THEN NULL ELSE regr_slope(LapTime, TyreLife) END, 0.0)
      AS TireDegradationRate
  FROM {src} JOIN thr USING (RaceId)
  WHERE {src}.LapTime < thr.q AND PitInTime IS NULL AND Stint IS NOT NULL AND TyreLife IS NOT NULL
  GROUP BY {src}.RaceId, Driver, Stint HAVING count(*) >= 5)"""

STINT_DEGRADATION_SLOPE_SQL = f"""
WITH {LAPS_CTE}, {_THRESHOLD.format(src="laps")}, {_SLOPES.format(src="laps")}
SELECT * FROM slopes
"""

COMPOUND_DEGRADATION_SQL = f"""
WITH {LAPS_CTE}, {_THRESHOLD.format(src="laps")}, {_SLOPES.format(src="laps")}
SELECT l.RaceId, l.Compound, count(*) AS Laps, count(DISTINCT (l.Driver, l.Stint)) AS Stints,
  avg(s.TireDegradationRate) AS LapWeightedRate
FROM laps l JOIN slopes s ON l.RaceId = s.RaceId AND l.Driver = s.Driver AND l.Stint = s.Stint
WHERE l.Compound IS NOT NULL
GROUP BY l.RaceId, l.Compound
"""

LAP_DEGRADATION_RATE_SQL = f"""
WITH {IMPUTED_CTE}, {_THRESHOLD.format(src="imputed")}, {_SLOPES.format(src="imputed")},
comp AS (
  SELECT i.RaceId, i.Compound, avg(s.TireDegradationRate) AS rate
  FROM imputed i JOIN slopes s ON i.RaceId = s.RaceId AND i.Driver = s.Driver AND i.Stint = s.Stint
  WHERE i.Compound IS NOT NULL GROUP BY i.RaceId, i.Compound)
SELECT i.RaceId, i.Driver, i.LapNumber, coalesce(s.TireDegradationRate, c.rate, 0.05) AS TireDegradationRate
FROM imputed i
LEFT JOIN slopes s ON i.RaceId = s.RaceId AND i.Driver = s.Driver AND i.Stint = s.Stint
LEFT JOIN comp c ON i.RaceId = c.RaceId AND i.Compound = c.Compound
"""

_STOPS = """stops AS (
  SELECT i.RaceId, i.Driver, i.LapNumber AS InLap, i.PitInTime, o.PitOutTime, o.PitOutTime - i.PitInTime AS PitStopDuration
  FROM laps i JOIN laps o ON i.RaceId = o.RaceId AND i.Driver = o.Driver AND o.LapNumber = i.LapNumber + 1
  WHERE i.PitInTime IS NOT NULL AND o.PitOutTime IS NOT NULL)"""

PAIRED_PIT_STOPS_SQL = f"WITH {LAPS_CTE}, {_STOPS} SELECT * FROM stops"

PIT_STOP_SUMMARY_SQL = f"""
WITH {LAPS_CTE}, {_STOPS}
SELECT RaceId, Driver, avg(PitStopDuration) AS AvgPitStopTime, min(PitStopDuration) AS BestPitStopTime,
  count(*) AS PitStopCount
FROM stops GROUP BY RaceId, Driver
"""

PIT_STOP_SUMMARY_COMPAT_SQL = f"""
WITH {STORE_CTE},
m AS (SELECT RaceId, quantile_cont(PitOutTime, 0.5) AS mo, quantile_cont(PitInTime, 0.5) AS mi FROM store GROUP BY RaceId),
f AS (SELECT s.RaceId, s.Driver, coalesce(s.PitOutTime, m.mo) - coalesce(s.PitInTime, m.mi) AS d
      FROM store s JOIN m USING (RaceId)
      WHERE coalesce(s.PitOutTime, m.mo) IS NOT NULL AND coalesce(s.PitInTime, m.mi) IS NOT NULL)
SELECT RaceId, Driver, avg(d) AS AvgPitStopTime, min(d) AS BestPitStopTime, count(*) AS PitStopCount
FROM f GROUP BY RaceId, Driver
"""

NORMALIZE_SESSION_TIMES_SQL = f"""
WITH {LAPS_CTE}
SELECT RaceId, Driver, LapNumber,
  CASE WHEN regexp_full_match(Time, '(\\d+) days (\\d{{2}}):(\\d{{2}}):(\\d{{2}}(\\.\\d+)?)') THEN
    regexp_extract(Time, '^(\\d+) days', 1)::DOUBLE * 86400
    + regexp_extract(Time, ' (\\d{{2}}):', 1)::DOUBLE * 3600
    + regexp_extract(Time, ':(\\d{{2}}):', 1)::DOUBLE * 60
    + regexp_extract(Time, ':(\\d{{2}}(\\.\\d+)?)$', 1)::DOUBLE END AS TimeSeconds,
  LapStartDate AS LapStartTs,
  LapStartTime + LapTime AS LapEndSeconds
FROM laps
"""

LAP_SPEEDS_SQL = f"""WITH {LAPS_CTE},
measured AS (
  SELECT RaceId, Driver, LapNumber, max(Distance) AS Distance FROM lap_distances WHERE NOT isnan(Distance) GROUP BY ALL)
SELECT l.RaceId, l.Driver, l.LapNumber, m.Distance, m.Distance / nullif(l.LapTime, 0) AS AvgSpeed
FROM laps l LEFT JOIN measured m ON l.RaceId = m.RaceId AND l.Driver = m.Driver AND l.LapNumber = m.LapNumber
"""

_J = "CASE WHEN json_valid(body) THEN body END"


def _reading(path: str) -> str:
    return f"TRY_CAST(json_extract_string({_J}, '{path}') AS DOUBLE)"


LAP_WEATHER_SQL = f"""WITH {LAPS_CTE},
replies AS (
  SELECT races.circuit, requested_at::TIMESTAMP AS at, response_id, {_reading('$.main.temp')} AS temperature,
    {_reading('$.main.humidity')} AS humidity, {_reading('$.wind.speed')} AS wind_speed,
    coalesce({_reading('$.rain."1h"')}, 0.0) AS precipitation, json_extract_string({_J}, '$.weather[0].main') AS weather_condition,
    {_reading('$.clouds.all')} AS clouds, {_reading('$.main.pressure')} AS pressure
  FROM weather_responses JOIN races USING (RaceId) WHERE status = 200),
usable AS (
  SELECT * FROM replies WHERE temperature + humidity + wind_speed + clouds + pressure IS NOT NULL AND weather_condition IS NOT NULL),
found AS (
  SELECT l.RaceId, l.Driver, l.LapNumber, arg_max(u, (u.at, u.response_id)) AS u
  FROM laps l LEFT JOIN races r ON r.RaceId = l.RaceId
  LEFT JOIN usable u ON u.circuit = r.circuit AND u.at <= l.LapStartDate AND u.at >= l.LapStartDate - INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT RaceId, Driver, LapNumber, u.response_id AS response_id, coalesce(u.temperature, 20.0) AS temperature,
  coalesce(u.humidity, 60.0) AS humidity, coalesce(u.wind_speed, 10.0) AS wind_speed, coalesce(u.precipitation, 0.0) AS precipitation,
  coalesce(u.weather_condition, 'Clear') AS weather_condition, coalesce(u.clouds, 0.0) AS clouds, coalesce(u.pressure, 1013.0) AS pressure
FROM found"""

TRACK_BATTLES_SQL = f"""WITH times AS ({NORMALIZE_SESSION_TIMES_SQL}),
close AS (
  SELECT a.RaceId, a.LapNumber, a.Driver AS DriverA, b.Driver AS DriverB,
    round(abs(a.TimeSeconds - b.TimeSeconds), 3) AS gap, sign(b.TimeSeconds - a.TimeSeconds) AS ahead
  FROM times a JOIN times b ON a.RaceId = b.RaceId AND a.LapNumber = b.LapNumber AND a.Driver < b.Driver
  WHERE round(abs(a.TimeSeconds - b.TimeSeconds), 3) <= 1),
linked AS (
  SELECT *, coalesce(LapNumber - lag(LapNumber) OVER pair = 1, false) AS follows, lag(ahead) OVER pair AS before
  FROM close WINDOW pair AS (PARTITION BY RaceId, DriverA, DriverB ORDER BY LapNumber)),
runs AS (
  SELECT *, count(*) FILTER (NOT follows) OVER (PARTITION BY RaceId, DriverA, DriverB ORDER BY LapNumber) AS run FROM linked)
SELECT RaceId, DriverA, DriverB, min(LapNumber) AS FirstLap, max(LapNumber) AS LastLap, count(*) AS Laps, min(gap) AS MinGap,
  count(*) FILTER (follows AND ahead * before = -1) AS Swaps
FROM runs GROUP BY RaceId, DriverA, DriverB, run HAVING count(*) >= 3"""
