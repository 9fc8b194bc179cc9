"""Expected results stated in SQL (DuckDB dialect) for the race jobs in ``pitlane.plans.race``."""

from pitlane.plans.laps_sql import IMPUTED_CTE

_J = "CASE WHEN json_valid(r.body) THEN r.body END"


def _num(path: str) -> str:
    return f"TRY_CAST(json_extract_string({_J}, '{path}') AS DOUBLE)"


# Latest stored reply per race, flattened; then the default record where it failed.
WEATHER_CTE = f"""reply AS (
  SELECT RaceId, arg_max(status, (requested_at, response_id)) AS status, arg_max(body, (requested_at, response_id)) AS body
  FROM weather_responses GROUP BY RaceId),
parsed AS (
  SELECT ra.RaceId, ra.circuit, c.circuit IS NOT NULL AS known, r.status,
    {_num('$.main.temp')} AS t, {_num('$.main.humidity')} AS h, {_num('$.wind.speed')} AS w,
    coalesce({_num('$.rain."1h"')}, 0.0) AS p, json_extract_string({_J}, '$.weather[0].main') AS cond,
    {_num('$.clouds.all')} AS cl, {_num('$.main.pressure')} AS pr
  FROM races ra LEFT JOIN reply r ON ra.RaceId = r.RaceId LEFT JOIN circuits c ON ra.circuit = c.circuit),
flag AS (
  SELECT *, coalesce(status = 200 AND t IS NOT NULL AND h IS NOT NULL AND w IS NOT NULL AND cond IS NOT NULL
    AND cl IS NOT NULL AND pr IS NOT NULL, FALSE) AS ok FROM parsed),
weather AS (
  SELECT RaceId, circuit,
    CASE WHEN NOT known THEN 20.0 WHEN ok THEN t ELSE 20.0 END AS temperature,
    CASE WHEN NOT known THEN 60.0 WHEN ok THEN h ELSE 60.0 END AS humidity,
    CASE WHEN NOT known THEN 10.0 WHEN ok THEN w ELSE 10.0 END AS wind_speed,
    CASE WHEN NOT known THEN 0.0 WHEN ok THEN p ELSE 0.0 END AS precipitation,
    CASE WHEN NOT known THEN NULL WHEN ok THEN cond ELSE 'Clear' END AS weather_condition,
    CASE WHEN NOT known THEN NULL WHEN ok THEN cl ELSE 0.0 END AS clouds,
    CASE WHEN NOT known THEN NULL WHEN ok THEN pr ELSE 1013.0 END AS pressure,
    (NOT known OR NOT ok) AS is_default
  FROM flag)"""

IMPACT_CTE = f"""{WEATHER_CTE},
impact AS (
  SELECT w.RaceId, coalesce(CASE WHEN isnan(c.weather_sensitivity) THEN NULL ELSE c.weather_sensitivity END, 1.0) AS Multiplier,
    (0.02::DOUBLE * greatest(10.0 - coalesce(temperature, 20.0), 0.0)
     + 0.015::DOUBLE * greatest(coalesce(temperature, 20.0) - 30.0, 0.0)
     + CASE WHEN coalesce(precipitation, 0.0) > 0 THEN least(10.0 * coalesce(precipitation, 0.0), 15.0) ELSE 0.0 END
     + 0.03::DOUBLE * coalesce(wind_speed, 0.0)
     + 0.01::DOUBLE * greatest(coalesce(humidity, 60.0) - 80.0, 0.0))
    * coalesce(CASE WHEN isnan(c.weather_sensitivity) THEN NULL ELSE c.weather_sensitivity END, 1.0) AS Impact
  FROM weather w LEFT JOIN circuits c ON w.circuit = c.circuit)"""

RACE_CIRCUIT_LOCATIONS_SQL = """
SELECT r.RaceId, r.circuit, c.lat, c.lon, c.circuit IS NOT NULL AS Known
FROM races r LEFT JOIN circuits c ON r.circuit = c.circuit
"""

RACE_WEATHER_SQL = f"WITH {WEATHER_CTE} SELECT * FROM weather"

OVERRIDE_WEATHER_SQL = f"""
WITH {WEATHER_CTE}
SELECT RaceId, circuit, 25.5 AS temperature, 45.0 AS humidity, 8.5 AS wind_speed, 0.0 AS precipitation,
  'Clear' AS weather_condition, clouds, pressure, FALSE AS is_default
FROM weather
"""

WEATHER_IMPACT_SQL = f"WITH {IMPACT_CTE} SELECT * FROM impact"

RACE_START_EPOCH_SQL = """
SELECT RaceId, race_date,
  CASE WHEN regexp_full_match(race_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
    THEN epoch(try_strptime(race_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']))::BIGINT END AS StartEpoch,
  CASE WHEN regexp_full_match(race_date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
    THEN try_strptime(race_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL ELSE FALSE END AS Parsed
FROM races
"""

# Cleaned laps (imputed, degradation rate, roster team, ratings) and the trimmed laps kept for pace.
KEPT_CTE = f"""{IMPUTED_CTE},
thr AS (SELECT RaceId, quantile_cont(LapTime, 0.95) AS q FROM imputed WHERE LapTime IS NOT NULL GROUP BY RaceId),
slopes AS (
  SELECT i.RaceId, Driver, Stint, coalesce(CASE WHEN isnan(regr_slope(LapTime, TyreLife)) THEN NULL
    ELSE regr_slope(LapTime, TyreLife) END, 0.0) AS rate
  FROM imputed i JOIN thr USING (RaceId)
  WHERE i.LapTime < thr.q AND PitInTime IS NULL AND Stint IS NOT NULL AND TyreLife IS NOT NULL
  GROUP BY i.RaceId, Driver, Stint HAVING count(*) >= 5),
comp AS (
  SELECT i.RaceId, i.Compound, avg(s.rate) AS rate
  FROM imputed i JOIN slopes s ON i.RaceId = s.RaceId AND i.Driver = s.Driver AND i.Stint = s.Stint
  WHERE i.Compound IS NOT NULL GROUP BY i.RaceId, i.Compound),
cleaned AS (
  SELECT i.* REPLACE (coalesce(d.Team, i.Team) AS Team),
    coalesce(s.rate, c.rate, 0.05) AS TireDegradationRate
  FROM imputed i
  LEFT JOIN slopes s ON i.RaceId = s.RaceId AND i.Driver = s.Driver AND i.Stint = s.Stint
  LEFT JOIN comp c ON i.RaceId = c.RaceId AND i.Compound = c.Compound
  LEFT JOIN (SELECT Driver, Team FROM drivers WHERE Team IS NOT NULL) d ON i.Driver = d.Driver),
rated AS (
  SELECT cl.*, tm.TeamPerformance::BIGINT AS TeamPerformance,
    coalesce(CASE WHEN isnan(dr.DriverPerformance) THEN NULL ELSE dr.DriverPerformance END, 10.0) AS DriverPerformance
  FROM cleaned cl LEFT JOIN teams tm ON cl.Team = tm.Team LEFT JOIN drivers dr ON cl.Driver = dr.Driver),
kept AS (SELECT rated.* FROM rated JOIN thr USING (RaceId) WHERE rated.LapTime < thr.q)"""

PACE_CTE = f"""{KEPT_CTE},
pace AS (
  SELECT RaceId, Driver, avg(LapTime) AS LapTime_mean, min(LapTime) AS LapTime_min, stddev_samp(LapTime) AS LapTime_std,
    count(LapTime) AS LapTime_count,
    min(Sector1Time) AS Sector1Time_min, avg(Sector1Time) AS Sector1Time_mean,
    min(Sector2Time) AS Sector2Time_min, avg(Sector2Time) AS Sector2Time_mean,
    min(Sector3Time) AS Sector3Time_min, avg(Sector3Time) AS Sector3Time_mean,
    avg(TireDegradationRate) AS TireDegradationRate_mean,
    arg_min(Team, LapNumber) FILTER (WHERE Team IS NOT NULL) AS Team_first,
    arg_min(TeamPerformance, LapNumber) FILTER (WHERE TeamPerformance IS NOT NULL) AS TeamPerformance_first,
    arg_min(DriverPerformance, LapNumber) FILTER (WHERE DriverPerformance IS NOT NULL) AS DriverPerformance_first
  FROM kept GROUP BY RaceId, Driver)"""

COMPONENTS_CTE = f"""{PACE_CTE}, {IMPACT_CTE},
nlaps AS (SELECT p.*, coalesce(ra.total_laps::DOUBLE, 58.0) AS N, coalesce(im.Impact, 0.0) AS Impact
          FROM pace p LEFT JOIN races ra ON p.RaceId = ra.RaceId LEFT JOIN impact im ON p.RaceId = im.RaceId),
terms AS (
  SELECT *, LapTime_mean * N AS BaseTime,
    coalesce(TireDegradationRate_mean, 0.05) * N * (N + 1) / 4 AS DegradationImpact,
    LapTime_std * N * 0.3::DOUBLE AS ConsistencyImpact,
    ((TeamPerformance_first - 1) * 2)::BIGINT AS TeamImpact,
    (DriverPerformance_first - 1.0) * 1.5::DOUBLE AS DriverImpact,
    Impact * N AS WeatherImpact
  FROM nlaps),
components AS (
  SELECT *, BaseTime + DegradationImpact + ConsistencyImpact + TeamImpact + DriverImpact + WeatherImpact
    AS TheoreticalRaceTime FROM terms),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY RaceId ORDER BY TheoreticalRaceTime ASC NULLS LAST, Driver)::BIGINT
      AS PredictedPosition,
    TheoreticalRaceTime - min(TheoreticalRaceTime) OVER (PARTITION BY RaceId) AS GapToLeader
  FROM components)"""

RACE_PACE_SQL = f"WITH {PACE_CTE} SELECT *, Team_first AS TeamName FROM pace"

THEORETICAL_BEST_LAP_SQL = f"""
WITH {PACE_CTE}
SELECT RaceId, Driver, coalesce(Sector1Time_min, 0.0) + coalesce(Sector2Time_min, 0.0) + coalesce(Sector3Time_min, 0.0)
  AS TheoreticalBestLap FROM pace
"""

RACE_TIME_COMPONENTS_SQL = f"""
WITH {COMPONENTS_CTE}
SELECT RaceId, Driver, BaseTime, WeatherImpact, DegradationImpact, ConsistencyImpact, TeamImpact, DriverImpact,
  TheoreticalRaceTime FROM components
"""

RACE_TABLE_SELECT = """SELECT RaceId, Driver, LapTime_mean, LapTime_std, LapTime_count,
  coalesce(Sector1Time_min, 0.0) + coalesce(Sector2Time_min, 0.0) + coalesce(Sector3Time_min, 0.0) AS TheoreticalBestLap,
  Team_first AS TeamName, BaseTime, WeatherImpact, DegradationImpact, ConsistencyImpact, TeamImpact, DriverImpact,
  TheoreticalRaceTime, PredictedPosition, GapToLeader FROM ranked"""

RACE_OUTCOME_PREDICTION_SQL = f"WITH {COMPONENTS_CTE}\n{RACE_TABLE_SELECT}"

RACE_PREDICTION_V1_SQL = f"""
WITH {IMPUTED_CTE},
d AS (SELECT RaceId, Driver, avg(LapTime) AS AvgLapTime, min(LapTime) AS BestLapTime,
        stddev_samp(LapTime) AS LapTimeConsistency, max(LapNumber) AS LapsCompleted
      FROM imputed GROUP BY RaceId, Driver HAVING count(LapTime) > 0),
t AS (SELECT *, AvgLapTime * max(LapsCompleted) OVER (PARTITION BY RaceId) AS TheoreticalRaceTime FROM d)
SELECT *, row_number() OVER (PARTITION BY RaceId ORDER BY TheoreticalRaceTime ASC NULLS LAST, Driver)::BIGINT
    AS PredictedPosition,
  TheoreticalRaceTime - min(TheoreticalRaceTime) OVER (PARTITION BY RaceId) AS GapToLeader
FROM t
"""

ANCHORED_RACE_TIMES_SQL = f"""
WITH {COMPONENTS_CTE},
res AS (SELECT DISTINCT RaceId, Driver, position, CASE WHEN isnan(gap) THEN NULL ELSE gap END AS gap FROM race_results),
anchor AS (SELECT RaceId, min(Driver) AS a FROM res WHERE position = 1 GROUP BY RaceId),
base AS (SELECT c.RaceId, c.BaseTime AS ab FROM components c JOIN anchor an ON c.RaceId = an.RaceId AND c.Driver = an.a),
gaps AS (SELECT RaceId, Driver, min(gap) AS g FROM res WHERE gap IS NOT NULL GROUP BY RaceId, Driver),
j AS (SELECT c.RaceId, c.Driver, c.TheoreticalRaceTime, (b.ab IS NOT NULL AND g.g IS NOT NULL) AS Anchored,
        CASE WHEN b.ab IS NOT NULL AND g.g IS NOT NULL THEN b.ab + g.g ELSE c.TheoreticalRaceTime END AS AnchoredTime
      FROM components c LEFT JOIN base b ON c.RaceId = b.RaceId
      LEFT JOIN gaps g ON c.RaceId = g.RaceId AND c.Driver = g.Driver)
SELECT RaceId, Driver, TheoreticalRaceTime, AnchoredTime, Anchored,
  row_number() OVER (PARTITION BY RaceId ORDER BY AnchoredTime ASC NULLS LAST, Driver)::BIGINT AS PredictedPosition,
  AnchoredTime - min(AnchoredTime) OVER (PARTITION BY RaceId) AS GapToLeader
FROM j
"""

RACE_LEADERBOARD_SQL = f"""
WITH {COMPONENTS_CTE}, tbl AS ({RACE_TABLE_SELECT})
SELECT t.RaceId, t.PredictedPosition, t.Driver, t.TeamName, t.TheoreticalRaceTime, t.GapToLeader,
  coalesce(tm.colour, 'lightgray') AS colour,
  CASE WHEN t.GapToLeader IS NULL THEN 'P' || t.PredictedPosition
       WHEN t.GapToLeader <= 0 THEN 'P' || t.PredictedPosition || ' (Leader)'
       ELSE 'P' || t.PredictedPosition || ' (+' || printf('%.1f', round(t.GapToLeader::DECIMAL(38, 9), 1)) || 's)' END AS Label
FROM tbl t LEFT JOIN teams tm ON t.TeamName = tm.Team
WHERE t.PredictedPosition <= 10
"""

_COMPARISON = f"""{COMPONENTS_CTE},
actual AS (SELECT RaceId, Driver, min(position)::INTEGER AS ActualPosition FROM race_results
           WHERE position IS NOT NULL GROUP BY RaceId, Driver),
comparison AS (
  SELECT a.RaceId, a.Driver, a.ActualPosition, r.PredictedPosition,
    coalesce(r.PredictedPosition = a.ActualPosition, FALSE) AS Match
  FROM actual a LEFT JOIN ranked r ON a.RaceId = r.RaceId AND a.Driver = r.Driver)"""

POSITION_COMPARISON_SQL = f"WITH {_COMPARISON} SELECT * FROM comparison"

POSITION_ACCURACY_SQL = f"""
WITH {_COMPARISON}
SELECT RaceId, count(*) AS Compared, count(*) FILTER (WHERE Match) AS Matches,
  100.0 * count(*) FILTER (WHERE Match) / count(*) AS AccuracyPct
FROM comparison GROUP BY RaceId
"""

TEAM_RECENT_FORM_SQL = """
WITH numbered AS (SELECT RaceId, row_number() OVER (ORDER BY season, round, RaceId) AS n FROM races),
best AS (
  SELECT d.Team, r.n, min(p.position) AS position
  FROM race_results p JOIN numbered r USING (RaceId) JOIN drivers d USING (Driver)
  WHERE p.position IS NOT NULL AND d.Team IS NOT NULL GROUP BY ALL),
earlier AS (
  SELECT r.RaceId, b.Team, b.position, b.n, row_number() OVER (PARTITION BY r.RaceId, b.Team ORDER BY b.n DESC) AS back
  FROM numbered r JOIN best b ON b.n < r.n)
SELECT RaceId, Team, list(position ORDER BY n DESC) AS last_5_races, avg(position) AS TeamRecentPerformance
FROM earlier WHERE back <= 5 GROUP BY RaceId, Team
"""
