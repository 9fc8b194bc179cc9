"""Expected results stated in SQL (DuckDB dialect) for the jobs in ``pitlane.plans.seasons``."""

from pitlane.plans.laps_sql import IMPUTED_CTE, LAPS_CTE

PACE_SUBTOTALS_SQL = f"""WITH {IMPUTED_CTE},
thr AS (SELECT RaceId, quantile_cont(LapTime, 0.95) AS q FROM imputed GROUP BY RaceId),
kept AS (
  SELECT i.RaceId, r.season, coalesce(d.Team, i.Team) AS Team, i.Compound, i.LapTime,
    i.LapTime / median(i.LapTime) OVER (PARTITION BY i.RaceId) AS relative
  FROM imputed i JOIN thr ON thr.RaceId = i.RaceId AND i.LapTime < thr.q
  LEFT JOIN races r ON r.RaceId = i.RaceId LEFT JOIN drivers d ON d.Driver = i.Driver)
SELECT concat_ws(',', CASE WHEN grouping(season) = 0 THEN 'season' END, CASE WHEN grouping(Team) = 0 THEN 'Team' END,
    CASE WHEN grouping(Compound) = 0 THEN 'Compound' END) AS GroupedBy,
  season, Team, Compound, count(*) AS Laps, count(DISTINCT RaceId) AS Races, avg(LapTime) AS AvgLapTime,
  avg(relative) AS AvgRelativePace
FROM kept GROUP BY CUBE (season, Team, Compound) HAVING count(*) > 0"""

TYRE_LIFE_CURVE_SQL = f"""WITH {LAPS_CTE},
known AS (
  SELECT * FROM laps WHERE Stint IS NOT NULL AND TyreLife IS NOT NULL
    AND Compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')),
common AS (
  SELECT RaceId, Driver, Stint, arg_min(Compound, (-n, Compound)) AS Compound
  FROM (SELECT RaceId, Driver, Stint, Compound, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL),
stints AS (
  SELECT k.RaceId, k.Driver, k.Stint, c.Compound, min(TyreLife) AS a, max(TyreLife) AS b,
    EXISTS (SELECT 1 FROM laps l WHERE l.RaceId = k.RaceId AND l.Driver = k.Driver AND l.Stint > k.Stint) AS changed
  FROM known k JOIN common c USING (RaceId, Driver, Stint) GROUP BY ALL),
ages AS (SELECT DISTINCT Compound, b AS TyreLife FROM stints WHERE changed),
counted AS (
  SELECT g.Compound, g.TyreLife, count(*) AS AtRisk, count(*) FILTER (changed AND b = g.TyreLife) AS Changed
  FROM ages g JOIN stints s ON s.Compound = g.Compound AND s.a <= g.TyreLife AND s.b >= g.TyreLife GROUP BY ALL)
SELECT *, product(1 - Changed / AtRisk) OVER (PARTITION BY Compound ORDER BY TyreLife) AS Survival FROM counted"""
