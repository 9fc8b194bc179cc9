"""Expected results stated in SQL (DuckDB dialect) for the topic jobs in ``pitlane.plans.topic``."""

from pitlane.schema import BOOLEAN_FIELDS, DOUBLE_FIELDS, LAP_FIELDS, STRING_FIELDS


def _decoded(name: str) -> str:
    path = f"'$.\"{name}\"'"
    kind = f"json_type(j, {path})"
    text = f"json_extract_string(j, {path})"
    if name in DOUBLE_FIELDS:
        value = (
            f"CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, {path})::DOUBLE "
            f"WHEN {kind} = 'VARCHAR' THEN TRY_CAST({text} AS DOUBLE) END"
        )
        return f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END AS {name}"
    if name in BOOLEAN_FIELDS:
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN json_extract(j, {path})::BOOLEAN END AS {name}"
    if name in STRING_FIELDS:
        return f"nullif({text}, '') AS {name}"
    return f"try_strptime({text}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS {name}"


# Messages whose value is UTF-8 text holding one JSON object, parsed once.
_OBJECTS = """texts AS (SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS t FROM lap_messages),
objects AS (SELECT "partition", "offset", t::JSON AS j FROM texts
            WHERE t IS NOT NULL AND json_valid(t) AND ltrim(t) LIKE '{%')"""

_DECODE_SELECT = (
    "SELECT \"partition\", \"offset\", "
    "CASE WHEN json_type(j, '$.RaceId') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.RaceId')::BIGINT "
    "WHEN json_type(j, '$.RaceId') = 'DOUBLE' AND json_extract(j, '$.RaceId')::DOUBLE = floor(json_extract(j, '$.RaceId')::DOUBLE) "
    "THEN json_extract(j, '$.RaceId')::DOUBLE::BIGINT END AS RaceId, "
    + ", ".join(_decoded(f) for f in LAP_FIELDS)
)

DECODE_LAP_MESSAGES_SQL = f"WITH {_OBJECTS}\n{_DECODE_SELECT} FROM objects"

READ_TOPIC_BATCH_SQL = f"""WITH first_messages AS (
  SELECT * FROM lap_messages ORDER BY "offset", "partition" LIMIT 1000),
texts AS (SELECT "partition", "offset", try(decode(value)) AS t FROM first_messages),
objects AS (SELECT "partition", "offset", t::JSON AS j FROM texts
            WHERE t IS NOT NULL AND json_valid(t) AND ltrim(t) LIKE '{{%')
{_DECODE_SELECT} FROM objects"""

REJECT_MALFORMED_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", value,
  CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_json' END AS reason
FROM (SELECT *, try(decode(value)) AS t FROM lap_messages)
WHERE value IS NULL OR t IS NULL OR NOT json_valid(t) OR NOT (ltrim(t) LIKE '{%')
"""

# Each lap once: the copy with the smallest (offset, partition), over decodable messages with a full key.
_FIRST_COPIES = f"""{_OBJECTS},
decoded AS ({_DECODE_SELECT} FROM objects),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY RaceId, Driver, LapNumber ORDER BY "offset", "partition") AS rn
  FROM decoded WHERE RaceId IS NOT NULL AND Driver IS NOT NULL AND LapNumber IS NOT NULL)"""

STREAM_LAP_DEDUPE_SQL = f"WITH {_FIRST_COPIES}\nSELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1"

STREAM_DRIVER_PACE_SQL = f"""WITH {_FIRST_COPIES}
SELECT RaceId, Driver, count(*) AS Laps, count(LapTime) AS TimedLaps, avg(LapTime) AS AvgLapTime,
  min(LapTime) AS BestLapTime
FROM ranked WHERE rn = 1 GROUP BY RaceId, Driver
"""

# The store receives exactly the decodable messages, copies included.
INGEST_LAP_STREAM_SQL = DECODE_LAP_MESSAGES_SQL

AUDIT_LAP_INGEST_SQL = f"""WITH {_OBJECTS},
decoded AS ({_DECODE_SELECT} FROM objects),
sent AS (
  SELECT RaceId, nullif(Driver, '') AS Driver, LapNumber, count(*) AS copies,
    first(LapTime ORDER BY "offset", "partition") AS LapTime
  FROM decoded WHERE RaceId IS NOT NULL AND Driver IS NOT NULL AND LapNumber IS NOT NULL GROUP BY ALL),
stored AS (
  SELECT RaceId, nullif(Driver, '') AS Driver, LapNumber, count(*) AS copies,
    first(CASE WHEN isnan(LapTime) THEN NULL ELSE LapTime END ORDER BY doc_id) AS LapTime
  FROM lap_documents WHERE nullif(Driver, '') IS NOT NULL AND NOT isnan(LapNumber) GROUP BY ALL)
SELECT coalesce(a.RaceId, b.RaceId) AS RaceId,
  coalesce(sum(a.copies), 0) AS TopicMessages, coalesce(sum(b.copies), 0) AS StoredDocuments,
  count(a.RaceId) AS TopicLaps, count(b.RaceId) AS StoredLaps,
  count(*) FILTER (b.RaceId IS NULL) AS LostLaps, count(*) FILTER (a.RaceId IS NULL) AS StoreOnlyLaps,
  count(*) FILTER (a.RaceId IS NOT NULL AND b.RaceId IS NOT NULL AND a.LapTime IS DISTINCT FROM b.LapTime) AS ChangedLaps
FROM sent a FULL JOIN stored b ON a.RaceId = b.RaceId AND a.Driver = b.Driver AND a.LapNumber = b.LapNumber
GROUP BY 1"""


LIVE_PACE_BY_MINUTE_SQL = f"""WITH {_OBJECTS},
decoded AS ({_DECODE_SELECT} FROM objects),
ended AS (
  SELECT d.*, LapStartDate + to_microseconds(round(LapTime * 1000000)::BIGINT) AS lap_end, m."timestamp"::TIMESTAMP AS sent
  FROM decoded d JOIN lap_messages m ON m."partition" = d."partition" AND m."offset" = d."offset"
  WHERE RaceId IS NOT NULL AND Driver IS NOT NULL AND LapNumber IS NOT NULL AND LapStartDate IS NOT NULL AND LapTime IS NOT NULL),
counted AS (
  SELECT *, row_number() OVER (PARTITION BY RaceId, Driver, LapNumber ORDER BY "offset", "partition") AS rn
  FROM ended WHERE sent <= lap_end + INTERVAL 10 MINUTE)
SELECT RaceId, date_trunc('minute', lap_end) AS Minute, count(*) AS Laps, count(DISTINCT Driver) AS Drivers,
  avg(LapTime) AS AvgLapTime, min(LapTime) AS BestLapTime
FROM counted WHERE rn = 1 GROUP BY ALL"""


LIVE_PIT_STOPS_SQL = f"""WITH {_OBJECTS},
decoded AS ({_DECODE_SELECT} FROM objects),
sent AS (SELECT d.*, m."timestamp" AS at FROM decoded d JOIN lap_messages m ON m."partition" = d."partition" AND m."offset" = d."offset")
SELECT DISTINCT i.RaceId, i.Driver, i.LapNumber AS InLap, i.PitInTime, o.PitOutTime, o.PitOutTime - i.PitInTime AS PitStopDuration
FROM sent i JOIN sent o ON o.RaceId = i.RaceId AND o.Driver = i.Driver AND o.LapNumber = i.LapNumber + 1
WHERE i.PitInTime IS NOT NULL AND o.PitOutTime IS NOT NULL AND abs(epoch_us(o.at) - epoch_us(i.at)) <= 3600000000"""
