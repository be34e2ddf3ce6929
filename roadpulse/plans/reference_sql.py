"""Shared pieces of the reference SQL that tests run in DuckDB.

The plan modules state, next to each job, a plain SQL version of what it
returns; it is evaluated by DuckDB over the same Parquet tables (one view
per table name) and compared with the Spark result in ``tests/``. These
common table expressions decode the records the same way the Spark jobs
do: landing replays count once, a value must be one JSON object, and a
member is read only when it has the expected JSON kind.
"""

CHANNELS = [
    "accelerometer-x", "accelerometer-y", "accelerometer-z",
    "location-latitude", "location-longitude", "location-altitude",
    "location-speed", "location-heading", "location-horizontalAccuracy",
    "battery-batteryLevel",
]


def floor_div(expr: str, d: int) -> str:
    return f"(({expr}) - ((({expr}) % {d}) + {d}) % {d}) // {d}"


def _member(name: str, types: tuple[str, ...], cast: str) -> str:
    kinds = ", ".join(f"'{t}'" for t in types)
    return (f"max(CASE WHEN m.key = '{name}' AND m.t IN ({kinds}) "
            f"THEN TRY_CAST(m.v AS {cast}) END)")


_NUMBER = ("DOUBLE", "BIGINT", "UBIGINT")
_CHANNEL_COLS = ",\n    ".join(
    f'{_member(c, _NUMBER, "DOUBLE")} AS "{c}"' for c in CHANNELS)

# Decoded frames: one row per rec_offset whose value is one JSON object. A
# member repeated within one object keeps its last occurrence.
FRAMES_CTE = f"""
frames_raw AS (
  SELECT DISTINCT ON (rec_offset) * FROM frame_records
),
frames_obj AS (
  SELECT * FROM frames_raw
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
frame_members AS (
  SELECT o.rec_offset, e.key, arg_max(e.value, e.id) AS v, arg_max(e.type, e.id) AS t
  FROM frames_obj o, json_each(o.value) e GROUP BY o.rec_offset, e.key
),
frames_typed AS (
  SELECT o.rec_offset, any_value(o.rec_key) AS rec_key, any_value(o.record_ts) AS record_ts,
    epoch_ms(any_value(o.record_ts)) AS record_ms,
    {_member("timestamp", ("BIGINT", "UBIGINT"), "BIGINT")} AS "timestamp",
    max(CASE WHEN m.key = 'sessionId' AND m.t = 'VARCHAR'
        THEN json_extract_string(m.v, '$') END) AS "sessionId",
    max(CASE WHEN m.key = 'deviceId' AND m.t = 'VARCHAR'
        THEN json_extract_string(m.v, '$') END) AS "deviceId",
    {_CHANNEL_COLS}
  FROM frames_obj o LEFT JOIN frame_members m ON m.rec_offset = o.rec_offset
  GROUP BY o.rec_offset
),
frames AS (
  SELECT *, {floor_div('"timestamp"', 1000000)} AS event_ms FROM frames_typed
)"""

# Rows the detectors use: key, sample time and all five detector channels.
DETECTOR_ROWS_CTE = FRAMES_CTE + """,
detector_rows AS (
  SELECT rec_key AS key, rec_offset, event_ms,
    "accelerometer-x" AS x, "accelerometer-y" AS y, "accelerometer-z" AS z,
    "location-latitude" AS latitude, "location-longitude" AS longitude
  FROM frames
  WHERE rec_key IS NOT NULL AND event_ms IS NOT NULL
    AND "accelerometer-x" IS NOT NULL AND "accelerometer-y" IS NOT NULL
    AND "accelerometer-z" IS NOT NULL AND "location-latitude" IS NOT NULL
    AND "location-longitude" IS NOT NULL
)"""

# Decoded alerts of both formats, one row per rec_offset.
ALERTS_CTE = """
alerts_raw AS (
  SELECT DISTINCT ON (rec_offset) * FROM alert_records
),
alerts_obj AS (
  SELECT rec_offset, rec_key, record_ts,
    CASE WHEN json_type(value, '$.alert') = 'OBJECT' THEN json_extract(value, '$.alert')
         WHEN json_type(value, '$.value.alert.alert') = 'OBJECT'
           THEN json_extract(value, '$.value.alert.alert') END AS a,
    json_type(value, '$.alert') IS DISTINCT FROM 'OBJECT'
      AND json_type(value, '$.value.alert.alert') = 'OBJECT' AS wrapped
  FROM alerts_raw
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
),
alerts AS (
  SELECT rec_offset, rec_key AS key, record_ts,
    CASE WHEN json_type(a, '$.title') = 'VARCHAR' THEN json_extract_string(a, '$.title') END AS title,
    CASE WHEN json_type(a, '$.id') = 'VARCHAR' THEN json_extract_string(a, '$.id') END AS alert_id,
    CASE WHEN json_type(a, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(a, '$.timestamp') AS BIGINT) END AS alert_ms,
    CASE WHEN json_type(a, '$.location') = 'OBJECT'
      AND json_type(a, '$.location.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(json_extract(a, '$.location.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(a, '$.location') = 'OBJECT'
      AND json_type(a, '$.location.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      THEN CAST(json_extract(a, '$.location.longitude') AS DOUBLE) END AS longitude,
    wrapped
  FROM alerts_obj
  WHERE a IS NOT NULL
    AND json_type(a, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(a, '$.timestamp') AS BIGINT) IS NOT NULL
)"""
