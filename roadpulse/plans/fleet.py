"""Fleet console jobs over the frame and alert feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import fleet as Fl
from roadpulse.plans.alerts import alerts as decoded_alerts
from roadpulse.plans.detection import frames
from roadpulse.plans.reference_sql import ALERTS_CTE, FRAMES_CTE
from roadpulse.session import use_json_settings
from roadpulse.sources.tables import read_table

DEFAULT_AS_OF_MS = 1_780_876_800_000


def telemetry(spark: SparkSession, folder: str,
              zero_is_missing: bool = False) -> DataFrame:
    return Fl.telemetry_rows(frames(spark, folder), zero_is_missing)


def vehicle_state(spark: SparkSession, folder: str,
                  zero_is_missing: bool = False) -> DataFrame:
    return Fl.vehicle_state(telemetry(spark, folder, zero_is_missing), zero_is_missing)


def vehicle_state_as_of(spark: SparkSession, folder: str,
                        as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    rows = telemetry(spark, folder).where(
        F.col("event_ms").isNotNull() & (F.col("event_ms") <= F.lit(as_of_ms)))
    return Fl.vehicle_state(rows)


def vehicle_trail(spark: SparkSession, folder: str) -> DataFrame:
    return Fl.vehicle_trail(telemetry(spark, folder))


def vehicle_roster(spark: SparkSession, folder: str) -> DataFrame:
    return Fl.vehicle_roster(telemetry(spark, folder), decoded_alerts(spark, folder))


def accelerometer_chart(spark: SparkSession, folder: str,
                        span_ms: int = 20_000) -> DataFrame:
    return Fl.accelerometer_chart(telemetry(spark, folder), span_ms)


def console_relay(spark: SparkSession, folder: str) -> DataFrame:
    use_json_settings(spark)
    return Fl.console_relay(read_table(spark, folder, "frame_records"),
                            read_table(spark, folder, "alert_records"))


def fleet_view(spark: SparkSession, folder: str) -> DataFrame:
    t = telemetry(spark, folder)
    return Fl.fleet_view(Fl.vehicle_state(t), Fl.vehicle_trail(t),
                         decoded_alerts(spark, folder))


# Reference SQL (DuckDB) for the jobs above, used by the tests.
TELEMETRY_CTE = FRAMES_CTE + """,
telemetry AS (SELECT * FROM frames
              WHERE rec_key IS NOT NULL AND "accelerometer-x" IS NOT NULL)"""


def _state_sql(where: str = "TRUE") -> str:
    fields = {"latitude": "location-latitude", "longitude": "location-longitude",
              "altitude": "location-altitude", "heading": "location-heading",
              "speed": "location-speed", "batteryLevel": "battery-batteryLevel",
              "accuracy": "location-horizontalAccuracy"}
    cols = ",\n  ".join(
        f'arg_max("{c}", CASE WHEN "{c}" IS NOT NULL THEN rec_offset END) AS "{n}"'
        for n, c in fields.items())
    return "WITH " + TELEMETRY_CTE + f"""
SELECT rec_key AS name,
  {cols},
  CASE WHEN count("location-latitude") > 0 AND count("location-longitude") > 0
    THEN make_timestamp(arg_max_null(event_ms, rec_offset) * 1000) END AS "lastPosition"
FROM telemetry WHERE {where} GROUP BY rec_key"""


VEHICLE_STATE_SQL = _state_sql()
VEHICLE_STATE_AS_OF_SQL = _state_sql(
    f"event_ms IS NOT NULL AND event_ms <= {DEFAULT_AS_OF_MS}")

VEHICLE_TRAIL_SQL = "WITH " + TELEMETRY_CTE + """,
carried AS (
  SELECT rec_key AS key, rec_offset, event_ms AS point_ms,
    last_value("location-latitude" IGNORE NULLS) OVER w AS latitude,
    last_value("location-longitude" IGNORE NULLS) OVER w AS longitude
  FROM telemetry
  WINDOW w AS (PARTITION BY rec_key ORDER BY rec_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * FROM carried WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

ACCELEROMETER_CHART_SQL = "WITH " + TELEMETRY_CTE + """,
as_of AS (SELECT rec_key, max(event_ms) AS as_of FROM telemetry GROUP BY rec_key),
recent AS (
  SELECT t.* FROM telemetry t JOIN as_of a ON t.rec_key = a.rec_key
  WHERE t.event_ms > a.as_of - 20000 AND t.event_ms <= a.as_of
)
SELECT rec_key AS key, rec_offset, c.channel,
  event_ms AS point_ms,
  CASE c.channel WHEN 'accelerometer-x' THEN "accelerometer-x"
                 WHEN 'accelerometer-y' THEN "accelerometer-y"
                 ELSE "accelerometer-z" END AS value
FROM recent, (VALUES ('accelerometer-x'), ('accelerometer-y'), ('accelerometer-z')) c(channel)
WHERE (CASE c.channel WHEN 'accelerometer-x' THEN "accelerometer-x"
                      WHEN 'accelerometer-y' THEN "accelerometer-y"
                      ELSE "accelerometer-z" END) IS NOT NULL"""

VEHICLE_ROSTER_SQL = "WITH " + TELEMETRY_CTE + ", " + ALERTS_CTE.strip() + """,
t AS (SELECT rec_key AS key, min(record_ts) AS first_telemetry_ts, count(*) AS telemetry_rows
      FROM telemetry GROUP BY rec_key),
a AS (SELECT key, count(*) AS alerts FROM alerts WHERE key IS NOT NULL GROUP BY key),
d AS (SELECT key FROM t ORDER BY first_telemetry_ts, key LIMIT 1)
SELECT coalesce(t.key, a.key) AS key, t.first_telemetry_ts,
  coalesce(t.telemetry_rows, 0) AS telemetry_rows, coalesce(a.alerts, 0) AS alerts,
  coalesce(t.key = (SELECT key FROM d), false) AS is_default
FROM t FULL OUTER JOIN a ON t.key = a.key"""
