"""Crash detection jobs over the landed frame records.

Each function takes the session and the folder holding the tables and
returns a DataFrame; the ``run_*`` variants also write their results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import decode as Dc
from roadpulse.operators import detect as Dt
from roadpulse.operators.incidents import missing_alerts
from roadpulse.plans.alerts import alerts as stored_alerts
from roadpulse.plans.reference_sql import ALERTS_CTE, DETECTOR_ROWS_CTE
from roadpulse.session import new_run_dir, use_json_settings
from roadpulse.sources import sinks, store
from roadpulse.sources.tables import read_table

#: Records of alerts that are published late.
PUBLISHED = "key STRING, value STRING, record_ts TIMESTAMP"


def frames(spark: SparkSession, folder: str, keep_doc: bool = False) -> DataFrame:
    """Decoded frames: one per rec_offset, value a JSON object, typed channels."""
    use_json_settings(spark)
    return Dc.decode_frames(read_table(spark, folder, "frame_records"), keep_doc)


def decode_frames(spark: SparkSession, folder: str) -> DataFrame:
    return frames(spark, folder)


def detector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.detector_rows(frames(spark, folder))


def force_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.force_windows(detector_rows(spark, folder))


def crash_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.crash_candidates(force_windows(spark, folder))


def threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.threshold_alerts(detector_rows(spark, folder))


def run_threshold_alerts(spark: SparkSession, folder: str,
                         out_dir: str | None = None) -> DataFrame:
    """Detect, publish alerts as keyed JSON records, and store the alert table."""
    out_dir = out_dir or new_run_dir(spark, "threshold_alerts")
    alerts = threshold_alerts(spark, folder)
    sinks.write_table(alerts, f"{out_dir}/alerts")
    stored = sinks.read_back(spark, f"{out_dir}/alerts")
    sinks.write_records(sinks.alert_records(stored), f"{out_dir}/events")
    return stored


def late_alerts(spark: SparkSession, feed: str) -> DataFrame:
    """The alerts that earlier runs of ``backfill_alerts`` published to ``feed``."""
    records = store.read_store(spark, feed, PUBLISHED).select(
        F.monotonically_increasing_id().alias("rec_offset"), F.col("key").alias("rec_key"), "record_ts", "value")
    return Dc.decode_alerts(records)


def backfill_alerts(spark: SparkSession, folder: str, feed: str | None = None,
                    tolerance_ms: int = 60_000) -> DataFrame:
    """Find crashes whose alerts never arrived, and publish their alerts to ``feed``.

    The feed is a table written in commits, of JSON records keyed by session. Alerts
    in it count as stored, so a second run publishes nothing.
    """
    use_json_settings(spark)
    feed = feed or new_run_dir(spark, "late_alerts")
    known = stored_alerts(spark, folder).select("key", "alert_ms").unionByName(
        late_alerts(spark, feed).select("key", "alert_ms"))
    out_dir = new_run_dir(spark, "backfill_alerts")
    sinks.write_table(missing_alerts(threshold_alerts(spark, folder), known, tolerance_ms), out_dir)
    missing = sinks.read_back(spark, out_dir)
    if not missing.isEmpty():
        number = max((e.commit for e in store.log_entries(spark, feed)), default=-1) + 1
        store.commit(sinks.alert_records(missing).withColumn("record_ts", F.current_timestamp()), feed, number)
    return missing


def crash_context(spark: SparkSession, folder: str,
                  before_ms: int = 20_000) -> DataFrame:
    f = frames(spark, folder)
    accel = f.where(f.rec_key.isNotNull() & f.event_ms.isNotNull()
                    & f["accelerometer-x"].isNotNull()
                    & f["accelerometer-y"].isNotNull()
                    & f["accelerometer-z"].isNotNull()).select(
        f.rec_key.alias("key"), "rec_offset", "event_ms",
        f["accelerometer-x"].alias("x"), f["accelerometer-y"].alias("y"),
        f["accelerometer-z"].alias("z"))
    alerts = Dt.threshold_alerts(Dt.detector_rows(f))
    return Dt.crash_context(alerts, accel, before_ms)


def collect_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.collect_windows(detector_rows(spark, folder))


def flag_crash_windows(spark: SparkSession, folder: str) -> DataFrame:
    return Dt.flag_windows(Dt.rule_predictions(detector_rows(spark, folder)))


# Reference SQL (DuckDB) for the jobs above, used by the tests.

FORCE_WINDOWS_CTE = DETECTOR_ROWS_CTE + """,
expanded AS (
  SELECT r.*, (event_ms // 250) * 250 - o AS window_start_ms,
    abs(x) + abs(y) + abs(z) AS force
  FROM detector_rows r, (VALUES (0), (250), (500), (750)) t(o)
),
force_windows AS (
  SELECT key, window_start_ms, window_start_ms + 1000 AS window_end_ms,
    count(*) AS "rows", sum(force) AS force_sum, sum(force) / count(*) AS mean_force,
    arg_max_null(latitude, rec_offset) AS latitude, arg_max_null(longitude, rec_offset) AS longitude
  FROM expanded GROUP BY key, window_start_ms
),
crash_candidates AS (
  SELECT key, window_start_ms, window_end_ms AS alert_ms, mean_force, latitude, longitude
  FROM force_windows WHERE mean_force > 25
),
threshold_alerts AS (
  SELECT key, arg_min_null(alert_ms, window_start_ms) AS alert_ms,
    arg_min_null(latitude, window_start_ms) AS latitude,
    arg_min_null(longitude, window_start_ms) AS longitude,
    'Crash detected' AS title, CAST(NULL AS VARCHAR) AS id
  FROM crash_candidates GROUP BY key, window_start_ms // 60000
)"""

FORCE_WINDOWS_SQL = "WITH " + FORCE_WINDOWS_CTE + "\nSELECT * FROM force_windows"
CRASH_CANDIDATES_SQL = "WITH " + FORCE_WINDOWS_CTE + "\nSELECT * FROM crash_candidates"
THRESHOLD_ALERTS_SQL = "WITH " + FORCE_WINDOWS_CTE + "\nSELECT * FROM threshold_alerts"

CRASH_CONTEXT_SQL = "WITH " + FORCE_WINDOWS_CTE + """
SELECT a.key, a.alert_ms, f.rec_offset, f.event_ms,
  f."accelerometer-x" AS x, f."accelerometer-y" AS y, f."accelerometer-z" AS z,
  abs(f."accelerometer-x") + abs(f."accelerometer-y") + abs(f."accelerometer-z") AS force
FROM threshold_alerts a JOIN frames f ON f.rec_key = a.key
WHERE f.event_ms IS NOT NULL AND f."accelerometer-x" IS NOT NULL
  AND f."accelerometer-y" IS NOT NULL AND f."accelerometer-z" IS NOT NULL
  AND f.event_ms BETWEEN a.alert_ms - 20000 AND a.alert_ms"""

FLAG_CRASH_WINDOWS_SQL = "WITH " + DETECTOR_ROWS_CTE + """,
expanded AS (
  SELECT r.*, (event_ms // 1000) * 1000 - o AS window_start_ms,
    CASE WHEN abs(x) + abs(y) + abs(z) > 25 THEN 1 ELSE 0 END AS prediction
  FROM detector_rows r, (VALUES (0), (1000), (2000), (3000), (4000)) t(o)
)
SELECT key, window_start_ms, window_start_ms + 5000 AS alert_ms,
  sum(prediction) AS flagged_rows,
  arg_max_null(latitude, rec_offset) AS latitude, arg_max_null(longitude, rec_offset) AS longitude
FROM expanded GROUP BY key, window_start_ms HAVING sum(prediction) > 0"""

COLLECT_WINDOWS_SQL = "WITH " + DETECTOR_ROWS_CTE + """,
expanded AS (
  SELECT r.*, (event_ms // 1000) * 1000 - o AS window_start_ms
  FROM detector_rows r, (VALUES (0), (1000), (2000), (3000), (4000)) t(o)
)
SELECT key, window_start_ms, window_start_ms + 5000 AS window_end_ms,
  list({'rec_offset': rec_offset, 'event_ms': event_ms, 'x': x, 'y': y, 'z': z,
        'latitude': latitude, 'longitude': longitude} ORDER BY rec_offset) AS frames
FROM expanded GROUP BY key, window_start_ms"""

BACKFILL_ALERTS_SQL = "WITH " + FORCE_WINDOWS_CTE + ", " + ALERTS_CTE.strip() + """
SELECT * FROM threshold_alerts d WHERE NOT EXISTS (
  SELECT 1 FROM alerts a WHERE a.key = d.key AND abs(a.alert_ms - d.alert_ms) <= 60000)"""
