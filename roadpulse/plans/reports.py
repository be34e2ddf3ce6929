"""Fleet reporting jobs over decoded frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import detect as Dt
from roadpulse.operators import incidents as In
from roadpulse.operators import trips as Tr
from roadpulse.operators.decode import ACCELEROMETER, DECLARED_CHANNELS
from roadpulse.plans.alerts import alerts, suppress_alerts
from roadpulse.plans.detection import detector_rows, frames
from roadpulse.plans.gateway import readings
from roadpulse.plans.reference_sql import ALERTS_CTE, CHANNELS, DETECTOR_ROWS_CTE, FRAMES_CTE
from roadpulse.session import new_run_dir
from roadpulse.sources import sinks


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: frames, span, devices, position coverage, peak force."""
    f = frames(spark, folder).where(F.col("rec_key").isNotNull())
    all_axes = F.col(ACCELEROMETER[0]).isNotNull()
    for c in ACCELEROMETER[1:]:
        all_axes = all_axes & F.col(c).isNotNull()
    force = F.when(all_axes, Dt.l1_force())
    return f.groupBy(F.col("rec_key").alias("key")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_distinct("deviceId").alias("devices"),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
        F.count_if(F.col("location-latitude").isNotNull()
                   & F.col("location-longitude").isNotNull()).alias("with_position"),
        F.max(force).alias("max_force"))


def channel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and declared channel: frames holding a number there."""
    f = frames(spark, folder).where(F.col("rec_key").isNotNull())
    counts = f.groupBy(F.col("rec_key").alias("key")).agg(
        F.count(F.lit(1)).alias("frames"),
        *[F.count(c).alias(f"_c{i}") for i, c in enumerate(DECLARED_CHANNELS)])
    stacked = counts.select("key", "frames", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"_c{i}").alias("with_value"))
        for i, c in enumerate(DECLARED_CHANNELS)])).alias("c"))
    return stacked.select(
        "key", F.col("c.channel").alias("channel"), "frames",
        F.col("c.with_value").alias("with_value"),
        (F.col("c.with_value") / F.col("frames")).alias("share"))


def detector_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the rows each continuous detector leaves out as late."""
    return Dt.lateness(detector_rows(spark, folder),
                       {"threshold": (1000, 250), "model": (5000, 1000)})


def trip_log(spark: SparkSession, folder: str, gap_s: int = 120) -> DataFrame:
    """Each phone's trips from raw posted bodies.

    The ordered steps read the fixes several times, so they are stored first.
    """
    out_dir = new_run_dir(spark, "trip_log")
    sinks.write_table(Tr.position_fixes(readings(spark, folder)), f"{out_dir}/fixes")
    return Tr.trip_log(sinks.read_back(spark, f"{out_dir}/fixes"), gap_s)


def alert_aftermath(spark: SparkSession, folder: str, span_ms: int = 60_000) -> DataFrame:
    """Whether each vehicle drove on after its crash alerts."""
    return Tr.alert_aftermath(suppress_alerts(spark, folder), frames(spark, folder), span_ms)


def incident_log(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    """One row per incident: its repeated alerts, place, peak force and top speed."""
    return In.incident_log(alerts(spark, folder), frames(spark, folder), gap_ms)


def road_hazard_map(spark: SparkSession, folder: str, cells_per_degree: int = 1000,
                    threshold: float = Dt.CRASH_THRESHOLD) -> DataFrame:
    """Where the fleet's phones register hard jolts, and in how many sessions."""
    return In.hazard_map(detector_rows(spark, folder), cells_per_degree, threshold)


def force_quantiles(spark: SparkSession, folder: str,
                    accuracy: int = 10_000) -> DataFrame:
    """Per device: exact row count, peak and over-threshold count of the
    detector rows' force, and approximate quantiles (Greenwald-Khanna)."""
    rows = detector_rows(spark, folder).withColumn("force", Dt.l1_force("x", "y", "z"))
    q = F.percentile_approx("force", [0.5, 0.99, 0.999], accuracy)
    return rows.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("rows"), F.max("force").alias("max_force"),
        F.count_if(F.col("force") > F.lit(Dt.CRASH_THRESHOLD)).alias("over_25"),
        q.alias("_q")).select(
        "deviceId", "rows", "max_force", "over_25",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
        F.col("_q")[2].alias("p999"))


# Reference SQL (DuckDB) for the jobs above, used by the tests.
SESSION_SUMMARY_SQL = "WITH " + FRAMES_CTE + """
SELECT rec_key AS key, count(*) AS frames, count(DISTINCT "deviceId") AS devices,
  min(event_ms) AS first_event_ms, max(event_ms) AS last_event_ms,
  min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts,
  count(*) FILTER (WHERE "location-latitude" IS NOT NULL
                     AND "location-longitude" IS NOT NULL) AS with_position,
  max(abs("accelerometer-x") + abs("accelerometer-y") + abs("accelerometer-z")) AS max_force
FROM frames WHERE rec_key IS NOT NULL GROUP BY rec_key"""

CHANNEL_COVERAGE_SQL = "WITH " + FRAMES_CTE + ",\nstacked AS (\n" + "\n  UNION ALL\n".join(
    f"""  SELECT rec_key AS key, '{c}' AS channel, count(*) AS frames,
    count("{c}") AS with_value FROM frames WHERE rec_key IS NOT NULL GROUP BY rec_key"""
    for c in CHANNELS) + """
)
SELECT key, channel, frames, with_value, with_value / frames AS share FROM stacked"""

DETECTOR_LATENESS_SQL = "WITH " + DETECTOR_ROWS_CTE + """,
seen AS (
  SELECT key, event_ms, max(event_ms) OVER (PARTITION BY key ORDER BY rec_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM detector_rows
),
ends AS (
  SELECT key, detector, event_ms, m, (event_ms // hop) * hop + hop AS first_end,
    (event_ms // hop) * hop + size AS last_end
  FROM seen, (VALUES ('threshold', 1000, 250), ('model', 5000, 1000)) d(detector, size, hop)
)
SELECT key, detector, count(*) AS "rows", count(*) FILTER (WHERE first_end <= m) AS late_rows,
  count(*) FILTER (WHERE last_end <= m) AS lost_rows,
  max(m - event_ms) FILTER (WHERE first_end <= m) AS max_late_ms
FROM ends GROUP BY key, detector"""

ALERT_AFTERMATH_SQL = "WITH " + FRAMES_CTE + ", " + ALERTS_CTE.strip() + """,
kept AS (
  SELECT DISTINCT ON (key, alert_ms // 60000) rec_offset, key, alert_ms
  FROM alerts WHERE key IS NOT NULL ORDER BY key, alert_ms // 60000, alert_ms, rec_offset
),
near AS (
  SELECT k.*, f.event_ms, f.rec_offset AS o, f."location-speed" AS speed
  FROM kept k LEFT JOIN frames f ON f.rec_key = k.key
    AND f.event_ms BETWEEN k.alert_ms - 60000 AND k.alert_ms + 60000
)
SELECT rec_offset, key, alert_ms,
  arg_max(speed, (event_ms, o)) FILTER (WHERE event_ms <= alert_ms AND speed >= 0) AS speed_before,
  arg_max(speed, (event_ms, o)) FILTER (WHERE event_ms > alert_ms AND speed >= 0) AS speed_after,
  count(*) FILTER (WHERE event_ms > alert_ms) AS frames_after
FROM near GROUP BY rec_offset, key, alert_ms"""


INCIDENT_LOG_SQL = "WITH " + FRAMES_CTE + ", " + ALERTS_CTE.strip() + """,
gaps AS (
  SELECT *, alert_ms - lag(alert_ms) OVER (PARTITION BY key ORDER BY alert_ms, rec_offset) AS gap
  FROM alerts WHERE key IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 60000) OVER (PARTITION BY key ORDER BY alert_ms, rec_offset) AS n
  FROM gaps
),
incidents AS (
  SELECT key, min(alert_ms) AS first_ms, max(alert_ms) AS last_ms, count(*) AS alerts,
    arg_min(latitude, (alert_ms, rec_offset)) FILTER (WHERE longitude IS NOT NULL) AS latitude,
    arg_min(longitude, (alert_ms, rec_offset)) FILTER (WHERE latitude IS NOT NULL) AS longitude
  FROM numbered GROUP BY key, n
)
SELECT i.*, count(f.rec_offset) AS frames,
  max(abs("accelerometer-x") + abs("accelerometer-y") + abs("accelerometer-z")) AS peak_force,
  max("location-speed") FILTER (WHERE "location-speed" >= 0) AS top_speed
FROM incidents i LEFT JOIN frames f ON f.rec_key = i.key
  AND f.event_ms BETWEEN i.first_ms - 5000 AND i.last_ms
GROUP BY ALL"""

ROAD_HAZARD_MAP_SQL = "WITH " + DETECTOR_ROWS_CTE + """,
placed AS (
  SELECT key, abs(x) + abs(y) + abs(z) AS force, CAST(floor(latitude * 1000) AS BIGINT) AS lat_cell,
    CAST(floor(longitude * 1000) AS BIGINT) AS lon_cell
  FROM detector_rows WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT lat_cell, lon_cell, count(*) AS frames, count(*) FILTER (WHERE force > 25) AS jolts,
  count(DISTINCT key) AS sessions, count(DISTINCT key) FILTER (WHERE force > 25) AS jolt_sessions,
  max(force) AS max_force
FROM placed GROUP BY lat_cell, lon_cell HAVING count(*) FILTER (WHERE force > 25) > 0"""
