"""Jobs over the stored alert feed (alert_records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import alerts as A
from roadpulse.operators import decode as Dc
from roadpulse.plans.reference_sql import ALERTS_CTE
from roadpulse.session import new_run_dir, use_json_settings
from roadpulse.sources import sinks
from roadpulse.sources.tables import read_table


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    use_json_settings(spark)
    return Dc.decode_alerts(read_table(spark, folder, "alert_records"))


def decode_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts(spark, folder)


def run_decode_alerts(spark: SparkSession, folder: str,
                      out_dir: str | None = None) -> DataFrame:
    """Decode alert records into a table and quarantine records without an alert."""
    use_json_settings(spark)
    out_dir = out_dir or new_run_dir(spark, "decode_alerts")
    records = read_table(spark, folder, "alert_records")
    sinks.write_table(Dc.decode_alerts(records), f"{out_dir}/alerts")
    sinks.write_table(Dc.alert_rejects(records), f"{out_dir}/quarantine")
    return sinks.read_back(spark, f"{out_dir}/alerts")


def suppress_alerts(spark: SparkSession, folder: str,
                    bucket_ms: int = 60_000) -> DataFrame:
    return A.suppress_alerts(alerts(spark, folder), bucket_ms)


def alert_buckets(spark: SparkSession, folder: str,
                  bucket_ms: int = 60_000) -> DataFrame:
    return A.alert_buckets(alerts(spark, folder), bucket_ms)


def running_alert_counts(spark: SparkSession, folder: str,
                         bucket_ms: int = 60_000) -> DataFrame:
    return A.running_alert_counts(alerts(spark, folder), bucket_ms)


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_alert_counts(alerts(spark, folder))


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.alert_history(alerts(spark, folder))


def unread_alerts(spark: SparkSession, folder: str,
                  read_through: int = -1) -> DataFrame:
    return A.unread_alerts(alerts(spark, folder), read_through)


def alert_feed(spark: SparkSession, folder: str, as_of_ms: int | None = None,
               limit: int | None = None) -> DataFrame:
    return A.alert_feed(alerts(spark, folder), as_of_ms, limit)


# Reference SQL (DuckDB) for the jobs above, used by the tests.

DECODE_ALERTS_SQL = "WITH " + ALERTS_CTE + "\nSELECT * FROM alerts"

SUPPRESS_ALERTS_SQL = "WITH " + ALERTS_CTE + """
SELECT key, (alert_ms // 60000) * 60000 AS bucket_start_ms,
  arg_min_null(rec_offset, (alert_ms, rec_offset)) AS rec_offset,
  min(alert_ms) AS alert_ms,
  arg_min_null(title, (alert_ms, rec_offset)) AS title,
  arg_min_null(alert_id, (alert_ms, rec_offset)) AS alert_id,
  arg_min_null(latitude, (alert_ms, rec_offset)) AS latitude,
  arg_min_null(longitude, (alert_ms, rec_offset)) AS longitude
FROM alerts WHERE key IS NOT NULL GROUP BY 1, 2"""

ALERT_BUCKETS_SQL = "WITH " + ALERTS_CTE + """
SELECT key, (alert_ms // 60000) * 60000 AS bucket_start_ms,
  count(DISTINCT rec_offset) AS alerts, max(rec_offset) AS last_rec_offset,
  arg_max_null(alert_ms, rec_offset) AS last_alert_ms,
  arg_max_null(latitude, rec_offset) AS last_latitude,
  arg_max_null(longitude, rec_offset) AS last_longitude
FROM alerts WHERE key IS NOT NULL GROUP BY 1, 2"""

RUNNING_ALERT_COUNTS_SQL = "WITH " + ALERTS_CTE + """
SELECT rec_offset, key, (alert_ms // 60000) * 60000 AS bucket_start_ms,
  row_number() OVER (PARTITION BY key, alert_ms // 60000 ORDER BY rec_offset) AS running_count,
  row_number() OVER (PARTITION BY key, alert_ms // 60000 ORDER BY rec_offset) = 1 AS "first"
FROM alerts WHERE key IS NOT NULL"""

DAILY_ALERT_COUNTS_SQL = "WITH " + ALERTS_CTE + """,
kept AS (
  SELECT key, min(alert_ms) AS alert_ms FROM alerts WHERE key IS NOT NULL
  GROUP BY key, alert_ms // 60000
)
SELECT CAST(DATE '1970-01-01' + CAST(a.alert_ms // 86400000 AS INTEGER) AS DATE) AS day,
  a.key, count(DISTINCT a.rec_offset) AS alerts,
  any_value((SELECT count(*) FROM kept k WHERE k.key = a.key
     AND k.alert_ms // 86400000 = a.alert_ms // 86400000)) AS suppressed_alerts,
  min(a.alert_ms) AS first_ms, max(a.alert_ms) AS last_ms
FROM alerts a WHERE a.key IS NOT NULL
GROUP BY a.key, a.alert_ms // 86400000"""

ALERT_HISTORY_SQL = "WITH " + ALERTS_CTE + """
SELECT key, count(*) AS alert_count,
  list({'rec_offset': rec_offset, 'alert_ms': alert_ms, 'title': title,
        'latitude': coalesce(latitude, 0.0), 'longitude': coalesce(longitude, 0.0)}
       ORDER BY rec_offset) AS alerts
FROM alerts WHERE key IS NOT NULL GROUP BY key"""

UNREAD_ALERTS_SQL = "WITH " + ALERTS_CTE + """
SELECT rec_offset, key, alert_ms, rec_offset > -1 AS unread,
  (SELECT count(*) FROM alerts WHERE rec_offset > -1) AS unread_total
FROM alerts"""

ALERT_FEED_SQL = "WITH " + ALERTS_CTE + """,
as_of_day AS (SELECT max(alert_ms) // 86400000 AS d FROM alerts)
SELECT row_number() OVER (ORDER BY alert_ms DESC, rec_offset DESC) AS rank,
  rec_offset, key, title, alert_ms,
  CASE WHEN alert_ms // 86400000 = (SELECT d FROM as_of_day)
    THEN strftime(make_timestamp(alert_ms * 1000), '%H:%M:%S.%g')
    ELSE strftime(make_timestamp(alert_ms * 1000), '%b ')
      || CAST(day(make_timestamp(alert_ms * 1000)) AS VARCHAR)
      || strftime(make_timestamp(alert_ms * 1000), ', %H:%M:%S.%g') END AS label
FROM alerts"""
