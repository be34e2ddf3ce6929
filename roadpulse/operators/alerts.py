"""Jobs over the stored alert feed: suppression, buckets, history, feed.

Input is the output of ``decode_alerts``: one row per rec_offset with key,
record_ts, title, alert_id, alert_ms, latitude, longitude, wrapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.time import clock_text_ms, idiv, utc_date_of_ms
from roadpulse.operators.scan import global_rank, running_count_before


def _keyed(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("key").isNotNull())


def with_bucket(alerts: DataFrame, bucket_ms: int) -> DataFrame:
    return alerts.withColumn("bucket_start_ms",
                             idiv("alert_ms", bucket_ms) * F.lit(bucket_ms))


def suppress_alerts(alerts: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """First alert per key and fixed bucket (smallest alert_ms, then rec_offset)."""
    b = with_bucket(_keyed(alerts), bucket_ms)
    order = F.struct("alert_ms", "rec_offset")
    carry = ["rec_offset", "alert_ms", "title", "alert_id", "latitude", "longitude"]
    # min_by on a struct ordering is exact for ties on alert_ms; the groups
    # are one per key and bucket, and each holds few alerts.
    first = b.groupBy("key", "bucket_start_ms").agg(
        F.min_by(F.struct(*carry), order).alias("a"))
    return first.select("key", "bucket_start_ms",
                        *[F.col(f"a.{c}").alias(c) for c in carry])


def alert_buckets(alerts: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per key and bucket: alert count and the last arrival's details."""
    b = with_bucket(_keyed(alerts), bucket_ms)
    return b.groupBy("key", "bucket_start_ms").agg(
        F.count_distinct("rec_offset").alias("alerts"),
        F.max("rec_offset").alias("last_rec_offset"),
        F.max_by("alert_ms", "rec_offset").alias("last_alert_ms"),
        F.max_by("latitude", "rec_offset").alias("last_latitude"),
        F.max_by("longitude", "rec_offset").alias("last_longitude"))


def running_alert_counts(alerts: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Running count of each key-and-bucket's alerts in arrival order.

    This is what a tumbling-window counter that emits after every row sees;
    ``first`` marks the alert it lets through.
    """
    b = with_bucket(_keyed(alerts), bucket_ms).select(
        "rec_offset", "key", "bucket_start_ms")
    counted = running_count_before(b, ["key", "bucket_start_ms"], "rec_offset")
    return counted.select(
        "rec_offset", "key", "bucket_start_ms",
        (F.col("count_before") + 1).alias("running_count"),
        (F.col("count_before") == 0).alias("first"))


def daily_alert_counts(alerts: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Alerts per key and UTC day, raw and after first-per-bucket suppression."""
    keyed = _keyed(alerts).withColumn("day", utc_date_of_ms("alert_ms"))
    raw = keyed.groupBy("day", "key").agg(
        F.count_distinct("rec_offset").alias("alerts"),
        F.min("alert_ms").alias("first_ms"),
        F.max("alert_ms").alias("last_ms"))
    kept = (suppress_alerts(alerts, bucket_ms)
            .withColumn("day", utc_date_of_ms("alert_ms"))
            .groupBy("day", "key").agg(F.count(F.lit(1)).alias("suppressed_alerts")))
    return (raw.join(kept, ["day", "key"], "left")
            .select("day", "key", "alerts",
                    F.coalesce("suppressed_alerts", F.lit(0)).cast("bigint")
                    .alias("suppressed_alerts"),
                    "first_ms", "last_ms"))


def alert_history(alerts: DataFrame) -> DataFrame:
    """Each key's alerts in arrival order; a missing coordinate shows as 0.0.

    The list of one vehicle is its whole alert history, which the console
    shows in full; it is collected per key after a map-side partial
    aggregate, and alerts are rare next to telemetry.
    """
    item = F.struct(
        "rec_offset", "alert_ms", "title",
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"))
    return (_keyed(alerts).groupBy("key")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.array_sort(F.collect_list(item)).alias("alerts")))


def unread_alerts(alerts: DataFrame, read_through: int = -1) -> DataFrame:
    """Mark alerts that arrived after the last acknowledged rec_offset.

    The fleet-wide unread total is one aggregate value, computed first and
    attached to every row as a literal.
    """
    unread = F.col("rec_offset") > F.lit(read_through)
    marked = alerts.select("rec_offset", "key", "alert_ms", unread.alias("unread"))
    total = marked.agg(F.count_if(F.col("unread"))).first()[0]
    return marked.withColumn("unread_total", F.lit(int(total or 0)).cast("bigint"))


def alert_feed(alerts: DataFrame, as_of_ms: int | None = None,
               limit: int | None = None) -> DataFrame:
    """The fleet's alerts newest first, ranked, with the console's labels.

    The label is 'HH:mm:ss.SSS' for alerts on the as-of date (UTC), else
    'MMM d, HH:mm:ss.SSS'. With a limit the top rows are taken per task
    before one small final sort; without one, ranks come from a
    range-partitioned global sort.
    """
    a = alerts.select("rec_offset", "key", "title", "alert_ms")
    if as_of_ms is None:
        as_of_ms = a.agg(F.max("alert_ms")).first()[0]
    as_of_day = utc_date_of_ms(F.lit(as_of_ms).cast("bigint"))
    day = utc_date_of_ms("alert_ms")
    label = F.when(day == as_of_day, clock_text_ms("alert_ms")).otherwise(
        F.concat(F.date_format(day, "MMM d"), F.lit(", "), clock_text_ms("alert_ms")))
    labelled = a.withColumn("label", label)
    order = [F.desc("alert_ms"), F.desc("rec_offset")]
    if limit is not None:
        top = labelled.orderBy(*order).limit(limit)
        ranked = top.withColumn(
            "rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    else:
        ranked = global_rank(labelled, order)
    return ranked.select("rank", "rec_offset", "key", "title", "alert_ms", "label")
