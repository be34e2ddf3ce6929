"""Time-series points: writing frames as points, resolving the write log,
merging new writes, and exporting line protocol.

A point is (measurement, sessionId, deviceId, time, field); a null tag is a
series of its own. The store keeps one value per point, the latest write
winning, so repeated or replayed writes change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.lineproto import escape_key, escape_measurement, float_text
from roadpulse.functions.time import idiv
from roadpulse.operators.scan import DEFAULT_BLOCK, running_max_before

POINT_FIELDS = ["accelerometer-z", "accelerometer-y", "accelerometer-x",
                "location-latitude", "location-longitude"]
SERIES = ["_measurement", "sessionId", "deviceId"]
POINT_KEY = SERIES + ["_time", "_field"]


def point_time(time_column: str | None = "timestamp") -> Column:
    """A point's time in ns: the named ns column, or else record time.

    The choice is made once per job, not per row: with no column the
    record's millisecond time is scaled to ns.
    """
    if time_column is None:
        return F.col("record_ms") * F.lit(1_000_000)
    return F.col(time_column)


def frames_to_points(frames: DataFrame, measurement: str = "sensordata",
                     fields=tuple(POINT_FIELDS),
                     time_column: str | None = "timestamp") -> DataFrame:
    """One point per frame and non-null field, timed by ``point_time``.

    Keeps ``rec_offset`` as the write order. Frames without a time or
    without any field write nothing.
    """
    f = frames.withColumn("_time", point_time(time_column)).where(
        F.col("_time").isNotNull())
    stacked = f.select(
        "rec_offset", "sessionId", "deviceId", "_time",
        F.explode(F.array(*[F.struct(F.lit(c).alias("_field"), F.col(c).alias("_value"))
                            for c in fields])).alias("p"))
    return stacked.where(F.col("p._value").isNotNull()).select(
        F.lit(measurement).alias("_measurement"), "sessionId", "deviceId", "_time",
        F.col("p._field").alias("_field"), F.col("p._value").alias("_value"),
        "rec_offset")


def resolve_points(points: DataFrame, order: str = "rec_offset") -> DataFrame:
    """The store's content: per point, the value of the latest write."""
    return points.groupBy(*POINT_KEY).agg(F.max_by("_value", order).alias("_value"))


def write_order(batch_id="batch_id", line_no="line_no") -> Column:
    """(batch_id, line_no) as one rising number, wide enough for all values of both."""
    return F.col(batch_id).cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") \
        + F.col(line_no).cast("decimal(19,0)")


def store_points(write_log: DataFrame) -> DataFrame:
    """Resolve a write log (batch_id, line_no, point columns) into content."""
    lines = write_log.dropDuplicates(["batch_id", "line_no"]).withColumn(
        "_order", write_order())
    return lines.groupBy(*POINT_KEY).agg(
        F.max_by("_value", "_order").alias("_value"),
        F.count(F.lit(1)).alias("writes"))


def upsert_points(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new point values over existing content, field by field.

    A union grouped by the point key (null tags group together) replaces a
    join; the new side wins by its higher rank. Merging the same new writes
    again gives the same result.
    """
    e = existing.select(*POINT_KEY, "_value", F.lit(0).alias("_rank"),
                        F.lit("existing").alias("source"))
    n = new.select(*POINT_KEY, "_value", F.lit(1).alias("_rank"),
                   F.lit("new").alias("source"))
    return e.unionByName(n).groupBy(*POINT_KEY).agg(
        F.max_by("_value", "_rank").alias("_value"),
        F.max_by("source", "_rank").alias("source"))


def export_lines(points: DataFrame) -> DataFrame:
    """One line-protocol line per series and time, fields sorted by name.

    Each group is one series at one instant, so it holds at most one value
    per field.
    """
    pair = F.concat(escape_key(F.col("_field")), F.lit("="), float_text("_value"))
    grouped = points.select(*SERIES, "_time", "_field", pair.alias("_pair")).groupBy(
        *SERIES, "_time").agg(F.array_sort(F.collect_list(
            F.struct("_field", "_pair"))).alias("_pairs"))
    tags = F.concat(
        F.when(F.col("deviceId").isNotNull(),
               F.concat(F.lit(",deviceId="), escape_key(F.col("deviceId")))).otherwise(""),
        F.when(F.col("sessionId").isNotNull(),
               F.concat(F.lit(",sessionId="), escape_key(F.col("sessionId")))).otherwise(""))
    line = F.concat(escape_measurement(F.col("_measurement")), tags, F.lit(" "),
                    F.array_join(F.transform("_pairs", lambda p: p["_pair"]), ","),
                    F.lit(" "), F.col("_time").cast("string"))
    return grouped.select(*SERIES, "_time", line.alias("line"))


def late_frames(frames: DataFrame, size_ms: int = 1000, grace_ms: int = 1000,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Frames a per-key tumbling batch of record time with a grace would drop.

    Per key in rec_offset order, M is the largest record_ms of the key's
    earlier frames; a frame is late when its window end plus the grace is
    at or below M.
    """
    rows = frames.where(F.col("rec_key").isNotNull()).select(
        F.col("rec_key").alias("key"), "rec_offset", "record_ms")
    scanned = running_max_before(rows, "key", "rec_offset", "record_ms",
                                 out="max_seen_ms",
                                 block_size=block_size)
    end = idiv("record_ms", size_ms) * F.lit(size_ms) + F.lit(size_ms)
    return scanned.where(end + F.lit(grace_ms) <= F.col("max_seen_ms")).select(
        "rec_offset", "key", "record_ms", end.alias("window_end_ms"), "max_seen_ms",
        (F.col("max_seen_ms") - F.col("record_ms")).alias("lateness_ms"))
