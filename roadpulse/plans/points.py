"""Time-series store jobs: archive frames as points, resolve, merge, export,
and the dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv
from roadpulse.operators import panels as Pn
from roadpulse.operators import points as Pt
from roadpulse.plans.detection import frames
from roadpulse.plans.reference_sql import FRAMES_CTE
from roadpulse.session import new_run_dir, ship_package
from roadpulse.sources import sinks
from roadpulse.sources.store import COMMIT, compact, load_commits, read_store
from roadpulse.sources.tables import read_table

NS_PER_DAY = 86_400 * 1_000_000_000


def archive_points(spark: SparkSession, folder: str,
                   measurement: str = "sensordata") -> DataFrame:
    """Frames as resolved store content (latest frame wins per field)."""
    points = Pt.frames_to_points(frames(spark, folder), measurement)
    return Pt.resolve_points(points)


def write_points(points: DataFrame, store: str, batch_id: int = 0) -> None:
    """Write one batch of resolved points into a store folder, split by UTC day.

    Each batch has a folder of its own, so it never touches what other batches
    stored, and writing it again leaves the store unchanged. Rows are gathered
    by day first; a day too large for one task is split over several files.
    """
    (points.withColumn("day", idiv("_time", NS_PER_DAY)).hint("rebalance", F.col("day"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{store}/batch_id={batch_id}"))


def scan_points(spark: SparkSession, store: str) -> DataFrame:
    """The store's content: per point, what the latest batch wrote."""
    stored = spark.read.parquet(store).drop("day")
    values = [c for c in stored.columns if c not in (*Pt.POINT_KEY, "batch_id")]
    return stored.groupBy(*Pt.POINT_KEY).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values])


COMMITTED_LINES = ("_measurement STRING, sessionId STRING, deviceId STRING, _time BIGINT, "
                   "_field STRING, _value DOUBLE, line_no INT, day DATE")


def merge_lines(lines: DataFrame) -> DataFrame:
    """One row per point: the write with the highest commit and line."""
    key = [*Pt.POINT_KEY, "day"]
    last = F.max_by(F.struct("_value", "line_no", COMMIT), F.struct(COMMIT, "line_no"))
    return lines.groupBy(*key).agg(last.alias("_last")).select(*key, "_last.*")


def compact_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the write log into a store, one commit per write batch, and compact it.

    Reports, per UTC day, what the batches wrote and what remains of it.
    """
    root = f"{out_dir or new_run_dir(spark, 'compact_store')}/points"
    day = F.date_add(F.lit("1970-01-01").cast("date"), idiv("_time", NS_PER_DAY).cast("int"))
    lines = read_table(spark, folder, "series_points").dropDuplicates(["batch_id", "line_no"])
    load_commits(lines.withColumnRenamed("batch_id", COMMIT).withColumn("day", day), root, ["day"])
    written = read_store(spark, root, COMMITTED_LINES).groupBy("day").agg(
        F.count_distinct(COMMIT).alias("batches"), F.count(F.lit(1)).alias("lines"))
    compact(spark, root, COMMITTED_LINES, merge_lines, partition_by=["day"])
    # a null tag is a value, so tags are counted as one struct
    series = F.struct(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in Pt.SERIES])
    kept = read_store(spark, root, COMMITTED_LINES).groupBy("day").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct(series).alias("series"),
        F.min("_time").alias("first_time"), F.max("_time").alias("last_time"))
    return written.join(kept, "day").select(
        "day", "batches", "lines", "points", (F.col("lines") - F.col("points")).alias("overwritten"),
        "series", "first_time", "last_time")


def run_archive_points(spark: SparkSession, folder: str,
                       out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "archive_points")
    write_points(archive_points(spark, folder), f"{out_dir}/store")
    return scan_points(spark, f"{out_dir}/store")


def late_rows(spark: SparkSession, folder: str, size_ms: int = 1000,
              grace_ms: int = 1000) -> DataFrame:
    return Pt.late_frames(frames(spark, folder), size_ms, grace_ms)


def store_points(spark: SparkSession, folder: str) -> DataFrame:
    return Pt.store_points(read_table(spark, folder, "series_points"))


def upsert_points(spark: SparkSession, folder: str) -> DataFrame:
    existing = store_points(spark, folder)
    return Pt.upsert_points(existing, archive_points(spark, folder))


def run_upsert_points(spark: SparkSession, folder: str,
                      out_dir: str | None = None) -> DataFrame:
    """Merge new points into the store and write the merged store.

    The existing content and the new writes are both resolved by point key
    before the merge, so merging the same new writes again rewrites the
    same content.
    """
    out_dir = out_dir or new_run_dir(spark, "upsert_points")
    write_points(upsert_points(spark, folder), f"{out_dir}/store")
    return scan_points(spark, f"{out_dir}/store")


def export_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return Pt.export_lines(store_points(spark, folder))


def run_export_line_protocol(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the lines as text files and return them."""
    out_dir = out_dir or new_run_dir(spark, "export_line_protocol")
    lines = export_line_protocol(spark, folder)
    sinks.write_table(lines, f"{out_dir}/lines_table")
    stored = sinks.read_back(spark, f"{out_dir}/lines_table")
    stored.select("line").write.mode("overwrite").text(f"{out_dir}/lines")
    return stored


def points_in_range(spark: SparkSession, folder: str, start_ns, stop_ns,
                    measurement: str | None = None,
                    fields: list[str] | None = None) -> tuple[DataFrame, int, int]:
    """Stored points of a selection and time range, with the range's bounds.

    Selection and range are applied to the write log before it is resolved:
    they test only point-key columns, so they commute with resolution, and
    they reach the Parquet scan as pushed filters. Bounds not given come from
    the log's smallest and largest time, which are those of its points.
    """
    log = Pn.select_series(read_table(spark, folder, "series_points"), measurement, fields)
    start_ns, stop_ns = Pn.bounds(log, start_ns, stop_ns)
    return Pt.store_points(Pn.time_range(log, start_ns, stop_ns)), start_ns, stop_ns


def route_panel(spark: SparkSession, folder: str, start_ns=None, stop_ns=None,
                every_ns: int = Pn.DEFAULT_EVERY_NS) -> DataFrame:
    return Pn.route(*points_in_range(spark, folder, start_ns, stop_ns, "sensordata",
                                     list(Pn.POSITION_FIELDS)), every_ns)


def accelerometer_panel(spark: SparkSession, folder: str, start_ns=None,
                        stop_ns=None, every_ns: int = Pn.DEFAULT_EVERY_NS) -> DataFrame:
    return Pn.accelerometer(*points_in_range(spark, folder, start_ns, stop_ns, "sensordata",
                                             Pn.ACCEL_FIELDS), every_ns)


def downsample_series(spark: SparkSession, folder: str, start_ns=None,
                      stop_ns=None, every_ns: int = Pn.DEFAULT_EVERY_NS) -> DataFrame:
    return Pn.downsample(*points_in_range(spark, folder, start_ns, stop_ns), every_ns)


# Reference SQL (DuckDB) for the jobs above, used by the tests.
STORE_POINTS_CTE = """
lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM series_points),
store_points AS (
  SELECT _measurement, sessionId, deviceId, _time, _field,
    arg_max_null(_value, (batch_id, line_no)) AS _value, count(*) AS writes
  FROM lines GROUP BY _measurement, sessionId, deviceId, _time, _field
)"""

STORE_POINTS_SQL = "WITH " + STORE_POINTS_CTE + "\nSELECT * FROM store_points"


def _downsample_sql(where: str) -> str:
    return "WITH " + STORE_POINTS_CTE + f""",
selected AS (SELECT * FROM store_points WHERE {where}),
bounds AS (SELECT min(_time) AS start_ns, max(_time) + 1 AS stop_ns FROM selected),
means AS (
  SELECT _measurement, sessionId, deviceId, _field,
    least((_time // 60000000000 + 1) * 60000000000, (SELECT stop_ns FROM bounds)) AS _time,
    avg(_value) AS _value, count(*) AS points
  FROM selected
  WHERE _time >= (SELECT start_ns FROM bounds) AND _time < (SELECT stop_ns FROM bounds)
  GROUP BY _measurement, sessionId, deviceId, _field, _time // 60000000000
)"""


DOWNSAMPLE_SERIES_SQL = _downsample_sql("TRUE") + "\nSELECT * FROM means"

ACCELEROMETER_PANEL_SQL = _downsample_sql(
    "_measurement = 'sensordata' AND _field IN "
    "('accelerometer-x', 'accelerometer-y', 'accelerometer-z')") + """
SELECT sessionId, deviceId, _field, _time, _value FROM means"""

ROUTE_PANEL_SQL = _downsample_sql(
    "_measurement = 'sensordata' AND _field IN "
    "('location-latitude', 'location-longitude')") + """
SELECT sessionId, deviceId, _time,
  max(CASE WHEN _field = 'location-latitude' THEN _value END) AS latitude,
  max(CASE WHEN _field = 'location-longitude' THEN _value END) AS longitude
FROM means GROUP BY sessionId, deviceId, _time"""

LATE_ROWS_SQL = "WITH " + FRAMES_CTE + """,
keyed AS (
  SELECT rec_offset, rec_key AS key, record_ms,
    max(record_ms) OVER (PARTITION BY rec_key ORDER BY rec_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
  FROM frames WHERE rec_key IS NOT NULL
)
SELECT rec_offset, key, record_ms, (record_ms // 1000) * 1000 + 1000 AS window_end_ms,
  max_seen_ms, max_seen_ms - record_ms AS lateness_ms
FROM keyed WHERE (record_ms // 1000) * 1000 + 2000 <= max_seen_ms"""

ARCHIVE_POINTS_CTE = FRAMES_CTE + """,
frame_points AS (
  SELECT rec_offset, 'sensordata' AS _measurement, sessionId, deviceId,
    "timestamp" AS _time, f.name AS _field,
    CASE f.name WHEN 'accelerometer-x' THEN "accelerometer-x"
                WHEN 'accelerometer-y' THEN "accelerometer-y"
                WHEN 'accelerometer-z' THEN "accelerometer-z"
                WHEN 'location-latitude' THEN "location-latitude"
                ELSE "location-longitude" END AS _value
  FROM frames, (VALUES ('accelerometer-x'), ('accelerometer-y'), ('accelerometer-z'),
                       ('location-latitude'), ('location-longitude')) f(name)
  WHERE "timestamp" IS NOT NULL
),
archive_points AS (
  SELECT _measurement, sessionId, deviceId, _time, _field,
    arg_max(_value, rec_offset) AS _value
  FROM frame_points WHERE _value IS NOT NULL
  GROUP BY _measurement, sessionId, deviceId, _time, _field
)"""

ARCHIVE_POINTS_SQL = "WITH " + ARCHIVE_POINTS_CTE + "\nSELECT * FROM archive_points"

UPSERT_POINTS_SQL = "WITH " + ARCHIVE_POINTS_CTE + ", " + STORE_POINTS_CTE.strip() + """
SELECT coalesce(n._measurement, e._measurement) AS _measurement,
  CASE WHEN n._field IS NOT NULL THEN n.sessionId ELSE e.sessionId END AS sessionId,
  CASE WHEN n._field IS NOT NULL THEN n.deviceId ELSE e.deviceId END AS deviceId,
  coalesce(n._time, e._time) AS _time, coalesce(n._field, e._field) AS _field,
  CASE WHEN n._field IS NOT NULL THEN n._value ELSE e._value END AS _value,
  CASE WHEN n._field IS NOT NULL THEN 'new' ELSE 'existing' END AS source
FROM archive_points n FULL OUTER JOIN store_points e
  ON n._measurement = e._measurement AND n.sessionId IS NOT DISTINCT FROM e.sessionId
  AND n.deviceId IS NOT DISTINCT FROM e.deviceId AND n._time = e._time
  AND n._field = e._field"""
