"""The time-series store as continuous jobs: archiving in closed batches, and dashboard
means that stay current while points are written and overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.time import idiv
from roadpulse.operators import decode as Dc
from roadpulse.operators import points as Pt
from roadpulse.operators.panels import DEFAULT_EVERY_NS
from roadpulse.operators.windows import WINDOW
from roadpulse.plans.points import NS_PER_DAY
from roadpulse.sources import store
from roadpulse.streaming.alarm import commit_counts, kept
from roadpulse.streaming.common import read_landing, start
from roadpulse.streaming.event_windows import COMPACT_EVERY, WindowJob, with_clock

POINTS = ("_measurement STRING, sessionId STRING, deviceId STRING, _time BIGINT, _field STRING, "
          "_value DOUBLE, rec_offset BIGINT")
FRAMES = ("key STRING, window_start_ms BIGINT, rec_offset BIGINT, timestamp BIGINT, sessionId STRING, "
          "deviceId STRING, " + ", ".join(f"`{c}` DOUBLE" for c in Pt.POINT_FIELDS))


def count_frames(partial: DataFrame) -> DataFrame:
    return partial.groupBy(*WINDOW).agg(F.sum("frames").alias("frames"))


def archive_points_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          measurement: str = "sensordata", size_ms: int = 1000, grace_ms: int = 1000,
                          files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Write each session's frames as points in batches of ``size_ms`` of record time.

    A batch stays open ``grace_ms`` after its end, then it is written, once; frames
    that come for it later are left out and counted. Frames of open batches wait in
    the table ``waiting``. Frames without a session belong to no batch and are
    written as they come.
    """
    job = WindowJob(size_ms, size_ms, "frames BIGINT", count_frames, grace_ms)
    names = ["key", "window_start_ms", "rec_offset", "timestamp", "sessionId", "deviceId", *Pt.POINT_FIELDS]
    waiting_root = f"{out}/waiting"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        frames = Dc.decode_frames(batch, distinct=False).select(
            F.col("rec_key").alias("key"), "rec_offset", "record_ms", "timestamp", "sessionId",
            "deviceId", *Pt.POINT_FIELDS)
        with kept(frames):
            state = job.state(session, f"{out}/state", batch_id)
            keyed = frames.where(F.col("key").isNotNull()).select(
                "*", F.col("rec_offset").alias("seq"), F.col("record_ms").alias("time_ms"),
                (idiv("record_ms", size_ms) * size_ms).alias("window_start_ms"),
                F.lit(1).cast("bigint").alias("frames"))
            rows = with_clock(keyed, state)
            with kept(rows):
                windows = job.advance(rows.drop("window_start_ms"), state)
                with kept(windows):
                    late = job.late(rows)
                    on_time = rows.join(late.select("rec_offset"), "rec_offset", "left_anti").select(*names)
                    closed = windows.where("closed").select("key", "window_start_ms")
                    earlier = store.read_store(session, waiting_root, FRAMES, batch_id).drop(store.COMMIT)
                    due = on_time.unionByName(earlier).join(closed, ["key", "window_start_ms"], "left_semi")
                    points = Pt.frames_to_points(due.drop("key", "window_start_ms").unionByName(
                        frames.where(F.col("key").isNull()).drop("key", "record_ms")), measurement)
                    store.commit(points, f"{out}/points", batch_id)
                    commit_counts(f"{out}/counts", batch_id, {"frames": frames, "late_frames": late})
                    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                        # frames of batches written before now need not wait any longer
                        still_open = state.select("key", F.inline("open")).select("key", "window_start_ms")
                        store.compact(session, waiting_root, FRAMES, lambda old: old.join(
                            still_open, ["key", "window_start_ms"], "left_semi"), batch_id)
                    store.commit(on_time.join(closed, ["key", "window_start_ms"], "left_anti"),
                                 waiting_root, batch_id)
                    job.keep(windows, f"{out}/state", batch_id)
    return start(read_landing(spark, "frame_records", landing, files_per_trigger), process,
                 checkpoint, "archive_points", **trigger)


def read_points(spark: SparkSession, out: str) -> DataFrame:
    """The store's content: each point's value from its latest frame."""
    return Pt.resolve_points(store.read_store(spark, f"{out}/points", POINTS))


# --- means that follow overwritten points ----------------------------------------

PERIOD = ["_measurement", "sessionId", "deviceId", "_field", "_period"]
LINES = ("_measurement STRING, sessionId STRING, deviceId STRING, _time BIGINT, _field STRING, "
         "_value DOUBLE, batch_id BIGINT, line_no INT, _period BIGINT, day BIGINT")
MEANS = ("_measurement STRING, sessionId STRING, deviceId STRING, _field STRING, _period BIGINT, "
         "_value DOUBLE, points BIGINT")


def newest_points(lines: DataFrame) -> DataFrame:
    """Of all writes of a point, the one with the highest batch and line."""
    key = [*Pt.POINT_KEY, "_period", "day"]
    last = F.max_by(F.struct(*[c for c in lines.columns if c not in key]), F.struct("batch_id", "line_no"))
    return lines.groupBy(*key).agg(last.alias("_last")).select(*key, "_last.*").select(*lines.columns)


def downsample_series_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             every_ns: int = DEFAULT_EVERY_NS, files_per_trigger: int | None = None,
                             **trigger) -> StreamingQuery:
    """Keep the mean of each series, field and period current as points are written.

    A micro-batch recomputes the periods that it writes to, from their stored points:
    a mean is exact however often its points were overwritten, and however late.
    Stored points are split by day, so only the days it touches are read.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = newest_points(batch.withColumn("_period", idiv("_time", every_ns)).withColumn(
            "day", idiv("_time", NS_PER_DAY)))
        with kept(lines):
            days = [row.day for row in lines.select("day").distinct().collect()]
            stored = store.read_store(session, f"{out}/points", LINES, batch_id).where(F.col("day").isin(days))
            touched = lines.select(*PERIOD).distinct()
            # a null tag is a value of its own
            same = [F.col(f"o.{c}").eqNullSafe(F.col(f"t.{c}")) for c in PERIOD]
            old = stored.drop(store.COMMIT).alias("o").join(touched.alias("t"), same, "left_semi")
            means = newest_points(old.unionByName(lines)).groupBy(*PERIOD).agg(
                F.avg("_value").alias("_value"), F.count(F.lit(1)).alias("points"))
            store.commit(means, f"{out}/means", batch_id)
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                store.compact(session, f"{out}/means", MEANS, lambda m: store.latest(m, PERIOD), batch_id)
            store.commit(lines, f"{out}/points", batch_id, ["day"])
    return start(read_landing(spark, "series_points", landing, files_per_trigger), process,
                 checkpoint, "downsample_series", **trigger)


def read_means(spark: SparkSession, out: str, every_ns: int = DEFAULT_EVERY_NS) -> DataFrame:
    """The current means, each timed by the end of its period."""
    means = store.latest(store.read_store(spark, f"{out}/means", MEANS), PERIOD)
    return means.select("_measurement", "sessionId", "deviceId", "_field",
                        ((F.col("_period") + 1) * every_ns).alias("_time"), "_value", "points")
