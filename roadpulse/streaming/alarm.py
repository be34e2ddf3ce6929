"""The live crash alarm: posted bodies to aligned rows, and detector frames to alerts.

Both stages keep their open windows in tables (``event_windows``) and write their
results as commits (``sources.store``). The second stage of the whole chain reads the
first one's commits as a stream, so each stage has its own checkpoint and stops and
resumes on its own. Every micro-batch also commits its row counts by stage.

Tables under a job's output: ``aligned`` (sensor rows), ``alerts`` (also as JSON records,
``key`` and ``value``) and ``counts``, which has the rows left out as late, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.time import idiv
from roadpulse.operators import align as Al
from roadpulse.operators import decode as Dc
from roadpulse.operators import detect as Dt
from roadpulse.operators import gateway as G
from roadpulse.operators.model import load_model, predict
from roadpulse.operators.windows import WINDOW
from roadpulse.sources import store
from roadpulse.sources.sinks import alert_text
from roadpulse.streaming.common import read_landing, start
from roadpulse.streaming.event_windows import WindowJob, with_clock

ALIGNED = ("key STRING, window_start_ms BIGINT, timestamp BIGINT, deviceId STRING, "
           "channels MAP<STRING, STRUCT<kind: STRING, number: DOUBLE, text: STRING>>")
ALERTS = ("key STRING, alert_ms BIGINT, latitude DOUBLE, longitude DOUBLE, title STRING, id STRING, "
          "bucket BIGINT, value STRING")
COUNTS = "stage STRING, rows BIGINT"

FORCES = ("seq BIGINT, rows BIGINT, force_sum DOUBLE, flagged BIGINT, latitude DOUBLE, longitude DOUBLE")


@contextmanager
def kept(*frames: DataFrame) -> Iterator[None]:
    """Keep frames that a micro-batch reads several times until it ends."""
    for frame in frames:
        frame.persist()
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def commit_counts(out: str, batch_id: int, stages: dict[str, DataFrame]) -> None:
    """Store how many rows each stage had in this micro-batch."""
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")
              for stage, rows in stages.items()]
    store.commit(reduce(DataFrame.unionByName, counts).coalesce(1), out, batch_id)


# --- alignment ----------------------------------------------------------------

ALIGN = WindowJob(5000, 250, Al.OPEN_CONTENT, Al.merge_windows, split=Al.split_channels)


def sensor_table_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        job: WindowJob = ALIGN, files_per_trigger: int | None = None,
                        **trigger) -> StreamingQuery:
    """Merge each session's readings into rows that hold every channel, one per closed window."""
    stream = read_landing(spark, "posted_bodies", landing, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        # what starts the stream may stop before its last micro-batch does
        session = batch.sparkSession
        bodies = G.gateway_ingest(batch).drop("value")
        accepted = bodies.where("accepted")
        readings = G.envelope_readings(accepted)
        with kept(bodies, readings):
            state = job.state(session, f"{out}/state", batch_id)
            rows = with_clock(Al.body_rows(readings), state)
            with kept(rows):
                windows = job.advance(rows, state)
                late = readings.join(job.late(rows).select("post_id"), "post_id", "left_semi")
                with kept(windows):
                    closed = windows.where("closed")
                    store.commit(Al.open_rows(closed), f"{out}/aligned", batch_id)
                    commit_counts(f"{out}/counts", batch_id, {
                        "bodies": bodies, "accepted": accepted, "readings": readings,
                        "late_readings": late, "aligned_rows": closed})
                    job.keep(windows, f"{out}/state", batch_id)
    return start(stream, process, checkpoint, "sensor_table", **trigger)


def read_aligned(spark: SparkSession, out: str) -> DataFrame:
    return store.read_store(spark, f"{out}/aligned", ALIGNED).drop(store.COMMIT)


# --- detection ----------------------------------------------------------------

def merge_forces(partial: DataFrame) -> DataFrame:
    """Merge partial detector windows; the position is the last frame's."""
    return partial.groupBy(*WINDOW).agg(
        F.max("seq").alias("seq"), F.sum("rows").alias("rows"), F.sum("force_sum").alias("force_sum"),
        F.sum("flagged").alias("flagged"), F.max_by("latitude", "seq").alias("latitude"),
        F.max_by("longitude", "seq").alias("longitude"))


THRESHOLD = WindowJob(1000, 250, FORCES, merge_forces)
MODEL = WindowJob(5000, 1000, FORCES, merge_forces)


def frame_forces(rows: DataFrame) -> DataFrame:
    """Detector rows as windows that hold one frame each."""
    flagged = F.col("prediction").cast("bigint") if "prediction" in rows.columns else F.lit(0).cast("bigint")
    return rows.select("key", F.col("rec_offset").alias("seq"), F.col("event_ms").alias("time_ms"),
                       F.lit(1).cast("bigint").alias("rows"), Dt.l1_force("x", "y", "z").alias("force_sum"),
                       flagged.alias("flagged"), "latitude", "longitude")


def detect(rows: DataFrame, job: WindowJob, hit, bucket_ms: int, alert_id: str | None,
           out: str, batch_id: int) -> None:
    """Alerts of the windows that this micro-batch closes, the first per session and bucket."""
    spark = rows.sparkSession
    state = job.state(spark, f"{out}/state", batch_id)
    frames = frame_forces(rows)
    rows = with_clock(frames, state)  # reads the frames twice
    with kept(frames, rows):
        windows = job.advance(rows, state)
        with kept(windows):
            hits = windows.where(F.col("closed") & hit).withColumn(
                "alert_ms", F.col("window_start_ms") + job.size_ms)
            # windows close in order, so a bucket that has an alert had its first one
            known = store.read_store(spark, f"{out}/alerts", ALERTS, batch_id).select("key", "bucket")
            first = Dt.first_per_bucket(hits, bucket_ms).withColumn("bucket", idiv("window_start_ms", bucket_ms))
            fresh = first.join(known, ["key", "bucket"], "left_anti")
            alerts = Dt.to_alerts(fresh, alert_id).withColumn(
                "bucket", idiv(F.col("alert_ms") - job.size_ms, bucket_ms))
            alerts = alerts.withColumn("value", alert_text())
            with kept(alerts):
                store.commit(alerts, f"{out}/alerts", batch_id)
                commit_counts(f"{out}/counts", batch_id, {
                    "detector_rows": rows, "late_frames": job.late(rows), "alerts": alerts})
            job.keep(windows, f"{out}/state", batch_id)


def _detector_rows(batch: DataFrame) -> DataFrame:
    return Dt.detector_rows(Dc.decode_frames(batch, distinct=False))


def threshold_alerts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            threshold: float = Dt.CRASH_THRESHOLD, bucket_ms: int = 60_000,
                            files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Rule-based alerts over the frame stream, each emitted once, when its 1 s window closes."""
    hit = F.col("force_sum") / F.col("rows") > threshold

    def process(batch: DataFrame, batch_id: int) -> None:
        detect(_detector_rows(batch), THRESHOLD, hit, bucket_ms, None, out, batch_id)
    return start(read_landing(spark, "frame_records", landing, files_per_trigger), process,
                 checkpoint, "threshold_alerts", **trigger)


def model_alerts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, model_path: str,
                        bucket_ms: int = 15_000, files_per_trigger: int | None = None,
                        **trigger) -> StreamingQuery:
    """Model-based alerts over the frame stream; the saved model is loaded once, at start."""
    model = load_model(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = predict(model, _detector_rows(batch))
        detect(rows, MODEL, F.col("flagged") > 0, bucket_ms, "crash", out, batch_id)
    return start(read_landing(spark, "frame_records", landing, files_per_trigger), process,
                 checkpoint, "model_alerts", **trigger)


def aligned_alerts_stream(spark: SparkSession, aligned_out: str, out: str, checkpoint: str,
                          threshold: float = Dt.CRASH_THRESHOLD, bucket_ms: int = 60_000,
                          commits_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Rule-based alerts over the commits of ``sensor_table_stream``."""
    hit = F.col("force_sum") / F.col("rows") > threshold

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = Dt.detector_rows(Al.open_rows_as_frames(store.read_commits(batch, ALIGNED)))
        detect(rows, THRESHOLD, hit, bucket_ms, None, out, batch_id)
    return start(store.commit_stream(spark, f"{aligned_out}/aligned", commits_per_trigger), process,
                 checkpoint, "aligned_alerts", **trigger)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return store.read_store(spark, f"{out}/alerts", ALERTS).drop(store.COMMIT, "bucket", "value")


def read_counts(spark: SparkSession, *outs: str) -> DataFrame:
    """Rows by stage, summed over all micro-batches of the given jobs."""
    counts = [store.read_store(spark, f"{out}/counts", COUNTS) for out in outs]
    return reduce(DataFrame.unionByName, counts).groupBy("stage").agg(F.sum("rows").alias("rows"))
