"""The live fleet console: vehicles kept current from both feeds, and alerts numbered
as they arrive.

Each feed has its own query and tables, so neither waits for the other: either one
creates a vehicle, and ``read_view`` joins what both know of it. A micro-batch reads
and writes only the vehicles that it has records of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.time import idiv
from roadpulse.operators import decode as Dc
from roadpulse.operators import fleet as Fl
from roadpulse.operators.scan import carry_forward, running_count_before
from roadpulse.operators.windows import WINDOW
from roadpulse.sources import store
from roadpulse.sources.sinks import alert_text
from roadpulse.streaming.alarm import commit_counts, kept
from roadpulse.streaming.common import read_landing, start
from roadpulse.streaming.event_windows import COMPACT_EVERY, WindowJob, with_clock

VEHICLES = ("name STRING, " + ", ".join(f"{c} DOUBLE" for c in Fl.STATE_FIELDS)
            + ", last_ms BIGINT, trail_points BIGINT, last_point_offset BIGINT")
ALERTED = ("name STRING, alert_count BIGINT, last_alert_offset BIGINT, last_alert_ms BIGINT, "
           "last_alert_title STRING, last_alert_latitude DOUBLE, last_alert_longitude DOUBLE")
TRAIL = "key STRING, rec_offset BIGINT, point_ms BIGINT, latitude DOUBLE, longitude DOUBLE"
ALERTS = "rec_offset BIGINT, key STRING, alert_ms BIGINT, title STRING, latitude DOUBLE, longitude DOUBLE"


def upsert(rows: DataFrame, root: str, schema: str, batch_id: int) -> None:
    """Commit the vehicles that changed; now and then, merge the commits."""
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        store.compact(rows.sparkSession, root, schema, lambda old: store.latest(old, ["name"]), batch_id)
    store.commit(rows, root, batch_id)


def known_vehicles(rows: DataFrame, root: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier micro-batches stored of the vehicles in ``rows``."""
    stored = store.read_store(rows.sparkSession, root, schema, batch_id)
    touched = rows.select("name").distinct()
    return store.latest(stored.join(touched, "name", "left_semi"), ["name"]).drop(store.COMMIT)


def merge_telemetry(telemetry: DataFrame, out: str, batch_id: int) -> None:
    """Add a micro-batch of telemetry rows to the vehicles and their trails."""
    rows = telemetry.select(F.col("rec_key").alias("name"), "rec_offset", "event_ms",
                            *[F.col(c).alias(n) for n, c in Fl.STATE_FIELDS.items()])
    with kept(rows):
        before = known_vehicles(rows, f"{out}/vehicles", VEHICLES, batch_id)
        with kept(before):
            place = before.select("name", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
            carried = carry_forward(rows, "name", "rec_offset", ["latitude", "longitude"]).join(place, "name", "left")
            trail = carried.select(
                F.col("name").alias("key"), "rec_offset", F.col("event_ms").alias("point_ms"),
                F.coalesce("latitude_carried", "_lat").alias("latitude"),
                F.coalesce("longitude_carried", "_lon").alias("longitude")
            ).where("latitude IS NOT NULL AND longitude IS NOT NULL")
            with kept(trail):
                store.commit(trail, f"{out}/trail", batch_id)
                latest = rows.groupBy("name").agg(
                    *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("rec_offset"))).alias(c) for c in Fl.STATE_FIELDS],
                    F.max_by("event_ms", "rec_offset").alias("last_ms"))
                old = before.select("name", *[F.col(c).alias(f"_{c}") for c in before.columns if c != "name"])
                added = Fl.trail_summary(trail)
                merged = latest.join(added, "name", "left").join(old, "name", "left").select(
                    "name", *[F.coalesce(c, f"_{c}").alias(c) for c in Fl.STATE_FIELDS], "last_ms",
                    (F.coalesce("trail_points", F.lit(0)) + F.coalesce("_trail_points", F.lit(0))).alias("trail_points"),
                    F.coalesce("last_point_offset", "_last_point_offset").alias("last_point_offset"))
                upsert(merged, f"{out}/vehicles", VEHICLES, batch_id)


def merge_alerts(alerts: DataFrame, out: str, batch_id: int) -> None:
    """Add a micro-batch of alerts to the vehicles' alert lists."""
    rows = alerts.where(F.col("key").isNotNull())
    with kept(rows):
        store.commit(rows.select("rec_offset", "key", "alert_ms", "title", "latitude", "longitude"),
                     f"{out}/alerts", batch_id)
        fresh = Fl.alert_summary(rows)
        old = known_vehicles(fresh, f"{out}/alerted", ALERTED, batch_id).select(
            "name", F.col("alert_count").alias("_count"))
        merged = fresh.join(old, "name", "left").withColumn(
            "alert_count", F.col("alert_count") + F.coalesce("_count", F.lit(0))).drop("_count")
        upsert(merged, f"{out}/alerted", ALERTED, batch_id)


def fleet_view_stream(spark: SparkSession, landing_frames: str, landing_alerts: str, out: str,
                      checkpoint: str, files_per_trigger: int | None = None,
                      **trigger) -> list[StreamingQuery]:
    """Keep every vehicle's state, trail and alerts current from both feeds."""
    def frames(batch: DataFrame, batch_id: int) -> None:
        merge_telemetry(Fl.telemetry_rows(Dc.decode_frames(batch, distinct=False)), out, batch_id)

    def alerts(batch: DataFrame, batch_id: int) -> None:
        merge_alerts(Dc.decode_alerts(batch), out, batch_id)
    return [start(read_landing(spark, table, landing, files_per_trigger), process,
                  f"{checkpoint}/{table}", f"fleet_view_{table}", **trigger)
            for table, landing, process in (("frame_records", landing_frames, frames),
                                            ("alert_records", landing_alerts, alerts))]


def read_view(spark: SparkSession, out: str) -> DataFrame:
    """The console's vehicles, as ``fleet_view`` gives them for the same records."""
    vehicles = store.latest(store.read_store(spark, f"{out}/vehicles", VEHICLES), ["name"])
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    vehicles = vehicles.withColumn("lastPosition", F.when(known, F.timestamp_millis("last_ms")))
    alerted = store.latest(store.read_store(spark, f"{out}/alerted", ALERTED), ["name"]).drop(store.COMMIT)
    return Fl.joined_view(vehicles.drop("last_ms", store.COMMIT), alerted)


# --- alerts numbered as they arrive ---------------------------------------------

NUMBERED = ("rec_offset BIGINT, key STRING, bucket_start_ms BIGINT, running_count BIGINT, "
            "first BOOLEAN, value STRING")


def count_alerts(partial: DataFrame) -> DataFrame:
    return partial.groupBy(*WINDOW).agg(F.sum("alerts").alias("alerts"))


def running_alert_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                bucket_ms: int = 60_000, files_per_trigger: int | None = None,
                                **trigger) -> StreamingQuery:
    """Number each alert within its session's bucket on arrival; the first of each is published.

    Only counts of open buckets are kept: what comes later for a closed one is late.
    ``value`` of a first alert is its JSON record.
    """
    job = WindowJob(bucket_ms, bucket_ms, "alerts BIGINT", count_alerts)

    def process(batch: DataFrame, batch_id: int) -> None:
        state = job.state(batch.sparkSession, f"{out}/state", batch_id)
        alerts = Dc.decode_alerts(batch).where(F.col("key").isNotNull()).select(
            "key", F.col("rec_offset").alias("seq"), F.col("alert_ms").alias("time_ms"),
            F.lit(1).cast("bigint").alias("alerts"), "title", F.col("alert_id").alias("id"),
            "alert_ms", "latitude", "longitude")
        rows = with_clock(alerts, state)
        with kept(rows):
            start_ms = (idiv("time_ms", bucket_ms) * bucket_ms).alias("bucket_start_ms")
            on_time = rows.where(F.col("before").isNull() | (
                (idiv("time_ms", bucket_ms) + 1) * bucket_ms > F.col("before"))).select("*", start_ms)
            old = state.select("key", F.inline("open")).select(
                "key", F.col("window_start_ms").alias("bucket_start_ms"), F.col("alerts").alias("_old"))
            numbered = running_count_before(on_time, ["key", "bucket_start_ms"], "seq").join(
                old, ["key", "bucket_start_ms"], "left")
            count = F.col("count_before") + 1 + F.coalesce("_old", F.lit(0))
            store.commit(numbered.select(
                F.col("seq").alias("rec_offset"), "key", "bucket_start_ms", count.alias("running_count"),
                (count == 1).alias("first"), F.when(count == 1, alert_text()).alias("value")),
                f"{out}/numbered", batch_id)
            commit_counts(f"{out}/counts", batch_id, {"alerts": rows, "late_alerts": job.late(rows)})
            job.keep(job.advance(rows, state), f"{out}/state", batch_id)
    return start(read_landing(spark, "alert_records", landing, files_per_trigger), process,
                 checkpoint, "running_alert_counts", **trigger)


def read_numbered(spark: SparkSession, out: str) -> DataFrame:
    return store.read_store(spark, f"{out}/numbered", NUMBERED).drop("value", store.COMMIT)
