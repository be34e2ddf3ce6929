"""Jobs over posted bodies: ingest, readings, channels, alignment, metrics."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv
from roadpulse.operators import align as Al
from roadpulse.operators import decode as Dc
from roadpulse.operators import detect as Dt
from roadpulse.operators import gateway as G
from roadpulse.operators import metrics as M
from roadpulse.session import new_run_dir, use_json_settings
from roadpulse.sources import record_log as Rl
from roadpulse.sources import sinks
from roadpulse.sources.tables import distinct_landed, read_table

LOG = logging.getLogger(__name__)


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    use_json_settings(spark)
    return G.gateway_ingest(read_table(spark, folder, "posted_bodies"))


def gateway_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return G.gateway_records(ingested(spark, folder))


def run_gateway_ingest(spark: SparkSession, folder: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write accepted records keyed by session and the quarantined rejects."""
    out_dir = out_dir or new_run_dir(spark, "gateway_ingest")
    rows = gateway_ingest(spark, folder)
    sinks.write_table(rows, f"{out_dir}/ingested")
    stored = sinks.read_back(spark, f"{out_dir}/ingested")
    sinks.write_records(stored.where(F.col("accepted")).select("key", "value"),
                        f"{out_dir}/raw")
    sinks.write_table(stored.where(~F.col("accepted")), f"{out_dir}/quarantine")
    return stored


def readings(spark: SparkSession, folder: str) -> DataFrame:
    accepted = ingested(spark, folder).where(F.col("accepted"))
    return G.envelope_readings(accepted)


def envelope_readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder).drop("values")


def reading_channels(spark: SparkSession, folder: str) -> DataFrame:
    return G.reading_channels(readings(spark, folder))


def channel_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return G.channel_inventory(reading_channels(spark, folder))


def upload_delay_quantiles(spark: SparkSession, folder: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Per device, quantiles of receipt time minus the body's last sample time."""
    r = readings(spark, folder).where(
        F.col("time").isNotNull() & F.col("deviceId").isNotNull())
    per_body = r.groupBy("post_id", "deviceId").agg(
        F.max("time").alias("last_ns"), F.max("record_ts").alias("record_ts"))
    delays = per_body.select(
        "deviceId",
        (F.unix_millis("record_ts") - idiv("last_ns", 1_000_000)).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("bodies"), q.alias("_q"),
        F.max("delay_ms").alias("max_ms")).select(
        "deviceId", "bodies",
        F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"), "max_ms")


def active_sessions_hourly(spark: SparkSession, folder: str,
                           rsd: float = 0.005) -> DataFrame:
    """Per UTC hour: exact bodies and approximate distinct sessions (HyperLogLog++)."""
    accepted = ingested(spark, folder).where(
        F.col("accepted") & F.col("key").isNotNull())
    hour = F.timestamp_seconds(idiv(F.unix_seconds("record_ts"), 3600) * 3600)
    # Each body is one row here. A distinct count would keep a sketch of the sessions
    # for every body instead of one for every hour.
    return accepted.groupBy(hour.alias("hour_start")).agg(
        F.count("post_id").alias("bodies"),
        F.approx_count_distinct("key", rsd).alias("sessions"))


def aligned(spark: SparkSession, folder: str) -> DataFrame:
    return Al.sensor_table(readings(spark, folder))


def sensor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned sensor rows from raw posted bodies."""
    return aligned(spark, folder)


def store_sensor_table(spark: SparkSession, folder: str, out_dir: str,
                       readings_df: DataFrame | None = None) -> DataFrame:
    """Write the aligned rows as a durable table and read them back."""
    rows = Al.sensor_table(readings_df) if readings_df is not None else aligned(spark, folder)
    sinks.write_table(rows, f"{out_dir}/sensor_table")
    return sinks.read_back(spark, f"{out_dir}/sensor_table")


def crashes_from_bodies_stages(spark: SparkSession, folder: str,
                               out_dir: str | None = None,
                               readings_df: DataFrame | None = None) -> dict:
    """Raw bodies to alerts, with the aligned rows stored between the stages.

    Returns the DataFrames of each stage, all reading the stored table.
    """
    out_dir = out_dir or new_run_dir(spark, "crashes_from_bodies")
    table = store_sensor_table(spark, folder, out_dir, readings_df)
    rows = Dt.detector_rows(Al.aligned_as_frames(table))
    windows = Dt.force_windows(rows)
    candidates = Dt.crash_candidates(windows)
    alerts = Dt.to_alerts(Dt.first_per_bucket(candidates, 60_000))
    return {"out_dir": out_dir, "aligned": table, "detector_rows": rows,
            "force_windows": windows, "candidates": candidates, "alerts": alerts}


def crashes_from_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Which sessions crashed, when and where, from raw bodies."""
    alerts = crashes_from_bodies_stages(spark, folder)["alerts"]
    return alerts.select("key", "alert_ms", "latitude", "longitude")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage from bodies to alerts, stored with the run.

    The bodies are decoded once and kept for the run; the later stages read
    the stored aligned table.
    """
    ing = ingested(spark, folder).persist()
    try:
        accepted = ing.where(F.col("accepted"))
        reading_rows = G.envelope_readings(accepted)
        stages = crashes_from_bodies_stages(spark, folder, readings_df=reading_rows)
        parts = [
            ("bodies", ing),
            ("accepted", accepted),
            ("readings", reading_rows),
            ("aligned_rows", stages["aligned"]),
            ("detector_rows", stages["detector_rows"]),
            ("force_windows", stages["force_windows"]),
            ("candidates", stages["candidates"]),
            ("alerts", stages["alerts"]),
        ]
        counts = None
        for name, df in parts:
            one = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("stage"), "rows")
            counts = one if counts is None else counts.unionByName(one)
        sinks.write_table(counts.coalesce(1), f"{stages['out_dir']}/stage_counts")
    finally:
        ing.unpersist()
    return sinks.read_back(spark, f"{stages['out_dir']}/stage_counts")


def record_log(spark: SparkSession, folder: str, partitions: int = 8,
               out_dir: str | None = None) -> DataFrame:
    """All landed feeds as topics of one log, read back from the earliest record."""
    out_dir = out_dir or new_run_dir(spark, "record_log")
    feeds = {"raw": gateway_ingest(spark, folder).where("accepted").withColumnRenamed("post_id", "source_id")}
    for topic, table in (("sensor-data", "frame_records"), ("events", "alert_records")):
        feeds[topic] = distinct_landed(read_table(spark, folder, table), table).withColumnsRenamed(
            {"rec_offset": "source_id", "rec_key": "key"})
    topics = []
    for topic, records in feeds.items():
        Rl.append(records, f"{out_dir}/{topic}", 0, partitions)
        topics.append(Rl.read_topic(spark, f"{out_dir}/{topic}").select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, topics)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected inputs per source and reason, across the landed feeds."""
    use_json_settings(spark)
    bodies = ingested(spark, folder).where(~F.col("accepted")).select(
        F.lit("posted_bodies").alias("source"), "reason",
        F.col("post_id").alias("id"))
    frames = Dc.frame_rejects(read_table(spark, folder, "frame_records")).select(
        F.lit("frame_records").alias("source"), "reason",
        F.col("rec_offset").alias("id"))
    alerts = Dc.alert_rejects(read_table(spark, folder, "alert_records")).select(
        F.lit("alert_records").alias("source"), "reason",
        F.col("rec_offset").alias("id"))
    return bodies.unionByName(frames).unionByName(alerts).groupBy(
        "source", "reason").agg(F.count_distinct("id").alias("rejects"),
                                F.min("id").alias("first_id"))


def agent_metrics(spark: SparkSession, folder: str) -> DataFrame:
    use_json_settings(spark)
    return M.agent_metrics(read_table(spark, folder, "posted_bodies"))


def metrics_relay(spark: SparkSession, folder: str, prefix: str = "telemetry",
                  topic: str = "metrics", key: str = "metrics",
                  unit: str = "1ns", out_dir: str | None = None) -> DataFrame:
    """Publish agent metrics as JSON records; skipped metrics are counted."""
    out_dir = out_dir or new_run_dir(spark, "metrics_relay")
    records = M.metric_records(agent_metrics(spark, folder), prefix, topic, key, unit)
    sinks.write_table(records, f"{out_dir}/records")
    stored = sinks.read_back(spark, f"{out_dir}/records")
    bad = stored.where(F.col("message").isNull())
    skipped = bad.count()
    if skipped:
        LOG.warning("metrics_relay skipped %d metrics that could not be encoded", skipped)
        sinks.write_table(bad.select("post_id", "position"), f"{out_dir}/skipped")
    return stored.where(F.col("message").isNotNull())
