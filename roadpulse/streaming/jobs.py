"""Continuous jobs without keyed event-time state.

Each ``*_stream`` function starts a query over a landing folder and returns
it; ``read_*`` functions read the job's output as a table. Output folders
hold one partition per micro-batch, written idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import decode as Dc
from roadpulse.operators import fleet as Fl
from roadpulse.operators import gateway as G
from roadpulse.operators import metrics as M
from roadpulse.plans.archive import archive_batch
from roadpulse.streaming.common import BATCH, read_batches, read_landing, start, write_batch


def gateway_ingest_stream(spark: SparkSession, landing: str, out: str,
                          checkpoint: str, files_per_trigger: int | None = None,
                          **trigger) -> StreamingQuery:
    """Accepted records and rejects with reasons, per micro-batch."""
    stream = read_landing(spark, "posted_bodies", landing, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = G.gateway_records(G.gateway_ingest(batch))
        write_batch(rows, out, batch_id)
    return start(stream, process, checkpoint, "gateway_ingest", **trigger)


def read_output(spark: SparkSession, out: str) -> DataFrame | None:
    df = read_batches(spark, out)
    return None if df is None else df.drop(BATCH)


def console_relay_stream(spark: SparkSession, landing_frames: str,
                         landing_alerts: str, out: str, checkpoint: str,
                         files_per_trigger: int | None = None,
                         **trigger) -> list[StreamingQuery]:
    """Relay both feeds; each feed has its own query and checkpoint."""
    queries = []
    for source, table, landing in (("frames", "frame_records", landing_frames),
                                   ("alerts", "alert_records", landing_alerts)):
        stream = read_landing(spark, table, landing, files_per_trigger)

        def process(batch: DataFrame, batch_id: int, source=source) -> None:
            write_batch(Fl.relay_messages(batch, source), f"{out}/{source}", batch_id)
        queries.append(start(stream, process, f"{checkpoint}/{source}",
                             f"console_relay_{source}", **trigger))
    return queries


def read_relay(spark: SparkSession, out: str) -> DataFrame:
    parts = [read_output(spark, f"{out}/{s}") for s in ("frames", "alerts")]
    parts = [p for p in parts if p is not None]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def metrics_relay_stream(spark: SparkSession, landing: str, out: str,
                         checkpoint: str, prefix: str = "telemetry",
                         topic: str = "metrics", key: str = "metrics",
                         unit: str = "1ns", files_per_trigger: int | None = None,
                         **trigger) -> StreamingQuery:
    """Publish agent metrics; metrics that cannot be encoded go to ``skipped``.

    Both are parts of the same rows. They are counted while the records are
    written, so a micro-batch is computed again only if it has skipped metrics.
    """
    stream = read_landing(spark, "posted_bodies", landing, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        skipped = F.col("message").isNull()
        records = M.metric_records(M.agent_metrics(batch, distinct=False), prefix, topic, key, unit)
        seen = Observation()
        counted = records.observe(seen, F.count_if(skipped).alias("skipped"))
        write_batch(counted.where(~skipped), f"{out}/records", batch_id)
        if seen.get["skipped"]:
            write_batch(records.where(skipped).select("post_id", "position"), f"{out}/skipped", batch_id)
    return start(stream, process, checkpoint, "metrics_relay", **trigger)


def fleet_state_stream(spark: SparkSession, landing: str, out: str,
                       checkpoint: str, zero_is_missing: bool = False,
                       files_per_trigger: int | None = None,
                       **trigger) -> StreamingQuery:
    """Keep each vehicle's latest state; a micro-batch emits only vehicles
    with new telemetry (update mode) and upserts them.

    The state is a streaming aggregate (latest value of each field by
    arrival order), held in the state store; repeated records change
    nothing because every aggregate is a maximum.
    """
    stream = read_landing(spark, "frame_records", landing, files_per_trigger,
                          distinct=False)
    frames = Dc.decode_frames(stream, distinct=False)
    state = Fl.vehicle_state(Fl.telemetry_rows(frames, zero_is_missing), zero_is_missing)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
    return start(state, process, checkpoint, "fleet_state", output_mode="update",
                 **trigger)


def read_fleet_state(spark: SparkSession, out: str) -> DataFrame:
    """The state table: each vehicle's row from the last batch that changed it."""
    rows = read_batches(spark, out)
    cols = [c for c in rows.columns if c not in ("name", BATCH)]
    latest = rows.groupBy("name").agg(
        F.max_by(F.struct(*cols), F.col(BATCH)).alias("s"))
    return latest.select("name", *[F.col(f"s.{c}").alias(c) for c in cols])


def archive_table_stream(spark: SparkSession, landing: str, out: str,
                         checkpoint: str, files_per_trigger: int | None = None,
                         **trigger) -> StreamingQuery:
    """Archive frame records into the evolving table, one batch per micro-batch."""
    stream = read_landing(spark, "frame_records", landing, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        archive_batch(spark, batch, f"{out}/table", f"{out}/quarantine", batch_id)
    return start(stream, process, checkpoint, "archive_table", **trigger)
