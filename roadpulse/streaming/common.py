"""Shared plumbing for the continuous jobs.

Every job reads a landing folder as a file stream with the table's declared
schema, drops landing replays with streaming deduplication on the landing
id, and writes each micro-batch with ``foreachBatch`` into a partition named
by the batch id. Writing a batch id again replaces its partition, so a batch
replayed after a failure leaves the output unchanged; the checkpoint records
progress so a restart resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.session import use_json_settings
from roadpulse.sources.tables import LANDING_IDS, SCHEMAS

BATCH = "batch_id"


def read_landing(spark: SparkSession, table: str, folder: str,
                 files_per_trigger: int | None = None,
                 distinct: bool = True) -> DataFrame:
    """A stream over Parquet files landing in ``folder``, replays dropped.

    The deduplication keeps every landing id seen in the state store, so a
    copy is dropped even when it arrives in a later micro-batch.
    """
    use_json_settings(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(folder)
    return stream.dropDuplicates(LANDING_IDS[table]) if distinct else stream


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the partition of ``batch_id`` under ``path`` with ``df``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, before: int | None = None,
                 schema: str | None = None) -> DataFrame | None:
    """All written batches (optionally only those before a batch id).

    Returns None when nothing was written yet.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} BIGINT")
    try:
        df = reader.parquet(path)
    except Exception as err:  # nothing written yet
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text \
                or "does not exist" in text:
            return None
        raise
    if before is not None:
        df = df.where(F.col(BATCH) < F.lit(before))
    return df


def start(stream: DataFrame, process, checkpoint: str, name: str,
          available_now: bool = True, processing_time: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Start ``process(batch_df, batch_id)`` over the stream.

    ``available_now`` processes what has landed and stops, which suits
    scheduled runs; ``processing_time`` keeps the job running.
    """
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
