"""Declared schemas and batch readers for the landed tables.

Every table is read with its declared schema, so a scan never infers types
and only the columns a job selects are read from Parquet. Landing replays
(rows equal in their landing id) are removed with ``distinct_landed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTED_BODIES = ("post_id BIGINT, received_ts TIMESTAMP, "
                 "content_type STRING, body STRING")
RECORDS = "rec_offset BIGINT, rec_key STRING, record_ts TIMESTAMP, value STRING"
SERIES_POINTS = ("batch_id BIGINT, line_no INT, _measurement STRING, "
                 "sessionId STRING, deviceId STRING, _time BIGINT, "
                 "_field STRING, _value DOUBLE")
CRASH_SAMPLES = ("sample_id BIGINT, sample_time TIMESTAMP, session_id STRING, "
                 "device_id STRING, accel_x DOUBLE, accel_y DOUBLE, "
                 "accel_z DOUBLE, crash BOOLEAN")

SCHEMAS = {
    "posted_bodies": POSTED_BODIES,
    "frame_records": RECORDS,
    "alert_records": RECORDS,
    "series_points": SERIES_POINTS,
    "crash_samples": CRASH_SAMPLES,
}

# Columns that identify a landed row; two rows equal in them are copies.
LANDING_IDS = {
    "posted_bodies": ["post_id"],
    "frame_records": ["rec_offset"],
    "alert_records": ["rec_offset"],
    "series_points": ["batch_id", "line_no"],
    "crash_samples": ["sample_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               spread: bool = True) -> DataFrame:
    """Read one landed table with its declared schema.

    With ``spread``, rows are dealt out by their landing id, so that decoding
    runs on every core even if the files cannot be split. The replay removal
    that follows needs just that, and adds no exchange of its own.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.repartition(*LANDING_IDS[name]) if spread else df


def distinct_landed(df: DataFrame, name: str) -> DataFrame:
    """Drop landing replays: rows equal in the table's landing id."""
    return df.dropDuplicates(LANDING_IDS[name])



def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled sample export written as CSV with a header row.

    The declared schema is applied (no type inference); columns are matched
    by the header's names, so their order in the file does not matter.
    """
    schema = T.StructType.fromDDL(CRASH_SAMPLES)
    raw = spark.read.option("header", "true").csv(path)  # every column as text
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def write_training_csv(samples: DataFrame, path: str) -> None:
    """Export labelled samples as CSV with a header row."""
    samples.write.mode("overwrite").option("header", "true").csv(path)
