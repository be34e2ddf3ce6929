"""Sinks: keyed JSON records and durable tables.

Writes go to folders given by the caller (the cluster's shared storage).
Each write replaces its target, so a retried job or a replayed batch
leaves the same content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alert_text() -> Column:
    """An alert row as JSON text in the console's form.

    ``{"alert": {"title", "id"?, "timestamp", "location": {...}}}``; the
    id member is left out when null, as the rule detector does.
    """
    alert = F.struct("title", "id", F.col("alert_ms").alias("timestamp"),
                     F.struct("latitude", "longitude").alias("location"))
    return F.to_json(F.struct(alert.alias("alert")))


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as topic records keyed by session."""
    return alerts.select("key", alert_text().alias("value"))


def write_records(records: DataFrame, path: str) -> None:
    """Write ``key, value`` records as JSON lines (one folder per topic)."""
    records.write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a durable Parquet table, replacing the target."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
