"""Topics as logs: partitions of numbered records that any job can read from any offset.

A topic is a table written in commits (``sources.store``), one for each append. Records
of a key share a partition, and a partition's offsets run from 0 without gaps, in the
order of the records' source ids. Readers start at the earliest or the latest record or
at stored offsets, and read a topic as a table or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.scan import row_numbers
from roadpulse.sources import store

RECORDS = ("source_id BIGINT, partition INT, offset BIGINT, key STRING, record_ts TIMESTAMP, value STRING")
OFFSETS = "partition INT, next BIGINT"
EARLIEST, LATEST = "earliest", "latest"

#: Next offset to read of each partition; partitions left out are read from 0.
Offsets = dict[int, int]


def append(records: DataFrame, root: str, number: int, partitions: int = 8) -> bool:
    """Append ``source_id, key, record_ts, value`` as commit ``number``; repeated, it adds nothing.

    Source ids are unique and above those of earlier appends. Keys are equal if their
    texts are; records without a key share a partition.
    """
    ends = end_offsets(records.sparkSession, root, number)
    part = F.pmod(F.xxhash64(F.coalesce("key", F.lit(""))), F.lit(partitions)).cast("int")
    numbered = row_numbers(records.withColumn("partition", part), ["partition"], "source_id", "offset")
    return store.commit(numbered.withColumn("offset", F.col("offset") + start_of(ends)).select(
        "source_id", "partition", "offset", "key", "record_ts", "value"), root, number)


def start_of(offsets: Offsets) -> "F.Column":
    """The offset that ``offsets`` has for a row's partition, else 0."""
    if not offsets:
        return F.lit(0)
    pairs = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
    return F.coalesce(pairs[F.col("partition")], F.lit(0))


def end_offsets(spark: SparkSession, root: str, before: int | None = None) -> Offsets:
    """The offset after each partition's last record."""
    ends = store.read_store(spark, root, RECORDS, before).groupBy("partition").agg(F.max("offset") + 1)
    return dict(map(tuple, ends.collect()))


def offsets_from(spark: SparkSession, root: str, start: str | Offsets) -> Offsets:
    if start == LATEST:
        return end_offsets(spark, root)
    return {} if start == EARLIEST else start


def read_topic(spark: SparkSession, root: str, start: str | Offsets = EARLIEST,
               end: Offsets | None = None) -> DataFrame:
    """A topic's records as a table, from ``start`` up to, but not including, ``end``."""
    rows = store.read_store(spark, root, RECORDS).drop(store.COMMIT).where(
        F.col("offset") >= start_of(offsets_from(spark, root, start)))
    return rows if end is None else rows.where(F.col("offset") < start_of(end))


def topic_stream(spark: SparkSession, root: str, commits_per_batch: int | None = None) -> DataFrame:
    """A topic as a stream; ``stream_records`` gives the records of each micro-batch."""
    return store.commit_stream(spark, root, commits_per_batch)


def stream_records(batch: DataFrame, start: Offsets) -> DataFrame:
    """A micro-batch's records, those before ``start`` (see ``offsets_from``) left out."""
    return store.read_commits(batch, RECORDS).drop(store.COMMIT).where(F.col("offset") >= start_of(start))


def save_offsets(spark: SparkSession, root: str, offsets: Offsets, number: int) -> None:
    """Store how far a reader has come; ``root`` is the reader's own table."""
    rows = spark.createDataFrame(list(offsets.items()), OFFSETS)
    store.commit(rows, root, number)


def saved_offsets(spark: SparkSession, root: str) -> Offsets:
    """The offsets that the reader stored last; none before its first time."""
    rows = store.latest(store.read_store(spark, root, OFFSETS), ["partition"])
    return {row.partition: row.next for row in rows.collect()}
