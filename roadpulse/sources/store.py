"""Tables written in numbered commits, which readers see whole or not at all.

A commit writes its files to a folder of their own and then one line in the table's
log. Readers take the folders that the log names, so files of an unfinished or failed
commit are never read, and a commit repeated after a failure adds nothing.

Many small commits make reads slow. Compaction writes one merged copy of them and
names it in one line of the log, which stands for all commits up to its own. The
files it replaces stay, so a reader that began before still has a complete table;
storage rules or an operator may delete them later.

The log itself is a folder of small files that appear one by one: a stream over it
is a stream of commits (``commit_stream``), however many files each one has.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT = "commit"
#: ``through`` is set on a compacted copy: the last commit that it includes. ``first``
#: is the first of several commits that were loaded together; ``commit`` is the last.
LOG = "first BIGINT, commit BIGINT, through BIGINT, folder STRING"


def log_entries(spark: SparkSession, root: str) -> list[Row]:
    """What was committed, oldest first: one short line for each commit."""
    try:
        return sorted(spark.read.schema(LOG).json(f"{root}/log").collect(),
                      key=lambda e: (e.commit, e.through is not None))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def live_entries(entries: list[Row], before: int | None = None) -> list[Row]:
    """The latest compacted copy and the commits after it, of those numbered below ``before``."""
    known = [e for e in entries if before is None or e.commit < before]
    copies = [e for e in known if e.through is not None]
    newest = copies[-1] if copies else None
    later = {}
    for e in known:
        if e.through is None and (newest is None or e.commit > newest.through):
            later.setdefault(e.commit, e)
    return ([newest] if newest else []) + list(later.values())


def _write(rows: DataFrame, root: str, first: int, commit: int, through: int | None,
           partition_by: Sequence[str]) -> None:
    folder = f"{root}/data/load={commit}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by).parquet(folder)
    line = rows.sparkSession.range(1).coalesce(1).select(
        F.lit(first).alias("first"), F.lit(commit).alias(COMMIT), F.lit(through).alias("through"), F.lit(folder).alias("folder"))
    line.write.mode("append").json(f"{root}/log")


def commit(rows: DataFrame, root: str, number: int, partition_by: Sequence[str] = ()) -> bool:
    """Add ``rows`` as commit ``number``; False if the table has that commit already.

    All commits of a table are partitioned by the same columns.
    """
    if any(e.commit == number and e.through is None for e in log_entries(rows.sparkSession, root)):
        return False
    _write(rows.withColumn(COMMIT, F.lit(number).cast("bigint")), root, number, number, None, partition_by)
    return True


def load_commits(rows: DataFrame, root: str, partition_by: Sequence[str] = ()) -> bool:
    """Add many commits at once; ``rows`` has ``commit``, the number of each row's own.

    Numbers rise from load to load. A load repeated after a failure adds nothing.
    """
    known = max((e.commit for e in log_entries(rows.sparkSession, root)), default=None)
    fresh = rows if known is None else rows.where(F.col(COMMIT) > known)
    span = fresh.agg(F.min(COMMIT), F.max(COMMIT)).first()
    if span[1] is None:
        return False
    _write(fresh, root, *span, None, partition_by)
    return True


def read_store(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows, with the ``commit`` that wrote each; only commits below ``before``, if given."""
    return read_entries(spark, live_entries(log_entries(spark, root), before), schema)


def read_entries(spark: SparkSession, entries: list[Row], schema: str) -> DataFrame:
    schema = f"{schema}, {COMMIT} BIGINT"
    if not entries:
        # the filter tells the optimizer that there are no rows, so joins with them exchange nothing
        return spark.createDataFrame([], schema).where("false")
    # folders may have partitions below them, which are named from the table's own folder on
    reader = spark.read.schema(schema).option("basePath", entries[0].folder.rsplit("/", 1)[0])
    return reader.parquet(*[e.folder for e in entries]).drop("load")


def compact(spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame],
            before: int | None = None, partition_by: Sequence[str] = ()) -> bool:
    """Replace all commits so far by one copy of their merged rows; False if there is nothing new.

    ``merge`` keeps the column ``commit``, so that later writes still win over the copy.
    """
    live = live_entries(log_entries(spark, root), before)
    if not live or (len(live) == 1 and live[0].through is not None):
        return False
    last = max(e.commit for e in live)
    _write(merge(read_entries(spark, live, schema)), root, live[0].first, last, last, partition_by)
    return True


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows that share a key, the one that the latest commit wrote."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), COMMIT).alias("_newest"))
    return newest.select(*keys, "_newest.*").select(*rows.columns)


def commit_stream(spark: SparkSession, root: str, commits_per_batch: int | None = None) -> DataFrame:
    """A stream of the table's commits, from the first one on.

    ``read_commits`` gives the rows of a micro-batch of it.
    """
    reader = spark.readStream.schema(LOG)
    if commits_per_batch:
        reader = reader.option("maxFilesPerTrigger", commits_per_batch)
    return reader.json(f"{root}/log")


def read_commits(batch: DataFrame, schema: str) -> DataFrame:
    """The rows that a micro-batch of commits added; compaction adds none."""
    entries = {e.commit: e for e in batch.where("through IS NULL").collect()}
    return read_entries(batch.sparkSession, list(entries.values()), schema)
