"""Ordered scans per key that stay spread over the cluster.

A running maximum or a carried-forward value "per session in arrival
order" is naturally a window over the whole session. One session may hold
a large share of all rows, and a window partitioned by session alone would
put all of it into one task. These scans cut the arrival order into blocks
of ``block_size`` offsets instead:

1. per (key, block): the block's aggregate (max, or last non-null value);
2. per key: a running aggregate over the block summaries of earlier blocks,
   which are ``block_size`` times fewer than the rows;
3. per (key, block): the running aggregate within the block, combined with
   the value carried in from step 2.

Steps 1 and 3 are partitioned by (key, block) and so never hold more than
``block_size`` rows of one session in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv

DEFAULT_BLOCK = 1 << 16


def _with_block(df: DataFrame, order: str, block_size: int) -> DataFrame:
    return df.withColumn("_blk", idiv(order, block_size))


def running_max_before(df: DataFrame, key: str, order: str, value: str,
                       out: str = "max_before",
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows earlier in ``order``.

    NULL for a key's first row. ``order`` must be unique within a key.
    """
    d = _with_block(df, order, block_size)
    blocks = d.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = blocks.select(key, "_blk",
                          F.max("_bmax").over(earlier_blocks).alias("_prior"))
    earlier_rows = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = d.withColumn("_within", F.max(value).over(earlier_rows))
    return (within.join(prior, [key, "_blk"])
            .withColumn(out, F.greatest("_prior", "_within"))
            .drop("_blk", "_prior", "_within"))


def carry_forward(df: DataFrame, key: str, order: str, cols: list[str],
                  suffix: str = "_carried",
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``<col><suffix>``: the key's latest non-null ``col`` at or before the row."""
    d = _with_block(df, order, block_size)
    blocks = d.groupBy(key, "_blk").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_b{i}")
        for i, c in enumerate(cols)])
    earlier_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = blocks.select(key, "_blk", *[
        F.last(f"_b{i}", ignorenulls=True).over(earlier_blocks).alias(f"_p{i}")
        for i in range(len(cols))])
    upto_row = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    within = d.select("*", *[
        F.last(c, ignorenulls=True).over(upto_row).alias(f"_w{i}")
        for i, c in enumerate(cols)])
    joined = within.join(prior, [key, "_blk"])
    for i, c in enumerate(cols):
        joined = joined.withColumn(c + suffix, F.coalesce(f"_w{i}", f"_p{i}"))
    return joined.drop("_blk", *[f"_w{i}" for i in range(len(cols))],
                       *[f"_p{i}" for i in range(len(cols))])


def row_numbers(df: DataFrame, keys: list[str], order: str, out: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the row's number within its group in ``order``, from 0, without gaps.

    For groups of any size; ``order`` must be unique within a group.
    """
    d = _with_block(df, order, block_size)
    blocks = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*keys, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"))
    within = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (d.withColumn("_within", F.row_number().over(within) - 1).join(prior, [*keys, "_blk"])
            .withColumn(out, (F.col("_prior") + F.col("_within")).cast("bigint"))
            .drop("_blk", "_within", "_prior"))


def running_count_before(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``count_before``: rows of the same group earlier in ``order``.

    For groups bounded by construction (a key and a time bucket), where a
    window per group is small.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("count_before",
                         (F.row_number().over(w) - 1).cast("bigint"))


def global_rank(df: DataFrame, order_cols: list, out: str = "rank") -> DataFrame:
    """Add a 1-based rank in a global order without a single-task window.

    The rows are range-partitioned and sorted once and written as a
    checkpoint, so both passes below see the same partitions. Each row's
    rank is the number of rows in earlier partitions (a table with one row
    per partition, broadcast) plus its position within its partition.
    """
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    ids = ordered.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"))
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data: bounded by the partition
    # count, never by the number of rows.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ids.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.coalesce("_off", F.lit(0)) + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def totals_after(df: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """Add ``<col>_after``: the column's sum over all rows later in ``order``.

    ``order`` must be unique. The rows are range-partitioned and sorted once,
    as in ``global_rank``; what later partitions add is one row per partition.
    """
    ordered = df.orderBy(order).checkpoint(eager=True).withColumn(
        "_pid", F.spark_partition_id())
    later = Window.orderBy(F.desc("_pid")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ordered.groupBy("_pid").agg(*[F.sum(c).alias(f"_s_{c}") for c in cols]).select(
        "_pid", *[F.coalesce(F.sum(f"_s_{c}").over(later), F.lit(0)).alias(f"_l_{c}")
                  for c in cols])
    within = Window.partitionBy("_pid").orderBy(F.desc(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ordered.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_w_{c}")
                                  for c in cols])
            .join(F.broadcast(carried), "_pid")
            .select(*df.columns, *[(F.col(f"_w_{c}") + F.col(f"_l_{c}")).alias(f"{c}_after")
                                   for c in cols]))
