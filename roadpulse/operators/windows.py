"""Epoch-aligned hopping and tumbling windows on integer millisecond times.

A hopping window of ``size_ms`` every ``hop_ms`` starts at each multiple of
``hop_ms``; a row at time ``t`` belongs to every window with
``start <= t < start + size_ms``. On tables the windows are generated per
row with a short ``explode`` (Spark plans it as one Generate inside the
code-generated stage) and then grouped.

Windows overlap, so a row has many copies. ``in_blocks`` exchanges the rows by
session and block of time before they are copied: grouping by ``WINDOW`` then needs
no exchange of the copies, and a busy session still spreads over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv


#: What windows made from ``in_blocks`` are grouped by.
WINDOW = ["key", "_block", "window_start_ms"]
BLOCK_MS = 60_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def block_ranges(df: DataFrame, first_ms: Column, last_ms: Column, hop_ms: int,
                 span_ms: int) -> DataFrame:
    """One copy of each row per block that holds some of its windows.

    The row's windows start from ``first_ms`` to ``last_ms``, less than ``span_ms``
    apart; ``_first`` and ``_last`` are the starts within the block.
    """
    length = max(BLOCK_MS, span_ms)
    length += -length % hop_ms  # blocks begin at a window's start
    ranged = df.withColumns({"_first": first_ms, "_last": last_ms})
    blocks = F.explode_outer(F.sequence(idiv("_first", length), idiv("_last", length)))
    return ranged.withColumn("_block", blocks).withColumns({
        "_first": F.greatest("_first", F.col("_block") * length),
        "_last": F.least("_last", F.col("_block") * length + length - hop_ms)})


def into_windows(ranges: DataFrame, hop_ms: int) -> DataFrame:
    """Copy rows of ``block_ranges`` into their windows."""
    starts = F.explode_outer(F.sequence("_first", "_last", F.lit(hop_ms).cast("bigint")))
    return ranges.withColumn("window_start_ms", starts).drop("_first", "_last")


def in_blocks(ranges: DataFrame, hop_ms: int, many_copies: bool = False) -> DataFrame:
    """Exchange rows of ``block_ranges`` by ``key`` and block, then copy them into their windows.

    Spark joins small partitions into one task by their size before the copies are made.
    With ``many_copies`` each partition stays a task of its own, to hold fewer of them.
    """
    number = [int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if many_copies else []
    return into_windows(ranges.repartition(*number, "key", "_block"), hop_ms)


def until_replaced(ranges: DataFrame, keys: list[str], order: str, hop_ms: int) -> DataFrame:
    """Shorten each range by the windows that it shares with the next row of its ``keys``.

    For merges that keep the last row in ``order`` of each window and ``keys``: what is
    cut off would lose there. A range that the next one would cut in two stays whole,
    so a window may still have several rows.
    """
    following = Window.partitionBy("key", "_block", *keys).orderBy(order)
    paired = ranges.withColumns({"_from": F.lead("_first").over(following), "_to": F.lead("_last").over(following)})
    first, last, start, end = map(F.col, ("_first", "_last", "_from", "_to"))
    shared = (start <= last) & (end >= first)
    return paired.withColumns({
        "_first": F.when(shared & (start <= first), end + hop_ms).otherwise(first),
        "_last": F.when(shared & (start > first) & (end >= last), start - hop_ms).otherwise(last),
    }).where("_first <= _last").drop("_from", "_to")


def window_rows(df: DataFrame, time_ms, size_ms: int, hop_ms: int, many_copies: bool = False) -> DataFrame:
    """One copy of each row per hopping window holding it, to be grouped by ``WINDOW``.

    ``many_copies`` is that of ``in_blocks``.
    """
    if size_ms <= 0 or hop_ms <= 0:
        raise ValueError("window size and hop must be positive")
    t = _c(time_ms)
    last = idiv(t, hop_ms) * F.lit(hop_ms)
    first = idiv(t - F.lit(size_ms), hop_ms) * F.lit(hop_ms) + F.lit(hop_ms)
    # windows that are shorter than their hop may miss the row
    held = df.where(last + F.lit(size_ms) > t) if size_ms % hop_ms else df
    return in_blocks(block_ranges(held, first, last, hop_ms, size_ms), hop_ms, many_copies)
