"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each node to the smallest of them all.

    ``links`` has each link once per end. ``keep`` says which neighbours move.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a").where(keep)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns ``node``, ``component``.

    Every round links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, which keeps components and halves paths. Nodes with
    very many links spread over tasks, because minima are partly taken before
    the exchange. Each round's links are stored, so a lost executor costs one
    round at most.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        folder = new_run_dir(spark, "components")
        frame.where("a != b").distinct().write.parquet(folder)
        return spark.read.parquet(folder)

    def both(frame: DataFrame) -> DataFrame:
        return frame.union(frame.select(F.col("b").alias("a"), F.col("a").alias("b")))

    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        large = _to_smallest(both(links), "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.where("a != b").groupBy("a").agg(F.min("b").alias("least"))
        joined = large.where("a != b").join(least, "a")
        links = stored(joined.select("a", F.col("least").alias("b")).union(
            joined.select(F.greatest("b", "least"), F.least("b", "least"))))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node")))
