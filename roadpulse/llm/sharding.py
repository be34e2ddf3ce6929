"""Assign documents to shards of bounded size by extendible hashing.

A document's address is the bit string of its hash. The directory starts with
one bucket for all documents; a bucket that exceeds the byte limit splits on
the next bit, and all others stay as they are, until every bucket fits. Buckets
are weighed by grouped sums over all documents, several bits a pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir

#: Bits of an address: 64 of the content's hash, then 64 of the row's.
ADDRESS_BITS = 128


def bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def weighed_addresses(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, address and bytes of each row, stored so that they stay the same.

    Only rows that are equal in id and text share the first 64 bits. The other
    bits tell them apart, so no group of copies is too large to split.
    """
    folder = new_run_dir(docs.sparkSession, "shards")
    docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.xxhash64(id_col, text_col).alias("content"),
        F.xxhash64(F.monotonically_increasing_id()).alias("row")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder).select(
        "id", "n_bytes", F.concat(bits(F.col("content")), bits(F.col("row"))).alias("address"))


def split_buckets(rows: DataFrame, limit: int, depth: int, step: int) -> DataFrame:
    """Buckets of the prefixes of ``depth`` to ``depth + step`` bits.

    One row per prefix of ``depth + step`` bits: ``shard``, the shortest prefix
    of it that fits the limit or has one row, with its size; null where none does.
    """
    fine = rows.groupBy(F.substring("address", 1, depth + step).alias("prefix")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    levels = fine.select("*", F.explode(F.sequence(F.lit(depth), F.lit(depth + step))).alias("level"))
    sizes = levels.groupBy(F.expr("substring(prefix, 1, level)").alias("shard")).agg(
        F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
    fits = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
    found = levels.select("prefix", F.expr("substring(prefix, 1, level)").alias("shard")).join(fits, "shard")
    return fine.select("prefix").join(
        found.groupBy("prefix").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"),
                                             F.length("shard")).alias("found")), "prefix", "left")


def assign_shards(docs: DataFrame, shard_bytes: int = 64 << 20, id_col: str = "doc_id",
                  text_col: str = "text", step: int = 8) -> DataFrame:
    """One row per document row: id, ``n_bytes``, ``shard`` and the shard's size.

    ``shard`` is the bucket's bit prefix; it is empty when all documents fit one
    shard. A single document above the limit gets a shard of its own. Null
    texts have no bytes.
    """
    spark = docs.sparkSession
    rest = weighed_addresses(docs, id_col, text_col)
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    # the first pass reaches prefixes that hold a sixteenth of a shard on average
    depth, reach = 0, max(step, (16 * total // shard_bytes).bit_length())
    done = None
    while depth < ADDRESS_BITS:
        reach = min(reach, ADDRESS_BITS - depth)
        folder = new_run_dir(spark, "shards")
        placed = rest.withColumn("prefix", F.substring("address", 1, depth + reach)).join(
            split_buckets(rest, shard_bytes, depth, reach), "prefix")
        placed.select("id", "n_bytes", "address", "found").write.parquet(folder)
        placed = spark.read.parquet(folder)
        fitting = placed.where(F.col("found").isNotNull()).select(
            F.col("id").alias(id_col), "n_bytes", "found.*")
        done = fitting if done is None else done.unionByName(fitting)
        rest = placed.where(F.col("found").isNull()).drop("found")
        if rest.isEmpty():
            break
        depth, reach = depth + reach, step
    return done


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as one folder per shard; ids must be unique."""
    placed = docs.join(shards.select(id_col, F.concat(F.lit("b"), "shard").alias("shard")), id_col)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
