"""A micro-batch of the detectors reads its rows once."""

from pyspark.sql import functions as F

from roadpulse.streaming import alarm as A


def test_rows_of_a_micro_batch_are_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(ms):
        reads.add(1)
        return ms
    rows = spark.range(20).select(
        F.lit("k").alias("key"), F.col("id").alias("rec_offset"), counted(F.col("id") * 1000).alias("event_ms"),
        *[F.lit(1.0).alias(c) for c in ("x", "y", "z", "latitude", "longitude")], F.lit(1).alias("prediction"))
    A.detect(rows, A.MODEL, F.col("flagged") > 0, 15_000, "crash", str(tmp_path), 0)
    assert reads.value == 20
    assert A.read_alerts(spark, str(tmp_path)).count() == 2
