"""Properties: blocked scans equal whole-key windows, splits are stable,
global ranks are dense, and repartitioning changes no result."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadpulse.operators import model as Md
from roadpulse.operators.scan import carry_forward, global_rank, running_max_before

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(ROWS, st.integers(1, 7))
def test_blocked_scans_equal_whole_key_windows(spark, rows, block):
    data = [(k, i, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "key string, seq long, v long")
    got = {r.seq: (r.max_before, r.v_carried) for r in carry_forward(
        running_max_before(df, "key", "seq", "v", block_size=block),
        "key", "seq", ["v"], block_size=block).collect()}
    w_before = Window.partitionBy("key").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    w_upto = Window.partitionBy("key").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0)
    want = {r.seq: (r.m, r.c) for r in df.select(
        "seq", F.max("v").over(w_before).alias("m"),
        F.last("v", ignorenulls=True).over(w_upto).alias("c")).collect()}
    assert got == want


def test_split_depends_only_on_id_and_seed(spark):
    ids = list(range(20_000))
    random.Random(7).shuffle(ids)
    df = spark.createDataFrame([(i, 0.0, 0.0, 0.0, i % 17 == 0) for i in ids],
                               "sample_id long, accel_x double, accel_y double, "
                               "accel_z double, crash boolean")
    prepared = Md.prepare_samples(df.withColumn("sample_time", F.current_timestamp()))
    a = {r.sample_id: r.is_test for r in Md.split_samples(prepared).collect()}
    b = {r.sample_id: r.is_test for r in
         Md.split_samples(prepared.repartition(13).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) < 0.01
    positives = [a[i] for i in a if i % 17 == 0]
    assert abs(sum(positives) / len(positives) - 0.2) < 2 / len(positives) ** 0.5


def test_global_rank_is_dense_and_ordered(spark):
    data = [(i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(data, "id long, v long").repartition(5)
    ranked = global_rank(df, [F.desc("v"), F.desc("id")]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 3001))
    assert [(r.v, r.id) for r in by_rank] == sorted(((v, i) for i, v in data), reverse=True)
