"""Tables written in commits, topics as logs, and the compacted store. All rows are made up for the test."""

import collections
import random

from roadpulse.plans.gateway import record_log
from roadpulse.plans.points import COMMITTED_LINES, compact_store, merge_lines
from roadpulse.sources import record_log as rl
from roadpulse.sources import store

ROWS = "key STRING, n INT"


def content(spark, root, before=None):
    return sorted(map(tuple, store.read_store(spark, root, ROWS, before).collect()))


def test_commits_compaction_and_repeats(spark, tmp_path):
    root = str(tmp_path)
    assert content(spark, root) == []
    for k in range(3):
        assert store.commit(spark.createDataFrame([("a", k), (f"b{k}", k)], ROWS), root, k)
    assert not store.commit(spark.createDataFrame([("again", 1)], ROWS), root, 1)
    before = [("a", k, k) for k in range(3)] + [(f"b{k}", k, k) for k in range(3)]
    assert content(spark, root) == sorted(before)
    assert content(spark, root, before=1) == [("a", 0, 0), ("b0", 0, 0)]
    # files without a line in the log are an unfinished commit
    spark.createDataFrame([("lost", 1)], ROWS).write.parquet(f"{root}/data/load=9-unfinished")
    old_reader = store.read_store(spark, root, ROWS)
    merge = lambda rows: store.latest(rows, ["key"])
    assert store.compact(spark, root, ROWS, merge)
    assert not store.compact(spark, root, ROWS, merge)
    merged = [("a", 2, 2), ("b0", 0, 0), ("b1", 1, 1), ("b2", 2, 2)]
    assert content(spark, root) == merged
    assert old_reader.count() == 6
    store.commit(spark.createDataFrame([("a", 7)], ROWS), root, 3)
    assert content(spark, root) == sorted([*merged, ("a", 7, 3)])
    assert store.latest(store.read_store(spark, root, ROWS), ["key"]).where("key = 'a'").first().n == 7
    assert content(spark, root, before=2) == [("a", 0, 0), ("a", 1, 1), ("b0", 0, 0), ("b1", 1, 1)]


def test_topics_are_read_from_any_offset(spark, tmp_path):
    pick = random.Random(6)
    root, schema = str(tmp_path / "topic"), "source_id BIGINT, key STRING, record_ts TIMESTAMP, value STRING"
    ids = pick.sample(range(1_000_000), 300)
    rows = [(i, pick.choice(["busy", "busy", "a", "A", "b ", None]), None, pick.choice([None, "{", "{}"])) for i in sorted(ids)]
    assert rl.append(spark.createDataFrame(rows[:100], schema).repartition(3), root, 0, 4)
    middle = rl.offsets_from(spark, root, rl.LATEST)
    rl.save_offsets(spark, str(tmp_path / "reader"), middle, 0)
    assert rl.append(spark.createDataFrame(rows[100:], schema).repartition(3), root, 1, 4)
    assert not rl.append(spark.createDataFrame(rows[100:], schema), root, 1, 4)
    found = rl.read_topic(spark, root).collect()
    assert sorted((r.source_id, r.key, r.record_ts, r.value) for r in found) == rows
    parts = collections.defaultdict(list)
    for r in sorted(found, key=lambda r: r.source_id):
        parts[r.partition].append(r.offset)
    assert len(parts) > 1 and all(p == list(range(len(p))) for p in parts.values())
    assert all(len({r.partition for r in found if r.key == key}) == 1 for key in ("busy", "a", "A", None))
    early = {r.source_id for r in rl.read_topic(spark, root, end=middle).collect()}
    late = {r.source_id for r in rl.read_topic(spark, root, rl.saved_offsets(spark, str(tmp_path / "reader"))).collect()}
    assert early == {r[0] for r in rows[:100]} and late == {r[0] for r in rows[100:]}
    assert rl.read_topic(spark, root, rl.LATEST).count() == 0

    seen = []
    def process(batch, batch_id):
        seen.extend(r.source_id for r in rl.stream_records(batch, middle).collect())
    for _ in range(2):  # the second run resumes after the first one's last commit
        (rl.topic_stream(spark, root, 1).writeStream.foreachBatch(process).trigger(availableNow=True)
         .option("checkpointLocation", str(tmp_path / "c")).start().awaitTermination())
    assert sorted(seen) == [r[0] for r in rows[100:]]


def test_log_of_all_feeds(spark, odd):
    rows = record_log(spark, odd).groupBy("topic", "partition").agg({"offset": "max", "*": "count"}).collect()
    assert {r.topic for r in rows} == {"raw", "sensor-data", "events"}
    assert all(r["max(offset)"] + 1 == r["count(1)"] for r in rows)


COMPACT_STORE_SQL = """
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) *, CAST(make_timestamp(_time // 1000) AS DATE) AS day FROM series_points),
ranked AS (SELECT *, row_number() OVER (PARTITION BY _measurement, sessionId, deviceId, _time, _field
                                        ORDER BY batch_id DESC, line_no DESC) AS k FROM lines)
SELECT day, count(DISTINCT batch_id) AS batches, count(*) AS lines, count(*) FILTER (k = 1) AS points,
  count(*) FILTER (k > 1) AS overwritten,
  count(DISTINCT {'m': _measurement, 's': sessionId, 'd': deviceId}) AS series,
  min(_time) AS first_time, max(_time) AS last_time
FROM ranked GROUP BY day"""


def test_compacted_store(spark, odd, tmp_path):
    from roadpulse.plans.points import store_points
    from tests.compare import assert_same, duck, spark_rows
    assert_same(compact_store(spark, odd, str(tmp_path)), duck(odd), COMPACT_STORE_SQL)
    columns = ["_measurement", "sessionId", "deviceId", "_time", "_field", "_value"]
    root = f"{tmp_path}/points"
    assert spark_rows(store.read_store(spark, root, COMMITTED_LINES), columns) == spark_rows(store_points(spark, odd), columns)
    assert not store.compact(spark, root, COMMITTED_LINES, merge_lines, partition_by=["day"])
    # a batch committed later overwrites as if nothing had been compacted
    point = store.read_store(spark, root, COMMITTED_LINES).limit(1)
    late = point.drop("commit").withColumn("_value", point["_value"] + 1)
    store.commit(late, root, 10**15, ["day"])
    merged = merge_lines(store.read_store(spark, root, COMMITTED_LINES))
    assert merged.where("commit = 1000000000000000").count() == 1
    assert merged.count() == store_points(spark, odd).count()
