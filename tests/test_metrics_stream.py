"""The continuous metrics relay over micro-batches. All bodies are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import metrics
from roadpulse.plans import gateway
from roadpulse.streaming import jobs
from tests.rows import bodies
from tests.test_plan_sizes import physical_plan


def post(post_id, *levels):
    payload = [{"name": "battery", "time": 5, "values": {"level": level}} for level in levels]
    return post_id, 0, "application/json", {"sessionId": "a", "payload": payload}


BATCHES = [[post(1, 0.5, "full"), post(1, 0.5, "full"), post(2), (3, 0, None, None)],
           [post(1, 0.5, "full"), post(4, 1, 2), (5, 0, "text/plain", "[]")]]


@pytest.fixture
def relayed(spark, tmp_path, monkeypatch):
    """Runs the relay over both micro-batches; returns the plans of what it wrote, by folder."""
    def run():
        written, write = [], jobs.write_batch

        def watched(rows, path, batch_id):
            written.append((path.rsplit("/", 1)[-1], physical_plan(rows)))
            write(rows, path, batch_id)
        monkeypatch.setattr(jobs, "write_batch", watched)
        for batch in BATCHES:
            bodies(spark, batch).write.mode("append").parquet(f"{tmp_path}/posted_bodies.parquet")
            jobs.metrics_relay_stream(spark, f"{tmp_path}/posted_bodies.parquet", f"{tmp_path}/out",
                                      f"{tmp_path}/checkpoint").awaitTermination()
        return written
    return run


def test_each_micro_batch_is_computed_once(spark, tmp_path, relayed):
    written = relayed()
    assert [folder for folder, _ in written] == ["records", "records"]
    assert not any(node in plan for _, plan in written for node in ("Exchange", "InMemoryTableScan", "Sort"))
    stored = jobs.read_output(spark, f"{tmp_path}/out/records")
    table = gateway.metrics_relay(spark, str(tmp_path), out_dir=f"{tmp_path}/table")
    assert sorted(stored.collect()) == sorted(table.select(stored.columns).collect())
    assert [json.loads(r.message)["fields"] for r in stored.orderBy("post_id", "position").collect()] == [
        {"values_level": 0.5}, {"values_level": 1.0}, {"values_level": 2.0}]


def test_metrics_that_cannot_be_encoded_are_listed(spark, tmp_path, relayed, monkeypatch):
    encode = metrics.metric_records

    def refusing(*args):
        return encode(*args).withColumn("message", F.when(F.col("position") == 0, F.col("message")))
    monkeypatch.setattr(metrics, "metric_records", refusing)
    assert [folder for folder, _ in relayed()] == ["records", "records", "skipped"]
    ids = {folder: [(r.post_id, r.position) for r in jobs.read_output(spark, f"{tmp_path}/out/{folder}").orderBy(
        "post_id").collect()] for folder in ("records", "skipped")}
    assert ids == {"records": [(1, 0), (4, 0)], "skipped": [(4, 1)]}
