"""Incidents, rough road, late alerts and the depth of the crash tree."""

import os
import tempfile

import pytest

from roadpulse.operators import incidents as In
from roadpulse.operators import model as Md
from roadpulse.plans import detection as D
from roadpulse.plans import model as Mo
from roadpulse.plans import reports as R
from tests.compare import assert_same, data_dir, duck

ALERTS = "key string, rec_offset bigint, alert_ms bigint, latitude double, longitude double"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (R.incident_log, R.INCIDENT_LOG_SQL), (R.road_hazard_map, R.ROAD_HAZARD_MAP_SQL),
    (D.backfill_alerts, D.BACKFILL_ALERTS_SQL)], ids=["incidents", "hazards", "backfill"])
def test_equals_reference_sql(spark, job, sql, which):
    folder = data_dir(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_incidents_cross_blocks_and_end_after_the_gap(spark):
    """Made-up alerts: ties, a missing coordinate, gaps of exactly and just over the limit."""
    rows = [("a", 5, 1000, None, 2.0), ("a", 4, 61_000, 3.0, 4.0), ("a", 3, 61_000, 5.0, 6.0),
            ("a", 2, 121_001, 7.0, 8.0), ("b", 1, 1000, None, None), (None, 6, 1000, 1.0, 1.0)]
    alerts = spark.createDataFrame(rows, ALERTS)
    want = [("a", 1000, 61_000, 3, 5.0, 6.0), ("a", 121_001, 121_001, 1, 7.0, 8.0),
            ("b", 1000, 1000, 1, None, None)]
    for block in (10_000, In.BLOCK_MS):
        assert sorted(map(tuple, In.incidents(alerts, block_ms=block).collect())) == want


def test_late_alerts_are_published_once(spark):
    feed = os.path.join(tempfile.mkdtemp(prefix="run-"), "feed")
    folder = data_dir("sf0.01")
    missing = D.backfill_alerts(spark, folder, feed, tolerance_ms=1).collect()
    assert missing
    sent = D.late_alerts(spark, feed).select(*"key alert_ms latitude longitude title alert_id".split()).collect()
    assert sorted(map(tuple, sent), key=str) == sorted(map(tuple, missing), key=str)
    assert D.backfill_alerts(spark, folder, feed, tolerance_ms=1).isEmpty()
    assert D.late_alerts(spark, feed).count() == len(missing)


def test_depths_are_judged_on_other_sessions(spark):
    folder, model_dir = data_dir("sf0.01"), tempfile.mkdtemp(prefix="run-")
    rows = Mo.validate_crash_model(spark, folder, depths=(2, 6), folds=3, model_dir=model_dir).collect()
    samples = Md.with_folds(Md.prepare_samples(Mo.labelled_samples(spark, folder), ["session_id"]), 3, 42)
    held = [Md.predict(Md.train_tree(samples.where(f"fold != {k}"), 42, 6), samples.where(f"fold = {k}"))
            for k in range(3)]
    flagged = sum(h.where("prediction = 1").count() for h in held)
    hits = sum(h.where("prediction = 1 AND label = 1").count() for h in held)
    positives = samples.where("label = 1").count()
    assert tuple(rows[1])[:5] == (6, samples.count(), positives, flagged, hits)
    assert rows[1].f1 == pytest.approx(2 * hits / (flagged + positives))
    best = max(rows, key=lambda r: r.f1)
    assert [r.chosen for r in rows] == [r is best for r in rows]
    saved = Md.predict(Md.load_model(f"{model_dir}/model"), samples)
    again = Md.predict(Md.train_tree(samples, 42, best.depth), samples)
    assert saved.select("sample_id", "prediction").exceptAll(again.select("sample_id", "prediction")).isEmpty()


@pytest.mark.parametrize("crashes", [None, 0, 1])
def test_depths_without_anything_to_learn(spark, crashes):
    """Made-up samples: none at all, none with a crash, and one session that has them all."""
    rows = [] if crashes is None else [(n, 30.0 * n, 0.0, 0.0, crashes, None) for n in range(4)]
    samples = spark.createDataFrame(rows, "sample_id bigint, x double, y double, z double, label int, session_id string")
    found = Md.validate_depths(samples, (2, 4)).collect()
    assert [tuple(r) for r in found] == [
        (d, len(rows), len(rows) * (crashes or 0), 0, 0, 0.0, 0.0, 0.0, d == 2) for d in (2, 4)]
