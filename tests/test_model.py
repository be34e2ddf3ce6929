"""The crash model: held-out quality, save and reload, and the windowing of
model alerts checked exactly with the fixed rule standing in for the model."""

import os
import tempfile


from roadpulse.operators import detect as Dt
from roadpulse.operators import model as Md
from roadpulse.plans import detection as D
from roadpulse.plans import model as Mo
from tests.compare import data_dir


def test_trained_tree_quality_and_reload(spark):
    folder = data_dir("sf0.1")
    model_dir = os.path.join(tempfile.mkdtemp(prefix="run-"), "tree")
    report = {r["class"]: r for r in Mo.train_crash_model(spark, folder, model_dir).collect()}
    assert set(report) == {"0", "1", "macro avg", "weighted avg", "accuracy"}
    for r in report.values():
        assert all(0.0 <= v <= 1.0 for v in (r.precision, r.recall, r.f1))
    split = Md.split_samples(Mo.prepare_training_samples(spark, folder))
    test_rows = split.where("is_test")
    positives = test_rows.where("label = 1").count()
    assert report["1"].support == positives and report["accuracy"].support == test_rows.count()
    if positives >= 300:
        assert report["1"].recall >= 0.5
    first = Md.predict(Md.load_model(f"{model_dir}/model"), test_rows)
    again = Md.predict(Md.load_model(f"{model_dir}/model"), test_rows)
    a = {r.sample_id: r.prediction for r in first.collect()}
    b = {r.sample_id: r.prediction for r in again.collect()}
    assert a == b
    matrix = {(r.label, r.prediction): r.samples for r in Md.confusion(first).collect()}
    assert abs(report["accuracy"].precision
               - (matrix[(0, 0)] + matrix[(1, 1)]) / sum(matrix.values())) < 1e-12


def test_model_alerts_with_the_rule_are_first_flagged_window_per_bucket(spark):
    folder = data_dir("sf0.01")
    scored = Dt.rule_predictions(D.detector_rows(spark, folder))
    alerts = {(r.key, r.alert_ms) for r in Dt.model_alerts(scored).collect()}
    flagged = D.flag_crash_windows(spark, folder).collect()
    first = {}
    for w in flagged:
        b = (w.key, w.window_start_ms // 15_000)
        if b not in first or w.window_start_ms < first[b]:
            first[b] = w.window_start_ms
    assert alerts == {(k, s + 5000) for (k, _), s in first.items()}


def test_detector_agreement_with_the_rule(spark):
    folder = data_dir("sf0.01")
    rule = D.threshold_alerts(spark, folder)
    model = Dt.model_alerts(Dt.rule_predictions(D.detector_rows(spark, folder)))
    got = {r.key: (r.threshold_alerts, r.model_alerts, r.matched)
           for r in Dt.detector_agreement(rule, model).collect()}
    r_alerts = [(r.key, r.alert_ms) for r in rule.collect()]
    m_alerts = [(r.key, r.alert_ms) for r in model.collect()]
    keys = {k for k, _ in r_alerts} | {k for k, _ in m_alerts}
    want = {}
    for k in keys:
        rs = [t for kk, t in r_alerts if kk == k]
        ms = [t for kk, t in m_alerts if kk == k]
        matched = sum(1 for t in rs if any(abs(t - u) <= 5000 for u in ms))
        want[k] = (len(rs), len(ms), matched)
    assert got == want


def test_tree_is_trained_in_no_more_partitions_than_cores(spark, monkeypatch):
    seen = []

    class Trainer:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
    monkeypatch.setattr(Md, "tree_pipeline", lambda *args, **kwargs: Trainer())
    samples = spark.range(0, 1000, 1, 64).selectExpr(
        "double(id) AS x", "double(id) AS y", "double(id) AS z", "int(id % 2) AS label")
    Md.train_tree(samples)
    assert seen == [min(64, spark.sparkContext.defaultParallelism)]
