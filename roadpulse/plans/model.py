"""Crash model jobs: prepare, split, train and save, evaluate, score, alert."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import detect as Dt
from roadpulse.operators import model as Md
from roadpulse.plans.detection import detector_rows
from roadpulse.session import new_run_dir, work_dir
from roadpulse.sources import sinks
from roadpulse.sources.tables import read_table, read_training_csv

MODEL_VERSION = "tree-v1"


def labelled_samples(spark: SparkSession, folder: str,
                     export_csv: str | None = None) -> DataFrame:
    """The labelled samples: the CSV export when given, else the landed table."""
    if export_csv is not None:
        return read_training_csv(spark, export_csv)
    return read_table(spark, folder, "crash_samples")


def prepare_training_samples(spark: SparkSession, folder: str,
                             export_csv: str | None = None) -> DataFrame:
    return Md.prepare_samples(labelled_samples(spark, folder, export_csv))


def split_training_samples(spark: SparkSession, folder: str,
                           test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return Md.split_samples(prepare_training_samples(spark, folder),
                            test_share, seed).select("sample_id", "label", "is_test")


def tune_force_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The force threshold that best separates crashes in the labelled samples."""
    return Md.best_force_threshold(prepare_training_samples(spark, folder))


def validate_crash_model(spark: SparkSession, folder: str, depths: Sequence[int] = (2, 4, 6, 8, 12, 16),
                         folds: int = 5, seed: int = 42, model_dir: str | None = None) -> DataFrame:
    """Compare depths of the tree by cross-validation over sessions.

    The tree of the chosen depth, fitted on all samples, is saved in ``model_dir``,
    unless there is no sample at all.
    """
    model_dir = model_dir or new_run_dir(spark, "validated_tree")
    samples = Md.prepare_samples(labelled_samples(spark, folder), keep=["session_id"])
    report = Md.validate_depths(samples, depths, folds, seed)
    best = report.where("chosen").first()
    if best.samples:
        Md.save_model(Md.train_tree(samples, seed, best.depth), f"{model_dir}/model")
    return report


def default_model_dir(spark: SparkSession, folder: str) -> str:
    """Where the model trained on a folder's samples is kept (shared storage)."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/models/crash_tree/{MODEL_VERSION}-{digest}"


def train_crash_model(spark: SparkSession, folder: str,
                      model_dir: str | None = None,
                      export_csv: str | None = None) -> DataFrame:
    """Fit the tree on the training rows, save it with its held-out report."""
    model_dir = model_dir or default_model_dir(spark, folder)
    split = Md.split_samples(prepare_training_samples(spark, folder, export_csv)).cache()
    try:
        model = Md.train_tree(split.where(~F.col("is_test")))
        Md.save_model(model, f"{model_dir}/model")
        saved = Md.load_model(f"{model_dir}/model")
        scored = Md.predict(saved, split.where(F.col("is_test")))
        report = Md.classification_report(Md.confusion(scored))
        report.coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/report")
    finally:
        split.unpersist()
    return spark.read.parquet(f"{model_dir}/report")


def crash_model(spark: SparkSession, folder: str,
                model_dir: str | None = None) -> PipelineModel:
    """Load the saved model for a folder, training it first when absent."""
    model_dir = model_dir or default_model_dir(spark, folder)
    path = f"{model_dir}/model"
    try:
        return Md.load_model(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise  # a fault of the storage, not a missing model
        train_crash_model(spark, folder, model_dir)
        return Md.load_model(path)


def evaluate_crash_model(spark: SparkSession, folder: str,
                         model_dir: str | None = None) -> DataFrame:
    model = crash_model(spark, folder, model_dir)
    scored = Md.predict(model, prepare_training_samples(spark, folder))
    return Md.confusion(scored)


def evaluate_threshold_rule(spark: SparkSession, folder: str,
                            threshold: float = Dt.CRASH_THRESHOLD) -> DataFrame:
    prepared = prepare_training_samples(spark, folder)
    scored = prepared.withColumn(
        "prediction", F.when(Dt.l1_force("x", "y", "z") > F.lit(threshold), 1)
        .otherwise(0))
    return Md.classification_report(Md.confusion(scored))


def scored_rows(spark: SparkSession, folder: str,
                model_dir: str | None = None) -> DataFrame:
    model = crash_model(spark, folder, model_dir)
    return Md.predict(model, detector_rows(spark, folder))


def score_frames(spark: SparkSession, folder: str,
                 model_dir: str | None = None) -> DataFrame:
    return scored_rows(spark, folder, model_dir).select(
        "rec_offset", "key", "event_ms", "prediction")


def model_alerts(spark: SparkSession, folder: str,
                 model_dir: str | None = None) -> DataFrame:
    return Dt.model_alerts(scored_rows(spark, folder, model_dir))


def detector_agreement(spark: SparkSession, folder: str,
                       tolerance_ms: int = 5000,
                       model_dir: str | None = None) -> DataFrame:
    """Alerts of both detectors compared per session; frames are decoded once for both."""
    out_dir = new_run_dir(spark, "detector_agreement")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        sinks.write_table(rows, f"{out_dir}/{name}")
        return sinks.read_back(spark, f"{out_dir}/{name}")
    rows = stored(detector_rows(spark, folder), "detector_rows")
    scored = Md.predict(crash_model(spark, folder, model_dir), rows)
    return Dt.detector_agreement(stored(Dt.threshold_alerts(rows), "threshold_alerts"),
                                 stored(Dt.model_alerts(scored), "model_alerts"), tolerance_ms)


def run_model_alerts(spark: SparkSession, folder: str,
                     out_dir: str | None = None) -> DataFrame:
    """Detect with the saved model, publish keyed JSON alerts, store the table."""
    out_dir = out_dir or new_run_dir(spark, "model_alerts")
    alerts = model_alerts(spark, folder)
    sinks.write_table(alerts, f"{out_dir}/alerts")
    stored = sinks.read_back(spark, f"{out_dir}/alerts")
    sinks.write_records(sinks.alert_records(stored), f"{out_dir}/events")
    return stored


# Reference SQL (DuckDB) for the jobs above, used by the tests.
PREPARE_TRAINING_SAMPLES_SQL = """
SELECT sample_id, coalesce(accel_x, 0.0) AS x, coalesce(accel_y, 0.0) AS y,
  coalesce(accel_z, 0.0) AS z, CASE WHEN crash THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT ON (sample_id) * FROM crash_samples)"""

EVALUATE_THRESHOLD_RULE_SQL = """
WITH prepared AS (""" + PREPARE_TRAINING_SAMPLES_SQL + """),
scored AS (SELECT label, CASE WHEN abs(x) + abs(y) + abs(z) > 25 THEN 1 ELSE 0 END AS prediction
           FROM prepared),
per_class AS (
  SELECT c AS cls,
    count(*) FILTER (WHERE label = c AND prediction = c) AS tp,
    count(*) FILTER (WHERE prediction = c) AS predicted,
    count(*) FILTER (WHERE label = c) AS actual
  FROM scored, (VALUES (0), (1)) v(c) GROUP BY c
),
stats AS (
  SELECT cls, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
    CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS r, actual
  FROM per_class
),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM stats),
total AS (SELECT sum(actual) AS n, sum(CASE WHEN cls = 0 THEN 0 ELSE 0 END) AS z FROM f),
acc AS (SELECT count(*) FILTER (WHERE label = prediction) / count(*) AS a FROM scored)
SELECT CAST(cls AS VARCHAR) AS class, p AS precision, r AS recall, f1, actual AS support FROM f
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(actual) FROM f
UNION ALL SELECT 'weighted avg', sum(p * actual) / sum(actual), sum(r * actual) / sum(actual),
  sum(f1 * actual) / sum(actual), sum(actual) FROM f
UNION ALL SELECT 'accuracy', a, a, a, (SELECT n FROM total) FROM acc"""


TUNE_FORCE_THRESHOLD_SQL = """
WITH prepared AS (""" + PREPARE_TRAINING_SAMPLES_SQL + """),
forces AS (SELECT abs(x) + abs(y) + abs(z) AS force, label FROM prepared),
candidates AS (SELECT 0.0::DOUBLE AS threshold
               UNION SELECT force FROM forces WHERE NOT isnan(force)),
counts AS (
  SELECT threshold,
    (SELECT count(*) FROM forces WHERE force > threshold AND NOT isnan(force)) AS flagged,
    (SELECT count(*) FROM forces WHERE force > threshold AND NOT isnan(force) AND label = 1) AS hits,
    (SELECT count(*) FROM forces WHERE label = 1) AS positives
  FROM candidates
)
SELECT *, CASE WHEN flagged > 0 THEN hits / flagged ELSE 0 END AS precision,
  CASE WHEN positives > 0 THEN hits / positives ELSE 0 END AS recall,
  CASE WHEN flagged + positives > 0 THEN 2 * hits / (flagged + positives) ELSE 0 END AS f1
FROM counts ORDER BY f1 DESC, threshold LIMIT 1"""
