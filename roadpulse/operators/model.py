"""The crash classifier: prepare labelled samples, split, train a decision
tree with MLlib, evaluate, and score frames.

Training and scoring are distributed MLlib jobs; the model is saved as a
Spark ``PipelineModel`` and loaded once by the detector.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.detect import l1_force
from roadpulse.operators.scan import totals_after

FEATURES = ["x", "y", "z"]
MAX_DEPTH = 30  # the deepest tree MLlib builds
BUCKETS = 1_000_000


def prepare_samples(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per sample_id: axes with null as 0.0 and an integer label.

    Columns named in ``keep`` stay as they are.
    """
    s = samples.dropDuplicates(["sample_id"])
    return s.select(
        "sample_id",
        F.coalesce("accel_x", F.lit(0.0)).alias("x"),
        F.coalesce("accel_y", F.lit(0.0)).alias("y"),
        F.coalesce("accel_z", F.lit(0.0)).alias("z"),
        F.when(F.col("crash"), 1).otherwise(0).cast("int").alias("label"), *keep)


def split_samples(prepared: DataFrame, test_share: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Mark a seeded, unstratified test share by a hash of (sample_id, seed).

    Membership depends on the id and the seed only, so it survives any
    reordering or repartitioning, unlike a random split.
    """
    bucket = F.pmod(F.xxhash64(F.col("sample_id"), F.lit(seed)), F.lit(BUCKETS))
    return prepared.withColumn("is_test", bucket < F.lit(int(round(test_share * BUCKETS))))


def tree_pipeline(seed: int = 42, max_bins: int = 256, max_depth: int = MAX_DEPTH) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features",
                                handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features",
                                  impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)
    return Pipeline(stages=[assembler, tree])


def train_tree(train: DataFrame, seed: int = 42, max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit the tree, in one partition for each core.

    For every level of the tree, each partition sends its counts for all nodes of the
    level. The nodes grow with the samples; if the partitions did too, the counts would
    grow with their product.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return tree_pipeline(seed, max_depth=max_depth).fit(train.select(*FEATURES, "label").coalesce(cores))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add an integer ``prediction`` from columns x, y, z."""
    scored = model.transform(rows)
    return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(
        "features", "rawPrediction", "probability")


def confusion(scored: DataFrame) -> DataFrame:
    """Counts per (label, prediction), all four pairs present."""
    counts = scored.groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("samples"))
    grid = scored.sparkSession.createDataFrame(
        [(0, 0), (0, 1), (1, 0), (1, 1)], "label int, prediction int")
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"))


def classification_report(matrix: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, macro and weighted means,
    and accuracy, from a confusion matrix; undefined ratios are 0."""
    m = {(r["label"], r["prediction"]): r["samples"] for r in matrix.collect()}
    return report_rows(matrix.sparkSession, m)


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def report_rows(spark: SparkSession, m: dict) -> DataFrame:
    """The report as rows (four counts in, a five-row table out)."""
    total = sum(m.values())
    rows = []
    stats = {}
    for c in (0, 1):
        tp = m.get((c, c), 0)
        predicted = m.get((0, c), 0) + m.get((1, c), 0)
        actual = m.get((c, 0), 0) + m.get((c, 1), 0)
        p, r = _ratio(tp, predicted), _ratio(tp, actual)
        f1 = _ratio(2 * p * r, p + r)
        stats[c] = (p, r, f1, actual)
        rows.append((str(c), p, r, f1, actual))
    macro = tuple(sum(stats[c][i] for c in (0, 1)) / 2 for i in range(3))
    weighted = tuple(_ratio(sum(stats[c][i] * stats[c][3] for c in (0, 1)), total)
                     for i in range(3))
    accuracy = _ratio(m.get((0, 0), 0) + m.get((1, 1), 0), total)
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    rows.append(("accuracy", accuracy, accuracy, accuracy, total))
    return spark.createDataFrame(
        rows, "class string, precision double, recall double, f1 double, support bigint")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def with_folds(samples: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add ``fold``; all samples of a session share it, those without one too."""
    return samples.withColumn("fold", F.pmod(F.xxhash64("session_id", F.lit(seed)), F.lit(folds)).cast("int"))


def validate_depths(samples: DataFrame, depths: Sequence[int], folds: int = 5, seed: int = 42,
                    at_once: int = 4) -> DataFrame:
    """How well trees of each depth find the crashes of sessions that they did not learn from.

    ``samples`` are prepared, with ``session_id``. Each fold is predicted by trees that
    learned from the others; where those have no crash, there is nothing to learn and
    nothing is flagged. ``chosen`` marks the depth with the largest F1, the smallest one
    of several. Undefined ratios are 0. ``at_once`` folds are worked on side by side.
    """
    dealt = with_folds(samples, folds, seed).persist()

    def judge(fold: int) -> list[int]:
        """Samples and positives of the fold, then flagged ones and hits for each depth."""
        others, held = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        taught = not others.where("label = 1").isEmpty()
        for depth in depths:
            scored = predict(train_tree(others, seed, depth), held) if taught \
                else held.withColumn("prediction", F.lit(0))
            held = scored.withColumnRenamed("prediction", f"at_{depth}")
        flags = [F.count_if(F.expr(f"at_{d} = 1{hit}")) for d in depths for hit in ("", " AND label = 1")]
        return list(held.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1), *flags).first())

    try:
        with ThreadPoolExecutor(at_once) as pool:
            parts = list(pool.map(inheritable_thread_target(samples.sparkSession)(judge), range(folds)))
    finally:
        dealt.unpersist()
    n, positives, *flags = map(sum, zip(*parts))
    rows = [(depth, n, positives, flagged, hits, _ratio(hits, flagged), _ratio(hits, positives),
             _ratio(2 * hits, flagged + positives))
            for depth, flagged, hits in zip(depths, flags[::2], flags[1::2])]
    chosen = min(rows, key=lambda r: (-r[-1], r[0]))
    return samples.sparkSession.createDataFrame(
        [(*r, r is chosen) for r in rows],
        "depth int, samples bigint, positives bigint, flagged bigint, hits bigint, "
        "precision double, recall double, f1 double, chosen boolean")


def best_force_threshold(prepared: DataFrame) -> DataFrame:
    """The threshold on total force that separates crashes best, by F1.

    Candidates are 0 and every distinct force; samples strictly above one are
    flagged. Samples are counted per distinct force first, then summed from the
    largest force down. A force that is not a number is never flagged. Ties go
    to the smallest threshold; undefined ratios are 0.
    """
    force = l1_force("x", "y", "z")
    counted = prepared.select(force.alias("threshold"), "label")
    zero = prepared.sparkSession.createDataFrame(
        [(0.0, 0, 0)], "threshold double, n long, ones long")
    per_force = counted.where(~F.isnan("threshold")).groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("ones"))
    candidates = per_force.unionByName(zero).groupBy("threshold").agg(
        F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    positives = F.lit(counted.where("label = 1").count())

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(0.0)
    flagged, hits = F.col("flagged"), F.col("hits")
    return (totals_after(candidates, "threshold", ["n", "ones"])
            .select("threshold", F.col("n_after").alias("flagged"),
                    F.col("ones_after").alias("hits"), positives.alias("positives"))
            .select("*", ratio(hits, flagged).alias("precision"),
                    ratio(hits, positives).alias("recall"),
                    ratio(2 * hits, flagged + positives).alias("f1"))
            .orderBy(F.desc("f1"), "threshold").limit(1))
