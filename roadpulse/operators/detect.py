"""Crash detection on decoded frames: force windows, thresholds, alerts.

The rule detector averages the L1 acceleration (|x| + |y| + |z|, no unit
change) over 1 s windows hopping every 250 ms of sample time and flags a
window whose mean is strictly above 25. The model detector flags a 5 s
window hopping every second when any of its rows is predicted a crash.
Repeated alerts are suppressed to the first per session and fixed bucket.

Shuffles: one on (key, block of time) for the rows, before they are copied into
their windows, spread over many blocks even for a session that carries a large share
of all rows; one on (key, bucket) over the flagged windows only, which are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv
from roadpulse.operators.decode import DETECTOR_CHANNELS
from roadpulse.operators.scan import running_max_before
from roadpulse.operators.windows import WINDOW, window_rows

CRASH_THRESHOLD = 25.0
ALERT_TITLE = "Crash detected"


def l1_force(x="accelerometer-x", y="accelerometer-y",
             z="accelerometer-z") -> Column:
    """Total acceleration as the L1 sum of the three axes."""
    def c(v):
        return F.col(v) if isinstance(v, str) else v
    return F.abs(c(x)) + F.abs(c(y)) + F.abs(c(z))


def detector_rows(frames: DataFrame) -> DataFrame:
    """Frames the detectors use: key, sample time and all five channels."""
    cond = F.col("rec_key").isNotNull() & F.col("event_ms").isNotNull()
    for c in DETECTOR_CHANNELS:
        cond = cond & F.col(c).isNotNull()
    return frames.where(cond).select(
        F.col("rec_key").alias("key"), "rec_offset", "event_ms", "deviceId",
        F.col("accelerometer-x").alias("x"), F.col("accelerometer-y").alias("y"),
        F.col("accelerometer-z").alias("z"),
        F.col("location-latitude").alias("latitude"),
        F.col("location-longitude").alias("longitude"))


def drop_late_windows(expanded: DataFrame, size_ms: int,
                      seen: str = "max_before") -> DataFrame:
    """Leave a row out of every window that had closed when it arrived.

    A window closes once the key's largest earlier time reaches its end
    (``seen``, from ``running_max_before``); this replays on a table what
    the continuous detectors do per session.
    """
    return expanded.where(F.col(seen).isNull()
                          | (F.col("window_start_ms") + F.lit(size_ms) > F.col(seen)))


def with_seen(rows: DataFrame, order: str = "rec_offset") -> DataFrame:
    """Add ``max_before``: the key's largest event_ms among earlier rows."""
    return running_max_before(rows, "key", order, "event_ms")


def force_windows(rows: DataFrame, size_ms: int = 1000, hop_ms: int = 250,
                  order: str = "rec_offset", per_key_lateness: bool = False) -> DataFrame:
    """Per key and hopping window: row count, force sum and mean, last position.

    ``rows`` holds key, event_ms, x, y, z, latitude, longitude and the
    arrival-order column ``order``; the position comes from the window's
    row that is last in that order. With ``per_key_lateness`` a row joins
    only windows still open when it arrived.
    """
    if per_key_lateness:
        rows = with_seen(rows, order)
    cols = ["key", "event_ms", order, "latitude", "longitude",
            l1_force("x", "y", "z").alias("force")]
    if per_key_lateness:
        cols.append("max_before")
    expanded = window_rows(rows.select(*cols), "event_ms", size_ms, hop_ms)
    if per_key_lateness:
        expanded = drop_late_windows(expanded, size_ms)
    return (expanded.groupBy(*WINDOW)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("force").alias("force_sum"),
                 F.max_by("latitude", order).alias("latitude"),
                 F.max_by("longitude", order).alias("longitude"))
            .select("key", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "rows", "force_sum",
                    (F.col("force_sum") / F.col("rows")).alias("mean_force"),
                    "latitude", "longitude"))


def crash_candidates(windows: DataFrame,
                     threshold: float = CRASH_THRESHOLD) -> DataFrame:
    """Force windows whose mean force is strictly above the threshold."""
    return windows.where(F.col("mean_force") > F.lit(threshold)).select(
        "key", "window_start_ms", F.col("window_end_ms").alias("alert_ms"),
        "mean_force", "latitude", "longitude")


def first_per_bucket(flagged: DataFrame, bucket_ms: int,
                     start_col: str = "window_start_ms",
                     carry=("alert_ms", "latitude", "longitude")) -> DataFrame:
    """Keep the flagged window with the smallest start per key and bucket.

    The bucket is floor(start / bucket_ms). It is not a cooldown: flags on
    both sides of a bucket boundary both stay.
    """
    bucket = idiv(start_col, bucket_ms)
    aggs = [F.min(start_col).alias(start_col)]
    aggs += [F.min_by(c, start_col).alias(c) for c in carry]
    return (flagged.withColumn("_bucket", bucket)
            .groupBy("key", "_bucket").agg(*aggs).drop("_bucket"))


def to_alerts(first: DataFrame, alert_id: str | None = None,
              title: str = ALERT_TITLE) -> DataFrame:
    """Shape alert rows: key, alert_ms, latitude, longitude, title, id."""
    return first.select("key", "alert_ms", "latitude", "longitude",
                        F.lit(title).alias("title"),
                        F.lit(alert_id).cast("string").alias("id"))


def threshold_alerts(rows: DataFrame, threshold: float = CRASH_THRESHOLD,
                     size_ms: int = 1000, hop_ms: int = 250,
                     bucket_ms: int = 60_000,
                     order: str = "rec_offset",
                     per_key_lateness: bool = False) -> DataFrame:
    """Rule-based alerts: first candidate window per key and minute bucket."""
    candidates = crash_candidates(
        force_windows(rows, size_ms, hop_ms, order, per_key_lateness), threshold)
    return to_alerts(first_per_bucket(candidates, bucket_ms))


def collect_windows(rows: DataFrame, size_ms: int = 5000,
                    hop_ms: int = 1000) -> DataFrame:
    """Each hopping window's rows as a list in arrival order.

    A list holds one window of one session, so it is bounded by the
    sampling rate times the window length, not by the data size.
    """
    item = F.struct("rec_offset", "event_ms", "x", "y", "z",
                    "latitude", "longitude")
    expanded = window_rows(rows, "event_ms", size_ms, hop_ms)
    return (expanded.groupBy(*WINDOW)
            .agg(F.array_sort(F.collect_list(item)).alias("frames"))
            .select("key", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
                    "frames"))


def flag_windows(scored: DataFrame, size_ms: int = 5000,
                 hop_ms: int = 1000, per_key_lateness: bool = False) -> DataFrame:
    """Windows holding any row predicted a crash.

    ``scored`` holds key, rec_offset, event_ms, latitude, longitude and an
    integer ``prediction``. Rows are scored once, before windowing, which
    equals scoring each window's rows since a prediction sees one row.
    """
    cols = ["key", "rec_offset", "event_ms", "latitude", "longitude", "prediction"]
    if per_key_lateness:
        scored = with_seen(scored)
        cols.append("max_before")
    expanded = window_rows(scored.select(*cols), "event_ms", size_ms, hop_ms)
    if per_key_lateness:
        expanded = drop_late_windows(expanded, size_ms)
    return (expanded.groupBy(*WINDOW)
            .agg(F.sum(F.when(F.col("prediction") == 1, 1).otherwise(0))
                 .cast("bigint").alias("flagged_rows"),
                 F.max_by("latitude", "rec_offset").alias("latitude"),
                 F.max_by("longitude", "rec_offset").alias("longitude"))
            .where(F.col("flagged_rows") > 0)
            .select("key", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("alert_ms"),
                    "flagged_rows", "latitude", "longitude"))


def rule_predictions(rows: DataFrame,
                     threshold: float = CRASH_THRESHOLD) -> DataFrame:
    """A fixed stand-in for the model: 1 when the L1 force is above the threshold."""
    return rows.withColumn(
        "prediction",
        F.when(l1_force("x", "y", "z") > F.lit(threshold), 1).otherwise(0))


def model_alerts(scored: DataFrame, size_ms: int = 5000, hop_ms: int = 1000,
                 bucket_ms: int = 15_000, per_key_lateness: bool = False) -> DataFrame:
    """Model-based alerts: first flagged window per key and 15 s bucket."""
    flagged = flag_windows(scored, size_ms, hop_ms, per_key_lateness)
    return to_alerts(first_per_bucket(flagged, bucket_ms), alert_id="crash")


def crash_context(alerts: DataFrame, rows: DataFrame,
                  before_ms: int = 20_000) -> DataFrame:
    """Accelerometer rows of the ``before_ms`` leading up to each alert.

    A range join on key and time: both sides are bucketed by the window
    length so the join is an equi-join on (key, bucket) plus a range
    filter, which never pairs rows of the key outside the range.
    """
    a = alerts.select("key", "alert_ms")
    # An alert's range [alert_ms - before_ms, alert_ms] touches at most two
    # buckets of width before_ms; each alert is joined once per bucket.
    a = a.withColumn("_bucket", F.explode(F.array(
        idiv(F.col("alert_ms") - F.lit(before_ms), before_ms),
        idiv("alert_ms", before_ms)))).dropDuplicates(["key", "alert_ms", "_bucket"])
    r = rows.select("key", "rec_offset", "event_ms", "x", "y", "z",
                    idiv("event_ms", before_ms).alias("_bucket"))
    joined = a.join(r, ["key", "_bucket"])
    return joined.where(
        (F.col("event_ms") >= F.col("alert_ms") - F.lit(before_ms))
        & (F.col("event_ms") <= F.col("alert_ms"))
    ).select("key", "alert_ms", "rec_offset", "event_ms", "x", "y", "z",
             l1_force("x", "y", "z").alias("force"))


def detector_agreement(rule_alerts: DataFrame, model_alerts_df: DataFrame,
                       tolerance_ms: int = 5000) -> DataFrame:
    """Per key: alerts of each detector and rule alerts matched by a model
    alert of the same key within ``tolerance_ms``.

    The match is a range join done as an equi-join on (key, bucket of
    width tolerance_ms) against the three neighbouring buckets, so no key
    is paired with all of its alerts.
    """
    r = rule_alerts.select("key", "alert_ms").dropDuplicates()
    m = model_alerts_df.select("key", F.col("alert_ms").alias("m_ms")).dropDuplicates()
    m_b = m.withColumn("_bucket", idiv("m_ms", tolerance_ms))
    r_b = r.withColumn("_bucket", F.explode(F.array(
        idiv("alert_ms", tolerance_ms) - 1, idiv("alert_ms", tolerance_ms),
        idiv("alert_ms", tolerance_ms) + 1)))
    matched = (r_b.join(m_b, ["key", "_bucket"])
               .where(F.abs(F.col("alert_ms") - F.col("m_ms")) <= F.lit(tolerance_ms))
               .select("key", "alert_ms").dropDuplicates()
               .groupBy("key").agg(F.count(F.lit(1)).alias("matched")))
    rc = r.groupBy("key").agg(F.count(F.lit(1)).alias("threshold_alerts"))
    mc = m.groupBy("key").agg(F.count(F.lit(1)).alias("model_alerts"))
    out = rc.join(mc, "key", "full_outer").join(matched, "key", "left")
    return out.select(
        "key",
        F.coalesce("threshold_alerts", F.lit(0)).cast("bigint").alias("threshold_alerts"),
        F.coalesce("model_alerts", F.lit(0)).cast("bigint").alias("model_alerts"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))


def lateness(rows: DataFrame, detectors: dict[str, tuple[int, int]],
             order: str = "rec_offset") -> DataFrame:
    """Per key and detector, the rows that windows already closed leave out.

    ``detectors`` maps a name to its window size and hop in ms, the size being a
    multiple of the hop. A window is closed for a row once its end is at or
    below the key's largest earlier time. A row is late when its earliest
    window was closed, and lost when its latest one was.
    """
    seen = with_seen(rows.select("key", order, "event_ms"), order)
    aggs = []
    for i, (size_ms, hop_ms) in enumerate(detectors.values()):
        hop_start = idiv("event_ms", hop_ms) * F.lit(hop_ms)
        late = hop_start + F.lit(hop_ms) <= F.col("max_before")
        lost = hop_start + F.lit(size_ms) <= F.col("max_before")
        aggs += [F.count_if(late).alias(f"_late{i}"), F.count_if(lost).alias(f"_lost{i}"),
                 F.max(F.when(late, F.col("max_before") - F.col("event_ms"))).alias(f"_max{i}")]
    per_key = seen.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), *aggs)
    return per_key.select("key", "rows", F.inline(F.array(*[
        F.struct(F.lit(name).alias("detector"), F.col(f"_late{i}").alias("late_rows"),
                 F.col(f"_lost{i}").alias("lost_rows"), F.col(f"_max{i}").alias("max_late_ms"))
        for i, name in enumerate(detectors)]))).select(
        "key", "detector", "rows", "late_rows", "lost_rows", "max_late_ms")
