"""Incidents behind repeated alerts, rough road, and alerts that never arrived.

One phone may send a large share of all rows, so the ordered steps work on blocks of
time (``operators.scan``), and rows meet by key and period, never by key alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv
from roadpulse.operators.detect import CRASH_THRESHOLD, l1_force
from roadpulse.operators.scan import carry_forward, running_max_before

BLOCK_MS = 3_600_000
#: Frames of so long before an incident's first alert belong to it.
LEAD_MS = 5000


def incidents(alerts: DataFrame, gap_ms: int = 60_000, block_ms: int = BLOCK_MS) -> DataFrame:
    """Alerts of a key with at most ``gap_ms`` from each to the next, merged into one row.

    The place is that of the first alert with both coordinates; of alerts at the same
    time, the one that arrived first counts. Alerts without a key are left out.
    """
    place = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct("alert_ms", "rec_offset", "latitude", "longitude"))
    moments = alerts.where(F.col("key").isNotNull()).groupBy("key", "alert_ms").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    after = running_max_before(moments, "key", "alert_ms", "alert_ms", "before", block_ms)
    starts = F.col("before").isNull() | (F.col("alert_ms") - F.col("before") > F.lit(gap_ms))
    marked = after.withColumn("first_ms", F.when(starts, F.col("alert_ms"))).drop("before")
    merged = carry_forward(marked, "key", "alert_ms", ["first_ms"], "_carried", block_ms)
    return merged.groupBy("key", F.col("first_ms_carried").alias("first_ms")).agg(
        F.max("alert_ms").alias("last_ms"), F.sum("n").alias("alerts"), F.min("place").alias("place")).select(
        "key", "first_ms", "last_ms", "alerts", "place.latitude", "place.longitude")


def incident_log(alerts: DataFrame, frames: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Each incident with its frames' number, peak force and top speed.

    An incident is copied to the periods that it touches, which are hardly more than
    its alerts, as a period is at least as long as the gap between two of them.
    """
    period = max(gap_ms, LEAD_MS)
    since = F.col("first_ms") - F.lit(LEAD_MS)
    spans = incidents(alerts, gap_ms).withColumn(
        "_period", F.explode(F.sequence(idiv(since, period), idiv("last_ms", period))))
    f = frames.where(F.col("rec_key").isNotNull() & F.col("event_ms").isNotNull()).select(
        F.col("rec_key").alias("key"), "event_ms", idiv("event_ms", period).alias("_period"),
        l1_force().alias("force"),
        F.when(F.col("location-speed") >= 0, F.col("location-speed")).alias("speed"))
    within = F.col("event_ms").between(since, F.col("last_ms"))
    return spans.join(f, ["key", "_period"], "left").groupBy(
        "key", "first_ms", "last_ms", "alerts", "latitude", "longitude").agg(
        F.count_if(within).alias("frames"), F.max(F.when(within, F.col("force"))).alias("peak_force"),
        F.max(F.when(within, F.col("speed"))).alias("top_speed"))


def hazard_map(rows: DataFrame, cells_per_degree: int = 1000,
               threshold: float = CRASH_THRESHOLD) -> DataFrame:
    """Cells of the map with hard jolts, and how many sessions had them.

    ``rows`` are detector rows. Many sessions jolted at one place tell of a pothole, one
    alone of a crash. Rows are summed by cell and session first, so that neither a busy
    road nor a busy session is one task's work.
    """
    def cell(degrees: str) -> Column:
        return F.floor(F.col(degrees) * F.lit(float(cells_per_degree)))
    jolt = F.col("force") > F.lit(threshold)
    placed = rows.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "key", cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"),
        l1_force("x", "y", "z").alias("force"))
    by_session = placed.groupBy("lat_cell", "lon_cell", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(jolt).alias("n_jolts"), F.max("force").alias("most"))
    return by_session.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("frames"), F.sum("n_jolts").alias("jolts"), F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n_jolts") > 0).alias("jolt_sessions"), F.max("most").alias("max_force")
    ).where(F.col("jolts") > 0)


def missing_alerts(due: DataFrame, stored: DataFrame, tolerance_ms: int = 60_000) -> DataFrame:
    """The ``due`` alerts without a stored one of the same key within ``tolerance_ms``.

    Stored alerts are copied to the neighbouring periods, so that a due one meets only
    those close to it.
    """
    period = max(tolerance_ms, 1)
    own = idiv("_stored_ms", period)
    near = stored.select(F.col("key").alias("_key"), F.col("alert_ms").alias("_stored_ms")).distinct() \
        .withColumn("_period", F.explode(F.array(own - 1, own, own + 1)))
    return due.join(near, (F.col("key") == F.col("_key")) & (idiv("alert_ms", period) == F.col("_period"))
                    & (F.abs(F.col("alert_ms") - F.col("_stored_ms")) <= F.lit(tolerance_ms)), "left_anti")
