"""Dashboard queries over stored points: range, select, mean per period, pivot.

Periods are epoch-aligned windows of ``every_ns``; a period's row is
stamped with its end, clipped to the range's stop. Empty periods give no
row. Each stored point counts once, so the write log must be resolved
(``store_points``) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.time import idiv

DEFAULT_EVERY_NS = 60 * 1_000_000_000
POSITION_FIELDS = {"location-latitude": "latitude", "location-longitude": "longitude"}
ACCEL_FIELDS = ["accelerometer-x", "accelerometer-y", "accelerometer-z"]


def default_range(points: DataFrame) -> tuple[int, int]:
    """The smallest time and one past the largest, as one aggregate."""
    row = points.agg(F.min("_time"), F.max("_time")).first()
    if row[0] is None:
        return 0, 0
    return int(row[0]), int(row[1]) + 1


def bounds(points: DataFrame, start_ns: int | None, stop_ns: int | None) -> tuple[int, int]:
    """The range as given, with missing bounds taken from the points."""
    if start_ns is None or stop_ns is None:
        lo, hi = default_range(points)
        start_ns = lo if start_ns is None else start_ns
        stop_ns = hi if stop_ns is None else stop_ns
    return start_ns, stop_ns


def time_range(points: DataFrame, start_ns: int, stop_ns: int) -> DataFrame:
    """Keep points with start_ns <= _time < stop_ns."""
    return points.where((F.col("_time") >= F.lit(start_ns))
                        & (F.col("_time") < F.lit(stop_ns)))


def select_series(points: DataFrame, measurement: str | None = None,
                  fields: list[str] | None = None) -> DataFrame:
    out = points
    if measurement is not None:
        out = out.where(F.col("_measurement") == F.lit(measurement))
    if fields is not None:
        out = out.where(F.col("_field").isin(*fields))
    return out


def downsample(points: DataFrame, start_ns: int | None = None,
               stop_ns: int | None = None,
               every_ns: int = DEFAULT_EVERY_NS) -> DataFrame:
    """Mean and count per series, field and period within the range."""
    start_ns, stop_ns = bounds(points, start_ns, stop_ns)
    kept = time_range(points, start_ns, stop_ns)
    period = idiv("_time", every_ns)
    grouped = kept.groupBy("_measurement", "sessionId", "deviceId", "_field",
                           period.alias("_period")).agg(
        F.avg("_value").alias("_value"), F.count(F.lit(1)).alias("points"))
    end = F.least((F.col("_period") + 1) * F.lit(every_ns), F.lit(stop_ns))
    return grouped.select("_measurement", "sessionId", "deviceId", "_field",
                          end.alias("_time"), "_value", "points")


def route(points: DataFrame, start_ns=None, stop_ns=None,
          every_ns: int = DEFAULT_EVERY_NS, measurement: str = "sensordata") -> DataFrame:
    """Mean position per series and period, fields pivoted to columns."""
    selected = select_series(points, measurement, list(POSITION_FIELDS))
    means = downsample(selected, start_ns, stop_ns, every_ns)
    pivoted = means.groupBy("sessionId", "deviceId", "_time").agg(*[
        F.max(F.when(F.col("_field") == f, F.col("_value"))).alias(name)
        for f, name in POSITION_FIELDS.items()])
    return pivoted.select("sessionId", "deviceId", "_time", "latitude", "longitude")


def accelerometer(points: DataFrame, start_ns=None, stop_ns=None,
                  every_ns: int = DEFAULT_EVERY_NS,
                  measurement: str = "sensordata") -> DataFrame:
    """Mean of each accelerometer axis per series and period."""
    selected = select_series(points, measurement, ACCEL_FIELDS)
    return downsample(selected, start_ns, stop_ns, every_ns).select(
        "sessionId", "deviceId", "_field", "_time", "_value")
