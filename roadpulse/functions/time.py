"""Exact time arithmetic on epoch integers.

Epoch nanoseconds do not fit a double exactly and Spark timestamps hold
microseconds, so ns values stay BIGINT and are divided with integer
floor division. Calendar text is built from the day number, which keeps
it independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_MS = 1_000_000
NS_PER_S = 1_000_000_000
MS_PER_DAY = 86_400_000
S_PER_DAY = 86_400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def idiv(value, divisor: int) -> Column:
    """Exact floor division of a BIGINT column by a positive integer."""
    value = _c(value)
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)


def ns_to_ms(ns) -> Column:
    """Epoch ns to epoch ms, floored."""
    return idiv(ns, NS_PER_MS)


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(idiv(ms, MS_PER_DAY).cast("int"))


def record_ms(ts) -> Column:
    """A TIMESTAMP as whole epoch milliseconds (floored)."""
    return F.unix_millis(_c(ts))


def _two(n) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def clock_text_ms(ms) -> Column:
    """'HH:mm:ss.SSS' of epoch milliseconds, in UTC."""
    ms = _c(ms)
    in_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hours = idiv(in_day, 3_600_000)
    minutes = F.pmod(idiv(in_day, 60_000), F.lit(60))
    seconds = F.pmod(idiv(in_day, 1000), F.lit(60))
    millis = F.pmod(in_day, F.lit(1000))
    return F.concat(_two(hours), F.lit(":"), _two(minutes), F.lit(":"),
                    _two(seconds), F.lit("."),
                    F.lpad(millis.cast("string"), 3, "0"))


def iso_nanos(ns) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.nnnnnnnnn' of epoch nanoseconds, in UTC, exact.

    Seconds are floored, so before 1970 the fraction stays non-negative.
    """
    ns = _c(ns)
    seconds = idiv(ns, NS_PER_S)
    fraction = F.pmod(ns, F.lit(NS_PER_S))
    day = F.date_from_unix_date(idiv(seconds, S_PER_DAY).cast("int"))
    in_day = F.pmod(seconds, F.lit(S_PER_DAY))
    hours = idiv(in_day, 3600)
    minutes = F.pmod(idiv(in_day, 60), F.lit(60))
    secs = F.pmod(in_day, F.lit(60))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
                    _two(hours), F.lit(":"), _two(minutes), F.lit(":"),
                    _two(secs), F.lit("."),
                    F.lpad(fraction.cast("string"), 9, "0"))
