"""Column expressions for the four quality scores and the refresh rhythm.

All of them are plain Spark expressions, so they run inside whole-stage code
generation and never raise on a zero denominator: an undefined ratio scores 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Refresh rhythm codes declared by a table name's suffix: daily, weekly,
# monthly; any other name is code 80.
DEFAULT_SUFFIX_CODES = {"_d": 10, "_w": 20, "_m": 30}
OTHER_FREQUENCY = 80

# Timeliness bands by lag in days: <= 1 day, <= 7 days, < 31 days, < 91 days;
# anything later, or unknown, is band 80.
BAND_LIMITS = ((1.0, "<=", 10), (7.0, "<=", 20), (31.0, "<", 30), (91.0, "<", 50))
LATE_BAND = 80

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def declared_frequency(
    name: Column | str, suffixes: Mapping[str, int] = DEFAULT_SUFFIX_CODES
) -> Column:
    """Refresh code from the name's literal, case-sensitive suffix.

    ``endswith`` is used rather than ``LIKE`` because ``_`` is a wildcard there.
    """
    name = _col(name)
    expr = None
    for suffix, code in suffixes.items():
        cond = name.endswith(suffix)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if expr is None:
        return F.lit(OTHER_FREQUENCY).cast("int")
    return expr.otherwise(F.lit(OTHER_FREQUENCY)).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 when undefined."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def null_score(null_cnt: Column | str, row_cnt: Column | str, cols_cnt: Column | str) -> Column:
    """Share of missing cells, ``null_cnt / (row_cnt * cols_cnt)``; higher is worse.

    The product is taken in double precision so large tables cannot overflow.
    """
    cells = _col(row_cnt).cast("double") * _col(cols_cnt).cast("double")
    return ratio_or_zero(_col(null_cnt), cells)


def uniqueness_score(distinct_cnt: Column | str, row_cnt: Column | str) -> Column:
    """Share of distinct whole rows, ``distinct_cnt / row_cnt``."""
    return ratio_or_zero(_col(distinct_cnt), _col(row_cnt))


def day_start_epoch(day: str | Column) -> Column:
    """Epoch seconds of 00:00 UTC on a ``yyyy-MM-dd`` day, independent of the session zone."""
    d = F.to_date(F.lit(day)) if isinstance(day, str) else F.to_date(day)
    return F.unix_date(d).cast("long") * F.lit(SECONDS_PER_DAY)


def update_lag_days(last_update_time: Column | str, day: str | Column) -> Column:
    """``|last_update_time - midnight of day| / 86400`` in fractional days."""
    return F.abs(_col(last_update_time).cast("double") - day_start_epoch(day)) / F.lit(
        float(SECONDS_PER_DAY)
    )


def timeliness_band(lag_days: Column | str) -> Column:
    """Band of an update lag; NULL lag is the late band."""
    lag = _col(lag_days)
    expr = None
    for limit, op, band in BAND_LIMITS:
        cond = lag <= F.lit(limit) if op == "<=" else lag < F.lit(limit)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(LATE_BAND)).cast("int")


def timeliness_score(band: Column | str, freq: Column | str) -> Column:
    """``1 - (band - freq) / 100``, not clamped, so it runs from 0.3 to 1.7."""
    return F.lit(1.0) - (_col(band) - _col(freq)).cast("double") / F.lit(100.0)


def stability_score(stddev: Column | str, mean: Column | str) -> Column:
    """``2 / (1 + e^cv)`` with ``cv = stddev / mean``: 1 when constant, 0 for a zero mean."""
    cv = F.try_divide(_col(stddev).cast("double"), _col(mean).cast("double"))
    return F.coalesce(F.lit(2.0) / (F.lit(1.0) + F.exp(cv)), F.lit(0.0))
