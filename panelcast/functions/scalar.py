"""Column expressions used across jobs.  All are built-in Spark functions, so
they stay inside whole-stage code generation and never call Python per row."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.spec import DateRange


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(x: str | Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clip into [lo, hi]; a null stays null (least/greatest would not)."""
    x = col(x)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def utc_hour(ts: str | Column) -> Column:
    """Fractional UTC hour of a timestamp, seconds ignored.

    Computed from epoch seconds so the session time zone does not matter."""
    secs = F.unix_seconds(col(ts))
    return (F.floor(F.pmod(secs, F.lit(86400)) / 3600) + F.floor(F.pmod(secs, F.lit(3600)) / 60) / 60.0).cast("double")


def weekday(date: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col(date))


def in_ranges(date: str | Column, ranges: Iterable[DateRange], *, exclusive: bool = False) -> Column:
    """OR of date ranges; a None bound is open.  Inclusive unless `exclusive`."""
    c = col(date)
    cond = F.lit(False)
    for lo, hi in ranges:
        part = F.lit(True)
        if lo is not None:
            part = part & ((c > F.lit(lo)) if exclusive else (c >= F.lit(lo)))
        if hi is not None:
            part = part & ((c < F.lit(hi)) if exclusive else (c <= F.lit(hi)))
        cond = cond | part
    return cond


def parse_yyyymmdd(c: str | Column) -> Column:
    """A yyyyMMdd number or text as a date."""
    return F.to_date(col(c).cast("string"), "yyyyMMdd")


def flag(c: str | Column) -> Column:
    """Nullable boolean to 1.0 / 0.0, null counting as 0.0."""
    return F.when(col(c), F.lit(1.0)).otherwise(F.lit(0.0))


def digits_to_int(c: str | Column) -> Column:
    """A code of digits as an integer; anything else, null included, gives 0."""
    c = col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int")).otherwise(F.lit(0))


def lenient_int(c: str | Column) -> Column:
    """'33', '33.0' or 33.0 to 33; empty or missing gives 0."""
    return F.coalesce(col(c).cast("string").try_cast("double").try_cast("int"), F.lit(0))


def date_to_epoch_ns(c: str | Column, default: dt.date) -> Column:
    """A date as nanoseconds since 1970-01-01, with `default` standing in for null."""
    return F.unix_date(F.coalesce(col(c), F.lit(default))).cast("long") * F.lit(86_400_000_000_000)


def guarded_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Null with fewer than two such rows or when either side is constant."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    sxy = F.regr_sxy(yy, xx)
    sxx = F.regr_sxx(yy, xx)
    syy = F.regr_syy(yy, xx)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(yy, xx) >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, denom))


def middle_of(cols: Sequence[str | Column]) -> Column:
    """Median of an odd number of columns per row; null if any is null."""
    arr = F.array(*[col(c).cast("double") for c in cols])
    any_null = F.exists(arr, lambda v: v.isNull())
    return F.when(~any_null, F.element_at(F.array_sort(arr), len(cols) // 2 + 1))


def no_nan(c: str | Column) -> Column:
    """NaN becomes null, which aggregates then skip."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def one_hot(c: str | Column, values: Sequence[str], prefix: str) -> list[Column]:
    """0/1 flags `{prefix}_1`, `{prefix}_2`, ... for the listed values, compared exactly,
    and `{prefix}_other` for anything else, null included."""
    c = col(c)
    flags = [c.eqNullSafe(F.lit(v)).cast("int").alias(f"{prefix}_{i}") for i, v in enumerate(values, 1)]
    return [*flags, (~F.coalesce(c.isin(*values), F.lit(False))).cast("int").alias(f"{prefix}_other")]
