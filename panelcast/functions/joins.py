"""Join helpers: size-checked broadcasts and row-count checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Lookup tables (one row per category code, calendar part or entity
# fallback) are broadcast only below this many rows; above it the join is
# left to the planner, which sort-merges.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `lookup` only after checking that it has at most `max_rows` rows.

    Lookups are written tables, so the count reads Parquet footers, not data;
    the result is remembered on the DataFrame, so a lookup reused every
    serving day is counted once."""
    known = getattr(lookup, "_checked_rows", None)
    n = known if known is not None else lookup.limit(max_rows + 1).count()
    lookup._checked_rows = n
    return F.broadcast(lookup) if n <= max_rows else lookup


class RowCountError(AssertionError):
    pass


def check_row_count(before: DataFrame, after: DataFrame, what: str, *, strict: bool = True) -> tuple[int, int]:
    """Compare row counts of a table before and after a join.

    With `strict`, a difference raises; otherwise it is logged."""
    nb, na = before.count(), after.count()
    if nb != na:
        msg = f"{what}: {nb} rows before the join, {na} after"
        if strict:
            raise RowCountError(msg)
        log.warning(msg)
    return nb, na


def check_no_nulls(df: DataFrame, cols: Sequence[str], what: str) -> None:
    """Raise if any of `cols` holds a null (one pass over `df`)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise AssertionError(f"{what}: null cells {bad}")
