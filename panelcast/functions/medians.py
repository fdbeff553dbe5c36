"""Exact grouped medians that stay exact and balanced on skewed groups.

Spark's `median` aggregate is exact, but its final merge holds every distinct
value of a group in one task.  That is fine when the data bounds a group
(one player's days), and a hazard when a few groups hold most rows (a status
code, a calendar month, the pooled fallback row).  For those we select the
middle in two passes:

1. per group and measure: the count and two cuts around the middle ranks, from
   `percentile_approx`, whose rank error is at most `count / accuracy`;
2. per group and measure: the number of rows below the cuts, and the values
   between them as (value, count) pairs.  The cuts are broadcast, so rows are
   counted where they lie and only these few pairs are shuffled.

A running count over the pairs finds the two middle values.  Should the cuts ever
miss the middle, both passes run again with cuts further apart, so the answer is
always exact.  The even-count median is the mean of the two middle values; nulls
and NaN are skipped; a group without values gives null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.functions.scalar import no_nan
from panelcast.session import write_table

DEFAULT_ACCURACY = 10_000
_ONE_KEY = "__all__"


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, Column] | None = None,
    means: Mapping[str, Column] | None = None,
    *,
    bounded: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact medians and means per group of `keys` (no keys: one global row).

    `bounded=True` promises that no group can grow with the data (for example
    one entity's days), which allows Spark's single-pass `median` aggregate.
    Rows with a null key are dropped, as a group-by in pandas would."""
    medians = {n: no_nan(e).cast("double") for n, e in (medians or {}).items()}
    means = {n: no_nan(e).cast("double") for n, e in (means or {}).items()}
    src = df
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    by = list(keys)
    if not by:
        src, by = src.withColumn(_ONE_KEY, F.lit(0)), [_ONE_KEY]
    if bounded or not medians:
        out = src.groupBy(*by).agg(*[F.median(e).alias(n) for n, e in medians.items()],
                                   *[F.avg(e).alias(n) for n, e in means.items()])
    else:
        out = _selected_medians(src, by, medians, means, accuracy)
    return out.select(*keys, *medians, *means)


def _selected_medians(src: DataFrame, keys: list[str], medians: Mapping[str, Column], means: Mapping[str, Column],
                      accuracy: int) -> DataFrame:
    values = src.select(*keys, *[e.alias(f"v{i}") for i, e in enumerate(medians.values())],
                        *[e.alias(f"w{i}") for i, e in enumerate(means.values())])
    margin = 3 / accuracy
    while True:
        cuts = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
        groups = write_table(values.groupBy(*keys).agg(
            *[F.count(f"v{i}").alias(f"n{i}") for i in range(len(medians))],
            *[F.percentile_approx(f"v{i}", cuts, accuracy).alias(f"cuts{i}") for i in range(len(medians))],
            *[F.avg(f"w{i}").alias(n) for i, n in enumerate(means)]), "median_cuts")
        middle = _middle_values(values, groups, keys, list(medians))
        missed = F.exists(F.array(*[(F.col(f"n{i}") > 0) & F.col(n).isNull() for i, n in enumerate(medians)]), lambda m: m)
        out = write_table(groups.join(middle, keys, "left").select(*keys, *medians, *means, missed.alias("_missed")),
                          "medians")
        # Cuts at the smallest and largest value can't miss.
        if margin >= 0.5 or out.where("_missed").isEmpty():
            return out
        margin = min(0.5, 30 * margin)


def _middle_values(values: DataFrame, groups: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """The median of each measure per group, null where the cuts miss the middle."""
    measures = F.array(*[
        F.struct(F.lit(i).alias("m"), F.col(f"n{i}").alias("n"), F.col(f"v{i}").alias("v"),
                 F.col(f"cuts{i}")[0].alias("low"), F.col(f"cuts{i}")[1].alias("high")) for i in range(len(names))])
    long = values.join(bounded_broadcast(groups), keys).select(*keys, F.inline(measures)).where(F.col("v") <= F.col("high"))
    pairs = long.groupBy(*keys, "m", "n", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).count()
    upto = Window.partitionBy(*keys, "m").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = pairs.withColumn("end", F.sum("count").over(upto)).where(F.col("v").isNotNull())

    def at(measure: int, rank: Column) -> Column:
        here = (F.col("end") > rank) & (F.col("end") - F.col("count") <= rank)
        return F.max(F.when((F.col("m") == measure) & here, F.col("v")))

    return ranked.groupBy(*keys).agg(*[
        ((at(i, F.floor((F.col("n") - 1) / 2)) + at(i, F.floor(F.col("n") / 2))) / 2).alias(name)
        for i, name in enumerate(names)])


def edges_below(edges: Column, value: Column, size: int) -> Column:
    """How many of the at most `size` ascending `edges` are less than `value`, found by halving."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(size.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(edges, found + step - 1) < value, found + step).otherwise(found))


def counted_medians(counts: DataFrame, keys: Sequence[str], parts: int = 100) -> DataFrame:
    """(*keys, med, mean): exact median and mean per group of (*keys, value, n) rows, where `n` is how
    often the group has the non-null `value`.

    A group can hold any number of values.  Its values are split at quantiles into `parts` of about
    equal size, sums over the parts tell which one or two hold the middle, and only those are sorted."""
    keys = list(keys)
    steps = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    groups = write_table(counts.groupBy(*keys).agg(
        F.percentile_approx("value", steps, DEFAULT_ACCURACY).alias("edges"), F.sum("n").alias("total"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")), "median-edges")
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)

    def upto(*by: str) -> Window:
        return Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    part = edges_below(F.col("edges"), F.col("value"), parts - 1).alias("part")
    held = counts.join(bounded_broadcast(groups.select(*keys, "edges")), keys).select(*keys, part, "n").groupBy(*keys, "part").agg(F.sum("n").alias("held"))
    held = held.withColumn("start", F.sum("held").over(upto(*keys).orderBy("part")) - F.col("held"))
    # A part has the values above its first edge, up to and with its second.
    middle = write_table(held.join(bounded_broadcast(groups), keys).where((F.col("start") <= high) & (F.col("start") + F.col("held") > low)).select(
        *keys, "part", "start", "total", F.get("edges", F.col("part") - 1).alias("above"), F.get("edges", F.col("part")).alias("last")), "median-parts")
    inside = (F.col("above").isNull() | (F.col("value") > F.col("above"))) & (F.col("last").isNull() | (F.col("value") <= F.col("last")))
    ranked = counts.join(bounded_broadcast(middle), keys).where(inside).withColumn(
        "end", F.col("start") + F.sum("n").over(upto(*keys, "part").orderBy("value")))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") > rank) & (F.col("end") - F.col("n") <= rank), F.col("value")))

    found = ranked.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("med"))
    return groups.join(found, keys).select(*keys, "med", "mean")
