"""Lookups that grow by delivery equal those fitted at once on refreshed tables."""

import os

from panelcast.functions.medians import counted_medians, edges_below


def _cells(df):
    return {(r.lookup, r.code, r.column): None if r.value is None else round(r.value, 6) for r in df.collect()}


def test_medians_of_counted_values(spark):
    # Group a: 1, 1, 1, 5, 9, 9; group b: the numbers up to 1000 with 500 twice; group c: one value.
    rows = [("a", 1.0, 3), ("a", 5.0, 1), ("a", 9.0, 2), ("c", 4.0, 7)]
    rows += [("b", float(i), 2 if i == 500 else 1) for i in range(1, 1001)]
    got = {r.k: (r.med, r.mean) for r in counted_medians(spark.createDataFrame(rows, "k string, value double, n long"), ["k"]).collect()}
    assert got["a"] == (3.0, 26 / 6) and got["c"] == (4.0, 4.0)
    assert got["b"] == (500.0, (500500 + 500) / 1001)


def test_a_value_is_placed_between_edges(spark):
    edges = [-2.0, 0.0, 0.0, 1.5, 7.0]
    values = [-3.0, -2.0, -1.0, 0.0, 0.5, 1.5, 6.0, 7.0, 8.0]
    for upto in range(len(edges) + 1):
        some = edges[:upto]
        rows = spark.createDataFrame([(v, some) for v in values], "value double, edges array<double>")
        got = rows.select("value", edges_below(rows.edges, rows.value, len(edges)).alias("n")).collect()
        assert [r.n for r in got] == [sum(e < r.value for e in some) for r in got]
