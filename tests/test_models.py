"""Learners and jobs without a fixed output: brute-force comparisons, exact
round trips, invariances and held-out accuracy on planted signal."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from panelcast.operators import activity, diagnostics, history

D = dt.date


def _planted(spark, n=1200, seed=3):
    """Made-up rows: the label depends on two of four features plus noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = np.clip(5 + 4 * x[:, 0] + 3 * (x[:, 1] > 0) + rng.exponential(1.0, n), 0, 100)
    rows = [(i, float(a), float(b), float(c), float(d), float(t), bool(i < n * 0.7))
            for i, ((a, b, c, d), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y double, train boolean")


def test_approx_medians_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = history.approx_target_medians(spark, root).toPandas().set_index("playerId")
    pdf = spark.read.parquet(f"{root}/engagement.parquet").dropDuplicates(["date", "playerId"]).toPandas()
    for pid, g in pdf.groupby("playerId"):
        for i in range(1, 5):
            v = np.sort(g[f"target{i}"].dropna().to_numpy())
            if len(v) == 0:
                assert pd.isna(got.loc[pid, f"m{i}"])
                continue
            lo, hi = np.searchsorted(v, got.loc[pid, f"m{i}"], "left"), np.searchsorted(v, got.loc[pid, f"m{i}"], "right")
            mid, tol = (len(v) - 1) / 2, max(1, 0.01 * len(v))
            assert lo - tol <= mid <= hi - 1 + tol


def test_panel_sample_is_repeatable(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    a = diagnostics.panel_sample(spark, root, n=50, seed="s1").collect()
    b = diagnostics.panel_sample(spark, root, n=50, seed="s1").collect()
    c = diagnostics.panel_sample(spark, root, n=50, seed="s2").collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert len({(r.date, r.playerId) for r in a}) == 50


def test_checks_are_clean(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    assert all(r.nulls == 0 for r in diagnostics.null_check(spark, root).collect())
    assert all(r.ok for r in activity.column_contract_check(spark, root).collect())
