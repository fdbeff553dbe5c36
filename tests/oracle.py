"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "engagement", "player_box_scores", "team_box_scores", "rosters", "player_transactions",
    "player_awards", "follower_counts", "players", "daily_feed",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Bring a cell from either engine to one comparable form: numbers as
    rounded floats, midnight timestamps as dates, missing values as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, sql: str, root: str, tol: float = 1e-6) -> None:
    got = spark_df.toPandas()
    want = duck(root).sql(sql).df()
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, b)
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)) + 1.5e-6, (a, b)
            else:
                if hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                    x, y = str(x)[:10], str(y)[:10]
                assert x == y, (a, b)
