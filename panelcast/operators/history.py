"""Point-in-time target history per entity, and its serving snapshots.

For every panel row the history describes the entity's *strictly earlier*
rows: an expanding frame (all earlier rows) and a rolling frame (the previous
45 rows, counted as rows whatever the calendar gap).  Each statistic comes in
three regimes: all rows, active rows only and idle rows only; a masked row
still uses up its place in the rolling frame.  Empty history gives 0.

Means are native window aggregates.  Exact medians over a growing frame are
quadratic as a native window, so they are computed per entity in one grouped
Arrow pass (`applyInPandas`) that sorts the entity's days once and runs
O(n log n) skip-list medians.  The window and the grouped pass share one
shuffle by entity.  One entity holds at most one row per calendar day, so a
group is bounded by the calendar, not by the data volume.

Snapshots are the same statistics over *all* of an entity's rows (for
serving), plus a fallback row with entity -1 pooled over every row.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.joins import check_no_nulls, check_row_count
from panelcast.functions.medians import grouped_stats
from panelcast.session import write_table
from panelcast.sources.tables import ACTIVE_PANEL_SQL, PANEL_SQL, active_panel, panel
from panelcast.spec import BASEBALL, MODEL_SPLIT, RECENT_FROM, ROLLING_ROWS, PanelSpec

FALLBACK_ID = -1
REGIMES = ("all", "y", "n")       # all rows, active rows, idle rows


def _regime(col: Column, regime: str) -> Column:
    if regime == "all":
        return col
    act = F.col("active") == 1
    return F.when(act if regime == "y" else ~act, col)


def _frame(spec: PanelSpec, frame: str, rows: int) -> Window:
    w = Window.partitionBy(spec.entity).orderBy(spec.date)
    if frame == "exp":
        return w.rowsBetween(Window.unboundedPreceding, -1)
    return w.rowsBetween(-rows, -1)


def _raw_name(frame: str, stat: str, regime: str, i: int) -> str:
    return f"{frame}_{stat}_{regime}_{i}"


def _median_udf(spec: PanelSpec, frames: tuple[str, ...], rows: int, passthrough: list[str], regimes: tuple[str, ...]):
    n = len(spec.targets)
    med_cols = [_raw_name(f, "med", r, i) for f in frames for r in regimes for i in range(1, n + 1)]

    def per_entity(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(spec.date, kind="mergesort").reset_index(drop=True)
        active = pdf["active"].to_numpy() == 1
        out = {c: pdf[c] for c in [spec.entity, spec.date, *passthrough]}
        for i, t in enumerate(spec.targets, 1):
            s = pdf[t].astype("float64")
            series = {"all": s, "y": s.where(active), "n": s.where(~active)}
            for r in regimes:
                v = series[r]
                for f in frames:
                    roll = v.expanding(min_periods=1) if f == "exp" else v.rolling(rows, min_periods=1)
                    out[_raw_name(f, "med", r, i)] = roll.median().shift(1)
        return pd.DataFrame(out)

    return per_entity, med_cols


def point_in_time_stats(ap: DataFrame, spec: PanelSpec = BASEBALL, frames: tuple[str, ...] = ("exp", "roll"),
                        rows: int = ROLLING_ROWS, regimes: tuple[str, ...] = REGIMES) -> DataFrame:
    """Raw history statistics per panel row (nulls where the frame is empty).

    Input: one row per (date, entity) with the targets and `active`.
    Output: key, `active`, the targets, and `{frame}_{med|mean}_{regime}_{i}`."""
    means = []
    for f in frames:
        w = _frame(spec, f, rows)
        for r in regimes:
            for i, t in enumerate(spec.targets, 1):
                means.append(F.avg(_regime(F.col(t).cast("double"), r)).over(w).alias(_raw_name(f, "mean", r, i)))
    base = ap.select(spec.entity, spec.date, F.col("active").cast("int").alias("active"),
                     *[F.col(t).cast("double").alias(t) for t in spec.targets])
    # The window shuffles by entity; the grouped pass below reuses that layout.
    with_means = base.select("*", *means)
    passthrough = ["active", *spec.targets, *[c for c in with_means.columns if "_mean_" in c]]
    fn, med_cols = _median_udf(spec, frames, rows, passthrough, regimes)
    fields = [T.StructField(c, with_means.schema[c].dataType) for c in [spec.entity, spec.date, *passthrough]]
    fields += [T.StructField(c, T.DoubleType()) for c in med_cols]
    return with_means.groupBy(spec.entity).applyInPandas(fn, T.StructType(fields))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _pick(frame: str, stat: str, i: int) -> Column:
    """The active-regime value on an active row, else the idle-regime value."""
    return F.when(F.col("active") == 1, _zero(_raw_name(frame, stat, "y", i))).otherwise(
        _zero(_raw_name(frame, stat, "n", i)))


def expanding_columns(stats: DataFrame, spec: PanelSpec = BASEBALL) -> list[Column]:
    """History table columns: median and mean of all rows and of both regimes, 0 when empty."""
    cols = []
    for i, t in enumerate(spec.targets, 1):
        cols += [
            _zero(_raw_name("exp", "med", "all", i)).alias(f"{t}_med"),
            _zero(_raw_name("exp", "mean", "all", i)).alias(f"{t}_mean"),
            _zero(_raw_name("exp", "med", "y", i)).alias(f"{t}_y_game"),
            _zero(_raw_name("exp", "med", "n", i)).alias(f"{t}_n_game"),
            _zero(_raw_name("exp", "mean", "y", i)).alias(f"{t}_y_game_mean"),
            _zero(_raw_name("exp", "mean", "n", i)).alias(f"{t}_n_game_mean"),
        ]
    return cols


def rolling_columns(stats: DataFrame, spec: PanelSpec = BASEBALL, prefix: str = "roll") -> list[Column]:
    """Rolling block: median, mean and the row's own-regime median and mean."""
    cols = []
    for i, _ in enumerate(spec.targets, 1):
        cols += [
            _zero(_raw_name("roll", "med", "all", i)).alias(f"{prefix}{i}_med"),
            _zero(_raw_name("roll", "mean", "all", i)).alias(f"{prefix}{i}_mean"),
            _pick("roll", "med", i).alias(f"{prefix}{i}_game"),
            _pick("roll", "mean", i).alias(f"{prefix}{i}_game_mean"),
        ]
    return cols


def expanding_history_of(ap: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """History table: expanding median, mean and both regime medians per panel row."""
    stats = point_in_time_stats(ap, spec, frames=("exp",))
    return stats.select(spec.date, spec.entity, *expanding_columns(stats, spec))


def rolling_history_of(ap: DataFrame, spec: PanelSpec = BASEBALL, rows: int = ROLLING_ROWS) -> DataFrame:
    """Rolling block: 45-row median, mean and own-regime median and mean per panel row."""
    stats = point_in_time_stats(ap, spec, frames=("roll",), rows=rows)
    return stats.select(spec.date, spec.entity, *rolling_columns(stats, spec))


# ---------------------------------------------------------------- snapshots

SNAPSHOT_SUFFIXES = ("_med", "_mean", "_y_game", "_n_game", "_y_game_mean", "_n_game_mean")


def snapshot_of(ap: DataFrame, spec: PanelSpec = BASEBALL, naming=lambda i, t: t,
                with_fallback: bool = True) -> DataFrame:
    """Per entity: median and mean of each target over all, active and idle rows.

    With `with_fallback`, one more row with entity -1 pools every row (not the
    per-entity results).  Per-entity groups are bounded by the calendar; the
    pooled row uses the skew-safe exact selection."""
    meds, means = {}, {}
    order = []
    for i, t in enumerate(spec.targets, 1):
        name = naming(i, t)
        meds[f"{name}_med"] = F.col(t)
        means[f"{name}_mean"] = F.col(t)
        meds[f"{name}_y_game"] = _regime(F.col(t), "y")
        meds[f"{name}_n_game"] = _regime(F.col(t), "n")
        means[f"{name}_y_game_mean"] = _regime(F.col(t), "y")
        means[f"{name}_n_game_mean"] = _regime(F.col(t), "n")
        order += [f"{name}{s}" for s in SNAPSHOT_SUFFIXES]
    per = grouped_stats(ap, [spec.entity], medians=meds, means=means, bounded=True).select(spec.entity, *order)
    if not with_fallback:
        return per
    pooled = grouped_stats(ap, [], medians=meds, means=means).select(
        F.lit(FALLBACK_ID).cast("bigint").alias(spec.entity), *order)
    return per.unionByName(pooled)


def fill_from_fallback(rows: DataFrame, snapshot: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Left-join each row's entity snapshot; every null cell, for known and
    unknown entities alike, takes the fallback row's value.  The fallback is
    one row of statistics, read once and inlined as constants."""
    stats = [c for c in snapshot.columns if c != spec.entity]
    own = snapshot.where(F.col(spec.entity) != FALLBACK_ID)
    fb = getattr(snapshot, "_fallback_values", None)
    if fb is None:
        fb_row = snapshot.where(F.col(spec.entity) == FALLBACK_ID).limit(1).collect()
        fb = fb_row[0].asDict() if fb_row else {c: None for c in stats}
        snapshot._fallback_values = fb
    joined = rows.join(own, spec.entity, "left")
    return joined.select(*rows.columns,
                         *[F.coalesce(F.col(c), F.lit(fb[c]).cast("double")).alias(c) for c in stats])


def attach_snapshot_of(rows: DataFrame, snapshot: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Serving rows with snapshot statistics, null cells filled from the pooled row."""
    filled = fill_from_fallback(rows, snapshot, spec)
    act = F.col("active") == 1
    cols = []
    for t in spec.targets:
        cols += [F.col(f"{t}_med"), F.col(f"{t}_mean"),
                 F.when(act, F.col(f"{t}_y_game")).otherwise(F.col(f"{t}_n_game")).alias(f"{t}_game")]
    return filled.select(spec.date, spec.entity, *cols)


# ---------------------------------------------------------------- jobs

def expanding_history(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time expanding history for every panel row."""
    return expanding_history_of(active_panel(spark, root))


def rolling_history(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time 45-row rolling history for every panel row."""
    return rolling_history_of(active_panel(spark, root))


def history_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Written lifetime snapshot per player plus the pooled row -1."""
    return write_table(snapshot_of(active_panel(spark, root)), "history_snapshot", out)


def recent_snapshot(spark: SparkSession, root: str, since: dt.date = RECENT_FROM) -> DataFrame:
    """Per-player statistics by regime over days from 2021-06-03, plus the pooled row -1."""
    ap = active_panel(spark, root).where(F.col("date") >= F.lit(since))
    return snapshot_of(ap, naming=lambda i, t: f"roll{i}")


def attach_history(spark: SparkSession, root: str) -> DataFrame:
    """Expanding history joined on the key, regime median picked by the row's
    activity; the join must keep the panel's rows and leave no nulls."""
    ap = active_panel(spark, root)
    hist = write_table(expanding_history_of(ap), "expanding_history")
    joined = ap.join(hist, BASEBALL.key, "inner")
    act = F.col("active") == 1
    cols = []
    for t in BASEBALL.targets:
        cols += [F.col(f"{t}_med"), F.when(act, F.col(f"{t}_y_game")).otherwise(F.col(f"{t}_n_game")).alias(f"{t}_game")]
    out = joined.select("date", "playerId", *cols)
    check_row_count(ap, out, "history join")
    check_no_nulls(out, out.columns, "history join")
    return out


def attach_snapshot(spark: SparkSession, root: str, cut: dt.date = MODEL_SPLIT) -> DataFrame:
    """Serving rows from `cut` on with the snapshot fitted on rows before it."""
    ap = active_panel(spark, root)
    snap = write_table(snapshot_of(ap.where(F.col("date") < F.lit(cut))), "history_snapshot")
    rows = ap.where(F.col("date") >= F.lit(cut)).select("date", "playerId", "active")
    return attach_snapshot_of(rows, snap)


def frozen_backtest(spark: SparkSession, root: str, cut: dt.date = MODEL_SPLIT) -> DataFrame:
    """Real expanding history before `cut`; from `cut` on, the snapshot of
    the rows before it (own value, else the pooled row)."""
    ap = active_panel(spark, root)
    n = len(BASEBALL.targets)
    before = expanding_history_of(ap.where(F.col("date") < F.lit(cut))).select(
        "date", "playerId",
        *[F.col(f"target{i}_med").alias(f"h_med{i}") for i in range(1, n + 1)],
        *[F.col(f"target{i}_mean").alias(f"h_mean{i}") for i in range(1, n + 1)],
    )
    snap = write_table(snapshot_of(ap.where(F.col("date") < F.lit(cut))), "history_snapshot")
    after = fill_from_fallback(ap.where(F.col("date") >= F.lit(cut)).select("date", "playerId"), snap).select(
        "date", "playerId",
        *[F.col(f"target{i}_med").alias(f"h_med{i}") for i in range(1, n + 1)],
        *[F.col(f"target{i}_mean").alias(f"h_mean{i}") for i in range(1, n + 1)],
    )
    return before.unionByName(after)


def replicate_snapshot(spark: SparkSession, root: str, start: dt.date = dt.date(2021, 8, 1),
                       end: dt.date = dt.date(2021, 8, 31)) -> DataFrame:
    """Each player's snapshot medians repeated for every day of [start, end]."""
    snap = snapshot_of(active_panel(spark, root), with_fallback=False)
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    return snap.select(days, "playerId", *[f"target{i}_med" for i in range(1, 5)])


def approx_target_medians(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Per player, approximate medians with rank error at most n / accuracy.

    A fixed-size sketch per group: memory does not grow with history length."""
    p = panel(spark, root)
    return p.groupBy("playerId").agg(
        *[F.percentile_approx(F.col(f"target{i}"), 0.5, accuracy).alias(f"m{i}") for i in range(1, 5)]
    )


# ---------------------------------------------------------------- reference SQL

def _win(frame: str) -> str:
    rows = "UNBOUNDED PRECEDING" if frame == "exp" else f"{ROLLING_ROWS} PRECEDING"
    return f"OVER (PARTITION BY playerId ORDER BY date ROWS BETWEEN {rows} AND 1 PRECEDING)"


def _reg(t: str, r: str) -> str:
    return {"all": t, "y": f"CASE WHEN active = 1 THEN {t} END", "n": f"CASE WHEN active = 0 THEN {t} END"}[r]


EXPANDING_HISTORY_SQL = f"WITH {ACTIVE_PANEL_SQL}\nSELECT date, playerId, " + ",\n  ".join(
    f"coalesce(median({_reg(f'target{i}', 'all')}) {_win('exp')}, 0) AS target{i}_med, "
    f"coalesce(avg({_reg(f'target{i}', 'all')}) {_win('exp')}, 0) AS target{i}_mean, "
    f"coalesce(median({_reg(f'target{i}', 'y')}) {_win('exp')}, 0) AS target{i}_y_game, "
    f"coalesce(median({_reg(f'target{i}', 'n')}) {_win('exp')}, 0) AS target{i}_n_game, "
    f"coalesce(avg({_reg(f'target{i}', 'y')}) {_win('exp')}, 0) AS target{i}_y_game_mean, "
    f"coalesce(avg({_reg(f'target{i}', 'n')}) {_win('exp')}, 0) AS target{i}_n_game_mean"
    for i in range(1, 5)
) + "\nFROM ap"

ROLLING_HISTORY_SQL = f"WITH {ACTIVE_PANEL_SQL}\nSELECT date, playerId, " + ",\n  ".join(
    f"coalesce(median(target{i}) {_win('roll')}, 0) AS roll{i}_med, "
    f"coalesce(avg(target{i}) {_win('roll')}, 0) AS roll{i}_mean, "
    f"CASE WHEN active = 1 THEN coalesce(median({_reg(f'target{i}', 'y')}) {_win('roll')}, 0) "
    f"ELSE coalesce(median({_reg(f'target{i}', 'n')}) {_win('roll')}, 0) END AS roll{i}_game, "
    f"CASE WHEN active = 1 THEN coalesce(avg({_reg(f'target{i}', 'y')}) {_win('roll')}, 0) "
    f"ELSE coalesce(avg({_reg(f'target{i}', 'n')}) {_win('roll')}, 0) END AS roll{i}_game_mean"
    for i in range(1, 5)
) + "\nFROM ap"


def _snapshot_select(name) -> str:
    return ",\n  ".join(
        f"median(target{i}) AS {name(i)}_med, avg(target{i}) AS {name(i)}_mean, "
        f"median({_reg(f'target{i}', 'y')}) AS {name(i)}_y_game, median({_reg(f'target{i}', 'n')}) AS {name(i)}_n_game, "
        f"avg({_reg(f'target{i}', 'y')}) AS {name(i)}_y_game_mean, avg({_reg(f'target{i}', 'n')}) AS {name(i)}_n_game_mean"
        for i in range(1, 5)
    )


HISTORY_SNAPSHOT_SQL = f"""
WITH {ACTIVE_PANEL_SQL}
SELECT playerId, {_snapshot_select(lambda i: f'target{i}')} FROM ap GROUP BY playerId
UNION ALL
SELECT CAST(-1 AS BIGINT), {_snapshot_select(lambda i: f'target{i}')} FROM ap
"""

RECENT_SNAPSHOT_SQL = f"""
WITH {ACTIVE_PANEL_SQL}, r AS (SELECT * FROM ap WHERE date >= DATE '{RECENT_FROM.isoformat()}')
SELECT playerId, {_snapshot_select(lambda i: f'roll{i}')} FROM r GROUP BY playerId
UNION ALL
SELECT CAST(-1 AS BIGINT), {_snapshot_select(lambda i: f'roll{i}')} FROM r
"""

ATTACH_HISTORY_SQL = f"""
WITH h AS ({EXPANDING_HISTORY_SQL.replace(chr(10) + 'FROM ap', ', active' + chr(10) + 'FROM ap')})
SELECT date, playerId, """ + ", ".join(
    f"target{i}_med, CASE WHEN active = 1 THEN target{i}_y_game ELSE target{i}_n_game END AS target{i}_game"
    for i in range(1, 5)
) + "\nFROM h"

_CUT = MODEL_SPLIT.isoformat()

ATTACH_SNAPSHOT_SQL = f"""
WITH {ACTIVE_PANEL_SQL},
tr AS (SELECT * FROM ap WHERE date < DATE '{_CUT}'),
s AS (SELECT playerId, {_snapshot_select(lambda i: f'target{i}')} FROM tr GROUP BY playerId),
fb AS (SELECT {_snapshot_select(lambda i: f'target{i}')} FROM tr),
rows AS (SELECT * FROM ap WHERE date >= DATE '{_CUT}')
SELECT rows.date, rows.playerId, """ + ", ".join(
    f"coalesce(s.target{i}_med, fb.target{i}_med) AS target{i}_med, "
    f"coalesce(s.target{i}_mean, fb.target{i}_mean) AS target{i}_mean, "
    f"CASE WHEN rows.active = 1 THEN coalesce(s.target{i}_y_game, fb.target{i}_y_game) "
    f"ELSE coalesce(s.target{i}_n_game, fb.target{i}_n_game) END AS target{i}_game"
    for i in range(1, 5)
) + "\nFROM rows LEFT JOIN s USING (playerId) CROSS JOIN fb"

FROZEN_BACKTEST_SQL = f"""
WITH {ACTIVE_PANEL_SQL},
tr AS (SELECT * FROM ap WHERE date < DATE '{_CUT}'),
s AS (SELECT playerId, {_snapshot_select(lambda i: f'target{i}')} FROM tr GROUP BY playerId),
fb AS (SELECT {_snapshot_select(lambda i: f'target{i}')} FROM tr)
SELECT date, playerId, """ + ", ".join(
    f"coalesce(median(target{i}) {_win('exp')}, 0) AS h_med{i}" for i in range(1, 5)) + ", " + ", ".join(
    f"coalesce(avg(target{i}) {_win('exp')}, 0) AS h_mean{i}" for i in range(1, 5)) + """
FROM tr
UNION ALL
SELECT ap.date, ap.playerId, """ + ", ".join(
    f"coalesce(s.target{i}_med, fb.target{i}_med)" for i in range(1, 5)) + ", " + ", ".join(
    f"coalesce(s.target{i}_mean, fb.target{i}_mean)" for i in range(1, 5)) + f"""
FROM ap LEFT JOIN s USING (playerId) CROSS JOIN fb WHERE ap.date >= DATE '{_CUT}'
"""

REPLICATE_SNAPSHOT_SQL = f"""
WITH {PANEL_SQL},
s AS (SELECT playerId, median(target1) t1, median(target2) t2, median(target3) t3, median(target4) t4
      FROM panel GROUP BY playerId),
d AS (SELECT CAST(unnest(generate_series(DATE '2021-08-01', DATE '2021-08-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT d.date, s.playerId, s.t1 AS target1_med, s.t2 AS target2_med, s.t3 AS target3_med, s.t4 AS target4_med
FROM d CROSS JOIN s
"""
