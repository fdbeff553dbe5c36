"""Lags over each entity's panel rows, and the three-slot lag state that
serving carries from one day to the next.

Batch lags are native `lag` windows: every lagged column of every depth is
one expression in one `select`, so Spark plans a single shuffle by entity and
one sort for all of them.  Lags count rows, not days, and fill missing rows
and null values with 0.

Serving cannot look back at rows it has not kept, so it holds a *lag state*:
slot k = the values k rows back.  A day's step emits each batch entity's
slots, then shifts: slot 3 <- slot 2, slot 2 <- slot 1, slot 1 <- slot 1
updated by the day's non-null values.  The shift applies to every entity,
present in the batch or not.  States are versioned Parquet tables, and each
step records its batch id, so replaying a committed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.operators.activity import distinct_box
from panelcast.session import work_dir
from panelcast.sources.tables import PANEL_SQL, panel, table
from panelcast.spec import BASEBALL, LAG_DEPTH, PanelSpec

SLOT = "slot"


def lag_columns(cols: Sequence[str], depth: int = LAG_DEPTH, spec: PanelSpec = BASEBALL,
                name=lambda k, c: f"lag{k}_{c}") -> list[Column]:
    """`lag(c, k)` for k = 1..depth over the entity's rows by date, 0-filled."""
    w = Window.partitionBy(spec.entity).orderBy(spec.date)
    return [
        F.coalesce(F.lag(F.col(c).cast("double"), k).over(w), F.lit(0.0)).alias(name(k, c))
        for k in range(1, depth + 1) for c in cols
    ]


def activity_for_lags(spark: SparkSession, root: str, stats: Sequence[str]) -> DataFrame:
    """Panel keys with numGames and the day's max of each statistic (0 when idle)."""
    box = table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", *stats])
    act = distinct_box(box).groupBy("date", "playerId").agg(
        F.count(F.lit(1)).alias("numGames"), *[F.max(s).alias(s) for s in stats]
    )
    p = panel(spark, root).select("date", "playerId")
    j = p.join(act, ["date", "playerId"], "left")
    return j.select("date", "playerId", F.coalesce("numGames", F.lit(0)).alias("numGames"),
                    *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in stats])


LAG_DEMO_COLUMNS = ("numGames", "hits", "homeRuns", "strikeOutsPitching")


def feature_lags(spark: SparkSession, root: str, columns: Sequence[str] = LAG_DEMO_COLUMNS) -> DataFrame:
    """Lags 1-3 of activity columns per player over the panel's rows."""
    stats = [c for c in columns if c != "numGames"]
    act = activity_for_lags(spark, root, stats)
    return act.select("date", "playerId", *lag_columns(columns))


def target_lag(spark: SparkSession, root: str, spec: PanelSpec = BASEBALL) -> DataFrame:
    """The previous panel row's targets per player, 0-filled."""
    p = panel(spark, root, spec)
    cols = lag_columns(spec.targets, 1, spec, name=lambda k, c: f"1d_t{c[-1]}")
    return p.select(spec.date, spec.entity, *cols)


def entity_history_tail(spark: SparkSession, root: str, n: int = 3, spec: PanelSpec = BASEBALL) -> DataFrame:
    """The last `n` panel rows of every player, rank 1 the newest."""
    w = Window.partitionBy(spec.entity).orderBy(F.col(spec.date).desc())
    p = panel(spark, root, spec)
    return (
        p.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
        .select(spec.entity, "rank", spec.date, *spec.targets)
    )


# ---------------------------------------------------------------- lag state

def seed_state(history: DataFrame, cols: Sequence[str], spec: PanelSpec = BASEBALL,
               depth: int = LAG_DEPTH) -> DataFrame:
    """Lag state from history rows (one per key): slot 1 = each column's last
    non-null value by date; slot k > 1 = the k-th last row as it is.

    One shuffle by entity; slot 1 is an aggregate (`max_by` over non-null
    rows), the deeper slots a descending row number."""
    e, d = spec.entity, spec.date
    last = history.groupBy(e).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(d))).alias(c) for c in cols]
    ).select(F.lit(1).alias(SLOT), e, *cols)
    w = Window.partitionBy(e).orderBy(F.col(d).desc())
    deeper = (
        history.select(e, *cols, F.row_number().over(w).alias("_k"))
        .where((F.col("_k") >= 2) & (F.col("_k") <= depth))
        .select(F.col("_k").cast("int").alias(SLOT), e, *cols)
    )
    return last.unionByName(deeper)


def step_state(state: DataFrame, batch: DataFrame, cols: Sequence[str], spec: PanelSpec = BASEBALL,
               depth: int = LAG_DEPTH) -> tuple[DataFrame, DataFrame]:
    """One serving day: (emitted lags per batch entity, next state).

    Emitted `lag{k}_{c}` = slot k's value before the step, 0 when missing."""
    e = spec.entity
    wide = state.groupBy(e).pivot(SLOT, list(range(1, depth + 1))).agg(
        *[F.first(c).alias(c) for c in cols]
    )
    named = wide.select(e, *[F.col(f"{k}_{c}").alias(f"lag{k}_{c}") for k in range(1, depth + 1) for c in cols]) \
        if len(cols) > 1 else wide.select(e, *[F.col(str(k)).alias(f"lag{k}_{cols[0]}") for k in range(1, depth + 1)])
    emitted = batch.join(named, e, "left").select(
        *batch.columns,
        *[F.coalesce(F.col(f"lag{k}_{c}").cast("double"), F.lit(0.0)).alias(f"lag{k}_{c}")
          for k in range(1, depth + 1) for c in cols],
    )
    shifted = state.where(F.col(SLOT) < depth).select((F.col(SLOT) + 1).cast("int").alias(SLOT), e, *cols)
    old1 = state.where(F.col(SLOT) == 1).select(e, *[F.col(c).alias(f"_old_{c}") for c in cols])
    new1 = old1.join(batch.select(e, *cols), e, "full_outer").select(
        F.lit(1).alias(SLOT), e,
        *[F.coalesce(F.col(c), F.col(f"_old_{c}")).cast(state.schema[c].dataType).alias(c) for c in cols],
    )
    return emitted, new1.unionByName(shifted)


def step_days(state: DataFrame, batch: DataFrame, days: Sequence[dt.date], cols: Sequence[str],
              spec: PanelSpec = BASEBALL, depth: int = LAG_DEPTH) -> tuple[DataFrame, DataFrame]:
    """One step per day of `days` (ascending), all in one pass: (emitted lags per batch row, next state).

    `batch` has a row per served (date, entity).  Gives what `step_state` gives day by day.  With
    the days numbered from 1 and slot k of the old state as day 1 - k, an entity's lag k on a day is its
    last non-null value at least k days back, and the next state's slot k its last one up to k - 1
    days before the final day.  Nulls of the old state count as 0, as they do when emitted."""
    e = spec.entity
    number = F.array_position(F.array(*[F.lit(d) for d in days]), F.col(spec.date)).cast("int")
    old = state.select(e, (1 - F.col(SLOT)).cast("int").alias("_day"),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_v_{c}") for c in cols])
    new = batch.select("*", number.alias("_day"), *[F.col(c).cast("double").alias(f"_v_{c}") for c in cols])
    rows = new.unionByName(old, allowMissingColumns=True)

    def back(k: int) -> Window:
        return Window.partitionBy(e).orderBy("_day").rangeBetween(Window.unboundedPreceding, -k)

    emitted = rows.select(
        *batch.columns, "_day",
        *[F.coalesce(F.last(f"_v_{c}", ignorenulls=True).over(back(k)), F.lit(0.0)).alias(f"lag{k}_{c}")
          for k in range(1, depth + 1) for c in cols],
    ).where(F.col("_day") > 0).drop("_day")
    slots = None
    for k in range(1, depth + 1):
        known = rows.where(F.col("_day") <= len(days) + 1 - k).groupBy(e).agg(
            *[F.max_by(f"_v_{c}", F.when(F.col(f"_v_{c}").isNotNull(), F.col("_day"))).alias(c) for c in cols])
        slot = known.select(F.lit(k).alias(SLOT), e, *cols)
        slots = slot if slots is None else slots.unionByName(slot)
    return emitted, slots


class LagStateStore:
    """Versioned lag state in a folder: `v=<n>/` holds state version n and
    `emitted/batch=<id>/` the rows a committed batch emitted.

    A batch whose id is already committed is not applied again; its recorded
    output is returned, so a retried or replayed batch changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._log: list[tuple[int, int]] | None = None     # (batch_id, version), read once

    def _read(self, sub: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{sub}")
        except AnalysisException:
            return None

    def commits(self) -> list[tuple[int, int]]:
        """Committed (batch id, version) pairs: one small row per step, read
        from storage once per store object and kept current by `_commit`."""
        if self._log is None:
            df = self._read("commits")
            self._log = [(r.batch_id, r.version) for r in df.select("batch_id", "version").collect()] \
                if df is not None else []
        return self._log

    def versions(self) -> list[int]:
        return sorted(v for _, v in self.commits())

    def committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.commits())

    def last_batch(self) -> int:
        """The largest committed batch id of a step (the seed has id -1)."""
        return max((b for b, _ in self.commits()), default=-1)

    def latest(self) -> DataFrame:
        v = self.versions()
        if not v:
            raise FileNotFoundError(f"no lag state under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={v[-1]}")

    def _commit(self, batch_ids: Sequence[int], version: int, labels: Sequence[str]) -> None:
        self.commits()
        rows = [(b, version, label) for b, label in zip(batch_ids, labels)]
        self.spark.createDataFrame(rows, "batch_id long, version int, label string").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/commits")
        self._log.extend((b, version) for b in batch_ids)

    def write_seed(self, state: DataFrame) -> DataFrame:
        """Write version 0 (only if the store is empty)."""
        if not self.versions():
            state.write.mode("overwrite").parquet(f"{self.path}/v=0")
            self._commit([-1], 0, ["seed"])
        return self.latest()

    def step(self, batch_id: int, batch: DataFrame, cols: Sequence[str], label: str = "",
             spec: PanelSpec = BASEBALL) -> DataFrame:
        if self.committed(batch_id):
            return self.spark.read.parquet(f"{self.path}/emitted/batch={batch_id}")
        version = self.versions()[-1] + 1
        emitted, new_state = step_state(self.latest(), batch, cols, spec)
        # The state is written before the commit row; a crash in between
        # leaves an uncommitted version that the retry overwrites.
        emitted.write.mode("overwrite").parquet(f"{self.path}/emitted/batch={batch_id}")
        new_state.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._commit([batch_id], version, [label])
        return self.spark.read.parquet(f"{self.path}/emitted/batch={batch_id}")


    def step_days(self, days: Sequence[dt.date], batch: DataFrame, cols: Sequence[str]) -> None:
        """Step once per day of `days`, in order, all later than the last committed one."""
        keys = [day_key(d) for d in days]
        version = self.versions()[-1] + 1
        emitted, state = step_days(self.latest(), batch, days, cols)
        emitted.write.mode("overwrite").parquet(f"{self.path}/emitted/batch={keys[0]}")
        state.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._commit(keys, version, [str(d) for d in days])


def day_key(day: dt.date) -> int:
    """The batch id of a day's step; ids ascend with the days."""
    return int(day.strftime("%Y%m%d"))


def lag_history(spark: SparkSession, root: str) -> DataFrame:
    """Panel keys with numGames (0 when idle) and hits (null when idle)."""
    box = table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", "hits"])
    act = distinct_box(box).groupBy("date", "playerId").agg(
        F.count(F.lit(1)).alias("numGames"), F.max("hits").alias("hits"))
    p = panel(spark, root).select("date", "playerId")
    return p.join(act, ["date", "playerId"], "left").select(
        "date", "playerId", F.coalesce("numGames", F.lit(0)).cast("bigint").alias("numGames"), "hits")


def lag_state_seed(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Lag slots seeded from every player's history, written as version 0."""
    store = LagStateStore(spark, store_path or work_dir(spark, "lag_state"))
    state = seed_state(lag_history(spark, root), ["numGames", "hits"])
    return store.write_seed(state).select(SLOT, "playerId", "numGames", "hits")


def lag_state_step(spark: SparkSession, root: str, day: dt.date | None = None,
                   store_path: str | None = None) -> DataFrame:
    """Seed from rows before `day` (default: the last panel day), then apply
    `day`'s batch once; returns the lags of hits each batch player sees."""
    hist = lag_history(spark, root)
    if day is None:
        day = hist.agg(F.max("date")).first()[0]
    store = LagStateStore(spark, store_path or work_dir(spark, "lag_state"))
    store.write_seed(seed_state(hist.where(F.col("date") < F.lit(day)), ["numGames", "hits"]))
    batch = hist.where(F.col("date") == F.lit(day)).select("playerId", "numGames", "hits")
    emitted = store.step(day_key(day), batch, ["numGames", "hits"], label=str(day))
    return emitted.select("playerId", F.col("lag1_hits").alias("lag1"), F.col("lag2_hits").alias("lag2"),
                          F.col("lag3_hits").alias("lag3"))


# ---------------------------------------------------------------- reference SQL

_ACT_SQL = PANEL_SQL + """,
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL),
a AS (SELECT date, playerId, count(*) AS n, max(hits) AS hits, max(homeRuns) AS homeRuns,
             max(strikeOutsPitching) AS strikeOutsPitching FROM b GROUP BY 1, 2),
x AS (SELECT panel.date, panel.playerId, coalesce(a.n, 0) AS numGames, a.hits AS rawHits,
             coalesce(a.hits, 0) AS hits, coalesce(a.homeRuns, 0) AS homeRuns,
             coalesce(a.strikeOutsPitching, 0) AS strikeOutsPitching
      FROM panel LEFT JOIN a USING (date, playerId))"""

FEATURE_LAGS_SQL = f"WITH {_ACT_SQL}\nSELECT date, playerId, " + ", ".join(
    f"coalesce(CAST(lag({c}, {k}) OVER (PARTITION BY playerId ORDER BY date) AS DOUBLE), 0) AS lag{k}_{c}"
    for k in range(1, 4) for c in LAG_DEMO_COLUMNS
) + "\nFROM x"

TARGET_LAG_SQL = f"WITH {PANEL_SQL}\nSELECT date, playerId, " + ", ".join(
    f'coalesce(lag(target{i}, 1) OVER (PARTITION BY playerId ORDER BY date), 0) AS "1d_t{i}"' for i in range(1, 5)
) + "\nFROM panel"

ENTITY_HISTORY_TAIL_SQL = f"""
WITH {PANEL_SQL}
SELECT playerId, rank, date, target1, target2, target3, target4 FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY playerId ORDER BY date DESC) AS INTEGER) AS rank FROM panel
) WHERE rank <= 3
"""

LAG_STATE_SEED_SQL = f"""
WITH {_ACT_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY date DESC) AS k FROM x)
SELECT 1 AS slot, playerId, arg_max(numGames, date) AS numGames,
       arg_max(rawHits, date) FILTER (WHERE rawHits IS NOT NULL) AS hits
FROM x GROUP BY playerId
UNION ALL
SELECT CAST(k AS INTEGER), playerId, numGames, rawHits FROM r WHERE k BETWEEN 2 AND 3
"""

LAG_STATE_STEP_SQL = f"""
WITH {_ACT_SQL},
d AS (SELECT max(date) AS day FROM x),
h AS (SELECT x.* FROM x, d WHERE x.date < d.day),
r AS (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY date DESC) AS k FROM h),
s1 AS (SELECT playerId, arg_max(rawHits, date) FILTER (WHERE rawHits IS NOT NULL) AS v FROM h GROUP BY playerId),
s2 AS (SELECT playerId, rawHits AS v FROM r WHERE k = 2),
s3 AS (SELECT playerId, rawHits AS v FROM r WHERE k = 3),
batch AS (SELECT x.playerId FROM x, d WHERE x.date = d.day)
SELECT batch.playerId, coalesce(s1.v, 0) AS lag1, coalesce(s2.v, 0) AS lag2, coalesce(s3.v, 0) AS lag3
FROM batch LEFT JOIN s1 USING (playerId) LEFT JOIN s2 USING (playerId) LEFT JOIN s3 USING (playerId)
"""
