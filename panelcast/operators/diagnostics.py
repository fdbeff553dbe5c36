"""Diagnostics and data-quality checks: correlations, profiles, trends,
samples and the checks the feature joins rely on.

Every check returns a small DataFrame of findings (counts, offending keys)
instead of asserting, so it can run as a scheduled job and be stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.medians import grouped_stats
from panelcast.functions.scalar import guarded_corr
from panelcast.operators.activity import distinct_box
from panelcast.operators.history import expanding_history_of
from panelcast.sources.tables import PANEL_SQL, active_panel, distinct_rows, panel, table
from panelcast.spec import STAT_COLUMNS, TARGETS

CORR_FEATURES: tuple[str, ...] = ("numGames", *STAT_COLUMNS, *TARGETS)


def correlations(df: DataFrame, features: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """One row per feature: guarded Pearson correlation with each target and
    their mean over the non-null ones.

    The features are unpivoted to (feature, value) beside the targets and
    grouped by feature: the unpivot is pipelined, the aggregation is partial
    on the map side, and only one buffer per feature and task is shuffled."""
    n = len(targets)
    src = df.select(*[F.col(f).cast("double").alias(f"f__{j}") for j, f in enumerate(features)],
                    *[F.col(t).cast("double").alias(f"t__{i}") for i, t in enumerate(targets, 1)])
    long = src.unpivot([f"t__{i}" for i in range(1, n + 1)], [f"f__{j}" for j in range(len(features))],
                       "fid", "x")
    per = long.groupBy("fid").agg(*[guarded_corr(F.col("x"), F.col(f"t__{i}")).alias(f"corr{i}")
                                    for i in range(1, n + 1)])
    names = F.create_map(*[x for j, f in enumerate(features) for x in (F.lit(f"f__{j}"), F.lit(f))])
    cs = [F.col(f"corr{i}") for i in range(1, n + 1)]
    nonnull = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in cs)
    total = sum(F.coalesce(c, F.lit(0.0)) for c in cs)
    return per.select(names[F.col("fid")].alias("feature"), *cs,
                      F.when(nonnull > 0, total / nonnull).alias("mean_corr"))


def activity_panel(spark: SparkSession, root: str) -> DataFrame:
    """Panel with numGames and the 72 statistics (day max), 0 when idle."""
    box = table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", *STAT_COLUMNS])
    act = distinct_box(box).groupBy("date", "playerId").agg(
        F.count(F.lit(1)).alias("numGames"), *[F.max(s).alias(s) for s in STAT_COLUMNS])
    p = panel(spark, root)
    return p.join(act, ["date", "playerId"], "left").select(
        "date", "playerId", *TARGETS, F.coalesce("numGames", F.lit(0)).alias("numGames"),
        *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in STAT_COLUMNS])


def feature_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of numGames, the 72 statistics and the targets with each target."""
    return correlations(activity_panel(spark, root), CORR_FEATURES, TARGETS)


def top_correlated_features(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The k features with the highest signed mean correlation (a top-k report)."""
    c = correlations(activity_panel(spark, root), CORR_FEATURES, TARGETS)
    top = c.orderBy(F.desc_nulls_last("mean_corr"), F.asc("feature")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("mean_corr"), F.asc("feature"))
    # `top` holds at most k rows, so the unpartitioned rank window is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_corr")


CROSS_LEFT: tuple[str, ...] = (*STAT_COLUMNS, "home", "battingOrder", "positionCode")


def cross_table_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Box-score columns against the targets over shared player-days."""
    box = distinct_box(table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", *CROSS_LEFT]))
    j = box.join(panel(spark, root), ["date", "playerId"], "inner")
    c = correlations(j, CROSS_LEFT, TARGETS)
    return c.select("feature", F.stack(F.lit(len(TARGETS)), *[x for i, t in enumerate(TARGETS, 1)
                                                             for x in (F.lit(t), F.col(f"corr{i}"))])
                    .alias("right", "corr")).withColumnRenamed("feature", "left")


PROFILED = ("engagement", "player_box_scores", "rosters", "player_transactions", "player_awards", "follower_counts")


def profile(df: DataFrame, name: str, date_col: str = "date") -> DataFrame:
    """One row per column: rows, distinct non-null values, nulls, date range.

    Distinct counts unpivot the table to (column, value as text) pairs and
    count distinct pairs per column: every input row becomes one narrow row
    per column, and map-side aggregation drops repeated pairs before the
    shuffle.  (A multi-column `count(DISTINCT ...)` would expand every row
    once per column with all columns attached.)  Row and null counts and the
    date range are one plain aggregate."""
    cols = df.columns
    plain = df.agg(F.count(F.lit(1)).alias("rows"), F.min(date_col).alias("min_date"),
                   F.max(date_col).alias("max_date"),
                   *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    nulls = plain.select(
        F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols) for x in (F.lit(c), F.col(f"n{i}"))])
        .alias("column", "nulls"), "rows", "min_date", "max_date")
    text = df.select(*[F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(cols)])
    long = text.unpivot([], [f"v{i}" for i in range(len(cols))], "k", "v").where(F.col("v").isNotNull())
    names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"v{i}"), F.lit(c))])
    distinct = long.select("k", "v").distinct().groupBy("k").agg(F.count(F.lit(1)).alias("distinct")) \
        .select(names[F.col("k")].alias("column"), "distinct")
    return nulls.join(distinct, "column", "left").select(
        F.lit(name).alias("table"), "column", F.col("rows").cast("bigint"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), F.col("nulls").cast("bigint"),
        "min_date", "max_date")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct values, nulls and date range for every column of the six raw tables."""
    out = None
    for t in PROFILED:
        p = profile(table(spark, root, t), t)
        out = p if out is None else out.unionByName(p)
    return out


def daily_target_trend(spark: SparkSession, root: str, start: dt.date = dt.date(2019, 6, 20),
                       end: dt.date = dt.date(2019, 7, 11)) -> DataFrame:
    """Per date in [start, end], the exact median of each rescaled target
    (target1 x 100, target2 - 0.3, target3, target4 + 1), for plotting."""
    p = panel(spark, root).where(F.col("date").between(F.lit(start), F.lit(end)))
    t = F.col
    meds = {"med1": t("target1") * 100.0, "med2": t("target2") - 0.3, "med3": t("target3"), "med4": t("target4") + 1.0}
    # One day holds every entity of that day, so the skew-safe median is used.
    return grouped_stats(p, ["date"], medians=meds)


def panel_sample(spark: SparkSession, root: str, n: int = 100, seed: str = "panelcast") -> DataFrame:
    """min(n, rows) distinct panel rows chosen by a seeded hash of the key.

    The hash depends only on the seed and the key, so the same seed and data
    give the same rows on any partitioning; every row can be chosen."""
    p = panel(spark, root)
    h = F.xxhash64(F.lit(seed), F.col("date"), F.col("playerId"))
    return p.orderBy(h, "date", "playerId").limit(n).select("date", "playerId", *TARGETS)


def label_alignment_check(spark: SparkSession, root: str) -> DataFrame:
    """(date, engagementMetricsDate) pairs where the label is not one day later."""
    e = table(spark, root, "engagement", ["date", "engagementMetricsDate"])
    bad = e.where(F.col("engagementMetricsDate").isNull()
                  | (F.col("engagementMetricsDate") != F.date_add(F.col("date"), 1)))
    return bad.groupBy("date", "engagementMetricsDate").agg(F.count(F.lit(1)).alias("rows"))


def roster_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Player-days with two or more distinct roster rows, with their codes.

    A key has at most a few roster rows, so collecting its codes is bounded."""
    r = distinct_rows(table(spark, root, "rosters"))
    return r.groupBy("date", "playerId").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("statusCode")).alias("codes")
    ).where(F.col("n") >= 2)


def join_rowcount_check(spark: SparkSession, root: str) -> DataFrame:
    """Per side table joined left on the key: panel rows, joined rows and
    the side's keys that match the panel more than once."""
    p = panel(spark, root).select("date", "playerId")
    sides = {
        "rosters": distinct_rows(table(spark, root, "rosters")),
        "activity": distinct_box(table(spark, root, "player_box_scores", ["date", "playerId", "gamePk"])),
    }
    out = None
    for name, side in sides.items():
        per_key = side.groupBy("date", "playerId").agg(F.count(F.lit(1)).alias("k"))
        j = p.join(per_key, ["date", "playerId"], "left")
        row = j.agg(
            F.count(F.lit(1)).alias("panel_rows"),
            F.sum(F.coalesce(F.col("k"), F.lit(1))).alias("joined_rows"),
            F.count_if(F.col("k") > 1).alias("dup_keys"),
        ).select(F.lit(name).alias("side"), F.col("panel_rows").cast("bigint"),
                 F.col("joined_rows").cast("bigint"), F.col("dup_keys").cast("bigint"))
        out = row if out is None else out.unionByName(row)
    return out


def null_check(spark: SparkSession, root: str) -> DataFrame:
    """Null cells per column after activity and expanding history are attached."""
    ap = active_panel(spark, root)
    box = distinct_box(table(spark, root, "player_box_scores", ["date", "playerId", "gamePk"]))
    games = box.groupBy("date", "playerId").agg(F.count(F.lit(1)).alias("numGames"))
    hist = expanding_history_of(ap)
    j = ap.join(games, ["date", "playerId"], "left").select(
        "date", "playerId", F.coalesce("numGames", F.lit(0)).alias("numGames")).join(hist, ["date", "playerId"], "inner")
    cols = ["numGames", *[f"target{i}_{s}" for i in range(1, 5) for s in ("med", "mean")]]
    wide = j.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.select(F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
                       .alias("column", "nulls")).select("column", F.col("nulls").cast("bigint"))


# ---------------------------------------------------------------- reference SQL

def _corr_sql(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


_ACT_PANEL_SQL = PANEL_SQL + """,
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL),
a AS (SELECT date, playerId, count(*) AS n, """ + ", ".join(f"max({s}) AS {s}" for s in STAT_COLUMNS) + """ FROM b GROUP BY 1, 2),
x AS (SELECT panel.date, panel.playerId, target1, target2, target3, target4, coalesce(a.n, 0) AS numGames, """ + \
    ", ".join(f"coalesce(a.{s}, 0) AS {s}" for s in STAT_COLUMNS) + """
      FROM panel LEFT JOIN a USING (date, playerId))"""

_CORR_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, " + ", ".join(f"{_corr_sql(f, f'target{i}')} AS corr{i}" for i in range(1, 5)) + " FROM x"
    for f in CORR_FEATURES
)

FEATURE_TARGET_CORRELATION_SQL = f"""
WITH {_ACT_PANEL_SQL}, c AS ({_CORR_ROWS})
SELECT *, (coalesce(corr1, 0) + coalesce(corr2, 0) + coalesce(corr3, 0) + coalesce(corr4, 0)) /
  nullif((corr1 IS NOT NULL)::INT + (corr2 IS NOT NULL)::INT + (corr3 IS NOT NULL)::INT + (corr4 IS NOT NULL)::INT, 0)
  AS mean_corr
FROM c
"""

TOP_CORRELATED_FEATURES_SQL = f"""
WITH t AS ({FEATURE_TARGET_CORRELATION_SQL})
SELECT CAST(row_number() OVER (ORDER BY mean_corr DESC NULLS LAST, feature) AS INTEGER) AS rank, feature, mean_corr
FROM t QUALIFY rank <= 30
"""

CROSS_TABLE_CORRELATION_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL),
x AS (SELECT * FROM b JOIN panel USING (date, playerId))
""" + "\nUNION ALL\n".join(
    f"SELECT '{l}' AS \"left\", 'target{i}' AS \"right\", {_corr_sql(l, f'target{i}')} AS corr FROM x"
    for l in CROSS_LEFT for i in range(1, 5)
)


def _profile_sql(t: str, cols: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) AS rows, count(DISTINCT \"{c}\") AS \"distinct\", "
        f"count(*) - count(\"{c}\") AS nulls, min(date) AS min_date, max(date) AS max_date FROM {t}"
        for c in cols
    )


DAILY_TARGET_TREND_SQL = f"""
WITH {PANEL_SQL}
SELECT date, median(target1 * 100) AS med1, median(target2 - 0.3) AS med2, median(target3) AS med3,
  median(target4 + 1) AS med4
FROM panel WHERE date BETWEEN DATE '2019-06-20' AND DATE '2019-07-11' GROUP BY date
"""

LABEL_ALIGNMENT_CHECK_SQL = """
SELECT date, engagementMetricsDate, count(*) AS rows FROM engagement
WHERE engagementMetricsDate IS NULL OR engagementMetricsDate <> date + INTERVAL 1 DAY
GROUP BY 1, 2
"""

ROSTER_KEY_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM rosters)
SELECT date, playerId, count(*) AS n, list_sort(list_distinct(list(statusCode) FILTER (WHERE statusCode IS NOT NULL))) AS codes
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""

JOIN_ROWCOUNT_CHECK_SQL = f"""
WITH {PANEL_SQL},
r AS (SELECT date, playerId, count(*) AS k FROM (SELECT DISTINCT * FROM rosters) GROUP BY 1, 2),
b AS (SELECT date, playerId, count(*) AS k FROM (SELECT DISTINCT date, playerId, gamePk FROM player_box_scores
      WHERE date IS NOT NULL AND playerId IS NOT NULL) GROUP BY 1, 2)
SELECT 'rosters' AS side, count(*) AS panel_rows, sum(coalesce(k, 1)) AS joined_rows, count(*) FILTER (WHERE k > 1) AS dup_keys
FROM panel LEFT JOIN r USING (date, playerId)
UNION ALL
SELECT 'activity', count(*), sum(coalesce(k, 1)), count(*) FILTER (WHERE k > 1)
FROM panel LEFT JOIN b USING (date, playerId)
"""

PROFILED_COLUMNS: dict[str, tuple[str, ...]] = {
    "engagement": ("date", "engagementMetricsDate", "playerId", *TARGETS),
    "player_box_scores": ("date", "playerId", "gamePk", "gameDate", "gameTimeUTC", "teamId", "teamName", "playerName",
                          "jerseyNum", "positionCode", "positionName", "positionType", "home", "battingOrder",
                          *STAT_COLUMNS),
    "rosters": ("date", "playerId", "gameDate", "teamId", "statusCode", "status"),
    "player_transactions": ("transactionId", "playerId", "playerName", "date", "fromTeamId", "toTeamId",
                            "effectiveDate", "resolutionDate", "typeCode", "typeDesc", "description"),
    "player_awards": ("awardId", "awardName", "awardDate", "awardSeason", "playerId", "playerName",
                      "awardPlayerTeamId", "date"),
    "follower_counts": ("date", "playerId", "playerName", "accountName", "twitterHandle", "numberOfFollowers"),
}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in PROFILED_COLUMNS.items())
