"""Activity: roll per-game rows up to one row per (date, entity) and attach it
to the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.scalar import utc_hour
from panelcast.spec import ACTIVITY_COLUMNS, BASEBALL, STAT_COLUMNS, PanelSpec

BOX_KEY = ("date", "playerId", "gamePk")


def distinct_box(box: DataFrame) -> DataFrame:
    """Distinct box rows with a date and entity (rows equal on date, entity
    and game are copies).

    The dedupe is an aggregate, so copies collapse on the map side before
    the shuffle: a re-delivery repeated any number of times costs one row
    per task, never a skewed partition."""
    return box.where(F.col("date").isNotNull() & F.col("playerId").isNotNull()).dropDuplicates(list(BOX_KEY))


def _first_row_order() -> F.Column:
    # Earliest game first; a missing game time sorts last; then the game id.
    return F.struct(F.col("gameTimeUTC").isNull(), F.col("gameTimeUTC"), F.col("gamePk"))


def daily_rollup(box: DataFrame, stats: Sequence[str] = STAT_COLUMNS, stat_agg: str = "max") -> DataFrame:
    """One activity row per (date, playerId) from distinct per-game rows.

    numGames = games, hasGame = 1, home = max, gameHour = median UTC hour,
    positionCode = the first game's code even if null, battingOrder = the best
    (lowest) slot, and each statistic aggregated by `stat_agg` (max by
    default; "sum" adds games instead)."""
    agg_fn = {"max": F.max, "sum": F.sum}[stat_agg]
    # What needs each game once is found on few columns.  A maximum ignores copies, so the many
    # statistics are aggregated as they come, in one hash aggregate.
    games = distinct_box(box.select(*BOX_KEY, "gameTimeUTC", "positionCode")).groupBy("date", "playerId").agg(
        F.count(F.lit(1)).alias("numGames"),
        # A player-day holds at most a few games, so the exact median is cheap.
        F.median(utc_hour("gameTimeUTC")).alias("gameHour"),
        F.min_by("positionCode", _first_row_order()).cast("int").alias("positionCode"),
    )
    rows = box.where(F.col("date").isNotNull() & F.col("playerId").isNotNull()) if stat_agg == "max" else distinct_box(box)
    best = rows.groupBy("date", "playerId").agg(
        F.max("home").cast("int").alias("home"),
        F.min("battingOrder").cast("int").alias("battingOrder"),
        *[agg_fn(F.col(s).cast("double")).alias(s) for s in stats],
    )
    return games.join(best, ["date", "playerId"]).select(
        "date", "playerId", "numGames", F.lit(1).alias("hasGame"), "home", "gameHour", "positionCode", "battingOrder", *stats)


def attach_activity(panel_df: DataFrame, activity: DataFrame, spec: PanelSpec = BASEBALL,
                    columns: Sequence[str] = ACTIVITY_COLUMNS) -> DataFrame:
    """Left-join activity; a day without games, or a null statistic, becomes 0.

    The activity side has one row per key, so the panel's row count is kept."""
    cols = [c for c in columns if c in activity.columns]
    joined = panel_df.join(activity.select(*spec.key, *cols), spec.key, "left")
    filled = []
    for c in cols:
        dtype = dict(activity.dtypes)[c]
        zero = F.lit(0).cast(dtype)
        filled.append(F.coalesce(F.col(c), zero).alias(c))
    others = [c for c in panel_df.columns]
    return joined.select(*others, *filled)


def first_row_per_key(box: DataFrame, cols: Sequence[str] = ("gamePk", "teamId", "battingOrder")) -> DataFrame:
    """The first box row of each (date, playerId) by game time (missing
    last), then game id.

    An aggregate (`min_by` over the ordering), so each task keeps one
    candidate per key and repeated rows never pile up in one task."""
    rows = box.where(F.col("date").isNotNull() & F.col("playerId").isNotNull())
    first = rows.groupBy("date", "playerId").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), _first_row_order()).alias("r"))
    return first.select("date", "playerId", *[F.col("r").getField(c).alias(c) for c in cols])


# ---------------------------------------------------------------- jobs

def daily_activity_rollup(spark, root: str) -> DataFrame:
    """One activity row per player-day from the distinct box-score rows."""
    from panelcast.sources.tables import table

    return daily_rollup(table(spark, root, "player_box_scores"))


def first_box_row_per_key(spark, root: str) -> DataFrame:
    """The first box row of each player-day (by game time, then game id)."""
    from panelcast.sources.tables import table

    box = table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", "gameTimeUTC", "teamId", "battingOrder"])
    return first_row_per_key(box)


def attach_activity_job(spark, root: str) -> DataFrame:
    """Panel rows with the day's game count, hits and home runs; zeros and
    hasGame = 0 when the player did not play."""
    from panelcast.sources.tables import panel, table

    box = table(spark, root, "player_box_scores", ["date", "playerId", "gamePk", "hits", "homeRuns"])
    act = distinct_box(box).groupBy("date", "playerId").agg(
        F.lit(1).alias("hasGame"),
        F.count(F.lit(1)).alias("numGames"),
        F.max("hits").alias("hits"),
        F.max("homeRuns").alias("homeRuns"),
    )
    p = panel(spark, root).select("date", "playerId")
    return attach_activity(p, act, columns=("hasGame", "numGames", "hits", "homeRuns"))


EXPECTED_ROLLUP_COLUMNS: tuple[str, ...] = ("date", "playerId", *ACTIVITY_COLUMNS)


def column_contract(actual: Sequence[str], expected: Sequence[str], spark) -> DataFrame:
    """One row per position of the longer list: expected name, actual name
    (null past the end of a list) and whether they are equal."""
    n = max(len(actual), len(expected))
    rows = [
        (i + 1, expected[i] if i < len(expected) else None, actual[i] if i < len(actual) else None)
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, "position int, expected string, actual string")
    return df.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


def column_contract_check(spark, root: str) -> DataFrame:
    """The activity rollup's column names and order against the stored list."""
    return column_contract(daily_activity_rollup(spark, root).columns, EXPECTED_ROLLUP_COLUMNS, spark)


DAILY_ACTIVITY_ROLLUP_SQL = """
WITH b AS (
  SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores
  WHERE date IS NOT NULL AND playerId IS NOT NULL
)
SELECT date, playerId, count(*) AS numGames, 1 AS hasGame, CAST(max(home) AS INTEGER) AS home,
  median(hour(gameTimeUTC) + minute(gameTimeUTC) / 60.0) AS gameHour,
  CAST(arg_min_null(positionCode, (gameTimeUTC IS NULL, gameTimeUTC, gamePk)) AS INTEGER) AS positionCode,
  CAST(min(battingOrder) AS INTEGER) AS battingOrder,
  """ + ",\n  ".join(f"max({s}) AS {s}" for s in STAT_COLUMNS) + """
FROM b GROUP BY date, playerId
"""

FIRST_BOX_ROW_PER_KEY_SQL = """
SELECT date, playerId, gamePk, teamId, battingOrder FROM (
  SELECT *, row_number() OVER (PARTITION BY date, playerId ORDER BY gameTimeUTC NULLS LAST, gamePk) AS rn
  FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL
) WHERE rn = 1
"""

ATTACH_ACTIVITY_SQL = """
WITH panel AS (SELECT DISTINCT date, playerId FROM engagement),
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL),
act AS (SELECT date, playerId, count(*) AS n, max(hits) AS hits, max(homeRuns) AS homeRuns FROM b GROUP BY 1, 2)
SELECT panel.date, panel.playerId, CASE WHEN act.n IS NULL THEN 0 ELSE 1 END AS hasGame,
  coalesce(act.n, 0) AS numGames, coalesce(act.hits, 0) AS hits, coalesce(act.homeRuns, 0) AS homeRuns
FROM panel LEFT JOIN act USING (date, playerId)
"""
