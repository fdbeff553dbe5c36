"""How targets move in the days around transactions and awards.

A player's own level before the window is the yardstick: the median of all the player's
earlier values.  It is the expanding median at the first panel row inside the window, so one
pass over each player's days gives it for all events at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.medians import grouped_stats
from panelcast.operators.history import point_in_time_stats
from panelcast.session import write_table
from panelcast.sources.tables import PANEL_SQL, panel, table
from panelcast.spec import BASEBALL, PanelSpec

DAYS_BEFORE, DAYS_AFTER = 7, 14


def event_changes(panel_df: DataFrame, events: DataFrame, spec: PanelSpec = BASEBALL, before: int = DAYS_BEFORE, after: int = DAYS_AFTER) -> DataFrame:
    """(kind, code, offset, change1, ...): a row per event and panel row of its player in the window.

    `events` has (kind, code, date, entity); equal rows are one event, and rows with a null are left out.
    `change{i}` is target i less its median over the player's rows before the window, null without either."""
    ids = ["kind", "code", spec.entity, "event_date"]
    levels = [f"exp_med_all_{i}" for i in range(1, len(spec.targets) + 1)]
    past = point_in_time_stats(panel_df.withColumn("active", F.lit(1)), spec, frames=("exp",), regimes=("all",)).select(*spec.key, *spec.targets, *levels)
    # One row per day of the window makes this a join on equal keys.
    days = events.select("kind", "code", *spec.key).dropna().distinct().select(
        "kind", "code", spec.entity, F.col(spec.date).alias("event_date"), F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("offset"))
    days = days.withColumn(spec.date, F.date_add("event_date", F.col("offset")))
    first = Window.partitionBy(*ids).orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Events times days of the window grow with the data, but look small to the planner, which would broadcast them.
    return days.join(past.hint("merge"), spec.key).select("kind", "code", "offset", *[
        (F.col(t) - F.first(level).over(first)).alias(f"change{i}") for i, (t, level) in enumerate(zip(spec.targets, levels), 1)])


def response_of(panel_df: DataFrame, events: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Per kind, code and day offset: the events with a panel row there and their median changes."""
    changes = write_table(event_changes(panel_df, events, spec), "event-changes")
    group = ["kind", "code", "offset"]
    names = [f"change{i}" for i in range(1, len(spec.targets) + 1)]
    medians = grouped_stats(changes, group, medians={n: F.col(n) for n in names})
    return changes.groupBy(*group).agg(F.count(F.lit(1)).alias("events")).join(medians, group).select(*group, "events", *names)


def event_response(spark: SparkSession, root: str) -> DataFrame:
    """Median change of each target from 7 days before to 14 days after each kind of transaction and
    award, against the player's own earlier median."""
    def of(kind: str, name: str, code: str) -> DataFrame:
        return table(spark, root, name, [*BASEBALL.key, code]).select(*BASEBALL.key, F.lit(kind).alias("kind"), F.col(code).alias("code"))

    events = of("transaction", "player_transactions", "typeCode").unionByName(of("award", "player_awards", "awardId"))
    return response_of(panel(spark, root), events)


EVENT_RESPONSE_SQL = f"""
WITH {PANEL_SQL},
ev AS (
  SELECT DISTINCT 'transaction' AS kind, typeCode AS code, playerId, date AS day FROM player_transactions
  WHERE typeCode IS NOT NULL AND playerId IS NOT NULL AND date IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'award', awardId, playerId, date FROM player_awards
  WHERE awardId IS NOT NULL AND playerId IS NOT NULL AND date IS NOT NULL
),
base AS (
  SELECT kind, code, playerId, day, median(target1) AS b1, median(target2) AS b2, median(target3) AS b3, median(target4) AS b4
  FROM ev JOIN panel USING (playerId) WHERE date < day - 7 GROUP BY ALL
)
SELECT kind, code, CAST(date - day AS INTEGER) AS "offset", count(*) AS events,
  median(target1 - b1) AS change1, median(target2 - b2) AS change2, median(target3 - b3) AS change3, median(target4 - b4) AS change4
FROM ev JOIN panel USING (playerId) LEFT JOIN base USING (kind, code, playerId, day)
WHERE date BETWEEN day - 7 AND day + 14
GROUP BY ALL
"""
