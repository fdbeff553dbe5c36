"""Target encodings: the median of each target per category code or calendar
part, and the joins that attach them to the panel.

An encoding table has one row per code, so it is small and bounded by the
code vocabulary.  The aggregation behind it is the opposite: a handful of
codes ("A"ctive status, one team, one month) can hold most of the rows, so
the medians use the skew-safe exact selection of `grouped_stats` instead of
collecting a group into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.functions.medians import grouped_stats
from panelcast.functions.scalar import in_ranges, weekday
from panelcast.session import write_table
from panelcast.sources.tables import (
    ACTIVE_PANEL_SQL, PANEL_SQL, active_panel, distinct_rows, panel, ranges_sql, table,
)
from panelcast.operators.activity import distinct_box
from panelcast.spec import (
    BASEBALL, MONTH_ENCODING_BEFORE, SEASONS, SEASONS_AND_CURRENT, YEAR_WINDOWS, DateRange, PanelSpec,
)


def target_medians(rows: DataFrame, code: str, prefix: str, spec: PanelSpec = BASEBALL) -> DataFrame:
    """One row per non-null `code`: `{prefix}{i}` = exact median of target i."""
    meds = {f"{prefix}{i}": F.col(t) for i, t in enumerate(spec.targets, 1)}
    return grouped_stats(rows, [code], medians=meds)


def regime_medians(rows: DataFrame, part: str, prefix: str, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Per `part` value: medians over all rows, active rows and idle rows.

    Columns `{prefix}_t{i}`, `{prefix}_ty{i}`, `{prefix}_tn{i}`."""
    act = F.col("active") == 1
    meds: dict[str, Column] = {}
    for tag, cond in (("t", None), ("ty", act), ("tn", ~act)):
        for i, t in enumerate(spec.targets, 1):
            meds[f"{prefix}_{tag}{i}"] = F.col(t) if cond is None else F.when(cond, F.col(t))
    return grouped_stats(rows, [part], medians=meds)


# ---------------------------------------------------------------- category codes

def status_encoding_of(panel_df: DataFrame, rosters: DataFrame, spec: PanelSpec = BASEBALL,
                       ranges: Iterable[DateRange] = SEASONS_AND_CURRENT) -> DataFrame:
    """Median target per roster status code over in-season days.

    A player-day listed by two clubs contributes once per distinct roster row."""
    p = panel_df.where(in_ranges(spec.date, ranges))
    joined = p.join(roster_codes(rosters, spec), spec.key, "inner")
    return target_medians(joined, "statusCode", "status_t", spec)


# Event tables whose rows are copies when they share an id: deduplicating
# on the id lets the job shuffle only the few columns it needs.
EVENT_IDS = {"typeCode": ("transactionId",)}


def distinct_events(events: DataFrame, code: str, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Distinct events with a date, entity and code, as (date, entity, code)."""
    ids = [c for c in EVENT_IDS.get(code, ()) if c in events.columns]
    if ids:
        ev = events.select(*ids, spec.date, spec.entity, code).dropDuplicates(ids)
    else:
        ev = distinct_rows(events)
    return ev.where(
        F.col(spec.date).isNotNull() & F.col(spec.entity).isNotNull() & F.col(code).isNotNull()
    ).select(spec.date, spec.entity, code)


def event_encoding_of(panel_df: DataFrame, events: DataFrame, code: str, prefix: str,
                      spec: PanelSpec = BASEBALL) -> DataFrame:
    """Median target per event code over all dates; a player-day counts once
    per (distinct) event, so a day with two events of a code counts twice."""
    joined = distinct_events(events, code, spec).join(panel_df, spec.key, "inner")
    return target_medians(joined, code, prefix, spec)


def position_encoding_of(panel_df: DataFrame, box: DataFrame, spec: PanelSpec = BASEBALL,
                         ranges: Iterable[DateRange] = SEASONS) -> DataFrame:
    """Median target per game position code, one joined row per game."""
    p = panel_df.where(in_ranges(spec.date, ranges))
    b = distinct_box(box).where(in_ranges("date", ranges)).select("date", "playerId", "positionCode")
    joined = b.join(p, spec.key, "inner")
    return target_medians(joined, "positionCode", "pos_t", spec)


def team_encoding_of(panel_df: DataFrame, box: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Median target per team over the players' game days (one row per game)."""
    b = distinct_box(box).select("date", "playerId", "teamId")
    joined = b.join(panel_df, spec.key, "inner")
    return target_medians(joined, "teamId", "team_t", spec)


# ---------------------------------------------------------------- calendar parts

def year_encoding_of(ap: DataFrame, spec: PanelSpec = BASEBALL,
                     windows: Iterable[DateRange] = YEAR_WINDOWS) -> DataFrame:
    """Per year: medians inside each season's opening window (bounds excluded)."""
    rows = ap.where(in_ranges(spec.date, windows, exclusive=True)).withColumn("year", F.year(spec.date))
    return regime_medians(rows, "year", "year", spec)


def month_encoding_of(ap: DataFrame, spec: PanelSpec = BASEBALL, before=MONTH_ENCODING_BEFORE) -> DataFrame:
    """Per month number: medians over days before `before`, off-season included."""
    rows = ap.where(F.col(spec.date) < F.lit(before)).withColumn("month", F.month(spec.date))
    return regime_medians(rows, "month", "month", spec)


def weekday_encoding_of(ap: DataFrame, spec: PanelSpec = BASEBALL,
                        ranges: Iterable[DateRange] = SEASONS) -> DataFrame:
    """Per weekday (Monday = 0): medians over in-season days."""
    rows = ap.where(in_ranges(spec.date, ranges)).withColumn("dayOfWeek", weekday(spec.date))
    return regime_medians(rows, "dayOfWeek", "day", spec)


# ---------------------------------------------------------------- attach

def roster_codes(rosters: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Key and status code of every distinct roster row, to be joined on the key.

    Their files are so small for their rows that the planner would broadcast millions of them."""
    rows = distinct_rows(rosters.select(spec.date, spec.entity, "statusCode", "status", "teamId", "gameDate"))
    return rows.select(spec.date, spec.entity, "statusCode").hint("merge")


def attach_status_of(panel_df: DataFrame, rosters: DataFrame, encoding: DataFrame,
                     spec: PanelSpec = BASEBALL) -> DataFrame:
    """Left-join the day's roster rows and their status encoding.

    Missing roster, null code or unseen code gives 0.  A player-day with two
    distinct roster rows yields two rows (the row-count check reports it)."""
    enc = bounded_broadcast(encoding)
    joined = panel_df.join(roster_codes(rosters, spec), spec.key, "left").join(
        enc, "statusCode", "left"
    )
    cols = [F.coalesce(F.col(f"status_t{i}"), F.lit(0.0)).alias(f"status_t{i}") for i in range(1, len(spec.targets) + 1)]
    return joined.select(*panel_df.columns, *cols)


def event_maxima(events: DataFrame, code: str, encoding: DataFrame, prefix: str,
                 spec: PanelSpec = BASEBALL) -> DataFrame:
    """Per player-day with events: column-wise maximum of the events' encodings
    (an unseen code counts 0).  Aggregated before it meets the panel."""
    n = len(spec.targets)
    # A maximum ignores repeats, so the events need no dedupe here.
    ev = events.where(
        F.col(spec.date).isNotNull() & F.col(spec.entity).isNotNull() & F.col(code).isNotNull()
    ).select(spec.date, spec.entity, code)
    looked = ev.join(bounded_broadcast(encoding), code, "left")
    return looked.groupBy(*spec.key).agg(
        *[F.max(F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0))).alias(f"{prefix}{i}") for i in range(1, n + 1)]
    )


def attach_event_encodings_of(panel_df: DataFrame, tran: DataFrame, tran_enc: DataFrame, awards: DataFrame,
                              award_enc: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Left-join per-day event maxima for transactions and awards; no event gives 0."""
    n = len(spec.targets)
    tmax = event_maxima(tran, "typeCode", tran_enc, "tran_t", spec)
    amax = event_maxima(awards, "awardId", award_enc, "award_t", spec)
    joined = panel_df.join(tmax, spec.key, "left").join(amax, spec.key, "left")
    cols = [F.coalesce(F.col(f"{p}{i}"), F.lit(0.0)).alias(f"{p}{i}") for p in ("tran_t", "award_t")
            for i in range(1, n + 1)]
    return joined.select(*panel_df.columns, *cols)


def attach_calendar_of(ap: DataFrame, year_enc: DataFrame, month_enc: DataFrame, day_enc: DataFrame,
                       spec: PanelSpec = BASEBALL, *, fill_unseen: bool = False) -> DataFrame:
    """Attach year, month and weekday encodings by the row's own calendar parts.

    `p_t{i}` is the part's all-days median; `p_tg{i}` its active median on an
    active row, else its idle median.  Unseen parts stay null in training and
    become 0 with `fill_unseen` (serving)."""
    n = len(spec.targets)
    d = F.col(spec.date)
    x = ap.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("dayOfWeek", weekday(d))
    for enc in (year_enc, month_enc, day_enc):
        x = x.join(bounded_broadcast(enc), [c for c in ("year", "month", "dayOfWeek") if c in enc.columns], "left")
    act = F.col("active") == 1
    out = []
    for p in ("year", "month", "day"):
        for i in range(1, n + 1):
            out.append((F.col(f"{p}_t{i}"), f"{p}_t{i}"))
        for i in range(1, n + 1):
            out.append((F.when(act, F.col(f"{p}_ty{i}")).otherwise(F.col(f"{p}_tn{i}")), f"{p}_tg{i}"))
    fill = (lambda c: F.coalesce(c, F.lit(0.0))) if fill_unseen else (lambda c: c)
    return x.select(*ap.columns, *[fill(c).alias(name) for c, name in out])


# ---------------------------------------------------------------- jobs

def _root_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel(spark, root)


def status_encoding(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Written status encoding table."""
    enc = status_encoding_of(_root_panel(spark, root), table(spark, root, "rosters"))
    return write_table(enc, "status_encoding", out)


def transaction_encoding(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Written transaction-type encoding table."""
    enc = event_encoding_of(_root_panel(spark, root), table(spark, root, "player_transactions"), "typeCode", "tran_t")
    return write_table(enc, "transaction_encoding", out)


def award_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Median of each target per award id over all dates; a player-day counts once per award."""
    return event_encoding_of(_root_panel(spark, root), table(spark, root, "player_awards"), "awardId", "award_t")


def position_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Median of each target per game position code, one row per game, in the 2018-2020 seasons."""
    return position_encoding_of(_root_panel(spark, root), table(spark, root, "player_box_scores"))


def team_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Median of each target per team over the players' game days."""
    return team_encoding_of(_root_panel(spark, root), table(spark, root, "player_box_scores"))


def year_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Per year: all, active and idle target medians inside each season's opening window."""
    return year_encoding_of(active_panel(spark, root))


def month_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Per month number: all, active and idle target medians over the years before 2020."""
    return month_encoding_of(active_panel(spark, root))


def weekday_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday (Monday = 0): all, active and idle target medians over in-season days."""
    return weekday_encoding_of(active_panel(spark, root))


def code_frequency(spark: SparkSession, root: str, column: str = "statusCode") -> DataFrame:
    """Roster rows per status code, repeats counted, most common first."""
    r = table(spark, root, "rosters", [column])
    return (
        r.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc(column))
    )


def attach_status(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the day's status encoding; reports any row fan-out."""
    from panelcast.functions.joins import check_row_count

    p = _root_panel(spark, root)
    rosters = table(spark, root, "rosters")
    enc = write_table(status_encoding_of(p, rosters), "status_encoding")
    out = attach_status_of(p, rosters, enc).select("date", "playerId", "status_t1", "status_t2", "status_t3", "status_t4")
    check_row_count(p, out, "status join", strict=False)
    return out


def attach_event_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with the column-wise maximum of the day's transaction and award encodings."""
    p = _root_panel(spark, root)
    tran = table(spark, root, "player_transactions")
    awards = table(spark, root, "player_awards")
    tenc = write_table(event_encoding_of(p, tran, "typeCode", "tran_t"), "transaction_encoding")
    aenc = write_table(event_encoding_of(p, awards, "awardId", "award_t"), "award_encoding")
    return attach_event_encodings_of(p, tran, tenc, awards, aenc).drop("target1", "target2", "target3", "target4")


def attach_calendar_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with year, month and weekday encodings, regime picked by the row's activity."""
    ap = active_panel(spark, root)
    y = write_table(year_encoding_of(ap), "year_encoding")
    m = write_table(month_encoding_of(ap), "month_encoding")
    w = write_table(weekday_encoding_of(ap), "weekday_encoding")
    out = attach_calendar_of(ap, y, m, w)
    return out.drop("target1", "target2", "target3", "target4", "active")


# ---------------------------------------------------------------- reference SQL

def _medians_sql(prefix: str, n: int = 4, cond: str | None = None) -> str:
    if cond is None:
        return ", ".join(f"median(target{i}) AS {prefix}{i}" for i in range(1, n + 1))
    return ", ".join(f"median(target{i}) FILTER (WHERE {cond}) AS {prefix}{i}" for i in range(1, n + 1))


STATUS_ENCODING_SQL = f"""
WITH {PANEL_SQL}, r AS (SELECT DISTINCT * FROM rosters)
SELECT r.statusCode, {_medians_sql('status_t')}
FROM panel JOIN r USING (date, playerId)
WHERE r.statusCode IS NOT NULL AND {ranges_sql('panel.date', SEASONS_AND_CURRENT)}
GROUP BY r.statusCode
"""

TRANSACTION_ENCODING_SQL = f"""
WITH {PANEL_SQL},
ev AS (SELECT DISTINCT * FROM player_transactions WHERE date IS NOT NULL AND playerId IS NOT NULL AND typeCode IS NOT NULL)
SELECT ev.typeCode, {_medians_sql('tran_t')}
FROM ev JOIN panel USING (date, playerId) GROUP BY ev.typeCode
"""

AWARD_ENCODING_SQL = f"""
WITH {PANEL_SQL},
ev AS (SELECT DISTINCT * FROM player_awards WHERE date IS NOT NULL AND playerId IS NOT NULL AND awardId IS NOT NULL)
SELECT ev.awardId, {_medians_sql('award_t')}
FROM ev JOIN panel USING (date, playerId) GROUP BY ev.awardId
"""

POSITION_ENCODING_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores
      WHERE date IS NOT NULL AND playerId IS NOT NULL AND {ranges_sql('date', SEASONS)})
SELECT b.positionCode, {_medians_sql('pos_t')}
FROM b JOIN panel USING (date, playerId)
WHERE b.positionCode IS NOT NULL GROUP BY b.positionCode
"""

TEAM_ENCODING_SQL = f"""
WITH {PANEL_SQL},
b AS (SELECT DISTINCT ON (date, playerId, gamePk) * FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL)
SELECT b.teamId, {_medians_sql('team_t')}
FROM b JOIN panel USING (date, playerId)
WHERE b.teamId IS NOT NULL GROUP BY b.teamId
"""


def _calendar_sql(part_expr: str, part: str, prefix: str, where: str) -> str:
    return f"""
WITH {ACTIVE_PANEL_SQL}
SELECT CAST({part_expr} AS INTEGER) AS {part}, {_medians_sql(prefix + '_t')},
  {_medians_sql(prefix + '_ty', cond='active = 1')}, {_medians_sql(prefix + '_tn', cond='active = 0')}
FROM ap WHERE {where} GROUP BY 1
"""


YEAR_ENCODING_SQL = _calendar_sql("year(date)", "year", "year", ranges_sql("date", YEAR_WINDOWS, exclusive=True))
MONTH_ENCODING_SQL = _calendar_sql("month(date)", "month", "month", "date < DATE '2020-01-01'")
WEEKDAY_ENCODING_SQL = _calendar_sql("isodow(date) - 1", "dayOfWeek", "day", ranges_sql("date", SEASONS))

CODE_FREQUENCY_SQL = """
SELECT statusCode, count(*) AS n FROM rosters WHERE statusCode IS NOT NULL GROUP BY statusCode
"""

ATTACH_STATUS_SQL = f"""
WITH {PANEL_SQL}, r AS (SELECT DISTINCT * FROM rosters), enc AS ({STATUS_ENCODING_SQL})
SELECT panel.date, panel.playerId,
  coalesce(enc.status_t1, 0) AS status_t1, coalesce(enc.status_t2, 0) AS status_t2,
  coalesce(enc.status_t3, 0) AS status_t3, coalesce(enc.status_t4, 0) AS status_t4
FROM panel LEFT JOIN r USING (date, playerId) LEFT JOIN enc ON enc.statusCode = r.statusCode
"""

ATTACH_EVENT_ENCODINGS_SQL = f"""
WITH {PANEL_SQL},
tev AS (SELECT DISTINCT * FROM player_transactions WHERE date IS NOT NULL AND playerId IS NOT NULL AND typeCode IS NOT NULL),
aev AS (SELECT DISTINCT * FROM player_awards WHERE date IS NOT NULL AND playerId IS NOT NULL AND awardId IS NOT NULL),
tenc AS (SELECT tev.typeCode, {_medians_sql('tran_t')} FROM tev JOIN panel USING (date, playerId) GROUP BY 1),
aenc AS (SELECT aev.awardId, {_medians_sql('award_t')} FROM aev JOIN panel USING (date, playerId) GROUP BY 1),
tmax AS (SELECT date, playerId, max(coalesce(tran_t1, 0)) t1, max(coalesce(tran_t2, 0)) t2,
                max(coalesce(tran_t3, 0)) t3, max(coalesce(tran_t4, 0)) t4
         FROM tev LEFT JOIN tenc USING (typeCode) GROUP BY 1, 2),
amax AS (SELECT date, playerId, max(coalesce(award_t1, 0)) a1, max(coalesce(award_t2, 0)) a2,
                max(coalesce(award_t3, 0)) a3, max(coalesce(award_t4, 0)) a4
         FROM aev LEFT JOIN aenc USING (awardId) GROUP BY 1, 2)
SELECT panel.date, panel.playerId,
  coalesce(t1, 0) AS tran_t1, coalesce(t2, 0) AS tran_t2, coalesce(t3, 0) AS tran_t3, coalesce(t4, 0) AS tran_t4,
  coalesce(a1, 0) AS award_t1, coalesce(a2, 0) AS award_t2, coalesce(a3, 0) AS award_t3, coalesce(a4, 0) AS award_t4
FROM panel LEFT JOIN tmax USING (date, playerId) LEFT JOIN amax USING (date, playerId)
"""


def _pick_sql(p: str) -> str:
    t = ", ".join(f"{p}.{p}_t{i} AS {p}_t{i}" for i in range(1, 5))
    g = ", ".join(f"CASE WHEN ap.active = 1 THEN {p}.{p}_ty{i} ELSE {p}.{p}_tn{i} END AS {p}_tg{i}" for i in range(1, 5))
    return t + ", " + g


ATTACH_CALENDAR_ENCODINGS_SQL = f"""
WITH {ACTIVE_PANEL_SQL},
year AS ({YEAR_ENCODING_SQL.replace('WITH ' + ACTIVE_PANEL_SQL, '')}),
month AS ({MONTH_ENCODING_SQL.replace('WITH ' + ACTIVE_PANEL_SQL, '')}),
day AS ({WEEKDAY_ENCODING_SQL.replace('WITH ' + ACTIVE_PANEL_SQL, '')})
SELECT ap.date, ap.playerId, {_pick_sql('year')}, {_pick_sql('month')}, {_pick_sql('day')}
FROM ap
LEFT JOIN year ON year.year = year(ap.date)
LEFT JOIN month ON month.month = month(ap.date)
LEFT JOIN day ON day.dayOfWeek = isodow(ap.date) - 1
"""
