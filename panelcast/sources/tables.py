"""Readers for the flat Parquet tables and the cleaned views every job starts from.

All readers take the folder that holds the tables; nothing here names a
particular data set.  Projections are passed down so the Parquet scan reads
only the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.spec import BASEBALL, PanelSpec


def table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One raw table of the folder, optionally projected so the scan reads only those columns."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def dedupe_on(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop re-delivered copies, given that rows equal on `key` are copies.

    Deduplicating on the key (not on every column) leaves the result
    hash-partitioned by the key, so the joins that follow on that key reuse
    the partitioning instead of shuffling again."""
    return df.dropDuplicates(list(key))


def panel(spark: SparkSession, root: str, spec: PanelSpec = BASEBALL, *, with_label_date: bool = False) -> DataFrame:
    """Target panel: one row per (date, entity) with the targets."""
    cols = [spec.date, spec.entity, *spec.targets]
    if with_label_date:
        cols.insert(1, "engagementMetricsDate")
    return dedupe_on(table(spark, root, "engagement", cols), spec.key)


def box_scores(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct player box-score rows (a row per player, day and game)."""
    key = ["date", "playerId", "gamePk"]
    cols = list(dict.fromkeys([*key, *(columns or [])])) if columns is not None else None
    df = table(spark, root, "player_box_scores", cols)
    return dedupe_on(df.where(F.col("date").isNotNull() & F.col("playerId").isNotNull()), key)


def active_keys(box: DataFrame, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Distinct (date, entity) pairs that have at least one activity row."""
    return box.select(*spec.key).distinct()


def with_active(panel_df: DataFrame, box: DataFrame, spec: PanelSpec = BASEBALL, name: str = "active") -> DataFrame:
    """Add an int flag: 1 when the entity has activity that day, else 0."""
    flags = active_keys(box, spec).withColumn(name, F.lit(1))
    return panel_df.join(flags, spec.key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def active_panel(spark: SparkSession, root: str, spec: PanelSpec = BASEBALL) -> DataFrame:
    """Distinct panel with the activity flag, the input of most target jobs."""
    return with_active(panel(spark, root, spec), box_scores(spark, root, []), spec)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed (all columns compared)."""
    return df.dropDuplicates()


# DuckDB fragments shared by the reference SQL of the target jobs: the
# distinct panel and the panel with its activity flag.
PANEL_SQL = "panel AS (SELECT DISTINCT date, playerId, target1, target2, target3, target4 FROM engagement)"
ACTIVE_PANEL_SQL = PANEL_SQL + """,
act AS (SELECT DISTINCT date, playerId FROM player_box_scores WHERE date IS NOT NULL AND playerId IS NOT NULL),
ap AS (
  SELECT panel.*, CASE WHEN act.playerId IS NULL THEN 0 ELSE 1 END AS active
  FROM panel LEFT JOIN act USING (date, playerId)
)"""


def ranges_sql(column: str, ranges, *, exclusive: bool = False) -> str:
    """SQL text for an OR of date ranges, matching `in_ranges`."""
    lo_op, hi_op = (">", "<") if exclusive else (">=", "<=")
    parts = []
    for lo, hi in ranges:
        conds = []
        if lo is not None:
            conds.append(f"{column} {lo_op} DATE '{lo.isoformat()}'")
        if hi is not None:
            conds.append(f"{column} {hi_op} DATE '{hi.isoformat()}'")
        parts.append("(" + " AND ".join(conds or ["TRUE"]) + ")")
    return "(" + " OR ".join(parts) + ")"


def read_envelope_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily envelope delivered as CSV: a yyyyMMdd `date` and one JSON
    string per feed.  JSON quotes inside a cell are doubled, so the escape
    character is the quote itself; multi-line cells are allowed."""
    from panelcast.spec import FEEDS

    schema = "date bigint, " + ", ".join(f"{f} string" for f in FEEDS)
    return spark.read.csv(path, header=True, schema=schema, escape='"', multiLine=True, enforceSchema=False)


def prefixed(df: DataFrame, prefix: str, keep: Sequence[str] = ("date", "playerId")) -> DataFrame:
    """Prefix every column name except `keep`, in one projection."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def select_columns(df: DataFrame, keep: Sequence[str] = (), drop_prefixes: Sequence[str] = (),
                   keep_prefixes: Sequence[str] = ()) -> DataFrame:
    """Keep `keep` plus columns starting with any of `keep_prefixes` (all
    columns when none are given), then drop those starting with any of
    `drop_prefixes`; one projection, in the table's column order."""
    def wanted(c: str) -> bool:
        kept = (not keep and not keep_prefixes) or c in keep or any(c.startswith(p) for p in keep_prefixes)
        return kept and not any(c.startswith(p) for p in drop_prefixes)

    return df.select(*[c for c in df.columns if wanted(c)])


def fill_constants(df: DataFrame, values: dict[str, object] | None = None, default: object = 0) -> DataFrame:
    """Replace nulls with a constant per column (`values`), or `default` in
    every numeric column when no per-column value is given."""
    numeric = {c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint", "float", "double")
               or t.startswith("decimal")}
    values = values or {}
    out = []
    for c in df.columns:
        if c in values:
            out.append(F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c))
        elif c in numeric and default is not None and not values:
            out.append(F.coalesce(F.col(c), F.lit(default).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
