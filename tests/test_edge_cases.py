"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.medians import grouped_stats
from panelcast.functions.scalar import clip, digits_to_int, lenient_int, middle_of, one_hot
from panelcast.operators.activity import daily_rollup
from panelcast.operators.encoding import attach_status_of, event_encoding_of, event_maxima
from panelcast.operators.event_study import event_changes
from panelcast.operators.history import point_in_time_stats, snapshot_of
from panelcast.operators.lags import seed_state, step_days, step_state

D = dt.date


def test_rollup_two_games(spark):
    ts = dt.datetime
    rows = [
        (D(2020, 8, 1), 1, 10, ts(2020, 8, 1, 17, 30, 45), None, 1.0, 0, 300),
        (D(2020, 8, 1), 1, 11, ts(2020, 8, 1, 23, 0, 0), 5, 3.0, 1, 200),
        (D(2020, 8, 1), 1, 11, ts(2020, 8, 1, 23, 0, 0), 5, 3.0, 1, 200),   # re-delivered copy
    ]
    box = spark.createDataFrame(rows, "date date, playerId bigint, gamePk bigint, gameTimeUTC timestamp, "
                                      "positionCode int, hits double, home int, battingOrder int")
    out = daily_rollup(box, stats=("hits",)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.numGames, r.hits, r.gameHour, r.positionCode, r.home, r.battingOrder) == (2, 3.0, 20.25, None, 1, 200)


def test_pooled_fallback_pools_rows(spark):
    rows = [(D(2020, 1, d), 1, float(v), 0) for d, v in ((1, 1), (2, 2), (3, 3))] + [(D(2020, 1, 1), 2, 100.0, 0)]
    ap = spark.createDataFrame(rows, "date date, playerId bigint, target1 double, active int")
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    snap = {r.playerId: r for r in snapshot_of(ap, spec).collect()}
    assert snap[-1].target1_med == 2.5 and snap[-1].target1_mean == 26.5
    assert snap[1].target1_med == 2.0 and snap[2].target1_med == 100.0
    assert snap[1].target1_y_game is None


def test_event_encoding_counts_each_event(spark):
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    panel = spark.createDataFrame([(D(2020, 1, 1), 1, 10.0), (D(2020, 1, 2), 1, 40.0)],
                                  "date date, playerId bigint, target1 double")
    ev = spark.createDataFrame([(D(2020, 1, 1), 1, "X", 1), (D(2020, 1, 1), 1, "X", 2), (D(2020, 1, 2), 1, "X", 3),
                                (D(2020, 1, 2), 1, None, 4)],
                               "date date, playerId bigint, typeCode string, transactionId bigint")
    enc = event_encoding_of(panel, ev, "typeCode", "tran_t", spec).collect()
    assert [(r.typeCode, r.tran_t1) for r in enc] == [("X", 10.0)]


def test_event_maxima_are_column_wise(spark):
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("a", "b"))
    enc = spark.createDataFrame([("P", 1.0, 9.0), ("Q", 5.0, 2.0)], "typeCode string, tran_t1 double, tran_t2 double")
    ev = spark.createDataFrame([(D(2020, 1, 1), 1, "P"), (D(2020, 1, 1), 1, "Q"), (D(2020, 1, 1), 1, "unseen")],
                               "date date, playerId bigint, typeCode string")
    r = event_maxima(ev, "typeCode", enc, "tran_t", spec).collect()
    assert [(x.tran_t1, x.tran_t2) for x in r] == [(5.0, 9.0)]


def _golden_panel(spark):
    rows = [(D(2021, 1, d), 7, float(t), a) for d, t, a in ((1, 10, 1), (2, 2, 0), (3, 30, 1), (4, 4, 0), (7, 50, 1))]
    return spark.createDataFrame(rows, "date date, playerId bigint, target1 double, active int")


def test_golden_history_counts_rows_not_days(spark):
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    stats = point_in_time_stats(_golden_panel(spark), spec, frames=("exp", "roll"), rows=2).orderBy("date")
    got = stats.select(
        F.coalesce("exp_med_all_1", F.lit(0.0)).alias("em"), F.coalesce("exp_mean_all_1", F.lit(0.0)).alias("ea"),
        F.coalesce(F.when(F.col("active") == 1, F.col("exp_med_y_1")).otherwise(F.col("exp_med_n_1")), F.lit(0.0)).alias("eo"),
        F.coalesce("roll_med_all_1", F.lit(0.0)).alias("rm"),
        F.coalesce(F.when(F.col("active") == 1, F.col("roll_med_y_1")).otherwise(F.col("roll_med_n_1")), F.lit(0.0)).alias("ro"),
    ).collect()
    assert [r.em for r in got] == [0, 10, 6, 10, 7]
    assert [r.ea for r in got] == [0, 10, 6, 14, 11.5]
    assert [r.eo for r in got] == [0, 0, 10, 2, 20]
    assert [r.rm for r in got] == [0, 10, 6, 16, 17]
    assert [r.ro for r in got] == [0, 0, 10, 2, 30]


def test_history_does_not_see_the_future(spark):
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    base = _golden_panel(spark)
    changed = base.withColumn("target1", F.when(F.col("date") == D(2021, 1, 3), 999.0).otherwise(F.col("target1")))
    cols = ["date", "exp_med_all_1", "exp_mean_all_1", "roll_med_all_1", "exp_med_y_1"]
    a = point_in_time_stats(base, spec).where(F.col("date") <= D(2021, 1, 3)).select(*cols).orderBy("date").collect()
    b = point_in_time_stats(changed, spec).where(F.col("date") <= D(2021, 1, 3)).select(*cols).orderBy("date").collect()
    assert a == b


def test_lag_state_step(spark):
    state = spark.createDataFrame([(1, 1, 3.0), (2, 1, 2.0), (3, 1, 1.0), (1, 2, 3.0), (2, 2, 2.0), (3, 2, 1.0)],
                                  "slot int, playerId bigint, hits double")
    batch = spark.createDataFrame([(1, 4.0), (9, 4.0)], "playerId bigint, hits double")
    emitted, new = step_state(state, batch, ["hits"])
    em = {r.playerId: (r.lag1_hits, r.lag2_hits, r.lag3_hits) for r in emitted.collect()}
    assert em == {1: (3.0, 2.0, 1.0), 9: (0.0, 0.0, 0.0)}
    st = {(r.playerId, r.slot): r.hits for r in new.collect()}
    assert (st[(1, 1)], st[(1, 2)], st[(1, 3)]) == (4.0, 3.0, 2.0)
    assert (st[(2, 1)], st[(2, 2)], st[(2, 3)]) == (3.0, 3.0, 2.0)      # absent entity still shifts
    assert st[(9, 1)] == 4.0 and (9, 2) not in st


def test_lag_state_seed_takes_last_non_null(spark):
    hist = spark.createDataFrame([(D(2021, 1, d), 1, v) for d, v in ((1, 5.0), (2, 6.0), (3, None))],
                                 "date date, playerId bigint, hits double")
    st = {r.slot: r.hits for r in seed_state(hist, ["hits"]).collect()}
    assert st == {1: 6.0, 2: 6.0, 3: 5.0}


def test_lenient_codes(spark):
    df = spark.createDataFrame([("12", ""), ("O", "33.0"), (None, None)], "pos string, jersey string")
    got = df.select(digits_to_int("pos").alias("p"), lenient_int("jersey").alias("j")).collect()
    assert [(r.p, r.j) for r in got] == [(12, 0), (0, 33), (0, 0)]


def test_clip_keeps_null_and_middle_of_three(spark):
    df = spark.createDataFrame([(-5.0, 1.0, 2.0, 90.0), (None, 90.0, 1.0, 2.0), (120.0, 1.0, None, 3.0)],
                               "x double, a double, b double, c double")
    got = df.select(clip("x").alias("c"), middle_of(["a", "b", "c"]).alias("m")).collect()
    assert [(r.c, r.m) for r in got] == [(0.0, 2.0), (None, 2.0), (100.0, None)]


def test_skew_safe_median_is_exact(spark):
    rng = np.random.default_rng(7)
    hot = rng.exponential(3.0, 20_000).round(3)
    cold = rng.exponential(3.0, 101).round(3)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("hot", None), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.m for r in grouped_stats(df, ["g"], medians={"m": F.col("v")}, accuracy=100).collect()}
    assert got["hot"] == pytest.approx(float(np.median(hot)), abs=0)
    assert got["cold"] == pytest.approx(float(np.median(cold)), abs=0)
    assert got["nan"] is None


def test_single_pass_and_bracket_medians_agree(spark):
    rng = np.random.default_rng(11)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 5, 5000), rng.normal(size=5000).round(4))]
    df = spark.createDataFrame(rows, "g int, v double")
    a = sorted(grouped_stats(df, ["g"], medians={"m": F.col("v")}, bounded=True).collect())
    b = sorted(grouped_stats(df, ["g"], medians={"m": F.col("v")}).collect())
    assert a == b


def test_column_selection_and_constant_fill(spark):
    from panelcast.sources.tables import fill_constants, prefixed, select_columns
    df = spark.createDataFrame([(D(2021, 1, 1), 1, None, 2.0, None)],
                               "date date, playerId bigint, battingOrder int, hits double, name string")
    assert select_columns(df, keep=("date", "playerId"), keep_prefixes=("bat",)).columns == \
        ["date", "playerId", "battingOrder"]
    assert select_columns(df, drop_prefixes=("name", "hi")).columns == ["date", "playerId", "battingOrder"]
    assert prefixed(df, "1d_").columns == ["date", "playerId", "1d_battingOrder", "1d_hits", "1d_name"]
    r = fill_constants(df).first()
    assert (r.battingOrder, r.hits, r.name) == (0, 2.0, None)
    assert fill_constants(df, {"battingOrder": 1000}).first().battingOrder == 1000


def test_stepping_days_together_equals_day_by_day(spark):
    schema = "slot int, playerId bigint, a double, b double"
    state = spark.createDataFrame([(1, 1, 5.0, None), (2, 1, None, 7.0), (3, 1, 3.0, 1.0), (1, 2, 9.0, 9.0)], schema)
    days = [D(2021, 8, d) for d in (1, 2, 5, 6)]
    rng = np.random.default_rng(3)
    rows = [(d, p, None if rng.random() < 0.4 else float(rng.integers(10)), float(rng.integers(10)))
            for d in days for p in (1, 2, 3) if rng.random() < 0.7]
    batch = spark.createDataFrame(rows, "date date, playerId bigint, a double, b double")
    together, last = step_days(state, batch, days, ["a", "b"])
    one_by_one, step = [], state
    for d in days:
        emitted, step = step_state(step, batch.where(F.col("date") == F.lit(d)), ["a", "b"])
        step = spark.createDataFrame(step.collect(), schema)
        one_by_one += [tuple(r[c] for c in together.columns) for r in emitted.collect()]

    def filled(df):
        return {(r.slot, r.playerId): (r.a or 0.0, r.b or 0.0) for r in df.collect() if r.a or r.b}

    assert sorted(map(tuple, together.collect()), key=str) == sorted(one_by_one, key=str)
    assert filled(last) == filled(step)


def test_one_hot_has_a_flag_for_the_rest(spark):
    df = spark.createDataFrame([("A",), ("a",), (None,), ("B",)], "c string")
    assert [tuple(r) for r in df.select(*one_hot("c", ["A", "B"], "x")).collect()] == [
        (1, 0, 0), (0, 0, 1), (0, 0, 1), (0, 1, 0)]


def test_event_windows_are_never_broadcast(spark):
    rows = [(D(2020, 1, d), 1, float(v)) for d, v in ((1, 1), (2, 3), (10, 9))]
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    events = spark.createDataFrame([("award", "MVP", D(2020, 1, 10), 1)], "kind string, code string, date date, playerId bigint")
    changes = event_changes(spark.createDataFrame(rows, "date date, playerId bigint, target1 double"), events, spec)
    assert [tuple(r) for r in changes.collect()] == [("award", "MVP", 0, 7.0)]
    # A day per event and offset can be far more than one machine holds.
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()


def test_only_the_status_lookup_is_broadcast(spark):
    from panelcast.spec import PanelSpec
    spec = PanelSpec(targets=("target1",))
    panel = spark.createDataFrame([(D(2020, 8, 1), 1, 2.0), (D(2020, 8, 2), 1, 3.0)], "date date, playerId bigint, target1 double")
    row = (D(2020, 8, 1), 1, "A", "Active", 501, None)
    rosters = spark.createDataFrame([row, row], "date date, playerId bigint, statusCode string, status string, teamId bigint, gameDate date")
    out = attach_status_of(panel, rosters, spark.createDataFrame([("A", 7.0)], "statusCode string, status_t1 double"), spec)
    assert sorted(r.status_t1 for r in out.collect()) == [0.0, 7.0]
    assert out._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 1


def test_rollup_hashes_statistics(spark):
    box = spark.createDataFrame([], "date date, playerId bigint, gamePk bigint, gameTimeUTC timestamp, "
                                    "positionCode int, hits double, home int, battingOrder int")
    plan = daily_rollup(box, stats=("hits",))._jdf.queryExecution().executedPlan().toString()
    # Other kinds of aggregate sort the rows once there are many player-days.
    steps = [line for line in plan.splitlines() if "max(hits" in line]
    assert steps and all(" HashAggregate(" in line for line in steps)
