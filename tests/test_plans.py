"""Physical-plan properties the jobs are designed for: filters and column
pruning reach the scan, dedupes aggregate on the map side, and the
per-entity history needs a single shuffle."""

import os

from panelcast.operators import activity, history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_reads_only_needed_columns(spark, data_dir):
    plan = _plan(activity.attach_activity_job(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.split("\n") if "player_box_scores" in line and "ReadSchema" in line]
    assert scans and all("teamName" not in s and "playerName" not in s for s in scans)


def test_first_row_is_a_map_side_aggregate(spark, data_dir):
    plan = _plan(activity.first_box_row_per_key(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_min_by" in plan and "Window" not in plan


def test_history_shuffles_once_by_entity(spark, data_dir):
    plan = _plan(history.expanding_history(spark, os.path.join(data_dir, "sf0.001")))
    lines = plan.split("\n")
    start = next(i for i, line in enumerate(lines) if "FlatMapGroupsInPandas" in line)
    below = [line for line in lines[start + 1:] if "Exchange" in line or "Window" in line]
    assert "Window" in below[0] and "Exchange hashpartitioning(playerId" in below[1]
