"""Promotion replay and decisions on made-up retraining records."""

import datetime as dt

from shoplens.operators.experiments import production_model_history, promotion_decisions
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _records(spark):
    t0 = dt.datetime(2026, 3, 1)
    # made-up retraining records: first, better, better only in the 5th decimal, equal, worse, a copy
    rows = [
        ("r1", "m", t0, 0.80000, None),
        ("r2", "m", t0 + dt.timedelta(hours=1), 0.85000, 0.80000),
        ("r3", "m", t0 + dt.timedelta(hours=2), 0.850004, 0.85000),
        ("r4", "m", t0 + dt.timedelta(hours=3), 0.85000, 0.85000),
        ("r5", "m", t0 + dt.timedelta(hours=4), 0.70000, 0.85000),
        ("r5", "m", t0 + dt.timedelta(hours=4), 0.70000, 0.85000),
        ("r6", "m", t0 + dt.timedelta(hours=5), 0.90000, 0.85000),
        ("q1", "other", t0, 0.5, None),
    ]
    return spark.createDataFrame(rows, "run_id string, model_name string, compared_at timestamp, "
                                       "new_accuracy double, old_accuracy double")


def test_decisions(spark):
    got = {r["run_id"]: (r["promoted"], r["decision"], r["report_verdict"])
           for r in promotion_decisions(_records(spark)).collect()}
    assert got == {"r1": (True, "first", None), "r2": (True, "promoted", "better"),
                   "r3": (False, "kept", "better"), "r4": (False, "kept", "equal"),
                   "r5": (False, "kept", "worse"), "r6": (True, "promoted", "better"),
                   "q1": (True, "first", None)}


def test_history_with_small_blocks(spark, scratch):
    for block in (1, 2, 3, 100):
        got = {r["run_id"]: (r["promoted"], r["production_run_id"], r["incumbent_accuracy"])
               for r in production_model_history(_records(spark), block_rows=block,
                                                 stage_dir=f"{scratch}/b{block}").collect()}
        assert got == {"r1": (True, "r1", None), "r2": (True, "r2", 0.8), "r3": (False, "r2", 0.85),
                       "r4": (False, "r2", 0.85), "r5": (False, "r2", 0.85), "r6": (True, "r6", 0.85),
                       "q1": (True, "q1", None)}, block


def test_history_blocks_match_sql(spark, scratch):
    from shoplens.plans.experiments import PRODUCTION_MODEL_HISTORY_SQL
    base = data_dir("sf0.01")
    df = production_model_history(spark.read.parquet(f"{base}/model_comparisons.parquet"), block_rows=7,
                                  stage_dir=f"{scratch}/h")
    assert_same(df, duck(base), PRODUCTION_MODEL_HISTORY_SQL)


def test_recorded_decisions_skip_known_runs(spark, scratch):
    from shoplens.plans.experiments import record_decisions
    decisions = promotion_decisions(_records(spark))
    table = f"{scratch}/decisions"
    record_decisions(decisions, table)
    again = record_decisions(decisions, table)
    assert again.count() == 7
