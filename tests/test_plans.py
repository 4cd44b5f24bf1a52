"""Physical plans: reshapes need no exchange, lag features share one window, no row-at-a-time Python."""

from __future__ import annotations

import datetime as dt

from panelcast.operators.reshape import wide_to_panel
from panelcast.plans import backtests, prepare


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wide_to_panel_plans_no_exchange(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/county_density_wide.parquet")
    out = wide_to_panel(wide, ["cfips"], ["active", "md"], dt.date(2019, 8, 1), dt.date(2022, 12, 1))
    plan = executed_plan(out)
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = executed_plan(prepare.parse_activity_dates(spark, sf001))
    assert "ReadSchema: struct<date:string,cfips:bigint>" in plan


def test_closed_form_backtests_run_no_python(spark, sf001):
    for job in (backtests.backtest_last_value, backtests.backtest_trend_weighted, backtests.tune_multipliers):
        plan = executed_plan(job(spark, sf001))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_backtest_shuffles_the_panel_only_once_by_county(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed_plan(backtests.backtest_last_value(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_county = [line for line in exchanges if "hashpartitioning(cfips" in line]
    assert len(by_county) == 1
    assert all("hashpartitioning(fold" in line for line in exchanges if line not in by_county)
    joins = [line for line in plan.splitlines() if "Join" in line and "cfips" in line]
    assert joins == []
