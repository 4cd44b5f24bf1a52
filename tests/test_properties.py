"""Properties that hold for any input: metric bounds, partition independence, no look-ahead."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.functions.metrics import smape_term
from panelcast.operators import folds as fo
from panelcast.operators import forecasters as fc
from panelcast.operators.panel import load_panel
from panelcast.operators.scoring import regression_scores

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=40))
def test_smape_is_symmetric_and_between_0_and_200(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, p double")
    out = df.select(smape_term("a", "p").alias("x"), smape_term("p", "a").alias("y")).collect()
    for r in out:
        assert r.x == pytest.approx(r.y)
        assert 0.0 <= r.x <= 2.0


def _scores(split):
    return {r.fold: (r.n, r.n_missing, round(r.smape, 9)) for r in regression_scores(fc.naive_forecast(split)).collect()}


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    panel = load_panel(spark, sf001)
    a = _scores(fo.split_folds(panel.coalesce(1)))
    b = _scores(fo.split_folds(panel.repartition(13, "row_id")))
    assert a == b


def test_values_after_the_origin_never_change_a_forecast(spark, sf001):
    fold = fo.DEFAULT_FOLDS[0]
    panel = load_panel(spark, sf001)
    after = F.col("first_day_of_month") > F.lit(fold.origin)
    changed = panel.withColumn("microbusiness_density", F.when(after, F.lit(999.0)).otherwise(F.col("microbusiness_density")))

    def preds(df):
        out = fc.naive_forecast(fo.split_folds(df, [fold]))
        return {(r.cfips, r.first_day_of_month): r.prediction for r in out.collect()}

    assert preds(panel) == preds(changed)


def test_tuned_multipliers_score_no_worse_than_ones(spark, sf001):
    pred = fc.naive_forecast(fo.split_folds(load_panel(spark, sf001), fo.MONTHLY_FOLDS))
    tuned = fc.multiplier_forecast(pred.drop("prediction"), fc.tune_multipliers(pred))
    def mean_smape(df):
        return regression_scores(df).agg(F.avg("smape")).first()[0]
    assert mean_smape(tuned) <= mean_smape(pred) + 1e-9


def test_origin_states_equal_the_fold_split_forecast(spark, sf001):
    import datetime as dt

    start = dt.date(2019, 8, 1)
    rows = []
    for key, first, skip, nulls in [(1, 0, set(), set()), (2, 20, {25, 26}, {30}), (3, 31, set(), {33, 40}), (4, 38, set(), set())]:
        for i in range(first, 41):
            if i in skip:
                continue
            rows.append((f"{key}_{i}", key, fo.add_months(start, i), None if i in nulls else float((i * 7 + key) % 11)))
    panel = spark.createDataFrame(rows, "row_id string, cfips long, first_day_of_month date, microbusiness_density double")
    panel = panel.unionByName(load_panel(spark, sf001).select(*panel.columns))
    cols = ["fold", "cfips", "first_day_of_month", "origin", "horizon", "actual", "last_value", "trend", "prediction"]
    split = fo.split_folds(panel, fo.DEFAULT_FOLDS, keep_origin=True)
    want = fc.validation_rows(fc.fold_context(split, trend_n=5)).withColumn("prediction", F.col("last_value"))
    got = fc.origin_forecast_rows(panel, fo.DEFAULT_FOLDS, trend_n=5)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
