"""Hand-worked cases for the panel operators, built from small frames with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions.dates import month_start_from_parts, parse_month_first, period_from_label
from panelcast.functions.keys import key_from_geo_id
from panelcast.operators import folds as fo
from panelcast.operators import forecasters as fc
from panelcast.operators.aggregates import rollup_stats, value_counts
from panelcast.operators.joins import join_annual, restore_attributes, restrict_to_keys
from panelcast.operators.panel import dedup_rows, last_per_key, tail_per_key
from panelcast.operators.reshape import calendar_spine, melt_family, wide_to_panel
from panelcast.operators.scoring import regression_scores, score_summary
from panelcast.operators.windows import backfill, label_encode, lag_features, lagged_diff, minmax_per_key, trend_flags

D = dt.date
PANEL = "cfips long, first_day_of_month date, microbusiness_density double"


def months(n: int, start: D = D(2020, 1, 1)) -> list[D]:
    return [fo.add_months(start, i) for i in range(n)]


def series(spark, values, key=1, start=D(2020, 1, 1)):
    rows = [(key, m, v) for m, v in zip(months(len(values), start), values)]
    return spark.createDataFrame(rows, PANEL)


def test_scores_of_a_hand_worked_case(spark):
    rows = [(1, 0.0, 0.0), (1, 1.0, 3.0), (1, 2.0, 2.0), (1, 4.0, 0.0)]
    pred = spark.createDataFrame(rows, "fold int, actual double, prediction double")
    r = regression_scores(pred).collect()[0]
    assert (r.n, r.n_missing) == (4, 0)
    assert r.mean_squared_error == pytest.approx(5.0)
    assert r.mean_absolute_error == pytest.approx(1.5)
    assert r.smape == pytest.approx(75.0)


def test_a_missing_prediction_is_counted_not_scored(spark):
    rows = [(1, 0.0, 0.0), (1, 1.0, 3.0), (1, 2.0, 2.0), (1, 4.0, 0.0), (1, 7.0, None)]
    pred = spark.createDataFrame(rows, "fold int, actual double, prediction double")
    r = regression_scores(pred).collect()[0]
    assert (r.n, r.n_missing) == (4, 1)
    assert r.smape == pytest.approx(75.0)
    assert r.mean_absolute_error == pytest.approx(1.5)


def test_summary_of_a_single_fold_has_zero_std(spark):
    scores = spark.createDataFrame(
        [("m", 1, 4, 0, 5.0, 1.5, 75.0)],
        "model string, fold int, n long, n_missing long, mean_squared_error double, mean_absolute_error double, smape double",
    )
    out = {r.metric: r for r in score_summary(scores).collect()}
    assert out["smape"].mean == pytest.approx(75.0)
    assert out["smape"].std == 0.0
    assert out["smape"].folds == 1


def test_last_value_skips_trailing_nulls_only_when_asked(spark):
    df = series(spark, [1.0, None])
    assert last_per_key(df).collect()[0].last_value == 1.0
    assert last_per_key(df, skip_nulls=False).collect()[0].last_value is None


def test_rollup_stats_of_groups_with_nulls(spark):
    rows = [("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", None), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: r for r in rollup_stats(df, ["g"], ["x"], "state_").collect()}
    assert set(out) == {"a", "b", "c"}
    assert [out[k].state_x_sum for k in "abc"] == [4.0, 5.0, 0.0]
    assert out["a"].state_x_std == pytest.approx(1.414214, rel=1e-6)
    assert out["b"].state_x_std is None and out["c"].state_x_std is None


def test_lags_and_difference_count_rows_not_months(spark):
    values = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0]
    gapped = spark.createDataFrame(
        [(1, m, v) for m, v in zip(months(3) + months(4, D(2020, 6, 1)), values)], PANEL
    )
    for df in (series(spark, values), gapped):
        out = lagged_diff(lag_features(df, ["microbusiness_density"], [5, 6]), ["microbusiness_density"])
        last = out.orderBy(F.col("first_day_of_month").desc()).first()
        assert last.microbusiness_density_shift_5 == 2.0
        assert last.microbusiness_density_shift_6 == 1.0
        assert last.microbusiness_density_shift_5_diff_1 == 1.0


def test_backfill_takes_the_next_later_value(spark):
    df = series(spark, [None, 2.0, None, 4.0, None])
    out = backfill(df, ["microbusiness_density"]).orderBy("first_day_of_month")
    assert [r.microbusiness_density for r in out.collect()] == [2.0, 2.0, 4.0, 4.0, None]


def test_minmax_per_key_with_a_constant_series(spark):
    df = series(spark, [2.0, 4.0, 6.0], key=1).unionByName(series(spark, [3.0, 3.0], key=2))
    out = minmax_per_key(df, ["microbusiness_density"]).orderBy("cfips", "first_day_of_month")
    assert [r.microbusiness_density for r in out.collect()] == [0.0, 0.5, 1.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "values, expected",
    [
        ([9.0, 1.0, 2.0, 3.0, 4.0, 5.0], "up"),
        ([5.0, 4.0, 3.0, 2.0, 1.0], "down"),
        ([1.0, 2.0, 2.0, 3.0, 4.0], "mixed"),
        ([7.0], "up"),
        ([1.0, 2.0, None, 3.0, 4.0], "mixed"),
    ],
)
def test_trend_class_of_the_last_five_rows(spark, values, expected):
    out = trend_flags(series(spark, values), ["cfips"], "first_day_of_month", "microbusiness_density", 5)
    assert {r.trend for r in out.collect()} == {expected}


def test_trend_can_skip_null_rows(spark):
    df = series(spark, [1.0, 2.0, None, 3.0, 4.0, 5.0])
    y = F.col("microbusiness_density")
    out = trend_flags(df, ["cfips"], "first_day_of_month", "microbusiness_density", 5, include=y.isNotNull())
    assert {r.trend for r in out.collect()} == {"up"}


def test_label_encode_sorts_distinct_values(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), (None,)], "state string")
    codes = {r.state: r.state_code for r in label_encode(df, "state").collect()}
    assert codes == {"a": 0, "b": 1}


def test_period_from_label():
    assert period_from_label("md_aug19") == ("md", D(2019, 8, 1))
    assert period_from_label("md_sept19") == ("md", D(2019, 9, 1))
    assert period_from_label("active_June21") == ("active", D(2021, 6, 1))
    assert period_from_label("pct_bb_2017") == ("pct_bb", D(2017, 1, 1))
    assert period_from_label("cfips") is None
    assert period_from_label("md_xyz19") is None


def test_key_from_geo_id(spark):
    df = spark.createDataFrame([("0500000US01001",), ("Geography",), ("0500000USxx",), (None,)], "g string")
    assert [r.k for r in df.select(key_from_geo_id("g").alias("k")).collect()] == [1001, None, None, None]


def test_text_dates_and_month_names(spark):
    df = spark.createDataFrame(
        [("05/01/2020", 2021, "March"), ("5/1/2020", 2021, "03"), ("2020-05-01", 2021, "Mar"), (None, 2021, "13")],
        "d string, y int, m string",
    )
    out = df.select(parse_month_first("d").alias("d"), month_start_from_parts("y", "m").alias("m")).collect()
    assert [r.d for r in out] == [D(2020, 5, 1), D(2020, 5, 1), None, None]
    assert [r.m for r in out] == [D(2021, 3, 1)] * 3 + [None]


def test_wide_to_panel_keeps_spine_months_only(spark):
    wide = spark.createDataFrame([(1, 1.0, 2.0)], "cfips long, md_jul20 double, md_aug20 double")
    out = wide_to_panel(wide, ["cfips"], ["md"], D(2020, 8, 1), D(2020, 9, 1)).orderBy("first_day_of_month")
    assert [(r.first_day_of_month, r.md) for r in out.collect()] == [(D(2020, 8, 1), 2.0), (D(2020, 9, 1), None)]


def test_melt_family_keeps_nulls(spark):
    wide = spark.createDataFrame([(1, None, 2.0, 5)], "cfips long, md_jul20 double, md_aug20 double, active_aug20 long")
    out = melt_family(wide, ["cfips"], "md").orderBy("first_day_of_month").collect()
    assert [(r.first_day_of_month, r.value) for r in out] == [(D(2020, 7, 1), None), (D(2020, 8, 1), 2.0)]


def test_calendar_spine_includes_both_ends(spark):
    keys = spark.createDataFrame([(1,), (1,), (2,)], "cfips long")
    out = calendar_spine(keys, D(2019, 8, 1), D(2019, 10, 1))
    assert out.count() == 6


def test_annual_join_with_and_without_lag(spark):
    panel = spark.createDataFrame([(1, D(2022, 3, 1))], "cfips long, first_day_of_month date")
    annual = spark.createDataFrame(
        [(1, D(y, 1, 1), float(y)) for y in range(2017, 2022)], "cfips long, first_day_of_year date, v double"
    )
    assert join_annual(panel, annual).collect()[0].v is None
    assert join_annual(panel, annual, lag_years=2).collect()[0].v == 2020.0


def test_restore_attributes_from_history(spark):
    history = spark.createDataFrame(
        [(1, D(2020, 1, 1), None, "S"), (1, D(2020, 2, 1), "One", "S"), (2, D(2020, 1, 1), "Two", "T")],
        "cfips long, first_day_of_month date, county string, state string",
    )
    future = spark.createDataFrame(
        [("2_2023-01-01", 2, D(2023, 1, 1)), ("3_2023-01-01", 3, D(2023, 1, 1))],
        "row_id string, cfips long, first_day_of_month date",
    )
    out = {r.cfips: r for r in restore_attributes(future, history).collect()}
    assert set(out) == {1, 2}
    assert out[1].row_id is None and out[1].county == "One"
    assert out[2].row_id == "2_2023-01-01" and out[2].county == "Two"


def test_restrict_to_keys_keeps_each_row_once(spark):
    df = spark.createDataFrame([(1, "a"), (3, "c")], "cfips long, v string")
    panel = spark.createDataFrame([(1,), (1,), (2,)], "cfips long")
    assert [r.v for r in restrict_to_keys(df, panel).collect()] == ["a"]


def test_assign_folds_on_fold_one(spark):
    df = spark.createDataFrame([(m,) for m in [D(2021, 12, 1), D(2022, 1, 1), D(2022, 3, 1), D(2022, 6, 1)]], "first_day_of_month date")
    out = fo.assign_folds(df, [fo.DEFAULT_FOLDS[0]]).orderBy("first_day_of_month")
    assert [r.fold1 for r in out.collect()] == [0, None, 1, None]


def test_split_folds_roles_and_horizons(spark):
    df = series(spark, [1.0] * 41, start=D(2019, 8, 1)).withColumn("row_id", F.lit("x"))
    split = fo.split_folds(df, [fo.DEFAULT_FOLDS[0]])
    val = split.where(F.col("role") == "validation").orderBy("first_day_of_month").collect()
    assert [r.horizon for r in val] == [3, 4, 5]
    assert split.where(F.col("role") == "train").count() == 29


def test_rebased_and_trend_weighted_forecast(spark):
    # Last training value 5 and an upward trend; 1000 adults in 2019 and 1250 in 2020.
    values = [1.0, 2.0, 3.0, 4.0, 5.0]
    train = series(spark, values, start=D(2021, 8, 1))
    val = series(spark, [9.0, 9.0, 9.0], start=D(2022, 3, 1))
    df = train.unionByName(val).withColumn("row_id", F.lit("x"))
    split = fo.split_folds(df, [fo.DEFAULT_FOLDS[0]], keep_origin=True)
    pop = spark.createDataFrame([(1, 2019, 1000), (1, 2020, 1250)], "cfips long, year int, adults long")
    out = fc.rebased_and_weighted(split, pop).orderBy("horizon").collect()
    assert [r.rebased for r in out] == pytest.approx([4.0, 4.0, 4.0])
    assert [r.trend_weighted for r in out] == pytest.approx([4.04, 4.06, 4.06])


@pytest.mark.parametrize("actual, expected", [(100.5, 1.005), (90.0, 1.0), (120.0, 1.01)])
def test_tuned_multiplier_of_one_series(spark, actual, expected):
    rows = [(f, 1, actual, 100.0) for f in (1, 2) for _ in range(3)]
    pred = spark.createDataFrame(rows, "fold int, cfips long, actual double, last_value double")
    assert fc.tune_multipliers(pred).collect()[0].multiplier == pytest.approx(expected)


def test_one_lag_autoregression_iterates_from_the_origin(spark):
    values = [1.0, 3.0, 7.0, 15.0, 31.0]
    df = series(spark, values, start=D(2021, 8, 1)).unionByName(
        series(spark, [0.0, 0.0, 0.0], start=D(2022, 1, 1))
    ).withColumn("row_id", F.lit("x"))
    fold = fo.Fold(1, D(2021, 8, 1), D(2021, 12, 1), gap=0, length=2)
    out = fc.autoreg_forecast(fo.split_folds(df, [fold], keep_origin=True)).orderBy("horizon").collect()
    assert [r.prediction for r in out] == pytest.approx([63.0, 127.0])


def test_autoregression_forecasts_months_without_a_row(spark):
    df = series(spark, [1.0, 3.0, 7.0, 15.0, 31.0], start=D(2021, 8, 1)).withColumn("row_id", F.lit("x"))
    folds = [fo.Fold(1, D(2021, 8, 1), D(2021, 12, 1)), fo.Fold(2, D(2021, 8, 1), D(2022, 1, 1))]
    out = fc.autoreg_from_origins(df, folds).orderBy("horizon").collect()
    assert [(r.fold, r.first_day_of_month, r.horizon) for r in out] == [
        (1, D(2022, 3, 1), 3), (1, D(2022, 4, 1), 4), (1, D(2022, 5, 1), 5)
    ]
    assert [r.prediction for r in out] == pytest.approx([255.0, 511.0, 1023.0])


def test_dedup_and_tail_per_key(spark):
    rows = [("1_a", 1, m, 1.0) for m in months(8)]
    df = spark.createDataFrame(rows + rows[:3], "row_id string, cfips long, first_day_of_month date, microbusiness_density double")
    df = df.withColumn("row_id", F.concat_ws("_", "cfips", "first_day_of_month"))
    clean = dedup_rows(df)
    assert clean.count() == 8
    tail = tail_per_key(clean, 6).collect()
    assert sorted(r["rank"] for r in tail) == [1, 2, 3, 4, 5, 6]
    assert min(r.first_day_of_month for r in tail) == D(2020, 3, 1)


def test_value_counts_largest_first(spark):
    df = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "v string")
    assert [(r.value, r["count"]) for r in value_counts(df, "v").collect()] == [("y", 2), ("x", 1)]


def test_filter_period_is_half_open(spark):
    from panelcast.operators.panel import filter_period

    df = series(spark, [1.0, 2.0, 3.0, 4.0])
    out = filter_period(df, "first_day_of_month", D(2020, 2, 1), D(2020, 4, 1)).orderBy("first_day_of_month")
    assert [r.microbusiness_density for r in out.collect()] == [2.0, 3.0]
    assert filter_period(df, "first_day_of_month", D(2020, 3, 1)).count() == 2


def test_assign_where_keeps_other_rows(spark):
    from panelcast.operators.panel import assign_where

    df = series(spark, [1.0, None, 3.0])
    y = F.col("microbusiness_density")
    out = assign_where(df, "microbusiness_density", y.isNotNull() & (y > 2), 0.0).orderBy("first_day_of_month")
    assert [r.microbusiness_density for r in out.collect()] == [1.0, None, 0.0]
    flagged = assign_where(df, "flag", y > 2, "high").orderBy("first_day_of_month")
    assert [r.flag for r in flagged.collect()] == [None, None, "high"]


def test_indicator_summary_skips_nulls_and_null_keys(spark):
    from panelcast.operators.aggregates import indicator_summary

    rows = [("m", 1.0), ("m", None), ("m", 0.0), ("n", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, f double")
    out = {r.g: r for r in indicator_summary(df, ["g"], ["f"]).collect()}
    assert set(out) == {"m", "n"}
    assert (out["m"].respondents, out["m"].f_mean, out["m"].f_sum) == (3, 0.5, 1.0)
    assert (out["n"].respondents, out["n"].f_mean, out["n"].f_sum) == (1, None, 0.0)


def test_exact_medians_equal_numpy_medians(spark):
    import numpy as np

    from panelcast.operators.aggregates import exact_medians

    rng = np.random.default_rng(4)
    rows = [("big", float(v)) for v in rng.integers(0, 50, size=2001)]
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0), ("even", None)]
    rows += [("one", 7.0), ("ties", 3.0), ("ties", 3.0), ("ties", 3.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.median for r in exact_medians(df, "g", "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = float(np.median(vals))
    assert got == pytest.approx(want)


def test_sort_panel_orders_by_key_then_time(spark):
    from panelcast.operators.panel import sort_panel

    df = series(spark, [1.0, 2.0], key=2).unionByName(series(spark, [3.0, 4.0], key=1)).repartition(3)
    out = [(r.cfips, r.first_day_of_month) for r in sort_panel(df).collect()]
    assert out == sorted(out)


def test_a_fold_without_validation_rows_can_borrow_its_training_rows(spark):
    df = series(spark, [1.0] * 6, start=D(2021, 8, 1)).withColumn("row_id", F.lit("x"))
    fold = fo.DEFAULT_FOLDS[0]
    assert fo.split_folds(df, [fold]).where(F.col("role") == "validation").count() == 0
    borrowed = fo.split_folds(df, [fold], borrow_empty=True)
    assert borrowed.where(F.col("role") == "validation").count() == 5
    assert borrowed.where(F.col("role") == "train").count() == 5


def test_validation_split_equals_the_validation_rows_of_the_fold_split(spark):
    df = series(spark, [float(i) for i in range(41)], start=D(2019, 8, 1)).withColumn("row_id", F.lit("x"))
    cols = ["fold", "first_day_of_month", "origin", "horizon", "microbusiness_density"]
    full = fo.split_folds(df, fo.DEFAULT_FOLDS, keep_origin=True).where(F.col("role") == "validation")
    assert sorted(map(tuple, fo.validation_split(df, fo.DEFAULT_FOLDS).select(*cols).collect())) == sorted(
        map(tuple, full.select(*cols).collect())
    )


def test_fold_ranges_equal_the_summary_of_the_fold_split(spark):
    df = series(spark, [1.0] * 30, start=D(2019, 10, 1)).withColumn("row_id", F.lit("x"))
    want = sorted(map(tuple, fo.fold_summary(fo.split_folds(df)).collect()))
    got = sorted(map(tuple, fo.fold_ranges(df).select("fold", "role", "first_month", "last_month", "rows").collect()))
    assert got == want
