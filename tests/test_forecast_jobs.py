"""Forecast, selection and roll-up operators on small inputs worked out by hand or by a plain version."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import folds as fo
from panelcast.operators import forecasters as fc
from panelcast.operators.aggregates import weighted_rollup
from panelcast.operators.scoring import best_model
from panelcast.operators.windows import month_lag_columns
from panelcast.plans import profiles

SERIES = "cfips long, first_day_of_month date, microbusiness_density double"


def month(k: int) -> dt.date:
    """The k-th month after August 2019."""
    return fo.add_months(dt.date(2019, 8, 1), k)


def test_month_lags_leave_a_gap_null(spark):
    rows = [(1, month(0), 1.0), (1, month(1), 2.0), (1, month(3), 4.0), (1, month(5), None), (1, month(6), 7.0), (2, month(2), 9.0)]
    df = spark.createDataFrame(rows, SERIES).withColumns(month_lag_columns(["microbusiness_density"], [1, 3]))
    found = {(r.cfips, r.first_day_of_month): (r[3], r[4]) for r in df.collect()}
    assert found == {
        (1, month(0)): (None, None), (1, month(1)): (1.0, None), (1, month(3)): (None, 1.0),
        (1, month(5)): (None, None), (1, month(6)): (None, 4.0), (2, month(2)): (None, None),
    }


def test_best_model_of_each_series(spark):
    rows = [
        (1, 10.0, 10.0, 12.0), (1, 10.0, 12.0, 10.0),  # a tie goes to the first model
        (2, 10.0, 5.0, 9.0), (2, 10.0, 10.0, None),  # only rows that both predict count
        (3, 10.0, None, 10.0), (3, None, 1.0, 1.0),  # no such row
        (4, 0.0, 0.0, 1.0),
    ]
    found = best_model(spark.createDataFrame(rows, "cfips long, actual double, a double, b double"), ["a", "b"]).collect()
    assert {r.cfips: r.model for r in found} == {1: "a", 2: "b", 4: "a"}
    assert {r.cfips: (r.a_score, r.b_score) for r in found}[4] == (0.0, 2.0)


def test_rollup_counts_every_row_once(spark):
    rows = [("x", 2.0, 100), ("x", 4.0, 300), ("x", None, 50), ("x", 1.0, None), ("y", None, 10), ("z", 1.0, 0)]
    found = weighted_rollup(spark.createDataFrame(rows, "g string, rate double, weight long"), ["g"], "rate", "weight")
    assert {r.g: tuple(r)[1:] for r in found.select("g", "covered", "missing", "weight", "amount", "rate").collect()} == {
        "x": (2, 2, 400, 14.0, 3.5), "y": (0, 1, None, None, None), "z": (1, 0, 0, 0.0, None)
    }


def _write(spark, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "row_id string, " + SERIES).coalesce(1).write.mode("append").parquet(path)


def test_autoregression_with_three_lags_equals_least_squares(spark):
    rng = np.random.default_rng(4)
    series = {k: (5 + np.cumsum(rng.normal(size=41)) / 10).tolist() for k in range(1, 6)}
    series[2][20] = None  # a null value
    series[3][26:28] = [None, None]  # missing before some origins
    series[4] = [3.0] * 41  # no unique fit
    series[5] = [None] * 24 + series[5][24:]  # few months
    rows = [(k, month(i), v) for k, values in series.items() for i, v in enumerate(values) if not (k == 3 and v is None)]
    found = fc.autoreg_lags_from_origins(spark.createDataFrame(rows, SERIES), fo.MONTHLY_FOLDS).collect()
    wanted = {}
    for fold in fo.MONTHLY_FOLDS:
        last = next(i for i in range(60) if month(i) == fold.origin)
        for k, values in series.items():
            fits = [values[i - 3 : i + 1] for i in range(3, last + 1) if None not in values[i - 3 : i + 1]]
            recent = values[last - 2 : last + 1]
            if None in recent or len(fits) < 4:
                continue
            x = np.array([[1, *f[2::-1]] for f in fits])
            b, _, rank, _ = np.linalg.lstsq(x, np.array([f[3] for f in fits]), rcond=None)
            if rank < 4:
                continue
            for h in range(1, 6):
                recent = [*recent, float(b @ [1, *recent[:-4:-1]])]
                if h >= 3:
                    wanted[fold.fold, k, month(last + h), h] = recent[-1]
    got = {tuple(r)[:4]: r.prediction for r in found}
    assert got.keys() == wanted.keys() and any(key[1] == 5 for key in got)
    assert all(got[key] == pytest.approx(wanted[key], rel=1e-6) for key in got)


def test_autoregression_with_lags_plans_each_formula_once(spark):
    found = fc.autoreg_lags_from_origins(spark.createDataFrame([(1, month(0), 1.0)], SERIES), fo.MONTHLY_FOLDS)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("_cov2_2") < 20


def test_multiplier_sets_include_the_uniform_case(spark):
    rows = [(1, k, 10.0 + k, 10.0) for k in range(1, 5)] + [(2, k, 9.0, 10.0) for k in range(1, 4)] + [(2, 1, None, 1.0)]
    pred = spark.createDataFrame(rows, "fold int, cfips long, actual double, last_value double")
    uniform = {r.trial: r.smape for r in fc.score_multiplier_trials(pred).collect()}
    same = {r.trial: r.smape for r in fc.score_multiplier_sets(pred, [F.lit((1000 + t) / 1000) for t in range(11)]).collect()}
    assert same == pytest.approx(uniform)
    own = fc.score_multiplier_sets(pred, [F.lit(1.0), F.when(F.col("fold") == 1, F.col("actual") / 10).otherwise(0.9)]).collect()
    assert [r.trial for r in own] == [0, 1] and own[1].smape == pytest.approx(0.0)


def test_density_curves_are_close_to_exact_ones(spark):
    rng = np.random.default_rng(6)
    groups = {"a": [*rng.normal(size=300), *[0.5] * 100, 40.0], "b": [1.0, 2.0], "c": [3.0, 3.0], "d": [7.0]}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("a", None), (None, 1.0)]
    found = profiles.kernel_densities(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()
    assert {r.g for r in found} == {"a", "b"}
    for g in "ab":
        v = np.array(groups[g])
        b = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min() - 3 * b, v.max() + 3 * b, 200)
        exact = np.exp(-(((x[:, None] - v) / b) ** 2) / 2).mean(axis=1) / (b * math.sqrt(2 * math.pi))
        curve = sorted((r.point, r.x, r.density) for r in found if r.g == g)
        assert [p for p, _, _ in curve] == list(range(200)) and np.allclose([c[1] for c in curve], x)
        assert np.abs(np.array([c[2] for c in curve]) - exact).max() < 1e-3 * exact.max()
