"""Panel repair, forecast ranges, feature drift and unseen categories on inputs worked out by hand or by numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators.aggregates import distance_of, exact_medians, median_of, running_counts, telling_values
from panelcast.operators.intervals import changes_over, monthly_paths, percentile_of
from panelcast.operators.panel import fill_from_delivery

JAN, FEB, MAR, APR, MAY = (dt.date(2022, m, 1) for m in range(1, 6))


def test_each_measure_is_filled_by_itself(spark):
    labels = "county string, state string, first_day_of_month date"
    panel = [
        ("1_2022-01-01", 1, "A", "X", JAN, 0.0, None),  # zero is a value
        ("1_2022-01-01", 1, "A", "X", JAN, 0.0, None),  # a repeated row
        ("1_2022-03-01", 1, "B", "X", MAR, None, 3),
        ("1_2022-04-01", 1, "B", "X", APR, None, None),  # nothing to fill it with
    ]
    other = [
        (1, "W", "W", JAN, 9.0, 9), (1, "W", "W", FEB, 2.0, None), (1, "W", "W", MAR, 3.5, 8),
        (1, "W", "W", APR, None, None), (1, "W", "W", MAY, None, None),  # no value, no row
        (2, "N", "Y", JAN, None, 7),  # a series that the panel lacks
    ]
    ours = spark.createDataFrame(panel, f"row_id string, cfips long, {labels}, microbusiness_density double, active long")
    theirs = spark.createDataFrame(other, f"cfips long, {labels}, microbusiness_density double, active long")
    out = fill_from_delivery(ours, theirs, ["microbusiness_density", "active"], ["county", "state"], ("p", "w"))
    assert sorted(tuple(r) for r in out.collect()) == [
        ("1_2022-01-01", 1, JAN, "A", "X", 0.0, 9, "p", "w"),
        ("1_2022-02-01", 1, FEB, "A", "X", 2.0, None, "w", None),
        ("1_2022-03-01", 1, MAR, "B", "X", 3.5, 3, "w", "p"),
        ("1_2022-04-01", 1, APR, "B", "X", None, None, None, None),
        ("2_2022-01-01", 2, JAN, "N", "Y", None, 7, None, "w"),
    ]


def test_changes_skip_gaps_and_percentiles_interpolate(spark):
    rows = [(1, JAN, 1.0), (1, FEB, 4.0), (1, APR, 6.0), (1, MAY, None), (2, JAN, 5.0), (3, JAN, None)]
    paths = monthly_paths(spark.createDataFrame(rows, "cfips long, first_day_of_month date, microbusiness_density double"))
    got = {r.cfips: r for r in paths.select("*", *(changes_over(F.col("path"), F.lit(h)).alias(f"h{h}") for h in (1, 2, 3, 9))).collect()}
    assert set(got) == {1, 2} and got[1].path == [1.0, 4.0, None, 6.0] and (got[1].origin, got[1].last_value) == (APR, 6.0)
    assert [got[1][f"h{h}"] for h in (1, 2, 3, 9)] == [[3.0], [2.0], [5.0], []] and got[2].h1 == []
    values = np.sort(np.random.default_rng(3).normal(size=14))
    frame = spark.createDataFrame([(values.tolist(),), ([2.5],), ([],)], "v array<double>")
    found = [tuple(r) for r in frame.select(*(percentile_of(F.col("v"), q) for q in (10, 50, 90))).collect()]
    assert found[0] == pytest.approx(np.percentile(values, [10, 50, 90])) and found[1:] == [(2.5,) * 3, (None,) * 3]


def test_running_counts_compare_distributions(spark):
    rng = np.random.default_rng(5)
    a, b = rng.integers(0, 50, 501) / 2, rng.integers(10, 70, 300) / 2
    rows = [("both", s, float(v)) for s, values in (("a", a), ("b", b)) for v in values]
    rows += [("apart", "a", 1.0), ("apart", "a", 2.0), ("apart", "b", 3.0), ("one", "a", 4.0), ("one", "b", None), (None, "a", 7.0), (None, "b", 7.0)]
    sides = {s: F.col("side") == s for s in "ab"}
    counts = running_counts(spark.createDataFrame(rows, "g string, side string, v double"), "g", "v", sides)
    got = {r.g: tuple(r)[1:] for r in counts.groupBy("g").agg(median_of("v", "a"), median_of("v", "b"), distance_of("a", "b")).collect()}
    gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b]))
    assert got["both"] == pytest.approx((np.median(a), np.median(b), gap))
    assert got["apart"] == (1.5, 3.0, 1.0) and got["one"] == (4.0, None, None) and got[None] == (7.0, 7.0, 0.0)
    assert exact_medians(spark.createDataFrame([], "g string, v double"), "g", "v").count() == 0


def test_telling_values_are_few_but_compare_the_same(spark):
    rng = np.random.default_rng(8)
    odd = [None, math.nan, math.inf, -math.inf, -0.0, 0.0]
    rows = [(i % 3 == 0, float(rng.normal(i % 3 == 0)), float(rng.integers(0, 4)), float(rng.normal()), None, 1.5 if i % 3 else None) for i in range(3000)]
    rows += [(late, v, v, v, None, None) for v in odd for late in (True, False, False)]
    cols = ["apart", "few", "alike", "empty", "one_side"]
    frame = spark.createDataFrame(rows, "late boolean, " + ", ".join(f"{c} double" for c in cols))
    sides = {"early": ~F.col("late"), "late": F.col("late")}

    def compared(long):
        counts = running_counts(long, "column", "v", sides).groupBy("column")
        return {r[0]: str(tuple(r)) for r in counts.agg(median_of("v", "early"), median_of("v", "late"), distance_of("early", "late")).collect()}

    long = frame.unpivot(["late"], cols, "column", "v")
    telling = telling_values(frame, cols, "column", "v", sides, bins=100)
    assert compared(telling) == compared(long) and len(compared(long)) == 4
    assert telling.count() == long.where("v IS NOT NULL").count()
    assert telling.where("column = 'apart'").distinct().count() < 1000
    assert telling_values(frame.limit(0), cols, "column", "v", sides).count() == 0
