"""Jobs over small hand-made deliveries, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np

from panelcast.functions.dates import month_number
from panelcast.operators.local_models import _arma11_loglik, fit_arma11
from panelcast.plans import prepare
from panelcast.session import output_path

AUG, SEP = dt.date(2019, 8, 1), dt.date(2019, 9, 1)
ACTUALS = "row_id string, cfips long, county string, state string, first_day_of_month date, microbusiness_density double, active long"


def _actuals(spark, folder, rows):
    made = [(f"{c}_{t}", c, "A", "B", t, d, a) for c, t, d, a in rows]
    spark.createDataFrame(made, ACTUALS).write.parquet(f"{folder}/density_history.parquet")
    spark.createDataFrame([], ACTUALS).write.parquet(f"{folder}/density_revealed.parquet")


def test_disagreements_between_deliveries(spark, scratch_dir):
    _actuals(spark, scratch_dir, [(1, AUG, 1.0, 10), (1, SEP, 2.0, 20), (2, AUG, 3.0, 30), (3, AUG, None, None)])
    wide = [(1, "A", "B", 10, 1.0000001, 21, 2.0), (3, "A", "B", None, None, 5, None)]
    spark.createDataFrame(
        wide, "cfips long, county string, state string, active_aug19 long, md_aug19 double, active_sept19 long, md_sept19 double"
    ).write.parquet(f"{scratch_dir}/county_density_wide.parquet")
    got = sorted((r.cfips, r.first_day_of_month, r.issue) for r in prepare.reconcile_density_deliveries(spark, scratch_dir).collect())
    assert got == [(1, SEP, "differs"), (2, AUG, "missing_in_wide"), (3, SEP, "missing_in_panel")]


def test_state_density_keeps_states_without_cities(spark, scratch_dir):
    spark.createDataFrame([("TX", 5, 0.5), ("UT", 7, 0.7)], "state_abbrev string, active_aug19 long, md_aug19 double").write.parquet(
        f"{scratch_dir}/state_density_wide.parquet"
    )
    cities = [(1, "TX", 9, 2, 1.0), (2, "TX", 9, 4, 2.0), (3, None, 9, 8, 9.0)]
    spark.createDataFrame(
        cities, "city_id long, state_abbrev string, pop_18over_2020 long, active_aug19 long, md_aug19 double"
    ).write.parquet(f"{scratch_dir}/city_density_wide.parquet")
    rows = {r.state_abbrev: r for r in prepare.prepare_state_density(spark, scratch_dir).where("first_day_of_month = '2019-08-01'").collect()}
    assert (rows["TX"].active, rows["TX"].state_active_sum, rows["TX"].state_md_mean) == (5, 6, 1.5)
    assert rows["UT"].active == 7 and rows["UT"].state_active_sum is None


def test_month_text_may_have_any_white_space_around_it(spark):
    got = spark.createDataFrame([("\tMarch",), ("March\n",), (" 03 ",)], "m string").select(month_number("m")).collect()
    assert [r[0] for r in got] == [3, 3, 3]


def test_inputs_have_their_own_outputs(spark):
    assert output_path(spark, "/a/x", "folds") != output_path(spark, "/b/x", "folds")


def test_arma_search_reaches_a_maximum_far_from_its_first_grid_point():
    noise = np.random.default_rng(3).normal(size=41)
    z = np.zeros(40)
    for t in range(1, 40):  # phi near 1 and theta near -1, where the likelihood has a long ridge
        z[t] = 0.995 * z[t - 1] + noise[t] - 0.97 * noise[t - 1]
    _, _, found = fit_arma11(z, [40])[0]
    axis = np.concatenate([np.linspace(-0.9999, 0.9999, 700), 1 - np.geomspace(1e-4, 0.05, 60), np.geomspace(1e-4, 0.05, 60) - 1])
    phi, theta = (m.reshape(1, -1) for m in np.meshgrid(axis, axis))
    assert found >= _arma11_loglik(z, phi, theta, np.array([40])).max() - 1e-3
