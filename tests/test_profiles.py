"""Profiling jobs without a closed form: approximate quartiles, decoded column labels, load checks."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from panelcast.plans import prepare, profiles


def test_approximate_quartiles_are_values_within_one_percent_of_their_rank(spark, sf01):
    got = {r.first_day_of_month: r for r in profiles.approx_density_quantiles(spark, sf01).collect()}
    panel = duckdb.sql(
        f"""SELECT first_day_of_month, microbusiness_density AS v FROM (
              SELECT DISTINCT * FROM (SELECT * FROM read_parquet('{sf01}/density_history.parquet')
                                      UNION ALL SELECT * FROM read_parquet('{sf01}/density_revealed.parquet')))
            WHERE microbusiness_density IS NOT NULL"""
    ).df()
    months = panel.groupby("first_day_of_month")["v"]
    assert len(got) == months.ngroups
    for month, values in months:
        vals = np.sort(values.to_numpy())
        row = got[month.date() if hasattr(month, "date") else month]
        assert row["count"] == len(vals)
        for p, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            target = p * len(vals)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * len(vals) + 1


def test_month_labels_are_decoded_from_column_names(spark, sf001):
    rows = {(r.table, r.column): (r.family, r.period) for r in prepare.month_from_label(spark, sf001).collect()}
    assert rows[("county_density_wide", "md_aug19")] == ("md", dt.date(2019, 8, 1))
    assert rows[("county_density_wide", "md_sept19")] == ("md", dt.date(2019, 9, 1))
    assert rows[("county_commerce_wide", "gmv_rank_june21")] == ("gmv_rank", dt.date(2021, 6, 1))
    assert rows[("census_wide", "pct_bb_2017")] == ("pct_bb", dt.date(2017, 1, 1))
    assert not any(c in ("cfips", "county", "state", "total_pop_20") for _, c in rows)


def test_a_row_id_with_differing_rows_fails_the_load(spark):
    ok = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("b", None)], "row_id string, v double")
    profiles.check_row_ids(ok, "ok")
    bad = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "row_id string, v double")
    with pytest.raises(profiles.ConflictingRowsError):
        profiles.check_row_ids(bad, "bad")
