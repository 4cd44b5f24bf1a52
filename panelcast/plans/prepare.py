"""Preparation jobs: wide deliveries to long monthly panels, covariate tables and lookups.

Wide extracts are restricted to panel counties with a semi-join *before* they are reshaped, and
every reshape is one ``inline`` generator, so none of these jobs shuffles more than the keys it
needs.  Jobs that feed later stages write their table (replacing an earlier copy) and return it
as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import calendar_features as add_calendar
from panelcast.functions.dates import month_start_from_parts, parse_month_first
from panelcast.functions.keys import key_from_geo_id
from panelcast.operators import joins as jn
from panelcast.operators import panel as pn
from panelcast.operators import reshape as rs
from panelcast.operators.aggregates import indicator_summary, rollup_stats
from panelcast.operators.windows import label_encode
from panelcast.plans.inputs import PANEL_COLUMNS, panel, population
from panelcast.session import output_path
from panelcast.sources.files import sink_parquet
from panelcast.sources.tables import ACTIVITY_MEASURES, read_actuals, read_forecast_frame, read_table
from panelcast.spec import DEFAULT_SPEC

MONTHS_START = dt.date(2019, 8, 1)
MONTHS_END = dt.date(2022, 12, 1)
CENSUS_MEASURES = ["pct_bb", "pct_college", "pct_foreign_born", "pct_it_workers", "median_hh_inc"]
CENSUS_YEARS = (dt.date(2017, 1, 1), dt.date(2021, 1, 1))
COMMERCE_RANKS = ["orders_rank", "merchants_rank", "gmv_rank"]
CITY_MEASURES = ["orders_rank", "merchants_rank", "gmv_rank", "avg_traffic"]


def _write(spark: SparkSession, data_dir: str, df: DataFrame, name: str) -> DataFrame:
    path = output_path(spark, data_dir, name)
    sink_parquet(df, path)
    return spark.read.parquet(path)


def _actuals_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county keys of both actuals tables, for semi-joins (no de-duplication needed)."""
    return read_actuals(spark, data_dir, "density_history").select("cfips").unionByName(
        read_actuals(spark, data_dir, "density_revealed").select("cfips")
    )


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-month history: delivered plus revealed actuals, one row per row_id, written as a table.

    The write replaces the earlier table, so a rerun, also after a stop part way, leaves the same table.
    """
    return _write(spark, data_dir, panel(spark, data_dir).select(*PANEL_COLUMNS), "panel")


def append_revealed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row followed by every revealed row, repeats kept."""
    return pn.append_observations(
        read_actuals(spark, data_dir, "density_history"), read_actuals(spark, data_dir, "density_revealed")
    )


def prepare_future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to predict labelled with each county's first non-null name and state; written as a table."""
    history = append_revealed(spark, data_dir)
    labelled = jn.restore_attributes(read_forecast_frame(spark, data_dir), history, ["county", "state"])
    out = labelled.select("row_id", "cfips", "first_day_of_month", "county", "state")
    return _write(spark, data_dir, out, "future_frame")


def census_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide census extract as one row per county and year 2017-2021 with five measures; written."""
    wide = read_table(spark, data_dir, "census_wide")
    out = rs.wide_to_panel(
        wide, ["cfips"], CENSUS_MEASURES, *CENSUS_YEARS, time="first_day_of_year", step_months=12
    )
    return _write(spark, data_dir, out, "census_long")


def prepare_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adults per panel county and vintage year; label rows dropped by value; written as a table."""
    pop = population(spark, data_dir, restrict=_actuals_keys(spark, data_dir))
    return _write(spark, data_dir, pop.select("S0101_C01_026E", "cfips", "first_day_of_year"), "population")


def prepare_county_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide county density delivery as a monthly panel of counts and densities; written."""
    wide = jn.restrict_to_keys(read_table(spark, data_dir, "county_density_wide"), _actuals_keys(spark, data_dir))
    out = rs.wide_to_panel(wide, ["cfips"], ["active", "md"], MONTHS_START, MONTHS_END, names=["county_active", "county_md"])
    return _write(spark, data_dir, out, "county_density")


CONSTITUENCY_START = dt.date(2020, 4, 1)
CONSTITUENCY_END = dt.date(2021, 3, 1)


def prepare_constituency_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """British constituency extracts as a monthly panel ``(constit, first_day_of_month, counts, md)``; written.

    Every month from 2020-04 to 2021-03 is emitted for every constituency; a month without a column,
    or with a null, gives null.  The reshape is one generator inside the scan's stage, with no shuffle.
    """
    wide = read_table(spark, data_dir, "constituency_density_wide")
    out = rs.wide_to_panel(wide, ["constit"], ["counts", "md"], CONSTITUENCY_START, CONSTITUENCY_END)
    return _write(spark, data_dir, out, "constituency_density")


def prepare_state_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly state density panel: the state's own count and density, and mean, std, min, max and sum
    over its cities; written.  A state without cities keeps its rows, with null statistics."""
    measures = ["active", "md"]
    cities = read_table(spark, data_dir, "city_density_wide")
    cities = rs.wide_to_panel(cities, ["city_id", "state_abbrev"], measures, MONTHS_START, MONTHS_END)
    by = ["state_abbrev", "first_day_of_month"]
    stats = rollup_stats(cities, by, measures, prefix="state_").withColumn("state_active_sum", F.col("state_active_sum").cast("long"))
    states = read_table(spark, data_dir, "state_density_wide")
    own = rs.wide_to_panel(states, ["state_abbrev"], measures, MONTHS_START, MONTHS_END)
    names = [f"state_{m}_{s}" for m in measures for s in ["mean", "std", "min", "max", "sum"]]
    return _write(spark, data_dir, own.join(stats, by, "left").select(*by, *measures, *names), "state_density")


def reconcile_density_deliveries(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """County months where the panel and the wide delivery disagree, with both sides' values.

    A side with no row, or only nulls, is missing; two missing sides agree.
    """
    by = ["cfips", "first_day_of_month"]
    ours = panel(spark, data_dir).select(*by, F.col("active").alias("panel_active"), F.col("microbusiness_density").alias("panel_density"))
    wide = read_table(spark, data_dir, "county_density_wide")
    wide = rs.wide_to_panel(wide, ["cfips"], ["active", "md"], MONTHS_START, MONTHS_END)
    theirs = wide.select(*by, F.col("active").alias("wide_active"), F.col("md").alias("wide_density"))
    no_panel = F.coalesce("panel_active", "panel_density").isNull()
    no_wide = F.coalesce("wide_active", "wide_density").isNull()
    equal = F.col("panel_active").eqNullSafe(F.col("wide_active")) & F.coalesce(
        F.abs(F.col("panel_density") - F.col("wide_density")) <= tolerance,
        F.col("panel_density").isNull() & F.col("wide_density").isNull(),
    )
    issue = F.when(no_panel & no_wide, None).when(no_panel, "missing_in_panel").when(no_wide, "missing_in_wide").when(~equal, "differs")
    joined = ours.join(theirs, by, "full").withColumn("issue", issue).where("issue is not null")
    return joined.select(*by, "issue", "panel_active", "wide_active", "panel_density", "wide_density")


def repair_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county-month history completed from the wide delivery of the same measures; written as a table.

    Null measures and missing months are filled, never recomputed, and every value names its delivery.
    """
    wide = read_table(spark, data_dir, "county_density_wide")
    wide = rs.wide_to_panel(
        wide, ["cfips", "county", "state"], ["md", "active"], MONTHS_START, MONTHS_END, names=["microbusiness_density", "active"]
    )
    out = pn.fill_from_delivery(
        append_revealed(spark, data_dir), wide, ["microbusiness_density", "active"], ["county", "state"], ("panel", "wide")
    )
    out = out.withColumnRenamed("microbusiness_density_source", "density_source")
    return _write(spark, data_dir, out.select(*PANEL_COLUMNS, "density_source", "active_source"), "repaired_panel")


def county_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly county commerce ranks and 2020 population for panel counties (not written)."""
    wide = jn.restrict_to_keys(read_table(spark, data_dir, "county_commerce_wide"), _actuals_keys(spark, data_dir))
    wide = wide.withColumnRenamed("total_pop_20", "county_total_pop_20")
    out = rs.wide_to_panel(
        wide,
        ["cfips"],
        COMMERCE_RANKS,
        MONTHS_START,
        MONTHS_END,
        names=[f"county_{m}" for m in COMMERCE_RANKS],
        carry=["county_total_pop_20"],
    )
    return out.select("cfips", "first_day_of_month", *[f"county_{m}" for m in COMMERCE_RANKS], "county_total_pop_20")


def prepare_county_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly county commerce covariates for panel counties; written as a table."""
    return _write(spark, data_dir, county_commerce(spark, data_dir), "county_commerce")


def prepare_state_commerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly state commerce panel: the state's own measures plus mean, std, min, max and sum of
    its cities' measures; written as a table.  States without cities are absent."""
    cities = rs.wide_to_panel(
        read_table(spark, data_dir, "city_commerce_wide"), ["city_id", "state_abbrev"], CITY_MEASURES, MONTHS_START, MONTHS_END
    )
    stats = rollup_stats(cities, ["state_abbrev", "first_day_of_month"], CITY_MEASURES, prefix="state_")
    states = read_table(spark, data_dir, "state_commerce_wide").withColumnRenamed("total_pop_20", "state_total_pop_20")
    own = rs.wide_to_panel(
        states,
        ["state_abbrev", "fips"],
        CITY_MEASURES,
        MONTHS_START,
        MONTHS_END,
        names=[f"state_{m}" for m in CITY_MEASURES],
        carry=["state_total_pop_20"],
    )
    joined = jn.natural_join(own, stats)
    stat_cols = [f"state_{m}_{s}" for m in CITY_MEASURES for s in ["mean", "std", "min", "max", "sum"]]
    out = joined.select(
        "fips", "first_day_of_month", "state_total_pop_20", *[f"state_{m}" for m in CITY_MEASURES], *stat_cols
    )
    return _write(spark, data_dir, out, "state_commerce")


def activity_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """County activity index: month-first dates parsed, measures prefixed ``county_``, labels dropped."""
    df = read_table(spark, data_dir, "activity_index_county")
    df = df.select("cfips", parse_month_first("date").alias("first_day_of_month"), *ACTIVITY_MEASURES)
    return rs.prefix_columns(df, "county_", keep=["cfips", "first_day_of_month"])


def activity_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """National activity index: dates parsed, measures prefixed ``national_``."""
    df = read_table(spark, data_dir, "activity_index_national")
    df = df.select(parse_month_first("date").alias("first_day_of_month"), *ACTIVITY_MEASURES)
    return rs.prefix_columns(df, "national_", keep=["first_day_of_month"])


def prepare_activity_index_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """County activity index with month-first dates parsed and measures prefixed ``county_``; written."""
    return _write(spark, data_dir, activity_county(spark, data_dir), "activity_county")


def prepare_activity_index_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """National activity index with dates parsed and measures prefixed ``national_``; written."""
    return _write(spark, data_dir, activity_national(spark, data_dir), "activity_national")


def restrict_census_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows of counties occurring in the panel, each once."""
    return jn.restrict_to_keys(read_table(spark, data_dir, "census_wide"), _actuals_keys(spark, data_dir))


def survey_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per (year, month text) with the month start decoded from the text."""
    df = read_table(spark, data_dir, "survey_responses")
    counts = df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("responses"))
    return counts.select("year", "month", month_start_from_parts("year", "month").alias("first_day_of_month"), "responses")


def survey_flags(df: DataFrame) -> list[str]:
    """The indicator columns of the survey: every numeric column other than the year."""
    return [f.name for f in df.schema.fields if f.name not in ("year", "month") and f.dataType.typeName() in (
        "double", "float", "integer", "long", "short", "byte")]


def prepare_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly survey aggregates: respondents, and the mean and sum of every 0/1 indicator; written.

    The month start comes from the year and the textual month (full name, three letters or
    digits).  Nulls are skipped; an indicator nobody answered in a month sums to 0.
    """
    df = read_table(spark, data_dir, "survey_responses")
    flags = survey_flags(df)
    rows = df.select(month_start_from_parts("year", "month").alias("first_day_of_month"), *flags)
    return _write(spark, data_dir, indicator_summary(rows, ["first_day_of_month"], flags), "survey")


def cfips_from_geo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county key of every population row whose GEO_ID ends in digits after its last 'US'."""
    df = read_table(spark, data_dir, "population_vintages")
    out = df.select("GEO_ID", "vintage_year", key_from_geo_id("GEO_ID").alias("cfips")).where(F.col("cfips").isNotNull())
    return out.dropDuplicates(["GEO_ID", "vintage_year"])


def parse_activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-first text dates of the county activity index parsed into dates."""
    df = read_table(spark, data_dir, "activity_index_county")
    return df.select("cfips", "date", parse_month_first("date").alias("first_day_of_month"))


def month_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure family and period decoded from the wide tables' column names."""
    rows = []
    for table in ["county_density_wide", "county_commerce_wide", "census_wide"]:
        for column, (family, period) in rs.decode_columns(read_table(spark, data_dir, table)).items():
            rows.append((table, column, family, period))
    return spark.createDataFrame(rows, "table string, column string, family string, period date")


def melt_density_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``md_`` family of the wide county density delivery as long rows, nulls kept."""
    return rs.melt_family(read_table(spark, data_dir, "county_density_wide"), ["cfips"], "md")


def select_commerce_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city commerce ``orders_rank_`` columns of 2021, with the city keys."""
    return rs.select_family(
        read_table(spark, data_dir, "city_commerce_wide"), "orders_rank_", ("21",), keep=["city_id", "state_abbrev"]
    )


def county_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel county crossed with every month 2019-08..2022-12, flagged where the panel has the row."""
    both = append_revealed(spark, data_dir)
    spine = rs.calendar_spine(both.select("cfips"), MONTHS_START, MONTHS_END)
    seen = both.select("cfips", "first_day_of_month").distinct().withColumn("present", F.lit(True))
    out = spine.join(seen, ["cfips", "first_day_of_month"], "left")
    return out.select("cfips", "first_day_of_month", F.coalesce("present", F.lit(False)).alias("present"))


def join_activity_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """County and national activity index measures of the same month on every panel row."""
    rows = panel(spark, data_dir).select("cfips", "first_day_of_month")
    out = jn.join_covariates(rows, activity_county(spark, data_dir), ["cfips", "first_day_of_month"])
    out = jn.join_covariates(out, activity_national(spark, data_dir), ["first_day_of_month"])
    return out.select(
        "cfips",
        "first_day_of_month",
        *[f"county_{m}" for m in ACTIVITY_MEASURES],
        *[f"national_{m}" for m in ACTIVITY_MEASURES],
    )


def join_population_lag2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row's adults from the extract two years earlier; no value is carried forward."""
    rows = panel(spark, data_dir).select("cfips", "first_day_of_month")
    pop = population(spark, data_dir).select("cfips", "first_day_of_year", F.col("S0101_C01_026E").alias("adults"))
    return jn.join_annual(rows, pop, ["cfips"], lag_years=2)


def extend_with_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel plus each forecast county's six latest future rows with null measures."""
    hist = panel(spark, data_dir).select("row_id", "cfips", "first_day_of_month", "microbusiness_density", "active")
    return pn.extend_with_future(hist, read_forecast_frame(spark, data_dir), 6, DEFAULT_SPEC)


def tail_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's six latest panel rows; rank 1 is the latest."""
    rows = panel(spark, data_dir).select("row_id", "cfips", "first_day_of_month", "microbusiness_density", "active")
    return pn.tail_per_key(rows, 6, DEFAULT_SPEC).withColumn("rank", F.col("rank").cast("int"))


def first_labels_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's first non-null name and state by month, chosen separately."""
    return pn.first_per_key(append_revealed(spark, data_dir), ["county", "state"], DEFAULT_SPEC)


def last_value_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's last non-null density and its month."""
    return pn.last_per_key(panel(spark, data_dir), spec=DEFAULT_SPEC).select("cfips", "last_month", "last_value")


def distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counties and panel rows per state, plus a total row with a null state."""
    return pn.distinct_keys(panel(spark, data_dir), DEFAULT_SPEC, by="state")


def label_encode_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based code of each distinct non-null state in code-point order."""
    return label_encode(append_revealed(spark, data_dir), "state", "state_code")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month and year of every panel row."""
    rows = add_calendar(panel(spark, data_dir).select("row_id", "first_day_of_month"))
    return rows.select("row_id", "month", "year")
