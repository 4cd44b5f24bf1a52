"""Backtest jobs: fold labelling, the closed-form forecasters scored per fold, and multiplier tuning.

Forecasters take each county's state at every fold's origin from running windows over the
panel and score the folds' validation rows (see
:func:`panelcast.operators.forecasters.origin_forecast_rows`); only the jobs whose output is the
long fold split itself emit one copy of a row per fold.  Scores are grouped aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import folds as fo
from panelcast.operators import forecasters as fc
from panelcast.operators.scoring import complete_folds, regression_scores, score_columns, score_summary
from panelcast.plans.inputs import panel, population_by_year
from panelcast.session import checkpoint_root, output_path
from panelcast.sources.files import read_saved_csv, sink_csv, sink_parquet
from panelcast.spec import DEFAULT_SPEC

log = logging.getLogger("panelcast")

SCORE_COLUMNS = ["fold", "n", "n_missing", "mean_squared_error", "mean_absolute_error", "smape"]
MULTIPLIER_SCHEMA = "cfips long, multiplier double"


def log_folds(folds: Sequence[fo.Fold]) -> None:
    for f in folds:
        log.info(
            "fold %d: train %s to %s, validation %s to %s", f.fold, f.train_start, f.origin, f.val_start, f.val_end
        )


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for frames used twice (tuning on validation
    rows, then applying the tuned values to the same rows): the fold split and its windows then
    run once, and a lost executor rereads stored rows instead of recomputing them."""
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def _split(spark: SparkSession, data_dir: str, folds=tuple(fo.DEFAULT_FOLDS), keep_origin: bool = False) -> DataFrame:
    return fo.split_folds(panel(spark, data_dir), folds, DEFAULT_SPEC, keep_origin)


def _fold_scores(spark: SparkSession, pred: DataFrame, folds) -> DataFrame:
    scores = regression_scores(pred, ["fold"])
    return complete_folds(scores, fo.fold_specs(spark, folds)).select(*SCORE_COLUMNS)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold matrix: per panel row, 1 (validation), 0 (training) or null in each of the eleven folds.

    Written as a headed CSV table and returned as read back.
    """
    folds = fo.DEFAULT_FOLDS
    matrix = fo.assign_folds(panel(spark, data_dir), folds).select(
        "row_id", *[f"fold{f.fold}" for f in folds]
    )
    path = output_path(spark, data_dir, "folds")
    sink_csv(matrix, path)
    schema = "row_id string, " + ", ".join(f"fold{f.fold} int" for f in folds)
    return read_saved_csv(spark, path, schema)


def split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long per-fold rows labelled with role and horizon."""
    return _split(spark, data_dir).select(
        "fold", "row_id", "cfips", "first_day_of_month", "role", "horizon", "microbusiness_density"
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First month, last month and row count of each fold's training and validation rows."""
    return fo.fold_ranges(panel(spark, data_dir), fo.DEFAULT_FOLDS)


def backtest_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE and SMAPE of the last-value forecast on each of the eleven folds."""
    folds = fo.DEFAULT_FOLDS
    log_folds(folds)
    pred = fc.origin_forecast_rows(panel(spark, data_dir), folds)
    return _fold_scores(spark, pred, folds)


def _variants(spark: SparkSession, data_dir: str, folds) -> DataFrame:
    rows = fc.origin_forecast_rows(panel(spark, data_dir), folds, trend_n=5)
    return fc.weighted_variants(rows, population_by_year(spark, data_dir))


def backtest_rebased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the last value corrected by the ratio of old to new adult population."""
    folds = fo.DEFAULT_FOLDS
    pred = _variants(spark, data_dir, folds).withColumn("prediction", F.col("rebased"))
    return _fold_scores(spark, pred, folds)


def backtest_trend_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the rebased forecast times a weight chosen by recent trend and horizon."""
    folds = fo.DEFAULT_FOLDS
    pred = _variants(spark, data_dir, folds).withColumn("prediction", F.col("trend_weighted"))
    return _fold_scores(spark, pred, folds)


def long_predictions(pred: DataFrame, models: dict[str, str]) -> DataFrame:
    """One row per model and validation row, from one prediction column per model."""
    stacked = F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("prediction")) for m, c in models.items()])
    return pred.select("fold", "cfips", "first_day_of_month", "actual", F.inline(stacked))


def backtest_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of each variant's fold scores over folds 1 to 8; written as a table."""
    folds = fo.MONTHLY_FOLDS
    pred = _variants(spark, data_dir, folds)
    long = long_predictions(
        pred, {"last_value": "last_value", "rebased": "rebased", "trend_weighted": "trend_weighted"}
    )
    summary = score_summary(regression_scores(long, ["model", "fold"]), ["model"])
    path = output_path(spark, data_dir, "score_summary")
    sink_parquet(summary, path)
    return spark.read.parquet(path)


def series_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-value scores per county on fold 1, over rows with an actual and a prediction."""
    folds = [fo.DEFAULT_FOLDS[0]]
    pred = fc.origin_forecast_rows(panel(spark, data_dir), folds)
    rows = pred.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    return rows.groupBy("cfips").agg(*score_columns(with_missing=False))


def trend_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's trend ('up', 'down', 'mixed') in each fold from its last five training rows."""
    return fc.origin_states(panel(spark, data_dir), fo.DEFAULT_FOLDS, trend_n=5).select("fold", "cfips", "trend")


def _naive_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.origin_forecast_rows(panel(spark, data_dir), fo.MONTHLY_FOLDS)


def score_multiplier_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean SMAPE over folds 1 to 8 of the last value times each uniform multiplier 1.000 to 1.010."""
    return fc.score_multiplier_trials(_naive_monthly(spark, data_dir)).select(
        F.col("trial").cast("int").alias("trial"), "multiplier", "smape"
    )


def multiplier_search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best objective so far after each multiplier trial."""
    return fc.search_trace(score_multiplier_trials(spark, data_dir))


def tuned_multipliers(pred: DataFrame) -> DataFrame:
    return fc.tune_multipliers(pred).select(F.col("cfips"), F.col("multiplier"))


def tune_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the multiplier in 1.000..1.010 minimising mean SMAPE over folds 1 to 8.

    Written as a headed CSV table and returned as read back.
    """
    best = tuned_multipliers(_naive_monthly(spark, data_dir))
    path = output_path(spark, data_dir, "multipliers")
    sink_csv(best, path)
    return read_saved_csv(spark, path, MULTIPLIER_SCHEMA)


def backtest_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample scores of the last value times each county's tuned multiplier, folds 1 to 8."""
    folds = fo.MONTHLY_FOLDS
    pred = _stored(spark, _naive_monthly(spark, data_dir).drop("prediction"))
    pred = fc.multiplier_forecast(pred, tuned_multipliers(pred))
    return _fold_scores(spark, pred, folds)


def backtest_autoreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-lag autoregression per county and fold, iterated from the origin value to the validation months."""
    return fc.autoreg_from_origins(panel(spark, data_dir), fo.MONTHLY_FOLDS)


def backtest_autoreg_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoregression with three lags and a constant per county and fold, iterated to the validation months."""
    return fc.autoreg_lags_from_origins(panel(spark, data_dir), fo.MONTHLY_FOLDS)


def closed_form_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows of folds 1 to 8 with one prediction column per closed-form forecaster."""
    val = fc.origin_forecast_rows(panel(spark, data_dir), fo.MONTHLY_FOLDS, trend_n=5, autoreg=True)
    val = fc.weighted_variants(val, population_by_year(spark, data_dir))
    return val.withColumn("autoreg", fc.autoreg_prediction())


def score_multiplier_sets(spark: SparkSession, data_dir: str, trials: int = 50) -> DataFrame:
    """Mean SMAPE over folds 1 to 8 of candidate sets of multipliers, one per county in each set.

    In trial t a county's multiplier is 1 + 0.0002 * ((t * cfips) mod 51), from 1 to 1.01.  The best
    set is written as a headed CSV table.
    """
    multiplier = lambda t: 1 + 0.0002 * F.pmod(F.lit(t) * F.col("cfips"), F.lit(51))
    scores = _stored(spark, fc.score_multiplier_sets(_naive_monthly(spark, data_dir), [multiplier(t) for t in range(trials)]))
    best = scores.where("smape IS NOT NULL").orderBy("smape", "trial").first()
    if best:
        counties = panel(spark, data_dir).select("cfips").distinct()
        path = output_path(spark, data_dir, "best_multiplier_set")
        sink_csv(counties.withColumn("multiplier", multiplier(best["trial"])), path)
    return scores


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five closed-form forecasters scored side by side on the same rows of folds 1 to 8; written as a table."""
    val = _stored(spark, closed_form_rows(spark, data_dir))
    val = fc.multiplier_forecast(val, tuned_multipliers(val)).withColumnRenamed("prediction", "multiplier")
    long = long_predictions(
        val,
        {m: m for m in ["last_value", "rebased", "trend_weighted", "multiplier", "autoreg"]},
    )
    scores = regression_scores(long, ["model", "fold"]).select("model", *SCORE_COLUMNS)
    path = output_path(spark, data_dir, "forecaster_comparison")
    sink_parquet(scores, path)
    return spark.read.parquet(path)
