"""Forecast scores: MSE, MAE and SMAPE pooled over groups, and their summaries across folds.

Only complete (actual, prediction) pairs are scored; a missing prediction is counted in
``n_missing`` and never as zero error.  Every score is an algebraic aggregate, combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.metrics import abs_error, smape_term, squared_error

METRICS = ["mean_squared_error", "mean_absolute_error", "smape"]


def score_columns(actual: str = "actual", prediction: str = "prediction", with_missing: bool = True):
    p = F.col(prediction)
    has = p.isNotNull()
    cols = [F.count(p).alias("n")]
    if with_missing:
        cols.append((F.count(F.lit(1)) - F.count(p)).alias("n_missing"))
    cols += [
        F.avg(F.when(has, squared_error(actual, prediction))).alias("mean_squared_error"),
        F.avg(F.when(has, abs_error(actual, prediction))).alias("mean_absolute_error"),
        (F.lit(100.0) * F.avg(F.when(has, smape_term(actual, prediction)))).alias("smape"),
    ]
    return cols


def regression_scores(
    pred: DataFrame, by: Sequence[str] = ("fold",), actual: str = "actual", prediction: str = "prediction"
) -> DataFrame:
    """``n``, ``n_missing``, MSE, MAE and SMAPE per group over rows with a non-null actual.

    SMAPE is ``100 * mean(2|p - a| / (|a| + |p|))``, a 0/0 term counting as 0.  Metrics are null
    when a group has no predicted row.
    """
    scored = pred.where(F.col(actual).isNotNull())
    return scored.groupBy(*by).agg(*score_columns(actual, prediction))


def best_model(
    pred: DataFrame, models: Sequence[str], keys: Sequence[str] = ("cfips",), actual: str = "actual", decimals: int = 12
) -> DataFrame:
    """The model of each series with the least mean error term of SMAPE, and every model's score.

    ``pred`` has one prediction column per model.  Only rows that every model predicts are scored, so
    all are judged alike.  Scores are rounded to ``decimals`` places; of equal ones the first model in
    ``models`` wins.  Series without such a row are left out.
    """
    complete = F.col(actual).isNotNull()
    for m in models:
        complete &= F.col(m).isNotNull()
    scores = pred.where(complete).groupBy(*keys).agg(
        *(F.round(F.avg(smape_term(actual, m)), decimals).alias(f"{m}_score") for m in models)
    )
    ranked = F.array(*(
        F.struct(F.col(f"{m}_score").alias("score"), F.lit(i).alias("place"), F.lit(m).alias("model"))
        for i, m in enumerate(models)
    ))
    return scores.withColumn("model", F.array_min(ranked)["model"])


def complete_folds(scores: DataFrame, folds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds a zero-count row for every fold without scored rows.

    ``folds_df`` has one row per fold, or per fold and value of the columns ``by``.
    """
    out = folds_df.select("fold", *by).join(scores, ["fold", *by], "left")
    return out.withColumns({"n": F.coalesce("n", F.lit(0)), "n_missing": F.coalesce("n_missing", F.lit(0))})


def score_summary(
    scores: DataFrame, by: Sequence[str] = ("model",), metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Unweighted mean and sample std of each metric across folds; std is 0 for a single fold.

    Folds with no predicted row are skipped; ``folds`` counts those used.
    """
    used = scores.where(F.col("n") > 0)
    long = used.unpivot(list(by) + ["fold"], list(metrics), "metric", "value")
    return long.groupBy(*by, "metric").agg(
        F.avg("value").alias("mean"),
        F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std"),
        F.count(F.lit(1)).cast("int").alias("folds"),
    )
