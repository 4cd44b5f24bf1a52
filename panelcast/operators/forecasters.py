"""Closed-form forecasters scored on expanding-window folds.

Per-fold, per-series quantities (last training value, recent trend, a one-lag regression) are
the state of the series at the fold's origin.  :func:`origin_forecast_rows` computes them with
running windows over each series and carries them to the fold's validation rows with a window
over ``(fold, keys)``; the panel is already hash-partitioned on the keys, so a backtest plans one
exchange for the panel and sorts within partitions, and no training row is copied per fold.
The ``fold_context`` family computes the same quantities on the rows of
:func:`panelcast.operators.folds.split_folds`, for callers that hold the long fold split.
Folds, trials and candidate multipliers are rows, never driver loops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import months_between_starts
from panelcast.functions.metrics import smape_term
from panelcast.operators.folds import add_months
from panelcast.operators.joins import value_of_year, yearly_arrays
from panelcast.operators.windows import month_lag_columns, trend_flags
from panelcast.spec import DEFAULT_SPEC, PanelSpec

# Weights of the trend-weighted forecast by trend class and horizon (months after the origin);
# every other horizon has weight 1.
TREND_WEIGHTS = {
    "up": {3: 1.010, 4: 1.015, 5: 1.015},
    "down": {3: 0.998, 4: 0.994, 5: 0.990},
    "mixed": {3: 1.010, 4: 1.010, 5: 1.010},
}


def fold_context(split: DataFrame, spec: PanelSpec = DEFAULT_SPEC, trend_n: int | None = None) -> DataFrame:
    """Adds ``last_value`` (the latest non-null training value of the fold and series) and, with
    ``trend_n``, the ``trend`` of its last ``trend_n`` training rows (nulls kept) to every split row."""
    t, y = F.col(spec.time), F.col(spec.target)
    is_train = F.col("role") == "train"
    w = Window.partitionBy("fold", *spec.keys)
    out = split.withColumn("last_value", F.max_by(y, F.when(is_train & y.isNotNull(), t)).over(w))
    if trend_n:
        out = trend_flags(out, ["fold", *spec.keys], spec.time, spec.target, trend_n, include=is_train)
    return out


def validation_rows(ctx: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return ctx.where(F.col("role") == "validation").withColumn("actual", F.col(spec.target))


def naive_forecast(split: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation rows predicted by the series' last training value."""
    return validation_rows(fold_context(split, spec), spec).withColumn("prediction", F.col("last_value"))


def population_lookup(pop: DataFrame, keys: Sequence[str] = ("cfips",)) -> DataFrame:
    """``(keys, year, adults)`` from a population table with ``first_day_of_year``."""
    return pop.select(*keys, F.year("first_day_of_year").alias("year"), F.col("adults"))


def rebase_factor(
    df: DataFrame,
    pop: DataFrame,
    origin: Column,
    spec: PanelSpec = DEFAULT_SPEC,
    lag_years: int = 2,
    name: str = "factor",
) -> DataFrame:
    """Adds ``pop[year(origin) - lag] / pop[year(time) - lag]``: old adults over new adults.

    The factor is 1 when both years are equal, population rows or not; otherwise a missing or
    zero population gives null.  ``pop`` is a :func:`population_lookup` table.  The yearly
    populations are joined on the series keys alone, so ``df`` keeps its partitioning.
    """
    keys = list(spec.keys)
    yearly = yearly_arrays(pop, keys, "year", ["adults"])
    out = df.withColumns(
        {"_yo": F.year(origin) - F.lit(lag_years), "_yt": F.year(spec.time) - F.lit(lag_years)}
    ).join(yearly, keys, "left")
    out = out.withColumns(
        {
            "_pop_o": value_of_year(F.col("_by_year"), F.col("_yo"))["adults"],
            "_pop_t": value_of_year(F.col("_by_year"), F.col("_yt"))["adults"],
        }
    ).drop("_by_year")
    valid = (F.col("_pop_o") > 0) & (F.col("_pop_t") > 0)
    factor = F.when(F.col("_yo") == F.col("_yt"), F.lit(1.0)).when(
        valid, F.col("_pop_o").cast("double") / F.col("_pop_t").cast("double")
    )
    return out.withColumn(name, factor).drop("_yo", "_yt", "_pop_o", "_pop_t")


def trend_weight(trend: Column | str = "trend", horizon: Column | str = "horizon") -> Column:
    """The weight of :data:`TREND_WEIGHTS` for a trend class and horizon; 1 elsewhere."""
    tr = F.col(trend) if isinstance(trend, str) else trend
    h = F.col(horizon) if isinstance(horizon, str) else horizon
    expr = None
    for cls, by_h in TREND_WEIGHTS.items():
        for hh, wgt in by_h.items():
            cond = (tr == cls) & (h == hh)
            expr = F.when(cond, F.lit(wgt)) if expr is None else expr.when(cond, F.lit(wgt))
    return expr.otherwise(F.lit(1.0))


def rebased_and_weighted(
    split: DataFrame, pop: DataFrame, spec: PanelSpec = DEFAULT_SPEC, trend_n: int = 5
) -> DataFrame:
    """Validation rows with ``last_value``, ``rebased`` and ``trend_weighted`` predictions.

    ``split`` must carry each fold's ``origin``.
    """
    return weighted_variants(validation_rows(fold_context(split, spec, trend_n=trend_n), spec), pop, spec)


def weighted_variants(rows: DataFrame, pop: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds the ``rebased`` and ``trend_weighted`` forecasts to validation rows that carry
    ``origin``, ``horizon``, ``last_value`` and ``trend``."""
    ctx = rebase_factor(rows, pop, F.col("origin"), spec)
    return ctx.withColumns(
        {
            "rebased": F.col("last_value") * F.col("factor"),
            "trend_weighted": F.col("last_value") * F.col("factor") * trend_weight("trend", "horizon"),
        }
    )


def multiplier_forecast(pred: DataFrame, multipliers: DataFrame, keys: Sequence[str] = ("cfips",), base: str = "last_value") -> DataFrame:
    """``base`` times each series' multiplier, joined on the keys; a series without one uses 1."""
    out = pred.join(multipliers.select(*keys, F.col("multiplier").alias("_m")), list(keys), "left")
    return out.withColumn("prediction", F.col(base) * F.coalesce(F.col("_m"), F.lit(1.0))).drop("_m")


def candidate_grid(lower: float = 1.0, upper: float = 1.01, steps: int = 10) -> list[tuple[int, float]]:
    """``steps + 1`` evenly spaced candidates ``(trial, multiplier)`` from ``lower`` to ``upper``."""
    return [(i, lower + (upper - lower) * i / steps) for i in range(steps + 1)]


def thousandths_grid(steps: int = 10) -> list[tuple[int, float]]:
    """Candidates ``(t, 1 + t/1000)`` for ``t = 0..steps``, each the double nearest its decimal value."""
    return [(i, (1000 + i) / 1000.0) for i in range(steps + 1)]


def _candidate_terms(grid: Sequence[tuple[int, float]]) -> list[Column]:
    """The SMAPE term of every candidate multiplier of the last value, one column each."""
    return [smape_term("actual", F.col("last_value") * F.lit(m)) for _, m in grid]


def score_multiplier_sets(pred: DataFrame, multipliers: Sequence[Column]) -> DataFrame:
    """``trial`` and ``smape``, the mean over folds of each fold's SMAPE, for every set of multipliers.

    Entry t of ``multipliers`` gives the multiplier of a row in trial t, which may differ by series.
    Every trial is a column of the same aggregation, so no row is copied per trial.
    """
    rows = pred.where(F.col("actual").isNotNull() & F.col("last_value").isNotNull())
    terms = [smape_term("actual", F.col("last_value") * m) for m in multipliers]
    per_fold = rows.groupBy("fold").agg(*(F.avg(x).alias(f"s{i}") for i, x in enumerate(terms)))
    means = per_fold.agg(F.array(*(100.0 * F.avg(f"s{i}") for i in range(len(terms)))).alias("smapes"))
    return means.select(F.posexplode("smapes").alias("trial", "smape"))


def score_multiplier_trials(pred: DataFrame, grid: Sequence[tuple[int, float]] | None = None) -> DataFrame:
    """Mean over folds of each fold's SMAPE for every uniform multiplier trial.

    ``pred`` holds scored rows with ``fold``, ``actual`` and ``last_value``; rows without a
    prediction do not count.  Every trial is a column of the same aggregation, so no row is
    copied per trial; the one result row is laid out as one row per trial.
    """
    grid = list(grid or thousandths_grid())
    rows = pred.where(F.col("actual").isNotNull() & F.col("last_value").isNotNull())
    terms = _candidate_terms(grid)
    per_fold = rows.groupBy("fold").agg(*[(F.lit(100.0) * F.avg(x)).alias(f"_s{i}") for i, x in enumerate(terms)])
    means = per_fold.agg(*[F.avg(f"_s{i}").alias(f"_m{i}") for i in range(len(grid))])
    trials = F.array(
        *[
            F.struct(F.lit(trial).alias("trial"), F.lit(m).alias("multiplier"), F.col(f"_m{i}").alias("smape"))
            for i, (trial, m) in enumerate(grid)
        ]
    )
    return means.select(F.inline(trials))


def search_trace(trial_scores: DataFrame) -> DataFrame:
    """The best objective found so far after each trial.  The input has one row per trial."""
    w = Window.orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trial_scores.select("trial", "smape", F.min("smape").over(w).alias("best_smape"))


def tune_multipliers(
    pred: DataFrame,
    keys: Sequence[str] = ("cfips",),
    grid: Sequence[tuple[int, float]] | None = None,
    decimals: int = 12,
) -> DataFrame:
    """Per series, the candidate multiplier of its last value minimising mean SMAPE over folds.

    The objective is a sum of independent per-series terms, each scored row weighted by
    ``1 / (folds * rows scored in its fold)``, so the per-series argmin over the grid is the
    best point of the whole grid.  Every candidate's loss is a column of one aggregation per
    series (no row is copied per candidate); losses are rounded to ``decimals`` places before
    the argmin and ties go to the smaller multiplier.  Only rows with an actual and a last
    value take part.
    """
    grid = list(grid or thousandths_grid())
    rows = pred.where(F.col("actual").isNotNull() & F.col("last_value").isNotNull())
    # One row per fold: bounded by the number of folds, so it is safe to broadcast.
    per_fold = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("_nf"))
    per_fold = per_fold.withColumn("_folds", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    rows = rows.join(F.broadcast(per_fold), "fold")
    weight = F.col("_nf") * F.col("_folds")
    losses = rows.groupBy(*keys).agg(*[F.sum(x / weight).alias(f"_l{i}") for i, x in enumerate(_candidate_terms(grid))])
    candidates = F.array(
        *[
            F.struct(F.round(F.col(f"_l{i}"), decimals).alias("loss"), F.lit(m).alias("multiplier"))
            for i, (_, m) in enumerate(grid)
        ]
    )
    return losses.select(*keys, F.array_min(candidates)["multiplier"].alias("multiplier"))


def autoreg_context(split: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds a one-lag least-squares autoregression ``y[t] = c + b * y[t-1]`` per fold and series.

    Pairs are consecutive calendar months of the training range with both values non-null.
    Adds ``ar_c``, ``ar_b`` (null unless there are two pairs with unequal ``y[t-1]``) and
    ``origin_value``, the value at the fold's origin month.
    """
    t, y = F.col(spec.time), F.col(spec.target)
    is_train = F.col("role") == "train"
    w_ord = Window.partitionBy("fold", *spec.keys).orderBy(spec.time)
    w = Window.partitionBy("fold", *spec.keys)
    prev_t, prev_y = F.lag(t, 1).over(w_ord), F.lag(y, 1).over(w_ord)
    out = split.withColumns(
        {
            "_x": F.when(is_train & (months_between_starts(t, prev_t) == 1) & y.isNotNull(), prev_y),
        }
    )
    x = F.col("_x")
    yy = F.when(x.isNotNull(), y)
    fit_ok = (F.count(x).over(w) >= 2) & (F.min(x).over(w) < F.max(x).over(w))
    out = out.withColumns(
        {
            "ar_b": F.when(fit_ok, F.regr_slope(yy, x).over(w)),
            "ar_c": F.when(fit_ok, F.regr_intercept(yy, x).over(w)),
            "origin_value": F.max(F.when(t == F.col("origin"), y)).over(w),
        }
    )
    return out.drop("_x")


def iterate_ar(start: Column, c: Column, b: Column, steps: Column) -> Column:
    """``v(h) = c + b * v(h - 1)`` iterated ``steps`` times from ``start``."""
    return F.aggregate(F.sequence(F.lit(1), steps), start, lambda acc, _: c + b * acc)


def autoreg_prediction() -> Column:
    """The one-lag forecast of a validation row carrying ``ar_b``, ``ar_c``, ``origin_value`` and
    ``horizon``: the fit iterated ``horizon`` times from the origin value; null without a fit."""
    ok = F.col("ar_b").isNotNull() & F.col("origin_value").isNotNull() & (F.col("horizon") >= 1)
    return F.when(ok, iterate_ar(F.col("origin_value"), F.col("ar_c"), F.col("ar_b"), F.col("horizon")))


def autoreg_forecast(split: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation rows predicted by iterating each fold's one-lag autoregression from the origin value."""
    ctx = validation_rows(autoreg_context(split, spec), spec)
    return ctx.withColumn("prediction", autoreg_prediction())


def _origin_state_rows(
    panel: DataFrame, folds: Sequence, spec: PanelSpec, trend_n: int | None, autoreg: bool = False
) -> DataFrame:
    """Panel rows from the folds' shared training start, each with its running state: the latest
    non-null value so far, the next row's time, with ``trend_n`` the trend of the ``trend_n``
    rows ending at it, and with ``autoreg`` the one-lag least-squares fit over the pairs of
    consecutive months seen so far (``ar_b``, ``ar_c``, null unless two pairs with unequal
    ``y[t-1]``) and the row's own value as ``_value``."""
    starts = {f.train_start for f in folds}
    if len(starts) != 1:
        raise ValueError("origin states need folds with one shared training start")
    start = starts.pop()
    keys = list(spec.keys)
    t, y = F.col(spec.time), F.col(spec.target)
    w = Window.partitionBy(*keys).orderBy(spec.time)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = panel.where(t >= F.lit(start))
    state = {
        "last_value": F.last(y, ignorenulls=True).over(running),
        "_next": F.lead(t, 1).over(w),
    }
    if trend_n:
        k = F.row_number().over(w)
        up, down = F.lit(True), F.lit(True)
        for i in range(trend_n - 1):
            newer = y if i == 0 else F.lag(y, i).over(w)
            step = newer - F.lag(y, i + 1).over(w)
            counted = k >= i + 2
            up = up & (~counted | F.coalesce(step > 0, F.lit(False)))
            down = down & (~counted | F.coalesce(step < 0, F.lit(False)))
        state["trend"] = F.when(up, F.lit("up")).when(down, F.lit("down")).otherwise(F.lit("mixed"))
    if autoreg:
        prev_t, prev_y = F.lag(t, 1).over(w), F.lag(y, 1).over(w)
        rows = rows.withColumn("_x", F.when((months_between_starts(t, prev_t) == 1) & y.isNotNull(), prev_y))
        x = F.col("_x")
        yy = F.when(x.isNotNull(), y)
        fit_ok = (F.count(x).over(running) >= 2) & (F.min(x).over(running) < F.max(x).over(running))
        state["ar_b"] = F.when(fit_ok, F.regr_slope(yy, x).over(running))
        state["ar_c"] = F.when(fit_ok, F.regr_intercept(yy, x).over(running))
        state["_value"] = y
    return rows.withColumns(state)


def _is_origin_row(t, origin) -> Column:
    """The row at ``t`` is the series' last row at or before ``origin``."""
    nxt = F.col("_next")
    return (t <= F.lit(origin)) & (nxt.isNull() | (nxt > F.lit(origin)))


def origin_states(
    panel: DataFrame, folds: Sequence, spec: PanelSpec = DEFAULT_SPEC, trend_n: int | None = None
) -> DataFrame:
    """Per fold and series, the state at the fold's origin: ``last_value`` (the latest non-null
    training value) and, with ``trend_n``, the ``trend`` of the last ``trend_n`` training rows
    (nulls kept, as in :func:`panelcast.operators.windows.trend_flags`).

    One running window per series computes the state of every row; a row is the origin row of
    each fold whose origin falls between the row and the series' next row.  No training row is
    copied per fold.  All folds must share their training start.  One row per (fold, series)
    that has a training row.
    """
    keys = list(spec.keys)
    t = F.col(spec.time)
    rows = _origin_state_rows(panel, folds, spec, trend_n)
    fold_array = F.array(
        *[
            F.struct(F.lit(f.fold).alias("fold"), F.lit(f.origin).alias("origin"), _is_origin_row(t, f.origin).alias("_keep"))
            for f in folds
        ]
    )
    out = rows.select("*", F.inline(F.filter(fold_array, lambda f: f["_keep"])))
    return out.select("fold", *keys, "origin", "last_value", *(["trend"] if trend_n else []))


def origin_forecast_rows(
    panel: DataFrame,
    folds: Sequence,
    spec: PanelSpec = DEFAULT_SPEC,
    trend_n: int | None = None,
    autoreg: bool = False,
) -> DataFrame:
    """Validation rows of every fold with ``fold``, ``origin``, ``horizon``, ``actual``, the
    series' origin state (``last_value``, and ``trend`` with ``trend_n``) and the last-value
    forecast as ``prediction``.

    Equal to :func:`naive_forecast` on the fold split, without copying training rows per fold:
    one generator emits each row once per fold in which it is the origin row or a validation
    row, and a running window over (fold, series) carries the origin state forward to that
    fold's validation rows.  The window needs only the series partitioning the panel already
    has, so after the panel's own exchange nothing is shuffled and nothing is joined.  With
    ``autoreg`` the rows also carry the fold's one-lag fit (``ar_b``, ``ar_c``) and
    ``origin_value``, the value in the origin month itself (null when that month is missing).
    """
    keys = list(spec.keys)
    t = F.col(spec.time)
    rows = _origin_state_rows(panel, folds, spec, trend_n, autoreg)
    fold_array = F.array(
        *[
            F.struct(
                F.lit(f.fold).alias("fold"),
                F.lit(f.origin).alias("origin"),
                _is_origin_row(t, f.origin).alias("_is_origin"),
                t.between(F.lit(f.val_start), F.lit(f.val_end)).alias("_is_val"),
            )
            for f in folds
        ]
    )
    roles = rows.select("*", F.inline(F.filter(fold_array, lambda f: f["_is_origin"] | f["_is_val"])))
    carried = Window.partitionBy("fold", *keys).orderBy(spec.time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    origin = F.col("_is_origin")
    state = {"last_value": F.last(F.when(origin, F.col("last_value")), ignorenulls=True).over(carried)}
    if trend_n:
        # A series without training rows has no steps, and no steps count as rising.
        state["trend"] = F.coalesce(F.last(F.when(origin, F.col("trend")), ignorenulls=True).over(carried), F.lit("up"))
    if autoreg:
        for c in ("ar_b", "ar_c"):
            state[c] = F.last(F.when(origin, F.col(c)), ignorenulls=True).over(carried)
        at_origin = origin & (t == F.col("origin"))
        state["origin_value"] = F.last(F.when(at_origin, F.col("_value")), ignorenulls=True).over(carried)
    out = roles.withColumns(state).where(F.col("_is_val")).drop("_is_origin", "_is_val", "_next", "_x", "_value")
    return out.withColumns(
        {
            "horizon": months_between_starts(t, F.col("origin")).cast("int"),
            "actual": F.col(spec.target),
            "prediction": F.col("last_value"),
        }
    )


def least_squares_moments(y: Column, xs: Sequence[Column], over) -> dict[str, Column]:
    """Means and covariances over a window of ``y`` and ``xs``, from which :func:`solve_least_squares` fits.

    Rows with a null among these values must be null in all of them.
    """
    moments = {"_n": F.count(y).over(over), "_mean": F.avg(y).over(over)}
    for i, x in enumerate(xs):
        moments |= {f"_mean{i}": F.avg(x).over(over), f"_right{i}": F.covar_pop(x, y).over(over)}
        moments |= {f"_cov{i}_{j}": F.covar_pop(x, xs[j]).over(over) for j in range(i + 1)}
    return moments


def solve_least_squares(df: DataFrame, n_columns: int) -> DataFrame:
    """Adds the constant ``b0`` and the coefficients ``b1`` and on; null unless they are unique.

    The covariance matrix is taken apart as L D L' and solved by substitution.  Every entry is a column
    of its own, so that later ones refer to it instead of repeating its formula.
    """
    c, size = F.col, range(n_columns)
    total = lambda terms: sum(terms, F.lit(0.0))
    for i in size:
        for j in range(i):
            known = total(c(f"_low{i}_{k}") * c(f"_low{j}_{k}") * c(f"_d{k}") for k in range(j))
            df = df.withColumn(f"_low{i}_{j}", (c(f"_cov{i}_{j}") - known) / c(f"_d{j}"))
        rest = c(f"_cov{i}_{i}") - total(c(f"_low{i}_{k}") * c(f"_low{i}_{k}") * c(f"_d{k}") for k in range(i))
        df = df.withColumn("_rest", rest).withColumns({
            # What the other columns leave of this one; rounding alone can leave a trace.
            f"_d{i}": F.when(c("_rest") > 1e-12 * c(f"_cov{i}_{i}"), c("_rest")),
            f"_z{i}": c(f"_right{i}") - total(c(f"_low{i}_{k}") * c(f"_z{k}") for k in range(i)),
        })
    for i in reversed(size):
        solved = total(c(f"_low{k}_{i}") * c(f"b{k + 1}") for k in range(i + 1, n_columns))
        df = df.withColumn(f"b{i + 1}", F.when(c("_n") > n_columns, c(f"_z{i}") / c(f"_d{i}") - solved))
    df = df.withColumn("b0", c("_mean") - total(c(f"b{i + 1}") * c(f"_mean{i}") for i in size))
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def autoreg_lags_from_origins(
    panel: DataFrame, folds: Sequence, lags: int = 3, spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Forecasts of an autoregression with ``lags`` lags and a constant for every validation month of every fold.

    Each series is fitted by least squares to the months up to a fold's origin whose own value and those
    of the ``lags`` calendar months before are known.  One running window holds the fits of all folds.
    Forecasts are iterated from the last ``lags`` values; a series that lacks one of them, or whose
    coefficients are not unique, has no rows in that fold.
    """
    if len({f.train_start for f in folds}) != 1:
        raise ValueError("running fits need folds with one shared training start")
    t, y = F.col(spec.time), F.col(spec.target)
    earlier = month_lag_columns([spec.target], range(1, lags + 1), spec)
    rows = panel.where(t >= F.lit(folds[0].train_start)).select(*spec.keys, spec.time, y.cast("double").alias(spec.target))
    rows = rows.withColumns(earlier)
    known = F.lit(True)
    for c in (spec.target, *earlier):
        known &= F.col(c).isNotNull()
    running = Window.partitionBy(*spec.keys).orderBy(spec.time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns(least_squares_moments(F.when(known, y), [F.when(known, F.col(c)) for c in earlier], running))
    origins = F.array(*(F.struct(F.lit(f.fold).alias("fold"), F.lit(f.origin).alias("origin")) for f in folds))
    own = F.filter(origins, lambda o: o["origin"] == t)
    fits = solve_least_squares(rows.select("*", F.inline(own)), lags)
    # Each forecast is a column of its own, so that later ones refer to it instead of repeating its formula.
    recent = [F.col(spec.target), *(F.col(c) for c in list(earlier)[: lags - 1])]
    for h in range(1, max(f.gap + f.length for f in folds) + 1):
        value = sum((F.col(f"b{k + 1}") * recent[k] for k in range(lags)), F.col("b0"))
        fits = fits.withColumn(f"ahead{h}", value)
        recent = [F.col(f"ahead{h}"), *recent[:-1]]
    months = F.array(*(
        F.struct(
            F.lit(f.fold).alias("of"), F.lit(add_months(f.origin, h)).alias("month"), F.lit(h).alias("horizon"),
            F.col(f"ahead{h}").alias("prediction"),
        )
        for f in folds for h in range(f.gap + 1, f.gap + f.length + 1)
    ))
    # Rows are dropped inside the array: a filter on the forecast would be moved below the fit, with every
    # formula above written out in full.
    found = F.filter(months, lambda m: (m["of"] == F.col("fold")) & m["prediction"].isNotNull())
    return fits.select("fold", *spec.keys, F.inline(found)).select(
        "fold", *spec.keys, F.col("month").alias(spec.time), "horizon", "prediction"
    )


def autoreg_from_origins(panel: DataFrame, folds: Sequence, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The one-lag autoregression's ``prediction`` for every validation month of every fold.

    Each series' row in a fold's origin month carries the fit so far and the value to iterate from,
    so a month is forecast whether or not the panel has a row for it.  Series without a value in
    the origin month, or without a fit, give no rows.
    """
    months = F.array(
        *[
            F.struct(
                F.lit(f.fold).alias("fold"),
                F.lit(f.origin).alias("origin"),
                F.lit(add_months(f.origin, h)).alias("_month"),
                F.lit(h).alias("horizon"),
            )
            for f in folds
            for h in range(f.gap + 1, f.gap + f.length + 1)
        ]
    )
    rows = _origin_state_rows(panel, folds, spec, None, autoreg=True).withColumnRenamed("_value", "origin_value")
    own = F.filter(months, lambda m: m["origin"] == F.col(spec.time))
    out = rows.select(*spec.keys, "ar_b", "ar_c", "origin_value", F.inline(own))
    out = out.withColumn("prediction", autoreg_prediction()).where(F.col("prediction").isNotNull())
    return out.select("fold", *spec.keys, F.col("_month").alias(spec.time), "horizon", "prediction")
