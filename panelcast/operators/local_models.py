"""Per-series models fitted in one grouped job.

Spark shuffles the panel on the series keys once and gathers each series (with every fold of it) in
one row; numpy kernels get these rows through Arrow, thousands at a time.  The kernels are registered
by name, so a job picks its model from configuration.  Every fold's training values are a prefix of
the series.

ARIMA(1,1,1) and ARIMA(1,1,2) are fitted by exact Gaussian maximum likelihood: the differenced series
is an ARMA process, whose exact one-step innovations and their variances follow a closed recursion
(Brockwell and Davis, 1991, section 5.3).  The scale is concentrated out, and the likelihood is
maximised over the stationary and invertible region by a coarse grid and a climb from each of its
highest peaks, all vectorised over series, folds, grid points and peaks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from panelcast.spec import DEFAULT_SPEC, PanelSpec

# The kernels run in Python workers; shipping this module by value with each task means the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ARIMA_VALUES = 10
_BOUND = 0.9999
# Numbers that one step of a likelihood handles at once, so that they stay in a core's cache.
_AT_ONCE = 12_000


def _innovations(z, phi: np.ndarray, thetas: Sequence[np.ndarray]):
    """Runs through the values of ARMA(1,1) or ARMA(1,2) processes, all shapes broadcast together.

    After each value gives the sum of squared one-step errors over their variances, the product of those
    variances, the forecast of the next value, and what the last error adds to the forecast after that.
    The variances depend on the parameters only (Brockwell and Davis, 1991, 5.3.9, with unit noise).
    The next step overwrites these arrays, so that all steps work in the same few.
    """
    t1, t2 = thetas[0], thetas[1] if len(thetas) > 1 else None
    own, gain = 1.0 + t1 * t1, t1
    if t2 is not None:
        own, gain, next_gain, known = own + t2 * t2, t1 + t2 * (phi + t1), t1 + t1 * t2, 0.0
    f = (own + 2.0 * phi * gain) / (1.0 - phi * phi)
    squares = t1 * t1
    # Variances fall from the first towards 1, so their product cannot overflow.
    det = np.ones(np.shape(f))
    shape = np.broadcast_shapes(np.shape(z)[1:], det.shape)
    ssq, ahead, later, error, scaled = (np.zeros(shape) for _ in range(5))
    for x in z:
        np.subtract(x, ahead, out=error)
        np.divide(error, f, out=scaled)
        error *= scaled
        ssq += error
        det *= f
        np.multiply(phi, x, out=ahead)
        if t2 is None:
            scaled *= gain
            ahead += scaled
            np.divide(squares, f, out=f)
            np.subtract(own, f, out=f)
        else:
            ahead += np.multiply(gain, scaled, out=error)
            ahead += later
            np.multiply(t2, scaled, out=later)
            share = gain / f
            f, known = own - known - share * gain, t2 * t2 / f
            gain = next_gain - share * t2
        yield ssq, det, ahead, later


def _concentrated(ssq: np.ndarray, det: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``n`` values from their scaled squared errors and the product of their variances."""
    sigma2 = ssq / n
    with np.errstate(divide="ignore", invalid="ignore"):
        ll = -0.5 * n * (np.log(2.0 * np.pi * sigma2) + 1.0) - 0.5 * np.log(det)
    return np.where((sigma2 > 1e-300) & np.isfinite(ll), ll, -np.inf)


def _loglik(z: np.ndarray, ends: np.ndarray, phi: np.ndarray, thetas: Sequence[np.ndarray]) -> np.ndarray:
    """Log-likelihoods of the first ``ends[i]`` values of column i of ``z``; parameters and result are ``(points, columns)``."""
    ssq, det = np.ones(phi.shape), np.ones(phi.shape)
    stops = {int(e): np.flatnonzero(ends == e) for e in np.unique(ends)}
    for t, (s, d, _, _) in enumerate(_innovations(z[: ends.max()], phi, thetas), 1):
        if t in stops:
            ssq[:, stops[t]], det[:, stops[t]] = s[:, stops[t]], d[:, stops[t]]
    return _concentrated(ssq, det, ends)


# A peak of the coarse grid is climbed if its log-likelihood is at most this much below the highest.
_BEHIND = 3.0
# Coarse grids are even in the inverse hyperbolic tangent of the parameters: they get denser towards the
# bounds, where the likelihood can have a second peak and forecasts depend on the parameters most.
_AXES = {1: (np.linspace(-4.9, 4.9, 41),) * 2, 2: (np.linspace(-4.5, 4.5, 19), np.linspace(-3.0, 3.0, 19), np.linspace(-3.0, 3.0, 13))}
# Climbing rounds for every peak, and further ones for those that are still close to the highest.
_ROUNDS = {1: (4, 6), 2: (5, 11)}
_CLOSE = 0.5


def _parameters(at: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """``phi`` and the thetas at places on the grid's axes (last dimension of ``at``): every place is stationary and invertible."""
    # Each parameter's values lie side by side in memory, which makes every step over them faster.
    phi, *r = np.ascontiguousarray(np.moveaxis(np.tanh(at), -1, 0))
    return phi, r if len(r) == 1 else [r[0] * (1.0 + r[1]), r[1]]


def _grid_peaks(z: np.ndarray, series: np.ndarray, ends: np.ndarray, q: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest grid points that no neighbour exceeds, at most ``most`` for each fit: their fits and places."""
    axes = _AXES[q]
    places = np.stack([a.ravel() for a in np.meshgrid(*axes, indexing="ij")], axis=-1)
    phi, thetas = _parameters(places)
    # All series share the variances of a grid point, so that a cache has room for more of them than of climbers.
    shape, width = tuple(map(len, axes)), max(1, 2 * _AT_ONCE // len(places))
    fits, found = [], []
    for first in range(0, z.shape[1], width):
        own = np.flatnonzero((series >= first) & (series < first + width))
        if not own.size:
            continue
        # The likelihood falls as the squared errors times the n-th root of the variances' product rise.
        error = np.empty((len(own), len(places)))
        values = z[: ends[own].max(), first : first + width, None]
        for t, (ssq, det, _, _) in enumerate(_innovations(values, phi, thetas), 1):
            now = np.flatnonzero(ends[own] == t)
            if now.size:
                error[now] = ssq[series[own[now]] - first] * det ** (1.0 / t)
        least = error.reshape(-1, *shape)
        for axis in range(1, least.ndim):
            one, around = np.moveaxis(least, axis, 0), least.copy()
            near = np.moveaxis(around, axis, 0)
            np.minimum(near[1:], one[:-1], out=near[1:])
            np.minimum(near[:-1], one[1:], out=near[:-1])
            least = around
        bound = error.min(axis=1) * np.exp(2.0 * _BEHIND / ends[own])
        fit, place = np.nonzero((error <= least.reshape(error.shape)) & (error <= bound[:, None]) & (error > 1e-300))
        order = np.lexsort((error[fit, place], fit))
        fit, place = fit[order], place[order]
        top = np.arange(len(fit)) - np.searchsorted(fit, fit) < most
        fits.append(own[fit[top]])
        found.append(places[place[top]])
    if not fits:
        return np.empty(0, dtype=int), np.empty((0, q + 1))
    return np.concatenate(fits), np.concatenate(found)


def _stencil(d: int) -> np.ndarray:
    """Offsets of a point, its neighbours up and down each axis, and one more for each pair of axes."""
    one = np.eye(d)
    return np.array([np.zeros(d), *one, *-one, *(one[i] + one[j] for i in range(d) for j in range(i))])


def _towards_peak(ll: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The way to the peak, in steps, from the values at each point and its neighbours.

    It is the peak of the parabola through them, at most two steps away, or the highest of them where
    the parabola has none.
    """
    d = around.shape[1]
    up, down = ll[1 : d + 1], ll[d + 1 : 2 * d + 1]
    slope, curve = (up - down) / 2, np.empty((ll.shape[1], d, d))
    pairs = iter(ll[2 * d + 1 :])
    for i in range(d):
        curve[:, i, i] = up[i] + down[i] - 2 * ll[0]
        for j in range(i):
            curve[:, i, j] = curve[:, j, i] = next(pairs) - up[i] - up[j] + ll[0]
    minors = [-curve[:, 0, 0], curve[:, 0, 0] * curve[:, 1, 1] - curve[:, 0, 1] ** 2]
    if d == 3:
        minors.append(-np.linalg.det(np.where(np.isfinite(curve), curve, 0.0)))
    curved = np.isfinite(ll).all(axis=0) & np.all([m > 1e-14 for m in minors], axis=0)
    way = around[ll.argmax(axis=0)]
    way[curved] = -np.linalg.solve(curve[curved], slope.T[curved][..., None])[..., 0]
    return way / np.maximum(1.0, np.abs(way).max(axis=1) / 2)[:, None]


def fit_arma(z: np.ndarray, series: np.ndarray, ends: np.ndarray, q: int, most: int = 12) -> np.ndarray:
    """Maximum-likelihood ARMA(1,q) without constant, q 1 or 2, of many series at once.

    Fit i is of the first ``ends[i]`` values in column ``series[i]`` of ``z``.  Climbs from the highest peaks
    of a coarse grid and takes the highest top.  Returns a row per fit: phi, the thetas and the
    log-likelihood (-inf if the fit failed, for example for a constant series).
    """
    out = np.full((len(ends), q + 2), -np.inf)
    out[:, :-1] = 0.0
    fit, at = _grid_peaks(z, series, ends, q, most)
    top, best, step = at.copy(), np.full(len(fit), -np.inf), np.tile([(a[1] - a[0]) / 2 for a in _AXES[q]], (len(fit), 1))
    highest, going = np.full(len(ends), -np.inf), np.arange(len(fit))
    for rounds in _ROUNDS[q]:
        for part in np.array_split(going, len(going) // (_AT_ONCE // 10) + 1):
            own = fit[part]
            _climb(z[:, series[own]], ends[own], (at, top, best, step), part, rounds)
        np.maximum.at(highest, fit, best)
        going = np.flatnonzero(best >= highest[fit] - _CLOSE)
    won = np.flatnonzero((best == highest[fit]) & np.isfinite(best))
    phi, thetas = _parameters(top[won])
    out[fit[won]] = np.column_stack([phi, *thetas, best[won]])
    return out


def _climb(z: np.ndarray, ends: np.ndarray, state: tuple, part: np.ndarray, rounds: int) -> None:
    """Moves the climbers numbered ``part`` uphill: ``state`` holds everyone's place, highest point, its height and step."""
    at, top, best, step = (a[part] for a in state)
    around, edge, rows = _stencil(at.shape[1]), np.arctanh(_BOUND), np.arange(len(part))
    for _ in range(rounds if len(part) else 0):
        near = np.clip(at + step * around[:, None], -edge, edge)
        ll = _loglik(z, ends, *_parameters(near))
        highest = ll.argmax(axis=0)
        better = ll[highest, rows] > best
        top[better], best[better] = near[highest, rows][better], ll[highest, rows][better]
        with np.errstate(invalid="ignore", over="ignore"):
            way = _towards_peak(ll, around)
        # A jump that led down goes back to the highest point so far.
        at = np.clip(np.where(better[:, None], at + step * way, top), -edge, edge)
        step = np.where((better & (np.abs(way).max(axis=1) > 1))[:, None], step, step * 0.4)
    for whole, own in zip(state, (at, top, best, step)):
        whole[part] = own


def arma_forecasts(z: np.ndarray, ends: np.ndarray, phi: np.ndarray, thetas: Sequence[np.ndarray], steps: int) -> np.ndarray:
    """Best linear forecasts of the ``steps`` values after the first ``ends[i]`` of each column i of ``z``, one row per column."""
    out = np.zeros((len(ends), steps))
    for t, (_, _, ahead, later) in enumerate(_innovations(z[: ends.max(initial=0)], phi, thetas), 1):
        now = ends == t
        if now.any():
            out[now, 0] = ahead[now]
            if steps > 1:
                out[now, 1] = (phi * ahead + later)[now]
    for h in range(2, steps):
        out[:, h] = phi * out[:, h - 1]
    return out


def arima_forecasts(values: np.ndarray, series: np.ndarray, counts: np.ndarray, steps: int, q: int) -> tuple[np.ndarray, np.ndarray]:
    """ARIMA(1,1,q) without constant of many series at once: forecasts, one row per fit, and whether it was fitted.

    Fit i sees the first ``counts[i]`` values in column ``series[i]``.  One of fewer than ten values, or
    that fails, is forecast by its last value (NaN without any).
    """
    last = np.where(counts > 0, values[np.maximum(counts - 1, 0), series], np.nan)
    out, fitted = np.repeat(last[:, None], steps, axis=1), np.zeros(len(counts), dtype=bool)
    long = np.flatnonzero(counts >= MIN_ARIMA_VALUES)
    if long.size:
        z = np.diff(values, axis=0)
        phi, *thetas, ll = fit_arma(z, series[long], counts[long] - 1, q).T
        ahead = arma_forecasts(z[:, series[long]], counts[long] - 1, phi, thetas, steps)
        good = np.isfinite(ll) & np.isfinite(ahead).all(axis=1)
        fitted[long[good]] = True
        out[long[good]] += np.cumsum(ahead[good], axis=1)
    return out, fitted


def _arma1q_run(z: np.ndarray, phi, thetas, ends, steps: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ``(len(ends), G)`` of each prefix ``z[:e]`` at G points, and its forecasts of the next ``steps`` values.

    ``phi`` and each theta have shape ``(len(ends), G)``, or ``(1, G)`` for points shared by all prefixes.
    """
    shape = len(ends), phi.shape[1]
    phi, *thetas = (np.broadcast_to(a, shape).ravel() for a in (phi, *thetas))
    until = np.repeat(np.asarray(ends, dtype=int), shape[1])
    values = np.broadcast_to(np.asarray(z, dtype=float)[:, None], (len(z), until.size))
    ll = _loglik(values, until, phi[None], [t[None] for t in thetas])
    ahead = arma_forecasts(values, until, phi, thetas, steps) if steps else np.empty((until.size, 0))
    return ll.reshape(shape), ahead.reshape(*shape, steps)


def _arma11_loglik(z: np.ndarray, phi: np.ndarray, theta: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concentrated exact log-likelihood of ARMA(1,1) for the prefixes ``z[:e]`` of each ``e`` in ``ends``."""
    return _arma1q_run(z, phi, [theta], ends)[0]


def _admissible_1q(phi, thetas, bound: float = _BOUND) -> np.ndarray:
    """Stationary AR part and invertible MA part (q = 1 or 2), with a margin."""
    ok = np.abs(phi) < bound
    if len(thetas) == 1:
        return ok & (np.abs(thetas[0]) < bound)
    t1, t2 = thetas
    return ok & (np.abs(t2) < bound) & (t1 + t2 > -bound) & (t2 - t1 > -bound)


def fit_arma1q(z: np.ndarray, ends: Sequence[int], q: int = 2) -> np.ndarray:
    """:func:`fit_arma` on prefixes of one series."""
    ends = np.asarray(ends, dtype=int)
    return fit_arma(np.asarray(z, dtype=float)[:, None], np.zeros(len(ends), dtype=int), ends, q)


def fit_arma11(z: np.ndarray, ends: Sequence[int]) -> np.ndarray:
    """Maximum-likelihood ``(phi, theta)`` and log-likelihood of ARMA(1,1) for each prefix length."""
    return fit_arma1q(z, ends, 1)


def arma1q_forecast(z: np.ndarray, phi: float, thetas: Sequence[float], steps: int) -> np.ndarray:
    """Best linear forecasts of the next ``steps`` values of an ARMA(1,q) after observing ``z``."""
    return _arma1q_run(z, np.array([[phi]]), [np.array([[t]]) for t in thetas], [len(z)], steps)[1][0, 0]


def arma11_forecast(z: np.ndarray, phi: float, theta: float, steps: int) -> np.ndarray:
    """Forecasts of the next ``steps`` values of an ARMA(1,1) after observing ``z``."""
    return arma1q_forecast(z, phi, [theta], steps)


def _arima(series: np.ndarray, prefixes: Sequence[int], steps: Sequence[np.ndarray], q: int) -> list[tuple[np.ndarray, str]]:
    counts, steps = np.asarray(prefixes, dtype=int), [np.asarray(h, dtype=int) for h in steps]
    values = np.asarray(series, dtype=float).reshape(-1, 1) if len(series) else np.full((1, 1), np.nan)
    farthest = max([1, *(int(h.max()) for h in steps if h.size)])
    ahead, fitted = arima_forecasts(values, np.zeros(len(counts), dtype=int), counts, farthest, q)
    out = []
    for i, (n, h) in enumerate(zip(counts, steps)):
        if fitted[i] and h.size and h.min() >= 1:
            out.append((ahead[i, h - 1], "arima"))
        else:
            out.append((np.full(h.size, values[n - 1, 0] if n else np.nan), "last_value" if n else "no_data"))
    return out


def arima111(series: np.ndarray, prefixes: Sequence[int], steps: Sequence[np.ndarray]) -> list[tuple[np.ndarray, str]]:
    """ARIMA(1,1,1) without constant on each prefix of ``series``; forecasts at the given steps ahead.

    A prefix with fewer than ten values, or whose fit fails, is forecast by its last value.
    """
    return _arima(series, prefixes, steps, 1)


def arima112(series: np.ndarray, prefixes: Sequence[int], steps: Sequence[np.ndarray]) -> list[tuple[np.ndarray, str]]:
    """As :func:`arima111` with two moving-average terms."""
    return _arima(series, prefixes, steps, 2)


def last_value_kernel(series, prefixes, steps):
    return [
        (np.full(len(h), series[n - 1] if n > 0 else np.nan, dtype=float), "last_value" if n > 0 else "no_data")
        for n, h in zip(prefixes, steps)
    ]


def autoreg1_kernel(series, prefixes, steps):
    """One-lag least squares with a constant over consecutive values of each prefix, iterated forward."""
    out = []
    for n, h in zip(prefixes, steps):
        h = np.asarray(h, dtype=int)
        x, y = series[: max(n - 1, 0)], series[1:n]
        if x.size < 2 or np.ptp(x) == 0 or h.size == 0 or h.min() < 1:
            out.append((np.full(h.size, np.nan), "no_fit"))
            continue
        b, c = np.polyfit(x, y, 1)
        v, preds = series[n - 1], []
        for _ in range(int(h.max())):
            v = c + b * v
            preds.append(v)
        out.append((np.asarray(preds)[h - 1], "autoreg"))
    return out


KERNELS: dict[str, Callable] = {
    "arima": arima111,
    "arima112": arima112,
    "last_value": last_value_kernel,
    "autoreg": autoreg1_kernel,
}

# Kernels that fit many series in one call, by their number of moving-average terms.
MA_TERMS = {arima111: 1, arima112: 2}

OUTPUT_SCHEMA = "model string, fold int, {keys}, _t int, horizon int, actual double, prediction double, status string"


def _month_index(col) -> F.Column:
    """Months since year 0 of a month-start date, so the grouped job handles plain integers."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def _month_start(index: F.Column) -> F.Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def grouped_forecast(
    obs: DataFrame,
    targets: DataFrame,
    model: str | Callable = "arima",
    spec: PanelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fits a per-series model for every (series, origin) and predicts the target rows, as one grouped job.

    ``obs`` holds observations ``(keys, time, target)``.  ``targets`` holds the rows to predict:
    ``fold``, the keys, ``time``, ``origin`` (last month the model may see), ``horizon`` (months
    after the origin) and optionally ``actual``.  For each origin the model sees the series'
    non-null values up to the origin, in time order.  ``model`` is a registered kernel name or a
    callable ``(series, prefix_lengths, steps) -> [(predictions, status)]``.
    """
    kernel = KERNELS[model] if isinstance(model, str) else model
    return grouped_forecasts(obs, targets, {"": kernel}, spec).drop("model")


def grouped_forecasts(
    obs: DataFrame, targets: DataFrame, kernels: dict[str, Callable], spec: PanelSpec = DEFAULT_SPEC
) -> DataFrame:
    """As :func:`grouped_forecast` for several kernels in one job; ``model`` names the kernel of each row.

    A gathered row is one series: its observations (one per month) and its target rows, so its size is
    bounded by the calendar, never by the number of series.  Months travel to Python as integers, and
    the kernels of :data:`MA_TERMS` fit all series of a batch together.
    """
    keys = list(spec.keys)
    t, y = spec.time, spec.target
    if "actual" not in targets.columns:
        targets = targets.withColumn("actual", F.lit(None).cast("double"))
    o = obs.select(
        *keys,
        _month_index(t).alias("_t"),
        F.col(y).cast("double").alias("_y"),
        F.lit(None).cast("int").alias("fold"),
        F.lit(None).cast("int").alias("_o"),
        F.lit(None).cast("int").alias("horizon"),
        F.lit(None).cast("double").alias("actual"),
    ).where(F.col("_y").isNotNull())
    tg = targets.select(
        *keys,
        _month_index(t).alias("_t"),
        F.lit(None).cast("double").alias("_y"),
        F.col("fold").cast("int"),
        _month_index("origin").alias("_o"),
        F.col("horizon").cast("int"),
        F.col("actual").cast("double"),
    )
    key_types = ", ".join(f"{k} {obs.schema[k].dataType.simpleString()}" for k in keys)
    schema = OUTPUT_SCHEMA.format(keys=key_types)
    moving = {name: MA_TERMS.get(kernel) for name, kernel in kernels.items()}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, wanted = batch.column("seen"), batch.column("wanted")
            values, times = _columns(seen)
            rows = wanted.flatten()
            series = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
            horizons = rows.field("horizon").to_numpy().astype(int)
            # One fit for each series and origin.
            fits, which = np.unique(np.stack([series, rows.field("_o").to_numpy()]), axis=1, return_inverse=True)
            counts = (times[:, fits[0]] <= fits[1]).sum(axis=0)
            own = {k: batch.column(k).take(pa.array(series)) for k in keys}
            actual = rows.field("actual").to_numpy(zero_copy_only=False)
            for name, kernel in kernels.items():
                if moving[name]:
                    found = _predict_together(values, fits[0], counts, horizons, which, moving[name])
                else:
                    found = _predict_singly(kernel, values, times, fits[0], counts, horizons, which)
                yield pa.RecordBatch.from_pydict({
                    "model": pa.array([name] * len(rows), pa.string()), "fold": rows.field("fold"), **own,
                    "_t": rows.field("_t"), "horizon": rows.field("horizon"), "actual": pa.array(actual, from_pandas=True),
                    "prediction": pa.array(found[0], from_pandas=True), "status": pa.array(found[1], pa.string()),
                })

    both = o.unionByName(tg).repartition(python_partitions(obs.sparkSession), *keys)
    gathered = both.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("fold").isNull(), F.struct("_t", "_y")))).alias("seen"),
        F.collect_list(F.when(F.col("fold").isNotNull(), F.struct("fold", "_t", "_o", "horizon", "actual"))).alias("wanted"),
    )
    fitted = gathered.where(F.size("wanted") > 0).mapInArrow(predict, schema)
    return fitted.select(
        "model", "fold", *keys, _month_start(F.col("_t")).alias("first_day_of_month"),
        "horizon", "actual", "prediction", "status",
    )


def _columns(seen: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values and months of every series, a column each from the top; below a series' end, 0 and a month after all others."""
    ends = seen.offsets.to_numpy()
    lengths, flat = np.diff(ends), seen.flatten()
    column = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], lengths)
    shape = max(1, lengths.max(initial=0)), len(lengths)
    values, times = np.zeros(shape), np.full(shape, np.iinfo(np.int64).max)
    values[place, column], times[place, column] = flat.field("_y").to_numpy(), flat.field("_t").to_numpy()
    return values, times


def _predict_together(values, series, counts, horizons, which, q: int) -> tuple[np.ndarray, np.ndarray]:
    """Prediction and status of each row to predict, by :func:`arima_forecasts`."""
    ahead, fitted = arima_forecasts(values, series, counts, max(1, horizons.max()), q)
    nearest = np.ones(len(counts), dtype=int)
    np.minimum.at(nearest, which, horizons)
    fitted &= nearest >= 1
    last = np.where(counts > 0, values[np.maximum(counts - 1, 0), series], np.nan)
    prediction = np.where(fitted[which], ahead[which, np.maximum(horizons, 1) - 1], last[which])
    return prediction, np.where(fitted, "arima", np.where(counts > 0, "last_value", "no_data")).astype(object)[which]


def _predict_singly(kernel: Callable, values, times, series, counts, horizons, which) -> tuple[np.ndarray, np.ndarray]:
    """Prediction and status of each row to predict, by a kernel that takes one series at a time."""
    prediction, status = np.full(len(which), np.nan), np.empty(len(which), dtype=object)
    order = np.argsort(which, kind="stable")
    rows = np.split(order, np.cumsum(np.bincount(which, minlength=len(series)))[:-1])
    starts = np.flatnonzero(np.diff(series, prepend=-1))
    for first, end in zip(starts, [*starts[1:], len(series)]):
        own = rows[first:end]
        length = (times[:, series[first]] < np.iinfo(np.int64).max).sum()
        found = kernel(values[:length, series[first]], [int(n) for n in counts[first:end]], [horizons[r] for r in own])
        for r, (predicted, state) in zip(own, found):
            prediction[r], status[r] = predicted, state
    return prediction, status


def python_partitions(spark) -> int:
    """Partitions for a Python-heavy grouped stage.

    Fitting costs far more than moving the rows, so the stage gets twice the session's shuffle
    partitions (and at least two per task slot).  A count different from the panel's own
    partitioning keeps this a fixed-size exchange that adaptive execution does not coalesce.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * shuffle, 2 * spark.sparkContext.defaultParallelism)
