"""Per-series models against brute-force references, and the global tree model's behaviour."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcast.operators import folds as fo
from panelcast.operators import local_models as lm


def arma11_autocov(phi: float, theta: float, n: int) -> np.ndarray:
    g = np.empty(n)
    g[0] = (1 + 2 * phi * theta + theta * theta) / (1 - phi * phi)
    if n > 1:
        g[1] = (1 + phi * theta) * (phi + theta) / (1 - phi * phi)
    for k in range(2, n):
        g[k] = phi * g[k - 1]
    return g


def brute_loglik(z: np.ndarray, phi: float, theta: float) -> float:
    """Concentrated Gaussian log-likelihood from the full covariance matrix."""
    n = len(z)
    g = arma11_autocov(phi, theta, n)
    cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    sign, logdet = np.linalg.slogdet(cov)
    q = z @ np.linalg.solve(cov, z)
    s2 = q / n
    return -0.5 * n * (np.log(2 * np.pi * s2) + 1) - 0.5 * logdet


def brute_forecast(z: np.ndarray, phi: float, theta: float, h: int) -> float:
    """Best linear predictor of the value h steps after z."""
    n = len(z)
    g = arma11_autocov(phi, theta, n + h)
    cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    cross = g[n + h - 1 - np.arange(n)]
    return float(cross @ np.linalg.solve(cov, z))


def simulate_arma11(phi: float, theta: float, n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    z = np.zeros(n + 200)
    for t in range(1, n + 200):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 1]
    return z[200:]


@pytest.mark.parametrize("phi, theta", [(0.5, 0.2), (-0.3, 0.6), (0.9, -0.4), (0.0, 0.0)])
def test_exact_likelihood_equals_the_full_covariance_one(phi, theta):
    z = simulate_arma11(0.4, 0.3, 40, seed=7)
    ends = np.array([25, 40])
    got = lm._arma11_loglik(z, np.full((2, 1), phi), np.full((2, 1), theta), ends)
    for i, e in enumerate(ends):
        assert got[i, 0] == pytest.approx(brute_loglik(z[:e], phi, theta), rel=1e-9)


@pytest.mark.parametrize("h", [1, 3, 5])
def test_forecast_equals_the_best_linear_predictor(h):
    z = simulate_arma11(0.6, 0.3, 30, seed=3)
    got = lm.arma11_forecast(z, 0.6, 0.3, h)[h - 1]
    assert got == pytest.approx(brute_forecast(z, 0.6, 0.3, h), rel=1e-8, abs=1e-10)


def test_fit_recovers_coefficients_of_a_long_series():
    z = simulate_arma11(0.6, 0.3, 3000, seed=11)
    phi, theta, ll = lm.fit_arma11(z, [len(z)])[0]
    assert phi == pytest.approx(0.6, abs=0.06)
    assert theta == pytest.approx(0.3, abs=0.06)
    assert np.isfinite(ll)


def test_fit_is_the_maximum_over_a_fine_grid():
    z = simulate_arma11(0.3, 0.5, 36, seed=5)
    phi, theta, ll = lm.fit_arma11(z, [len(z)])[0]
    axis = np.linspace(-0.99, 0.99, 67)
    best = max(brute_loglik(z, p, t) for p in axis for t in axis)
    assert ll >= best - 1e-9
    assert ll == pytest.approx(brute_loglik(z, phi, theta), rel=1e-9)


def test_short_or_constant_series_fall_back_to_the_last_value():
    out = lm.arima111(np.arange(5.0), [5], [np.array([3, 4, 5])])
    assert out[0][1] == "last_value"
    assert list(out[0][0]) == [4.0, 4.0, 4.0]
    flat = lm.arima111(np.full(15, 2.0), [15], [np.array([1])])
    assert flat[0][1] == "last_value" and flat[0][0][0] == 2.0


def test_arma_fit_finds_the_highest_of_several_peaks():
    axis = np.tanh(np.linspace(-4.9, 4.9, 250))
    phi, theta = (a.reshape(1, -1) for a in np.meshgrid(axis, axis))
    for seed in range(12):
        z = np.random.default_rng(seed).normal(size=25)
        best = lm._arma11_loglik(z, phi, theta, np.array([25])).max()
        assert lm.fit_arma11(z, [25])[0, 2] > best - 1e-4


def test_arima_of_a_random_walk_forecasts_near_the_last_value():
    y = np.cumsum(simulate_arma11(0.0, 0.0, 60, seed=2)) + 50
    (pred, status), = lm.arima111(y, [60], [np.array([1, 2, 3])])
    assert status == "arima"
    assert np.all(np.abs(pred - y[-1]) < 1.0)


def test_autoreg_kernel_on_a_doubling_series():
    (pred, status), = lm.autoreg1_kernel(np.array([1.0, 3.0, 7.0, 15.0, 31.0]), [5], [np.array([1, 2])])
    assert status == "autoreg"
    assert list(pred) == pytest.approx([63.0, 127.0])


def test_grouped_forecast_runs_every_series_and_origin(spark):
    rng = np.random.default_rng(0)
    start = dt.date(2019, 8, 1)
    rows = []
    for key, n in [(1, 30), (2, 6)]:
        y = np.cumsum(rng.normal(size=n)) + 10
        rows += [(key, fo.add_months(start, i), float(v)) for i, v in enumerate(y)]
    obs = spark.createDataFrame(rows, "cfips long, first_day_of_month date, microbusiness_density double")
    targets = spark.createDataFrame(
        [(f, k, fo.add_months(o, h), o, h) for f, o in [(1, fo.add_months(start, 24)), (2, fo.add_months(start, 4))]
         for k in (1, 2) for h in (3, 4)],
        "fold int, cfips long, first_day_of_month date, origin date, horizon int",
    )
    out = lm.grouped_forecast(obs, targets, "arima").collect()
    assert len(out) == 8
    status = {(r.fold, r.cfips): r.status for r in out}
    assert status[(1, 1)] == "arima"
    assert status[(1, 2)] == "last_value" and status[(2, 1)] == "last_value"
    by_origin = {(r.fold, r.cfips, r.horizon): r.prediction for r in out}
    ys = {(k, d): v for k, d, v in rows}
    assert by_origin[(2, 2, 3)] == pytest.approx(ys[(2, fo.add_months(start, 4))])


def test_grouped_forecast_skips_series_without_target_rows(spark):
    start = dt.date(2019, 8, 1)
    rows = [(k, fo.add_months(start, i), float(i + k)) for k in (1, 2) for i in range(12)]
    obs = spark.createDataFrame(rows, "cfips long, first_day_of_month date, microbusiness_density double")
    origin = fo.add_months(start, 11)
    targets = spark.createDataFrame(
        [(1, 1, fo.add_months(origin, 1), origin, 1)],
        "fold int, cfips long, first_day_of_month date, origin date, horizon int",
    )
    out = lm.grouped_forecast(obs, targets, "last_value").collect()
    assert [(r.cfips, r.first_day_of_month, r.prediction, r.status) for r in out] == [
        (1, fo.add_months(origin, 1), 12.0, "last_value")
    ]


def arma1q_autocov(phi: float, thetas: list[float], n: int) -> np.ndarray:
    """Autocovariances from 4000 psi weights, summed directly."""
    psi = [1.0]
    for j in range(1, 4000):
        psi.append(phi * psi[-1] + (thetas[j - 1] if j <= len(thetas) else 0.0))
    psi = np.array(psi)
    return np.array([psi[: len(psi) - h] @ psi[h:] for h in range(n)])


@pytest.mark.parametrize("phi, t1, t2", [(0.5, 0.3, 0.2), (-0.4, 0.5, -0.3), (0.8, -0.6, 0.1), (0.3, 0.9, 0.4)])
def test_arma12_likelihood_and_forecasts_equal_brute_force(phi, t1, t2):
    rng = np.random.default_rng(1)
    z = rng.normal(size=30)
    for n in (20, 30):
        g = arma1q_autocov(phi, [t1, t2], n + 4)
        cov = g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
        _, logdet = np.linalg.slogdet(cov)
        s2 = z[:n] @ np.linalg.solve(cov, z[:n]) / n
        want = -0.5 * n * (np.log(2 * np.pi * s2) + 1) - 0.5 * logdet
        got, _ = lm._arma1q_run(z, np.array([[phi]]), [np.array([[t1]]), np.array([[t2]])], [n])
        assert got[0, 0] == pytest.approx(want, rel=1e-8)
        fc = lm.arma1q_forecast(z[:n], phi, [t1, t2], 4)
        for h in range(1, 5):
            cross = g[n + h - 1 - np.arange(n)]
            assert fc[h - 1] == pytest.approx(float(cross @ np.linalg.solve(cov, z[:n])), rel=1e-7, abs=1e-10)


def test_arma1q_with_one_ma_term_equals_the_arma11_kernel():
    z = simulate_arma11(0.5, 0.3, 30, seed=8)
    a = lm._arma1q_run(z, np.array([[0.5]]), [np.array([[0.3]])], [30])[0][0, 0]
    b = lm._arma11_loglik(z, np.array([[0.5]]), np.array([[0.3]]), np.array([30]))[0, 0]
    assert a == pytest.approx(b, rel=1e-10)


def test_arma12_fit_beats_a_fine_grid():
    z = simulate_arma11(0.4, 0.2, 35, seed=9)
    fit = lm.fit_arma1q(z, [35])[0]
    ax, ax1 = np.linspace(-0.99, 0.99, 31), np.linspace(-1.98, 1.98, 61)
    p, t1, t2 = (m.reshape(1, -1) for m in np.meshgrid(ax, ax1, ax, indexing="ij"))
    ok = lm._admissible_1q(p, [t1, t2])
    ll, _ = lm._arma1q_run(z, p[ok].reshape(1, -1), [t1[ok].reshape(1, -1), t2[ok].reshape(1, -1)], [35])
    assert fit[3] >= ll.max() - 1e-9


@pytest.mark.parametrize("q", [1, 2])
def test_fitting_many_series_at_once_equals_fitting_each(q):
    z = np.column_stack([simulate_arma11(0.4, 0.2, 30, seed=k) for k in range(14)])
    z[:, 3] = 0.0  # no fit
    series, ends = np.repeat(np.arange(14), 2), np.tile([22, 30], 14)
    together = lm.fit_arma(z, series, ends, q)
    singly = np.concatenate([lm.fit_arma1q(z[:, k], [22, 30], q) for k in range(14)])
    assert together == pytest.approx(singly, rel=1e-6, abs=1e-6)
    assert np.flatnonzero(~np.isfinite(together[:, -1])).tolist() == [6, 7]


@pytest.mark.parametrize("q", [1, 2])
def test_steps_of_a_likelihood_work_in_the_same_arrays(q):
    phi, thetas = lm._parameters(np.random.default_rng(3).normal(size=(6, 50, q + 1)))
    assert all(a.flags.c_contiguous for a in (phi, *thetas))
    run = lm._innovations(np.ones((2, 50)), phi, thetas)
    first = next(run)
    assert all(np.shares_memory(a, b) for a, b in zip(first, next(run)))


def test_arima112_kernel_statuses():
    y = np.cumsum(simulate_arma11(0.3, 0.2, 40, seed=6)) + 20
    out = lm.arima112(y, [5, 40], [np.array([3]), np.array([1, 2])])
    assert out[0][1] == "last_value" and out[0][0][0] == y[4]
    assert out[1][1] == "arima" and np.all(np.isfinite(out[1][0]))
