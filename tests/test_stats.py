"""Statistics agree with independent NumPy computations and textbook values."""

import math

import numpy as np
import pytest

from quarry.stats import distributions as dist
from quarry.stats import multivariate as mv
from quarry.stats.logistic import fit_logistic, forward_selection, logit_summary
from quarry.stats.tests import chi_square_test, hotelling_t2, welch_t_test


def test_tail_probabilities_match_known_values():
    assert dist.chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert dist.chi2_upper(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert dist.t_two_sided(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert dist.f_upper(4.102821015130399, 2, 10) == pytest.approx(0.05, abs=1e-9)
    assert dist.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(3)
    n = 400
    x1 = rng.normal(size=n)
    x2 = 0.5 * x1 + rng.normal(size=n)
    y1 = 0.4 * x1 + rng.normal(size=n)
    y2 = rng.normal(size=n) - 0.3 * x2
    y3 = rng.normal(size=n)
    g = (x1 + rng.normal(size=n) > 0).astype(int)
    rows = [(i, float(x1[i]), float(x2[i]), float(y1[i]), float(y2[i]), float(y3[i]), int(g[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, x1 double, x2 double, y1 double, y2 double, y3 double, g int")
    return df, np.column_stack([x1, x2, y1, y2, y3]), g


def test_canonical_correlation_matches_numpy(spark, sample):
    df, m, _ = sample
    model = mv.canonical_correlation(df, ["x1", "x2"], ["y1", "y2", "y3"])
    cov = np.cov(m, rowvar=False)
    sxx, syy, sxy = cov[:2, :2], cov[2:, 2:], cov[:2, 2:]
    eig = np.linalg.eigvals(np.linalg.solve(sxx, sxy) @ np.linalg.solve(syy, sxy.T))
    assert np.sort(model.corr) == pytest.approx(np.sort(np.sqrt(np.real(eig))), rel=1e-8)
    scores = np.array([[r.u1, r.u2, r.v1, r.v2] for r in mv.canonical_scores(df, model, ["id"]).orderBy("id").collect()])
    assert np.var(scores, axis=0, ddof=1) == pytest.approx(np.ones(4), rel=1e-8)
    assert np.corrcoef(scores[:, 0], scores[:, 2])[0, 1] == pytest.approx(model.corr[0], rel=1e-8)
    for j in range(2):
        assert model.x_weights[np.argmax(np.abs(model.x_weights[:, j])), j] > 0


def test_discriminant_matches_numpy(spark, sample):
    df, m, g = sample
    model = mv.fit_linear_discriminant(df, ["x1", "x2"], "g")
    x = m[:, :2]
    mu = [x[g == k].mean(axis=0) for k in (0, 1)]
    s = sum((x[g == k] - mu[k]).T @ (x[g == k] - mu[k]) for k in (0, 1)) / (len(g) - 2)
    w = np.linalg.solve(s, mu[1] - mu[0])
    assert model.w == pytest.approx(w, rel=1e-8)
    scored = mv.discriminant_scores(df, model, ["id"]).orderBy("id").collect()
    prior = np.log(g.mean() / (1 - g.mean()))
    expected = x @ w - 0.5 * (mu[1] @ np.linalg.solve(s, mu[1]) - mu[0] @ np.linalg.solve(s, mu[0])) + prior
    assert [r.score for r in scored] == pytest.approx(list(expected), rel=1e-7)


def test_variance_inflation_matches_regression(spark, sample):
    df, m, _ = sample
    vif = {r.feature: r.vif for r in mv.variance_inflation(df, ["x1", "x2", "y1"]).collect()}
    x = m[:, [0, 1, 2]]
    target, others = x[:, 0], np.column_stack([np.ones(len(x)), x[:, 1:]])
    beta, *_ = np.linalg.lstsq(others, target, rcond=None)
    r2 = 1 - np.sum((target - others @ beta) ** 2) / np.sum((target - target.mean()) ** 2)
    assert vif["x1"] == pytest.approx(1 / (1 - r2), rel=1e-8)


def _numpy_logit(x, y, l2=0.0, intercept=True):
    if intercept:
        x = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1]) * l2
    if intercept:
        pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ b))
        h = (x * (p * (1 - p))[:, None]).T @ x + pen
        step = np.linalg.solve(h, x.T @ (y - p) - pen @ b)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b, h


def test_logistic_fits_match_numpy(spark, sample):
    df, m, g = sample
    b, h = _numpy_logit(m[:, :2], g, intercept=False)
    summ = {r.feature: r for r in logit_summary(df, ["x1", "x2"], "g", intercept=False).collect()}
    assert [summ["x1"].coef, summ["x2"].coef] == pytest.approx(list(b), rel=1e-7)
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    assert summ["x1"].std_err == pytest.approx(se[0], rel=1e-6)
    pen_b, _ = _numpy_logit(m[:, :2], g, l2=1.0)
    fit = fit_logistic(df, ["x1", "x2"], "g", intercept=True, l2=1.0)
    assert fit.coef == pytest.approx(pen_b, rel=1e-7)


def test_forward_selection_picks_the_signal(spark, sample):
    df, _, _ = sample
    steps = forward_selection(df, ["x1", "y3"], "g").collect()
    assert steps[0].feature == "x1"
    assert all(a.aic > b.aic for a, b in zip(steps, steps[1:]))


def test_tests_match_formulas(spark, sample):
    df, m, g = sample
    t = welch_t_test(df, "x1", "g", 1, 0).first()
    a, b = m[g == 1, 0], m[g == 0, 0]
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert t.t == pytest.approx((a.mean() - b.mean()) / se, rel=1e-9)
    h = hotelling_t2(df, ["x1", "x2"], "g")
    assert h["df2"] == len(g) - 3 and h["p"] < 0.05
    rows = [("a", 1)] * 30 + [("a", 0)] * 10 + [("b", 1)] * 10 + [("b", 0)] * 30 + [("c", 0)] * 5
    chi = chi_square_test(spark.createDataFrame(rows, "r string, f int"), "r", "f").first()
    obs = np.array([[10, 30], [30, 10], [5, 0]])
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    assert chi.statistic == pytest.approx(((obs - exp) ** 2 / exp).sum(), rel=1e-12)
    assert chi.df == 2
