"""The trained credit model equals an independent Newton solve of the same objective.

The training matrix is rebuilt in DuckDB from the stated rules (codes by
count then value, rows with a missing numeric input dropped), scaled by
the sample deviations, and the objective
``mean log loss + reg/2 * sum(w^2)`` (intercept unpenalised) is minimised
by Newton's method in NumPy.
"""

import numpy as np
import pytest

from tabrisk.plans import credit_model, credit_model_sql, uploads
from tests.test_reference_sql import duck


def training_matrix(con):
    sql = (credit_model_sql._TRAINING + ", kept AS (" + credit_model_sql._coded("train") + ")"
           + " SELECT " + credit_model_sql._FEATURES + " AS f, label FROM kept WHERE "
           + credit_model_sql._NUMERIC_PRESENT)
    rows = con.execute(sql).fetchall()
    x = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    return x, y


def newton_fit(x, y, reg, steps=50):
    sd = x.std(axis=0, ddof=1)
    z = np.where(sd > 0, x / np.where(sd > 0, sd, 1.0), 0.0)
    n, k = z.shape
    a = np.hstack([z, np.ones((n, 1))])
    beta = np.zeros(k + 1)
    penalty = np.diag([reg] * k + [0.0])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-(a @ beta)))
        grad = a.T @ (p - y) / n + penalty @ beta
        hess = (a * (p * (1 - p))[:, None]).T @ a / n + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta[:k], beta[k]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_train_credit_model_matches_newton(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    x, y = training_matrix(duck(data))
    w, b = newton_fit(x, y, reg=0.01)
    got = {r.position: r for r in credit_model.train_credit_model(spark, data).collect()}
    assert len(got) == 9
    for j in range(8):
        assert got[j].coefficient == pytest.approx(w[j], abs=1e-4)
        assert got[j].direction == ("increases" if got[j].coefficient > 0 else "decreases")
    assert got[8].feature == "intercept" and got[8].coefficient == pytest.approx(b, abs=1e-4)


def test_holdout_scores_follow_the_coefficients(spark, data_root):
    data = f"{data_root}/sf0.01"
    scored = credit_model.score_holdout_rows(spark, data).collect()
    assert scored and all(r.prediction == (1.0 if r.prob_good > 0.5 else 0.0) for r in scored)
    for r in scored[:50]:
        assert r.prob_good == pytest.approx(1 / (1 + np.exp(-r.margin)), abs=1e-12)
    check = credit_model.model_reload_consistency(spark, data).first()
    assert check.scored_rows == len(scored) and check.differing_rows == 0


def test_upload_model_trains_on_valid_rows(spark, data_root):
    data = f"{data_root}/sf0.01"
    coefs = uploads.train_on_uploaded_applicants(spark, data).collect()
    assert [r.position for r in sorted(coefs, key=lambda r: r.position)] == list(range(9))
