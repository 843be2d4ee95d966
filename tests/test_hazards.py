"""Cox regression against known figures and the plain double sum, and the days it is fed with."""

from __future__ import annotations

import numpy as np
import pytest

from churnflow.operators.customers import days_to_second_order
from churnflow.operators.hazards import cox_regression


def _rows(spark, time, event, *x):
    names = [f"p{i}" for i in range(len(x))]
    data = [(int(t), bool(e), *map(float, v)) for t, e, *v in zip(time, event, *x)]
    return spark.createDataFrame(data, ", ".join(["time int, event boolean",
                                                  *(f"{n} double" for n in names)])), names


def test_small_table_with_ties(spark):
    rows, names = _rows(spark, [1, 1, 2, 3, 4], [1, 1, 1, 1, 0], [1, 0, 0, 1, 0])
    row = cox_regression(rows, names).first()
    assert row.estimate == pytest.approx(0.376459, abs=1e-6)
    assert row.std_error == pytest.approx(1.007546, abs=1e-6)
    assert row.hazard_ratio == pytest.approx(np.exp(row.estimate))
    assert row.z == pytest.approx(row.estimate / row.std_error)


def test_estimates_are_the_maximum_of_the_plain_sum(spark):
    draw = np.random.default_rng(7)
    x = np.stack([draw.lognormal(4, 1, 300), draw.integers(1, 6, 300)], axis=1)
    time = draw.exponential(40 * np.exp(-0.004 * x[:, 0] + 0.2 * x[:, 1])).astype(int)
    event = draw.random(300) < 0.6
    rows, names = _rows(spark, time, event, *x.T)
    found = cox_regression(rows, names).toPandas()
    beta = found["estimate"].to_numpy()
    gradient, information = np.zeros(2), np.zeros((2, 2))
    for i in np.flatnonzero(event):
        risk = x[time >= time[i]]
        w = np.exp(risk @ beta)
        mean = w @ risk / w.sum()
        gradient += x[i] - mean
        information += (risk - mean).T @ ((risk - mean) * w[:, None]) / w.sum()
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert np.abs(gradient * errors).max() < 1e-6
    assert found["std_error"].to_numpy() == pytest.approx(errors, rel=1e-6)


@pytest.mark.parametrize("time, event, x", [
    ([1, 2, 3], [0, 0, 0], [[1, 2, 3]]),                          # no event
    ([1, 2, 3], [1, 1, 0], [[5, 5, 5]]),                          # constant
    ([1, 2, 3, 4], [1, 1, 1, 0], [[4, 3, 2, 1]]),                 # the largest always comes first
    ([1, 2, 3, 4], [1, 1, 1, 0], [[1, 3, 0, 2], [2, 6, 0, 4]]),   # collinear
    ([], [], [[]]),
])
def test_no_numbers_without_a_finite_maximum(spark, time, event, x):
    rows, names = _rows(spark, time, event, *x)
    assert all(r[1:] == (None,) * 4 for r in cox_regression(rows, names).collect())


def test_days_to_second_order(spark):
    master = spark.createDataFrame([
        ("o2", "a", "2018-01-11 08:00:00", 7.0, 1, 2), ("o1", "a", "2018-01-01 23:00:00", 5.0, 4, 3),
        ("o1", "a", "2018-01-01 23:00:00", 5.0, 4, 3), ("o3", "a", "2018-02-01 00:00:00", 9.0, 5, 1),
        ("o4", "b", "2018-01-31 00:00:00", 1.0, None, None),      # its second order comes too late
        ("o5", "b", "2018-03-02 00:00:00", 1.0, 5, 1), ("o6", None, "2018-01-01 00:00:00", 1.0, 5, 1),
        ("o7", "c", None, 1.0, 5, 1),
    ], "order_id string, customer_unique_id string, at string, order_value double, review_score int, "
       "delivery_days int").selectExpr("*", "cast(at AS timestamp) AS order_purchase_ts")
    rows = {r[0]: tuple(r[1:]) for r in days_to_second_order(master, "2018-03-01").collect()}
    assert rows == {"a": (10, True, 5.0, 4, 3), "b": (29, False, 1.0, None, None)}
