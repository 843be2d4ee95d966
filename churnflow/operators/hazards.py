"""Cox regression: how much predictors raise or lower the rate of an event.

Durations are whole days.  All that the partial likelihood and its derivatives need are sums per
day, so each iteration is one aggregation with a map-side combine.  One row per day, a few
thousand for any number of persons, reaches the driver, where running sums over the days give
the sums over everyone still at risk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Information per event, in predictors of unit variance, below which it counts as none.
_NO_INFORMATION = 1e-9


@dataclass
class _Likelihood:
    """Log partial likelihood at some coefficients, its gradient and its information matrix."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def _likelihood(rows: DataFrame, beta: np.ndarray) -> _Likelihood:
    """``rows`` has columns ``time``, ``event`` and one scaled predictor ``x0``, ``x1``, ... each."""
    k = len(beta)
    x = [F.col(f"x{i}") for i in range(k)]
    weight = F.exp(sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0)))
    weighed = rows.withColumn("w", weight)
    days = weighed.groupBy("time").agg(
        F.count_if("event").alias("events"), F.sum("w").alias("w"),
        *(F.coalesce(F.sum(F.when(F.col("event"), c)), F.lit(0.0)).alias(f"e{i}")
          for i, c in enumerate(x)),
        *(F.sum(F.col("w") * c).alias(f"s{i}") for i, c in enumerate(x)),
        *(F.sum(F.col("w") * x[i] * x[j]).alias(f"q{i}_{j}") for i in range(k) for j in range(k)),
    ).toPandas().sort_values("time", ascending=False)
    events = days["events"].to_numpy(float)
    at_risk = days.filter(regex="^[wsq]").cumsum()
    with np.errstate(all="ignore"):              # a step too far gives infinities: taken back
        total = at_risk["w"].to_numpy()
        mean = at_risk[[f"s{i}" for i in range(k)]].to_numpy() / total[:, None]
        square = at_risk.filter(regex="^q").to_numpy().reshape(-1, k, k) / total[:, None, None]
        happened = days[[f"e{i}" for i in range(k)]].to_numpy().sum(axis=0)
        logs = np.where(events > 0, np.log(total), 0.0)
        return _Likelihood(
            float(happened @ beta - events @ logs), happened - events @ mean,
            np.tensordot(events, square - mean[:, :, None] * mean[:, None, :], 1))


def _maximum(rows: DataFrame, k: int, events: int, max_iter: int,
             tol: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and standard errors at the likelihood's maximum; None if it has none."""
    beta = np.zeros(k)
    here = _likelihood(rows, beta)
    for _ in range(max_iter):
        if np.linalg.eigvalsh(here.information).min() <= _NO_INFORMATION * events:
            return None
        step = np.linalg.solve(here.information, here.gradient)
        while np.abs(step).max() > tol * (1 + np.abs(beta).max()):
            there = _likelihood(rows, beta + step)
            if there.value >= here.value - 1e-12 * abs(here.value):
                break
            step /= 2
        else:
            return beta, np.sqrt(np.diag(np.linalg.inv(here.information)))
        beta, here = beta + step, there
    return None


def cox_regression(rows: DataFrame, predictors: list[str], time: str = "time",
                   event: str = "event", max_iter: int = 40, tol: float = 1e-9) -> DataFrame:
    """``term, estimate, std_error, hazard_ratio, z``, one row per predictor.

    ``time`` counts whole days up to the event, or up to the last day seen where ``event`` is
    false.  Those with an event on the same day are all at risk on it.  Numbers are NULL if the
    likelihood has no single finite maximum: without events or rows, with a constant or
    collinear predictor, or if a predictor tells exactly who comes first.  Rows are read once per
    iteration, so store an expensive input first.
    """
    spark, k = rows.sparkSession, len(predictors)
    sums = rows.agg(F.count_if(F.col(event)).alias("events"), *(
        f(p).alias(f"{name}{i}") for i, p in enumerate(predictors)
        for name, f in (("mean", F.avg), ("sd", F.stddev_pop)))).first()
    found = None
    if sums["events"] and all(sums[f"sd{i}"] for i in range(k)):
        scaled = rows.select(F.col(time).alias("time"), F.col(event).alias("event"), *(
            ((F.col(p) - sums[f"mean{i}"]) / sums[f"sd{i}"]).alias(f"x{i}")
            for i, p in enumerate(predictors)))
        found = _maximum(scaled, k, sums["events"], max_iter, tol)
    table = [(p, None, None) if found is None else
             (p, *(float(part[i]) / sums[f"sd{i}"] for part in found))
             for i, p in enumerate(predictors)]
    return spark.createDataFrame(table, "term string, estimate double, std_error double").select(
        "*", F.exp("estimate").alias("hazard_ratio"),
        (F.col("estimate") / F.col("std_error")).alias("z"))
