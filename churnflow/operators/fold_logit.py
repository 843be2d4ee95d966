"""Cross-validation of the churn model: all folds' regressions in one pass per iteration.

Each fold has a model fitted on the other folds.  A pass over the rows adds up every model's
gradient and curvature at its own estimates, with a map-side combine, so five folds read the data
as often as one; only these sums, a few numbers per model, reach the driver.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.operators.model import LogitFit


def fit_folds(frame: DataFrame, features: list[str], folds: int, fold: str = "fold",
              label: str = "is_churned", max_iter: int = 25, tol: float = 1e-8) -> list[LogitFit]:
    """One unpenalised logistic regression per fold, fitted on all rows outside that fold.

    ``frame`` is read once for the features' scales and once per iteration, so materialize an
    expensive one.  Models leave the passes as they converge.  A fit that didn't converge within
    ``max_iter`` iterations, as under complete separation, is marked so.
    """
    means, scales, sizes = _scales(frame, features, fold)
    size = len(features) + 1
    pairs = list(combinations_with_replacement(range(size), 2))
    x = [F.lit(1.0), *((F.col(c).cast("double") - m) / s for c, m, s in zip(features, means, scales))]
    rows = frame.select(F.col(fold).alias("fold"), F.col(label).cast("double").alias("y"),
                        *(c.alias(f"x{i}") for i, c in enumerate(x)))
    estimates = np.zeros((folds, size))
    iterations, open_fits = np.zeros(folds, int), set(range(folds))
    for _ in range(max_iter):
        models = F.array(*(F.struct(F.lit(k).alias("fit"), *(F.lit(float(b)).alias(f"b{i}")
                                                             for i, b in enumerate(estimates[k])))
                           for k in sorted(open_fits)))
        each = rows.select("*", F.inline(models)).where("fold != fit")
        probability = 1 / (1 + F.exp(-sum(F.col(f"b{i}") * F.col(f"x{i}") for i in range(size))))
        each = each.withColumn("p", probability)
        weight = F.col("p") * (1 - F.col("p"))
        sums = each.groupBy("fit").agg(
            *(F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")) for i in range(size)),
            *(F.sum(weight * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)).collect()
        open_fits &= {row["fit"] for row in sums}              # a fold may hold all rows
        for k, *values in sums:
            curvature = np.zeros((size, size))
            for (i, j), value in zip(pairs, values[size:]):
                curvature[i, j] = curvature[j, i] = value
            step = np.linalg.lstsq(curvature, np.array(values[:size]), rcond=None)[0]
            estimates[k] += step
            iterations[k] += 1
            if np.abs(step).max() <= tol * max(1.0, np.abs(estimates[k]).max()):
                open_fits.discard(k)
        if not open_fits:
            break
    total = sum(sizes.values())
    fits = []
    for k in range(folds):
        slopes = estimates[k, 1:] / scales
        fits.append(LogitFit(list(features), label, float(estimates[k, 0] - slopes @ means),
                             slopes.tolist(), train_rows=total - sizes.get(k, 0),
                             iterations=int(iterations[k]),
                             converged=iterations[k] > 0 and k not in open_fits))
    return fits


def _scales(frame: DataFrame, features: list[str], fold: str) -> tuple[np.ndarray, np.ndarray, dict]:
    """Means and deviations of the features, which keep the equations well scaled; rows per fold."""
    counts = frame.groupBy(fold).count().collect()
    row = frame.agg(*(f(F.col(c).cast("double")) for f in (F.avg, F.stddev_pop) for c in features)).first()
    values = [0.0 if v is None else v for v in row]
    means, scales = values[:len(features)], values[len(features):]
    return (np.array(means), np.array([s if s > 0 and math.isfinite(s) else 1.0 for s in scales]),
            {r[fold]: r["count"] for r in counts})
