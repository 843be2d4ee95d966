"""The model summary as one queryable table of (section, term, metric, value)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators import metrics
from churnflow.operators.model import INTERCEPT, residual_summary
from churnflow.plans.stages import Modelling

SCHEMA = "section string, term string, metric string, value double"


def _num(v):
    return None if v is None or not math.isfinite(v) else float(v)


def summary_rows(spark: SparkSession, m: Modelling, diagnostics: bool = False) -> DataFrame:
    """Coefficients, fit figures, residual summary and hold-out evaluation, stacked.

    Only model-sized numbers are gathered; the hold-out metrics are computed on
    the executors.  With ``diagnostics`` a fit that didn't converge is listed with
    the estimates and residuals of its last iteration, those that also score; the
    rows 'converged' and 'iterations' under 'fit' then tell how far to trust them.
    """
    fit = m.fit
    shown = fit.identified or (diagnostics and fit.scorable)
    rows = []
    for i, term in enumerate([INTERCEPT] + fit.features):
        vals = {
            "estimate": ([fit.intercept] + fit.coefficients)[i] if shown else None,
            "std_error": fit.std_errors[i] if shown and fit.std_errors else None,
            "z": fit.z_values[i] if shown and fit.z_values else None,
            "p": fit.p_values[i] if shown and fit.p_values else None,
        }
        rows += [("coefficients", term, k, _num(v)) for k, v in vals.items()]
    stats = {
        "train_rows": fit.train_rows,
        "null_deviance": fit.null_deviance,
        "null_df": fit.null_df,
        "residual_deviance": fit.residual_deviance if fit.scorable else None,
        "residual_df": fit.residual_df,
        "aic": fit.aic if fit.scorable else None,
    }
    if diagnostics:
        stats.update({"iterations": fit.iterations, "converged": 1.0 if fit.converged else 0.0})
    rows += [("fit", "", k, _num(v)) for k, v in stats.items()]
    res = residual_summary(spark, m.train, fit, last_iteration=diagnostics).first()
    rows += [("residuals", "", k, _num(res[k])) for k in ("min", "q1", "median", "q3", "max")]
    scored = m.scored_test()
    acc = metrics.accuracy(scored).first()
    area = metrics.auc(scored).first()
    rows += [("evaluation", "", "test_rows", _num(acc["test_rows"])),
             ("evaluation", "", "accuracy", _num(acc["accuracy"])),
             ("evaluation", "", "auc", _num(area["auc"]))]
    return spark.createDataFrame(rows, SCHEMA)
