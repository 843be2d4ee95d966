"""Unpenalised logistic regression on Spark MLlib and its summary tables.

The fit is MLlib's iteratively reweighted least squares
(``GeneralizedLinearRegression``, binomial family, logit link): every iteration
is one distributed pass over the training rows, and only the small normal
equations reach the driver.  Scoring uses the fitted coefficients as a plain
column expression, so it stays inside whole-stage code generation.

A model whose label is a function of its predictors (complete separation) has no
finite maximum-likelihood estimate: the iterations hit their cap while the
coefficients grow without bound.  Such a fit is reported as not converged and
its numbers as NULL instead of as plausible-looking values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from churnflow.functions.labels import significance_code
from churnflow.operators.quantiles import exact_percentiles

INTERCEPT = "(Intercept)"
# Squared standard error times the information of a predictor alone: how far the other
# predictors inflate its variance.  Beyond this the information matrix is singular in doubles.
MAX_INFLATION = 1e10


@dataclass
class LogitFit:
    """What a logistic fit leaves behind: terms, estimates and fit figures."""

    features: list[str]
    label: str
    intercept: float | None
    coefficients: list[float | None]
    std_errors: list[float | None] = field(default_factory=list)
    z_values: list[float | None] = field(default_factory=list)
    p_values: list[float | None] = field(default_factory=list)
    train_rows: int = 0
    null_deviance: float | None = None
    residual_deviance: float | None = None
    null_df: int | None = None
    residual_df: int | None = None
    aic: float | None = None
    iterations: int = 0
    converged: bool = False
    collinear: bool = False

    @property
    def usable(self) -> bool:
        """True when the estimates are finite and may be used for scoring."""
        return self.converged and self.intercept is not None and all(
            c is not None and math.isfinite(c) for c in self.coefficients)

    @property
    def identified(self) -> bool:
        """True when every estimate is determined: finite and free of collinear predictors."""
        return self.usable and not self.collinear

    @property
    def scorable(self) -> bool:
        """True when the last iteration left finite estimates, converged or not."""
        return self.intercept is not None and all(
            c is not None and math.isfinite(c) for c in [self.intercept, *self.coefficients])

    def linear_predictor(self) -> Column:
        """intercept + sum(estimate * feature) as a column expression."""
        expr = F.lit(self.intercept)
        for name, beta in zip(self.features, self.coefficients):
            expr = expr + F.lit(beta) * F.col(name)
        return expr

    def probability(self) -> Column:
        """Churn probability 1 / (1 + exp(-eta)) under the last iteration's estimates.

        A fit that did not converge still ranks and classifies; NULL without finite estimates.
        """
        if not self.scorable:
            return F.lit(None).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))


def fit_logit(train: DataFrame, features: list[str], label: str = "is_churned",
              max_iter: int = 25, tol: float = 1e-8) -> LogitFit:
    """Fit an unpenalised logistic regression with an intercept on ``train``.

    The training rows are persisted for the duration of the fit (each iteration
    is one pass over them); the deviances, AIC and a check for collinear
    predictors then take one more pass.  The Wald table is NULL for collinear
    predictors and for a fit that did not converge within ``max_iter`` iterations.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_x",
                                handleInvalid="error").transform(
        train.select(*features, F.col(label).cast("double").alias("_y")))
    assembled = assembled.select("_x", "_y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        glr = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=max_iter,
                                          tol=tol, regParam=0.0, fitIntercept=True,
                                          featuresCol="_x", labelCol="_y")
        model = glr.fit(assembled)
        summary = model.summary
        iterations = summary.numIterations
        coefs = [float(c) for c in model.coefficients]
        fit = LogitFit(list(features), label, float(model.intercept), coefs,
                       iterations=iterations,
                       converged=iterations < max_iter and all(map(math.isfinite, coefs)))
        try:
            ses = list(summary.coefficientStandardErrors)
            zs = list(summary.tValues)
            ps = list(summary.pValues)
            # MLlib lists the intercept last; the table lists it first.
            fit.std_errors = [ses[-1]] + ses[:-1]
            fit.z_values = [zs[-1]] + zs[:-1]
            fit.p_values = [ps[-1]] + ps[:-1]
        except Exception:
            n = len(features) + 1
            fit.std_errors, fit.z_values, fit.p_values = [None] * n, [None] * n, [None] * n
    finally:
        assembled.unpersist()
    _fill_deviances(train, fit)
    return fit


def _softplus(x: Column) -> Column:
    """log(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def _fill_deviances(train: DataFrame, fit: LogitFit) -> None:
    """Rows, null and residual deviance, degrees of freedom and AIC in one pass.

    The log-likelihood of a row is ``y * eta - log(1 + exp(eta))``, computed in
    a form that stays finite when fitted probabilities reach 0 or 1.  The null
    model's probability is the training share of positives.
    """
    y = F.col(fit.label).cast("double")
    eta = F.lit(fit.intercept) if fit.intercept is not None else F.lit(None)
    for name, beta in zip(fit.features, fit.coefficients):
        eta = eta + F.lit(beta) * F.col(name)
    loglik = y * eta - _softplus(eta)
    weight = F.exp(-_softplus(eta) - _softplus(-eta))          # p (1 - p)
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("pos"), F.sum(loglik).alias("ll"),
                    *(F.sum(weight * F.col(c) * F.col(c)).alias(f"info_{i}")
                      for i, c in enumerate(fit.features))).first()
    fit.collinear = any(se is None or not se * se * (row[f"info_{i}"] or 0.0) < MAX_INFLATION
                        for i, se in enumerate(fit.std_errors[1:]))
    n, pos = int(row["n"]), float(row["pos"] or 0.0)
    k = len(fit.features) + 1
    fit.train_rows = n
    fit.null_df, fit.residual_df = n - 1, n - k
    if n:
        share = pos / n
        null_ll = sum(c * math.log(q) for c, q in ((pos, share), (n - pos, 1 - share)) if c > 0)
        fit.null_deviance = -2.0 * null_ll
    if row["ll"] is not None:
        fit.residual_deviance = -2.0 * float(row["ll"])
        fit.aic = fit.residual_deviance + 2 * k


def coefficient_table(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Wald table: term, estimate, std_error, z, p and significance code, intercept first."""
    terms = [INTERCEPT] + fit.features
    estimates = [fit.intercept] + fit.coefficients
    rows = []
    for i, term in enumerate(terms):
        if fit.identified:
            row = (term, estimates[i], fit.std_errors[i], fit.z_values[i], fit.p_values[i])
        else:
            row = (term, None, None, None, None)
        rows.append(tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in row))
    table = spark.createDataFrame(rows, "term string, estimate double, std_error double, "
                                        "z double, p double")
    return table.withColumn("significance", significance_code("p"))


def fit_stats(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Training rows, null and residual deviance with their degrees of freedom, and AIC."""
    ok = fit.usable
    row = (fit.train_rows,
           fit.null_deviance,
           fit.null_df,
           fit.residual_deviance if ok else None,
           fit.residual_df,
           fit.aic if ok else None)
    return spark.createDataFrame([row], "train_rows bigint, null_deviance double, null_df bigint, "
                                        "residual_deviance double, residual_df bigint, aic double")


def deviance_residuals(train: DataFrame, fit: LogitFit) -> DataFrame:
    """Signed deviance residual of every training row under the fitted model."""
    eta = fit.linear_predictor()
    y = F.col(fit.label).cast("double")
    loglik = y * eta - _softplus(eta)          # finite also where the probability is 0 or 1
    return train.select(
        (F.signum(y - F.lit(0.5)) * F.sqrt(F.greatest(F.lit(0.0), F.lit(-2.0) * loglik))).alias("residual"))


def residual_summary(spark: SparkSession, train: DataFrame, fit: LogitFit,
                     last_iteration: bool = False) -> DataFrame:
    """Minimum, quartiles and maximum of the deviance residuals (exact, interpolated).

    NULL for a fit that didn't converge, unless ``last_iteration`` asks for its last estimates'.
    """
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    if not (fit.scorable if last_iteration else fit.usable):
        values = [None] * 5
    else:
        res = deviance_residuals(train, fit).withColumn("_g", F.lit("all"))
        found = {p: v for _, p, v, _ in exact_percentiles(res, "_g", "residual", probs)}
        values = [found.get(p) for p in probs]
    return spark.createDataFrame([tuple(values)],
                                 "min double, q1 double, median double, q3 double, max double")


def score(frame: DataFrame, fit: LogitFit, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``predicted`` (1 when strictly above ``threshold``)."""
    scored = frame.withColumn("probability", fit.probability())
    return scored.withColumn("predicted", (F.col("probability") > F.lit(threshold)).cast("int"))
