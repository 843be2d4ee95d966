"""Kaplan-Meier retention curves with a log-scale Greenwood confidence band.

Durations are grouped first (one row per distinct time), so the running totals
work on the distinct-time table; they come from ordered buckets rather than a
window over all rows in one task.  The survival product is carried as a sum of
logarithms plus a count of zero factors: ``exp(sum(log))`` alone would silently
skip a factor of 0, because the logarithm of 0 is NULL in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.operators.ordered import bucket_from_edges, quantile_edges, with_running_sums

# Two-sided 95 % normal quantile used for the confidence band.
Z_95 = 1.959964


def risk_table(df: DataFrame, time: str, event: str, by: list[str] | None = None) -> DataFrame:
    """Events, censorings and persons per distinct duration (and group)."""
    keys = list(by or []) + [F.col(time).cast("double").alias("time")]
    return (df.where(F.col(time).isNotNull())
            .groupBy(*keys)
            .agg(F.count_if(F.col(event) == 1).alias("n_event"),
                 F.count_if(F.col(event) != 1).alias("n_censor"),
                 F.count(F.lit(1)).alias("n_here")))


def _curve_columns(df: DataFrame, z: float) -> DataFrame:
    surv = F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_logs")))
    spread = F.exp(F.lit(z) * F.sqrt(F.col("_var")))
    return (df.withColumn("surv", surv)
            .withColumn("upper", F.when(F.col("surv") > 0,
                                        F.least(F.lit(1.0), F.col("surv") * spread)))
            .withColumn("lower", F.when(F.col("surv") > 0, F.col("surv") / spread)))


def _step_terms(df: DataFrame) -> DataFrame:
    n, d = F.col("n_risk").cast("double"), F.col("n_event").cast("double")
    factor = F.lit(1.0) - d / n
    return df.select(
        "*",
        F.when(factor <= 0, 1).otherwise(0).alias("_zero"),
        F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)).alias("_log"),
        F.coalesce(F.try_divide(d, n * (n - d)), F.lit(0.0)).alias("_g"),
    )


def kaplan_meier(df: DataFrame, time: str = "recency_days", event: str = "is_churned",
                 z: float = Z_95, buckets: int = 32) -> DataFrame:
    """Product-limit curve: one row per distinct duration, ascending.

    n_risk counts durations at or after t (those censored at t are still at
    risk), surv is the product of (1 - n_event / n_risk) up to t, and the band is
    ``surv * exp(+-z * sqrt(V))`` with Greenwood's V, capped at 1, NULL where
    surv is 0.
    """
    table = risk_table(df, time, event)
    edges = quantile_edges(table, "time", buckets)
    at_risk = with_running_sums(table, bucket_from_edges("time", edges, descending=True),
                                [F.col("time").desc()], {"n_risk": "n_here"})
    terms = _step_terms(at_risk)
    running = with_running_sums(terms, bucket_from_edges("time", edges),
                                [F.col("time").asc()],
                                {"_zeros": "_zero", "_logs": "_log", "_var": "_g"})
    return _curve_columns(running, z).select(
        "time",
        F.col("n_risk").cast("bigint").alias("n_risk"),
        F.col("n_event").cast("bigint").alias("n_event"),
        F.col("n_censor").cast("bigint").alias("n_censor"),
        "surv", "upper", "lower",
    )


def kaplan_meier_by(df: DataFrame, by: str, time: str = "recency_days",
                    event: str = "is_churned", z: float = Z_95) -> DataFrame:
    """One curve per group.  Windows are partitioned by group over distinct times only."""
    table = risk_table(df, time, event, [by])
    down = Window.partitionBy(by).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy(by).orderBy(F.col("time").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    terms = _step_terms(table.withColumn("n_risk", F.sum("n_here").over(down)))
    running = (terms.withColumn("_zeros", F.sum("_zero").over(up))
               .withColumn("_logs", F.sum("_log").over(up))
               .withColumn("_var", F.sum("_g").over(up)))
    return _curve_columns(running, z).select(
        by, "time",
        F.col("n_risk").cast("bigint").alias("n_risk"),
        F.col("n_event").cast("bigint").alias("n_event"),
        "surv", "lower", "upper",
    )


def survival_at(curve: DataFrame, features: DataFrame, horizons=(30, 90, 180, 365, 730),
                time: str = "recency_days") -> DataFrame:
    """Survival and band at fixed horizons: the curve row with the largest time <= h.

    Before the first time all three are 1.  at_risk counts persons whose duration
    is at least h.
    """
    spark = curve.sparkSession
    hs = spark.createDataFrame([(int(h),) for h in horizons], "horizon int")
    # The horizon list is the broadcast side: a handful of rows whatever the data.
    pairs = (curve.select("time", "surv", "lower", "upper")
             .join(F.broadcast(hs), F.col("time") <= F.col("horizon"), "inner")
             .groupBy("horizon")
             .agg(F.max_by(F.struct("surv", "lower", "upper"), F.col("time")).alias("s")))
    latest = hs.join(pairs, "horizon", "left")
    at_risk = features.where(F.col(time).isNotNull()).agg(
        *[F.count_if(F.col(time) >= h).alias(f"r{h}") for h in horizons])
    risk_rows = at_risk.select(F.explode(F.array(*[
        F.struct(F.lit(int(h)).alias("horizon"), F.col(f"r{h}").alias("at_risk"))
        for h in horizons])).alias("r")).select("r.*")
    return (latest.join(risk_rows, "horizon")
            .select("horizon",
                    F.coalesce(F.col("s.surv"), F.lit(1.0)).alias("surv"),
                    F.when(F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s.lower")).alias("lower"),
                    F.when(F.col("s").isNull(), F.lit(1.0)).otherwise(F.col("s.upper")).alias("upper"),
                    F.col("at_risk").cast("bigint").alias("at_risk")))


def median_retention(curve: DataFrame) -> DataFrame:
    """Smallest times where surv, the upper and the lower limit reach 0.5 or less."""
    return curve.agg(
        F.min(F.when(F.col("surv") <= 0.5, F.col("time"))).alias("median_time"),
        F.min(F.when(F.col("upper") <= 0.5, F.col("time"))).alias("lower_time"),
        F.min(F.when((F.col("lower") <= 0.5) | F.col("lower").isNull(), F.col("time")))
        .alias("upper_time"),
    )
