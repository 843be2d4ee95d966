"""Approximate aggregates that trade exactness for bounded memory on large data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.labels import churn_status_name
from churnflow.operators.prepare import as_feature_doubles
from churnflow.operators.reports import purchase_month


def approx_medians(features: DataFrame, feature_cols, accuracy: int = 10000) -> DataFrame:
    """Sketch median (a value of the column, rank error <= 1/accuracy) and exact count.

    The sketch is merged map-side like any partial aggregate, so its memory per
    task is bounded by ``accuracy`` whatever the data size.
    """
    typed = as_feature_doubles(features, feature_cols)
    pairs = ", ".join(f"'{c}', `{c}`" for c in feature_cols)
    long = typed.select(F.expr(f"stack({len(feature_cols)}, {pairs}) as (feature, value)"))
    found = long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.count("value").alias("values"),
    )
    names = features.sparkSession.createDataFrame([(c,) for c in feature_cols], "feature string")
    return (names.join(found, "feature", "left")
            .select("feature", F.col("median").cast("double").alias("median"),
                    F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values")))


def quantiles_by_status(features: DataFrame, value: str = "recency_days", accuracy: int = 10000,
                        probs=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
                        label: str = "is_churned") -> DataFrame:
    """Sketch quantiles of ``value`` per churn status, with exact counts per status."""
    rows = features.where(F.col(value).isNotNull()).select(
        churn_status_name(label).alias("status"), F.col(value).alias("v"))
    agg = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("persons"),
        F.percentile_approx("v", list(probs), accuracy).alias("qs"),
    )
    qarr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        "status", "persons",
        F.posexplode(F.col("qs")).alias("i", "value"),
    ).select(
        "status", F.element_at(qarr, F.col("i") + 1).alias("q"),
        F.col("persons").cast("bigint").alias("persons"),
        F.col("value").cast("int").alias("value"),
    )


def monthly_persons(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Master rows (exact) and distinct buying persons (HyperLogLog++) per purchase month."""
    return master.groupBy(purchase_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("persons"),
    )
