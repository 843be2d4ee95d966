"""Feature stage: one row per person with recency, frequency, money and service features.

The roll-up is a single ``groupBy().agg()``, which Spark splits into a map-side
partial aggregate and a final one, so a person holding a large share of all
orders costs one partial row per map task rather than one overloaded reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.operators.orders import MONEY


def snapshot_date(snapshot: str) -> Column:
    """The snapshot as a date literal."""
    return F.to_date(F.lit(snapshot))


def churn_label(frequency: Column | str, recency_days: Column | str, max_frequency: int = 1,
                days: int = 180) -> Column:
    """1 for a person with ``max_frequency`` orders whose last one is over ``days`` old.

    Day ``days`` itself is not churn, a NULL recency is not churn, and a repeat
    buyer never churns.
    """
    f = F.col(frequency) if isinstance(frequency, str) else frequency
    r = F.col(recency_days) if isinstance(recency_days, str) else recency_days
    return F.when((f == max_frequency) & (r > days), F.lit(1)).otherwise(F.lit(0))


def customer_features(master: DataFrame, snapshot: str = "2018-10-17",
                      churn_days: int = 180, **more: Column) -> DataFrame:
    """Per-person features and the churn label from the order master.

    All master rows with a NULL person form one row with a NULL id.  Recency is in
    calendar days from the latest purchase date to ``snapshot`` (negative if the
    purchase is later, NULL if no date); frequency counts the person's master rows;
    the means skip NULLs.  ``more`` names further aggregates over a person's rows.
    """
    value = F.col("order_value").cast(MONEY)
    rolled = master.groupBy("customer_unique_id").agg(
        F.datediff(snapshot_date(snapshot), F.max(F.to_date("order_purchase_ts")))
        .alias("recency_days"),
        F.count("order_id").alias("frequency"),
        F.sum(value).cast("double").alias("monetary_total"),
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("avg_order_value"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        *(column.alias(name) for name, column in more.items()),
    )
    return rolled.withColumn("is_churned", churn_label("frequency", "recency_days", 1, churn_days))


def churned_customers(features: DataFrame) -> DataFrame:
    """Persons labelled churned, with what they were worth."""
    return (features.where(F.col("is_churned") == 1)
            .select("customer_unique_id", "recency_days", "frequency", "monetary_total"))


def churn_class_counts(features: DataFrame) -> DataFrame:
    """Persons per churn label."""
    return features.groupBy("is_churned").agg(F.count(F.lit(1)).alias("customers"))


def churn_rate(features: DataFrame) -> DataFrame:
    """One row: persons, churned persons and the churned percentage (unrounded)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
    ).withColumn("churn_pct", F.try_divide(F.col("churned") * 100.0, F.col("customers")))


def frequency_distribution(features: DataFrame) -> DataFrame:
    """Persons and their summed spend per number of orders."""
    return features.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("monetary_total").cast(MONEY)).cast("double").alias("monetary_total"),
    )
