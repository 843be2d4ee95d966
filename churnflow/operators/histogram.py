"""Histograms on shared bins: the data behind the per-class distribution plots.

With B bins over the range [lo_x, hi_x] of all classes together the width is
w = (hi_x - lo_x) / (B - 1) and the first bin is centred on a multiple of w:
origin = w/2 + w * floor((lo_x - w/2) / w), bin = ceil((x - origin) / w) - 1,
clamped to 0..B-1; bins are closed on the right and the first also holds its
left edge.  A constant column has one bin 0 with lo = hi = x.  Empty bins are
reported with n = 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.labels import ACTIVE, CHURNED, churn_status_name


def _binned(long: DataFrame, bins: int) -> tuple[DataFrame, DataFrame]:
    """Per (feature, status, bin) counts for long rows (feature, status, x)."""
    ranges = long.groupBy("feature").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    w = (F.col("_max") - F.col("_min")) / F.lit(bins - 1)
    origin = w / 2 + w * F.floor((F.col("_min") - w / 2) / w)
    spec = ranges.select(
        "feature", "_min", "_max",
        F.when(F.col("_max") > F.col("_min"), w).alias("_w"),
        F.when(F.col("_max") > F.col("_min"), origin).alias("_origin"),
    )
    # One row per feature: bounded by the caller's feature list.
    tagged = long.join(F.broadcast(spec), "feature")
    raw_bin = F.ceil((F.col("x") - F.col("_origin")) / F.col("_w")) - 1
    bin_no = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(
        F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1))).cast("int")
    counts = tagged.groupBy("feature", "status", bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts, spec


def histograms(spark: SparkSession, long: DataFrame, feature_names, bins: int = 40,
               statuses=(ACTIVE, CHURNED)) -> DataFrame:
    """Counts per feature, status and bin over bins shared by all statuses.

    ``long`` holds rows (feature, status, x); NULL x are ignored.  Every feature
    gets all ``bins`` bins for every status, empty ones with n = 0.
    """
    long = long.where(F.col("x").isNotNull() & ~F.isnan("x"))
    counts, spec = _binned(long, bins)
    grid_rows = [(f, s, b) for f in feature_names for s in statuses for b in range(bins)]
    grid = spark.createDataFrame(grid_rows, "feature string, status string, bin int")
    # Features x statuses x bins: bounded by the caller's lists, not by the data.
    cells = F.broadcast(grid).join(spec, "feature")
    cells = cells.where(F.col("_w").isNotNull() | (F.col("bin") == 0))
    lo = F.when(F.col("_w").isNull(), F.col("_min")).otherwise(
        F.col("_origin") + F.col("bin") * F.col("_w"))
    hi = F.when(F.col("_w").isNull(), F.col("_max")).otherwise(lo + F.col("_w"))
    return (cells.join(counts, ["feature", "status", "bin"], "left")
            .select("feature", "status", "bin",
                    lo.cast("double").alias("lo"), hi.cast("double").alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def feature_histograms(spark: SparkSession, features: DataFrame, feature_cols, bins: int = 40,
                       label: str = "is_churned") -> DataFrame:
    """Per-status histograms of several features, each on its own shared bins."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in feature_cols)
    long = features.select(
        churn_status_name(label).alias("status"),
        F.expr(f"stack({len(feature_cols)}, {pairs}) as (feature, x)"),
    ).where(F.col("status").isNotNull())
    return histograms(spark, long, list(feature_cols), bins)


def recency_histogram(spark: SparkSession, features: DataFrame, value: str = "recency_days",
                      bins: int = 40, label: str = "is_churned") -> DataFrame:
    """Persons per recency bin and churn status: (status, bin, lo, hi, n)."""
    return (feature_histograms(spark, features, [value], bins, label)
            .drop("feature"))
