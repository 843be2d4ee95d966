"""Hold-out evaluation: accuracy, ROC curve and AUC with tied scores sharing credit.

The ROC curve needs running totals in falling score order.  Rows are first
grouped by score (so any number of tied rows becomes one row), then the running
totals come from :mod:`churnflow.operators.ordered`, which never gathers all
scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.operators.ordered import (
    BUCKET_COLUMN,
    bucket_from_edges,
    quantile_edges,
    range_bucketed,
    with_running_sums,
)


def class_totals(scored: DataFrame, label: str = "is_churned") -> DataFrame:
    """Rows, positives and negatives of a labelled set."""
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(label) == 1).alias("n_pos"),
        F.count_if(F.col(label) == 0).alias("n_neg"),
    )


def accuracy(scored: DataFrame, label: str = "is_churned",
             predicted: str = "predicted") -> DataFrame:
    """Rows, correct predictions, predicted positives and their share correct.

    The share is NULL if no row has a prediction.
    """
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(predicted) == F.col(label)).alias("correct"),
        F.count_if(F.col(predicted) == 1).alias("predicted_pos"),
        F.count(predicted).alias("_predicted"),
    ).withColumn("accuracy", F.when(F.col("_predicted") > 0, F.try_divide(
        F.col("correct").cast("double"), F.col("test_rows")))).drop("_predicted")


def score_counts(scored: DataFrame, score: str = "probability",
                 label: str = "is_churned") -> DataFrame:
    """Positives and negatives per distinct score."""
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _falling_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Stored score counts in range buckets of falling scores; rows without a score are left out."""
    counts = score_counts(scored, score, label).where(F.col("threshold").isNotNull())
    return range_bucketed(counts, [F.col("threshold").desc()])


def roc_curve(scored: DataFrame, score: str = "probability",
              label: str = "is_churned") -> DataFrame:
    """One ROC point per distinct score, with the trapezoid area to the previous point.

    tp and fp count positives and negatives scored at or above the threshold; the
    previous point is that of the next higher threshold, or (0, 0).  The areas
    sum to the AUC.
    """
    counts = _falling_counts(scored, score, label)
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")).first()
    n_pos, n_neg = int(totals["n_pos"] or 0), int(totals["n_neg"] or 0)
    run = with_running_sums(counts, F.col(BUCKET_COLUMN), [F.col("threshold").desc()],
                            {"tp": "pos", "fp": "neg"})
    tpr = F.try_divide(F.col("tp").cast("double"), F.lit(n_pos))
    fpr = F.try_divide(F.col("fp").cast("double"), F.lit(n_neg))
    prev_tpr = F.try_divide((F.col("tp") - F.col("pos")).cast("double"), F.lit(n_pos))
    prev_fpr = F.try_divide((F.col("fp") - F.col("neg")).cast("double"), F.lit(n_neg))
    return run.select(
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        tpr.alias("tpr"),
        fpr.alias("fpr"),
        ((fpr - prev_fpr) * (tpr + prev_tpr) / F.lit(2.0)).alias("area"),
    )


def auc(scored: DataFrame, score: str = "probability", label: str = "is_churned") -> DataFrame:
    """One row: n_pos, n_neg and the AUC (NULL when a class is empty).

    AUC = (pairs ranked correctly + half the tied pairs) / (n_pos * n_neg), the
    Mann-Whitney form, independent of row order.
    """
    run = with_running_sums(_falling_counts(scored, score, label), F.col(BUCKET_COLUMN),
                            [F.col("threshold").desc()], {"tp": "pos"})
    return _area(run)


def auc_per_group(scored: DataFrame, group: str, score: str = "probability",
                  label: str = "is_churned") -> DataFrame:
    """The AUC of every group's rows in one go: ``group, n_pos, n_neg, auc``, for a few groups.

    One global order by group and falling score serves all groups; the positives of earlier
    groups are then taken off again.
    """
    order = [F.col(group), F.col("threshold").desc()]
    counts = scored.where(F.col(score).isNotNull()).groupBy(group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    run = with_running_sums(range_bucketed(counts, order), F.col(BUCKET_COLUMN), order, {"tp": "pos"})
    first = run.groupBy(group).agg(F.min(F.col("tp") - F.col("pos")).alias("before"))
    return (run.join(F.broadcast(first), group).groupBy(group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("before") - F.col("pos") / 2)).alias("wins"))
        .select(group, "n_pos", "n_neg", F.try_divide("wins", F.col("n_pos").cast("double") * F.col("n_neg"))
                .alias("auc")))


def _area(run: DataFrame) -> DataFrame:
    """The AUC row from counts ``pos, neg`` per score or bin and running positives ``tp``."""
    wins = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / F.lit(2.0))
    return run.agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    ).select(
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )


def approx_auc(scored: DataFrame, score: str = "probability", label: str = "is_churned",
               bins: int = 256, relative_error: float = 0.0002) -> DataFrame:
    """AUC from about ``2 * bins`` score bins, with no sort of the scores.

    Approximate quantiles of the scores are bins of their own and so are the gaps between them.
    A score that many rows share is such a quantile, and its ties rightly count half.  A gap
    holds at most ``1 / bins + 2 * relative_error`` of the rows, and only different scores that
    share a gap are misjudged, so the error is at most that share: 0.0043 by default.
    """
    rows = scored.where(F.col(score).isNotNull())
    edges = quantile_edges(rows, score, bins, relative_error)
    place = bucket_from_edges(score, edges) * 2 + F.when(F.col(score).isin(edges), 0).otherwise(1)
    counts = rows.groupBy(place.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # The window runs over one row per bin, whatever the data size.
    return _area(counts.withColumn("tp", F.sum("pos").over(Window.orderBy(F.desc("bin")))))
