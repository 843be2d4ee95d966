"""A tree-ensemble churn classifier on features that do not define the label.

Recency and frequency define the churn label, so they are left out.
Gradient-boosted trees from MLlib train distributed, one tree per pass.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

# Features that describe spend and service, not the label's own inputs.
SAFE_FEATURES = ("monetary_total", "avg_order_value", "avg_review_score", "avg_delivery_days")
UNKNOWN = -1.0e6                               # below every known value, so a split can tell it apart


def _design(df: DataFrame, features) -> DataFrame:
    known = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(UNKNOWN)) for c in features})
    return VectorAssembler(inputCols=list(features), outputCol="_x").transform(known)


def boosted_churn_scores(labelled: DataFrame, key: str = "customer_unique_id",
                         label: str = "is_churned", max_iter: int = 40, max_depth: int = 4,
                         seed: int = 42, features=SAFE_FEATURES) -> DataFrame:
    """Fit on rows with split 'train', score rows with split 'test'.

    Returns ``(key, probability, predicted)`` for the test rows, with predicted
    1 when the probability is above 0.5.
    """
    train = _design(labelled.where(F.col("split") == "train"), features).select(
        "_x", F.col(label).cast("double").alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=max_iter,
                              maxDepth=max_depth, seed=seed, stepSize=0.1).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(_design(labelled.where(F.col("split") == "test"), features))
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        key, prob.alias("probability"),
        (prob > F.lit(0.5)).cast("int").alias("predicted"),
    )
