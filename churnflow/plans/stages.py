"""The stages of the retail pipeline as reusable building blocks.

Each stage reads the raw extracts (or the previous stage's output) from a
folder given by the caller, so the same code runs on a laptop folder or a
cluster's shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.features import customer_features
from churnflow.operators.model import LogitFit, fit_logit, score
from churnflow.operators.orders import orders_master
from churnflow.operators.prepare import KEY, model_frame, with_set
from churnflow.schemas import FEATURE_COLUMNS, MODEL_FEATURES
from churnflow.session import checkpoint_dir
from churnflow.sources.raw import read_raw_tables

SNAPSHOT = "2018-10-17"
SEED = 42
TRAIN_FRACTION = 0.8


def raw(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five raw extracts of ``folder`` by layer name (lazy)."""
    return read_raw_tables(spark, folder, fmt=fmt)


def master_from(tables: dict[str, DataFrame]) -> DataFrame:
    """The order master from raw tables keyed by layer name."""
    return orders_master(tables["orders"], tables["customers"], tables["payments"],
                         tables["reviews"])


def master(spark: SparkSession, folder: str) -> DataFrame:
    """The order master built from the raw extracts in ``folder``."""
    return master_from(raw(spark, folder))


def features(spark: SparkSession, folder: str, snapshot: str = SNAPSHOT) -> DataFrame:
    """Customer features built from the raw extracts in ``folder``."""
    return customer_features(master(spark, folder), snapshot)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several passes will read.

    The rows are written to the session's shared checkpoint folder, so later
    passes (medians, split, each fitting iteration) read them back instead of
    recomputing the joins, and a lost executor does not send them back to the
    raw files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass
class Modelling:
    """What the model queries share: the features, the imputed and split frame, and the fit."""

    features: DataFrame
    labelled: DataFrame
    predictors: tuple[str, ...]

    @cached_property
    def fit(self) -> LogitFit:
        """The churn model, fitted on the training persons when first asked for."""
        return fit_logit(self.train, list(self.predictors))

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "test")

    def scored_test(self) -> DataFrame:
        return score(self.test, self.fit)


def modelling_from(feats: DataFrame, predictors=MODEL_FEATURES, seed: int = SEED,
                   fraction: float = TRAIN_FRACTION) -> Modelling:
    """Impute stored features with all-person medians and split the persons."""
    labelled = materialize(with_set(model_frame(feats), KEY, seed, fraction))
    return Modelling(feats, labelled, tuple(predictors))


def modelling(spark: SparkSession, folder: str, predictors=MODEL_FEATURES,
              snapshot: str = SNAPSHOT) -> Modelling:
    """Build the features from the raw extracts in ``folder`` and prepare the churn model."""
    return modelling_from(materialize(features(spark, folder, snapshot)), predictors)


__all__ = ["FEATURE_COLUMNS", "MODEL_FEATURES", "Modelling", "features", "master", "master_from",
           "materialize", "modelling", "modelling_from", "raw"]
