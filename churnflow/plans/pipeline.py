"""The daily full refresh: raw extracts to every stored output, stage by stage.

Stages run strictly in order, each reading what the previous one stored.  A
failing stage is rerun whole, up to ``retries`` more times, and later stages do
not start until it succeeds.  Every stored table is replaced on each run, so a
second run over the same inputs leaves identical tables and counts.  The daily
trigger itself belongs to whatever scheduler runs this job.
"""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators.histogram import recency_histogram
from churnflow.operators.survival import kaplan_meier
from churnflow.plans import layers
from churnflow.plans.stages import SNAPSHOT, materialize, modelling_from
from churnflow.plans.summary import summary_rows
from churnflow.schemas import CUSTOMER_FEATURES_SCHEMA, FEATURE_COLUMNS, RAW_FILES
from churnflow.sources.csvio import read_csv_table
from churnflow.sources.store import write_table

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """A stage failed on every attempt."""


def run_stage(name: str, action, retries: int = 2, delay_seconds: float = 0.0):
    """Run ``action()``; on failure rerun it whole, at most ``retries`` more times."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception as exc:
            log.warning("stage %s failed (attempt %d of %d): %s", name, attempt + 1,
                        retries + 1, exc)
            if attempt == retries:
                raise StageFailed(f"stage {name} failed after {retries + 1} attempts") from exc
            time.sleep(delay_seconds)
    return None


def modelling_stage(spark: SparkSession, out_dir: str, predictors=FEATURE_COLUMNS,
                    fmt: str = "parquet") -> dict[str, int]:
    """Model, retention curve and histogram from the exported feature CSV.

    Reads the features back from the CSV export with the declared schema, as a
    separate modelling job would, and stores the model summary, the retention
    curve and the recency histogram.  The default predictors are all six
    features, as the churn report has always used; its summary then records
    that the fit did not converge (see :mod:`churnflow.operators.model`).
    """
    gold = os.path.join(out_dir, layers.GOLD)
    feats = materialize(read_csv_table(spark, os.path.join(gold, "customer_features_csv"),
                                       CUSTOMER_FEATURES_SCHEMA, multi_line=False))
    m = modelling_from(feats, predictors)
    counts = {
        "model_summary": write_table(summary_rows(spark, m, diagnostics=True),
                                     os.path.join(gold, "model_summary"), fmt),
        "retention_curve": write_table(kaplan_meier(feats), os.path.join(gold, "retention_curve"), fmt),
        "recency_histogram": write_table(recency_histogram(spark, feats),
                                         os.path.join(gold, "recency_histogram"), fmt),
    }
    return counts


def daily_refresh(spark: SparkSession, raw_folder: str, out_dir: str, snapshot: str = SNAPSHOT,
                  retries: int = 2, fmt: str = "parquet", raw_format: str = "parquet",
                  files: dict[str, str] | None = None, order_buckets: int | None = None) -> DataFrame:
    """Run raw -> order master -> features -> model outputs; rows per stored table.

    Returns ``(table_name, row_count)`` for the five raw-layer tables,
    orders_master, customer_features, retention_curve and recency_histogram.  For
    ``order_buckets`` see :func:`churnflow.plans.layers.bronze_stage`.
    """
    bronze = run_stage("bronze", lambda: layers.bronze_stage(
        spark, raw_folder, out_dir, fmt, raw_format, files or RAW_FILES, order_buckets).collect(), retries)
    silver = run_stage("silver", lambda: layers.silver_stage(spark, out_dir, fmt, order_buckets), retries)
    gold = run_stage("gold", lambda: layers.gold_stage(spark, out_dir, snapshot, fmt), retries)
    model = run_stage("modelling", lambda: modelling_stage(spark, out_dir, fmt=fmt), retries)
    rows = [(r["table_name"], int(r["row_count"])) for r in bronze]
    rows += [("orders_master", silver), ("customer_features", gold),
             ("retention_curve", model["retention_curve"]),
             ("recency_histogram", model["recency_histogram"])]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


__all__ = ["StageFailed", "daily_refresh", "modelling_stage", "run_stage"]
