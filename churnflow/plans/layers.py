"""The stored layers of the daily pipeline: raw, order master, features, model outputs.

Every stage reads what the previous one stored and replaces its own tables
completely, so a rerun over the same inputs leaves the same tables and counts.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators.features import churn_class_counts, customer_features
from churnflow.operators.orders import orders_master
from churnflow.schemas import RAW_FILES, RAW_SCHEMAS
from churnflow.sources.buckets import read_bucketed
from churnflow.sources.csvio import read_csv_table, write_csv_table
from churnflow.sources.raw import read_raw_tables
from churnflow.sources.store import land_tables, read_table, write_table

log = logging.getLogger(__name__)

FREE_TEXT = {"reviews"}                        # raw tables whose texts may hold line breaks
ORDER_KEYED = ["orders", "payments", "reviews"]    # what the order master joins by order
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def bronze_stage(spark: SparkSession, raw_folder: str, out_dir: str, fmt: str = "parquet",
                 raw_format: str = "parquet", files: dict[str, str] | None = None,
                 order_buckets: int | None = None) -> DataFrame:
    """Land every raw extract unchanged as ``<out_dir>/bronze/<name>``; rows per table.

    With ``order_buckets`` the tables that meet by order are stored in so many buckets of their
    order id, which spares every reader the shuffle (Parquet only).
    """
    return store_bronze(spark, read_raw_tables(spark, raw_folder, fmt=raw_format, files=files or RAW_FILES),
                        out_dir, fmt, order_buckets)


def store_bronze(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet",
                 order_buckets: int | None = None) -> DataFrame:
    """Replace the raw layer by ``tables``; rows per table."""
    keys = dict.fromkeys(ORDER_KEYED, "order_id") if order_buckets else {}
    counts = land_tables(spark, tables, os.path.join(out_dir, BRONZE), fmt, keys, order_buckets or 0)
    for r in counts.collect():
        log.info("bronze %s: %d rows written", r["table_name"], r["row_count"])
    return counts


def bronze_tables(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                  order_buckets: int | None = None) -> dict[str, DataFrame]:
    """The stored raw-layer tables by name; ``order_buckets`` as they were landed with."""
    place = lambda name: os.path.join(out_dir, BRONZE, name)
    return {n: read_bucketed(spark, place(n), "order_id", order_buckets)
            if order_buckets and n in ORDER_KEYED else read_table(spark, place(n), fmt) for n in RAW_FILES}


def silver_stage(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                 order_buckets: int | None = None) -> int:
    """Build the order master from the raw layer and store it; returns rows written."""
    t = bronze_tables(spark, out_dir, fmt, order_buckets)
    master = orders_master(t["orders"], t["customers"], t["payments"], t["reviews"])
    rows = write_table(master, os.path.join(out_dir, SILVER, "orders_master"), fmt)
    log.info("silver orders_master: %d rows written", rows)
    return rows


def gold_stage(spark: SparkSession, out_dir: str, snapshot: str, fmt: str = "parquet") -> int:
    """Build the customer features from the stored master and store three copies.

    The table itself, a plain Parquet copy and a CSV export (header row, no
    index) for the modelling stage.  Returns the rows written.
    """
    master = read_table(spark, os.path.join(out_dir, SILVER, "orders_master"), fmt)
    return store_features(customer_features(master, snapshot), os.path.join(out_dir, GOLD), fmt)


def store_features(features: DataFrame, gold: str, fmt: str = "parquet") -> int:
    """Store the customer features under ``gold`` as table, Parquet copy and CSV parts.

    Logs the rows written and the persons per label, and returns the rows.
    """
    spark = features.sparkSession
    rows = write_table(features, os.path.join(gold, "customer_features"), fmt)
    stored = read_table(spark, os.path.join(gold, "customer_features"), fmt)
    stored.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(gold, "customer_features_parquet"))
    write_csv_table(stored, os.path.join(gold, "customer_features_csv"), least_parts=2)
    log.info("gold customer_features: %d rows written", rows)
    for r in churn_class_counts(stored).collect():
        log.info("gold is_churned=%s: %d persons", r["is_churned"], r["customers"])
    return rows


def csv_bronze_stage(spark: SparkSession, csv_folder: str, out_dir: str,
                     fmt: str = "parquet") -> DataFrame:
    """Land raw extracts delivered as CSV folders ``<csv_folder>/<name>``.

    Each folder is read with a header row and the declared schema.  Only reviews
    are read as records over several lines, one task per file; all other files
    can be split.  Quoted line breaks stay inside their record, and NULL (empty unquoted field) stays apart
    from empty text (``""``).  Returns rows written per table.
    """
    tables = {name: read_csv_table(spark, os.path.join(csv_folder, name), RAW_SCHEMAS[name],
                                   multi_line=name in FREE_TEXT)
              for name in RAW_FILES}
    return land_tables(spark, tables, os.path.join(out_dir, BRONZE), fmt)
