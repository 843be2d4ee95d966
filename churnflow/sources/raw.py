"""Raw extracts: one file (or folder) per source table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnflow.schemas import RAW_FILES


def read_raw_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
                   files: dict[str, str] | None = None) -> DataFrame:
    """Read the extract behind raw-layer table ``name`` from ``folder``.

    ``files`` maps layer names to file stems; the default is the marketplace
    manifest in :data:`churnflow.schemas.RAW_FILES`.
    """
    stem = (files or RAW_FILES)[name]
    return spark.read.format(fmt).load(os.path.join(folder, f"{stem}.{fmt}"))


def read_raw_tables(spark: SparkSession, folder: str, names=None, fmt: str = "parquet",
                    files: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read several extracts at once; returns layer name -> DataFrame (lazy)."""
    manifest = files or RAW_FILES
    return {n: read_raw_table(spark, folder, n, fmt, manifest) for n in (names or manifest)}
