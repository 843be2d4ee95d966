"""Raw tables stored in buckets of their order id, so that joins on it need no shuffle.

Every order stage groups and joins its inputs by order.  Stored in equal numbers of buckets, all
rows of an order lie in files with the same number, which Spark reads in the same task: the
shuffle is paid once on landing and saved by every later reader.  The files are plain Parquet and
can also be read by path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _catalog_name(path: str) -> str:
    return f"bucketed_{hashlib.md5(path.encode()).hexdigest()}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> int:
    """Store ``df`` at ``path`` in ``buckets`` files by ``key``, replacing any earlier copy.

    Choose the number so that a bucket is one task's work (a few hundred MB), and the same for
    all tables that meet.  Returns the rows written.
    """
    spark = df.sparkSession
    forget_bucketed(spark, path)
    obs = Observation()
    (df.repartition(buckets, key).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.format("parquet").mode("overwrite").option("compression", "zstd").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(_catalog_name(path)))
    return int(obs.get["rows"])


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Read a table of :func:`write_bucketed`, also in a session that didn't write it."""
    name = _catalog_name(path)
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException:                  # without rows there are no files
        schema = spark.table(name).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def forget_bucketed(spark: SparkSession, path: str) -> None:
    """Take a table of :func:`write_bucketed` out of the session's catalog; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(path)}")


@contextmanager
def whole_buckets(spark: SparkSession) -> Iterator[None]:
    """Copy bucketed tables inside this block without a shuffle.

    Spark reads a table by its buckets only where a join or grouping needs them.  Here it always
    does, so that :func:`write_bucketed` finds the rows dealt out as it wants them.
    """
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
