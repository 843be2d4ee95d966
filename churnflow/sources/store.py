"""Stored layer tables: full replacement on write, row counts from the write itself."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnflow.sources.buckets import write_bucketed


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> int:
    """Store ``df`` at ``path``, replacing any earlier copy, and return the rows written.

    The count is taken by an observation on the write itself, so the data is
    scanned once.  Parquet replacement is not atomic; a table format with a
    transaction log (``fmt="delta"``) gives atomic replacement where installed.
    Parquet is compressed with zstd, which halves ids that snappy leaves as they are.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode(mode)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored layer table."""
    return spark.read.format(fmt).load(path)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made, on any file system that Spark writes to."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str,
                fmt: str = "parquet", bucket_keys: dict[str, str] | None = None,
                buckets: int = 0) -> DataFrame:
    """Store each table unchanged as ``<out_dir>/<name>`` and report rows written.

    The tables don't depend on each other, so their jobs run at the same time and small ones
    fill the tasks that the last of a large one leave free.  If one fails, the others finish and
    the call fails.  Tables in ``bucket_keys`` are stored in ``buckets`` of the given column.
    Returns a DataFrame ``(table_name, row_count)`` with one row per table.
    """
    keys = bucket_keys or {}

    def land(name: str) -> int:
        path = f"{out_dir}/{name}"
        if name in keys:
            return write_bucketed(tables[name], path, keys[name], buckets)
        return write_table(tables[name], path, fmt)

    with ThreadPoolExecutor(max(len(tables), 1)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(land), name) for name in tables}
    counts = [(name, job.result()) for name, job in running.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
