"""Tables that a stream keeps current by appending what each batch changed.

Plain Parquet has no MERGE.  A batch therefore adds the new rows of the keys it changed, and a
mark for each key that has no rows any more; nothing that is stored is rewritten.  On reading,
the newest batch of a key counts.  A batch that is run again, because the job stopped inside it,
replaces its own files and nothing else.

Rows lie in folders by a hash bucket of their first key column, so that a batch can look up its
keys without reading the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKET, BATCH, GONE = "bucket", "batch", "gone"
BUCKETS = 128
ROWS_PER_BUCKET = 2_000_000
ROWS_PER_FILE = 10_000                         # below that, a shuffle costs less than more files


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bucket count for a table expected to hold ``rows`` rows: a bucket is one task's work."""
    return max(4, -(-rows // rows_per_bucket))


def key_bucket(key: str, buckets: int = BUCKETS) -> Column:
    """Stable bucket of a (possibly NULL) key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def bucket_list(df: DataFrame, key: str, buckets: int = BUCKETS) -> list[int]:
    """The distinct buckets of ``df``'s keys: at most ``buckets`` numbers."""
    return sorted(r[0] for r in df.select(key_bucket(key, buckets)).distinct().collect())


def fills_files(rows: DataFrame, buckets: int = BUCKETS) -> bool:
    """Whether each task of ``rows`` has enough of them to write a file of its own for every bucket."""
    tasks = rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    count, number = tasks.agg(F.sum("count"), F.count("task")).first()
    return bool(number) and count >= ROWS_PER_FILE * number * buckets


def append_batch(rows: DataFrame, path: str, batch_id: int, key: str, buckets: int = BUCKETS,
                 in_place: bool = False) -> None:
    """Store a batch's rows by (key bucket, batch); the same batch run again replaces itself.

    ``in_place`` spares a large batch the shuffle (see :func:`fills_files`): every task writes the
    rows that it has, in one file per bucket.
    """
    rows = rows.withColumn(BUCKET, key_bucket(key, buckets)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    # Rebalancing writes a small bucket as one file and splits one that a hot key made large.
    ((rows if in_place else rows.hint("rebalance", F.col(BUCKET)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(BUCKET, BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, only: list[int] | None = None) -> DataFrame:
    """All rows appended so far with their ``batch``, from the buckets ``only`` if given."""
    try:
        rows = spark.read.schema(f"{schema}, {BUCKET} int, {BATCH} bigint").parquet(path)
    except AnalysisException:                  # nothing stored yet
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    return (rows if only is None else rows.where(F.col(BUCKET).isin(only))).drop(BUCKET)


class ChangeTable:
    """A table under ``path`` whose rows are found by ``keys``, kept as appended changes."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str],
                 buckets: int = BUCKETS):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.buckets = keys, buckets

    def write(self, batch_id: int, rows: DataFrame, changed: DataFrame | None = None,
              in_place: bool = False) -> None:
        """Put ``rows`` in place of all earlier rows of their keys and of those in ``changed``.

        A key may have several rows; one that has none in ``rows`` is deleted.  NULL keys match
        each other.  Batches must be numbered in the order in which they count.  A caller who knows
        the keys without rows can mark them in a column ``gone`` of ``rows`` instead of ``changed``.
        ``in_place`` is that of :func:`append_batch`.
        """
        if GONE not in rows.columns:
            rows = rows.withColumn(GONE, F.lit(False))
        if changed is not None:
            keys, new = changed.select(*self.keys).distinct(), rows.select(*self.keys)
            gone = keys.join(new, [keys[k].eqNullSafe(new[k]) for k in self.keys], "left_anti")
            rows = rows.unionByName(gone.withColumn(GONE, F.lit(True)), allowMissingColumns=True)
        append_batch(rows, self.path, batch_id, self.keys[0], self.buckets, in_place)

    def changes(self, only: list[int] | None = None) -> DataFrame:
        """All that was written so far, with ``batch`` and ``gone``, from the buckets ``only`` if given."""
        return read_batches(self.spark, self.path, f"{self.schema}, {GONE} boolean", only)

    def newest(self, changes: DataFrame) -> DataFrame:
        """The last batch's rows and marks of each key in ``changes``, with ``batch`` and ``gone``."""
        latest = Window.partitionBy(*self.keys).orderBy(F.desc(BATCH))
        return changes.withColumn("_age", F.rank().over(latest)).where("_age = 1").drop("_age")

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current rows, from the buckets ``only`` and as of batch ``before`` if given."""
        rows = self.changes(only)
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        return self.newest(rows).where(~F.col(GONE)).drop(GONE, BATCH)

    def compact(self, path: str) -> ChangeTable:
        """A copy at a new ``path`` without outdated rows, with which the stream can go on.

        Do this between two runs, when reading has become slow.
        """
        last = read_batches(self.spark, self.path, self.schema).agg(F.max(BATCH)).first()[0] or 0
        copy = ChangeTable(self.spark, path, self.schema, self.keys, self.buckets)
        copy.write(last, self.read())
        return copy
