"""Global order without a single task: positions and running sums by ordered buckets.

A window with an ORDER BY but no PARTITION BY runs in one task over every row.
Instead, each row gets a bucket number that rises with the sort order (a hash
prefix, or quantile edges of a value).  Per-bucket totals form a table with one
row per bucket; its running offsets are taken there and broadcast back (its size
is bounded by the bucket count, not by the data), and the exact position or
running sum of each row is its bucket's offset plus a window partitioned by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.session import checkpoint_dir

_BUCKET = "_ord_bucket"
BUCKET_COLUMN = "_range_bucket"


def _search_tree(x: Column, edges: list[float], lo: int, hi: int) -> Column:
    """Index of the first edge above x within edges[lo:hi], as nested CASE expressions."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(x < F.lit(edges[mid]), _search_tree(x, edges, lo, mid)) \
        .otherwise(_search_tree(x, edges, mid + 1, hi))


def quantile_edges(df: DataFrame, value: str, buckets: int = 256,
                   relative_error: float = 0.0005) -> list[float]:
    """Distinct approximate quantile edges of ``value`` splitting it into ``buckets`` parts.

    At most ``buckets - 1`` numbers reach the driver, whatever the data size.
    """
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(value, probs, relative_error))) if probs else []


def bucket_from_edges(value: str, edges: list[float], descending: bool = False) -> Column:
    """Bucket number of ``value`` between sorted ``edges``; NULLs get the last bucket."""
    x = F.col(value).cast("double")
    idx = _search_tree(x, edges, 0, len(edges))
    top = len(edges)
    ranked = (F.lit(top) - idx) if descending else idx
    return F.when(x.isNull(), F.lit(top + 1)).otherwise(ranked)


def quantile_bucket(df: DataFrame, value: str, buckets: int = 256,
                    relative_error: float = 0.0005, descending: bool = False) -> Column:
    """A bucket number that never falls as ``value`` rises (or falls, if descending).

    Edges are approximate quantiles, so buckets hold similar row counts; equal
    values always share a bucket.  NULLs get the last bucket.
    """
    return bucket_from_edges(value, quantile_edges(df, value, buckets, relative_error), descending)


def range_bucketed(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with a bucket column from Spark's range partitioner over ``order``, materialized.

    The partitioner samples the full sort key, so even a value shared by a large
    share of the rows is split across buckets by the later keys.  The tagged rows
    are checkpointed once, so bucket totals and positions read the same buckets.
    Use ``F.col(BUCKET_COLUMN)`` as the bucket of :func:`with_global_position`.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *order).withColumn(BUCKET_COLUMN, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def hash_prefix_bucket(hex_hash: Column | str, digits: int = 3) -> Column:
    """Bucket from the leading hex digits of a hex hash: order-preserving, 16**digits buckets."""
    c = F.col(hex_hash) if isinstance(hex_hash, str) else hex_hash
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("int")


def _offsets(df: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Per-bucket totals and the running totals of all earlier buckets (small table)."""
    per_bucket = df.groupBy(_BUCKET).agg(*[agg.alias(name) for name, agg in totals.items()])
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        _BUCKET,
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}") for name in totals],
    )


def with_global_position(df: DataFrame, bucket: Column, order: list[Column],
                         name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the global order ``order``.

    ``bucket`` must not fall along ``order``; rows are numbered within their
    bucket and shifted by the number of rows in earlier buckets.  ``df`` is read
    twice (bucket totals, then the rows), so materialize an expensive input.
    """
    tagged = df.withColumn(_BUCKET, bucket)
    offsets = _offsets(tagged, {"rows": F.count(F.lit(1))})
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    return (tagged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(name, F.row_number().over(w) + F.col("_off_rows"))
            .drop(_BUCKET, "_off_rows", BUCKET_COLUMN))


def with_running_sums(df: DataFrame, bucket: Column, order: list[Column],
                      sums: dict[str, str]) -> DataFrame:
    """Add inclusive running sums ``{new_name: column}`` along the global order ``order``.

    Rows should be unique in ``order`` (group equal keys first); the sum then
    covers every row up to and including the current one.
    """
    tagged = df.withColumn(_BUCKET, bucket)
    offsets = _offsets(tagged, {n: F.sum(F.col(c)) for n, c in sums.items()})
    w = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), _BUCKET)
    for n, c in sums.items():
        out = out.withColumn(n, F.sum(F.col(c)).over(w) + F.col(f"_off_{n}"))
    return out.drop(_BUCKET, *[f"_off_{n}" for n in sums])
