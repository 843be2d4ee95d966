"""Global positions, running sums and exact percentiles against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnflow.operators.ordered import (
    hash_prefix_bucket,
    quantile_bucket,
    with_global_position,
    with_running_sums,
)
from churnflow.operators.prepare import train_test_split
from churnflow.operators.quantiles import exact_percentiles


def test_global_position_matches_sorted_order(spark):
    rng = random.Random(1)
    rows = [(f"k{i:04d}", float(rng.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    bucket = quantile_bucket(df, "v", 8, descending=True)
    got = with_global_position(df, bucket, [F.col("v").desc(), F.col("k").asc()]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 501))
    assert [(r.k, r.v) for r in by_pos] == expected


def test_running_sums_match_cumulative(spark):
    rows = [(float(t), t % 3) for t in range(200)]
    df = spark.createDataFrame(rows, "t double, c int")
    out = with_running_sums(df, quantile_bucket(df, "t", 6), [F.col("t").asc()], {"run": "c"})
    got = {r.t: r.run for r in out.collect()}
    total = 0
    for t, c in rows:
        total += c
        assert got[t] == total


def test_hash_prefix_bucket_is_order_preserving(spark):
    df = spark.createDataFrame([("0a1f",), ("0a20",), ("ffff",), ("1000",)], "h string")
    got = {r.h: r.b for r in df.select("h", hash_prefix_bucket("h", 2).alias("b")).collect()}
    assert got["0a1f"] == got["0a20"] < got["1000"] < got["ffff"]


def test_split_sizes_and_disjointness(spark):
    ids = [f"p{i}" for i in range(1001)] + [None]
    df = spark.createDataFrame([(i,) for i in ids], "customer_unique_id string")
    split = train_test_split(df, "customer_unique_id", 42, 0.8, hash_digits=1).collect()
    assert len(split) == 1002
    assert sorted(r["rank"] for r in split) == list(range(1, 1003))
    assert sum(r.split == "train" for r in split) == 801
    import hashlib
    expected = sorted(ids, key=lambda i: (hashlib.md5(("42:" + (i or "")).encode()).hexdigest(),
                                          i is None, i or ""))
    assert [r.customer_unique_id for r in sorted(split, key=lambda r: r["rank"])] == expected


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(300)], "customer_unique_id string")
    a = train_test_split(df.repartition(1), "customer_unique_id").collect()
    b = train_test_split(df.repartition(9), "customer_unique_id").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("accuracy, bracket", [(50, 2.0), (20000, 2.0), (10, 0.0)])
def test_exact_percentiles_match_numpy(spark, accuracy, bracket):
    """A bracket without width misses most ranks, which must not change the result."""
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=700), np.full(300, 0.25), [np.nan]])
    rows = [("a", float(v)) for v in values] + [("b", float(v)) for v in range(1, 5)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(g, p): (v, m) for g, p, v, m in exact_percentiles(df, "g", "x", probs, accuracy,
                                                              bracket)}
    clean = values[~np.isnan(values)]
    for p in probs:
        assert got[("a", p)][0] == pytest.approx(float(np.quantile(clean, p)), abs=1e-12)
        assert got[("a", p)][1] == len(clean)
    assert got[("b", 0.5)][0] == 2.5
    assert ("c", 0.5) not in got


def test_range_buckets_split_a_hot_tie(spark):
    from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed
    rows = [(f"k{i:04d}", 0.5) for i in range(600)] + [(f"z{i}", 0.9) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, v double")
    order = [F.col("v").desc(), F.col("k").asc()]
    tagged = range_bucketed(df, order, partitions=6)
    assert tagged.select(BUCKET_COLUMN).distinct().count() > 1
    got = with_global_position(tagged, F.col(BUCKET_COLUMN), order).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.k, r.v) for r in sorted(got, key=lambda r: r.position)] == expected
    assert BUCKET_COLUMN not in tagged.drop(BUCKET_COLUMN).columns
