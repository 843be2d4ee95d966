"""Tables kept as appended changes against a plain Python model of the same table."""

from __future__ import annotations

import os

import pytest

from churnflow.streaming.tables import ChangeTable, bucket_list, key_bucket

SCHEMA = "k string, v bigint"


def _rows(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda t: (t[0] is None, t[0] or "", t[1]))


def _model_upsert(table, changed, new):
    kept = [(k, v) for k, v in table if k not in changed]
    return sorted(kept + new, key=lambda t: (t[0] is None, t[0] or "", t[1]))


@pytest.fixture()
def table(spark, scratch):
    return ChangeTable(spark, os.path.join(scratch, "t"), SCHEMA, ["k"], 4)


def test_changes_replace_delete_and_run_again(spark, scratch, table):
    assert _rows(table.read()) == []
    # One hot key holds most rows; a NULL key and several single-row keys sit beside it.
    first = [("hot", i) for i in range(300)] + [(None, 1), (None, 2)] + [(f"k{i}", i) for i in range(20)]
    table.write(0, spark.createDataFrame(first, SCHEMA))
    before = _model_upsert([], set(), first)
    assert _rows(table.read()) == before

    # Replace the hot key with fewer rows, give k3 two rows, delete k5 and the NULL key.
    changed = ["hot", "k3", "k5", None, "new"]
    new = [("hot", 7), ("hot", 8), ("k3", 30), ("k3", 31), ("new", 0)]
    changed_df = spark.createDataFrame([(k,) for k in changed], "k string")
    new_df = spark.createDataFrame(new, SCHEMA)
    after = _model_upsert(before, set(changed), new)
    for _ in range(2):                         # a restarted batch leaves the table as it is
        table.write(1, new_df, changed_df)
        assert _rows(table.read()) == after
        assert _rows(table.read(before=1)) == before

    # A batch adds its changed keys only, and a compacted copy goes on with later batches.
    stored = spark.read.parquet(table.path)
    assert stored.where("batch = 1").count() == len(new) + 2
    copy = table.compact(os.path.join(scratch, "copy"))
    assert _rows(copy.read()) == after and spark.read.parquet(copy.path).count() == len(after)
    copy.write(2, spark.createDataFrame([("k3", 5)], SCHEMA))
    assert _rows(copy.read()) == _model_upsert(after, {"k3"}, [("k3", 5)])


def test_changes_empty_a_bucket(spark, table):
    rows = [(f"k{i}", i) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    table.write(0, df)
    # Delete every key of one bucket: that bucket must read back empty.
    bucket_of = {r["k"]: r["b"] for r in df.select("k", key_bucket("k", 4).alias("b")).collect()}
    target = min(bucket_of.values())
    gone = [k for k, b in bucket_of.items() if b == target]
    table.write(1, spark.createDataFrame([], SCHEMA), spark.createDataFrame([(k,) for k in gone], "k string"))
    assert _rows(table.read()) == sorted((k, v) for k, v in rows if k not in gone)
    assert table.read([target]).count() == 0 and target not in bucket_list(table.read(), "k", 4)
