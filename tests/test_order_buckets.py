"""Raw tables in buckets by order, concurrent landing, and exports that follow the data."""

from __future__ import annotations

import os
import re
import threading

import pytest
from pyspark.sql import functions as F

from churnflow.operators.orders import orders_master
from churnflow.plans import layers
from churnflow.schemas import RAW_FILES
from churnflow.sources.buckets import read_bucketed, write_bucketed
from churnflow.sources.csvio import read_csv_table, write_csv_table
from churnflow.sources.store import land_tables
from tests.edge_data import frames


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_joins_over_buckets_need_no_shuffle_by_order(spark, scratch):
    raw = os.path.join(scratch, "raw")
    extracts = frames(spark)
    extracts.setdefault("items", spark.createDataFrame([("o1", 1)], "order_id string, order_item_id int"))
    for name, table in extracts.items():
        table.write.parquet(os.path.join(raw, f"{RAW_FILES[name]}.parquet"))
    plain, bucketed = os.path.join(scratch, "plain"), os.path.join(scratch, "bucketed")
    layers.bronze_stage(spark, raw, plain)
    for _ in range(2):                         # a rerun replaces the tables
        counts = layers.bronze_stage(spark, raw, bucketed, order_buckets=3)
    assert {r.table_name: r.row_count for r in counts.collect()} == {
        n: t.count() for n, t in layers.bronze_tables(spark, plain).items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        masters = []
        for tables in (layers.bronze_tables(spark, plain),
                       layers.bronze_tables(spark, bucketed, order_buckets=3)):
            masters.append(orders_master(*(tables[n] for n in ("orders", "customers", "payments", "reviews"))))
        shuffled = [re.findall(r"Exchange hashpartitioning\((\w+)#", _plan(m)) for m in masters]
        assert shuffled[0].count("order_id") == 3 and set(shuffled[1]) == {"customer_id"}
        assert sorted(map(str, masters[0].collect())) == sorted(map(str, masters[1].collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_bucketed_tables_keep_null_keys_and_replace_earlier_copies(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("a", 1)], "id string, `n x` int")
    assert write_bucketed(rows, path, "id", 4) == 4 and write_bucketed(rows.limit(0), path, "id", 2) == 0
    assert write_bucketed(rows, path, "id", 2) == 4
    assert sorted(map(str, read_bucketed(spark, path, "id", 2).collect())) == sorted(map(str, rows.collect()))


def test_bucketed_tables_without_rows_can_be_read(spark, scratch):
    path = os.path.join(scratch, "t")
    grouped = spark.createDataFrame([("a", 1)], "id string, n int").where("n > 1").groupBy("id").count()
    assert write_bucketed(grouped, path, "id", 4) == 0
    assert read_bucketed(spark, path, "id", 4).dtypes == grouped.dtypes
    assert read_bucketed(spark, path, "id", 4).isEmpty()


def test_landings_overlap_and_one_failure_fails_the_stage(spark, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=60)    # passes only if two landings run at once

    def write(df, path, fmt):
        both.wait()
        if path.endswith("bad"):
            raise ValueError("disk full")
        return df.count()

    monkeypatch.setattr("churnflow.sources.store.write_table", write)
    table = spark.range(3)
    assert land_tables(spark, {"a": table, "b": table}, scratch).agg(F.sum("row_count")).first()[0] == 6
    with pytest.raises(ValueError, match="disk full"):
        land_tables(spark, {"a": table, "bad": table}, scratch)


@pytest.mark.parametrize("partitions, files", [(1, 2), (5, 5)])
def test_csv_files_follow_the_data(spark, scratch, partitions, files):
    path = os.path.join(scratch, "csv")
    table = spark.range(0, 40, 1, partitions)
    write_csv_table(table, path, least_parts=2)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == files
    assert read_csv_table(spark, path, "id bigint", multi_line=False).count() == 40
