"""Erasing lapsed customers from stored layers; all persons and orders are made up."""

from __future__ import annotations

import os
from pathlib import Path

from churnflow.plans import jobs, layers
from churnflow.plans.erasure import erase_lapsed, replace_layers
from churnflow.schemas import RAW_FILES, RAW_SCHEMAS
from churnflow.sources.raw import read_raw_tables
from churnflow.sources.store import land_tables

OLD, NEW = "2017-10-16 23:59:59", "2017-10-17 00:00:00"


def _land(spark, folder):
    order = lambda i, customer, at, status="delivered": (i, customer, status, at, None, None, at, NEW)
    data = {
        "orders": [order("o-gone", "c1", OLD), order("o-gone", "c1", OLD), order("o-late", "c2", NEW, "canceled"),
                   order("o-early", "c3", OLD), order("o-unread", "c4", "not-a-date"), order("o-shared", "c5", OLD),
                   order("o-nobody", "c9", OLD), order("o-both", "c6", OLD), order("o-both", "c7", "n/a")],
        # c2 and c3 are one person, c5 belongs to a lapsed and a current one.
        "customers": [(c, p, 1, "x", "SP") for c, p in [
            ("c1", "p-gone"), ("c1", "p-gone"), ("c2", "p-back"), ("c3", "p-back"), ("c4", "p-unread"),
            ("c5", "p-lapsed"), ("c5", "p-back"), ("c6", "p-six"), ("c7", "p-seven"), ("c8", "p-idle")]],
    }
    ids = ["o-gone", "o-gone", "o-late", "o-early", "o-unread", "o-shared", "o-nobody", "o-both", "o-lost"]
    data["items"] = [(i, 1, "p", "s", NEW, 1.0, 1.0) for i in ids]
    data["payments"] = [(i, 1, "card", 1, 5.0) for i in ids]
    data["reviews"] = [("r", i, 5, None, None, NEW, NEW) for i in ids]
    for name, rows in data.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{RAW_FILES[name]}.parquet")


def test_lapsed_persons_leave_every_stored_file(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    _land(spark, raw)
    got = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.customer_erasure(spark, raw, out).collect()}
    # o-gone and o-both go with p-gone, p-six and p-seven; p-lapsed leaves o-shared to p-back.  The
    # master has an order once per customer row (o-gone and o-shared twice), and o-both only for c6.
    assert got == {"orders": (9, 5), "customers": (10, 5), "items": (9, 6), "payments": (9, 6), "reviews": (9, 6),
                   "orders_master": (8, 4), "customer_features": (6, 3)}
    kept = layers.bronze_tables(spark, out)
    assert {r.customer_unique_id for r in kept["customers"].collect()} == {"p-back", "p-unread", "p-idle"}
    assert sorted(r.order_id for r in kept["orders"].collect()) == [
        "o-early", "o-late", "o-nobody", "o-shared", "o-unread"]
    exports = [p for p in Path(out).rglob("*.csv") if p.is_file()]
    assert exports and not any("p-gone" in p.read_text() for p in exports)
    copy = spark.read.parquet(os.path.join(out, "gold", "customer_features_parquet"))
    assert copy.where("customer_unique_id in ('p-gone', 'p-lapsed', 'p-six')").isEmpty()

    again = erase_lapsed(spark, out, "2017-10-17", "2018-10-17", order_buckets=4).collect()
    assert all(r.rows_before == r.rows_after == got[r.table_name][1] for r in again)
    base = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    assert not list(base.rglob("erasure-*"))


def test_replacing_the_raw_layer_shuffles_nothing(spark, scratch, shuffled, monkeypatch):
    raw, left, out = (os.path.join(scratch, name) for name in ("raw", "left", "out"))
    _land(spark, raw)
    tables = read_raw_tables(spark, raw)
    land_tables(spark, tables, left, bucket_keys=dict.fromkeys(layers.ORDER_KEYED, "order_id"), buckets=3)
    for derived in ("silver_stage", "gold_stage"):
        monkeypatch.setattr(layers, derived, lambda *_: 0)
    before = shuffled()
    counts = replace_layers(spark, left, out, "2018-10-17", order_buckets=3)
    assert shuffled() == before
    for name, table in layers.bronze_tables(spark, out, order_buckets=3).items():
        assert counts[name] == tables[name].count()
        assert sorted(map(str, table.collect())) == sorted(map(str, tables[name].collect()))
    files = [f for f in os.listdir(os.path.join(out, "bronze", "orders")) if f.endswith(".parquet")]
    assert len(files) <= 3


def test_all_persons_can_lapse(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    rows = {"orders": [("o1", "c1", "delivered", OLD, None, None, OLD, NEW)], "customers": [("c1", "p1", 1, "x", "SP")],
            "items": [("o1", 1, "p", "s", NEW, 1.0, 1.0)], "payments": [("o1", 1, "card", 1, 5.0)],
            "reviews": [("r", "o1", 5, None, None, NEW, NEW)]}
    for name, table in rows.items():
        spark.createDataFrame(table, RAW_SCHEMAS[name]).write.parquet(f"{raw}/{RAW_FILES[name]}.parquet")
    got = jobs.customer_erasure(spark, raw, out).collect()
    assert len(got) == 7 and all((r.rows_before, r.rows_after) == (1, 0) for r in got)
