"""Streams that stop after any single write and start again end with the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from churnflow.operators.features import customer_features
from churnflow.operators.orders import orders_master, payment_totals
from churnflow.schemas import RAW_SCHEMAS
from churnflow.streaming.jobs import MasterStream, payment_totals_stream, totals_table

_DAY = "2018-01-0%d 10:00:00"
# Made-up extracts.
ROWS = {
    "orders": [(f"o{i}", f"c{i}", "delivered", _DAY % (i + 1), None, None, _DAY % (i + 3),
                "2018-02-01 00:00:00") for i in range(5)],
    "customers": [(f"c{i}", f"p{i % 2}", 1000 + i, "city", "SP") for i in range(4)],
    "payments": [(f"o{i}", 1, "boleto", 1, 10.0 * (i + 1)) for i in range(5)] * 2,
    "reviews": [("r1", "o1", 4, None, None, "2018-01-09 00:00:00", None)],
}


@pytest.fixture()
def sources(spark, scratch):
    folders = {n: os.path.join(scratch, "source", n) for n in ROWS}
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(folders[name])
    return folders


def _run_with_stops(monkeypatch, start) -> int:
    """Call ``start`` until it ends, stopping it after its first write, then its second, ..."""
    write, left = DataFrameWriter.parquet, 0

    def stopping(self, *args, **kwargs):
        nonlocal left
        write(self, *args, **kwargs)
        left -= 1
        if left == 0:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    for stops in range(60):
        left = stops + 1
        try:
            start()
        except Exception as error:
            assert "stopped for the test" in str(error)
        else:
            return stops
    raise AssertionError("never finished")


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_master_and_features_survive_a_stop_after_each_write(spark, scratch, sources, monkeypatch):
    root, late = os.path.join(scratch, "job"), os.path.join(scratch, "late")
    start = lambda: MasterStream(spark, root, with_features=True, buckets=2).run(
        {**sources, "customers": late}, os.path.join(scratch, "progress"))
    # Orders come before their customers, so persons move from unknown to known.
    for customers in (0, 4):
        (spark.createDataFrame(ROWS["customers"][:customers], RAW_SCHEMAS["customers"]).coalesce(1)
         .write.mode("append").parquet(late))
        with monkeypatch.context() as patch:
            assert _run_with_stops(patch, start) >= 6
        people = {r.customer_unique_id for r in MasterStream(spark, root, buckets=2).features().collect()}
        assert people == ({"p0", "p1", None} if customers else {None})
    raw = {n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in ROWS.items()}
    master = orders_master(raw["orders"], raw["customers"], raw["payments"], raw["reviews"])
    job = MasterStream(spark, root, buckets=2)
    assert master.count() == 5
    assert _same(job.master(), master.select(job.master().columns))
    assert _same(job.features(), customer_features(master).select(job.features().columns))


def test_totals_survive_a_stop_after_each_write(spark, scratch, sources, monkeypatch):
    target, progress = os.path.join(scratch, "totals"), os.path.join(scratch, "progress")
    payments = spark.createDataFrame(ROWS["payments"], RAW_SCHEMAS["payments"])
    payments.coalesce(1).write.mode("append").parquet(sources["payments"])
    stops = _run_with_stops(monkeypatch, lambda: payment_totals_stream(
        spark, sources["payments"], target, progress, max_files=1, buckets=2))
    assert stops >= 2
    want = payment_totals(payments.unionByName(payments))
    assert _same(totals_table(spark, target).read(), want)


def _moved_for_4000_orders(spark, scratch, shuffled, with_features) -> int:
    """Bytes shuffled by two batches, whose results are compared with those of the whole tables."""
    # Made-up extracts in two halves; the second brings the customers of the first half's orders.
    key = lambda kind: F.md5(F.concat(F.lit(kind), F.col("id").cast("string")))
    ids, at = spark.range(4000), F.lit("2018-01-02 10:00:00")
    text = F.concat(*(key(f"text{i}") for i in range(8)))
    values = {"order_id": key("o"), "customer_id": key("c"),
              "customer_unique_id": F.md5((F.col("id") % 3000).cast("string")),
              "order_status": F.lit("delivered"), "order_purchase_timestamp": at, "order_delivered_customer_date": at,
              "payment_value": F.col("id") / 4, "review_id": key("r"), "review_score": F.col("id") % 5,
              "review_creation_date": at, "review_comment_message": text}
    raw = {n: ids.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in StructType.fromDDL(RAW_SCHEMAS[n])), "id") for n in ROWS}
    folders = {n: os.path.join(scratch, "source", n) for n in ROWS}
    job = MasterStream(spark, os.path.join(scratch, "job"), with_features, buckets=2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = 0
        for half in (0, 1):
            for name, rows in raw.items():
                late = half != (name == "customers")
                (rows.where((F.col("id") < 2000) != late).drop("id").coalesce(1)
                 .write.mode("append").parquet(folders[name]))
            before = shuffled()
            job.run(folders, os.path.join(scratch, "progress"))
            moved += shuffled() - before
        master = orders_master(*(raw[n] for n in ("orders", "customers", "payments", "reviews")))
        assert _same(job.master(), master.select(job.master().columns))
        if with_features:
            assert _same(job.features(), customer_features(master).select(job.features().columns))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return moved


@pytest.mark.parametrize("few, with_features, most", [(0, True, 2_000), (100_000, True, 2_000), (0, False, 1_500)])
def test_batches_move_little_more_than_their_rows(spark, scratch, monkeypatch, shuffled, few, with_features, most):
    monkeypatch.setattr("churnflow.streaming.jobs.FEW_PEOPLE", few)
    assert _moved_for_4000_orders(spark, scratch, shuffled, with_features) < most * 4000


def test_large_batches_are_stored_without_a_shuffle(spark, scratch, monkeypatch, shuffled):
    monkeypatch.setattr("churnflow.streaming.tables.ROWS_PER_FILE", 100)
    assert _moved_for_4000_orders(spark, scratch, shuffled, with_features=True) < 1_100 * 4000
