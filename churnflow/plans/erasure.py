"""Erase customers who haven't ordered for long from every stored layer and export.

A person's last purchase over orders of any status decides.  Their customer rows go, and with
them every order that belongs to erased persons only.  The order master and the features are then
rebuilt from what is left, so nothing derived keeps an erased person either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.functions.timeparse import parse_date_text
from churnflow.plans import layers
from churnflow.plans.pipeline import run_stage
from churnflow.schemas import RAW_FILES
from churnflow.session import scratch_path
from churnflow.sources.buckets import forget_bucketed, read_bucketed, whole_buckets, write_bucketed
from churnflow.sources.store import drop_folder, land_tables, read_table, write_table

PERSON = "customer_unique_id"


def order_owners(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, customer_unique_id, day``: each order's persons and its latest purchase date.

    An order belongs to everyone who shares a customer id with any of its rows; one that reaches a
    person by several ids has several equal rows.  The date is NULL if none can be read.
    """
    day = F.max(parse_date_text("order_purchase_timestamp")).over(Window.partitionBy("order_id"))
    # Dealt out by customer once, for the repeats as well as for the join.
    people = customers.select("customer_id", PERSON).repartition("customer_id").distinct()
    return (orders.where(F.col("order_id").isNotNull()).select("order_id", "customer_id", day.alias("day"))
            .distinct().join(people, "customer_id").select("order_id", PERSON, "day"))


def lapsed_persons(owners: DataFrame, before: str) -> DataFrame:
    """Persons whose latest purchase lies before the date ``before``; without a date they stay."""
    return owners.groupBy(PERSON).agg(F.max("day").alias("last")).where(
        F.col("last") < F.lit(before).cast("date")).select(PERSON)


def orphaned_orders(owners: DataFrame, lapsed: DataFrame) -> DataFrame:
    """Orders that belong to lapsed persons only."""
    flagged = owners.join(lapsed.withColumn("gone", F.lit(True)), PERSON, "left")
    return (flagged.groupBy("order_id").agg(F.every(F.col("gone").isNotNull()).alias("gone"))
            .where("gone").select("order_id"))


def erase_lapsed(spark: SparkSession, out_dir: str, before: str, snapshot: str, fmt: str = "parquet",
                 order_buckets: int | None = None) -> DataFrame:
    """Erase persons whose last purchase lies before ``before`` from the layers in ``out_dir``.

    Rows that stay are unchanged, repeats included, and a second run erases nothing.  They are
    first written to a scratch folder and only then replace the stored tables, since a table can't
    be overwritten while it is read.  A replacement that fails is repeated; if it fails for good,
    the scratch folder ``erasure-...`` stays, and :func:`replace_layers` can finish from it.  It is
    removed otherwise, as it would outlive the next erasure.  ``order_buckets`` as the raw layer was
    landed with.  Returns ``table_name, rows_before, rows_after``.
    """
    raw = layers.bronze_tables(spark, out_dir, fmt, order_buckets)
    derived = {"orders_master": (layers.SILVER, "orders_master"),
               "customer_features": (layers.GOLD, "customer_features")}
    stored = raw | {n: read_table(spark, os.path.join(out_dir, *at), fmt) for n, at in derived.items()}
    rows_before = {name: table.count() for name, table in stored.items()}

    scratch = scratch_path(spark, "erasure")
    place = lambda name: os.path.join(scratch, name)

    def keep(table: DataFrame, name: str, key: str) -> DataFrame:
        """Store a table that several joins by ``key`` read, and read it back."""
        if order_buckets:
            write_bucketed(table, place(name), key, order_buckets)
            return read_bucketed(spark, place(name), key, order_buckets)
        write_table(table, place(name))
        return read_table(spark, place(name))

    owners = keep(order_owners(raw["orders"], raw["customers"]), "owners", PERSON)
    persons = keep(lapsed_persons(owners, before), "persons", PERSON)
    orders = keep(orphaned_orders(owners, persons), "orders", "order_id")
    left = {name: table.join(persons, PERSON, "left_anti") if name == "customers"
            else table.join(orders, "order_id", "left_anti") for name, table in raw.items()}
    keys = dict.fromkeys(layers.ORDER_KEYED, "order_id") if order_buckets else {}
    land_tables(spark, {name: table.select(raw[name].columns) for name, table in left.items()}, place("left"),
                bucket_keys=keys, buckets=order_buckets or 0)

    rows_after = run_stage("erasure", lambda: replace_layers(
        spark, place("left"), out_dir, snapshot, fmt, order_buckets))
    for name in ["owners", "persons", "orders", *(os.path.join("left", name) for name in keys)]:
        forget_bucketed(spark, place(name))
    drop_folder(spark, scratch)
    return spark.createDataFrame([(name, rows_before[name], rows_after[name]) for name in stored],
                                 "table_name string, rows_before bigint, rows_after bigint")


def replace_layers(spark: SparkSession, left: str, out_dir: str, snapshot: str, fmt: str = "parquet",
                   order_buckets: int | None = None) -> dict[str, int]:
    """Replace all layers in ``out_dir`` by the raw tables in ``left`` and what follows from them.

    The tables in ``left`` lie in the same ``order_buckets``, so their rows aren't shuffled again.
    """
    tables = {name: read_bucketed(spark, os.path.join(left, name), "order_id", order_buckets)
              if order_buckets and name in layers.ORDER_KEYED else read_table(spark, os.path.join(left, name))
              for name in RAW_FILES}
    with whole_buckets(spark):
        counts = {r["table_name"]: r["row_count"]
                  for r in layers.store_bronze(spark, tables, out_dir, fmt, order_buckets).collect()}
    return counts | {"orders_master": layers.silver_stage(spark, out_dir, fmt, order_buckets),
                     "customer_features": layers.gold_stage(spark, out_dir, snapshot, fmt)}
