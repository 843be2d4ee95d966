"""Streaming jobs: landing, per-order payment totals, daily counts, master and features.

Sources are folders of Parquet files that keep arriving; each job reads them
with a declared schema, processes whatever is new in micro-batches and stops
when it has caught up (``availableNow``), or keeps running with a processing
time trigger.  Progress lives in ``checkpoint`` folders on shared storage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnflow.functions.timeparse import parse_time_text
from churnflow.operators.features import customer_features
from churnflow.operators.orders import MONEY, join_customers, order_facts
from churnflow.schemas import CUSTOMER_FEATURES_SCHEMA, ORDERS_MASTER_SCHEMA, RAW_SCHEMAS
from churnflow.session import checkpoint_dir
from churnflow.streaming.tables import (
    BATCH,
    BUCKETS,
    GONE,
    ChangeTable,
    append_batch,
    bucket_list,
    fills_files,
    read_batches,
)


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    trigger = writer.trigger(availableNow=True) if available_now else writer
    query = trigger.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def land_stream(spark: SparkSession, source: str, name: str, target: str, checkpoint: str,
                max_files: int | None = None, available_now: bool = True):
    """Append new files of raw table ``name`` unchanged to ``target``.

    The file sink records committed batches next to the data, so a restarted
    stream neither loses nor repeats rows.
    """
    stream = _source(spark, source, RAW_SCHEMAS[name], max_files)
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def totals_table(spark: SparkSession, path: str, buckets: int = BUCKETS) -> ChangeTable:
    """Payment total per order."""
    return ChangeTable(spark, path, "order_id string, order_value double", ["order_id"], buckets)


def days_table(spark: SparkSession, path: str, buckets: int = 8) -> ChangeTable:
    """Delivered orders per purchase day: one row per day, so a few buckets suffice."""
    return ChangeTable(spark, path, "day date, orders bigint", ["day"], buckets)


def _keep_current(changes: DataFrame, table: ChangeTable, checkpoint: str, available_now: bool):
    """Append the rows of every key that a batch of the aggregate ``changes`` updates."""
    return _run(changes.writeStream.outputMode("update")
                .foreachBatch(lambda batch, batch_id: table.write(batch_id, batch))
                .option("checkpointLocation", checkpoint), available_now)


def payment_totals_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files: int | None = None, available_now: bool = True,
                          buckets: int = BUCKETS):
    """Keep per-order payment totals current from a stream of payment rows.

    A streaming aggregation holds each order's running total in the state
    store; every batch appends only the orders it changed to ``target``, which
    :func:`totals_table` reads.  Repeated rows are separate payments.
    """
    stream = _source(spark, source, RAW_SCHEMAS["payments"], max_files)
    totals = stream.groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast(MONEY)).cast("double").alias("order_value"))
    return _keep_current(totals, totals_table(spark, target, buckets), checkpoint, available_now)


def daily_orders_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        status: str = "delivered", max_files: int | None = None,
                        available_now: bool = True):
    """Distinct delivered orders per purchase day, from the order feed as it arrives.

    No watermark is set, so rows arriving months late still count; the state of
    seen (day, order) pairs is kept for that reason (on disk, with the RocksDB
    state store that ``build_session`` selects).  Every batch appends the changed
    days to ``target``, which :func:`days_table` reads.
    """
    stream = _source(spark, source, RAW_SCHEMAS["orders"], max_files)
    days = (stream.where(F.col("order_status") == F.lit(status))
            .select(F.to_date(parse_time_text("order_purchase_timestamp")).alias("day"), "order_id")
            .dropDuplicates(["day", "order_id"])
            .groupBy("day").agg(F.count(F.lit(1)).alias("orders")))
    return _keep_current(days, days_table(spark, target), checkpoint, available_now)


SOURCES = ["orders", "customers", "payments", "reviews"]
# What the order master reads of each source, and an index from customers to orders.
_LANDED = {
    "orders": "order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp string, order_delivered_customer_date string",
    "customers": "customer_id string, customer_unique_id string, customer_state string",
    "payments": "order_id string, payment_value double",
    "reviews": "order_id string, review_score int, review_creation_date string",
    "orders_by_customer": "customer_id string, order_id string",
}
# What the features read of the order master.
_PERSON_ORDERS = ("customer_unique_id string, order_id string, order_purchase_ts timestamp, "
                  "delivery_days int, order_value double, review_score int")
FEW_PEOPLE = 100_000                           # whose ids fit into every task's memory


class MasterStream:
    """Keeps the order master (and optionally the customer features) current.

    The four sources form one stream, so that every batch has one number for all tables.  The columns
    that the master needs are landed in buckets of their key (order id; customer id for customers),
    beside an index from customers to orders.  A batch names the orders it can change: its order ids,
    and the orders of its customer ids.  Those are recomputed from the landed rows with the batch
    rules of the order master.  With ``with_features``, each person's orders are kept as well, and the
    persons of the old and new rows of those orders are recomputed from them.  Every read is limited
    to the buckets of the batch's keys, and only changed keys are written.

    Ids make up most of the data, so a batch moves each table by order once, by customer once and by
    person once: what it changed is read back from the tables it has just written.

    A job that stops at any point inside a batch and starts again runs that batch anew and ends
    with the same tables.  Until then readers may see some tables with the batch and some without.

    ``buckets`` fixes the layout of every table the job writes and cannot
    change once they exist; see :func:`churnflow.streaming.tables.buckets_for`.
    """

    def __init__(self, spark: SparkSession, root: str, with_features: bool = False,
                 snapshot: str = "2018-10-17", buckets: int = BUCKETS):
        checkpoint_dir(spark)
        self.spark, self.root, self.with_features = spark, root, with_features
        self.snapshot, self.buckets = snapshot, buckets

        def table(name: str, schema: str, *keys: str) -> ChangeTable:
            return ChangeTable(spark, os.path.join(root, "tables", name), schema, list(keys), buckets)

        self._master = table("orders_master", ORDERS_MASTER_SCHEMA, "order_id")
        self._by_person = table("master_by_person", _PERSON_ORDERS, "customer_unique_id", "order_id")
        self._features = table("customer_features", CUSTOMER_FEATURES_SCHEMA, "customer_unique_id")

    def master(self) -> DataFrame:
        """The order master after the last batch."""
        return self._master.read()

    def features(self) -> DataFrame:
        """The customer features after the last batch."""
        return self._features.read()

    def _land(self, name: str, rows: DataFrame, batch_id: int, key: str, in_place: bool) -> None:
        append_batch(rows.select(*StructType.fromDDL(_LANDED[name]).names),
                     os.path.join(self.root, "landed", name), batch_id, key, self.buckets, in_place)

    def _landed(self, name: str, only: list[int] | None = None) -> DataFrame:
        """Landed rows with their batch, from the buckets ``only`` if given."""
        return read_batches(self.spark, os.path.join(self.root, "landed", name), _LANDED[name], only)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            large = fills_files(batch, self.buckets)
            new = {n: batch.where(F.col(n).isNotNull()).select(f"{n}.*") for n in SOURCES}
            for name, rows in new.items():
                self._land(name, rows, batch_id, "customer_id" if name == "customers" else "order_id", large)
            self._land("orders_by_customer", new["orders"], batch_id, "customer_id", large)
        finally:
            batch.unpersist()
        self._merge_master(batch_id, large)
        if self.with_features:
            self._merge_people(batch_id, large)
            self._merge_features(batch_id, large)

    def _merge_master(self, batch_id: int, large: bool) -> None:
        """Recompute the orders that the landed batch can change."""
        arrived = lambda name, key: self._landed(name).where(F.col(BATCH) == batch_id).select(key)
        named = reduce(DataFrame.unionByName, (arrived(n, "order_id") for n in ("orders", "payments", "reviews")))
        people = arrived("customers", "customer_id")
        # The batch's own orders are named already.
        known = self._landed("orders_by_customer", bucket_list(people, "customer_id", self.buckets)).where(
            F.col(BATCH) < batch_id).join(people, "customer_id", "left_semi").select("order_id")
        touched = named.unionByName(known).where(F.col("order_id").isNotNull()).distinct()

        only = bucket_list(named, "order_id", self.buckets)
        if len(only) < self.buckets:
            only = sorted({*only, *bucket_list(known, "order_id", self.buckets)})
        rows = {n: self._landed(n, only).drop(BATCH).join(touched, "order_id", "left_semi")
                for n in ("orders", "payments", "reviews")}
        # A batch that reaches all buckets of orders is taken to reach all of their customers, too.
        theirs = None if len(only) == self.buckets else bucket_list(rows["orders"], "customer_id", self.buckets)
        facts = touched.join(order_facts(rows["orders"], rows["payments"], rows["reviews"]), "order_id", "left")
        fresh = join_customers(facts, self._landed("customers", theirs))
        self._master.write(batch_id, fresh.select(*StructType.fromDDL(ORDERS_MASTER_SCHEMA).names,
                                                  F.col("order_value").isNull().alias(GONE)), in_place=large)

    def _merge_people(self, batch_id: int, large: bool) -> None:
        """Bring the orders by person up to the batch's rows of the master."""
        columns = StructType.fromDDL(_PERSON_ORDERS).names
        fresh = self._master.changes().where(F.col(BATCH) == batch_id)
        earlier = self._master.changes(bucket_list(fresh, "order_id", self.buckets)).where(F.col(BATCH) < batch_id)
        old = self._master.newest(earlier.join(fresh.select("order_id"), "order_id", "left_semi")).where(~F.col(GONE))
        # An order that stays with its person gets a mark as well, which counts for nothing beside its new row.
        left = old.select("customer_unique_id", "order_id").distinct().withColumn(GONE, F.lit(True))
        self._by_person.write(batch_id, fresh.where(~F.col(GONE)).select(*columns, GONE)
                              .unionByName(left, allowMissingColumns=True), in_place=large)

    def _merge_features(self, batch_id: int, large: bool) -> None:
        """Recompute the persons of whom the batch has changed an order."""
        person = "customer_unique_id"
        people = self._by_person.changes().where(F.col(BATCH) == batch_id).select(person)
        rows = self._by_person.changes(bucket_list(people, person, self.buckets))
        if people.count() <= FEW_PEOPLE:       # spares the others the shuffle
            some = F.broadcast(people.distinct())
            rows = rows.join(some, rows[person].eqNullSafe(some[person]), "left_semi")
        # Marks stay in, without their order, so that a person with nothing else is seen to be gone.
        mine = self._by_person.newest(rows).withColumn("order_id", F.when(~F.col(GONE), F.col("order_id")))
        features = customer_features(mine, self.snapshot, last_batch=F.max(BATCH))
        self._features.write(batch_id, features.where(F.col("last_batch") == batch_id).drop("last_batch")
                             .withColumn(GONE, F.col("frequency") == 0), in_place=large)

    def run(self, sources: dict[str, str], checkpoint: str, max_files: int | None = None):
        """Catch up on all sources; ``max_files`` limits the new files of each in a batch."""
        stream = None
        for name in SOURCES:
            own = _source(self.spark, sources[name], RAW_SCHEMAS[name], max_files).select(*(
                F.struct("*").alias(n) if n == name else
                F.lit(None).cast(StructType.fromDDL(RAW_SCHEMAS[n])).alias(n) for n in SOURCES))
            stream = own if stream is None else stream.unionByName(own)
        return _run(stream.writeStream.foreachBatch(self._merge)
                    .option("checkpointLocation", checkpoint))
