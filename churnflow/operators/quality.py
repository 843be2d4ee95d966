"""Data-quality checks on the raw extracts: malformed times, repeats, orphans, gaps.

Each check is one scan of the tables it needs; rows are reported, never dropped
or repaired here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.functions.timeparse import is_malformed_time, parse_time_text
from churnflow.operators.orders import delivered_orders

# Columns the order master reads from each raw table, and which of them hold times.
REQUIRED_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_delivered_customer_date"),
    "shop_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "order_payments": ("order_id", "payment_value"),
    "order_reviews": ("order_id", "review_score", "review_creation_date"),
}
TIME_COLUMNS = frozenset({"order_purchase_timestamp", "order_delivered_customer_date",
                          "review_creation_date"})

_BLANK = r"^\s*$"


class MissingColumnsError(ValueError):
    """Raised when a raw table lacks a column that the order master needs."""


def timestamp_quarantine(orders: DataFrame,
                         columns=("order_purchase_timestamp", "order_delivered_customer_date")
                         ) -> DataFrame:
    """One row per raw order row and time column whose text is present but malformed.

    The table is scanned once: both columns are unpivoted with ``stack`` and
    filtered, so a row with two bad times gives two output rows.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    unpivoted = orders.select(
        "order_id", "order_status",
        F.expr(f"stack({len(columns)}, {pairs}) as (bad_column, bad_value)"),
    )
    return unpivoted.where(is_malformed_time("bad_value"))


def duplicate_order_rows(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Order ids on two or more raw rows, with their distinct statuses (exact text)."""
    return (orders.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("order_status").alias("status_count"),
                 F.coalesce(F.bool_or(F.col("order_status") == status), F.lit(False))
                 .alias("has_delivered"))
            .where(F.col("row_count") >= 2))


def repeated_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids on several customer rows, which multiply their orders in the master."""
    return (customers.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("customer_state").alias("state_count"),
                 F.count_distinct("customer_unique_id").alias("person_count"))
            .where(F.col("row_count") >= 2))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows whose order id is on no order row, whatever that order's status."""
    known = orders.select("order_id")
    return payments.join(known, "order_id", "left_anti").select(payments.columns)


def unpaid_delivered_orders(orders: DataFrame, payments: DataFrame,
                            status: str = "delivered") -> DataFrame:
    """Delivered order ids without any non-NULL payment value, with their payment rows."""
    delivered = delivered_orders(orders, status).select("order_id").distinct()
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count("payment_value").alias("_values"),
    )
    joined = delivered.join(paid, "order_id", "left")
    return (joined.where(F.coalesce(F.col("_values"), F.lit(0)) == 0)
            .select("order_id", F.coalesce(F.col("payment_rows"), F.lit(0)).alias("payment_rows")))


def unmatched_order_customers(master: DataFrame, customers: DataFrame) -> DataFrame:
    """Master orders whose customer id has no customer row (they share one NULL person)."""
    known = customers.select("customer_id")
    return (master.join(known, "customer_id", "left_anti")
            .select("order_id", "customer_id", "order_value"))


def negative_delivery_orders(master: DataFrame) -> DataFrame:
    """Master rows delivered before their purchase day; fan-out rows stay repeated."""
    return (master.where(F.col("delivery_days") < 0)
            .select("order_id", "customer_unique_id", "delivery_days"))


def order_status_profile(orders: DataFrame) -> DataFrame:
    """Rows and distinct orders per raw status text, compared exactly; NULL is one row."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def required_column_report(tables: dict[str, DataFrame],
                           required: dict[str, tuple[str, ...]] | None = None,
                           strict: bool = True) -> DataFrame:
    """Check that each raw table carries the columns the order master needs.

    One aggregation pass per table counts rows, NULLs and bad values (blank text,
    or an unparseable time).  With ``strict`` a missing column raises
    :class:`MissingColumnsError` after the report is built.
    """
    required = required or REQUIRED_COLUMNS
    parts = []
    missing = []
    for table, columns in required.items():
        df = tables[table]
        dtypes = dict(df.dtypes)
        present = [c for c in columns if c in dtypes]
        missing += [f"{table}.{c}" for c in columns if c not in dtypes]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in present:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            if dtypes[c] == "string":
                bad = F.col(c).isNotNull() & (F.col(c).rlike(_BLANK) | (
                    parse_time_text(c).isNull() if c in TIME_COLUMNS else F.lit(False)))
                aggs.append(F.count_if(bad).alias(f"b_{c}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"b_{c}"))
        counted = df.agg(*aggs)
        entries = []
        for c in columns:
            if c in dtypes:
                entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                        F.col(f"n_{c}").alias("nulls"), F.col(f"b_{c}").alias("bad")))
            else:
                entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                        F.lit(None).cast("bigint").alias("nulls"),
                                        F.lit(None).cast("bigint").alias("bad")))
        parts.append(counted.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"),
                                    F.inline(F.array(*entries))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.select("table_name", "column_name", "present", "rows", "nulls", "bad")
    if strict and missing:
        raise MissingColumnsError("raw tables lack required columns: " + ", ".join(missing))
    return report
