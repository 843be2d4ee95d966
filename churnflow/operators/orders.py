"""Order stage: from raw orders, customers, payments and reviews to the order master.

The master holds one row per delivered, paid order with the ordering person,
their state, the order's payment total, its delivery time in days and one review
score.  All three order-keyed inputs are reduced to one row per ``order_id``
before they meet, so the joins cannot fan out, and they share the ``order_id``
hash partitioning; only the customer lookup shuffles on ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.timeparse import delivery_days, parse_time_text

# Money is summed as exact decimals and only then turned into doubles, so totals
# do not depend on the order in which partitions add them up.
MONEY = "decimal(38,10)"


def exact_money_sum(c: Column | str) -> Column:
    """Sum of a money column, exact and independent of row order; NULL if all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(MONEY)).cast("double")


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (a deterministic de-duplication).

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so repeated rows are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def delivered_orders(orders: DataFrame, status: str = "delivered",
                     status_col: str = "order_status") -> DataFrame:
    """Raw order rows whose status equals ``status`` exactly (case and spaces matter)."""
    return orders.where(F.col(status_col) == F.lit(status))


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Typed times of every raw order row; malformed texts become NULL, rows are kept."""
    purchase = parse_time_text("order_purchase_timestamp")
    return orders.select(
        "order_id",
        "order_status",
        purchase.alias("purchase_ts"),
        parse_time_text("order_approved_at").alias("approved_ts"),
        parse_time_text("order_delivered_carrier_date").alias("carrier_ts"),
        parse_time_text("order_delivered_customer_date").alias("delivered_ts"),
        F.to_date(parse_time_text("order_estimated_delivery_date")).alias("estimated_date"),
        F.to_date(purchase).alias("purchase_date"),
    )


def dedup_delivered_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """One row per delivered order with its purchase time and delivery days.

    The status filter runs first, so an order that also has a cancelled row still
    counts.  If an order's delivered rows disagree, the row with the smallest
    (customer id, purchase text, delivery text) is kept, NULLs last.
    """
    cols = ["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"]
    kept = keep_first(
        delivered_orders(orders, status).select(*cols),
        ["order_id"],
        [F.col(c).asc_nulls_last() for c in cols[1:]],
    )
    purchase = parse_time_text("order_purchase_timestamp")
    return kept.select(
        "order_id",
        "customer_id",
        purchase.alias("order_purchase_ts"),
        delivery_days(parse_time_text("order_delivered_customer_date"), purchase)
        .alias("delivery_days"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Total paid per order id, every payment row counted (repeats included).

    Order ids that match no order are kept; the total is NULL if all of an order's
    values are NULL, and zero stays zero.
    """
    return payments.groupBy("order_id").agg(exact_money_sum("payment_value").alias("order_value"))


def first_review_per_order(reviews: DataFrame) -> DataFrame:
    """One review score per reviewed order: the earliest requested review.

    Ties on the request date go to the lowest score; unparseable dates and NULL
    scores sort last.  Exact repeated rows cannot change the choice.
    """
    ranked = reviews.select(
        "order_id",
        "review_score",
        parse_time_text("review_creation_date").alias("_requested"),
    )
    first = keep_first(
        ranked, ["order_id"],
        [F.col("_requested").asc_nulls_last(), F.col("review_score").asc_nulls_last()],
    )
    return first.select("order_id", "review_score")


def paid_orders(orders: DataFrame, value_col: str = "order_value") -> DataFrame:
    """Orders whose total is not NULL; a zero total stays."""
    return orders.where(F.col(value_col).isNotNull())


def join_payments(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach each order's payment total; orders without a non-NULL total are dropped.

    Written as an inner join on non-NULL totals, which is what a left join
    followed by :func:`paid_orders` means; both sides are keyed by order id.
    """
    return orders.join(paid_orders(totals), "order_id", "inner")


def join_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach the one review score per order; unreviewed orders stay with NULL."""
    return orders.join(reviews, "order_id", "left")


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve the per-order customer id to a person and state.

    Every customer row with the id is attached (k rows give k output rows); an
    unknown id keeps the order with a NULL person and state.
    """
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id", "left")


def order_facts(orders: DataFrame, payments: DataFrame, reviews: DataFrame,
                status: str = "delivered") -> DataFrame:
    """Delivered, paid orders with total and review: the order master before persons are looked up.

    Its joins share the order id partitioning.
    """
    return join_reviews(join_payments(dedup_delivered_orders(orders, status), payment_totals(payments)),
                        first_review_per_order(reviews))


def orders_master(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                  reviews: DataFrame, status: str = "delivered") -> DataFrame:
    """The cleaned order master: delivered, paid orders with person, state, total and review.

    - An order without a non-NULL payment total is dropped; a zero total stays.
    - Every customer row with the order's customer id is attached, so a repeated
      customer id gives one row per customer row; an unknown customer id keeps the
      order with a NULL person and state.
    - The review score is that of :func:`first_review_per_order`, NULL if none.

    The order-keyed joins come first so they share the order id partitioning;
    only the customer lookup shuffles again, on the customer id.
    """
    master = join_customers(order_facts(orders, payments, reviews, status), customers)
    return master.select(
        "order_id",
        "customer_id",
        "order_purchase_ts",
        "delivery_days",
        "customer_unique_id",
        "customer_state",
        "order_value",
        "review_score",
    )
