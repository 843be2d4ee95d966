"""Business reports over the order master and the customer features."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnflow.functions.timeparse import parse_date_text, parse_time_text
from churnflow.operators.orders import (
    MONEY,
    dedup_delivered_orders,
    delivered_orders,
    first_review_per_order,
)


def state_order_summary(master: DataFrame) -> DataFrame:
    """Orders, buying persons, revenue and service averages per customer state."""
    return master.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("persons"),
        F.sum(F.col("order_value").cast(MONEY)).cast("double").alias("revenue"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
    )


def purchase_month(ts_col: str = "order_purchase_ts"):
    """First day of the calendar month of a timestamp (NULL stays NULL)."""
    return F.trunc(F.to_date(F.col(ts_col)), "month")


def monthly_delivered_revenue(master: DataFrame) -> DataFrame:
    """Master rows, distinct orders, buying persons and revenue per purchase month."""
    return master.groupBy(purchase_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("customer_unique_id").alias("persons"),
        F.sum(F.col("order_value").cast(MONEY)).cast("double").alias("revenue"),
    )


def latest_state() -> Column:
    """Aggregate of a person's master rows: the state of the latest order, ties to the smallest.

    NULL times sort last and a NULL state loses to any named one.  It is a minimum
    over an ordering struct, so a person with a huge number of orders is reduced
    map-side instead of being sorted in one task.
    """
    return F.min(F.struct(
        F.col("order_purchase_ts").isNull().alias("no_time"),
        (-F.unix_micros(F.col("order_purchase_ts"))).alias("newest"),
        F.col("customer_state").isNull().alias("no_state"),
        F.col("customer_state").alias("state"),
    ))["state"]


def churn_by_state(people: DataFrame) -> DataFrame:
    """Persons, churned persons, churn percentage and spend per ``customer_state``."""
    return people.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
        F.sum(F.col("monetary_total").cast(MONEY)).cast("double").alias("monetary_total"),
    ).select(
        "customer_state", "customers", "churned",
        F.try_divide(F.col("churned") * 100.0, F.col("customers")).alias("churn_pct"),
        "monetary_total",
    )


def month_end_snapshots(spark: SparkSession, first: str, last: str) -> DataFrame:
    """The last day of every month from ``first`` to ``last`` (both month ends)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)),
                             F.expr("interval 1 month"))).alias("_m")
    ).select(F.last_day("_m").alias("snapshot"))


def snapshot_churn_series(spark: SparkSession, master: DataFrame, first: str = "2016-09-30",
                          last: str = "2018-09-30", churn_days: int = 180) -> DataFrame:
    """Persons and churned persons as labelled at each month end, from orders placed by then.

    A person counts from their first purchase date d1 on.  With d2 their second
    purchase date (d1 again if two orders share it), they are churned exactly on
    the snapshots s with ``s - d1 > churn_days`` and ``s < d2``.  So each person
    contributes +1 and -1 events; events are summed per month end and accumulated
    over the (few) snapshots, with no person-by-snapshot product.
    """
    dated = master.select("customer_unique_id",
                          F.to_date("order_purchase_ts").alias("d")).where(F.col("d").isNotNull())
    per_day = dated.groupBy("customer_unique_id", "d").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_unique_id").orderBy("d")
    first_two = (per_day.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
                 .groupBy("customer_unique_id")
                 .agg(F.min("d").alias("d1"),
                      F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("n1"),
                      F.max(F.when(F.col("_r") == 2, F.col("d"))).alias("d_next")))
    people = first_two.select(
        "d1",
        F.when(F.col("n1") >= 2, F.col("d1")).otherwise(F.col("d_next")).alias("d2"),
    )
    churn_from = F.date_add(F.col("d1"), churn_days + 1)
    events = people.select(
        F.explode(F.array(
            F.struct(F.col("d1").alias("at"), F.lit(1).alias("cust"), F.lit(0).alias("churn")),
            F.struct(churn_from.alias("at"), F.lit(0).alias("cust"),
                     F.when(F.col("d2").isNull() | (F.col("d2") > churn_from), 1)
                     .otherwise(0).alias("churn")),
            F.struct(F.col("d2").alias("at"), F.lit(0).alias("cust"),
                     F.when(F.col("d2") > churn_from, -1).otherwise(0).alias("churn")),
        )).alias("e")
    ).select("e.*").where(F.col("at").isNotNull() & ((F.col("cust") != 0) | (F.col("churn") != 0)))
    # An event on date e first shows on the month end of e's month (earlier ones on the first).
    bucketed = (events.withColumn("snapshot", F.greatest(F.last_day("at"), F.to_date(F.lit(first))))
                .where(F.col("snapshot") <= F.to_date(F.lit(last)))
                .groupBy("snapshot").agg(F.sum("cust").alias("d_cust"), F.sum("churn").alias("d_churn")))
    snaps = month_end_snapshots(spark, first, last)
    running = Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (snaps.join(F.broadcast(bucketed), "snapshot", "left")
              .select("snapshot",
                      F.sum(F.coalesce("d_cust", F.lit(0))).over(running).cast("bigint").alias("customers"),
                      F.sum(F.coalesce("d_churn", F.lit(0))).over(running).cast("bigint").alias("churned")))
    return series.withColumn(
        "churn_pct", F.try_divide(F.col("churned") * 100.0, F.col("customers")))


def seller_summary(items: DataFrame) -> DataFrame:
    """Item rows, distinct orders, revenue and freight per seller.

    Exact repeated item rows are counted once.  The rows are shuffled once, on
    (seller, order): that layout already groups exact repeats, and it is the
    first level of the two-level aggregation Spark plans for the distinct order
    count, so the de-duplication and the per-(seller, order) partial sums reuse
    it and only partial counts travel on to the per-seller merge.  A seller that
    holds a tenth of all items is spread over many reducers by its orders.
    Money is summed as exact decimals, so totals do not depend on the order
    partitions add up in.
    """
    rows = (items.select("order_id", "order_item_id", "product_id", "seller_id",
                         "shipping_limit_date", "price", "freight_value")
            .repartition("seller_id", "order_id").distinct())
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(F.col("price").cast(MONEY)).cast("double").alias("revenue"),
        F.sum(F.col("freight_value").cast(MONEY)).cast("double").alias("freight"),
        F.count_if(F.col("price").isNull()).alias("unpriced_items"),
    )


# Stand-in group for reviews without a score inside the exact-median pass, whose
# bracket join does not match NULL keys; scores run from 1 to 5.
_NO_SCORE = -1


def review_answer_latency(reviews: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Reviews, answered reviews and answer delay in days per review score.

    The delay runs from the review request (creation time) to the answer, both
    parsed strictly; a review whose answer time is missing or malformed counts
    as unanswered, and a review with an unparseable request time has no delay.
    Copies of a review are counted once.  The mean is one grouped aggregate;
    the median is the distributed exact percentile, so no score's delays are
    gathered in one task.  Reviews without a score form their own row.
    """
    from churnflow.operators.quantiles import exact_percentiles
    from churnflow.session import checkpoint_dir

    spark = reviews.sparkSession
    rows = reviews.select("review_id", "order_id", "review_score", "review_creation_date",
                          "review_answer_timestamp").distinct()
    asked = parse_time_text("review_creation_date")
    answered = parse_time_text("review_answer_timestamp")
    # Three narrow columns, written once to the shared checkpoint folder: the
    # median passes and the totals read them instead of repeating the de-dup.
    checkpoint_dir(spark)
    timed = rows.select(
        F.coalesce(F.col("review_score").cast("int"), F.lit(_NO_SCORE)).alias("score"),
        answered.isNotNull().alias("answered"),
        ((answered.cast("long") - asked.cast("long")) / F.lit(86400.0)).alias("days"),
    ).checkpoint(eager=True)
    totals = timed.groupBy("score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("answered").alias("answered"),
        F.avg("days").alias("mean_answer_days"),
    )
    medians = exact_percentiles(timed, "score", "days", [0.5], accuracy)
    median_df = spark.createDataFrame([(g, v) for g, _, v, _ in medians],
                                      "score int, median_answer_days double")
    return totals.join(F.broadcast(median_df), "score", "left").select(
        F.when(F.col("score") != _NO_SCORE, F.col("score")).alias("review_score"),
        "reviews", "answered", "mean_answer_days", "median_answer_days",
    )


def _promised_dates(orders: DataFrame, status: str) -> DataFrame:
    """The date promised per order, the earliest one if its rows differ."""
    return (orders.where(F.col("order_status") == F.lit(status)).groupBy("order_id")
            .agg(F.min(parse_date_text("order_estimated_delivery_date")).alias("promised")))


def _days_late() -> Column:
    """Days from the promised date to the delivery."""
    return F.datediff(F.date_add(F.to_date("order_purchase_ts"), F.col("delivery_days")), "promised")


def delivery_promise_report(master: DataFrame, orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Late and punctual deliveries per purchase month and state, and how each are reviewed.

    An order is late if delivered after the promised date, the earliest one if its rows differ.
    Orders without either date count in ``orders`` only.
    """
    rows = master.join(_promised_dates(orders, status), "order_id", "left").select(
        purchase_month().alias("month"), "customer_state", F.col("review_score").cast("double"),
        _days_late().alias("days_late"))
    late, on_time = F.col("days_late") > 0, F.col("days_late") <= 0
    return rows.groupBy("month", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late"),
        F.count_if(on_time).alias("on_time"),
        F.try_divide(F.count_if(late) * 100.0, F.count("days_late")).alias("late_pct"),
        F.avg(F.when(late, F.col("days_late"))).alias("avg_days_late"),
        F.avg(F.when(late, F.col("review_score"))).alias("late_review_score"),
        F.avg(F.when(on_time, F.col("review_score"))).alias("on_time_review_score"))


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame,
                              status: str = "delivered") -> DataFrame:
    """Delivered orders, late ones, review scores and freight share per seller and purchase month.

    An order counts once for each of its sellers, copies of an item (same order and item number)
    count once.  ``late_pct`` is the share among orders with both a delivery and a promised date,
    ``freight_pct`` freight as a share of what buyers paid for priced items and their freight.
    Items are shuffled once, by order, which serves their copies, the sums and the joins.
    """
    price, freight = F.col("price").cast(MONEY), F.col("freight_value").cast(MONEY)
    sold = (items.select("order_id", "order_item_id", "seller_id", "price", "freight_value")
            .repartition("order_id").groupBy("order_id", "order_item_id")
            .agg(F.min(F.struct("seller_id", price.alias("price"), freight.alias("freight"))).alias("i"))
            .groupBy("order_id", "i.seller_id").agg(
                F.sum("i.price").alias("price"),
                F.sum(F.when(F.col("i.price").isNotNull(), F.col("i.freight"))).alias("freight")))
    rows = (sold.join(dedup_delivered_orders(orders, status), "order_id")
            .join(_promised_dates(orders, status), "order_id", "left")
            .join(first_review_per_order(reviews), "order_id", "left")
            .withColumn("days_late", _days_late()))
    late, paid = F.count_if(F.col("days_late") > 0), F.sum("price") + F.sum("freight")
    return rows.groupBy("seller_id", purchase_month().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), late.alias("late"),
        F.try_divide(late * 100.0, F.count("days_late")).alias("late_pct"),
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.try_divide(F.sum("freight").cast("double") * 100, paid.cast("double")).alias("freight_pct"))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items cost, what was paid, and money counted again in repeated rows.

    Copies of an item (same order and item number) or payment (same order and sequence number)
    count once; ``repeated_value`` is what surplus payment copies add to a plain sum.
    """
    cost = F.col("price").cast(MONEY) + F.col("freight_value").cast(MONEY)
    billed = (items.groupBy("order_id", "order_item_id").agg(F.min(cost).alias("cost"))
              .groupBy("order_id").agg(F.when(F.count_if(F.col("cost").isNull()) == 0, F.sum("cost"))
                                       .alias("item")))
    value = F.col("payment_value").cast(MONEY)
    paid = (payments.groupBy("order_id", "payment_sequential")
            .agg(F.min(value).alias("once"), F.sum(value).alias("every"))
            .groupBy("order_id").agg(F.sum("once").alias("paid"), F.sum("every").alias("every"),
                                     (F.count_if(F.col("once").isNull()) > 0).alias("unknown")))
    cents = lambda c: F.round(c, 2).cast("double")
    return billed.join(paid, "order_id", "full").select(
        "order_id", cents("item").alias("item_total"), cents("paid").alias("paid_total"),
        F.coalesce(cents(F.col("every") - F.col("paid")), F.lit(0.0)).alias("repeated_value"),
        F.when(~F.col("unknown"), cents(F.col("paid") - F.col("item"))).alias("difference"))


def late_delivery_causes(items: DataFrame, orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Who made a delivery late: the seller by a late handover, or the carrier after it?

    One row per late order and seller.  If an order's rows differ, each of its dates is the
    earliest one.  A handover that was late by as many days as the delivery puts the blame on the
    seller, since a punctual one would have kept the promise; a punctual handover puts it on the
    carrier.  Late orders without items have one row without a seller.
    """
    earliest = {"promised": "order_estimated_delivery_date", "handover": "order_delivered_carrier_date",
                "delivered": "order_delivered_customer_date"}
    late = (delivered_orders(orders, status).groupBy("order_id")
            .agg(*(F.min(parse_date_text(c)).alias(name) for name, c in earliest.items()))
            .withColumn("days_late", F.datediff("delivered", "promised")).where("days_late > 0"))
    limits = items.groupBy("order_id", "seller_id").agg(
        F.max(parse_date_text("shipping_limit_date")).alias("limit"))
    delay = F.col("handover_delay")
    return (late.join(limits, "order_id", "left")
            .withColumn("handover_delay", F.datediff("handover", "limit"))
            .select("order_id", "seller_id", "days_late", "handover_delay",
                    F.when(delay <= 0, "carrier").when(delay >= F.col("days_late"), "seller")
                    .when(delay.isNotNull(), "both").otherwise("unknown").alias("cause")))


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as single characters where Unicode has them."""
    return texts.str.normalize("NFC")


def review_complaint_terms(reviews: DataFrame) -> DataFrame:
    """Words and two-word phrases of review texts, and how far their reviews' scores lie off the mean.

    ``z`` is the distance in standard errors: strongly negative for what customers complain about.
    Case and the way accents are encoded make no difference; a review counts once per term.
    """
    used = (reviews.where("review_score IS NOT NULL AND review_comment_message IS NOT NULL")
            .dropDuplicates(["review_id", "order_id"]))
    mean, deviation = used.agg(F.avg("review_score"), F.stddev_pop("review_score")).first()
    words = F.regexp_extract_all(_composed(F.lower("review_comment_message")),
                                 F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    after = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    phrases = F.transform(after, lambda word, i: F.concat_ws(" ", F.get("words", i), word))
    terms = (used.select("review_score", words.alias("words"))
             .select("review_score", F.explode(F.array_distinct(F.concat("words", phrases))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_score")))
    error = F.lit(deviation).cast("double") / F.sqrt("reviews")
    return terms.withColumn("z", F.round(F.try_divide(F.col("avg_score") - F.lit(mean), error), 6))
