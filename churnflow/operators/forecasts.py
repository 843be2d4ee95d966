"""Forecasts for planning: items that sellers will ship, and what customers will spend.

Both learn from the past only: a forecast made on a cut-off date sees purchases up to that day,
and its model is fitted on earlier dates whose outcomes were complete by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions.timeparse import parse_date_text
from churnflow.operators.orders import MONEY

PERSON = "customer_unique_id"
DEMAND_DAYS = 28
VALUE_DAYS = 180
HISTORY = 6                                    # periods that a seller's level is taken from
REHEARSALS = 6                                 # past periods on which forecasts are tried out
_FACTORS = [i / 8 for i in range(13)]
_LARGEST = 12                                  # sellers above 2**12 items share one size class


def daily_seller_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items sold per seller and day (``seller_id, day, items``).

    Repeated rows of an item count once.  An item's day is its order's earliest purchase date,
    whatever the status; items of orders without a readable one are left out.
    """
    days = (orders.groupBy("order_id").agg(F.min(parse_date_text("order_purchase_timestamp")).alias("day"))
            .where(F.col("day").isNotNull()))
    # One shuffle by order serves both the removal of copies and the join.
    sold = (items.select("order_id", "order_item_id", "seller_id").repartition("order_id")
            .groupBy("order_id", "order_item_id").agg(F.min("seller_id").alias("seller_id")))
    return sold.join(days, "order_id").groupBy("seller_id", "day").agg(F.count(F.lit(1)).alias("items"))


def _levels(sold: list[Column], at: int) -> list[Column]:
    """A seller's items per period as seen before period ``at``: from the last 1, 3 and all periods."""
    return [sum(sold[at + 1:at + n], sold[at]) / n for n in (1, 3, HISTORY)]


def seller_demand(daily: DataFrame, cut_off: str, days: int = DEMAND_DAYS) -> DataFrame:
    """Items that each seller known on ``cut_off`` will sell in the ``days`` after it.

    ``daily`` is a table of :func:`daily_seller_items`.  A forecast is a share or multiple of one
    of the seller's recent averages.  Which average and which factor is chosen per size of seller:
    the pair with the smallest absolute error when the past periods are forecast the same way.
    Returns ``cut_off, seller_id, forecast_items, actual_items``; the latter counts what ``daily``
    holds for those days.
    """
    cut = F.lit(cut_off).cast("date")
    period = F.floor(F.datediff(cut, "day") / days)             # 0 ends with the cut-off, -1 follows it
    depth = HISTORY + REHEARSALS
    sellers = daily.withColumn("p", period).where("p >= -1").groupBy("seller_id").agg(
        F.max("p").alias("oldest"),
        *(F.coalesce(F.sum(F.when(F.col("p") == p, F.col("items"))), F.lit(0)).alias(f"p{p + 1}")
          for p in range(-1, depth))).where("oldest >= 0")
    sold = [F.col(f"p{i}") for i in range(depth + 1)]           # p0 is the outcome

    def size(at: int) -> Column:
        return F.least(F.floor(F.log2(sum(sold[at:at + HISTORY], F.lit(1)))), F.lit(_LARGEST)).cast("int")

    tried = sellers.select(F.explode(F.array(*(
        F.struct((F.col("oldest") >= at - 1).alias("known"), size(at).alias("size"), sold[at - 1].alias("sold"),
                 F.array(*_levels(sold, at)).alias("levels")) for at in range(2, REHEARSALS + 2)))).alias("r")
    ).where("r.known").select("r.*")
    pairs = [(level, factor) for level in range(3) for factor in _FACTORS]
    errors = tried.groupBy("size").agg(*(
        F.sum(F.abs(F.col("levels")[level] * factor - F.col("sold"))).alias(f"e{i}")
        for i, (level, factor) in enumerate(pairs)))
    best = {r["size"]: pairs[min(range(len(pairs)), key=lambda i: r[f"e{i}"])]
            for r in errors.collect()}                          # at most one row per size class
    levels = _levels(sold, 1)
    forecast = F.coalesce(*(F.when(size(1) == s, levels[level] * factor)
                            for s, (level, factor) in best.items()), levels[0])
    return sellers.select(cut.alias("cut_off"), "seller_id", forecast.cast("double").alias("forecast_items"),
                          sold[0].cast("bigint").alias("actual_items"))


def _spending(master: DataFrame, cut: Column, days: int) -> DataFrame:
    """Each person known on the date ``cut``: repeat orders, and spending in the ``days`` after it.

    ``known_for`` is the number of days from the first order to the cut, both included.
    """
    day = F.to_date("order_purchase_ts")
    past, value = day <= cut, F.col("order_value").cast(MONEY)
    return (master.where(F.col(PERSON).isNotNull() & (day <= F.date_add(cut, days))).groupBy(PERSON).agg(
        (F.count_if(past) - 1).alias("repeats"), (F.datediff(cut, F.min(day)) + 1).alias("known_for"),
        F.coalesce(F.sum(F.when(~past, value)).cast("double"), F.lit(0.0)).alias("actual_value"))
        .where("repeats >= 0"))


def customer_value(master: DataFrame, cut_off: str, days: int = VALUE_DAYS) -> DataFrame:
    """What each person known on ``cut_off`` will spend in the ``days`` after it.

    The forecast is what a customer with one order spends on average, plus a fixed sum for each
    repeat order.  Both sums are learned on the date ``days`` before the cut-off, on which the
    forecasts add up to what was really spent.  Repeat orders gather over the years, so the second
    sum falls as the shop's history gets longer.  So few customers come back that finer models
    mostly follow chance: the number of past orders ranks them best.  Forecasts are never
    negative, and zero if nobody was known on the earlier date.  Rows without a person or
    purchase time are left out.
    Returns ``cut_off, customer_unique_id, forecast_value, actual_value``.
    """
    cut = F.lit(cut_off).cast("date")
    once, again = F.col("repeats") == 0, F.col("repeats") > 0
    value = F.col("actual_value").cast(MONEY)
    past = _spending(master, F.date_sub(cut, days), days).agg(
        F.coalesce(F.avg(F.when(once, value)).cast("double"), F.lit(0.0)).alias("base"),
        F.coalesce(F.sum(F.when(again, value)).cast("double"), F.lit(0.0)).alias("spent"),
        F.count_if(again).alias("persons"), F.coalesce(F.max("known_for"), F.lit(0)).alias("history"),
        F.coalesce(F.sum("repeats"), F.lit(0)).alias("repeats")).first()
    base = max(past["base"], 0.0)
    extra = max(past["spent"] - base * past["persons"], 0.0) / max(past["repeats"], 1)
    extra *= past["history"] / (past["history"] + days)
    return _spending(master, cut, days).select(
        cut.alias("cut_off"), PERSON, (F.lit(base) + F.col("repeats") * extra).alias("forecast_value"),
        "actual_value")
