"""Forecasts of seller demand and customer value on small made-up histories."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnflow.operators.forecasts import customer_value, daily_seller_items, seller_demand
from churnflow.plans import jobs
from churnflow.schemas import ORDERS_MASTER_SCHEMA, RAW_SCHEMAS

CUT = dt.date(2018, 9, 19)


def test_items_count_once_on_their_orders_first_day(spark):
    order = lambda i, text, status="delivered": (i, "c", status, text, None, None, None, "2018-01-09 00:00:00")
    orders = spark.createDataFrame([
        order("a", "2018-01-05 10:00:00"), order("a", "2018-01-03 23:59:59", "canceled"),
        order("b", "not-a-date"), order("c", "2018-01-03 00:00:00")], RAW_SCHEMAS["orders"])
    item = lambda o, n, seller: (o, n, "p", seller, "2018-01-06 00:00:00", 1.0, 1.0)
    items = spark.createDataFrame([item("a", 1, "s"), item("a", 1, "s"), item("a", 2, "s"), item("a", 3, "t"),
                                   item("b", 1, "s"), item("c", 1, "s"), item("lost", 1, "s")], RAW_SCHEMAS["items"])
    assert sorted(map(tuple, daily_seller_items(items, orders).collect())) == [
        ("s", dt.date(2018, 1, 3), 3), ("t", dt.date(2018, 1, 3), 1)]


def test_demand_follows_each_sellers_past(spark):
    day = lambda periods_ago: CUT - dt.timedelta(28 * periods_ago)
    rows = [("steady", day(p), 10) for p in range(14)] + [("steady", CUT + dt.timedelta(28), 7)]
    rows += [("once", day(9), 1), ("late", CUT + dt.timedelta(1), 5), ("fresh", CUT, 2)]
    rows += [("steady", CUT + dt.timedelta(29), 100)]
    daily = spark.createDataFrame(rows, "seller_id string, day date, items bigint")
    got = {r.seller_id: (r.forecast_items, r.actual_items) for r in seller_demand(daily, str(CUT)).collect()}
    assert got == {"steady": (10.0, 7), "once": (0.0, 0), "fresh": (pytest.approx(1, abs=1), 0)}
    # What comes after the cut-off doesn't change a forecast.
    past = {r.seller_id: r.forecast_items for r in seller_demand(daily.where(F.col("day") <= CUT), str(CUT)).collect()}
    assert past == {seller: forecast for seller, (forecast, _) in got.items()}
    assert seller_demand(daily.limit(0), str(CUT)).count() == 0


def test_value_grows_with_repeat_orders(spark):
    def bought(person, days_before, value):
        at = dt.datetime(2018, 3, 31, 12) - dt.timedelta(days_before)
        return ("o", "c", at, 1, person, "SP", value, 5)
    # Known 180 days before: three persons with one order, of whom one spends 30, and one with
    # three orders who spends 110.  So 10 for the first order, and (110 - 10) / 2 for each repeat.
    rows = [bought("a", 200, 5.0), bought("b", 200, 5.0), bought("c", 359, 5.0), bought("a", 180 - 1, 30.0)]
    rows += [bought("d", 200, 1.0)] * 3 + [bought("d", 10, 110.0), bought("e", 0, 9.0), bought("e", -180, 4.0)]
    rows += [bought("e", -181, 1000.0), bought("f", -1, 7.0), bought(None, 3, 7.0)]
    master = spark.createDataFrame(rows, ORDERS_MASTER_SCHEMA)
    got = {r.customer_unique_id: (r.forecast_value, r.actual_value) for r in customer_value(master, "2018-03-31").collect()}
    extra = 50 * 180 / 360                     # the history is twice as long by now
    assert got == {"a": (10 + extra, 0.0), "b": (10.0, 0.0), "c": (10.0, 0.0), "d": (10 + 3 * extra, 0.0),
                   "e": (10.0, 4.0)}
    assert {r.forecast_value for r in customer_value(master, "2017-06-30").collect()} <= {0.0}


@pytest.mark.parametrize("name, actual, value", [
    ("seller_demand_forecast", "actual_items", "forecast_items"),
    ("customer_value_forecast", "actual_value", "forecast_value")])
def test_only_the_past_cut_off_has_outcomes(spark, data_root, name, actual, value):
    rows = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")).toPandas()
    known = rows[rows.cut_off.astype(str) != "2018-10-17"]
    assert len(known) and known[actual].notna().all() and rows[value].ge(0).all()
    assert rows[rows.cut_off.astype(str) == "2018-10-17"][actual].isna().all()
    assert known[actual].sum() / 2 <= known[value].sum() <= 2 * known[actual].sum()
