"""Reports on customers, deliveries and payments, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from churnflow.operators import customers, reports
from churnflow.schemas import RAW_SCHEMAS

MASTER = ("order_id string, customer_unique_id string, customer_state string, order_purchase_ts timestamp, "
          "order_value double, review_score int, delivery_days int")


def _master(spark, rows):
    """Rows of (order, person, purchase day, value, review score, delivery days), all from SP."""
    time = lambda day: day and dt.datetime.fromisoformat(day + " 22:30:00")
    return spark.createDataFrame([(o, p, "SP", time(day), value, score, days)
                                  for o, p, day, value, score, days in rows], MASTER)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cohorts_of_returning_customers(spark):
    bought = lambda person, day, value: ("o", person, day, value, None, None)
    master = _master(spark, [
        bought("u1", "2018-01-05", 10.0), bought("u1", "2018-01-20", 5.0), bought("u1", "2018-03-01", 7.5),
        bought("u2", "2018-01-31", 20.0), bought("u3", "2018-02-10", 1.0), bought("u3", "2018-03-31", 2.0),
        bought(None, "2018-03-05", 99.0), bought("u4", None, 99.0)])
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert _rows(customers.cohort_retention(master)) == [
        (january, 0, 2, 2, 100.0, 35.0), (january, 1, 2, 0, 0.0, 0.0), (january, 2, 2, 1, 50.0, 7.5),
        (february, 0, 1, 1, 100.0, 1.0), (february, 1, 1, 1, 100.0, 2.0)]
    assert customers.cohort_retention(master.limit(0)).count() == 0


def test_scores_follow_the_share_of_worse_customers(spark):
    features = spark.createDataFrame(
        [("a", 1, 1, 10.001), ("b", 2, 1, 10.004), ("c", 3, 1, 20.0), ("d", 4, 1, 30.0), ("e", 5, 3, None)],
        "customer_unique_id string, recency_days int, frequency bigint, monetary_total double")
    assert _rows(customers.rfm_scores(features)) == [
        ("a", 5, 1, 1), ("b", 4, 1, 1), ("c", 3, 1, 3), ("d", 2, 1, 4), ("e", 1, 5, None)]


def _order(order, bought, delivered, promised, status="delivered"):
    day = lambda d: d and f"2018-{d} 12:00:00"
    return order, f"c-{order}", status, day(bought), None, None, day(delivered), day(promised)


def test_missed_promises(spark):
    master = _master(spark, [("late", "u", "2018-03-01", 1.0, 1, 9), ("punctual", "u", "2018-03-05", 1.0, 5, 5),
                             ("open", "u", "2018-03-06", 1.0, 3, None), ("twice", "u", "2018-03-07", 1.0, 2, 4),
                             ("april", "u", "2018-04-01", 1.0, None, 1)])
    orders = spark.createDataFrame([
        _order("late", "03-01", "03-10", "03-08"), _order("punctual", "03-05", "03-10", "03-10"),
        _order("open", "03-06", None, "03-20"), _order("twice", "03-07", "03-11", "03-20"),
        _order("twice", "03-07", "03-11", "03-10"), _order("twice", "03-07", None, "03-01", "shipped"),
        _order("april", "04-01", "04-02", "04-30")], RAW_SCHEMAS["orders"])
    assert _rows(reports.delivery_promise_report(master, orders)) == [
        (dt.date(2018, 3, 1), "SP", 4, 2, 1, pytest.approx(200 / 3), 1.5, 1.5, 5.0),
        (dt.date(2018, 4, 1), "SP", 1, 0, 1, 0.0, None, None, None)]


def test_sellers_by_month(spark):
    orders = spark.createDataFrame([
        _order("o1", "03-01", "03-10", "03-08"), _order("o2", "03-02", "03-05", "03-20"),
        _order("o3", "03-03", "03-30", "03-08", "shipped")], RAW_SCHEMAS["orders"])
    item = lambda order, n, seller, price, freight: (order, n, "p", seller, None, price, freight)
    items = spark.createDataFrame([
        item("o1", 1, "s", 8.0, 2.0), item("o1", 1, "s", 8.0, 2.0), item("o1", 2, "t", 10.0, 0.0),
        item("o2", 1, "s", None, 5.0), item("o2", 2, "s", 30.0, 10.0), item("o3", 1, "s", 1.0, 1.0)],
        RAW_SCHEMAS["items"])
    reviews = spark.createDataFrame([("r1", "o1", 1, None, None, "2018-03-11 00:00:00", None),
                                     ("r2", "o2", 4, None, None, "2018-03-06 00:00:00", None)],
                                    RAW_SCHEMAS["reviews"])
    march = dt.date(2018, 3, 1)
    assert _rows(reports.seller_delivery_scorecard(items, orders, reviews)) == [
        ("s", march, 2, 1, 50.0, 2.5, 24.0), ("t", march, 1, 1, 100.0, 1.0, 0.0)]


def test_payments_against_item_costs(spark):
    item = lambda order, n, price, freight: (order, n, "p", "s", None, price, freight)
    items = spark.createDataFrame([
        item("even", 1, 10.0, 2.5), item("even", 1, 10.0, 2.5), item("even", 2, 5.0, 0.0),
        item("unpriced", 1, None, 1.0), item("unpaid", 1, 3.0, 1.0), item("short", 1, 9.99, 0.0)],
        RAW_SCHEMAS["items"])
    paid = lambda order, n, value: (order, n, "voucher", 1, value)
    payments = spark.createDataFrame([
        paid("even", 1, 10.0), paid("even", 1, 10.0), paid("even", 2, 7.5), paid("unpriced", 1, 5.0),
        paid("itemless", 1, 3.0), paid("itemless", 2, None), paid("short", 1, 9.0)], RAW_SCHEMAS["payments"])
    assert _rows(reports.payment_reconciliation(items, payments)) == [
        ("even", 17.5, 17.5, 10.0, 0.0), ("itemless", None, 3.0, 0.0, None), ("short", 9.99, 9.0, 0.0, -0.99),
        ("unpaid", 4.0, None, 0.0, None), ("unpriced", None, 5.0, 0.0, None)]


def test_features_know_only_the_past(spark):
    master = _master(spark, [
        ("a", "u", "2018-01-10", 10.0, 4, 5), ("b", "u", "2018-01-30", 20.0, 1, 10), ("c", "u", "2018-07-10", 5.0, 5, 1),
        ("d", "v", "2018-01-31", None, None, None), ("e", "w", "2018-07-15", 1.0, None, 1),
        ("f", "x", "2018-06-30", 8.0, None, -1), ("g", "x", "2019-06-30", 8.0, None, 2),
        ("h", None, "2018-01-01", 8.0, None, 2), ("i", "y", None, 8.0, None, 2)])
    review = lambda order, score, asked, answered: (
        order, order, score, None, None, f"2018-{asked} 00:00:00", f"2018-{answered} 10:00:00")
    reviews = spark.createDataFrame([
        review("a", 4, "01-16", "02-02"), review("b", 1, "02-10", "07-05"), review("b", 3, "02-11", "02-15")],
        RAW_SCHEMAS["reviews"])
    frame = customers.point_in_time_frame(master, reviews, ["2018-01-31", "2018-06-30"])
    winter, summer = dt.date(2018, 1, 31), dt.date(2018, 6, 30)
    assert _rows(frame) == [
        (winter, "u", 1, 2, 30.0, 15.0, None, 5.0, 0), (winter, "v", 0, 1, None, None, None, None, 1),
        (summer, "u", 151, 2, 30.0, 15.0, 3.5, 7.5, 0), (summer, "v", 150, 1, None, None, None, None, 1),
        (summer, "x", 0, 1, 8.0, 8.0, None, -1.0, 1)]


def test_drift_is_the_largest_gap_between_the_shares(spark):
    old, new, empty = "2018-01-31", "2018-06-30", "2018-09-30"
    frame = spark.createDataFrame([(dt.date.fromisoformat(day), value) for day, values in
                                   {old: [1, 1, 2, 3], new: [1, 3, 3, None]}.items() for value in values],
                                  "cut_off date, frequency bigint")
    drift = customers.feature_drift(frame, [old, new, empty], old, ["frequency"])
    assert _rows(drift) == [
        (dt.date(2018, 1, 31), "frequency", 4, 0, 0.0),
        (dt.date(2018, 6, 30), "frequency", 4, 1, pytest.approx(0.75 - 1 / 3)),
        (dt.date(2018, 9, 30), "frequency", 0, 0, None)]


def test_churn_as_seen_at_month_ends(spark):
    # 180 days after 10 January is 9 July: from the 10th on, a person without a second order is lost.
    master = _master(spark, [(i, person, day, 1.0, None, None) for i, (person, day) in enumerate([
        ("gone", "2018-01-10"), ("back", "2018-01-10"), ("back", "2018-08-15"), ("twice", "2018-01-10"),
        ("twice", "2018-01-10"), ("new", "2018-08-31")])])
    series = reports.snapshot_churn_series(spark, master, "2018-06-30", "2018-08-31")
    assert _rows(series) == [
        (dt.date(2018, 6, 30), 3, 0, 0.0), (dt.date(2018, 7, 31), 3, 2, pytest.approx(200 / 3)),
        (dt.date(2018, 8, 31), 4, 1, 25.0)]
