"""The order master and customer features on a hand-made extract with every edge case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnflow.operators.features import customer_features
from churnflow.operators.orders import first_review_per_order, orders_master, payment_totals
from churnflow.operators.prepare import feature_medians, model_frame
from tests import edge_data


@pytest.fixture(scope="module")
def master(spark):
    t = edge_data.frames(spark)
    return orders_master(t["orders"], t["customers"], t["payments"], t["reviews"]).cache()


def test_master_keeps_delivered_paid_orders(master):
    ids = sorted(r.order_id for r in master.collect())
    # o05 has the wrong status case, o06 no payment and o07 only a NULL payment.
    assert ids == ["o01", "o02", "o03", "o04", "o08", "o09", "o10"]


def test_master_columns(master):
    assert master.columns == ["order_id", "customer_id", "order_purchase_ts", "delivery_days",
                              "customer_unique_id", "customer_state", "order_value",
                              "review_score"]
    types = dict(master.dtypes)
    assert types["order_purchase_ts"] == "timestamp"
    assert types["delivery_days"] == "int"


def test_master_edge_values(master):
    rows = {r.order_id: r for r in master.collect()}
    assert rows["o01"].delivery_days == 1          # 23:59 to 00:01 is one calendar day
    assert rows["o01"].order_value == 50.5         # identical payments both count
    assert rows["o01"].review_score == 2           # tie on date: lowest score
    assert rows["o02"].review_score == 4           # NULL score sorts last
    assert rows["o09"].delivery_days == -1         # negative delivery kept
    assert rows["o10"].delivery_days is None       # malformed date becomes NULL
    assert rows["o10"].order_value == 0.0          # zero payment kept
    assert rows["o08"].customer_unique_id is None  # unknown customer id


def test_features_match_expected(spark, master):
    got = customer_features(master, "2018-10-17").collect()
    expected = {r[0]: r for r in edge_data.EXPECTED_FEATURES}
    assert len(got) == len(expected)
    for row in got:
        assert tuple(row) == expected[row.customer_unique_id]


def test_imputation_uses_interpolated_medians(spark, master):
    feats = customer_features(master, "2018-10-17")
    medians = {r.feature: r.median for r in feature_medians(feats).collect()}
    assert medians["avg_review_score"] == 3.0
    assert medians["avg_delivery_days"] == 2.5
    frame = {r.customer_unique_id: r for r in model_frame(feats).collect()}
    assert frame["u7"].avg_review_score == 3.0
    assert frame["u7"].avg_delivery_days == 2.5
    assert frame["u1"].avg_review_score == 2.0


def test_payment_totals_all_null_is_null(spark):
    t = edge_data.frames(spark)
    totals = {r.order_id: r.order_value for r in payment_totals(t["payments"]).collect()}
    assert totals["o07"] is None
    assert totals["o02"] == 80.0


def test_first_review_ignores_exact_repeats(spark):
    t = edge_data.frames(spark)
    doubled = t["reviews"].unionByName(t["reviews"])
    got = {r.order_id: r.review_score for r in first_review_per_order(doubled).collect()}
    assert got == {"o01": 2, "o02": 4, "o03": 5, "o08": 1}


def test_features_do_not_depend_on_partitioning(spark, master):
    one = customer_features(master.repartition(1), "2018-10-17")
    many = customer_features(master.repartition(7, F.rand(3)), "2018-10-17")
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
