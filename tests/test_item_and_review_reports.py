"""Per-seller item summary and review answer delay on small built tables."""

from __future__ import annotations

import pytest

from churnflow.operators.reports import review_answer_latency, seller_summary
from churnflow.schemas import RAW_SCHEMAS


def test_seller_summary_counts_repeats_once(spark):
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", "2018-01-02 00:00:00", 10.10, 1.0),
        ("o1", 1, "p1", "s1", "2018-01-02 00:00:00", 10.10, 1.0),   # exact repeat
        ("o1", 2, "p2", "s1", "2018-01-02 00:00:00", 0.20, 0.0),
        ("o2", 1, "p1", "s1", "2018-01-05 00:00:00", None, 2.5),    # no price
        ("o3", 1, "p3", "s2", "2018-02-01 00:00:00", 5.0, 0.0),
        ("o4", 1, "p3", None, "2018-02-01 00:00:00", 1.0, 0.5),     # no seller
    ], RAW_SCHEMAS["items"])
    got = {r["seller_id"]: r.asDict() for r in seller_summary(items).collect()}
    assert got["s1"]["items"] == 3
    assert got["s1"]["orders"] == 2
    assert got["s1"]["revenue"] == pytest.approx(10.30)
    assert got["s1"]["freight"] == pytest.approx(3.5)
    assert got["s1"]["unpriced_items"] == 1
    assert (got["s2"]["items"], got["s2"]["orders"], got["s2"]["revenue"]) == (1, 1, 5.0)
    assert (got[None]["items"], got[None]["orders"]) == (1, 1)


def test_seller_summary_of_a_dominant_seller_matches_brute_force(spark):
    rows = [(f"o{i // 3}", i % 3 + 1, "p", "hot" if i % 10 else f"s{i}", "2018-01-01 00:00:00",
             float(i % 7), 0.5) for i in range(3000)]
    items = spark.createDataFrame(rows, RAW_SCHEMAS["items"]).repartition(16)
    got = {r["seller_id"]: r for r in seller_summary(items).collect()}
    hot = [r for r in rows if r[3] == "hot"]
    assert got["hot"]["items"] == len(hot)
    assert got["hot"]["orders"] == len({r[0] for r in hot})
    assert got["hot"]["revenue"] == pytest.approx(sum(r[5] for r in hot))
    assert len(got) == 1 + len({r[3] for r in rows if r[3] != "hot"})


def test_review_answer_latency_per_score(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("r1", "o1", 5, None, None, "2018-01-01 00:00:00", "2018-01-02 00:00:00"),  # repeat
        ("r2", "o2", 5, None, None, "2018-01-01 00:00:00", "2018-01-04 12:00:00"),
        ("r3", "o3", 5, None, None, "2018-01-01 00:00:00", "2018-01-11 00:00:00"),
        ("r4", "o4", 5, None, None, "2018-01-01 00:00:00", None),              # unanswered
        ("r5", "o5", 5, None, None, "2018-01-01 00:00:00", "not-a-date"),      # malformed
        ("r6", "o6", 1, None, None, "2018-03-02", "2018-03-01 12:00:00"),      # answered early
        ("r7", "o7", 1, None, None, "pending", "2018-03-05 00:00:00"),         # no request time
        ("r8", "o8", None, None, None, "2018-04-01 00:00:00", "2018-04-03 06:00:00"),
    ], RAW_SCHEMAS["reviews"])
    got = {r["review_score"]: r.asDict() for r in review_answer_latency(reviews).collect()}
    five = got[5]
    assert (five["reviews"], five["answered"]) == (5, 3)
    assert five["mean_answer_days"] == pytest.approx((1 + 3.5 + 10) / 3)
    assert five["median_answer_days"] == pytest.approx(3.5)
    one = got[1]
    assert (one["reviews"], one["answered"]) == (2, 2)
    assert one["mean_answer_days"] == pytest.approx(-0.5)
    assert one["median_answer_days"] == pytest.approx(-0.5)
    assert got[None]["median_answer_days"] == pytest.approx(2.25)
    assert set(got) == {5, 1, None}


def test_review_answer_latency_without_any_delay(spark):
    reviews = spark.createDataFrame([
        ("r1", "o1", 3, None, None, "2018-01-01 00:00:00", None),
    ], RAW_SCHEMAS["reviews"])
    row = review_answer_latency(reviews).collect()[0]
    assert (row["review_score"], row["reviews"], row["answered"]) == (3, 1, 0)
    assert row["mean_answer_days"] is None and row["median_answer_days"] is None
