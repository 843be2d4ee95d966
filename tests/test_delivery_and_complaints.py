"""Causes of late deliveries and complaint terms, with values worked out by hand."""

from __future__ import annotations

import pytest

from churnflow.operators.reports import late_delivery_causes, review_complaint_terms
from churnflow.schemas import RAW_SCHEMAS


def test_late_deliveries_are_the_sellers_or_the_carriers(spark):
    day = lambda d: d and f"2018-03-{d:02d} 12:00:00"
    row = lambda i, handover, delivered, promised=10, status="delivered": (
        i, "c", status, day(1), None, day(handover), day(delivered), day(promised))
    orders = spark.createDataFrame([
        row("carrier", 5, 14), row("seller", 9, 13), row("both", 6, 14), row("unknown", None, 12),
        row("bare", 5, 11), row("punctual", 9, 10), row("open", 5, None), row("shipped", 5, 14, status="shipped"),
        row("twice", 9, 14), row("twice", 4, 12), row("twice", 4, 12)], RAW_SCHEMAS["orders"])
    item = lambda order, limit, seller="s", n=1: (order, n, "p", seller, day(limit), 1.0, 1.0)
    items = spark.createDataFrame([
        item("carrier", 5), item("seller", 6), item("both", 5), item("unknown", 5), item("punctual", 5),
        item("open", 5), item("shipped", 5), item("twice", 3), item("twice", 5, n=2), item("twice", 2, "t"),
        item("twice", 2, "t")], RAW_SCHEMAS["items"])
    assert sorted(map(tuple, late_delivery_causes(items, orders).collect()), key=str) == sorted([
        ("carrier", "s", 4, 0, "carrier"), ("seller", "s", 3, 3, "seller"), ("both", "s", 4, 1, "both"),
        ("unknown", "s", 2, None, "unknown"), ("bare", None, 1, None, "unknown"),
        ("twice", "s", 2, -1, "carrier"), ("twice", "t", 2, 2, "seller")], key=str)


def test_terms_of_bad_reviews(spark):
    # Made-up reviews: accents in both encodings, a repeated row, and texts without words.
    texts = [("r1", 1, "Não chegou"), ("r2", 1, "NÃO!! chegou... não chegou"), ("r3", 5, "chegou"),
             ("r4", 5, "10 🙂"), ("r3", 5, "chegou"), ("r5", None, "não"), ("r6", 5, None)]
    reviews = spark.createDataFrame([(i, "o", score, None, text, None, None) for i, score, text in texts],
                                    RAW_SCHEMAS["reviews"])
    got = {r.term: (r.reviews, r.avg_score, r.z) for r in review_complaint_terms(reviews).collect()}
    # Four reviews with mean 3 and deviation 2.
    assert got == {"não": (2, 1.0, pytest.approx(-1.414214)), "chegou": (3, pytest.approx(7 / 3), pytest.approx(-0.57735)),
                   "não chegou": (2, 1.0, pytest.approx(-1.414214)), "chegou não": (1, 1.0, -1.0)}
    same = review_complaint_terms(reviews.where("review_score = 5")).collect()
    assert [(r.term, r.z) for r in same] == [("chegou", None)]
    assert review_complaint_terms(reviews.limit(0)).count() == 0
