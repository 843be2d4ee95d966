"""Plain SQL statements of what several jobs compute, for cross-checking them.

The statements live as ``.sql`` files in ``churnflow/operators/sql`` and read
the raw extracts as views named after their files (``shop_orders``,
``shop_customers``, ``order_items``, ``order_payments``, ``order_reviews``).
Derived tables are provided as common table expressions, so each composed
statement runs on its own in an embedded SQL engine such as DuckDB.
"""

from __future__ import annotations

from importlib import resources

# Derived tables other statements read, each with the tables it needs first.
_DERIVED = {
    "orders_master": [],
    "dedup_delivered_orders": [],
    "first_review_per_order": [],
    "customer_features": ["orders_master"],
    "person_states": ["orders_master"],
    "churn_frame": ["orders_master"],
    "person_split": ["customer_features"],
    "feature_long": ["customer_features"],
    "feature_histograms": ["customer_features"],
    "retention_curve": ["customer_features"],
}

# Job name -> (statement file, derived tables it reads).
_QUERIES = {
    "delivered_orders": ("delivered_orders", []),
    "dedup_delivered_orders": ("dedup_delivered_orders", []),
    "first_review_per_order": ("first_review_per_order", []),
    "order_payment_totals": ("order_payment_totals", []),
    "order_time_parsing": ("order_time_parsing", []),
    "timestamp_quarantine": ("timestamp_quarantine", []),
    "unpaid_delivered_orders": ("unpaid_delivered_orders", []),
    "duplicate_order_rows": ("duplicate_order_rows", []),
    "repeated_customer_ids": ("repeated_customer_ids", []),
    "orphan_payments": ("orphan_payments", []),
    "order_status_profile": ("order_status_profile", []),
    "raw_required_columns": ("raw_required_columns", []),
    "bronze_landing": ("bronze_landing", []),
    "reviews_csv_roundtrip": ("reviews", []),
    "seller_item_summary": ("seller_item_summary", []),
    "review_answer_latency": ("review_answer_latency", []),
    "payment_reconciliation": ("payment_reconciliation", []),
    "delivery_promise_report": ("delivery_promise_report", ["orders_master"]),
    "seller_delivery_scorecard": ("seller_delivery_scorecard",
                                  ["dedup_delivered_orders", "first_review_per_order"]),
    "cohort_retention": ("cohort_retention", ["orders_master"]),
    "rfm_scores": ("rfm_scores", ["customer_features"]),
    "point_in_time_churn_frame": ("churn_frame", ["orders_master"]),
    "feature_drift_report": ("feature_drift_report", ["churn_frame"]),
    "silver_orders_master": ("orders_master", []),
    "layer_table_rerun": ("orders_master", []),
    "unmatched_order_customers": ("unmatched_order_customers", ["orders_master"]),
    "negative_delivery_orders": ("negative_delivery_orders", ["orders_master"]),
    "state_order_summary": ("state_order_summary", ["orders_master"]),
    "monthly_delivered_revenue": ("monthly_delivered_revenue", ["orders_master"]),
    "snapshot_churn_series": ("snapshot_churn_series", ["orders_master"]),
    "gold_customer_features": ("customer_features", ["orders_master"]),
    "features_csv_roundtrip": ("customer_features", ["orders_master"]),
    "churned_customer_value": ("churned_customers", ["customer_features"]),
    "churn_class_counts": ("churn_class_counts", ["customer_features"]),
    "churn_rate": ("churn_rate", ["customer_features"]),
    "frequency_distribution": ("frequency_distribution", ["customer_features"]),
    "churn_by_state": ("churn_by_state", ["customer_features", "person_states"]),
    "feature_medians": ("feature_medians", ["feature_long"]),
    "model_frame_imputed": ("model_frame", ["customer_features"]),
    "train_test_split": ("person_split", ["customer_features"]),
    "test_class_totals": ("test_class_totals", ["person_split"]),
    "train_only_imputation": ("train_only_imputation", ["person_split"]),
    "feature_histograms": ("feature_histograms", ["customer_features"]),
    "recency_histogram_by_status": ("recency_histogram", ["feature_histograms"]),
    "retention_curve": ("retention_curve", ["customer_features"]),
    "survival_at_horizons": ("survival_at_horizons", ["retention_curve"]),
    "median_retention_time": ("median_retention_time", ["retention_curve"]),
    "retention_curve_by_state": ("retention_curve_by_state", ["customer_features", "person_states"]),
}


def statement(name: str) -> str:
    """The text of one ``.sql`` file, without a trailing semicolon."""
    text = resources.files("churnflow.operators").joinpath("sql", f"{name}.sql").read_text()
    return text.strip().rstrip(";")


def _closure(needs: list[str]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _DERIVED[n]:
            visit(d)
        if n not in order:
            order.append(n)

    for n in needs:
        visit(n)
    return order


def compose(file: str, needs: list[str]) -> str:
    """A self-contained statement: derived tables as CTEs, then the statement."""
    ctes = [f"{n} AS (\n{statement(n)}\n)" for n in _closure(needs)]
    body = statement(file)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n) AS result"


def reference_queries() -> dict[str, str]:
    """Job name -> composed SQL over the raw views."""
    return {name: compose(file, needs) for name, (file, needs) in _QUERIES.items()}
