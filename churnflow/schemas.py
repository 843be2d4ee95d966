"""Declared schemas of the raw extracts and of the derived tables.

Declaring schemas up front avoids a separate inference pass over every file and
lets streaming and CSV readers type the data exactly as the batch jobs do.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw-layer table name -> file stem of the extract that feeds it.
RAW_FILES = {
    "orders": "shop_orders",
    "customers": "shop_customers",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
}

RAW_SCHEMAS = {
    "orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, "
        "review_answer_timestamp string"
    ),
}

ORDERS_MASTER_SCHEMA = (
    "order_id string, customer_id string, order_purchase_ts timestamp, delivery_days int, "
    "customer_unique_id string, customer_state string, order_value double, review_score int"
)

FEATURE_COLUMNS = (
    "recency_days",
    "frequency",
    "monetary_total",
    "avg_order_value",
    "avg_review_score",
    "avg_delivery_days",
)

CUSTOMER_FEATURES_SCHEMA = (
    "customer_unique_id string, recency_days int, frequency bigint, monetary_total double, "
    "avg_order_value double, avg_review_score double, avg_delivery_days double, "
    "is_churned int"
)

# Predictors of the well-posed churn model.  Recency and frequency define the
# label and the two money columns coincide for one-order persons, so a model
# that also uses them has no finite maximum-likelihood estimate.
MODEL_FEATURES = ("monetary_total", "avg_review_score", "avg_delivery_days")


def struct(ddl: str) -> StructType:
    """A StructType from a DDL column list."""
    return StructType.fromDDL(ddl)
