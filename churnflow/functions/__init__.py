"""Column-level helpers built only from pyspark.sql.functions (no Python UDFs)."""

from churnflow.functions.timeparse import (
    delivery_days,
    is_malformed_time,
    parse_time_text,
    parse_date_text,
)
from churnflow.functions.labels import (
    churn_status_name,
    round_half_even,
    significance_code,
)
from churnflow.functions.hashing import split_hash

__all__ = [
    "churn_status_name",
    "delivery_days",
    "is_malformed_time",
    "parse_date_text",
    "parse_time_text",
    "round_half_even",
    "significance_code",
    "split_hash",
]
