"""Small presentation helpers: class names, significance codes and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the churn classes: label 0 and label 1.
ACTIVE, CHURNED = "Active", "Churned"

# Significance codes of a Wald p-value: cut points and the code below each cut.
SIGNIFICANCE_CUTS = ((0.001, "***"), (0.01, "**"), (0.05, "*"), (0.1, "."))


def churn_status_name(label: Column | str) -> Column:
    """'Active' for label 0, 'Churned' for 1, NULL otherwise."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == 0, F.lit(ACTIVE)).when(c == 1, F.lit(CHURNED))


def significance_code(p: Column | str) -> Column:
    """The usual star code of a p-value; a blank for p >= 0.1 and NULL for NULL."""
    c = F.col(p) if isinstance(p, str) else p
    expr = None
    for cut, code in SIGNIFICANCE_CUTS:
        expr = F.when(c < cut, F.lit(code)) if expr is None else expr.when(c < cut, F.lit(code))
    return expr.when(c.isNotNull(), F.lit(" "))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even (banker's rounding)."""
    c = F.col(x) if isinstance(x, str) else x
    return F.bround(c, digits)
