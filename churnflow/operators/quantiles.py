"""Exact interpolated percentiles without holding a whole column in one task.

Spark's ``percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer.  Here one pass takes a sketch (``percentile_approx``) that
brackets each wanted rank in a narrow value range, and a second pass counts the
values below the range and groups those inside it, about ``4 / accuracy`` of the
data.  The exact order statistics are read off these counts, which also show
whether the bracket held the rank; if not, running counts over all values in
range buckets give it.  Percentiles interpolate at position ``1 + (m - 1) p`` of
the sorted values.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed, with_running_sums


def exact_percentiles(df: DataFrame, group: str, value: str, probs: list[float],
                      accuracy: int = 20000, bracket: float = 2.0,
                      position: Callable[[int, float], float] = lambda m, p: 1 + (m - 1) * p
                      ) -> list[tuple]:
    """Exact percentiles of ``value`` per ``group``; returns ``[(group, p, value, m)]``.

    NULL and NaN values are ignored; ``m`` is the number of values counted, and a
    group without values is left out.  ``bracket`` is half the width of the bracket in
    rank errors of the sketch; ``position`` gives the wanted rank, from 1, among ``m``
    values, and fractions interpolate.  The number of groups should be small (features,
    classes): the result comes back to the driver.
    """
    x = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x"))
    x = x.where(F.col("g").isNotNull() & F.col("x").isNotNull() & ~F.isnan("x"))
    delta, n = bracket / accuracy, len(probs)
    edges = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]
    sketches = x.groupBy("g").agg(F.count("x").alias("m"),
                                  F.percentile_approx("x", edges, accuracy).alias("q")).collect()
    spots = []
    for s in sketches:
        for i, p in enumerate(probs):
            at = position(s["m"], p)
            spots.append((s["g"], i, s["q"][i], s["q"][n + i], math.floor(at), math.ceil(at)))
    found = _inside_brackets(x, spots)
    out, sizes = [], {s["g"]: s["m"] for s in sketches}
    for g, i, _, _, low, high in spots:
        a, b = found.get((g, i)) or _by_running_counts(x.where(F.col("g") == F.lit(g)), low, high)
        share = position(sizes[g], probs[i]) - low
        out.append((g, probs[i], a + share * (b - a), sizes[g]))
    return out


def _inside_brackets(x: DataFrame, spots: list[tuple]) -> dict[tuple, tuple[float, float]]:
    """The values at ranks ``low`` and ``high`` of each spot whose bracket holds them both."""
    schema = StructType([x.schema["g"]]).add("i", "integer").add("lo", "double").add("hi", "double")
    # One row per group and wanted rank: bounded by the caller's groups and probabilities.
    table = x.sparkSession.createDataFrame(spots, schema.add("low", "long").add("high", "long"))
    counts = (x.join(F.broadcast(table), "g").where(F.col("x") <= F.col("hi"))
              .groupBy("g", "i", "low", "high", F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    order = Window.partitionBy("g", "i").orderBy(F.col("v").asc_nulls_first())
    upto = F.sum("c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (counts.withColumn("upto", upto).where(F.col("v").isNotNull()).groupBy("g", "i").agg(
        F.min(F.when(F.col("upto") >= F.col("low"), F.col("v"))).alias("a"),
        F.min(F.when(F.col("upto") >= F.col("high"), F.col("v"))).alias("b"),
        F.min(F.col("upto") - F.col("c") - F.col("low")).alias("short")))
    return {(r["g"], r["i"]): (r["a"], r["b"]) for r in picked.collect()
            if r["b"] is not None and r["short"] < 0}


def _by_running_counts(x: DataFrame, low: int, high: int) -> tuple[float, float]:
    """The values at two ranks from running counts over all distinct values."""
    order = [F.col("x").asc()]
    counts = range_bucketed(x.groupBy("x").agg(F.count(F.lit(1)).alias("c")), order)
    run = with_running_sums(counts, F.col(BUCKET_COLUMN), order, {"upto": "c"})
    return tuple(run.agg(*(F.min(F.when(F.col("upto") >= k, F.col("x"))) for k in (low, high))).first())
