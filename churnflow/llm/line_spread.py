"""Remove boilerplate: lines that many distinct sites share.

A sketch per line estimates its number of distinct sites and merges like a sum, so one line may
stand in any share of all documents.  Lines whose estimate is too close to the limit for the
sketch's error are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.columns import free_names
from churnflow.plans.stages import materialize

MIN_SITES = 10
SKETCH_BITS = 11                               # 2**11 registers: a standard error near 2 %
NEAR = 0.15                                    # counted exactly within this share of the limit
_WORDS = r"[^\x20\x09-\x0D]"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS,
                     near: float = NEAR) -> DataFrame:
    """Keys of the lines that at least ``min_sites`` distinct sites hold.

    ``lines`` has one row ``line, site`` per occurrence.
    """
    spread = materialize(lines.groupBy("line").agg(F.hll_sketch_estimate(
        F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - near)))
    sure = F.col("sites") > min_sites * (1 + near)
    exact = (lines.join(spread.where(~sure).select("line"), "line").groupBy("line", "site").count()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def remove_widespread_lines(docs: DataFrame, text: str = "text", site: str = "source",
                            min_sites: int = MIN_SITES) -> DataFrame:
    """Cut lines that ``min_sites`` or more sites share; adds ``n_lines_removed``.

    Lines are compared without the spaces around them; blank lines are never boilerplate.  If
    more than half of a text would go, whatever its length, the document is a copy of a widespread
    document rather than one with boilerplate; it stays whole, for the removal of near duplicates.
    So no text loses all its words.  Null texts stay null, rows without a site form one site, and
    every input row is returned.  A column called ``n_lines_removed`` is replaced, all others stay.
    """
    docs = docs.drop(*({"n_lines_removed"} - {text}))
    row_key, gone_lines, rest, cleaned = free_names(docs, "row_key", "gone", "rest", "cleaned")
    key = F.xxhash64(F.col(site), F.col(text))
    kept = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(_WORDS))
    lines = materialize(docs.select(
        key.alias("row_key"), F.coalesce(F.xxhash64(site), F.lit(0)).alias("site"),
        F.explode(F.array_distinct(F.transform(kept, _line_key))).alias("line")))
    gone = (lines.join(widespread_lines(lines.select("line", "site"), min_sites), "line")
            .groupBy("row_key").agg(F.collect_set("line").alias(gone_lines))
            .withColumnRenamed("row_key", row_key))
    left = F.filter(F.split(F.col(text), "\n"),
                    lambda line: ~F.array_contains(F.col(gone_lines), _line_key(line)))
    whole = F.col(gone_lines).isNull() | (2 * F.length(cleaned) < F.length(text))
    lost = F.size(F.split(F.col(text), "\n")) - F.size(rest)
    return (docs.join(gone, key == F.col(row_key), "left")
            .withColumn(rest, left).withColumn(cleaned, F.array_join(rest, "\n"))
            .withColumn("n_lines_removed", F.when(whole, 0).otherwise(lost))
            .withColumn(text, F.when(whole, F.col(text)).otherwise(F.col(cleaned)))
            .drop(row_key, gone_lines, rest, cleaned))
