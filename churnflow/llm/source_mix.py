"""Mix sources to target sizes by copying documents, with pivotal dependent rounding.

Every document of a source should be taken ``target / source size`` times.  The whole part is
certain; the fraction is rounded in pairs: of two undecided documents, as many words are moved
at random from one's share to the other's as settle one of them.  Shares keep their expected
values and a source keeps its total, up to the last undecided document.  Buckets of documents
settle in parallel and pass one undecided document each to the next level of the tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.columns import free_names
from churnflow.plans.stages import materialize

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BUCKET = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from one size per source.

    Sources in code point order, null last, take the weights in turn and share the total size.
    No target exceeds ``max_copies`` times its source's size; what is above goes to the others by
    weight.  So each target is the smaller of that limit and one level times the weight, and the
    level follows from running sums over the sources in the order in which they reach the limit.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    rows = sizes.select("source", "source_size", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)),
        ((place - 1) % len(weights) + 1).cast("int")).alias("weight"))
    most = F.col("source_size") * float(max_copies)
    order = Window.orderBy(most / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) - capped) / left)
    fits = F.when(F.col("level") * F.col("weight") <= most, F.col("level"))
    rows = rows.withColumn("level", F.max(fits).over(every))
    return rows.select("source", "source_size", F.coalesce(
        F.least(most, F.col("level") * F.col("weight")), F.lit(0.0)).alias("target"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _settle(left: Column, right: Column, seed: Column) -> Column:
    """Move words between two documents' shares until one is integral: ``settled, open``."""
    share = lambda x, p: F.struct(x["key"].alias("key"), x["size"].alias("size"), p.alias("share"))
    up = F.least((1 - left["share"]) * left["size"], right["share"] * right["size"])
    down = F.least(left["share"] * left["size"], (1 - right["share"]) * right["size"])

    def moved(m: Column) -> Column:
        draw = F.pmod(F.xxhash64(left["key"], right["key"], seed), F.lit(1 << 30)) / (1 << 30)
        rise = draw * (m["up"] + m["down"]) < m["down"]
        fills = (1 - left["share"]) * left["size"] <= right["share"] * right["size"]
        drains = left["share"] * left["size"] <= (1 - right["share"]) * right["size"]
        # Whichever share reaches 0 or 1 is set to it exactly.
        return (F.when((m["up"] + m["down"]) <= 0, F.struct(
                    share(left, F.round(left["share"])).alias("settled"), right.alias("open")))
                .when(rise & fills, F.struct(
                    share(left, F.lit(1.0)).alias("settled"),
                    share(right, right["share"] - m["up"] / right["size"]).alias("open")))
                .when(rise, F.struct(
                    share(right, F.lit(0.0)).alias("settled"),
                    share(left, left["share"] + m["up"] / left["size"]).alias("open")))
                .when(drains, F.struct(
                    share(left, F.lit(0.0)).alias("settled"),
                    share(right, right["share"] + m["down"] / right["size"]).alias("open")))
                .otherwise(F.struct(
                    share(right, F.lit(1.0)).alias("settled"),
                    share(left, left["share"] - m["down"] / left["size"]).alias("open"))))

    return _let(F.struct(up.alias("up"), down.alias("down")), moved)


def pivotal_rounding(shares: DataFrame, seed: int = 42, bucket: int = BUCKET) -> DataFrame:
    """Round each row's ``share`` between 0 and 1 to 0 or 1: ``key, taken``.

    ``shares`` has columns ``source``, a unique ``key``, a positive ``size`` and ``share``.  In
    each source the sum of ``size * taken`` equals that of ``size * share`` but for at most half
    of one row's size.  The same rows and seed always give the same result.
    """
    settled = None
    rows = shares.select("source", "key", F.col("size").cast("double").alias("size"),
                         F.col("share").cast("double").alias("share"))
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    level = 0
    while True:
        buckets = -(-largest // bucket)
        item = F.struct("key", "size", "share")
        groups = (rows.groupBy("source", F.pmod(F.xxhash64("key", F.lit(seed + level)),
                                                F.lit(max(buckets, 1))).alias("bucket"))
                  .agg(F.array_sort(F.collect_list(item)).alias("items")))
        start = F.struct(F.col("items")[0].alias("open"),
                         F.slice("items", 1, 0).alias("settled"))
        fold = F.aggregate(
            F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start,
            lambda state, x: _let(_settle(state["open"], x, F.lit(seed)), lambda pair: F.struct(
                pair["open"].alias("open"),
                F.concat(state["settled"], F.array(pair["settled"])).alias("settled"))))
        done = materialize(groups.select("source", fold.alias("fold"))
                           .select("source", "fold.open", "fold.settled"))
        part = done.select(F.inline("settled")).select("key", (F.col("share") > 0.5).cast("int")
                                                       .alias("taken"))
        settled = part if settled is None else settled.unionByName(part)
        rows = done.select("source", "open.*")
        if buckets <= 1:
            return settled.unionByName(          # one per source is left: to the nearer side
                rows.select("key", (F.col("share") > 0.5).cast("int").alias("taken")))
        largest, level = buckets, level + 1


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES,
             seed: int = 42) -> DataFrame:
    """Copies of each document in the mix: ``doc_id, row_key, size, source_size, target, copies``.

    ``size`` counts words; a null or blank text has none and is never taken.  Rows that repeat
    id, source and text are one document and share its number of copies.
    """
    rows = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        row_key(doc_id, text, source).alias("row_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
        .alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_copies)
    targets = materialize(targets.withColumn("copies", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    shares = (rows.where("size > 0").groupBy("source", "row_key").agg(F.sum("size").alias("size"))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("source", F.col("row_key").alias("key"), "size",
                      (F.col("copies") - F.floor("copies")).alias("share")))
    taken = pivotal_rounding(shares, seed).withColumnRenamed("key", "row_key")
    return (rows.join(taken, "row_key", "left")
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "row_key", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.floor("copies") + F.col("taken"))
                    .otherwise(0).cast("bigint").alias("copies")))


def row_key(doc_id: str, text: str, source: str) -> Column:
    """Hash that names a document by its id, source and text."""
    return F.xxhash64(F.col(doc_id), F.col(source), F.col(text))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as many times as :func:`mix_plan` takes it."""
    plan = mix_plan(docs, doc_id, text, source, **options)
    key, times, copy = free_names(docs, "key", "times", "copy")
    copies = plan.where("copies > 0").select(F.col("row_key").alias(key),
                                             F.col("copies").alias(times)).distinct()
    return (docs.join(copies, row_key(doc_id, text, source) == F.col(key))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times, copy))
