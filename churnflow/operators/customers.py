"""Customer behaviour over time: cohorts, RFM scores, features as of past dates, feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.timeparse import parse_date_text, parse_time_text
from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed, with_running_sums
from churnflow.operators.orders import MONEY
from churnflow.operators.quantiles import exact_percentiles
from churnflow.operators.reports import purchase_month
from churnflow.schemas import FEATURE_COLUMNS

PERSON = "customer_unique_id"
OUTCOME_DAYS = 180


def cohort_retention(master: DataFrame) -> DataFrame:
    """Persons who come back, and their spend, per month of first purchase and month since.

    Rows without a person or a purchase time are left out.  Every cohort has all months up to
    the latest purchase month of any row, empty ones with zeros.
    """
    number = lambda day: F.year(day) * 12 + F.month(day)
    rows = master.where(F.col(PERSON).isNotNull() & F.col("order_purchase_ts").isNotNull())
    months = rows.groupBy(PERSON, purchase_month().alias("month")).agg(
        F.sum(F.col("order_value").cast(MONEY)).alias("spent"))
    # A person has at most one row per month here, so this window stays small for any person.
    cells = (months.withColumn("cohort", F.min("month").over(Window.partitionBy(PERSON)))
             .groupBy("cohort", (number(F.col("month")) - number(F.col("cohort"))).alias("period"))
             .agg(F.count(F.lit(1)).alias("persons"), F.sum("spent").cast("double").alias("revenue")))
    # From here on there is one row per cohort: as many as there are months.
    cohorts = cells.groupBy("cohort").agg(
        F.max(F.when(F.col("period") == 0, F.col("persons"))).alias("cohort_size"),
        F.max(number(F.col("cohort")) + F.col("period")).alias("last"),
        F.map_from_entries(F.collect_list(F.struct(
            "period", F.struct("persons", "revenue")))).alias("seen"))
    latest = F.max("last").over(Window.partitionBy())
    return (cohorts.withColumn("latest", latest)
            .withColumn("period", F.explode(F.sequence(F.lit(0), F.col("latest") - number(F.col("cohort")))))
            .withColumn("cell", F.try_element_at("seen", F.col("period")))
            .select("cohort", "period", "cohort_size",
                    F.coalesce("cell.persons", F.lit(0)).cast("bigint").alias("persons"),
                    (F.coalesce("cell.persons", F.lit(0)) * 100.0 / F.col("cohort_size"))
                    .alias("retention_pct"),
                    F.coalesce("cell.revenue", F.lit(0.0)).alias("revenue")))


def rfm_scores(features: DataFrame, groups: int = 5) -> DataFrame:
    """Scores from 1 (worst) to ``groups`` per person for recency, frequency and money.

    A score is 1 + floor(groups * share of persons with a strictly worse value), so equal values
    score alike.  It rises just above the value at rank ceil(j n / groups), hence four exact
    order statistics per measure score every row in place.  Money counts in cents.
    """
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"),
                "monetary": F.round("monetary_total", 2)}
    rows = features.select(PERSON, *(c.cast("double").alias(n) for n, c in measures.items()))
    pairs = ", ".join(f"'{n}', {n}" for n in measures)
    long = rows.select(F.expr(f"stack({len(measures)}, {pairs}) as (measure, value)"))
    steps = [j / groups for j in range(1, groups)]
    cuts: dict[str, list[float]] = {n: [] for n in measures}
    for measure, _, value, _ in exact_percentiles(
            long, "measure", "value", steps, position=lambda m, p: -(-m * round(groups * p) // groups)):
        cuts[measure].append(value)

    def scored(name: str) -> Column:
        above = sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts[name]), F.lit(1))
        return F.when(F.col(name).isNotNull(), above).alias(f"{name}_score")

    return rows.select(PERSON, *map(scored, measures))


def days_to_second_order(master: DataFrame, until: str) -> DataFrame:
    """Per person the first order's value, review and delivery, and the days to the second one.

    ``event`` tells whether a second order came by ``until``; without one, ``time`` runs to that
    day.  Rows without a person or purchase time are left out, repeated rows of an order count
    once.  Only the first two orders of a person leave each task, however many there are.
    """
    last = F.lit(until).cast("date")
    orders = (master.where(F.col(PERSON).isNotNull() & (F.to_date("order_purchase_ts") <= last))
              .groupBy(PERSON, "order_id").agg(F.min(F.struct(
                  "order_purchase_ts", "order_value", "review_score", "delivery_days")).alias("o")))
    place = F.row_number().over(Window.partitionBy(PERSON).orderBy("o.order_purchase_ts", "order_id"))
    pairs = (orders.withColumn("place", place).where("place <= 2").groupBy(PERSON).agg(
        F.max(F.when(F.col("place") == 1, F.col("o"))).alias("first"),
        F.max(F.when(F.col("place") == 2, F.to_date("o.order_purchase_ts"))).alias("second")))
    return pairs.select(
        PERSON, F.datediff(F.coalesce("second", last), F.to_date("first.order_purchase_ts")).alias("time"),
        F.col("second").isNotNull().alias("event"),
        "first.order_value", "first.review_score", "first.delivery_days")


def _reviews_as_of(reviews: DataFrame, cut_offs: list[str]) -> DataFrame:
    """Per order, the score of its first requested review among those answered by each date."""
    asked = parse_time_text("review_creation_date")
    rank = F.struct(asked.isNull().alias("a"), asked.alias("asked"),
                    F.col("review_score").isNull().alias("b"), F.col("review_score").alias("score"))
    answered = parse_date_text("review_answer_timestamp")
    known = [F.min(F.when(answered <= F.lit(c).cast("date"), rank)) for c in cut_offs]
    return reviews.groupBy("order_id").agg(F.array(*(k["score"] for k in known)).alias("scores"))


def point_in_time_frame(master: DataFrame, reviews: DataFrame, cut_offs: list[str],
                        outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """Each person's features as of every cut-off date, and whether they order again after it.

    Features see only what was known on the cut-off: purchases, deliveries and review answers up
    to and including that day.  ``churned_next`` is 0 if the person orders within the next
    ``outcome_days`` days, else 1.  An order adds to the cut-offs it concerns and is aggregated
    map-side, so no person's history is gathered.
    """
    bought = F.to_date("order_purchase_ts")
    dates = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(c).cast("date").alias("cut_off"))
                      for i, c in enumerate(cut_offs)))
    rows = (master.where(F.col(PERSON).isNotNull() & bought.isNotNull())
            .join(_reviews_as_of(reviews, cut_offs), "order_id", "left")
            .select(PERSON, bought.alias("bought"), "delivery_days", "scores",
                    F.col("order_value").cast(MONEY).alias("value"),
                    F.explode(F.filter(dates, lambda d: F.date_add(d["cut_off"], outcome_days) >= bought))
                    .alias("at"))
            .withColumn("cut_off", F.col("at.cut_off")))
    past = F.col("bought") <= F.col("cut_off")
    delivered = past & (F.date_add("bought", F.col("delivery_days")) <= F.col("cut_off"))
    money = F.sum(F.when(past, F.col("value"))).cast("double")
    score = F.get("scores", F.col("at.i")).cast("double")
    return rows.groupBy("cut_off", PERSON).agg(
        F.datediff("cut_off", F.max(F.when(past, F.col("bought")))).alias("recency_days"),
        F.count_if(past).alias("frequency"),
        money.alias("monetary_total"),
        F.try_divide(money, F.count(F.when(past, F.col("value")))).alias("avg_order_value"),
        F.avg(F.when(past, score)).alias("avg_review_score"),
        F.avg(F.when(delivered, F.col("delivery_days").cast("double"))).alias("avg_delivery_days"),
        F.when(F.count_if(~past) > 0, 0).otherwise(1).alias("churned_next"),
    ).where(F.col("frequency") > 0)


def feature_drift(frame: DataFrame, cut_offs: list[str], baseline: str,
                  feature_cols=FEATURE_COLUMNS) -> DataFrame:
    """How far each feature's distribution at each cut-off lies from that at ``baseline``.

    The distance is the largest gap between the two cumulative shares (0 same, 1 no overlap),
    NULL if either side has no values.  Values are compared at six decimals.  Rows are first
    counted per distinct value, then running counts go through range buckets.
    """
    frame = frame.where(F.col("cut_off").isin([F.lit(c).cast("date") for c in cut_offs]))
    pairs = ", ".join(f"'{c}', round(cast(`{c}` as double), 6)" for c in feature_cols)
    long = frame.select(F.col("cut_off"), F.expr(f"stack({len(feature_cols)}, {pairs}) as (feature, v)"))
    at = [F.col("cut_off") == F.lit(c).cast("date") for c in cut_offs]
    counts = long.groupBy("feature", "v").agg(*(F.count_if(a).alias(f"n{i}") for i, a in enumerate(at)))
    order = [F.col("feature").asc(), F.col("v").asc_nulls_first()]
    run = with_running_sums(range_bucketed(counts, order), F.col(BUCKET_COLUMN), order,
                            {f"r{i}": f"n{i}" for i in range(len(at))})
    held = run.groupBy("feature").agg(*(x for i in range(len(at)) for x in (
        F.sum(f"n{i}").alias(f"all{i}"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col(f"n{i}"))), F.lit(0)).alias(f"null{i}"),
        F.min(F.col(f"r{i}") - F.col(f"n{i}")).alias(f"before{i}"))))

    def share(i: int) -> Column:
        values = F.col(f"all{i}") - F.col(f"null{i}")
        return F.try_divide((F.col(f"r{i}") - F.col(f"before{i}") - F.col(f"null{i}")).cast("double"), values)

    base = share(cut_offs.index(baseline))
    gaps = (run.join(F.broadcast(held), "feature").groupBy("feature").agg(*(x for i in range(len(at)) for x in (
        F.max(F.when(F.col("v").isNotNull(), F.abs(share(i) - base))).alias(f"d{i}"),
        F.first(f"all{i}").alias(f"p{i}"), F.first(f"null{i}").alias(f"m{i}")))))
    names = frame.sparkSession.createDataFrame([(c,) for c in feature_cols], "feature string")
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return names.join(gaps, "feature", "left").select("feature", F.explode(F.array(*(
        F.struct(F.lit(c).cast("date").alias("cut_off"), zero(f"p{i}").alias("persons"),
                 zero(f"m{i}").alias("missing"), F.col(f"d{i}").alias("distance"))
        for i, c in enumerate(cut_offs)))).alias("r")).select(
            "r.cut_off", "feature", "r.persons", "r.missing", "r.distance")
