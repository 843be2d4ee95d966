"""One function per report or table a user asks for: ``job(spark, folder) -> DataFrame``.

``folder`` holds the raw extracts (one Parquet file per source table).  Jobs
that store tables take an optional ``out_dir``; without one they use a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os
from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.functions.labels import round_half_even
from churnflow.operators import features as feat
from churnflow.operators import customers, forecasts, metrics, orders, quality, reports, survival
from churnflow.operators.classifier import boosted_churn_scores
from churnflow.operators.fold_logit import fit_folds
from churnflow.operators.hazards import cox_regression
from churnflow.operators.histogram import feature_histograms as _feature_histograms
from churnflow.operators.histogram import recency_histogram
from churnflow.operators.model import (
    coefficient_table,
    fit_logit,
    fit_stats,
    residual_summary,
)
from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed, with_global_position
from churnflow.operators.prepare import KEY, LABEL, model_frame, train_only_frame, with_folds, with_split
from churnflow.plans import stages
from churnflow.plans.layers import store_features
from churnflow.schemas import (
    CUSTOMER_FEATURES_SCHEMA,
    FEATURE_COLUMNS,
    MODEL_FEATURES,
    RAW_SCHEMAS,
)
from churnflow.session import scratch_path
from churnflow.sources.csvio import read_csv_table, write_csv_table
from churnflow.sources.raw import read_raw_table
from churnflow.sources.store import land_tables, read_table, write_table


log = logging.getLogger(__name__)

# Month ends at which past customer behaviour is looked at, and the last one whose 180-day
# outcomes were known at the latest.
CUT_OFFS = [f"{year}-{month:02d}-{monthrange(year, month)[1]}" for year, month in
            [(2016, m) for m in range(9, 13)] + [(2017, m) for m in range(1, 13)]
            + [(2018, m) for m in range(1, 4)]]
LAST_TRAINED = "2017-09-30"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


# ---------------------------------------------------------------- raw and order stage

def bronze_landing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the five extracts unchanged as raw-layer tables; rows written per table."""
    return land_tables(spark, stages.raw(spark, folder), _out(spark, out_dir, "bronze"))


def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows whose status is exactly 'delivered', all columns, repeats kept."""
    return orders.delivered_orders(read_raw_table(spark, folder, "orders"))


def dedup_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered order with purchase time and delivery days."""
    return orders.dedup_delivered_orders(read_raw_table(spark, folder, "orders"))


def first_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest requested review's score per reviewed order."""
    return orders.first_review_per_order(read_raw_table(spark, folder, "reviews"))


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total paid per order id, every payment row counted."""
    return orders.payment_totals(read_raw_table(spark, folder, "payments"))


def order_time_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed times of every raw order row; malformed texts become NULL."""
    return orders.parse_order_times(read_raw_table(spark, folder, "orders"))


def silver_orders_master(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The order master, stored in replace mode and read back from storage."""
    path = os.path.join(_out(spark, out_dir, "silver"), "orders_master")
    log.info("orders_master: %d rows written", write_table(stages.master(spark, folder), path))
    return read_table(spark, path)


def layer_table_rerun(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the order master twice at one location in replace mode and read it back."""
    path = os.path.join(_out(spark, out_dir, "rerun"), "orders_master")
    master = stages.master(spark, folder)
    write_table(master, path)
    write_table(master, path)
    return read_table(spark, path)


def daily_refresh_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The full daily rebuild from raw extracts to every stored output; rows per table.

    The raw layer is stored in as many buckets by order as the session has shuffle partitions.
    """
    from churnflow.plans.pipeline import daily_refresh
    return daily_refresh(spark, folder, _out(spark, out_dir, "daily"),
                         order_buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))


# ---------------------------------------------------------------- data quality

def unpaid_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders that the master drops for lack of a payment amount."""
    return quality.unpaid_delivered_orders(read_raw_table(spark, folder, "orders"),
                                           read_raw_table(spark, folder, "payments"))


def timestamp_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw order rows with a malformed purchase or delivery time, stored as their own table."""
    path = os.path.join(_out(spark, out_dir, "quarantine"), "order_time_quarantine")
    write_table(quality.timestamp_quarantine(read_raw_table(spark, folder, "orders")), path)
    return read_table(spark, path)


def duplicate_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on several raw rows with their distinct statuses."""
    return quality.duplicate_order_rows(read_raw_table(spark, folder, "orders"))


def unmatched_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Master orders whose customer id has no customer row."""
    return quality.unmatched_order_customers(stages.master(spark, folder),
                                             read_raw_table(spark, folder, "customers"))


def repeated_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on several customer rows."""
    return quality.repeated_customer_ids(read_raw_table(spark, folder, "customers"))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose order id is on no order row."""
    return quality.orphan_payments(read_raw_table(spark, folder, "payments"),
                                   read_raw_table(spark, folder, "orders"))


def negative_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows delivered before their purchase day."""
    return quality.negative_delivery_orders(stages.master(spark, folder))


def order_status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and orders per raw status text."""
    return quality.order_status_profile(read_raw_table(spark, folder, "orders"))


def raw_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Presence, NULL and bad-value counts of every column the master needs; fails if one is missing."""
    t = stages.raw(spark, folder)
    named = {"shop_orders": t["orders"], "shop_customers": t["customers"],
             "order_payments": t["payments"], "order_reviews": t["reviews"]}
    return quality.required_column_report(named, strict=True)


# ---------------------------------------------------------------- features and reports

def gold_customer_features(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """One row per person with recency, frequency, money and service features and the label.

    The rows are stored as a table, a Parquet copy and a CSV export, and read back.
    """
    path = _out(spark, out_dir, "gold")
    store_features(stages.features(spark, folder), path)
    return read_table(spark, os.path.join(path, "customer_features"))


def churned_customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Which persons have churned, and what they were worth."""
    return feat.churned_customers(stages.features(spark, folder))


def churn_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.churn_class_counts(stages.features(spark, folder))


def churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return feat.churn_rate(stages.features(spark, folder))


def frequency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return feat.frequency_distribution(stages.features(spark, folder))


def state_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_order_summary(stages.master(spark, folder))


def monthly_delivered_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_delivered_revenue(stages.master(spark, folder))


def _people_with_state(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_features(stages.master(spark, folder), stages.SNAPSHOT,
                                  customer_state=reports.latest_state())


def churn_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_by_state(_people_with_state(spark, folder))


def snapshot_churn_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snapshot_churn_series(spark, stages.master(spark, folder))


def features_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the features as CSV parts (header, no index) and load them back typed."""
    path = os.path.join(_out(spark, out_dir, "features-csv"), "customer_features")
    write_csv_table(stages.materialize(stages.features(spark, folder)), path, least_parts=2)
    return read_csv_table(spark, path, CUSTOMER_FEATURES_SCHEMA, multi_line=False)


def reviews_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the reviews (free text with line breaks and quotes) as CSV and read them back."""
    path = os.path.join(_out(spark, out_dir, "reviews-csv"), "reviews")
    write_csv_table(read_raw_table(spark, folder, "reviews"), path)
    return read_csv_table(spark, path, RAW_SCHEMAS["reviews"])


def seller_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Items, distinct orders, revenue and freight per seller from the item extract."""
    return reports.seller_summary(read_raw_table(spark, folder, "items"))


def review_answer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, answered reviews and mean and median answer delay in days per score."""
    return reports.review_answer_latency(read_raw_table(spark, folder, "reviews"))


def delivery_promise_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late and punctual deliveries per purchase month and customer state, with review scores."""
    return reports.delivery_promise_report(stages.master(spark, folder),
                                           read_raw_table(spark, folder, "orders"))


def seller_delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries, review scores and freight share per seller and purchase month."""
    return reports.seller_delivery_scorecard(*(
        read_raw_table(spark, folder, name) for name in ("items", "orders", "reviews")))


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """For each late delivery and seller: did the seller or the carrier take too long?"""
    return reports.late_delivery_causes(read_raw_table(spark, folder, "items"),
                                        read_raw_table(spark, folder, "orders"))


def review_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words and phrases of review texts that go with bad scores."""
    return reports.review_complaint_terms(read_raw_table(spark, folder, "reviews"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Item cost against payments per order, and money counted again in repeated rows."""
    return reports.payment_reconciliation(read_raw_table(spark, folder, "items"),
                                          read_raw_table(spark, folder, "payments"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning persons and their spend per monthly cohort of new customers."""
    return customers.cohort_retention(stages.master(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every person scored from 1 to 5 on recency, frequency and money."""
    return customers.rfm_scores(stages.materialize(stages.features(spark, folder)))


def repeat_purchase_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """How a first order's value, review and delivery time bear on when the second one comes."""
    from churnflow.operators.prepare import feature_medians as medians, impute, median_values
    predictors = ["order_value", "review_score", "delivery_days"]
    people = stages.materialize(customers.days_to_second_order(
        stages.master(spark, folder), stages.SNAPSHOT))
    filled = impute(people, median_values(medians(people, predictors)), predictors)
    return cox_regression(filled, predictors)


# ---------------------------------------------------------------- looking forward from past dates

def point_in_time_churn_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's features as of every month end, labelled by whether they order again."""
    return customers.point_in_time_frame(stages.master(spark, folder),
                                         read_raw_table(spark, folder, "reviews"), CUT_OFFS)


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each feature's distribution from that of the last training cut-off."""
    since = [c for c in CUT_OFFS if c >= LAST_TRAINED]
    return customers.feature_drift(point_in_time_churn_frame(spark, folder), since, LAST_TRAINED)


def forward_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each person known at the latest cut-off won't order again in 180 days.

    Trained on cut-offs whose outcomes were known by then; logs accuracy at 0.5 and AUC.
    """
    frame = stages.materialize(point_in_time_churn_frame(spark, folder))
    day = F.col("cut_off").cast("string")
    labelled = frame.withColumn("split", F.when(day <= LAST_TRAINED, "train").when(day == CUT_OFFS[-1], "test"))
    scores = boosted_churn_scores(labelled, KEY, "churned_next", features=FEATURE_COLUMNS)
    known = labelled.where(F.col("split") == "test").select(KEY, "churned_next")
    scored = stages.materialize(known.join(scores, KEY))
    log.info("forward churn model: accuracy %s, AUC %s",
             metrics.accuracy(scored, "churned_next").first()["accuracy"],
             metrics.auc(scored, label="churned_next").first()["auc"])
    return scored.select(KEY, "churned_next", "probability")


def _forecasts(forecast, history: DataFrame, rehearsal: str, column: str) -> DataFrame:
    """Forecasts on a past date and on the snapshot, whose outcome (``column``) isn't known yet."""
    checked, open_ = forecast(history, rehearsal), forecast(history, stages.SNAPSHOT)
    unknown = F.lit(None).cast(open_.schema[column].dataType)
    return checked.unionByName(open_.withColumn(column, unknown))


def seller_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Items that each seller will have to ship in the next four weeks.

    The same forecast made four weeks earlier comes with what was really sold.
    """
    daily = forecasts.daily_seller_items(read_raw_table(spark, folder, "items"),
                                         read_raw_table(spark, folder, "orders"))
    return _forecasts(forecasts.seller_demand, stages.materialize(daily), "2018-09-19", "actual_items")


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """What every known customer will spend in the next 180 days: who is worth winning back?

    The same forecast made on a past month end comes with what was really spent.
    """
    return _forecasts(forecasts.customer_value, stages.materialize(stages.master(spark, folder)),
                      CUT_OFFS[-1], "actual_value")


def customer_erasure(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store all tables, then erase the customers who haven't ordered for over a year.

    Rows of each stored table before and after the erasure.
    """
    from churnflow.plans import layers
    from churnflow.plans.erasure import erase_lapsed
    path = _out(spark, out_dir, "erasure")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layers.bronze_stage(spark, folder, path, order_buckets=buckets)
    layers.silver_stage(spark, path, order_buckets=buckets)
    layers.gold_stage(spark, path, stages.SNAPSHOT)
    return erase_lapsed(spark, path, "2017-10-17", stages.SNAPSHOT, order_buckets=buckets)


# ---------------------------------------------------------------- model preparation

def feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    from churnflow.operators.prepare import feature_medians as medians
    return medians(stages.materialize(stages.features(spark, folder)))


def model_frame_imputed(spark: SparkSession, folder: str) -> DataFrame:
    from churnflow.operators.prepare import model_frame
    return model_frame(stages.materialize(stages.features(spark, folder)))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    from churnflow.operators.prepare import train_test_split as split
    feats = stages.materialize(stages.features(spark, folder))
    return split(feats, KEY, stages.SEED, stages.TRAIN_FRACTION)


def train_only_imputation(spark: SparkSession, folder: str) -> DataFrame:
    feats = stages.materialize(stages.features(spark, folder))
    return train_only_frame(stages.materialize(
        with_split(feats, KEY, stages.SEED, stages.TRAIN_FRACTION)))


def test_class_totals(spark: SparkSession, folder: str) -> DataFrame:
    feats = stages.materialize(stages.features(spark, folder).select(KEY, LABEL))
    labelled = with_split(feats, KEY, stages.SEED, stages.TRAIN_FRACTION)
    return metrics.class_totals(labelled.where(F.col("split") == "test"))


# ---------------------------------------------------------------- the churn model

def logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return coefficient_table(spark, stages.modelling(spark, folder).fit)


def logit_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    return fit_stats(spark, stages.modelling(spark, folder).fit)


def logit_residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = stages.modelling(spark, folder)
    return residual_summary(spark, m.train, m.fit)


def _ranked_test(m: stages.Modelling) -> DataFrame:
    order = [F.col("probability").desc(), F.col(KEY).asc_nulls_last()]
    tagged = range_bucketed(m.scored_test(), order)
    ranked = with_global_position(tagged, F.col(BUCKET_COLUMN), order, "position")
    return ranked.select(KEY, "probability", "predicted", LABEL,
                         F.col("position").cast("bigint").alias("position"))


def test_scores_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out persons scored, classified at 0.5 and ranked by falling probability."""
    return _ranked_test(stages.modelling(spark, folder))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy(stages.modelling(spark, folder).scored_test())


def holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.auc(stages.modelling(spark, folder).scored_test())


def approx_holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_auc(stages.modelling(spark, folder).scored_test())


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(stages.modelling(spark, folder).scored_test())


def churn_scores_all_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every person scored by the model fitted on the training persons."""
    m = stages.modelling(spark, folder)
    return m.labelled.select(KEY, "split", m.fit.probability().alias("probability"))


def kfold_auc(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """K-fold cross-validated AUC of the churn model; folds are slices of the hash rank."""
    people = model_frame(stages.materialize(stages.features(spark, folder)))
    framed = stages.materialize(with_folds(people, folds, KEY, stages.SEED))
    fits = fit_folds(framed, list(MODEL_FEATURES), folds)
    held = framed.withColumn("probability", F.coalesce(
        *(F.when(F.col("fold") == k, fit.probability()) for k, fit in enumerate(fits))))
    areas = {r["fold"]: r for r in metrics.auc_per_group(held, "fold").collect()}
    sizes = {r["fold"]: r for r in framed.groupBy("fold").agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos")).collect()}
    parts = [(k, fit.train_rows, sizes[k]["n"] if k in sizes else 0, sizes[k]["pos"] if k in sizes else 0,
              areas[k]["auc"] if k in areas else None) for k, fit in enumerate(fits)]
    return spark.createDataFrame(parts, "fold int, train_rows bigint, test_rows bigint, "
                                        "n_pos bigint, auc double")


def separation_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Show that the six-feature model has no finite estimate while three features do.

    For each predictor set: iterations used, whether the fit converged, the
    largest absolute raw coefficient, and how often the label equals its own
    defining rule (frequency 1 and recency over 180 days) computed from two of
    the predictors; 1.0 means the label leaks from the predictors.
    """
    m = stages.modelling(spark, folder)
    train = m.train
    rule = feat.churn_label(F.col("frequency"), F.col("recency_days"))
    agreement = train.agg(F.avg((rule == F.col(LABEL)).cast("double"))).first()[0]
    rows = []
    for name, predictors in (("six_features", list(FEATURE_COLUMNS)),
                             ("three_features", list(MODEL_FEATURES))):
        fit = fit_logit(train, predictors) if name == "six_features" else m.fit
        largest = max(abs(c) for c in [fit.intercept] + fit.coefficients)
        rows.append((name, ",".join(predictors), fit.iterations, fit.converged, float(largest),
                     fit.residual_deviance, float(agreement)))
    return spark.createDataFrame(rows, "model string, predictors string, iterations int, "
                                       "converged boolean, max_abs_estimate double, "
                                       "residual_deviance double, label_rule_agreement double")


def churn_classifier_learned(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees on the four non-leaking features, scored on held-out persons."""
    m = stages.modelling(spark, folder)
    return boosted_churn_scores(m.labelled)


def model_summary_table(spark: SparkSession, folder: str, out_dir: str | None = None,
                        predictors=MODEL_FEATURES, diagnostics: bool = False) -> DataFrame:
    """The model summary as one stored table (section, term, metric, value)."""
    from churnflow.plans.summary import summary_rows
    m = stages.modelling(spark, folder, predictors=predictors)
    path = os.path.join(_out(spark, out_dir, "model-summary"), "model_summary")
    write_table(summary_rows(spark, m, diagnostics), path)
    return read_table(spark, path)


def churn_model_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The six-feature model's stored summary, including whether it converged."""
    return model_summary_table(spark, folder, out_dir, predictors=FEATURE_COLUMNS, diagnostics=True)


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Persons, churn percentage, hold-out accuracy percentage and AUC, rounded as reported."""
    m = stages.modelling(spark, folder)
    scored = m.scored_test()
    rate = feat.churn_rate(m.features).first()
    acc = metrics.accuracy(scored).first()["accuracy"]
    auc = metrics.auc(scored).first()["auc"]
    row = (rate["customers"], rate["churn_pct"], None if acc is None else acc * 100.0, auc)
    one = spark.createDataFrame([row], "customers bigint, churn_pct double, accuracy_pct double, "
                                       "auc double")
    return one.select(
        "customers", "churn_pct", round_half_even("churn_pct", 1).alias("churn_pct_1"),
        "accuracy_pct", round_half_even("accuracy_pct", 1).alias("accuracy_pct_1"),
        "auc", round_half_even("auc", 3).alias("auc_3"),
    )


# ---------------------------------------------------------------- survival and histograms

def retention_curve(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Kaplan-Meier retention curve over days since last purchase, stored as a table."""
    path = os.path.join(_out(spark, out_dir, "retention"), "retention_curve")
    feats = stages.materialize(stages.features(spark, folder))
    write_table(survival.kaplan_meier(feats), path)
    return read_table(spark, path)


def survival_at_horizons(spark: SparkSession, folder: str) -> DataFrame:
    feats = stages.materialize(stages.features(spark, folder))
    return survival.survival_at(survival.kaplan_meier(feats), feats)


def median_retention_time(spark: SparkSession, folder: str) -> DataFrame:
    feats = stages.materialize(stages.features(spark, folder))
    return survival.median_retention(survival.kaplan_meier(feats))


def retention_curve_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return survival.kaplan_meier_by(_people_with_state(spark, folder), "customer_state")


def recency_histogram_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return recency_histogram(spark, stages.materialize(stages.features(spark, folder)))


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    feats = stages.materialize(stages.features(spark, folder))
    return _feature_histograms(spark, feats, list(FEATURE_COLUMNS))


# ---------------------------------------------------------------- approximate variants

def approx_feature_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Median of each feature from a bounded-memory sketch (rank error 1 / accuracy)."""
    from churnflow.operators.approx import approx_medians
    return approx_medians(stages.features(spark, folder), list(FEATURE_COLUMNS), accuracy)


def approx_recency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    from churnflow.operators.approx import quantiles_by_status
    return quantiles_by_status(stages.features(spark, folder), "recency_days", accuracy)


def approx_monthly_persons(spark: SparkSession, folder: str) -> DataFrame:
    from churnflow.operators.approx import monthly_persons
    return monthly_persons(stages.master(spark, folder))


