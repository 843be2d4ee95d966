"""End-to-end model jobs on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnflow.operators import metrics
from churnflow.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_sizes(spark, folder):
    split = jobs.train_test_split(spark, folder)
    n = split.count()
    train = split.where(F.col("split") == "train").count()
    assert train == (4 * n) // 5
    assert split.select("rank").distinct().count() == n


def test_classifier_at_least_as_good_as_logit(spark, folder):
    logit = jobs.holdout_auc(spark, folder).first().auc
    learned = jobs.churn_classifier_learned(spark, folder)
    labels = jobs.test_scores_ranked(spark, folder).select("customer_unique_id", "is_churned")
    joined = learned.join(labels, learned["customer_unique_id"].eqNullSafe(
        labels["customer_unique_id"])).drop(labels["customer_unique_id"])
    assert joined.count() == labels.count()
    auc = metrics.auc(joined).first().auc
    assert auc >= logit - 0.01
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).isEmpty()


def test_forward_model_ranks_no_worse_than_frequency(spark, folder):
    scores = jobs.forward_churn_model(spark, folder)
    frame = jobs.point_in_time_churn_frame(spark, folder).where(F.col("cut_off") == "2018-03-31")
    rows = scores.join(frame.select("customer_unique_id", "frequency"), "customer_unique_id")
    assert rows.count() == frame.count() == scores.count()
    assert scores.where("probability is null or probability < 0 or probability > 1").isEmpty()
    learned = metrics.auc(rows, "probability", "churned_next").first().auc
    plain = metrics.auc(rows.withColumn("few", -F.col("frequency")), "few", "churned_next").first().auc
    assert learned >= plain - 0.01


def test_every_person_is_scored(spark, folder):
    scores = jobs.churn_scores_all_customers(spark, folder)
    assert scores.count() == jobs.gold_customer_features(spark, folder).count()
    assert scores.where("probability is null or probability < 0 or probability > 1").isEmpty()


def test_sketches_stay_within_their_rank_error(spark, folder):
    people = jobs.gold_customer_features(spark, folder).toPandas()
    for r in jobs.approx_feature_medians(spark, folder).collect():
        known = people[r.feature].dropna()
        assert r["values"] == len(known)
        assert (known < r.median).mean() <= 0.51 and (known <= r.median).mean() >= 0.49
    for r in jobs.approx_recency_quantiles(spark, folder).collect():
        days = people[people.is_churned == (r.status == "Churned")].recency_days.dropna()
        assert r.persons == len(days)
        assert (days < r.value).mean() <= r.q + 0.01 and (days <= r.value).mean() >= r.q - 0.01


def test_monthly_persons_are_close_to_exact(spark, folder):
    exact = {r.month: r for r in jobs.monthly_delivered_revenue(spark, folder).collect()}
    for r in jobs.approx_monthly_persons(spark, folder).collect():
        assert r.orders == exact[r.month].orders
        assert abs(r.persons - exact[r.month].persons) <= max(1, 0.05 * exact[r.month].persons)


def test_separation_is_diagnosed(spark, folder):
    rows = {r.model: r for r in jobs.separation_diagnosis(spark, folder).collect()}
    assert not rows["six_features"].converged
    assert rows["three_features"].converged
    assert rows["six_features"].label_rule_agreement == 1.0


def test_kfold_covers_every_person_once(spark, folder):
    folds = jobs.kfold_auc(spark, folder).collect()
    n = jobs.gold_customer_features(spark, folder).count()
    assert [f.fold for f in sorted(folds)] == [0, 1, 2, 3, 4]
    assert sum(f.test_rows for f in folds) == n
    assert all(f.train_rows + f.test_rows == n for f in folds)
    assert all(0.5 < f.auc < 1 for f in folds)


def test_summary_headline_and_ranking_agree(spark, folder):
    summary = {(r.section, r.term, r.metric): r.value
               for r in jobs.model_summary_table(spark, folder).collect()}
    assert len(summary) == 30
    head = jobs.headline_metrics(spark, folder).first()
    assert head.auc == pytest.approx(summary[("evaluation", "", "auc")])
    assert head.auc_3 == round(head.auc, 3)
    ranked = jobs.test_scores_ranked(spark, folder).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a.probability >= b.probability for a, b in zip(ranked, ranked[1:]))
    roc = jobs.roc_curve(spark, folder).agg(F.sum("area")).first()[0]
    assert roc == pytest.approx(head.auc)
    approx = jobs.approx_holdout_auc(spark, folder).first().auc
    assert approx == pytest.approx(head.auc, abs=0.005)


def test_daily_refresh_is_rerunnable(spark, folder, scratch):
    first = {r.table_name: r.row_count for r in jobs.daily_refresh_run(spark, folder, scratch).collect()}
    second = {r.table_name: r.row_count for r in jobs.daily_refresh_run(spark, folder, scratch).collect()}
    assert first == second
    assert set(first) == {"orders", "customers", "items", "payments", "reviews", "orders_master",
                          "customer_features", "retention_curve", "recency_histogram"}
    assert first["recency_histogram"] == 80
