"""Model, ROC/AUC, Kaplan-Meier and histogram operators on small made-up inputs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from churnflow.operators import metrics
from churnflow.operators.histogram import histograms
from churnflow.operators.model import (
    coefficient_table,
    fit_logit,
    fit_stats,
    residual_summary,
    score,
)
from churnflow.operators.survival import kaplan_meier, median_retention


@pytest.fixture(scope="module")
def logit_rows(spark):
    rows = [(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    return spark.createDataFrame(rows, "x double, is_churned int")


def test_logit_coefficients(spark, logit_rows):
    fit = fit_logit(logit_rows, ["x"])
    assert fit.converged
    table = {r.term: r for r in coefficient_table(spark, fit).collect()}
    assert table["(Intercept)"].estimate == pytest.approx(-math.log(3), abs=1e-6)
    assert table["(Intercept)"].std_error == pytest.approx(1.154701, abs=1e-6)
    assert table["(Intercept)"].p == pytest.approx(0.341388, abs=1e-6)
    assert table["x"].estimate == pytest.approx(2 * math.log(3), abs=1e-6)
    assert table["x"].std_error == pytest.approx(1.632993, abs=1e-6)
    assert table["x"].p == pytest.approx(0.178457, abs=1e-6)
    assert table["x"].z == pytest.approx(table["x"].estimate / table["x"].std_error)
    assert table["x"].significance == " "


def test_logit_fit_stats_and_residuals(spark, logit_rows):
    fit = fit_logit(logit_rows, ["x"])
    s = fit_stats(spark, fit).first()
    assert s.train_rows == 8 and s.null_df == 7 and s.residual_df == 6
    assert s.null_deviance == pytest.approx(11.090355, abs=1e-6)
    assert s.residual_deviance == pytest.approx(8.997362, abs=1e-6)
    assert s.aic == pytest.approx(12.997362, abs=1e-6)
    r = residual_summary(spark, logit_rows, fit).first()
    assert [r["min"], r.q1, r.median, r.q3, r["max"]] == pytest.approx(
        [-1.665109, -0.758528, 0.0, 0.758528, 1.665109], abs=1e-6)


def test_separated_fit_is_reported_not_converged(spark):
    # The label is exactly x > 2, so no finite estimate exists.
    rows = [(float(x), 1 if x > 2 else 0) for x in range(6)] * 3
    df = spark.createDataFrame(rows, "x double, is_churned int")
    fit = fit_logit(df, ["x"])
    assert not fit.converged
    table = coefficient_table(spark, fit).collect()
    assert all(r.estimate is None and r.p is None for r in table)


def _scored(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)]
    df = spark.createDataFrame(rows, "probability double, is_churned int")
    return df.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def test_auc_gives_ties_half_credit(spark):
    r = metrics.auc(_scored(spark)).first()
    assert (r.n_pos, r.n_neg) == (3, 3)
    assert r.auc == pytest.approx(7.5 / 9)


def test_accuracy_threshold_is_strict(spark):
    r = metrics.accuracy(_scored(spark)).first()
    assert r.accuracy == pytest.approx(4 / 6)
    assert r.predicted_pos == 3


def test_roc_areas_sum_to_auc(spark):
    roc = metrics.roc_curve(_scored(spark)).orderBy(F.desc("threshold")).collect()
    assert [r.threshold for r in roc] == [0.9, 0.8, 0.5, 0.3, 0.1]
    assert (roc[-1].tpr, roc[-1].fpr) == (1.0, 1.0)
    assert sum(r.area for r in roc) == pytest.approx(7.5 / 9)
    assert all(a.tpr <= b.tpr and a.fpr <= b.fpr for a, b in zip(roc, roc[1:]))


def test_auc_matches_brute_force_pairs(spark):
    rng = random.Random(7)
    rows = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "probability double, is_churned int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert metrics.auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)))
    assert metrics.approx_auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)),
                                                               abs=0.005)


@pytest.mark.parametrize("scores", [
    lambda rng: 0.5 if rng.random() < 0.6 else rng.random(),     # one score holds most rows
    lambda rng: 0.5 + rng.random() * 1e-9,                       # all scores almost equal
])
def test_approx_auc_stays_within_its_bound(spark, scores):
    rng = random.Random(11)
    rows = [(s, int(rng.random() < 0.2 + 0.6 * (s > 0.5000000005))) for s in
            (scores(rng) for _ in range(5000))]
    df = spark.createDataFrame(rows, "probability double, is_churned int")
    assert metrics.approx_auc(df).first().auc == pytest.approx(metrics.auc(df).first().auc, abs=0.005)


def test_collinear_predictors_have_no_wald_table(spark):
    rng = random.Random(3)
    rows = [(x, 2 * x, int(rng.random() < 1 / (1 + 2.718 ** -x))) for x in
            (rng.gauss(0, 1) for _ in range(300))]
    df = spark.createDataFrame(rows, "a double, b double, is_churned int")
    both = coefficient_table(spark, fit_logit(df, ["a", "b"])).collect()
    assert all(r.estimate is None and r.std_error is None for r in both)
    assert all(r.estimate is not None for r in coefficient_table(spark, fit_logit(df, ["a"])).collect())


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.2, 1), (0.4, 1)], "probability double, is_churned int")
    assert metrics.auc(df).first().auc is None


def test_kaplan_meier_fixture(spark):
    rows = [(1, 0), (2, 1), (2, 0), (3, 1), (3, 1), (4, 0), (5, 1)]
    df = spark.createDataFrame(rows, "t int, e int")
    curve = kaplan_meier(df, "t", "e", buckets=2).orderBy("time").collect()
    assert [r.time for r in curve] == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert [r.n_risk for r in curve] == [7, 6, 4, 2, 1]
    assert [r.n_event for r in curve] == [0, 1, 2, 0, 1]
    assert [r.n_censor for r in curve] == [1, 1, 0, 1, 0]
    assert [r.surv for r in curve] == pytest.approx([1, 0.833333, 0.416667, 0.416667, 0], abs=1e-6)
    assert [r.lower for r in curve[:4]] == pytest.approx([1, 0.582655, 0.146792, 0.146792], abs=1e-6)
    assert [r.upper for r in curve[:4]] == pytest.approx([1, 1, 1, 1])
    assert curve[-1].lower is None and curve[-1].upper is None
    med = median_retention(kaplan_meier(df, "t", "e")).first()
    assert med.median_time == 3.0


def test_histogram_fixture(spark):
    rows = [("x", "Active", v) for v in (0.0, 5.0, 6.0, 15.0, 30.0)]
    long = spark.createDataFrame(rows, "feature string, status string, x double")
    got = histograms(spark, long, ["x"], bins=4, statuses=("Active",)).orderBy("bin").collect()
    assert [r.n for r in got] == [2, 2, 0, 1]
    assert [r.lo for r in got] == [-5.0, 5.0, 15.0, 25.0]
    assert got[-1].hi == 35.0


def test_histogram_constant_column_has_one_bin(spark):
    long = spark.createDataFrame([("x", "Active", 4.0)] * 3, "feature string, status string, x double")
    got = histograms(spark, long, ["x"], bins=40, statuses=("Active", "Churned")).collect()
    assert sorted((r.status, r.bin, r.lo, r.hi, r.n) for r in got) == [
        ("Active", 0, 4.0, 4.0, 3), ("Churned", 0, 4.0, 4.0, 0)]


def test_score_expression_matches_formula(spark, logit_rows):
    fit = fit_logit(logit_rows, ["x"])
    got = {r.x: r.probability for r in score(logit_rows, fit).collect()}
    assert got[0.0] == pytest.approx(0.25, abs=1e-6)
    assert got[1.0] == pytest.approx(0.75, abs=1e-6)
