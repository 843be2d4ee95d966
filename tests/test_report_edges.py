"""Edge cases of parsing, model reports and stored outputs, with values worked out by hand."""

from __future__ import annotations

import glob
import math
import os

import pytest

from churnflow.functions.timeparse import is_malformed_time, parse_time_text
from churnflow.operators.metrics import accuracy
from churnflow.operators.model import LogitFit, deviance_residuals
from churnflow.plans import jobs


def test_only_four_digit_years_parse_and_blank_is_not_malformed(spark):
    rows = spark.createDataFrame([("+12018-01-01",), ("2018-01-01",), ("\t",), ("n/a",)], "t string")
    got = rows.select("t", parse_time_text("t").isNotNull(), is_malformed_time("t")).collect()
    assert [tuple(r) for r in got] == [("+12018-01-01", False, True), ("2018-01-01", True, False),
                                       ("\t", False, False), ("n/a", False, True)]


def test_residual_of_a_saturated_wrong_prediction(spark):
    fit = LogitFit(["x"], "is_churned", 0.0, [1.0], converged=True)
    rows = spark.createDataFrame([(40.0, 0), (0.0, 1)], "x double, is_churned int")
    got = [r.residual for r in deviance_residuals(rows, fit).collect()]
    assert got == [pytest.approx(-math.sqrt(80)), pytest.approx(math.sqrt(2 * math.log(2)))]


def test_accuracy_is_missing_without_predictions(spark):
    rows = spark.createDataFrame([(1, None), (0, None)], "is_churned int, predicted int")
    assert accuracy(rows).first().accuracy is None


def test_six_feature_report_has_an_evaluation(spark, data_root):
    rows = {(r.section, r.metric): r.value for r in
            jobs.churn_model_report(spark, os.path.join(data_root, "sf0.001")).collect()
            if r.section != "coefficients"}
    assert rows["fit", "converged"] == 0.0
    assert rows["evaluation", "accuracy"] > 0.9 and rows["evaluation", "auc"] > 0.9
    assert math.isfinite(rows["fit", "residual_deviance"])


def test_feature_outputs_are_stored(spark, data_root, scratch):
    table = jobs.gold_customer_features(spark, os.path.join(data_root, "sf0.001"), scratch)
    copies = [spark.read.parquet(p) for p in glob.glob(f"{scratch}/**/customer_features_parquet",
                                                       recursive=True)]
    assert len(copies) == 1 and copies[0].exceptAll(table).isEmpty()
    assert len(glob.glob(f"{scratch}/**/customer_features_csv/*.csv", recursive=True)) > 1
