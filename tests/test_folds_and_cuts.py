"""Cross-validation in shared passes, and splits by the hash at a position."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnflow.operators import metrics
from churnflow.operators.fold_logit import fit_folds
from churnflow.operators.model import fit_logit
from churnflow.operators.prepare import hash_cuts, with_folds, with_set, with_split


@pytest.fixture(scope="module")
def people(spark):
    draw = random.Random(5)
    rows = []
    for i in range(900):
        a, b = draw.gauss(2000, 400), draw.random()
        rows.append((f"p{i}", a, b, 3.0, int(draw.random() < 1 / (1 + 2.7 ** (2000 / 300 - a / 300 - b)))))
    return spark.createDataFrame(rows, "customer_unique_id string, a double, b double, flat double, is_churned int")


def test_folds_fitted_together_equal_separate_fits(people):
    framed = with_folds(people, 4).cache()
    fits = fit_folds(framed, ["a", "b"], 4)
    for k, fit in enumerate(fits):
        alone = fit_logit(framed.where(F.col("fold") != k), ["a", "b"])
        assert fit.converged and fit.train_rows == alone.train_rows == 675
        assert [fit.intercept, *fit.coefficients] == pytest.approx([alone.intercept, *alone.coefficients], rel=1e-6)


def test_separated_and_constant_predictors(people):
    framed = with_folds(people.withColumn("leak", F.col("is_churned") * 2.0), 3).cache()
    assert not any(fit.converged for fit in fit_folds(framed, ["leak"], 3, max_iter=8))
    assert all(fit.converged and abs(fit.coefficients[0]) < 1e-9 for fit in fit_folds(framed, ["flat"], 3))


def test_area_per_group_equals_single_areas(people):
    scored = with_folds(people, 3).withColumn("probability", F.round("b", 1))
    scored = scored.unionByName(scored.limit(5).withColumns({"fold": F.lit(7), "is_churned": F.lit(1)}))
    got = {r.fold: r for r in metrics.auc_per_group(scored, "fold").collect()}
    assert set(got) == {0, 1, 2, 7} and got[7].auc is None
    for k in range(3):
        alone = metrics.auc(scored.where(F.col("fold") == k)).first()
        assert (got[k].n_pos, got[k].n_neg) == (alone.n_pos, alone.n_neg)
        assert got[k].auc == pytest.approx(alone.auc, rel=1e-12)


@pytest.mark.parametrize("at_once", [10_000, 20, 1])
def test_cuts_stand_at_their_positions(spark, people, at_once):
    ranked = [r.h for r in people.select(F.md5(F.concat(F.lit("42:"), "customer_unique_id")).alias("h"))
              .orderBy("h").collect()]
    got = hash_cuts(people, lambda n: [0, 1, n // 3, n], digits=1, at_once=at_once)
    assert got == ["", ranked[0], ranked[299], ranked[899]]


def test_set_without_ranks_equals_the_ranked_split(spark, people):
    want = people.unionByName(people.limit(1).withColumn("customer_unique_id", F.lit(None).cast("string")))
    split = with_split(want).select("customer_unique_id", "split")
    assert split.exceptAll(with_set(want).select("customer_unique_id", "split")).isEmpty()
    same = people.withColumn("customer_unique_id", F.lit("one"))       # rows of one key stay together
    assert with_set(same).select("split").distinct().count() == 1
    assert with_set(people.limit(0)).count() == 0 and with_folds(people.limit(0), 5).count() == 0
