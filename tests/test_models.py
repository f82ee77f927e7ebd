"""Leavers models: exact least squares, a stable split, metrics, selection and predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from teamlens import jobs
from teamlens.operators.modeling import (
    LeastSquaresModel,
    LeaversModels,
    feature_table,
    in_test_expr,
    regression_metrics,
)


VECTOR_ROWS = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])


def test_least_squares_is_exact_on_a_singular_design(spark):
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(10, 3, n)
    b = rng.normal(8, 2, n)
    cat = rng.integers(0, 3, n)
    onehot = np.eye(3)[cat]
    # The gap column equals a - b and the one-hot block sums to the intercept.
    x = np.column_stack([a, b, a - b, onehot])
    y = 2.0 + 0.5 * a - 1.5 * b + np.array([0.0, 3.0, -1.0])[cat] + rng.normal(0, 0.1, n)
    df = spark.createDataFrame(
        [(Vectors.dense(row.tolist()), float(t)) for row, t in zip(x, y)], VECTOR_ROWS
    )
    model = LeastSquaresModel.fit(df)
    got = np.array([r.prediction for r in model.transform(df).select("prediction").collect()])
    design = np.column_stack([np.ones(n), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    exact = design @ coef
    assert np.max(np.abs(got - exact) / np.maximum(np.abs(exact), 1e-9)) < 1e-6


def test_least_squares_recovers_a_planted_line(spark):
    rows = [(Vectors.dense([float(i), float(i % 5)]), 3.0 + 2.0 * i - 0.5 * (i % 5)) for i in range(50)]
    model = LeastSquaresModel.fit(spark.createDataFrame(rows, VECTOR_ROWS))
    assert model.intercept == pytest.approx(3.0, abs=1e-8)
    assert model.coefficients == pytest.approx((2.0, -0.5), abs=1e-8)


def test_split_is_stable_and_near_a_quarter(spark, data_dir):
    features = feature_table(jobs.gold_table(spark, f"{data_dir}/sf0.01"))
    a = features.withColumn("t", in_test_expr()).select("month", "site", "job_family", "team_id", "t")
    b = features.repartition(3).withColumn("t", in_test_expr()).select(
        "month", "site", "job_family", "team_id", "t")
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("t").cast("double"))).first()[0]
    assert 0.2 <= share <= 0.3


def test_metrics_on_fixed_predictions(spark):
    rows = [(1.0, 2.0, 1.0, 1.0), (2.0, 2.0, 2.0, 3.0), (3.0, 2.0, 3.0, 3.0), (6.0, 2.0, 6.0, 5.0)]
    scored = spark.createDataFrame(
        rows, "label double, baseline_prediction double, linear_prediction double, forest_prediction double"
    )
    m = {r.model: r for r in regression_metrics(scored).collect()}
    y = np.array([1.0, 2.0, 3.0, 6.0])
    base = np.array([2.0] * 4)
    forest = np.array([1.0, 3.0, 3.0, 5.0])
    sst = np.sum((y - y.mean()) ** 2)
    assert m["mean_baseline"].mae_raw == pytest.approx(np.mean(np.abs(y - base)))
    assert m["mean_baseline"].rmse_raw == pytest.approx(np.sqrt(np.mean((y - base) ** 2)))
    assert m["mean_baseline"].r2_raw == pytest.approx(1 - np.sum((y - base) ** 2) / sst)
    assert m["linear_regression"].r2_raw == 1.0 and m["linear_regression"].mae_raw == 0
    assert m["random_forest"].r2_raw == pytest.approx(1 - np.sum((y - forest) ** 2) / sst)


def test_constant_label_gives_r2_of_one_or_zero(spark):
    rows = [(2.0, 2.0, 2.0, 3.0)] * 3
    scored = spark.createDataFrame(
        rows, "label double, baseline_prediction double, linear_prediction double, forest_prediction double"
    )
    m = {r.model: r.r2_raw for r in regression_metrics(scored).collect()}
    assert m == {"mean_baseline": 1.0, "linear_regression": 1.0, "random_forest": 0.0}


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return LeaversModels(jobs.gold_table(spark, f"{data_dir}/sf0.001"))


def test_comparison_and_selection(models):
    rows = {r.model: r for r in models.comparison().collect()}
    assert set(rows) == {"mean_baseline", "linear_regression", "random_forest"}
    assert sum(r.selected for r in rows.values()) == 1
    raw = {r.model: r.mae_raw for r in models.metrics.collect()}
    chosen = "mean_baseline"
    for name in ("linear_regression", "random_forest"):
        if raw[name] < raw[chosen]:
            chosen = name
    assert rows[chosen].selected
    assert rows["random_forest"].mae < rows["mean_baseline"].mae


def test_holdout_predictions_laws(models):
    pdf = models.holdout_predictions().toPandas()
    train_mean = models.features.filter(~F.col("in_test")).agg(F.avg("label")).first()[0]
    assert pdf.baseline_prediction.nunique() == 1
    assert pdf.baseline_prediction.iloc[0] == pytest.approx(max(train_mean, 0.0))
    col = {"mean_baseline": "baseline_prediction", "linear_regression": "linear_prediction",
           "random_forest": "forest_prediction"}[pdf.retained_model.iloc[0]]
    assert (pdf.retained_prediction == pdf[col]).all()
    preds = pdf[["baseline_prediction", "linear_prediction", "forest_prediction"]]
    assert (preds >= 0).all().all()
    comparison = {r.model: r.mae for r in models.comparison().collect()}
    assert round(float(np.mean(np.abs(pdf.actual - pdf.forest_prediction))), 3) == pytest.approx(
        comparison["random_forest"])


def test_forest_predictions_stay_within_training_labels(models):
    bounds = models.training.agg(F.min("label"), F.max("label")).first()
    preds = models.model_predictions("random_forest").agg(F.min("prediction"), F.max("prediction")).first()
    assert bounds[0] - 1e-9 <= preds[0] and preds[1] <= bounds[1] + 1e-9


def test_leaderboard_orders_by_rounded_mae(models):
    board = models.leaderboard().collect()
    assert [r.position for r in board] == [1, 2, 3]
    maes = [r.mae for r in board]
    assert maes == sorted(maes)


def test_score_all_uses_the_selected_model(models):
    scored = models.score_all()
    assert scored.count() == models.features.count()
    assert scored.select("model").distinct().count() == 1


def test_model_queries_agree_with_their_definitions(spark, data_dir, scratch):
    """Baseline, linear model, monthly and total predictions recomputed from the hold-out rows."""
    source = f"{data_dir}/sf0.001"
    held_out = [r.asDict() for r in jobs.holdout_predictions(spark, source, scratch).collect()]
    keys = [(r["month"], r["site"], r["job_family"]) for r in held_out]
    assert keys == sorted(keys)
    total = sum(r["retained_prediction"] for r in held_out)
    assert abs(jobs.predicted_leavers_total(spark, source).first()[0] - total) < 1e-6 * max(1, total)
    months = jobs.actual_vs_predicted_by_month(spark, source).collect()
    assert sum(r["actual"] for r in months) == sum(r["actual"] for r in held_out)
    assert [r["month"] for r in months] == sorted({r["month"] for r in held_out})
    baseline = jobs.mean_baseline_predictions(spark, source).collect()
    labels = [r["label"] for r in baseline if not r["in_test"]]
    assert all(abs(r["prediction"] - sum(labels) / len(labels)) < 1e-9 for r in baseline)
    linear = jobs.linear_leavers_model(spark, source).collect()
    assert len(linear) == len(baseline) and min(r["prediction"] for r in linear) >= 0
    summary = jobs.run_summary(spark, source).first()
    assert summary["gold_rows"] == jobs.gold_table(spark, source).count()
    assert summary["best_model"] == jobs.model_leaderboard(spark, source).first()["model"]
