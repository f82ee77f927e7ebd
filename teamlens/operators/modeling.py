"""Models of monthly voluntary leavers per team, compared on one hold-out split.

Three candidates are fitted on the training rows: a mean
baseline, ordinary least squares and a 160-tree random forest. Fitting runs as
distributed jobs; only the fitted models (coefficients, trees) reach the
driver. All analysis is at team level; no individual is modelled.

The split is a seeded hash of each row's key, not ``randomSplit``: it does
not depend on partitioning or row order, so every job that needs "the test
rows" (metrics, hold-out predictions, per-month totals) selects the same rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.operators.forest import ForestModel, fit_forest
from teamlens.session import shared_root

FEATURE_KEY = ("month", "site", "job_family", "team_id")
CATEGORIES = ("site", "job_family")
NUMERIC_FEATURES = (
    "headcount_actual",
    "headcount_planned",
    "headcount_gap",
    "open_positions",
    "recruitment_tension",
    "skill_coverage",
    "engagement_score_avg",
    "training_hours_avg",
    "absenteeism_rate",
    "time_to_fill_days",
    "offer_acceptance_rate",
    "critical_role_flag",
    "month_index",
)
# Candidate models in comparison order; a later one must strictly beat the incumbent.
MODELS = ("mean_baseline", "linear_regression", "random_forest")
PREDICTION_COLUMNS = {
    "mean_baseline": "baseline_prediction",
    "linear_regression": "linear_prediction",
    "random_forest": "forest_prediction",
}
USAGE = {
    "mean_baseline": "Reference level: predicts the training mean for every team-month",
    "linear_regression": "Interpretable linear trend of leavers on staffing, tension and engagement",
    "random_forest": "Non-linear model capturing interactions between site, job family and pressures",
}

SEED = 42
TEST_SHARE = 0.25
FOREST_TREES = 160
FOREST_DEPTH = 8
# Parts into which training rows are split; the forest samples within each part.
TRAINING_PARTITIONS = 16
# The forest takes categories by number and other features unscaled: neither changes a split.
FOREST_CATEGORIES = tuple(f"{c}_index" for c in CATEGORIES)


def feature_table(gold: DataFrame) -> DataFrame:
    """One model row per gold row with a known label and all numeric features known."""
    rows = gold.select(
        *FEATURE_KEY,
        F.col("voluntary_leavers").alias("label"),
        *(F.col(c) for c in NUMERIC_FEATURES[:-2]),
        F.col("critical_role_flag").cast("double").alias("critical_role_flag"),
        (F.year("month") * 12 + F.month("month")).cast("int").alias("month_index"),
    )
    return rows.na.drop(subset=["label", *NUMERIC_FEATURES])


def in_test_expr(seed: int = SEED, share: float = TEST_SHARE) -> Column:
    """Seeded hash of the row key: true for about ``share`` of rows."""
    h = F.xxhash64(F.lit(seed), *(F.col(c) for c in FEATURE_KEY))
    return F.pmod(h, F.lit(10_000)) < F.lit(int(round(share * 10_000)))


def with_split(features: DataFrame, seed: int = SEED, share: float = TEST_SHARE) -> DataFrame:
    return features.withColumn("in_test", in_test_expr(seed, share))


def with_categories(df: DataFrame) -> DataFrame:
    """Category values prefixed with their column name, so a blank label still names a feature."""
    return df.withColumns(
        {f"{c}_category": F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(""))) for c in CATEGORIES}
    )


def feature_pipeline(training_rows: int) -> Pipeline:
    """One-hot categories over training values (unseen gives zeros), standardised numerics."""
    indexers = [
        StringIndexer(inputCol=f"{c}_category", outputCol=f"{c}_index", handleInvalid="keep",
                      stringOrderType="alphabetAsc")
        for c in CATEGORIES
    ]
    # The extra index StringIndexer reserves for unseen values is the one dropped.
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORIES],
        outputCols=[f"{c}_onehot" for c in CATEGORIES],
        dropLast=True,
    )
    numeric = VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="numeric_raw")
    scaler = StandardScaler(inputCol="numeric_raw", outputCol="numeric_sample_scaled",
                            withMean=True, withStd=True)
    # Spark divides by the sample deviation; this turns it into the population deviation.
    ratio = math.sqrt(training_rows / (training_rows - 1)) if training_rows > 1 else 1.0
    population = ElementwiseProduct(scalingVec=Vectors.dense([ratio] * len(NUMERIC_FEATURES)),
                                    inputCol="numeric_sample_scaled", outputCol="numeric_scaled")
    assemble = VectorAssembler(
        inputCols=[f"{c}_onehot" for c in CATEGORIES] + ["numeric_scaled"],
        outputCol="features",
    )
    return Pipeline(stages=[*indexers, encoder, numeric, scaler, population, assemble])


def _floor0(c: Column) -> Column:
    return F.greatest(c, F.lit(0.0))


def regression_metrics(scored: DataFrame, label: str = "label") -> DataFrame:
    """MAE, RMSE and R² of each model's prediction column over ``scored``, one row per model.

    R² is ``1 - SSE / SST`` about the mean of ``scored``'s labels; with a
    constant label it is 1 for a perfect fit and 0 otherwise. Unrounded values
    are kept for model selection.
    """
    y = F.col(label)
    centred = scored.withColumn("_dev", y - scored.select(F.avg(y)).scalar())
    stats = centred.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_dev") * F.col("_dev")).alias("_sst"),
        *(
            F.avg(F.abs(y - F.col(col))).alias(f"{name}__mae")
            for name, col in PREDICTION_COLUMNS.items()
        ),
        *(
            F.sum((y - F.col(col)) * (y - F.col(col))).alias(f"{name}__sse")
            for name, col in PREDICTION_COLUMNS.items()
        ),
    )
    rows = F.array(
        *(
            F.struct(
                F.lit(name).alias("model"),
                F.lit(pos).alias("position"),
                F.col(f"{name}__mae").alias("mae_raw"),
                F.col(f"{name}__sse").alias("sse"),
            )
            for pos, name in enumerate(MODELS)
        )
    )
    long = stats.select("_n", "_sst", F.inline(rows))
    sst = F.col("_sst")
    r2 = (
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst)
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return long.select(
        "model",
        "position",
        "mae_raw",
        F.sqrt(F.col("sse") / F.col("_n")).alias("rmse_raw"),
        r2.alias("r2_raw"),
    )


@dataclass(frozen=True)
class LeastSquaresModel:
    """Ordinary least squares with intercept, solved exactly even for a singular design.

    The fit makes two distributed passes in the JVM: ``Summarizer`` for the
    column means and variances and ``Correlation`` (a tree-aggregated,
    mean-centred covariance) for the joint second moments of features and
    label. Only a ``(p + 1) x (p + 1)`` matrix reaches the driver, whatever the
    number of rows. The centred normal equations are solved with a
    pseudo-inverse: when features are collinear (the gap is actual minus
    planned; one-hot blocks repeat the intercept) the coefficients are the
    minimum-norm solution and the fitted values are the unique least-squares
    fit. Predictions are a built-in column expression evaluated in the JVM.
    """

    intercept: float
    coefficients: tuple[float, ...]
    features_col: str = "features"
    output_col: str = "prediction"

    @staticmethod
    def fit(
        train: DataFrame,
        features_col: str = "features",
        label_col: str = "label",
        output_col: str = "prediction",
        rcond: float = 1e-10,
        ridge: float = 0.0,
    ) -> LeastSquaresModel:
        """``ridge`` pulls the coefficients towards 0, by that share of each feature's variance."""
        joint = VectorAssembler(
            inputCols=[features_col, label_col], outputCol="_joint", handleInvalid="error"
        ).transform(train.select(features_col, label_col))
        stats = joint.select(
            Summarizer.metrics("mean", "variance", "count").summary(F.col("_joint")).alias("s")
        ).head()["s"]
        if stats is None or stats["count"] < 2:
            mean_y = float(stats["mean"][-1]) if stats is not None and stats["count"] else 0.0
            p = len(stats["mean"]) - 1 if stats is not None else 0
            return LeastSquaresModel(mean_y, (0.0,) * p, features_col, output_col)
        mean = stats["mean"].toArray()
        sd = np.sqrt(np.maximum(stats["variance"].toArray(), 0.0))
        corr = Correlation.corr(joint, "_joint", "pearson").head()[0].toArray()
        # A constant column has no correlation (NaN); its covariance is 0.
        cov = np.nan_to_num(corr, nan=0.0) * np.outer(sd, sd)
        sxx, sxy = cov[:-1, :-1], cov[:-1, -1]
        sxx = sxx + ridge * np.diag(np.diag(sxx))
        beta = np.linalg.pinv(sxx, rcond=rcond, hermitian=True) @ sxy
        intercept = float(mean[-1] - mean[:-1] @ beta)
        return LeastSquaresModel(intercept, tuple(float(b) for b in beta), features_col, output_col)

    def prediction(self) -> Column:
        x = vector_to_array(self.features_col)
        out = F.lit(self.intercept)
        for i, c in enumerate(self.coefficients):
            out = out + F.lit(c) * x[i]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output_col, self.prediction())


class LeaversModels:
    """The split, fitted candidates and their predictions for one gold table.

    The forest draws its samples per partition, so ``partitions`` is a setting and
    not taken from the cluster: results don't depend on its cores. Properties are computed on first use. The feature rows are checkpointed
    once to the shared checkpoint folder; every fit and report reads them from
    there.
    """

    def __init__(self, gold: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
                 partitions: int = TRAINING_PARTITIONS):
        self.gold = gold
        self.seed = seed
        self.test_share = test_share
        self.partitions = partitions

    @cached_property
    def features(self) -> DataFrame:
        """Feature rows with their split side, checkpointed once.

        Rows are hash-partitioned on the key and sorted within partitions
        before the checkpoint, so the training input (and with it the seeded
        forest) is the same on every run; the checkpoint cuts the gold lineage
        so fits, scoring and metrics do not rebuild gold.
        """
        shared_root(self.gold.sparkSession)
        order = [*FEATURE_KEY, "label", *NUMERIC_FEATURES]
        rows = with_split(feature_table(self.gold), self.seed, self.test_share)
        laid_out = rows.repartition(self.partitions, *FEATURE_KEY).sortWithinPartitions(*order)
        # Persisted only while the checkpoint is written, so gold is computed
        # once; later reads come from the checkpoint files.
        staged = with_categories(laid_out).persist()
        checkpointed = staged.checkpoint()
        staged.unpersist()
        return checkpointed

    @cached_property
    def training(self) -> DataFrame:
        return self.features.filter(~F.col("in_test"))

    @cached_property
    def prep(self) -> PipelineModel:
        return feature_pipeline(self.training.count()).fit(self.training)

    @cached_property
    def vectors(self) -> DataFrame:
        return self.prep.transform(self.features).select(
            *FEATURE_KEY, "in_test", "label", "features", *FOREST_CATEGORIES, *NUMERIC_FEATURES
        )

    @cached_property
    def _training_vectors(self) -> DataFrame:
        # Not persisted: it is a cheap projection of the checkpointed rows.
        return self.vectors.filter(~F.col("in_test")).select("features", "label")

    @cached_property
    def linear(self) -> LeastSquaresModel:
        return LeastSquaresModel.fit(self._training_vectors, output_col="linear_raw")

    @cached_property
    def forest(self) -> ForestModel:
        rows = self.vectors.filter(~F.col("in_test"))
        return fit_forest(rows, FOREST_CATEGORIES, NUMERIC_FEATURES, "label", FOREST_TREES, FOREST_DEPTH, self.seed)

    @cached_property
    def train_mean(self) -> Column:
        return self.training.select(F.avg("label")).scalar()

    @cached_property
    def all_mean(self) -> Column:
        return self.features.select(F.avg("label")).scalar()

    def predict(self, rows: DataFrame, model: str) -> DataFrame:
        """``rows`` of feature columns with the floored prediction of one fitted model."""
        return self._predictions(model, self.prep.transform(with_categories(rows)))

    def _predictions(self, model: str, base: DataFrame) -> DataFrame:
        if model == "mean_baseline":
            return base.withColumn("prediction", _floor0(self.train_mean))
        fitted, raw = (self.linear, "linear_raw") if model == "linear_regression" else (
            self.forest, "forest_raw")
        return fitted.transform(base).withColumn("prediction", _floor0(F.col(raw)))

    @cached_property
    def scored(self) -> DataFrame:
        """Every feature row with the three floored predictions."""
        with_linear = self.linear.transform(self.vectors)
        with_forest = self.forest.transform(with_linear)
        return with_forest.select(
            *FEATURE_KEY,
            "in_test",
            "label",
            _floor0(self.train_mean).alias("baseline_prediction"),
            _floor0(F.col("linear_raw")).alias("linear_prediction"),
            _floor0(F.col("forest_raw")).alias("forest_prediction"),
        )

    @cached_property
    def metrics(self) -> DataFrame:
        # Three rows, read by the selection and every report: cached so the
        # test rows are scored once.
        return regression_metrics(self.scored.filter(F.col("in_test"))).persist()

    @cached_property
    def selected(self) -> Column:
        """Name of the retained model: the first with the lowest unrounded MAE."""
        return self.metrics.select(
            F.min_by("model", F.struct("mae_raw", "position"))
        ).scalar()

    @cached_property
    def selected_name(self) -> str:
        """The retained model's name as text, for jobs that go on with that model only."""
        return self.metrics.agg(F.min_by("model", F.struct("mae_raw", "position"))).first()[0]

    def comparison(self) -> DataFrame:
        """One row per model: rounded hold-out metrics, usage note and the selection flag."""
        usage = F.create_map(*(x for m in MODELS for x in (F.lit(m), F.lit(USAGE[m]))))
        return self.metrics.select(
            "model",
            F.bround("mae_raw", 3).alias("mae"),
            F.bround("rmse_raw", 3).alias("rmse"),
            F.bround("r2_raw", 3).alias("r2"),
            usage[F.col("model")].alias("usage"),
            (F.col("model") == self.selected).alias("selected"),
        )

    def _retained(self) -> Column:
        sel = self.selected
        out = None
        for name, col in PREDICTION_COLUMNS.items():
            out = (F.when(sel == name, F.col(col)) if out is None
                   else out.when(sel == name, F.col(col)))
        return out

    def holdout_predictions(self) -> DataFrame:
        """Per test row: actual leavers, the three predictions and the retained one."""
        test = self.scored.filter(F.col("in_test"))
        return test.select(
            F.date_format("month", "yyyy-MM-dd").alias("month"),
            "site",
            "job_family",
            F.col("label").alias("actual"),
            "baseline_prediction",
            "linear_prediction",
            "forest_prediction",
            self._retained().alias("retained_prediction"),
            self.selected.alias("retained_model"),
        )

    def model_predictions(self, model: str) -> DataFrame:
        """Every feature row with its split side and one model's floored prediction.

        Only the requested model is fitted.
        """
        return self._predictions(model, self.vectors).select(*FEATURE_KEY, "in_test", "label", "prediction")

    def score_all(self) -> DataFrame:
        """Every feature row scored by the retained model.

        When the baseline is retained it predicts the mean label of all feature
        rows, train and test alike.
        """
        sel = self.selected
        prediction = F.when(sel == "mean_baseline", _floor0(self.all_mean)).otherwise(
            self._retained()
        )
        return self.scored.select(
            *FEATURE_KEY, "label", prediction.alias("prediction"), sel.alias("model")
        )

    def leaderboard(self) -> DataFrame:
        """Models by rounded MAE, ties in comparison order; position 1 is reported as best."""
        ranked = self.comparison().join(
            self.metrics.select("model", "position"), "model"
        )
        order = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("position"))
        return ranked.select(
            F.row_number().over(order).cast("int").alias("position"),
            "model", "mae", "rmse", "r2",
        ).orderBy("position")


def actual_vs_predicted_by_month(holdout: DataFrame) -> DataFrame:
    """Per month, hold-out actual leavers against the retained predictions."""
    return (
        holdout.groupBy("month")
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("retained_prediction").alias("predicted"),
        )
        .orderBy("month")
    )


def predicted_leavers_total(holdout: DataFrame) -> DataFrame:
    """Total retained predicted leavers (and actual leavers) over the hold-out rows."""
    return holdout.agg(
        F.coalesce(F.sum("retained_prediction"), F.lit(0.0)).alias("predicted"),
        F.coalesce(F.sum("actual"), F.lit(0.0)).alias("actual"),
    )
