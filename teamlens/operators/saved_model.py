"""Train the leavers model once, keep it, and score newly reported months from the kept model.

A kept model is a run folder with the fitted feature preparation, the forest if that was selected, and a
one-row table with the other figures. The table is committed last, so readers
never meet half a model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from teamlens.operators.forest import ForestModel
from teamlens.operators.modeling import (
    FEATURE_KEY, FOREST_CATEGORIES, MODELS, NUMERIC_FEATURES, LeastSquaresModel, LeaversModels, with_categories,
)
from teamlens.session import new_run_id
from teamlens.sources import published

MEAN, LINEAR, FOREST = MODELS
RECORD = "model string, folder string, mean double, intercept double, coefficients array<double>"


@dataclass(frozen=True)
class SavedLeaversModel:
    """A stored model, ready to score feature rows. The mean baseline needs neither ``prep`` nor ``fitted``."""

    name: str
    mean: float
    prep: PipelineModel | None = None
    fitted: LeastSquaresModel | ForestModel | None = None

    def score(self, features: DataFrame) -> DataFrame:
        """Each feature row's key and label with the prediction, at least 0, and the model's name."""
        if self.fitted is None:
            scored = features.withColumn("raw", F.lit(self.mean))
        else:
            scored = self.fitted.transform(self.prep.transform(with_categories(features))).withColumnRenamed("forest_raw", "raw")
            scored = scored.withColumnRenamed("linear_raw", "raw")
        return scored.select(*FEATURE_KEY, "label", F.greatest("raw", F.lit(0.0)).alias("prediction"), F.lit(self.name).alias("model"))


def save_selected_model(models: LeaversModels, base: str) -> str:
    """Fit the candidates, store the selected one at ``base`` and return its name."""
    spark, run = models.gold.sparkSession, new_run_id()
    folder = f"{base}/fitted/{run}"
    # Too few rows may leave one side of the split empty; then only their mean is known.
    sides = models.features.select("in_test").distinct().count()
    mean = (models.training if sides == 2 else models.features).agg(F.avg("label")).first()[0]
    name = models.selected_name if sides == 2 else MEAN
    intercept, coefficients = None, None
    if name != MEAN:
        models.prep.write().save(f"{folder}/prep")
    if name == LINEAR:
        intercept, coefficients = models.linear.intercept, list(models.linear.coefficients)
    if name == FOREST:
        models.forest.save(spark, f"{folder}/forest")
    record = spark.createDataFrame([(name, folder, mean, intercept, coefficients)], RECORD)
    published.publish(record, f"{base}/models", run)
    return name


def load_saved_model(spark: SparkSession, base: str) -> SavedLeaversModel:
    """The model stored last at ``base``; raises ``OutputUnreadable`` if there is none."""
    if not published.has_commit(spark, f"{base}/models"):
        raise published.OutputUnreadable(f"no leavers model is stored at {base}; train and store one first")
    kept = published.read_published(spark, f"{base}/models", StructType.fromDDL(RECORD)).first()
    if kept["model"] == MEAN:
        return SavedLeaversModel(MEAN, kept["mean"])
    prep = PipelineModel.load(f"{kept['folder']}/prep")
    if kept["model"] == FOREST:
        inputs = (*FOREST_CATEGORIES, *NUMERIC_FEATURES)
        return SavedLeaversModel(FOREST, kept["mean"], prep, ForestModel.load(spark, f"{kept['folder']}/forest", inputs, len(FOREST_CATEGORIES)))
    linear = LeastSquaresModel(kept["intercept"], tuple(kept["coefficients"]), output_col="linear_raw")
    return SavedLeaversModel(LINEAR, kept["mean"], prep, linear)
