"""How far the inputs of the leavers model have moved in the latest month.

A trained model fits the reports it learnt from. When the latest month's rows are spread
over other values than earlier ones, its predictions deserve less trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.operators.modeling import CATEGORIES, NUMERIC_FEATURES
from teamlens.session import shared_root

# The month's number always moves, so it is no sign of drift.
NUMERIC = tuple(c for c in NUMERIC_FEATURES if c != "month_index")


def _counts(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(feature, value, latest, earlier): how many rows of either period hold each value."""
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns))
    return rows.select("is_latest", F.inline(values)).groupBy("feature", "value").agg(
        F.count_if("is_latest").alias("latest"), F.count_if(~F.col("is_latest")).alias("earlier")
    )


def _greatest_gap(counts: DataFrame, apart: Column) -> DataFrame:
    """(feature, distance): the greatest gap between the two shares of rows up to a value.

    Distinct values may grow with the rows, so they are laid out by range and summed up within each
    range; the sums of earlier ranges are added after. Ranges are checkpointed
    because their bounds come from a sample.
    """
    shared_root(counts.sparkSession)
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("feature", "part").agg(F.sum("latest").alias("latest"), F.sum("earlier").alias("earlier")).select(
        "feature", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("latest", "earlier"))
    )
    upto = Window.partitionBy("feature", "part").orderBy("value")
    summed = ranged.select("feature", "part", *(F.sum(c).over(upto).alias(c) for c in ("latest", "earlier"))).join(offsets, ["feature", "part"])
    totals = summed.select("feature", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("latest", "earlier")))
    return totals.groupBy("feature").agg(F.max(apart).alias("distance"))


def model_input_drift(features: DataFrame) -> DataFrame:
    """One row per model input: how far the latest month's values lie from all earlier ones, furthest first.

    ``distance`` lies within 0 to 1. For numbers it is the greatest difference between the shares of rows
    up to a value (the Kolmogorov-Smirnov distance), for labels half the sum of differences between
    their shares. It is null without earlier rows; without any rows all figures are null.
    """
    shared_root(features.sparkSession)
    month = F.trunc("month", "MM")
    latest_month = features.select(F.max(month)).scalar()
    rows = features.select(*CATEGORIES, *NUMERIC, (month == latest_month).alias("is_latest")).checkpoint()
    latest, earlier = rows.agg(F.count_if("is_latest"), F.count_if(~F.col("is_latest"))).first()
    now = F.col("is_latest")
    means = rows.agg(
        *(F.avg(F.when(now, F.col(c))).alias(f"{c}_latest") for c in NUMERIC), *(F.avg(F.when(~now, F.col(c))).alias(f"{c}_earlier") for c in NUMERIC)
    )
    unknown = F.lit(None).cast("double")
    inputs = F.array(
        *(F.struct(F.lit(c).alias("feature"), unknown.alias("latest_mean"), unknown.alias("earlier_mean")) for c in CATEGORIES),
        *(F.struct(F.lit(c).alias("feature"), F.col(f"{c}_latest").alias("latest_mean"), F.col(f"{c}_earlier").alias("earlier_mean")) for c in NUMERIC),
    )
    out = means.select(F.inline(inputs))
    if not earlier:
        return out.select("feature", unknown.alias("distance"), "latest_mean", "earlier_mean").orderBy("feature")
    apart = F.abs(F.col("latest") / F.lit(latest) - F.col("earlier") / F.lit(earlier))
    labels = _counts(rows, CATEGORIES).groupBy("feature").agg((F.sum(apart) / 2).alias("distance"))
    distances = labels.unionByName(_greatest_gap(_counts(rows, NUMERIC), apart))
    return out.join(distances, "feature").select("feature", "distance", "latest_mean", "earlier_mean").orderBy(F.desc("distance"), "feature")
