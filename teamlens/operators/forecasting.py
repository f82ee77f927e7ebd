"""Forecast of next month's voluntary leavers per site and job family, from past months only.

Every training row pairs a group's leavers of one month with what was known before that
month: its recent leavers, and the conditions of its latest earlier month (staffing, openings, tension,
coverage, engagement, training, absenteeism, hiring times and the critical-role flag). Missing
hiring figures are filled with the median as of that month, never a later one. The
model learns how leavers depart from the group's recent mean, so with little history the
forecast stays near that mean. The same method, trained without the latest month, gives the
backtest.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.operators.gold import GoldBuild, build_gold, tension_expr
from teamlens.operators.modeling import LeastSquaresModel
from teamlens.session import shared_root

GROUP = ("site", "job_family")
TOTALS = ("headcount_actual", "headcount_planned", "headcount_gap", "open_positions")
MEANS = (
    "recruitment_tension", "skill_coverage", "engagement_score_avg", "training_hours_avg", "absenteeism_rate",
    "time_to_fill_days", "offer_acceptance_rate", "critical_role_flag",
)
RECENT_MONTHS = 3
YEAR = 12
# Strength of the pull towards the recent mean, as a share of each input's variance.
RIDGE = 0.1
# Months whose forecasts are tried out to see how far forecasts miss, and the share of misses that a range holds.
TRIED_MONTHS = 12
RANGE_SHARE = 0.8


def month_number(month: Column | str) -> Column:
    return F.year(month) * 12 + F.month(month)


def _medians_so_far(team_rows: DataFrame) -> DataFrame:
    """Per month, the hiring medians of the latest month up to it that has any."""
    columns = ("time_to_fill_days", "offer_acceptance_rate")
    monthly = team_rows.groupBy("number").agg(*(F.median(c).alias(f"median_{c}") for c in columns))
    # One row for each calendar month.
    so_far = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("number", *(F.last(f"median_{c}", ignorenulls=True).over(so_far).alias(f"median_{c}") for c in columns))


def group_months(build: GoldBuild) -> DataFrame:
    """Leavers and conditions per site, job family and calendar month; no figure depends on a later month."""
    roles = build.roles.groupBy("job_family").agg(F.max("critical_role_flag").alias("critical_role_flag"))
    unknown = build.recruitment.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("median_time_to_fill_days"), F.lit(None).cast("double").alias("median_offer_acceptance_rate")
    )
    rows = build_gold(build.team_month, build.skill_summary, build.recruitment, roles, unknown).withColumn("number", month_number("month"))
    filled = rows.join(_medians_so_far(rows), "number").withColumns(
        {c: F.coalesce(c, f"median_{c}") for c in ("time_to_fill_days", "offer_acceptance_rate")}
    ).withColumn("recruitment_tension", tension_expr(
        F.col("open_positions"), F.col("headcount_planned"), F.col("time_to_fill_days"), F.col("offer_acceptance_rate")
    ))
    return filled.groupBy(*GROUP, "number").agg(
        F.sum("voluntary_leavers").alias("leavers"), *(F.sum(c).alias(c) for c in TOTALS), *(F.avg(c).alias(c) for c in MEANS)
    )


def with_history(months: DataFrame) -> DataFrame:
    """Each group month with inputs known before it: ``usual`` leavers and the columns of ``inputs()``."""
    group = Window.partitionBy(*GROUP).orderBy("number")

    def back(first: int) -> Window:
        return group.rangeBetween(-first, -1)

    last = F.coalesce(F.sum("leavers").over(back(1)), F.lit(0.0))
    usual = F.coalesce(F.avg("leavers").over(back(RECENT_MONTHS)), F.avg("leavers").over(back(YEAR)), F.lit(0.0))
    year = F.coalesce(F.avg("leavers").over(back(YEAR)), F.lit(0.0))
    earlier = group.rangeBetween(Window.unboundedPreceding, -1)
    return months.select(
        *GROUP, "number", "leavers", usual.alias("usual"), (last - usual).alias("last_change"), (year - usual).alias("year_change"),
        *(F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.lit(0.0)).alias(f"{c}_before") for c in TOTALS + MEANS),
    )


def inputs() -> list[str]:
    return ["usual", "last_change", "year_change", *(f"{c}_before" for c in TOTALS + MEANS), "number"]


def _predicted(history: DataFrame, target: Column, name: str) -> DataFrame:
    """Expected leavers of the groups from month ``target`` on, learnt from the months before it."""
    vectors = VectorAssembler(inputCols=inputs(), outputCol="features").transform(history)
    known = vectors.filter(F.col("number") < target).withColumn("departure", F.col("leavers") - F.col("usual"))
    if known.isEmpty():
        model = LeastSquaresModel(0.0, (), output_col="departure")
    else:
        model = LeastSquaresModel.fit(known, label_col="departure", output_col="departure", ridge=RIDGE)
    asked = model.transform(vectors.filter(F.col("number") >= target))
    return asked.select(*GROUP, "number", "leavers", F.greatest(F.col("usual") + F.col("departure"), F.lit(0.0)).alias(name))


def with_coming_month(months: DataFrame, latest: int) -> DataFrame:
    """``months`` with the month after ``latest`` for every group reported in that one; its leavers are null."""
    coming = months.filter(F.col("number") == latest).select(*GROUP, F.lit(latest + 1).alias("number"))
    return months.unionByName(coming, allowMissingColumns=True)


def month_after(latest: int) -> Column:
    return F.make_date(F.floor(F.lit(latest) / 12).cast("int"), F.lit(latest % 12 + 1), F.lit(1))


def next_month_leavers_ranges(months: DataFrame, share: float = RANGE_SHARE) -> DataFrame:
    """Next month's expected leavers per group, between the bounds that would have held ``share`` of past outcomes.

    ``months`` are ``group_months``. A model that knows nothing of the last ``TRIED_MONTHS`` months forecasts
    them; how far it missed, against the square root of what it expected, gives the bounds of all groups.
    ``tried_forecasts`` counts these forecasts.
    """
    latest = months.agg(F.max("number")).first()[0] or 0
    history = with_history(with_coming_month(months, latest))
    tried = _predicted(history.filter(F.col("number") <= latest), F.lit(latest - TRIED_MONTHS + 1), "expected")
    miss = (F.col("leavers") - F.col("expected")) / F.sqrt(F.col("expected") + 1)
    missed = tried.agg(
        F.percentile(miss, F.lit((1 - share) / 2)).alias("low"), F.percentile(miss, F.lit((1 + share) / 2)).alias("high"), F.count(miss).alias("tried")
    ).first()
    expected = F.col("predicted_leavers")
    low, high = (expected + F.lit(missed[name]).cast("double") * F.sqrt(expected + 1) for name in ("low", "high"))
    return _predicted(history, F.lit(latest + 1), "predicted_leavers").select(
        *GROUP, month_after(latest).alias("forecast_month"), "predicted_leavers",
        F.greatest(F.least(low, expected), F.lit(0.0)).alias("low_leavers"), F.greatest(high, expected).alias("high_leavers"),
        F.lit(missed["tried"]).cast("long").alias("tried_forecasts"),
    )


def next_month_leavers_forecast(build: GoldBuild) -> DataFrame:
    """Expected leavers of the month after the latest one, with the latest total and its backtest.

    One row per group reported in the latest month. ``backtest_leavers`` is null if nothing was
    reported before that month.
    """
    shared_root(build.team_month.sparkSession)
    months = group_months(build).checkpoint()
    latest = months.agg(F.max("number")).first()[0]
    if latest is None:
        latest = 0
    present = months.filter(F.col("number") == latest)
    history = with_history(with_coming_month(months, latest))
    backtest = _predicted(history.filter(F.col("number") <= latest), F.lit(latest), "backtest_leavers")
    if months.filter(F.col("number") < latest).isEmpty():
        backtest = backtest.withColumn("backtest_leavers", F.lit(None).cast("double"))
    forecast = _predicted(history, F.lit(latest + 1), "predicted_leavers")
    return present.select(*GROUP, month_after(latest).alias("forecast_month"), F.col("leavers").alias("last_leavers")).join(
        forecast, list(GROUP)
    ).join(backtest, list(GROUP)).select(*GROUP, "forecast_month", "last_leavers", "predicted_leavers", "backtest_leavers")
