"""Ranges around the leavers forecast hold most outcomes of a month that they have not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from teamlens import jobs
from teamlens.operators.forecasting import GROUP, group_months, next_month_leavers_ranges
from teamlens.operators.gold import GoldBuild
from teamlens.sources.raw import load_sources


def test_ranges_hold_most_outcomes_of_an_unseen_month(spark, data_dir):
    months = group_months(GoldBuild(load_sources(spark, f"{data_dir}/sf0.01"))).checkpoint()
    latest = months.agg(F.max("number")).first()[0]
    ranges = next_month_leavers_ranges(months.filter(F.col("number") < latest))
    actual = months.filter(F.col("number") == latest).select(*GROUP, "leavers")
    rows = ranges.join(actual, list(GROUP)).collect()
    inside = sum(r["low_leavers"] <= r["leavers"] <= r["high_leavers"] for r in rows)
    assert len(rows) > 10 and 0.6 * len(rows) <= inside
    assert all(0 <= r["low_leavers"] <= r["predicted_leavers"] <= r["high_leavers"] for r in rows)


def test_ranges_surround_the_published_forecast(spark, data_dir):
    source = f"{data_dir}/odd"
    forecast = {(r["site"], r["job_family"]): r["predicted_leavers"] for r in jobs.next_month_leavers_forecast(spark, source).collect()}
    ranges = jobs.leavers_forecast_intervals(spark, source).collect()
    assert len(ranges) == len(forecast) > 0
    assert all(abs(forecast[r["site"], r["job_family"]] - r["predicted_leavers"]) < 1e-6 for r in ranges)


def test_ranges_of_no_months_are_empty(spark, data_dir):
    months = group_months(GoldBuild(load_sources(spark, f"{data_dir}/sf0.001"))).limit(0)
    assert next_month_leavers_ranges(months).count() == 0
