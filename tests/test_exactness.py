"""Large ids, time zones and calendar months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from teamlens.functions import parse_team_id
from teamlens.operators import kpis, modeling


def test_ids_are_exact_over_the_whole_range(spark):
    texts = ["9007199254740993", " 9223372036854775807 ", "-12.0", "3.7", "1e3", "9223372036854775808", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string").select(parse_team_id("id").alias("id")).collect()
    assert [r["id"] for r in rows] == [9007199254740993, 9223372036854775807, -12, None, 1000, None, None, None]


def test_mid_month_reports_count_to_their_month(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 15), dt.date(2025, 2, 1)]
    gold = spark.createDataFrame([("A", d, 8.0, 10.0) for d in days], "site string, month date, headcount_actual double, headcount_planned double")
    trend = kpis.site_understaffing_trend(gold).orderBy("month").collect()
    assert [(r["month"].month, r["headcount_gap"]) for r in trend] == [(1, -4.0), (2, -2.0)]
    skills = spark.createDataFrame([(1, d, 4.0, 2.0) for d in days], "team_id long, month date, skills_required double, skills_available double")
    change = kpis.team_skill_coverage_change(skills).orderBy("month").collect()
    assert [(r["skills_required"], r["previous_month"]) for r in change] == [(8.0, None), (4.0, days[0])]
    openings = spark.createDataFrame([("A", "It", d, 1.0, 5.0, 0.5) for d in days], "site string, job_family string, month date, open_positions double, time_to_fill_days double, offer_acceptance_rate double")
    assert kpis.recruitment_lead_time(openings).first()["months_reported"] == 2


def test_numeric_features_have_unit_population_deviation(spark):
    rows = [(float(i * i), *[float(i + k) for k in range(len(modeling.NUMERIC_FEATURES))], "a", "b") for i in range(5)]
    names = ["label", *modeling.NUMERIC_FEATURES, *[f"{c}_category" for c in modeling.CATEGORIES]]
    data = spark.createDataFrame(rows, names)
    scaled = modeling.feature_pipeline(5).fit(data).transform(data).select("numeric_scaled").collect()
    first = [r[0][0] for r in scaled]
    assert abs(sum(x * x for x in first) / 5 - 1) < 1e-12


def test_month_of_a_row_is_a_date(spark):
    assert spark.range(1).select(F.lit(dt.date(2025, 3, 9)).alias("month")).select(kpis._calendar_month()).first()[0] == dt.date(2025, 3, 1)
