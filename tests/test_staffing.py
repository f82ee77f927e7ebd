"""Forecasts, masking, model drivers, revisions and quarantine: laws that must hold for any input."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamlens import jobs
from teamlens.operators import forecasting, revisions, staffing
from teamlens.operators.gold import GoldBuild
from teamlens.sources.raw import REPORT_TABLES, RawSources, load_sources


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return f"{data_dir}/sf0.001"


def team_months(spark, rows):
    """Consolidated rows of (month, site, job_family, team_id, actual, leavers)."""
    schema = "month date, site string, job_family string, team_id long, headcount_actual double, voluntary_leavers double"
    return spark.createDataFrame([(dt.date.fromisoformat(m), *rest) for m, *rest in rows], schema)


def test_headcount_line_matches_least_squares(spark):
    months = [dt.date(2024, 11, 1), dt.date(2024, 12, 15), dt.date(2025, 3, 1)]
    people = [10.0, 14.0, 31.0]
    rows = [(m.isoformat(), "Lyon", "It", 1, p, 0.0) for m, p in zip(months, people)]
    rows += [("2025-02-01", "Metz", "It", 2, 7.0, 0.0), ("2025-01-01", "Brest", "It", 3, 90.0, 0.0), ("2025-02-01", "Brest", "It", 3, 1.0, 0.0)]
    found = {r["site"]: r for r in staffing.site_headcount_forecast(team_months(spark, rows)).collect()}
    line = np.polyfit([m.year * 12 + m.month for m in months], people, 1)
    assert found["Lyon"]["forecast_headcount"] == pytest.approx(np.polyval(line, 2025 * 12 + 4))
    assert found["Metz"]["forecast_headcount"] == 7.0 and found["Metz"]["months_used"] == 1
    assert found["Brest"]["forecast_headcount"] == 0.0
    assert {r["forecast_month"] for r in found.values()} == {dt.date(2025, 4, 1)}


@pytest.mark.parametrize("least", [0, 5, 40])
def test_no_site_has_exactly_one_masked_group(spark, small_dir, least):
    released = jobs.small_group_masked_release(spark, small_dir, least)
    sites = released.groupBy("month", "site").agg(F.count_if("masked").alias("masked"), F.count("*").alias("groups"))
    assert sites.filter("masked = 1 and groups > 1").isEmpty()
    assert released.filter(~F.col("masked") & (F.col("headcount_actual") < least)).isEmpty()
    assert released.filter("masked").isEmpty() == (least == 0)


def test_other_figures_in_the_latest_month_leave_the_backtest_alone(spark, small_dir):
    sources = load_sources(spark, small_dir)
    latest = GoldBuild(sources).team_month.agg(F.max("month")).first()[0].isoformat()[:7]

    def changed(rows, columns):
        now = F.col("month").startswith(latest)
        return rows.withColumns({c: F.when(now, F.lit("777")).otherwise(F.col(c)) for c in columns})

    other = RawSources(
        headcount=changed(sources.headcount, ["headcount_actual", "headcount_planned", "voluntary_leavers", "engagement_score_avg"]),
        skills=changed(sources.skills, ["required_people_count"]),
        recruitment=changed(sources.recruitment, ["open_positions", "time_to_fill_days"]),
        roles=sources.roles,
    )
    before, after = (forecasting.next_month_leavers_forecast(GoldBuild(s)).toPandas().set_index(["site", "job_family"]).sort_index() for s in (sources, other))
    np.testing.assert_allclose(before["backtest_leavers"], after["backtest_leavers"], atol=1e-6)
    assert (after["last_leavers"] != before["last_leavers"]).any()
    assert (before[["predicted_leavers", "backtest_leavers"]] >= 0).all().all()


def test_forecast_without_earlier_months(spark, micro):
    march = RawSources(micro.headcount.filter("month like '2025-03%'"), micro.skills, micro.recruitment, micro.roles)
    rows = forecasting.next_month_leavers_forecast(GoldBuild(march)).collect()
    assert len(rows) == 3 and all(r["backtest_leavers"] is None and r["predicted_leavers"] is not None for r in rows)
    assert {r["forecast_month"] for r in rows} == {dt.date(2025, 4, 1)}
    nothing = RawSources(micro.headcount.limit(0), micro.skills, micro.recruitment, micro.roles)
    assert forecasting.next_month_leavers_forecast(GoldBuild(nothing)).count() == 0


def test_changes_lead_from_the_earlier_to_the_later_figures(spark, small_dir):
    sources = load_sources(spark, small_dir)
    assert revisions.gold_changes_between_cutoffs(sources, "2025-06-01", "2025-06-01").isEmpty()
    with pytest.raises(ValueError, match="earlier"):
        revisions.gold_changes_between_cutoffs(sources, "2025-06-01", "2025-05-01")
    key = ["month", "site", "job_family", "team_id"]
    early, late = (
        {tuple(r[k] for k in key): r["headcount_actual"] for r in GoldBuild(sources.where_received_by(cutoff)).team_month.collect()}
        for cutoff in ("2025-06-01", "2025-12-01")
    )
    for r in revisions.gold_changes_between_cutoffs(sources, "2025-06-01", "2025-12-01").collect():
        assert early.get(tuple(r[k] for k in key)) == r["headcount_actual_before"]
        early[tuple(r[k] for k in key)] = r["headcount_actual_after"]
    assert early.keys() == late.keys() and all(late[k] == pytest.approx(v) for k, v in early.items())


def test_rejected_and_clean_rows_add_up(spark, data_dir, scratch):
    for folder in ("sf0.001", "odd"):
        source = f"{data_dir}/{folder}"
        rejected = {r["source_table"]: r["count"] for r in jobs.quarantined_report_rows(spark, source, scratch).groupBy("source_table").count().collect()}
        clean = {"headcount_reports": jobs.clean_headcount_reports, "skill_reports": jobs.clean_skill_reports, "recruitment_reports": jobs.clean_recruitment_reports}
        for table in REPORT_TABLES:
            raw = load_sources(spark, source).by_name()[table].count()
            assert rejected.get(table, 0) + clean[table](spark, source).count() == raw
