"""Sorted results come in their order: missing values last, ties by name."""

from __future__ import annotations

import pytest

from teamlens import jobs

RISKIEST_FIRST = [("collective_risk", -1), ("site", 1), ("job_family", 1)]
ORDERS = {
    "site_job_snapshot": RISKIEST_FIRST,
    "site_job_history": RISKIEST_FIRST,
    "top_site_jobs_latest": RISKIEST_FIRST,
    "top_site_jobs_history": RISKIEST_FIRST,
    "tension_by_site": [("recruitment_tension", 1), ("site", 1)],
    "gap_by_site": [("headcount_gap", 1), ("site", 1)],
    "coverage_by_job_family": [("skill_coverage", 1), ("job_family", 1)],
    "violations_by_rule": [("violations", -1), ("rule_name", 1)],
    "team_profiles": [("site", 1), ("job_family", 1), ("team_id", 1)],
    "monthly_trend": [("month", 1)],
    "last_twelve_months_trend": [("month", 1)],
    "top_teams_by_attrition": [("attrition_rate", -1), ("team_id", 1)],
    "top_teams_by_risk": [("collective_risk", -1), ("team_id", 1)],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ORDERS)
def test_rows_come_in_order(spark, data_dir, scratch, name, folder):
    job = getattr(jobs, name)
    where = {"output_dir": scratch} if "output_dir" in job.__code__.co_varnames else {}
    rows = job(spark, f"{data_dir}/{folder}", **where).collect()

    def place(row):
        return [(row[c] is None, 0 if row[c] is None else -row[c] if direction < 0 else row[c]) for c, direction in ORDERS[name]]

    assert rows == sorted(rows, key=place) and len(rows) > 1
