"""The management report from stored outputs: same figures as the queries, and tolerance of what is missing."""

from __future__ import annotations

import pytest

from teamlens import jobs
from teamlens.operators.modeling import MODELS
from teamlens.sources.published import publish, write_run


def test_report_agrees_with_the_queries(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    jobs.refresh_all_outputs(spark, source, scratch)
    shown = jobs.management_report(spark, scratch)
    assert not [path for path in shown.inputFiles() if "reports.parquet" in path]
    row = shown.first().asDict()
    executive = jobs.executive_snapshot(spark, source, scratch).first()
    scope = jobs.scope_kpis(spark, source, nulls="skip").first()
    summary = jobs.quality_summary(spark, source).first()
    for name in ("headcount_actual", "headcount_planned", "headcount_gap", "voluntary_leavers", "recruitment_tension"):
        assert row[name] == pytest.approx(executive[name])
    assert (row["teams"], row["sites"]) == (scope["teams"], scope["sites"])
    assert row["mean_quality_score"] == pytest.approx(summary["mean_quality_score"])
    assert (row["missing_values"], row["anomalies"]) == (summary["total_missing"], summary["total_anomalies"])
    assert row["best_model"] in MODELS and row["predicted_leavers"] >= 0
