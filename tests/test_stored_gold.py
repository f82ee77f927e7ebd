"""Figures taken from the stored gold table equal those computed from the raw extracts."""

import contextlib
import io

import pytest

from teamlens import jobs
from teamlens.operators import kpis
from teamlens.operators.gold import GoldBuild
from teamlens.sources.published import OutputUnreadable


def test_latest_month_figures_read_one_month_of_stored_gold(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    jobs.build_gold_table(spark, source, scratch)
    gold = jobs.stored_gold(spark, scratch)
    assert gold.dtypes == jobs.gold_table(spark, source).dtypes

    gaps = kpis.gap_by_site(gold)
    assert gaps.collect() == jobs.gap_by_site(spark, source).collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        gaps.explain("formatted")
    filters = [line for line in plan.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert any("month" in line and "subquery" in line.lower() for line in filters)


def test_missing_gold_raises(spark, scratch):
    with pytest.raises(OutputUnreadable):
        jobs.stored_gold(spark, scratch)


def test_gold_of_all_months_parses_headcount_reports_once(spark, micro, scratch):
    tables = {"headcount": micro.headcount, "skill": micro.skills, "recruitment": micro.recruitment}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}_reports.parquet")
    micro.roles.write.parquet(f"{scratch}/job_roles.parquet")
    gold = jobs.gold_table(spark, scratch)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        gold.explain("formatted")
    # The one reading was for storing the team rows; neither the joins nor the medians go back to the reports.
    assert "recruitment_reports" in plan.getvalue()
    assert "headcount_reports" not in plan.getvalue()

    direct = GoldBuild(micro).gold
    assert gold.exceptAll(direct).isEmpty() and direct.exceptAll(gold).isEmpty()
