"""Consolidation of clean report rows to the grains used by the gold table.

All three are plain ``groupBy().agg()`` plans: Spark runs a partial
aggregation before the shuffle, so a team that sends many rows per month (the
feeds have one team with about a tenth of all rows) is collapsed map-side and
never lands whole in one task.

Sums of no values are 0 (not null); means skip nulls and are null when a group
has no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.functions import clamp01

WORKFORCE_GRAIN = ("month", "site", "job_family", "team_id")
SKILL_GRAIN = ("month", "team_id")
RECRUITMENT_GRAIN = ("month", "site", "job_family")


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0.0)).alias(name)


def workforce_aggregates() -> list[Column]:
    """Aggregates of clean headcount rows per team-month (see ``team_month_headcount``)."""
    return [
        _total("headcount_actual"),
        _total("headcount_planned"),
        _total("voluntary_leavers"),
        F.avg("engagement_score_avg").alias("engagement_score_avg"),
        F.avg("training_hours_avg").alias("training_hours_avg"),
        F.avg("absenteeism_rate").alias("absenteeism_rate"),
        F.avg("critical_skill_coverage_rate").alias("workforce_skill_coverage"),
    ]


def team_month_headcount(clean_headcount: DataFrame) -> DataFrame:
    """One row per month, site, job family and team.

    Repeated and re-sent rows are added, not removed. ``workforce_skill_coverage``
    is the mean self-reported coverage, used when a team has no skill report.
    """
    return clean_headcount.groupBy(*WORKFORCE_GRAIN).agg(*workforce_aggregates())


def skill_coverage_expr(available: Column, required: Column) -> Column:
    """Coverage of required skilled people: bounded ratio, 1.0 when nothing is required."""
    return F.when(required > 0, clamp01(available / required)).otherwise(F.lit(1.0))


def team_skill_summary(clean_skills: DataFrame) -> DataFrame:
    """Per team and month: skill supply and demand, skill list, deficit count, coverage.

    Supply and demand are fused into one aggregation with the skill list and
    the count of under-covered rows (rows, repeats included, where both counts
    are known and supply is below demand). A surplus in one skill offsets a
    deficit in another in ``skill_coverage``.
    """
    return finish_skill_summary(clean_skills.groupBy(*SKILL_GRAIN).agg(*skill_aggregates()))


def skill_aggregates() -> list[Column]:
    """Aggregates of clean skill rows per team-month (see ``team_skill_summary``)."""
    req = F.col("required_people_count")
    avail = F.col("available_people_count")
    return [
        F.coalesce(F.sum(req), F.lit(0.0)).alias("skills_required"),
        F.coalesce(F.sum(avail), F.lit(0.0)).alias("skills_available"),
        F.array_join(F.array_sort(F.collect_set("skill_name")), ", ").alias("critical_skill_names"),
        F.count_if(avail < req).alias("skills_under_covered"),
    ]


def finish_skill_summary(agg: DataFrame) -> DataFrame:
    """Add the bounded coverage ratio to aggregated skill rows."""
    return agg.select(
        *SKILL_GRAIN,
        "skills_required",
        "skills_available",
        "critical_skill_names",
        "skills_under_covered",
        skill_coverage_expr(F.col("skills_available"), F.col("skills_required")).alias(
            "skill_coverage"
        ),
    )


def recruitment_summary(clean_recruitment: DataFrame) -> DataFrame:
    """True recruitment totals per month, site and job family."""
    return clean_recruitment.groupBy(*RECRUITMENT_GRAIN).agg(*recruitment_aggregates())


def recruitment_aggregates() -> list[Column]:
    """Aggregates of clean recruitment rows per month, site and job family."""
    return [
        _total("open_positions"),
        F.avg("time_to_fill_days").alias("time_to_fill_days"),
        F.avg("offer_acceptance_rate").alias("offer_acceptance_rate"),
    ]
