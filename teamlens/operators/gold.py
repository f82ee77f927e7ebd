"""The monthly team-level gold table and the checks built around it.

Plan shape (one Spark job graph, nothing collected to the driver)::

    headcount --clean--> partial agg --shuffle--> W (month, site, job, team)
    skills    --clean--> partial agg --shuffle--> S (month, team)
    recruit.  --clean--> partial agg --shuffle--> R (month, site, job)
    W left-join S on (month, team) left-join R on (month, site, job)
      left-join roles on job family (a nine-row lookup; broadcast when the
      optimizer's size estimate allows, sort-merge otherwise)
    medians: R weighted by its matching W rows -> one-row scalar subquery

The exact medians never materialise the joined rows: each recruitment group
is weighted by the number of team rows it matches, and Spark's ``percentile``
with a frequency argument runs on those (value, weight) pairs, whose count is
bounded by the number of recruitment groups, not by report rows.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from teamlens.functions import clamp01
from teamlens.operators.cleaning import (
    clean_headcount_reports,
    clean_job_roles,
    clean_recruitment_reports,
    clean_skill_reports,
)
from teamlens.operators.consolidation import (
    RECRUITMENT_GRAIN,
    SKILL_GRAIN,
    recruitment_summary,
    team_month_headcount,
    team_skill_summary,
)
from teamlens.sources.raw import RawSources

NO_SKILL_REPORT = "Non renseigne"

# Weights of the collective risk index, in formula order.
RISK_WEIGHTS = {
    "attrition": 0.30,
    "gap": 0.25,
    "tension": 0.20,
    "skill": 0.15,
    "absenteeism": 0.05,
    "engagement": 0.05,
}

GOLD_COLUMNS = (
    "month",
    "site",
    "team_id",
    "job_family",
    "headcount_actual",
    "headcount_planned",
    "headcount_gap",
    "attrition_rate",
    "voluntary_leavers",
    "open_positions",
    "recruitment_tension",
    "skills_available",
    "skills_required",
    "skill_coverage",
    "collective_risk",
    "engagement_score_avg",
    "training_hours_avg",
    "absenteeism_rate",
    "time_to_fill_days",
    "offer_acceptance_rate",
    "critical_role_flag",
    "skills_under_covered",
    "critical_skill_names",
)
GOLD_KEY = ("month", "site", "job_family", "team_id")
#: Types of the columns that are no measures; measures are doubles.
_OTHER_TYPES = {
    "month": DateType(),
    "site": StringType(),
    "job_family": StringType(),
    "critical_skill_names": StringType(),
    "team_id": LongType(),
    "skills_under_covered": LongType(),
    "critical_role_flag": IntegerType(),
}
GOLD_SCHEMA = StructType([StructField(c, _OTHER_TYPES.get(c, DoubleType())) for c in GOLD_COLUMNS])


def _median_pairs(team_month: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Recruitment groups that match team rows, with the number of matches."""
    weights = team_month.groupBy(*RECRUITMENT_GRAIN).agg(F.count(F.lit(1)).alias("weight"))
    return recruitment.join(weights, list(RECRUITMENT_GRAIN), "inner")


def imputation_medians(team_month: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Exact medians of days-to-fill and offer acceptance over the joined team rows.

    The population is W left-joined to R: each recruitment group counts once per
    matching team row. Even counts interpolate (1, 2, 3, 10 gives 2.5). One row;
    a median is null when no value exists.
    """
    pairs = _median_pairs(team_month, recruitment)
    return pairs.agg(
        F.percentile("time_to_fill_days", F.lit(0.5), F.col("weight")).alias(
            "median_time_to_fill_days"
        ),
        F.percentile("offer_acceptance_rate", F.lit(0.5), F.col("weight")).alias(
            "median_offer_acceptance_rate"
        ),
    )


def approx_imputation_medians(
    team_month: DataFrame, recruitment: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate medians over the same population, in bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per task, so memory does not
    grow with the number of distinct values; ``accuracy`` of 10,000 bounds the
    rank error to 1/10,000 of the population. The weighting by matching team
    rows is reproduced by joining recruitment groups to the team rows
    themselves (a distributed equi-join, not a collection).
    """
    joined = team_month.select(*RECRUITMENT_GRAIN).join(
        recruitment, list(RECRUITMENT_GRAIN), "inner"
    )
    return joined.agg(
        F.percentile_approx("time_to_fill_days", 0.5, accuracy)
        .cast("double")
        .alias("median_time_to_fill_days"),
        F.percentile_approx("offer_acceptance_rate", 0.5, accuracy)
        .cast("double")
        .alias("median_offer_acceptance_rate"),
    )


def gap_pressure(actual: Column, planned: Column) -> Column:
    """Understaffing as a share of plan, bounded 0-1; 0 when nothing is planned."""
    return F.when(planned != 0, clamp01((planned - actual) / planned)).otherwise(F.lit(0.0))


def attrition_expr(leavers: Column, actual: Column) -> Column:
    return F.when(actual > 0, clamp01(leavers / actual)).otherwise(F.lit(0.0))


def tension_expr(open_positions: Column, planned: Column, days: Column, acceptance: Column) -> Column:
    openings = F.when(planned != 0, clamp01(open_positions / planned)).otherwise(F.lit(0.0))
    return (openings + clamp01(days / 365.0) + clamp01(1.0 - acceptance)) / 3.0


def risk_terms(
    attrition: Column,
    actual: Column,
    planned: Column,
    tension: Column,
    coverage: Column,
    absenteeism: Column,
    engagement: Column,
) -> dict[str, Column]:
    """The six weighted terms of the collective risk index."""
    w = RISK_WEIGHTS
    return {
        "attrition_term": F.lit(w["attrition"]) * attrition,
        "gap_term": F.lit(w["gap"]) * gap_pressure(actual, planned),
        "tension_term": F.lit(w["tension"]) * tension,
        "skill_term": F.lit(w["skill"]) * clamp01(1.0 - coverage),
        "absenteeism_term": F.lit(w["absenteeism"]) * absenteeism,
        "engagement_term": F.lit(w["engagement"]) * clamp01(1.0 - engagement / 100.0),
    }


def collective_risk_expr(terms: dict[str, Column]) -> Column:
    """Bounded sum of the risk terms; null when any term is null."""
    total = None
    for name in (
        "attrition_term",
        "gap_term",
        "tension_term",
        "skill_term",
        "absenteeism_term",
        "engagement_term",
    ):
        total = terms[name] if total is None else total + terms[name]
    return clamp01(total)


def build_gold(
    team_month: DataFrame,
    skills: DataFrame,
    recruitment: DataFrame,
    roles: DataFrame,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Join the consolidated sources and derive the gold indicators.

    Every team row is kept (left joins). Missing skill and recruitment figures
    are filled with 0, a missing skill list with ``'Non renseigne'``, missing
    coverage with the team's self-reported coverage (else 0), and missing days
    and acceptance with the global medians. A job family listed twice in the
    role lookup repeats its rows.
    """
    if medians is None:
        medians = imputation_medians(team_month, recruitment)
    med = medians.select(
        F.struct("median_time_to_fill_days", "median_offer_acceptance_rate")
    ).scalar()

    # One scalar subquery, projected once: both medians come from a single job.
    joined = (
        team_month.join(skills, list(SKILL_GRAIN), "left")
        .join(recruitment, list(RECRUITMENT_GRAIN), "left")
        .join(roles, "job_family", "left")
        .withColumn("_medians", med)
    )
    filled = joined.select(
        "month",
        "site",
        "team_id",
        "job_family",
        "headcount_actual",
        "headcount_planned",
        "voluntary_leavers",
        F.coalesce("open_positions", F.lit(0.0)).alias("open_positions"),
        F.coalesce("skills_available", F.lit(0.0)).alias("skills_available"),
        F.coalesce("skills_required", F.lit(0.0)).alias("skills_required"),
        clamp01(
            F.coalesce("skill_coverage", "workforce_skill_coverage", F.lit(0.0))
        ).alias("skill_coverage"),
        "engagement_score_avg",
        "training_hours_avg",
        "absenteeism_rate",
        F.coalesce("time_to_fill_days", F.col("_medians.median_time_to_fill_days")).alias(
            "time_to_fill_days"
        ),
        F.coalesce("offer_acceptance_rate", F.col("_medians.median_offer_acceptance_rate")).alias(
            "offer_acceptance_rate"
        ),
        F.coalesce("critical_role_flag", F.lit(0)).alias("critical_role_flag"),
        F.coalesce("skills_under_covered", F.lit(0).cast("bigint")).alias("skills_under_covered"),
        F.coalesce("critical_skill_names", F.lit(NO_SKILL_REPORT)).alias("critical_skill_names"),
    )
    actual = F.col("headcount_actual")
    planned = F.col("headcount_planned")
    with_rates = filled.withColumns(
        {
            "headcount_gap": actual - planned,
            "attrition_rate": attrition_expr(F.col("voluntary_leavers"), actual),
            "recruitment_tension": tension_expr(
                F.col("open_positions"),
                planned,
                F.col("time_to_fill_days"),
                F.col("offer_acceptance_rate"),
            ),
        }
    )
    terms = risk_terms(
        F.col("attrition_rate"),
        actual,
        planned,
        F.col("recruitment_tension"),
        F.col("skill_coverage"),
        F.col("absenteeism_rate"),
        F.col("engagement_score_avg"),
    )
    return with_rates.withColumn("collective_risk", collective_risk_expr(terms)).select(
        *GOLD_COLUMNS
    )


class GoldBuild:
    """Lazily assembled plans from four raw sources to the gold table.

    Holds DataFrame definitions only; nothing is computed until an action.
    Every query job starts from one of these so that the cleaning and
    consolidation logic exists in exactly one place.
    """

    def __init__(self, sources: RawSources, exact_medians: bool = True):
        self.sources = sources
        self.exact_medians = exact_medians

    @cached_property
    def clean_headcount(self) -> DataFrame:
        return clean_headcount_reports(self.sources.headcount)

    @cached_property
    def clean_skills(self) -> DataFrame:
        return clean_skill_reports(self.sources.skills)

    @cached_property
    def clean_recruitment(self) -> DataFrame:
        return clean_recruitment_reports(self.sources.recruitment)

    @cached_property
    def roles(self) -> DataFrame:
        return clean_job_roles(self.sources.roles)

    @cached_property
    def team_month(self) -> DataFrame:
        # Not persisted: queries on one month rely on the month filter being
        # pushed below this aggregation, and the median weights only read its
        # key columns, which column pruning parses without the measures.
        return team_month_headcount(self.clean_headcount)

    @cached_property
    def skill_summary(self) -> DataFrame:
        return team_skill_summary(self.clean_skills)

    @cached_property
    def recruitment(self) -> DataFrame:
        return recruitment_summary(self.clean_recruitment)

    @cached_property
    def medians(self) -> DataFrame:
        if self.exact_medians:
            return imputation_medians(self.team_month, self.recruitment)
        return approx_imputation_medians(self.team_month, self.recruitment)

    @cached_property
    def gold(self) -> DataFrame:
        return build_gold(
            self.team_month, self.skill_summary, self.recruitment, self.roles, self.medians
        )

    @contextmanager
    def shared_consolidations(self):
        """Cache the team and recruitment consolidations while all-month gold is written.

        Gold reads both twice (the joins and the median weights). For a job
        that materialises gold over every month, caching them for the length
        of the write means the report rows are scanned and parsed once; the
        cache is released when the block ends. Queries on one month do not use
        this, so their month filter still reaches the scan.
        """
        cached = [self.team_month.persist(), self.recruitment.persist()]
        try:
            yield self
        finally:
            for df in cached:
                df.unpersist()


def risk_components(gold: DataFrame) -> DataFrame:
    """Each gold row's collective risk split into its six weighted terms."""
    terms = risk_terms(
        F.col("attrition_rate"),
        F.col("headcount_actual"),
        F.col("headcount_planned"),
        F.col("recruitment_tension"),
        F.col("skill_coverage"),
        F.col("absenteeism_rate"),
        F.col("engagement_score_avg"),
    )
    return gold.select(
        *GOLD_KEY,
        *(expr.alias(name) for name, expr in terms.items()),
        "collective_risk",
    )


def join_coverage_report(build: GoldBuild) -> DataFrame:
    """How well the consolidated sources match when gold is built: six counts.

    Each count is a semi/anti join on the consolidation keys followed by a
    global count, so every check is a distributed join, not a lookup on the
    driver.
    """
    w = build.team_month
    s = build.skill_summary
    r = build.recruitment
    roles = build.roles
    checks = [
        ("gold_rows", build.gold),
        ("gold_rows_without_skills", w.join(s, list(SKILL_GRAIN), "left_anti")),
        ("gold_rows_without_recruitment", w.join(r, list(RECRUITMENT_GRAIN), "left_anti")),
        ("gold_rows_without_role", w.join(roles, "job_family", "left_anti")),
        ("skill_groups_without_team", s.join(w, list(SKILL_GRAIN), "left_anti")),
        ("recruitment_groups_without_team", r.join(w, list(RECRUITMENT_GRAIN), "left_anti")),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("check_name"), "row_count"
        )
        for name, df in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def openings_double_count_check(gold: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Per month: openings summed over gold rows versus the true recruitment totals.

    Gold repeats a recruitment group's openings on every matching team row;
    this report exposes the inflation next to the true and matched totals.
    """
    gold_by_month = gold.groupBy("month").agg(
        F.sum("open_positions").alias("gold_open_positions")
    )
    matched_groups = recruitment.join(
        gold.select(*RECRUITMENT_GRAIN), list(RECRUITMENT_GRAIN), "left_semi"
    )
    matched = matched_groups.groupBy("month").agg(
        F.sum("open_positions").alias("matched_open_positions")
    )
    true_totals = recruitment.groupBy("month").agg(
        F.sum("open_positions").alias("true_open_positions")
    )
    joined = gold_by_month.join(true_totals, "month", "full_outer").join(matched, "month", "left")
    return joined.select(
        "month",
        F.coalesce("gold_open_positions", F.lit(0.0)).alias("gold_open_positions"),
        F.coalesce("true_open_positions", F.lit(0.0)).alias("true_open_positions"),
        F.coalesce("matched_open_positions", F.lit(0.0)).alias("matched_open_positions"),
    )
