"""What late and re-sent reports changed between two arrival cut-offs, and rows that cleaning rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.functions import parse_month, parse_team_id
from teamlens.operators.consolidation import RECRUITMENT_GRAIN, SKILL_GRAIN, WORKFORCE_GRAIN
from teamlens.operators.gold import GoldBuild
from teamlens.sources.raw import RAW_SCHEMAS, REPORT_TABLES, RawSources, as_utc_instant

REVISED_FIGURES = (
    "headcount_actual", "headcount_planned", "voluntary_leavers", "open_positions", "skills_required", "skills_available",
)
# Relative differences below this come from the order of addition.
SAME_FIGURE = 1e-9


def _both(rows: DataFrame, grain: tuple[str, ...], sums: dict[str, str], early: Column) -> DataFrame:
    """Sums of early rows and of all rows per group, in one aggregation."""
    parts = []
    for name, source in sums.items():
        parts.append(F.coalesce(F.sum(F.when(early, F.col(source))), F.lit(0.0)).alias(f"{name}_before"))
        parts.append(F.coalesce(F.sum(source), F.lit(0.0)).alias(f"{name}_after"))
    return rows.groupBy(*grain).agg(F.max(early).alias("known"), *parts)


def gold_changes_between_cutoffs(
    sources: RawSources, from_cutoff: str | datetime, to_cutoff: str | datetime | None = None
) -> DataFrame:
    """Gold keys that are new or have revised figures at ``to_cutoff``, with the figures at both cut-offs.

    Both versions come from one pass over the reports, as conditional sums. Rows received
    exactly at a cut-off belong to it; without ``to_cutoff`` every row counts. The role
    lookup and the imputation medians play no part, so a repeated role label repeats nothing.
    """
    start = as_utc_instant(from_cutoff)
    if to_cutoff is not None:
        if as_utc_instant(to_cutoff) < start:
            raise ValueError(f"to_cutoff {to_cutoff} is earlier than from_cutoff {from_cutoff}")
        sources = sources.where_received_by(to_cutoff)
    build = GoldBuild(sources)
    early = F.coalesce(F.col("received_at") <= F.lit(start), F.lit(False))
    teams = _both(build.clean_headcount, WORKFORCE_GRAIN, {c: c for c in REVISED_FIGURES[:3]}, early)
    openings = _both(build.clean_recruitment, RECRUITMENT_GRAIN, {"open_positions": "open_positions"}, early).drop("known")
    skills = _both(
        build.clean_skills, SKILL_GRAIN,
        {"skills_required": "required_people_count", "skills_available": "available_people_count"}, early,
    ).drop("known")
    joined = teams.join(skills, list(SKILL_GRAIN), "left").join(openings, list(RECRUITMENT_GRAIN), "left")
    figures = [f"{c}_{side}" for c in REVISED_FIGURES for side in ("before", "after")]
    filled = joined.select(*WORKFORCE_GRAIN, "known", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in figures))
    revised = F.lit(False)
    for c in REVISED_FIGURES:
        before, after = F.col(f"{c}_before"), F.col(f"{c}_after")
        revised |= F.abs(after - before) > SAME_FIGURE * F.greatest(F.abs(after), F.abs(before))
    return filled.filter(~F.col("known") | revised).select(
        *WORKFORCE_GRAIN,
        F.when(F.col("known"), F.lit("revised")).otherwise(F.lit("new")).alias("change"),
        *(F.when(F.col("known"), F.col(c)).alias(c) if c.endswith("_before") else F.col(c) for c in figures),
    )


def quarantined_report_rows(sources: RawSources) -> DataFrame:
    """Raw report rows that cleaning leaves out, as received, with the columns that fail.

    A row is left out if its month, or its team id where the table has one, is missing or can't
    be parsed. Columns that a table lacks are null.
    """
    columns = list(dict.fromkeys(c for t in REPORT_TABLES for c in RAW_SCHEMAS[t].names if c != "received_at"))
    out = None
    for table in REPORT_TABLES:
        names = RAW_SCHEMAS[table].names
        bad = [F.when(parse_month("month").isNull(), F.lit("month"))]
        if "team_id" in names:
            bad.append(F.when(parse_team_id("team_id").isNull(), F.lit("team_id")))
        rows = sources.by_name()[table].withColumn("reason", F.concat_ws(", ", *bad)).filter("reason != ''").select(
            F.lit(table).alias("source_table"), "reason",
            *(F.col(c) if c in names else F.lit(None).cast("string").alias(c) for c in columns), "received_at",
        )
        out = rows if out is None else out.unionByName(rows)
    return out
