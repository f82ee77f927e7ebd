"""Row-level cleaning of the raw report extracts.

Each cleaner is a single narrow projection plus a filter on the parsed keys:
no shuffle, fully pipelined with the Parquet scan. Repeated and re-sent rows
are kept on purpose: the consolidation step adds them up, as the source
application does, and the quality audit reports them separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.functions import (
    MISSING_SKILL_LABEL,
    MISSING_TOKENS,
    UNKNOWN_LABEL,
    clamp,
    normalize_label,
    parse_month,
    parse_number,
    parse_team_id,
)


def _bounded(parsed: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Apply bounds in a projection of its own.

    Parsing and bounding are separate projections so that each cell is parsed
    once: a bound refers to its input several times, and inlining the parse
    into every branch would repeat the regular-expression work.
    """
    return parsed.select(
        *(
            clamp(F.col(c), *bounds[c]).alias(c) if c in bounds else F.col(c)
            for c in parsed.columns
        )
    )


HEADCOUNT_BOUNDS = {
    "headcount_actual": (0.0, None),
    "headcount_planned": (0.0, None),
    "voluntary_leavers": (0.0, None),
    "engagement_score_avg": (0.0, 100.0),
    "training_hours_avg": (0.0, None),
    "absenteeism_rate": (0.0, 1.0),
    "critical_skill_coverage_rate": (0.0, 1.0),
}
SKILL_BOUNDS = {
    "required_people_count": (0.0, None),
    "available_people_count": (0.0, None),
}
RECRUITMENT_BOUNDS = {
    "open_positions": (0.0, None),
    "time_to_fill_days": (0.0, 365.0),
    "offer_acceptance_rate": (0.0, 1.0),
}


def clean_headcount_reports(raw: DataFrame) -> DataFrame:
    """Typed headcount rows with normalised labels and bounded measures.

    Headcounts, leavers and training hours are floored at 0; engagement is
    bounded to 0-100, absenteeism and coverage to 0-1; nulls stay null. A
    non-null leavers count is then capped at the row's actual headcount (at 0
    when that headcount is unknown). Rows without a valid month or team id are
    dropped.
    """
    parsed = raw.select(
        parse_month("month").alias("month"),
        normalize_label("site").alias("site"),
        normalize_label("job_family").alias("job_family"),
        parse_team_id("team_id").alias("team_id"),
        *(parse_number(c).alias(c) for c in HEADCOUNT_BOUNDS),
        F.col("received_at"),
    ).filter(F.col("month").isNotNull() & F.col("team_id").isNotNull())
    bounded = _bounded(parsed, HEADCOUNT_BOUNDS)
    leavers = F.col("voluntary_leavers")
    return bounded.withColumn(
        "voluntary_leavers",
        F.when(
            leavers.isNotNull(),
            F.least(leavers, F.coalesce(F.col("headcount_actual"), F.lit(0.0))),
        ),
    )


def clean_skill_reports(raw: DataFrame) -> DataFrame:
    """Typed skill rows: normalised skill name (``'Nan'`` when missing), counts floored at 0."""
    parsed = raw.select(
        parse_month("month").alias("month"),
        parse_team_id("team_id").alias("team_id"),
        normalize_label("skill_name", missing=MISSING_SKILL_LABEL).alias("skill_name"),
        *(parse_number(c).alias(c) for c in SKILL_BOUNDS),
        F.col("received_at"),
    ).filter(F.col("month").isNotNull() & F.col("team_id").isNotNull())
    return _bounded(parsed, SKILL_BOUNDS)


def clean_recruitment_reports(raw: DataFrame) -> DataFrame:
    """Typed recruitment rows: openings floored at 0, days bounded 0-365, acceptance 0-1."""
    parsed = raw.select(
        parse_month("month").alias("month"),
        normalize_label("site").alias("site"),
        normalize_label("job_family").alias("job_family"),
        *(parse_number(c).alias(c) for c in RECRUITMENT_BOUNDS),
        F.col("received_at"),
    ).filter(F.col("month").isNotNull())
    return _bounded(parsed, RECRUITMENT_BOUNDS)


def clean_job_roles(raw: DataFrame) -> DataFrame:
    """Critical-role lookup: normalised job family and an integer flag.

    The flag is truncated toward zero (``'1.0'`` gives 1, ``'2'`` stays 2);
    missing or unparseable flags give 0. Repeated labels are kept.
    """
    flag = F.coalesce(parse_number("critical_role_flag"), F.lit(0.0))
    return raw.select(
        normalize_label("job_family").alias("job_family"),
        F.coalesce(flag.try_cast("int"), F.lit(0)).alias("critical_role_flag"),
    )


def label_normalization_map(
    headcount: DataFrame, skills: DataFrame, recruitment: DataFrame, roles: DataFrame
) -> DataFrame:
    """Every raw label spelling with its normalised form and row count.

    Covers the site and job family of headcount and recruitment reports, the
    skill name of skill reports and the job family of the role lookup, over all
    rows (including rows that cleaning later drops). Each table is scanned
    once: its label columns are unpivoted to (column, value) pairs and counted
    with a partial (map-side) aggregation, so a hot label does not concentrate
    raw rows in one task. Labels are normalised once per distinct spelling.
    """
    parts = []
    for table, frame, columns in (
        ("headcount_reports", headcount, ("site", "job_family")),
        ("recruitment_reports", recruitment, ("site", "job_family")),
        ("skill_reports", skills, ("skill_name",)),
        ("job_roles", roles, ("job_family",)),
    ):
        pairs = F.array(
            *(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns)
        )
        counted = (
            frame.select(F.inline(pairs))
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        missing = F.when(F.col("column_name") == "skill_name", F.lit(MISSING_SKILL_LABEL)).otherwise(
            F.lit(UNKNOWN_LABEL)
        )
        parts.append(
            counted.select(
                F.lit(table).alias("source_table"),
                "column_name",
                "raw_value",
                F.when(
                    F.col("raw_value").isNull() | F.col("raw_value").isin(*MISSING_TOKENS), missing
                )
                .otherwise(normalize_label("raw_value"))
                .alias("normalized_value"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_site_totals(headcount_raw: DataFrame) -> DataFrame:
    """Unclamped headcount and leavers per normalised site over all raw rows.

    A profiling view of the extract as received: invalid months and teams and
    repeats are included, negatives count, and unparseable values are skipped.
    A missing site is grouped under ``'Nan'``.
    """
    return headcount_raw.groupBy(
        normalize_label("site", missing=MISSING_SKILL_LABEL).alias("site")
    ).agg(
        F.coalesce(F.sum(parse_number("headcount_actual")), F.lit(0.0)).alias("headcount_actual"),
        F.coalesce(F.sum(parse_number("voluntary_leavers")), F.lit(0.0)).alias("voluntary_leavers"),
    )
