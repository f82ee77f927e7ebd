"""Keep the gold table current while report rows stream in.

The three report feeds are read as file streams from a landing folder (each
new file is a new arrival; files are taken in arrival order). Each feed is
cleaned with the batch cleaners, tagged with its source and unioned, and one
stateful aggregation consolidates them by source and grain: the state store
holds the running team-month, skill and recruitment consolidations, so every
report row is counted exactly once, repeats in the source count as often as
they occur, and a replay after a restart is not counted twice. No watermark
is set: a late row for an old month updates that month whatever its delay.

A micro-batch emits the groups that it changed. They are merged into a stored
table of consolidated groups, and gold is rebuilt for the months they touch. The
imputation medians are global: only if one of them moved are the other months
rebuilt too, and even then months whose rows stay the same keep their files.
Readers always see a complete gold.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from teamlens.operators.cleaning import (
    clean_headcount_reports,
    clean_job_roles,
    clean_recruitment_reports,
    clean_skill_reports,
)
from teamlens.operators.consolidation import (
    RECRUITMENT_GRAIN,
    SKILL_GRAIN,
    WORKFORCE_GRAIN,
    finish_skill_summary,
    recruitment_aggregates,
    skill_aggregates,
    workforce_aggregates,
)
from teamlens.operators.gold import GOLD_COLUMNS, build_gold, imputation_medians
from teamlens.session import STATE_PARTITIONS, start_with_state_partitions
from teamlens.sources.month_table import merge_months, read_months
from teamlens.sources.published import has_commit, publish, read_published
from teamlens.sources.raw import (
    HEADCOUNT,
    RAW_SCHEMAS,
    RECRUITMENT,
    ROLES,
    SKILLS,
    read_raw,
)

_GRAIN = ("month", "site", "job_family", "team_id")
_MEASURES = {
    "headcount_actual": "double",
    "headcount_planned": "double",
    "voluntary_leavers": "double",
    "engagement_score_avg": "double",
    "training_hours_avg": "double",
    "absenteeism_rate": "double",
    "critical_skill_coverage_rate": "double",
    "skill_name": "string",
    "required_people_count": "double",
    "available_people_count": "double",
    "open_positions": "double",
    "time_to_fill_days": "double",
    "offer_acceptance_rate": "double",
}
MEDIANS_SCHEMA = "median_time_to_fill_days double, median_offer_acceptance_rate double"
_GRAIN_TYPES = {"month": "date", "site": "string", "job_family": "string", "team_id": "bigint"}


def read_report_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one report feed: files or folders named ``<table>*.parquet`` in ``landing_dir``.

    Raises if the feed has no file yet.
    """
    feed = f"{landing_dir.rstrip('/')}/{table}*.parquet"
    spark.read.schema(RAW_SCHEMAS[table]).parquet(feed)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed)


def _tagged(clean: DataFrame, source: str) -> DataFrame:
    """Project clean rows of one feed onto the common union layout."""
    present = set(clean.columns)
    cols = [F.lit(source).alias("source")]
    for name, dtype in {**_GRAIN_TYPES, **_MEASURES}.items():
        cols.append(F.col(name) if name in present else F.lit(None).cast(dtype).alias(name))
    return clean.select(*cols)


def consolidated(headcount: DataFrame, skills: DataFrame, recruitment: DataFrame) -> DataFrame:
    """Consolidation of raw rows of the three feeds, streaming or not: one row per source and grain."""
    rows = (
        _tagged(clean_headcount_reports(headcount), "workforce")
        .unionByName(_tagged(clean_skill_reports(skills), "skills"))
        .unionByName(_tagged(clean_recruitment_reports(recruitment), "recruitment"))
    )
    return rows.groupBy("source", *_GRAIN).agg(
        *workforce_aggregates(), *skill_aggregates(), *recruitment_aggregates()
    )


def _team_months(state: DataFrame) -> DataFrame:
    return state.filter(F.col("source") == "workforce")


def _recruitment(state: DataFrame) -> DataFrame:
    return state.filter(F.col("source") == "recruitment").select(
        *RECRUITMENT_GRAIN, "open_positions", "time_to_fill_days", "offer_acceptance_rate"
    )


def gold_from_state(state: DataFrame, roles: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Gold rebuilt from consolidated groups; ``medians`` are taken from these groups if not given."""
    src = F.col("source")
    team_month = _team_months(state).select(
        *WORKFORCE_GRAIN,
        "headcount_actual",
        "headcount_planned",
        "voluntary_leavers",
        "engagement_score_avg",
        "training_hours_avg",
        "absenteeism_rate",
        "workforce_skill_coverage",
    )
    skills = finish_skill_summary(
        state.filter(src == "skills").select(
            *SKILL_GRAIN,
            "skills_required",
            "skills_available",
            "critical_skill_names",
            "skills_under_covered",
        )
    )
    return build_gold(team_month, skills, _recruitment(state), roles, medians).select(*GOLD_COLUMNS)


def merge_groups(state: DataFrame, roles: DataFrame, gold_dir: str, run_id: str) -> list:
    """Merge changed groups into the stored ones and bring gold up to date; return the gold months written.

    ``state`` holds the complete figures of each changed group, so merging it again after a
    stop changes nothing. The medians are recorded last: a run that stopped before finds
    the old ones and compares with them again.
    """
    spark = state.sparkSession
    # Months are bounded by the calendar.
    months = sorted(row["month"] for row in state.select("month").distinct().collect())
    if not months:
        return []
    groups_dir, medians_dir = f"{gold_dir}/groups", f"{gold_dir}/medians"
    stored = read_months(spark, groups_dir, state.schema).filter(F.col("month").isin(months)).alias("stored")
    same = F.lit(True)
    for c in ("source", *_GRAIN):
        same &= F.col(f"stored.{c}").eqNullSafe(F.col(f"changed.{c}"))
    kept = stored.join(state.select("source", *_GRAIN).alias("changed"), same, "left_anti")
    merge_months(kept.unionByName(state), groups_dir, run_id, months)

    groups = read_months(spark, groups_dir, state.schema)
    now = imputation_medians(_team_months(groups), _recruitment(groups)).collect()
    medians = spark.createDataFrame(now, MEDIANS_SCHEMA)
    before = read_published(spark, medians_dir, medians.schema).collect() if has_commit(spark, medians_dir) else None
    if now == before:
        groups = groups.filter(F.col("month").isin(months))
    else:
        months = None
    written = merge_months(gold_from_state(groups, roles, medians), f"{gold_dir}/gold", run_id, months)
    if now != before:
        publish(medians, medians_dir, run_id)
    return written


def start_gold_stream(
    spark: SparkSession,
    landing_dir: str,
    roles_dir: str,
    gold_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start the gold maintenance stream; returns the running query.

    ``checkpoint_dir`` holds the stream offsets and consolidation state; a
    restart with the same folder resumes without losing or double-counting
    rows. The role lookup is read as a static table from ``roles_dir``.
    ``state_partitions`` sets how the
    consolidation state is split; it is fixed when the checkpoint is created.
    """
    roles = clean_job_roles(read_raw(spark, roles_dir, ROLES))

    def publish_batch(state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        try:
            run = f"{batch_id:012d}-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%fZ')}"
            merge_groups(state, roles, gold_dir, run)
        finally:
            state.unpersist()

    writer = (
        consolidated(*(read_report_stream(spark, landing_dir, table, max_files_per_trigger) for table in (HEADCOUNT, SKILLS, RECRUITMENT)))
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return start_with_state_partitions(spark, state_partitions, writer.start)


def read_stream_gold(spark: SparkSession, gold_dir: str, schema) -> DataFrame:
    """The latest gold version merged by the stream."""
    return read_months(spark, f"{gold_dir}/gold", schema).select(*GOLD_COLUMNS)
