"""Dashboard figures computed from the gold table.

Every function takes gold (or a slice of it) and returns a small DataFrame.
Grouped figures are plain aggregations (partial aggregation before the
shuffle); rankings use ``orderBy().limit()``, which Spark plans as a
per-task top-k merged at the end, never a full sort.

Three attrition summaries coexist on purpose and are named apart:
``attrition_weighted`` (rates weighted by ``max(actual, 1)``),
``attrition_rate``/``attrition_mean`` (plain mean of row rates) and
``attrition``/``attrition_ratio`` (total leavers over total headcount).

Open positions summed over gold rows repeat a recruitment group once per
matching team row, as in gold itself; true totals come from the recruitment
summary (see ``openings_double_count_check``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from teamlens.operators.consolidation import skill_coverage_expr
from teamlens.operators.periods import (
    ALL_SITES,
    filter_site,
    latest_month,
    latest_period_rows,
    recent_months,
)
from teamlens.session import shared_root

NULL_MODES = ("zero", "skip")

# Headline KPIs in display order, and those for which a fall is an improvement.
HEADLINE_KPIS = (
    "headcount_actual",
    "headcount_planned",
    "headcount_gap",
    "attrition",
    "voluntary_leavers",
    "recruitment_tension",
)
LOWER_IS_BETTER = ("attrition", "voluntary_leavers", "recruitment_tension")


def _sum(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0.0)).alias(name)


def _mean(name: str, nulls: str = "skip") -> Column:
    if nulls not in NULL_MODES:
        raise ValueError(f"nulls must be one of {NULL_MODES}, got {nulls!r}")
    value = F.coalesce(F.col(name), F.lit(0.0)) if nulls == "zero" else F.col(name)
    return F.avg(value).alias(name)


def weighted_attrition() -> Column:
    """Mean row attrition weighted by ``max(headcount_actual, 1)``."""
    w = F.greatest(F.col("headcount_actual"), F.lit(1.0))
    return F.try_divide(F.sum(F.col("attrition_rate") * w), F.sum(w))


def ratio_attrition() -> Column:
    """Total leavers over total headcount, the denominator floored at 1."""
    return F.sum("voluntary_leavers") / F.greatest(
        F.coalesce(F.sum("headcount_actual"), F.lit(0.0)), F.lit(1.0)
    )


def risk_order(*ties: str) -> list[Column]:
    return [F.col("collective_risk").desc_nulls_last(), *(F.col(t).asc() for t in ties)]


def _non_empty(agg: DataFrame) -> DataFrame:
    """Drop the single row a global aggregation returns for empty input."""
    return agg.filter(F.col("_rows") > 0).drop("_rows")


def executive_snapshot(gold: DataFrame) -> DataFrame:
    """One row of latest-month totals: staffing, attrition, recruitment and risk."""
    latest = latest_period_rows(gold, ALL_SITES, "global")
    return latest.agg(
        F.max("month").alias("month_reference"),
        _sum("headcount_actual"),
        _sum("headcount_planned"),
        _sum("headcount_gap"),
        weighted_attrition().alias("attrition_weighted"),
        _sum("voluntary_leavers"),
        _sum("open_positions"),
        _mean("recruitment_tension"),
        _mean("skill_coverage"),
        _mean("collective_risk"),
    )


def site_job_snapshot(gold: DataFrame) -> DataFrame:
    """Latest-month staffing and risk per site and job family, riskiest first."""
    latest = latest_period_rows(gold, ALL_SITES, "global")
    return (
        latest.groupBy("site", "job_family")
        .agg(
            _sum("headcount_actual"),
            _sum("headcount_planned"),
            _sum("headcount_gap"),
            _mean("attrition_rate"),
            _mean("recruitment_tension"),
            _mean("skill_coverage"),
            _mean("collective_risk"),
            _sum("voluntary_leavers"),
            _sum("open_positions"),
        )
        .orderBy(*risk_order("site", "job_family"))
    )


def top_site_jobs_latest(gold: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` riskiest site and job family pairs of the latest month."""
    return site_job_snapshot(gold).limit(k)


def _headline_agg(nulls: str) -> list[Column]:
    return [
        _sum("headcount_actual"),
        _sum("headcount_planned"),
        _sum("headcount_gap"),
        _sum("voluntary_leavers"),
        ratio_attrition().alias("attrition"),
        _mean("recruitment_tension", nulls),
    ]


def headline_kpis(gold: DataFrame, site: str | None = ALL_SITES, nulls: str = "zero") -> DataFrame:
    """Headline figures of the latest month (for one site or all); no row if empty."""
    latest = latest_period_rows(gold, site, "view")
    agg = latest.agg(
        F.max("month").alias("month"),
        *_headline_agg(nulls),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _non_empty(agg).select(
        "month",
        "headcount_actual",
        "headcount_planned",
        "headcount_gap",
        "voluntary_leavers",
        "attrition",
        "recruitment_tension",
    )


def _status(current: Column, previous: Column, kpi: Column) -> tuple[Column, Column]:
    neutral = current.isNull() | previous.isNull() | (previous == 0)
    delta = F.when(~neutral, current - previous)
    improving = F.when(kpi.isin(*LOWER_IS_BETTER), delta < 0).otherwise(delta >= 0)
    status = (
        F.when(neutral, F.lit("neutral"))
        .when(improving, F.lit("positive"))
        .otherwise(F.lit("negative"))
    )
    return delta, status


def _kpi_long(monthly: DataFrame, by: list[str]) -> DataFrame:
    """Unpivot per-month headline KPIs to one row per KPI."""
    return monthly.unpivot(
        [*by, "month", "period"], list(HEADLINE_KPIS), "kpi", "value"
    )


def _deltas(long: DataFrame, by: list[str]) -> DataFrame:
    paired = long.groupBy(*by, "kpi").agg(
        F.max(F.when(F.col("period") == 1, F.col("month"))).alias("month"),
        F.max(F.when(F.col("period") == 1, F.col("value"))).alias("current"),
        F.coalesce(F.max(F.when(F.col("period") == 2, F.col("value"))), F.lit(0.0)).alias(
            "previous"
        ),
        F.max(F.when(F.col("period") == 1, F.lit(1))).alias("_has_current"),
    )
    paired = paired.filter(F.col("_has_current") == 1)
    delta, status = _status(F.col("current"), F.col("previous"), F.col("kpi"))
    return paired.select(
        *by, "kpi", "month", "current", "previous", delta.alias("delta"), status.alias("status")
    )


def kpi_period_deltas(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Latest versus previous month for the six headline KPIs, labelled by direction.

    A change is ``neutral`` when the previous value is 0 or absent; otherwise
    ``positive`` if it rises, inverted where lower is better (attrition,
    leavers, tension), so an unchanged attrition is ``negative``.
    """
    view = filter_site(gold, site)
    months = recent_months(view)
    latest = F.try_element_at(months, F.lit(1))
    two = view.filter(F.array_contains(months, F.col("month")))
    monthly = two.groupBy("month").agg(*_headline_agg("zero")).withColumn(
        "period", F.when(F.col("month") == latest, F.lit(1)).otherwise(F.lit(2))
    )
    return _deltas(_kpi_long(monthly, []), [])


def site_kpi_deltas(gold: DataFrame) -> DataFrame:
    """Period deltas of the headline KPIs for every site, each at its own latest month.

    Gold is aggregated once per (site, month); a window over each site's
    monthly rows (at most one per month) ranks its latest and previous months.
    """
    monthly = gold.groupBy("site", "month").agg(*_headline_agg("zero"))
    ranked = monthly.withColumn(
        "period", F.row_number().over(Window.partitionBy("site").orderBy(F.col("month").desc()))
    ).filter(F.col("period") <= 2)
    return _deltas(_kpi_long(ranked, ["site"]), ["site"])


def scope_kpis(gold: DataFrame, site: str | None = ALL_SITES, nulls: str = "zero") -> DataFrame:
    """Distinct teams and sites of the latest month with mean risk, coverage and absenteeism."""
    latest = latest_period_rows(gold, site, "view")
    agg = latest.agg(
        F.max("month").alias("month"),
        F.count_distinct("team_id").alias("teams"),
        F.count_distinct("site").alias("sites"),
        _mean("collective_risk", nulls),
        _mean("skill_coverage", nulls),
        _mean("absenteeism_rate", nulls),
        F.count(F.lit(1)).alias("_rows"),
    )
    return _non_empty(agg)


def approx_scope_counts(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct teams and sites per month.

    Constant memory per group whatever the number of teams, for monitoring
    at a scale where exact distinct counts are too costly.
    """
    return gold.groupBy("month").agg(
        F.approx_count_distinct("team_id", rsd).cast("double").alias("approx_teams"),
        F.approx_count_distinct("site", rsd).cast("double").alias("approx_sites"),
    )


def monthly_trend(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Monthly totals of headcount, leavers, openings and gap, oldest first."""
    view = filter_site(gold, site)
    return (
        view.groupBy("month")
        .agg(
            _sum("headcount_actual"),
            _sum("headcount_planned"),
            _sum("voluntary_leavers"),
            _sum("open_positions"),
        )
        .withColumn("headcount_gap", F.col("headcount_actual") - F.col("headcount_planned"))
        .orderBy("month")
    )


def last_periods_trend(gold: DataFrame, site: str | None = ALL_SITES, n: int = 12) -> DataFrame:
    """The ``n`` latest months present in the monthly trend, oldest first."""
    return monthly_trend(gold, site).orderBy(F.col("month").desc()).limit(n).orderBy("month")


def job_family_monthly_trend(gold: DataFrame) -> DataFrame:
    """Monthly headcount, leavers, gap, attrition ratio and team count per job family."""
    return gold.groupBy("month", "job_family").agg(
        _sum("headcount_actual"),
        _sum("headcount_planned"),
        _sum("voluntary_leavers"),
        (F.sum("headcount_actual") - F.sum("headcount_planned")).alias("headcount_gap"),
        ratio_attrition().alias("attrition"),
        F.count_distinct("team_id").alias("teams"),
    )


def site_month_risk(gold: DataFrame) -> DataFrame:
    """Monthly mean risk and tension, total gap and row count per site."""
    return gold.groupBy("site", "month").agg(
        _mean("collective_risk"),
        _mean("recruitment_tension"),
        _sum("headcount_gap"),
        F.count(F.lit(1)).alias("rows"),
    )


def attrition_measures_by_month(gold: DataFrame) -> DataFrame:
    """The weighted, plain-mean and ratio attrition summaries side by side per month."""
    return gold.groupBy("month").agg(
        weighted_attrition().alias("attrition_weighted"),
        F.avg("attrition_rate").alias("attrition_mean"),
        ratio_attrition().alias("attrition_ratio"),
    )


def tension_by_site(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Mean recruitment tension per site in the latest month, lowest first."""
    latest = latest_period_rows(gold, site, "view")
    return (
        latest.groupBy("site")
        .agg(_mean("recruitment_tension"))
        .orderBy(F.col("recruitment_tension").asc_nulls_last(), "site")
    )


def gap_by_site(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Total headcount gap per site in the latest month, most understaffed first."""
    latest = latest_period_rows(gold, site, "view")
    return latest.groupBy("site").agg(_sum("headcount_gap")).orderBy("headcount_gap", "site")


def coverage_by_job_family(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Mean critical-skill coverage per job family in the latest month, lowest first."""
    latest = latest_period_rows(gold, site, "view")
    return (
        latest.groupBy("job_family")
        .agg(_mean("skill_coverage"))
        .orderBy(F.col("skill_coverage").asc_nulls_last(), "job_family")
    )


def skill_share_by_job_family(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Skilled people available per job family in the latest month and each family's share.

    The total is a scalar subquery over the grouped rows, so no window pulls
    the groups into a single partition.
    """
    latest = latest_period_rows(gold, site, "view")
    grouped = latest.groupBy("job_family").agg(_sum("skills_available"))
    total = grouped.select(F.sum("skills_available")).scalar()
    return grouped.withColumn(
        "share", F.try_divide(F.col("skills_available"), F.nullif(total, F.lit(0.0)))
    )


def critical_role_summary(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Latest-month staffing, attrition and risk split by the critical-role flag."""
    latest = latest_period_rows(gold, site, "view")
    return latest.groupBy("critical_role_flag").agg(
        _sum("headcount_actual"),
        _sum("headcount_planned"),
        _sum("headcount_gap"),
        _sum("voluntary_leavers"),
        ratio_attrition().alias("attrition"),
        _mean("collective_risk"),
        F.count_distinct("team_id").alias("teams"),
    )


def team_profiles(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """One row per latest-month gold row: headcount, tension and attrition, for plotting teams."""
    latest = latest_period_rows(gold, site, "view")
    return latest.select(
        "site", "team_id", "job_family", "headcount_actual", "recruitment_tension", "attrition_rate"
    ).orderBy("site", "job_family", "team_id")


def rank_within_groups(
    df: DataFrame, group: str, value: str, rank_name: str, partitions: int | None = None
) -> DataFrame:
    """Competition rank of ``value`` (descending, nulls last) within each ``group``.

    Distributed even when one group holds most rows: rows are range-partitioned
    on (group, value), so a large group spans many partitions and equal
    (group, value) keys never straddle two. Each row is ranked inside its own
    range partition, and the rows of the same group in earlier partitions are
    added as an offset taken from a small table of per-partition counts (one
    row per group and partition). The result equals ``rank()`` over the whole
    group. Adds ``rank_name`` and ``<group>_size`` (rows in the group). The
    range-partitioned rows are checkpointed (eagerly) to the shared checkpoint
    folder, which is small here: one row per group member.
    """
    spark = df.sparkSession
    shared_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc_nulls_last()
    # Checkpointed so both branches below read the very same partitions: range
    # bounds come from a sample, and a recomputation must not move rows.
    ranged = (
        df.repartitionByRange(parts, F.col(group), order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy("_part", group).orderBy(order))
    )
    counts = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        group,
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias(f"{group}_size"),
    )
    return local.join(offsets, [group, "_part"], "inner").select(
        *df.columns,
        (F.col("_local_rank") + F.col("_offset")).cast("int").alias(rank_name),
        F.col(f"{group}_size"),
    )


def team_risk_rank_within_site(gold: DataFrame) -> DataFrame:
    """Teams ranked within their site by mean latest-month risk (nulls rank last, tied).

    Ranks are computed over one row per (site, team) with a distributed rank
    (``rank_within_groups``), so a site holding most teams is still ranked by
    many tasks.
    """
    latest = latest_period_rows(gold, ALL_SITES, "global")
    per_team = latest.groupBy("site", "team_id").agg(_mean("collective_risk"))
    ranked = rank_within_groups(per_team, "site", "collective_risk", "risk_rank")
    return ranked.select(
        "site",
        "team_id",
        "collective_risk",
        "risk_rank",
        F.col("site_size").alias("teams_in_site"),
    )


def site_job_history(gold: DataFrame) -> DataFrame:
    """Staffing and risk per site and job family over all months, riskiest first."""
    return (
        gold.groupBy("site", "job_family")
        .agg(
            _sum("headcount_actual"),
            _sum("headcount_planned"),
            _sum("voluntary_leavers"),
            _mean("recruitment_tension"),
            _mean("skill_coverage"),
            _mean("collective_risk"),
        )
        .withColumn("headcount_gap", F.col("headcount_actual") - F.col("headcount_planned"))
        .orderBy(*risk_order("site", "job_family"))
    )


def top_site_jobs_history(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest site and job family pairs over all months."""
    return site_job_history(gold).limit(k)


def top_teams_by_attrition(gold: DataFrame, site: str | None = ALL_SITES, k: int = 5) -> DataFrame:
    """Teams with the highest mean latest-month attrition (ties by team id)."""
    latest = latest_period_rows(gold, site, "view")
    return (
        latest.groupBy("team_id")
        .agg(_mean("attrition_rate"))
        .orderBy(F.col("attrition_rate").desc_nulls_last(), "team_id")
        .limit(k)
    )


def top_teams_by_risk(gold: DataFrame, site: str | None = ALL_SITES, k: int = 12) -> DataFrame:
    """Teams with the highest mean latest-month collective risk (nulls last, ties by team id)."""
    latest = latest_period_rows(gold, site, "view")
    return (
        latest.groupBy("team_id")
        .agg(_mean("collective_risk"))
        .orderBy(*risk_order("team_id"))
        .limit(k)
    )


def top_risk_rows(gold: DataFrame, site: str | None = ALL_SITES, k: int = 12) -> DataFrame:
    """The ``k`` latest-month gold rows with the highest risk; a team may repeat."""
    latest = latest_period_rows(gold, site, "view")
    return latest.orderBy(*risk_order("site", "job_family", "team_id")).limit(k)


def site_values(gold: DataFrame) -> DataFrame:
    """Distinct non-null sites of gold in code-point order, as offered by a site filter."""
    return dimension_values(gold, "site")


def skill_deficit_by_skill(clean_skills: DataFrame, gold: DataFrame) -> DataFrame:
    """Supply and demand per skill across all teams in gold's latest month."""
    req = F.col("required_people_count")
    avail = F.col("available_people_count")
    rows = clean_skills.filter(F.col("month") == latest_month(gold))
    agg = rows.groupBy("skill_name").agg(
        F.coalesce(F.sum(req), F.lit(0.0)).alias("required"),
        F.coalesce(F.sum(avail), F.lit(0.0)).alias("available"),
        F.count_if(avail < req).alias("under_covered_rows"),
        F.count_distinct("team_id").alias("teams"),
    )
    return agg.withColumn(
        "coverage", skill_coverage_expr(F.col("available"), F.col("required"))
    )


def _calendar_month() -> Column:
    """First day of the row's month: mid-month report dates count to their month."""
    return F.trunc("month", "month").alias("month")


def site_understaffing_trend(gold: DataFrame, window: int = 3) -> DataFrame:
    """Per site and month, the headcount gap as a share of plan and its rolling mean.

    ``gap_share`` is (actual - planned) / planned over the site's teams, null
    when nothing is planned; ``rolling_gap_share`` averages it over the site's
    last ``window`` months present. The window runs over one row per site and
    month, never over report rows.
    """
    monthly = gold.groupBy("site", _calendar_month()).agg(
        _sum("headcount_actual"), _sum("headcount_planned")
    )
    share = F.try_divide(
        F.col("headcount_actual") - F.col("headcount_planned"),
        F.nullif(F.col("headcount_planned"), F.lit(0.0)),
    )
    recent = Window.partitionBy("site").orderBy("month").rowsBetween(-(window - 1), 0)
    return monthly.select(
        "site",
        "month",
        "headcount_actual",
        "headcount_planned",
        (F.col("headcount_actual") - F.col("headcount_planned")).alias("headcount_gap"),
        share.alias("gap_share"),
    ).withColumn("rolling_gap_share", F.avg("gap_share").over(recent))


def team_attrition_streaks(gold: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Longest run of consecutive calendar months with high attrition, per site and team.

    A team-month is high when the team's mean attrition rate in that site and
    calendar month exceeds ``threshold``. Consecutive high months form a run
    (gaps-and-islands: calendar month index minus row number is constant
    within a run). The longest run is reported, the latest one on ties, with
    the number of high and reported months. Windows run per (site, team) over
    at most one row per calendar month.
    """
    index = (F.year("month") * 12 + F.month("month")).alias("month_index")
    per_month = gold.groupBy("site", "team_id", index).agg(
        F.avg("attrition_rate").alias("attrition_rate")
    )
    high = per_month.filter(F.col("attrition_rate") > threshold)
    order = Window.partitionBy("site", "team_id").orderBy("month_index")
    islands = high.withColumn(
        "_island", F.col("month_index") - F.row_number().over(order)
    ).groupBy("site", "team_id", "_island").agg(
        F.min("month_index").alias("_start"),
        F.max("month_index").alias("_end"),
        F.count(F.lit(1)).alias("_length"),
    )
    longest = islands.groupBy("site", "team_id").agg(
        F.max_by(
            F.struct("_length", "_start", "_end"), F.struct("_length", "_start")
        ).alias("_run"),
        F.sum("_length").alias("months_above"),
    )
    reported = per_month.groupBy("site", "team_id").agg(
        F.count(F.lit(1)).alias("months_reported")
    )

    def _as_month(c: Column) -> Column:
        return F.make_date(F.floor((c - 1) / 12).cast("int"), ((c - 1) % 12 + 1).cast("int"), F.lit(1))

    return longest.join(reported, ["site", "team_id"], "inner").select(
        "site",
        "team_id",
        F.col("_run._length").cast("bigint").alias("longest_streak_months"),
        _as_month(F.col("_run._start")).alias("streak_start"),
        _as_month(F.col("_run._end")).alias("streak_end"),
        F.col("months_above").cast("bigint"),
        F.col("months_reported").cast("bigint"),
    )


def dimension_values(gold: DataFrame, column: str = "site") -> DataFrame:
    """Distinct non-null values of one dimension column, in code-point order."""
    return gold.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column)


def preview(df: DataFrame, rows: int = 5, columns: int | None = None, order: list[str] | None = None) -> DataFrame:
    """The first ``rows`` rows (in ``order`` when given), optionally only the first ``columns`` columns."""
    picked = df.columns[:columns] if columns else df.columns
    ordered = df.orderBy(*order) if order else df
    return ordered.select(*picked).limit(rows)


def recruitment_lead_time(recruitment: DataFrame) -> DataFrame:
    """Per site and job family over all months: true openings, days to fill and acceptance.

    Reads the recruitment consolidation (one row per month, site and job
    family), so openings are true totals rather than repeated per team. Days
    and acceptance are means of the monthly means, skipping months without a
    value; ``months_reported`` counts the months present.
    """
    return recruitment.groupBy("site", "job_family").agg(
        _sum("open_positions"),
        F.avg("time_to_fill_days").alias("time_to_fill_days"),
        F.avg("offer_acceptance_rate").alias("offer_acceptance_rate"),
        F.count_distinct(_calendar_month()).alias("months_reported"),
    )


def team_skill_coverage_change(skill_summary: DataFrame) -> DataFrame:
    """Per team and month with a skill report: coverage, the previous report's coverage and the change.

    The previous report is the team's latest earlier month present (not
    necessarily the calendar month before). The window runs per team over
    one row per reported month.
    """
    by_team = Window.partitionBy("team_id").orderBy("month")
    monthly = skill_summary.groupBy("team_id", _calendar_month()).agg(
        F.sum("skills_required").alias("skills_required"), F.sum("skills_available").alias("skills_available")
    )
    coverage = skill_coverage_expr(F.col("skills_available"), F.col("skills_required"))
    return monthly.withColumn("skill_coverage", coverage).select(
        "team_id",
        "month",
        "skills_required",
        "skills_available",
        "skill_coverage",
        F.lag("month").over(by_team).alias("previous_month"),
        F.lag("skill_coverage").over(by_team).alias("previous_coverage"),
    ).withColumn("coverage_change", F.col("skill_coverage") - F.col("previous_coverage"))
