"""Staffing analyses on the team-month and skill consolidations, for planners and wide release.

All functions take consolidated or cleaned rows and aggregate before they window or
join, so a site or team that holds a large share of the raw rows weighs no more than
its distinct months and teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.functions import MISSING_SKILL_LABEL
from teamlens.operators.periods import latest_month

MIN_PEOPLE = 5
# The choice of every quarter, or of all members of a scope.
ALL = "Tous"


def site_headcount_forecast(team_month: DataFrame) -> DataFrame:
    """Each site's headcount in the coming month, from a least-squares line through its monthly totals.

    Dates count for their calendar month. Absent months are skipped, and every present
    month weighs the same. A site with one month keeps that month's total; no forecast
    is below 0.
    """
    month = F.trunc("month", "month").alias("month")
    totals = team_month.groupBy("site", month).agg(F.sum("headcount_actual").alias("headcount"))
    number = F.year("month") * 12 + F.month("month")
    coming = F.add_months(latest_month(totals), 1)
    sites = totals.groupBy("site").agg(
        F.regr_slope("headcount", number).alias("slope"),
        F.avg("headcount").alias("mean_headcount"),
        F.avg(number).alias("mean_number"),
        F.count(F.lit(1)).alias("months_used"),
        F.max("month").alias("last_month"),
        F.max_by("headcount", "month").alias("last_headcount"),
    ).withColumn("forecast_month", coming)
    ahead = F.year("forecast_month") * 12 + F.month("forecast_month") - F.col("mean_number")
    forecast = F.col("mean_headcount") + F.coalesce(F.col("slope"), F.lit(0.0)) * ahead
    return sites.select(
        "site", "forecast_month", F.greatest(forecast, F.lit(0.0)).alias("forecast_headcount"),
        "months_used", "last_month", "last_headcount",
    )


def small_group_masked_release(team_month: DataFrame, min_people: float = MIN_PEOPLE) -> DataFrame:
    """Monthly staffing and attrition per site and job family, without figures that could expose individuals.

    Groups of fewer than ``min_people`` are masked. If a month and site would have exactly
    one masked group, the smallest other one is masked too: otherwise the site's total
    would give the hidden figure away.
    """
    groups = team_month.groupBy("month", "site", "job_family").agg(
        F.sum("headcount_actual").alias("headcount_actual"), F.sum("voluntary_leavers").alias("voluntary_leavers")
    )
    small = F.col("headcount_actual") < F.lit(float(min_people))
    # The windows hold one row per job family of a site.
    site = Window.partitionBy("month", "site")
    ranked = groups.withColumns({
        "small_groups": F.count_if(small).over(site),
        "size_rank": F.row_number().over(site.orderBy(small, "headcount_actual", "job_family")),
    })
    masked = small | ((F.col("small_groups") == 1) & (F.col("size_rank") == 1))
    attrition = F.when(F.col("headcount_actual") > 0, F.col("voluntary_leavers") / F.col("headcount_actual")).otherwise(0.0)
    shown = ranked.withColumn("masked", masked).withColumn("attrition", attrition)
    measures = ("headcount_actual", "voluntary_leavers", "attrition")
    return shown.select(
        "month", "site", "job_family", *(F.when(~F.col("masked"), F.col(c)).alias(c) for c in measures), "masked"
    )


def team_assignment_conflicts(team_month: DataFrame) -> DataFrame:
    """Team-months reported under another site or job family than the team's usual pair.

    The usual pair holds most of the team's consolidated rows; ties go to the first by
    site, then job family. ``also_at_home`` tells teams reported in two places from teams
    that moved or were mislabelled.
    """
    pair = ("site", "job_family")
    counts = team_month.groupBy("team_id", *pair).agg(F.count(F.lit(1)).alias("rows"))
    homes = counts.groupBy("team_id").agg(
        F.min_by(F.struct(*pair), F.struct((-F.col("rows")).alias("rows"), *pair)).alias("home")
    )
    rows = team_month.select("month", "team_id", *pair, "headcount_actual").join(homes, "team_id")
    at_home = (F.col("site") == F.col("home.site")) & (F.col("job_family") == F.col("home.job_family"))
    # A team's month holds one row for each pair under which it was reported.
    same_month = Window.partitionBy("month", "team_id")
    return rows.withColumns({"at_home": at_home, "also_at_home": F.max(at_home).over(same_month)}).filter(~F.col("at_home")).select(
        "month", "team_id", *pair, "headcount_actual",
        F.col("home.site").alias("home_site"), F.col("home.job_family").alias("home_job_family"), "also_at_home",
    )


def skill_cover_within_site(team_month: DataFrame, clean_skills: DataFrame) -> DataFrame:
    """Per site and skill in the latest month, the shortage that other teams of the site could cover.

    A team belongs to the site where most of its people are that month. Rows without a
    skill name and teams without headcount rows are left out.
    """
    latest = latest_month(team_month)
    at_site = team_month.filter(F.col("month") == latest).groupBy("team_id", "site").agg(F.sum("headcount_actual").alias("people"))
    homes = at_site.groupBy("team_id").agg(F.min_by("site", F.struct((-F.col("people")).alias("people"), "site")).alias("site"))
    needs = (
        clean_skills.filter((F.col("month") == latest) & ~F.col("skill_name").isin(MISSING_SKILL_LABEL, ""))
        .groupBy("team_id", "skill_name")
        .agg(*(F.coalesce(F.sum(f"{c}_people_count"), F.lit(0.0)).alias(c) for c in ("required", "available")))
    )
    short = F.col("required") - F.col("available")
    sites = needs.join(homes, "team_id").groupBy("site", "skill_name").agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum(F.greatest(short, F.lit(0.0))).alias("shortage"),
        F.sum(F.greatest(-short, F.lit(0.0))).alias("surplus"),
    )
    coverable = F.least("shortage", "surplus")
    return sites.withColumns({"coverable": coverable, "missing_people": F.col("shortage") - coverable})


def site_attrition_structure_effect(team_month: DataFrame) -> DataFrame:
    """Split each site's yearly attrition into the overall rate, the effect of its job families, and its own.

    ``expected_attrition`` is the site's rate if each of its families left at that
    family's rate over all sites. The three parts add up to ``attrition``. Sites without people
    in a year have no row.
    """
    year = F.year("month").alias("year")
    cells = team_month.groupBy(year, "site", "job_family").agg(
        F.sum("headcount_actual").alias("people"), F.sum("voluntary_leavers").alias("leavers")
    )

    def rate(leavers: str, people: str):
        return F.when(F.col(people) > 0, F.col(leavers) / F.col(people)).otherwise(0.0)

    families = cells.groupBy("year", "job_family").agg(F.sum("people").alias("all_people"), F.sum("leavers").alias("all_leavers"))
    years = cells.groupBy("year").agg(F.sum("people").alias("year_people"), F.sum("leavers").alias("year_leavers"))
    sites = cells.join(families, ["year", "job_family"]).groupBy("year", "site").agg(
        F.sum("people").alias("people"), F.sum("leavers").alias("leavers"),
        F.sum(F.col("people") * rate("all_leavers", "all_people")).alias("expected"),
    )
    found = sites.filter("people > 0").join(years, "year").withColumns({
        "attrition": rate("leavers", "people"), "overall_attrition": rate("year_leavers", "year_people"),
        "expected_attrition": rate("expected", "people"),
    })
    return found.select(
        "year", "site", "attrition", "overall_attrition", "expected_attrition",
        (F.col("expected_attrition") - F.col("overall_attrition")).alias("structure_effect"),
        (F.col("attrition") - F.col("expected_attrition")).alias("own_effect"),
    )


def missing_team_reports(team_month: DataFrame) -> DataFrame:
    """Runs of calendar months in which a known team sent no headcount report, up to the latest month of all.

    ``last_site`` and ``last_headcount`` come from the month just before the run.
    """
    month = F.trunc("month", "month").alias("month")
    by_site = team_month.groupBy("team_id", month, "site").agg(F.sum("headcount_actual").alias("people"))
    reported = by_site.groupBy("team_id", "month").agg(
        F.min_by("site", F.struct((-F.col("people")).alias("people"), "site")).alias("last_site"),
        F.sum("people").alias("last_headcount"),
    )
    latest = latest_month(reported)
    # A team has one row for each month at most.
    following = F.lead("month").over(Window.partitionBy("team_id").orderBy("month"))
    gaps = reported.withColumns({"next_month": following, "latest": latest}).select(
        "*", F.add_months("month", 1).alias("first_missing_month"),
        F.coalesce(F.add_months("next_month", -1), "latest").alias("last_missing_month"),
    ).filter("first_missing_month <= last_missing_month")
    return gaps.select(
        "team_id", "first_missing_month", "last_missing_month",
        (F.months_between("last_missing_month", "first_missing_month") + 1).cast("bigint").alias("months_missing"),
        "last_site", "last_headcount", F.col("next_month").isNull().alias("still_missing"),
    )


def hiring_plan(team_month: DataFrame, recruitment: DataFrame, medians: DataFrame) -> DataFrame:
    """Positions that each site and job family must still open to reach planned headcount.

    People who will leave before the positions are filled are added: the group's mean monthly
    leavers of the last twelve calendar months over its mean days to fill, or the
    overall median if it reported none.
    """
    month = F.trunc("month", "month").alias("month")
    group = ("site", "job_family")
    staff = team_month.groupBy(*group, month).agg(
        *(F.sum(c).alias(c) for c in ("headcount_actual", "headcount_planned", "voluntary_leavers"))
    )
    latest = latest_month(staff)
    in_year = (F.col("month") <= latest) & (F.col("month") > F.add_months(latest, -12))
    now = F.col("month") == latest
    yearly = staff.filter(in_year).groupBy(*group).agg(
        F.max(now).alias("present"),
        F.sum(F.when(now, F.col("headcount_actual"))).alias("headcount_actual"),
        F.sum(F.when(now, F.col("headcount_planned"))).alias("headcount_planned"),
        F.avg("voluntary_leavers").alias("monthly_leavers"),
    ).filter("present")
    hiring = recruitment.withColumn("month", month).filter(in_year).groupBy(*group).agg(
        F.sum(F.when(now, F.col("open_positions"))).alias("open_positions"), F.avg("time_to_fill_days").alias("time_to_fill_days")
    )
    median = medians.select("median_time_to_fill_days").scalar()
    joined = yearly.join(hiring, list(group), "left").select(
        *group, "headcount_actual", "headcount_planned", F.coalesce("open_positions", F.lit(0.0)).alias("open_positions"),
        "monthly_leavers", F.coalesce("time_to_fill_days", median).alias("time_to_fill_days"),
    ).withColumn("expected_leavers", F.col("monthly_leavers") * 12 * F.col("time_to_fill_days") / 365)
    needed = F.col("headcount_planned") - F.col("headcount_actual") + F.col("expected_leavers") - F.col("open_positions")
    # greatest() would turn an unknown need into 0.
    return joined.withColumn("positions_to_open", F.when(needed < 0, 0.0).otherwise(needed))


def quarterly_scope_report(gold: DataFrame) -> DataFrame:
    """Staffing, attrition and risk for every choice of a quarter and a scope, all together included.

    Headcounts are those of the quarter's last month in gold, 0 for a member absent there.
    Leavers add up over the quarter, and attrition is a monthly rate.
    """
    scopes = {ALL: F.lit(ALL), "Sites": F.col("site"), "Métiers": F.col("job_family"), "Équipes": F.col("team_id").cast("string")}
    sums = ("headcount_actual", "headcount_planned", "voluntary_leavers")
    means = ("recruitment_tension", "skill_coverage", "collective_risk")
    # Each gold row counts once in each scope; partial sums keep the copies small.
    members = F.explode(F.array(*(F.struct(F.lit(s).alias("scope"), m.alias("member")) for s, m in scopes.items())))
    monthly = gold.select(F.trunc("month", "month").alias("month"), members.alias("of"), *sums, *means).groupBy(
        "month", "of.scope", "of.member"
    ).agg(
        *(F.sum(c).alias(c) for c in sums), *(F.sum(c).alias(c) for c in means), *(F.count(c).alias(f"{c}_rows") for c in means)
    )
    quarter = F.concat(F.lit("T"), F.quarter("month"), F.lit(" "), F.year("month"))
    dated = monthly.withColumn("quarter", F.explode(F.array(quarter, F.lit(ALL))))
    last = dated.groupBy("quarter").agg(F.max("month").alias("last_month"))
    at_end = F.col("month") == F.col("last_month")
    report = dated.join(last, "quarter").groupBy("quarter", "scope", "member").agg(
        *(F.coalesce(F.sum(F.when(at_end, F.col(c))), F.lit(0.0)).alias(c) for c in sums[:2]),
        F.sum("voluntary_leavers").alias("voluntary_leavers"),
        (F.sum("voluntary_leavers") / F.greatest(F.sum("headcount_actual"), F.lit(1.0))).alias("attrition"),
        *(F.try_divide(F.sum(c), F.sum(f"{c}_rows")).alias(c) for c in means),
    )
    return report.select(
        "quarter", "scope", "member", *sums[:2], (F.col("headcount_actual") - F.col("headcount_planned")).alias("headcount_gap"),
        "voluntary_leavers", "attrition", *means,
    )
