"""Runnable jobs: one function per published query, from a source folder to a DataFrame.

Each job takes a ``SparkSession`` and the folder holding the four raw
extracts (``headcount_reports``, ``skill_reports``, ``recruitment_reports``,
``job_roles``, one Parquet table each) and returns a lazy DataFrame; the
caller decides when to collect or write it. Jobs that must persist results
(exports, refreshes, stored tables, streams) write under ``output_dir`` or,
when it is not given, under the cluster's shared checkpoint folder.

Every job rebuilds what it needs from the raw tables, so its work grows with
them; the consolidation logic lives once in ``GoldBuild``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.operators import (
    cleaning, dictionary, drift, forecasting, kpis, model_drivers, modeling, periods, quality, report, revisions, saved_model, staffing,
)
from teamlens.operators import gold as gold_ops
from teamlens.operators.gold import GOLD_COLUMNS, GoldBuild
from teamlens.operators.periods import ALL_SITES
from teamlens.plans import refresh, release
from teamlens.session import new_run_id, output_root, shared_root
from teamlens.sources import published
from teamlens.sources.raw import load_sources
from teamlens.streaming import gold_refresh, quality_monitor


def _build(spark: SparkSession, source_dir: str, exact_medians: bool = True) -> GoldBuild:
    return GoldBuild(load_sources(spark, source_dir), exact_medians=exact_medians)


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).gold


def _stored(result: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Store ``result`` as the newest version of the named table and read it back."""
    base, run = f"{output_root(result.sparkSession, output_dir)}/{name}", new_run_id()
    published.publish(result, base, run)
    return published.read_published(result.sparkSession, base, result.schema, run_id=run)


def _gold_of_all_months(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> DataFrame:
    """Gold for jobs that read every month.

    Gold reads the team rows twice: to join them and to weigh the medians. They are
    stored first, so the headcount reports are scanned and parsed once. Jobs on a few
    months use ``_gold``, where their month filter reaches the scan.
    """
    build = GoldBuild(load_sources(spark, source_dir, source_format))
    team_month = _stored(build.team_month, "team_month", None)
    return gold_ops.build_gold(team_month, build.skill_summary, build.recruitment, build.roles)


# Cleaning and consolidation ---------------------------------------------------


def clean_headcount_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, normalised and bounded headcount report rows."""
    return _build(spark, source_dir).clean_headcount


def clean_skill_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed skill report rows with normalised skill names."""
    return _build(spark, source_dir).clean_skills


def clean_recruitment_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed and bounded recruitment report rows."""
    return _build(spark, source_dir).clean_recruitment


def clean_job_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised critical-role lookup."""
    return _build(spark, source_dir).roles


def label_normalization_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw label spelling with its normalised form and row count."""
    s = load_sources(spark, source_dir)
    return cleaning.label_normalization_map(s.headcount, s.skills, s.recruitment, s.roles)


def raw_site_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unclamped headcount and leavers per site over all raw headcount rows."""
    return cleaning.raw_site_totals(load_sources(spark, source_dir).headcount)


def team_month_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount consolidated per month, site, job family and team."""
    return _build(spark, source_dir).team_month


def team_skill_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill supply, demand, list, deficit count and coverage per team and month."""
    return _build(spark, source_dir).skill_summary


def recruitment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """True recruitment totals per month, site and job family."""
    return _build(spark, source_dir).recruitment


def imputation_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact medians that fill missing days-to-fill and acceptance in gold."""
    return _build(spark, source_dir).medians


def approx_imputation_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounded-memory approximate imputation medians."""
    return _build(spark, source_dir, exact_medians=False).medians


# Gold and its checks ----------------------------------------------------------


def build_gold_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build gold from the four raw sources and store it, replacing the previous run.

    Returns the stored table as read back.
    """
    build = _build(spark, source_dir)
    gold = build.gold
    base = f"{output_root(spark, output_dir)}/gold_table"
    run = new_run_id()
    with build.shared_consolidations():
        published.publish(dictionary.document_gold(gold), base, run, partition_by=("month",))
    return published.read_published(spark, base, gold.schema, run_id=run).select(
        *gold_ops.GOLD_COLUMNS
    )


def publish_gold_if_valid(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build gold and release it only if all its checks pass; one row per check."""
    return release.publish_gold_if_valid(_build(spark, source_dir), f"{output_root(spark, output_dir)}/gold_release")


def released_gold(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """The gold table that passed its checks last, as ``publish_gold_if_valid`` released it."""
    base = f"{output_root(spark, output_dir)}/gold_release"
    return published.read_published(spark, base, gold_ops.GOLD_SCHEMA).select(*gold_ops.GOLD_COLUMNS)


def stored_gold(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """The gold table that ``build_gold_table`` stored last, as input for the functions of ``operators.kpis``.

    It is partitioned by month, so figures of the latest month read that month only.
    """
    base = f"{output_root(spark, output_dir)}/gold_table"
    return published.read_published(spark, base, gold_ops.GOLD_SCHEMA).select(*gold_ops.GOLD_COLUMNS)


def gold_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold table, not stored itself."""
    return _gold_of_all_months(spark, source_dir)


def gold_from_csv(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The gold table built from CSV extracts with headers, one file or folder ``<table>.csv`` for each source."""
    return _gold_of_all_months(spark, extracts_dir, "csv")


def risk_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gold row's collective risk split into its six weighted terms."""
    return gold_ops.risk_components(_gold_of_all_months(spark, source_dir))


def _export_folder(spark: SparkSession, source_dir: str, output_dir: str | None) -> str:
    """Where the exports of one source folder are kept."""
    return f"{output_root(spark, output_dir)}/gold_export/{zlib.crc32(source_dir.rstrip('/').encode()):08x}"


def export_gold_table(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish gold under its export names as a sorted CSV folder; return what was written."""
    base = _export_folder(spark, source_dir, output_dir)
    run = new_run_id()
    build = _build(spark, source_dir)
    with build.shared_consolidations():
        published.write_export(build.gold, base, run)
    return published.read_published_gold(spark, base, run_id=run).orderBy(*published.EXPORT_ORDER)


def reload_published_gold(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the latest published gold export back with its declared schema.

    This is the export that ``export_gold_table`` wrote for the same sources; it is
    made first if there is none yet.
    """
    base = _export_folder(spark, source_dir, output_dir)
    if not published.has_commit(spark, base):
        export_gold_table(spark, source_dir, output_dir)
    return published.read_published_gold(spark, base)


def join_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the consolidated sources match each other when gold is built."""
    return gold_ops.join_coverage_report(_build(spark, source_dir))


def openings_double_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Openings summed over gold rows versus true recruitment totals, per month."""
    b = _build(spark, source_dir)
    return gold_ops.openings_double_count_check(b.gold, b.recruitment)


def data_dictionary_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documented gold columns with the number of rows breaking each rule."""
    return dictionary.data_dictionary_check(_gold_of_all_months(spark, source_dir))


def gold_as_of_cutoff(
    spark: SparkSession,
    source_dir: str,
    cutoff: str = "2100-01-01 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Gold as it stood at an arrival cut-off, merged into the stored gold table."""
    table = f"{output_root(spark, output_dir)}/gold_as_of"
    return refresh.gold_as_of_cutoff(spark, load_sources(spark, source_dir), cutoff, table)


def refresh_all_outputs(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild and publish all seven outputs; one row per output with its row count."""
    out = f"{output_root(spark, output_dir)}/outputs"
    return refresh.refresh_all_outputs(spark, load_sources(spark, source_dir), out)


def management_report(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """One row with the management report's figures, from the outputs that ``refresh_all_outputs`` stored last."""
    return report.report_figures(spark, f"{output_root(spark, output_dir)}/outputs")


# Data quality -----------------------------------------------------------------


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, missing cells, repeats, violations and quality score per raw source."""
    return quality.data_quality_report(load_sources(spark, source_dir).by_name())


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, missing, unparseable and distinct counts of every raw column."""
    return quality.column_profile(load_sources(spark, source_dir).by_name())


def duplicate_rows_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats and re-sent rows per raw table."""
    return quality.duplicate_rows_summary(load_sources(spark, source_dir).by_name())


def violations_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five named rule violations in the raw sources, largest first."""
    s = load_sources(spark, source_dir)
    return quality.violations_by_rule(s.headcount, s.skills, s.recruitment)


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One headline row of data quality with the gold row count."""
    b = _build(spark, source_dir)
    return quality.quality_summary(quality.data_quality_report(b.sources.by_name()), b.gold)


def quality_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells, repeated rows and quality score per source."""
    return quality.quality_by_source(data_quality_report(spark, source_dir))


def report_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and late rows per report table and month."""
    return quality.report_arrival_lag(load_sources(spark, source_dir).by_name())


def first_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late rows changed headcount and leavers after each month's first close."""
    return quality.first_close_restatement(_build(spark, source_dir).clean_headcount)


# Dashboard figures ------------------------------------------------------------


def executive_snapshot(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row of latest-month totals; replaces the stored executive table."""
    return _stored(kpis.executive_snapshot(_gold(spark, source_dir)), "executive", output_dir)


def site_job_snapshot(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Latest-month staffing and risk per site and job family, riskiest first; replaces the stored table."""
    snapshot = kpis.site_job_snapshot(_gold(spark, source_dir))
    return _stored(snapshot, "site_job_analytics", output_dir).orderBy(*kpis.risk_order("site", "job_family"))


def top_site_jobs_latest(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The riskiest site and job family pairs of the latest month."""
    return kpis.top_site_jobs_latest(_gold(spark, source_dir), k)


def latest_period_rows(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, anchor: str = "view"
) -> DataFrame:
    """Gold rows of the latest month, optionally for one site."""
    return periods.latest_period_rows(_gold(spark, source_dir), site, anchor)


def previous_period_rows(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Gold rows of the month before the latest present one."""
    return periods.previous_period_rows(_gold(spark, source_dir), site)


def headline_kpis(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, nulls: str = "zero"
) -> DataFrame:
    """Headline staffing, attrition and tension of the latest month."""
    return kpis.headline_kpis(_gold(spark, source_dir), site, nulls)


def kpi_period_deltas(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Latest versus previous month for the six headline KPIs."""
    return kpis.kpi_period_deltas(_gold(spark, source_dir), site)


def site_kpi_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPI deltas for every site at its own latest month."""
    return kpis.site_kpi_deltas(_gold(spark, source_dir))


def scope_kpis(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, nulls: str = "zero"
) -> DataFrame:
    """Distinct teams and sites with mean risk, coverage and absenteeism of the latest month."""
    return kpis.scope_kpis(_gold(spark, source_dir), site, nulls)


def approx_scope_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct teams and sites per month."""
    return kpis.approx_scope_counts(_gold(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Monthly totals of headcount, leavers, openings and gap."""
    return kpis.monthly_trend(_gold(spark, source_dir), site)


def last_twelve_months_trend(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, n: int = 12
) -> DataFrame:
    """The last ``n`` months present in the monthly trend, oldest first."""
    return kpis.last_periods_trend(_gold(spark, source_dir), site, n)


def job_family_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly headcount, leavers, gap and attrition per job family."""
    return kpis.job_family_monthly_trend(_gold(spark, source_dir))


def site_month_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean risk, tension and total gap per site."""
    return kpis.site_month_risk(_gold_of_all_months(spark, source_dir))


def attrition_measures_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three attrition summaries side by side per month."""
    return kpis.attrition_measures_by_month(_gold(spark, source_dir))


def tension_by_site(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Mean latest-month recruitment tension per site, lowest first."""
    return kpis.tension_by_site(_gold(spark, source_dir), site)


def gap_by_site(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Total latest-month headcount gap per site, most understaffed first."""
    return kpis.gap_by_site(_gold(spark, source_dir), site)


def coverage_by_job_family(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Mean latest-month skill coverage per job family, lowest first."""
    return kpis.coverage_by_job_family(_gold(spark, source_dir), site)


def skill_share_by_job_family(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Skilled people available per job family and each family's share."""
    return kpis.skill_share_by_job_family(_gold(spark, source_dir), site)


def critical_role_summary(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Latest-month staffing, attrition and risk by critical-role flag."""
    return kpis.critical_role_summary(_gold(spark, source_dir), site)


def skill_deficit_by_skill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supply and demand per skill in gold's latest month."""
    b = _build(spark, source_dir)
    return kpis.skill_deficit_by_skill(b.clean_skills, b.gold)


def team_profiles(spark: SparkSession, source_dir: str, site: str = ALL_SITES) -> DataFrame:
    """Per-row latest-month team profile for plotting."""
    return kpis.team_profiles(_gold(spark, source_dir), site)


def team_risk_rank_within_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams ranked within their site by mean latest-month risk."""
    return kpis.team_risk_rank_within_site(_gold(spark, source_dir))


def site_job_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staffing and risk per site and job family over all months, riskiest first."""
    return kpis.site_job_history(_gold_of_all_months(spark, source_dir))


def top_site_jobs_history(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The riskiest site and job family pairs over all months."""
    return kpis.top_site_jobs_history(_gold_of_all_months(spark, source_dir), k)


def top_teams_by_attrition(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, k: int = 5
) -> DataFrame:
    """Teams with the highest mean latest-month attrition."""
    return kpis.top_teams_by_attrition(_gold(spark, source_dir), site, k)


def top_teams_by_risk(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, k: int = 12
) -> DataFrame:
    """Teams with the highest mean latest-month collective risk."""
    return kpis.top_teams_by_risk(_gold(spark, source_dir), site, k)


def top_risk_rows(
    spark: SparkSession, source_dir: str, site: str = ALL_SITES, k: int = 12
) -> DataFrame:
    """Latest-month gold rows with the highest collective risk."""
    return kpis.top_risk_rows(_gold(spark, source_dir), site, k)


def site_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct sites of gold."""
    return kpis.site_values(_gold(spark, source_dir))


# Models -----------------------------------------------------------------------


def _models(spark: SparkSession, source_dir: str) -> modeling.LeaversModels:
    return modeling.LeaversModels(_gold_of_all_months(spark, source_dir))


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model input rows: label, two categories and thirteen numeric features."""
    return modeling.feature_table(_gold_of_all_months(spark, source_dir))


def leavers_model_comparison(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hold-out comparison of the three leavers models; stores the results table."""
    return _stored(_models(spark, source_dir).comparison(), "model_results", output_dir)


def holdout_predictions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per hold-out row, actual leavers and every model's prediction; stores the table."""
    preds = _models(spark, source_dir).holdout_predictions()
    return _stored(preds, "holdout_predictions", output_dir).orderBy("month", "site", "job_family")


def mean_baseline_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training-mean prediction for every feature row, with its split side."""
    m = _models(spark, source_dir)
    return m.features.select(*modeling.FEATURE_KEY, "in_test", "label").withColumn(
        "prediction", m.train_mean
    )


def linear_leavers_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares predictions for every feature row, floored at zero."""
    return _models(spark, source_dir).model_predictions("linear_regression")


def forest_leavers_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-forest predictions for every feature row, floored at zero."""
    return _models(spark, source_dir).model_predictions("random_forest")


def score_all_gold_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feature row scored by the selected model."""
    return _models(spark, source_dir).score_all()


def actual_vs_predicted_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out actual against retained predicted leavers per month."""
    return modeling.actual_vs_predicted_by_month(_models(spark, source_dir).holdout_predictions())


def predicted_leavers_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total retained predicted leavers over the hold-out rows."""
    return modeling.predicted_leavers_total(_models(spark, source_dir).holdout_predictions())


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Models by hold-out MAE; the first is reported as best."""
    return _models(spark, source_dir).leaderboard()


def leavers_model_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the retained model's test error grows when one feature's values are shuffled."""
    return model_drivers.leavers_model_drivers(_models(spark, source_dir))


def model_input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the latest month's model inputs have moved away from earlier months, furthest first."""
    return drift.model_input_drift(feature_table(spark, source_dir))


def score_latest_month(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score the latest month's feature rows from the stored leavers model, without fitting anything."""
    model = saved_model.load_saved_model(spark, f"{output_root(spark, output_dir)}/leavers_model")
    rows = feature_table(spark, source_dir)
    month = F.trunc("month", "MM")
    return model.score(rows.filter(month == rows.select(F.max(month)).scalar()))


def score_month_with_saved_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train on the months before the latest, store the selected model, and score the latest month from it.

    Later months are scored by ``score_latest_month`` alone. Without an earlier month nothing is
    stored and there are no rows.
    """
    shared_root(spark)
    gold = _gold_of_all_months(spark, source_dir).checkpoint()
    features, month = modeling.feature_table(gold), F.trunc("month", "MM")
    latest = features.agg(F.max(month)).first()[0]
    new, earlier = features.filter(month == F.lit(latest).cast("date")), gold.filter(month < F.lit(latest).cast("date"))
    if modeling.feature_table(earlier).isEmpty():
        return saved_model.SavedLeaversModel(modeling.MODELS[0], 0.0).score(new.limit(0))
    base = f"{output_root(spark, output_dir)}/leavers_model"
    saved_model.save_selected_model(modeling.LeaversModels(earlier), base)
    return saved_model.load_saved_model(spark, base).score(new)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row summarising a run: gold size and latest figures, quality and best model.

    Gold is built once, into the checkpoint folder; its figures and the models read it from there.
    """
    shared_root(spark)
    b = _build(spark, source_dir)
    gold = b.gold.checkpoint()
    execu = kpis.executive_snapshot(gold)
    q = quality.quality_summary(quality.data_quality_report(b.sources.by_name()), gold)
    board = modeling.LeaversModels(gold).leaderboard().filter(F.col("position") == 1)
    return (
        execu.select(
            F.lit(len(gold.columns)).cast("bigint").alias("gold_columns"),
            F.col("month_reference").alias("latest_month"),
            "headcount_actual",
            "headcount_planned",
            "headcount_gap",
            "attrition_weighted",
            "recruitment_tension",
        )
        .withColumn("mean_quality_score", q.select("mean_quality_score").scalar())
        .withColumn("gold_rows", q.select("gold_rows").scalar())
        .withColumn("best_model", board.select("model").scalar())
        .withColumn("best_mae", board.select("mae").scalar())
        .select(
            "gold_rows", "gold_columns", "latest_month", "headcount_actual", "headcount_planned",
            "headcount_gap", "attrition_weighted", "recruitment_tension", "mean_quality_score",
            "best_model", "best_mae",
        )
    )


# Streams ----------------------------------------------------------------------


def gold_stream_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Run the gold maintenance stream over every report file available, then read gold.

    ``source_dir`` is the landing folder of the report feeds. ``stream_dir``
    holds the stream's checkpoint and its published gold; a new folder (the
    default) processes the feeds from the start, and passing the folder of an
    earlier run resumes it.
    """
    folder = stream_dir or f"{output_root(spark, output_dir)}/gold_stream/{new_run_id()}"
    gold_dir = f"{folder}/gold"
    query = gold_refresh.start_gold_stream(
        spark, source_dir, source_dir, gold_dir, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    schema = _gold(spark, source_dir).schema
    return gold_refresh.read_stream_gold(spark, gold_dir, schema).select(*GOLD_COLUMNS)


def quality_stream_monitor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None,
    stream_dir: str | None = None,
) -> DataFrame:
    """Run the quality monitor streams over every report file available, then read the report.

    ``stream_dir`` holds the checkpoints and outputs; pass an earlier run's
    folder to resume it.
    """
    folder = stream_dir or f"{output_root(spark, output_dir)}/quality_stream/{new_run_id()}"
    out = f"{folder}/outputs"
    for query in quality_monitor.start_quality_streams(spark, source_dir, out, f"{folder}/checkpoints"):
        query.awaitTermination()
    return quality_monitor.monitored_report(spark, out, source_dir)


# Added analyses ---------------------------------------------------------------


def site_understaffing_trend(spark: SparkSession, source_dir: str, window: int = 3) -> DataFrame:
    """Per site and month, the gap as a share of plan and its rolling mean over present months."""
    return kpis.site_understaffing_trend(_gold(spark, source_dir), window)


def team_attrition_streaks(spark: SparkSession, source_dir: str, threshold: float = 0.1) -> DataFrame:
    """Longest run of consecutive high-attrition calendar months per site and team."""
    return kpis.team_attrition_streaks(_gold(spark, source_dir), threshold)


def recruitment_lead_time_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """True openings, days to fill and acceptance per site and job family over all months."""
    return kpis.recruitment_lead_time(_build(spark, source_dir).recruitment)


def team_skill_coverage_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team and reported month, skill coverage and its change since the previous report."""
    return kpis.team_skill_coverage_change(_build(spark, source_dir).skill_summary)


# Staffing plans, releases and revisions --------------------------------------


def site_headcount_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site's headcount in the coming month from its trend."""
    return staffing.site_headcount_forecast(_build(spark, source_dir).team_month)


def small_group_masked_release(spark: SparkSession, source_dir: str, min_people: float = staffing.MIN_PEOPLE) -> DataFrame:
    """Monthly staffing and attrition per site and job family, with small groups masked for wide release."""
    return staffing.small_group_masked_release(_build(spark, source_dir).team_month, min_people)


def team_assignment_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team-months reported under another site or job family than the team's usual one."""
    return staffing.team_assignment_conflicts(_build(spark, source_dir).team_month)


def skill_cover_within_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and skill, the shortage that other teams of the site could cover."""
    b = _build(spark, source_dir)
    return staffing.skill_cover_within_site(b.team_month, b.clean_skills)


def site_attrition_structure_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site's yearly attrition, split into the effect of its job families and its own."""
    return staffing.site_attrition_structure_effect(_build(spark, source_dir).team_month)


def missing_team_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of months in which a known team sent no headcount report."""
    return staffing.missing_team_reports(_build(spark, source_dir).team_month)


def hiring_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positions that each site and job family must still open to reach planned headcount."""
    b = _build(spark, source_dir)
    return staffing.hiring_plan(b.team_month, b.recruitment, b.medians)


def quarterly_scope_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staffing, attrition and risk for every quarter and every site, job family and team."""
    return staffing.quarterly_scope_report(_gold_of_all_months(spark, source_dir))


def gold_changes_between_cutoffs(
    spark: SparkSession, source_dir: str, from_cutoff: str = "2026-12-01 00:00:00", to_cutoff: str | None = None
) -> DataFrame:
    """Gold keys that late or re-sent reports added or revised between two arrival cut-offs."""
    return revisions.gold_changes_between_cutoffs(load_sources(spark, source_dir), from_cutoff, to_cutoff)


def quarantined_report_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw report rows that cleaning drops, with the reason; replaces the stored quarantine table."""
    return _stored(revisions.quarantined_report_rows(load_sources(spark, source_dir)), "quarantine", output_dir)


def next_month_leavers_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's voluntary leavers per site and job family, with a backtest on the latest month."""
    return forecasting.next_month_leavers_forecast(_build(spark, source_dir))


def leavers_forecast_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next month's voluntary leavers per site and job family, with the range that past forecast errors suggest."""
    shared_root(spark)
    return forecasting.next_month_leavers_ranges(forecasting.group_months(_build(spark, source_dir)).checkpoint())
