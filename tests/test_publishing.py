"""Publishing: export round trip, versioned outputs, as-of rebuilds and the full refresh."""

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from teamlens import jobs
from teamlens.operators.gold import GOLD_COLUMNS, GOLD_SCHEMA, GoldBuild
from teamlens.sources import month_table
from teamlens.sources.published import (
    EXPORT_SCHEMA,
    OutputUnreadable,
    export_gold,
    publish,
    read_published,
    read_published_gold,
    write_export,
)
from teamlens.sources.raw import RawSources

from .conftest import MICRO_HEADCOUNT, MICRO_RECRUITMENT, MICRO_ROLES, MICRO_SKILLS, raw_frame


def test_export_round_trip_keeps_nulls_quotes_and_accents(spark, micro, scratch):
    gold = GoldBuild(micro).gold
    tricky = gold.withColumn(
        "critical_skill_names",
        F.when(F.col("team_id") == 1, F.lit('Sql, "Cloud" / Données'))
        .when(F.col("team_id") == 2, F.lit(""))
        .otherwise(F.col("critical_skill_names")),
    )
    base = f"{scratch}/export"
    write_export(tricky, base, "run-1")
    back = read_published_gold(spark, base)
    assert back.schema == EXPORT_SCHEMA
    assert back.exceptAll(export_gold(tricky)).count() == 0
    assert export_gold(tricky).exceptAll(back).count() == 0


def test_export_files_are_sorted_with_header(spark, micro, scratch):
    base = f"{scratch}/export"
    folder = write_export(GoldBuild(micro).gold, base, "run-1")
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert lines[0].split(",")[:4] == ["mois", "site", "equipe", "metier"]
    keys = [tuple(line.split(",")[:4]) for line in lines[1:]]
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)


def test_missing_folder_gives_empty_typed_table(spark, scratch):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        df = read_published_gold(spark, f"{scratch}/nothing-here")
    assert df.count() == 0 and df.schema == EXPORT_SCHEMA
    assert caught


def test_uncommitted_run_is_ignored(spark, scratch):
    base = f"{scratch}/out"
    publish(spark.createDataFrame([(1,)], "x int"), base, "run-1")
    # A run that wrote data but never committed, as after a crash mid-run.
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{base}/run_id=run-2")
    assert [r.x for r in read_published(spark, base, spark.createDataFrame([], "x int").schema).collect()] == [1]
    publish(spark.createDataFrame([(3,)], "x int"), base, "run-3")
    assert [r.x for r in read_published(spark, base, spark.createDataFrame([], "x int").schema).collect()] == [3]


def _micro_with_late_rows(spark):
    late = dt.datetime(2025, 9, 1)
    headcount = raw_frame(spark, "headcount_reports", MICRO_HEADCOUNT).unionByName(
        raw_frame(spark, "headcount_reports", """
month,site,job_family,team_id,headcount_actual,headcount_planned,voluntary_leavers,engagement_score_avg,training_hours_avg,absenteeism_rate,critical_skill_coverage_rate
2025-03-01,Paris,IT,1,100,40,4,60,10,0.2,0.9
2025-05-01,Paris,IT,1,10,10,1,60,10,0.2,0.9
""", late))
    return RawSources(
        headcount=headcount,
        skills=raw_frame(spark, "skill_reports", MICRO_SKILLS),
        recruitment=raw_frame(spark, "recruitment_reports", MICRO_RECRUITMENT),
        roles=raw_frame(spark, "job_roles", MICRO_ROLES),
    )


def test_merging_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([(dt.date(2025, 1, 1), 1.0)], "month date, x double")
    assert month_table.merge_months(rows, scratch, "run-1") == [dt.date(2025, 1, 1)]
    assert month_table.merge_months(rows.limit(0), scratch, "run-2") == []
    assert month_table.read_months(spark, scratch, rows.schema).count() == 0
    assert month_table.merge_months(rows.union(rows), scratch, "run-3") == [dt.date(2025, 1, 1)]
    assert month_table.read_months(spark, scratch, rows.schema).count() == 2


def test_unreadable_output_raises_with_its_name(spark, scratch):
    with pytest.raises(OutputUnreadable, match="missing-output"):
        read_published(spark, f"{scratch}/missing-output", EXPORT_SCHEMA)


def test_reload_reads_the_export_of_the_same_sources(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    first = jobs.export_gold_table(spark, source, scratch)
    again = jobs.reload_published_gold(spark, source, scratch)
    assert set(again.inputFiles()) == set(first.inputFiles()) and again.exceptAll(first).count() == 0


def test_snapshots_are_stored_and_replaced(spark, data_dir, scratch):
    for _ in range(2):
        shown = jobs.executive_snapshot(spark, f"{data_dir}/sf0.001", scratch)
    stored = read_published(spark, f"{scratch}/executive", shown.schema)
    assert stored.collect() == shown.collect() and stored.count() == 1
