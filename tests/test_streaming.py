"""Streams over a landing folder reach the batch results and survive restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from teamlens import jobs
from teamlens.operators.gold import GOLD_COLUMNS, GoldBuild
from teamlens.sources.raw import REPORT_TABLES, ROLES, RawSources, load_sources, read_raw
from teamlens.streaming import gold_refresh, quality_monitor

CUT = "2022-06-01 00:00:00"


def _land(spark, data_dir, landing, part):
    """Drop one arrival window of each report table into the landing folder as new files."""
    before = F.col("received_at") < F.lit(CUT).cast("timestamp")
    for table in REPORT_TABLES:
        rows = read_raw(spark, f"{data_dir}/odd", table).filter(before if part == 1 else ~before)
        staging = f"{landing}-staging/{table}-{part}"
        rows.write.parquet(staging)
        os.makedirs(landing, exist_ok=True)
        for i, path in enumerate(sorted(glob.glob(f"{staging}/*.parquet"))):
            shutil.copy(path, f"{landing}/{table}-{part}-{i}.parquet")


def _rounded(df):
    return df.select([F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _roles_dir(spark, data_dir, landing):
    read_raw(spark, f"{data_dir}/odd", ROLES).write.parquet(f"{landing}/roles/job_roles.parquet")
    return f"{landing}/roles"


def test_gold_stream_resumes_and_matches_batch(spark, data_dir, scratch):
    landing = f"{scratch}/landing"
    roles_dir = _roles_dir(spark, data_dir, scratch)
    checkpoint = f"{scratch}/checkpoint"
    gold_dir = f"{scratch}/gold"
    _land(spark, data_dir, landing, 1)
    gold_refresh.start_gold_stream(spark, landing, roles_dir, gold_dir, checkpoint).awaitTermination()
    _land(spark, data_dir, landing, 2)
    # Restart with the same checkpoint: only the new files are read.
    gold_refresh.start_gold_stream(spark, landing, roles_dir, gold_dir, checkpoint).awaitTermination()
    # A further restart with nothing new must not count anything twice.
    gold_refresh.start_gold_stream(spark, landing, roles_dir, gold_dir, checkpoint).awaitTermination()
    expected = GoldBuild(load_sources(spark, f"{data_dir}/odd")).gold
    got = gold_refresh.read_stream_gold(spark, gold_dir, expected.schema)
    assert _rounded(got).exceptAll(_rounded(expected.select(*GOLD_COLUMNS))).count() == 0
    assert _rounded(expected.select(*GOLD_COLUMNS)).exceptAll(_rounded(got)).count() == 0


def test_a_batch_without_moved_medians_writes_its_own_months(spark, micro, scratch):
    roles = GoldBuild(micro).roles

    def merge(name, headcount, others):
        state = gold_refresh.consolidated(headcount, others.skills, others.recruitment)
        return [month.isoformat() for month in gold_refresh.merge_groups(state, roles, f"{scratch}/out", name)]

    nothing = RawSources(micro.headcount.limit(0), micro.skills.limit(0), micro.recruitment.limit(0), micro.roles)
    assert merge("run-1", micro.headcount, micro) == ["2025-01-01", "2025-03-01"]
    # Team 3 reports under a site without hiring figures, so neither median moves.
    again = micro.headcount.filter("team_id = '3'")
    assert merge("run-2", again.withColumn("headcount_actual", F.lit("44")), nothing) == ["2025-03-01"]
    assert merge("run-3", nothing.headcount, nothing) == []
    stored = gold_refresh.read_stream_gold(spark, f"{scratch}/out", GoldBuild(micro).gold.schema)
    assert {r["team_id"]: r["headcount_actual"] for r in stored.filter("month = '2025-03-01'").collect()} == {1: 40.0, 2: 0.0, 3: 44.0}


def test_stream_jobs_on_a_source_folder(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    got = jobs.gold_stream_refresh(spark, folder, scratch)
    expected = jobs.gold_table(spark, folder)
    assert _rounded(got).exceptAll(_rounded(expected)).count() == 0
    report = jobs.quality_stream_monitor(spark, folder, scratch)
    assert report.exceptAll(jobs.data_quality_report(spark, folder)).count() == 0


def test_stream_job_resumes_from_its_folder(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    stream_dir = f"{scratch}/stream"
    first = jobs.gold_stream_refresh(spark, folder, stream_dir=stream_dir).count()
    again = jobs.gold_stream_refresh(spark, folder, stream_dir=stream_dir)
    assert again.count() == first == jobs.gold_table(spark, folder).count()


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    source, folders = f"{data_dir}/sf0.001", f"{scratch}/folders"
    for table in (*REPORT_TABLES, ROLES):
        read_raw(spark, source, table).repartition(3).write.parquet(f"{folders}/{table}.parquet")
    got, expected = jobs.gold_stream_refresh(spark, folders, scratch), jobs.gold_table(spark, source)
    assert got.count() == expected.count() > 0
    assert _rounded(got).exceptAll(_rounded(expected)).count() == 0
    report = jobs.quality_stream_monitor(spark, folders, scratch)
    assert report.exceptAll(jobs.data_quality_report(spark, source)).count() == 0


def test_a_feed_without_files_raises(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        gold_refresh.read_report_stream(spark, scratch, REPORT_TABLES[0])


def test_state_of_seen_rows_is_split_finer_than_the_totals(spark, data_dir, scratch, monkeypatch):
    split = []
    monkeypatch.setattr(quality_monitor, "start_with_state_partitions", lambda spark, partitions, start: split.append(partitions))
    quality_monitor.start_quality_streams(spark, f"{data_dir}/sf0.001", f"{scratch}/out", f"{scratch}/checkpoint")
    totals, seen = split
    assert seen >= 8 * totals
