"""CSV extracts give the same tables as Parquet extracts."""

import pytest

from teamlens.operators.gold import GoldBuild
from teamlens.sources.raw import RAW_SCHEMAS, ROLES, SKILLS, SOURCE_TABLES, ExtractIncomplete, load_sources, read_raw


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def csv_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv-extracts")
    for name in SOURCE_TABLES:
        rows = read_raw(spark, small_dir, name)
        keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        times = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
        rows.select(*reversed(rows.columns)).write.options(header=True, escape='"', **keep_spaces, **times).csv(f"{folder}/{name}.csv")
    return str(folder)


def test_columns_are_bound_by_header_name(spark, small_dir, csv_dir):
    for name in SOURCE_TABLES:
        stored, text = read_raw(spark, small_dir, name), read_raw(spark, csv_dir, name, "csv")
        assert text.columns == stored.columns
        # CSV cannot tell an empty text from a null; both count as missing.
        stored = stored.selectExpr(*[f"nullif({c}, '') as {c}" if kind == "string" else c for c, kind in stored.dtypes])
        assert text.exceptAll(stored).isEmpty() and stored.exceptAll(text).isEmpty()


def test_same_gold_from_both_formats(spark, small_dir, csv_dir):
    stored = GoldBuild(load_sources(spark, small_dir)).gold
    text = GoldBuild(load_sources(spark, csv_dir, "csv")).gold
    rounded = [f"round({c}, 6) as {c}" if kind == "double" else c for c, kind in stored.dtypes]
    assert text.selectExpr(*rounded).exceptAll(stored.selectExpr(*rounded)).isEmpty()
    assert text.count() == stored.count() > 0


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "job_roles.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('critical_role_flag,job_family\n1,"Data ""Core"", new\nline"\n')
    (folder / "b.csv").write_text('\ufeffjob_family,extra,critical_role_flag\n  ,x,0\n Été\t,y,\n')
    (folder / "c.csv").write_text("")
    rows = read_raw(spark, str(tmp_path), ROLES, "csv").collect()
    assert {tuple(row) for row in rows} == {('Data "Core", new\nline', "1"), ("  ", "0"), (" Été\t", None)}


def test_plain_times_are_utc(spark, tmp_path):
    names = [c for c in RAW_SCHEMAS[SKILLS].names if c != "received_at"]
    lines = [",".join([*names, "received_at"]), ",,a,,,2024-03-01 10:00:00", ",,b,,,soon"]
    (tmp_path / "skill_reports.csv").write_text("\n".join(lines))
    rows = read_raw(spark, str(tmp_path), SKILLS, "csv").selectExpr("skill_name", "month", "unix_seconds(received_at)").collect()
    assert sorted(map(tuple, rows)) == [("a", None, 1709287200), ("b", None, None)]


def test_missing_extracts_and_columns_are_named(spark, tmp_path):
    with pytest.raises(ExtractIncomplete, match="headcount_reports"):
        load_sources(spark, str(tmp_path), "csv")
    (tmp_path / "job_roles.csv").write_text("job_family,flag\nIT,1\n")
    with pytest.raises(ExtractIncomplete, match="critical_role_flag is missing in .*job_roles"):
        read_raw(spark, str(tmp_path), ROLES, "csv")
