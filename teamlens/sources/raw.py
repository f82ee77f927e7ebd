"""Readers for the four raw report extracts.

Report columns are exported as text. They are read with a declared schema
bound by column name (never inferred), so a reordered or widened extract still
binds correctly and nothing is sampled at read time. Parsing into numbers and
dates happens later, as column expressions (see ``teamlens.functions``).
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

HEADCOUNT = "headcount_reports"
SKILLS = "skill_reports"
RECRUITMENT = "recruitment_reports"
ROLES = "job_roles"

REPORT_TABLES = (HEADCOUNT, SKILLS, RECRUITMENT)
SOURCE_TABLES = (HEADCOUNT, SKILLS, RECRUITMENT, ROLES)


def _text_schema(names: list[str], with_arrival: bool = True) -> StructType:
    fields = [StructField(n, StringType(), True) for n in names]
    if with_arrival:
        fields.append(StructField("received_at", TimestampType(), True))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    HEADCOUNT: _text_schema(
        [
            "month",
            "site",
            "job_family",
            "team_id",
            "headcount_actual",
            "headcount_planned",
            "voluntary_leavers",
            "engagement_score_avg",
            "training_hours_avg",
            "absenteeism_rate",
            "critical_skill_coverage_rate",
        ]
    ),
    SKILLS: _text_schema(
        ["month", "team_id", "skill_name", "required_people_count", "available_people_count"]
    ),
    RECRUITMENT: _text_schema(
        [
            "month",
            "site",
            "job_family",
            "open_positions",
            "time_to_fill_days",
            "offer_acceptance_rate",
        ]
    ),
    ROLES: _text_schema(["job_family", "critical_role_flag"], with_arrival=False),
}


def table_path(source_dir: str, name: str, file_format: str = "parquet") -> str:
    """Location of one source table (a file or folder) under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.{file_format}"


def read_raw(spark: SparkSession, source_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one raw source with its declared all-text schema, from Parquet or from CSV with a header."""
    path = table_path(source_dir, name, file_format)
    if file_format == "csv":
        return _read_csv(spark, path, RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).format(file_format).load(path)


class ExtractIncomplete(RuntimeError):
    """An extract, or a column that it should have, is missing."""


# Quoted fields may hold commas, doubled quotes and line breaks; white space is kept.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of an extract by their header; files without any line are left out."""
    lines = spark.read.text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("place")
    )
    firsts = lines.filter("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in firsts.collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        files.setdefault(tuple(name.strip() for name in names), []).append(row["file_path"])
    return files


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Bind the columns of each CSV file to ``schema`` by the file's own header.

    Column order may differ between files, and unknown columns are ignored. A missing
    extract or column raises ``ExtractIncomplete``. Empty fields are null. Arrival times
    without a time zone are UTC.
    """
    try:
        headers = _headers(spark, path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        headers = {}
    if not headers:
        raise ExtractIncomplete(f"there is no extract at {path}")
    out = None
    for header, files in sorted(headers.items()):
        absent = [field.name for field in schema if field.name not in header]
        if absent:
            raise ExtractIncomplete(f"column {', '.join(absent)} is missing in {files[0]}")
        # Columns are named by place, as a header may repeat or leave out a name.
        places = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        rows = spark.read.options(**CSV_OPTIONS).schema(places).csv(files)
        part = rows.select(*(_field(rows[f"_{header.index(field.name)}"], field) for field in schema))
        out = part if out is None else out.unionByName(part)
    return out


def _field(value: Column, field: StructField) -> Column:
    if field.dataType == TimestampType():
        zoned = r"(Z|[+-]\d{2}:?\d{2})$"
        value = F.when(value.rlike(zoned), value).otherwise(F.concat(value, F.lit("Z"))).try_cast("timestamp")
    return value.alias(field.name)


def as_utc_instant(value: str | datetime) -> datetime:
    """An aware datetime for ``value``; text or naive values are taken as UTC."""
    moment = datetime.fromisoformat(value) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment


@dataclass(frozen=True)
class RawSources:
    """The four raw tables of one load, read once and shared by every job."""

    headcount: DataFrame
    skills: DataFrame
    recruitment: DataFrame
    roles: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            HEADCOUNT: self.headcount,
            SKILLS: self.skills,
            RECRUITMENT: self.recruitment,
            ROLES: self.roles,
        }

    @contextmanager
    def read_once(self) -> Iterator[None]:
        """Keep the rows for the length of the block, so that jobs which share them read each source once."""
        held = [rows.persist() for rows in self.by_name().values()]
        try:
            yield
        finally:
            for rows in held:
                rows.unpersist()

    def where_received_by(self, cutoff: str | datetime) -> RawSources:
        """The report rows that had arrived by ``cutoff`` (inclusive).

        A cut-off without a time zone (ISO text or a naive datetime) is read as
        UTC, whatever the session time zone. The role lookup has no arrival
        time and is kept whole.
        """
        ts = F.lit(as_utc_instant(cutoff))
        return RawSources(
            headcount=self.headcount.filter(F.col("received_at") <= ts),
            skills=self.skills.filter(F.col("received_at") <= ts),
            recruitment=self.recruitment.filter(F.col("received_at") <= ts),
            roles=self.roles,
        )


def load_sources(spark: SparkSession, source_dir: str, file_format: str = "parquet") -> RawSources:
    """Read all four raw sources from ``source_dir``, stored as ``parquet`` or ``csv``."""
    return RawSources(
        headcount=read_raw(spark, source_dir, HEADCOUNT, file_format),
        skills=read_raw(spark, source_dir, SKILLS, file_format),
        recruitment=read_raw(spark, source_dir, RECRUITMENT, file_format),
        roles=read_raw(spark, source_dir, ROLES, file_format),
    )
