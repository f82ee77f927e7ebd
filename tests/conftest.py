"""Shared fixtures: a local Spark session, the test-data folder and small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from teamlens.session import configure
from teamlens.sources.raw import RAW_SCHEMAS, RawSources


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("teamlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="teamlens-tests-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    """A fresh folder for outputs of one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


ARRIVAL = dt.datetime(2025, 4, 2, 8, 0, 0)


def raw_frame(spark: SparkSession, table: str, text: str, arrival: dt.datetime = ARRIVAL):
    """Build a raw extract from comma-separated text (header first, every field kept as text)."""
    lines = text.strip("\n").splitlines()
    rows = []
    for line in lines[1:]:
        values = line.split(",")
        if table != "job_roles":
            values.append(arrival)
        rows.append(tuple(values))
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


# The micro fixture: spaces around ' paris ' and ' SQL ' are deliberate, and
# February is deliberately missing.
MICRO_HEADCOUNT = """
month,site,job_family,team_id,headcount_actual,headcount_planned,voluntary_leavers,engagement_score_avg,training_hours_avg,absenteeism_rate,critical_skill_coverage_rate
2025-01-01,PARIS,IT,1,10,20,2,80,5,0.1,0.5
2025-01-01, paris ,it,1,30,30,50,120,-5,0.3,0.7
2025-03-01,Paris,IT,1,40,40,4,60,10,0.2,1.4
2025-03-01,saint-denis,HR,2,-5,10,3,50,2,-0.1,0.4
2025-03-01,,R&D,3,20,0,1,NA,abc,0.0,
not-a-date,Lyon,IT,4,10,10,1,50,1,0.1,0.5
not-a-date,Lyon,IT,4,10,10,1,50,1,0.1,0.5
2025-03-01,Lyon,IT,x,10,10,1,50,1,0.1,0.5
"""
MICRO_SKILLS = """
month,team_id,skill_name,required_people_count,available_people_count
2025-01-01,1,sql,10,4
2025-01-01,1, SQL ,5,5
2025-01-01,1,cloud,5,6
2025-03-01,1,,0,3
2025-03-01,9,ai,-1,2
"""
MICRO_RECRUITMENT = """
month,site,job_family,open_positions,time_to_fill_days,offer_acceptance_rate
2025-01-01,Paris,IT,5,400,0.5
2025-01-01,paris,it,-2,73,1.5
2025-03-01,Saint-Denis,hr,20,73,0.25
"""
MICRO_ROLES = """
job_family,critical_role_flag
IT,1
HR,0
"""


@pytest.fixture(scope="session")
def micro(spark) -> RawSources:
    return RawSources(
        headcount=raw_frame(spark, "headcount_reports", MICRO_HEADCOUNT),
        skills=raw_frame(spark, "skill_reports", MICRO_SKILLS),
        recruitment=raw_frame(spark, "recruitment_reports", MICRO_RECRUITMENT),
        roles=raw_frame(spark, "job_roles", MICRO_ROLES),
    )
