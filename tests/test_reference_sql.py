"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from teamlens import jobs
from teamlens.operators.reference_sql import all_reference_sql

from .compare import assert_same_rows

TABLES = ("headcount_reports", "skill_reports", "recruitment_reports", "job_roles")
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
        connections[folder] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(all_reference_sql()))
def test_query_matches_reference_sql(spark, data_dir, duck, folder, name, scratch):
    job = getattr(jobs, name)
    kwargs = {"output_dir": scratch} if "output_dir" in job.__code__.co_varnames else {}
    got = job(spark, f"{data_dir}/{folder}", **kwargs).toPandas()
    expected = duck[folder].execute(all_reference_sql()[name]).df()
    assert_same_rows(got, expected)
