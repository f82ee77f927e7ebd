"""A stored table whose versions share the months that did not change.

``merge_months`` compares a new state of the table with the stored one, month by month, and
writes files for changed months only. A version is a small manifest that names, for each
month, the run whose files hold it. The manifest is written last: a run that stops
earlier leaves the previous version in place, and running it again gives the same table.
Nothing is deleted, so older versions stay readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from teamlens.sources.published import RUN_COLUMN, write_run

VERSIONS = "_versions"
MANIFEST_SCHEMA = "month date, data_run string, content string"
# Figures that agree to so many decimals are the same; the rest comes from the order of addition.
DECIMALS = 9


def _contents(table: DataFrame) -> dict:
    """A checksum of each month's rows, whatever their order: repeated rows count as often as they occur."""
    values = [F.round(c, DECIMALS) if kind == "double" else F.col(c) for c, kind in table.dtypes]
    row = F.xxhash64(*values).cast("decimal(38,0)")
    content = F.concat_ws(":", F.count(F.lit(1)), F.sum(row), F.sum(row * row % 1_000_003))
    # One row for each month.
    return {r["month"]: r["content"] for r in table.groupBy("month").agg(content.alias("content")).collect()}


def manifest(spark: SparkSession, base: str, version: str | None = None) -> list[Row]:
    """The months of a version (by default the newest), each with the run that wrote its files."""
    try:
        stored = spark.read.schema(f"{MANIFEST_SCHEMA}, {RUN_COLUMN} string").parquet(f"{base}/{VERSIONS}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    wanted = F.lit(version) if version else stored.select(F.max(RUN_COLUMN)).scalar()
    return stored.filter((F.col(RUN_COLUMN) == wanted) & F.col("month").isNotNull()).collect()


def merge_months(table: DataFrame, base: str, run_id: str, months: list | None = None) -> list:
    """Make ``table`` the newest version at ``base``; return the months whose files were written.

    Rows that changed are replaced, new ones added and absent ones dropped, by rewriting
    their months. With ``months``, ``table`` holds those months only and the others stay as
    they are. ``table`` has a date column ``month`` without nulls, and is computed once.
    """
    spark = table.sparkSession
    held = table.persist()
    try:
        contents = _contents(held)
        stored = {r["month"]: r for r in manifest(spark, base)}
        changed = sorted(m for m, content in contents.items() if m not in stored or stored[m]["content"] != content)
        if changed:
            write_run(held.filter(F.col("month").isin(changed)), base, run_id, partition_by=("month",))
    finally:
        held.unpersist()
    runs = {m: run_id if m in changed else stored[m]["data_run"] for m in contents}
    if months is not None:
        others = {m: r for m, r in stored.items() if m not in months}
        runs |= {m: r["data_run"] for m, r in others.items()}
        contents |= {m: r["content"] for m, r in others.items()}
    # A version without months still needs a row, or its manifest would be empty and unseen.
    rows = [(m, runs[m], contents[m]) for m in sorted(contents)] or [(None, None, None)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{base}/{VERSIONS}/{RUN_COLUMN}={run_id}")
    return changed


def read_months(spark: SparkSession, base: str, schema: StructType, version: str | None = None) -> DataFrame:
    """One version of the table, by default the newest; only files of its months are listed."""
    folders = [f"{base}/{RUN_COLUMN}={r['data_run']}/month={r['month']}" for r in manifest(spark, base, version)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.names)
