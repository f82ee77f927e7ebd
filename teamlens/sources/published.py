"""Publishing results as versioned folders, and reading them back.

A run never deletes an earlier output. Each output is written to a new
folder ``<base>/run_id=<id>/`` and then recorded in ``<base>/_commits/``.
Readers take the newest committed run. A run that fails half-way leaves no
commit record, so readers keep seeing the previous output, and a rerun after a
stop writes a fresh folder instead of patching a partial one. Old runs are
kept for audit and removed by the platform's retention policy.
"""

from __future__ import annotations

import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from teamlens.operators.gold import GOLD_COLUMNS

RUN_COLUMN = "run_id"
COMMITS = "_commits"

# Export name of each gold column that is renamed on publication.
EXPORT_NAMES = {
    "month": "mois",
    "team_id": "equipe",
    "job_family": "metier",
    "headcount_actual": "effectif_reel",
    "headcount_planned": "effectif_planifie",
    "headcount_gap": "ecart_effectif",
    "attrition_rate": "taux_attrition",
    "voluntary_leavers": "departs_volontaires",
    "open_positions": "recrutements_ouverts",
    "recruitment_tension": "tension_recrutement",
    "skills_available": "competences_critiques_disponibles",
    "skills_required": "competences_critiques_requises",
    "skill_coverage": "couverture_competences_critiques",
    "collective_risk": "indicateur_risque_collectif",
    "critical_role_flag": "role_critique",
}
EXPORT_ORDER = ("mois", "site", "metier", "equipe")

_GOLD_TYPES = {
    "month": DateType(),
    "site": StringType(),
    "team_id": LongType(),
    "job_family": StringType(),
    "critical_role_flag": IntegerType(),
    "skills_under_covered": LongType(),
    "critical_skill_names": StringType(),
}

EXPORT_SCHEMA = StructType(
    [
        StructField(EXPORT_NAMES.get(c, c), _GOLD_TYPES.get(c, DoubleType()), True)
        for c in GOLD_COLUMNS
    ]
)

# Nulls are written as empty fields and empty strings as a quoted "", so the two
# stay distinct after a round trip; embedded quotes are doubled.
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""'}
# On read, an unquoted empty field is null and a quoted "" arrives as this
# private-use marker, which is mapped back to the empty string.
EMPTY_MARK = "\ue000"
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
}


class OutputUnreadable(RuntimeError):
    """A published output is missing or can't be opened."""


def export_gold(gold: DataFrame) -> DataFrame:
    """Gold under its export names, in publication column order, sorted by key."""
    return gold.select(*(F.col(c).alias(EXPORT_NAMES.get(c, c)) for c in GOLD_COLUMNS)).orderBy(
        *EXPORT_ORDER
    )


def _writer(df: DataFrame, fmt: str, partition_by: tuple[str, ...] = ()):
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.options(**CSV_WRITE_OPTIONS)
    return w


def publish(
    df: DataFrame,
    base: str,
    run_id: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write ``df`` as run ``run_id`` of the output at ``base`` and commit it; return the folder written."""
    folder = write_run(df, base, run_id, fmt, partition_by)
    commit(df.sparkSession, base, run_id, fmt)
    return folder


def write_run(
    df: DataFrame,
    base: str,
    run_id: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write ``df`` as run ``run_id`` of the output at ``base``, not yet visible to readers.

    Returns the folder written. Row order within the written files follows the
    DataFrame's order (a global sort writes range-ordered part files).
    ``partition_by`` lays the run out in column-value folders, so readers that
    filter on those columns prune whole folders.
    """
    folder = f"{base}/{RUN_COLUMN}={run_id}"
    if partition_by:
        # Rebalance on the folder columns so each task writes few folders;
        # adaptive execution splits large folders and merges small ones.
        df = df.hint("rebalance", *partition_by)
    _writer(df, fmt, partition_by).save(folder)
    return folder


def commit(spark: SparkSession, base: str, run_id: str, fmt: str = "parquet") -> None:
    """Record run ``run_id`` at ``base``: from now on readers see it."""
    spark.createDataFrame([(run_id, fmt)], "run_id string, format string").write.mode(
        "errorifexists"
    ).parquet(f"{base}/{COMMITS}/{RUN_COLUMN}={run_id}")


def latest_committed_run(spark: SparkSession, base: str):
    """Scalar-subquery column holding the newest committed run id of ``base``."""
    commits = spark.read.schema("format string, run_id string").parquet(f"{base}/{COMMITS}")
    return commits.select(F.max(RUN_COLUMN)).scalar()


def has_commit(spark: SparkSession, base: str) -> bool:
    """Whether any run of the output at ``base`` was committed."""
    try:
        spark.read.schema("format string, run_id string").parquet(f"{base}/{COMMITS}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def read_published(
    spark: SparkSession,
    base: str,
    schema: StructType,
    fmt: str = "parquet",
    run_id: str | None = None,
    commits: str | None = None,
) -> DataFrame:
    """One committed run of an output, bound to ``schema`` by column name.

    Without ``run_id`` this is the newest committed run at the time the
    DataFrame is evaluated; pass the id returned by ``publish`` to pin a
    version. ``commits`` names the folder of the commit records if several
    outputs share them. An output that can't be read raises ``OutputUnreadable``.
    """
    full = StructType(list(schema.fields) + [StructField(RUN_COLUMN, StringType(), True)])
    try:
        reader = spark.read.schema(full)
        if fmt == "csv":
            reader = reader.options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE")
        data = reader.format(fmt).load(base)
        wanted = F.lit(run_id) if run_id else latest_committed_run(spark, commits or base)
        out = data.filter(F.col(RUN_COLUMN) == wanted).drop(RUN_COLUMN)
        out.schema  # resolve now so that a missing folder is reported here
        return out
    except Exception as err:
        raise OutputUnreadable(f"output at {base} can't be read: {err}") from err


def read_committed_runs(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Every committed run of an output, with its ``run_id`` column."""
    full = StructType(list(schema.fields) + [StructField(RUN_COLUMN, StringType(), True)])
    commits = spark.read.schema("format string, run_id string").parquet(f"{base}/{COMMITS}")
    data = spark.read.schema(full).parquet(base)
    return data.join(commits.select(RUN_COLUMN), RUN_COLUMN, "left_semi")


def write_export(gold: DataFrame, base: str, run_id: str) -> str:
    """Publish gold as a sorted, headed, delimited-text folder (nulls as empty fields)."""
    return publish(export_gold(gold), base, run_id, fmt="csv")


def read_published_gold(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Read the exported gold back, binding columns by header name to declared types.

    Fields are read as text and converted by name (never inferred or bound by
    position): an empty field is null and an invalid date in ``mois`` becomes
    null rather than failing. A missing folder gives zero rows with the same
    columns and a warning.
    """
    try:
        data = spark.read.options(**CSV_READ_OPTIONS).csv(base)
        present = set(data.columns)
        wanted = F.lit(run_id) if run_id else latest_committed_run(spark, base)
        raw = data.filter(F.col(RUN_COLUMN) == wanted)
        raw.schema
    except Exception as err:
        reason = "no published output" if "PATH_NOT_FOUND" in str(err) else "unreadable output"
        warnings.warn(f"{reason} at {base}: {err}", stacklevel=2)
        return spark.createDataFrame([], EXPORT_SCHEMA)
    typed = []
    for f in EXPORT_SCHEMA.fields:
        if f.name not in present:
            typed.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            typed.append(F.try_to_date(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, StringType):
            typed.append(F.when(c == EMPTY_MARK, F.lit("")).otherwise(c).alias(f.name))
        else:
            typed.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*typed)


def conform_columns(
    df: DataFrame, columns: list[str], numeric_defaults: dict[str, float] | None = None
) -> DataFrame:
    """Project ``columns`` from a published table that may lack some of them.

    Absent columns come back null; for the measures in ``numeric_defaults``, an
    absent, null or non-numeric value becomes that default. Lets a reader of an
    older or partial output keep working without failing on its schema.
    """
    defaults = numeric_defaults or {}
    present = set(df.columns)
    out = []
    for name in columns:
        if name in defaults:
            value = F.col(name).cast("string").try_cast("double") if name in present else F.lit(None)
            out.append(F.coalesce(value, F.lit(float(defaults[name]))).alias(name))
        elif name in present:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return df.select(*out)
