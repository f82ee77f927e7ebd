"""Release of a new gold table only when its checks pass.

The new table is written beside the current release, checked as written, and committed only if
every check passes. Until then, and after a failed check, readers see the previous release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.operators.dictionary import data_dictionary_check, document_gold
from teamlens.operators.gold import GoldBuild
from teamlens.session import new_run_id
from teamlens.sources import published

TOTALS = ("headcount_actual", "headcount_planned", "voluntary_leavers")
TOLERANCE = 1e-9
CHECK_SCHEMA = "check_name string, measured double, expected double, passed boolean, released boolean"


def _totals(rows: DataFrame) -> dict[str, float]:
    sums = (F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in TOTALS)
    return rows.agg(F.count(F.lit(1)).cast("double").alias("gold_rows"), *sums).first().asDict()


def release_checks(gold: DataFrame, build: GoldBuild) -> list[tuple[str, float, float, bool]]:
    """(name, measured, expected, passed) of each check of ``gold`` against the consolidated sources.

    Row count and totals must equal those of the team months: a role label held twice repeats gold rows.
    No documented rule may be broken, and the latest month must have skill and recruitment
    reports, or else a source wasn't delivered.
    """
    measured, expected = _totals(gold), _totals(build.team_month)
    measured["dictionary_rules"] = float(data_dictionary_check(gold).agg(F.sum("violations")).first()[0])
    expected["dictionary_rules"] = 0.0
    checks = []
    for name, value in measured.items():
        agrees = abs(value - expected[name]) <= TOLERANCE * max(abs(value), abs(expected[name]))
        checks.append((name, value, expected[name], agrees and (name != "gold_rows" or value > 0)))
    latest = gold.agg(F.max("month")).first()[0]
    for name, source in (("skills_latest", build.skill_summary), ("recruitment_latest", build.recruitment)):
        rows = source.filter(F.col("month") == F.lit(latest).cast("date")).count()
        checks.append((name, float(rows), 1.0, rows >= 1))
    return checks


def publish_gold_if_valid(build: GoldBuild, base: str) -> DataFrame:
    """Build gold and make it the release at ``base`` if all checks pass; one row per check."""
    spark, run = build.team_month.sparkSession, new_run_id()
    with build.shared_consolidations():
        folder = published.write_run(document_gold(build.gold), base, run, partition_by=("month",))
        written = spark.read.schema(build.gold.schema).parquet(folder)
        checks = release_checks(written, build)
    released = all(passed for *_, passed in checks)
    if released:
        published.commit(spark, base, run)
    return spark.createDataFrame([(*check, released) for check in checks], CHECK_SCHEMA)
