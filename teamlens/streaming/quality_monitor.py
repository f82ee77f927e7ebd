"""Keep the data-quality report current while report rows stream in.

Two small streaming queries feed the report:

- ``counts``: per source, rows, missing cells and rule violations. These are
  additive, so the state is one running total per source.
- ``distinct``: per source, rows never seen before in the whole history
  (missing forms unified). A streaming aggregation keyed by the row keeps the
  earliest and latest batch time at which each distinct row was seen; a row is
  new as long as both are the same, also if a restart set the clock back. Each
  micro-batch publishes how many rows it saw for the first time. The aggregation combines identical rows
  inside each task before the shuffle, so even a group of copies holding a
  third of a batch arrives as one row per task. A true repeat in the source is
  not new and so counts as a duplicate; a batch replayed after a restart
  republishes the same count under the same batch number and is counted once.

The report is assembled from the latest counts and the per-batch new-row
counts (repeats = rows - distinct rows). The role lookup is static and
audited in batch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from teamlens.operators.quality import (
    canonical_row,
    quality_score,
    row_anomalies,
    row_missing,
    rules_applied,
    source_quality,
)
from teamlens.session import STATE_PARTITIONS, start_with_state_partitions
from teamlens.sources.published import RUN_COLUMN, publish, read_committed_runs, read_published
from teamlens.sources.raw import RAW_SCHEMAS, REPORT_TABLES, ROLES, read_raw
from teamlens.streaming.gold_refresh import read_report_stream

COUNTS_SCHEMA = StructType(
    [
        StructField("source_table", StringType()),
        StructField("row_count", LongType()),
        StructField("missing_values", LongType()),
        StructField("anomalies", LongType()),
    ]
)
NEW_ROWS_SCHEMA = StructType(
    [StructField("source_table", StringType()), StructField("new_rows", LongType())]
)
_BATCH_DIGITS = 12
# The state of seen rows grows with the whole history, so it is split finely.
SEEN_PARTITIONS = 128


def _per_row(spark: SparkSession, landing_dir: str, max_files_per_trigger=None) -> DataFrame:
    parts = []
    for table in REPORT_TABLES:
        raw = read_report_stream(spark, landing_dir, table, max_files_per_trigger)
        parts.append(
            raw.select(
                F.lit(table).alias("source_table"),
                row_missing(raw).alias("missing"),
                row_anomalies(table).alias("anomalies"),
                F.sha2(F.to_json(canonical_row(raw)), 256).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_id(batch_id: int) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{batch_id:0{_BATCH_DIGITS}d}-{stamp}"


def _publish_counts(base: str):
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch, base, _run_id(batch_id))

    return publish_batch


def _publish_new_rows(base: str):
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("source_table").agg(
            F.count_if(F.col("earliest") == F.col("latest")).alias("new_rows")
        )
        publish(fresh, base, _run_id(batch_id))

    return publish_batch


def start_quality_streams(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = SEEN_PARTITIONS,
) -> list[StreamingQuery]:
    """Start the two monitor streams; returns the running queries.

    ``state_partitions`` sets how the state of
    seen rows is split; it is fixed when the checkpoint is created.
    """
    rows = _per_row(spark, landing_dir, max_files_per_trigger)
    counts = rows.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("missing").cast("bigint").alias("missing_values"),
        F.sum("anomalies").cast("bigint").alias("anomalies"),
    )
    # current_timestamp() is the micro-batch's own time, fixed in the offset
    # log, so a replayed batch sees the same value.
    seen = (
        rows.withColumn("seen_at", F.current_timestamp())
        .groupBy("source_table", "row")
        .agg(F.min("seen_at").alias("earliest"), F.max("seen_at").alias("latest"))
    )
    queries = []
    for name, frame, mode, sink, partitions in (
        ("counts", counts, "complete", _publish_counts, min(STATE_PARTITIONS, state_partitions)),
        ("distinct", seen, "update", _publish_new_rows, state_partitions),
    ):
        writer = (
            frame.writeStream.outputMode(mode)
            .foreachBatch(sink(f"{output_dir}/{name}"))
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(start_with_state_partitions(spark, partitions, writer.start))
    return queries


def monitored_report(spark: SparkSession, output_dir: str, roles_dir: str) -> DataFrame:
    """The quality report assembled from the streams' latest outputs and the static role lookup."""
    counts = read_published(spark, f"{output_dir}/counts", COUNTS_SCHEMA)
    per_batch = read_committed_runs(spark, f"{output_dir}/distinct", NEW_ROWS_SCHEMA).withColumn(
        "batch", F.substring(RUN_COLUMN, 1, _BATCH_DIGITS)
    )
    # A batch published twice (replayed after a stop) counts once: its latest run.
    latest = per_batch.groupBy("batch").agg(F.max(RUN_COLUMN).alias(RUN_COLUMN))
    distinct = (
        per_batch.join(latest, ["batch", RUN_COLUMN], "left_semi")
        .groupBy("source_table")
        .agg(F.sum("new_rows").alias("distinct_rows"))
    )
    tables = spark.createDataFrame(
        [(t, len(RAW_SCHEMAS[t].fields)) for t in REPORT_TABLES],
        "source_table string, column_count bigint",
    )
    joined = tables.join(counts, "source_table", "left").join(distinct, "source_table", "left")
    rows = F.coalesce("row_count", F.lit(0))
    duplicates = rows - F.coalesce("distinct_rows", F.lit(0))
    missing = F.coalesce("missing_values", F.lit(0))
    anomalies = F.coalesce("anomalies", F.lit(0))
    reports = joined.select(
        "source_table",
        rows.cast("bigint").alias("row_count"),
        F.col("column_count").cast("bigint"),
        missing.cast("bigint").alias("missing_values"),
        duplicates.cast("bigint").alias("duplicate_rows"),
        anomalies.cast("bigint").alias("anomalies"),
        quality_score(rows, F.col("column_count"), missing, duplicates, anomalies).alias(
            "quality_score"
        ),
        F.create_map(*(F.lit(x) for t in REPORT_TABLES for x in (t, rules_applied(t))))[
            F.col("source_table")
        ].alias("rules_applied"),
    )
    return reports.unionByName(source_quality(read_raw(spark, roles_dir, ROLES), ROLES))
