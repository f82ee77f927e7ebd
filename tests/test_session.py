"""Session helpers: shared folders, run ids, cut-off parsing and stream state partitions."""

import datetime as dt

from teamlens.session import new_run_id, output_root, shared_root, start_with_state_partitions
from teamlens.sources.raw import as_utc_instant


def test_shared_root_uses_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root and root in spark.sparkContext.getCheckpointDir()
    assert output_root(spark, "/x/y/") == "/x/y"
    assert output_root(spark).startswith(root)


def test_run_ids_sort_by_time_and_differ():
    a, b = new_run_id(), new_run_id()
    assert a != b and a[:15] <= b[:15]


def test_cutoffs_without_zone_are_utc():
    assert as_utc_instant("2025-06-01 00:00:00") == dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    aware = dt.datetime(2025, 6, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert as_utc_instant(aware) == aware


def test_state_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    seen = start_with_state_partitions(spark, 3, lambda: spark.conf.get("spark.sql.shuffle.partitions"))
    assert seen == "3" and spark.conf.get("spark.sql.shuffle.partitions") == before
