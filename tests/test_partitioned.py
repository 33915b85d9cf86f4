"""Partitioned tables recover from a failure at any point during a write."""

import shutil

import pytest

from barcast.sources import partitioned
from barcast.sources.partitioned import Layout, PartitionedTable
from tests.support import table, values, week

SCHEMA = "symbol string, ts date, value int"
EXISTING_ROWS = [("A", week(0), 1), ("A", week(10), 2), ("B", week(0), 3)]
JANUARY = "bucket=0/period=2024-01-01"
MARCH = "bucket=0/period=2024-03-01"


def open_partitioned_table(spark, path, layout=Layout("month", buckets=1)):
    return PartitionedTable(
        spark, str(path), SCHEMA, layout.settled(spark, str(path)).levels("ts")
    )


def upsert(spark, target, rows):
    updates_df = table(spark, SCHEMA, rows)
    target.replace(
        target.partitions_of(updates_df), updates_df.select("symbol", "ts"), updates_df
    )


@pytest.fixture
def stored(spark, tmp_path):
    target = open_partitioned_table(spark, tmp_path)
    upsert(spark, target, EXISTING_ROWS)
    return target


def test_upsert_rewrites_only_affected_partitions(spark, stored, tmp_path):
    march_files = list(tmp_path.glob(f"{MARCH}/*.parquet"))
    upsert(spark, stored, [("A", week(0), 9)])
    assert values(spark.read.parquet(str(tmp_path)), "value") == [(2,), (3,), (9,)]
    assert march_files and list(tmp_path.glob(f"{MARCH}/*.parquet")) == march_files


def test_replace_can_delete_last_row_in_partition(spark, stored):
    delete_keys_df = table(spark, "symbol string, ts date", [("A", week(10))])
    stored.replace(
        stored.partitions_of(delete_keys_df), delete_keys_df, table(spark, SCHEMA, [])
    )
    assert values(stored.read(), "value") == [(1,), (3,)]


def test_overwrite_truncates_listed_partitions_with_no_new_rows(spark, stored):
    stored.overwrite(
        [("0", "2024-03-01"), ("0", "2024-04-01")],
        table(spark, SCHEMA, [("C", week(20), 4)]),
    )
    assert values(stored.read(), "value") == [(1,), (3,), (4,)]
    assert stored.partitions_below(("0",)) == [
        ("0", "2024-01-01"),
        ("0", "2024-03-01"),
        ("0", "2024-05-01"),
    ]


def test_compacts_only_partitions_exceeding_max_appends(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_APPENDS", 2)
    for rows in (EXISTING_ROWS, EXISTING_ROWS[:1]):
        stored.append(table(spark, SCHEMA, rows))
    stored.compact(stored.partitions_below(("0",)), lambda df: df.distinct())
    assert values(stored.read(), "value") == [(1,), (2,), (2,), (3,)]
    assert len(list(tmp_path.glob(f"{JANUARY}/*.parquet"))) == 1


def test_reopened_table_keeps_original_layout(spark, stored, tmp_path):
    upsert(
        spark,
        open_partitioned_table(spark, tmp_path, Layout("year", buckets=7)),
        [("A", week(10), 9)],
    )
    assert values(stored.read(), "value") == [(1,), (3,), (9,)]


@pytest.mark.parametrize(("grain", "buckets"), [("hour", 1), ("week", 0)])
def test_rejects_invalid_layout(grain, buckets):
    with pytest.raises(ValueError, match="a layout needs"):
        Layout(grain, buckets)


def test_recovers_partition_lost_during_interrupted_replace(
    spark, stored, tmp_path, monkeypatch
):
    def fail_mid_overwrite(*_, **__):
        for file in tmp_path.glob(f"{JANUARY}/*.parquet"):
            file.unlink()
        raise InterruptedError

    monkeypatch.setattr(stored, "overwrite", fail_mid_overwrite)
    with pytest.raises(InterruptedError):
        upsert(spark, stored, [("A", week(0), 9)])
    reopened = open_partitioned_table(spark, tmp_path)
    upsert(spark, reopened, [("A", week(0), 9)])
    assert values(reopened.read(), "value") == [(2,), (3,), (9,)]


def test_append_does_not_commit_stale_files_from_failed_append(spark, stored, tmp_path):
    stale_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000" / MARCH
    )
    stale_dir.mkdir(parents=True)
    shutil.copyfile(
        next(tmp_path.glob(f"{MARCH}/*.parquet")),
        stale_dir / "part-00000-stale.parquet",
    )
    stored.append(table(spark, SCHEMA, [("C", week(0), 4)]))
    assert values(stored.read(), "value") == [(1,), (2,), (3,), (4,)]
