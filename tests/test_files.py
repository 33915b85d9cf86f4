"""Test table I/O, directory listings and the per-symbol CSV file store."""

import pytest
from pyspark.sql.functions import lit

from barcast.jobs.refresh import archive_responses
from barcast.sources.files import list_names
from barcast.sources.scratch import new_scratch_path
from barcast.sources.symbol_files import describe_files, read_symbol_files
from barcast.sources.tables import collect_bounded, write_table
from tests.awkward import SYMBOLS
from tests.support import at, make_response, table, values

PRICES_CSV = "ts,symbol,adjusted_close,open,high,low,close,volume,dividend_amount\n2024-01-01,A,9,1,2,3,4,5,0\n"


@pytest.mark.parametrize("write", [write_table])
def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_list_names_preserves_special_characters_and_skips_hidden_files(
    spark, tmp_path
):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, str(tmp_path / "absent"))
        == []
    )
    for name in ("a, b", "100%", "_SUCCESS", ".crc"):
        (tmp_path / name).touch()
    assert list_names(spark, str(tmp_path)) == ["100%", "a, b"]


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_symbol_files_round_trip_names_and_bodies(spark, tmp_path):
    names = [*SYMBOLS, ".", "..", "%", "a\nb"]
    rows = [
        make_response(n, name, name, "1\r", "", "2") for n, name in enumerate(names)
    ]
    archive_dir = str(tmp_path / "my files")
    failed_response = make_response(99, ".", ".", status=500)
    assert archive_responses(
        table(spark, "responses", [*rows, failed_response]), archive_dir
    ) == len(rows)
    assert values(read_symbol_files(spark, archive_dir)) == sorted(
        (r["symbol"], r["series"], r["body"]) for r in rows
    )


def test_read_symbol_files_ignores_nested_directories_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "A" / "old").mkdir(parents=True)
    for path in ("A/SMA.csv", "A/old/EMA.csv", "A/notes.txt", "WMA.csv"):
        (tmp_path / path).write_bytes(b"time,SMA\r\n1\r\n\r\n2")
    assert values(describe_files(read_symbol_files(spark, str(tmp_path)))) == [
        ("A", "SMA", "time,SMA", 2, 2)
    ]


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    write_table(
        spark.range(2).withColumn("model", lit("old")), str(tmp_path), ["model"]
    )
    rewritten_df = write_table(
        spark.range(1).withColumn("model", lit("007")), str(tmp_path), ["model"]
    )
    assert values(rewritten_df) == [(0, "007")]
