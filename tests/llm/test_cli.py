"""End-to-end test that chains CLI commands through Parquet tables. The credential is fake."""

import pyarrow.parquet as pq
import pytest

from barcast.llm.cli import main
from tests.llm.support import make_documents
from tests.support import values


def test_redacts_mixes_and_shards_documents(spark, tmp_path):
    def run_cli(command, source, target, *options):
        main(
            [
                command,
                "--input",
                str(tmp_path / source),
                "--output",
                str(tmp_path / target),
                *options,
            ]
        )

    rows = [(n, "password: made-up-value", "ab"[n % 2]) for n in range(40)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "raw"))
    (tmp_path / "weights.json").write_text('{"a": 1}')
    run_cli("redact-secrets", "raw", "clean")
    run_cli("mix", "clean", "mixed", "--weights", str(tmp_path / "weights.json"))
    run_cli("shard", "mixed", "shards", "--shards", "4")

    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(output_df, "doc_id", "text") == [
        (n - n % 2, "password: [assign]") for n in range(40)
    ]
    for shard in range(4):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
    with pytest.raises(SystemExit, match="would replace the input"):
        run_cli("redact-secrets", "raw", "raw")
    with pytest.raises(SystemExit, match="exists already"):
        run_cli("remove-copies", "clean", "raw")
    assert spark.read.parquet(str(tmp_path / "raw")).count() == len(rows)
