"""Tests for each corpus pipeline stage on documents with known outcomes. Toxic terms and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from barcast.llm.tables import SCHEMAS, materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import table, values

BENCHMARK_ITEM = generate_text(40, 7000)
CLEAN_DOCS = [(n, generate_text(200, n), "abc"[n % 3]) for n in range(60)]
TOXIC_DOCS = [
    (
        100 + n,
        f"{generate_text(40, 100 + n)} glorbix {generate_text(40, 200 + n)} glorbix",
        "a",
    )
    for n in range(12)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1], "b"), (201, CLEAN_DOCS[1][1].upper(), "b")]
CONTAMINATED_DOCS = [
    (300, f"{generate_text(100, 300)} {BENCHMARK_ITEM} {generate_text(100, 301)}", "c")
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    make_documents(spark, CLEAN_DOCS + TOXIC_DOCS).write.parquet(
        str(path / "documents.parquet")
    )
    table(spark, SCHEMAS["labels"], labels).write.parquet(str(path / "labels.parquet"))
    table(spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, folder):
    docs_df = make_documents(
        spark,
        CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_ROWS,
    )
    columns = docs_df.columns
    ids_by_stage = [[doc_id for (doc_id,) in values(docs_df, "doc_id")]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        ids_by_stage.append([doc_id for (doc_id,) in values(docs_df, "doc_id")])
        assert docs_df.columns == columns
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert dropped_ids == [{row[0] for row in TOXIC_DOCS}, {200, 201, 902, 903}, {300}]
    assert all(ids_by_stage[-1].count(row[0]) == 3 for row in CLEAN_DOCS)
    packs_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    first_chunks_df = packs_df.selectExpr(
        "inline(arrays_zip(doc_ids, token_offsets))"
    ).filter("token_offsets = 0")
    assert [doc_id for (doc_id,) in values(first_chunks_df, "doc_ids")] == ids_by_stage[
        -1
    ]


def test_empty_input_returns_no_packs(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
