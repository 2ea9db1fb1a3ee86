"""Tests for the corpus pipeline. The documents, email address and benchmark item are synthetic."""

import pytest

import corpus_pipeline
from fareloom.llm.__main__ import main
from fareloom.llm.packing import tokenize_pieces
from fareloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    in_order,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import Stop, list_data_files, stop

ITEM = prose(500, 30)
ADDRESS = "jo.doe42@mail.example.com"
HIGH_QUALITY_DOCS = [
    {"doc_id": i, "text": prose(100 + i, 60 + 10 * i)} for i in range(30)
]
LOW_QUALITY_DOCS = [
    {"doc_id": 30 + i, "text": "BUY!!! $$$ " * (20 + i)} for i in range(30)
]
INJECTED_DOCS = [
    {"doc_id": 60, "text": "WIN!!! ### " * 40},
    {"doc_id": 61, "text": HIGH_QUALITY_DOCS[5]["text"].capitalize()},
    {"doc_id": 62, "text": f"{prose(501, 100)} {ITEM}"},
    {"doc_id": 63, "text": f"{prose(502, 200)} {ADDRESS}"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [
        (row["doc_id"], int(row in HIGH_QUALITY_DOCS))
        for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS
    ]
    documents(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ).write.parquet(str(path / "documents.parquet"))
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    table(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_only_clean_documents_are_packed(spark, folder, tmp_path):
    packed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    for df in (packed_df, spark.read.parquet(str(tmp_path / "pseudonyms"))):
        assert sorted(row.doc_id for row in df.collect()) == [*range(30), 63]


def test_interrupted_run_resumes_and_writes_expected_token_ids(
    spark, folder, tmp_path, monkeypatch
):
    argv = ["--data", folder, "--output", str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(corpus_pipeline, "drop_contaminated", stop)
        corpus_pipeline.main(argv)
    files_before_resume = list_data_files(tmp_path)
    with pytest.raises(FileExistsError, match="near_duplicates"):
        corpus_pipeline.main(argv)
    for _ in range(2):
        corpus_pipeline.main([*argv, "--resume"])
    assert files_before_resume < list_data_files(tmp_path) and not list(
        tmp_path.glob("_*")
    )

    docs_df, sequences_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("pseudonyms", "sequences")
    )
    pieces = [
        row.ids[4 * start : 4 * end]
        for row in sequences_df.collect()
        for start, end in zip(row.offsets, [*row.offsets[1:], 4096])
    ]
    assert len(pieces) == 31 and sorted(pieces) == sorted(
        row.ids for row in tokenize_pieces(docs_df).collect()
    )


def test_cli_runs_single_job(spark, folder, tmp_path):
    main(["benchmark-overlap", "--data", folder, "--output", str(tmp_path / "overlap")])
    assert (
        spark.read.parquet(str(tmp_path / "overlap"))
        .filter("contaminated")
        .first()
        .doc_id
        == 62
    )


def test_stages_handle_edge_cases_independently_and_preserve_columns(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, HIGH_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS)
    )
    stage_outputs = [
        materialize(stage(spark, docs_df, folder))
        for _, stage in corpus_pipeline.STAGES
    ]
    filtered, deduped, decontaminated, masked, packed = (
        df.collect() for df in stage_outputs
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    assert_only_columns_replaced(filtered + deduped + decontaminated + masked)

    regular_ids = {row["doc_id"] for row in HIGH_QUALITY_DOCS + INJECTED_DOCS}
    assert [
        regular_ids - {row.doc_id for row in rows}
        for rows in (filtered, deduped, decontaminated)
    ] == [{60}, {61}, {62}]
    assert (
        len(decontaminated) + 1
        == len(masked)
        == sum(row.piece == 0 for row in packed)
        == docs_df.count()
    )
    assert in_order(row for row in masked if row.doc_id != 63) == in_order(
        docs_df.filter("NOT doc_id <=> 63").collect()
    )
    [masked_row] = (row for row in masked if row.doc_id == 63)
    assert ADDRESS not in masked_row.text and masked_row.n_chars == len(masked_row.text)


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        stage(spark, documents(spark, []), folder).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
