import pytest

from fareloom.llm import queries
from fareloom.llm.decontamination import OverlapRules, drop_contaminated, find_overlap
from fareloom.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    get_physical_plan,
    prose,
    run_duckdb_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = prose(20, 20).split()
# The benchmark items and documents are synthetic.
BENCHMARK = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[7:])),
    (9, " ".join(QUESTION[7:])),
    (3, "Où est-il?"),
    (4, "est il la"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
TEXTS = [
    f"😀 é… {', '.join(QUESTION).upper()}! {prose(21, 30)}",
    " ".join(QUESTION[:12]),
    f"{' '.join(QUESTION[:13])} {prose(22, 247)}",
    f"{' '.join(QUESTION[:13])} {prose(22, 248)}",
    "Mais Où EST il, la clé? A nameless_item.",
    "doù est ils",
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_SCHEMA, BENCHMARK)


def test_overlap_matches_reference_sql_on_edge_cases(spark, benchmark, tmp_path):
    docs_df = documents(spark, TEXTS + EDGE_CASE_ROWS)
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    with_conflicting_columns(benchmark).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected = run_duckdb_sql(BENCHMARK_OVERLAP, documents=docs_df, benchmark=benchmark)
    assert_same_rows(queries.benchmark_overlap(spark, str(tmp_path)), expected)


def test_overlap_matches_reference_sql_on_sample_data(spark, small):
    tables = {
        name: queries.read_table(spark, small.folder, name)
        for name in ("documents", "benchmark")
    }
    assert_same_rows(
        queries.benchmark_overlap(spark, small.folder),
        run_duckdb_sql(BENCHMARK_OVERLAP, **tables),
    )


def test_span_offsets_index_original_text(spark, benchmark):
    rows = sorted(
        find_overlap(
            with_conflicting_columns(documents(spark, TEXTS)), benchmark
        ).collect()
    )
    passages = [[row.text[span.start : span.end] for span in row.spans] for row in rows]
    assert passages[0] == [", ".join(QUESTION).upper()] and rows[0].item_ids == [
        "10",
        "9",
    ]
    assert passages[4] == ["Où EST il, la", "nameless_item"] and rows[4].item_ids == [
        "3",
        "4",
    ]
    assert [row.contaminated for row in rows] == [True, False, True, False, True, False]
    assert_only_columns_replaced(rows, "n_words", "contaminated")


def test_splitting_benchmark_across_automata_preserves_results(spark, benchmark):
    docs_df = documents(spark, TEXTS * 2 + [None])
    multi_automaton_df = find_overlap(
        docs_df, benchmark, OverlapRules(automaton_bytes=70)
    )
    assert sorted(multi_automaton_df.collect()) == sorted(
        find_overlap(docs_df, benchmark).collect()
    )


def test_questions_and_answers_are_matched_separately(spark):
    items_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Who is it?", "Nobody else")],
    )
    overlap_df = find_overlap(
        documents(spark, ["nobody else", "it nobody"]),
        items_df,
        OverlapRules(item_columns=("question", "answer")),
    )
    assert collect_sorted_rows(overlap_df, "doc_id", "n_hit") == [(1, 2), (2, 0)]


def test_drop_contaminated_scans_once_and_preserves_columns(spark, benchmark):
    docs_df = with_conflicting_columns(documents(spark, [*TEXTS, None]))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    rows = clean_df.collect()
    assert (
        sorted(row.doc_id for row in rows) == [2, 4, 6, 7]
        and clean_df.dtypes == docs_df.dtypes
    )
    assert_only_columns_replaced(rows)


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert find_overlap(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        documents(spark, TEXTS), benchmark.limit(0)
    ).count() == len(TEXTS)
