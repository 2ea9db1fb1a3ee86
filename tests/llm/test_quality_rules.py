import random
import re

from fareloom.llm import queries
from fareloom.llm.quality_rules import apply_quality_rules
from fareloom.llm.queries_sql import TEXT_MEASURES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    get_physical_plan,
    prose,
    run_duckdb_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic copyright notice for the tests.
COPYRIGHT_NOTICE = "Copyright {} by the site. All rights reserved!"


def test_text_metrics_match_reference_sql_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        " \n",
        "#|",
        "\r",
        "😀 ",
        "ab c ",
        "a bc ",
    ]
    docs_df = documents(
        spark,
        ["".join(rng.choices(fragments, k=size)) for size in range(120)]
        + EDGE_CASE_ROWS,
    )
    expected = run_duckdb_sql(TEXT_MEASURES, documents=docs_df)
    assert_same_rows(
        apply_quality_rules(with_conflicting_columns(docs_df)).select(
            expected.column_names
        ),
        expected,
    )


def test_sample_documents_match_reference_sql_without_python_udfs(spark, small):
    quality_df = queries.check_quality_rules(spark, small.folder)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(quality_df))
    expected = run_duckdb_sql(
        TEXT_MEASURES, documents=queries.read_table(spark, small.folder, "documents")
    )
    result = quality_df.toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    assert all(
        row["kept"] == (not row["base_failed"] and not row["depleted"])
        for row in result.to_pylist()
    )


def test_boilerplate_lines_are_removed_by_per_host_frequency(spark):
    def make_host_docs(
        host: str | None, with_notice: int, without_notice: int
    ) -> list[dict]:
        lines_per_doc = [
            [prose(seed, 60), "----", COPYRIGHT_NOTICE.format(seed)]
            for seed in range(with_notice + without_notice)
        ]
        return [
            {"source": host, "text": "\n".join(lines[: 2 + (i < with_notice)])}
            for i, lines in enumerate(lines_per_doc)
        ]

    duplicate_docs = [{"source": "copies", "text": prose(50, 60)}] * 30
    stub_docs = [
        {"source": "stubs", "text": f"{prose(51, 70)}\n{prose(seed, 5)}"}
        for seed in range(11)
    ]
    host_docs = (
        make_host_docs("over", 11, 20)
        + make_host_docs("at the limit", 10, 20)
        + make_host_docs("small", 4, 3)
        + make_host_docs("half", 4, 4)
    )
    docs_df = documents(
        spark, host_docs + make_host_docs(None, 11, 0) + duplicate_docs + stub_docs
    )
    rows = apply_quality_rules(with_conflicting_columns(docs_df)).collect()

    assert len(rows) == docs_df.count()
    assert {row.source for row in rows if row.n_removed_lines} == {
        "over",
        "small",
        None,
        "stubs",
    }
    assert {row.source for row in rows if "Copyright" in row.clean_text} == {
        "at the limit",
        "half",
    }
    assert all(
        row.kept == (row.source != "stubs") and not row.base_failed for row in rows
    )
    assert all(
        row.clean_text == row.text.partition("\nCopyright")[0]
        for row in rows
        if row.source == "over"
    )
    assert_only_columns_replaced(rows, "n_words", "kept")


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
