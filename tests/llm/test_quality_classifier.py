import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.boosting import AdditiveModel
from fareloom.llm.columns import bounded_sample
from fareloom.llm.quality_classifier import FEATURES, train_quality_classifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    in_order,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_pairwise_term_learns_interaction_missed_by_main_effects():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:2000], labels[:2000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.log_odds(features[2000:]) > 0) == labels[2000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95

    bins = [
        int((edges < value).sum())
        for edges, value in zip(pairwise_model.edges, features[0])
    ]
    term_sum = sum(
        values[tuple(bins[feature] for feature in term)]
        for term, values in pairwise_model.tables.items()
    )
    assert pairwise_model.log_odds(features[:1])[0] == pytest.approx(
        pairwise_model.intercept + term_sum
    )


def test_classifier_predicts_labels_of_held_out_documents(spark, medium):
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium.folder, "labels"), "doc_id", "quality"
        )
    )
    rows = queries.classify_quality(spark, medium.folder).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_classifier_handles_edge_case_rows_and_labels(spark):
    texts = [
        prose(doc_id, 60) if doc_id % 2 else "BUY!!! $$$ " * (20 + doc_id)
        for doc_id in range(1, 41)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(1, 31)] + [
        (1, 1),
        (3, 0),
        (None, 0),
        (5, None),
        (7, 9),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts + EDGE_CASE_ROWS))
    classifier = train_quality_classifier(
        docs_df, table(spark, LABELS_SCHEMA, [*labels, (1100, 1), (1000, 0)])
    )
    assert all(set(term) <= set(FEATURES) for term in classifier.lookup_tables())

    rows = classifier.score(docs_df).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(texts + EDGE_CASE_ROWS) and all(
        0 <= row.score == scores[row.text] <= 1 for row in rows
    )
    assert scores[None] == scores[""]
    assert all(
        row.predicted == row.doc_id % 2 for row in rows if row.doc_id in range(31, 41)
    )
    assert_only_columns_replaced(rows, "score", "predicted")

    filtered_rows = classifier.keep_good(docs_df).collect()
    assert in_order(row[:2] for row in filtered_rows) == in_order(
        row[:2] for row in rows if row.predicted
    )
    assert_only_columns_replaced(filtered_rows)


def test_empty_training_set_scores_one_half_and_threshold_is_inclusive(spark):
    classifier = train_quality_classifier(
        documents(spark, []), table(spark, LABELS_SCHEMA, []), threshold=0.5
    )
    assert (
        collect_sorted_rows(
            classifier.score(documents(spark, ["words", None])), "score", "predicted"
        )
        == [(0.5, 1)] * 2
    )
    assert classifier.score(documents(spark, [])).collect() == []


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            bounded_sample(spark.range(0, 5000, numPartitions=num_partitions), 100)
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(set(first)) == 100
