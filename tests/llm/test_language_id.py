from collections.abc import Iterator

import numpy as np
import pytest

from fareloom.llm import queries
from fareloom.llm.language_id import train_language_identifier
from fareloom.llm.lattice import Lattice, PieceTrie
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = PieceTrie([b" a", b"ab", b"ba", b"aba", b" abab", b"bab", "é".encode()])
WORDS = [b"a", b"ababa", b"babab", "baé".encode(), b"zz"]
LOG_PROBABILITIES = np.log(
    np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T.copy()
)


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(text[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        sum(
            np.exp(LOG_PROBABILITIES[piece_ids].sum(axis=0))
            for piece_ids in enumerate_segmentations(b" " + word)
        )
        for word in WORDS
    ]
    assert Lattice(PIECES, WORDS).log_likelihoods(LOG_PROBABILITIES) == pytest.approx(
        np.log(expected)
    )


def test_long_word_is_scored_without_truncation():
    piece_ids = [
        PIECES.pieces.index(bytes([byte])) for byte in b" " + b"z" * 5000 + b"q"
    ]
    [actual] = Lattice(PIECES, [b"z" * 5000 + b"q"]).log_likelihoods(LOG_PROBABILITIES)
    assert actual == pytest.approx(LOG_PROBABILITIES[piece_ids].sum(axis=0))


def test_expected_counts_weight_segmentations_by_posterior():
    columns = np.array([0, 1, 0, 1, 1])
    counts = np.array([1, 2, 3, 4, 5])
    expected = np.zeros((len(PIECES), 2))
    for word, column, count in zip(WORDS, columns, counts):
        segmentations = list(enumerate_segmentations(b" " + word))
        likelihoods = np.exp(
            [LOG_PROBABILITIES[piece_ids, column].sum() for piece_ids in segmentations]
        )
        for piece_ids, posterior in zip(segmentations, likelihoods / likelihoods.sum()):
            np.add.at(expected[:, column], piece_ids, posterior * count)
    assert Lattice(PIECES, WORDS).expected_counts(
        LOG_PROBABILITIES, columns, counts
    ) == pytest.approx(expected)


def test_identifies_language_of_held_out_documents(spark, medium):
    labels = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium.folder, "documents"), "doc_id", "lang"
        )
    )
    rows = queries.identify_languages(spark, medium.folder).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_identify_handles_edge_cases_and_ties(spark):
    greek_docs = [
        {"text": prose(seed, 40, "αβγδεζηθ"), "lang": "el"} for seed in range(3)
    ]
    tied_docs = [{"text": prose(4, 200), "lang": lang} for lang in ("nb", "da")]
    invalid_docs = [
        {"text": None, "lang": "xx"},
        {"text": "1 2 3", "lang": "xx"},
        {"text": "abc", "lang": None},
    ]
    identifier = train_language_identifier(
        with_conflicting_columns(
            documents(spark, greek_docs + tied_docs + invalid_docs)
        ),
        steps=1,
    )
    assert identifier.languages == ["da", "el", "nb"]
    docs_df = with_conflicting_columns(
        documents(spark, ["δηθα, 12!", "12 + 3", *EDGE_CASE_ROWS])
    )
    rows = identifier.identify(docs_df).collect()
    predictions = {row.text: (row.lang_pred, round(row.score, 2)) for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert predictions["δηθα, 12!"] == ("el", 1) and predictions[prose(1, 80)] == (
        "da",
        0.5,
    )
    assert predictions[None] == predictions[""] == predictions["12 + 3"] == ("und", 0)
    assert_only_columns_replaced(rows, "lang_pred", "score")
    assert collect_sorted_rows(
        identifier.identify(documents(spark, [None])), "lang_pred"
    ) == [("und",)]
    assert identifier.identify(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    identifier = train_language_identifier(documents(spark, []))
    assert collect_sorted_rows(
        identifier.identify(documents(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0)]
