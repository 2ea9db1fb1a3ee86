import math
import random
import zlib
from collections import Counter

import pytest

from fareloom.llm import language_model, queries
from fareloom.llm.batches import Words
from fareloom.llm.language_model import train_language_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    with_conflicting_columns,
)

FILLER_WORDS = "one two three four five six".split()


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_base_scores(training: list, rows: list) -> list[tuple]:
    counts = Counter(token for row in training for token in tokens(row["text"]))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_row(row) -> tuple:
        freqs = [counts[token] for token in tokens(row["text"])]
        return (
            row["doc_id"],
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )

    return [
        (*row[:3], pytest.approx(row[3], rel=1e-9))
        for row in in_order(map(score_row, rows))
    ]


def extract_base_scores(rows: list) -> list[tuple]:
    return in_order(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    )


@pytest.fixture(scope="module")
def training():
    """Return synthetic documents of "open <filler> shut" and "up <filler> down" phrases, plus edge cases."""
    rng = random.Random(1)
    phrases = [
        f"{first} {filler} {last}"
        for filler in FILLER_WORDS
        for first, last in (("open", "shut"), ("up", "down"))
    ]
    return [
        {"doc_id": doc_id, "text": " ".join(rng.choices(phrases, k=20))}
        for doc_id in range(200)
    ] + EDGE_CASE_ROWS[:7]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(
        with_conflicting_columns(documents(spark, training)), frequent_words=12
    )


def test_counts_are_exact_for_frequent_rare_and_unknown_words(spark, model, training):
    assert 0 < len(model.frequent) <= 12 < model.distinct_tokens
    rows = training[:5] + EDGE_CASE_ROWS
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert extract_base_scores(scored_rows) == reference_base_scores(training, rows)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


@pytest.mark.parametrize("history", [b"", b"open", b"up two", b"never seen before"])
def test_next_token_probabilities_sum_to_one(model, history):
    counts = dict(model.vocabulary.collect())
    words = Words.of([history + b" " + token for token in counts], ends=True)
    lifts = model.context.lifts(words)
    position = len(history.split())
    known_mass = sum(
        (count + 0.5) * 10 ** lifts[words.text == i][position]
        for i, count in enumerate(counts.values())
    )
    assert (known_mass + 0.5) / (
        model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    ) == pytest.approx(1, abs=1e-5)


def test_frequent_words_are_not_rehashed_per_batch(model, monkeypatch):
    original_word_hashes = language_model.word_hashes
    hashed_words = []

    def spy_word_hashes(words):
        hashed_words.extend(words.to_pylist())
        return original_word_hashes(words)

    monkeypatch.setattr(language_model, "word_hashes", spy_word_hashes)
    model.context.lifts(Words.of([b"open one shut up unseen down"]))
    assert hashed_words == [b"unseen"]


def test_predicts_word_from_skip_gram_context(spark, model):
    matched, mismatched = sorted(
        model.score(
            documents(spark, ["open unseen shut", "open unseen down"])
        ).collect()
    )
    assert (
        matched.score - matched.base_score
        > mismatched.score - mismatched.base_score + 0.5
    )


@pytest.mark.parametrize("frequent_words", [language_model.FREQUENT_WORDS, 801])
def test_learns_bigrams_of_rare_words_with_shared_prefixes(spark, frequent_words):
    # Synthetic corpus: 800 words are more frequent than the paired words, whose variants differ only in the last letter.
    common_text = " ".join(f"w{i}" for i in range(800))
    seen_pairs = ["departure-a destination-a", "departure-b destination-b"]
    swapped_pairs = ["departure-a destination-b", "departure-b destination-a"]
    model = train_language_model(
        documents(spark, [common_text] * 100 + seen_pairs * 40),
        frequent_words=frequent_words,
    )
    scores = [
        row.score
        for row in sorted(
            model.score(documents(spark, seen_pairs + swapped_pairs)).collect()
        )
    ]
    assert min(scores[:2]) > max(scores[2:]) + 0.3


def test_next_token_probabilities_sum_to_one_across_classes(
    spark, training, monkeypatch
):
    monkeypatch.setattr(language_model, "CLASS_TOKENS", 2000)
    model = train_language_model(
        documents(spark, training[:200] + [""] * 3000), frequent_words=5
    )
    assert model.class_models.count() > 1 and b"" in model.frequent["token"].to_pylist()
    texts = [b"open " + token for token, _ in model.vocabulary.collect()]
    rows = sorted(
        model.score(documents(spark, [text.decode() for text in texts])).collect()
    )
    words = Words.of(texts, ends=True)
    lifts, known_mass = model.context.lifts(words), 0
    for i, (row, (_, count)) in enumerate(zip(rows, model.vocabulary.collect())):
        doc_lifts = lifts[words.text == i]
        known_mass += (count + 0.5) * 10 ** (
            row.score - row.base_score - (doc_lifts.sum() - doc_lifts[1])
        )
    assert (known_mass + 0.5) / (
        model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    ) == pytest.approx(1, abs=1e-5)


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium):
    docs = queries.read_table(spark, medium.folder, "documents").collect()
    train_docs = [row for row in docs if zlib.crc32(str(row.doc_id).encode()) % 5 != 1]
    rows = queries.score_fluency(spark, medium.folder).collect()
    assert extract_base_scores(rows) == reference_base_scores(train_docs, docs)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(row.text)) for row in train_docs)
    }
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(docs) - len(train_docs)
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.15
    )


def test_handles_empty_training_and_scoring_input(spark):
    empty_model = train_language_model(documents(spark, []))
    assert [
        tuple(row) for row in empty_model.score(documents(spark, ["a b"])).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]
    assert empty_model.score(documents(spark, [])).collect() == []
