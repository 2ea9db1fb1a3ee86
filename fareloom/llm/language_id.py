"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language model assigns a probability to every subword piece. A text's likelihood is summed over
all possible segmentations, so it does not depend on how a particular tokenizer splits the text. The
probabilities are fitted by expectation maximisation (EM) on the same likelihood. Training does not
modify the vocabulary.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import Words, map_texts, slice_by_size, iter_text_slices
from fareloom.llm.columns import (
    hash_uniform,
    temp_column_name,
    text_or_empty,
    flatten_struct,
    with_struct_fields,
    with_struct_column,
)
from fareloom.llm.lattice import Lattice, PieceTrie
from fareloom.llm.vocabularies import read_vocabulary
from fareloom.sources.scratch import materialize, scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 5000
MAX_LANGUAGES = 500
EM_STEPS = 3
POOLED_WEIGHT = 0.02
UNIFORM_WEIGHT = 0.001
LATTICE_CELLS = 500_000
LETTER = r"\p{L}"
# Lowercase A-Z and replace non-letter ASCII with spaces, since digits and punctuation carry little language signal.
NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
).lower()


def _split_words(texts: Sequence[bytes]) -> Words:
    return Words.of([text.translate(NORMALIZATION_TABLE) for text in texts])


def _iter_lattices(
    pieces: PieceTrie, words: pa.Array, num_columns: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_size(
        pc.binary_length(words).to_numpy() + 1, LATTICE_CELLS // num_columns
    ):
        yield chunk, Lattice(pieces, words[chunk].to_pylist())


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a log prior per language and a (piece, language) matrix of log probabilities."""

    languages: Sequence[str]
    pieces: PieceTrie
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a (text, language) matrix of log likelihoods.

        Pieces never cross word boundaries, so each distinct word is scored only once.
        """
        words = _split_words(texts)
        word_scores = np.empty((len(self.languages), len(words.distinct)))
        for chunk, lattice in _iter_lattices(
            self.pieces, words.distinct, len(self.languages)
        ):
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        return np.stack(
            [
                np.bincount(words.text, row[words.index], len(texts))
                for row in word_scores
            ],
            axis=1,
        )

    def _best(self, texts: list[bytes]) -> list[tuple[str, float]]:
        log_joint = self.log_likelihoods(texts) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        return [
            (self.languages[index], score)
            for index, score in zip(log_joint.argmax(axis=1), posterior.tolist())
        ]

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, replacing any existing columns of those names.

        Predictions use only the text, which is never truncated. Each row is classified independently,
        including duplicates. Null texts and texts without letters get ``und`` with score 0, as do all
        texts if the model has no languages. Ties resolve to the first language in sort order. Empty
        input returns an empty DataFrame.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return with_struct_fields(docs, undetermined)
        temp_column = temp_column_name(docs, "language")
        raw_prediction = map_texts(
            lambda: self._best, "struct<lang_pred: string, score: double>", text_column
        )
        prediction = F.when(
            text_or_empty(text_column).rlike(LETTER), F.col(temp_column)
        ).otherwise(undetermined)
        return flatten_struct(
            with_struct_column(docs, temp_column, raw_prediction).withColumn(
                temp_column, prediction
            ),
            temp_column,
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_slices(batches):
        words = _split_words(texts)
        pair_keys = (
            batch["language"].to_numpy()[words.text] * len(words.distinct) + words.index
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        language_ids, word_ids = np.divmod(pair_keys, len(words.distinct))
        yield pa.record_batch(
            {
                "language": language_ids,
                "word": words.distinct.take(word_ids),
                "count": counts,
            }
        )


def _expectation_step(
    batches: Iterator[pa.RecordBatch], pieces: PieceTrie, log_probabilities: np.ndarray
):
    expected_counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        counts = batch["count"].to_numpy()
        for chunk, lattice in _iter_lattices(pieces, batch["word"], 1):
            expected_counts += lattice.expected_counts(
                log_probabilities, language_ids[chunk], counts[chunk]
            )
    nonzero_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"entry": nonzero_indices, "count": expected_counts.ravel()[nonzero_indices]}
    )


def _run_em_step(
    word_counts: DataFrame, pieces: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated log probabilities.

    Each language's distribution is smoothed with the pooled and uniform distributions, so that
    a single foreign name or unseen piece cannot rule the language out.
    """
    e_step = partial(
        _expectation_step, pieces=pieces, log_probabilities=log_probabilities
    )
    grouped_counts = word_counts.mapInArrow(
        e_step, "entry bigint, count double"
    ).groupBy("entry")
    totals = grouped_counts.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(log_probabilities.shape)
    counts.ravel()[totals["entry"].to_numpy()] = totals["count"].to_numpy()
    probabilities = counts / np.maximum(counts.sum(axis=0), 1)
    smoothing = POOLED_WEIGHT * probabilities.mean(
        axis=1, keepdims=True
    ) + UNIFORM_WEIGHT / len(pieces)
    return np.log(
        (1 - POOLED_WEIGHT - UNIFORM_WEIGHT) * probabilities + smoothing
    ).astype(np.float32)


def train_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    vocabulary_file: str = VOCABULARY_FILE,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    steps: int = EM_STEPS,
) -> LanguageIdentifier:
    """Train a language identifier on the rows that have a language label and at least one letter in their text.

    ``vocabulary_file`` lists one base64-encoded piece per line, as in tiktoken rank files. Priors are
    computed from all eligible rows, without deduplication. Piece probabilities are fitted on a sample:
    languages with more than ``texts_per_language`` texts are downsampled by text hash to that many on
    average. The sample stays distributed; only one count per language and piece is collected to the driver.
    """
    lines = read_vocabulary(vocabulary_file).splitlines()
    pieces = PieceTrie(base64.b64decode(line.split()[0]) for line in lines if line)
    labelled = docs.select(
        F.col(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    labelled = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(LETTER)
    )
    doc_counts = dict(
        sorted(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} values, so it cannot be a language"
        )

    log_probabilities = np.full(
        (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
    )
    if doc_counts:
        indexed = labelled.withColumn(
            "language", F.array_position(F.lit(list(doc_counts)), F.col("language")) - 1
        )
        sampling_rates = F.lit(
            [texts_per_language / count for count in doc_counts.values()]
        )
        sample = indexed.filter(
            hash_uniform("text") < F.get(sampling_rates, F.col("language").cast("int"))
        )
        partial_counts = sample.mapInArrow(
            _count_words, "language bigint, word binary, count bigint"
        )
        with scratch_folder(docs.sparkSession) as folder:
            word_counts = materialize(
                partial_counts.groupBy("language", "word").agg(
                    F.sum("count").alias("count")
                ),
                folder,
            )
            for _ in range(steps):
                log_probabilities = _run_em_step(word_counts, pieces, log_probabilities)
    return LanguageIdentifier(
        list(doc_counts), pieces, np.log(list(doc_counts.values())), log_probabilities
    )
