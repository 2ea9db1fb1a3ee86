"""Document quality classifier: a generalised additive model with pairwise interactions over text features."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import map_texts
from fareloom.llm.boosting import AdditiveModel, sigmoid
from fareloom.llm.columns import bounded_sample, join_lookup_table, with_struct_column
from fareloom.sources.scratch import materialize, scratch_folder

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 40_000
SHORT_WORD, LONG_WORD = 3, 20
SENTENCE_ENDS = (b".", b"?", b"!", b'"')

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(128, 256)),
    "stops": b".?",
    "pauses": b",;:",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>",
    "brackets": b"()[]{}",
    "punctuation": string.punctuation.encode(),
}
FEATURES = (
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "repeated_triples",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
    *BYTE_CLASSES,
)


def _word_and_line_features(text: bytes) -> list[float]:
    words = text.lower().split() or [b""]
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    mean_length = lengths.sum() / len(words)
    n_trigrams = max(len(words) - 2, 0)
    return [
        np.log(len(words)),
        mean_length,
        np.abs(lengths - mean_length).sum() / len(words),
        np.count_nonzero(lengths <= SHORT_WORD) / len(words),
        np.count_nonzero(lengths >= LONG_WORD) / len(words),
        len(counts) / len(words),
        (max(counts.values()) - 1) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        np.log(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / len(lines),
    ]


def text_features(texts: list[bytes]) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``FEATURES`` entry, mostly word, line or byte ratios."""
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = np.maximum(byte_counts.sum(axis=1), 1)
    byte_ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / sizes
        for byte_class in BYTE_CLASSES.values()
    ]
    return np.column_stack(
        [[_word_and_line_features(text) for text in texts], *byte_ratios]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each text with the probability, from 0 to 1, that it is labelled good.

    Scores depend only on the text, which is never truncated. Rows are scored independently, including
    duplicates. Null text is treated as empty. The threshold is inclusive. Empty input produces empty output.
    """

    model: AdditiveModel
    threshold: float = THRESHOLD

    def probability(self, text: str | Column) -> Column:
        model = self.model
        return map_texts(
            lambda: lambda texts: sigmoid(model.log_odds(text_features(texts))),
            "double",
            text,
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` and ``predicted`` (1 or 0) columns, overwriting them if present."""
        scored = with_struct_column(docs, "score", self.probability(text_column))
        return scored.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter to rows scoring at or above the threshold, leaving all columns unchanged."""
        return docs.filter(self.probability(text_column) >= self.threshold)

    def lookup_tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contributions of each feature or feature pair."""
        return {
            tuple(FEATURES[index] for index in term): table
            for term, table in self.model.tables.items()
        }


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    threshold: float = THRESHOLD,
) -> QualityClassifier:
    """Fit a classifier on a hash-based sample of at most ``max_training_rows`` labelled documents.

    Features are collected to the driver, but texts are not. Labels other than 0 and 1, null ids and labels
    without a matching document are ignored. Duplicate rows count once, and a document with both labels
    counts once per label. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    valid_labels = valid_labels.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    features_expr = map_texts(
        lambda: lambda batch: text_features(batch).tolist(), "array<double>", "text"
    )
    with scratch_folder(docs.sparkSession) as folder:
        sampled_labels = materialize(
            bounded_sample(valid_labels, max_training_rows), folder
        )
        examples = join_lookup_table(texts, sampled_labels, ["id"], "inner").select(
            "id", "label", features_expr.alias("features")
        )
        # Sample again, because the join can fan out when many distinct texts share an id.
        sample = bounded_sample(
            materialize(examples, folder), max_training_rows
        ).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return QualityClassifier(
        AdditiveModel.fit(features, sample["label"].to_numpy()), threshold
    )
