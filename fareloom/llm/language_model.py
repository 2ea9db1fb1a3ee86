"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text. All
training tokens are counted in a vocabulary table that grows with the corpus. A bounded set of frequent
words is broadcast, which keeps hot keys out of the shuffle. Rare words are hashed into classes, whose
number scales with the corpus. A top-level model predicts a frequent word or a class. Each class has its
own materialized model that predicts a word within the class and is co-partitioned with its tokens.
Every word, however rare, is therefore predicted from its history. See ``maxent`` for model details.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.llm.batches import Tokens, Words, group_starts, iter_text_slices
from fareloom.llm.columns import text_or_empty
from fareloom.llm.maxent import (
    CONTEXT_LENGTH,
    MaxEnt,
    context_hashes,
    hash_table_size,
    word_hashes,
)
from fareloom.llm.word_list import WordIndex
from fareloom.sources.scratch import materialize

SMOOTHING = 0.5
FREQUENT_WORDS = 262_144
LONGEST_FREQUENT_WORD = 64
CLASS_TOKENS = 262_144
CLASS_STEP_TOKENS = 65_536
NO_CLASS = -1
MIXING_STEPS = 2
WEIGHT_BLOCKS = 256
HISTORY = [f"back_{back}" for back in range(1, CONTEXT_LENGTH + 1)]
COUNTS = "token binary, count bigint"
UPDATES = "block bigint, tokens bigint, change binary"
RARE_TOKENS = ", ".join(
    ["word_class bigint", "token binary", *(f"{name} int" for name in HISTORY)]
)
CLASS_MODELS = "word_class bigint, model binary"
SUMS = "copies bigint, tokens bigint, known bigint, log_counts double, lift double"
PARTS = f"{RARE_TOKENS}, tokens bigint, log_counts double, lift double"


def _tokenize(texts: list[bytes]) -> Tokens:
    # Release memory freed by earlier slices. Arrow would otherwise pool it, leaving it unavailable to the weight tables.
    pa.default_memory_pool().release_unused()
    return Tokens.of([text.lower() for text in texts], ends=True)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        distinct, counts = _tokenize(texts).words.value_counts().flatten()
        yield pa.record_batch({"token": distinct.cast(pa.binary()), "count": counts})


def _frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words in byte order, using a histogram to set the cutoff."""
    short_words = vocabulary.filter(F.length("token") <= LONGEST_FREQUENT_WORD)
    histogram = (
        short_words.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    is_frequent, num_words = F.lit(False), 0
    for _, min_count, bucket_size in sorted(histogram, reverse=True):
        num_words += bucket_size
        if num_words <= limit:
            is_frequent = F.col("count") >= min_count
    return short_words.filter(is_frequent).toArrow().sort_by("token")


@dataclass(frozen=True)
class ContextModel:
    """The broadcast top-level model. Its outcomes are the frequent ``words`` followed by the rare-word classes."""

    words: WordIndex
    hashes: np.ndarray
    classes: int
    maxent: MaxEnt

    def encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's history and outcome. Rare words are hashed; frequent words use precomputed ``hashes``."""
        outcomes = self.words.find(tokens.words)
        hashes = np.append(self.hashes, 0).take(outcomes)
        rare_indices = np.flatnonzero(outcomes < 0)
        hashes[rare_indices] = word_hashes(tokens.words.take(rare_indices))
        outcomes[rare_indices] = len(self.words) + hashes[rare_indices] % self.classes
        return context_hashes(tokens, hashes), outcomes

    def lifts(self, tokens: Words) -> np.ndarray:
        """Return the log10 ratio of conditional to unigram probability for each token, or for its class if rare."""
        return self.maxent.lifts(
            *self.encode(Tokens(tokens.distinct.take(tokens.index), tokens.text))
        )

    def rare_tokens(
        self, tokens: Tokens, history: np.ndarray, outcomes: np.ndarray
    ) -> dict:
        """Return the ``RARE_TOKENS`` columns for tokens whose outcome is a rare-word class."""
        indices = np.flatnonzero(outcomes >= len(self.words))
        columns = {
            "word_class": outcomes[indices] - len(self.words),
            "token": tokens.words.take(indices).cast(pa.binary()),
        }
        return columns | dict(zip(HISTORY, history.take(indices, axis=1)))


def _train_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    local_model = replace(model.maxent)
    if num_tokens := local_model.learn(
        model.encode(_tokenize(texts)) for _, texts in iter_text_slices(batches)
    ):
        delta = (local_model.weights - model.maxent.weights).astype(np.float16).ravel()
        blocks = [block.tobytes() for block in np.array_split(delta, WEIGHT_BLOCKS)]
        yield pa.record_batch(
            {
                "block": range(WEIGHT_BLOCKS),
                "tokens": [num_tokens] * WEIGHT_BLOCKS,
                "change": blocks,
            }
        )


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's token-weighted mean delta. Running sums keep memory use independent of the task count."""
    weighted_sums, token_totals = {}, {}
    for batch in batches:
        for block, num_tokens, delta in zip(
            batch["block"].to_pylist(), batch["tokens"].to_pylist(), batch["change"]
        ):
            weighted_sums[block] = weighted_sums.get(
                block, 0
            ) + num_tokens * np.frombuffer(delta.as_py(), np.float16).astype(np.float64)
            token_totals[block] = token_totals.get(block, 0) + num_tokens
    for block, num_tokens in token_totals.items():
        mean_delta = (weighted_sums[block] / num_tokens).astype(np.float16).tobytes()
        yield pa.record_batch(
            {"block": [block], "tokens": [num_tokens], "change": [mean_delta]}
        )


def _run_mixing_step(model: ContextModel, texts: DataFrame) -> ContextModel:
    """Run one round of parameter mixing: train on each partition independently, then apply the mean weight delta."""
    sc = texts.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)
    # Coalesce to one task per core, because each task emits a full weight table whose size grows with the corpus.
    deltas = texts.coalesce(sc.defaultParallelism).mapInArrow(
        partial(_train_partition, shared=broadcast_model), UPDATES
    )
    blocks = sorted(
        deltas.repartition("block")
        .mapInArrow(_average_weight_deltas, UPDATES)
        .collect()
    )
    broadcast_model.destroy()
    if not blocks:
        return model
    mean_delta = np.frombuffer(b"".join(block.change for block in blocks), np.float16)
    weights = model.maxent.weights + mean_delta.reshape(model.maxent.weights.shape)
    return replace(model, maxent=replace(model.maxent, weights=weights))


def _serialize_class_model(
    word_class: int, **arrays: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Serialize arrays into a ``CLASS_MODELS`` row. A nested column would slow down every token row shuffled with it."""
    list_columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write(batch)
    return pa.record_batch(
        {"word_class": [word_class], "model": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_class_model(model_bytes: bytes) -> list[pa.Array]:
    return [
        column.values
        for column in pa.ipc.open_stream(model_bytes).read_next_batch().columns
    ]


def _build_class_vocabulary(members: pa.Table) -> pa.Table:
    [members] = members.sort_by("token").combine_chunks().to_batches()
    return pa.table(
        _serialize_class_model(
            members["word_class"][0].as_py(),
            words=members["token"],
            counts=members["count"],
        )
    )


def _partition_by_class(models: DataFrame, tokens: DataFrame, key: Column) -> DataFrame:
    """Repartition by ``key``, sorting each class's model first and its tokens in deterministic pseudorandom order."""
    sort_key = F.when(
        F.col("model").isNull(), 1 + F.pmod(F.xxhash64("token", *HISTORY), F.lit(2**31))
    ).otherwise(0)
    rows = tokens.unionByName(models, allowMissingColumns=True).repartition(key)
    return (
        rows.withColumn("place", F.shiftleft("word_class", 32) + sort_key)
        .sortWithinPartitions("place")
        .drop("place")
    )


def _iter_minibatches(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in pieces:
        buffer.append(batch.drop_columns("model"))
        num_rows += len(batch)
        while num_rows >= CLASS_STEP_TOKENS:
            combined = pa.concat_batches(buffer)
            yield combined[:CLASS_STEP_TOKENS]
            buffer = [combined[CLASS_STEP_TOKENS:]]
            num_rows = num_rows - CLASS_STEP_TOKENS
    if num_rows:
        yield pa.concat_batches(buffer)


def _iter_class_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes | None, Iterator[pa.RecordBatch]]]:
    """Yield each class in ``_partition_by_class`` output with its model (or None) and bounded-size token minibatches."""
    chunks = (
        batch[start:stop]
        for batch in filter(len, batches)
        for start, stop in pairwise([*group_starts(batch, ["word_class"]), len(batch)])
    )
    for word_class, class_chunks in groupby(
        chunks, lambda chunk: chunk["word_class"][0].as_py()
    ):
        first = next(class_chunks)
        model_bytes = first["model"][0].as_py()
        yield word_class, model_bytes, _iter_minibatches(
            chain([first[1:] if model_bytes else first], class_chunks)
        )


def _encode_rare_tokens(
    tokens: pa.RecordBatch, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's history and its index in the class vocabulary, or -1 if it is out of vocabulary."""
    history = np.stack([tokens[name].to_numpy() for name in HISTORY])
    return history, pc.index_in(tokens["token"], words).fill_null(-1).to_numpy()


def _extract_rare_tokens(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for _, texts in iter_text_slices(batches):
        tokens = _tokenize(texts)
        yield pa.record_batch(model.rare_tokens(tokens, *model.encode(tokens)))


def _train_class_models(
    batches: Iterator[pa.RecordBatch], hash_rows: int | None
) -> Iterator[pa.RecordBatch]:
    for word_class, model_bytes, minibatches in _iter_class_groups(batches):
        words, counts = _deserialize_class_model(model_bytes)
        model = MaxEnt.untrained(
            counts.to_numpy() + SMOOTHING,
            hash_rows or hash_table_size(counts.sum().as_py()),
        )
        model.learn(_encode_rare_tokens(tokens, words) for tokens in minibatches)
        yield _serialize_class_model(
            word_class,
            words=words,
            counts=counts,
            weights=model.weights.astype(np.float16).ravel(),
        )


def _score_parts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, log_counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield partial scores per text: one ``NO_CLASS`` row aggregating its frequent words, and one row per rare token."""
    model = shared.value
    for batch, texts in iter_text_slices(batches):
        tokens, keys = _tokenize(texts), {name: batch[name] for name in ("id", "hash")}
        history, outcomes = model.encode(tokens)
        lifts = model.maxent.lifts(history, outcomes)
        is_frequent = outcomes < len(model.words)

        text_indices = tokens.text[~is_frequent]
        rare_columns = {
            name: key.take(text_indices) for name, key in keys.items()
        } | model.rare_tokens(tokens, history, outcomes)
        null_columns = {
            "tokens": pa.nulls(len(text_indices), pa.int64()),
            "log_counts": pa.nulls(len(text_indices), pa.float64()),
        }
        rare_batch = pa.record_batch(
            rare_columns | null_columns | {"lift": lifts[~is_frequent]}
        )
        yield rare_batch

        sum_by_text = partial(
            np.bincount, tokens.text[is_frequent], minlength=len(texts)
        )
        sums = {
            "word_class": np.full(len(texts), NO_CLASS),
            "tokens": sum_by_text(),
            "log_counts": sum_by_text(weights=log_counts[outcomes[is_frequent]]).astype(
                float
            ),
            "lift": sum_by_text(weights=lifts[is_frequent]).astype(float),
        }
        yield pa.record_batch(
            {
                field.name: pa.nulls(len(texts), field.type)
                for field in rare_batch.schema
            }
            | keys
            | sums
        )


def _score_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert partial scores to ``SUMS`` rows, adding counts and within-class lifts for in-vocabulary rare tokens only."""
    for word_class, model_bytes, minibatches in _iter_class_groups(batches):
        if model_bytes:
            words, counts, weights = _deserialize_class_model(model_bytes)
            masses = counts.to_numpy() + SMOOTHING
            model = MaxEnt.with_weights(masses, weights.to_numpy())
        for batch in minibatches:
            ones = np.ones(len(batch), np.int64)
            is_known = np.zeros(len(batch), bool)
            lifts = np.zeros(len(batch))
            if word_class == NO_CLASS:
                sums = [
                    ones,
                    batch["tokens"],
                    batch["tokens"],
                    batch["log_counts"],
                    batch["lift"],
                ]
            else:
                log_counts = np.full(len(batch), math.log10(SMOOTHING))
                if model_bytes:
                    history, outcomes = _encode_rare_tokens(batch, words)
                    is_known = outcomes >= 0
                    log_counts[is_known] = np.log10(masses[outcomes[is_known]])
                    within_class_lifts = model.lifts(
                        history.compress(is_known, axis=1), outcomes[is_known]
                    )
                    lifts[is_known] = (
                        batch["lift"].to_numpy()[is_known] + within_class_lifts
                    )
                sums = [0 * ones, ones, is_known * ones, log_counts, lifts]
            names = ["id", "hash", "copies", "tokens", "known", "log_counts", "lift"]
            yield pa.record_batch([batch["id"], batch["hash"], *sums], names)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a materialized ``token``/``count`` vocabulary, its most frequent rows, and the context weights.

    ``class_models`` is a materialized table with the words and weights of each rare-word class.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    context: ContextModel
    class_models: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, reading only its id and text.

        ``score`` is the log10 probability of the full, untruncated text. ``base_score`` is the same under
        a unigram model with add-0.5 smoothing. Both treat all out-of-vocabulary tokens as one outcome with
        a count of zero. A null or empty text is scored as just the end token. Duplicate rows, duplicate
        ids and null ids are preserved. Empty input returns an empty DataFrame.
        """
        text = text_or_empty(text_column)
        rows = docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(text).alias("hash"),
            text.alias("text"),
        )
        partial_schema, sum_schema = (
            StructType([*rows.drop("text").schema, *StructType.fromDDL(ddl)])
            for ddl in (PARTS, SUMS)
        )
        log_counts = np.log10(self.frequent["count"].to_numpy() + SMOOTHING)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.context)
        partial_scores = rows.mapInArrow(
            partial(_score_parts, shared=broadcast_model, log_counts=log_counts),
            partial_schema,
        )

        # NO_CLASS rows need no class model, so spread them across all partitions to avoid skew.
        partition_key = F.when(
            F.col("word_class") == NO_CLASS, F.xxhash64("id", "hash")
        ).otherwise(F.col("word_class"))
        partial_sums = _partition_by_class(
            self.class_models, partial_scores, partition_key
        ).mapInArrow(_score_classes, sum_schema)
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        base_score = F.col("log_counts") - F.col("tokens") * log_total

        # Rows with the same id and text aggregate together, so divide by their count and explode to restore them.
        num_copies = F.sum("copies")
        scores = partial_sums.groupBy(F.col("id").alias(id_column), "hash").agg(
            (F.sum("tokens") / num_copies).cast("bigint").alias("n_tokens"),
            (F.sum("known") / num_copies).cast("bigint").alias("n_known"),
            (F.sum(base_score) / num_copies).alias("base_score"),
            (F.sum(base_score + F.col("lift")) / num_copies).alias("score"),
            num_copies.alias("copies"),
        )
        return scores.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        ).drop("hash", "copies")


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    hash_rows: int | None = None,
    mixing_steps: int = MIXING_STEPS,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Count all tokens in the corpus, then train the context weights for one epoch.

    Texts are hashed into ``mixing_steps`` splits. For each split, every task takes gradient steps from
    the same weights, and the deltas are averaged in a shuffle (McDonald et al., "Distributed Training
    Strategies for the Structured Perceptron", 2010). ``score`` therefore varies slightly with the
    partitioning; the counts and ``base_score`` do not. ``hash_rows`` is the hash table size per feature
    template and by default scales with the token count. ``frequent_words`` caps the number of broadcast
    words. Other words are trained per class, and neither they nor their weights are collected to the driver.

    Null texts are treated as empty, and duplicate rows are each counted. If the input is empty, every
    token is out of vocabulary.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    counts = (
        texts.mapInArrow(_count_tokens, COUNTS)
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = materialize(counts)
    train_tokens, distinct_tokens = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    frequent = _frequent_words(vocabulary, frequent_words)
    frequent_counts = frequent["count"].to_numpy()
    num_classes = max(
        1, math.ceil((train_tokens - frequent_counts.sum()) / CLASS_TOKENS)
    )
    min_frequent_count = int(frequent_counts.min(initial=train_tokens + 1))
    rare_words = vocabulary.filter(
        (F.length("token") > LONGEST_FREQUENT_WORD)
        | (F.col("count") < min_frequent_count)
    )
    by_class = rare_words.withColumn(
        "word_class", F.pmod(F.xxhash64("token"), F.lit(num_classes))
    ).groupBy("word_class")
    class_masses = dict(by_class.agg(F.sum(F.col("count") + SMOOTHING)).collect())

    masses = np.append(
        frequent_counts + SMOOTHING,
        [class_masses.get(class_id, 0.0) for class_id in range(num_classes)],
    )
    maxent = MaxEnt.untrained(masses, hash_rows or hash_table_size(train_tokens))
    words = frequent["token"].combine_chunks()
    model = ContextModel(WordIndex(words), word_hashes(words), num_classes, maxent)
    for step in range(mixing_steps):
        model = _run_mixing_step(
            model, texts.filter(F.pmod(F.xxhash64("text"), F.lit(mixing_steps)) == step)
        )

    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    rare_tokens = texts.mapInArrow(
        partial(_extract_rare_tokens, shared=broadcast_model), RARE_TOKENS
    )
    training_rows = _partition_by_class(
        by_class.applyInArrow(_build_class_vocabulary, CLASS_MODELS),
        rare_tokens,
        F.col("word_class"),
    )
    class_models = materialize(
        training_rows.mapInArrow(
            partial(_train_class_models, hash_rows=hash_rows), CLASS_MODELS
        )
    )
    return LanguageModel(
        vocabulary, frequent, model, class_models, train_tokens, distinct_tokens
    )
