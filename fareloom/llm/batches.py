"""Helpers for passing texts and sorted rows to NumPy code in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fareloom.llm.columns import text_or_empty

SLICE_BYTES = 4 * 1024 * 1024


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the first item, is below ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of a few megabytes with their non-null ``text`` column as UTF-8 bytes. Texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice], batch["text"][row_slice].cast(
                pa.large_binary()
            ).to_pylist()


def map_texts(
    make_batch_fn: Callable[[], Callable[[list[bytes]], Sequence]],
    return_type: str,
    text: str | Column,
) -> Column:
    """Map each text to a value of SQL type ``return_type`` with an Arrow UDF. Nulls are treated as empty strings.

    ``make_batch_fn`` runs once per task and returns the function to apply to each slice of texts.
    Only the text is serialized to Python; the other columns stay in the JVM.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for _, texts in iter_text_slices(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield pa.array(batch_fn(texts), arrow_type)

    return F.arrow_udf(apply, spark_type)(text_or_empty(text))


def group_starts(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. The batch must not be empty."""
    key_columns = [batch[name].to_numpy() for name in key]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_starts(combined, key)[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


@dataclass(frozen=True)
class Tokens:
    """The ``words`` of a batch of texts, in order and with duplicates. ``text[i]`` is the text index of word ``i``."""

    words: pa.Array
    text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], ends: bool = False) -> "Tokens":
        """Tokenize on ASCII whitespace. With ``ends``, append an empty end-of-text token to each text."""
        terminated = [text + b" " if text else text for text in map(bytes.strip, texts)]
        word_lists = pc.ascii_split_whitespace(
            pa.array(terminated, pa.large_binary()).view(pa.large_string())
        )
        words = word_lists.flatten()
        text_indices = word_lists.value_parent_indices()
        if not ends:
            non_empty = pc.not_equal(words, "")
            words = words.filter(non_empty)
            text_indices = text_indices.filter(non_empty)
        return cls(words.view(pa.large_binary()), text_indices.to_numpy())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. Word ``i`` is ``distinct[index[i]]`` and its text index is ``text[i]``."""

    distinct: pa.Array
    index: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], ends: bool = False) -> "Words":
        """Tokenize on ASCII whitespace. With ``ends``, append an empty end-of-text token to each text."""
        tokens = Tokens.of(texts, ends)
        encoded = tokens.words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            tokens.text,
        )
