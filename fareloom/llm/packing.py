"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of exactly ``g`` tokens. Each
piece is placed to minimize the sum of ``N(g) ** 2`` (Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing", 2006). This keeps many gap sizes available, so later pieces are likely to find an exact fit.
"""

import codecs
import math
import re
import struct
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fareloom.llm.batches import Words, iter_text_slices
from fareloom.llm.columns import text_or_empty
from fareloom.llm.vocabularies import read_vocabulary
from fareloom.operators.joins import join_by_key
from fareloom.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
ID_BYTES = 4
SHARD_PIECES = 32_768
CLOSED_GAP_FRACTION = 1 / 256
PIECE_FIELDS = "piece int, start bigint, length bigint, ids binary"

MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64
PUNCTUATION_AFTER_LETTER = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z].)")
# UTF-8 lead bytes of combining accents. Some compose with a lowercase letter but not with its uppercase form.
COMBINING_LEAD_BYTES = (b"\xcc", b"\xcd")
LATIN_WORD = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and all other bytes to U+0100 onwards.
UNPRINTABLE = [
    code for code in range(256) if chr(code) == " " or not chr(code).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(256 + UNPRINTABLE.index(code) if code in UNPRINTABLE else code)
    for code in range(256)
)
PROBE_TEXT = "A Tokenizer's  WORDS,\ttyped\n\nin 2 cafés: don't re-read it!?".encode()


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingEncoder(dict):
    """A text encoder that caches token ids per word.

    A byte-level tokenizer that lowercases, drops whitespace and splits letters from punctuation encodes a
    word the same way in any context, so only cache misses need tokenizing. The cache is bypassed for any
    other tokenizer, and for any text that contains a combining accent or a special token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [
            *COMBINING_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self.wordwise = self._by_words([PROBE_TEXT.lower()]) == [
            self._whole(PROBE_TEXT)
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.wordwise:
            return list(map(self._whole, texts))
        lowercase_texts = [text.lower() for text in texts]
        encoded = zip(texts, lowercase_texts, self._by_words(lowercase_texts))
        return [
            self._whole(text) if any(map(lower.__contains__, self.special)) else ids
            for text, lower, ids in encoded
        ]

    def _whole(self, text: bytes) -> bytes:
        return _ids_to_bytes(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _by_words(self, lowercase_texts: list[bytes]) -> list[bytes]:
        # Evict in LIFO order, because frequent words tend to be cached early.
        while len(self) > MAX_CACHED_WORDS:
            self.popitem()
        words = Words.of(
            [PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in lowercase_texts]
        )
        ids = pa.array(
            [self[word] for word in words.distinct.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            words.text.searchsorted(range(len(lowercase_texts) + 1)),
            ids.take(words.index),
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _ids_to_bytes(
                [token.id for token in self.model.tokenize(word.decode())]
            )
        elif LATIN_WORD.fullmatch(decoded_word := word.decode(errors="replace")):
            byte_level_word, _ = codecs.charmap_decode(
                decoded_word.lower().encode(), "strict", BYTE_ALPHABET
            )
            ids = _ids_to_bytes(
                [token.id for token in self.model.tokenize(byte_level_word)]
            )
        else:
            ids = self._whole(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _get_encoder(broadcast_value: dict) -> _CachingEncoder:
    """Get or create the encoder. Python workers reuse broadcast values, so its word cache persists across tasks."""
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = _CachingEncoder(broadcast_value["tokenizer"])
    return broadcast_value["encoder"]


def tokenize_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_file: str = TOKENIZER_FILE,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the ids into pieces only if they exceed ``capacity``.

    Returns the document id, ``piece`` (zero-based), ``start`` (token offset), ``length``, and ``ids`` as
    little-endian uint32 values. Only the id and text columns are read. A null or empty text yields just
    ``end_id``, and a long text yields as many full pieces as needed. Duplicate rows each produce their
    own pieces, and null ids are preserved. Empty input returns an empty DataFrame.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_vocabulary(tokenizer_file)}
    )
    piece_bytes = capacity * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(broadcast_tokenizer.value)
        for batch, texts in iter_text_slices(batches):
            pieces = []
            for row, ids in enumerate(encoder.encode(texts)):
                ids += _ids_to_bytes([end_id])
                pieces += [
                    (row, pos // ID_BYTES, ids[pos : pos + piece_bytes])
                    for pos in range(0, len(ids), piece_bytes)
                ]
            rows, starts, payloads = zip(*pieces)
            yield pa.record_batch(
                {
                    id_column: batch["id"].take(list(rows)),
                    "piece": pa.array(
                        [start // capacity for start in starts], pa.int32()
                    ),
                    "start": starts,
                    "length": [len(payload) // ID_BYTES for payload in payloads],
                    "ids": payloads,
                }
            )

    schema = StructType(
        [*docs.select(id_column).schema, *StructType.fromDDL(PIECE_FIELDS)]
    )
    return docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    ).mapInArrow(tokenize_partition, schema)


class SumOfSquaresPacker:
    """An online sum-of-squares bin packer that breaks ties by best fit.

    A sequence with at most ``closed_gap`` tokens free no longer counts as open. Otherwise the algorithm
    would open new sequences just to avoid a second nearly full one with the same gap.
    """

    NO_SEQUENCE = 1 << 40

    def __init__(self, capacity: int, closed_gap: int):
        self.capacity = capacity
        self.closed_gap = closed_gap
        self.sequences = 0
        self.by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares from removing or adding a sequence at each gap. An empty sequence is always available.
        self.leaving = np.append(np.full(capacity, self.NO_SEQUENCE), 0)
        self.arriving = (np.arange(capacity + 1) > closed_gap).astype(np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence, and return the sequence id and the piece's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        new_gap = int(np.argmin(self.leaving[length:] + self.arriving[:-length]))
        gap = new_gap + length
        if gap == self.capacity:
            sequence_id = self.sequences
            self.sequences += 1
        else:
            sequence_id = self.by_gap[gap].pop()
            self._recount(gap)
        self.by_gap[new_gap].append(sequence_id)
        self._recount(new_gap)
        return sequence_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self.by_gap[gap])
        is_open = gap > self.closed_gap
        self.leaving[gap] = (1 - 2 * count) * is_open if count else self.NO_SEQUENCE
        self.arriving[gap] = (1 + 2 * count) * is_open


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shards: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    current_shard, packer = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        for row, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                packer = SumOfSquaresPacker(
                    capacity, int(capacity * CLOSED_GAP_FRACTION)
                )
            local_sequence_id, offset = packer.place(length)
            assignments[:, row] = local_sequence_id * shards + shard, offset
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": assignments[0],
                "offset": assignments[1],
            }
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, overwriting those columns if present.

    A sequence's pieces are contiguous from offset 0. Rows are distributed evenly, regardless of content,
    into shards of about ``shard_pieces`` rows. Each shard is packed longest first, with an overhead of about
    one partially filled sequence. Ties follow materialized row order, and duplicate rows are packed separately.
    Empty input returns an empty DataFrame. Other columns pass through, so drop ``ids`` first if only the
    layout is needed.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    # Materialize so that the generated row ids are stable across task retries.
    materialized = materialize(
        rows.withColumn("serial", F.monotonically_increasing_id())
    )
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))
    sharded = materialized.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards))
    ).repartition(num_shards, "shard")
    sorted_rows = sharded.sortWithinPartitions("shard", F.desc("length"), "serial")
    schema = StructType(
        [
            materialized.schema["row"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    packed = sorted_rows.mapInArrow(
        partial(_pack_shards, shards=num_shards, capacity=capacity), schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the checksum that identifies a piece's ``ids`` in a layout."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def join_token_ids(
    layout: DataFrame, pieces: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Join the ``ids`` of ``pieces`` onto a layout that was packed with only their checksums.

    The join key is the document id, piece index, length and checksum. Null document ids match each other,
    and a duplicated piece populates every matching layout row. Evaluating the result raises an error if
    a layout row is unmatched, for example because the text has changed.
    """
    join_key = [id_column, "piece", "length", "ids_crc32"]
    joined = join_by_key(
        layout.drop("ids"),
        with_checksums(pieces).select(*join_key, "ids").dropDuplicates(join_key),
        join_key,
    )
    unmatched_error = F.raise_error(
        F.concat_ws(
            " ", F.lit("the layout does not fit the text of document"), id_column
        )
    )
    return joined.withColumn("ids", F.coalesce("ids", unmatched_error))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the start ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
