import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from fareloom.llm import queries
from fareloom.llm.packing import (
    TOKENIZER_FILE,
    SumOfSquaresPacker,
    assemble_sequences,
    join_token_ids,
    pack_pieces,
    tokenize_pieces,
)
from fareloom.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_only_columns_replaced,
    documents,
    in_order,
    table,
    with_conflicting_columns,
)

# Fragments whose tokenization may depend on adjacent text.
FRAGMENTS = [
    *"aAéÉßİŉǅ'.,!-7 \t\n ́\x1cΣ漢😀",
    "'s",
    "'LL",
    "the",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_pieces(
    rows: list, capacity: int, tokenizer_file: str = TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_file))
    pieces = []
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return in_order(pieces)


def validate_sequence_lengths(rows: list, capacity: int) -> dict[int, int]:
    """Assert that pieces are contiguous and fit within `capacity`, then return each sequence's length."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, file):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        {"doc_id": doc_id, "text": "".join(rng.choices(FRAGMENTS, k=12))}
        for doc_id in range(900)
    ]
    rows += [{"doc_id": 900, "text": "T\N{COMBINING DIAERESIS} aJ\N{COMBINING CARON}"}]
    pieces_df = tokenize_pieces(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file=file
    )
    assert in_order(pieces_df.collect()) == reference_pieces(rows, 4096, file)


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(2)
    packer = SumOfSquaresPacker(20, closed_gap=0)
    gaps = []

    def compute_cost(sequence_id: int, length: int) -> tuple[int, int]:
        new_gaps = [*gaps, 20]
        new_gaps[sequence_id] -= length
        return (
            sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 20),
            new_gaps[sequence_id],
        )

    for length in rng.choices(range(1, 21), k=400):
        min_cost = min(
            compute_cost(sequence_id, length)
            for sequence_id, gap in enumerate([*gaps, 20])
            if gap >= length
        )
        sequence_id, offset = packer.place(length)
        assert compute_cost(sequence_id, length) == min_cost
        gaps[sequence_id : sequence_id + 1] = [20 - offset - length]
    with pytest.raises(ValueError, match="1 to 20"):
        packer.place(21)


def test_packing_is_near_optimal_on_sample_data(spark, medium):
    rows = queries.pack_sequences(spark, medium.folder).collect()
    expected = reference_pieces(
        queries.read_table(spark, medium.folder, "documents").collect(), 4096
    )
    assert in_order(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    lengths = validate_sequence_lengths(rows, 4096)
    assert len(lengths) <= math.ceil(sum(lengths.values()) / 4096) + 1


def test_duplicate_rows_are_balanced_across_shards(spark):
    duplicates_df = with_conflicting_columns(
        table(spark, "doc_id bigint", [(None,)] * 2000)
    )
    rows = pack_pieces(
        duplicates_df.selectExpr("* EXCEPT (length)", "5 AS length"),
        capacity=20,
        shard_pieces=500,
    ).collect()
    assert len(rows) == 2000 and len(validate_sequence_lengths(rows, 20)) <= 500 + 4
    assert max(Counter(row.sequence_id % 4 for row in rows).values()) < 600
    assert_only_columns_replaced(rows, "length", "offset")


def test_assembled_sequences_contain_every_piece(spark):
    texts = ["a " * num_words for num_words in (0, 2, 3, 6, 7, 8, 15)]
    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, texts), capacity=8), capacity=8
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert sorted(row.length for row in rows) == [1, 1, 3, 4, 7, 8, 8, 8, 8]
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == validate_sequence_lengths(rows, 8)
    for row in rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_join_token_ids_requires_texts_to_match_layout(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    layout_df = queries.build_packing_layout(docs_df)
    joined_df = join_token_ids(layout_df, tokenize_pieces(docs_df)).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert in_order(joined_df.collect()) == reference_pieces(EDGE_CASE_ROWS, 4096)
    with pytest.raises(
        SparkRuntimeException, match="does not fit the text of document 1003"
    ):
        join_token_ids(
            layout_df, tokenize_pieces(docs_df.replace("one", "two", "text"))
        ).collect()


def test_empty_input_produces_empty_layout(spark):
    assert queries.build_packing_layout(documents(spark, [])).collect() == []
