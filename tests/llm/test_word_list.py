import random

import pyarrow as pa
import pytest

from fareloom.llm.word_list import WordIndex

# Synthetic words that differ only in length, null bytes or the last byte.
SIMILAR_WORDS = [
    letter * size + suffix
    for letter in (b"a", b"\0")
    for size in range(40)
    for suffix in (b"", b"\0", b"\x0f", b"b")
]


@pytest.mark.parametrize("size", [0, 1, 10, 10_000])
def test_find_returns_positions_of_indexed_words_only(size):
    rng = random.Random(size)
    words = sorted(
        {*SIMILAR_WORDS, *(rng.randbytes(rng.randrange(20)) for _ in range(2 * size))}
    )
    positions = {
        word: position for position, word in enumerate(rng.sample(words, size))
    }
    index = WordIndex(pa.array(list(positions), pa.binary()))
    for start in (0, 7, len(words)):
        actual = index.find(pa.array(words, pa.large_binary())[start:])
        assert actual.tolist() == [positions.get(word, -1) for word in words[start:]]
