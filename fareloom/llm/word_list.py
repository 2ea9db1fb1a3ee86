"""Word lookups against a fixed vocabulary. The index is built once, whereas Arrow would rebuild it for every batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEY_BYTES = 16
SLOTS_PER_WORD = 4
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Row n is the bitmask that selects the first n bytes of a key.
MASKS = (255 * np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8)).view(np.uint64)


def _keys(words: pa.Array) -> np.ndarray:
    """Pack each word's prefix and length into two uint64s. Keys are unique for words shorter than ``KEY_BYTES``."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    padded = bytes(data or b"") + bytes(KEY_BYTES)
    windows = np.ndarray(
        len(padded) - KEY_BYTES + 1, f"V{KEY_BYTES}", padded, strides=(1,)
    )
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    lengths = np.minimum(np.diff(offsets), KEY_BYTES)
    keys &= MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class WordIndex:
    """Hash index over distinct words. Long words and hash collisions fall back to an Arrow lookup."""

    def __init__(self, words: pa.Array):
        keys = _keys(words)
        short_indices = np.flatnonzero(pc.binary_length(words).to_numpy() < KEY_BYTES)
        self._bits = (SLOTS_PER_WORD * len(words) + 1).bit_length()
        self._places = np.full(2**self._bits, -1, np.int32)
        self._places[self._slots(keys)[short_indices]] = short_indices
        # Both arrays end with a sentinel so that index -1 (not found) is safe to read.
        self._keys = np.append(keys, np.zeros((1, 2), np.uint64), axis=0)
        self._other_places = np.append(
            np.flatnonzero(~np.isin(np.arange(len(words)), self._places)), -1
        )
        self._others = words.take(self._other_places[:-1])

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found. Matching is byte-exact."""
        keys = _keys(words)
        indices = self._places.take(self._slots(keys)).astype(np.int64)
        keys ^= self._keys.take(indices, axis=0)
        misses = np.flatnonzero(((keys[:, 0] | keys[:, 1]) != 0) | (indices < 0))
        indices[misses] = self._other_places[
            pc.index_in(words.take(misses), self._others).fill_null(-1).to_numpy()
        ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = keys[:, 0] * MULTIPLIER
        slots ^= keys[:, 1]
        slots *= MULTIPLIER
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)
