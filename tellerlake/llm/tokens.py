"""Vectorized tokenization and hashing of text batches, without allocating a Python object per token."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tellerlake.llm.batches import flatten_texts, sizes_to_offsets

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))


def _build_byte_class_table(*classes: bytes) -> bytes:
    """Build a lookup table from byte to 1-based class id. Unclassified bytes map to 0 and act as delimiters."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


# A word is a run of ASCII letters, digits and non-ASCII characters.
WORDS = _build_byte_class_table(_WORD_BYTES)
WORDS_AND_PUNCTUATION = _build_byte_class_table(
    _WORD_BYTES, string.punctuation.encode()
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch as byte ranges of ``data``. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given tokens."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def spellings(self, token_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given tokens."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return slice_bytes(self.data, offsets).take(2 * token_indices)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each token, reading eight bytes at a time."""
        blocks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * _GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        token_idx, block_idx = spread((lengths[long_tokens] - 1) >> 3)
        token_idx = long_tokens[token_idx]
        byte_offsets = 8 * block_idx + 8
        np.add.at(
            hashes,
            token_idx,
            hash_blocks(
                self.starts[token_idx] + byte_offsets, lengths[token_idx] - byte_offsets
            ),
        )
        return hashes


def tokenize(texts: pa.Array, classes: bytes) -> Tokens:
    """Lowercase ASCII letters and emit each run of same-class bytes as a token."""
    data, offsets = flatten_texts(texts)
    class_ids = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
    starts = boundaries[token_runs]
    return Tokens(
        data.lower(),
        starts,
        boundaries[token_runs + 1],
        np.searchsorted(starts, offsets),
    )


def slice_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive segment sizes into each element's segment index and position within that segment."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - sizes_to_offsets(sizes)[segment_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def chain(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return earlier * _GOLDEN + following


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` elements."""
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, length):
        ngram_hashes = chain(ngram_hashes, hashes[offset : offset + count])
    return ngram_hashes
