"""Count the tokens in full texts using a pretrained tokenizer.

Texts are passed to the tokenizer in Arrow batches of similar byte size, and only lengths are returned. Each text is
split at boundaries that no token crosses. This bounds the memory per call regardless of text length, and repeated
pieces are encoded only once.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tellerlake.llm.batches import (
    split_by_bytes,
    flatten_texts,
    sum_segments,
    with_text_metrics,
)
from tellerlake.llm.tokens import slice_bytes
from tellerlake.sources.filesystem import HadoopFileSystem

TEXT_BATCH_BYTES = 1 << 23
ENCODER_BATCH_BYTES = 1 << 14
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 32

# The leading UTF-8 bytes of all non-ASCII whitespace, and the last byte of SentencePiece's space marker.
_WIDE_SPACE_FIRST_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_MARK_LAST_BYTE = 0x81

# Vocabulary representations of a space and a newline: literal, byte-level and SentencePiece.
_SEPARATOR_VARIANTS = {" ": " Ġ▁", "\n": "\nĊ"}

_PROBE_TEXTS = (
    "It's a plain sentence, isn't it? Yes: 12 345 of them (or more).",
    " two  spaces,\ta tab\nand lines.\n\nThe end.\nReally \n so ",
    "Déjà vu é ́x ΟΔΟΣ ß 中文 字   a  b ▁ c",
)


@dataclass(frozen=True)
class SplitBoundaries:
    """Where to split texts: before each of the ``separators`` that has no adjacent whitespace.

    ``implied`` means the tokenizer prepends a space to every input, which replaces the separator.
    """

    separators: str = ""
    implied: bool = False


@dataclass(frozen=True)
class Encoder:
    """Minimal tokenizer interface for counting tokens."""

    lengths: Callable[[list[str]], list[int]]
    vocabulary: Callable[[], list[str]]
    strips_spaces: bool = False


def _load_json_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Encoder(
        lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ),
        lambda: list(tokenizer.get_vocab()),
        any(
            token.lstrip or token.rstrip
            for token in tokenizer.get_added_tokens_decoder().values()
        ),
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=content)
    return Encoder(
        lambda texts: list(map(len, processor.encode(texts, num_threads=1))),
        lambda: processor.id_to_piece(list(range(len(processor)))),
    )


_LOADERS = {".json": _load_json_encoder, ".model": _load_sentencepiece_encoder}


class PieceCounter:
    """Count the bytes and tokens of each text in a batch, caching short pieces until the cache is full."""

    def __init__(self, encoder: Encoder, boundaries: SplitBoundaries):
        self._encoder = encoder
        self._boundaries = boundaries
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_texts(texts)
        split_points = self._cuts(data, offsets)
        piece_offsets = np.sort(np.concatenate([offsets, split_points]), kind="stable")
        text_bounds = np.arange(len(offsets)) + np.searchsorted(split_points, offsets)
        if self._boundaries.implied:
            data = np.delete(np.frombuffer(data, np.uint8), split_points).tobytes()
            piece_offsets = piece_offsets - np.searchsorted(split_points, piece_offsets)
        pieces = slice_bytes(data, piece_offsets).dictionary_encode()
        token_counts = [
            self._lengths(batch)
            for batch in split_by_bytes(pieces.dictionary, ENCODER_BATCH_BYTES)
        ]
        return np.diff(offsets), sum_segments(
            np.concatenate(token_counts)[pieces.indices.to_numpy()], text_bounds
        )

    def _cuts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of separators that lie between two visible characters of the same text."""
        values = np.frombuffer(data, np.uint8)
        is_split_point = np.zeros(len(values) + 1, bool)
        for separator in self._boundaries.separators.encode():
            is_split_point[:-1] |= values == separator
        is_split_point[offsets] = is_split_point[offsets - 1] = False
        split_points = np.flatnonzero(is_split_point)
        prev_bytes = values[split_points - 1]
        next_bytes = values[split_points + 1]
        is_isolated = (prev_bytes > ord(" ")) & (next_bytes > ord(" "))
        return split_points[
            is_isolated
            & (prev_bytes != _SPACE_MARK_LAST_BYTE)
            & ~np.isin(next_bytes, _WIDE_SPACE_FIRST_BYTES)
        ]

    def _lengths(self, batch: pa.Array) -> np.ndarray:
        pieces = batch.to_pylist()
        token_counts = np.array([self._known.get(piece, -1) for piece in pieces])
        miss_indices = np.flatnonzero(token_counts < 0)
        if len(miss_indices):
            uncached = [pieces[idx] for idx in miss_indices.tolist()]
            token_counts[miss_indices] = new_counts = self._encoder.lengths(
                [piece.decode(errors="replace") for piece in uncached]
            )
            cacheable = (
                entry
                for entry in zip(uncached, new_counts)
                if len(entry[0]) <= MAX_CACHED_PIECE_BYTES
            )
            self._known.update(islice(cacheable, MAX_CACHED_PIECES - len(self._known)))
        return token_counts


def find_safe_boundaries(encoder: Encoder) -> SplitBoundaries:
    """Return the finest split boundaries that preserve this tokenizer's counts, falling back to no splitting.

    Boundaries are safe if no vocabulary token has a separator after a visible character, and probe texts with
    irregular whitespace have the same token count whether split or not.
    """
    if encoder.strips_spaces:
        return SplitBoundaries()
    vocabulary = "\0".join(encoder.vocabulary())
    probes = pa.array([probe.encode() for probe in _PROBE_TEXTS])
    expected = encoder.lengths(list(_PROBE_TEXTS))
    for boundaries in (
        SplitBoundaries(" \n"),
        SplitBoundaries(" "),
        SplitBoundaries(" ", implied=True),
    ):
        separator_variants = "".join(
            _SEPARATOR_VARIANTS[separator] for separator in boundaries.separators
        )
        token_spans_boundary = re.search(f"[!-~][{separator_variants}]", vocabulary)
        if (
            not token_spans_boundary
            and PieceCounter(encoder, boundaries)(probes)[1].tolist() == expected
        ):
            return boundaries
    return SplitBoundaries()


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = TEXT_BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full ``text``, in one pass without a shuffle.

    ``tokenizer_path`` points to a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``. It is read
    once and serialized with the tasks. No BOS or EOS tokens are added and nothing is truncated or padded;
    special tokens inside a text get the tokenizer library's default handling.

    Both counts are 0 for null or empty text. Rows are counted independently, so duplicates are preserved and empty
    input yields empty output. Existing output columns are overwritten; all others pass through, nulls included.
    """
    loader = _LOADERS.get(os.path.splitext(tokenizer_path)[1])
    if loader is None:
        raise ValueError(
            f"{tokenizer_path} is not a tokenizer file of a known kind: {', '.join(_LOADERS)}"
        )
    content = HadoopFileSystem(documents.sparkSession, tokenizer_path).read(
        tokenizer_path
    )
    boundaries = find_safe_boundaries(loader(content))
    return with_text_metrics(
        documents,
        "n_bytes long, n_tokens long",
        lambda: PieceCounter(loader(content), boundaries),
        batch_bytes,
    )
