"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams and derives the lower orders. A fitted model is stored as a few arrays sorted by hash.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, left, substring

from tellerlake.llm.batches import (
    split_by_bytes,
    sizes_to_offsets,
    sum_segments,
    text_bytes,
)
from tellerlake.llm.tokens import chain, hash_ngrams
from tellerlake.operators.joins import lookup_join
from tellerlake.operators.ranking import top_n_per_key
from tellerlake.scratch import materialize

DISCOUNT = 0.75
# The lowest order is interpolated with a uniform distribution over this many characters.
ALPHABET_SIZE = 10_000

_SPACE = ord(" ")
_CHUNK_CHARACTERS = 1 << 21
# Losses, in bits, are quantized to multiples of this, so a text's sum does not depend on batching.
_FIXED_POINT_UNIT = 2.0**-20


@dataclass(frozen=True)
class HashTable:
    """A lookup table for equal-length strings, keyed and sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each hash in ``keys``, or 0 if it is missing."""
        if not len(self.hashes):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], 0.0)


# For each order starting at 1: the discounted n-gram probabilities, and their total mass per context.
CharacterModel = list[tuple[HashTable, HashTable]]


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    return reduce(chain, code_points.T, np.zeros(len(code_points), np.uint64))


def _sum_by_hash(code_points: np.ndarray, values: np.ndarray) -> HashTable:
    hashes, inverse = np.unique(_hash_rows(code_points), return_inverse=True)
    return HashTable(hashes, np.bincount(inverse, values))


def _to_code_points(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of code points, plus the offsets of their boundaries.

    Each text is normalized to lowercase words, each followed by one space, and left-padded with spaces to provide
    the initial context. A text without letters has no words.
    """
    decoded = (
        unicodedata.normalize("NFC", text.decode(errors="replace"))
        for text in texts.to_pylist()
    )
    terminated_texts = [
        text + " " if any(map(str.isalpha, text)) else "" for text in decoded
    ]
    code_points = np.frombuffer(
        "".join(terminated_texts).encode("utf-32-le"), np.uint32
    )
    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), _SPACE, np.uint32)
    for character in map(chr, np.flatnonzero(char_counts)):
        if unicodedata.category(character)[0] in "LM":
            char_map[ord(character)] = ord(character.lower()[0])
    code_points = char_map[code_points]
    is_space = code_points == _SPACE
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    offsets = sizes_to_offsets(np.array([len(text) for text in terminated_texts]))
    offsets -= np.searchsorted(extra_spaces, offsets)
    padded = np.insert(
        np.delete(code_points, extra_spaces), np.repeat(offsets[:-1], order - 1), _SPACE
    )
    return padded, offsets + (order - 1) * np.arange(len(offsets))


def _iter_distinct_ngrams(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, its distinct n-grams as rows, and the row index for each position."""
    for start in range(0, len(code_points) - order + 1, _CHUNK_CHARACTERS):
        chunk = code_points[start : start + _CHUNK_CHARACTERS + order - 1]
        encoded = pa.array(
            hash_ngrams(chunk.astype(np.uint64), order)
        ).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        positions = np.empty(len(encoded.dictionary), np.intp)
        positions[inverse] = np.arange(len(inverse))
        yield start, sliding_window_view(chunk, order)[positions], inverse


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams[:, -2:] == _SPACE).all(axis=1)


def fit_character_models(
    examples: DataFrame, languages: Sequence[str], order: int, max_grams: int
) -> list[CharacterModel]:
    """Fit one model for each of ``languages`` on the ``text`` of the examples with that ``lang``.

    Each order is pruned to its ``max_grams`` most frequent n-grams. The pruned probability mass goes to the next
    lower order, so every model still sums to 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for texts in split_by_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _CHUNK_CHARACTERS,
                ):
                    for _, ngrams, inverse in _iter_distinct_ngrams(
                        _to_code_points(texts, order)[0], order
                    ):
                        strings = pa.array(ngrams.view(f"<U{order}").ravel().tolist())
                        columns = {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": strings,
                            "n": np.bincount(inverse),
                        }
                        yield pa.record_batch(columns).filter(
                            pa.array(~_is_padding(ngrams))
                        )

    partial_counts = examples.select("lang", text_bytes().alias("text")).mapInArrow(
        count_ngrams, "lang string, gram string, n long"
    )
    highest_order = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    # Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
    suffixes = array(
        *[substring("gram", -length, length) for length in range(2, order + 1)]
    )
    distinct_suffixes = highest_order.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", substring("gram", 2, order).alias("gram")
    ).agg(count("*").alias("n"))
    counts = highest_order.union(continuation_counts).withColumn(
        "length", F.length("gram")
    )
    counts = counts.withColumn("context", left("gram", col("length") - 1))
    totals = counts.groupBy("lang", "context").agg(F.sum("n").alias("total"))
    top_ngrams = top_n_per_key(
        counts, ["lang", "length"], [desc("n"), "gram"], max_grams, "rank"
    )
    probability = (col("n") - DISCOUNT) / col("total")
    table = lookup_join(top_ngrams, totals, ["lang", "context"], "inner").select(
        "lang", "length", "gram", probability.alias("share")
    )
    table = table.toArrow().sort_by("gram")

    def build_order_tables(language: str, length: int) -> tuple[HashTable, HashTable]:
        rows = table.filter(
            (pc.field("lang") == language) & (pc.field("length") == length)
        )
        ngrams = (
            np.array(rows["gram"].to_pylist(), f"<U{length}")
            .view(np.uint32)
            .reshape(-1, length)
        )
        return _sum_by_hash(ngrams, rows["share"].to_numpy()), _sum_by_hash(
            ngrams[:, :-1], rows["share"].to_numpy()
        )

    return [
        [build_order_tables(language, length) for length in range(1, order + 1)]
        for language in languages
    ]


def cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's scored character count and cross-entropy in bits per character, one column per model."""
    code_points, offsets = _to_code_points(texts, order)
    losses = np.zeros((len(texts), len(models)), np.int64)
    for start, ngrams, inverse in _iter_distinct_ngrams(code_points, order):
        keys = [
            (_hash_rows(ngrams[:, -length:]), _hash_rows(ngrams[:, -length:-1]))
            for length in range(1, order + 1)
        ]
        for model_idx, model in enumerate(models):
            probability = 1 / ALPHABET_SIZE
            for (ngram_probs, context_mass), (ngram, context) in zip(model, keys):
                probability = (
                    ngram_probs.get(ngram)
                    + (1 - context_mass.get(context)) * probability
                )
            ngram_losses = np.where(
                _is_padding(ngrams),
                0,
                np.rint(-np.log2(probability) / _FIXED_POINT_UNIT),
            ).astype(np.int64)
            losses[:, model_idx] += sum_segments(
                ngram_losses[inverse], np.clip(offsets - start, 0, len(inverse))
            )
    n_chars = np.diff(offsets) - (order - 1)
    return n_chars, losses * _FIXED_POINT_UNIT / np.maximum(n_chars, 1)[:, None]
