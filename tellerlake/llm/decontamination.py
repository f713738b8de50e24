"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides select the minimum k-gram hash of every sliding window. A shared passage of ``window_words`` contains a
full window, so both select the same k-gram and there are no false negatives. These anchors are joined on their hash,
and each match is verified and extended word by word, so hash collisions cause no false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from tellerlake.llm.batches import sizes_to_offsets, with_text_metrics
from tellerlake.llm.rows import digest, filter_by_keys
from tellerlake.llm.tokens import WORDS, Tokens, hash_ngrams, mix64, spread, tokenize
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
NGRAM_WORDS = 7
CONTAMINATION_THRESHOLD_PERCENT = 5

# Cap the Bloom filter at 32 MB. A more saturated filter only lets more anchors through to the join.
MAX_SIEVE_CELLS = 1 << 22
_BLOOM_SHIFTS = (24, 30, 36, 42)

_ANCHORS_SCHEMA = "n_words long, anchors array<struct<fingerprint long, position long, before array<binary>, onward array<binary>>>"


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``passages``, ``item_ids`` and ``contaminated`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all words of a
    shorter item. A word matches if it lies in an occurrence of a window. ``passages`` are the maximal runs of
    matched words, as zero-based ``start`` and ``stop`` offsets. A document is contaminated if at least ``percent``
    of its words, and at least one, match. ``gram_words`` affects only performance.

    Null and empty texts have no words, on either side. Each row is evaluated on its own text, so duplicate rows
    are preserved and ids may be null or non-unique. A duplicate item is listed once; an item with a null id matches
    but is not listed. Other columns are ignored. Empty input gives an empty result, and an empty benchmark
    matches nothing.
    """
    scanned, overlaps = _find_overlaps(
        documents, benchmark, window_words, gram_words, percent
    )
    return lookup_join(scanned, overlaps, ["text_key"]).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("passages", array()).alias("passages"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all columns and any remaining duplicates."""
    _, overlaps = _find_overlaps(
        documents, benchmark, window_words, gram_words, percent
    )
    return filter_by_keys(
        documents,
        digest("text"),
        overlaps.filter("contaminated").select("text_key"),
        keep=False,
    )


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram: int,
    percent: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``text_key`` and ``n_words``, and the overlaps of each distinct matching text."""
    if not 1 <= gram <= window_words:
        raise ValueError("gram_words must lie between 1 and window_words")

    def extract_item_anchors(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        tokens = tokenize(texts, WORDS)
        item_spans = np.repeat(np.minimum(tokens.counts, window_words), tokens.counts)
        selected = _winnow(tokens, np.unique(item_spans).tolist(), window_words, gram)
        return tokens.counts, _build_anchors(
            tokens, selected[item_spans[selected["place"]] == selected["span"]]
        )

    items = with_text_metrics(
        benchmark.select("item_id", "text"),
        _ANCHORS_SCHEMA,
        lambda: extract_item_anchors,
    )
    anchors = items.select(
        "item_id", least("n_words", lit(window_words)).alias("span"), inline("anchors")
    )
    index, metrics = materialize_with_metrics(anchors.drop("position").distinct())
    spans = [row.span for row in index.select("span").distinct().collect()]
    bloom_filter = _build_bloom_filter(index, metrics["rows"])

    def extract_document_anchors(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        tokens = tokenize(texts, WORDS)
        selected = _winnow(tokens, spans, window_words, gram)
        return tokens.counts, _build_anchors(
            tokens, selected[_might_contain(bloom_filter, selected["fingerprint"])]
        )

    keyed = documents.select("doc_id", "text", digest("text").alias("text_key"))
    scanned = materialize(
        with_text_metrics(
            keyed, _ANCHORS_SCHEMA, lambda: extract_document_anchors
        ).drop("text")
    )
    candidates = scanned.select("text_key", "n_words", inline("anchors")).distinct()
    return scanned.drop("anchors"), _merge_hits(
        _extend_matches(candidates, index), percent
    )


def _winnow(
    tokens: Tokens, spans: Sequence[int], window_words: int, gram: int
) -> np.ndarray:
    """Select the minimum-hash k-gram of every sliding window within a text, for each word count in ``spans``.

    An item shorter than ``window_words`` is a single k-gram, so all windows of its length are selected.
    """
    hashes = tokens.hashes()
    words_left = np.repeat(tokens.bounds[1:], tokens.counts) - np.arange(len(hashes))
    dtype = [
        ("place", np.int64),
        ("fingerprint", np.int64),
        ("span", np.int32),
        ("gram", np.int32),
    ]
    results = [np.empty(0, dtype)]
    for span in spans:
        length = gram if span == window_words else span
        ngram_hashes = mix64(hash_ngrams(hashes, length))
        width = span - length + 1
        count = max(len(hashes) - span + 1, 0)
        # Pack the window offset into the low bits, so one minimum yields both the hash and its first position.
        offset_mask = np.uint64((1 << width.bit_length()) - 1)
        ranks = ngram_hashes & ~offset_mask
        minima = ranks[:count].copy()
        for offset in range(1, width):
            np.minimum(
                minima, ranks[offset : offset + count] | np.uint64(offset), out=minima
            )
        is_selected = np.zeros(len(ngram_hashes), bool)
        is_selected[
            (np.arange(count) + (minima & offset_mask).view(np.int64))[
                words_left[:count] >= span
            ]
        ] = True
        indices = np.flatnonzero(is_selected)
        selected = np.empty(len(indices), dtype)
        selected["place"], selected["fingerprint"] = indices, ngram_hashes[
            indices
        ].view(np.int64)
        selected["span"], selected["gram"] = span, length
        results.append(selected)
    return np.concatenate(results)


def _build_anchors(tokens: Tokens, selected: np.ndarray) -> pa.Array:
    """Group the selected k-grams by text and add their context words: ``before`` (nearest first) and ``onward``."""
    selected = selected[np.argsort(selected["place"], kind="stable")]
    indices = selected["place"]
    text_indices = tokens.owners(indices)
    positions = indices - tokens.bounds[text_indices]

    def gather_words(
        starts: np.ndarray, direction: int, counts: np.ndarray
    ) -> pa.Array:
        anchor_idx, step = spread(counts)
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts),
            tokens.spellings(starts[anchor_idx] + direction * step),
        )

    fields = {
        "fingerprint": pa.array(selected["fingerprint"]),
        "position": pa.array(positions),
        "before": gather_words(
            indices - 1, -1, np.minimum(selected["span"] - selected["gram"], positions)
        ),
        "onward": gather_words(
            indices,
            1,
            np.minimum(selected["span"], tokens.bounds[text_indices + 1] - indices),
        ),
    }
    anchors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(indices, tokens.bounds), anchors
    )


def _build_bloom_filter(index: DataFrame, entries: int) -> np.ndarray:
    """Build a Bloom filter of benchmark fingerprints, used to prune nearly all corpus anchors before the shuffle."""
    bloom_filter = np.zeros(min(2 << entries.bit_length(), MAX_SIEVE_CELLS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    cell = col("fingerprint").bitwiseAND(len(bloom_filter) - 1).alias("cell")
    cell_masks = index.groupBy(cell).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << ((fingerprints >> shift) & 63) for shift in _BLOOM_SHIFTS]
    )
    return bloom_filter[fingerprints & (len(bloom_filter) - 1)] & masks == masks


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the number of leading words that two arrays have in common."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def _extend_matches(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Extend joined anchors to matching ``start`` to ``stop`` ranges, keeping those that cover an item's window."""
    item_anchors = index.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    extended = lookup_join(
        candidates, item_anchors, ["fingerprint"], "inner"
    ).withColumns(
        {
            "start": col("position") - _common_prefix_length("before", "item_before"),
            "stop": col("position") + _common_prefix_length("onward", "item_onward"),
        }
    )
    covers_window = col("stop") - col("start") >= col("span")
    return extended.filter(covers_window).select(
        "text_key", "n_words", "item_id", "start", "stop"
    )


def _merge_hits(hits: DataFrame, percent: int) -> DataFrame:
    """Merge each text's overlapping and adjacent ranges into passages and flag contaminated texts."""
    window = Window.partitionBy("text_key").orderBy("start")
    prev_stop = F.max("stop").over(window.rangeBetween(Window.unboundedPreceding, -1))
    marked = hits.withColumn(
        "opens", when(col("start") > coalesce(prev_stop, lit(-1)), col("start"))
    )
    passages = (
        marked.withColumn("passage", F.max("opens").over(window))
        .groupBy("text_key", "n_words", col("passage").alias("start"))
        .agg(F.max("stop").alias("stop"), collect_set("item_id").alias("item_ids"))
    )
    n_hit = F.sum(col("stop") - col("start"))
    return passages.groupBy("text_key").agg(
        n_hit.alias("n_hit"),
        sort_array(collect_list(struct("start", "stop"))).alias("passages"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        (100 * n_hit >= percent * F.max("n_words")).alias("contaminated"),
    )
