"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Target and raw text each get a generative model: a distribution over hashed unigrams and bigrams. A document's
importance weight is the ratio of its two likelihoods. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement in proportion to their weights.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tellerlake.llm.batches import (
    split_by_bytes,
    sum_segments,
    text_bytes,
    with_text_metrics,
)
from tellerlake.llm.rows import unique_column_name, with_exclusive_prefix_sum
from tellerlake.llm.tokens import WORDS_AND_PUNCTUATION, chain, mix64, spread, tokenize
from tellerlake.operators.joins import lookup_join

BUCKET_BITS = 14
CONFIDENCE_Z = 2.0

# Log ratios are quantized to multiples of this, so a text's sum does not depend on batching.
_FIXED_POINT_UNIT = 2.0**-24
_START, _ECHO = np.array([1, 2], np.uint64)


def _hash_ngram_features(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram hash buckets, and each text's token offsets.

    A token that repeats one of the previous two is replaced with a sentinel. Otherwise the bigrams of repetitive
    text would spread over all buckets and the repetition would go undetected.
    """
    tokens = tokenize(texts, WORDS_AND_PUNCTUATION)
    hashes, (_, position) = tokens.hashes(), spread(tokens.counts)
    is_repeat = ((hashes == np.roll(hashes, 1)) & (position >= 1)) | (
        (hashes == np.roll(hashes, 2)) & (position >= 2)
    )
    hashes[is_repeat] = _ECHO
    bigram_hashes = mix64(
        chain(np.where(position >= 1, np.roll(hashes, 1), _START), hashes)
    )
    mask = (1 << bucket_bits) - 1
    return (
        hashes.view(np.int64) & mask,
        bigram_hashes.view(np.int64) & mask,
        tokens.bounds,
    )


def _count_buckets(documents: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count the occurrences of each bucket across all texts. Each task emits at most one row per bucket."""
    n_buckets = 1 << bucket_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for texts in split_by_bytes(batch.column(0)):
                unigrams, bigrams, _ = _hash_ngram_features(texts, bucket_bits)
                histogram += np.bincount(unigrams, minlength=n_buckets) + np.bincount(
                    bigrams, minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
        )

    partial_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``raw``.

    The target model is smoothed towards the raw one, so an empty target gives uniform weights.
    """
    target_counts = _count_buckets(target, bucket_bits)
    raw_counts = _count_buckets(raw, bucket_bits)
    n_buckets = len(raw_counts)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def resample(
    documents: DataFrame,
    log_ratios: np.ndarray,
    count: int,
    seed: int = 0,
    prefix: str = "",
) -> DataFrame:
    """Add ``log_weight``, ``gumbel_key`` and ``selected``, which marks the ``count`` rows with the highest keys.

    The exact k-th key is computed from the keys alone, and the texts are then rescored to avoid shuffling them.

    Null and empty texts have log weight 0. The noise depends only on id, text and ``seed``, so results are
    deterministic and ids may be null. Duplicate rows share a key, and all rows tied with the k-th are selected.
    Empty input gives an empty result. ``prefix`` is prepended to the three column names; existing columns with
    those names are replaced and all others are preserved.
    """
    quantized_ratios = np.rint(log_ratios / _FIXED_POINT_UNIT).astype(np.int64)
    bucket_bits = len(quantized_ratios).bit_length() - 1

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        unigrams, bigrams, offsets = _hash_ngram_features(texts, bucket_bits)
        return [
            sum_segments(
                quantized_ratios[unigrams] + quantized_ratios[bigrams], offsets
            )
            * _FIXED_POINT_UNIT
        ]

    weight_col = f"{prefix}log_weight"
    key_col = f"{prefix}gumbel_key"
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weighted = with_text_metrics(
        documents, f"{weight_col} double", lambda: compute_log_weights
    )
    keyed = weighted.withColumn(key_col, col(weight_col) - log(-log(uniform)))
    frequencies = keyed.groupBy(col(key_col).alias("key")).count()
    ranked = with_exclusive_prefix_sum(
        frequencies, [], [desc("key")], col("count"), "higher"
    )
    threshold = ranked.filter(col("higher") < count).agg(F.min("key")).first()[0]
    return keyed.withColumn(
        f"{prefix}selected",
        col(key_col) >= (math.inf if threshold is None else threshold),
    )


def filter_resampled(
    documents: DataFrame, log_ratios: np.ndarray, count: int, seed: int = 0
) -> DataFrame:
    """Return the rows that ``resample`` selects, with exactly the columns of ``documents``."""
    prefix = unique_column_name(documents, "_resampled_")
    selected = resample(documents, log_ratios, count, seed, prefix).filter(
        f"{prefix}selected"
    )
    return selected.drop(
        *[name for name in selected.columns if name.startswith(prefix)]
    )


def estimate_high_quality_count(
    documents: DataFrame, labels: DataFrame, z: float = CONFIDENCE_Z
) -> int:
    """Estimate the sample size that covers all high-quality documents from the ``quality`` (0 or 1) of a subset.

    Uses the upper bound of the Wilson score interval for the high-quality fraction, since losing good text costs
    more than keeping a little low-quality text. Null labels are ignored; without any labels, all documents count
    as high quality.
    """
    matched_labels = lookup_join(
        labels.select("doc_id", "quality"),
        documents.select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    n_labels, n_positive = matched_labels.agg(
        F.count("quality"), count_if(col("quality") == 1)
    ).first()
    margin = z * math.sqrt(
        n_positive * (n_labels - n_positive) / max(n_labels, 1) + z * z / 4
    )
    upper_bound = (
        (n_positive + z * z / 2 + margin) / (n_labels + z * z) if n_labels else 1.0
    )
    return math.ceil(min(upper_bound, 1.0) * documents.count())
