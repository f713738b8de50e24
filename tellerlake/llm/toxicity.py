"""Score toxicity from weighted lexicon terms, normalized by text length.

A lexicon can be handwritten or learned from labels. Training selects words and stems overrepresented in toxic texts
and fits a sparse logistic regression. Weights are non-negative, so benign words cannot offset toxic ones.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode_outer,
    flatten,
    lit,
    log,
    split,
    transform,
    when,
    xxhash64,
)

from tellerlake.functions.measures import zero_if_null
from tellerlake.llm.batches import with_text_metrics
from tellerlake.llm.lexicon import TermMatcher, normalize_text
from tellerlake.llm.rows import numbered, with_exclusive_prefix_sum
from tellerlake.scratch import materialize_with_metrics

# Benign phrases containing a word that is an insult in other contexts.
ALLOWLIST_PHRASES = (
    "clown fish",
    "circus clown",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

EXAMPLES_PER_CLASS = 8000
CANDIDATE_TERMS = 3000
# Smoothing constant added to every word count, so that one word cannot dominate the score of a very short text.
PRIOR_WORDS = 100

_STEM_LENGTHS, _LONGEST_TERM = range(3, 10), 64
_LEAST_TEXTS, _LEAST_LIFT = 2, 2.0
_SPARSITY, _SHRINKAGE = 0.1, 0.003
_MAX_SWEEPS, _TOLERANCE = 200, 1e-2
# Cap the bias so that a text with no matching terms is non-toxic regardless of class balance.
_MAX_BIAS = -0.1

# Sparse feature column: the indices of the examples containing a term, and its scaled frequency in each.
_Occurrences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms in ``TermMatcher`` syntax. ``bias`` is the log-odds of a text with no matching terms."""

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWLIST_PHRASES


def _sqrt_term_frequency(
    count: np.ndarray | int, word_count: np.ndarray | int
) -> np.ndarray:
    """Return the square root of the smoothed term frequency, so that distinct insults outweigh one repeated word."""
    return np.sqrt(count * PRIOR_WORDS / (word_count + PRIOR_WORDS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _normalize_texts(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Return the normalized texts and their word counts."""
    normalized = [
        normalize_text(text.decode(errors="replace")) for text in texts.to_pylist()
    ]
    return normalized, np.array([text.count(" ") + bool(text) for text in normalized])


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the distinct ``toxic_terms`` for each row's full ``text``, without a shuffle.

    The log-odds are the bias plus each term's weight times ``sqrt(count * PRIOR_WORDS / (word_count + PRIOR_WORDS))``.
    Texts with no matches, including null and empty ones, are scored by the bias alone. Identical texts get the same
    score, duplicate rows are preserved and empty input yields empty output. Existing output columns are
    overwritten; all others pass through.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def compute_log_odds(counts: Counter, word_count: int) -> float:
        return lexicon.bias + sum(
            weights[term_idx] * _sqrt_term_frequency(count, word_count)
            for term_idx, count in counts.items()
        )

    def make_scorer():
        matcher = TermMatcher(terms, lexicon.exceptions)

        def score_batch(texts: pa.Array) -> list:
            normalized, word_counts = _normalize_texts(texts)
            matches = [Counter(matcher.matches(text)) for text in normalized]
            matched_terms = [
                sorted({terms[term_idx] for term_idx in counts}) for counts in matches
            ]
            return [
                _sigmoid(
                    np.fromiter(map(compute_log_odds, matches, word_counts), float)
                ),
                matched_terms,
            ]

        return score_batch

    return with_text_metrics(
        documents, "toxicity double, toxic_terms array<string>", make_scorer
    )


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_terms: int = CANDIDATE_TERMS,
    allowlist: Sequence[str] = ALLOWLIST_PHRASES,
) -> Lexicon:
    """Fit a lexicon on the full texts of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    At most ``examples_per_class`` ids per class are sampled by hash, and the bias is corrected for the sampling
    rates. Null labels and ids are ignored, an id with conflicting labels is toxic, and texts are deduplicated within
    each class. If either class has no examples, the lexicon is empty and flags nothing as toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    doc_labels, label_counts = materialize_with_metrics(
        doc_labels, toxic=count_if("toxic")
    )
    ranked = with_exclusive_prefix_sum(
        doc_labels, ["toxic"], [xxhash64("doc_id"), "doc_id"], lit(1), "place"
    )
    sampled = ranked.filter(col("place") < examples_per_class)
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    examples = numbered(
        with_text_metrics(texts, "text string, words long", lambda: _normalize_texts)
    )
    example_metadata = examples.select("row", "toxic", "words").toArrow().sort_by("row")
    is_toxic = example_metadata["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return Lexicon({}, exceptions=allowlist)
    terms = _select_candidate_terms(
        examples, int(is_toxic.sum()), int((~is_toxic).sum()), max_terms
    )
    counts = (
        _count_terms(examples, terms, allowlist)
        .toArrow()
        .sort_by([("term", "ascending"), ("row", "ascending")])
    )
    row_indices = np.searchsorted(
        example_metadata["row"].to_numpy(), counts["row"].to_numpy()
    )
    frequencies = _sqrt_term_frequency(
        counts["count"].to_numpy(), example_metadata["words"].to_numpy()[row_indices]
    )
    term_offsets = np.searchsorted(counts["term"].to_numpy(), np.arange(1, len(terms)))
    features = _drop_redundant_stems(
        dict(
            zip(
                terms,
                zip(
                    np.split(row_indices, term_offsets),
                    np.split(frequencies, term_offsets),
                ),
            )
        )
    )
    bias, weights = _fit_logistic_regression(list(features.values()), is_toxic)
    toxic_sample_rate, clean_sample_rate = (
        min(1, examples_per_class / n)
        for n in (label_counts["toxic"], label_counts["rows"] - label_counts["toxic"])
    )
    term_weights = {
        term: round(weight, 6) for term, weight in zip(features, weights) if weight > 0
    }
    return Lexicon(
        term_weights,
        min(
            round(bias + math.log(clean_sample_rate / toxic_sample_rate), 6), _MAX_BIAS
        ),
        allowlist,
    )


def _select_candidate_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> list[str]:
    """Select the words and stems most overrepresented in toxic texts, ranked by log-likelihood ratio."""

    def expand_with_stems(word: Column) -> Column:
        stems = [
            when(F.length(word) > length, word.substr(1, length))
            for length in _STEM_LENGTHS
        ]
        return array(word, *[concat(stem, lit("*")) for stem in stems])

    terms = array_distinct(
        flatten(transform(array_distinct(split("text", " ")), expand_with_stems))
    )
    doc_frequencies = (
        examples.select("toxic", explode_outer(terms).alias("term"))
        .filter(F.length("term").between(1, _LONGEST_TERM))
        .groupBy("term")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
    )
    toxic_freq = col("in_toxic")
    clean_freq = col("in_clean")
    pooled_rate = (toxic_freq + clean_freq) / (num_toxic + num_clean)
    log_likelihood_ratio = toxic_freq * log(
        toxic_freq / num_toxic / pooled_rate
    ) + zero_if_null(clean_freq * log(clean_freq / num_clean / pooled_rate))
    candidates = doc_frequencies.filter(
        (toxic_freq >= _LEAST_TEXTS)
        & (toxic_freq / num_toxic >= _LEAST_LIFT * clean_freq / num_clean)
    )
    return [
        row.term
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    ]


def _count_terms(
    examples: DataFrame, terms: Sequence[str], allowlist: Sequence[str]
) -> DataFrame:
    """Return the match ``count`` per example (``row``) and term index (``term``)."""

    def make_batch_matcher():
        matcher = TermMatcher(terms, allowlist)
        return lambda texts: [
            [matcher.matches(text.decode()) for text in texts.to_pylist()]
        ]

    matched = with_text_metrics(examples, "terms array<int>", make_batch_matcher)
    return (
        matched.select("row", explode_outer("terms").alias("term"))
        .dropna()
        .groupBy("row", "term")
        .count()
    )


def _drop_redundant_stems(features: dict[str, _Occurrences]) -> dict[str, _Occurrences]:
    """Drop each stem that has the same occurrences as a longer, more specific term."""
    totals = {term: frequencies.sum() for term, (_, frequencies) in features.items()}
    redundant = {
        (f"{term[:length]}*", total)
        for term, total in totals.items()
        for length in range(len(term.rstrip("*")))
    }
    return {
        term: feature
        for term, feature in features.items()
        if (term, totals[term]) not in redundant
    }


def _fit_logistic_regression(
    features: Sequence[_Occurrences], labels: np.ndarray
) -> tuple[float, list[float]]:
    """Fit an elastic-net logistic regression by coordinate descent and return the bias and non-negative weights."""
    bias = math.log(labels.mean() / (1 - labels.mean()))
    weights = [0.0] * len(features)
    log_odds = np.full(len(labels), bias)
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for idx, (row_indices, values) in enumerate(features):
            predicted = _sigmoid(log_odds[row_indices])
            gradient = (
                values @ (predicted - labels[row_indices])
                + _SPARSITY
                + _SHRINKAGE * weights[idx]
            )
            if gradient < 0 or weights[idx]:
                hessian = np.square(values) @ (predicted * (1 - predicted)) + _SHRINKAGE
                step = float(min(max(-gradient / hessian, -weights[idx], -1.0), 1.0))
                weights[idx] += step
                log_odds[row_indices] += step * values
                max_step = max(max_step, abs(step))
        predicted = _sigmoid(log_odds)
        step = float(
            np.clip(
                (labels - predicted).sum() / (predicted @ (1 - predicted) + _SHRINKAGE),
                -1,
                1,
            )
        )
        bias += step
        log_odds += step
        if max(max_step, abs(step)) < _TOLERANCE:
            break
    return bias, weights
