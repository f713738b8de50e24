"""Identify a text's language by choosing the character model with the lowest cross-entropy per character.

A fifth of the examples is held out to calibrate the confidence and the rejection threshold, above which even the
best-matching language fits too poorly to be trusted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    median,
    percentile,
    split,
    sqrt,
    xxhash64,
)

from tellerlake.llm.batches import with_text_metrics
from tellerlake.llm.kneser_ney import (
    CharacterModel,
    cross_entropies,
    fit_character_models,
)
from tellerlake.llm.rows import with_exclusive_prefix_sum
from tellerlake.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
EXAMPLES_PER_LANGUAGE = 2500
REJECTION_RATE = 0.002
MAX_LANGUAGES = 500
MAX_NGRAMS = 2_000_000

_HOLDOUT_INTERVAL = 5
_MIN_CALIBRATION_TEXTS = 20
_TEMPERATURES = [2.0**power for power in range(-3, 6)]
# Above roughly this length, entropy within a language varies more with topic than with sampling noise.
_STABLE_ENTROPY_CHARS = 200
_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models, median bits per character (``usual``) and excess entropy thresholds (``limits``)."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual: np.ndarray
    limits: np.ndarray
    temperature: float


def fit_language_model(
    examples: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    order: int = NGRAM_ORDER,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModel:
    """Fit on at most ``examples_per_language`` distinct, untruncated ``text`` values per ``lang``, sampled by hash.

    Rows with no language or no letters are ignored, and duplicates count once. About ``rejection_rate`` of a
    language's own texts and lines will be rejected; a language with very few examples rejects nothing.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    valid_examples = examples.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed = valid_examples.withColumn("draw", xxhash64("text"))
    ranked = with_exclusive_prefix_sum(
        hashed.drop("text").distinct(), ["lang"], ["draw"], lit(1), "place"
    )
    sample_keys = materialize(ranked.filter(col("place") < examples_per_language))
    languages = sorted(
        row.lang
        for row in sample_keys.filter(col("place") == 0).take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
    sample = materialize(
        hashed.join(broadcast(sample_keys), ["lang", "draw"]).distinct()
    )
    is_holdout = (col("place") + 1) % _HOLDOUT_INTERVAL == 0
    max_grams = MAX_NGRAMS // (order * max(len(languages), 1))
    models = fit_character_models(
        sample.filter(~is_holdout), languages, order, max_grams
    )
    scores = _score_holdout(sample.filter(is_holdout), languages, models, order)
    medians, thresholds = _calibrate_thresholds(scores, len(languages), rejection_rate)
    return LanguageModel(
        languages, models, order, medians, thresholds, _fit_temperature(scores)
    )


def _score_holdout(
    holdout: DataFrame, languages: list[str], models: list[CharacterModel], order: int
) -> DataFrame:
    """Score each holdout text with every model. Individual lines are also scored, to cover short texts."""

    def score_batch(texts: pa.Array) -> list:
        n_chars, entropies = cross_entropies(texts, models, order)
        return [n_chars, entropies.tolist()]

    lang_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    segments = array_distinct(array_append(split("text", "\n"), col("text")))
    examples = holdout.select(
        lang_idx.alias("language"), explode(segments).alias("text")
    )
    scored = with_text_metrics(
        examples,
        "characters long, entropies array<double>",
        lambda: score_batch,
        _BATCH_BYTES,
    )
    non_empty = materialize(scored.drop("text")).filter(col("characters") > 0)
    return non_empty.withColumn("own", col("entropies")[col("language")])


def _calibrate_thresholds(
    scores: DataFrame, n_languages: int, rejection_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's median entropy and rejection threshold, a quantile of the length-scaled excess."""
    medians_df = scores.groupBy("language").agg(median("own").alias("usual"))
    excess = (col("own") - col("usual")) / sqrt(
        1 / col("characters") + 1 / _STABLE_ENTROPY_CHARS
    )
    quantiles = (
        scores.join(broadcast(medians_df), "language")
        .groupBy("language", "usual")
        .agg(
            percentile(excess, 1 - rejection_rate).alias("limit"),
            count("*").alias("texts"),
        )
    )
    medians = np.zeros(n_languages)
    thresholds = np.full(n_languages, math.inf)
    for row in quantiles.filter(col("texts") >= _MIN_CALIBRATION_TEXTS).collect():
        medians[row.language], thresholds[row.language] = row.usual, row.limit
    return medians, thresholds


def _fit_temperature(scores: DataFrame) -> float:
    """Return the softmax temperature that maximizes the likelihood of the true holdout languages."""
    scale = sqrt("characters") / col("temperature")
    normalizer = aggregate(
        "entropies", lit(0.0), lambda acc, x: acc + exp((col("best") - x) * scale)
    )
    loss = F.round(F.sum((col("own") - col("best")) * scale + log(normalizer)), 3)
    grid = scores.withColumns(
        {"best": array_min("entropies"), "temperature": explode(lit(_TEMPERATURES))}
    )
    best = (
        grid.groupBy("temperature")
        .agg(loss.alias("loss"))
        .orderBy("loss", desc("temperature"))
        .first()
    )
    return best.temperature if best else 1.0


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language predictions for each row's full ``text``, in one pass without a shuffle.

    ``best_lang`` has the lowest ``entropy``, in bits per character, and ``confidence`` is its probability among
    the model's languages. ``accepted_lang`` is the same, or ``und`` if the text exceeds the rejection threshold.

    A text that is null or has no letters is ``und`` with confidence 0 and null entropy, as is every text if the
    model has no languages. Ties go to the language that sorts first. Duplicate rows are preserved and empty input
    gives an empty result. Existing columns with these four names are replaced; all others pass through unused.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> list:
        n_chars, entropies = cross_entropies(texts, model.models, model.order)
        is_scorable = (n_chars > 0) & bool(model.languages)
        best, accepted = np.full((2, len(texts)), -1)
        entropy, confidence = np.zeros((2, len(texts)))
        if is_scorable.any():
            n_chars = n_chars[is_scorable]
            entropies = entropies[is_scorable]
            lang_idx = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            odds = np.exp(
                (min_entropy[:, None] - entropies)
                * np.sqrt(n_chars)[:, None]
                / model.temperature
            )
            excess = (min_entropy - model.usual[lang_idx]) / np.sqrt(
                1 / n_chars + 1 / _STABLE_ENTROPY_CHARS
            )
            best[is_scorable], accepted[is_scorable] = lang_idx, np.where(
                excess <= model.limits[lang_idx], lang_idx, -1
            )
            entropy[is_scorable], confidence[is_scorable] = min_entropy, 1 / odds.sum(
                axis=1
            )
        return [
            labels[best].tolist(),
            labels[accepted].tolist(),
            pa.array(entropy, mask=~is_scorable),
            confidence,
        ]

    schema = "best_lang string, accepted_lang string, entropy double, confidence double"
    return with_text_metrics(documents, schema, lambda: predict_batch, _BATCH_BYTES)
