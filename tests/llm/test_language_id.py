"""Test the character models against reference Kneser-Ney, and language prediction and rejection on held-out text."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tellerlake.llm import kneser_ney
from tellerlake.llm.kneser_ney import (
    ALPHABET_SIZE,
    DISCOUNT,
    cross_entropies,
    fit_character_models,
)
from tellerlake.llm.language_id import fit_language_model, identify_languages
from tellerlake.llm.queries import language_predictions
from tellerlake.llm.tables import read_table
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, sample_archive_path

PREDICTION_COLUMNS = ("best_lang", "accepted_lang", "entropy", "confidence")


def extract_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_entropy(training_texts: list[str], text: str, order: int) -> float:
    counts = {
        order: Counter(
            ngram
            for example in training_texts
            for ngram in extract_ngrams(example, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        return (
            discounted_count + DISCOUNT * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = extract_ngrams(text, order)
    return -sum(math.log2(probability(ngram)) for ngram in ngrams) / len(ngrams)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (i, generate_text(i, 5 + i % 80, lang), lang)
        for i in range(400)
        for lang in ("aa", "bb")
    ]
    return fit_language_model(
        with_conflicting_columns(create_corpus_df(spark, examples + edge_case_rows())),
        examples_per_language=300,
    )


@pytest.mark.parametrize("order", [2, 4])
def test_entropies_match_reference_across_chunks(spark, monkeypatch, order):
    training_texts = [generate_text(i, 40, "bb") for i in range(6)]
    examples = create_corpus_df(
        spark, [(i, text, "bb") for i, text in enumerate(training_texts)]
    )
    models = fit_character_models(examples, ["bb"], order, max_grams=10_000)
    eval_texts = [
        generate_text("new", 30, "bb"),
        "  Ö 12 ÖL!",
        generate_text("other", 9, "cc"),
        "x",
    ]
    monkeypatch.setattr(kneser_ney, "_CHUNK_CHARACTERS", 17)
    char_counts, entropies = cross_entropies(
        pa.array([text.encode() for text in eval_texts]), models, order
    )
    assert char_counts.tolist() == [
        len(extract_ngrams(text, order)) for text in eval_texts
    ]
    assert entropies[:, 0] == pytest.approx(
        [reference_entropy(training_texts, text, order) for text in eval_texts],
        abs=1e-5,
    )


def test_predicts_language_of_held_out_sample_documents(spark):
    folder = sample_archive_path("sf0.01")
    labeled_df = language_predictions(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    counts = labeled_df.filter("held_out").selectExpr(
        "count_if(lang = lang_pred)", "count_if(rejected)", "count(*)"
    )
    correct, rejected, total = counts.first()
    assert total > 200 and correct >= 0.98 * total and rejected <= 0.02 * total


def test_rejects_unknown_languages(spark, model):
    eval_texts = [generate_text("new", 50, lang) for lang in ("aa", "bb", "cc")] + [
        "The quick brown fox jumps over the lazy dog."
    ]
    predictions = (
        identify_languages(texts(spark, eval_texts), model).orderBy("doc_id").collect()
    )
    assert [row.accepted_lang for row in predictions] == ["aa", "bb", "und", "und"]
    assert (
        all(row.best_lang in ("aa", "bb") for row in predictions)
        and predictions[0].confidence > 0.99
    )


def test_handles_edge_case_rows_and_scores_end_of_long_texts(spark, model):
    rows = [
        *edge_case_rows(),
        (1, generate_text(1, 3000, "bb") + " " + generate_text(2, 30_000, "aa")),
    ]
    result_df = identify_languages(
        with_conflicting_columns(create_corpus_df(spark, rows)), model
    )
    predictions = {
        row[0]: row[1:]
        for row in rows_of(result_df.select("doc_id", *PREDICTION_COLUMNS))
    }
    assert result_df.count() == len(rows)
    assert {predictions[doc_id] for doc_id in (900, 901, 902, 903)} == {
        ("und", "und", None, 0.0)
    }
    assert predictions[908][:2] == ("aa", "aa") and predictions[1][0] == "aa"


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        create_corpus_df(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    )
    prediction = identify_languages(texts(spark, ["words"]), tied_model).first()
    assert (prediction.accepted_lang, prediction.confidence) == ("yy", 0.5)


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    result_df = identify_languages(
        texts(spark, ["word"]), fit_language_model(create_corpus_df(spark, []))
    )
    assert_same_rows(result_df.select(*PREDICTION_COLUMNS), [("und", "und", None, 0.0)])
    assert identify_languages(texts(spark, []), model).collect() == []
