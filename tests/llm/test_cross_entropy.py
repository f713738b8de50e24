"""Test the distributed bigram models against a pure-Python reference implementation."""

import math
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from tellerlake.llm.cross_entropy import DISCOUNT, fit_models, score_documents
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import rows_of

TOKEN_PATTERN = re.compile(
    rf"[a-z0-9\x80-\xff]+|[{re.escape(string.punctuation)}]+".encode()
)
SHARE = 5e-4
TARGET_TEXTS = [generate_text(("target", i), 300) for i in range(20)] + [None, ""]
ROWS = edge_case_rows() + [
    (i, generate_text(i, 200, ("aa", "bb")[i % 2])) for i in range(20)
]


def tokenize(text: str | None) -> list[bytes]:
    return TOKEN_PATTERN.findall((text or "").encode().lower())


def reference_entropies(rows: list[tuple] = ROWS) -> list[tuple]:
    vocabulary = set()
    for corpus_texts in (TARGET_TEXTS, [row[1] for row in ROWS]):
        token_counts = Counter(
            token for text in corpus_texts for token in tokenize(text)
        )
        vocabulary |= {token for token, count in token_counts.items() if count >= 2}

    def extract_bigrams(text):
        tokens = [
            token if token in vocabulary else "unknown" for token in tokenize(text)
        ]
        return list(pairwise(["edge", *tokens, "edge"])) if tokens else []

    def fit_scorer(corpus_texts):
        bigram_counts = Counter(
            bigram for text in corpus_texts for bigram in extract_bigrams(text)
        )
        unigram_counts = Counter(word for _, word in bigram_counts.elements())
        context_mass = Counter()
        discounted_counts = {
            bigram: n - DISCOUNT for bigram, n in bigram_counts.items() if n > 1
        }
        smoothed_total = unigram_counts.total() + len(vocabulary) + 2
        for (context, _), mass in discounted_counts.items():
            context_mass[context] += mass

        def surprisal(context, word):
            total = unigram_counts[context] or 1
            unigram_prob = (unigram_counts[word] + 1) / smoothed_total
            return -math.log2(
                discounted_counts.get((context, word), 0) / total
                + (1 - context_mass[context] / total) * unigram_prob
            )

        return lambda bigrams: (
            sum(surprisal(*bigram) for bigram in bigrams) / len(bigrams)
            if bigrams
            else None
        )

    score_target = fit_scorer(TARGET_TEXTS)
    score_background = fit_scorer([row[1] for row in ROWS])
    return [
        (row[0], len(bigrams), score_target(bigrams), score_background(bigrams))
        for row in rows
        for bigrams in [extract_bigrams(row[1])]
    ]


@pytest.fixture(scope="module")
def models(spark):
    return fit_models(
        texts(spark, TARGET_TEXTS),
        with_conflicting_columns(create_corpus_df(spark, ROWS)),
        SHARE,
    )


@pytest.mark.parametrize("frequent_share", [0.0, 1e-3, 2.0])
def test_entropies_match_reference_for_any_frequent_bigram_threshold(
    spark, models, frequent_share
):
    def sort_key(row):
        return str(row[0]), row[1], row[2] or 0

    actual = rows_of(
        score_documents(
            with_conflicting_columns(create_corpus_df(spark, ROWS)),
            models,
            frequent_share,
        )
    )
    for row, expected in zip(
        sorted(actual, key=sort_key),
        sorted(reference_entropies(), key=sort_key),
        strict=True,
    ):
        assert row[:4] == pytest.approx(expected, abs=1e-6)
        assert row[4] == (row[2] - row[3] if row[1] else None)


@pytest.mark.parametrize("frequent_share", [0.0, SHARE, 2.0])
def test_unseen_text_scores_match_reference_for_any_frequent_word_threshold(
    spark, frequent_share
):
    # Synthetic texts that mix frequent, rare and out-of-vocabulary words.
    eval_texts = [
        generate_text(("new", language), 400, language)
        for language in ("aa", "bb", "cc")
    ] + [ROWS[-1][1], "ka zz", None]
    fitted = fit_models(
        texts(spark, TARGET_TEXTS), create_corpus_df(spark, ROWS), frequent_share
    )
    assert len(fitted.frequent_words) * frequent_share <= 1
    actual = sorted(rows_of(score_documents(texts(spark, eval_texts), fitted)))
    for row, expected in zip(
        actual, reference_entropies(list(enumerate(eval_texts))), strict=True
    ):
        assert row[:4] == pytest.approx(expected, abs=1e-6)


def test_vocabulary_includes_word_seen_twice_in_large_corpus(spark):
    fitted = fit_models(
        texts(spark, []),
        texts(spark, ["filler " * 2_200_000] * 2 + ["twice once twice"]),
    )
    seen_twice, seen_once, unseen = sorted(
        score_documents(texts(spark, ["twice", "once", "never"]), fitted).collect()
    )
    # The empty target model is uniform over the boundary token, the unknown token and two words.
    assert seen_twice.target_entropy == 2.0
    assert (
        seen_twice.background_entropy
        < seen_once.background_entropy
        == unseen.background_entropy
    )
    assert len(fitted.frequent_words) == 1


def test_unseen_in_domain_text_scores_lower(spark):
    documents = texts(
        spark, [generate_text(i, 200, ("aa", "bb")[i % 2]) for i in range(40)]
    )
    scores = dict(
        rows_of(
            score_documents(
                documents, fit_models(texts(spark, TARGET_TEXTS), documents)
            ).select("doc_id", "score")
        )
    )
    assert max(scores[i] for i in range(0, 40, 2)) < min(
        scores[i] for i in range(1, 40, 2)
    )


def test_empty_models_are_uniform_and_empty_input_returns_no_rows(spark):
    models = fit_models(texts(spark, []), texts(spark, []))
    assert rows_of(score_documents(texts(spark, ["a b"]), models)) == [
        (0, 3, 1.0, 1.0, 0.0)
    ]
    assert score_documents(texts(spark, []), models).collect() == []
