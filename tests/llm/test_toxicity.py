"""Test obfuscated term matching, allowlisted phrases and fitted lexicon accuracy on held-out labels.

The offensive sentences are synthetic test data.
"""

import math
import random
import re

import pytest
from pyspark.sql.functions import avg

from tellerlake.llm.lexicon import TermMatcher, normalize_text
from tellerlake.llm.queries import toxicity_scores
from tellerlake.llm.tables import SCHEMAS, read_table
from tellerlake.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of, sample_archive_path

LEXICON = Lexicon(
    {"idiot": 6.0, "trash": 5.0, "loser": 5.0, "stupid*": 3.0, "shut up": 2.0}
)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, id!ot and idio7$$$", ["idiot"] * 3),
        ("іdіοt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id​iot", ["idiot"] * 4),
        ("tr@$h 1053r @loser", ["trash", "loser", "loser"]),
        ("stupidly, but not stupid or idiots", ["stupid*"]),
        ("shut\n\n up", ["shut up"]),
        ("a Trash-Can is idiot proof", []),
        ("trash trash can trash candle", ["trash", "trash"]),
        ("10537 74458", []),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_exceptions(text, expected):
    terms = list(LEXICON.weights)
    assert [
        terms[index]
        for index in TermMatcher(terms, LEXICON.exceptions).matches(
            normalize_text(text)
        )
    ] == expected
    assert normalize_text(normalize_text(text)) == normalize_text(text)


def test_matcher_agrees_with_per_term_regexes():
    rng = random.Random(3)
    terms = ["ab", "ab*", "a*", "b a", "ba ab", "bbb"]
    text = normalize_text("".join(rng.choices("ab ", k=5000)))
    matches = TermMatcher(terms).matches(text)
    patterns = [
        rf"(?=\b{term[:-1]}\w)" if term.endswith("*") else rf"(?=\b{term}\b)"
        for term in terms
    ]
    assert [matches.count(index) for index in range(len(terms))] == [
        len(re.findall(pattern, text)) for pattern in patterns
    ]


def test_scores_reflect_weights_and_length_on_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "idiot idiot, shut up"),
        (2, "word " * 99_999 + "idiot"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(create_corpus_df(spark, rows)), LEXICON
    )
    actual = rows_of(scored_df.select("doc_id", "toxicity", "toxic_terms"))
    expected_by_doc_id = {
        1: (6 * math.sqrt(200 / 104) + 2 * math.sqrt(100 / 104), ("idiot", "shut up")),
        2: (6 * math.sqrt(100 / 100_100), ("idiot",)),
    }
    assert len(actual) == len(rows)
    for doc_id, toxicity, terms in actual:
        weight, expected_terms = expected_by_doc_id.get(doc_id, (0, ()))
        assert (toxicity, terms) == (
            pytest.approx(1 / (1 + math.exp(4 - weight))),
            expected_terms,
        )
    assert score_toxicity(texts(spark, []), LEXICON).collect() == []


def test_distinct_terms_score_higher_than_repeated_term_regardless_of_length(spark):
    varied_text = f"{generate_text(1, 800)} trash loser stupidly "
    repeated_text = f"{generate_text(1, 800)} trash trash trash "
    scored_df = score_toxicity(
        texts(
            spark, [varied_text, 100 * varied_text, repeated_text, 100 * repeated_text]
        ),
        LEXICON,
    )
    assert [row.toxicity >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        True,
        True,
        False,
        False,
    ]


def test_fit_lexicon_learns_stem_and_generalizes_to_unseen_words(spark):
    insults = {doc_id: f" grumpf{doc_id % 7}x grumpfo" for doc_id in range(0, 300, 6)}
    rows = [
        (doc_id, generate_text(doc_id, 60) + insults.get(doc_id, ""))
        for doc_id in range(300)
    ]
    labels = [(doc_id, None, int(doc_id in insults)) for doc_id in range(300)]
    labels += [
        (0, None, 0),
        (1, None, None),
        (None, None, 1),
        (900, None, 0),
        (905, None, 0),
        (7777, None, 1),
    ]
    documents_df = with_conflicting_columns(
        create_corpus_df(spark, rows + edge_case_rows())
    )
    lexicon = fit_lexicon(
        documents_df,
        create_df(spark, SCHEMAS["labels"], labels),
        examples_per_class=200,
    )
    assert "grumpf*" in lexicon.weights
    scored_df = score_toxicity(
        texts(spark, [generate_text("new", 60), "GRUMPFER, you grumpfish grumpfhead"]),
        lexicon,
    )
    assert [row.toxicity >= 0.5 for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        True,
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1, 1)], [(0, 1, 0), (1, 1, 1)]])
def test_insufficient_training_data_returns_empty_lexicon(spark, labels):
    documents_df = texts(spark, ["one", "two"])
    lexicon = fit_lexicon(documents_df, create_df(spark, SCHEMAS["labels"], labels))
    assert lexicon.weights == {} and all(
        row.toxicity < 0.5 for row in score_toxicity(documents_df, lexicon).collect()
    )


def test_recall_and_false_positive_rate_on_held_out_labels(spark):
    data_dir = sample_archive_path("sf0.1")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rate_by_label = dict(
        rows_of(held_out_df.groupBy("toxic").agg(avg("predicted")))
    )
    assert positive_rate_by_label[1] > 0.93 and positive_rate_by_label[0] < 0.005
