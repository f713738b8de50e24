"""Test winnowing-based contamination detection against a brute-force comparison of every window."""

import random
import re

import pytest

from tellerlake.llm import decontamination
from tellerlake.llm import rows as helpers
from tellerlake.llm.decontamination import detect_contamination, drop_contaminated
from tellerlake.llm.tables import SCHEMAS
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_window.setdefault(words[start : start + window], set()).add(
                item_id
            )
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_window.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(matched_ids)),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    items = [
        (i, generate_text(("item", i), size, "bb"))
        for i, size in enumerate((3, 7, 12, 13, 14, 30, 60))
    ]
    items += [
        items[5],
        (5, generate_text("again", 20, "bb")),
        (None, generate_text("no id", 20, "cc")),
        (20, None),
        (21, " ... "),
    ]
    items += [
        (22, items[6][1][40:]),
        (23, " ".join(generate_text("long", 150_000).split()[-20:])),
        (24, "中文 😀"),
    ]
    rows = edge_case_rows()
    for _, text in items:
        for word_slice in (
            slice(None),
            slice(12),
            slice(13),
            slice(1, None),
            slice(4, 20),
        ):
            passage = "-".join((text or "").split()[word_slice]).title()
            rows += [
                (len(rows), passage),
                (
                    len(rows) + 1,
                    f"{generate_text(len(rows), 200)} {passage} {generate_text(text, 50)}",
                ),
            ]
    return rows, items


@pytest.mark.parametrize("sieve_cells", [1, 1 << 22])
def test_matches_brute_force_on_injected_passages(spark, monkeypatch, sieve_cells):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_CELLS", sieve_cells)
    rows, items = make_contaminated_corpus()
    rows = [row for row in rows if sieve_cells > 1 or len(row[1] or "") < 10_000]
    benchmark = with_conflicting_columns(create_df(spark, SCHEMAS["benchmark"], items))
    result_df = detect_contamination(
        with_conflicting_columns(create_corpus_df(spark, rows)), benchmark
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_contamination(rows, items)
    )


@pytest.mark.parametrize(("window", "gram"), [(13, 7), (9, 1), (10, 10)])
def test_matches_brute_force_with_ties_and_repeated_ngrams(spark, window, gram):
    rng = random.Random(window)
    repetitive_texts = [
        " ".join(rng.choices("ab", (3, 1), k=rng.randrange(8, 60))) for _ in range(90)
    ] + ["a " * 300]
    rows = list(enumerate(repetitive_texts[10:]))
    items = [*enumerate(repetitive_texts[:10]), (10, "a " * 40)]
    result_df = detect_contamination(
        create_corpus_df(spark, rows),
        create_df(spark, SCHEMAS["benchmark"], items),
        window,
        gram,
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force_contamination(rows, items, window),
    )


def test_merges_overlapping_passages_and_applies_threshold(spark):
    benchmark = create_df(spark, SCHEMAS["benchmark"], [(1, "red fox"), (2, "fox den")])
    documents = texts(
        spark, ["a red fox den b red fox", "red fox" + " x" * 38, "red fox" + " x" * 39]
    )
    results = detect_contamination(documents, benchmark).orderBy("doc_id").collect()
    assert [tuple(passage) for passage in results[0].passages] == [(1, 4), (5, 7)]
    assert [row.contaminated for row in results] == [True, True, False]


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_drop_contaminated_preserves_clean_rows_and_all_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(helpers, "MAX_BROADCAST_KEYS", broadcast_limit)
    rows, items = make_contaminated_corpus()
    documents = with_conflicting_columns(create_corpus_df(spark, rows))
    clean_df = drop_contaminated(
        documents, create_df(spark, SCHEMAS["benchmark"], items)
    )
    assert clean_df.columns == documents.columns
    expected = [
        row[:2]
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[-1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark, benchmark = (
        create_df(spark, SCHEMAS["benchmark"], items) for items in ([], [(1, "a b")])
    )
    assert_same_rows(
        detect_contamination(texts(spark, ["a b"]), empty_benchmark).select(
            *RESULT_COLUMNS
        ),
        [(0, 2, 0, (), False)],
    )
    assert detect_contamination(texts(spark, []), benchmark).collect() == []
