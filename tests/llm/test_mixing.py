"""Test that mixtures meet their targets and that quotas match sequential Webster apportionment."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import count_distinct

from tellerlake.llm.mixing import (
    BLOCK_WORDS,
    materialize_mixture,
    plan_mixture,
    assign_round_robin_weights,
)
from tellerlake.llm.queries import plan_default_mixture
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, physical_plan, rows_of

BLOCK, SHARD = 16, 25
SOURCES = ["web"] * 6 + ["books", "books", "Zines", "news", None, "é"]
ROWS = [(i, generate_text(i, 3 + 7 * i % 90), None, SOURCES[i % 12]) for i in range(72)]


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows: list[tuple]) -> tuple[dict, dict]:
    sources = sorted(
        {row[3] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(count_words(row[1]) for row in rows if row[3] == source)
        for source in sources
    }
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return sizes, {
                source: float((capped | shares)[source]) for source in sources
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


@pytest.fixture(scope="module")
def mixture(spark):
    documents = create_corpus_df(spark, ROWS)
    return plan_mixture(
        documents,
        assign_round_robin_weights(documents, (5, 2, 1)),
        1.5,
        2,
        BLOCK,
        SHARD,
    )


def test_quotas_match_sequential_apportionment(mixture):
    sizes, targets = reference_targets(ROWS)
    block_counts, quotas = Counter(), Counter()
    for block in range(round(sum(targets.values()) / BLOCK)):
        eligible_sources = [
            source
            for source in targets
            if block_counts[source] < math.ceil(2 * sizes[source] / BLOCK)
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[selected_source] += 1
        quotas[block // SHARD, selected_source] += 1
    expected = [(*key, quota) for key, quota in quotas.items()]
    assert_same_rows(mixture.quotas, expected)
    assert_same_rows(
        mixture.spans.groupBy("shard", "source").agg(count_distinct("block")), expected
    )


def test_spans_fill_fixed_size_blocks_with_expected_words(spark, mixture):
    mixture_df = materialize_mixture(create_corpus_df(spark, ROWS), mixture)
    offsets_by_block = defaultdict(list)
    usage_counts = Counter()
    for span in mixture_df.collect():
        assert (
            span.text.split()
            == ROWS[span.doc_id][1].split()[
                span.first_word : span.first_word + span.taken
            ]
        )
        offsets_by_block[span.source, span.block] += range(
            span.block_offset, span.block_offset + span.taken
        )
        usage_counts.update(
            (span.doc_id, span.epoch, span.first_word + offset)
            for offset in range(span.taken)
        )
    assert set(usage_counts.values()) == {1}
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_block.values()
    )
    partial_block_sources = [
        source
        for (source, _), offsets in offsets_by_block.items()
        if len(offsets) != BLOCK
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    assert not re.search("Python|Arrow|Pandas", physical_plan(mixture_df))


def test_plan_is_deterministic_and_depends_on_seed(spark, mixture):
    documents = create_corpus_df(spark, ROWS[::-1]).repartition(5)
    weights = assign_round_robin_weights(documents, (5, 2, 1))
    same_seed_plan, other_seed_plan = (
        plan_mixture(documents, weights, 1.5, 2, BLOCK, SHARD, seed) for seed in (0, 1)
    )
    assert_same_rows(same_seed_plan.spans.drop("row"), mixture.spans.drop("row"))
    assert set(rows_of(other_seed_plan.documents)) != set(rows_of(mixture.documents))


def test_meets_targets_with_edge_case_rows(spark):
    rows = edge_case_rows() + ROWS + [(950, None, None, "silent")]
    sizes, targets = reference_targets(rows)
    mixture = plan_default_mixture(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    planned_rows = mixture.documents.collect()
    words_by_source = Counter()
    assert Counter((row.doc_id, row.size) for row in planned_rows) == Counter(
        (row[0], count_words(row[1])) for row in rows
    )
    for row in planned_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert dict(words_by_source) == pytest.approx(targets, abs=2 * mixture.block_words)


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    documents = create_corpus_df(
        spark, [(1, "a b c", None, "x"), (2, "d e", None, "y"), (3, "f", None, "z")]
    )
    mixture = plan_mixture(
        documents,
        create_df(spark, "source string, weight double", [("x", 1.0), ("y", None)]),
        5.0,
        3,
    )
    assert_same_rows(
        mixture.documents.select("doc_id", "target", "taken"),
        [(1, 9.0, 9), (2, 0.0, 0), (3, 0.0, 0)],
    )


def test_targets_below_block_size_get_one_partial_block(spark):
    sizes = {
        "large": 20_000,
        "long": 5000,
        "most": 900,
        None: 150,
        "word": 1,
        "trace": 40,
    }
    targets = {
        "large": 10.0 * BLOCK_WORDS,
        "long": 300.0,
        "most": 700.0,
        None: 200.0,
        "word": 1.0,
        "trace": 0.25,
    }
    documents = create_corpus_df(
        spark,
        [
            (1, generate_text(source, size), None, source)
            for source, size in sizes.items()
        ],
    )
    weights = create_df(spark, "source string, weight double", list(targets.items()))
    mixture = plan_mixture(
        documents,
        weights,
        sum(targets.values()) / sum(sizes.values()),
        2,
        BLOCK_WORDS,
        4,
    )
    expected = {source: math.ceil(target) for source, target in targets.items()}
    assert dict(rows_of(mixture.documents.select("source", "taken"))) == expected
    words_by_source, blocks = Counter(), set()
    for span in materialize_mixture(documents, mixture).collect():
        words_by_source[span.source] += count_words(span.text)
        blocks.add((span.block, span.shard, span.source))
    assert words_by_source == expected
    assert sorted(block for block, _, _ in blocks) == list(range(15))
    assert_same_rows(
        mixture.quotas,
        [
            (*key, quota)
            for key, quota in Counter(block[1:] for block in blocks).items()
        ],
    )


def test_empty_corpus_produces_empty_plan(spark):
    mixture = plan_default_mixture(create_corpus_df(spark, []))
    assert mixture.documents.collect() == mixture.quotas.collect() == []
