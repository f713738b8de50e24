"""Test SimHash near-duplicate groups against a brute-force comparison of reference fingerprints."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tellerlake.llm.simhash import (
    find_spanning_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tellerlake.operators.graph import connected_components
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    physical_plan,
    rows_of,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return to_signed_int64(
        sum(
            (2 * hash_bits[bit::64].count("1") > len(shingles)) << 63 - bit
            for bit in range(64)
        )
    )


def reference_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicates() -> list[tuple]:
    rows = []
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for edit in range(8):
            words[edit * 41] = f"edit{edit}"
            rows.append(
                (
                    100 - 8 * seed - edit,
                    " ".join(words).upper() if edit == 3 else "\n".join(words),
                )
            )
    return rows


@pytest.mark.parametrize(
    ("distance", "block_size"), [(0, 1024), (1, 1024), (4, 1024), (4, 3), (7, 8)]
)
def test_spanning_edges_match_brute_force_components(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, to_signed_int64(1 << 63)}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(12):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice((1, distance, distance + 1))
                )
            )
            fingerprints.add(to_signed_int64(bits))
    edges_df = find_spanning_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), distance, block_size
    )
    assert reference_components(
        fingerprints, rows_of(edges_df)
    ) == reference_components(fingerprints, brute_force_pairs(fingerprints, distance))


def test_dense_cluster_is_connected_without_quadratic_edge_count(spark):
    cluster = {1 << i | 1 << j for i in range(40) for j in range(40)}
    edges = rows_of(
        find_spanning_edges(
            create_df(spark, "fingerprint long", zip(cluster)), 4, block_size=64
        )
    )
    assert len(set(reference_components(cluster, edges).values())) == 1
    assert len(edges) < 10 * len(cluster)


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    rows = edge_case_rows() + make_near_duplicates()
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = reference_components(
        set(fingerprints), brute_force_pairs(set(fingerprints), 4)
    )
    min_id_by_group = {
        group: min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in group and row[0] is not None
            ),
            default=None,
        )
        for group in groups.values()
    }
    assert max(map(len, min_id_by_group)) > 2
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows))
    expected = [
        (row[0], fingerprint, min_id_by_group[groups[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(find_near_duplicate_groups(documents_df), expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    group_by_text = {
        row[1]: groups[fingerprint] for row, fingerprint in zip(rows, fingerprints)
    }
    deduplicated_rows = rows_of(deduplicated_df)
    assert (
        len(deduplicated_rows) == len(min_id_by_group)
        and {group_by_text[row[1]]: row[0] for row in deduplicated_rows}
        == min_id_by_group
    )
    assert {row[5:] for row in deduplicated_rows} == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []


def test_variants_labels_and_groups_are_not_broadcast_even_when_small(spark):
    chain_df = spark.range(12).selectExpr("id src", "id + 1 dst")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        edges_df = find_spanning_edges(
            spark.range(50).selectExpr("xxhash64(id) fingerprint"), 4
        )
        for df in (
            edges_df,
            connected_components(chain_df),
            find_near_duplicate_groups(create_corpus_df(spark, edge_case_rows())),
        ):
            assert "Broadcast" not in physical_plan(df)
