"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002), indexed by deletion variants.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs in
at most one bit. They therefore share a variant of that segment in which one bit is a wildcard (Zhang et al., 2013),
and an equi-join on the variants finds every matching pair.

Large clusters are never expanded into all pairs. Exact duplicates share a fingerprint and are searched once.
Fingerprints with the same segment are indexed in bounded-size blocks, and verification emits only spanning edges.

Tables with a row per fingerprint use sort-merge joins. Spark estimates table size from file size, so it would
otherwise underestimate the variants (about 30 per fingerprint) and collect them on the driver to broadcast them.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tellerlake.llm.batches import with_text_metrics
from tellerlake.llm.rows import identity, deduplicate_and_exclude
from tellerlake.operators.graph import connected_components
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BLOCK_SIZE = 1024
EDGES_PER_FLUSH = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of ``text`` as a signed 64-bit integer: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated
    as one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``."""

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_text_metrics(documents, "fingerprint long", lambda: fingerprint_batch)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null and empty texts
    have fingerprint 0 and are matched normally. Duplicate rows are preserved, and rows that share an id are grouped
    by their own texts. Rows with null ids are included, but ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input yields an empty result.
    """
    fingerprints = with_fingerprints(
        documents.select("doc_id", "text"), shingle_words
    ).drop("text")
    return _assign_components(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, the one with the minimum id, per group from ``find_near_duplicate_groups``.

    Null ids sort last. Ties on the id are broken by row contents, and identical rows are deduplicated.
    """
    fingerprints = with_fingerprints(
        documents.select("doc_id", "text", identity().alias("identity")), shingle_words
    )
    copy_counts = fingerprints.groupBy("doc_id", "identity", "fingerprint").agg(
        count("*").alias("copies")
    )
    members = materialize(_assign_components(copy_counts, max_distance))
    sort_key = struct(col("doc_id").isNull(), "doc_id", "identity")
    canonical_keys = members.groupBy("component").agg(
        F.min(sort_key)["identity"].alias("keeper")
    )
    joined = lookup_join(members, canonical_keys.hint("merge"), ["component"], "inner")
    is_canonical = col("identity") == col("keeper")
    duplicates = joined.filter(is_canonical & (col("copies") > 1))
    return deduplicate_and_exclude(
        documents,
        duplicates.select("identity"),
        unwanted=joined.filter(~is_canonical).select("identity"),
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component`` and ``component_id`` to a narrow DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    fingerprints = materialize(fingerprints)
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_spanning_edges(vertices, max_distance)).toDF(
        "fingerprint", "component"
    )
    assignments = lookup_join(vertices, components.hint("merge"), ["fingerprint"])
    assignments = materialize(
        assignments.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(
        assignments.drop("first_id"),
        component_ids.hint("merge"),
        ["component"],
        "inner",
    )
    return lookup_join(
        fingerprints, component_lookup.hint("merge"), ["fingerprint"], "inner"
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``src``, ``dst``) that span each near-duplicate component of the distinct fingerprints."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    wildcards = _wildcards_by_segment(max_distance // 2 + 1)
    blocks = _build_blocks(fingerprints, list(wildcards), block_size)
    pairs = _find_candidate_block_pairs(blocks, wildcards, max_distance)
    for side in ("a", "b"):
        members = blocks.select(
            "segment", col("first").alias(f"first_{side}"), col("members").alias(side)
        )
        pairs = lookup_join(
            pairs, members.hint("merge"), ["segment", f"first_{side}"], "inner"
        )
    return pairs.select("a", "b").mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "src long, dst long"
    )


def _wildcards_by_segment(num_segments: int) -> dict[int, list[int]]:
    """Map each segment's bit mask to its single-bit masks, all as signed integers."""
    bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    boundaries = [64 * i // num_segments for i in range(num_segments + 1)]
    return {
        sum(bits[start:stop]): bits[start:stop] for start, stop in pairwise(boundaries)
    }


def _build_blocks(
    fingerprints: DataFrame, segment_masks: list[int], block_size: int
) -> DataFrame:
    """Group fingerprints by ``segment`` value, salting large groups into blocks of roughly ``block_size`` or fewer.

    A block is keyed by its minimum member, ``first``; ``varying`` masks the bits in which its ``members`` differ.
    """
    members = fingerprints.select(
        "fingerprint", explode(lit(segment_masks).cast("array<long>")).alias("segment")
    )
    members = members.withColumn("value", col("fingerprint").bitwiseAND(col("segment")))
    block_counts = members.groupBy("segment", "value").agg(
        ceil(count("*") / block_size).alias("parts")
    )
    joined = lookup_join(
        members, block_counts.filter(col("parts") > 1), ["segment", "value"]
    )
    blocks = joined.groupBy(
        "segment", "value", pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
    ).agg(
        F.min("fingerprint").alias("first"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        collect_list("fingerprint").alias("members"),
    )
    return materialize(blocks.select("segment", "first", "varying", "members"))


def _find_candidate_block_pairs(
    blocks: DataFrame, wildcards: dict[int, list[int]], max_distance: int
) -> DataFrame:
    """Return the block pairs that share a variant and may contain near duplicates.

    Side ``a`` has the variants whose wildcard bit is 0 and side ``b`` those where it is 1, so segments that
    differ in one bit match exactly once. Equal segments also match once, on the variant without a wildcard.
    """
    wildcard_map = map_from_arrays(
        lit(list(wildcards)).cast("array<long>"),
        array(*[lit([0, *bits]).cast("array<long>") for bits in wildcards.values()]),
    )
    variants = blocks.select(
        "segment",
        "first",
        "varying",
        explode(wildcard_map[col("segment")]).alias("wildcard"),
    )
    variants = variants.withColumn("shown", col("segment").bitwiseXOR(col("wildcard")))
    masked_bit = col("first").bitwiseAND(col("wildcard"))

    def alias_columns(suffix: str) -> list:
        return [
            col(column).alias(f"{column}_{suffix}")
            for column in ("shown", "first", "varying")
        ]

    zero_variants = variants.filter(masked_bit == 0).select(
        "segment", *alias_columns("a")
    )
    one_variants = (
        variants.filter(masked_bit == col("wildcard"))
        .select(*alias_columns("b"))
        .hint("merge")
    )
    conditions = [
        "shown_a = shown_b AND first_a & shown_a = first_b & shown_b",
        "shown_a != segment OR first_a < first_b OR (first_a = first_b AND varying_a != 0)",
        # Bits that are constant within both blocks give a lower bound on the distance, exact for singleton blocks.
        f"bit_count((first_a ^ first_b) & ~(varying_a | varying_b)) <= {max_distance:d}",
    ]
    return zero_variants.join(
        one_variants, [expr(condition) for condition in conditions]
    ).select("segment", "first_a", "first_b")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances between the members of each block pair, and yield the matches as star edges."""
    edge_buffer, buffer_size = [], 0
    for batch in batches:
        for left, right in zip(batch["a"], batch["b"]):
            a = left.values.to_numpy()
            b = right.values.to_numpy()
            a_indices, b_indices = np.nonzero(
                np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= max_distance
            )
            edge_buffer.append(np.stack([a[a_indices], b[b_indices]]))
            buffer_size += len(a_indices) + len(a) + len(b)
            if buffer_size >= EDGES_PER_FLUSH:
                yield _to_star_edges(np.hstack(edge_buffer))
                edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield _to_star_edges(np.hstack(edge_buffer))
            edge_buffer, buffer_size = [], 0


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"src": nodes[is_leaf], "dst": nodes[roots[is_leaf]]})
