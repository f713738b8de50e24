"""Exact top-k search by inner product, with branch and bound over a vertical layout (de Vries et al., 2002).

Spark partitions queries and candidates into tiles of bounded size. Within a tile, scores are accumulated one block
of dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two vectors'
remaining norms, so pairs that cannot reach a query's k-th best score are pruned and the rest are compacted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tellerlake.llm.rows import numbered
from tellerlake.llm.tokens import spread
from tellerlake.operators.ranking import top_n_per_key

TILE_VALUES = 1 << 20
DIMENSION_BLOCK = 16

_QUERY_BATCH_SIZE = 256
_FIRST_CHUNK, _LARGEST_CHUNK = 16, 1024
# Scoring one pair by index costs about as much as this many cells of a dense matrix product.
_COMPACTION_GAIN = 24
# Added to each remaining norm, as a fraction of the full norm, so that rounding can never prune a true neighbour.
_PRUNING_TOLERANCE = 1e-5


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``; return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates, or all if fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and a candidate with the query's own id is excluded. Rows with a null id, vector or component are skipped.
    Shorter vectors, including empty ones, are zero-padded. Neither input is deduplicated. If either input is
    empty, so is the result. Scores must fit into 64 bits.

    Each task holds about ``tile_values`` components from each input and emits up to ``k`` rows per query.
    """
    queries, num_query_partitions = _index_for_tiling(queries, tile_values)
    candidates, num_candidate_partitions = _index_for_tiling(candidates, tile_values)

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, pmod(xxhash64("row"), lit(num_partitions)).cast("int")
        )
        replicated = partitioned.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.groupBy("query_part", "candidate_part")

    def search(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        return _search_tile(query_tile, candidate_tile, k)

    tile_results = (
        group_by_tile(
            queries,
            "query_part",
            num_query_partitions,
            "candidate_part",
            num_candidate_partitions,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_part",
                num_candidate_partitions,
                "query_part",
                num_query_partitions,
            )
        )
        .applyInArrow(search, "row long, query_id long, vec_id long, score long")
    )
    top_k = top_n_per_key(tile_results, ["row"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _index_for_tiling(df: DataFrame, tile_values: int) -> tuple[DataFrame, int]:
    """Return the valid rows with row ids, and the number of partitions needed to tile them."""
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    indexed = numbered(
        vectors.filter(
            col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )
    )
    count, max_dim = indexed.agg(F.count("*"), F.max(size("vector"))).first()
    return indexed, max(1, math.ceil(count * (max_dim or 1) / tile_values))


@dataclass(frozen=True)
class _Columns:
    """Vectors in vertical layout: one row of ``values`` per dimension and one row of ``remaining`` norms per block."""

    ids: np.ndarray
    exact: np.ndarray
    values: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_blocks: int) -> "_Columns":
        vector_idx, dim_idx = spread(pc.list_value_length(table["vector"]).to_numpy())
        int_values = np.zeros((num_blocks * DIMENSION_BLOCK, table.num_rows), np.int64)
        int_values[dim_idx, vector_idx] = pc.list_flatten(table["vector"]).to_numpy()
        values = int_values.astype(np.float64).reshape(num_blocks, DIMENSION_BLOCK, -1)
        norms = np.sqrt(np.cumsum(np.square(values).sum(axis=1)[::-1], axis=0)[::-1])
        remaining_norms = (
            np.vstack([norms[1:], np.zeros(table.num_rows)])
            + _PRUNING_TOLERANCE * norms[0]
        )
        return cls(table["vec_id"].to_numpy(), int_values, values, remaining_norms)

    def __getitem__(self, key: slice) -> "_Columns":
        return _Columns(
            self.ids[key],
            self.exact[:, key],
            self.values[:, :, key],
            self.remaining[:, key],
        )


def _search_tile(query_tile: pa.Table, candidate_tile: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_tile.num_rows and candidate_tile.num_rows:
        max_dim = max(
            pc.max(pc.list_value_length(tile["vector"])).as_py()
            for tile in (query_tile, candidate_tile)
        )
        num_blocks = max(1, math.ceil(max_dim / DIMENSION_BLOCK))
        queries = _Columns.of(query_tile, num_blocks)
        candidates = _Columns.of(candidate_tile.sort_by("vec_id"), num_blocks)
        for start in range(0, query_tile.num_rows, _QUERY_BATCH_SIZE):
            results.append(
                _find_top_k(queries[start : start + _QUERY_BATCH_SIZE], candidates, k)
            )
            results[-1][0] += start
    query_idx, vec_id, score = np.hstack(results)
    query_keys = query_tile.select(["row", "vec_id"]).take(query_idx)
    return pa.table(
        {
            "row": query_keys["row"],
            "query_id": query_keys["vec_id"],
            "vec_id": vec_id,
            "score": score,
        }
    )


def _iter_growing_slices(count: int) -> Iterator[slice]:
    """Yield slices of increasing size, so that few candidates are scored before a pruning threshold is available."""
    start = 0
    while start < count:
        stop = start + min(max(start, _FIRST_CHUNK), _LARGEST_CHUNK)
        yield slice(start, stop)
        start = stop


def _find_top_k(queries: _Columns, candidates: _Columns, k: int) -> np.ndarray:
    """Return the top-k matches as three rows: query index, candidate id and score. Candidates must be sorted by id."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    for chunk_slice in _iter_growing_slices(len(candidates.ids)):
        chunk = candidates[chunk_slice]
        query_idx, candidate_idx = _pairs_above_threshold(queries, chunk, thresholds)
        scores = (queries.exact[:, query_idx] * chunk.exact[:, candidate_idx]).sum(
            axis=0
        )
        scored_pairs = np.stack([query_idx, chunk.ids[candidate_idx], scores])
        top_k = np.hstack(
            [top_k, scored_pairs[:, scored_pairs[1] != queries.ids[query_idx]]]
        )
        top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        # Later candidates never have smaller ids, so they must strictly exceed the k-th best score.
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k] + 1.0
        top_k = top_k[:, rank <= k]
    return top_k


def _pairs_above_threshold(
    queries: _Columns, candidates: _Columns, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose score reaches that query's threshold."""
    blocks = zip(
        queries.values, candidates.values, queries.remaining, candidates.remaining
    )
    partial_scores = np.zeros((len(queries.ids), len(candidates.ids)))
    for query_block, candidate_block, query_tail_norms, candidate_tail_norms in blocks:
        partial_scores += query_block.T @ candidate_block
        is_active = (
            partial_scores + np.outer(query_tail_norms, candidate_tail_norms)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) * _COMPACTION_GAIN <= is_active.size:
            break
    query_idx, candidate_idx = np.nonzero(is_active)
    partial_scores = partial_scores[query_idx, candidate_idx]
    # Score the remaining blocks only for pairs that have not been pruned.
    for query_block, candidate_block, query_tail_norms, candidate_tail_norms in blocks:
        partial_scores += (
            query_block[:, query_idx] * candidate_block[:, candidate_idx]
        ).sum(axis=0)
        is_active = (
            partial_scores
            + query_tail_norms[query_idx] * candidate_tail_norms[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        partial_scores = partial_scores[is_active]
    if np.any(
        np.abs(partial_scores[queries.ids[query_idx] != candidates.ids[candidate_idx]])
        >= 2.0**63
    ):
        raise OverflowError(
            "An inner product does not fit into 64 bits; quantize with a smaller scale."
        )
    return query_idx, candidate_idx
