"""Exact maximum inner product search with pivot-based pruning.

Based on Micó, Oncina and Vidal's LAESA (1994). Each vector's distances to a few pivots are stored.
By the triangle inequality, the largest difference between two vectors' pivot distances is a lower
bound on their distance ``d``. This gives an upper bound on their inner product, which is
``(|q|² + |x|² - d²) / 2``. Candidates are scored in descending order of upper bound, until all
remaining bounds are below the k-th best score.

Queries and candidates are both split into blocks, and each pair of blocks (a tile) is one unit of
work, so neither side is broadcast or has to fit in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from nightledger.llm.arrays import RaggedArray
from nightledger.llm.tasks import with_computed_columns
from nightledger.storage.scratch import (
    in_stored_steps,
    materialize,
    materialize_and_count,
)

# Inner products fit in 64 bits when both squared norms are below this limit.
_SQUARED_NORM_LIMIT = 2.0**62

# Distances are stored as 32-bit floats. Bounds are widened by far more than their rounding error.
_TOLERANCE = 1e-6

_MIN_BLOCK_SIZE = 4096

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per element, or null if any is null, non-finite or too large."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_valid = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(is_valid, transform(scaled, lambda x: floor(x)))


@dataclass(frozen=True)
class PivotTable:
    """A block of vectors, with one row of ``distances`` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "PivotTable":
        """Build from an Arrow table with ``vec_id``, ``vector`` and ``distances`` columns."""
        vectors = _to_padded_matrix(table["vector"].combine_chunks(), dimensions)
        distances = _to_padded_matrix(table["distances"].combine_chunks()).T.copy()
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        return cls(table["vec_id"].to_numpy(), vectors, squared_norms, distances)

    def upper_bounds(self, squared_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's inner product with a query."""
        max_diffs = (
            np.abs(self.distances - distances[:, None]).max(axis=0).astype(float)
        )
        min_distance = np.maximum(
            max_diffs - _TOLERANCE * (max_diffs + distances.max()), 0
        )
        return (
            (self.squared_lengths + squared_norm) * (1 + _TOLERANCE) - min_distance**2
        ) / 2

    def search(self, queries: "PivotTable", k: int) -> Iterator[tuple[int, int, int]]:
        """Yield (query id, candidate id, score) for each query's top ``k`` in this block."""
        all_bounds = map(
            self.upper_bounds, queries.squared_lengths, queries.distances.T
        )
        for query_id, vector, bounds in zip(queries.ids, queries.vectors, all_bounds):
            pending = np.argsort(-bounds)
            pending = pending[self.ids[pending] != query_id]
            ids = scores = np.empty(0, np.int64)
            batch_size = 8 * k
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
                ids = np.append(ids, self.ids[batch])
                scores = np.append(scores, self.vectors.take(batch, axis=0) @ vector)
                if len(scores) >= k:
                    threshold = np.partition(scores, -k)[-k]
                    ids = ids[scores >= threshold]
                    scores = scores[scores >= threshold]
                    pending = pending[bounds[pending] >= threshold]
            for index in np.lexsort((ids, -scores))[:k]:
                yield query_id, ids[index], scores[index]


@in_stored_steps
def top_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 5,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; self-matches are excluded. Pivots are
    selected from ``pivot_sample`` candidates, which affects performance but not the result.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates gets them all. Rows are
    dropped if the id or vector is null, the vector contains a null, or its norm is large enough to
    overflow an inner product. Shorter vectors are zero-padded. For duplicate ids, the
    lexicographically smallest vector is kept. Other columns are ignored, and an empty input
    produces no rows.
    """
    valid_candidates = materialize(_filter_valid_vectors(candidates))
    sample = valid_candidates.orderBy(xxhash64("vec_id")).limit(pivot_sample).toArrow()
    pivot_vectors = _select_farthest_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()), pivots
    )
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def assign_blocks(df: DataFrame, block_col: str) -> tuple[DataFrame, Column]:
        with_distances = with_computed_columns(
            df,
            lambda batch: [_compute_pivot_distances(batch["vector"], pivot_vectors)],
            "distances array<float>",
        )
        materialized, count = materialize_and_count(with_distances)
        # Larger blocks reduce replication, but there must be enough tiles to keep all tasks busy.
        min_blocks = min(-(-count // _MIN_BLOCK_SIZE), math.isqrt(num_partitions) * 2)
        num_blocks = max(-(-count // block_rows), min_blocks, 1)
        block_id = pmod(F.hash("vec_id"), lit(num_blocks))
        return materialized.withColumn(block_col, block_id), sequence(
            lit(0), lit(num_blocks - 1)
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        hits = []
        if query_table.num_rows and candidate_table.num_rows:
            width = max(
                _max_list_length(table["vector"].combine_chunks())
                for table in (query_table, candidate_table)
            )
            hits = list(
                PivotTable.of(candidate_table, width).search(
                    PivotTable.of(query_table, width), k
                )
            )
        return pa.table(
            dict(zip(_HIT_COLUMNS, np.array(hits, np.int64).reshape(-1, 3).T))
        )

    query_df, query_blocks = assign_blocks(
        _filter_valid_vectors(queries), "query_block"
    )
    candidate_df, candidate_blocks = assign_blocks(valid_candidates, "candidate_block")
    tile_keys = ("query_block", "candidate_block")
    left = query_df.withColumn("candidate_block", explode(candidate_blocks))
    right = candidate_df.withColumn("query_block", explode(query_blocks))
    # Tiles are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    left, right = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in (left, right)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.cogroup(right)
        .applyInArrow(search_tile, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
        .filter(isnotnull("vec_id") & (squared_norm < _SQUARED_NORM_LIMIT))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _select_farthest_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` pivots by farthest-first traversal, starting at the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()].astype(float))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _compute_pivot_distances(vectors: pa.Array, pivots: np.ndarray) -> pa.Array:
    points = _to_padded_matrix(vectors, pivots.shape[1]).astype(float)
    padded = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
    distances = np.column_stack(
        [np.linalg.norm(points - pivot, axis=1) for pivot in padded]
    )
    offsets = np.arange(len(points) + 1) * len(pivots)
    return RaggedArray(distances.astype(np.float32).ravel(), offsets).to_arrow()


def _max_list_length(lists: pa.Array) -> int:
    return lists.value_lengths().to_numpy().max(initial=0)


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    rows = RaggedArray.of_lists(lists)
    matrix = np.zeros(
        (len(rows), max(_max_list_length(lists), min_width)), rows.values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix
