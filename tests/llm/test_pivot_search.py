import math

import numpy as np

from nightledger.llm import queries, queries_sql
from nightledger.llm.pivot_search import PivotTable, quantize_vector, top_products
from nightledger.operators.frames import create_literal_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import add_conflicting_columns
from tests.rows import apply_column_function

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], vectors[vec_id])))
            for vec_id in vectors
        }
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores.items() if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return hits


def test_top_k_matches_brute_force_across_blocks_ties_and_lengths(spark):
    rng = np.random.default_rng(11)
    centroids = rng.integers(-300, 300, (6, 8))
    clustered = centroids.repeat(30, axis=0) + rng.integers(0, 9, (180, 8))
    large_magnitude = rng.integers(7 * 10**8 - 3, 7 * 10**8, (20, 8))
    edge_cases = [[], [0] * 8, [5], [1] * 500, *[[200] * 8] * 60]
    vectors = dict(
        enumerate([*clustered.tolist(), *edge_cases, *large_magnitude.tolist()])
    )
    invalid_rows = [(600, None), (601, [1, None]), (None, [900] * 8), (603, [2**40])]
    vectors_df = add_conflicting_columns(
        create_literal_df(spark, [*vectors.items()] * 2 + invalid_rows, VECTOR_SCHEMA),
        "distances",
    )
    queries_df = vectors_df.filter("vec_id % 3 = 0")
    hits_df = top_products(
        vectors_df, queries_df, pivots=8, pivot_sample=50, block_rows=90
    )
    assert_same_rows(hits_df, brute_force_knn(vectors, range(0, len(vectors), 3), k=5))


def test_upper_bounds_hold_and_prune_most_clustered_vectors():
    rng = np.random.default_rng(12)
    centroids = rng.integers(-200, 200, (20, 16))
    vectors = centroids.repeat(50, axis=0) + rng.integers(-5, 5, (1000, 16))
    distances = np.linalg.norm(vectors - centroids[:, None], axis=2).astype(np.float32)
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    table = PivotTable(np.arange(1000), vectors, squared_norms, distances)
    bounds = table.upper_bounds(squared_norms[0], distances[:, 0])
    scores = vectors @ vectors[0]
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores)[-5]).mean() < 0.1


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_literal_df(spark, [(1, [2, -3]), (2, [4, 5])], VECTOR_SCHEMA)
    assert_same_rows(
        top_products(vectors_df, vectors_df), [(1, 1, 2, -7), (2, 1, 1, -7)]
    )
    assert top_products(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001], [], None, [None], [1.0, math.nan], [-math.inf], [1e30]]
    results = apply_column_function(
        spark, lambda vector: quantize_vector(vector, 256), vectors, "array<float>"
    )
    assert results == [[128, -1], [], None, None, None, None, None]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAREST_EMBEDDINGS, sample_dir)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
