from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import group_links, queries, queries_sql
from nightledger.llm.arrays import RaggedArray
from nightledger.llm.components import connected_components
from nightledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from nightledger.llm.set_join import (
    OverlapCounter,
    PrefixIndex,
    JaccardThreshold,
    find_similar_sets,
)
from nightledger.operators.frames import create_literal_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)


def to_ragged_array(rows) -> RaggedArray:
    return RaggedArray.of_rows([np.array(sorted(row), np.int64) for row in rows])


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def find_component_roots(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    edges = find_similar_pairs(sets, 80)
    roots = find_component_roots(len(sets), edges)
    return [
        (n, len(sets[n]), roots[n], sum(n in edge for edge in edges))
        for n in range(len(sets))
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=20),
    st.sampled_from([30, 50, 80, 100]),
    st.data(),
)
def test_pruning_preserves_all_similar_pairs(sets, percent, data):
    num_probes = data.draw(st.integers(1, len(sets)))
    results = find_similar_sets(
        to_ragged_array(sets),
        num_probes,
        to_ragged_array([[]] * len(sets)),
        JaccardThreshold(percent),
    )
    actual = [(probe, match) for probe, matches in results for match in matches]
    pairs = find_similar_pairs(sets, percent)
    assert actual == [
        (i, j) for i, j in pairs if num_probes == len(sets) or i < num_probes <= j
    ]


@pytest.mark.parametrize("percent", [5, 50, 80, 100])
def test_long_prefix_overlap_exceeds_combined_slack(percent):
    threshold = JaccardThreshold(percent)
    for sizes in product(range(1, 200), repeat=2):
        overlap = threshold.overlap_needed(*sizes)
        if overlap <= min(sizes):
            # In the worst case, all items unique to a set sort before the shared items.
            prefix_overlap = min(
                min(threshold.long_prefix_length(n), n) - (n - overlap) for n in sizes
            )
            assert prefix_overlap > sum(map(threshold.spare, sizes))
            assert prefix_overlap >= max(map(threshold.least_shared, sizes))


def test_positional_filter_skips_blocks_that_cannot_match():
    early_overlap = range(10, 30)
    late_overlap = [0, 1, 2, 3, 10, *range(40, 55)]
    index = PrefixIndex(
        to_ragged_array([late_overlap, early_overlap]), JaccardThreshold(80)
    )
    assert set(index.candidates(np.arange(10, 30))) == {1}


def test_similar_probe_updates_overlaps_without_rereading_sets(monkeypatch):
    counter = OverlapCounter(to_ragged_array([range(100), range(5, 105)]), 110)
    candidates = np.arange(2)
    assert counter.of(np.arange(100), candidates).tolist() == [100, 95]
    monkeypatch.delattr(RaggedArray, "take")
    assert counter.of(np.arange(2, 102), candidates).tolist() == [98, 97]


def test_connected_components_of_long_chain_and_random_graph(spark):
    rng = Random(6)
    chain = rng.sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *(rng.sample(range(30, 70), 2) for _ in range(30))]
    edges_df = create_literal_df(
        spark, map(sorted, edges), "target bigint, node bigint"
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(70, edges))
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_spanning_many_tiles_match_brute_force(spark, count_links):
    rng = Random(7)
    variants = [generate_random_text(rng, 150)]
    for _ in range(90):
        words = rng.choice(variants).split()
        words[rng.randrange(len(words))] = generate_random_text(rng, rng.randint(0, 3))
        variants.append(" ".join(words))
    short_text = generate_random_text(rng, 9)
    long_text = generate_random_text(rng, 30_000)
    at_threshold = [
        short_text,
        short_text.rpartition(" ")[0],
        short_text.upper().replace(" ", "\t\n"),
    ]
    texts = [
        *variants,
        *variants[:9],
        *at_threshold,
        long_text,
        long_text[500:],
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    joined_df = jaccard_join(
        documents(spark, texts), chunk_shingles=10_000, count_links=count_links
    )
    assert_same_rows(
        joined_df,
        [row if count_links else row[:-1] for row in brute_force_clusters(texts)],
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of input rows for each tile join."""
    join_tiles, counts = group_links._join_tiles, []

    def join_tiles_spy(tiles, *args):
        counts.append(tiles.count())
        return join_tiles(tiles, *args)

    monkeypatch.setattr(group_links, "_join_tiles", join_tiles_spy)
    return counts


def test_deduplicates_large_sparse_cluster_without_all_pairs_comparison(
    spark, tile_rows
):
    rng = Random(10)
    original = generate_random_text(rng, 160).split()
    texts = [" ".join(original)]
    for i in range(3000):
        replacements = dict.fromkeys(rng.sample(range(len(original)), 3), f"visitor{i}")
        texts.append(
            " ".join(replacements.get(pos, word) for pos, word in enumerate(original))
        )
    assert_same_rows(drop_near_duplicates(documents(spark, texts)), [(0, texts[0])])
    assert tile_rows == [0]


def test_links_large_dense_cluster_without_tiles(spark, tile_rows):
    prefix = generate_random_text(Random(8), 80)
    suffix = generate_random_text(Random(9), 80)
    texts = [f"{prefix} visitor{i} {suffix}" for i in range(3000)]
    joined_df = jaccard_join(documents(spark, texts + texts[:5]))
    assert_same_rows(
        joined_df.groupBy("component_id", "n_links").count(), [(0, 3004, 3005)]
    )
    assert tile_rows == [0]


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_conflicting_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (None, "c"),
        (5, None),
        (6, None),
        (-1, "d"),
    ]
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows, "doc_id int, text string"), "row", "component_id"
    )
    expected = [
        (*row, "clash", "clash")
        for row in [(3, "a b"), (5, None), (6, None), (-1, "d")]
    ]
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(documents(spark, []), percent=0)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.SIMILAR_DOCUMENTS, sample_dir)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)
