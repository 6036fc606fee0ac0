from collections import Counter
from random import Random

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.defaults import assign_cyclic_weights
from nightledger.llm.mix_schedule import Schedule, permute_indexes
from nightledger.llm.mixing import Mix, MixPlan, mix_sources
from nightledger.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    load_sample_rows,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
PLAN = MixPlan(block_words=8, shard_blocks=16)
SOURCES = ["big"] * 60 + ["Mid"] * 12 + [None] * 10 + ["é", "tiny"]


def make_numbered_documents() -> list[tuple]:
    """Build documents of ``doc_id:position`` words, plus a few with null or blank text."""
    rng = Random(10)
    sizes = [2000, *(rng.randint(1, 60) for _ in SOURCES[1:])]
    texts = (
        " ".join(f"{doc_id}:{pos}" for pos in range(size))
        for doc_id, size in enumerate(sizes)
    )
    rows = [*zip(range(len(SOURCES)), SOURCES, texts)]
    return [*rows, (900, "mute", None), (901, "big", " \n"), (None, "mute", "")]


def compute_expected_targets(sizes: Counter) -> dict:
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: i % 3 + 1 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weights[source]
            for source in weights
            if source not in capped_sources
        }


def assert_meets_targets(report: list[dict]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for row in report:
        sizes[row["source"]] += row["size"]
        sampled_counts[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in report:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(sampled_counts[row["source"]] - row["target"]) <= 0.5
        assert row["taken"] <= 3 * row["size"]


@pytest.fixture(scope="module")
def mix(spark) -> Mix:
    rows = make_numbered_documents()
    docs_df = add_conflicting_columns(
        create_literal_df(spark, rows + rows[:3], DOCUMENT_SCHEMA),
        "size",
        "document",
        "row",
    )
    return mix_sources(docs_df, assign_cyclic_weights(docs_df), PLAN)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or first != second


def test_shards_are_balanced_meet_quotas_and_can_be_sampled_independently():
    quotas = np.array([9000, 900, 100, 1])
    schedule = Schedule(shards=50, block_words=8, seed=0)
    _, offsets, counts = map(np.array, zip(*schedule.source_counts(quotas, range(50))))
    assert (counts.cumsum(axis=0) - counts == offsets).all()
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert set(counts.sum(axis=1)) == {200, 201}
    assert 2 < counts[:, 1].std() < 9
    [(_, _, single_shard_counts)] = schedule.source_counts(quotas, range(31, 32))
    assert single_shard_counts.tolist() == counts[31].tolist()


def test_sources_meet_capped_targets(mix):
    report = collect_sorted_by_id(mix.report())
    assert len(report) == len(make_numbered_documents())
    assert_meets_targets(report)
    assert any(row["taken"] == 3 * row["size"] > 0 for row in report)


def test_block_and_document_word_counts_match_report(mix):
    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    assert max(word_counts.values()) == 3
    sampled_counts = Counter(
        {row["doc_id"]: row["taken"] for row in collect_sorted_by_id(mix.report())}
    )
    assert (
        Counter(int(word.partition(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )

    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != PLAN.block_words
    )
    assert max(partial_block_counts.values()) <= PLAN.max_epochs
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert max(block.slot for block in blocks) == PLAN.shard_blocks - 1
    assert {row.document for row in documents} == {"clash"}


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, as_if_huge):
    docs_df = create_literal_df(
        spark, make_numbered_documents()[::-1], DOCUMENT_SCHEMA
    ).repartition(5)
    assert_same_rows(
        mix_sources(docs_df, assign_cyclic_weights(docs_df), PLAN).pieces, mix.pieces
    )


def test_samples_only_sources_with_positive_weight(spark):
    docs_df = create_literal_df(
        spark,
        [(doc_id, source, "a b") for doc_id, source in enumerate("wxyz")],
        DOCUMENT_SCHEMA,
    )
    weight_rows = [("w", 0.5), ("x", 0), ("y", None)]
    weights_df = create_literal_df(spark, weight_rows, "source string, weight double")
    assert [
        row["taken"]
        for row in collect_sorted_by_id(mix_sources(docs_df, weights_df).report())
    ] == [6, 0, 0, 0]


def test_empty_input(spark):
    docs_df = create_literal_df(spark, [], DOCUMENT_SCHEMA)
    empty_mix = mix_sources(docs_df, assign_cyclic_weights(docs_df))
    assert empty_mix.report().isEmpty() and empty_mix.documents().isEmpty()


def test_query_meets_source_targets(spark, sample_dir):
    report = collect_sorted_by_id(queries.source_mix(spark, sample_dir))
    sizes = [len(doc["text"].encode().split()) for doc in load_sample_rows(sample_dir)]
    assert [row["size"] for row in report] == sizes
    assert_meets_targets(report)
