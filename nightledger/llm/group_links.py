"""Find similarity links within document groups, which may be heavily skewed.

In a large group, documents very close to the anchor form a *clique*: their distances to the anchor
guarantee that they are pairwise linked, so each needs only one comparison. All other pairs are
partitioned into bounded-size tiles, which tasks join using set-relation skipping. Each pair is
assigned to its clique, or otherwise to its smallest shared anchor, so it is counted exactly once.

When link counts are not needed, any document linked to the anchor can join its clique, since a
link between two such documents would not change the connected components.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from nightledger.llm.arrays import RaggedArray
from nightledger.llm.set_join import JaccardThreshold, find_similar_sets
from nightledger.llm.shingles import Shingler
from nightledger.llm.tasks import Batches, map_batches, with_computed_columns
from nightledger.operators.frames import create_literal_df
from nightledger.operators.joins import bloom_prefilter
from nightledger.storage.scratch import materialize, materialize_and_count

# Fixed per-document cost, in shingles. Bounds the pairs per tile even when documents are tiny.
_DOCUMENT_WEIGHT = 500

_DOCUMENT = ["doc_id", "text_hash"]
_TILE = ("anchor", "probing_chunk", "indexed_chunk")
_LINK_COLUMNS = ("doc_id", "target", "n_links")
_ROWS_PER_BATCH = 10_000


def link_within_groups(
    memberships: DataFrame,
    texts: DataFrame,
    shingler: Broadcast,
    threshold: JaccardThreshold,
    chunk_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Return a spanning forest of the link graph with link counts, without emitting every pair.

    Each membership row holds an ``anchor``, a document's ``doc_id``, ``text_hash``, ``n_shingles``
    and ``copies``, and their ``shared`` shingle count. Each output row is an edge from a ``doc_id``
    to a ``target`` in its component, with a partial ``n_links`` count to sum per document. If
    ``count_links`` is false, these sums are only upper bounds.
    """
    is_member = threshold.is_close if count_links else threshold.is_linked
    weighted = memberships.withColumn("weight", col("n_shingles") + _DOCUMENT_WEIGHT)
    totals = weighted.groupBy("anchor").agg(F.sum("weight").alias("total"))
    large_groups, large_count = materialize_and_count(
        totals.filter(col("total") > chunk_shingles)
    )
    cliques = (
        materialize(
            _assign_cliques(
                weighted.join(large_groups, "anchor"), texts, shingler, is_member
            )
        )
        if large_count
        else create_literal_df(
            texts.sparkSession, [], "doc_id bigint, copies bigint, clique bigint"
        )
    )
    with_cliques = weighted.join(cliques.drop("copies"), "doc_id", "left")
    tile_links = _join_tiles(
        _build_tiles(with_cliques, texts, chunk_shingles), shingler, threshold
    )

    sizes = materialize(cliques.groupBy("clique").agg(F.sum("copies").alias("size")))
    clique_links = cliques.join(sizes, "clique").selectExpr(
        "doc_id", "clique", "size - copies"
    )
    return tile_links.union(clique_links)


def _assign_cliques(
    memberships: DataFrame,
    texts: DataFrame,
    shingler: Broadcast,
    is_member: Callable[[np.ndarray, np.ndarray], bool],
) -> DataFrame:
    """Assign documents to their highest-overlap anchor's ``clique`` if they pass ``is_member``."""

    def check_membership(batch: pa.RecordBatch) -> list[pa.Array]:
        encoded = batch["centre"].dictionary_encode()
        anchor_sets = shingler.value.sets(encoded.dictionary)
        pairs = zip(shingler.value.sets(batch["text"]), encoded.indices.to_pylist())
        return [
            pa.array(
                [is_member(shingles, anchor_sets[index]) for shingles, index in pairs]
            )
        ]

    best_anchor = F.max(struct("shared", "anchor"))["anchor"].alias("clique")
    assignments = materialize(
        memberships.groupBy(*_DOCUMENT, "copies").agg(best_anchor)
    )
    candidates = materialize(_with_texts(assignments, texts))
    anchors = candidates.filter("doc_id = clique").select(
        "clique", col("text").alias("centre")
    )
    pairs = candidates.join(anchors, "clique")
    checked = with_computed_columns(
        pairs, check_membership, "is_close boolean", consumed=["text", "centre"]
    )
    return checked.filter("is_close").select("doc_id", "copies", "clique")


def _build_tiles(
    memberships: DataFrame, texts: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Hash-partition each group into chunks and build a tile for each chunk pair to compare.

    The group's largest clique goes in *inner* chunks, which are compared only with *outer* chunks.
    """
    chunk_counts = materialize(_compute_chunk_counts(memberships, chunk_shingles))
    n_outer = col("outer_chunks")
    n_inner = col("inner_chunks")
    id_hash = xxhash64("doc_id")
    is_inner = col("clique") == col("inner_clique")
    chunk_assignment = struct(
        "anchor",
        when(is_inner, n_outer + pmod(id_hash, n_inner))
        .otherwise(pmod(id_hash, n_outer))
        .alias("chunk"),
        when(is_inner, n_outer).otherwise(n_outer + n_inner).alias("chunks_to_meet"),
    )
    members = materialize(
        memberships.join(chunk_counts, "anchor")
        .groupBy(*_DOCUMENT, "copies", "clique")
        .agg(collect_list(chunk_assignment).alias("places"))
    )
    smaller_anchors = F.filter("places.anchor", lambda other: other < col("anchor"))
    return (
        _with_texts(members, texts)
        .select("*", inline("places"))
        .withColumn("other_chunk", explode(sequence(lit(0), col("chunks_to_meet") - 1)))
        .select(
            "anchor",
            least("chunk", "other_chunk").alias("probing_chunk"),
            greatest("chunk", "other_chunk").alias("indexed_chunk"),
            (col("chunk") <= col("other_chunk")).alias("probes"),
            "doc_id",
            "copies",
            array_compact(array_append(smaller_anchors, col("clique"))).alias(
                "settled_in"
            ),
            "text",
        )
    )


def _compute_chunk_counts(memberships: DataFrame, chunk_shingles: int) -> DataFrame:
    """Return the ``inner_clique`` and chunk counts for each group that has pairs to compare."""
    weight, size = col("weight"), col("size")
    largest = F.max(when(isnotnull("clique"), struct(weight, size, "clique")))
    inner_weight = zeroifnull(largest["weight"])
    inner_size = zeroifnull(largest["size"])

    def count_chunks(total_weight: Column, doc_count: Column) -> Column:
        return least(ceil(total_weight / chunk_shingles), doc_count)

    return (
        memberships.groupBy("anchor", "clique")
        .agg(F.sum(weight).alias("weight"), count("*").alias("size"))
        .groupBy("anchor")
        .agg(
            F.sum(size).alias("documents"),
            largest["clique"].alias("inner_clique"),
            count_chunks(inner_weight, inner_size).alias("inner_chunks"),
            count_chunks(F.sum(weight) - inner_weight, F.sum(size) - inner_size).alias(
                "outer_chunks"
            ),
        )
        .filter("documents > 1 AND outer_chunks > 0")
    )


def _with_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        bloom_prefilter(texts, documents, ["doc_id"])
        .dropDuplicates(_DOCUMENT)
        .join(documents, _DOCUMENT)
    )


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    probes: bool
    doc_id: int
    copies: int
    settled_in: np.ndarray
    shingles: np.ndarray


def _join_tiles(
    tiles: DataFrame, shingler: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    def join_partition(batches: Batches) -> Batches:
        by_tile = groupby(_read_members(batches, shingler.value), attrgetter("tile"))
        rows = (
            row
            for _, members in by_tile
            for row in _join_tile(list(members), threshold)
        )
        for batch_rows in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                dict(zip(_LINK_COLUMNS, np.array(batch_rows, np.int64).T))
            )

    # Tiles are compute-heavy relative to their size, so Spark must not coalesce the partitions.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = tiles.repartition(num_partitions, *_TILE).sortWithinPartitions(*_TILE)
    return map_batches(
        partitioned,
        join_partition,
        ", ".join(f"{name} bigint" for name in _LINK_COLUMNS),
    )


def _read_members(batches: Batches, shingler: Shingler) -> Iterator[_TileMember]:
    for batch in batches:
        yield from map(
            _TileMember,
            zip(*(batch[name].to_pylist() for name in _TILE)),
            *(batch[name].to_pylist() for name in ("probes", "doc_id", "copies")),
            RaggedArray.of_lists(batch["settled_in"]),
            shingler.sets(batch["text"]),
        )


def _join_tile(
    members: list[_TileMember], threshold: JaccardThreshold
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked document's ID, smallest reachable ID and link count within the tile."""
    _, probing_chunk, indexed_chunk = members[0].tile
    probe_count = sum(member.probes for member in members)
    if probing_chunk != indexed_chunk and probe_count in (0, len(members)):
        return
    # Similar sets tend to share their last shingle. Sorting them together lets them reuse results.
    members.sort(
        key=lambda member: (
            not member.probes,
            member.shingles[-1],
            len(member.shingles),
        )
    )
    _, _, ids, copies, settled_in, shingle_sets = zip(*members)
    ids, copies = np.array(ids), np.array(copies)
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for probe, matches in find_similar_sets(
        RaggedArray.of_rows(shingle_sets),
        probe_count,
        RaggedArray.of_rows(settled_in),
        threshold,
    ):
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    has_links = link_counts > 0
    yield from zip(ids[has_links], roots[has_links], link_counts[has_links])
