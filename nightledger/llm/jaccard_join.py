"""Exact Jaccard similarity self-join of a corpus on word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Group candidates by prefix filtering: linked sets share many of their rarest shingles. Each such
   shingle assigns its documents to the group of its *anchor*, the first document that contains it.
   Near-duplicates share hundreds of shingles but few anchors, and anchors that match by chance on
   a shingle or two can be pruned. Most texts are thus never shuffled, and the rest only a few times.
3. Find the links within each group with ``group_links`` and return their connected components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, struct, xxhash64

from nightledger.llm.arrays import RaggedArray
from nightledger.llm.components import connected_components
from nightledger.llm.group_links import link_within_groups
from nightledger.llm.set_join import JaccardThreshold
from nightledger.llm.shingles import learn_shingle_order
from nightledger.llm.tasks import with_computed_columns
from nightledger.operators.joins import bloom_prefilter
from nightledger.storage.scratch import in_stored_steps, materialize


@in_stored_steps
def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    chunk_shingles: int = 600_000,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ID in the component) and ``n_links`` (the number of directly
    linked documents). Each task holds two chunks of about ``chunk_shingles`` shingles at a time.
    Disabling ``count_links`` omits ``n_links`` and skips most comparisons in large groups.

    A text with fewer than ``words`` words forms one shingle. Null or blank texts have no shingles
    or links, and long texts are not truncated. The threshold is inclusive. Rows are deduplicated by
    ID, keeping the text with the smallest hash, and rows with a null ID are dropped. Other columns
    are ignored. Empty input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    threshold = JaccardThreshold(percent)
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
    ).dropna(subset=["doc_id"])
    shingler = docs.sparkSession.sparkContext.broadcast(
        learn_shingle_order(texts, words)
    )
    summaries = materialize(_summarize_shingle_sets(texts, shingler, threshold))
    documents = materialize(_with_representatives(summaries))
    memberships = materialize(
        _build_anchor_memberships(
            summaries, documents.filter("doc_id = representative")
        )
    )
    links = materialize(
        link_within_groups(
            memberships, texts, shingler, threshold, chunk_shingles, count_links
        )
    )

    edges = links.filter("target < doc_id").select(
        col("doc_id").alias("node"), "target"
    )
    roots = connected_components(edges).toDF("representative", "root")
    link_counts = (
        links.groupBy("doc_id").agg(F.sum("n_links")).toDF("representative", "n_links")
    )
    # Spark can split partitions skewed by a hot representative only if join inputs are materialized.
    link_stats = materialize(link_counts.join(roots, "representative", "left"))
    joined = (
        documents.join(link_stats, "representative", "left")
        .fillna(0, ["n_links"])
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "representative").alias("component_id"),
            (col("n_links") + col("copies") - 1).alias("n_links"),
        )
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all columns, for the smallest ID in each ``jaccard_join`` component."""
    roots = jaccard_join(docs, words, percent, count_links=False).filter(
        "doc_id = component_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text"))
    )
    root_docs = docs.join(roots, "doc_id", "left_semi").select(docs["*"])
    ranked = root_docs.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.filter("place = 1").select("row.*")


def _summarize_shingle_sets(
    texts: DataFrame, shingler: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    def summarize(batch: pa.RecordBatch) -> list[pa.Array]:
        shingle_sets = shingler.value.sets(batch["text"])
        sizes = [len(items) for items in shingle_sets]
        prefixes = [
            items[: threshold.long_prefix_length(len(items))] for items in shingle_sets
        ]
        return [
            pa.array(sizes),
            pa.array(map(threshold.spare, sizes)),
            pa.array(map(threshold.least_shared, sizes)),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            RaggedArray.of_rows(
                [prefix.view(np.int64) for prefix in prefixes]
            ).to_arrow(),
        ]

    schema = "n_shingles long, spare long, least_shared long, digest binary, prefix array<long>"
    return with_computed_columns(texts, summarize, schema, consumed=["text"])


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Return one row per document, with the smallest ID and document count for its shingle set."""
    min_summary = F.min(struct(*summaries.drop("doc_id", "prefix").columns)).alias(
        "chosen"
    )
    documents = materialize(
        summaries.groupBy("doc_id").agg(min_summary).select("doc_id", "chosen.*")
    )
    duplicate_groups = materialize(
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        documents.join(duplicate_groups, "digest", "left")
        .withColumn("representative", coalesce("representative", "doc_id"))
        .fillna(1, ["copies"])
        .drop("digest")
    )


def _build_anchor_memberships(
    summaries: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one row per representative and ``anchor``. Linked representatives share an anchor."""
    postings = summaries.join(
        representatives, ["doc_id", "text_hash"], "left_semi"
    ).select("doc_id", explode("prefix").alias("shingle"))
    anchors = materialize(
        postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("anchor"), count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    doc_window = Window.partitionBy("doc_id")
    total_overlap = F.sum("shared").over(doc_window)
    cumulative_overlap = F.sum("shared").over(doc_window.orderBy("shared", "anchor"))
    return (
        bloom_prefilter(postings, anchors, ["shingle"])
        .join(anchors, "shingle")
        .groupBy("doc_id", "anchor")
        .agg(count("*").alias("shared"))
        .join(representatives, "doc_id")
        .withColumns(
            {"all_shared": total_overlap, "with_weaker_anchors": cumulative_overlap}
        )
        .filter("all_shared >= least_shared AND with_weaker_anchors > spare")
        .select("anchor", "doc_id", "text_hash", "n_shingles", "copies", "shared")
    )
