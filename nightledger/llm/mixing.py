"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are treated as one word stream, in ``doc_id`` order, and split into blocks.
Every output shard samples a block count per source, a pseudorandom permutation selects the blocks,
and slots are joined to blocks by index. Blocks remain word ranges until the final step, so planning
the mix shuffles no text, and no step collects a source's rows into a single task.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nightledger.llm.columns import (
    WORD,
    WORD_WITH_TRAILING_SPACE,
    document_key,
    let,
    integer_divide,
    word_count,
)
from nightledger.llm.mix_schedule import Schedule
from nightledger.llm.tasks import Batches, map_batches
from nightledger.operators.ordered import with_exclusive_prefix_sums
from nightledger.storage.scratch import materialize

# Number of sources and shards that a task samples at a time.
_SOURCES_PER_PANEL = 4096
_SHARDS_PER_DRAW = 16

_SLOTS_SCHEMA = """shard bigint, source string, epoch bigint, block bigint, block_length bigint,
            slot_key bigint"""


@dataclass(frozen=True)
class MixPlan:
    """Settings for a mix of ``share`` times the corpus word count, capped at ``max_epochs``."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A computed mix. Each row of ``pieces`` is the span of one document assigned to one slot."""

    texts: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size``, source size, source ``target`` and words ``taken``."""
        sampled_counts = self.pieces.groupBy("document").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            _join_by_source(self.sizes, self.sources)
            .join(sampled_counts, "document", "left")
            .fillna(0, ["taken"])
            .select(
                "document.doc_id", "size", "source_size", "target", "taken", "source"
            )
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
        piece = struct("shard", "slot", "offset", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy("document").agg(
            collect_list(piece).alias("pieces")
        )

        def attach_words(words: Column) -> Column:
            return transform(
                "pieces", lambda p: p.withField("words", _slice_words(words, p))
            )

        part = struct("offset", "document.doc_id", "words")
        return (
            self.texts.join(pieces_by_doc, "document")
            .select(
                "document",
                inline(let(regexp_extract_all("text", lit(WORD), 0), attach_words)),
            )
            .groupBy("shard", "slot", col("document.source").alias("source"))
            .agg(sort_array(collect_list(part)).alias("parts"))
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "words": flatten("parts.words")}
            )
            .drop("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per sampled document and epoch.

        If an epoch samples only some of a document's blocks, ``text`` is reduced to those blocks.
        """
        samples = self.pieces.groupBy("document", "epoch").agg(
            sort_array(collect_list(struct("first_word", "n_words"))).alias("pieces"),
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
        )

        def build_excerpt(words: Column) -> Column:
            parts = transform("pieces", lambda p: _slice_words(words, p))
            return array_join(flatten(parts), "")

        words = regexp_extract_all("text", lit(WORD_WITH_TRAILING_SPACE), 0)
        text = when(col("is_whole"), col("text")).otherwise(let(words, build_excerpt))
        sampled_docs = self.texts.join(samples, "document")
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")


def mix_sources(docs: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()) -> Mix:
    """Mix documents by ``source``, using a table of ``source`` and ``weight``.

    The word budget is allocated to sources by weight. If a source cannot fill its allocation within
    ``max_epochs``, the shortfall is redistributed to the others, also by weight. Each source then
    contributes its target, rounded to a whole word. The result is deterministic for a given input
    and seed, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and null or wordless
    texts contribute nothing; long texts span multiple blocks. Rows are deduplicated on id, source
    and text. Null ids sort first, and different texts with the same id are ordered by hash. Other
    columns appear only in ``Mix.documents``. Empty input produces an empty mix.
    """
    doc_key = document_key().withField("source", col("source")).alias("document")
    word_counts = docs.select(doc_key, "source", word_count("text").alias("size"))
    sizes = materialize(word_counts.distinct())
    sources = materialize(_with_targets(sizes, weights, plan))
    slots = _assign_slots(sources, plan)

    start = col("start")
    size = col("size")
    block_size = plan.block_words
    block_ids = sequence(
        integer_divide(start, block_size), integer_divide(start + size - 1, block_size)
    )
    doc_offsets = with_exclusive_prefix_sums(
        sizes.filter(size > 0), ["source"], ["document"], {"start": size}
    )
    block_start = col("block") * block_size
    piece_start = greatest(start, block_start)
    piece_end = least(start + size, block_start + col("block_length"))
    pieces = (
        _join_by_source(
            doc_offsets.withColumn("block", explode(block_ids)), slots, "block"
        )
        .filter(piece_end > piece_start)
        .select(
            *("shard", "slot", "epoch", "document", "size"),
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (piece_end - piece_start).alias("n_words"),
        )
    )
    row = struct("*").withField("text", lit("")).alias("row")
    texts = docs.select(doc_key, "text", row).dropDuplicates(["document"])
    return Mix(texts, sizes, sources, pieces)


def _with_targets(sizes: DataFrame, weights: DataFrame, plan: MixPlan) -> DataFrame:
    """Compute each source's ``source_no``, ``source_size`` and ``target`` by water-filling.

    Sources are exhausted in order of their size-to-weight ratio. For each source, assume all
    earlier ones are exhausted and compute the words per unit of weight left for the rest. The
    maximum of these values is the actual fill level.
    """
    size = col("source_size")
    weight = col("weight")
    capacity = size * plan.max_epochs
    source_weights = weights.groupBy("source").agg(
        F.sum(weight.cast("double")).alias("weight")
    )
    weighted = _join_by_source(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        source_weights,
        how="left",
    ).withColumn("weight", greatest(nanvl(weight, lit(0.0)), lit(0.0)))
    ranked = materialize(
        with_exclusive_prefix_sums(
            weighted.withColumn("reach", try_divide(capacity, weight)),
            [],
            ["reach", "source"],
            {"words_before": capacity, "weight_before": weight, "source_no": lit(1)},
        )
    )
    total_words, total_weight = (
        ranked.agg(F.sum(column)).scalar() for column in (size, weight)
    )
    words_per_weight = try_divide(
        plan.share * total_words - col("words_before"),
        total_weight - col("weight_before"),
    )
    [fill_level] = (
        ranked.select(words_per_weight.alias("level")).agg(F.max("level")).first()
    )
    target = least(capacity.cast("double"), weight * (fill_level or 0.0))
    return ranked.select("source", "source_no", size, target.alias("target"))


def _assign_slots(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Assign a source ``block``, with its length and ``epoch``, to each ``shard`` and ``slot``."""
    size = col("source_size")
    words = F.round("target").cast("bigint")
    block_size = plan.block_words
    blocks_per_epoch = integer_divide(size + block_size - 1, block_size)
    quota = integer_divide(words, size) * blocks_per_epoch + integer_divide(
        words % size + block_size - 1, block_size
    )
    active_sources = sources.filter(words > 0).select(
        "source_no",
        "source",
        size.alias("size"),
        words.alias("words"),
        quota.alias("quota"),
        xxhash64("source", lit(plan.seed)).alias("key"),
    )
    [total_blocks] = active_sources.agg(F.sum("quota")).first()
    schedule = Schedule(
        -(-(total_blocks or 1) // plan.shard_blocks), block_size, plan.seed
    )

    def sample_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for source_group, first_shard in zip(
                batch["sources"], batch["first_shard"].to_pylist()
            ):
                table = pa.RecordBatch.from_struct_array(source_group.values)
                source_stats = {
                    name: table[name].to_numpy() for name in ("size", "words", "key")
                }
                shard_range = range(first_shard, first_shard + _SHARDS_PER_DRAW)
                for shard, *counts in schedule.source_counts(
                    table["quota"].to_numpy(), shard_range
                ):
                    slots = schedule.blocks(source_stats, *counts)
                    slots["source"] = table["source"].take(slots["source"])
                    yield pa.record_batch(
                        {"shard": pa.repeat(shard, len(slots["block"]))} | slots
                    )

    first_shards = sequence(lit(0), lit(schedule.shards - 1), lit(_SHARDS_PER_DRAW))
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_items = (
        active_sources.groupBy(
            integer_divide(col("source_no"), _SOURCES_PER_PANEL).alias("panel")
        )
        .agg(sort_array(collect_list(struct(*active_sources.columns))).alias("sources"))
        .withColumn("first_shard", explode(first_shards))
        .repartition(min(num_partitions, schedule.shards), "panel", "first_shard")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        "slot_key", "source", "epoch", "block"
    )
    return map_batches(work_items, sample_blocks, _SLOTS_SCHEMA).withColumn(
        "slot", row_number().over(shard_window) - 1
    )


def _join_by_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys``, using null-safe equality for ``source``."""
    null_safe_key = array("source")
    keyed_right = right.withColumn("boxed", null_safe_key).drop("source")
    return (
        left.withColumn("boxed", null_safe_key)
        .join(keyed_right, ["boxed", *keys], how)
        .drop("boxed")
    )


def _slice_words(words: Column, piece: Column) -> Column:
    return F.slice(
        words, (piece["first_word"] + 1).cast("int"), piece["n_words"].cast("int")
    )
