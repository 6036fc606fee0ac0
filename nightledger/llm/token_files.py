"""Parquet storage for a tokenized corpus, with selective reads for training.

``tokens/`` holds one row per document, globally sorted by ``doc_id``, with the columns ``doc_id``,
``shard``, ``offset`` and ``stop`` (its token range within the shard) and the ``ids`` array. Small
row groups and pages, with Parquet page indexes on the sorted columns, let readers skip to the
documents they need. ``shards/`` records each shard's start offset in the global token stream.
"""

import json
import os
import zlib
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from nightledger.llm.arrays import RaggedArray
from nightledger.llm.tasks import (
    Batches,
    map_batches,
    to_python_strings,
    with_computed_columns,
)
from nightledger.llm.word_cache import WordCache

_TOKENS_SCHEMA = "doc_id bigint, shard int, offset bigint, stop bigint, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"

# Punctuation that often follows a word.
_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Layout:
    """Parquet encoding, row group and page size settings.

    Dictionary encoding packs each token ID into as few bits as the row group's vocabulary needs.
    Delta encoding needs no dictionary page, so each page can be decoded independently.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Spark's Parquet writer options. Version 2 delta-encodes non-dictionary integers."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus reader. All reads return ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return all documents. Filters on ``doc_id`` skip pages; dropping ``ids`` avoids token reads."""
        return self._placed(self._tokens())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` of the global token stream, one row per document."""
        shard_start = col("shard_start")
        shard = col("shard")
        overlaps_range = (shard_start < stop) & (
            shard_start + col("shard_tokens") > start
        )
        shard_position = struct(shard, shard_start)
        first, last = (
            self._shards()
            .filter(overlaps_range)
            .agg(F.min(shard_position), F.max(shard_position))
            .first()
        )
        if first is None or start >= stop:
            return self.documents().limit(0)
        tokens_df = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (col("stop") > start - first.shard_start))
            & ((shard < last.shard) | (col("offset") < stop - last.shard_start))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(tokens_df).withColumns(
            {"start": slice_start, "n_tokens": length, "ids": ids}
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARDS_SCHEMA).parquet(f"{self.folder}/shards")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # The shard table is small enough to broadcast: one row per shuffle partition of the write job.
        return tokens_df.join(broadcast(self._shards()), "shard").select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            (col("stop") - col("offset")).alias("n_tokens"),
            "ids",
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
) -> TokenFiles:
    """Tokenize the texts with a ``tokenizers`` file, append ``end_id`` to each and write to Parquet.

    The folder must not already contain a corpus; the write is complete once ``shards/`` is written.
    A null or empty text yields only ``end_id``, and long texts are not truncated. Rows are not
    deduplicated: null ``doc_id`` values sort first, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Batches) -> Batches:
        encoder = _get_encoder(definition.value)
        tokens_written = 0
        for batch in batches:
            ids = encoder.encode(batch["text"])
            offsets = ids.offsets + np.arange(len(ids.offsets))
            terminated_ids = RaggedArray(
                np.insert(ids.values, ids.offsets[1:], end_id), offsets
            )
            token_ranges = {
                "offset": tokens_written + offsets[:-1],
                "stop": tokens_written + offsets[1:],
            }
            keys = {"doc_id": batch["doc_id"], "shard": batch["shard"]}
            yield pa.record_batch(
                keys | token_ranges | {"ids": terminated_ids.to_arrow()}
            )
            tokens_written += offsets[-1]

    sharded_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .orderBy("doc_id", xxhash64("text"))
        .withColumn("shard", spark_partition_id())
    )
    encoded_docs = map_batches(sharded_docs, encode_shard, _TOKENS_SCHEMA)
    encoded_docs.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    tokens_df = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
    shard_tokens = col("shard_tokens")
    shard_start = F.sum(shard_tokens).over(Window.orderBy("shard")) - shard_tokens
    shard_sizes = tokens_df.groupBy("shard").agg(F.max("stop").alias("shard_tokens"))
    shard_sizes.select(
        "shard", shard_start.alias("shard_start"), shard_tokens
    ).write.parquet(f"{folder}/shards")
    return TokenFiles(spark, folder)


def with_checksums(docs: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the IDs as little-endian 32-bit integers."""

    def compute_checksums(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [
                    zlib.crc32(ids.astype("<u4"))
                    for ids in RaggedArray.of_lists(batch["ids"])
                ]
            )
        ]

    return with_computed_columns(
        docs, compute_checksums, "ids_crc32 bigint", consumed=["ids"]
    )


class _Encoder:
    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        use_word_cache = _is_plain_byte_level(json.loads(definition))
        self._words = (
            WordCache(self._ids_of, _find_byte_level_boundaries)
            if use_word_cache
            else None
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._words:
            return self._words.encode(RaggedArray.of_bytes(texts))
        return RaggedArray.of_lists(
            pa.array(self._ids_of(to_python_strings(texts)), pa.list_(pa.int32()))
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return one encoder per Python worker, so its word cache is reused across tasks."""
    return _Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether a tokenizer splits only on the byte-level regex.

    This is a precondition for using ``_find_byte_level_boundaries``.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}") or token["rstrip"]
            for token in added_tokens
        )
    )


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex starts a new match in any context.

    These are whitespace after a visible character, punctuation after a letter, and a letter after a
    single newline. Non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    """
    padded = np.pad(data, (3, 0))
    current, lag1, lag2, lag3 = (slice(3 - n, len(padded) - n) for n in range(4))
    is_visible = (padded > 0x20) & (padded < 0x7F)
    is_letter = (padded | 0x20) - ord("a") < 26
    is_newline = padded == ord("\n")
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in _PUNCTUATION.encode()]
    )
    follows_visible = (
        is_visible[lag1]
        | ((padded > 0xC2) & (padded < 0xE0))[lag2]
        | ((padded == 0xE0) | (padded > 0xE3))[lag3]
    )
    return (
        follows_visible & ((data == ord(" ")) | is_newline[current])
        | is_letter[lag1] & is_punctuation
        | is_visible[lag2] & is_newline[lag1] & is_letter[current]
    )
