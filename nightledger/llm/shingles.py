"""Word shingle sets, sorted rarest first.

A shingle is a 60-bit hash. The four high bits encode its corpus frequency, so a plain numeric sort
gives the order. The order affects only the cost of a join, not its result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import RaggedArray, lengths_to_offsets, window_hashes
from nightledger.llm.tasks import Batches, map_batches
from nightledger.operators.joins import find_heavy_hitters
from nightledger.storage.scratch import materialize

_HASH_BITS = 60
_MAX_LEVEL = 15
_TABLE_BITS = 23
_MAX_COMMON_SHINGLES = 1 << 20


@dataclass(frozen=True)
class Shingler:
    """Builds shingle sets. ``levels`` maps a frequent shingle's top hash bits to its log count."""

    width: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text, rarest first."""
        sorted_sets = []
        for hashes in _hash_shingle_sets(texts, self.width):
            levels = self.levels.take(hashes >> _HASH_BITS - _TABLE_BITS).astype(
                np.uint64
            )
            sorted_sets.append(np.sort(levels << _HASH_BITS | hashes.view(np.uint64)))
        return sorted_sets


def learn_shingle_order(docs: DataFrame, width: int) -> Shingler:
    """Build a ``Shingler`` from the estimated counts of the corpus's frequent shingles.

    A shingle shared by many documents is likely to repeat within a batch. Only those repeats are
    shuffled, so unique shingles, which are the majority, never leave their task.
    """

    def count_repeated_shingles(batches: Batches) -> Batches:
        for batch in batches:
            hashes = np.concatenate(_hash_shingle_sets(batch["text"].unique(), width))
            shingles, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"shingle": shingles[counts > 1], "n": counts[counts > 1]}
            )

    batch_counts = map_batches(
        docs.select("text"), count_repeated_shingles, "shingle bigint, n bigint"
    )
    counts = materialize(batch_counts.groupBy("shingle").agg(F.sum("n").alias("n")))
    heavy_hitters = find_heavy_hitters(
        counts, "n", at_most=_MAX_COMMON_SHINGLES
    ).toArrow()
    levels = np.zeros(1 << _TABLE_BITS, np.uint8)
    np.maximum.at(
        levels,
        heavy_hitters["shingle"].to_numpy() >> _HASH_BITS - _TABLE_BITS,
        np.log2(heavy_hitters["n"].to_numpy()).clip(max=_MAX_LEVEL).astype(np.uint8),
    )
    return Shingler(width, levels)


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    shingle_sets = []
    for word_hashes in _hash_words(texts):
        hashes = (
            window_hashes(word_hashes, min(width, len(word_hashes)) or 1)
            >> 64 - _HASH_BITS
        )
        hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        shingle_sets.append(hashes[is_first].view(np.int64))
    return shingle_sets


def _hash_words(texts: pa.Array) -> RaggedArray:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
    return RaggedArray(hashes.take(encoded.indices.to_numpy()[is_nonempty]), offsets)
