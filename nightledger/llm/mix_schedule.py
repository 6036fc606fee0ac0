"""Assign source blocks to the slots of each output shard.

The schedule depends only on the seed and a few per-source statistics, so any task can compute any
shard independently and task retries are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nightledger.llm.arrays import concat_ranges, mix64

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Schedule:
    """Sampling schedule for ``shards`` output shards, in blocks of ``block_words`` words."""

    shards: int
    block_words: int
    seed: int

    def source_counts(
        self, quotas: np.ndarray, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each non-empty shard in the range with its per-source block offsets and counts.

        The shards are bisected recursively. At each split, the left half samples its counts from a
        multinomial over the remaining quotas and the right half takes the rest. This meets every
        quota exactly, which independent sampling would not guarantee.
        """
        stack = [(range(self.shards), np.zeros_like(quotas), quotas)]
        while stack:
            shards, offsets, counts = stack.pop()
            if (
                shards.stop <= shard_range.start
                or shards.start >= shard_range.stop
                or not counts.any()
            ):
                continue
            if len(shards) == 1:
                yield shards.start, offsets, counts
                continue
            mid = len(shards) // 2
            rng = np.random.default_rng([self.seed, shards.start, shards.stop])
            left_counts = _sample_bounded_multinomial(
                counts, int(counts.sum()) * mid // len(shards), rng
            )
            stack.append((shards[mid:], offsets + left_counts, counts - left_counts))
            stack.append((shards[:mid], offsets, left_counts))

    def blocks(
        self, sources: dict[str, np.ndarray], offsets: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Resolve a shard's counts to blocks, given each source's ``size``, ``words`` and ``key``.

        Each epoch visits a source's full blocks in its own pseudorandom order, followed by the
        trailing partial block. The final block is truncated to the source's ``words`` budget.
        """
        source = np.repeat(np.arange(len(counts)), counts)
        size, words, key = (sources[name][source] for name in ("size", "words", "key"))
        epoch, position = np.divmod(
            concat_ranges(offsets, counts), -(-size // self.block_words)
        )
        epoch_key = mix64(key.view(np.uint64) + epoch.view(np.uint64))
        full_blocks = size // self.block_words
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute_indexes(
            position[is_full], full_blocks[is_full], epoch_key[is_full]
        )
        remaining_words = (
            np.minimum(size, words - epoch * size) - position * self.block_words
        )
        return {
            "source": source,
            "epoch": epoch,
            "block": block,
            "block_length": np.minimum(remaining_words, self.block_words),
            "slot_key": mix64(epoch_key + position.view(np.uint64)).view(np.int64),
        }


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + 1)
            high, low = low, high ^ mix64(low ^ key) & mask
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)


def _sample_bounded_multinomial(
    limits: np.ndarray, num_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to ``limits``, resampling draws that exceed them."""
    counts = np.zeros_like(limits)
    while shortfall := num_draws - counts.sum():
        remaining = limits - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts
