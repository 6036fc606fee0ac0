"""A word-level cache that avoids tokenizing repeated words again."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import RaggedArray

# Above this size (about a million words), the least recently used half is evicted.
_CACHE_BYTES = 48 << 20


class WordCache:
    """An LRU cache that calls the wrapped tokenizer only on cache misses.

    ``find_boundaries`` marks the bytes before which a text can be split without changing any
    token. Finer splits give a higher hit rate.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        find_boundaries: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._encode_words = encode_words
        self._find_cuts = find_boundaries
        self._words = pa.array([], pa.large_binary())
        self._ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))
        self._idle_batches = np.empty(0, np.int32)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode UTF-8 texts as 32-bit token ids."""
        is_boundary = np.append(self._find_cuts(texts.values), True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.values)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        tokens = self._look_up(words.dictionary).take(words.indices.to_numpy())
        return RaggedArray(
            tokens.values, tokens.offsets[boundaries.searchsorted(texts.offsets)]
        )

    def _look_up(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of distinct words, tokenizing and caching any misses."""
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > _CACHE_BYTES
        ):
            self._forget_half()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._idle_batches += 1
        self._idle_batches[hits] = 0
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = RaggedArray.of_lists(
            pa.array(self._encode_words(texts), pa.list_(pa.int32()))
        )
        offsets = np.append(self._ids.offsets, ids.offsets[1:] + len(self._ids.values))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = RaggedArray(np.append(self._ids.values, ids.values), offsets)
        self._idle_batches = np.pad(self._idle_batches, (0, len(words)))

    def _forget_half(self) -> None:
        recent_indices = np.argsort(self._idle_batches, kind="stable")[
            : len(self._words) // 2
        ]
        self._words, self._ids = self._words.take(recent_indices), self._ids.take(
            recent_indices
        )
        self._idle_batches = self._idle_batches[recent_indices]
