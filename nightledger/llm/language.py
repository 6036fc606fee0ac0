"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters use the same hash functions and are
interleaved, one bit per language, so a single lookup returns all languages that contain an n-gram.
A text is assigned the language that matches the most of its n-grams, after correcting for each
filter's false positive rate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, pmod, xxhash64

from nightledger.llm.arrays import RaggedArray, to_code_points, window_hashes
from nightledger.llm.tasks import (
    Batches,
    map_batches,
    to_python_strings,
    with_computed_columns,
)
from nightledger.storage.scratch import (
    materialize,
    materialize_and_count,
    scratch_scope,
)

UNDETERMINED = "und"

# The filters take 256 KB per language, so a model is at most 128 MB.
MAX_LANGUAGES = 512

_NGRAM_LENGTHS = (3, 5)
_ADDRESS_BITS = 21
_NUM_PROBES = 3
_CHUNK_CHARS = 1 << 18
_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` in ``slices[n // 8]``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build filters from the n-gram hashes of each language."""
        languages = sorted(ngrams)
        slices = np.zeros((-(-len(languages) // 8), 1 << _ADDRESS_BITS), np.uint8)
        fill_ratios = []
        for index, language in enumerate(languages):
            row, bit = slices[index // 8], 1 << index % 8
            for addresses in _iter_probe_addresses(ngrams[language]):
                row[addresses] |= bit
            fill_ratios.append(np.count_nonzero(row & bit) / len(row))
        return cls(languages, slices, np.array(fill_ratios) ** _NUM_PROBES)

    def classify(self, text: str) -> tuple[str, float]:
        """Return the best language and the estimated fraction of the text's n-grams it matches."""
        hits, total = np.zeros((len(self.slices), 8)), 0
        for hashes in _hash_ngrams(text):
            total += len(hashes)
            probed = [
                self.slices.take(addresses, axis=1)
                for addresses in _iter_probe_addresses(hashes)
            ]
            for row, masks in enumerate(np.bitwise_and.reduce(probed)):
                hits[row] += np.bincount(masks, minlength=256) @ _BITS_OF_BYTE
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        fp_rates = self.false_positive_rates
        scores = (hits.ravel()[: len(fp_rates)] / total - fp_rates) / (1 - fp_rates)
        best = scores.argmax()
        return self.languages[best], min(max(scores[best], 0.0), 1.0)


def train_language_filters(
    docs: DataFrame,
    docs_per_language: int = 5_000,
    min_rate: float = 2e-6,
    min_rate_of_best: float = 0.1,
) -> LanguageFilters:
    """Train the filters on documents labelled in the ``lang`` column.

    Each language uses a deterministic sample of about ``docs_per_language`` full texts, or all of
    them if there are fewer. Its filter keeps n-grams with a relative frequency of ``min_rate`` or
    more, so at most ``1 / min_rate`` of them. N-grams below ``min_rate_of_best`` times their
    frequency in another language are dropped, as texts quote other languages and labels are noisy.

    Rows with a null label or no letters contribute no n-grams. Duplicate rows count each time.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["lang"])
    with scratch_scope():
        doc_counts, language_count = materialize_and_count(
            labelled.groupBy("lang").count()
        )
        if language_count > MAX_LANGUAGES:
            raise ValueError(
                f"{language_count} labels are too many for a list of languages"
            )
        in_sample = pmod(xxhash64("doc_id"), col("count")) < docs_per_language
        sample = (
            labelled.join(broadcast(doc_counts), "lang")
            .filter(in_sample)
            .select("lang", "text")
        )
        partial_counts = map_batches(
            sample, _count_ngrams, "lang string, gram bigint, n bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        vocab = (
            counts.join(broadcast(totals), "lang")
            .withColumn("rate", col("n") / col("total"))
            .filter(col("rate") >= min_rate)
            .withColumn("best_rate", F.max("rate").over(Window.partitionBy("gram")))
            .filter(col("rate") >= min_rate_of_best * col("best_rate"))
            .groupBy("lang")
            .agg(collect_list("gram").alias("grams"))
            .toArrow()
        )
    ngrams = (
        row.view(np.uint64)
        for row in RaggedArray.of_lists(vocab["grams"].combine_chunks())
    )
    return LanguageFilters.of(dict(zip(vocab["lang"].to_pylist(), ngrams)))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), based only on the full text and without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Each input row, including
    duplicates, produces one output row. Existing columns with either name are overwritten.
    """
    bc_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def classify(batch: pa.RecordBatch) -> list[pa.Array]:
        languages, scores = zip(
            *map(bc_filters.value.classify, to_python_strings(batch["text"]))
        )
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return with_computed_columns(docs, classify, "lang_pred string, score double")


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        hashes_by_language: dict[str, list[np.ndarray]] = {}
        for language, text in zip(
            to_python_strings(batch["lang"]), to_python_strings(batch["text"])
        ):
            for hashes in _hash_ngrams(text):
                hashes_by_language.setdefault(language, []).append(hashes)
        for language, chunks in hashes_by_language.items():
            ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "gram": ngrams.view(np.int64), "n": counts}
            )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield n-gram hashes after lowercasing and collapsing each run of non-letters to one space."""
    chars = _build_folding_table().take(to_code_points(f" {text} "))
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    chars = chars[keep_mask]
    for length in _NGRAM_LENGTHS:
        for start in range(0, len(chars) - length + 1, _CHUNK_CHARS):
            yield window_hashes(
                chars[start : start + _CHUNK_CHARS + length - 1], length
            )


@cache
def _build_folding_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _iter_probe_addresses(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each probe's filter addresses, taken from a separate bit range of the 64-bit hash."""
    for probe in range(_NUM_PROBES):
        yield hashes.view(np.int64) >> probe * _ADDRESS_BITS & (1 << _ADDRESS_BITS) - 1
