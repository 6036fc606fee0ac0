from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from nightledger.llm.arrays import to_code_points, window_hashes
from nightledger.llm.syncmers import (
    Fingerprint,
    Syncmers,
    fingerprint_texts,
    match_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

SMALL_SYNCMERS = Syncmers(k=8, s=3)
TEXTS = st.text("ab😀", max_size=40)


@settings(deadline=None, database=None)
@given(st.text("ab😀", min_size=12, max_size=80))
def test_anchors_are_closed_syncmers(text):
    smer_hashes = window_hashes(to_code_points(text), SMALL_SYNCMERS.s).tolist()
    windows = {
        pos: smer_hashes[pos : pos + 6]
        for pos in range(len(text) - SMALL_SYNCMERS.k + 1)
    }
    expected_positions = [
        pos for pos, window in windows.items() if min(window) in (window[0], window[-1])
    ]
    positions, hashes = Fingerprint.read(SMALL_SYNCMERS.fingerprint(text).written())
    assert positions.tolist() == expected_positions
    kmer_hash_pairs = {
        (text[pos : pos + SMALL_SYNCMERS.k], kmer_hash)
        for pos, kmer_hash in zip(expected_positions, hashes)
    }
    assert len(kmer_hash_pairs) == len(set(hashes)) == len(dict(kmer_hash_pairs))


@settings(deadline=None, database=None)
@given(TEXTS, st.text("ab😀", min_size=12, max_size=30), TEXTS)
def test_passage_anchors_are_context_independent(prefix, passage, suffix):
    standalone = SMALL_SYNCMERS.fingerprint(passage)
    embedded = SMALL_SYNCMERS.fingerprint(prefix + passage + suffix)
    offsets = embedded.positions - len(prefix)
    in_passage = (offsets >= 0) & (offsets <= len(passage) - SMALL_SYNCMERS.k)
    assert np.array_equal(
        [offsets[in_passage], embedded.hashes[in_passage]], standalone
    )


def test_locates_reordered_passages():
    rng, syncmers = Random(15), Syncmers()
    first, second, left_only, right_only = (
        generate_random_text(rng, 200) for _ in range(4)
    )
    left = first + left_only + second
    right = second + right_only + first
    similarity, passages = syncmers.match(
        syncmers.fingerprint(left), syncmers.fingerprint(right)
    )
    assert similarity == pytest.approx(2 / 3, abs=0.1)
    for (left_start, right_start, length), shared_passage in zip(
        passages, (first, second), strict=True
    ):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert length >= len(shared_passage) - 2 * (syncmers.k - syncmers.s)


def test_fingerprints_are_equal_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        "a" * 5001,
        generate_random_text(Random(16), 300_000),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "fingerprint", "near_copy"
    )
    docs_df = docs_df.withColumn("copy", col("text"))
    rows = collect_sorted_by_id(
        fingerprint_texts(docs_df.union(docs_df), against=["copy"])
    )
    assert all(row["fingerprint"] == row["copy_fingerprint"] for row in rows)
    assert [row["near_copy"] for row in rows] == [1.0] * 2 * len(texts)
    assert rows[0]["fingerprint"] == rows[2]["fingerprint"]
    assert len({row["fingerprint"] for row in rows}) == len(texts) - 1


def test_matches_stored_fingerprints_without_source_text(spark):
    text = generate_random_text(Random(17), 400)
    fingerprints_df = fingerprint_texts(
        documents(spark, [text, text[: len(text) // 3], "other", text])
    )
    query_fingerprint = when(col("doc_id") < 3, Syncmers().fingerprint(text).written())
    rows = collect_sorted_by_id(
        match_fingerprints(
            fingerprints_df.withColumn("wanted", query_fingerprint),
            "fingerprint",
            "wanted",
        )
    )
    assert [row["likeness"] for row in rows] == [1, pytest.approx(0.5, abs=0.1), 0, 0]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert fingerprint_texts(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        Syncmers(k=8, s=8)
