from random import Random
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from nightledger.operators.frames import create_literal_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_random_text,
    load_sample_rows,
    add_conflicting_columns,
)

# Synthetic languages with overlapping alphabets, enough to need a multi-byte bitmask.
ALPHABETS = {f"l{i}": "abcdefghéжз中"[i : i + 3] for i in range(10)}
LABELLED_SCHEMA = "doc_id bigint, lang string, text string"


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rng = Random(2)
    texts = [
        (lang, generate_random_text(rng, 200, letters))
        for lang, letters in [*ALPHABETS.items()] * 5
    ]
    edge_cases = [
        (None, "xyz xyz"),
        ("mute", None),
        ("mute", "123"),
        ("tie_b", "qqq"),
        ("tie_a", "qqq"),
    ]
    rows = (
        (doc_id or None, *row)
        for doc_id, row in enumerate(texts + edge_cases + edge_cases)
    )
    return train_language_filters(
        add_conflicting_columns(
            create_literal_df(spark, rows, LABELLED_SCHEMA), "count", "gram"
        )
    )


def test_identifies_language_of_unseen_texts_regardless_of_case_and_length(
    spark, filters
):
    rng = Random(3)
    texts = [
        generate_random_text(rng, 12, letters).upper() for letters in ALPHABETS.values()
    ]
    bilingual_text = generate_random_text(
        rng, 50_000, ALPHABETS["l0"]
    ) + generate_random_text(rng, 150_000, ALPHABETS["l9"])
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, [*texts, bilingual_text]), filters)
    )
    assert [row["lang_pred"] for row in rows] == [*ALPHABETS, "l9"]
    assert min(row["score"] for row in rows[:-1]) > 0.9
    assert rows[-1]["score"] == pytest.approx(0.75, abs=0.03)


def test_trains_only_on_labelled_letters_and_breaks_ties_by_language_order(filters):
    assert filters.languages == [*ALPHABETS, "tie_a", "tie_b"]
    assert filters.classify("qqq") == ("tie_a", 1.0)
    assert filters.classify("xyz xyz")[1] == 0


def test_handles_non_alphabetic_texts_duplicate_rows_and_conflicting_columns(
    spark, filters
):
    docs_df = add_conflicting_columns(
        documents(spark, [None, "", "12 ½ _ 😀", "z"]), "score", "lang_pred"
    )
    rows = collect_sorted_by_id(identify_languages(docs_df.union(docs_df), filters))
    assert [(row["lang_pred"], row["score"]) for row in rows[:6]] == [("und", 0.0)] * 6
    assert rows[6] == rows[7] and rows[6]["lang_pred"] in filters.languages


def test_false_positives_do_not_inflate_saturated_filter_score():
    random_hashes = np.random.default_rng(4).integers(0, 2**64, 1_000_000, np.uint64)
    saturated = LanguageFilters.of({"crowded": random_hashes})
    assert saturated.false_positive_rates[0] > 0.4
    assert saturated.classify(generate_random_text(Random(5), 2000))[1] < 0.05


def test_handles_empty_training_and_prediction_input(spark, filters):
    empty_df = create_literal_df(spark, [], LABELLED_SCHEMA)
    assert train_language_filters(empty_df).classify("some words") == ("und", 0.0)
    assert identify_languages(empty_df, filters).isEmpty()


def test_held_out_accuracy(spark, sample_dir):
    rows = collect_sorted_by_id(queries.predicted_languages(spark, sample_dir))
    docs = load_sample_rows(sample_dir)
    assert [row["held_out"] for row in rows] == [
        crc32(b"%d" % d["doc_id"]) % 4 == 2 for d in docs
    ]
    assert (
        mean(r["lang_pred"] == d["lang"] for r, d in zip(rows, docs) if r["held_out"])
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
