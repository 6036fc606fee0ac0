from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from nightledger.operators.frames import create_literal_df
from nightledger.storage.scratch import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_random_text,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = list(range(12))


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list[dict]]:
    """Return each stage's output for clean synthetic documents plus one case per filter rule."""
    rng = Random(19)
    texts = [
        generate_random_text(rng, 20_000 if doc_id == 5 else 100, "abcd")
        for doc_id in CLEAN_DOC_IDS
    ]
    unique_line = generate_random_text(rng, 30, "abcd")
    rows = [
        *(
            (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
            for doc_id, text in enumerate(texts)
        ),
        *[
            (20, None, None, None, None),
            (21, "12 34", "xx", "a", 5),
            (22, "zyx wvu", None, "a", 7),
        ],
        (30, texts[0], "xx", "a", 0),
        (31, f"{texts[1][1:]}\n{unique_line}", None, None, None),
        (40, texts[2].upper().replace(" ", "  ") + " dcba", "xx", "b", 0),
        (3, texts[3], "xx", "b", len(texts[3])),
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, add_conflicting_columns(docs_df, "score", "row", "ids"), "")
        )
        stage_outputs[name] = collect_sorted_by_id(docs_df)
    return stage_outputs


def ids(rows: list[dict]) -> list[int]:
    return [row["doc_id"] for row in rows]


def test_filters_drop_targeted_cases_and_keep_clean_documents(outputs):
    assert ids(outputs["language_id"]) == sorted([*CLEAN_DOC_IDS, 3, 30, 31, 40])
    assert ids(outputs["line_dedup"]) == sorted([*CLEAN_DOC_IDS, 3, 31, 40])
    assert ids(outputs["jaccard_join"]) == [*CLEAN_DOC_IDS, 31]
    trimmed_doc = outputs["jaccard_join"][-1]
    assert "\n" not in trimmed_doc["text"]
    assert (trimmed_doc["lang"], trimmed_doc["n_chars"]) == (
        "xx",
        len(trimmed_doc["text"]),
    )


def test_source_mixing_preserves_word_count_and_upsamples_small_source(outputs):
    before = outputs["jaccard_join"]
    after = outputs["source_mixing"]
    word_counts = [
        sum(len(row["text"].split()) for row in rows) for rows in (before, after)
    ]
    assert word_counts[0] == word_counts[1]
    assert Counter(ids(after))[31] == 3


def test_encodes_every_row_after_source_mixing(outputs):
    *upstream_outputs, encoded = outputs.values()
    assert all(
        list(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in upstream_outputs
    )
    assert ids(encoded) == ids(upstream_outputs[-1])
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ends"]) > 0
        for row in encoded
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "ids" in result.columns and result.isEmpty()
