from random import Random

import pytest
from pyspark.sql.functions import col, levenshtein

from nightledger.llm import queries, segment_lists
from nightledger.llm.edit_distance import within_edit_distance
from nightledger.llm.line_dedup import dedup_lines
from nightledger.operators.frames import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_random_text,
    load_sample_rows,
    add_conflicting_columns,
)

ALPHABET = "ab é😀"


def edited(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice([*ALPHABET, "", ""])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if max_edits < 0 or abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + i :], right[mismatch + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def brute_force_line_dedup(
    texts: list[str | None], max_edits: int, min_chars: int
) -> list[tuple]:
    seen, rows = [], []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        exact_duplicates = []
        near_duplicates = []
        for line_number, line in enumerate((text or "").split("\n")):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if not line.encode().strip():
                retained_lines.append(line)
                continue
            if line in seen:
                exact_duplicates.append(line_number)
            elif any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                near_duplicates.append(line_number)
            else:
                retained_lines.append(line)
            seen.append(line)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                exact_duplicates,
                near_duplicates,
            )
        )
    return rows


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_levenshtein(spark, max_edits):
    rng = Random(max_edits)
    texts = ("".join(rng.choices(ALPHABET, k=rng.randint(0, 80))) for _ in range(1500))
    pairs = [
        (text, edited(rng, text, rng.randint(0, 2 * max_edits + 2))) for text in texts
    ]
    a, b = col("a"), col("b")
    comparison_df = create_literal_df(spark, pairs, "a string, b string").select(
        within_edit_distance(a, b, max_edits).alias("banded"),
        levenshtein(a, b) <= max_edits,
    )
    assert_same_rows(comparison_df.distinct(), [(True, True), (False, False)])


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 6), (3, 1000)])
def test_removed_lines_match_brute_force(spark, max_edits, crowd):
    rng = Random(9)
    templates = [
        generate_random_text(rng, num_words) for num_words in (1, 2, 3, 5, 8, 12, 20)
    ]
    lines = [edited(rng, rng.choice(templates), rng.randint(0, 6)) for _ in range(600)]
    long_line = generate_random_text(rng, 8_000)
    texts = [
        *("\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)),
        *EDGE_CASE_TEXTS * 2,
        f"{long_line}\n\n#{long_line[1:-1]}#\n",
        "again\n" * 3_000,
    ]
    result_df = dedup_lines(
        documents(spark, texts), max_edits, min_chars=8, crowd=crowd
    )
    expected = brute_force_line_dedup(texts, max_edits, min_chars=8)
    assert_same_rows(result_df, expected)
    assert sum(len(near_duplicates) for *_, near_duplicates in expected) > 50


@pytest.mark.parametrize("max_edits", [1, 2])
def test_templated_line_dedup_matches_brute_force(spark, max_edits):
    rng = Random(max_edits)
    start, middle, end = (generate_random_text(rng, 6) for _ in range(3))
    templates = [
        f"{start} {{}}{{}} {end}",
        f"{{}} {middle} {end} {{}}",
        f"{end} {start} {{}}-{{}}",
    ]
    fields = ((rng.randrange(3_000), rng.randrange(300)) for _ in range(500))
    lines = [rng.choice(templates).format(*values) for values in fields]
    lines += [edited(rng, line, rng.randint(1, 3)) for line in lines[:150]]
    rng.shuffle(lines)
    result_df = dedup_lines(documents(spark, lines), max_edits, crowd=2)
    expected = brute_force_line_dedup(lines, max_edits, min_chars=24)
    assert_same_rows(result_df, expected)
    assert 50 < sum(len(near_duplicates) for *_, near_duplicates in expected) < 400


def test_avoids_all_pairs_comparison_for_templated_lines(spark, monkeypatch):
    original_near_earlier = segment_lists._near_earlier
    pair_counts = []

    def near_earlier_spy(entries, among, keys, max_edits):
        pair_counts.append(
            entries.filter("is_open").join(among.select(keys), keys).count()
        )
        return original_near_earlier(entries, among, keys, max_edits)

    monkeypatch.setattr(segment_lists, "_near_earlier", near_earlier_spy)
    rng = Random(10)
    prefix = generate_random_text(rng, 6)
    suffix = generate_random_text(rng, 6)
    lines = [f"{prefix} {rng.getrandbits(48):012x} {suffix}" for _ in range(5_000)]
    result_df = dedup_lines(documents(spark, [*lines, f"{lines[4_000][1:]}!"]))
    assert_same_rows(result_df.filter("text = ''"), [(5_000, "", [], [0])])
    assert sum(pair_counts) < 20 * len(lines)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(2, "a\nb"), (2, "a\nb"), (None, "b"), (3, "a")]
    docs_df = create_literal_df(spark, rows, "doc_id bigint, text string")
    result_df = dedup_lines(add_conflicting_columns(docs_df, "document", "near_lines"))
    expected = [(2, "a", [1]), (2, "a", [1]), (None, "b", []), (3, "", [0])]
    assert_same_rows(
        result_df,
        [
            (doc_id, text, "clash", exact_duplicates, [])
            for doc_id, text, exact_duplicates in expected
        ],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_deduplicates_lines_and_preserves_unaffected_documents(spark, sample_dir):
    rows = collect_sorted_by_id(queries.deduplicated_lines(spark, sample_dir))
    docs = load_sample_rows(sample_dir)
    input_lines, output_lines = (
        [line for row in table for line in row["text"].split("\n") if line.strip()]
        for table in (docs, rows)
    )
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(input_lines) - sum(row["n_removed"] for row in rows)
    )
    assert sum(row["n_exact"] for row in rows) == len(input_lines) - len(
        set(input_lines)
    )
    assert all(
        row["n_removed"] or row["text"] == doc["text"] for row, doc in zip(rows, docs)
    )
