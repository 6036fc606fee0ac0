"""Remove lines that are exact or near-duplicates of an earlier line in the corpus.

Near-duplicate detection follows Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011). Each line is
split into ``max_edits + 1`` segments, so ``max_edits`` edits must leave one unchanged. Segments are
indexed by line length and segment number. Each line probes with the few substrings that could be an
unchanged segment of an equally long or slightly shorter line. Candidate pairs are then verified.

Only column functions are used, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from nightledger.llm.columns import document_key, has_words, let, integer_divide
from nightledger.llm.segment_lists import find_near_duplicate_lines
from nightledger.operators.joins import bloom_prefilter
from nightledger.storage.scratch import in_stored_steps, materialize


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24, crowd: int = 16
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their zero-based line numbers.

    Lines are split on line feeds and ordered by ``doc_id``, then position. ``exact_lines`` lists
    exact duplicates of an earlier line. ``near_lines`` lists other lines within ``max_edits`` of an
    earlier line, even a removed one. Fuzzy matching applies only to lines of ``min_chars`` or more,
    since a few edits can completely change a short line. Blank lines are always kept. Posting lists
    longer than ``crowd`` are split further, which affects performance but not the result.

    Null and empty texts are unchanged, and long texts and lines are not truncated. Rows with the
    same ID and text count as one document and get the same result. Null IDs sort first, and
    different texts with the same ID are ordered by hash. Other columns pass through, but existing
    ``exact_lines`` and ``near_lines`` columns are overwritten. Empty input produces empty output.
    """
    duplicates = _repeated_lines(docs, max_edits, min_chars, crowd)
    base = docs.drop("exact_lines", "near_lines")
    keyed = base.select(document_key().alias("document"), struct("*").alias("row"))
    dup_cols = (
        coalesce(name, array()).alias(name) for name in ("exact_lines", "near_lines")
    )
    annotated = keyed.join(duplicates, "document", "left").select("row.*", *dup_cols)

    def remove_duplicates(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        retained_indices = array_except(indices, concat("exact_lines", "near_lines"))
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    unchanged = size("exact_lines") + size("near_lines") == 0
    text = when(unchanged, col("text")).otherwise(
        let(split("text", "\n"), remove_duplicates)
    )
    return annotated.withColumn("text", text)


@in_stored_steps
def _repeated_lines(
    docs: DataFrame, max_edits: int, min_chars: int, crowd: int
) -> DataFrame:
    """Return sorted ``exact_lines`` and ``near_lines`` for each ``document`` with duplicates."""
    line_texts = _lines(docs)
    hashed = materialize(
        line_texts.withColumn("size", F.length("line")).select(
            "place",
            unhex(md5("line")).alias("digest"),
            when(col("size") >= min_chars, _build_index_keys(max_edits)).alias("keys"),
        )
    )
    first_seen = materialize(
        hashed.groupBy("digest")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    exact_dups = materialize(
        hashed.join(first_seen, "digest").filter("place > first").select("place")
    )
    entries = materialize(
        _find_candidate_entries(
            hashed.join(exact_dups, "place", "left_anti"), max_edits
        )
    )
    candidate_lines = bloom_prefilter(line_texts, entries, ["place"]).dropDuplicates(
        ["place"]
    )
    entries = materialize(candidate_lines.join(entries, "place"))
    near_dups = find_near_duplicate_lines(entries, max_edits, crowd)

    def collect_line_numbers(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("place.line_no"))))

    return (
        exact_dups.withColumn("is_exact", lit(True))
        .union(near_dups.withColumn("is_exact", lit(False)))
        .groupBy(col("place.document").alias("document"))
        .agg(
            collect_line_numbers(col("is_exact")).alias("exact_lines"),
            collect_line_numbers(~col("is_exact")).alias("near_lines"),
        )
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position in ``place``."""
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(has_words("line"))
        .select(struct("document", "line_no").alias("place"), "line")
    )


def _build_index_keys(max_edits: int) -> Column:
    """Build an array of a line's segment keys followed by its probe keys.

    At least one unchanged segment has no more edits than segments before it, and likewise after
    it. This leaves only a few shifts to probe for each length and segment.
    """
    segments = range(max_edits + 1)
    segment_specs = [(0, segment, 0) for segment in segments]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]

    def build_key(length_diff: int, segment: int, shift: int) -> Column:
        length = col("size").cast("bigint") - length_diff
        start, stop = (
            integer_divide(length * i, len(segments)) for i in (segment, segment + 1)
        )
        substr = col("line").substr(
            (start + shift + 1).cast("int"), (stop - start).cast("int")
        )
        return xxhash64(length, lit(segment), substr)

    return array(*(build_key(*spec) for spec in segment_specs + probe_specs))


def _find_candidate_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return index entries and their ``list_size`` for keys where a segment matches another line."""
    entries = lines.select("place", posexplode("keys").alias("key_no", "key")).select(
        "key", "place", (col("key_no") <= max_edits).alias("is_segment")
    )
    shared_keys = materialize(
        entries.groupBy("key")
        .agg(count("*").alias("list_size"), F.max("is_segment").alias("has_segment"))
        .filter("has_segment AND list_size > 1")
        .drop("has_segment")
    )
    return (
        bloom_prefilter(entries, shared_keys, ["key"])
        .join(shared_keys, "key")
        .distinct()
    )
