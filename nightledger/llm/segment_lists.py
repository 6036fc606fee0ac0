"""Near-duplicate search over the posting lists of a segment index, which may be heavily skewed.

An entry is a ``line`` and its position (``place``) in the posting list of a ``key``. The key is
either an indexed segment of the line (``is_segment``) or a probe substring. Templated lines share
whole segments, so their lists grow with the corpus. Three exact steps split these oversized lists:

1. Resolve near duplicates of a list's first line, its *leader*, with one comparison each.
2. Re-segment the lines at the positions where they differ from the leader, so that each new segment
   keys a shorter list. This is safe because one segment stays intact for any choice of split points.
   Steps 1 and 2 repeat while they halve a list's candidate pairs, separating the template's fields.
3. The remaining lines differ throughout, so partition the alphabet into ``2 * max_edits + 1``
   buckets. An edit affects at most two, so near duplicates have equal projections onto some bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from nightledger.llm.columns import let, integer_divide
from nightledger.llm.edit_distance import within_edit_distance
from nightledger.operators.frames import union_by_name
from nightledger.operators.joins import bloom_prefilter
from nightledger.storage.scratch import materialize, materialize_and_count

# Re-segmenting a line costs about as much as comparing it against this many short posting lists.
_LISTS_PER_CUT = 4


def find_near_duplicate_lines(
    entries: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Return the ``place`` of each near duplicate of an earlier line in the same posting list.

    The result may contain duplicates. ``entries`` must be materialized and have a ``list_size``
    column. Lists with at most ``crowd`` entries are not split.
    """
    entries = entries.withColumns(
        {"is_open": lit(True), "parities": lit(None).cast("bigint")}
    )
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_dfs = []
    short_list_dfs = []
    unsplit_dfs = []
    while True:
        short_list_dfs.append(entries.filter(col("list_size") <= crowd))
        skewed_entries = entries.filter(col("list_size") > crowd)
        leaders, list_count = materialize_and_count(_select_leaders(skewed_entries))
        if not list_count:
            break
        duplicate_dfs.append(
            materialize(_near_earlier(skewed_entries, leaders, ["key"], max_edits))
        )
        skewed_entries = materialize(
            _close_resolved_entries(skewed_entries, duplicate_dfs[-1])
        )
        split_points, list_count = materialize_and_count(
            _choose_split_points(skewed_entries, leaders, max_edits, crowd)
        )
        if not list_count:
            unsplit_dfs.append(skewed_entries)
            break
        resegmented = _resegment(skewed_entries, split_points, max_edits)
        refined_lists = materialize(_select_refined_lists(resegmented, split_points))
        unsplit_dfs.append(
            skewed_entries.join(
                refined_lists.select(col("parent").alias("key")), "key", "anti"
            )
        )
        entries = (
            bloom_prefilter(resegmented, refined_lists, ["key"])
            .join(refined_lists, ["parent", "key"])
            .drop("parent")
        )
        # Templated lines are small on disk but expensive to process, so spread them over many files.
        entries = materialize(entries.repartition(num_partitions, "place"))

    short_list_entries = union_by_name(*short_list_dfs)
    duplicate_dfs.append(
        _near_earlier(short_list_entries, short_list_entries, ["key"], max_edits)
    )
    if unsplit_dfs:
        projected = _with_alphabet_projections(union_by_name(*unsplit_dfs), max_edits)
        duplicate_dfs.append(
            _near_earlier(projected, projected, ["key", "reading"], max_edits)
        )
    return union_by_name(*duplicate_dfs)


def _near_earlier(
    entries: DataFrame, among: DataFrame, keys: list[str], max_edits: int
) -> DataFrame:
    """Return the positions of unresolved entries within ``max_edits`` of an earlier line in ``among``.

    Candidates are verified inside the join on ``keys`` and immediately projected to ``place``, so
    no pairs are shuffled.
    """
    comparison_cols = ("place", "is_segment", "parities", "line")
    candidates = among.select(
        *keys, *(col(name).alias(f"other_{name}") for name in comparison_cols)
    )
    is_candidate = expr("other_place < place AND (is_segment OR other_is_segment)")
    passes_parity_filter = (
        zeroifnull(expr("bit_count(parities ^ other_parities)")) <= 4 * max_edits
    )
    is_match = when(
        is_candidate & passes_parity_filter,
        within_edit_distance(col("line"), col("other_line"), max_edits),
    )
    return (
        entries.filter("is_open")
        .join(candidates, keys)
        .filter(is_match)
        .select("place")
        .distinct()
    )


def _select_leaders(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("is_segment")
        .groupBy("key")
        .agg(F.min(struct("place", "is_segment", "parities", "line")).alias("leader"))
        .select("key", "leader.*")
    )


def _close_resolved_entries(
    entries: DataFrame, resolved_positions: DataFrame
) -> DataFrame:
    """Close resolved entries so they stop probing; later lines can still match against them."""
    flagged = entries.join(
        resolved_positions.withColumn("settled", lit(True)), "place", "left"
    )
    return flagged.withColumn("is_open", col("is_open") & isnull("settled")).drop(
        "settled"
    )


def _pair_count() -> Column:
    return (count_if("is_open").cast("double") * F.count("*")).alias("pairs")


def _choose_split_points(
    entries: DataFrame, leaders: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Choose ``cuts`` that balance mismatches across segments, for lists with many unresolved lines."""
    long_lists = materialize(
        entries.groupBy("key")
        .agg(count_if("is_open").alias("open_lines"), _pair_count())
        .filter(col("open_lines") > _LISTS_PER_CUT * crowd)
        .join(leaders.select("key", col("line").alias("leader")), "key")
    )
    split_indices = range(max_edits)

    def get_line_split_points(mismatches: Column) -> Column:
        count = size(mismatches).cast("bigint")
        ranks = (
            integer_divide(count * (i + 1), max_edits + 1).cast("int")
            for i in split_indices
        )
        return array(*(get(mismatches, rank) for rank in ranks))

    medians = (percentile_approx(col("own_cuts")[i], 0.5, 100) for i in split_indices)
    split_points = array(lit(0), *map(zeroifnull, medians), F.max(length("leader")))
    return (
        entries.filter("is_open")
        .join(long_lists, "key")
        .withColumn(
            "own_cuts",
            let(_mismatch_positions("line", "leader"), get_line_split_points),
        )
        .groupBy("key", "pairs")
        .agg(sort_array(split_points).alias("cuts"))
    )


def _mismatch_positions(line: str, leader: str) -> Column:
    """Return the leader positions where the line differs both when left- and right-aligned.

    The line must be at least as long as the leader.
    """

    def find_mismatches(char_arrays: Column) -> Column:
        line_chars = char_arrays[0]
        leader_chars = char_arrays[1]
        shifts = 0, size(line_chars) - size(leader_chars)

        def is_mismatch(pos: Column) -> Column:
            return ~leader_chars[pos].isin(
                *(get(line_chars, pos + shift) for shift in shifts)
            )

        return F.filter(sequence(lit(0), size(leader_chars) - 1), is_mismatch)

    return let(array(split(line, ""), split(leader, "")), find_mismatches)


def _resegment(
    entries: DataFrame, split_points: DataFrame, max_edits: int
) -> DataFrame:
    """Generate entries for the new segments and probes, scoped to their ``parent`` key."""
    length_diff = length("line") - col("cuts")[max_edits + 1]

    def build_entry(segment: int, shift: int) -> Column:
        start = col("cuts")[segment]
        stop = col("cuts")[segment + 1]
        substring = col("line").substr(start + shift + 1, stop - start)
        fields = struct(
            xxhash64("key", lit(segment), substring).alias("key"),
            (col("is_segment") & (shift == 0)).alias("is_segment"),
        )
        return when(F.abs(length_diff - shift) <= max_edits - segment, fields)

    entry_exprs = (
        build_entry(n, shift)
        for n in range(max_edits + 1)
        for shift in range(-n, n + 1)
    )
    parities = coalesce("parities", let(_to_code_points("line"), _bigram_parities))
    return (
        entries.join(split_points, "key")
        .withColumns({"parent": col("key"), "parities": parities})
        .select(
            *("parent", "place", "line", "is_open", "parities"),
            inline(array_distinct(array_compact(array(*entry_exprs)))),
        )
    )


def _bigram_parities(codes: Column) -> Column:
    """Compute a 64-bit signature in which each bigram flips one bit, so an edit flips at most four."""

    def flip_bit(acc: Column, pos: Column) -> Column:
        bit = F.hash(get(codes, pos - 1), get(codes, pos)).bitwiseAND(63)
        return acc.bitwiseXOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    return aggregate(sequence(lit(0), size(codes)), lit(0).cast("bigint"), flip_bit)


def _select_refined_lists(resegmented: DataFrame, split_points: DataFrame) -> DataFrame:
    """Return the child lists with candidate pairs, for parents whose pair count is at least halved."""
    child_lists = materialize(
        resegmented.groupBy("parent", "key")
        .agg(
            F.count("*").alias("list_size"),
            F.max("is_segment").alias("indexed"),
            _pair_count(),
        )
        .filter("indexed AND list_size > 1 AND pairs > 0")
    )
    halved_parents = (
        split_points.select(
            col("key").alias("parent"), col("pairs").alias("pairs_before")
        )
        .join(
            child_lists.groupBy("parent").agg(F.sum("pairs").alias("pairs_after")),
            "parent",
            "left",
        )
        .filter(2 * zeroifnull("pairs_after") <= col("pairs_before"))
    )
    # The left join keeps a row with a null key for each parent that has no candidate pairs left.
    return halved_parents.join(child_lists, "parent", "left").select(
        "parent", "key", "list_size"
    )


def _with_alphabet_projections(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one row per alphabet bucket, with the projection's hash in ``reading``."""
    num_buckets = 2 * max_edits + 1

    def hash_projections(codes: Column) -> Column:
        return transform(
            lit(list(range(num_buckets))),
            lambda bucket: xxhash64(
                bucket, F.filter(codes, lambda code: code % num_buckets == bucket)
            ),
        )

    projected = materialize(
        entries.withColumn("readings", let(_to_code_points("line"), hash_projections))
    )
    return projected.withColumn("reading", explode("readings"))


def _to_code_points(line: str) -> Column:
    return transform(split(line, ""), lambda char: F.ascii(char))
