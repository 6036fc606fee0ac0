"""Mine templates from log messages.

Tokens that contain a digit are always treated as parameters. Other parameters are inferred from
the data: a token, or a long text after a colon, is a parameter if it has enough distinct values
across otherwise identical messages. Messages are grouped by a hash of that shared context, which
avoids pairwise comparisons.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    lit,
    md5,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from nightledger.operators.frames import union_by_name
from nightledger.operators.joins import join_lookup
from nightledger.runs.records import LAYER_TAG, RUN_ID_TAG, parse_records, severity
from nightledger.storage.scratch import materialize, materialize_and_count

WILDCARD = "<*>"

# Tags in the oldest layout are removed because they are metadata, not message text.
_MASKS = {
    f"{RUN_ID_TAG}|{LAYER_TAG}": "",
    r"(?U)(?<![\w./-])(?=[\w./-]*?\d)[\w./-]++": WILDCARD,
}

# Collapse repeated whitespace and wildcards, then trim leading and trailing separators.
_CLEANUP_PATTERNS = {
    r"(?U)\s++": " ",
    r"<\*>(?:[,;]? ?<\*>)++": WILDCARD,
    r"^ | \|?$": "",
}

_FIRST_LINE_ID = "first_line_id"

# During mining, each template is keyed by a digest of its text.
_TEMPLATE_ID = "digest"


def message_templates(
    lines: DataFrame,
    min_variants: int = 4,
    rare_share: float = 0.001,
    min_words: int = 3,
    free_text_words: int = 20,
) -> DataFrame:
    """Return one row per mined ``template``, counting each record under exactly one template.

    Each row has ``record_count``, ``problem_count`` (warnings and errors), the ``first_line_id``
    with its ``example``, the ``share`` of all records and ``is_rare`` (below ``rare_share``).

    Messages with fewer than ``min_words`` words have too little context to distinguish a parameter
    from a different message. Text after a colon with fewer than ``free_text_words`` words is not
    treated as free text, as it is more likely a distinct message, such as an error's cause.
    """
    records = parse_records(lines).select(
        _apply_replacements(col("msg"), _MASKS).alias("template"),
        lit(1).alias("record_count"),
        severity().isin("warning", "error").cast("int").alias("problem_count"),
        col("line_id").alias(_FIRST_LINE_ID),
        col("msg").alias("example"),
    )
    normalized = _total(records).withColumn(
        "template", _apply_replacements(col("template"), _CLEANUP_PATTERNS)
    )
    candidates = materialize(_total(normalized))
    share = col("record_count") / candidates.agg(F.sum("record_count")).scalar()
    templates = _total(
        _generalize(candidates, min_variants, min_words, free_text_words)
    )
    return templates.withColumn("share", share).withColumn(
        "is_rare", col("share") < rare_share
    )


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("template").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("problem_count").alias("problem_count"),
        F.min(_FIRST_LINE_ID).alias(_FIRST_LINE_ID),
        F.min(struct(_FIRST_LINE_ID, "example"))["example"].alias("example"),
    )


def _generalize(
    templates: DataFrame, min_variants: int, min_words: int, free_text_words: int
) -> DataFrame:
    """Mask slots with at least ``min_variants`` values for the same context hash (``rest``)."""
    tokenized = templates.withColumns(
        {
            _TEMPLATE_ID: unhex(md5("template")),
            "words": split("template", " "),
            "label": substring_index("template", ": ", 1),
        }
    )
    slots = union_by_name(
        _word_slots(tokenized, min_words), _free_text_slots(tokenized, free_text_words)
    )
    frequent_contexts, context_count = materialize_and_count(
        slots.groupBy("rest").count().filter(col("count") >= min_variants)
    )
    parameters = (
        join_lookup(slots, frequent_contexts, context_count, ["rest"], weight="count")
        .groupBy(_TEMPLATE_ID)
        .agg(
            collect_list("place").alias("places"), bool_or("is_text").alias("has_text")
        )
    )

    def mask_parameter(token: Column, position: Column) -> Column:
        return when(array_contains("places", position), WILDCARD).otherwise(token)

    generalized_template = when(
        col("has_text"), concat("label", lit(f": {WILDCARD}"))
    ).otherwise(array_join(transform("words", mask_parameter), " "))
    return tokenized.join(parameters, _TEMPLATE_ID, "left").withColumn(
        "template", generalized_template
    )


def _word_slots(tokenized: DataFrame, min_words: int) -> DataFrame:
    """Return each token's position and context hash, the XOR of all the other token hashes."""
    token_hashes = transform("words", lambda token, position: xxhash64(position, token))
    combined_hash = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return (
        tokenized.filter(size("words") >= min_words)
        .withColumn("hashes", token_hashes)
        .withColumn("whole", combined_hash)
        .select(_TEMPLATE_ID, "whole", posexplode("hashes").alias("place", "hash"))
        .select(
            _TEMPLATE_ID, col("whole").bitwiseXOR(col("hash")).alias("rest"), "place"
        )
    )


def _free_text_slots(tokenized: DataFrame, min_words: int) -> DataFrame:
    """Return slots for long text after the first colon, using the preceding label as context."""
    text_word_count = size("words") - size(split("label", " "))
    return tokenized.filter(text_word_count >= min_words).select(
        _TEMPLATE_ID, xxhash64("label").alias("rest"), lit(True).alias("is_text")
    )
