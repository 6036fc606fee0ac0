"""Column functions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    regexp_count,
    regexp_like,
    struct,
    transform,
    xxhash64,
)

# Words are separated by ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WORD_WITH_TRAILING_SPACE = WORD + r"[\x20\x09-\x0D]*"


def document_key() -> Column:
    """Return a sortable key that identifies documents, even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def has_words(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return regexp_like(text, lit(WORD))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all bigint values."""
    return call_function("div", dividend, lit(divisor))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]
