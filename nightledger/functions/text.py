"""String column functions."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Return true if the text contains the literal substring, ignoring case."""
    return lower(text).contains(substring.lower())
