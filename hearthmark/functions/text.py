"""Unicode-aware text helpers. Spark's built-in ``trim`` and ``initcap`` only recognise the ASCII space."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_number,
    left,
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    translate,
    upper,
    when,
)

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"
# The characters matched by WHITESPACE: whitespace control characters and all Unicode separators.
_WHITESPACE_CHARS = "\t\n\v\f\r\x85" + "".join(
    char
    for char in map(chr, range(0x3001))
    if unicodedata.category(char).startswith("Z")
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def place_key(name: Column | str) -> Column:
    """Normalise a place name for comparison by trimming and lowercasing it."""
    return lower(strip(name))


def display_name(name: Column | str) -> Column:
    """Uppercase every letter that is not preceded by a letter or combining mark."""

    def capitalize(word: Column) -> Column:
        capitalized = concat(upper(left(word, lit(1))), substr(word, lit(2)))
        return when(word.rlike(r"\A\p{L}"), capitalized).otherwise(word)

    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}]++|[^\p{L}\p{M}]++"), 0)
    return array_join(transform(words, capitalize), "")


def money_text(amount: Column | str) -> Column:
    """Format an amount as whole lira, rounded half to even, with dot separators: ``1.234.567 TL``."""
    return concat(translate(format_number(amount, 0), ",", "."), lit(" TL"))
