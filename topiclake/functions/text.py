"""Tokenizers and text measures as built-in Spark column expressions.

All of them stay inside the JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of the word counter: any run of characters other than ASCII
# letters, digits and underscore. Written as a class, each character costs one
# table lookup; as ranges, finding the runs takes eight times as long.
NON_WORD = r"\W+"
# A Unicode word: letters, marks, numbers and underscore, by general category.
UNICODE_WORD = r"[\p{L}\p{M}\p{N}_]+"



def _empty() -> Column:
    return F.array().cast("array<string>")


def default_tokens(text: Column) -> Column:
    """Tokens of the word counter.

    Lowercase by Unicode default full case mapping without a locale, split on
    runs of non-word characters. Empty text gives one empty token, text with
    no word character gives none, and otherwise a leading empty token (text
    starting with a separator) is kept while other empty tokens are dropped.
    Null text gives no tokens.

    The expression has no conditional branches, so Spark evaluates the split
    once per row even though its result is used twice.
    """
    low = F.lower(text)
    words = F.array_remove(F.split(low, NON_WORD, -1), "")
    starts_with_separator = F.regexp_like(F.substring(low, 1, 1), F.lit(NON_WORD)).cast("int")
    leading = F.greatest((low == "").cast("int"), F.least(F.size(words), F.lit(1)) * starts_with_separator)
    return F.coalesce(F.concat(F.array_repeat(F.lit(""), leading), words), _empty())


def space_tokens(text: Column) -> Column:
    """Tokens split at every U+0020 space, case and punctuation kept.

    Trailing empty tokens are dropped; empty text gives one empty token and
    text of spaces only gives none. Tabs and newlines stay inside tokens.
    """
    trimmed = F.rtrim(text)  # Spark trims only U+0020 here
    return (F.when(text.isNull(), _empty())
            .when(text == "", F.array(F.lit("")))
            .when(trimmed == "", _empty())
            .otherwise(F.split(trimmed, " ", -1)))


def unicode_tokens(text: Column) -> Column:
    """Maximal runs of letters, marks, numbers and underscore, case and form kept."""
    return F.when(text.isNull(), _empty()).otherwise(
        F.regexp_extract_all(text, F.lit(UNICODE_WORD), 0))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts two."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
