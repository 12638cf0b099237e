"""Text cleaning and validation functions.

Trimming removes only leading and trailing U+0020 spaces. Tabs, line breaks and no-break spaces
are treated as data, so they are preserved for review.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders, matched after trimming and lowercasing.
PLACEHOLDERS = ("nan", "null", "n/a", "na", "none", "-", "")

_DIGEST_LENGTH = 64
# Unicode control, format and separator characters, excluding the ASCII space.
_INVISIBLE_CHAR_PATTERN = r"[\p{Cc}\p{Cf}\p{Z}&&[^ ]]"


def normalized(text: Column) -> Column:
    """Trim the text and lowercase it using full Unicode case mapping."""
    return F.lower(F.trim(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def is_padded(text: Column) -> Column:
    """Check whether the text has leading or trailing spaces."""
    return text != F.trim(text)


def is_placeholder(text: Column, tokens: Sequence[str] = PLACEHOLDERS) -> Column:
    """Check whether the entire text is a missing-value placeholder. Nulls do not match."""
    return normalized(text).isin(*tokens)


def hidden_characters(text: Column) -> Column:
    """Return the distinct invisible and whitespace characters, excluding the ASCII space."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(_INVISIBLE_CHAR_PATTERN), 0)
    )


def shape(text: Column) -> Column:
    """Return a format mask, replacing runs of ASCII digits with ``9`` and letters with ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")


def text_dedup_key(text: Column) -> Column:
    """Return an exact-match deduplication key of at most 64 bytes.

    Long texts are replaced by their SHA-256, so counting distinct documents shuffles digests
    instead of documents. Shorter texts are used as is and cannot collide with a digest.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
