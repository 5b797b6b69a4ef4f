"""Expressions for comparing, concatenating and splitting manually entered text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    lower,
    rtrim,
    split,
    substring_index,
    transform,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim trailing spaces. Leading spaces are preserved."""
    return lower(rtrim(text))


def matches(text: Column | str, *values: str) -> Column:
    """Check whether text is in ``values``, ignoring case and trailing spaces. Nulls propagate."""
    return normalize_text(text).isin([value.rstrip(" ").lower() for value in values])


def joined(separator: str, first: Column | str, *rest: Column | str) -> Column:
    """Concatenate with ``separator``. Unlike ``concat_ws``, return null if any part is null."""
    return concat(
        first, *(column for part in rest for column in (lit(separator), part))
    )


def first_token(text: Column | str, delimiter: str) -> Column:
    """Return the untrimmed text before the first delimiter, or the full text if there is none."""
    return substring_index(text, delimiter, 1)


def tokens(text: Column | str, delimiters: Sequence[str]) -> Column:
    """Split the text on any of the delimiters, trim spaces and drop empty tokens."""
    raw_tokens = split(text, "|".join(re.escape(delimiter) for delimiter in delimiters))
    return array_remove(transform(raw_tokens, lambda token: trim(token)), "")
