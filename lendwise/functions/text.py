"""Text comparison rules, as built-in column expressions.

Names, user names, emails and statuses compare case-insensitively and ignore
trailing blanks (leading blanks and accents still count). Title search is a prefix
pattern in which only ``%`` and ``_`` are wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.schema import EMAIL_LIKE_PATTERN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: str | Column) -> Column:
    """The comparison form of a text value: lower-cased, trailing blanks removed."""
    return F.lower(F.rtrim(col(c)))


def folded_literal(value: str | None) -> Column:
    if value is None:
        return F.lit(None).cast("string")
    return F.lit(value.rstrip(" ").lower())


def prefix_like_pattern(prefix: str) -> str:
    """A LIKE pattern matching values that start with ``prefix``.

    ``%`` and ``_`` in the prefix stay wildcards; every other character, a
    backslash included, is literal, so the escape character is doubled.
    """
    return prefix.replace("\\", "\\\\") + "%"


def starts_with_pattern(c: str | Column, prefix: str | None) -> Column:
    """Case-insensitive prefix match; a null prefix matches nothing."""
    if prefix is None:
        return F.lit(False)
    return col(c).ilike(prefix_like_pattern(prefix))


def email_shape_ok(c: str | Column) -> Column:
    """True when the email is null or has the shape x@y.z."""
    return col(c).isNull() | col(c).like(EMAIL_LIKE_PATTERN)


def too_long(c: str | Column, width: int) -> Column:
    """True when the value, trailing blanks removed, has more than ``width`` characters."""
    return col(c).isNotNull() & (F.length(F.rtrim(col(c))) > F.lit(width))


def id_text(c: str | Column) -> Column:
    """An id as decimal text."""
    return col(c).cast("string")
