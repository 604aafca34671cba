"""Password hashing and row digests, as built-in expressions.

Passwords are stored as SHA-512 of the UTF-16LE bytes of the password followed by
the upper-cased salt (one round, for compatibility with existing member records;
it is weak password storage).

Row digests make an order-independent checksum of a table: every row hashes to two
independent 64-bit values over (null flag, value) pairs per column, so a value
moved into a null neighbour changes the digest, and the checksum is the count plus
the exact decimal sums of both hashes, so a repeated or dropped row changes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def password_hash(password: str | Column, salt: str | Column) -> Column:
    password = F.col(password) if isinstance(password, str) else password
    salt = F.col(salt) if isinstance(salt, str) else salt
    data = F.encode(F.concat(password, F.upper(salt)), "UTF-16LE")
    return F.unhex(F.sha2(data, 512))


def new_salt() -> Column:
    """A fresh random upper-case GUID. Materialise it before two outputs read it."""
    return F.upper(F.expr("uuid()"))


def _tagged_columns(df: DataFrame) -> list[Column]:
    return [F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    cells = _tagged_columns(df)
    first = F.xxhash64(F.lit("lendwise-row"), *cells)
    # The second hash reverses the column order and uses a different lead value,
    # so it is independent of the first for all practical purposes.
    second = F.xxhash64(F.lit("lendwise-row-2"), *reversed(cells))
    return first, second


def table_checksum(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``checksum`` of the multiset of rows of ``df``."""
    first, second = row_hashes(df)
    wide = "decimal(38,0)"
    return df.select(first.cast(wide).alias("_h1"), second.cast(wide).alias("_h2")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.concat_ws(
            ":",
            F.coalesce(F.sum("_h1"), F.lit(0)).cast("string"),
            F.coalesce(F.sum("_h2"), F.lit(0)).cast("string"),
        ).alias("checksum"),
    )
