"""Table schemas and column rules of the lending data.

Every table is read with an explicit schema: nothing is inferred, so a file whose
columns or types drift fails at read time instead of producing silently different
results. Columns are declared nullable because the stored files are; the rules that
say which columns must hold values live in ``REQUIRED`` and are enforced by the
validation jobs in :mod:`lendwise.plans.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SQL = "decimal(19,4)"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.BinaryType(),
    T.TimestampType(),
)

LOAN_VALUE_COLUMNS = ["member_id", "item_id", "loan_start", "loan_due", "loan_end", "overdue_fee"]
PAYMENT_VALUE_COLUMNS = ["member_id", "payment_date", "payment_time", "amount_paid", "method"]

SCHEMAS: dict[str, T.StructType] = {
    "item_type": _struct(("type_id", L), ("item_type", S)),
    "member_address": _struct(
        ("address_id", L), ("address1", S), ("address2", S), ("state", S), ("postcode", S)
    ),
    "members": _struct(
        ("member_id", L),
        ("first_name", S),
        ("last_name", S),
        ("date_of_birth", D),
        ("user_name", S),
        ("password_hash", B),
        ("salt", S),
        ("email", S),
        ("telephone", S),
        ("address_id", L),
    ),
    "member_exit": _struct(
        ("member_id", L),
        ("first_name", S),
        ("last_name", S),
        ("date_of_birth", D),
        ("user_name", S),
        ("password_hash", B),
        ("email", S),
        ("telephone", S),
        ("address_id", L),
        ("end_date", D),
    ),
    "author": _struct(("author_id", L), ("author_first_name", S), ("author_last_name", S)),
    "catalogue_item": _struct(
        ("item_id", L),
        ("title", S),
        ("author_id", L),
        ("type_id", L),
        ("published_year", I),
        ("isbn", S),
        ("date_added", D),
        ("current_status", S),
        ("member_id", L),
    ),
    "lost_removed": _struct(
        ("item_id", L),
        ("title", S),
        ("author_id", L),
        ("type_id", L),
        ("isbn", S),
        ("date_identified", D),
    ),
    "loans": _struct(
        ("loan_id", L),
        ("member_id", L),
        ("item_id", L),
        ("loan_start", D),
        ("loan_due", D),
        ("loan_end", D),
        ("overdue_fee", MONEY),
    ),
    "loan_changes": _struct(
        ("seq", L),
        ("op", S),
        ("loan_id", L),
        ("member_id", L),
        ("item_id", L),
        ("loan_start", D),
        ("loan_due", D),
        ("loan_end", D),
        ("overdue_fee", MONEY),
        ("changed_at", TS),
        ("ingested_at", TS),
    ),
    "fine_account": _struct(
        ("fine_id", L),
        ("member_id", L),
        ("total_fine", MONEY),
        ("amount_paid", MONEY),
        ("outstanding_debt", MONEY),
    ),
    "payment": _struct(
        ("payment_id", L),
        ("member_id", L),
        ("payment_date", D),
        ("payment_time", S),
        ("amount_paid", MONEY),
        ("method", S),
    ),
    "payment_changes": _struct(
        ("seq", L),
        ("op", S),
        ("payment_id", L),
        ("member_id", L),
        ("payment_date", D),
        ("payment_time", S),
        ("amount_paid", MONEY),
        ("method", S),
        ("ingested_at", TS),
    ),
    "desk_requests": _struct(
        ("request_id", L),
        ("request_kind", S),
        ("member_id", L),
        ("item_id", L),
        ("first_name", S),
        ("last_name", S),
        ("date_of_birth", D),
        ("user_name", S),
        ("password", S),
        ("email", S),
        ("telephone", S),
        ("address1", S),
        ("address2", S),
        ("state", S),
        ("postcode", S),
        ("address_id", L),
        ("salt", S),
        ("requested_at", TS),
    ),
}

# The nine stored tables of the library, parents before children.
BASE_TABLES = [
    "member_address",
    "members",
    "member_exit",
    "item_type",
    "author",
    "catalogue_item",
    "loans",
    "fine_account",
    "payment",
]

# Every table a snapshot or catalog copy covers: the base tables plus the feeds.
ALL_TABLES = [
    "member_address",
    "members",
    "member_exit",
    "item_type",
    "author",
    "catalogue_item",
    "loans",
    "loan_changes",
    "fine_account",
    "payment",
    "payment_changes",
    "desk_requests",
]

# Catalog database that holds each table, grouped by subject.
SUBJECT_DATABASE = {
    "member_address": "members",
    "members": "members",
    "member_exit": "members",
    "desk_requests": "members",
    "item_type": "items",
    "author": "items",
    "catalogue_item": "items",
    "lost_removed": "items",
    "loans": "loans",
    "loan_changes": "loans",
    "fine_account": "transactions",
    "payment": "transactions",
    "payment_changes": "transactions",
}


def key_column(table: str) -> str:
    """The first column of a table: its primary key."""
    return SCHEMAS[table].fieldNames()[0]


def _all_but(table: str, *optional: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if c not in optional]


# Columns that must hold a value (NOT NULL in the library's data model).
REQUIRED: dict[str, list[str]] = {
    "member_address": _all_but("member_address"),
    "members": _all_but("members", "salt", "email", "telephone"),
    "member_exit": _all_but("member_exit", "email", "telephone"),
    "item_type": _all_but("item_type"),
    "author": _all_but("author"),
    "catalogue_item": _all_but("catalogue_item", "isbn", "member_id"),
    "loans": _all_but("loans", "loan_end"),
    "fine_account": _all_but("fine_account"),
    "payment": _all_but("payment", "payment_time"),
}

# Declared text widths, in characters, measured after removing trailing blanks.
# They apply to a column of that name wherever it occurs in the base tables.
TEXT_WIDTHS: dict[str, int] = {
    "address1": 100,
    "address2": 100,
    "email": 100,
    "title": 100,
    "state": 50,
    "first_name": 50,
    "last_name": 50,
    "author_first_name": 50,
    "author_last_name": 50,
    "user_name": 50,
    "postcode": 7,
    "telephone": 20,
    "item_type": 20,
    "isbn": 20,
    "current_status": 20,
    "salt": 36,
    "method": 4,
}

# The shape an email must have: some text, '@', some text, later a '.', some text.
EMAIL_LIKE_PATTERN = "%_@_%._%"

# Item type names the library allows, compared lower-cased without trailing blanks.
ALLOWED_ITEM_TYPES = ["Book", "Journal", "DVD", "Other Media"]

# Child-to-parent references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("members", "address_id", "member_address", "address_id"),
    ("member_exit", "address_id", "member_address", "address_id"),
    ("catalogue_item", "author_id", "author", "author_id"),
    ("catalogue_item", "type_id", "item_type", "type_id"),
    ("catalogue_item", "member_id", "members", "member_id"),
    ("loans", "member_id", "members", "member_id"),
    ("loans", "item_id", "catalogue_item", "item_id"),
    ("fine_account", "member_id", "members", "member_id"),
    ("payment", "member_id", "members", "member_id"),
]

# Text columns that must be unique, compared lower-cased without trailing blanks.
UNIQUE_TEXT = [("members", "user_name"), ("members", "email"), ("member_exit", "email")]


def text_columns(table: str) -> list[str]:
    """Columns of ``table`` that carry a declared width."""
    return [c for c in SCHEMAS[table].fieldNames() if c in TEXT_WIDTHS]
