"""Declared shape of the twelve tables of the matching service.

Everything the validation, ingest and relational jobs need to know about the
tables lives here: column types, primary keys, references, NOT NULL columns
and maximum string lengths.  The list order is the load order: every parent
comes before the tables that refer to it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Parents first: this is the order in which tables are loaded.
TABLE_NAMES: tuple[str, ...] = (
    "city",
    "beneficiary",
    "request",
    "skill",
    "interest",
    "volunteer",
    "volunteer_application",
    "request_skill",
    "skill_assignment",
    "volunteer_range",
    "interest_assignment",
    "request_location",
)

SCHEMAS: dict[str, T.StructType] = {
    "city": _struct(("id", _L), ("name", _S), ("geolocation", _S)),
    "beneficiary": _struct(("id", _L), ("name", _S), ("address", _S), ("city_id", _L)),
    "request": _struct(
        ("id", _L),
        ("title", _S),
        ("beneficiary_id", _L),
        ("number_of_volunteers", _I),
        ("priority_value", _I),
        ("start_date", _TS),
        ("end_date", _TS),
        ("register_by_date", _TS),
    ),
    "skill": _struct(("name", _S), ("description", _S)),
    "interest": _struct(("name", _S)),
    "volunteer": _struct(
        ("id", _S),
        ("birthdate", _D),
        ("city_id", _L),
        ("name", _S),
        ("email", _S),
        ("address", _S),
        ("travel_readiness", _I),
    ),
    "volunteer_application": _struct(
        ("id", _L), ("request_id", _L), ("volunteer_id", _S), ("modified", _TS), ("is_valid", _B)
    ),
    "request_skill": _struct(("request_id", _L), ("skill_name", _S), ("min_need", _I), ("value", _I)),
    "skill_assignment": _struct(("volunteer_id", _S), ("skill_name", _S)),
    "volunteer_range": _struct(("volunteer_id", _S), ("city_id", _L)),
    "interest_assignment": _struct(("interest_name", _S), ("volunteer_id", _S)),
    "request_location": _struct(("request_id", _L), ("city_id", _L)),
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "city": ("id",),
    "beneficiary": ("id",),
    "request": ("id",),
    "skill": ("name",),
    "interest": ("name",),
    "volunteer": ("id",),
    "volunteer_application": ("id",),
    "request_skill": ("request_id", "skill_name"),
    "skill_assignment": ("volunteer_id", "skill_name"),
    "volunteer_range": ("volunteer_id", "city_id"),
    "interest_assignment": ("interest_name", "volunteer_id"),
    "request_location": ("request_id", "city_id"),
}

# (child table, child column, parent table, parent column): the fifteen references.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("beneficiary", "city_id", "city", "id"),
    ("request", "beneficiary_id", "beneficiary", "id"),
    ("volunteer", "city_id", "city", "id"),
    ("volunteer_application", "request_id", "request", "id"),
    ("volunteer_application", "volunteer_id", "volunteer", "id"),
    ("request_skill", "request_id", "request", "id"),
    ("request_skill", "skill_name", "skill", "name"),
    ("skill_assignment", "volunteer_id", "volunteer", "id"),
    ("skill_assignment", "skill_name", "skill", "name"),
    ("volunteer_range", "volunteer_id", "volunteer", "id"),
    ("volunteer_range", "city_id", "city", "id"),
    ("interest_assignment", "interest_name", "interest", "name"),
    ("interest_assignment", "volunteer_id", "volunteer", "id"),
    ("request_location", "request_id", "request", "id"),
    ("request_location", "city_id", "city", "id"),
)

# Columns declared NOT NULL besides the primary key columns.
EXTRA_NOT_NULL: dict[str, tuple[str, ...]] = {
    "city": ("name",),
    "beneficiary": ("name",),
    "volunteer": ("name",),
}

# Personal codes are varchar(15); unlimited text columns; every other string is varchar(255).
VOLUNTEER_ID_LENGTH = 15
DEFAULT_STRING_LENGTH = 255
UNLIMITED_TEXT = {("request", "title"), ("skill", "description")}


def not_null_columns(table: str) -> tuple[str, ...]:
    """Columns of ``table`` that must never be null, key columns first."""
    cols = list(PRIMARY_KEYS[table])
    cols += [c for c in EXTRA_NOT_NULL.get(table, ()) if c not in cols]
    return tuple(cols)


def max_lengths(table: str) -> dict[str, int]:
    """Maximum length in characters of each bounded string column of ``table``."""
    out = {}
    for field in SCHEMAS[table].fields:
        if not isinstance(field.dataType, T.StringType) or (table, field.name) in UNLIMITED_TEXT:
            continue
        is_code = field.name == "volunteer_id" or (table == "volunteer" and field.name == "id")
        out[field.name] = VOLUNTEER_ID_LENGTH if is_code else DEFAULT_STRING_LENGTH
    return out


def ddl(table: str) -> str:
    """The table's column list in Spark DDL form."""
    return SCHEMAS[table].simpleString()[len("struct<") : -1].replace(":", " ")
