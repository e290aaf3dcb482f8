"""Declared schemas and integrity rules of the ten tables.

Rules are data: the validators read them from here, so a new column or rule
is one line in this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(
        ("city_id", _L), ("city_name", _S), ("population", _I),
        ("avg_income", T.DecimalType(12, 2))),
    "plans": _schema(
        ("plan_id", _L), ("plan_name", _S), ("minutes", _I), ("sms", _I), ("mb", _I)),
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S),
        ("date_of_birth", _D), ("gender", _S), ("city_id", _L)),
    "contracts": _schema(
        ("contract_id", _L), ("phone_number", _S), ("start_date", _D), ("end_date", _D),
        ("contract_description", _S), ("customer_id", _L), ("plan_id", _L)),
    "calls": _schema(
        ("call_id", _L), ("contract_id", _L), ("phone_datetime", _TS),
        ("called_phone", _S), ("duration", _I)),
    "call_batch": _schema(
        ("batch_line", _L), ("contract_id", _L), ("phone_datetime", _TS),
        ("called_phone", _S), ("duration", _I), ("received_at", _TS)),
    "call_changes": _schema(
        ("call_id", _L), ("contract_id", _L), ("phone_datetime", _TS),
        ("called_phone", _S), ("duration", _I), ("changed_at", _TS)),
    "contract_changes": _schema(
        ("op", _S), ("contract_id", _L), ("phone_number", _S), ("start_date", _D),
        ("end_date", _D), ("contract_description", _S), ("customer_id", _L),
        ("plan_id", _L), ("changed_at", _TS)),
    "id_changes": _schema(
        ("table_name", _S), ("old_id", _L), ("new_id", _L), ("changed_at", _TS)),
    "delete_requests": _schema(
        ("table_name", _S), ("key", _L), ("requested_at", _TS)),
}

# The five tables the reports read, parents before children.
CORE_TABLES: tuple[str, ...] = ("cities", "plans", "customers", "contracts", "calls")
# The inputs that change the core tables.
CHANGE_TABLES: tuple[str, ...] = (
    "call_batch", "call_changes", "contract_changes", "id_changes", "delete_requests")
ALL_TABLES: tuple[str, ...] = CORE_TABLES + CHANGE_TABLES

# Primary key of each core table (its first column).
KEYS: dict[str, str] = {
    "cities": "city_id", "plans": "plan_id", "customers": "customer_id",
    "contracts": "contract_id", "calls": "call_id",
}

# Batches of new rows for each core table: a line number and all columns but the key.
BATCHES: dict[str, str] = {
    "cities": "city_batch", "plans": "plan_batch", "customers": "customer_batch",
    "contracts": "contract_batch", "calls": "call_batch",
}
for _table, _batch in BATCHES.items():
    SCHEMAS.setdefault(_batch, T.StructType([T.StructField("batch_line", T.LongType()), *SCHEMAS[_table].fields[1:]]))

# Foreign keys: (child table, child column, parent table).
LINKS: tuple[tuple[str, str, str], ...] = (
    ("customers", "city_id", "cities"),
    ("contracts", "customer_id", "customers"),
    ("contracts", "plan_id", "plans"),
    ("calls", "contract_id", "contracts"),
)

# Columns that may hold NULL; every other core column is required.
NULLABLE: frozenset[tuple[str, str]] = frozenset({("contracts", "contract_description")})

# Longest text allowed per column, in characters.
TEXT_LIMITS: dict[tuple[str, str], int] = {
    ("cities", "city_name"): 100,
    ("plans", "plan_name"): 100,
    ("customers", "first_name"): 50,
    ("customers", "last_name"): 50,
    ("contracts", "phone_number"): 20,
    ("contracts", "contract_description"): 255,
    ("calls", "called_phone"): 20,
}

# Numeric range rules: (table, column, operator, bound); the value must satisfy it.
RANGE_RULES: tuple[tuple[str, str, str, int], ...] = (
    ("cities", "population", ">", 0),
    ("cities", "avg_income", ">=", 0),
    ("plans", "minutes", ">=", 0),
    ("plans", "sms", ">=", 0),
    ("plans", "mb", ">=", 0),
    ("calls", "duration", ">", 0),
)

# Names that must be unique; True means compared ignoring case and accents.
UNIQUE_COLUMNS: tuple[tuple[str, str, bool], ...] = (
    ("cities", "city_name", True),
    ("plans", "plan_name", True),
    ("contracts", "phone_number", False),
)

# Allowed genders, compared without regard to case.
GENDERS: tuple[str, ...] = ("Male", "Female")

# Allowance columns of plans whose declared default is 0.
PLAN_DEFAULTS: dict[str, int] = {"minutes": 0, "sms": 0, "mb": 0}


def required_columns(table: str) -> list[str]:
    """Columns of a core table that must not be NULL."""
    return [f.name for f in SCHEMAS[table].fields if (table, f.name) not in NULLABLE]
