"""The account data model: four account tables plus rejected logins, case labels and country facts.

Identifiers are ``bigint``; timestamps are UTC wall-clock values held as
``timestamp_ntz``; money is ``decimal(10,2)``.  ``required`` lists the columns
declared NOT NULL (primary keys included); ``foreign_keys`` maps a child column
to its parent ``(table, column)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)
DOUBLE = T.DoubleType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: str | None
    required: tuple[str, ...]
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


USERS = TableSpec(
    "users",
    (
        ("user_id", LONG), ("full_name", STR), ("email", STR), ("date_of_birth", DATE),
        ("country", STR), ("account_status", STR), ("kyc_status", STR), ("user_tier", INT),
        ("created_at", TS), ("first_activity_at", TS), ("suspension_reason", STR),
    ),
    primary_key="user_id",
    required=("user_id", "full_name", "email", "date_of_birth", "country", "account_status",
              "kyc_status", "user_tier", "created_at"),
)

LOGINS = TableSpec(
    "logins",
    (
        ("login_id", LONG), ("user_id", LONG), ("login_datetime", TS), ("ip_address", STR),
        ("isp", STR), ("iso2", STR), ("state", STR), ("useragent", STR), ("screen_size", STR),
        ("device_id", STR), ("device_type", STR),
    ),
    primary_key="login_id",
    required=("login_id", "user_id", "login_datetime", "ip_address", "device_id"),
    foreign_keys={"user_id": ("users", "user_id")},
)

PAYMENT_METHODS = TableSpec(
    "payment_methods",
    (
        ("pm_id", LONG), ("user_id", LONG), ("payment_method", STR), ("payment_provider", STR),
        ("card_number_masked", STR), ("card_bin", STR), ("destination_identifier", STR),
        ("verified", BOOL), ("registered_at", TS), ("first_used_at", TS), ("last_used_at", TS),
    ),
    primary_key="pm_id",
    required=("pm_id", "user_id", "payment_method", "registered_at"),
    foreign_keys={"user_id": ("users", "user_id")},
)

DEPOSITS = TableSpec(
    "deposits",
    (
        ("deposit_id", LONG), ("user_id", LONG), ("amount", MONEY), ("currency", STR),
        ("amount_gbp", MONEY), ("payment_method", STR), ("payment_provider", STR),
        ("card_number_masked", STR), ("card_bin", STR), ("pm_id", LONG), ("pm_verification", BOOL),
        ("status", STR), ("result_description", STR), ("dep_datetime", TS), ("ip_address", STR),
    ),
    primary_key="deposit_id",
    required=("deposit_id", "user_id", "amount", "currency", "amount_gbp", "payment_method",
              "status", "dep_datetime"),
    foreign_keys={"user_id": ("users", "user_id"), "pm_id": ("payment_methods", "pm_id")},
    # Some feeds still call the deposit time ``created_at``.
    aliases={"created_at": "dep_datetime"},
)

CASE_REVIEWS = TableSpec(
    "case_reviews",
    (
        ("case_id", LONG), ("user_id", LONG), ("login_id", LONG), ("opened_at", TS),
        ("closed_at", TS), ("source", STR), ("outcome", STR), ("loss_gbp", MONEY), ("notes", STR),
    ),
    primary_key="case_id",
    required=("case_id", "user_id", "opened_at", "source"),
)

LOGIN_FAILURES = TableSpec(
    "login_failures",
    (
        ("attempt_id", LONG), ("user_id", LONG), ("attempted_at", TS), ("ip_address", STR),
        ("device_id", STR), ("failure_reason", STR),
    ),
    primary_key="attempt_id",
    required=("attempt_id", "attempted_at", "failure_reason"),
)

COUNTRY_GEO = TableSpec(
    "country_geo",
    (
        ("iso2", STR), ("country_name", STR), ("latitude", DOUBLE), ("longitude", DOUBLE),
        ("currency", STR),
    ),
    primary_key="iso2",
    required=("iso2", "country_name", "latitude", "longitude", "currency"),
)

TABLES: dict[str, TableSpec] = {
    t.name: t for t in (USERS, LOGINS, PAYMENT_METHODS, DEPOSITS, CASE_REVIEWS, LOGIN_FAILURES, COUNTRY_GEO)
}

# The four account tables, in foreign-key order.
ACCOUNT_TABLES = ("users", "logins", "payment_methods", "deposits")
