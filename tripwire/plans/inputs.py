"""Input preparation shared by the jobs: typed reads plus replay handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators.dedupe import current_deposits
from tripwire.sources.tables import read_table


def logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The login feed as stored; replays are removed by the operator that orders it."""
    return read_table(spark, base_dir, "logins")


def deposits(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per deposit: its current state.  Naming the ``columns`` a job
    needs keeps the others out of the shuffle that resolves the replays."""
    rows = read_table(spark, base_dir, "deposits")
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["deposit_id", "status", *columns]))
    return current_deposits(rows)


def payment_methods(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_methods")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "users")


def case_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_reviews")


def login_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected login attempts, each once: copies of an attempt are identical."""
    return read_table(spark, base_dir, "login_failures").dropDuplicates(["attempt_id"])


def country_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "country_geo")


def deposits_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every deposit row as received, status reports and replays included."""
    return read_table(spark, base_dir, "deposits")
