"""Ingestion of the raw account tables into typed, keyed tables.

Each input row is checked against the declared model, in this order:

1. every required column is non-null (``missing:<column>``);
2. a child row's ``user_id`` has a ``users`` row (``orphan:user_id``);
3. a deposit's non-null ``pm_id`` has a ``payment_methods`` row (``orphan:pm_id``).

Rows that break a rule go to a quarantine table with the first rule they broke.
The others are loaded once per primary key: a login's copies collapse to one
row, and a deposit keeps its current state (its non-pending row if any, else its
pending row).  Every output goes to a fresh attempt folder recorded in an
append-only commit log, and readers take the latest committed attempt, so a
rerun, or a restart after a stop, yields the same tables without deleting
anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import current_deposits
from tripwire.session import new_work_dir, stored
from tripwire.sources.schema import ACCOUNT_TABLES, TABLES
from tripwire.sources.sinks import read_latest, write_attempt
from tripwire.sources.tables import read_table

REPORT_COLUMNS = ["table_name", "rows_read", "rows_quarantined", "rows_loaded"]


def _flag_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Set ``flag`` on rows whose ``fk`` has no parent.  The missing keys are found among
    the distinct ones and stored, so the rows of a busy key are joined with a table that
    is small unless the delivery is broken."""
    missing = child.select(fk).where(F.col(fk).isNotNull()).distinct().join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return child.join(stored(missing, "orphans").withColumn(flag, F.lit(True)), fk, "left")


def checked_rows(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """The table's rows with ``rule``: the first rule the row breaks, or NULL."""
    spec = TABLES[name]
    df = tables[name]
    rules: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in spec.required]
    for fk, (parent, pk) in spec.foreign_keys.items():
        flag = f"_no_{fk}"
        df = _flag_orphans(df, fk, tables[parent], pk, flag)
        rules.append(F.when(F.col(flag), F.lit(f"orphan:{fk}")))
    return df.withColumn("rule", F.coalesce(*rules)).select(*spec.column_names, "rule")


def keep_one_per_key(df: DataFrame, name: str) -> DataFrame:
    if name == "deposits":
        return current_deposits(df)
    return df.dropDuplicates([TABLES[name].primary_key])


def ingest_account_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Load the four tables, their quarantined rows and the counts under
    ``out_dir`` and return the counts.  Read the outputs with :func:`ingested`."""
    tables = {n: read_table(spark, base_dir, n) for n in ACCOUNT_TABLES}
    reports = []
    for name in ACCOUNT_TABLES:
        rows = spark.read.parquet(write_attempt(checked_rows(tables, name), out_dir, f"staging/{name}"))
        good = keep_one_per_key(rows.where(F.col("rule").isNull()).drop("rule"), name)
        loaded = spark.read.parquet(write_attempt(good, out_dir, f"tables/{name}"))
        quarantined = spark.read.parquet(
            write_attempt(rows.where(F.col("rule").isNotNull()), out_dir, f"quarantine/{name}")
        )
        counts = (
            rows.select(F.lit("read").alias("part"))
            .unionByName(quarantined.select(F.lit("quarantined").alias("part")))
            .unionByName(loaded.select(F.lit("loaded").alias("part")))
        )
        reports.append(
            counts.agg(
                F.count_if(F.col("part") == "read").alias("rows_read"),
                F.count_if(F.col("part") == "quarantined").alias("rows_quarantined"),
                F.count_if(F.col("part") == "loaded").alias("rows_loaded"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_quarantined", "rows_loaded")
        )
    report = reduce(DataFrame.unionByName, reports).coalesce(1)
    return spark.read.parquet(write_attempt(report, out_dir, "report")).select(*REPORT_COLUMNS)


def ingested(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """The latest committed output ``part`` of an ingestion folder: ``tables/<name>``,
    ``quarantine/<name>`` or ``report``."""
    return read_latest(spark, out_dir, part)


def account_data_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest into ``out_dir`` (default: a fresh folder under the session's
    checkpoint folder) and return the per-table counts."""
    return ingest_account_tables(spark, base_dir, out_dir or new_work_dir(spark, "ingest"))
