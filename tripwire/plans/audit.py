"""Integrity audits for the four account tables.

Parquet stores do not enforce the declared keys, so these jobs measure how far
the data departs from them.  Each report has one row per declared constraint,
present even when nothing is violated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.sources.schema import ACCOUNT_TABLES, TABLES
from tripwire.sources.tables import read_table

REPORT_COLUMNS = ["table_name", "column_name", "violations"]


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in ACCOUNT_TABLES}


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """One row: the number of distinct non-null key values held by two or more rows."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    return repeated.agg(F.count("*").alias("violations"))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child rows whose non-null ``fk`` matches no ``parent.pk``.

    Child rows are first counted per key value (combined before the shuffle), so
    a key held by a large share of the rows costs one row in the join.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_k")).count()
    parents = parent.select(F.col(pk).alias("_k"))
    missing = per_key.join(parents, "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL (one pass over the table)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "violations")
    return stacked.select(F.lit(table).alias("table_name"), "column_name", "violations")


def audit_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table, the number of primary-key values that occur in more than one row."""
    t = _tables(spark, base_dir)
    parts = [
        _labelled(duplicate_keys(t[n], TABLES[n].primary_key), n, TABLES[n].primary_key)
        for n in ACCOUNT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def audit_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared reference, the child rows whose parent does not exist."""
    t = _tables(spark, base_dir)
    parts = []
    for child in ACCOUNT_TABLES:
        for fk, (parent, pk) in TABLES[child].foreign_keys.items():
            parts.append(_labelled(orphan_rows(t[child], fk, t[parent], pk), child, fk))
    return reduce(DataFrame.unionByName, parts)


def audit_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts in every required column and primary key of the account tables."""
    t = _tables(spark, base_dir)
    parts = [null_counts(t[n], n, list(TABLES[n].required)) for n in ACCOUNT_TABLES]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)
