"""Typed readers.

``conform`` casts a raw DataFrame to a declared table: it fails when a required
column is missing, fills a missing optional column with NULL, and drops columns
the table does not declare.  Casts run under the session's ANSI rules, so a value
that does not fit its declared type fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.sources.schema import TABLES, TableSpec


class MissingColumnError(ValueError):
    pass


def conform(raw: DataFrame, table: str | TableSpec) -> DataFrame:
    spec = TABLES[table] if isinstance(table, str) else table
    present = {c.lower(): c for c in raw.columns}
    for alias, target in spec.aliases.items():
        if target not in present and alias in present:
            present[target] = present[alias]
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(f"`{present[name]}`").cast(dtype).alias(name))
        elif name in spec.required:
            raise MissingColumnError(f"{spec.name}: required column {name!r} is missing")
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as the declared table ``name``."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
