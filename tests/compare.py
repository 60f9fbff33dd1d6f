"""Result comparison between a Spark DataFrame and DuckDB reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLE_NAMES = ("users", "logins", "payment_methods", "deposits", "case_reviews", "login_failures", "country_geo")


def duck_views(base_dir: str, names=TABLE_NAMES):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{base_dir}/{n}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        return v
    if isinstance(v, (datetime, date)):
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        elif isinstance(v, Decimal):
            out.append((1, f"{v:.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) and math.isnan(fb):
            return True
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df, con, sql, rel=1e-9, allow_empty=False):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if not allow_empty:
        assert expected, "reference result is empty; the comparison would prove nothing"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs reference {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_same(a, b, rel) for a, b in zip(g, e)), f"rows differ:\n spark     {g}\n reference {e}"
    return len(got)
