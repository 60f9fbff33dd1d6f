"""Replay handling for the event feeds.

* A login may arrive several times as identical copies under one ``login_id``.
* A deposit may first report ``pending`` and later its final status under the
  same ``deposit_id``; exact copies also occur.  Its current state is its
  non-pending row if it has one (the greatest status text if several differ),
  otherwise its pending row.

Both are keyed aggregations: Spark combines partial results before the shuffle,
and the shuffle key is a near-unique id, so no task receives a hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PENDING = "pending"


def deposit_rank(status: str | Column = "status") -> Column:
    """Orders the rows of one deposit: final statuses above pending, then by text."""
    s = F.col(status) if isinstance(status, str) else status
    return F.struct((s != F.lit(PENDING)).alias("is_final"), s.alias("status"))


def current_deposits(deposits: DataFrame) -> DataFrame:
    """One row per ``deposit_id``: the deposit's current state."""
    cols = deposits.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), deposit_rank())
    return deposits.groupBy("deposit_id").agg(best.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def distinct_logins(logins: DataFrame) -> DataFrame:
    """One row per ``login_id``; copies of a login are identical, so any one will do."""
    return logins.dropDuplicates(["login_id"])


def current_deposits_of(deposit_rows: DataFrame, users: DataFrame) -> DataFrame:
    """The current state of every deposit that has a row for one of ``users``.

    A job that needs the deposits of a few users resolves only their deposits:
    the ids come from rows of those users, and every row of those ids (whatever
    user it names) takes part, so each deposit gets exactly the state
    :func:`current_deposits` would give it.  The two semi joins read a small
    key set, which adaptive execution broadcasts when it is small enough.
    """
    keys = users.select("user_id").distinct()
    ids = deposit_rows.join(keys, "user_id", "left_semi").select("deposit_id").distinct()
    return current_deposits(deposit_rows.join(ids, "deposit_id", "left_semi"))
