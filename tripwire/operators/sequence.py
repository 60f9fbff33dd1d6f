"""Previous-row lookup that survives very busy keys.

``F.lag`` over ``Window.partitionBy(user)`` sends all of one user's rows to one
task.  A shared kiosk account can hold a tenth of all logins, so that task would
hold a tenth of the data.  ``with_previous`` instead partitions by
``(key, time bucket)``: inside a bucket the previous row comes from an ordinary
lag; for the first row of a bucket it comes from the last row of the key's
latest earlier bucket, taken from a small per-bucket summary.  The summary has
one row per (key, bucket) and is built with a partially combined aggregate, so
a hot key costs one row per bucket there.  The result equals a lag over the
whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.time import epoch_micros

# Default time-bucket width for splitting a key's rows: one hour.  A key that
# holds a large share of all rows spreads over its hours; an ordinary key costs
# one summary row per hour in which it has rows.
BUCKET_MICROS = 3_600_000_000


def time_bucket(ts: str, bucket_micros: int = BUCKET_MICROS) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(bucket_micros)).cast("bigint")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    carry: Sequence[str],
    time_col: str | None = None,
    bucket_micros: int = BUCKET_MICROS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each column of ``order_by`` and ``carry``: the value
    of the row just before this one among rows of the same ``key`` ordered by
    ``order_by`` (ascending, never null).  The first row of a key gets NULLs.

    ``time_col`` (default: the first ``order_by`` column) is bucketed into
    ``bucket_micros`` slices; it must be non-decreasing in ``order_by`` order.
    """
    time_col = time_col or order_by[0]
    fields = list(dict.fromkeys([*order_by, *carry]))
    record = F.struct(*[F.col(c) for c in fields])
    bucketed = df.withColumn("_bucket", time_bucket(time_col, bucket_micros))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order_by)
    with_lag = bucketed.withColumn("_prev_in_bucket", F.lag(record).over(in_bucket))
    # The last row of each (key, bucket); ``max`` on a struct compares fields in
    # order, and the ordering columns come first.  Built from the windowed rows,
    # which are already clustered by (key, bucket), so it adds no shuffle of the
    # full rows: both branches read one exchange.
    last = with_lag.groupBy(key, "_bucket").agg(F.max(record).alias("_last"))
    carry_in = last.select(
        key,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry_in"),
    )
    joined = with_lag.join(carry_in, [key, "_bucket"], "inner")
    prev = F.coalesce(F.col("_prev_in_bucket"), F.col("_carry_in"))
    return joined.select(*[F.col(c) for c in df.columns], *[prev[f].alias(prefix + f) for f in fields])


LOGIN_ORDER = ("login_datetime", "login_id")


def login_sequence(logins: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each distinct login with the previous login of the same user.

    Logins are ordered by ``login_datetime`` then ``login_id``.  Copies of one
    login sit next to each other in that order and are identical, so a row whose
    previous row has the same ``login_id`` is a copy and is dropped; the survivor's
    previous row is the true previous login.  Adds ``prev_login_datetime``,
    ``prev_login_id`` and ``prev_<c>`` for each carried column.
    """
    seq = with_previous(logins, "user_id", LOGIN_ORDER, carry)
    return seq.where(F.col("prev_login_id").isNull() | (F.col("prev_login_id") != F.col("login_id")))


def fill_forward(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    out: str,
    time_col: str | None = None,
    bucket_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row among rows
    of the same ``key`` in ``order_by`` order.  Busy keys are split by time
    bucket exactly as in :func:`with_previous`."""
    time_col = time_col or order_by[0]
    order = F.struct(*[F.col(c) for c in order_by])
    bucketed = df.withColumn("_bucket", time_bucket(time_col, bucket_micros))
    running = Window.partitionBy(key, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = bucketed.withColumn("_ff_in", F.last(F.col(value), ignorenulls=True).over(running))
    # One row per (key, bucket): the bucket's last non-null value, NULL if none.
    last = filled.groupBy(key, "_bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias("_last")
    )
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = last.select(key, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    joined = filled.join(summary, [key, "_bucket"], "inner")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("_ff_in", "_carry").alias(out))
