"""Time-range joins: match each event to the rows of the same key that fall in a
window starting at the event.

Spark plans a join on ``key`` plus a range condition as an equi-join on ``key``
with a residual filter, so a key with many events and many rows costs
events x rows comparisons inside one task.  Here both sides are cut into time
buckets as wide as the window: a window ``[t, t + width]`` touches the bucket of
``t`` and the next one, so each event is copied at most twice and the join runs
on ``(key, bucket)``.  Busy keys spread over their buckets, and each matching
pair is produced exactly once because every row lies in exactly one bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import epoch_micros, micros


def range_join(
    events: DataFrame,
    rows: DataFrame,
    key: str | list[str],
    start: str,
    width: timedelta,
    ts: str,
    lower_inclusive: bool = True,
    before: bool = False,
    upper_inclusive: bool = True,
) -> DataFrame:
    """Inner join of ``events`` with ``rows`` on ``key`` where ``rows.ts`` lies in
    ``[events.start, events.start + width]``, or in ``[start - width, start]`` when
    ``before`` is true.  ``lower_inclusive`` and ``upper_inclusive`` open either
    end.  ``key`` may be a list of columns.  Column names other than the keys
    must not overlap."""
    keys = [key] if isinstance(key, str) else list(key)
    w = micros(width)
    if w <= 0:
        raise ValueError("width must be positive")
    s = F.col(start)
    if before:
        lo, hi = s - F.lit(width), s
    else:
        lo, hi = s, s + F.lit(width)
    first = F.floor(epoch_micros(lo) / F.lit(w)).cast("bigint")
    last = F.floor(epoch_micros(hi) / F.lit(w)).cast("bigint")
    ev = (
        events.withColumn("_rj_lo", lo)
        .withColumn("_rj_hi", hi)
        .withColumn("_rj_bucket", F.explode(F.sequence(first, last)))
        .alias("_rj_e")
    )
    renamed = rows
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rj_key{i}")
    rw = (
        renamed.withColumn("_rj_row_bucket", F.floor(epoch_micros(ts) / F.lit(w)).cast("bigint"))
        .alias("_rj_r")
    )
    t = F.col(f"_rj_r.{ts}")
    low_ok = (t >= F.col("_rj_e._rj_lo")) if lower_inclusive else (t > F.col("_rj_e._rj_lo"))
    same_key = None
    for i, k in enumerate(keys):
        eq = F.col(f"_rj_e.{k}") == F.col(f"_rj_r._rj_key{i}")
        same_key = eq if same_key is None else same_key & eq
    cond = (
        same_key
        & (F.col("_rj_e._rj_bucket") == F.col("_rj_r._rj_row_bucket"))
        & low_ok
        & ((t <= F.col("_rj_e._rj_hi")) if upper_inclusive else (t < F.col("_rj_e._rj_hi")))
    )
    joined = ev.join(rw, cond, "inner")
    keep = [F.col(f"_rj_e.{c}") for c in events.columns]
    keep += [F.col(f"_rj_r.{c}") for c in rows.columns if c not in keys]
    return joined.select(*keep)
