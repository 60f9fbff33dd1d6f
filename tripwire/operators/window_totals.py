"""Totals over a time window around each anchor, without forming pairs.

Joining every row to every other row of the same key inside a window costs N^2
for a burst of N rows.  Instead each anchor puts two probes on its key's time
line, one at each edge of its window, and a single running sum over rows and
probes gives ``S(edge)``, the total of the rows before the probe; the window
total is ``S(upper) - S(lower)``.  Probes carry zero, and at equal times they
sort before the rows (an open edge) or after them (a closed edge).

The running sum splits each key's time line into time buckets: inside a bucket
it is an ordinary cumulative window, and the totals of earlier buckets come
from a one-row-per-bucket summary, so a key holding a large share of the rows
is spread over its buckets.  Sums are exact (integers and decimals).
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.operators.sequence import BUCKET_MICROS, time_bucket, with_previous

BEFORE_ROWS, ROW, AFTER_ROWS = 0, 1, 2


def running_sums(line: DataFrame, key: str, order_by: list[str], names: list[str], time_col: str,
                 bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """``line`` with each of ``names`` replaced by its running total over the
    key's rows up to and including this one, in ``order_by`` order."""
    bucketed = line.withColumn("_bucket", time_bucket(time_col, bucket_micros))
    upto = Window.partitionBy(key, "_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    inside = bucketed.select(
        *[c for c in line.columns if c not in names], "_bucket",
        *[F.sum(n).over(upto).alias(n) for n in names],
        *[F.col(n).alias(f"_own_{n}") for n in names],
    )
    # Bucket totals are taken from the windowed rows, which are already clustered
    # by (key, bucket): both branches read one exchange.
    per_bucket = inside.groupBy(key, "_bucket").agg(*[F.sum(f"_own_{n}").alias(n) for n in names])
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        key, "_bucket", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_carry_{n}") for n in names]
    )
    joined = inside.join(carry, [key, "_bucket"], "inner")
    keep = [c for c in line.columns if c not in names]
    return joined.select(*keep, *[(F.col(n) + F.col(f"_carry_{n}")).alias(n) for n in names])


def window_totals(
    anchors: DataFrame,
    anchor_id: str,
    anchor_ts: str,
    rows: DataFrame,
    key: str,
    ts: str,
    values: dict[str, Column],
    start: timedelta,
    end: timedelta,
    end_inclusive: bool = True,
) -> DataFrame:
    """(anchor_id, key, totals): totals of ``values`` over the rows of the
    anchor's key with ``ts`` in ``[anchor + start, anchor + end]`` (``end`` open
    when ``end_inclusive`` is false).  ``anchor_id`` must identify anchor rows;
    NULL values add nothing."""
    out = multi_window_totals(anchors, anchor_id, anchor_ts, rows, key, ts, values, start, {"": end}, end_inclusive)
    return out.select(anchor_id, key, *[F.col(f"{n}_").alias(n) for n in values])


def multi_window_totals(
    anchors: DataFrame,
    anchor_id: str,
    anchor_ts: str,
    rows: DataFrame,
    key: str,
    ts: str,
    values: dict[str, Column],
    start: timedelta,
    ends: dict[str, timedelta],
    end_inclusive: bool = True,
) -> DataFrame:
    """Like :func:`window_totals` for several windows sharing their start: one
    running sum serves them all.  Returns ``anchor_id``, ``key`` and, per window,
    ``<value>_<suffix>``: the total of the window ending at ``ends[suffix]``."""
    probes = {"start": (F.col(anchor_ts) + F.lit(start), False)}
    probes |= {f"end_{suffix}": (F.col(anchor_ts) + F.lit(end), end_inclusive) for suffix, end in ends.items()}
    upto = totals_at(anchors, anchor_id, probes, rows, key, ts, values)
    totals = [(F.col(f"{n}_end_{suffix}") - F.col(f"{n}_start")).alias(f"{n}_{suffix}") for suffix in ends for n in values]
    return upto.select(anchor_id, key, *totals)


def totals_at(
    anchors: DataFrame,
    anchor_id: str,
    probes: dict[str, tuple[Column, bool]],
    rows: DataFrame,
    key: str,
    ts: str,
    values: dict[str, Column],
) -> DataFrame:
    """What ``values`` add up to over the anchor's key until given times.

    ``probes`` names times of each anchor, and whether rows at just that time count.
    The difference of two probes is the total between them, so every anchor can have
    windows of its own length.  Returns ``anchor_id``, ``key`` and
    ``<value>_<probe>`` columns; a probe at a NULL time has NULL totals."""
    names = list(values)
    types = {n: rows.select(v).schema[0].dataType for n, v in values.items()}
    line = rows.select(
        key, F.col(ts).alias("_t"), F.lit(ROW).alias("_r"), F.lit(None).cast("bigint").alias("_probe"),
        F.lit(None).cast("string").alias("_edge"),
        *[F.coalesce(v, F.lit(0).cast(types[n])).alias(n) for n, v in values.items()],
    )
    for edge, (time, inclusive) in probes.items():
        probe = anchors.select(
            key, time.alias("_t"), F.lit(AFTER_ROWS if inclusive else BEFORE_ROWS).alias("_r"),
            F.col(anchor_id).cast("bigint").alias("_probe"), F.lit(edge).alias("_edge"),
            *[F.lit(0).cast(types[n]).alias(n) for n in names],
        )
        line = line.unionByName(probe.where("_t IS NOT NULL"))
    summed = running_sums(line, key, ["_t", "_r", "_probe", "_edge"], names, "_t").where(F.col("_probe").isNotNull())
    at = [F.sum(F.when(F.col("_edge") == edge, F.col(n))).alias(f"{n}_{edge}") for edge in probes for n in names]
    return summed.groupBy(F.col("_probe").alias(anchor_id), key).agg(*at)


def distinct_in_window(
    anchors: DataFrame, anchor_id: str, anchor_ts: str, rows: DataFrame, key: str, row_id: str, ts: str, value: str,
    width: timedelta,
) -> DataFrame:
    """(anchor_id, key, rows, distinct): how many rows of the anchor's key, and how many
    different non-null values in them, lie in ``[anchor - width, anchor]``.

    A row counts for all anchors until ``width`` after it.  Where the row before it with
    the same value still counts too, one is taken off, so a value counts once, however
    often it comes; no anchor meets any row."""
    held = rows.where(F.col(value).isNotNull()).withColumn("_same", F.struct(key, value))
    linked = with_previous(held.select(key, "_same", row_id, ts), "_same", [ts, row_id], [])
    lasts = F.lit(width)
    again = F.col(f"prev_{ts}") + lasts >= F.col(ts)

    def step(source: DataFrame, time: Column, order: int, rows_: int, distinct: int) -> DataFrame:
        return source.select(key, time.alias("_t"), F.lit(order).alias("_r"), F.lit(None).cast("bigint").alias("_probe"),
                             F.lit(rows_).cast("bigint").alias("rows"), F.lit(distinct).cast("bigint").alias("distinct"))

    repeated = linked.where(again)
    steps = [
        step(rows, F.col(ts), BEFORE_ROWS, 1, 0), step(rows, F.col(ts) + lasts, AFTER_ROWS, -1, 0),
        step(linked, F.col(ts), BEFORE_ROWS, 0, 1), step(linked, F.col(ts) + lasts, AFTER_ROWS, 0, -1),
        step(repeated, F.col(ts), BEFORE_ROWS, 0, -1), step(repeated, F.col(f"prev_{ts}") + lasts, AFTER_ROWS, 0, 1),
        anchors.select(key, F.col(anchor_ts).alias("_t"), F.lit(ROW).alias("_r"), F.col(anchor_id).cast("bigint").alias("_probe"),
                       F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("distinct")),
    ]
    summed = running_sums(reduce(DataFrame.unionByName, steps), key, ["_t", "_r", "_probe"], ["rows", "distinct"], "_t")
    return summed.where(F.col("_probe").isNotNull()).select(F.col("_probe").alias(anchor_id), key, "rows", "distinct")
