"""The skew-safe operators equal their plain forms on generated data: a hot key,
equal timestamps, bucket edges, NULL values and empty keys included."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import fill_forward, with_previous

BASE = datetime(2024, 1, 1)
SCHEMA = "k bigint, ts timestamp_ntz, id bigint, v string"

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 1, 2, 3]),  # key 1 is hot
        st.integers(min_value=0, max_value=72 * 60),  # minutes over three days
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
    ),
    min_size=0,
    max_size=60,
)


def _frame(spark, rows):
    data = [(k, BASE + timedelta(minutes=m), i, v) for i, (k, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), data


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, hours=st.sampled_from([1, 7, 24]))
def test_with_previous_equals_plain_lag(spark, rows, hours):
    df, data = _frame(spark, rows)
    out = with_previous(df, "k", ["ts", "id"], ["v"], bucket_micros=hours * 3_600_000_000)
    got = {r.id: (r.prev_id, r.prev_v) for r in out.collect()}
    expected = {}
    for key in {d[0] for d in data}:
        seq = sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2]))
        for prev, cur in zip([None, *seq[:-1]], seq):
            expected[cur[2]] = (prev[2], prev[3]) if prev else (None, None)
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, hours=st.sampled_from([1, 24]))
def test_fill_forward_equals_plain_fill(spark, rows, hours):
    df, data = _frame(spark, rows)
    out = fill_forward(df, "k", ["ts", "id"], "v", "filled", bucket_micros=hours * 3_600_000_000)
    got = {r.id: r.filled for r in out.collect()}
    expected = {}
    for key in {d[0] for d in data}:
        last = None
        for d in sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2])):
            last = d[3] if d[3] is not None else last
            expected[d[2]] = last
    assert got == expected


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=rows_strategy, rows=rows_strategy, minutes=st.sampled_from([1, 30, 24 * 60]),
       before=st.booleans())
def test_range_join_equals_brute_force(spark, events, rows, minutes, before):
    ev, ev_data = _frame(spark, events)
    rw, rw_data = _frame(spark, rows)
    ev = ev.withColumnRenamed("id", "eid").drop("v")
    rw = rw.withColumnRenamed("ts", "rts").withColumnRenamed("id", "rid").drop("v")
    width = timedelta(minutes=minutes)
    out = range_join(ev, rw, "k", "ts", width, "rts", before=before)
    got = sorted((r.eid, r.rid) for r in out.collect())
    expected = []
    for k1, t1, i1, _ in ev_data:
        lo, hi = (t1 - width, t1) if before else (t1, t1 + width)
        expected += [(i1, i2) for k2, t2, i2, _ in rw_data if k1 == k2 and lo <= t2 <= hi]
    assert got == sorted(expected)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(anchors=rows_strategy, rows=rows_strategy, start=st.sampled_from([-90, -30, 0]),
       length=st.sampled_from([0, 30, 24 * 60]), end_inclusive=st.booleans())
def test_window_totals_equal_brute_force(spark, anchors, rows, start, length, end_inclusive):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from tripwire.operators.window_totals import window_totals

    an, an_data = _frame(spark, anchors)
    rw, rw_data = _frame(spark, rows)
    rw = rw.withColumn("amount", (F.col("id") % 7 + F.lit(Decimal("0.25"))).cast("decimal(10,2)"))
    lo, hi = timedelta(minutes=start), timedelta(minutes=start + length)
    values = {"n": F.lit(1).cast("bigint"), "a_n": (F.col("v") == "a").cast("bigint"), "amt": F.col("amount")}
    out = window_totals(an, "id", "ts", rw, "k", "ts", values, lo, hi, end_inclusive)
    got = {r.id: (r.n, r.a_n, r.amt) for r in out.collect()}
    expected = {}
    for k1, t1, i1, _ in an_data:
        inside = [
            (i2, v2) for k2, t2, i2, v2 in rw_data
            if k1 == k2 and t1 + lo <= t2 and (t2 <= t1 + hi if end_inclusive else t2 < t1 + hi)
        ]
        expected[i1] = (len(inside), sum(1 for _, v in inside if v == "a"),
                        sum((Decimal(i % 7) + Decimal("0.25") for i, _ in inside), Decimal("0")))
    assert set(got) == set(expected)
    for i, (n, a_n, amt) in expected.items():
        assert got[i][0] == n and got[i][1] == a_n and Decimal(got[i][2]) == amt
