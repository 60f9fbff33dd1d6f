"""Time arithmetic doesn't depend on the session's time zone or its clock changes."""

from datetime import datetime

import pytest

from tripwire.functions import time as t


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_wall_clock_differences(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 5)),  # the clocks there go forward
            (datetime(2024, 11, 3, 0, 30), datetime(2024, 11, 3, 2, 30, 0, 1)),  # and back
            (datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 1)),
        ]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(t.elapsed_micros("a", "b"), t.elapsed_minutes("a", "b"), t.elapsed_whole_hours("a", "b")).collect()
        expected = [(b - a).total_seconds() for a, b in rows]
        assert [r[0] for r in got] == [round(s * 1e6) for s in expected]
        assert [r[1] for r in got] == pytest.approx([s / 60 for s in expected])
        assert [r[2] for r in got] == [0, 2, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
