"""Daily incremental runs: the union of the days equals the whole-history result,
and repeating or resuming days changes nothing."""

from datetime import date

from pyspark.sql import functions as F

from tripwire.plans import incremental as inc
from tripwire.plans import inputs
from tripwire.plans.reactivation import whole_history_alerts

FIRST = date(2024, 12, 28)
LAST = date(2025, 1, 1)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fingerprint_days_equal_batch(spark, sf_dir, tmp_path):
    state = str(tmp_path / "fp")
    logins, deposits = inputs.logins(spark, sf_dir), inputs.deposits(spark, sf_dir)
    inc.seed_state(spark, logins, state, FIRST)
    def run(d):
        inc.run_fingerprint_day(spark, logins, deposits, state, d)

    inc.resume(spark, state, date(2024, 12, 30), run)
    run(date(2024, 12, 29))  # a repeated day rewrites its own output only
    assert inc.resume(spark, state, LAST, run) == [date(2024, 12, 31), LAST]
    got = inc.read_alerts(spark, state)
    batch = inc.daily_fingerprint_alerts(spark, sf_dir).where(F.col("alert_date").between(FIRST, LAST))
    cols = inc.FINGERPRINT_ALERT_COLUMNS
    expected = _rows(batch, cols)
    assert expected
    assert _rows(got, cols) == expected


def test_reactivation_days_equal_batch(spark, sf_dir, tmp_path):
    state = str(tmp_path / "ra")
    logins, deposits = inputs.logins(spark, sf_dir), inputs.deposits(spark, sf_dir)
    pm = inputs.payment_methods(spark, sf_dir)
    inc.seed_state(spark, logins, state, FIRST)
    def run(d):
        inc.run_reactivation_day(spark, logins, deposits, pm, state, d)

    inc.resume(spark, state, LAST, run)
    run(LAST)
    got = inc.read_alerts(spark, state)
    # Windows opened on the last day are still open, so compare the closed days.
    batch = whole_history_alerts(spark, sf_dir).where(F.col("alert_date").between(FIRST, date(2024, 12, 31)))
    cols = inc.REACTIVATION_ALERT_COLUMNS
    expected = _rows(batch, cols)
    assert expected
    assert _rows(got.where(F.col("alert_date") >= FIRST), cols) == expected
