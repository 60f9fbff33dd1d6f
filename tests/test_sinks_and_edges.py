"""Run sinks and edge cases of the detectors on rows the tests build."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tripwire.functions.text import mailbox
from tripwire.operators.dedupe import current_deposits
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.plans import fingerprint as fp
from tripwire.plans import reactivation as ra
from tripwire.sources.schema import DEPOSITS, LOGINS, PAYMENT_METHODS, USERS
from tripwire.sources.tables import MissingColumnError, conform


def _df(spark, spec, rows):
    full = [{**dict.fromkeys(spec.column_names), **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in spec.column_names) for r in full], spec.schema)


T0 = datetime(2024, 3, 15, 9, 23)


def _login(i, user, ts, **kw):
    return {"login_id": i, "user_id": user, "login_datetime": ts, "ip_address": "198.51.100.1",
            "device_id": f"d{user}", **kw}


def _deposit(i, user, ts, amount="100.00", status="approved", card="************1111", method="debit card"):
    return {"deposit_id": i, "user_id": user, "amount": Decimal(amount), "amount_gbp": Decimal(amount),
            "currency": "GBP", "payment_method": method, "status": status, "dep_datetime": ts,
            "card_number_masked": card}


def test_conform_fails_on_missing_required_column(spark):
    raw = spark.createDataFrame([(1, 2)], "login_id bigint, user_id bigint")
    with pytest.raises(MissingColumnError):
        conform(raw, "logins")


def test_conform_accepts_created_at_for_deposit_time(spark):
    raw = spark.createDataFrame(
        [(1, 2, Decimal("1.00"), "GBP", Decimal("1.00"), "debit card", "approved", datetime(2024, 1, 1))],
        "deposit_id bigint, user_id bigint, amount decimal(10,2), currency string, amount_gbp decimal(10,2), "
        "payment_method string, status string, created_at timestamp_ntz",
    )
    assert conform(raw, "deposits").first().dep_datetime == datetime(2024, 1, 1)


def test_pending_report_never_beats_final_status(spark):
    rows = [_deposit(1, 5, T0, status="pending"), _deposit(1, 5, T0, status="approved"),
            _deposit(1, 5, T0, status="approved"), _deposit(2, 5, T0, status="pending")]
    got = {r.deposit_id: r.status for r in current_deposits(_df(spark, DEPOSITS, rows)).collect()}
    assert got == {1: "approved", 2: "pending"}


def test_login_sequence_drops_replays_and_orders_ties_by_id(spark):
    # Made-up logins: two at one instant, one replayed twice, spread over three days.
    t = datetime(2024, 1, 1, 10, 0)
    rows = [_login(3, 1, t), _login(2, 1, t), _login(2, 1, t), _login(4, 1, t + timedelta(days=2)),
            _login(5, 1, t + timedelta(days=2, hours=1))]
    seq = login_sequence(_df(spark, LOGINS, rows))
    got = sorted((r.login_id, r.prev_login_id) for r in seq.collect())
    assert got == [(2, None), (3, 2), (4, 3), (5, 4)]


def test_range_join_bounds_are_inclusive(spark):
    events = spark.createDataFrame([(1, T0)], "user_id bigint, t timestamp_ntz")
    rows = spark.createDataFrame(
        [(1, T0), (1, T0 + timedelta(minutes=30)), (1, T0 + timedelta(minutes=30, microseconds=1)),
         (1, T0 - timedelta(microseconds=1))],
        "user_id bigint, ts timestamp_ntz",
    )
    got = sorted(r.ts for r in range_join(events, rows, "user_id", "t", timedelta(minutes=30), "ts").collect())
    assert got == [T0, T0 + timedelta(minutes=30)]


def _golden_reactivation(spark, user, second_login, cards, approved, failed):
    # Made-up accounts: a login on 2022-12-01, a second one 15 months later with a
    # new user agent, cards registered 5 minutes later, deposits every 10 minutes.
    logins = [_login(user * 10, user, datetime(2022, 12, 1, 8, 0), useragent="UA-old"),
              _login(user * 10 + 1, user, second_login, useragent="UA-new")]
    card_ids = [f"************{user % 10000:04d}{k}" for k in range(cards)]
    pms = [{"pm_id": user * 100 + k, "user_id": user, "payment_method": "debit card",
            "card_number_masked": c, "registered_at": second_login + timedelta(minutes=5)}
           for k, c in enumerate(card_ids)]
    deps = []
    n = 0
    for amount, status in [(a, "approved") for a in approved] + [(a, "failed") for a in failed]:
        n += 1
        deps.append(_deposit(user * 1000 + n, user, second_login + timedelta(minutes=10 * n), amount, status,
                             card_ids[n % cards]))
    return logins, pms, deps


def test_reactivation_golden_rows(spark):
    cases = [
        (10042, datetime(2024, 3, 15, 9, 23), 2, ["1000.00"] * 3 + ["850.00"], ["1000.00"] * 3),
        (10187, datetime(2024, 3, 15, 11, 45), 2, ["800.00"] * 3, ["800.00"]),
        (10056, datetime(2024, 3, 15, 16, 30), 1, ["445.00"] * 2, []),
        (10391, datetime(2024, 3, 15, 14, 12), 1, ["500.00", "500.00", "750.00"], []),
    ]
    logins, pms, deps = [], [], []
    for c in cases:
        a, b, d = _golden_reactivation(spark, *c)
        logins += a
        pms += b
        deps += d
    users = [{"user_id": c[0], "country": "GB"} for c in cases]
    out = ra.scored_reactivations(
        _df(spark, LOGINS, logins), _df(spark, DEPOSITS, deps), _df(spark, PAYMENT_METHODS, pms),
        _df(spark, USERS, users), ra.ReactivationRules(as_of="2024-03-16 00:00:00"),
    )
    got = {r.user_id: (r.deposit_count, r.failed_deposit_count, r.new_card_count, r.total_amount, r.risk_score,
                       r.risk_tier) for r in out.collect()}
    assert got == {
        10042: (7, 3, 2, Decimal("6850.00"), 6, "high"),
        10187: (4, 1, 2, Decimal("3200.00"), 4, "medium"),
        10056: (2, 0, 1, Decimal("890.00"), 3, "monitoring"),
        10391: (3, 0, 1, Decimal("1750.00"), 3, "monitoring"),
    }


def test_fingerprint_golden_rows(spark):
    # Made-up accounts: DE desktop at 08:00, then GB mobile, then deposits every 2 minutes.
    cases = [(10042, 11, ["200.00"] * 3 + ["250.00"], ["150.00"] * 2),
             (10187, 15, ["400.00"] * 6, []),
             (10391, 9, ["160.00"] * 2, ["150.00"] * 3)]
    logins, deps = [], []
    for user, hour, approved, failed in cases:
        first = datetime(2024, 3, 15, 8, 0)
        second = datetime(2024, 3, 15, hour, 0)
        logins += [_login(user * 10, user, first, iso2="DE", device_type="desktop"),
                   _login(user * 10 + 1, user, second, iso2="GB", device_type="mobile")]
        for n, (amount, status) in enumerate([(a, "approved") for a in approved] + [(a, "failed") for a in failed]):
            deps.append(_deposit(user * 1000 + n, user, second + timedelta(minutes=2 * n), amount, status))
    out = fp.fingerprint_report(_df(spark, LOGINS, logins), _df(spark, DEPOSITS, deps),
                                fp.FingerprintRules(as_of="2024-03-16 00:00:00"))
    got = {r.user_id: (r.login_gap, r.approved_dep_count, r.failed_dep_count, r.actual_total_deposit,
                       r.total_attempted_deposit) for r in out.collect()}
    assert got == {
        10042: (3, 4, 2, Decimal("850.00"), Decimal("1150.00")),
        10187: (7, 6, 0, Decimal("2400.00"), Decimal("2400.00")),
        10391: (1, 2, 3, Decimal("320.00"), Decimal("770.00")),
    }


def test_hour_boundaries_versus_elapsed_hours(spark):
    # 10:59 to 10:00 the next day: 24 hour boundaries crossed, 23 whole hours elapsed.
    a, b = datetime(2024, 5, 1, 10, 59), datetime(2024, 5, 2, 10, 0)
    logins = [_login(1, 7, a, iso2="DE", device_type="desktop"), _login(2, 7, b, iso2="GB", device_type="mobile")]
    df = _df(spark, LOGINS, logins)
    boundaries = fp.fingerprint_report(df, _df(spark, DEPOSITS, []), fp.FingerprintRules(as_of="2024-05-03 00:00:00"))
    elapsed = fp.fingerprint_report(
        df, _df(spark, DEPOSITS, []), fp.FingerprintRules(as_of="2024-05-03 00:00:00", gap_mode="elapsed")
    )
    assert boundaries.count() == 0
    assert [(r.login_gap, r.approved_dep_count) for r in elapsed.collect()] == [(23, 0)]


def test_mailbox_normalisation(spark):
    # Made-up addresses.
    df = spark.createDataFrame([("  Ann.Lee+promo@Mail.Example ",), ("ann.lee@mail.example",), ("noatsign+x",)], "e string")
    got = [r[0] for r in df.select(mailbox(df.e)).collect()]
    assert got == ["ann.lee@mail.example", "ann.lee@mail.example", "noatsign"]
