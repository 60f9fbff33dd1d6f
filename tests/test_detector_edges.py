"""Edge cases of the two detectors on rows the tests build (made-up accounts)."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tripwire.operators.activity import active_users
from tripwire.operators.sequence import login_sequence
from tripwire.plans import fingerprint as fp
from tripwire.plans import reactivation as ra
from tripwire.sources.schema import DEPOSITS, LOGINS, PAYMENT_METHODS, USERS

AS_OF = "2024-03-16 00:00:00"
US = timedelta(microseconds=1)


def _df(spark, spec, rows):
    full = [{**dict.fromkeys(spec.column_names), **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in spec.column_names) for r in full], spec.schema)


def login(i, user, ts, **kw):
    return {"login_id": i, "user_id": user, "login_datetime": ts, "ip_address": "203.0.113.9",
            "device_id": "dev", **kw}


def deposit(i, user, ts, amount="100.00", status="approved", card="****1", method="debit card", pm_id=None):
    return {"deposit_id": i, "user_id": user, "amount": Decimal(amount), "amount_gbp": Decimal(amount),
            "currency": "GBP", "payment_method": method, "status": status, "dep_datetime": ts,
            "card_number_masked": card, "pm_id": pm_id}


def card(i, user, masked, registered):
    return {"pm_id": i, "user_id": user, "payment_method": "debit card", "card_number_masked": masked,
            "registered_at": registered}


def queue(spark, logins, deposits, cards, **rules):
    users = _df(spark, USERS, [{"user_id": u, "country": "GB"} for u in {r["user_id"] for r in logins}])
    r = ra.ReactivationRules(as_of=AS_OF, materialize=False, **rules)
    return ra.scored_reactivations(
        _df(spark, LOGINS, logins), _df(spark, DEPOSITS, deposits), _df(spark, PAYMENT_METHODS, cards), users, r
    )


def overview(spark, logins, deposits, **rules):
    r = fp.FingerprintRules(as_of=AS_OF, materialize=False, **rules)
    return fp.fingerprint_report(_df(spark, LOGINS, logins), _df(spark, DEPOSITS, deposits), r)


T = datetime(2024, 3, 15, 9, 0)
OLD = datetime(2022, 12, 1, 8, 0)


def test_lookback_is_strict_and_unbounded_above(spark):
    cutoff = datetime(2024, 3, 15, 0, 0)
    rows = [login(1, 1, cutoff), login(2, 2, cutoff + US), login(3, 3, datetime(2031, 1, 1))]
    got = {r.user_id for r in active_users(_df(spark, LOGINS, rows), AS_OF, timedelta(days=1)).collect()}
    assert got == {2, 3}


def test_country_filter_is_exact(spark):
    logins = _df(spark, LOGINS, [login(1, 1, T), login(2, 2, T)])
    users = _df(spark, USERS, [{"user_id": 1, "country": "GB"}, {"user_id": 2, "country": "gb"}])
    got = {r.user_id for r in active_users(logins, AS_OF, timedelta(days=1), users, "GB").collect()}
    assert got == {1}


def _one_card_case(first, second, user=1):
    logins = [login(user * 10, user, first, useragent="A"), login(user * 10 + 1, user, second, useragent="A")]
    cards = [card(user * 100, user, f"****{user}", second)]
    deps = [deposit(user * 1000, user, second + timedelta(minutes=1), card=f"****{user}")]
    return logins, deps, cards


def test_calendar_month_gap_counts_boundaries(spark):
    a = _one_card_case(datetime(2023, 3, 31, 23, 59), datetime(2024, 3, 1, 0, 0), user=1)
    b = _one_card_case(datetime(2023, 3, 1, 0, 0), datetime(2024, 2, 29, 23, 59), user=2)
    logins = a[0] + b[0] + [login(99, 1, T), login(98, 2, T)]
    got = {r.user_id for r in queue(spark, logins, a[1] + b[1], a[2] + b[2]).collect()}
    assert got == {1}


def test_card_age_boundaries(spark):
    cases = {1: (-US, 0, 0), 2: (timedelta(0), 1, 0), 3: (timedelta(hours=24), 1, 0), 4: (timedelta(hours=24) + US, 0, 0)}
    logins, deps, cards = [], [], []
    for u, (offset, _, _) in cases.items():
        logins += [login(u * 10, u, OLD), login(u * 10 + 1, u, T)]
        cards.append(card(u * 100, u, f"****{u}", T + offset))
        deps.append(deposit(u * 1000, u, T + timedelta(minutes=5), card=f"****{u}"))
    triggers = ra.reactivation_triggers(login_sequence(_df(spark, LOGINS, logins), ["useragent"]))
    matches = ra.card_matches(triggers, _df(spark, DEPOSITS, deps), _df(spark, PAYMENT_METHODS, cards))
    act = {r.user_id: (r.new_card_count, r.previous_card_count)
           for r in ra.card_activity(matches, timedelta(hours=24)).collect()}
    assert act == {1: (0, 1), 2: (1, 0), 3: (1, 0), 4: (0, 0)}


def test_old_card_attempt_removes_user_but_unused_old_card_does_not(spark):
    logins = [login(10, 1, OLD), login(11, 1, T), login(20, 2, OLD), login(21, 2, T)]
    cards = [card(1, 1, "****new1", T + timedelta(minutes=5)), card(2, 1, "****old1", OLD),
             card(3, 2, "****new2", T + timedelta(minutes=5)), card(4, 2, "****old2", OLD)]
    deps = [deposit(1, 1, T + timedelta(minutes=10), card="****new1"),
            deposit(2, 2, T + timedelta(minutes=10), card="****new2"),
            deposit(3, 2, T + timedelta(minutes=20), card="****old2", status="failed")]
    got = {r.user_id for r in queue(spark, logins, deps, cards).collect()}
    assert got == {1}


def test_duplicate_registration_doubles_unless_looked_up_by_instrument(spark):
    logins = [login(10, 1, OLD), login(11, 1, T)]
    cards = [card(7, 1, "****dup", T + timedelta(minutes=5)), card(8, 1, "****dup", T + timedelta(minutes=6))]
    deps = [deposit(i, 1, T + timedelta(minutes=10 + i), card="****dup", pm_id=7) for i in range(3)]
    by_mask = [(r.deposit_count, r.total_amount, r.new_card_count) for r in queue(spark, logins, deps, cards).collect()]
    by_pm = [(r.deposit_count, r.total_amount, r.new_card_count)
             for r in queue(spark, logins, deps, cards, card_key="pm_id").collect()]
    assert by_mask == [(6, Decimal("600.00"), 1)]
    assert by_pm == [(3, Decimal("300.00"), 1)]


def test_unknown_card_counts_as_deposit_only_and_transfers_are_ignored(spark):
    logins = [login(10, 1, OLD), login(11, 1, T)]
    cards = [card(7, 1, "****n", T + timedelta(minutes=5))]
    deps = [deposit(1, 1, T + timedelta(minutes=10), card="****n"), deposit(2, 1, T + timedelta(minutes=11), card=None),
            deposit(3, 1, T + timedelta(minutes=12), method="bank transfer", card=None)]
    assert [(r.deposit_count, r.new_card_count) for r in queue(spark, logins, deps, cards).collect()] == [(2, 1)]


def test_user_agent_nulls(spark):
    rows = [("A", None), (None, None), ("unknown", None), ("A", "A")]
    df = spark.createDataFrame(rows, "recent_useragent string, prev_useragent string")
    got = [r[0] for r in df.select(ra.useragent_changed()).collect()]
    assert got == [True, False, False, False]


def test_score_thresholds_and_tiers(spark):
    rows = [(False, 1, 5, 2), (True, 1, 5, 2), (False, 2, 5, 2), (False, 1, 6, 2), (False, 1, 5, 3), (True, 2, 6, 3)]
    df = spark.createDataFrame(rows, "ua boolean, cards long, deps long, fails long")
    score = ra.risk_score(F.col("ua"), F.col("cards"), F.col("deps"), F.col("fails"))
    got = [(r.s, r.t) for r in df.select(score.alias("s"), ra.risk_tier(score).alias("t")).collect()]
    assert got == [(2, "monitoring"), (3, "monitoring"), (3, "monitoring"), (3, "monitoring"), (3, "monitoring"),
                   (6, "high")]


def test_pooled_versus_event_grain(spark):
    second = T - timedelta(days=400)
    logins = [login(10, 1, datetime(2021, 1, 1), useragent="A"), login(11, 1, second, useragent="A"),
              login(12, 1, T, useragent="A")]
    cards = [card(1, 1, "****a", second + timedelta(minutes=5)), card(2, 1, "****b", T + timedelta(minutes=5))]
    deps = [deposit(i, 1, second + timedelta(minutes=10 + i), card="****a") for i in range(3)]
    deps += [deposit(10 + i, 1, T + timedelta(minutes=10 + i), card="****b") for i in range(3)]
    pooled = sorted((r.login_id, r.deposit_count, r.new_card_count, r.risk_score)
                    for r in queue(spark, logins, deps, cards).collect())
    event = sorted((r.login_id, r.deposit_count, r.new_card_count, r.risk_score)
                   for r in queue(spark, logins, deps, cards, grain="event").collect())
    assert pooled == [(11, 6, 2, 4), (12, 6, 2, 4)]
    assert event == [(11, 3, 1, 2), (12, 3, 1, 2)]


def test_fingerprint_nulls_and_partial_changes_are_not_triggers(spark):
    t = datetime(2024, 3, 15, 8, 0)
    rows = [login(1, 1, t, iso2="DE", device_type="desktop"), login(2, 1, t + timedelta(hours=1), iso2=None, device_type="mobile"),
            login(3, 1, t + timedelta(hours=2), iso2="GB", device_type="tablet"),
            login(4, 2, t, iso2="DE", device_type="desktop"), login(5, 2, t + timedelta(hours=1), iso2="GB", device_type="desktop"),
            login(6, 3, t, iso2="DE", device_type="desktop", device_id="x"),
            login(7, 3, t + timedelta(hours=1), iso2="GB", device_type="desktop", device_id="y")]
    assert overview(spark, rows, []).count() == 0


def test_equal_times_break_ties_by_login_id(spark):
    rows = [login(5, 1, T, iso2="DE", device_type="desktop"), login(6, 1, T, iso2="GB", device_type="mobile")]
    got = [(r.current_iso2, r.prev_iso2, r.login_gap) for r in overview(spark, rows, []).collect()]
    assert got == [("GB", "DE", 0)]


def test_pending_deposit_and_identical_rows(spark):
    t = datetime(2024, 3, 15, 8, 0)
    rows = [login(1, 1, t, iso2="DE", device_type="desktop"), login(2, 1, t + timedelta(hours=1), iso2="GB", device_type="mobile"),
            login(3, 1, t + timedelta(hours=2), iso2="DE", device_type="desktop"),
            login(4, 1, t + timedelta(hours=3), iso2="GB", device_type="mobile")]
    deps = [deposit(1, 1, t + timedelta(hours=1, minutes=5), status="pending")]
    got = sorted((r.current_iso2, r.approved_dep_count, r.failed_dep_count, r.actual_total_deposit,
                  r.total_attempted_deposit) for r in overview(spark, rows, deps).collect())
    zero, hundred = Decimal("0.00"), Decimal("100.00")
    assert got == [("DE", 0, 0, zero, hundred), ("GB", 0, 0, zero, hundred), ("GB", 0, 0, zero, hundred)]


def test_empty_inputs_keep_the_schema(spark):
    q = queue(spark, [], [], [])
    o = overview(spark, [], [])
    assert q.count() == 0 and q.columns == ra.REPORT_COLUMNS
    assert o.count() == 0 and set(fp.REPORT_COLUMNS) <= set(o.columns)
