"""Losses, guessed passwords and the takeover model against row-by-row versions."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests import brute_force as bf
from tripwire.operators.window_totals import distinct_in_window
from tripwire.plans import login_failures, login_failures_sql, review_queue, takeover_losses

DAYS_90 = timedelta(days=90)


def test_logins_after_failed_bursts(check):
    check(login_failures.logins_after_failed_bursts, login_failures_sql.LOGINS_AFTER_FAILED_BURSTS_SQL)


def test_credential_stuffing_sources(check):
    check(login_failures.credential_stuffing_sources, login_failures_sql.CREDENTIAL_STUFFING_SOURCES_SQL)


def test_distinct_values_in_sliding_windows(spark):
    rng, t0 = random.Random(8), datetime(2024, 1, 1, 10)
    # few different times, so that many rows lie exactly on the edges
    time = lambda: t0 + timedelta(minutes=15 * rng.randrange(40))
    rows = [(k, rng.randrange(3), time(), rng.choice([None, "a", "b", "c", "d"])) for k in range(300)]
    anchors = [(k, rng.randrange(4), time()) for k in range(200)]
    got = distinct_in_window(
        spark.createDataFrame(anchors, "id long, user long, at timestamp_ntz"), "id", "at",
        spark.createDataFrame(rows, "row long, user long, t timestamp_ntz, v string"), "user", "row", "t", "v", timedelta(hours=1),
    )
    expected = []
    for k, user, at in anchors:
        near = [v for _, u, t, v in rows if u == user and at - timedelta(hours=1) <= t <= at]
        expected.append((k, user, len(near), len({v for v in near if v is not None})))
    assert sorted(map(tuple, got.collect())) == expected


def test_preventable_loss(spark, data_root):
    folder = f"{data_root}/sf0.1"
    t = bf.Tables(folder)
    alerts = [(r[0], r[1], "reactivation", r[2], r[2] + bf.DAY) for r in bf.reactivations(t, each=True)]
    alerts += [(r[2], r[0], "fingerprint", r[1], r[1] + timedelta(minutes=30)) for r in bf.fingerprint_changes(t, each=True)]
    expected = []
    for case in t.cases:
        if case["outcome"] != "confirmed_ato":
            continue
        opened, user = case["opened_at"], case["user_id"]
        own = [(raised, login, at, kind) for u, login, kind, at, raised in alerts if u == user and opened - DAYS_90 <= raised <= opened]
        if not own:
            expected.append((case["case_id"], user, None, None, None, None, None, case["loss_gbp"]))
            continue
        raised, login, at, kind = min(own)
        paid = [(d["dep_datetime"], d["amount_gbp"]) for d in t.deposits[user] if d["status"] == "approved"]
        gone, saved = (sum(x for d, x in paid if at <= d <= raised), sum(x for d, x in paid if raised < d <= opened))
        expected.append((case["case_id"], user, login, kind, raised, gone, saved, case["loss_gbp"]))
    assert sum(x[5] is not None and x[5] > 0 and x[6] > 0 for x in expected) > 3
    assert Counter(map(tuple, takeover_losses.preventable_takeover_loss(spark, folder).collect())) == Counter(expected)


@pytest.mark.parametrize("as_of", [datetime(2025, 1, 1), datetime(2024, 6, 15)])
def test_review_queue(spark, data_root, as_of):
    folder = f"{data_root}/sf0.1"
    t, expected = bf.Tables(folder), {}
    alerts = [(r[0], r[2], r[7]) for r in bf.reactivations(t, each=True)] + [(r[2], r[1], None) for r in bf.fingerprint_changes(t, each=True)]
    for user, at, score in alerts:
        if at > as_of - bf.DAY:
            expected.setdefault(user, []).append((at, score))
    for user, own in expected.items():
        first, scores = min(at for at, _ in own), [s for _, s in own if s is not None]
        paid = sum(d["amount_gbp"] for d in t.deposits[user] if d["status"] == "approved" and d["dep_datetime"] >= first)
        is_open = any(c["user_id"] == user and c["opened_at"] <= as_of and (c["closed_at"] is None or c["closed_at"] > as_of) for c in t.cases)
        expected[user] = (user, max(scores, default=None), len(own) - len(scores), first, paid, is_open)
    assert len(expected) > 3
    got = review_queue.daily_review_queue(spark, folder, as_of=str(as_of))
    assert sorted(map(tuple, got.collect())) == sorted(expected.values())
