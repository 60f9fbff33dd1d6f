"""Detector queues, and the reports built on them, against a row-by-row version."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import lru_cache

import pytest

from tests import brute_force as bf
from tripwire.plans import case_outcomes as co
from tripwire.plans import fingerprint as fp
from tripwire.plans import incremental, replay
from tripwire.plans import reactivation as ra

AS_OF = datetime(2025, 1, 1)
tables = lru_cache(bf.Tables)


def same(got, expected):
    assert Counter(map(tuple, got)) == Counter(expected)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"  # the queues are empty in smaller tables


@pytest.mark.parametrize(
    "job,options",
    [
        (ra.dormant_reactivation_alerts, {}),
        (ra.dormant_reactivation_recent_only, {"recent": True}),
        (ra.dormant_reactivation_by_pm_id, {"by_id": True}),
        (ra.dormant_reactivation_gbp, {"amount": "amount_gbp"}),
        (ra.dormant_reactivation_event_grain, {"each": True}),
    ],
)
def test_reactivation_queue(spark, folder, job, options):
    same(job(spark, folder).select(*ra.REPORT_COLUMNS).collect(), bf.reactivations(tables(folder), AS_OF, **options))


@pytest.mark.parametrize(
    "job,options",
    [
        (fp.tokenized_card_abuse_alerts, {}),
        (fp.tokenized_card_abuse_elapsed_gap, {"elapsed": True}),
        (fp.tokenized_card_abuse_recent_only, {"recent": True}),
        (fp.tokenized_card_abuse_event_grain, {"each": True}),
    ],
)
def test_fingerprint_overview(spark, folder, job, options):
    expected = bf.fingerprint_changes(tables(folder), AS_OF, **options)
    if "each" in options:
        expected = [(r[0], *r[2:]) for r in expected]
    assert expected
    same(job(spark, folder).collect(), expected)


def test_whole_history_alerts(spark, sf_dir):
    found = co.daily_reactivation_alerts(spark, sf_dir)
    expected = bf.reactivations(tables(sf_dir), each=True)
    assert expected
    same(found.select(*ra.REPORT_COLUMNS).collect(), expected)
    assert found.where("alert_date != to_date(recent_login_datetime)").count() == 0
    found = incremental.daily_fingerprint_alerts(spark, sf_dir)
    columns = ["login_id", "login_datetime", *fp.REPORT_COLUMNS]
    same(found.select(*columns).collect(), bf.fingerprint_changes(tables(sf_dir), each=True))


def test_replay_sees_only_what_existed(spark, sf_dir):
    expected = []
    for day in range(31):
        as_of = datetime(2024, 12, 2) + timedelta(days=day)
        expected += [(as_of, *r) for r in bf.reactivations(bf.Tables(sf_dir, as_of), as_of)]
    same(replay.point_in_time_replay(spark, sf_dir).collect(), expected)


def test_replay_rejects_options_it_ignores(spark, sf_dir):
    with pytest.raises(ValueError, match="card_key"):
        replay.point_in_time_replay(spark, sf_dir, card_key="pm_id")


def _signals(t):
    found = defaultdict(list)
    for r in bf.reactivations(t, each=True):
        found[r[0]].append((r[2], "r"))
    for r in bf.fingerprint_changes(t, each=True):
        found[r[2]].append((r[1], "f"))
    return found


def _caught(signals, case):
    return {k for at, k in signals[case["user_id"]] if case["opened_at"] - timedelta(days=90) <= at <= case["opened_at"]}


def test_recall_and_overlap(spark, sf_dir):
    t = tables(sf_dir)
    signals = _signals(t)
    confirmed = [c for c in t.cases if c["outcome"] == "confirmed_ato"]
    recall = defaultdict(lambda: [0] * 4)
    for c in confirmed:
        kinds = _caught(signals, c)
        for k, hit in enumerate((True, "r" in kinds, "f" in kinds, bool(kinds))):
            recall[c["source"]][k] += hit
    same(co.confirmed_case_recall(spark, sf_dir).collect(), [(s, *n) for s, n in recall.items()])

    alerted, cases = defaultdict(set), defaultdict(set)
    for user, own in signals.items():
        for at, kind in own:
            alerted[date(at.year, at.month, 1), user].add(kind)
    for c in confirmed:
        cases[date(c["opened_at"].year, c["opened_at"].month, 1), c["user_id"]] |= _caught(signals, c)
    rows = defaultdict(lambda: [0] * 9)
    for at, groups in ((0, alerted), (4, cases)):
        for (month, _), kinds in groups.items():
            for k, hit in enumerate((kinds, kinds == {"r", "f"}, kinds == {"r"}, kinds == {"f"}, at and not kinds)):
                if k < 4 or at:
                    rows[month][at + k] += bool(hit)
    same(co.detector_overlap_by_month(spark, sf_dir).collect(), [(m, *n) for m, n in rows.items()])


def test_precision_and_top_users(spark, sf_dir):
    t = tables(sf_dir)
    alerts, tiers, users = bf.reactivations(t, each=True), defaultdict(lambda: [0] * 3), {}
    for r in alerts:
        outcomes = [c["outcome"] for c in t.cases if c["user_id"] == r[0] and r[2] <= c["opened_at"] <= r[2] + timedelta(days=90)]
        for k, hit in enumerate((True, any(outcomes), "confirmed_ato" in outcomes)):
            tiers[r[8]][k] += hit
        best, n, total = users.get(r[0], (0, 0, 0))
        users[r[0]] = max(best, r[7]), n + 1, total + r[6]
    got = {r.risk_tier: (r.alerts, r.reviewed, r.confirmed) for r in co.alert_outcome_precision(spark, sf_dir).collect() if r.alerts}
    assert got == {k: tuple(v) for k, v in tiers.items()}
    ranked = sorted(((u, *v) for u, v in users.items()), key=lambda x: (-x[1], -x[3], x[0]))[:100]
    assert [tuple(r) for r in co.top_risky_users(spark, sf_dir).orderBy("rank_no").collect()] == [(k + 1, *r) for k, r in enumerate(ranked)]
