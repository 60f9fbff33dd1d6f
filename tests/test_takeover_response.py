"""Refunds, password resets and the blocklist against row-by-row versions."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tests import brute_force as bf
from tests.compare import duck_rows, duck_views
from tripwire.plans import login_failures_sql, takeover_response

DAYS_90 = timedelta(days=90)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def tables(folder):
    return bf.Tables(folder)


@pytest.fixture(scope="module")
def attacks(tables):
    """(user, login_id, time, window, cases) of each login that a detector or a case points at."""
    confirmed = defaultdict(list)
    for c in tables.cases:
        if c["outcome"] == "confirmed_ato":
            confirmed[c["user_id"]].append(c)
    found = [(r[0], r[1], r[2], bf.DAY) for r in bf.reactivations(tables, each=True)]
    found += [(r[2], r[0], r[1], timedelta(minutes=30)) for r in bf.fingerprint_changes(tables, each=True)]
    for user, cases in confirmed.items():
        found += [(user, x["login_id"], x["login_datetime"], bf.DAY) for x in tables.logins[user] if any(c["login_id"] == x["login_id"] for c in cases)]
    judged = [(*x, [(c["opened_at"], c["case_id"]) for c in confirmed[x[0]] if x[2] <= c["opened_at"] <= x[2] + DAYS_90]) for x in found]
    return [x for x in judged if x[4]]


def test_refund_list(spark, folder, tables, attacks):
    expected = {}
    for user, _, at, window, cases in attacks:
        for d in tables.deposits[user]:
            if d["status"] == "approved" and at <= d["dep_datetime"] <= at + window:
                expected.setdefault(d["deposit_id"], (d, []))[1].extend(cases)
    rows = {(*[min(cases)[1] if c == "case_id" else d[c] for c in takeover_response.REFUND_COLUMNS],) for d, cases in expected.values()}
    got = [tuple(r) for r in takeover_response.takeover_refund_list(spark, folder).collect()]
    assert len(rows) > 50 and len(got) == len(rows) and set(got) == rows


def test_blocklist(spark, folder, tables, attacks):
    victims, users = defaultdict(set), defaultdict(set)
    cards = defaultdict(list)
    for key, own in tables.cards.items():
        for c in own if key[0] == "user" else []:
            if c["card_bin"] is not None and c["card_number_masked"] is not None:
                cards[c["user_id"]].append((f"{c['card_bin']} {c['card_number_masked']}", c["registered_at"]))
    for user, login, at, _, _ in attacks:
        own = tables.logins[user]
        place = next(k for k, x in enumerate(own) if x["login_id"] == login)
        for kind, column in (("device", "device_id"), ("address", "ip_address")):
            value = own[place][column]
            if value is not None and all(x[column] != value for x in own[:place]):
                victims[kind, value].add(user)
        for value, added in cards[user]:
            if at <= added <= at + bf.DAY and not any(v == value and t < at for v, t in cards[user]):
                victims["card", value].add(user)
    confirmed = {c["user_id"] for c in tables.cases if c["outcome"] == "confirmed_ato"}
    for user in (tables.logins.keys() | cards.keys()) - confirmed:
        for x in tables.logins.get(user, []):
            users["device", x["device_id"]].add(user)
            users["address", x["ip_address"]].add(user)
        for value, _ in cards.get(user, []):
            users["card", value].add(user)
    expected = [(*key, len(own), len(users[key])) for key, own in victims.items()]
    assert {x[0] for x in expected} == {"device", "address", "card"} and any(x[3] for x in expected)
    assert sorted(map(tuple, takeover_response.attacker_blocklist(spark, folder).collect())) == sorted(expected)


def test_reset_list(spark, folder, tables):
    con = duck_views(folder)
    entries = {"guessed": {(r[1], r[0], r[2]) for r in duck_rows(con, login_failures_sql.LOGINS_AFTER_FAILED_BURSTS_SQL)[1]}}
    sources = {(r[0], r[1]) for r in duck_rows(con, login_failures_sql.CREDENTIAL_STUFFING_SOURCES_SQL)[1]}
    attempts = con.sql("SELECT ip_address, date_trunc('hour', attempted_at), user_id, attempted_at FROM login_failures").fetchall()
    entries["stuffed"] = {
        (user, x["login_id"], x["login_datetime"]) for address, hour, user, at in attempts if (address, hour) in sources
        for x in tables.logins.get(user, []) if x["ip_address"] == address and at <= x["login_datetime"] <= at + bf.DAY
    }
    cases = {(c["user_id"], c["login_id"]) for c in tables.cases if c["outcome"] == "confirmed_ato"}
    entries["confirmed"] = {(u, x["login_id"], x["login_datetime"]) for u, login in cases for x in tables.logins.get(u, []) if x["login_id"] == login}
    users = {kind: {x[0] for x in own} for kind, own in entries.items()}
    users["confirmed"] = {u for u, _ in cases}
    status = dict(con.sql("SELECT user_id, account_status FROM users").fetchall())
    expected = []
    for user in set().union(*users.values()):
        own = {x for found in entries.values() for x in found if x[0] == user}
        times = [x[2] for x in own]
        expected.append((user, *[user in users[k] for k in ("guessed", "stuffed", "confirmed")], len(own), min(times, default=None), max(times, default=None), status.get(user)))
    assert all(any(x[k] for x in expected) for k in (1, 2, 3))
    assert sorted(map(tuple, takeover_response.credential_reset_list(spark, folder).collect())) == sorted(expected)
