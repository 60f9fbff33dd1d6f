"""Both detectors row by row in plain Python, to compare the jobs with."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

DAY = timedelta(days=1)
CARDS = {"debit card", "credit card"}


class Tables:
    """The account tables, with replays dropped and every deposit at its final state."""

    def __init__(self, folder: str, until: datetime = datetime.max):
        read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        self.users = {u["user_id"]: u["country"] for u in read("users")}
        self.cases = read("case_reviews")
        self.logins, self.deposits, self.cards = defaultdict(list), defaultdict(list), defaultdict(list)
        unique = {x["login_id"]: x for x in read("logins") if x["login_datetime"] <= until}
        for x in sorted(unique.values(), key=lambda x: (x["login_datetime"], x["login_id"])):
            self.logins[x["user_id"]].append(x)
        state = {}
        for x in read("deposits"):
            if x["dep_datetime"] <= until:
                old = state.get(x["deposit_id"])
                if old is None or self._final(x) > self._final(old):
                    state[x["deposit_id"]] = x
        for x in state.values():
            self.deposits[x["user_id"]].append(x)
        for x in read("payment_methods"):
            if x["registered_at"] <= until:
                self.cards["user", x["user_id"], x["card_number_masked"]].append(x)
                self.cards["id", x["pm_id"]].append(x)

    @staticmethod
    def _final(deposit):
        return deposit["status"] != "pending", deposit["status"]

    def returns(self, user):
        """Logins of a user with the login before, if 12 or more calendar months lie between."""
        own = self.logins[user]
        for last, now in zip(own, own[1:]):
            a, b = last["login_datetime"], now["login_datetime"]
            if 12 * (b.year - a.year) + b.month - a.month >= 12:
                yield last, now

    def changes(self, user, elapsed=False):
        """Logins whose country and device type both changed within 24 hours."""
        own = self.logins[user]
        for last, now in zip(own, own[1:]):
            a, b = last["login_datetime"], now["login_datetime"]
            if not elapsed:
                a, b = (x.replace(minute=0, second=0, microsecond=0) for x in (a, b))
            gap = (b - a) // timedelta(hours=1)
            pairs = [(last[c], now[c]) for c in ("iso2", "device_type")]
            if gap < 24 and all(None not in p and p[0] != p[1] for p in pairs):
                yield last, now, gap


def reactivations(t: Tables, as_of=None, recent=False, by_id=False, amount="amount", each=False):
    """Rows of the reactivation queue at ``as_of``, or of all users without it."""
    rows = []
    for user in list(t.logins):
        if as_of and not (t.users.get(user) == "GB" and t.logins[user][-1]["login_datetime"] > as_of - DAY):
            continue
        triggers = [x for x in t.returns(user) if not recent or x[1]["login_datetime"] > as_of - DAY]
        pools = defaultdict(list)
        for _, now in triggers:
            start = now["login_datetime"]
            for d in t.deposits[user]:
                if start <= d["dep_datetime"] <= start + DAY and d["payment_method"] in CARDS:
                    number = d["card_number_masked"]
                    found = t.cards["id", d["pm_id"]] if by_id else t.cards["user", user, number] if number is not None else []
                    for card in found or [None]:
                        pools[now["login_id"] if each else 0].append((start, d, card))
        for last, now in triggers:
            matches = pools[now["login_id"] if each else 0]
            known = [(s, c) for s, _, c in matches if c]
            new = {c["pm_id" if by_id else "card_number_masked"] for s, c in known if s <= c["registered_at"] <= s + DAY}
            if not new or any(c["registered_at"] < s for s, c in known):
                continue
            failed = sum(d["status"] == "failed" for _, d, _ in matches)
            changed = (last["useragent"] or "unknown") != (now["useragent"] or "unknown")
            score = changed + (2 if len(new) > 1 else 1) + (2 if len(matches) > 5 else 1) + (failed > 2)
            tier = "high" if score >= 6 else "medium" if score >= 4 else "monitoring"
            total = sum(d[amount] for _, d, _ in matches)
            rows.append((user, now["login_id"], now["login_datetime"], len(matches), failed, len(new), total, score, tier))
    return rows


def fingerprint_changes(t: Tables, as_of=None, recent=False, elapsed=False, each=False):
    """Rows of the fingerprint overview; with ``each`` the login id and time come first."""
    rows = []
    for user in list(t.logins):
        if as_of and t.logins[user][-1]["login_datetime"] <= as_of - DAY:
            continue
        found = [x for x in t.changes(user, elapsed) if not recent or x[1]["login_datetime"] > as_of - DAY]
        totals = {}
        for _, now, _ in found:
            start = now["login_datetime"]
            near = [d for d in t.deposits[user] if start <= d["dep_datetime"] <= start + timedelta(minutes=30)]
            good = [d["amount"] for d in near if d["status"] == "approved"]
            failed = sum(d["status"] == "failed" for d in near)
            totals[now["login_id"]] = len(good), failed, sum(good, Decimal(0)), sum((d["amount"] for d in near), Decimal(0))
        pooled = tuple(map(sum, zip(*totals.values())))
        for last, now, gap in found:
            row = (user, now["iso2"], last["iso2"], gap, now["device_type"], last["device_type"])
            own = (now["login_id"], now["login_datetime"]) if each else ()
            rows.append((*own, *row, *(totals[now["login_id"]] if each else pooled)))
    return rows
