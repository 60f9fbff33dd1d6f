"""Graph jobs against a brute-force union-find, and sketch jobs against exact
counts within their stated error bounds."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from tests.compare import duck_rows
from tripwire.plans import links, sketches


def _exact_components(duck):
    _, dev = duck_rows(duck, "SELECT DISTINCT user_id, 'd:' || device_id FROM logins "
                             "WHERE device_id IS NOT NULL AND user_id IS NOT NULL")
    _, card = duck_rows(duck, "SELECT DISTINCT user_id, 'c:' || card_bin || '|' || card_number_masked "
                              "FROM payment_methods WHERE card_bin IS NOT NULL "
                              "AND card_number_masked IS NOT NULL AND user_id IS NOT NULL")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_entity = defaultdict(set)
    for u, e in dev + card:
        by_entity[e].add(u)
    adjacency = defaultdict(set)
    for users in by_entity.values():
        users = sorted(users)
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
        for u in users:
            adjacency[u].update(users)
    members = defaultdict(list)
    for u in list(parent):
        members[find(u)].append(u)
    return members, adjacency


def test_account_link_clusters_match_union_find(spark, sf_dir, duck):
    members, _ = _exact_components(duck)
    expected = {}
    for group in members.values():
        if len(group) >= 2:
            for u in group:
                expected[u] = (min(group), len(group))
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in links.account_link_clusters(spark, sf_dir).collect()}
    assert expected, "no clusters in the data"
    assert got == expected


def test_fraud_ring_exposure_matches_bfs(spark, sf_dir, duck):
    _, adjacency = _exact_components(duck)
    _, src_rows = duck_rows(duck, "SELECT DISTINCT user_id FROM case_reviews WHERE outcome = 'confirmed_ato'")
    sources = {r[0] for r in src_rows}
    expected = {}
    for u in adjacency:
        if u in sources:
            continue
        near1 = sorted(s for s in adjacency[u] if s in sources and s != u)
        if near1:
            expected[u] = (1, near1[0])
            continue
        near2 = sorted(s for x in adjacency[u] if x != u for s in adjacency[x] if s in sources and s != x)
        if near2:
            expected[u] = (2, near2[0])
    got = {r.user_id: (r.hops, r.nearest_source) for r in links.fraud_ring_exposure(spark, sf_dir).collect()}
    assert expected, "no exposed users in the data"
    assert got == expected


def test_devices_per_user_within_bounds(spark, sf_dir, duck):
    _, exact = duck_rows(duck, "SELECT user_id, count(DISTINCT device_id), count(DISTINCT ip_address) "
                               "FROM logins GROUP BY user_id")
    got = {r.user_id: (r.devices, r.ips) for r in sketches.approx_devices_per_user(spark, sf_dir).collect()}
    assert set(got) == {r[0] for r in exact}
    close = 0
    checks = 0
    for user_id, devices, ips in exact:
        for true, est in ((devices, got[user_id][0]), (ips, got[user_id][1])):
            checks += 1
            if true <= 1:
                assert est == true
            assert abs(est - true) <= 0.15 * true
            close += abs(est - true) <= max(0.05 * true, 0.5)
    assert close >= 0.95 * checks


def test_daily_active_users_within_bounds(spark, sf_dir, duck):
    _, exact = duck_rows(duck, """
        WITH d AS (SELECT DISTINCT CAST(login_datetime AS DATE) AS day FROM logins)
        SELECT d.day,
          (SELECT count(DISTINCT user_id) FROM logins WHERE CAST(login_datetime AS DATE) = d.day),
          (SELECT count(DISTINCT user_id) FROM logins
             WHERE CAST(login_datetime AS DATE) BETWEEN d.day - 29 AND d.day)
        FROM d""")
    got = {r.login_date: (r.dau, r.mau30) for r in sketches.approx_daily_active_users(spark, sf_dir).collect()}
    assert set(got) == {r[0] for r in exact}
    for day, dau, mau in exact:
        for true, est in ((dau, got[day][0]), (mau, got[day][1])):
            assert abs(est - true) <= (1 if true < 30 else 0.03 * true), (day, true, est)


def _within_rank(values, q, est):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, min(n - 1, int((q - 0.01) * n) - 1))]
    hi = values[min(n - 1, int((q + 0.01) * n))]
    return lo <= est <= hi


def test_login_gap_quantiles_within_rank_error(spark, sf_dir, duck):
    _, gaps = duck_rows(duck, """
        WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, device_type FROM logins)
        SELECT device_type, (epoch_us(login_datetime) - epoch_us(lag(login_datetime) OVER
               (PARTITION BY user_id ORDER BY login_datetime, login_id))) / 3600000000.0 FROM l""")
    groups = defaultdict(list)
    for device, gap in gaps:
        if gap is not None:
            groups[device].append(gap)
    rows = sketches.approx_login_gap_quantiles(spark, sf_dir).collect()
    assert {r.device_type for r in rows} == set(groups)
    for r in rows:
        assert r.logins == len(groups[r.device_type])
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(groups[r.device_type], q, est)


def test_deposit_amount_quantiles_within_rank_error(spark, sf_dir, duck):
    _, rows = duck_rows(duck, """
        SELECT currency, payment_method, CAST(amount AS DOUBLE) FROM deposits
        QUALIFY row_number() OVER (PARTITION BY deposit_id
                                   ORDER BY (status <> 'pending') DESC, status DESC) = 1""")
    groups = defaultdict(list)
    for cur, method, amount in rows:
        groups[(cur, method)].append(amount)
    got = sketches.approx_deposit_amount_quantiles(spark, sf_dir).collect()
    assert {(r.currency, r.payment_method) for r in got} == set(groups)
    for r in got:
        values = groups[(r.currency, r.payment_method)]
        assert r.deposits == len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(values, q, est)


def test_card_testing_ips_within_bounds(spark, data_root):
    from tests.compare import duck_views

    base = f"{data_root}/sf0.1"
    con = duck_views(base)
    _, exact = duck_rows(con, "SELECT ip_address, count(DISTINCT card_number_masked), "
                              "count(*) FILTER (WHERE status = 'failed') FROM deposits "
                              "WHERE ip_address IS NOT NULL GROUP BY 1")
    truth = {ip: (cards, failed) for ip, cards, failed in exact}
    got = {r.ip_address: (r.cards, r.failed) for r in sketches.approx_card_testing_ips(spark, base).collect()}
    for ip, (cards, failed) in truth.items():
        if cards >= 5:
            assert ip in got
        if cards < 4:
            assert ip not in got
    for ip, (cards, failed) in got.items():
        assert failed == truth[ip][1]
        assert abs(cards - truth[ip][0]) <= 0.05 * truth[ip][0]


def test_linked_reactivation_alerts_match_union_find(spark, data_root):
    from tests.compare import duck_views
    from tripwire.plans import reactivation

    base = f"{data_root}/sf0.1"
    duck = duck_views(base)
    members, _ = _exact_components(duck)
    cluster_of = {}
    for group in members.values():
        if len(group) >= 2:
            for u in group:
                cluster_of[u] = (min(group), len(group))
    _, conf = duck_rows(duck, "SELECT DISTINCT user_id FROM case_reviews WHERE outcome = 'confirmed_ato'")
    confirmed = {r[0] for r in conf}
    queue = {r.login_id: r for r in reactivation.dormant_reactivation_alerts(spark, base).collect()}
    got = {r.login_id: (r.cluster_id, r.cluster_size, r.confirmed_in_cluster)
           for r in links.linked_reactivation_alerts(spark, base).collect()}
    assert set(got) == set(queue) and got
    for login_id, row in queue.items():
        if row.user_id in cluster_of:
            cid, size = cluster_of[row.user_id]
            others = sum(1 for u, c in cluster_of.items() if c[0] == cid and u in confirmed and u != row.user_id)
            assert got[login_id] == (cid, size, others)
        else:
            assert got[login_id] == (None, None, 0)


def test_long_chain_is_one_component(spark):
    from tripwire.operators.graph import connected_components

    pairs = [(u, e) for u in range(2000) for e in (u, u + 1)]  # neighbours share an entity
    found = connected_components(spark.createDataFrame(pairs, "user_id long, entity long"))
    assert {tuple(r) for r in found.collect()} == {(u, 0) for u in range(2000)}


def test_empty_values_count_as_values(spark, tmp_path):
    from tripwire.plans.sketches import approx_devices_per_user
    from tripwire.sources.schema import LOGINS

    row = dict.fromkeys(LOGINS.column_names) | {"login_id": 1, "user_id": 1, "login_datetime": datetime(2024, 1, 1), "device_id": ""}
    spark.createDataFrame([row], LOGINS.schema).write.parquet(str(tmp_path / "logins.parquet"))
    assert [tuple(r) for r in approx_devices_per_user(spark, str(tmp_path)).collect()] == [(1, 1, 0)]


def test_mailbox_ignores_any_white_space(spark):
    from tripwire.functions.text import mailbox

    rows = spark.createDataFrame([("\t A.b+x@Mail.com\n",)], "email string")
    assert rows.select(mailbox(F.col("email"))).first()[0] == "a.b@mail.com"
