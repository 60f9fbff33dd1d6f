"""Reference SQL (DuckDB dialect) for the jobs on rejected logins."""

LOGINS_AFTER_FAILED_BURSTS_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime FROM logins),
f AS (SELECT DISTINCT attempt_id, user_id, attempted_at, ip_address FROM login_failures)
SELECT l.login_id, l.user_id, l.login_datetime, count(*) AS failures, count(DISTINCT f.ip_address) AS addresses,
       EXISTS (FROM case_reviews c WHERE c.user_id = l.user_id AND c.outcome = 'confirmed_ato'
               AND c.opened_at BETWEEN l.login_datetime AND l.login_datetime + INTERVAL 90 DAY) AS confirmed_takeover
FROM l JOIN f ON f.user_id = l.user_id AND f.attempted_at BETWEEN l.login_datetime - INTERVAL 1 HOUR AND l.login_datetime
GROUP BY l.login_id, l.user_id, l.login_datetime HAVING count(*) >= 5
"""

CREDENTIAL_STUFFING_SOURCES_SQL = """
WITH f AS (SELECT DISTINCT attempt_id, user_id, attempted_at, ip_address, date_trunc('hour', attempted_at) AS hour_start
           FROM login_failures WHERE ip_address IS NOT NULL)
SELECT f.ip_address, f.hour_start, count(DISTINCT user_id) AS accounts, count(*) AS attempts,
       count(*) FILTER (WHERE user_id IS NULL) AS unknown_names,
       count(DISTINCT CASE WHEN EXISTS (
         FROM logins l WHERE l.user_id = f.user_id AND l.ip_address = f.ip_address
           AND l.login_datetime BETWEEN f.attempted_at AND f.attempted_at + INTERVAL 24 HOUR) THEN user_id END) AS breached_accounts
FROM f GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 10
"""
