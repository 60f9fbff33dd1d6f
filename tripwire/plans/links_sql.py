"""Reference SQL (DuckDB dialect) for the link reports."""

SHARED_CARD_ACCOUNTS_SQL = """
SELECT card_bin, card_number_masked, count(DISTINCT user_id) AS user_count, count(*) AS registrations,
       min(registered_at) AS first_registered
FROM payment_methods WHERE card_bin IS NOT NULL AND card_number_masked IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 2
"""

SHARED_EMAIL_ACCOUNTS_SQL = """
WITH e AS (SELECT user_id, created_at, translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS m FROM users WHERE email IS NOT NULL),
n AS (SELECT user_id, created_at,
             CASE WHEN strpos(m, '@') > 0
                  THEN split_part(split_part(m, '@', 1), '+', 1) || substr(m, strpos(m, '@'))
                  ELSE split_part(m, '+', 1) END AS email_norm FROM e)
SELECT email_norm, count(DISTINCT user_id) AS user_count, min(created_at) AS first_created
FROM n GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""

ATTACKER_DEVICE_REUSE_SQL = """
WITH c AS (SELECT case_id, user_id, opened_at FROM case_reviews WHERE outcome = 'confirmed_ato'),
l AS (SELECT * FROM logins WHERE device_id IS NOT NULL),
d AS (SELECT c.case_id, c.user_id, c.opened_at, l.device_id, max(l.login_datetime) AS last_used
      FROM c JOIN l ON l.user_id = c.user_id
        AND l.login_datetime BETWEEN c.opened_at - INTERVAL 90 DAY AND c.opened_at
      GROUP BY ALL),
o AS (SELECT d.case_id, d.device_id, count(DISTINCT l.user_id) AS other_accounts,
             count(DISTINCT l.login_id) AS other_logins, min(l.login_datetime) AS first_other_login,
             count(DISTINCT CASE WHEN l.user_id IN (SELECT user_id FROM c) THEN l.user_id END)
               AS other_confirmed_accounts
      FROM d JOIN l ON l.device_id = d.device_id AND l.user_id <> d.user_id
        AND l.login_datetime BETWEEN d.opened_at - INTERVAL 90 DAY AND d.opened_at + INTERVAL 90 DAY
      GROUP BY d.case_id, d.device_id)
SELECT d.case_id, d.user_id, d.device_id, d.last_used,
       coalesce(o.other_accounts, 0) AS other_accounts, coalesce(o.other_logins, 0) AS other_logins,
       o.first_other_login, coalesce(o.other_confirmed_accounts, 0) AS other_confirmed_accounts
FROM d LEFT JOIN o ON o.case_id = d.case_id AND o.device_id = d.device_id
"""
