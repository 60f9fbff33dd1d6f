"""Reference SQL (DuckDB dialect) for the deposit analytics."""

_D = """WITH d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id
                             ORDER BY (status <> 'pending') DESC, status DESC) = 1)"""

DEPOSIT_DAILY_TOTALS_SQL = _D + """
SELECT CAST(dep_datetime AS DATE) AS dep_date, currency, status, count(*) AS deposits,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS amount, CAST(sum(amount_gbp) AS DECIMAL(20, 2)) AS amount_gbp
FROM d GROUP BY ALL
"""

PAYMENT_METHOD_FAILURE_RATES_SQL = _D + """
SELECT CAST(date_trunc('month', dep_datetime) AS DATE) AS month_start, payment_method,
       count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM d GROUP BY ALL
"""

DEPOSIT_VELOCITY_1H_SQL = _D + """
SELECT a.deposit_id, a.user_id, a.dep_datetime, count(*) AS deposits_1h,
       count(*) FILTER (WHERE o.status = 'failed') AS failed_1h,
       CAST(sum(o.amount_gbp) AS DECIMAL(20, 2)) AS amount_gbp_1h
FROM d a JOIN d o ON o.user_id = a.user_id
  AND o.dep_datetime BETWEEN a.dep_datetime - INTERVAL 1 HOUR AND a.dep_datetime
GROUP BY a.deposit_id, a.user_id, a.dep_datetime
"""

FAILED_DEPOSIT_BURSTS_SQL = _D + """,
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dep_datetime, deposit_id) AS rn,
             row_number() OVER (PARTITION BY user_id, status = 'failed'
                                ORDER BY dep_datetime, deposit_id) AS rs
      FROM d),
g AS (SELECT *, rn - rs AS grp FROM o WHERE status = 'failed')
SELECT user_id, arg_min(deposit_id, (dep_datetime, deposit_id)) AS first_deposit_id,
       arg_max(deposit_id, (dep_datetime, deposit_id)) AS last_deposit_id,
       min(dep_datetime) AS burst_start, max(dep_datetime) AS burst_end,
       count(*) AS failures, count(DISTINCT card_number_masked) AS distinct_cards
FROM g GROUP BY user_id, grp HAVING count(*) >= 3
"""

SUCCESS_AFTER_FAILURES_SQL = _D + """
SELECT a.deposit_id, a.user_id, a.dep_datetime, a.amount, count(*) AS prior_failures,
       count(DISTINCT f.card_number_masked) AS prior_cards
FROM d a JOIN d f ON f.user_id = a.user_id AND f.status = 'failed'
  AND f.dep_datetime >= a.dep_datetime - INTERVAL 10 MINUTE AND f.dep_datetime < a.dep_datetime
WHERE a.status = 'approved'
GROUP BY a.deposit_id, a.user_id, a.dep_datetime, a.amount HAVING count(*) >= 2
"""

UNREGISTERED_CARD_DEPOSITS_SQL = _D + """
SELECT deposit_id, user_id, card_number_masked, status, amount, dep_datetime FROM d
WHERE payment_method IN ('debit card', 'credit card') AND card_number_masked IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payment_methods p WHERE p.user_id = d.user_id
                  AND p.card_number_masked = d.card_number_masked)
"""

DEPOSIT_CURRENCY_MISMATCH_SQL = _D + """
SELECT d.deposit_id, d.user_id, u.country, g.currency AS home_currency, d.currency, d.amount
FROM d JOIN users u ON u.user_id = d.user_id JOIN country_geo g ON g.iso2 = u.country
WHERE d.currency <> g.currency
"""

UNVERIFIED_KYC_DEPOSITS_SQL = _D + """
SELECT u.user_id, u.kyc_status, count(*) AS deposits,
       count(*) FILTER (WHERE d.status = 'approved') AS approved,
       CAST(coalesce(sum(d.amount_gbp) FILTER (WHERE d.status = 'approved'), 0) AS DECIMAL(20, 2))
         AS approved_gbp,
       max(d.dep_datetime) AS last_deposit
FROM users u JOIN d ON d.user_id = u.user_id
WHERE u.kyc_status <> 'verified' GROUP BY u.user_id, u.kyc_status
"""

CARD_FIRST_USE_LATENCY_SQL = _D + """
SELECT p.pm_id, p.user_id, p.registered_at, min(d.dep_datetime) AS first_deposit,
       (epoch_us(min(d.dep_datetime)) - epoch_us(p.registered_at)) / 60000000.0 AS minutes_to_first_use,
       count(d.deposit_id) AS deposits
FROM payment_methods p LEFT JOIN d ON d.pm_id = p.pm_id
GROUP BY p.pm_id, p.user_id, p.registered_at
"""

UNVERIFIED_INSTRUMENT_DEPOSITS_SQL = _D + """
SELECT user_id, CAST(date_trunc('month', dep_datetime) AS DATE) AS month_start, count(*) AS deposits,
       CAST(sum(amount_gbp) AS DECIMAL(20, 2)) AS amount_gbp, count(DISTINCT card_number_masked) AS cards
FROM d WHERE status = 'approved' AND pm_verification = false GROUP BY ALL
"""

DEPOSIT_LOGIN_LATENCY_SQL = _D + """,
l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2, device_type FROM logins),
m AS (
  SELECT d.deposit_id, d.user_id, d.dep_datetime,
         arg_max(l.login_id, (l.login_datetime, l.login_id)) AS login_id
  FROM d LEFT JOIN l ON l.user_id = d.user_id AND l.login_datetime <= d.dep_datetime
  GROUP BY d.deposit_id, d.user_id, d.dep_datetime)
SELECT m.deposit_id, m.user_id, m.dep_datetime, m.login_id,
       (epoch_us(m.dep_datetime) - epoch_us(l.login_datetime)) / 1000000.0 AS seconds_since_login,
       l.iso2 AS login_iso2, l.device_type AS login_device_type
FROM m LEFT JOIN l ON l.login_id = m.login_id
"""

NEW_DEVICE_HIGH_VALUE_DEPOSITS_SQL = _D + """,
l AS (SELECT DISTINCT login_id, user_id, login_datetime, device_id FROM logins),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_datetime, login_id) AS rn
      FROM l),
n AS (SELECT * FROM s WHERE rn > 1 AND device_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.device_id = s.device_id
          AND (e.login_datetime < s.login_datetime
               OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id))))
SELECT d.deposit_id, n.login_id, n.user_id, d.amount_gbp, n.device_id,
       (epoch_us(d.dep_datetime) - epoch_us(n.login_datetime)) / 60000000.0 AS minutes_after
FROM n JOIN d ON d.user_id = n.user_id AND d.status = 'approved' AND d.amount_gbp >= 500
  AND d.dep_datetime BETWEEN n.login_datetime AND n.login_datetime + INTERVAL 1 HOUR
"""

CARD_REGISTRATION_VELOCITY_SQL = """
WITH c AS (
  SELECT a.user_id, a.pm_id, a.registered_at AS t, count(*) AS n
  FROM payment_methods a JOIN payment_methods b ON b.user_id = a.user_id
    AND b.registered_at BETWEEN a.registered_at AND a.registered_at + INTERVAL 24 HOUR
  GROUP BY a.user_id, a.pm_id, a.registered_at)
SELECT user_id, count(*) AS registrations, max(n) AS max_in_24h,
       arg_min(t, (-n, t)) AS peak_start
FROM c GROUP BY user_id
"""
