"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""


_D = """WITH d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id
                             ORDER BY (status <> 'pending') DESC, status DESC) = 1)"""

STREAMING_LOGIN_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM logins)
SELECT date_trunc('hour', login_datetime) AS window_start,
       date_trunc('hour', login_datetime) + INTERVAL 1 HOUR AS window_end,
       iso2, count(*) AS logins, count(DISTINCT user_id) AS users
FROM l GROUP BY 1, 2, 3
"""

STREAMING_DEPOSIT_BURSTS_SQL = _D + """
SELECT user_id,
       date_trunc('hour', dep_datetime) + CAST(floor(minute(dep_datetime) / 10) * 10 AS INTEGER)
         * INTERVAL 1 MINUTE AS window_start,
       count(*) AS deposits, count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(sum(amount_gbp) AS DECIMAL(20, 2)) AS amount_gbp
FROM d GROUP BY 1, 2 HAVING count(*) >= 5
"""

STREAMING_FIRST_SEEN_COUNTRY_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2 FROM logins)
SELECT s.login_id, s.user_id, s.login_datetime, s.iso2,
       (SELECT arg_max(e.iso2, (e.login_datetime, e.login_id)) FROM l e
        WHERE e.user_id = s.user_id AND e.iso2 IS NOT NULL
          AND (e.login_datetime < s.login_datetime
               OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id))) AS prev_country
FROM l s
WHERE s.iso2 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.iso2 = s.iso2
                    AND (e.login_datetime < s.login_datetime
                         OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id)))
  AND EXISTS (SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.iso2 IS NOT NULL
                AND (e.login_datetime < s.login_datetime
                     OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id)))
"""

STREAMING_NEW_DEVICE_CARD_ADDS_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, device_id FROM logins),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_datetime, login_id) AS rn FROM l),
n AS (SELECT * FROM s WHERE rn > 1 AND device_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.device_id = s.device_id
          AND (e.login_datetime < s.login_datetime
               OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id))))
SELECT p.pm_id, n.login_id, n.user_id, n.device_id,
       (epoch_us(p.registered_at) - epoch_us(n.login_datetime)) / 60000000.0 AS minutes_after
FROM n JOIN payment_methods p ON p.user_id = n.user_id
  AND p.registered_at BETWEEN n.login_datetime AND n.login_datetime + INTERVAL 1 HOUR
"""

STREAMING_DEPOSIT_HOLDS_SQL = _D + """,
l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2, device_type FROM logins),
s AS (
  SELECT *, lag(login_datetime) OVER w AS before, lag(iso2) OVER w AS iso2_before, lag(device_type) OVER w AS device_before
  FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_datetime, login_id)),
h AS (
  SELECT d.*, 'fingerprint_change' AS reason, s.login_id, s.login_datetime
  FROM d JOIN s USING (user_id)
  WHERE s.iso2 <> iso2_before AND device_type <> device_before AND date_diff('hour', before, login_datetime) < 24
    AND dep_datetime BETWEEN login_datetime AND login_datetime + INTERVAL 30 MINUTE
  UNION ALL
  SELECT d.*, 'new_card_after_dormancy', s.login_id, s.login_datetime
  FROM d JOIN s USING (user_id)
  WHERE date_diff('month', before, login_datetime) >= 12 AND payment_method IN ('debit card', 'credit card')
    AND dep_datetime BETWEEN login_datetime AND login_datetime + INTERVAL 24 HOUR
    AND EXISTS (FROM payment_methods p WHERE p.user_id = d.user_id AND p.card_number_masked = d.card_number_masked
                AND p.registered_at BETWEEN s.login_datetime AND d.dep_datetime))
SELECT deposit_id, reason, user_id, dep_datetime, amount_gbp, arg_max(login_id, (login_datetime, login_id)) AS login_id
FROM h GROUP BY ALL
"""
