"""Reference SQL (DuckDB dialect) for the case file."""

CASE_EVIDENCE_TIMELINE_SQL = """
WITH d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id ORDER BY (status <> 'pending') DESC, status DESC) = 1),
e AS (
  SELECT DISTINCT user_id, 'login' AS event_type, login_id AS event_id, login_datetime AS event_at, ip_address, device_id,
         NULL AS card_number_masked, CAST(NULL AS DECIMAL(10, 2)) AS amount_gbp, NULL AS status FROM logins
  UNION ALL
  SELECT DISTINCT user_id, 'failed_login', attempt_id, attempted_at, ip_address, device_id, NULL, NULL, NULL FROM login_failures
  UNION ALL
  SELECT user_id, 'instrument_added', pm_id, registered_at, NULL, NULL, card_number_masked, NULL, NULL FROM payment_methods
  UNION ALL
  SELECT user_id, 'deposit', deposit_id, dep_datetime, ip_address, NULL, card_number_masked, amount_gbp, status FROM d)
SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY event_at, event_type, event_id) AS event_no,
       c.user_id, event_type, event_id, event_at, ip_address, device_id, card_number_masked, amount_gbp, e.status
FROM case_reviews c JOIN e ON e.user_id = c.user_id AND event_at BETWEEN opened_at - INTERVAL 90 DAY AND opened_at
"""
