"""Reference SQL (DuckDB dialect) for the case analytics and rule calibration."""

CASE_REVIEW_BACKLOG_SQL = """
SELECT source, count(*) AS open_cases, min(opened_at) AS oldest_opened, count(DISTINCT user_id) AS users
FROM case_reviews WHERE closed_at IS NULL GROUP BY source
"""

CONFIRMED_LOSS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month_start, count(*) AS cases,
       count(DISTINCT user_id) AS users, CAST(sum(loss_gbp) AS DECIMAL(20, 2)) AS loss_gbp
FROM case_reviews WHERE outcome = 'confirmed_ato' GROUP BY 1
"""

THRESHOLD_CALIBRATION_GRID_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime FROM logins),
d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id
                             ORDER BY (status <> 'pending') DESC, status DESC) = 1),
s AS (SELECT *, lag(login_datetime) OVER (PARTITION BY user_id ORDER BY login_datetime, login_id) AS prev_dt
      FROM l),
t AS (SELECT user_id, login_id, login_datetime AS t,
             (year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime) - month(prev_dt) AS gap
      FROM s WHERE prev_dt IS NOT NULL),
grid AS (SELECT m AS min_months, h AS window_hours
         FROM (VALUES (6), (9), (12), (18), (24)) mm(m), (VALUES (1), (6), (24), (72)) hh(h)),
q AS (
  SELECT g.min_months, g.window_hours, t.user_id, t.login_id
  FROM grid g JOIN t ON t.gap >= g.min_months
  JOIN d ON d.user_id = t.user_id AND d.payment_method IN ('debit card', 'credit card')
        AND d.dep_datetime BETWEEN t.t AND t.t + g.window_hours * INTERVAL 1 HOUR
  LEFT JOIN payment_methods p ON p.user_id = t.user_id AND p.card_number_masked = d.card_number_masked
  GROUP BY g.min_months, g.window_hours, t.user_id, t.login_id, t.t
  HAVING count(DISTINCT CASE WHEN p.registered_at < t.t THEN p.card_number_masked END) = 0
     AND count(DISTINCT CASE WHEN p.registered_at BETWEEN t.t AND t.t + g.window_hours * INTERVAL 1 HOUR
                             THEN p.card_number_masked END) >= 1),
c AS (SELECT DISTINCT user_id FROM case_reviews WHERE outcome = 'confirmed_ato')
SELECT CAST(g.min_months AS INTEGER) AS min_months, CAST(g.window_hours AS INTEGER) AS window_hours,
       count(q.login_id) AS alerts, count(DISTINCT q.user_id) AS alerted_users,
       count(DISTINCT c.user_id) AS confirmed_users
FROM grid g LEFT JOIN q ON q.min_months = g.min_months AND q.window_hours = g.window_hours
LEFT JOIN c ON c.user_id = q.user_id
GROUP BY g.min_months, g.window_hours
"""

REACTIVATION_CARD_REUSE_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime FROM logins),
d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id
                             ORDER BY (status <> 'pending') DESC, status DESC) = 1),
s AS (SELECT *, lag(login_datetime) OVER (PARTITION BY user_id ORDER BY login_datetime, login_id) AS prev_dt
      FROM l),
r AS (SELECT DISTINCT user_id, login_datetime AS t FROM s
      WHERE (year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime) - month(prev_dt) >= 12),
used AS (SELECT DISTINCT r.user_id, r.t, d.card_number_masked AS card FROM r JOIN d
         ON d.user_id = r.user_id AND d.payment_method IN ('debit card', 'credit card')
         AND d.card_number_masked IS NOT NULL AND d.dep_datetime BETWEEN r.t AND r.t + INTERVAL 24 HOUR),
new AS (SELECT * FROM used u WHERE EXISTS (
          SELECT 1 FROM payment_methods p WHERE p.user_id = u.user_id AND p.card_number_masked = u.card
            AND p.registered_at BETWEEN u.t AND u.t + INTERVAL 24 HOUR))
SELECT n.user_id, n.card AS card_number_masked, n.t AS first_return, min(u.t) AS next_return
FROM new n JOIN used u ON u.user_id = n.user_id AND u.card = n.card AND u.t > n.t
GROUP BY 1, 2, 3
"""
