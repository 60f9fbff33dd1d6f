"""Reference SQL (DuckDB dialect) for the jobs on the worth of takeover signals."""

SIGNAL_POPULATION_BASELINE_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2, device_type, coalesce(useragent, 'unknown') AS agent FROM logins),
p AS (SELECT *, lag(login_datetime) OVER w AS before_at, lag(iso2) OVER w AS before_iso2,
             lag(device_type) OVER w AS before_type, lag(agent) OVER w AS before_agent
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_datetime, login_id)),
d AS (SELECT deposit_id, any_value(user_id) AS user_id,
             arg_max(payment_method, (status <> 'pending', status)) AS method,
             arg_max(dep_datetime, (status <> 'pending', status)) AS made_at, arg_max(status, (status <> 'pending', status)) AS status
      FROM deposits GROUP BY deposit_id),
near AS (SELECT login_id, count(*) AS n, count(*) FILTER (WHERE status = 'failed') AS failed
         FROM p JOIN d ON d.user_id = p.user_id AND made_at BETWEEN login_datetime AND login_datetime + INTERVAL 24 HOUR
         WHERE method IN ('debit card', 'credit card') GROUP BY login_id),
judged AS (
  SELECT p.login_id IN (SELECT login_id FROM case_reviews WHERE outcome = 'confirmed_ato' AND login_id IS NOT NULL) AS taken,
    unnest([
      {'signal': 'dormant_return', 'shown': datediff('month', before_at, login_datetime) >= 12},
      {'signal': 'country_changed', 'shown': iso2 <> before_iso2},
      {'signal': 'device_type_changed', 'shown': device_type <> before_type},
      {'signal': 'useragent_changed', 'shown': agent <> before_agent},
      {'signal': 'new_card', 'shown': EXISTS (FROM payment_methods m WHERE m.user_id = p.user_id AND m.card_number_masked IS NOT NULL
         AND m.registered_at BETWEEN login_datetime AND login_datetime + INTERVAL 24 HOUR)},
      {'signal': 'many_deposits', 'shown': coalesce(n, 0) > 5},
      {'signal': 'many_failures', 'shown': coalesce(failed, 0) > 2}]) AS s
  FROM p LEFT JOIN near USING (login_id) WHERE before_at IS NOT NULL)
SELECT s.signal, count(*) FILTER (WHERE s.shown) AS logins, count(*) FILTER (WHERE s.shown AND taken) AS takeovers,
       count(*) FILTER (WHERE s.shown) / count(*) AS login_share,
       count(*) FILTER (WHERE s.shown AND taken) / nullif(count(*) FILTER (WHERE taken), 0) AS takeover_share
FROM judged GROUP BY s.signal
"""

FINGERPRINT_FALSE_ALARM_CAUSES_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2, device_type, device_id, ip_address FROM logins),
p AS (SELECT *, lag(login_datetime) OVER w AS before_at, lag(iso2) OVER w AS before_iso2, lag(device_type) OVER w AS before_type
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_datetime, login_id)),
a AS (SELECT * FROM p WHERE iso2 <> before_iso2 AND device_type <> before_type AND datediff('hour', before_at, login_datetime) < 24),
judged AS (
  SELECT EXISTS (FROM l WHERE l.user_id = a.user_id AND (l.login_datetime, l.login_id) < (a.login_datetime, a.login_id) AND l.iso2 = a.iso2) AS known_country,
         EXISTS (FROM l WHERE l.user_id = a.user_id AND (l.login_datetime, l.login_id) < (a.login_datetime, a.login_id) AND l.device_id = a.device_id) AS known_device,
         (SELECT count(DISTINCT l.user_id) FROM l WHERE l.ip_address = a.ip_address AND l.login_datetime::date = a.login_datetime::date) >= 3 AS shared_address,
         (SELECT max((outcome = 'confirmed_ato')::int) FROM case_reviews c WHERE c.user_id = a.user_id AND outcome IS NOT NULL
            AND opened_at BETWEEN a.login_datetime AND a.login_datetime + INTERVAL 90 DAY) AS outcome
  FROM a)
SELECT known_country, known_device, shared_address, count(*) AS alerts, count(outcome) AS reviewed, count(*) FILTER (WHERE outcome = 1) AS confirmed
FROM judged GROUP BY ALL
"""
