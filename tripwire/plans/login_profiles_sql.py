"""Reference SQL (DuckDB dialect) for the login analytics."""

_DISTINCT = "WITH l AS (SELECT DISTINCT * FROM logins)"
_SEQ = """WITH l AS (SELECT DISTINCT * FROM logins),
s AS (
  SELECT *, lag(login_datetime) OVER w AS prev_dt, lag(login_id) OVER w AS prev_id,
         lag(iso2) OVER w AS prev_iso2, lag(device_type) OVER w AS prev_device_type,
         lag(useragent) OVER w AS prev_useragent, lag(ip_address) OVER w AS prev_ip_address,
         lag(isp) OVER w AS prev_isp, lag(device_id) OVER w AS prev_device_id
  FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_datetime, login_id))"""

DAILY_LOGIN_ACTIVITY_SQL = _DISTINCT + """
SELECT CAST(login_datetime AS DATE) AS login_date, count(*) AS logins,
       count(DISTINCT user_id) AS active_users, count(DISTINCT device_id) AS devices,
       CAST(count(*) FILTER (WHERE iso2 IS NOT NULL AND iso2 <> 'GB') AS DOUBLE) / count(*)
         AS foreign_share
FROM l GROUP BY 1
"""

COUNTRY_DEVICE_MIX_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', login_datetime) AS DATE) AS month_start, iso2, device_type,
       count(*) AS logins, count(DISTINCT user_id) AS users
FROM l GROUP BY ALL
"""

DORMANCY_GAP_HISTOGRAM_SQL = _SEQ + """
SELECT CAST((year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime) - month(prev_dt)
            AS BIGINT) AS gap_months,
       count(*) AS logins, count(DISTINCT user_id) AS users, max(login_datetime) AS latest
FROM s WHERE prev_dt IS NOT NULL GROUP BY 1
"""

DORMANT_RETURNS_SQL = _SEQ + """
SELECT login_id, user_id, prev_dt AS prev_login_datetime, login_datetime,
       CAST((year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime) - month(prev_dt)
            AS BIGINT) AS gap_months,
       coalesce(useragent, 'unknown') <> coalesce(prev_useragent, 'unknown') AS useragent_changed,
       device_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.device_id = s.device_id
           AND (e.login_datetime < s.login_datetime
                OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id))
       ) AS device_seen_before
FROM s
WHERE (year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime) - month(prev_dt) >= 12
"""

USER_LAST_LOGIN_STATE_SQL = _DISTINCT + """
SELECT user_id, login_id, login_datetime, iso2, device_type, device_id, useragent, n AS logins
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY login_datetime DESC,
                                   login_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM l)
WHERE rn = 1
"""

FIRST_SEEN_ATTRIBUTES_SQL = _DISTINCT + """,
a AS (
  SELECT user_id, 'ip_address' AS attribute, ip_address AS value, login_datetime, login_id FROM l
  UNION ALL SELECT user_id, 'isp', isp, login_datetime, login_id FROM l
  UNION ALL SELECT user_id, 'device_id', device_id, login_datetime, login_id FROM l)
SELECT user_id, attribute, value, min(login_datetime) AS first_seen,
       max(login_datetime) AS last_seen, count(DISTINCT login_id) AS login_count
FROM a WHERE value IS NOT NULL GROUP BY ALL
"""

_NEW = """({c} IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM l e WHERE e.user_id = s.user_id AND e.{c} = s.{c}
      AND (e.login_datetime < s.login_datetime
           OR (e.login_datetime = s.login_datetime AND e.login_id < s.login_id))))"""

NEW_ATTRIBUTE_LOGINS_SQL = _SEQ + f"""
SELECT login_id, user_id, login_datetime,
       {_NEW.format(c="ip_address")} AS new_ip,
       {_NEW.format(c="isp")} AS new_isp,
       {_NEW.format(c="device_id")} AS new_device,
       (ip_address IS DISTINCT FROM prev_ip_address OR isp IS DISTINCT FROM prev_isp
        OR device_id IS DISTINCT FROM prev_device_id OR iso2 IS DISTINCT FROM prev_iso2
        OR device_type IS DISTINCT FROM prev_device_type) AS changed_any
FROM s WHERE prev_dt IS NOT NULL
"""

LOGIN_SESSIONS_SQL = _SEQ + """,
t AS (SELECT *, sum(CASE WHEN prev_dt IS NULL OR login_datetime > prev_dt + INTERVAL 30 MINUTE
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY login_datetime, login_id
                        ROWS UNBOUNDED PRECEDING) AS sess FROM s)
SELECT user_id, min(login_datetime) AS session_start, max(login_datetime) AS session_end,
       count(*) AS logins, count(DISTINCT device_id) AS devices, count(DISTINCT iso2) AS countries
FROM t GROUP BY user_id, sess
"""

IMPOSSIBLE_TRAVEL_SQL = _SEQ + """,
p AS (
  SELECT s.login_id, s.user_id, s.login_datetime, s.prev_iso2, s.iso2,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(c.latitude - pc.latitude) / 2), 2)
           + cos(radians(pc.latitude)) * cos(radians(c.latitude))
             * pow(sin(radians(c.longitude - pc.longitude) / 2), 2))) AS distance_km,
         (epoch_us(s.login_datetime) - epoch_us(s.prev_dt)) / 3600000000.0 AS hours
  FROM s JOIN country_geo c ON c.iso2 = s.iso2 JOIN country_geo pc ON pc.iso2 = s.prev_iso2
  WHERE s.iso2 <> s.prev_iso2)
SELECT *, CASE WHEN hours = 0 THEN NULL ELSE distance_km / hours END AS speed_kmh
FROM p WHERE hours = 0 OR distance_km / hours > 900
"""

SHARED_DEVICE_ACCOUNTS_SQL = """
SELECT device_id, count(DISTINCT user_id) AS user_count, count(DISTINCT login_id) AS login_count,
       min(login_datetime) AS first_seen, max(login_datetime) AS last_seen
FROM logins WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT user_id) >= 2
"""

SHARED_IP_ACCOUNTS_SQL = """
SELECT ip_address, CAST(login_datetime AS DATE) AS login_date,
       count(DISTINCT user_id) AS user_count, count(DISTINCT login_id) AS login_count
FROM logins WHERE ip_address IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 3
"""

BUSIEST_ACCOUNTS_BY_MONTH_SQL = _DISTINCT + """,
m AS (SELECT CAST(date_trunc('month', login_datetime) AS DATE) AS month_start, user_id,
             count(*) AS logins, count(DISTINCT device_id) AS devices FROM l GROUP BY 1, 2)
SELECT month_start, CAST(rank_no AS INTEGER) AS rank_no, user_id, logins, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY logins DESC, user_id) AS rank_no
  FROM m) WHERE rank_no <= 10
"""

_FLAGS = _SEQ + """,
f AS (SELECT *,
        coalesce(iso2 <> prev_iso2 AND device_type <> prev_device_type
                 AND date_diff('hour', prev_dt, login_datetime) < 24, false) AS trig,
        coalesce((year(login_datetime) - year(prev_dt)) * 12 + month(login_datetime)
                 - month(prev_dt) >= 12, false) AS dorm
      FROM s)"""

ALERT_VOLUME_BY_DAY_SQL = _FLAGS + """
SELECT CAST(login_datetime AS DATE) AS login_date,
       count(*) FILTER (WHERE trig) AS fingerprint_triggers,
       count(*) FILTER (WHERE dorm) AS dormant_returns
FROM f GROUP BY 1 HAVING count(*) FILTER (WHERE trig) > 0 OR count(*) FILTER (WHERE dorm) > 0
"""

FINGERPRINT_TRANSITION_MATRIX_SQL = _SEQ + """
SELECT CAST(date_trunc('month', login_datetime) AS DATE) AS month_start,
       prev_device_type AS prev_device, device_type AS current_device,
       coalesce(iso2 <> prev_iso2, false) AS country_changed,
       count(*) AS transitions, count(DISTINCT user_id) AS users
FROM s WHERE prev_dt IS NOT NULL AND date_diff('hour', prev_dt, login_datetime) < 24
GROUP BY ALL
"""

INACTIVE_STATUS_LOGINS_SQL = _DISTINCT + """
SELECT l.login_id, l.user_id, l.login_datetime, u.account_status, u.suspension_reason,
       l.iso2, l.device_id
FROM l JOIN users u ON u.user_id = l.user_id
WHERE l.login_datetime > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
  AND l.login_datetime <= TIMESTAMP '2025-01-01 00:00:00'
  AND u.account_status IN ('suspended', 'closed')
"""
