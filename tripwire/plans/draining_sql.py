"""Reference SQL (DuckDB dialect) for the draining splits."""

_TRIGGERS = """WITH l AS (SELECT DISTINCT login_id, user_id, login_datetime, iso2, device_type FROM logins),
d AS (
  SELECT * FROM deposits
  QUALIFY row_number() OVER (PARTITION BY deposit_id
                             ORDER BY (status <> 'pending') DESC, status DESC) = 1),
s AS (SELECT *, lag(login_datetime) OVER w AS prev_dt, lag(iso2) OVER w AS prev_iso2,
             lag(device_type) OVER w AS prev_device
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY login_datetime, login_id)),
t AS (SELECT user_id, login_id, login_datetime AS t FROM s
      WHERE iso2 <> prev_iso2 AND device_type <> prev_device
        AND date_diff('hour', prev_dt, login_datetime) < 24)"""


def _horizon(name: str, interval: str) -> str:
    inside = f"d.dep_datetime <= t.t + INTERVAL {interval}"
    return (f"count(d.deposit_id) FILTER (WHERE {inside}) AS approved_{name},\n"
            f"       CAST(coalesce(sum(d.amount) FILTER (WHERE {inside}), 0) AS DECIMAL(20, 2))"
            f" AS approved_amount_{name}")


MULTI_HORIZON_DRAINING_SQL = _TRIGGERS + f"""
SELECT t.login_id, t.user_id,
       {_horizon("30m", "30 MINUTE")},
       {_horizon("2h", "2 HOUR")},
       {_horizon("6h", "6 HOUR")},
       {_horizon("24h", "24 HOUR")}
FROM t LEFT JOIN d ON d.user_id = t.user_id AND d.status = 'approved'
  AND d.dep_datetime BETWEEN t.t AND t.t + INTERVAL 24 HOUR
GROUP BY t.login_id, t.user_id
"""

STORED_VS_NEW_CARD_DRAINING_SQL = _TRIGGERS + """,
k AS (
  SELECT t.login_id, d.deposit_id, d.amount,
         CASE WHEN bool_or(p.registered_at < t.t) THEN 'stored'
              WHEN bool_or(p.registered_at BETWEEN t.t AND t.t + INTERVAL 30 MINUTE) THEN 'new'
              ELSE 'other' END AS kind
  FROM t JOIN d ON d.user_id = t.user_id AND d.dep_datetime BETWEEN t.t AND t.t + INTERVAL 30 MINUTE
  LEFT JOIN payment_methods p ON p.user_id = t.user_id AND p.card_number_masked = d.card_number_masked
  GROUP BY t.login_id, d.deposit_id, d.amount)
SELECT t.login_id, t.user_id,
       count(*) FILTER (WHERE k.kind = 'stored') AS stored_card_deposits,
       count(*) FILTER (WHERE k.kind = 'new') AS new_card_deposits,
       count(*) FILTER (WHERE k.kind = 'other') AS other_deposits,
       CAST(coalesce(sum(k.amount) FILTER (WHERE k.kind = 'stored'), 0) AS DECIMAL(20, 2)) AS stored_amount,
       CAST(coalesce(sum(k.amount) FILTER (WHERE k.kind = 'new'), 0) AS DECIMAL(20, 2)) AS new_amount
FROM t LEFT JOIN k ON k.login_id = t.login_id
GROUP BY t.login_id, t.user_id
"""
