"""Reference SQL (DuckDB dialect) for the integrity audits."""

AUDIT_PRIMARY_KEYS_SQL = """
SELECT 'users' AS table_name, 'user_id' AS column_name,
  (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL
                         GROUP BY user_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'logins', 'login_id',
  (SELECT count(*) FROM (SELECT login_id FROM logins WHERE login_id IS NOT NULL
                         GROUP BY login_id HAVING count(*) > 1))
UNION ALL SELECT 'payment_methods', 'pm_id',
  (SELECT count(*) FROM (SELECT pm_id FROM payment_methods WHERE pm_id IS NOT NULL
                         GROUP BY pm_id HAVING count(*) > 1))
UNION ALL SELECT 'deposits', 'deposit_id',
  (SELECT count(*) FROM (SELECT deposit_id FROM deposits WHERE deposit_id IS NOT NULL
                         GROUP BY deposit_id HAVING count(*) > 1))
"""

AUDIT_FOREIGN_KEYS_SQL = """
SELECT 'logins' AS table_name, 'user_id' AS column_name,
  (SELECT count(*) FROM logins c WHERE c.user_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id)) AS violations
UNION ALL SELECT 'payment_methods', 'user_id',
  (SELECT count(*) FROM payment_methods c WHERE c.user_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id))
UNION ALL SELECT 'deposits', 'user_id',
  (SELECT count(*) FROM deposits c WHERE c.user_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id))
UNION ALL SELECT 'deposits', 'pm_id',
  (SELECT count(*) FROM deposits c WHERE c.pm_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM payment_methods p WHERE p.pm_id = c.pm_id))
"""


def _not_null(table: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}"
        for c in cols
    )


AUDIT_NOT_NULL_SQL = "\nUNION ALL ".join([
    _not_null("users", ["user_id", "full_name", "email", "date_of_birth", "country",
                        "account_status", "kyc_status", "user_tier", "created_at"]),
    _not_null("logins", ["login_id", "user_id", "login_datetime", "ip_address", "device_id"]),
    _not_null("payment_methods", ["pm_id", "user_id", "payment_method", "registered_at"]),
    _not_null("deposits", ["deposit_id", "user_id", "amount", "currency", "amount_gbp",
                           "payment_method", "status", "dep_datetime"]),
])
