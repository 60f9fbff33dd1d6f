"""Reference SQL (DuckDB dialect) for the keyed tables."""

LOGIN_FEED_UPSERT_SQL = "SELECT DISTINCT * FROM logins"

DEPOSIT_STATE_UPSERT_SQL = """
SELECT * FROM deposits
QUALIFY row_number() OVER (PARTITION BY deposit_id
                           ORDER BY (status <> 'pending') DESC, status DESC) = 1
"""
