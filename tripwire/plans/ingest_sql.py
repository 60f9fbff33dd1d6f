"""Reference SQL (DuckDB dialect) for the ingestion counts."""

ACCOUNT_DATA_INGEST_SQL = """
WITH u AS (
  SELECT *, CASE WHEN user_id IS NULL OR full_name IS NULL OR email IS NULL
                   OR date_of_birth IS NULL OR country IS NULL OR account_status IS NULL
                   OR kyc_status IS NULL OR user_tier IS NULL OR created_at IS NULL
                 THEN 1 ELSE 0 END AS bad FROM users),
l AS (
  SELECT *, CASE WHEN login_id IS NULL OR user_id IS NULL OR login_datetime IS NULL
                   OR ip_address IS NULL OR device_id IS NULL
                   OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
                 THEN 1 ELSE 0 END AS bad FROM logins),
p AS (
  SELECT *, CASE WHEN pm_id IS NULL OR user_id IS NULL OR payment_method IS NULL
                   OR registered_at IS NULL
                   OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
                 THEN 1 ELSE 0 END AS bad FROM payment_methods),
d AS (
  SELECT *, CASE WHEN deposit_id IS NULL OR user_id IS NULL OR amount IS NULL
                   OR currency IS NULL OR amount_gbp IS NULL OR payment_method IS NULL
                   OR status IS NULL OR dep_datetime IS NULL
                   OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
                   OR (pm_id IS NOT NULL AND pm_id NOT IN
                       (SELECT pm_id FROM payment_methods WHERE pm_id IS NOT NULL))
                 THEN 1 ELSE 0 END AS bad FROM deposits)
SELECT 'users' AS table_name, count(*) AS rows_read, sum(bad) AS rows_quarantined,
       count(DISTINCT CASE WHEN bad = 0 THEN user_id END) AS rows_loaded FROM u
UNION ALL SELECT 'logins', count(*), sum(bad), count(DISTINCT CASE WHEN bad = 0 THEN login_id END) FROM l
UNION ALL SELECT 'payment_methods', count(*), sum(bad),
                 count(DISTINCT CASE WHEN bad = 0 THEN pm_id END) FROM p
UNION ALL SELECT 'deposits', count(*), sum(bad),
                 count(DISTINCT CASE WHEN bad = 0 THEN deposit_id END) FROM d
"""
