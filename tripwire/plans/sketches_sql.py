"""Reference SQL (DuckDB dialect) for the one approximate report whose result is exact here."""

HEAVY_HITTER_IPS_SQL = """
SELECT ip_address, count(*) AS est_logins FROM logins WHERE ip_address IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.001 * (SELECT count(*) FROM logins)
"""
