"""Audits and ingestion against reference SQL."""

import pytest

from tests.compare import assert_same
from tripwire.plans import audit, audit_sql, ingest, ingest_sql

CASES = [
    (audit.audit_primary_keys, audit_sql.AUDIT_PRIMARY_KEYS_SQL),
    (audit.audit_foreign_keys, audit_sql.AUDIT_FOREIGN_KEYS_SQL),
    (audit.audit_not_null, audit_sql.AUDIT_NOT_NULL_SQL),
    (ingest.account_data_ingest, ingest_sql.ACCOUNT_DATA_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_ingest_rerun_is_unchanged(spark, sf_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(ingest.ingest_account_tables(spark, sf_dir, out).collect())
    before = sorted(ingest.ingested(spark, out, "tables/deposits").collect())
    second = sorted(ingest.ingest_account_tables(spark, sf_dir, out).collect())
    assert first == second
    assert sorted(ingest.ingested(spark, out, "tables/deposits").collect()) == before
    assert sorted(ingest.ingested(spark, out, "report").collect()) == first
    q = ingest.ingested(spark, out, "quarantine/logins")
    assert q.count() > 0 and q.where("rule is null").count() == 0
