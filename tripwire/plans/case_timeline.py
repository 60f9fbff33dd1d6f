"""The investigator's file: what happened on an account before a fraud case was opened."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import current_deposits_of, distinct_logins
from tripwire.operators.range_join import range_join
from tripwire.operators.window_totals import running_sums
from tripwire.plans import inputs

DETAILS = {"ip_address": "string", "device_id": "string", "card_number_masked": "string", "amount_gbp": "decimal(10,2)", "status": "string"}


def _events(rows: DataFrame, kind: str, key: str, at: str, details: list[str]) -> DataFrame:
    own = [F.col(c) if c in details else F.lit(None).cast(t).alias(c) for c, t in DETAILS.items()]
    return rows.select("user_id", F.lit(kind).alias("event_type"), F.col(key).alias("event_id"), F.col(at).alias("event_at"), *own)


def case_evidence_timeline(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """Every login, rejected login, new instrument and deposit of the account in the
    ``horizon`` before each case, numbered in order.

    An event before two cases is in both files.  The numbers are running counts over
    hours, so the file of a busy account is not put in order by one task."""
    cases = inputs.case_reviews(spark, base_dir).select("case_id", "user_id", "opened_at")

    def mine(rows: DataFrame) -> DataFrame:
        return rows.join(cases.select("user_id").distinct(), "user_id", "left_semi")

    deposits = inputs.deposits_raw(spark, base_dir).select(
        "deposit_id", "user_id", "dep_datetime", "ip_address", "card_number_masked", "amount_gbp", "status"
    )
    events = [
        _events(distinct_logins(mine(inputs.logins(spark, base_dir))), "login", "login_id", "login_datetime", ["ip_address", "device_id"]),
        _events(mine(inputs.login_failures(spark, base_dir)), "failed_login", "attempt_id", "attempted_at", ["ip_address", "device_id"]),
        _events(mine(inputs.payment_methods(spark, base_dir)), "instrument_added", "pm_id", "registered_at", ["card_number_masked"]),
        _events(current_deposits_of(deposits, cases), "deposit", "deposit_id", "dep_datetime", ["ip_address", "card_number_masked", "amount_gbp", "status"]),
    ]
    file = range_join(cases, reduce(DataFrame.unionByName, events), "user_id", "opened_at", horizon, "event_at", before=True)
    counted = file.withColumn("event_no", F.lit(1).cast("bigint"))
    numbered = running_sums(counted, "case_id", ["event_at", "event_type", "event_id"], ["event_no"], "event_at")
    return numbered.select("case_id", "event_no", "user_id", "event_type", "event_id", "event_at", *DETAILS)
