"""The analysts' daily work list: accounts newly flagged by either detector."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import ts_lit
from tripwire.operators.activity import active_users, histories_of
from tripwire.operators.dedupe import current_deposits_of
from tripwire.plans import inputs
from tripwire.plans.fingerprint import fingerprint_triggers
from tripwire.plans.reactivation import DEPOSIT_COLUMNS, ReactivationRules, scored_reactivations
from tripwire.session import materialize

MONEY_SUM = "decimal(20,2)"


def daily_review_queue(
    spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00", lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """One row per account with an alert whose login is less than ``lookback`` older than
    ``as_of``: its highest risk score, its fingerprint alerts, the approved deposits
    since the first of these alerts, and whether a case on it is open at ``as_of``.

    Only the histories of accounts active in the lookback are read in order."""
    logins, rows = inputs.logins(spark, base_dir), inputs.deposits_raw(spark, base_dir).select(*DEPOSIT_COLUMNS)
    rules = ReactivationRules(as_of=as_of, country=None, lookback=lookback, grain="event", recent_only=True)
    returns = scored_reactivations(logins, rows, inputs.payment_methods(spark, base_dir), None, rules, resolved=False)
    changes = fingerprint_triggers(histories_of(logins, active_users(logins, as_of, lookback)))
    changes = changes.where(F.col("last_login") > ts_lit(as_of) - F.lit(lookback))
    alerts = returns.select("user_id", F.col("recent_login_datetime").alias("at"), "risk_score").unionByName(
        changes.select("user_id", F.col("last_login").alias("at"), F.lit(None).cast("int").alias("risk_score"))
    )
    flagged = materialize(alerts.groupBy("user_id").agg(
        F.max("risk_score").alias("risk_score"), F.count_if(F.col("risk_score").isNull()).alias("fingerprint_alerts"),
        F.min("at").alias("first_alert_at"),
    ))
    paid = current_deposits_of(rows, flagged).where(F.col("status") == "approved").join(flagged, "user_id")
    paid = paid.where(F.col("dep_datetime") >= F.col("first_alert_at")).groupBy("user_id").agg(F.sum("amount_gbp").alias("gbp"))
    known = (F.col("opened_at") <= ts_lit(as_of)) & (F.col("closed_at").isNull() | (F.col("closed_at") > ts_lit(as_of)))
    reviewed = inputs.case_reviews(spark, base_dir).where(known).select("user_id", F.lit(True).alias("open")).distinct()
    return flagged.join(paid, "user_id", "left").join(reviewed, "user_id", "left").select(
        *flagged.columns, F.coalesce("gbp", F.lit(0)).cast(MONEY_SUM).alias("approved_gbp"),
        F.coalesce("open", F.lit(False)).alias("under_review"),
    )
