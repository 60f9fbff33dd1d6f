"""How fast and with which cards money moves after a fingerprint-change trigger.

Triggers are taken over the whole history (no active-user seed), one row per
trigger, identified by its ``login_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import plus
from tripwire.operators.dedupe import current_deposits_of
from tripwire.operators.range_join import range_join
from tripwire.operators.window_totals import multi_window_totals
from tripwire.plans import inputs
from tripwire.plans.fingerprint import fingerprint_triggers
from tripwire.session import materialize

MONEY_SUM = "decimal(20,2)"
HORIZONS = (("30m", timedelta(minutes=30)), ("2h", timedelta(hours=2)), ("6h", timedelta(hours=6)),
            ("24h", timedelta(hours=24)))


def _triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The few triggers, computed once: the plans read them several times."""
    return materialize(fingerprint_triggers(inputs.logins(spark, base_dir)).select("user_id", "login_id", "last_login"))


def _deposits_of(spark: SparkSession, base_dir: str, triggers: DataFrame, *columns: str) -> DataFrame:
    """The current deposits of users with a trigger."""
    rows = inputs.deposits_raw(spark, base_dir).select("deposit_id", "user_id", "status", "amount", "dep_datetime", *columns)
    return current_deposits_of(rows, triggers)


def multi_horizon_draining(spark: SparkSession, base_dir: str, horizons=HORIZONS) -> DataFrame:
    """Approved deposit counts and amounts within 30 minutes, 2, 6 and 24 hours
    of each trigger.  One running sum over each user's approved deposits serves
    all horizons, so no trigger is paired with each of its deposits."""
    triggers = _triggers(spark, base_dir)
    approved = _deposits_of(spark, base_dir, triggers).where(F.col("status") == "approved")
    values = {"approved": F.lit(1).cast("bigint"), "approved_amount": F.col("amount")}
    totals = multi_window_totals(
        triggers, "login_id", "last_login", approved, "user_id", "dep_datetime", values, timedelta(0),
        dict(horizons),
    )
    out = triggers.join(totals.drop("user_id"), "login_id", "left")
    cols = ["login_id", "user_id"]
    for name, _ in horizons:
        cols += [
            F.coalesce(F.col(f"approved_{name}"), F.lit(0)).cast("bigint").alias(f"approved_{name}"),
            F.coalesce(F.col(f"approved_amount_{name}"), F.lit(0)).cast(MONEY_SUM).alias(f"approved_amount_{name}"),
        ]
    return out.select(*cols)


def stored_vs_new_card_draining(
    spark: SparkSession, base_dir: str, window: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Split each trigger's next 30 minutes of deposits between cards stored
    before the login, cards added after it, and the rest."""
    triggers = _triggers(spark, base_dir)
    deps = _deposits_of(spark, base_dir, triggers, "card_number_masked").select(
        "user_id", "deposit_id", "dep_datetime", "amount", F.col("card_number_masked").alias("dep_card")
    )
    pairs = range_join(triggers, deps, "user_id", "last_login", window, "dep_datetime")
    pm = inputs.payment_methods(spark, base_dir).select(
        "user_id", F.col("card_number_masked").alias("dep_card"), "registered_at"
    )
    reg = F.col("registered_at")
    per_deposit = pairs.join(pm, ["user_id", "dep_card"], "left").groupBy("login_id", "deposit_id", "amount").agg(
        F.max(F.coalesce(reg < F.col("last_login"), F.lit(False))).alias("stored"),
        F.max(F.coalesce(reg.between(F.col("last_login"), plus("last_login", window)), F.lit(False))).alias("new"),
    )
    kind = F.when(F.col("stored"), "stored").when(F.col("new"), "new").otherwise("other")
    per_trigger = per_deposit.withColumn("kind", kind).groupBy("login_id").agg(
        F.count_if(F.col("kind") == "stored").alias("stored_card_deposits"),
        F.count_if(F.col("kind") == "new").alias("new_card_deposits"),
        F.count_if(F.col("kind") == "other").alias("other_deposits"),
        F.sum(F.when(F.col("kind") == "stored", F.col("amount"))).alias("stored_amount"),
        F.sum(F.when(F.col("kind") == "new", F.col("amount"))).alias("new_amount"),
    )
    out = triggers.join(per_trigger, "login_id", "left")
    zero = F.lit(0)
    return out.select(
        "login_id", "user_id",
        F.coalesce("stored_card_deposits", zero).cast("bigint").alias("stored_card_deposits"),
        F.coalesce("new_card_deposits", zero).cast("bigint").alias("new_card_deposits"),
        F.coalesce("other_deposits", zero).cast("bigint").alias("other_deposits"),
        F.coalesce("stored_amount", zero).cast(MONEY_SUM).alias("stored_amount"),
        F.coalesce("new_amount", zero).cast(MONEY_SUM).alias("new_amount"),
    )
