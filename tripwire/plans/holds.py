"""Deposits to hold for review because they follow a suspicious login."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import month_gap
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.plans import inputs
from tripwire.plans.fingerprint import fingerprint_changes, fingerprint_transitions
from tripwire.plans.reactivation import CARD_METHODS
from tripwire.session import materialize

HOLD_COLUMNS = ["deposit_id", "reason", "user_id", "dep_datetime", "amount_gbp", "login_id"]
DEPOSIT_COLUMNS = ["user_id", "payment_method", "card_number_masked", "dep_datetime", "amount_gbp"]


def suspicious_logins(logins: DataFrame, min_months: int = 12) -> DataFrame:
    """Logins from another country and device type than the one before, or ``min_months``
    or more after it (``returned``), each with the login before.  Copies are ignored."""
    seq = login_sequence(logins.select("login_id", "user_id", "login_datetime", "iso2", "device_type"), ["iso2", "device_type"])
    moved = (F.col("iso2") != F.col("prev_iso2")) & (F.col("device_type") != F.col("prev_device_type"))
    returned = month_gap("prev_login_datetime", "login_datetime") >= min_months
    return seq.withColumn("returned", returned).where(moved | F.col("returned"))


def deposit_holds(
    suspicious: DataFrame,
    deposits: DataFrame,
    payment_methods: DataFrame,
    after_change: timedelta = timedelta(minutes=30),
    after_return: timedelta = timedelta(hours=24),
) -> DataFrame:
    """One row per deposit and reason to hold it, with the latest login that gives it.

    ``fingerprint_change``: any deposit soon after a login from another country and
    device type than the one before.  ``new_card_after_dormancy``: a card deposit
    within a day after the account's return, with a card registered since then.
    ``suspicious`` comes from :func:`suspicious_logins` and is read for each reason, so
    it should be stored.  ``deposits`` holds one row per deposit."""
    changes = fingerprint_changes(fingerprint_transitions(suspicious)).select("user_id", "login_id", F.col("last_login").alias("login_at"))
    returns = suspicious.where("returned").select("user_id", "login_id", F.col("login_datetime").alias("login_at"))
    rows = deposits.select("deposit_id", *DEPOSIT_COLUMNS)
    changed = range_join(changes, rows, "user_id", "login_at", after_change, "dep_datetime").withColumn("reason", F.lit("fingerprint_change"))

    by_card = rows.where(F.col("payment_method").isin(*CARD_METHODS) & F.col("card_number_masked").isNotNull())
    used = range_join(returns, by_card, "user_id", "login_at", after_return, "dep_datetime")
    cards = payment_methods.select("user_id", "card_number_masked", "registered_at")
    added = F.col("registered_at").between(F.col("login_at"), F.col("dep_datetime"))
    new = used.join(cards, ["user_id", "card_number_masked"]).where(added).drop("registered_at")
    new = new.withColumn("reason", F.lit("new_card_after_dormancy"))

    latest = F.max(F.struct("login_at", "login_id"))["login_id"].alias("login_id")
    return changed.unionByName(new).groupBy(*HOLD_COLUMNS[:-1]).agg(latest)


def batch_deposit_holds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holds over the whole history, in one pass."""
    suspicious = materialize(suspicious_logins(inputs.logins(spark, base_dir)))
    return deposit_holds(suspicious, inputs.deposits(spark, base_dir, DEPOSIT_COLUMNS), inputs.payment_methods(spark, base_dir))
