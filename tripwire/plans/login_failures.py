"""Guessed passwords: rejected login attempts and the logins that follow them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import distinct_logins
from tripwire.operators.range_join import range_join
from tripwire.operators.window_totals import distinct_in_window
from tripwire.plans import inputs
from tripwire.plans.case_outcomes import CONFIRMED
from tripwire.plans.monitors import hour_start


def logins_after_failed_bursts(
    spark: SparkSession, base_dir: str, min_failures: int = 5, window: timedelta = timedelta(hours=1),
    horizon: timedelta = timedelta(days=90),
) -> DataFrame:
    """Logins with ``min_failures`` rejected attempts on the account in the hour before,
    from how many addresses they came, and whether a case opened within ``horizon``
    confirmed a takeover."""
    failures = inputs.login_failures(spark, base_dir).where(F.col("user_id").isNotNull())
    tried = failures.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_failures).select("user_id")
    logins = inputs.logins(spark, base_dir).select("login_id", "user_id", "login_datetime")
    logins = distinct_logins(logins.join(tried, "user_id", "left_semi"))
    failures = failures.join(tried, "user_id", "left_semi").select("user_id", "attempt_id", "attempted_at", "ip_address")
    counts = distinct_in_window(logins, "login_id", "login_datetime", failures, "user_id", "attempt_id", "attempted_at", "ip_address", window)
    bursts = logins.join(counts.where(F.col("rows") >= min_failures), ["login_id", "user_id"])
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("user_id", "opened_at")
    confirmed = range_join(logins, cases, "user_id", "login_datetime", horizon, "opened_at").select("login_id", F.lit(True).alias("confirmed")).distinct()
    return bursts.join(confirmed, "login_id", "left").select(
        "login_id", "user_id", "login_datetime", F.col("rows").alias("failures"), F.col("distinct").alias("addresses"),
        F.coalesce("confirmed", F.lit(False)).alias("confirmed_takeover"),
    )


def stuffing_sources(failures: DataFrame, min_accounts: int = 10) -> tuple[DataFrame, DataFrame]:
    """Addresses that tried ``min_accounts`` accounts or more in a clock hour, and the
    accounts that each of them tried then, with the first and last attempt."""
    # one row per address, hour and account first, so a busy address is spread over the accounts it tries
    tried = failures.where(F.col("ip_address").isNotNull()).groupBy("ip_address", hour_start("attempted_at").alias("hour_start"), "user_id").agg(
        F.count("*").alias("attempts"), F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at")
    )
    sources = tried.groupBy("ip_address", "hour_start").agg(
        F.count("user_id").alias("accounts"),
        F.sum("attempts").alias("attempts"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("attempts")).otherwise(0)).alias("unknown_names"),
    ).where(F.col("accounts") >= min_accounts)
    return sources, tried.drop("attempts").join(sources.select("ip_address", "hour_start"), ["ip_address", "hour_start"], "left_semi")


def stuffed_logins(targets: DataFrame, logins: DataFrame, success: timedelta = timedelta(hours=24)) -> DataFrame:
    """The ``targets`` of :func:`stuffing_sources` with each login from the same address
    within ``success`` after an attempt."""
    # attempts of one hour are less than ``success`` apart: their windows form one, from the first to after the last
    logins = logins.select("ip_address", "user_id", "login_id", "login_datetime")
    entered = range_join(targets, logins, ["ip_address", "user_id"], "first_at", success + timedelta(hours=1), "login_datetime")
    return entered.where(F.col("login_datetime") <= F.col("last_at") + F.lit(success))


def credential_stuffing_sources(
    spark: SparkSession, base_dir: str, min_accounts: int = 10, success: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Addresses that tried ``min_accounts`` accounts or more in a clock hour, and into
    how many of those they logged in within ``success`` after an attempt."""
    sources, targets = stuffing_sources(inputs.login_failures(spark, base_dir), min_accounts)
    breached = (
        stuffed_logins(targets, inputs.logins(spark, base_dir), success)
        .select("ip_address", "hour_start", "user_id").distinct()
        .groupBy("ip_address", "hour_start").agg(F.count("*").alias("breached_accounts"))
    )
    return sources.join(breached, ["ip_address", "hour_start"], "left").na.fill(0, ["breached_accounts"])
