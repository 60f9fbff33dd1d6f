"""Deposit analytics and payment signals.

Every job first reduces the deposit feed to one row per deposit (its current
state: the non-pending row if any, else the pending row).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import elapsed_minutes, elapsed_seconds, month_start
from tripwire.operators.dedupe import distinct_logins
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import fill_forward
from tripwire.operators.window_totals import running_sums, window_totals
from tripwire.plans import inputs
from tripwire.plans.login_profiles import first_occurrences
from tripwire.plans.reactivation import CARD_METHODS

MONEY_SUM = "decimal(20,2)"
LOGIN_REF_TYPE = "struct<login_datetime:timestamp_ntz,login_id:bigint,iso2:string,device_type:string>"


def deposit_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily deposit counts and amounts per currency and status, as stored."""
    deps = inputs.deposits(spark, base_dir, ["dep_datetime", "currency", "amount", "amount_gbp"])
    return deps.groupBy(F.to_date("dep_datetime").alias("dep_date"), "currency", "status").agg(
        F.count("*").alias("deposits"),
        F.sum("amount").alias("amount"),
        F.sum("amount_gbp").alias("amount_gbp"),
    )


def payment_method_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly attempts, failures and failure rate per payment method."""
    deps = inputs.deposits(spark, base_dir, ["dep_datetime", "payment_method"])
    return deps.groupBy(month_start("dep_datetime").alias("month_start"), "payment_method").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        (F.count_if(F.col("status") == "failed") / F.count("*")).cast("double").alias("failure_rate"),
    )


def deposit_velocity_1h(spark: SparkSession, base_dir: str, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """For each deposit, the same user's deposits (itself included) in the hour up
    to it: their number, failures and total in pounds.  Computed from running
    totals per user, so a burst of deposits costs no pairwise join."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "dep_datetime", "amount_gbp"])
    values = {
        "deposits_1h": F.lit(1).cast("bigint"),
        "failed_1h": (F.col("status") == "failed").cast("bigint"),
        "amount_gbp_1h": F.col("amount_gbp"),
    }
    totals = window_totals(deps, "deposit_id", "dep_datetime", deps, "user_id", "dep_datetime", values, -span,
                           timedelta(0))
    return deps.select("deposit_id", "dep_datetime").join(totals, "deposit_id").select(
        "deposit_id", "user_id", "dep_datetime", "deposits_1h", "failed_1h",
        F.col("amount_gbp_1h").cast(MONEY_SUM).alias("amount_gbp_1h"),
    )


def failed_deposit_bursts(spark: SparkSession, base_dir: str, min_run: int = 3) -> DataFrame:
    """Runs of ``min_run`` or more consecutive failed deposits by one user, in
    (dep_datetime, deposit_id) order.

    Consecutive failures share the number of non-failed deposits before them,
    so one skew-safe running count labels every run (gaps and islands).
    """
    deps = inputs.deposits(spark, base_dir, ["user_id", "dep_datetime", "card_number_masked"])
    failed = F.col("status") == "failed"
    line = deps.select(
        "user_id", "deposit_id", "dep_datetime", "status", "card_number_masked",
        F.when(failed, 0).otherwise(1).cast("bigint").alias("run_id"),
    )
    labelled = running_sums(line, "user_id", ["dep_datetime", "deposit_id"], ["run_id"], "dep_datetime")
    first = F.min(F.struct("dep_datetime", "deposit_id"))
    last = F.max(F.struct("dep_datetime", "deposit_id"))
    runs = labelled.where(failed).groupBy("user_id", "run_id").agg(
        first.alias("_first"), last.alias("_last"), F.count("*").alias("failures"),
        F.count_distinct("card_number_masked").alias("distinct_cards"),
    )
    return runs.where(F.col("failures") >= min_run).select(
        "user_id",
        F.col("_first.deposit_id").alias("first_deposit_id"),
        F.col("_last.deposit_id").alias("last_deposit_id"),
        F.col("_first.dep_datetime").alias("burst_start"),
        F.col("_last.dep_datetime").alias("burst_end"),
        "failures",
        "distinct_cards",
    )


def success_after_failures(
    spark: SparkSession, base_dir: str, span: timedelta = timedelta(minutes=10), min_failures: int = 2
) -> DataFrame:
    """Approved deposits preceded by two or more failures of the same user in the
    ten minutes before (the approved deposit's own time excluded)."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "dep_datetime", "amount", "card_number_masked"])
    approved = deps.where(F.col("status") == "approved").select(
        "user_id", "deposit_id", "dep_datetime", "amount"
    )
    failures = deps.where(F.col("status") == "failed").select(
        "user_id", F.col("deposit_id").alias("f_id"), F.col("dep_datetime").alias("f_ts"),
        F.col("card_number_masked").alias("f_card"),
    )
    pairs = range_join(approved, failures, "user_id", "dep_datetime", span, "f_ts", before=True, upper_inclusive=False)
    counted = pairs.groupBy("deposit_id", "user_id", "dep_datetime", "amount").agg(
        F.count("*").alias("prior_failures"), F.count_distinct("f_card").alias("prior_cards")
    )
    return counted.where(F.col("prior_failures") >= min_failures)


def unregistered_card_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card deposits whose masked number the user never registered."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "payment_method", "card_number_masked", "amount", "dep_datetime"]).where(
        F.col("payment_method").isin(*CARD_METHODS) & F.col("card_number_masked").isNotNull()
    )
    registered = inputs.payment_methods(spark, base_dir).select("user_id", "card_number_masked")
    return deps.join(registered, ["user_id", "card_number_masked"], "left_anti").select(
        "deposit_id", "user_id", "card_number_masked", "status", "amount", "dep_datetime"
    )


def deposit_currency_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits in a currency other than that of the account's home country."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "currency", "amount"])
    users = inputs.users(spark, base_dir).select("user_id", "country")
    # The country table is a fixed list of countries, so it is broadcast.
    geo = F.broadcast(
        inputs.country_geo(spark, base_dir).select(F.col("iso2").alias("country"), F.col("currency").alias("home_currency"))
    )
    homes = users.join(geo, "country")
    out = deps.join(homes, "user_id").where(F.col("currency") != F.col("home_currency"))
    return out.select("deposit_id", "user_id", "country", "home_currency", "currency", "amount")


def unverified_kyc_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposit totals of accounts whose identity check is not complete."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "amount_gbp", "dep_datetime"])
    users = inputs.users(spark, base_dir).where(F.col("kyc_status") != "verified").select("user_id", "kyc_status")
    approved = F.col("status") == "approved"
    per_user = deps.groupBy("user_id").agg(
        F.count("*").alias("deposits"),
        F.count_if(approved).alias("approved"),
        F.coalesce(F.sum(F.when(approved, F.col("amount_gbp"))), F.lit(0)).cast(MONEY_SUM).alias("approved_gbp"),
        F.max("dep_datetime").alias("last_deposit"),
    )
    return users.join(per_user, "user_id").select(
        "user_id", "kyc_status", "deposits", "approved", "approved_gbp", "last_deposit"
    )


def card_first_use_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How soon after registration each instrument was first used for a deposit."""
    deps = inputs.deposits(spark, base_dir, ["pm_id", "dep_datetime"]).where(F.col("pm_id").isNotNull())
    uses = deps.groupBy("pm_id").agg(F.min("dep_datetime").alias("first_deposit"), F.count("*").alias("deposits"))
    pm = inputs.payment_methods(spark, base_dir).select("pm_id", "user_id", "registered_at")
    out = pm.join(uses, "pm_id", "left")
    return out.select(
        "pm_id", "user_id", "registered_at", "first_deposit",
        elapsed_minutes("registered_at", "first_deposit").alias("minutes_to_first_use"),
        F.coalesce(F.col("deposits"), F.lit(0)).cast("bigint").alias("deposits"),
    )


def unverified_instrument_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved deposits on instruments whose verification failed, per user and month."""
    deps = inputs.deposits(spark, base_dir, ["user_id", "pm_verification", "dep_datetime", "amount_gbp", "card_number_masked"]).where(
        (F.col("status") == "approved") & (F.col("pm_verification") == F.lit(False))
    )
    return deps.groupBy("user_id", month_start("dep_datetime").alias("month_start")).agg(
        F.count("*").alias("deposits"),
        F.sum("amount_gbp").alias("amount_gbp"),
        F.count_distinct("card_number_masked").alias("cards"),
    )


def deposit_login_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each deposit with the user's latest login at or before it (an as-of join).

    Logins and deposits are merged into one time line per user, logins placed
    before deposits at equal times, and the latest login is carried forward with
    the skew-safe :func:`fill_forward`.
    """
    deps = inputs.deposits(spark, base_dir, ["user_id", "dep_datetime"]).select("deposit_id", "user_id", "dep_datetime")
    logins = inputs.logins(spark, base_dir)
    login_rec = F.struct("login_datetime", "login_id", "iso2", "device_type")
    no_login = F.lit(None).cast(LOGIN_REF_TYPE)
    events = logins.select(
        "user_id", F.col("login_datetime").alias("ts"), F.lit(0).alias("kind"), F.col("login_id").alias("id"),
        login_rec.alias("login"), F.lit(None).cast("timestamp_ntz").alias("dep_datetime"),
    ).unionByName(
        deps.select(
            "user_id", F.col("dep_datetime").alias("ts"), F.lit(1).alias("kind"), F.col("deposit_id").alias("id"),
            no_login.alias("login"), "dep_datetime",
        )
    )
    filled = fill_forward(events, "user_id", ["ts", "kind", "id"], "login", "last_login").where(F.col("kind") == 1)
    return filled.select(
        F.col("id").alias("deposit_id"),
        "user_id",
        "dep_datetime",
        F.col("last_login.login_id").alias("login_id"),
        elapsed_seconds("last_login.login_datetime", "dep_datetime").alias("seconds_since_login"),
        F.col("last_login.iso2").alias("login_iso2"),
        F.col("last_login.device_type").alias("login_device_type"),
    )


def new_device_logins(logins: DataFrame) -> DataFrame:
    """(user_id, login_id, login_datetime, device_id) of the logins, other than a user's
    first, whose device the user never used before."""
    first_device = first_occurrences(logins, "device_id").select(
        "user_id", F.col("first_login_id").alias("login_id"), F.col("first_at").alias("login_datetime"), F.col("value").alias("device_id")
    )
    first_login = logins.groupBy("user_id").agg(F.min(F.struct("login_datetime", "login_id")).alias("_f")).select(
        F.col("_f.login_id").alias("login_id")
    )
    return distinct_logins(first_device.where("login_id IS NOT NULL").join(first_login, "login_id", "left_anti"))


def new_device_high_value_deposits(
    spark: SparkSession, base_dir: str, min_gbp: str = "500.00", span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Approved deposits of 500 pounds or more within an hour after a login from a
    device the user never used before."""
    logins = inputs.logins(spark, base_dir)
    new = new_device_logins(logins).select("user_id", "login_id", "login_datetime", "device_id")
    deps = inputs.deposits(spark, base_dir, ["user_id", "amount_gbp", "dep_datetime"]).where(
        (F.col("status") == "approved") & (F.col("amount_gbp") >= F.lit(min_gbp).cast("decimal(10,2)"))
    ).select("user_id", "deposit_id", "amount_gbp", "dep_datetime")
    pairs = range_join(new, deps, "user_id", "login_datetime", span, "dep_datetime")
    return pairs.select(
        "deposit_id", "login_id", "user_id", "amount_gbp", "device_id",
        elapsed_minutes("login_datetime", "dep_datetime").alias("minutes_after"),
    )


def card_registration_velocity(spark: SparkSession, base_dir: str, span: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per user, the most instruments registered within any 24-hour span starting
    at one of the user's registrations, and the earliest such start.  Window
    counts come from running totals, so a burst of registrations forms no pairs."""
    pm = inputs.payment_methods(spark, base_dir).select("pm_id", "user_id", "registered_at")
    counts = window_totals(pm, "pm_id", "registered_at", pm, "user_id", "registered_at",
                           {"count": F.lit(1).cast("bigint")}, timedelta(0), span)
    anchored = pm.join(counts.drop("user_id"), "pm_id")
    # The best anchor: the highest count, then the earliest start.
    best = F.min_by(F.struct("count", "registered_at"), F.struct(-F.col("count"), F.col("registered_at")))
    per_user = anchored.groupBy("user_id").agg(best.alias("_b"), F.count("*").alias("registrations"))
    return per_user.select(
        "user_id", "registrations", F.col("_b.count").alias("max_in_24h"), F.col("_b.registered_at").alias("peak_start")
    )
