"""What the takeover signals are worth: how common each is, and which alerts are false alarms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import month_gap
from tripwire.operators.dedupe import distinct_logins
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.operators.window_totals import window_totals
from tripwire.plans import inputs
from tripwire.plans.case_outcomes import CONFIRMED
from tripwire.plans.fingerprint import fingerprint_triggers
from tripwire.plans.reactivation import CARD_METHODS
from tripwire.session import materialize


def takeover_signals() -> dict[str, Column]:
    """The signals of a login: four against the login before it, three in the window after it."""
    return {
        "dormant_return": month_gap("prev_login_datetime", "login_datetime") >= 12,
        "country_changed": F.col("iso2") != F.col("prev_iso2"),
        "device_type_changed": F.col("device_type") != F.col("prev_device_type"),
        "useragent_changed": F.col("agent") != F.col("prev_agent"),
        "new_card": F.col("cards") > 0,
        "many_deposits": F.col("card_deposits") > 5,
        "many_failures": F.col("failures") > 2,
    }


def signal_population_baseline(spark: SparkSession, base_dir: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """How many logins, and how many of those behind confirmed takeovers, show each signal.

    First logins have nothing to compare with and are left out.  User agents can be
    several kilobytes, so their hashes are compared.  Cards and deposits share one time
    line, so one running sum answers all windows."""
    agent = F.xxhash64(F.coalesce("useragent", F.lit("unknown"))).alias("agent")
    logins = inputs.logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "iso2", "device_type", agent)
    population = login_sequence(logins, ["iso2", "device_type", "agent"]).where(F.col("prev_login_id").isNotNull())

    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    cards = inputs.payment_methods(spark, base_dir).where(F.col("card_number_masked").isNotNull()).select(
        "user_id", F.col("registered_at").alias("at"), one.alias("cards"), none.alias("card_deposits"), none.alias("failures")
    )
    deposits = inputs.deposits(spark, base_dir, ["user_id", "payment_method", "dep_datetime"])
    deposits = deposits.where(F.col("payment_method").isin(*CARD_METHODS)).select(
        "user_id", F.col("dep_datetime").alias("at"), none.alias("cards"), one.alias("card_deposits"),
        F.coalesce((F.col("status") == "failed").cast("bigint"), none).alias("failures"),
    )
    counts = {c: F.col(c) for c in ("cards", "card_deposits", "failures")}
    after = window_totals(
        population, "login_id", "login_datetime", cards.unionByName(deposits), "user_id", "at", counts, timedelta(0), window
    )
    confirmed = inputs.case_reviews(spark, base_dir).where((F.col("outcome") == CONFIRMED) & F.col("login_id").isNotNull())
    takeovers = confirmed.select("login_id", F.lit(True).alias("takeover")).distinct()
    judged = population.join(after.drop("user_id"), "login_id").join(takeovers, "login_id", "left")

    signals = takeover_signals()
    totals = judged.agg(
        F.count("*").alias("logins"), F.count("takeover").alias("takeovers"),
        *[F.count_if(shown).alias(name) for name, shown in signals.items()],
        *[F.count_if(shown & F.col("takeover")).alias(f"taken_{name}") for name, shown in signals.items()],
    )
    rows = F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).alias("shown"), F.col(f"taken_{n}").alias("taken")) for n in signals])
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).cast("double")
    return totals.select("logins", "takeovers", F.explode(rows).alias("s")).select("s.*", "logins", "takeovers").select(
        "signal", F.col("shown").alias("logins"), F.col("taken").alias("takeovers"),
        share("shown", "logins").alias("login_share"), share("taken", "takeovers").alias("takeover_share"),
    )


def seen_before(alerts: DataFrame, logins: DataFrame, attribute: str) -> DataFrame:
    """login_id of the ``alerts`` (login_id, user_id and ``attribute``) whose user had an
    earlier login with the same non-null value.  Only logins with a value of some alert
    are grouped."""
    keys = ["user_id", attribute]
    same = logins.join(alerts.select(*keys).distinct(), keys, "left_semi")
    first = same.groupBy(*keys).agg(F.min(F.struct("login_datetime", "login_id")).alias("first"))
    return alerts.join(first, keys).where(F.col("first.login_id") != F.col("login_id")).select("login_id")


def on_shared_addresses(alerts: DataFrame, logins: DataFrame, min_users: int = 3) -> DataFrame:
    """login_id of the ``alerts`` whose address served ``min_users`` accounts or more on that day."""
    day = F.to_date("login_datetime").alias("day")
    wanted = alerts.select("login_id", "ip_address", day)
    keys = ["ip_address", "day"]
    accounts = logins.select("ip_address", day, "user_id").join(wanted.select(*keys).distinct(), keys, "left_semi").distinct()
    shared = accounts.groupBy(*keys).agg(F.count("user_id").alias("users")).where(F.col("users") >= min_users)
    return wanted.join(shared, keys).select("login_id")


def fingerprint_false_alarm_causes(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """Fingerprint alerts by what could explain them innocently, with how many were
    reviewed within ``horizon`` and how many of those were takeovers after all."""
    logins = inputs.logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "iso2", "device_type", "device_id", "ip_address")
    triggers = fingerprint_triggers(logins).select("login_id")
    alerts = materialize(distinct_logins(logins.join(triggers, "login_id", "left_semi")))
    causes = {
        "known_country": seen_before(alerts, logins, "iso2"),
        "known_device": seen_before(alerts, logins, "device_id"),
        "shared_address": on_shared_addresses(alerts, logins),
    }
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome").isNotNull()).select("user_id", "opened_at", "outcome")
    outcomes = range_join(alerts.select("login_id", "user_id", "login_datetime"), cases, "user_id", "login_datetime", horizon, "opened_at")
    judged = alerts.select("login_id").join(
        outcomes.groupBy("login_id").agg(F.max(F.col("outcome") == CONFIRMED).alias("confirmed")), "login_id", "left"
    )
    for name, found in causes.items():
        judged = judged.join(found.withColumn(name, F.lit(True)), "login_id", "left")
    return judged.groupBy(*[F.coalesce(name, F.lit(False)).alias(name) for name in causes]).agg(
        F.count("*").alias("alerts"), F.count("confirmed").alias("reviewed"), F.count_if("confirmed").alias("confirmed")
    )
