"""What to do after takeovers: refund deposits, reset passwords, block what attackers used."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import current_deposits_of, distinct_logins
from tripwire.operators.range_join import range_join
from tripwire.plans import inputs
from tripwire.plans.case_outcomes import CONFIRMED, detector_signals
from tripwire.plans.login_failures import logins_after_failed_bursts, stuffed_logins, stuffing_sources
from tripwire.plans.takeover_losses import WINDOWS
from tripwire.session import materialize

DAY = timedelta(hours=24)
REFUND_COLUMNS = ["deposit_id", "case_id", "user_id", "dep_datetime", "amount", "currency", "payment_method", "card_number_masked", "pm_id"]


def logins_of_cases(logins: DataFrame, confirmed: DataFrame) -> DataFrame:
    """The logins (once each) that a confirmed case of the same user names."""
    return distinct_logins(logins.join(confirmed.select("login_id", "user_id"), ["login_id", "user_id"], "left_semi"))


def attack_logins(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """Logins that either detector or a confirmed case points at, if a takeover of the
    account was confirmed by a case opened within ``horizon`` after them.

    Returns user_id, login_id, login_datetime, closes_at (when the window of what
    flagged the login closes, the latest if several did) and first_case, the struct
    (opened_at, case_id) of the first such case."""
    confirmed = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("case_id", "user_id", "login_id", "opened_at")
    named = logins_of_cases(inputs.logins(spark, base_dir).select("user_id", "login_id", "login_datetime"), confirmed)
    width = F.coalesce(*[F.when(F.col("detector") == d, F.lit(w)) for d, w in WINDOWS.items()])
    flagged = detector_signals(spark, base_dir).select(
        "user_id", "login_id", F.col("signal_at").alias("login_datetime"), (F.col("signal_at") + width).alias("closes_at")
    ).unionByName(named.withColumn("closes_at", F.col("login_datetime") + F.lit(DAY)))
    each = flagged.groupBy("user_id", "login_id", "login_datetime").agg(F.max("closes_at").alias("closes_at"))
    cases = confirmed.select("user_id", "case_id", "opened_at")
    return range_join(each, cases, "user_id", "login_datetime", horizon, "opened_at").groupBy(*each.columns).agg(
        F.min(F.struct("opened_at", "case_id")).alias("first_case")
    )


def takeover_refund_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approved deposits in the window of an attack login, each once, with the first
    opened case that confirms the takeover."""
    attacks = materialize(attack_logins(spark, base_dir))
    rows = inputs.deposits_raw(spark, base_dir).select(*[c for c in REFUND_COLUMNS if c != "case_id"], "status")
    paid = current_deposits_of(rows, attacks).where(F.col("status") == "approved")
    times = paid.select("user_id", "deposit_id", "dep_datetime")
    near = range_join(attacks, times, "user_id", "login_datetime", max(DAY, *WINDOWS.values()), "dep_datetime")
    first = near.where(F.col("dep_datetime") <= F.col("closes_at")).groupBy("deposit_id").agg(F.min("first_case").alias("first"))
    return paid.join(first.select("deposit_id", F.col("first.case_id").alias("case_id")), "deposit_id").select(*REFUND_COLUMNS)


def credential_reset_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose password was guessed, tried with success from an address that tries
    many accounts, or used in a confirmed takeover, with the logins that show it."""
    logins = inputs.logins(spark, base_dir).select("user_id", "login_id", "login_datetime", "ip_address")
    confirmed = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("user_id", "login_id")
    entry = ["user_id", "login_id", "login_datetime"]
    no_login = [F.lit(None).cast("bigint").alias("login_id"), F.lit(None).cast("timestamp_ntz").alias("login_datetime")]
    kinds = {
        "guessed": logins_after_failed_bursts(spark, base_dir).select(*entry),
        "stuffed": stuffed_logins(stuffing_sources(inputs.login_failures(spark, base_dir))[1], logins).select(*entry),
        "confirmed": logins_of_cases(logins, confirmed).select(*entry).unionByName(confirmed.select("user_id", *no_login)),
    }
    evidence = reduce(DataFrame.unionByName, [rows.withColumn("kind", F.lit(kind)) for kind, rows in kinds.items()])
    # one row per login first, so a busy account's entries are counted before they meet
    entries = evidence.where(F.col("user_id").isNotNull()).groupBy(*entry).agg(*[F.max(F.col("kind") == kind).alias(kind) for kind in kinds])
    accounts = entries.groupBy("user_id").agg(
        *[F.max(kind).alias(kind) for kind in kinds], F.count("login_id").alias("entries"),
        F.min("login_datetime").alias("first_entry_at"), F.max("login_datetime").alias("last_entry_at"),
    )
    return accounts.join(inputs.users(spark, base_dir).select("user_id", "account_status").dropDuplicates(["user_id"]), "user_id", "left")


def used_values(logins: DataFrame, payment_methods: DataFrame) -> DataFrame:
    """(kind, value, user_id, at, login_id): every use of a device or an address in a
    login, and every registration of a card, whose login_id is null."""
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in (("device", "device_id"), ("address", "ip_address"))])
    seen = logins.select(F.explode(kinds).alias("x"), "user_id", F.col("login_datetime").alias("at"), "login_id").select("x.*", "user_id", "at", "login_id")
    cards = payment_methods.select(
        F.lit("card").alias("kind"), F.concat("card_bin", F.lit(" "), "card_number_masked").alias("value"), "user_id",
        F.col("registered_at").alias("at"), F.lit(None).cast("bigint").alias("login_id"),
    )
    return seen.unionByName(cards).where(F.col("value").isNotNull())


def attacker_blocklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices, addresses and cards that were new to an account at an attack login or in
    the day after it: how many victims each was brought to, and how many accounts
    without a confirmed takeover use it too and would be hit by blocking it."""
    attacks = materialize(attack_logins(spark, base_dir).select("user_id", "login_id", "login_datetime"))
    used = used_values(inputs.logins(spark, base_dir), inputs.payment_methods(spark, base_dir))
    own = used.join(attacks.select("user_id").distinct(), "user_id", "left_semi")
    first = own.groupBy("kind", "value", "user_id").agg(F.min(F.struct("at", "login_id")).alias("first")).select("kind", "value", "user_id", "first.*")
    cards = first.where(F.col("kind") == "card").drop("login_id")
    brought = first.join(attacks.select("login_id"), "login_id", "left_semi").select("kind", "value", "user_id").unionByName(
        range_join(attacks, cards, "user_id", "login_datetime", DAY, "at").select("kind", "value", "user_id")
    )
    listed = materialize(brought.groupBy("kind", "value").agg(F.count_distinct("user_id").alias("victims")))
    confirmed = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("user_id")
    others = used.join(listed, ["kind", "value"], "left_semi").select("kind", "value", "user_id").distinct().join(confirmed, "user_id", "left_anti")
    innocent = others.groupBy("kind", "value").agg(F.count("*").alias("innocent_users"))
    return listed.join(innocent, ["kind", "value"], "left").na.fill(0, ["innocent_users"])
