"""Fraud-case analytics and calibration of the reactivation rule against them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.time import month_gap, month_start
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.plans import inputs
from tripwire.plans.reactivation import CARD_METHODS, whole_history_alerts
from tripwire.session import materialize

CONFIRMED = "confirmed_ato"
MONEY_SUM = "decimal(20,2)"
TIERS = ("high", "medium", "monitoring")


def case_review_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open cases per source: how many, the oldest, and how many users."""
    cases = inputs.case_reviews(spark, base_dir).where(F.col("closed_at").isNull())
    return cases.groupBy("source").agg(
        F.count("*").alias("open_cases"),
        F.min("opened_at").alias("oldest_opened"),
        F.count_distinct("user_id").alias("users"),
    )


def confirmed_loss_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed takeover cases and their losses per month of opening."""
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED)
    return cases.groupBy(month_start("opened_at").alias("month_start")).agg(
        F.count("*").alias("cases"),
        F.count_distinct("user_id").alias("users"),
        F.sum("loss_gbp").alias("loss_gbp"),
    )


def daily_reactivation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigger-grain reactivation alerts over the whole history, by alert date.

    This is the union of the daily incremental runs
    (:mod:`tripwire.plans.incremental`) over every day, computed in one pass.
    """
    return whole_history_alerts(spark, base_dir)


def alert_outcome_precision(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """Per risk tier: alerts, alerts with a reviewed case opened within 90 days,
    those confirmed as takeovers, and the confirmed share of reviewed alerts."""
    alerts = whole_history_alerts(spark, base_dir).select("user_id", "login_id", "recent_login_datetime", "risk_tier")
    cases = inputs.case_reviews(spark, base_dir).select(
        "user_id", F.col("opened_at"), F.col("outcome").alias("case_outcome")
    )
    matched = range_join(alerts, cases, "user_id", "recent_login_datetime", horizon, "opened_at")
    per_alert = matched.groupBy("login_id").agg(
        F.max(F.col("case_outcome").isNotNull()).alias("reviewed"),
        F.max(F.coalesce(F.col("case_outcome") == CONFIRMED, F.lit(False))).alias("confirmed"),
    )
    joined = alerts.join(per_alert, "login_id", "left")
    per_tier = joined.groupBy("risk_tier").agg(
        F.count("*").alias("alerts"),
        F.count_if(F.coalesce(F.col("reviewed"), F.lit(False))).alias("reviewed"),
        F.count_if(F.coalesce(F.col("confirmed"), F.lit(False))).alias("confirmed"),
    )
    rate = F.when(F.col("reviewed") == 0, F.lit(None)).otherwise(F.col("confirmed") / F.col("reviewed"))
    return per_tier.withColumn("confirmed_rate", rate.cast("double"))


def top_risky_users(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The accounts with the highest reactivation risk over all history."""
    alerts = whole_history_alerts(spark, base_dir)
    per_user = alerts.groupBy("user_id").agg(
        F.max("risk_score").alias("best_score"),
        F.count("*").alias("alerts"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"),
    )
    order = [F.desc("best_score"), F.desc("total_amount"), F.asc("user_id")]
    # A global top-k: each partition keeps its own best rows before one task merges them.
    leaders = per_user.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank_no", "user_id", "best_score", "alerts", "total_amount")


MIN_MONTHS = (6, 9, 12, 18, 24)
WINDOW_HOURS = (1, 6, 24, 72)


def threshold_calibration_grid(
    spark: SparkSession,
    base_dir: str,
    min_months: tuple[int, ...] = MIN_MONTHS,
    window_hours: tuple[int, ...] = WINDOW_HOURS,
) -> DataFrame:
    """Alerts, alerted users and confirmed users of the trigger-grain reactivation
    rule for every (dormancy, window) pair of the grid.

    One pass serves the whole grid: triggers are found at the smallest dormancy,
    deposits are joined once at the widest window, and each match is then
    assigned to every window it falls in and each qualifying trigger to every
    dormancy it meets.
    """
    logins = inputs.logins(spark, base_dir)
    seq = login_sequence(logins.select("login_id", "user_id", "login_datetime"))
    triggers = seq.select(
        "user_id", "login_id", F.col("login_datetime").alias("t"),
        month_gap("prev_login_datetime", "login_datetime").alias("gap"),
    ).where(F.col("gap") >= min(min_months))
    deps = inputs.deposits(spark, base_dir, ["user_id", "payment_method", "dep_datetime", "card_number_masked"])
    deps = deps.where(F.col("payment_method").isin(*CARD_METHODS)).select(
        "user_id", "deposit_id", "dep_datetime", F.col("card_number_masked").alias("dep_card")
    )
    widest = timedelta(hours=max(window_hours))
    matched = range_join(triggers, deps, "user_id", "t", widest, "dep_datetime")
    pm = inputs.payment_methods(spark, base_dir).select(
        "user_id", F.col("card_number_masked").alias("dep_card"), F.col("card_number_masked").alias("card"),
        "registered_at",
    )
    with_cards = matched.join(pm, ["user_id", "dep_card"], "left")
    hours = F.array(*[F.lit(h) for h in window_hours])
    in_window = F.filter(hours, lambda h: F.col("dep_datetime") <= F.col("t") + F.make_dt_interval(F.lit(0), h))
    per_window = with_cards.withColumn("window_hours", F.explode(in_window))
    end = F.col("t") + F.make_dt_interval(F.lit(0), F.col("window_hours"))
    reg = F.col("registered_at")
    judged = per_window.groupBy("user_id", "login_id", "gap", "window_hours").agg(
        F.count_distinct(F.when(reg < F.col("t"), F.col("card"))).alias("previous_cards"),
        F.count_distinct(F.when(reg.between(F.col("t"), end), F.col("card"))).alias("new_cards"),
    ).where((F.col("previous_cards") == 0) & (F.col("new_cards") >= 1))
    months = F.array(*[F.lit(m) for m in min_months])
    per_cell = judged.withColumn("min_months", F.explode(F.filter(months, lambda m: F.col("gap") >= m)))
    confirmed = (
        inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED)
        .select("user_id").distinct().withColumn("_confirmed", F.lit(True))
    )
    cells = per_cell.join(confirmed, "user_id", "left").groupBy("min_months", "window_hours").agg(
        F.count("*").alias("alerts"),
        F.count_distinct("user_id").alias("alerted_users"),
        F.count_distinct(F.when(F.col("_confirmed"), F.col("user_id"))).alias("confirmed_users"),
    )
    grid = spark.createDataFrame(
        [(m, h) for m in min_months for h in window_hours], "min_months int, window_hours int"
    )
    out = grid.join(cells, ["min_months", "window_hours"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "min_months", "window_hours",
        F.coalesce("alerts", zero).alias("alerts"),
        F.coalesce("alerted_users", zero).alias("alerted_users"),
        F.coalesce("confirmed_users", zero).alias("confirmed_users"),
    )


def reactivation_card_reuse(
    spark: SparkSession, base_dir: str, min_months: int = 12, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Cards new at one dormant return of an account and used again at a later
    return -- the pattern that removes an account from pooled scoring."""
    logins = inputs.logins(spark, base_dir)
    seq = login_sequence(logins.select("login_id", "user_id", "login_datetime"))
    returns = seq.where(month_gap("prev_login_datetime", "login_datetime") >= min_months).select(
        "user_id", F.col("login_datetime").alias("t")
    ).distinct()
    card_deps = inputs.deposits(spark, base_dir, ["user_id", "payment_method", "card_number_masked", "dep_datetime"]).where(
        F.col("payment_method").isin(*CARD_METHODS) & F.col("card_number_masked").isNotNull()
    ).select("user_id", F.col("card_number_masked").alias("card"), F.col("dep_datetime"))
    used = range_join(returns, card_deps, "user_id", "t", window, "dep_datetime").select("user_id", "t", "card").distinct()
    regs = inputs.payment_methods(spark, base_dir).where(F.col("card_number_masked").isNotNull()).select(
        "user_id", F.col("card_number_masked").alias("card"), "registered_at"
    )
    registered = range_join(returns, regs, "user_id", "t", window, "registered_at").select("user_id", "t", "card").distinct()
    new = used.join(registered, ["user_id", "t", "card"], "left_semi")
    later = used.select("user_id", "card", F.col("t").alias("next_t"))
    pairs = new.join(later, ["user_id", "card"]).where(F.col("next_t") > F.col("t"))
    return pairs.groupBy("user_id", F.col("card").alias("card_number_masked"), F.col("t").alias("first_return")).agg(
        F.min("next_t").alias("next_return")
    )


def detector_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, login_id, signal_at, detector) of every alert of both detectors."""
    from tripwire.plans.incremental import daily_fingerprint_alerts

    reactivations = whole_history_alerts(spark, base_dir).select(
        "user_id", "login_id", F.col("recent_login_datetime").alias("signal_at"), F.lit("reactivation").alias("detector")
    )
    fingerprints = daily_fingerprint_alerts(spark, base_dir).select(
        "user_id", "login_id", F.col("login_datetime").alias("signal_at"), F.lit("fingerprint").alias("detector")
    )
    return reactivations.unionByName(fingerprints)


def detector_overlap_by_month(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """How much the two detectors add to each other, per month: accounts with
    alerts of both, of one alone and of any; and accounts with a confirmed takeover
    opened in the month, by the alerts of the ``horizon`` before their cases."""
    signals = materialize(detector_signals(spark, base_dir))
    both = [F.max(F.col("detector") == d).alias(d) for d in ("reactivation", "fingerprint")]
    r, f = (F.coalesce(d, F.lit(False)) for d in ("reactivation", "fingerprint"))

    def counts(users: DataFrame, names: list[str]) -> DataFrame:
        kinds = (r | f, r & f, r & ~f, f & ~r, ~r & ~f)
        return users.groupBy("month_start").agg(*[F.count_if(k).alias(n) for k, n in zip(kinds, names)])

    alerted = signals.groupBy(month_start("signal_at").alias("month_start"), "user_id").agg(*both)
    alerts = counts(alerted, ["either_users", "both_users", "reactivation_only_users", "fingerprint_only_users"])
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("case_id", "user_id", "opened_at")
    before = range_join(cases, signals, "user_id", "opened_at", horizon, "signal_at", before=True).groupBy("case_id").agg(*both)
    users = (
        cases.join(before, "case_id", "left")
        .groupBy(month_start("opened_at").alias("month_start"), "user_id")
        .agg(F.max("reactivation").alias("reactivation"), F.max("fingerprint").alias("fingerprint"))
    )
    names = ["either", "both", "reactivation_only", "fingerprint_only", "neither"]
    confirmed = counts(users, [f"confirmed_{n}" for n in names])
    return alerts.join(confirmed, "month_start", "full").na.fill(0)


def confirmed_case_recall(spark: SparkSession, base_dir: str, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """Per case source: confirmed takeover cases, and how many of them were
    preceded within 90 days (up to the opening time) by a reactivation alert or a
    fingerprint-change trigger of the same account -- the detectors' recall."""
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select(
        "case_id", "user_id", "source", "opened_at"
    )
    signals = detector_signals(spark, base_dir)
    hits = range_join(cases, signals, "user_id", "opened_at", horizon, "signal_at", before=True)
    per_case = hits.groupBy("case_id").agg(
        F.max(F.col("detector") == "reactivation").alias("by_reactivation"),
        F.max(F.col("detector") == "fingerprint").alias("by_fingerprint"),
    )
    joined = cases.join(per_case, "case_id", "left")

    def caught(c):
        return F.coalesce(F.col(c), F.lit(False))

    return joined.groupBy("source").agg(
        F.count("*").alias("confirmed_cases"),
        F.count_if(caught("by_reactivation")).alias("caught_by_reactivation"),
        F.count_if(caught("by_fingerprint")).alias("caught_by_fingerprint"),
        F.count_if(caught("by_reactivation") | caught("by_fingerprint")).alias("caught_by_either"),
    )
