"""Dormant-account reactivation detector.

A *trigger* is a login that comes 12 or more calendar months after the user's
previous login.  Its *activity window* is the 24 hours from the trigger.  The
detector takes the debit- and credit-card deposits made in those windows, looks
each deposit's card up among the user's registered instruments, and keeps
reactivations whose deposits used only cards registered inside the window.  Four
signals give a score from 2 to 6 and a review tier.

By default totals are pooled per user over all of the user's triggers (a user
with two reactivations gets the same totals on both rows, and a card that was new
at one reactivation but reused at the next counts as an old card).  ``grain =
"event"`` judges each trigger on its own window instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import month_gap, plus, ts_lit
from tripwire.operators.activity import active_users, histories_of
from tripwire.operators.dedupe import current_deposits_of
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.plans import inputs
from tripwire.session import materialize

CARD_METHODS = ("debit card", "credit card")


@dataclass(frozen=True)
class ReactivationRules:
    as_of: str = "2025-01-01 00:00:00"
    country: str | None = "GB"
    lookback: timedelta = timedelta(days=1)
    min_months: int = 12
    window: timedelta = timedelta(hours=24)
    card_methods: tuple[str, ...] = CARD_METHODS
    amount_col: str = "amount"
    card_key: str = "card_number_masked"  # or "pm_id": look cards up by instrument id
    grain: str = "user"  # or "event"
    recent_only: bool = False  # keep only triggers inside the lookback
    seed: bool = True  # False: every user's whole history, no active-user seed
    high: int = 6
    medium: int = 4
    materialize: bool = True  # checkpoint the triggers, which the plan reads three times


REPORT_COLUMNS = [
    "user_id", "login_id", "recent_login_datetime", "deposit_count", "failed_deposit_count",
    "new_card_count", "total_amount", "risk_score", "risk_tier",
]


def reactivation_triggers(sequence: DataFrame, min_months: int = 12) -> DataFrame:
    """Logins ``min_months`` or more calendar months after the previous login.

    ``sequence`` is a login sequence (see ``login_sequence``).  When it carries
    ``useragent`` the triggers keep ``prev_useragent`` and ``recent_useragent``;
    otherwise add them with :func:`attach_useragents`.  A first login has no
    previous login and is never a trigger.
    """
    gap = month_gap("prev_login_datetime", "login_datetime")
    cols = [
        "user_id",
        "login_id",
        "prev_login_id",
        F.col("prev_login_datetime"),
        F.col("login_datetime").alias("recent_login_datetime"),
        gap.alias("login_gap"),
    ]
    if "prev_useragent" in sequence.columns:
        cols += [F.col("prev_useragent"), F.col("useragent").alias("recent_useragent")]
    return sequence.select(*cols).where(F.col("login_gap") >= min_months)


def attach_useragents(triggers: DataFrame, logins: DataFrame) -> DataFrame:
    """Add the user agents of each trigger login and of its previous login.

    User agents can be several kilobytes, so the login sequence does not carry
    them; only the logins named by the (few) triggers are looked up, by id.
    """
    wanted = triggers.select(F.col("login_id")).unionByName(triggers.select(F.col("prev_login_id").alias("login_id")))
    agents = (
        logins.select("login_id", "useragent")
        .join(wanted, "login_id", "left_semi")
        .dropDuplicates(["login_id"])
    )
    recent = agents.select("login_id", F.col("useragent").alias("recent_useragent"))
    prev = agents.select(F.col("login_id").alias("prev_login_id"), F.col("useragent").alias("prev_useragent"))
    return triggers.join(recent, "login_id", "left").join(prev, "prev_login_id", "left")


def card_matches(
    triggers: DataFrame,
    deposits: DataFrame,
    payment_methods: DataFrame,
    window: timedelta = timedelta(hours=24),
    methods: tuple[str, ...] = CARD_METHODS,
    card_key: str = "card_number_masked",
    amount_col: str = "amount",
) -> DataFrame:
    """Card deposits in each trigger's window, each with the registration time of
    its card (NULL when the card is unknown).

    With ``card_key="card_number_masked"`` a deposit is matched to every
    instrument of the same user with the same masked number, so a card registered
    twice yields two rows; with ``card_key="pm_id"`` to the one instrument whose
    ``pm_id`` equals the deposit's.
    """
    trig = triggers.select("user_id", "login_id", "recent_login_datetime")
    deps = deposits.where(F.col("payment_method").isin(*methods)).select(
        "user_id",
        "deposit_id",
        F.col("status").alias("dep_status"),
        F.col(amount_col).alias("dep_amount"),
        F.col("dep_datetime"),
        F.col("card_number_masked").alias("dep_card"),
        F.col("pm_id").alias("dep_pm_id"),
    )
    matched = range_join(trig, deps, "user_id", "recent_login_datetime", window, "dep_datetime")
    if card_key == "pm_id":
        pm = payment_methods.select(
            F.col("pm_id").alias("dep_pm_id"),
            F.col("pm_id").alias("card"),
            "registered_at",
        )
        return matched.join(pm, "dep_pm_id", "left")
    if card_key != "card_number_masked":
        raise ValueError(f"unknown card_key {card_key!r}")
    pm = payment_methods.select(
        "user_id",
        F.col("card_number_masked").alias("dep_card"),
        F.col("card_number_masked").alias("card"),
        "registered_at",
    )
    return matched.join(pm, ["user_id", "dep_card"], "left")


def card_activity(
    matches: DataFrame, window: timedelta, grain: str = "user", by: tuple[str, ...] = ()
) -> DataFrame:
    """Deposit and card counts per user (``grain="user"``) or per trigger
    (``grain="event"``).  A card is *previous* when registered before the
    deposit's trigger and *new* when registered inside the trigger's window."""
    t = F.col("recent_login_datetime")
    reg = F.col("registered_at")
    previous = F.when(reg < t, F.col("card"))
    new = F.when(reg.between(t, plus(t, window)), F.col("card"))
    keys = [*by, "user_id"] if grain == "user" else [*by, "user_id", "login_id"]
    return matches.groupBy(*keys).agg(
        F.count("deposit_id").alias("deposit_count"),
        F.count_if(F.col("dep_status") == "failed").alias("failed_deposit_count"),
        F.count_distinct(previous).alias("previous_card_count"),
        F.count_distinct(new).alias("new_card_count"),
        F.sum("dep_amount").alias("total_amount"),
    )


def new_card_candidates(
    triggers: DataFrame, activity: DataFrame, grain: str = "user", by: tuple[str, ...] = ()
) -> DataFrame:
    """Triggers whose user (or own window) deposited only with newly added cards."""
    keys = [*by, "user_id"] if grain == "user" else [*by, "user_id", "login_id"]
    eligible = activity.where(
        (F.col("deposit_count") >= 1) & (F.col("previous_card_count") == 0) & (F.col("new_card_count") >= 1)
    )
    return triggers.join(eligible, keys, "inner")


def risk_score(useragent_changed: Column, new_cards: Column, deposits: Column, failures: Column) -> Column:
    """The four signals: changed user agent 1; more than one new card 2 (else 1);
    more than five deposits 2 (else 1); more than two failures 1."""
    return (
        F.when(useragent_changed, 1).otherwise(0)
        + F.when(new_cards > 1, 2).otherwise(1)
        + F.when(deposits > 5, 2).otherwise(1)
        + F.when(failures > 2, 1).otherwise(0)
    ).cast("int")


def useragent_changed(prev: str = "prev_useragent", cur: str = "recent_useragent") -> Column:
    unknown = F.lit("unknown")
    return F.coalesce(F.col(prev), unknown) != F.coalesce(F.col(cur), unknown)


def risk_tier(score: Column, high: int = 6, medium: int = 4) -> Column:
    return F.when(score >= high, "high").when(score >= medium, "medium").otherwise("monitoring")


def score_candidates(
    candidates: DataFrame, high: int = 6, medium: int = 4, by: tuple[str, ...] = ()
) -> DataFrame:
    scored = candidates.withColumn(
        "risk_score",
        risk_score(
            useragent_changed(),
            F.col("new_card_count"),
            F.col("deposit_count"),
            F.col("failed_deposit_count"),
        ),
    )
    return scored.withColumn("risk_tier", risk_tier(F.col("risk_score"), high, medium)).select(
        *by, *REPORT_COLUMNS
    )


def scored_reactivations(
    logins: DataFrame,
    deposits: DataFrame,
    payment_methods: DataFrame,
    users: DataFrame | None = None,
    rules: ReactivationRules = ReactivationRules(),
    resolved: bool = True,
) -> DataFrame:
    """The review queue: one row per qualifying trigger, scored and tiered.

    ``deposits`` holds one row per deposit (see ``current_deposits``), or, with
    ``resolved=False``, the raw feed rows; then only the deposits of users with
    a trigger are resolved.
    """
    if rules.seed:
        seed = active_users(logins, rules.as_of, rules.lookback, users, rules.country)
        logins = histories_of(logins, seed)
    seq = login_sequence(logins.select("login_id", "user_id", "login_datetime"))
    triggers = reactivation_triggers(seq, rules.min_months)
    if rules.recent_only:
        cutoff = ts_lit(rules.as_of) - F.lit(rules.lookback)
        triggers = triggers.where(F.col("recent_login_datetime") > cutoff)
    if rules.materialize:
        triggers = materialize(triggers)
    if not resolved:
        deposits = current_deposits_of(deposits, triggers)
    matches = card_matches(
        triggers, deposits, payment_methods, rules.window, rules.card_methods, rules.card_key, rules.amount_col
    )
    activity = card_activity(matches, rules.window, rules.grain)
    candidates = attach_useragents(new_card_candidates(triggers, activity, rules.grain), logins)
    return score_candidates(candidates, rules.high, rules.medium)


def review_queue(scored: DataFrame) -> DataFrame:
    """Highest scores first; ties in a fixed order so reruns list rows identically."""
    return scored.orderBy(F.desc("risk_score"), "user_id", "recent_login_datetime", "login_id")


DEPOSIT_COLUMNS = ["deposit_id", "user_id", "status", "amount", "amount_gbp", "payment_method",
                   "card_number_masked", "pm_id", "dep_datetime"]


def _run(spark: SparkSession, base_dir: str, rules: ReactivationRules) -> DataFrame:
    scored = scored_reactivations(
        inputs.logins(spark, base_dir),
        inputs.deposits_raw(spark, base_dir).select(*DEPOSIT_COLUMNS),
        inputs.payment_methods(spark, base_dir),
        inputs.users(spark, base_dir),
        rules,
        resolved=False,
    )
    return review_queue(scored)


def dormant_reactivation_alerts(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """Daily review queue: GB accounts active in the last day whose history holds a
    12-month reactivation followed by deposits on newly added cards only."""
    return _run(spark, base_dir, replace(ReactivationRules(), **overrides))


def dormant_reactivation_recent_only(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily queue, but only reactivations inside the lookback day."""
    return _run(spark, base_dir, replace(ReactivationRules(recent_only=True), **overrides))


def dormant_reactivation_by_pm_id(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily queue, but cards are looked up by instrument id, so a card
    registered twice no longer doubles the deposits."""
    return _run(spark, base_dir, replace(ReactivationRules(card_key="pm_id"), **overrides))


def dormant_reactivation_gbp(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily queue, with totals in pounds sterling."""
    return _run(spark, base_dir, replace(ReactivationRules(amount_col="amount_gbp"), **overrides))


def dormant_reactivation_event_grain(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily queue, but each reactivation is judged on its own window."""
    return _run(spark, base_dir, replace(ReactivationRules(grain="event"), **overrides))


TRIGGER_GRAIN = ReactivationRules(seed=False, grain="event")


def reactivation_alerts(
    logins: DataFrame,
    deposits: DataFrame,
    payment_methods: DataFrame,
    rules: ReactivationRules = TRIGGER_GRAIN,
    resolved: bool = True,
) -> DataFrame:
    """Trigger-grain alerts over the whole history: every reactivation judged on
    its own window, with ``alert_date``, the trigger's calendar date."""
    scored = scored_reactivations(logins, deposits, payment_methods, None, rules, resolved)
    return scored.select(F.to_date("recent_login_datetime").alias("alert_date"), *REPORT_COLUMNS).select(
        "alert_date", "login_id", "user_id", "recent_login_datetime", "deposit_count",
        "failed_deposit_count", "new_card_count", "total_amount", "risk_score", "risk_tier",
    )


def whole_history_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    deposits = inputs.deposits_raw(spark, base_dir).select(*DEPOSIT_COLUMNS)
    return reactivation_alerts(
        inputs.logins(spark, base_dir), deposits, inputs.payment_methods(spark, base_dir), resolved=False
    )


def write_queue(queue: DataFrame, path: str, as_of: str) -> str:
    """Store the queue of one ``as_of``, replacing an earlier run for the same time."""
    from tripwire.sources.sinks import write_run

    return write_run(queue, path, "as_of", as_of)
