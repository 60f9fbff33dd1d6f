"""Fingerprint-change detector (abuse of stored, tokenised cards).

A *trigger* is a login whose geo-IP country (``iso2``) and ``device_type`` both
differ from the user's previous login, fewer than 24 hours after it.  Values are
compared as stored, and a NULL on either side is no change.  Its activity window
is the 30 minutes from the trigger; the report shows the deposits made there.

By default the deposit totals are pooled per user over all of the user's
triggers and copied onto each trigger row, and the rows carry no login id, so
identical rows can occur and are all kept.  ``grain="event"`` gives each trigger
its own window's totals and its ``login_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import elapsed_whole_hours, hour_boundary_gap, ts_lit
from tripwire.operators.activity import active_users, histories_of
from tripwire.operators.dedupe import current_deposits_of
from tripwire.operators.sequence import login_sequence
from tripwire.operators.window_totals import window_totals
from tripwire.plans import inputs
from tripwire.session import materialize

MONEY_SUM = "decimal(20,2)"


@dataclass(frozen=True)
class FingerprintRules:
    as_of: str = "2025-01-01 00:00:00"
    lookback: timedelta = timedelta(hours=24)
    max_gap_hours: int = 24
    window: timedelta = timedelta(minutes=30)
    gap_mode: str = "boundaries"  # or "elapsed": whole hours elapsed
    grain: str = "user"  # or "event"
    recent_only: bool = False
    seed: bool = True
    materialize: bool = True  # checkpoint the triggers, which the plan reads three times


REPORT_COLUMNS = [
    "user_id", "current_iso2", "prev_iso2", "login_gap", "current_device", "prev_device",
    "approved_dep_count", "failed_dep_count", "actual_total_deposit", "total_attempted_deposit",
]
MEASURES = REPORT_COLUMNS[6:]


def login_gap(gap_mode: str = "boundaries"):
    if gap_mode == "boundaries":
        return hour_boundary_gap("prev_login_datetime", "login_datetime")
    if gap_mode == "elapsed":
        return elapsed_whole_hours("prev_login_datetime", "login_datetime")
    raise ValueError(f"unknown gap_mode {gap_mode!r}")


def fingerprint_transitions(sequence: DataFrame, gap_mode: str = "boundaries") -> DataFrame:
    """Every login paired with the previous login's country and device type."""
    return sequence.select(
        "user_id",
        "login_id",
        F.col("login_datetime").alias("last_login"),
        F.col("iso2").alias("current_iso2"),
        F.col("prev_iso2"),
        F.col("device_type").alias("current_device"),
        F.col("prev_device_type").alias("prev_device"),
        login_gap(gap_mode).alias("login_gap"),
    )


def fingerprint_changes(transitions: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Logins where country and device type both changed, under ``max_gap_hours``."""
    return transitions.where(
        (F.col("current_iso2") != F.col("prev_iso2"))
        & (F.col("current_device") != F.col("prev_device"))
        & (F.col("login_gap") < max_gap_hours)
    )


def fingerprint_triggers(logins: DataFrame, gap_mode: str = "boundaries", max_gap_hours: int = 24) -> DataFrame:
    """Triggers over the whole history of the given logins (copies removed)."""
    seq = login_sequence(
        logins.select("login_id", "user_id", "login_datetime", "iso2", "device_type"),
        ["iso2", "device_type"],
    )
    return fingerprint_changes(fingerprint_transitions(seq, gap_mode), max_gap_hours)


def window_outcomes(triggers: DataFrame, deposits: DataFrame, window: timedelta, grain: str = "user") -> DataFrame:
    """Approved and failed counts, approved and attempted sums per user or trigger,
    as window totals over each user's deposits instead of (trigger, deposit) pairs: a user
    with many triggers and many deposits costs no pairwise join.  Per-user totals
    are the sums of the per-trigger totals, so a deposit inside two windows
    counts in both."""
    approved = F.col("status") == "approved"
    values = {
        "approved_dep_count": approved.cast("bigint"),
        "failed_dep_count": (F.col("status") == "failed").cast("bigint"),
        "actual_total_deposit": F.when(approved, F.col("amount")).otherwise(F.lit(0).cast("decimal(10,2)")),
        "total_attempted_deposit": F.col("amount"),
    }
    per_trigger = window_totals(
        triggers, "login_id", "last_login", deposits, "user_id", "dep_datetime", values, timedelta(0), window
    )
    if grain != "user":
        return per_trigger.drop("user_id")
    return per_trigger.groupBy("user_id").agg(*[F.sum(n).alias(n) for n in values])


def attach_outcomes(triggers: DataFrame, outcomes: DataFrame, grain: str = "user") -> DataFrame:
    """Copy the totals onto each trigger; triggers without deposits get zeros."""
    keys = ["user_id"] if grain == "user" else ["login_id"]
    out = triggers.join(outcomes, keys, "left")
    zeros = {
        "approved_dep_count": F.coalesce(F.col("approved_dep_count"), F.lit(0)).cast("bigint"),
        "failed_dep_count": F.coalesce(F.col("failed_dep_count"), F.lit(0)).cast("bigint"),
        "actual_total_deposit": F.coalesce(F.col("actual_total_deposit"), F.lit(0)).cast(MONEY_SUM),
        "total_attempted_deposit": F.coalesce(F.col("total_attempted_deposit"), F.lit(0)).cast(MONEY_SUM),
    }
    return out.withColumns(zeros)


def fingerprint_report(
    logins: DataFrame, deposits: DataFrame, rules: FingerprintRules = FingerprintRules(), resolved: bool = True
) -> DataFrame:
    """Trigger rows with their deposit outcomes.  ``deposits`` holds one row per
    deposit, or with ``resolved=False`` the raw feed rows, of which only the
    deposits of users with a trigger are resolved."""
    if rules.seed:
        logins = histories_of(logins, active_users(logins, rules.as_of, rules.lookback))
    triggers = fingerprint_triggers(logins, rules.gap_mode, rules.max_gap_hours)
    if rules.recent_only:
        cutoff = ts_lit(rules.as_of) - F.lit(rules.lookback)
        triggers = triggers.where(F.col("last_login") > cutoff)
    if rules.materialize:
        triggers = materialize(triggers)
    if not resolved:
        deposits = current_deposits_of(deposits, triggers)
    outcomes = window_outcomes(triggers, deposits, rules.window, rules.grain)
    return attach_outcomes(triggers, outcomes, rules.grain)


DEPOSIT_COLUMNS = ["deposit_id", "user_id", "status", "amount", "dep_datetime"]


def _run(spark: SparkSession, base_dir: str, rules: FingerprintRules) -> DataFrame:
    deposit_rows = inputs.deposits_raw(spark, base_dir).select(*DEPOSIT_COLUMNS)
    report = fingerprint_report(inputs.logins(spark, base_dir), deposit_rows, rules, resolved=False)
    cols = REPORT_COLUMNS if rules.grain == "user" else ["login_id", *REPORT_COLUMNS]
    return report.select(*cols)


def tokenized_card_abuse_alerts(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """Daily overview: country-and-device changes of users active in the last 24
    hours, each with the user's deposit outcomes in the 30 minutes after."""
    return _run(spark, base_dir, replace(FingerprintRules(), **overrides))


def tokenized_card_abuse_elapsed_gap(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily overview, counting whole elapsed hours between logins."""
    return _run(spark, base_dir, replace(FingerprintRules(gap_mode="elapsed"), **overrides))


def tokenized_card_abuse_recent_only(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily overview, keeping only changes inside the lookback."""
    return _run(spark, base_dir, replace(FingerprintRules(recent_only=True), **overrides))


def tokenized_card_abuse_event_grain(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """As the daily overview, each trigger with its own window's deposits and login id."""
    return _run(spark, base_dir, replace(FingerprintRules(grain="event"), **overrides))


def write_overview(report: DataFrame, path: str, as_of: str) -> str:
    """Store the overview of one ``as_of``, replacing an earlier run for the same time."""
    from tripwire.sources.sinks import write_run

    return write_run(report, path, "as_of", as_of)
