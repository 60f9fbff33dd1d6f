"""Incremental daily runs of both detectors at trigger grain.

A run processes one calendar day of logins.  Between runs it keeps, under a
state folder on shared storage:

* ``last_login/day=D``   -- each user's latest login up to the end of day D;
* ``open_triggers/day=D`` -- reactivation triggers of day D whose 24-hour
  windows are still open (they close during day D + 1);
* ``alerts/alert_date=D`` -- the alerts of triggers on day D;
* ``progress``           -- one row per finished day.

Every output of a day is written to a fresh attempt folder and recorded in an
append-only commit log; readers take each output's latest committed attempt,
and the day is recorded as finished only after all of its outputs.  A run that
stops half-way is simply repeated: its new attempts supersede the earlier ones,
so alerts are never duplicated or lost, nothing is deleted, and :func:`resume`
starts at the first unfinished day.

The union of the daily alert folders equals the whole-history result of
:func:`tripwire.plans.reactivation.reactivation_alerts` and
:func:`fingerprint_alert_rows`.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import current_deposits_of
from tripwire.operators.sequence import login_sequence
from tripwire.session import materialize
from tripwire.sources.sinks import committed, read_latest, write_attempt
from tripwire.plans import inputs
from tripwire.plans.fingerprint import (
    DEPOSIT_COLUMNS,
    FingerprintRules,
    attach_outcomes,
    fingerprint_changes,
    fingerprint_transitions,
    fingerprint_triggers,
    window_outcomes,
)
from tripwire.plans.reactivation import (
    TRIGGER_GRAIN,
    card_activity,
    card_matches,
    new_card_candidates,
    reactivation_triggers,
    score_candidates,
)

STATE_COLUMNS = ["user_id", "login_id", "login_datetime", "iso2", "device_type", "useragent"]
FINGERPRINT_ALERT_COLUMNS = [
    "alert_date", "login_id", "user_id", "login_datetime", "current_iso2", "prev_iso2", "current_device",
    "prev_device", "login_gap", "approved_dep_count", "failed_dep_count", "actual_total_deposit",
    "total_attempted_deposit",
]
REACTIVATION_ALERT_COLUMNS = [
    "alert_date", "login_id", "user_id", "recent_login_datetime", "deposit_count", "failed_deposit_count",
    "new_card_count", "total_amount", "risk_score", "risk_tier",
]


# ---------------------------------------------------------------- batch forms


def fingerprint_alert_rows(
    triggers: DataFrame, deposits: DataFrame, rules: FingerprintRules, resolved: bool = True
) -> DataFrame:
    """Trigger-grain fingerprint alerts for the given triggers (see
    :func:`~tripwire.plans.fingerprint.fingerprint_triggers`), which should be stored,
    as they are read three times.  With ``resolved=False`` they are stored here, and
    ``deposits`` holds raw feed rows, of which only those of users with a trigger are
    resolved."""
    if not resolved:
        triggers = materialize(triggers)  # read three times below
        deposits = current_deposits_of(deposits, triggers)
    outcomes = window_outcomes(triggers, deposits, rules.window, "event")
    rows = attach_outcomes(triggers, outcomes, "event")
    return rows.select(
        F.to_date("last_login").alias("alert_date"), "login_id", "user_id",
        F.col("last_login").alias("login_datetime"), "current_iso2", "prev_iso2", "current_device",
        "prev_device", "login_gap", "approved_dep_count", "failed_dep_count", "actual_total_deposit",
        "total_attempted_deposit",
    )


def daily_fingerprint_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigger-grain fingerprint alerts over the whole history, by alert date:
    the union of every daily run, computed in one pass."""
    rules = FingerprintRules(seed=False, grain="event")
    return fingerprint_alert_rows(
        fingerprint_triggers(inputs.logins(spark, base_dir), rules.gap_mode, rules.max_gap_hours),
        inputs.deposits_raw(spark, base_dir).select(*DEPOSIT_COLUMNS),
        rules,
        resolved=False,
    )


# ----------------------------------------------------------------- state I/O


def _day(d: date) -> str:
    return d.isoformat()


def _write(df: DataFrame, state_dir: str, key: str) -> None:
    write_attempt(df, state_dir, key)


def _read(spark: SparkSession, state_dir: str, key: str) -> DataFrame:
    return read_latest(spark, state_dir, key)


def finished_days(spark: SparkSession, state_dir: str) -> list[date]:
    keys = [r.key for r in committed(spark, state_dir).collect()]
    return sorted(date.fromisoformat(k.split("=", 1)[1]) for k in keys if k.startswith("progress/day="))


def _mark_finished(spark: SparkSession, state_dir: str, day: date) -> None:
    _write(spark.createDataFrame([(day,)], "day date"), state_dir, f"progress/day={_day(day)}")


def seed_state(spark: SparkSession, logins: DataFrame, state_dir: str, before: date) -> None:
    """Initialise ``last_login`` from history: each user's latest login before
    ``before``.  The day before ``before`` is recorded as finished."""
    history = logins.where(F.col("login_datetime") < F.lit(before).cast("timestamp_ntz"))
    latest = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.struct("login_datetime", "login_id"))
    state = history.groupBy("user_id").agg(latest.alias("_s")).select(
        "user_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]]
    )
    prior = before - timedelta(days=1)
    _write(state, state_dir, f"last_login/day={_day(prior)}")
    no_triggers = spark.createDataFrame(
        [], "user_id bigint, login_id bigint, prev_login_datetime timestamp_ntz, recent_login_datetime timestamp_ntz, "
            "login_gap bigint, prev_useragent string, recent_useragent string",
    )
    _write(no_triggers, state_dir, f"open_triggers/day={_day(prior)}")
    _mark_finished(spark, state_dir, prior)


def _day_logins(logins: DataFrame, day: date) -> DataFrame:
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit(day + timedelta(days=1)).cast("timestamp_ntz")
    return logins.where((F.col("login_datetime") >= start) & (F.col("login_datetime") < end))


def _sequence_with_state(spark: SparkSession, state_dir: str, day: date, day_logins: DataFrame) -> DataFrame:
    """The day's distinct logins with their previous login, which may be the
    carried state row from any earlier day."""
    state = _read(spark, state_dir, f"last_login/day={_day(day - timedelta(days=1))}")
    both = state.select(*STATE_COLUMNS).withColumn("_carried", F.lit(True)).unionByName(
        day_logins.select(*STATE_COLUMNS).withColumn("_carried", F.lit(False))
    )
    seq = login_sequence(both, ["iso2", "device_type", "useragent", "_carried"])
    return seq.where(~F.col("_carried"))


def _write_state(spark: SparkSession, state_dir: str, day: date, day_logins: DataFrame) -> None:
    state = _read(spark, state_dir, f"last_login/day={_day(day - timedelta(days=1))}")
    both = state.select(*STATE_COLUMNS).unionByName(day_logins.select(*STATE_COLUMNS))
    latest = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.struct("login_datetime", "login_id"))
    new = both.groupBy("user_id").agg(latest.alias("_s")).select(
        "user_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]]
    )
    _write(new, state_dir, f"last_login/day={_day(day)}")


# ------------------------------------------------------------------ day runs


def run_fingerprint_day(
    spark: SparkSession, logins: DataFrame, deposits: DataFrame, state_dir: str, day: date,
    rules: FingerprintRules = FingerprintRules(seed=False, grain="event"),
) -> None:
    """Alerts for the fingerprint triggers of ``day``; deposits up to 30 minutes
    after midnight of the next day are needed to close the last windows."""
    todays = _day_logins(logins, day)
    seq = _sequence_with_state(spark, state_dir, day, todays)
    triggers = fingerprint_changes(fingerprint_transitions(seq, rules.gap_mode), rules.max_gap_hours)
    outcomes = window_outcomes(triggers, deposits, rules.window, "event")
    alerts = attach_outcomes(triggers, outcomes, "event").select(
        "login_id", "user_id", F.col("last_login").alias("login_datetime"), "current_iso2", "prev_iso2",
        "current_device", "prev_device", "login_gap", "approved_dep_count", "failed_dep_count",
        "actual_total_deposit", "total_attempted_deposit",
    )
    _write(alerts, state_dir, f"alerts/alert_date={_day(day)}")
    _write_state(spark, state_dir, day, todays)
    _mark_finished(spark, state_dir, day)


def run_reactivation_day(
    spark: SparkSession, logins: DataFrame, deposits: DataFrame, payment_methods: DataFrame, state_dir: str,
    day: date,
) -> None:
    """Store the reactivation triggers of ``day`` as open windows, and close the
    windows opened the day before: their 24 hours have passed by the end of
    ``day``, so their alerts are final."""
    rules = TRIGGER_GRAIN
    todays = _day_logins(logins, day)
    seq = _sequence_with_state(spark, state_dir, day, todays)
    triggers = reactivation_triggers(seq, rules.min_months)
    _write(triggers, state_dir, f"open_triggers/day={_day(day)}")
    prior = day - timedelta(days=1)
    closing = _read(spark, state_dir, f"open_triggers/day={_day(prior)}")
    matches = card_matches(closing, deposits, payment_methods, rules.window, rules.card_methods, rules.card_key,
                           rules.amount_col)
    activity = card_activity(matches, rules.window, "event")
    scored = score_candidates(new_card_candidates(closing, activity, "event"), rules.high, rules.medium)
    _write(scored, state_dir, f"alerts/alert_date={_day(prior)}")
    _write_state(spark, state_dir, day, todays)
    _mark_finished(spark, state_dir, day)


def resume(spark: SparkSession, state_dir: str, last_day: date, run_day) -> list[date]:
    """Run ``run_day(day)`` for every day after the last finished one up to
    ``last_day``; returns the days run."""
    done = finished_days(spark, state_dir)
    if not done:
        raise RuntimeError("seed the state first (seed_state)")
    day = done[-1] + timedelta(days=1)
    ran = []
    while day <= last_day:
        run_day(day)
        ran.append(day)
        day += timedelta(days=1)
    return ran


def read_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest committed alerts of every day, with ``alert_date``."""
    found = committed(spark, state_dir).where(F.col("key").startswith("alerts/alert_date=")).collect()
    alerts = spark.read.option("basePath", f"{state_dir.rstrip('/')}/alerts").parquet(*[r.folder for r in found])
    return alerts.withColumn("alert_date", F.col("alert_date").cast("date")).drop("attempt")
