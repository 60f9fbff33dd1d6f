"""What a takeover cost before an alert could be raised, and what a freeze would have saved."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.dedupe import current_deposits_of
from tripwire.operators.range_join import range_join
from tripwire.operators.window_totals import totals_at
from tripwire.plans import inputs
from tripwire.plans.case_outcomes import CONFIRMED, MONEY_SUM, detector_signals
from tripwire.plans.fingerprint import FingerprintRules
from tripwire.plans.reactivation import TRIGGER_GRAIN
from tripwire.session import materialize

WINDOWS = {"reactivation": TRIGGER_GRAIN.window, "fingerprint": FingerprintRules().window}


def first_alerts(cases: DataFrame, signals: DataFrame, horizon: timedelta = timedelta(days=90)) -> DataFrame:
    """``cases`` (case_id, user_id, opened_at) with the alert of the account that was
    raised first in the ``horizon`` before the case was opened.

    ``signals`` has user_id, login_id, signal_at and detector.  An alert is raised when
    its detector's window closes.  Adds alert_login_id, alert_login_at, detector and
    raised_at, null where no alert was raised."""
    window = F.coalesce(*[F.when(F.col("detector") == d, F.lit(w)) for d, w in WINDOWS.items()])
    raised = signals.select("user_id", "login_id", "signal_at", "detector", (F.col("signal_at") + window).alias("raised_at"))
    before = range_join(cases, raised, "user_id", "opened_at", horizon, "raised_at", before=True)
    first = F.min(F.struct("raised_at", "login_id", "signal_at", "detector")).alias("first")
    found = before.groupBy("case_id").agg(first).select(
        "case_id", F.col("first.login_id").alias("alert_login_id"), F.col("first.signal_at").alias("alert_login_at"),
        "first.detector", "first.raised_at",
    )
    return cases.join(found, "case_id", "left")


def preventable_takeover_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each confirmed takeover, the approved deposits from the alerted login until
    the alert was raised, which were gone by then, and those from then until the case
    was opened, which a freeze would have stopped.  Both are null without an alert."""
    confirmed = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED)
    cases = first_alerts(confirmed.select("case_id", "user_id", "opened_at", "loss_gbp"), detector_signals(spark, base_dir))
    cases = materialize(cases)
    alerted = cases.where("raised_at IS NOT NULL")
    rows = inputs.deposits_raw(spark, base_dir).select("deposit_id", "user_id", "status", "amount_gbp", "dep_datetime")
    approved = current_deposits_of(rows, alerted).where(F.col("status") == "approved")
    probes = {"login": (F.col("alert_login_at"), False), "alert": (F.col("raised_at"), True), "case": (F.col("opened_at"), True)}
    spent = totals_at(alerted, "case_id", probes, approved, "user_id", "dep_datetime", {"gbp": F.col("amount_gbp")})
    return cases.join(spent.drop("user_id"), "case_id", "left").select(
        "case_id", "user_id", "alert_login_id", "detector", "raised_at",
        (F.col("gbp_alert") - F.col("gbp_login")).cast(MONEY_SUM).alias("gone_gbp"),
        (F.col("gbp_case") - F.col("gbp_alert")).cast(MONEY_SUM).alias("preventable_gbp"),
        "loss_gbp",
    )
