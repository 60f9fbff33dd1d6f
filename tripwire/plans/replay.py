"""Point-in-time replay of the daily reactivation queue.

Each run sees the tables as they stood at its ``as_of``: logins up to it,
deposit rows up to it (so a deposit whose final status arrived later is still
pending), and instruments registered up to it.  All runs are answered by one
plan:

* the login sequence is computed once -- cutting at ``as_of`` only removes later
  logins, so every remaining login keeps its previous login;
* each recent login seeds exactly the runs whose lookback contains it;
* a deposit whose rows all precede the first run has the same state in every
  run and is resolved once; only deposits with a row after the first run are
  resolved per run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import ts_lit
from tripwire.operators.activity import histories_of
from tripwire.operators.dedupe import deposit_rank
from tripwire.operators.range_join import range_join
from tripwire.operators.sequence import login_sequence
from tripwire.plans import inputs
from tripwire.plans.reactivation import (
    DEPOSIT_COLUMNS,
    REPORT_COLUMNS,
    ReactivationRules,
    attach_useragents,
    card_activity,
    new_card_candidates,
    reactivation_triggers,
    score_candidates,
)

DECEMBER_2024 = ("2024-12-02 00:00:00", "2025-01-01 00:00:00")


def daily_runs(first: str, last: str) -> list[str]:
    start = datetime.fromisoformat(first)
    end = datetime.fromisoformat(last)
    out = []
    while start <= end:
        out.append(start.strftime("%Y-%m-%d %H:%M:%S"))
        start += timedelta(days=1)
    return out


def _deposit_states(raw: DataFrame, runs_col, first_run) -> tuple[DataFrame, DataFrame]:
    """(settled, moving): settled deposits resolved once; moving ones per run."""
    cols = raw.columns
    per_id = raw.groupBy("deposit_id").agg(
        F.max_by(F.struct(*cols), deposit_rank()).alias("_row"), F.max("dep_datetime").alias("_last_row")
    )
    settled = per_id.where(F.col("_last_row") <= first_run).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    moving_ids = per_id.where(F.col("_last_row") > first_run).select("deposit_id")
    moving_rows = raw.join(moving_ids, "deposit_id", "left_semi").withColumn(
        "as_of", F.explode(F.filter(runs_col, lambda a: F.col("dep_datetime") <= a))
    )
    moving = moving_rows.groupBy("as_of", "deposit_id").agg(
        F.max_by(F.struct(*cols), deposit_rank()).alias("_row")
    ).select("as_of", *[F.col(f"_row.{c}").alias(c) for c in cols])
    return settled, moving


def replayed_queues(
    logins: DataFrame,
    deposit_rows: DataFrame,
    payment_methods: DataFrame,
    users: DataFrame,
    runs: list[str],
    rules: ReactivationRules = ReactivationRules(),
) -> DataFrame:
    """The pooled reactivation queue of every run in ``runs`` (``as_of`` values),
    one row per (as_of, trigger).  ``deposit_rows`` is the raw deposit feed."""
    runs_col = F.array(*[ts_lit(r) for r in runs])
    first_run, last_run = ts_lit(runs[0]), ts_lit(runs[-1])
    lookback = F.lit(rules.lookback)
    recent = logins.where(
        (F.col("login_datetime") > first_run - lookback) & (F.col("login_datetime") <= last_run)
    ).select(
        "user_id",
        F.explode(
            F.filter(runs_col, lambda a: (F.col("login_datetime") > a - lookback) & (F.col("login_datetime") <= a))
        ).alias("as_of"),
    )
    if rules.country is not None:
        recent = recent.join(users.where(F.col("country") == rules.country).select("user_id"), "user_id", "left_semi")
    seed = recent.distinct()
    history = histories_of(logins, seed.select("user_id").distinct())
    seq = login_sequence(history.select("login_id", "user_id", "login_datetime"))
    triggers = reactivation_triggers(seq, rules.min_months)
    run_triggers = seed.join(triggers, "user_id").where(F.col("recent_login_datetime") <= F.col("as_of"))

    settled, moving = _deposit_states(deposit_rows.select(*DEPOSIT_COLUMNS), runs_col, first_run)
    pick = [
        "user_id", "deposit_id", F.col("status").alias("dep_status"), F.col(rules.amount_col).alias("dep_amount"),
        "dep_datetime", F.col("card_number_masked").alias("dep_card"),
    ]
    cards_only = F.col("payment_method").isin(*rules.card_methods)
    trig = run_triggers.select("as_of", "user_id", "login_id", "recent_login_datetime")
    from_settled = range_join(
        trig, settled.where(cards_only).select(*pick), "user_id", "recent_login_datetime", rules.window,
        "dep_datetime",
    )
    from_moving = range_join(
        trig, moving.where(cards_only).select("as_of", *pick), ["as_of", "user_id"], "recent_login_datetime",
        rules.window, "dep_datetime",
    )
    matched = from_settled.unionByName(from_moving).alias("m")
    pm = payment_methods.select(
        F.col("user_id").alias("pm_user"), F.col("card_number_masked").alias("card"), "registered_at"
    ).alias("p")
    on = (
        (F.col("m.user_id") == F.col("p.pm_user"))
        & (F.col("m.dep_card") == F.col("p.card"))
        & (F.col("p.registered_at") <= F.col("m.as_of"))
    )
    with_cards = matched.join(pm, on, "left").drop("pm_user")
    activity = card_activity(with_cards, rules.window, rules.grain, by=("as_of",))
    candidates = attach_useragents(new_card_candidates(run_triggers, activity, rules.grain, by=("as_of",)), history)
    return score_candidates(candidates, rules.high, rules.medium, by=("as_of",))


def point_in_time_replay(
    spark: SparkSession, base_dir: str, first: str = DECEMBER_2024[0], last: str = DECEMBER_2024[1], **overrides
) -> DataFrame:
    """The daily GB reactivation queue replayed at every midnight from ``first``
    to ``last``, each run using only the data that existed at its time."""
    if unknown := {"card_key", "recent_only", "seed"} & overrides.keys():
        raise ValueError(f"the replay doesn't support {', '.join(sorted(unknown))}")
    rules = replace(ReactivationRules(), **overrides)
    out = replayed_queues(
        inputs.logins(spark, base_dir),
        inputs.deposits_raw(spark, base_dir),
        inputs.payment_methods(spark, base_dir),
        inputs.users(spark, base_dir),
        daily_runs(first, last),
        rules,
    )
    return out.select("as_of", *REPORT_COLUMNS)
