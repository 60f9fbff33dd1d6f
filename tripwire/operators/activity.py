"""Operators shared by both detectors: the active-user seed and the report sink."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.time import ts_lit


def active_users(
    logins: DataFrame,
    as_of: str,
    lookback: timedelta,
    users: DataFrame | None = None,
    country: str | None = None,
) -> DataFrame:
    """Distinct users with a login strictly after ``as_of - lookback``.

    There is no upper bound: logins stamped after ``as_of`` count too.  With
    ``country`` set, only users whose ``users.country`` equals it exactly.
    """
    cutoff = ts_lit(as_of) - F.lit(lookback)
    seed = logins.where(F.col("login_datetime") > cutoff).select("user_id")
    if country is not None:
        if users is None:
            raise ValueError("a country filter needs the users table")
        home = users.where(F.col("country") == F.lit(country)).select("user_id")
        seed = seed.join(home, "user_id", "left_semi")
    return seed.distinct()


def histories_of(logins: DataFrame, seed: DataFrame) -> DataFrame:
    """Every login, over all time, of the seed users."""
    return logins.join(seed, "user_id", "left_semi")
