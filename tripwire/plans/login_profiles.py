"""Login analytics: activity baselines, per-user profiles and fingerprint context.

Every job removes login replays first (copies share a ``login_id``), either
through :func:`login_sequence`, which orders each user's logins, or through a
keyed de-duplication.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.functions.geo import great_circle_km
from tripwire.functions.time import (
    elapsed_hours,
    hour_boundary_gap,
    month_gap,
    month_start,
    plus,
    ts_lit,
)
from tripwire.operators.dedupe import distinct_logins
from tripwire.operators.sequence import fill_forward, login_sequence
from tripwire.plans import inputs
from tripwire.plans.reactivation import attach_useragents

FINGERPRINT = ["ip_address", "isp", "device_id", "iso2", "device_type"]
PROFILE_ATTRIBUTES = ["ip_address", "isp", "device_id"]


def _logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.logins(spark, base_dir)


def daily_login_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar day: logins, active accounts, devices and the share of logins
    from a known country other than GB."""
    logins = distinct_logins(_logins(spark, base_dir))
    foreign = F.col("iso2").isNotNull() & (F.col("iso2") != "GB")
    return logins.groupBy(F.to_date("login_datetime").alias("login_date")).agg(
        F.count("*").alias("logins"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("device_id").alias("devices"),
        (F.count_if(foreign) / F.count("*")).cast("double").alias("foreign_share"),
    )


def country_device_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly logins and users per geo-IP country and device type (NULL is a group)."""
    logins = distinct_logins(_logins(spark, base_dir))
    return logins.groupBy(
        month_start("login_datetime").alias("month_start"), "iso2", "device_type"
    ).agg(F.count("*").alias("logins"), F.count_distinct("user_id").alias("users"))


def dormancy_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many logins (and users) come each number of calendar months after the
    previous login."""
    seq = login_sequence(_logins(spark, base_dir).select("login_id", "user_id", "login_datetime"))
    gaps = seq.where(F.col("prev_login_id").isNotNull()).withColumn(
        "gap_months", month_gap("prev_login_datetime", "login_datetime")
    )
    return gaps.groupBy("gap_months").agg(
        F.count("*").alias("logins"),
        F.count_distinct("user_id").alias("users"),
        F.max("login_datetime").alias("latest"),
    )


def first_occurrences(logins: DataFrame, attribute: str) -> DataFrame:
    """(user_id, value, first login_id and its time) for each non-null value of ``attribute``;
    the first login is the earliest by (login_datetime, login_id)."""
    first = F.min(F.struct("login_datetime", "login_id"))
    return (
        logins.where(F.col(attribute).isNotNull())
        .groupBy("user_id", F.col(attribute).alias("value"))
        .agg(first.alias("_first"))
        .select("user_id", "value", F.col("_first.login_id").alias("first_login_id"), F.col("_first.login_datetime").alias("first_at"))
    )


def dormant_returns(spark: SparkSession, base_dir: str, min_months: int = 12) -> DataFrame:
    """Every login 12 or more calendar months after the previous one, over all
    history, with whether the user agent changed and the device was seen before."""
    logins = _logins(spark, base_dir)
    seq = login_sequence(logins.select("login_id", "user_id", "login_datetime", "device_id"))
    returns = seq.withColumn("gap_months", month_gap("prev_login_datetime", "login_datetime")).where(
        F.col("gap_months") >= min_months
    )
    # User agents can be several kilobytes: look them up for the returns only.
    returns = attach_useragents(returns, logins).withColumnRenamed("recent_useragent", "useragent")
    firsts = first_occurrences(logins, "device_id").select(
        "user_id", F.col("value").alias("device_id"), "first_login_id"
    )
    unknown = F.lit("unknown")
    out = returns.join(firsts, ["user_id", "device_id"], "left")
    return out.select(
        "login_id",
        "user_id",
        "prev_login_datetime",
        "login_datetime",
        "gap_months",
        (F.coalesce("useragent", unknown) != F.coalesce("prev_useragent", unknown)).alias("useragent_changed"),
        (F.col("device_id").isNotNull() & (F.col("first_login_id") != F.col("login_id"))).alias(
            "device_seen_before"
        ),
    )


def user_last_login_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest login (future-dated ones included) with its fingerprint;
    the state an incremental detector carries between days."""
    logins = _logins(spark, base_dir)
    cols = ["login_id", "login_datetime", "iso2", "device_type", "device_id", "useragent"]
    latest = F.max_by(F.struct(*cols), F.struct("login_datetime", "login_id"))
    return logins.groupBy("user_id").agg(
        latest.alias("_last"), F.count_distinct("login_id").alias("logins")
    ).select("user_id", *[F.col(f"_last.{c}").alias(c) for c in cols], "logins")


def _attribute_rows(logins: DataFrame, attributes: list[str]) -> DataFrame:
    """One row per (login, attribute) with a non-null value."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    return (
        logins.select("user_id", "login_id", "login_datetime", F.explode(pairs).alias("_p"))
        .select("user_id", "login_id", "login_datetime", "_p.attribute", "_p.value")
        .where(F.col("value").isNotNull())
    )


def first_seen_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each user first and last used each IP address, ISP and device."""
    rows = _attribute_rows(_logins(spark, base_dir), PROFILE_ATTRIBUTES)
    return rows.groupBy("user_id", "attribute", "value").agg(
        F.min("login_datetime").alias("first_seen"),
        F.max("login_datetime").alias("last_seen"),
        F.count_distinct("login_id").alias("login_count"),
    )


def new_attribute_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins (not a user's first) with a never-seen IP address, ISP or device, and
    whether any fingerprint field changed from the previous login."""
    logins = _logins(spark, base_dir)
    seq = login_sequence(
        logins.select("login_id", "user_id", "login_datetime", *FINGERPRINT), FINGERPRINT
    ).where(F.col("prev_login_id").isNotNull())
    firsts = None
    for a in PROFILE_ATTRIBUTES:
        f = first_occurrences(logins, a).select(
            F.col("first_login_id").alias("login_id"), F.lit(a).alias("attribute")
        )
        firsts = f if firsts is None else firsts.unionByName(f)
    flags = firsts.groupBy("login_id").agg(
        *[F.max(F.col("attribute") == a).alias(f"_first_{a}") for a in PROFILE_ATTRIBUTES]
    )
    out = seq.join(flags, "login_id", "left")
    changed = None
    for c in FINGERPRINT:
        diff = ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        changed = diff if changed is None else changed | diff
    return out.select(
        "login_id",
        "user_id",
        "login_datetime",
        F.coalesce(F.col("_first_ip_address"), F.lit(False)).alias("new_ip"),
        F.coalesce(F.col("_first_isp"), F.lit(False)).alias("new_isp"),
        F.coalesce(F.col("_first_device_id"), F.lit(False)).alias("new_device"),
        changed.alias("changed_any"),
    )


def login_sessions(spark: SparkSession, base_dir: str, idle: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions: a new one starts at a user's first login and after any pause
    longer than ``idle``; a pause of exactly ``idle`` continues the session."""
    seq = login_sequence(_logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "device_id", "iso2"))
    starts = seq.withColumn(
        "_start",
        F.when(
            F.col("prev_login_id").isNull() | (F.col("login_datetime") > plus("prev_login_datetime", idle)),
            F.col("login_datetime"),
        ),
    )
    tagged = fill_forward(
        starts, "user_id", ["login_datetime", "login_id"], "_start", "session_start"
    )
    return tagged.groupBy("user_id", "session_start").agg(
        F.max("login_datetime").alias("session_end"),
        F.count("*").alias("logins"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("iso2").alias("countries"),
    )


def impossible_travel(spark: SparkSession, base_dir: str, max_kmh: float = 900.0) -> DataFrame:
    """Consecutive logins from two known countries whose centroids are too far
    apart for the time between them (or no time at all)."""
    seq = login_sequence(_logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "iso2"), ["iso2"])
    # The country table is a fixed list of countries, so it is broadcast.
    geo = inputs.country_geo(spark, base_dir).select("iso2", "latitude", "longitude")
    cur = F.broadcast(geo.select(F.col("iso2"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    prev = F.broadcast(
        geo.select(F.col("iso2").alias("prev_iso2"), F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))
    )
    pairs = seq.where(F.col("iso2") != F.col("prev_iso2")).join(cur, "iso2").join(prev, "prev_iso2")
    dist = great_circle_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
    hours = elapsed_hours("prev_login_datetime", "login_datetime")
    measured = pairs.select(
        "login_id", "user_id", "login_datetime", "prev_iso2", "iso2",
        dist.alias("distance_km"), hours.alias("hours"),
    )
    flagged = measured.where((F.col("hours") == 0) | (F.col("distance_km") / F.col("hours") > max_kmh))
    return flagged.withColumn(
        "speed_kmh", F.when(F.col("hours") == 0, F.lit(None)).otherwise(F.col("distance_km") / F.col("hours"))
    )


def shared_device_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices used to log in to two or more accounts."""
    logins = _logins(spark, base_dir).where(F.col("device_id").isNotNull())
    return logins.groupBy("device_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("login_id").alias("login_count"),
        F.min("login_datetime").alias("first_seen"),
        F.max("login_datetime").alias("last_seen"),
    ).where(F.col("user_count") >= 2)


def shared_ip_accounts(spark: SparkSession, base_dir: str, min_users: int = 3) -> DataFrame:
    """Network addresses that served three or more accounts on one day."""
    logins = _logins(spark, base_dir).where(F.col("ip_address").isNotNull())
    return logins.groupBy("ip_address", F.to_date("login_datetime").alias("login_date")).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("login_id").alias("login_count"),
    ).where(F.col("user_count") >= min_users)


def busiest_accounts_by_month(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten accounts with the most logins in each month.

    The rank filter lets Spark keep only each partition's local top rows before
    the shuffle by month, so a month's full user list never meets in one task.
    """
    logins = distinct_logins(_logins(spark, base_dir))
    per_user = logins.groupBy(month_start("login_datetime").alias("month_start"), "user_id").agg(
        F.count("*").alias("logins"), F.count_distinct("device_id").alias("devices")
    )
    rank = F.row_number().over(Window.partitionBy("month_start").orderBy(F.desc("logins"), "user_id"))
    ranked = per_user.withColumn("rank_no", rank).where(F.col("rank_no") <= top)
    return ranked.select("month_start", F.col("rank_no").cast("int"), "user_id", "logins", "devices")


def fingerprint_flags(logins: DataFrame) -> DataFrame:
    """Each distinct login with ``fingerprint_trigger`` (country and device type
    both changed under 24 hour boundaries) and ``dormant_return`` (12+ calendar
    months since the previous login)."""
    seq = login_sequence(
        logins.select("login_id", "user_id", "login_datetime", "iso2", "device_type"), ["iso2", "device_type"]
    )
    trigger = (
        (F.col("iso2") != F.col("prev_iso2"))
        & (F.col("device_type") != F.col("prev_device_type"))
        & (hour_boundary_gap("prev_login_datetime", "login_datetime") < 24)
    )
    dormant = month_gap("prev_login_datetime", "login_datetime") >= 12
    return seq.select(
        "*",
        F.coalesce(trigger, F.lit(False)).alias("fingerprint_trigger"),
        F.coalesce(dormant, F.lit(False)).alias("dormant_return"),
    )


def alert_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts of fingerprint-change triggers and dormant returns."""
    flags = fingerprint_flags(_logins(spark, base_dir))
    daily = flags.groupBy(F.to_date("login_datetime").alias("login_date")).agg(
        F.count_if("fingerprint_trigger").alias("fingerprint_triggers"),
        F.count_if("dormant_return").alias("dormant_returns"),
    )
    return daily.where((F.col("fingerprint_triggers") > 0) | (F.col("dormant_returns") > 0))


def fingerprint_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts of device-type transitions, and whether the country changed,
    between consecutive logins under 24 hour boundaries apart."""
    seq = login_sequence(
        _logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "iso2", "device_type"),
        ["iso2", "device_type"],
    )
    pairs = seq.where(hour_boundary_gap("prev_login_datetime", "login_datetime") < 24)
    changed = F.coalesce(F.col("iso2") != F.col("prev_iso2"), F.lit(False))
    return pairs.groupBy(
        month_start("login_datetime").alias("month_start"),
        F.col("prev_device_type").alias("prev_device"),
        F.col("device_type").alias("current_device"),
        changed.alias("country_changed"),
    ).agg(F.count("*").alias("transitions"), F.count_distinct("user_id").alias("users"))


def inactive_status_logins(
    spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00", days: int = 7
) -> DataFrame:
    """Logins in the last ``days`` days to accounts recorded as suspended or closed."""
    end = ts_lit(as_of)
    recent = distinct_logins(
        _logins(spark, base_dir).where(
            (F.col("login_datetime") > end - F.lit(timedelta(days=days))) & (F.col("login_datetime") <= end)
        )
    )
    users = inputs.users(spark, base_dir).where(F.col("account_status").isin("suspended", "closed"))
    return recent.join(users.select("user_id", "account_status", "suspension_reason"), "user_id").select(
        "login_id", "user_id", "login_datetime", "account_status", "suspension_reason", "iso2", "device_id"
    )
