"""Approximate profiles computed with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are exact
for small sets and use bounded memory per group for large ones; sketches built
per day merge into trailing-window counts without revisiting rows.  Quantiles
use Spark's Greenwald-Khanna based ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.time import elapsed_hours
from tripwire.operators.sequence import login_sequence
from tripwire.plans import inputs

# log2 of the sketch size: 12 gives about 1.6% relative standard error,
# 14 about 0.8%.
PER_USER_LG_K = 12
PER_DAY_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _distinct(column: str, lg_k: int):
    """Estimated distinct values.  The sketch ignores empty strings, so every value gets a prefix."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k))


def approx_devices_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices and network addresses per account."""
    logins = inputs.logins(spark, base_dir)
    return logins.groupBy("user_id").agg(
        _distinct("device_id", PER_USER_LG_K).alias("devices"),
        _distinct("ip_address", PER_USER_LG_K).alias("ips"),
    )


def approx_login_gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the hours between
    consecutive logins, per device type of the later login."""
    seq = login_sequence(inputs.logins(spark, base_dir).select("login_id", "user_id", "login_datetime", "device_type"))
    gaps = seq.where(F.col("prev_login_id").isNotNull()).withColumn(
        "gap_hours", elapsed_hours("prev_login_datetime", "login_datetime")
    )
    q = F.percentile_approx("gap_hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return gaps.groupBy("device_type").agg(F.count("*").alias("logins"), q.alias("_q")).select(
        "device_type", "logins", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_ips(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Addresses carrying at least ``share`` of all login rows (replays included).

    Counts are exact: a keyed count combines partial counts before the shuffle,
    so the scan is a single pass and no group meets in one task.  The row total
    is a scalar subquery over the same scan.
    """
    logins = inputs.logins(spark, base_dir)
    total = logins.agg(F.count("*")).scalar()
    counts = logins.where(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(F.count("*").alias("est_logins"))
    return counts.where(F.col("est_logins") >= F.lit(share) * total)


def approx_daily_active_users(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Estimated distinct active accounts per day and per trailing 30 days.

    One sketch per day is built in a single pass; each day's sketch is then
    offered to the 30 days whose trailing window contains it and merged there.
    """
    logins = inputs.logins(spark, base_dir)
    daily = logins.groupBy(F.to_date("login_datetime").alias("login_date")).agg(
        F.hll_sketch_agg("user_id", PER_DAY_LG_K).alias("sketch")
    )
    offsets = F.sequence(F.lit(0), F.lit(days - 1))
    spread = daily.select(
        F.explode(F.transform(offsets, lambda k: F.date_add(F.col("login_date"), k))).alias("login_date"),
        "sketch",
    )
    trailing = spread.groupBy("login_date").agg(F.hll_union_agg("sketch").alias("window_sketch"))
    return daily.join(trailing, "login_date").select(
        "login_date",
        F.hll_sketch_estimate("sketch").alias("dau"),
        F.hll_sketch_estimate("window_sketch").alias("mau30"),
    )


def approx_card_testing_ips(spark: SparkSession, base_dir: str, min_cards: int = 5) -> DataFrame:
    """Deposit addresses that tried many distinct cards, with exact failure counts."""
    deps = inputs.deposits_raw(spark, base_dir).where(F.col("ip_address").isNotNull())
    per_ip = deps.groupBy("ip_address").agg(
        _distinct("card_number_masked", PER_DAY_LG_K).alias("cards"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    return per_ip.where(F.col("cards") >= min_cards)


def approx_deposit_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact deposit counts and approximate median, 95th and 99th percentile
    amounts per currency and payment method."""
    deps = inputs.deposits(spark, base_dir, ["currency", "payment_method", "amount"])
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return deps.groupBy("currency", "payment_method").agg(F.count("*").alias("deposits"), q.alias("_q")).select(
        "currency", "payment_method", "deposits",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )
