"""Links between accounts: shared cards, mailboxes, devices, and the clusters and
fraud-ring neighbourhoods they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.text import mailbox
from tripwire.operators.graph import connected_components, hops_from_sources, shared_entities
from tripwire.plans import inputs

CONFIRMED = "confirmed_ato"


def shared_card_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards (BIN and masked number) registered by two or more accounts."""
    pm = inputs.payment_methods(spark, base_dir).where(
        F.col("card_bin").isNotNull() & F.col("card_number_masked").isNotNull()
    )
    return pm.groupBy("card_bin", "card_number_masked").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count("*").alias("registrations"),
        F.min("registered_at").alias("first_registered"),
    ).where(F.col("user_count") >= 2)


def shared_email_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mailboxes (case, spaces and +tags ignored) held by two or more accounts."""
    users = inputs.users(spark, base_dir).where(F.col("email").isNotNull())
    return users.groupBy(mailbox(F.col("email")).alias("email_norm")).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.min("created_at").alias("first_created"),
    ).where(F.col("user_count") >= 2)


def link_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """(user_id, entity) for every device a user logged in with and every card
    (BIN and masked number) a user registered."""
    devices = inputs.logins(spark, base_dir).where(F.col("device_id").isNotNull()).select(
        "user_id", F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("a"), F.lit(None).cast("string").alias("b")).alias("entity")
    )
    cards = inputs.payment_methods(spark, base_dir).where(
        F.col("card_bin").isNotNull() & F.col("card_number_masked").isNotNull()
    ).select(
        "user_id",
        F.struct(F.lit("card").alias("kind"), F.col("card_bin").alias("a"), F.col("card_number_masked").alias("b")).alias("entity"),
    )
    return devices.unionByName(cards).where(F.col("user_id").isNotNull())


def account_link_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of accounts connected through shared devices or cards, with the
    smallest member as the cluster id; accounts without links are absent."""
    edges = shared_entities(link_edges(spark, base_dir))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "user_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def fraud_ring_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts one or two links from a confirmed takeover, with the nearest one."""
    edges = shared_entities(link_edges(spark, base_dir))
    sources = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("user_id")
    return hops_from_sources(edges, sources).select("user_id", F.col("hops").cast("int"), "nearest_source")


def attacker_device_reuse(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """For every confirmed takeover case, each device that logged in to the
    victim account in the ``days`` before the case opened, with the other
    accounts that logged in from the same device within ``days`` either side of
    the opening: how many, their logins, the first such login, and how many of
    them have a confirmed takeover case of their own."""
    from datetime import timedelta

    from tripwire.operators.range_join import range_join

    span = timedelta(days=days)
    cases = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select(
        "case_id", "user_id", "opened_at"
    )
    logins = inputs.logins(spark, base_dir).where(F.col("device_id").isNotNull())
    victim_logins = logins.select("user_id", F.col("device_id"), F.col("login_datetime").alias("used_at"))
    used = range_join(cases, victim_logins, "user_id", "opened_at", span, "used_at", before=True)
    devices = used.groupBy("case_id", "user_id", "opened_at", "device_id").agg(F.max("used_at").alias("last_used"))
    others = logins.select(
        "device_id", F.col("user_id").alias("other_user"), "login_id", F.col("login_datetime").alias("other_at")
    )
    since = devices.withColumn("since", F.col("opened_at") - F.lit(span))
    around = range_join(since, others, "device_id", "since", 2 * span, "other_at").where(F.col("other_user") != F.col("user_id"))
    confirmed_users = cases.select(F.col("user_id").alias("other_user")).distinct().withColumn("_confirmed", F.lit(True))
    per_device = around.join(confirmed_users, "other_user", "left").groupBy("case_id", "device_id").agg(
        F.count_distinct("other_user").alias("other_accounts"),
        F.count_distinct("login_id").alias("other_logins"),
        F.min("other_at").alias("first_other_login"),
        F.count_distinct(F.when(F.col("_confirmed"), F.col("other_user"))).alias("other_confirmed_accounts"),
    )
    out = devices.join(per_device, ["case_id", "device_id"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "case_id", "user_id", "device_id", "last_used",
        F.coalesce("other_accounts", zero).alias("other_accounts"),
        F.coalesce("other_logins", zero).alias("other_logins"),
        "first_other_login",
        F.coalesce("other_confirmed_accounts", zero).alias("other_confirmed_accounts"),
    )


def linked_reactivation_alerts(spark: SparkSession, base_dir: str, **overrides) -> DataFrame:
    """The daily reactivation queue with each account's link cluster: the
    cluster id and size (NULL for an account without links) and how many other
    accounts of the cluster have a confirmed takeover case.  Alerts on accounts
    tied to known fraud come first, then by score."""
    from tripwire.plans.reactivation import dormant_reactivation_alerts

    queue = dormant_reactivation_alerts(spark, base_dir, **overrides)
    clusters = account_link_clusters(spark, base_dir)
    confirmed = inputs.case_reviews(spark, base_dir).where(F.col("outcome") == CONFIRMED).select("user_id").distinct()
    per_cluster = clusters.join(confirmed, "user_id").groupBy("cluster_id").agg(
        F.count("*").alias("_confirmed_members")
    )
    own = confirmed.withColumn("_own", F.lit(1))
    out = (
        queue.join(clusters, "user_id", "left")
        .join(per_cluster, "cluster_id", "left")
        .join(own, "user_id", "left")
    )
    others = F.when(
        F.col("cluster_id").isNull(), F.lit(0)
    ).otherwise(F.coalesce("_confirmed_members", F.lit(0)) - F.coalesce("_own", F.lit(0)))
    result = out.select(
        "user_id", "login_id", "recent_login_datetime", "deposit_count", "failed_deposit_count", "new_card_count",
        "total_amount", "risk_score", "risk_tier", "cluster_id", "cluster_size",
        others.cast("bigint").alias("confirmed_in_cluster"),
    )
    return result.orderBy(F.desc("confirmed_in_cluster"), F.desc("risk_score"), "user_id", "login_id")
