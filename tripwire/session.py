"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tripwire") -> SparkSession:
    """A local session with the settings the jobs assume (UTC clock, AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for state tables and lineage cuts.

    Jobs that keep state between runs (incremental detectors, upserts, streams)
    write under ``spark.checkpoint.dir``, which on a cluster must name storage
    every executor can reach.  Only a local-mode session without that setting
    gets a fresh private temporary folder; a cluster session without it fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    folder = tempfile.mkdtemp(prefix="tripwire-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the work root for one run of one job."""
    import uuid

    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the
    shared checkpoint folder.  Used for small intermediate results (such as a
    detector's triggers) that a plan reads several times; later stages read the
    checkpoint files instead of recomputing, and a lost executor does not force
    the upstream shuffles to rerun."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, label: str):
    """Write ``df`` to a fresh folder in the shared work folder and read it again.
    Like ``materialize``, but Spark then knows the size, and broadcasts the table in
    a join only if it is small enough."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
