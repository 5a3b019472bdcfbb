"""Session defaults and the shared locations that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Spark settings that the jobs assume. ANSI mode stays on: every parse in the
# cleaning rules uses a try_ variant, so malformed text becomes NULL instead of
# failing the job.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition (one guardian and run holding a large
    # share of the lines) even when the join's partitioning was going to be
    # reused downstream; without a hot key no extra shuffle is added.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The billing facts are all keyed by (school year, guardian, run): let a
    # join on a superset of those keys reuse that partitioning instead of
    # shuffling again, so each billing table is shuffled once per plan.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.mergeSchema": "false",
}

LAKE_DIR_CONF = "bursar.lake.dir"


def build_session(master: str | None = None, app_name: str = "bursar", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key != "spark.sql.parquet.mergeSchema":
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the one the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()``, which needs a
    folder on storage every executor can reach. The session's setting is
    used as is; only when the session names none does this set one, inside
    the lake root (``bursar.lake.dir`` or the warehouse folder), which is
    shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{lake_dir(spark)}/_checkpoints")
    return sc._jsc.sc().getCheckpointDir().get()


def checkpointed(df):
    """``df.checkpoint(eager=True)`` into the shared checkpoint folder (see ``checkpoint_dir``)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the landing, silver and gold tables.

    ``bursar.lake.dir`` when set, else a ``bursar`` folder inside the
    session's warehouse directory.
    """
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/bursar"


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the lake root."""
    return f"{lake_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
