"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (dates of epoch values are UTC dates),
# adaptive execution for runtime re-planning of joins, skew and partition counts.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Context settings, fixed when the session starts: no web UI, and checkpoint files of
# frozen intermediate results are removed once nothing refers to them.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in STARTUP_DEFAULTS.items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; date and window results depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging copies, stream checkpoints and lineage cuts go below it, so that every
    executor (and a restarted driver) sees them.  Without the setting they go to the
    warehouse, which all of them share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run of one step."""
    return f"{checkpoint_root(spark)}/ledgerline/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint()`` write below the shared checkpoint root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/ledgerline/rdd")
