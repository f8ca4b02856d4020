"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: AQE for runtime re-planning and skew splitting,
# UTC so that any zone-aware function sees the stored wall clock unchanged.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

WAREHOUSE_CONF = "dockcast.warehouse"


def build_session(app_name: str = "dockcast", master: str | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path.rstrip("/") if path else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that any
    executor, and a restarted driver, can reach them.
    """
    path = _checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the tables the jobs publish.

    ``dockcast.warehouse`` when set; else a folder below the shared checkpoint
    folder; else below the session's SQL warehouse (``spark.sql.warehouse.dir``),
    where Spark keeps its own managed tables.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = _checkpoint_dir(spark)
    if shared:
        return f"{shared}/dockcast-warehouse"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/dockcast"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the warehouse for one run's own output."""
    return f"{warehouse_dir(spark)}/runs/{purpose}-{uuid.uuid4().hex}"
