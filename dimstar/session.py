"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Day, week and month keys are defined on the UTC calendar.
UTC = "UTC"


def build_session(app: str = "dimstar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session tuned for warehouse jobs (UTC, adaptive execution, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the calendar of all date keys."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """The shared checkpoint folder named by the cluster, else ``fallback``.

    ``fallback`` is only used when the session names no checkpoint folder,
    and is then registered with the context so ``DataFrame.checkpoint`` works.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
