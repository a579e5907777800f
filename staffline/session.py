"""Spark session defaults and the shared working folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast choice, partition coalescing and skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Typing the extract builds wide projections of CASE and regex
    # expressions; inferring constraints over all their aliases makes
    # planning time explode (seconds per plan growing to minutes), while
    # the filters it would infer are ones these jobs already state.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Runtime SQL settings the jobs need even in a session built elsewhere.
JOB_SQL_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to ``spark``."""
    for key, value in JOB_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "staffline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder, from ``spark.checkpoint.dir``.

    A cluster names this folder in its configuration and it is used as
    given. Only when it is unset (a laptop or a test) is one set: a folder
    under Spark's warehouse directory, never a machine-local temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or f"{_warehouse(spark)}/staffline-checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Where published tables, saved models and stream checkpoints live.

    ``spark.staffline.workspace`` if set; else a folder beside the configured
    checkpoint folder; else one under Spark's warehouse directory. The root
    is the same for every session on the same settings, so a model saved by
    one run is found by the next.
    """
    configured = spark.conf.get("spark.staffline.workspace", None)
    if configured:
        return configured.rstrip("/")
    checkpoints = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoints:
        return f"{checkpoints.rstrip('/')}/staffline"
    return f"{_warehouse(spark)}/staffline"
