"""Session settings the lake relies on, and where a job may write scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Parquet settings every layer write depends on: instants are stored as INT64
# microseconds (not INT96), and old files are read without calendar rebasing.
LAKE_SQL_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}

# Settings recommended for large runs; applied by ``build_session`` only.
#
# Sizing: input splits of 256 MiB keep scan tasks at a few seconds each. Shuffles
# start from a generous partition count that adaptive execution coalesces down to
# about 256 MiB per partition (an upper bound it can only lower), so the widest
# shuffle of a full refresh (the event dedup, roughly a third of the input after
# column pruning) still gets partitions that fit in executor memory, while small
# reports collapse to a handful of tasks. Skewed join partitions are split at five
# times the median. Streaming state lives in RocksDB with changelog checkpointing, so
# the dedup state of billions of event ids stays off the JVM heap and checkpoints
# only what changed.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.shuffle.partitions": "16384",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def object_store_settings(endpoint: str, access_key_env: str = "LAKE_ACCESS_KEY",
                          secret_key_env: str = "LAKE_SECRET_KEY", path_style: bool = True,
                          ssl: bool | None = None) -> dict[str, str]:
    """Settings for an S3-compatible object store as the lake (``s3a://`` URIs).

    Keys are read from the named environment variables, never passed as values. For
    self-hosted stores the endpoint is usually addressed path-style; TLS follows the
    endpoint's scheme unless ``ssl`` is given. Pass the result as ``build_session(extra=...)``.
    """
    import os

    use_ssl = endpoint.startswith("https://") if ssl is None else ssl
    settings = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if use_ssl else "false",
    }
    if os.environ.get(access_key_env) and os.environ.get(secret_key_env):
        settings["spark.hadoop.fs.s3a.access.key"] = os.environ[access_key_env]
        settings["spark.hadoop.fs.s3a.secret.key"] = os.environ[secret_key_env]
    return settings


def apply_lake_settings(spark: SparkSession) -> None:
    """Set the Parquet timestamp settings on an existing session (idempotent)."""
    for key, value in LAKE_SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(app_name: str = "silverline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for lake jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **LAKE_SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_scratch_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store), since
    executors and a restarted driver must see what was written. Only in local mode,
    where every task runs on this machine, is a fresh local folder created when the
    setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint = spark.sparkContext.getCheckpointDir()
        configured = checkpoint if checkpoint else None
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running "
            "jobs that write intermediate tables")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared scratch folder."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in purpose)
    return f"{shared_scratch_dir(spark)}/silverline/{safe}-{uuid.uuid4().hex[:12]}"
