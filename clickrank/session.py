"""Session settings and the shared working folder of a job.

Jobs that checkpoint, land tables or run streams need a folder that every
executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; the functions here read it from the session and only
fall back to a private temporary folder when Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "clickrank",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings every clickrank job expects.

    UTC session time, adaptive query execution (runtime coalescing and skew
    handling), duplicate JSON keys read as the last value, stream state in
    RocksDB (state larger than memory spills to local disk and is
    checkpointed incrementally) and no web UI. Extra
    ``conf`` entries are passed through, with ``__`` standing for ``.``.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A message naming a field twice is read with the last value, as
        # common JSON readers do, rather than rejected as a whole.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as all clickrank outputs assume."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must be set. In local mode an unset
    value is replaced by a fresh temporary folder, created once per session.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        # Set on the context after start-up; Spark appends a per-application
        # folder, whose parent is the folder the caller chose.
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; clickrank needs a folder that all "
            "executors share for checkpoints, landed tables and stream state")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="clickrank-")
        sc.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for stable locations such as a warehouse."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Checkpoint a frame into the shared folder and cut its lineage, for
    results read by several later steps. Shuffle outputs computed on the way
    are reused while writing, so the inputs are not read a second time."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_small(df):
    """Materialise a small intermediate result in the shared checkpoint folder
    and cut its lineage, so it is computed once however often it is read
    (and survives the loss of the executors that computed it)."""
    shared_dir(df.sparkSession)
    # Kept while the checkpoint is written, so writing it does not compute
    # the frame a second time; the checkpointed copy no longer needs it.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def estimated_bytes(df) -> int | None:
    """Spark's planning estimate of a frame's size in bytes (for a file scan,
    the size of the files it reads), or None when no estimate is available.
    Obtaining it runs no job."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no JVM-side plan, e.g. a remote session
        return None
