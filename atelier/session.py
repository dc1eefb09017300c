"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name shared storage;
only a local-mode session without it gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "atelier", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new private folder is made and registered; on a cluster an
    unset value is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            root = os.path.dirname(existing.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; set it to a shared folder of the cluster")
        root = tempfile.mkdtemp(prefix="atelier-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The folder below ``path`` that a write completed, if there is one."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min(str(status.getPath().getParent()) for status in done) if done else None


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    """One completed folder for each batch below ``path``, oldest batch first."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/*/_SUCCESS")
    done = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    of = {folder.rpartition("/")[0]: folder for folder in sorted(
        (str(status.getPath().getParent()) for status in done), reverse=True)}
    return [of[batch] for batch in sorted(of, key=lambda name: int(name.rpartition("=")[2]))]


def written_once(df, path: str, write) -> str:
    """Write ``df`` below ``path`` unless an earlier run completed that; return the folder.

    Every attempt has a folder of its own, so what a stopped run left behind is
    never taken for the whole.
    """
    done = finished_copy(df.sparkSession, path)
    if done is None:
        done = f"{path}/{uuid.uuid4().hex}"
        write(df, done)
    return done


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The plan is persisted while the checkpoint is written, so it is computed
    once rather than once for the action and again for the files.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df):
    """Write ``df`` to the shared folder as a table and return that.

    For long tables of which later steps read some columns each: it is worked out in one
    pass, takes less room than a checkpoint, and only the columns asked for are read.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
