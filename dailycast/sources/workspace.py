"""Where jobs keep the tables and models they write.

Jobs write into a shared folder that every executor can reach. By default it
is a ``dailycast`` folder below the session's ``spark.checkpoint.dir``; the
``dailycast.workspace`` setting overrides it. Nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WORKSPACE_CONF = "dailycast.workspace"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the configuration."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "No shared folder for job output: set spark.checkpoint.dir (or dailycast.workspace) on the session"
        )
    return base.rstrip("/") + "/dailycast"


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below the workspace root, e.g. ``workspace_path(spark, "models", "tree_depth3")``."""
    return "/".join([workspace_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context at the configured checkpoint folder so ``DataFrame.checkpoint()`` works."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set on the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder, as tables written by Spark are."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())
