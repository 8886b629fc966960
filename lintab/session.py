"""Where jobs keep intermediate tables.

Iterative jobs cut their lineage by writing tables under the shared folder
the cluster names in ``spark.checkpoint.dir``.  On a cluster the setting is
required, since a machine-local folder would vanish with the executor that
wrote it; only a local master, which is one machine, gets a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A local master is the whole cluster, so a local folder is shared by
        # every task.  Remember it as the session's checkpoint folder.
        root = tempfile.mkdtemp(prefix="lintab-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; iterative jobs keep their state there"
        )
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster uses."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only once it is whole."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    hidden = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}")
    fs = hidden.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hidden)
    out.write(text.encode())
    out.close()
    if not fs.rename(hidden, target):
        raise OSError(f"could not write {path}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run wrote."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
