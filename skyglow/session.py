"""Session helpers: a configured SparkSession and shared working folders.

All timestamps handled by this package are UTC, so every entry point pins the
session time zone to UTC. Working folders (versioned tables, stream
checkpoints, staged inputs) live under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage. That
setting is read from the session and only filled in by :func:`build_session`
when the caller gives one and the session has none.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Applications whose workers have this package, and where they fetch it from.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def build_session(
    master: str | None = None,
    app_name: str = "skyglow",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession configured for these jobs.

    Adaptive execution is on (runtime broadcast of small dimensions, skew
    splitting of hot devices, partition coalescing); the UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make a session ready for these jobs; repeated calls do nothing more.

    Pins the session time zone to UTC (the data and all rules are UTC) and
    sends this package to the Python workers, as ``--py-files`` would.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.TemporaryDirectory(prefix="skyglow-")
        archive = os.path.join(folder.name, "skyglow")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped[context.applicationId] = folder
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on one machine (a ``local`` master) gets a temporary folder
    when the setting is missing; on a cluster that is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and required:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables, checkpoints "
                "or staged inputs need a shared folder for them"
            )
        root = tempfile.mkdtemp(prefix="skyglow-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root or None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path for one table or stream, not yet there, in a fresh folder under
    the shared checkpoint folder. The folder goes when the session's process ends."""
    folder, _ = _new_folder(spark, purpose)
    return f"{folder.toString()}/data"


def _new_folder(spark: SparkSession, purpose: str):
    path = f"{checkpoint_root(spark).rstrip('/')}/skyglow/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return folder, files


@contextmanager
def written_out(df: DataFrame, spark: SparkSession, purpose: str) -> Iterator[DataFrame]:
    """The rows of ``df``, computed once and read back from a working folder, which
    goes at the end of the block.

    Unlike a persisted DataFrame the rows come without the plan behind them, which
    each task of a later step would load again, and in as few partitions as they need.
    """
    folder, files = _new_folder(spark, purpose)
    path = f"{folder.toString()}/data"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files.delete(folder, True)
        files.cancelDeleteOnExit(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one landed table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")
