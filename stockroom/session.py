"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Every date text in the store is UTC; timestamps are read and shown in UTC.
SESSION_TIME_ZONE = "UTC"


def build_session(master: str = "local[*]", app_name: str = "stockroom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    AQE stays on so that shuffle partitions are coalesced or split at run time
    and skewed join keys (a hot product or customer) are split.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for jobs that run its functions in tasks."""
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="stockroom-code-"), "stockroom"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shared_with.add(context.applicationId)


#: Applications whose executors have the package.
_shared_with: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    (a test or a laptop run) without one gets a fresh local folder; a cluster
    session without one is an error, since executors cannot share a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="stockroom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder for one intermediate table."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    Used to cut lineage between rounds of iterative jobs: the result is a plain
    file scan, so neither the plan nor its derived constraints grow from round
    to round, and a lost executor only re-reads the written files. Pass the
    result to ``discard`` once nothing will read it any more, or write it within
    ``intermediate_tables``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _written.add(path)
    table = spark.read.schema(df.schema).parquet(path)
    table._scratch_path = path
    for block in getattr(_blocks, "open", [])[-1:]:
        block.append(table)
    return table


def discard(*tables: DataFrame | None) -> None:
    """Delete the files of tables that ``materialize`` wrote in this run; other tables are left alone."""
    for table in tables:
        path = getattr(table, "_scratch_path", None)
        if path in _written:
            _written.remove(path)
            jvm = table.sparkSession._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def intermediate_tables() -> Iterator[list[DataFrame]]:
    """Delete the tables that ``materialize`` writes within the block when it ends.

    Yields a list; tables appended to it outlive the block (and pass to the block around it, if any).
    """
    if not hasattr(_blocks, "open"):
        _blocks.open = []
    written: list[DataFrame] = []
    kept: list[DataFrame] = []
    _blocks.open.append(written)
    try:
        yield kept
    finally:
        _blocks.open.pop()
        paths = {table._scratch_path for table in kept}
        discard(*[table for table in written if table._scratch_path not in paths])
        for block in _blocks.open[-1:]:
            block.extend(kept)


#: Paths written by ``materialize`` in this process, the only ones ``discard`` may delete.
_written: set[str] = set()
#: Per thread, the tables written in each open ``intermediate_tables`` block.
_blocks = threading.local()
