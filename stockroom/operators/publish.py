"""Publishing state versions so readers never see a half-written state.

Layout under a root folder:

* ``<root>/<version>-<attempt>/<table>.parquet``: the rows a version adds;
  ``attempt`` is unique per write, so a retry after a crash never writes into
  the folder of an earlier attempt. A table that was replaced is written
  whole; a table that only had rows appended is written as just those rows
  and keeps the paths of its earlier rows; an untouched table is not written;
* ``<root>/_catalog``: an append-only Parquet table with one row per table of
  every *complete* version (version, table_name, rows, folder, paths,
  published_at), where ``paths`` are all Parquet paths that make up the table.
  Rows are appended only after every table of the version is written, so a
  version is visible exactly when it is complete. Earlier versions stay
  readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sources.tables import State, load_state_from_paths, table_path

CATALOG_SCHEMA = ("version string, table_name string, rows bigint, folder string, paths array<string>, "
                  "published_at timestamp")
#: Tables written at the same time: most are small and leave cores idle.
WRITERS = 4

T, R = TypeVar("T"), TypeVar("R")


def _at_once(spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Run a Spark job per item, some at a time, with the settings of the calling thread."""
    with ThreadPoolExecutor(WRITERS) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]]


def _catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/_catalog"


def _has_catalog(spark: SparkSession, root: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(_catalog_path(root))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All complete versions' table rows (empty when nothing was published yet)."""
    if not _has_catalog(spark, root):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(_catalog_path(root))


def publish(state: State, root: str, version: str, extra: dict[str, DataFrame] | None = None,
            full: bool = False) -> DataFrame:
    """Publish the state (and ``extra`` tables) as a new complete version; return (table_name, rows).

    With ``full`` every table is copied whole into the version's folder.
    """
    spark = state.users.sparkSession
    folder = f"{root.rstrip('/')}/{version}-{uuid.uuid4().hex[:12]}"
    entries, writes = [], []
    for name, df in state.tables().items():
        target = table_path(folder, name)
        known = None if full else state.origin.get(name)
        if known is None:
            writes.append((df, target))
            paths = [target]
        elif state.deltas.get(name):
            writes.append((reduce(DataFrame.unionByName, state.deltas[name]), target))
            paths = [*known, target]
        else:
            paths = list(known)
        entries.append((name, paths))
    for name, df in (extra or {}).items():
        writes.append((df, table_path(folder, name)))
        entries.append((name, [table_path(folder, name)]))
    _at_once(spark, lambda write: write[0].write.mode("errorifexists").parquet(write[1]), writes)
    # Row counts come from the Parquet footers of the written files.
    counts = _at_once(spark, lambda entry: (*entry, spark.read.parquet(*entry[1]).count()), entries)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(version, n, c, folder, p, now) for n, p, c in counts], CATALOG_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(_catalog_path(root))
    return rows.select("table_name", "rows")


def snapshot_state(state: State, root: str, version: str) -> DataFrame:
    """Publish the eleven state tables unchanged, each copied whole, as one new complete version."""
    return publish(state, root, version, full=True)


def version_folder(spark: SparkSession, root: str, version: str | None = None) -> str | None:
    """Folder of a complete version (the latest published one when ``version`` is None)."""
    cat = read_catalog(spark, root)
    if version is not None:
        cat = cat.where(F.col("version") == version)
    # The catalog holds a handful of rows per version; only the newest one is brought back.
    row = cat.orderBy(F.col("published_at").desc()).select("folder").limit(1).collect()
    return row[0]["folder"] if row else None


def version_paths(spark: SparkSession, root: str, version: str | None = None) -> dict[str, list[str]]:
    """Table -> Parquet paths of a complete version (the latest when ``version`` is None)."""
    folder = version_folder(spark, root, version)
    if folder is None:
        return {}
    rows = read_catalog(spark, root).where(F.col("folder") == folder).select("table_name", "paths").collect()
    return {r["table_name"]: list(r["paths"]) for r in rows}


def completed_versions(spark: SparkSession, root: str) -> set[str]:
    """Names of complete versions (one small row per version)."""
    if not _has_catalog(spark, root):
        return set()
    return {r["version"] for r in read_catalog(spark, root).select("version").distinct().collect()}


def read_version(spark: SparkSession, root: str, version: str | None = None) -> State:
    paths = version_paths(spark, root, version)
    if not paths:
        raise FileNotFoundError(f"no complete version {version or ''} under {root}")
    return load_state_from_paths(spark, paths)

