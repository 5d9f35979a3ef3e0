"""Reading state tables from a folder of Parquet tables.

A folder holds one ``<table>.parquet`` per table (a file or a directory of
part files). Published state versions use the same layout, so a version
folder can be read back with the same call.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schema import DOC_LOG_SCHEMA, STATE_TABLES, TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, cast to the declared column types (ids may be stored wider)."""
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name) or (DOC_LOG_SCHEMA if name == "doc_log" else None)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class State:
    """The eleven state tables as DataFrames.

    ``origin`` maps a table to the Parquet paths it was read from, and
    ``deltas`` to the rows appended to it since; publishing then writes only
    those rows for an append-only table. Replacing a table drops both.
    """

    access_roles: DataFrame
    dispatch_status: DataFrame
    users: DataFrame
    products: DataFrame
    shipments: DataFrame
    products_shipments: DataFrame
    shipment_history: DataFrame
    dispatch: DataFrame
    product_dispatch: DataFrame
    dispatch_history: DataFrame
    product_history: DataFrame
    origin: dict = field(default_factory=dict)
    deltas: dict = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STATE_TABLES}

    def with_tables(self, **changed: DataFrame) -> "State":
        """Replace whole tables (they will be written in full when published)."""
        origin = {k: v for k, v in self.origin.items() if k not in changed}
        deltas = {k: v for k, v in self.deltas.items() if k not in changed}
        return replace(self, origin=origin, deltas=deltas, **changed)

    def append(self, name: str, rows: DataFrame) -> "State":
        """Append rows to a table, remembering them as the table's delta."""
        table = getattr(self, name).unionByName(rows)
        deltas = {**self.deltas, name: (*self.deltas.get(name, ()), rows)}
        return replace(self, deltas=deltas, **{name: table})


def load_state(spark: SparkSession, folder: str) -> State:
    """Lazily read every state table of a folder (nothing is scanned until used)."""
    return State(**{name: read_table(spark, folder, name) for name in STATE_TABLES},
                 origin={name: (table_path(folder, name),) for name in STATE_TABLES})


def load_state_from_paths(spark: SparkSession, paths: dict[str, tuple[str, ...]]) -> State:
    """Read every state table from its list of Parquet paths (a published version)."""
    tables = {}
    for name in STATE_TABLES:
        df = spark.read.parquet(*paths[name])
        schema = TABLE_SCHEMAS[name]
        tables[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return State(**tables, origin={name: tuple(paths[name]) for name in STATE_TABLES})


def read_doc_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_log")
