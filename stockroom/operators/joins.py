"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_on_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join where many left keys may be null.

    Rows with a null key can never match; in a shuffled join they would all hash
    to one partition (open dispatches have no employee, so that is half of the
    dispatch history). They bypass the join and are appended with null right
    columns instead.
    """
    keyed = left.where(F.col(left_key).isNotNull())
    unkeyed = left.where(F.col(left_key).isNull())
    joined = keyed.join(right, keyed[left_key] == right[right_key], "left")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields
              if f.name not in left.columns]
    return joined.unionByName(unkeyed.select("*", *filler))


def prefixed(df: DataFrame, prefix: str, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` (source -> output suffix) renamed with a prefix."""
    return df.select(*[F.col(src).alias(f"{prefix}{dst}") for src, dst in columns.items()])


def when_matched(flag: Column, value: Column) -> Column:
    return F.when(flag, value)
