"""Running sums and positions over ordered rows, without funnelling a key into one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
and a window with no partition sends the whole table there. The store has hot
keys (one product is on a tenth of all lines), so these operators instead:

1. range-partition the rows on (key, order) into N balanced partitions, so a
   hot key is spread over several consecutive partitions;
2. compute the running sums inside each (partition, key) with a window;
3. add, for the few keys that continue from earlier partitions, the totals of
   their rows in those partitions. Only a key at a partition boundary can span
   partitions, so that offset table has at most 2N rows per key boundary and
   is broadcast with that proven bound (N = number of range partitions).

The range-partitioned rows are written once (to the shared checkpoint folder
of the session), so every use sees the same partition ids. The order columns should make each row's place unique; rows that tie keep the
order Spark sorts them in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

_PART = "_range_part"
_KEY = "_range_key"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 sums: Mapping[str, Column], totals: Mapping[str, Column] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Add running sums (inclusive of the row) and whole-key totals per ``keys`` in ``order``.

    ``sums`` maps output column -> value expression for running sums;
    ``totals`` maps output column -> value expression summed over the whole key.
    """
    totals = dict(totals or {})
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys] if keys else [F.lit(0)]
    order_cols = [_as_col(c) for c in order]
    values = {**{f"_v_{o}": e for o, e in sums.items()}, **{f"_t_{o}": e for o, e in totals.items()}}
    prepared = df.withColumn(_KEY, F.struct(*key_cols))
    for name, expr in values.items():
        prepared = prepared.withColumn(name, expr)
    # Pin the partition id of every row: the three uses below must agree on it,
    # and a re-run after a lost executor must not re-sample different bounds.
    ranged = materialize(prepared.repartitionByRange(n, F.col(_KEY), *order_cols)
                         .withColumn(_PART, F.spark_partition_id()), "ranged")

    running = (Window.partitionBy(_PART, _KEY).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(_PART, _KEY)
    local = ranged
    for out in sums:
        local = local.withColumn(f"_l_{out}", F.sum(f"_v_{out}").over(running))
    for out in totals:
        local = local.withColumn(f"_l_{out}", F.sum(f"_t_{out}").over(whole))

    edges = ranged.groupBy(_PART).agg(F.min(_KEY).alias("lo"), F.max(_KEY).alias("hi"))
    boundary = (edges.select(F.col("lo").alias(_KEY)).union(edges.select(F.col("hi").alias(_KEY)))
                .distinct())
    part_totals = (ranged.join(F.broadcast(boundary), _KEY, "left_semi").groupBy(_PART, _KEY)
                   .agg(*[F.sum(c).alias(c) for c in values]))
    before = Window.partitionBy(_KEY).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(_KEY).orderBy(_PART).rowsBetween(1, Window.unboundedFollowing)
    offset_cols = [F.coalesce(F.sum(f"_v_{o}").over(before), F.lit(0)).alias(f"_o_{o}") for o in sums]
    offset_cols += [(F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0))
                     + F.coalesce(F.sum(f"_t_{o}").over(after), F.lit(0))).alias(f"_o_{o}")
                    for o in totals]
    offsets = part_totals.select(_PART, _KEY, *offset_cols)
    joined = local.join(F.broadcast(offsets), [_PART, _KEY], "left")
    for out in [*sums, *totals]:
        joined = joined.withColumn(out, F.col(f"_l_{out}") + F.coalesce(F.col(f"_o_{out}"), F.lit(0)))
    drop = [_PART, _KEY, *values, *[f"_l_{o}" for o in [*sums, *totals]],
            *[f"_o_{o}" for o in [*sums, *totals]]]
    return joined.drop(*drop)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``order`` (inclusive of the row)."""
    return running_sums(df, keys, order, {out: _as_col(value)}, partitions=partitions)


def positions(df: DataFrame, order: Sequence[Column | str], out: str = "position",
              keys: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based place of each row in ``order`` (per ``keys`` when given)."""
    return running_sum(df, keys, order, F.lit(1).cast("bigint"), out, partitions)
