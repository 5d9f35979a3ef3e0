"""Values of earlier or later rows, without funnelling a key into one task.

``neighbours`` gives each row the nearest non-null value among the rows of its
key that come before or after it. Many jobs are this one step: an as-of join
(the latest price before a sale), the detection of runs (does this row differ
from the one before?), the end of a period (when does the next one start?), the
overlap of two sequences laid end to end.

A window over the key would send every row of a hot key to one task. Like
``operators.prefix``, this operator range-partitions the rows on (key, order), so a
hot key spreads over several partitions, looks for neighbours within each
partition, and hands the last (first) value of a key that goes on in other
partitions over to them. Only keys at a partition's edge can do so; the table
of handed-over values holds at most two rows per partition and is broadcast
with that bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

_PART, _KEY, _ROW = "_range_part", "_range_key", "_range_row"


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *,
               through: Mapping[str, Column] | None = None, before: Mapping[str, Column] | None = None,
               after: Mapping[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add columns with the nearest non-null value of an expression in the rows of the same ``keys``.

    ``through`` looks back from the row itself, ``before`` back from the row above it, ``after`` ahead from the row
    below it. Null values are passed over; wrap a value that may be null in a struct to keep it. The
    ``order`` columns should make each row's place unique. Keys may be null.
    """
    back = {**(through or {}), **(before or {})}
    ahead = dict(after or {})
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select("*", F.struct(*[F.col(k) for k in keys]).alias(_KEY),
                     *[e.alias(f"_v_{out}") for out, e in {**back, **ahead}.items()])
    # The partition and place of every row are written down, as all uses below must agree on them.
    placed = materialize(rows.repartitionByRange(n, _KEY, *order).sortWithinPartitions(_KEY, *order)
                         .select("*", F.spark_partition_id().alias(_PART),
                                 F.monotonically_increasing_id().alias(_ROW)), "placed-rows")

    within = Window.partitionBy(_PART, _KEY).orderBy(_ROW)
    up_to_row, above = (within.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    # Looking ahead is looking back from the end: Spark reads a frame that ends at the last row anew for each row.
    below = Window.partitionBy(_PART, _KEY).orderBy(F.desc(_ROW)).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(
        "*", *[F.last(f"_v_{out}", True).over(up_to_row if out in (through or {}) else above).alias(f"_l_{out}")
               for out in back],
        *[F.last(f"_v_{out}", True).over(below).alias(f"_l_{out}") for out in ahead])

    edges = placed.groupBy(_PART).agg(F.min(_KEY).alias("lo"), F.max(_KEY).alias("hi"))
    edge_keys = edges.select(F.explode(F.array("lo", "hi")).alias(_KEY)).distinct()
    held = {out: F.when(F.col(f"_v_{out}").isNotNull(), F.col(_ROW)) for out in {**back, **ahead}}
    per_part = (placed.join(F.broadcast(edge_keys), _KEY, "left_semi").groupBy(_PART, _KEY)
                .agg(*[F.max_by(f"_v_{out}", held[out]).alias(out) for out in back],
                     *[F.min_by(f"_v_{out}", held[out]).alias(out) for out in ahead]))
    parts = Window.partitionBy(_KEY).orderBy(_PART)
    earlier, later = parts.rowsBetween(Window.unboundedPreceding, -1), parts.rowsBetween(1, Window.unboundedFollowing)
    handed = per_part.select(_PART, _KEY, *[F.last(out, True).over(earlier).alias(f"_o_{out}") for out in back],
                             *[F.first(out, True).over(later).alias(f"_o_{out}") for out in ahead])
    joined = local.join(F.broadcast(handed), [_PART, _KEY], "left")
    kept = [c for c in df.columns if c not in back and c not in ahead]
    return joined.select(*kept, *[F.coalesce(f"_l_{out}", f"_o_{out}").alias(out) for out in {**back, **ahead}])
