"""Resharding with the fewest bytes moved.

Old shards (for example the files of a table) have sizes, new shards have
capacities. A minimum-cost flow between them, where bytes that stay in the shard
of the same number are free, says how many bytes go from each old shard to each
new one. Every old shard is then cut into blocks of those sizes, its documents
taken in order, and only new shards that gain or lose a block are rewritten.

New capacities are equal up to ``tolerance``: an old shard already that near to
the mean keeps its size, so its file stays as it is.

Null and odd input: a null text counts as empty. Rows are told apart by the
``row_key`` column, so null or repeated doc_ids and equal rows are all kept. An
empty table gives no shards. Columns that this operator adds replace columns of
the same name.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stockroom.operators.prefix import positions, running_sums
from stockroom.session import discard, materialize, scratch_path


def even_capacities(old: Sequence[int], shards: int, tolerance: float) -> list[int]:
    """Sizes of the new shards: the old ones where near the mean, else moved towards it; they sum to all bytes."""
    total = sum(old)
    mean = total / shards
    low, high = int(mean * (1 - tolerance)), int(mean * (1 + tolerance)) + 1
    sizes = [min(max(s, low), high) for s in (list(old) + [0] * shards)[:shards]]
    gap = total - sum(sizes)
    for i in sorted(range(shards), key=lambda i: low <= (list(old) + [0] * shards)[i] <= high):  # moved ones first
        change = max(low - sizes[i], min(high - sizes[i], gap))
        sizes[i] += change
        gap -= change
    return sizes


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard at least cost; staying costs 0, moving 1 a byte.

    Successive shortest paths: each path sends bytes to a new shard with room, if need be by passing
    bytes of other old shards on.
    """
    flow: dict[tuple[int, int], int] = {}
    senders: list[set[int]] = [set() for _ in capacity]
    room, cost = list(capacity), lambda i, j: int(i != j)
    for source, left in enumerate(supply):
        while left:
            best = {j: (cost(source, j), source, None) for j in range(len(room))}  # cost, old shard, from new shard
            queue = [(best[j][0], j) for j in best]
            heapq.heapify(queue)
            while queue:
                spent, j = heapq.heappop(queue)
                if spent > best[j][0]:
                    continue
                for i in senders[j]:
                    for k in range(len(room)):
                        there = spent - cost(i, j) + cost(i, k)
                        if k != j and there < best[k][0]:
                            best[k] = (there, i, j)
                            heapq.heappush(queue, (there, k))
            end = min((j for j in best if room[j]), key=lambda j: best[j][0])
            path, at, amount = [], end, min(left, room[end])
            while at is not None:
                _, i, before = best[at]
                path.append((i, before, at))
                amount = min(amount, flow[i, before]) if before is not None else amount
                at = before
            for i, before, to in path:
                flow[i, to] = flow.get((i, to), 0) + amount
                senders[to].add(i)
                if before is not None:
                    flow[i, before] -= amount
                    if not flow[i, before]:
                        senders[before].discard(i)
            room[end] -= amount
            left -= amount
    return {pair: n for pair, n in flow.items() if n}


def blocks_to_send(old: Sequence[int], capacity: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Cut each old shard into byte ranges for new shards: (old shard, from, to, new shard).

    Old shards without a new shard of their number all cost the same, so the flow treats them as one.
    """
    shards, cuts = len(capacity), []
    flow = cheapest_flow([*old[:shards], sum(old[shards:])], capacity)
    at, done = shards, 0
    for (i, to), amount in sorted(flow.items()):
        if i < shards:
            start = max((end for shard, _, end, _ in cuts if shard == i), default=0)
            cuts.append((i, start, start + amount, to))
            continue
        while amount:
            part = min(amount, old[at] - done)
            if part:
                cuts.append((at, done, done + part, to))
            done, amount = done + part, amount - part
            if done == old[at]:
                at, done = at + 1, 0
    return cuts


def _runs_of_keys(slots: DataFrame) -> DataFrame | None:
    """The first and last key of each block and what to add to a key to get its slot; None if keys have gaps.

    Rows numbered by their place in a file have none. Their texts then need no shuffle to meet their slots.
    """
    if not isinstance(slots.schema["_key"].dataType, IntegralType):
        return None
    shift = F.col("slot") - F.col("_key")
    runs = slots.groupBy("_old", "shard").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"),
                                              F.min(shift).alias("_shift"), F.max(shift).alias("_most"))
    found = runs.collect()  # one row for each block
    return slots.sparkSession.createDataFrame(found, runs.schema) if all(r["_shift"] == r["_most"] for r in found) else None


def reshard(documents: DataFrame, old_shard: str, row_key: str, shards: int, tolerance: float = 0.01) -> DataFrame:
    """Deal documents to new shards of near equal bytes and write the shards that change.

    ``old_shard`` numbers the present shards from 0, ``row_key`` is unique per row. Returns every row with
    size (UTF-8 bytes and one for the separator), shard, slot (place in the shard, by row_key) and ``moved``.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    narrow = documents.select(F.col(row_key).alias("_key"), F.col(old_shard).alias("_old"), size.alias("size"))
    placed = materialize(running_sums(narrow, ["_old"], ["_key"], {"_end": F.col("size")}), "offsets")
    sizes = dict(placed.groupBy("_old").agg(F.sum("size")).collect())  # one number for each old shard
    old = [sizes.get(i, 0) for i in range(max(shards - 1, *sizes) + 1)] if sizes else []
    cuts = blocks_to_send(old, even_capacities(old, shards, tolerance)) if old else []
    changed = {to for i, _, _, to in cuts if i != to} | {i for i, _, _, to in cuts if i != to and i < shards}
    blocks = documents.sparkSession.createDataFrame(cuts, "_old int, _from long, _to long, shard int")
    # A document belongs to the block that holds its middle byte.
    middle = F.col("_end") - F.floor(F.col("size") / 2) - 1
    dealt = (placed.join(F.broadcast(blocks), "_old")  # at most old + new shards blocks
             .where((middle >= F.col("_from")) & (middle < F.col("_to"))).select("_key", "_old", "size", "shard"))
    slotted = materialize(positions(dealt, ["_key"], "slot", keys=["shard"]), "slots")
    slots = slotted.withColumn("slot", F.col("slot") - 1)
    own = [c for c in documents.columns if c not in ("size", "shard", "slot", "moved")]
    runs = _runs_of_keys(slots)
    if runs is None:
        result = documents.select(*own).join(slots, F.col(row_key) == F.col("_key"))
    else:
        inside = (F.col(old_shard) == F.col("_old")) & F.col(row_key).between(F.col("_first"), F.col("_last"))
        result = (documents.select(*own).join(F.broadcast(runs), inside)  # at most old + new shards runs
                  .select(*own, "_old", size.alias("size"), "shard", (F.col(row_key) + F.col("_shift")).alias("slot")))
    result = result.withColumn("moved", F.col("_old") != F.col("shard")).drop("_key", "_old")
    discard(placed)
    if not changed:
        return result
    folder = scratch_path(documents.sparkSession, "shards")
    (result.where(F.col("shard").isin(sorted(changed))).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder))
    rewritten = documents.sparkSession.read.schema(result.schema).parquet(folder).select(*result.columns)
    untouched = sorted(set(range(shards)) - changed)
    return rewritten.union(result.where(F.col(old_shard).isin(untouched))) if untouched else rewritten


def numbered_files(table: DataFrame) -> DataFrame:
    """Add ``old_shard``, the place of a row's Parquet file among the table's files, and ``row_key``, unique per row."""
    located = table.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    # One path a file; files of different partitions may share their base name.
    files = sorted(r["_path"] for r in located.select("_path").distinct().collect())
    numbers = table.sparkSession.createDataFrame([(path, i) for i, path in enumerate(files)], "_path string, old_shard int")
    return (located.drop("old_shard", "row_key").join(F.broadcast(numbers), "_path")
            .withColumn("row_key", F.shiftleft(F.col("old_shard").cast("bigint"), 40) + F.col("_index"))
            .drop("_path", "_index"))
