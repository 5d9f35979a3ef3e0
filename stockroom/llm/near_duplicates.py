"""Near-duplicate documents by MinHash with tensored banding.

Table keys are pairs: one from a left and one from a right collection of short
MinHash bands. ``SIDE`` bands on each side give SIDE * SIDE tables, for which a
plain scheme would compute a band each. The steps:

1. Documents with equal shingle sets form a class; only its smallest doc_id goes on.
2. Classes that share a table key are candidates. In each table bucket every
   class is compared with the bucket's smallest one, first by the agreement of
   all MinHash values, then on the full shingle sets. Links join classes into
   components.
3. Buckets that still hold several components are searched for candidates that
   agree well enough to be links. These tie classes into clusters, and no link
   leaves a cluster.
4. In each cluster, classes outside the main component meet all others on their
   full shingle sets.

Steps 3 and 4 work in blocks, and a block gives only as many pairs as it takes to
connect what belongs together. So a group of n classes never makes n * n rows,
also where all of its pairs lie near the limit.

Two documents of similarity 0.85 miss each other in all tables with probability
1e-4, and a pair right at the limit fails the comparison of MinHash values with
probability 3e-6; more similar ones do either far more rarely. A bucket is never held in one task:
blocks have about ``BLOCK`` rows a side, fewer if the texts are long.

Null and odd input: documents without words are linked with nothing. Rows
without doc_id take no part: their component is null and they are kept. Rows
that repeat a doc_id count as one document. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.packing import slices
from stockroom.llm.shingles import minhashes, mixed, shingle_sets
from stockroom.session import discard, intermediate_tables, materialize, share_code

SIDE, BAND, VALUES = 8, 2, 256
BLOCK = 1024
#: A text counts as one more row of a block for each so many shingles.
LONG = 2048
#: Bytes of text that a task takes apart at a time; it needs some 80 times as much memory for them.
PART = 1 << 19
#: Pairs whose MinHash values agree less than asked for by this many standard deviations are not verified.
DEVIATIONS = 5

#: Tells which rows of a block's other side are like a row, given the side (0 or 1) and the row's place on it.
Alike = Callable[[int, int], np.ndarray]

_SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                         ("set_b", pa.int64()), ("left", pa.list_(pa.int64())), ("right", pa.list_(pa.int64())),
                         ("values", pa.binary())])


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of their set, left and right bands, and a sketch.

    The sketch (column values) has the lowest byte of every MinHash value, to estimate the similarity of two documents.
    """

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, PART)):
            sets = shingle_sets([t.as_py() or b"" for t in batch.column(1)], shingle)
            full = [i for i, s in enumerate(sets) if len(s)]
            values = np.zeros((len(sets), VALUES), np.uint32)
            if full:
                values[full] = minhashes([sets[i] for i in full], VALUES)
            bands = values[:, :2 * SIDE * BAND].astype(np.uint64).reshape(-1, 2 * SIDE, BAND)
            keys = mixed((bands[:, :, 0] << np.uint64(32)) | bands[:, :, 1])
            keys = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array([int(mixed(s, salt).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64())
                  for salt in (1, 2)),
                pa.array(list(keys[:, :SIDE]), pa.list_(pa.int64())),
                pa.array(list(keys[:, SIDE:]), pa.list_(pa.int64())),
                pa.array([v.tobytes() for v in values.astype(np.uint8)], pa.binary())], schema=_SIGNATURES)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>, values binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _likely(pairs: DataFrame, values: DataFrame, least: float) -> DataFrame:
    """Add ``agreement`` of the MinHash values to pairs (a, b) and keep those that may be similar."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = (_matrix(batch.column(2)) == _matrix(batch.column(3))).mean(1)
            kept = pa.array(share >= least)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share)],
                                             ["a", "b", "agreement"]).filter(kept)

    left = values.select(F.col("id").alias("a"), F.col("values").alias("va"))
    right = values.select(F.col("id").alias("b"), F.col("values").alias("vb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "va", "vb").mapInArrow(
        compare, "a long, b long, agreement double")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(
                    len(x), len(y)) else 0
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(
        check, "a long, b long")


def _likeliest(pairs: DataFrame) -> DataFrame:
    """For each ``a`` the pair with the highest agreement."""
    return pairs.groupBy("a").agg(F.max_by("b", F.struct("agreement", -F.col("b"))).alias("b"))


def _alike_sketches(left: np.ndarray, right: np.ndarray, least: float) -> Alike:
    """Compare rows by the share of equal MinHash values."""
    sides = left, right
    return lambda side, row: (sides[1 - side] == sides[side][row]).mean(1) >= least


def _alike_sets(left: Sequence[np.ndarray], right: Sequence[np.ndarray], percent: int) -> Alike:
    """Compare rows by their whole shingle sets.

    Sets of a cluster have most shingles in common, so only the differences from one of them are compared. With r
    shingles of that one missing in x and s in y, x and y share its size - r - s + the differences they share.
    """
    center, sets = right[0], [*left, *right]
    changes = [np.setxor1d(s, center, assume_unique=True) for s in sets]
    found, codes = np.unique(np.concatenate(changes), return_inverse=True)
    edges = np.cumsum([0, *map(len, changes)])
    sizes = np.array([len(s) for s in sets])
    missing = (np.diff(edges) + len(center) - sizes) // 2
    marked = np.zeros(len(found), bool)
    sides = slice(0, len(left)), slice(len(left), len(sets))

    def alike(side: int, row: int) -> np.ndarray:
        row, others = row + sides[side].start, sides[1 - side]
        own, first = codes[edges[row]:edges[row + 1]], edges[others.start]
        marked[own] = True
        sums = np.append(0, np.cumsum(marked[codes[first:edges[others.stop]]]))
        marked[own] = False
        bounds = sums[edges[others.start:others.stop + 1] - first]
        both = len(center) - missing[row] - missing[others] + np.diff(bounds)
        return 100 * both >= percent * (sizes[row] + sizes[others] - both)

    return alike


def _spanning_pairs(rows: int, others: int, alike: Alike) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of like rows, one of each side, that connect all rows which any such pairs connect."""
    unseen = np.ones(rows, bool), np.ones(others, bool)
    pairs = [], []
    for root in range(rows):
        queue = [(0, root)] if unseen[0][root] else []
        unseen[0][root] = False
        while queue:
            side, row = queue.pop()
            left = unseen[1 - side]
            if left.any():
                reached = np.flatnonzero(alike(side, row) & left)
                left[reached] = False
                pairs[side].append(np.full(len(reached), row))
                pairs[1 - side].append(reached)
                queue += [(1 - side, other) for other in reached]
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in pairs)


def _across_components(rows: DataFrame, data: DataFrame, weight: Column, unpack: Callable[[pa.ChunkedArray], np.ndarray],
                       compare: Callable[[np.ndarray, np.ndarray], Alike]) -> DataFrame:
    """Pairs (a, b) that connect like rows of one key and different components.

    ``rows`` has key, id and component; ``data`` has the id and the data to compare. Rows outside their key's main
    component are dealt to row blocks, all to column blocks; each row block meets each column block.
    """
    counts = rows.groupBy("key", "component").agg(F.sum(weight).alias("n"))
    undecided = (counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                           F.sum("n").alias("size"), F.max("n").alias("most"))
                 .where("most < size"))
    placed = rows.join(undecided, "key")
    high = F.ceil((F.col("size") - F.col("most")) / BLOCK).cast("int")
    wide = F.ceil(F.col("size") / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), n - 1)
    asking = placed.where("component <> main").select("key", own(high).alias("i"), F.explode(every(wide)).alias("j"), "id",
                                                      "component", F.lit(True).alias("asks"))
    asked = placed.select("key", F.explode(every(high)).alias("i"), own(wide).alias("j"), "id", "component",
                          F.lit(False).alias("asks"))
    blocks = asking.union(asked).join(data.toDF("id", "data"), "id").withColumn("block", F.xxhash64("key", "i", "j"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for table, last in _with_last(batches):
            table = table if held is None else pa.concat_tables([held, table])
            block, ids, components, asks = (table.column(c).to_numpy() for c in ("block", "id", "component", "asks"))
            edges = np.append(0, np.flatnonzero(np.diff(block)) + 1)
            done = len(edges) if last else len(edges) - 1
            held = table.slice(edges[done]) if done < len(edges) else None
            ends = np.append(edges[1:], len(block))[:done]
            data = unpack(table.column("data").slice(0, ends[-1])) if done else None
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for start, end in zip(edges[:done], ends, strict=True):
                sides = [start + np.flatnonzero(asks[start:end] == mark) for mark in (True, False)]
                if len(sides[0]) and len(sides[1]):
                    alike = compare(*(data[side] for side in sides))
                    of = [components[side] for side in sides]
                    x, y = _spanning_pairs(*map(len, sides), lambda side, row: alike(side, row) & (of[1 - side] != of[side][row]))
                    found.append((ids[sides[0][x]], ids[sides[1][y]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    return (blocks.repartition("block").sortWithinPartitions("block")
            .select("block", "id", "component", "asks", "data").mapInArrow(search, "a long, b long"))


def _unpacked_sets(column: pa.ChunkedArray) -> np.ndarray:
    sets = np.empty(len(column), object)
    for i, value in enumerate(column):
        sets[i] = np.frombuffer(value.as_buffer(), np.uint64)
    return sets


def _with_last(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """Each batch as a table, with a mark on the last one."""
    before = None
    for batch in batches:
        if before is not None:
            yield before, False
        before = pa.Table.from_batches([batch])
    if before is not None:
        yield before, True


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles, component_id (smallest doc_id linked to it) and kept for every row."""
    with intermediate_tables() as kept:
        groups = materialize(_groups(documents, shingle, percent), "groups")
        kept.append(groups)
    return groups


def _groups(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    share_code(documents.sparkSession)
    signed = materialize(signatures(documents, shingle), "signatures")
    classes = materialize(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "left", "right", "values")]), "classes")
    values = classes.select("id", "values")
    share = percent / 100
    least = share - DEVIATIONS * (share * (1 - share) / VALUES) ** 0.5
    keyed = (classes.select("id", "right", F.posexplode("left").alias("i", "l"))
             .select("id", "i", "l", F.posexplode("right").alias("j", "r"))
             .select("id", F.xxhash64("i", "l", "j", "r").alias("key")))
    shared = keyed.groupBy("key").agg(F.min("id").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(keyed.join(shared, "key"), "members")
    stars = materialize(_likely(members.where("id <> center").select(F.col("id").alias("a"), F.col("center").alias("b"))
                                .distinct(), values, least), "stars")

    wanted = members.select(F.col("id").alias("doc_id")).distinct()

    def shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, PART)):
            sets = shingle_sets([t.as_py() or b"" for t in batch.column(1)], shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["id", "shingles"])

    sets = materialize(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
                       .join(wanted, "doc_id", "left_semi").mapInArrow(shingled, "id long, shingles binary"), "sets")
    links = materialize(_verified(_likeliest(stars), sets, percent), "verified")
    components = connected_components(links)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))

    likely = _across_components(placed(members.select("key", "id")), values, F.lit(1), _matrix,
                                lambda left, right: _alike_sketches(left, right, least))
    clusters = connected_components(materialize(likely, "likely")).withColumnRenamed("component", "key")
    sized = clusters.join(classes.select("id", "n_shingles"), "id")
    more = _across_components(placed(sized), sets, F.lit(1) + F.floor(F.col("n_shingles") / LONG), _unpacked_sets,
                              lambda left, right: _alike_sets(left, right, percent))
    components = connected_components(links.union(materialize(more, "verified")))
    discard(members, stars, sets, links)

    found = (classes.join(components, "id", "left")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), alone))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
