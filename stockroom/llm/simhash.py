"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

A text's fingerprint has 64 bits, each the majority of that bit among the
hashes of the text's word shingles. Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Distinct fingerprints are first dealt into buckets. The bits are split into six
blocks; four differing bits leave at least two blocks equal, so fingerprints
that agree on some pair of blocks share one of 15 buckets each. A bucket that is too
large for one task is dealt again, by the bits that its members do not share
yet. Within a bucket an index finds the links:

* fingerprints are sorted by their rank in the Gray code, which puts those with
  few differing bits close together;
* every run of neighbours is a node that keeps the bits all of them share (a
  pattern under a mask), and runs of nodes are nodes again;
* a search goes down from the top, adds up the differences to each node's own
  shared bits and drops the whole group once there are too many. Groups that are
  already known to be linked to the searched fingerprint are dropped as well.

Only as many links leave a task as are needed to hold its groups together.

Null and odd input: a text without words, or null, has fingerprint zero and is linked
like any other. Rows that repeat a doc_id are kept; groups without any doc_id have
none. Texts are read whole, however long. Other columns are left out. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.packing import slices
from stockroom.session import intermediate_tables, materialize, share_code

#: Bits are dealt into this many blocks; all but ``most`` of them agree between linked fingerprints.
BLOCKS = 6
#: Buckets with more fingerprints are dealt again by further bits.
BUCKET = 1 << 16
FANOUT = 8
_ALL = (1 << 64) - 1


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """Majority of each bit among the XXH64 hashes of the text's word shingles; A-Z counts as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed 64-bit number."""
    share_code(documents.sparkSession)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            bits = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                             for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        compute, "doc_id long, bits long")


def finer_masks(mask: int, most: int) -> list[int]:
    """``mask`` with further bits, so that fingerprints that agree on it and link agree on one of the results."""
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [sum(1 << b for b in free[i * len(free) // BLOCKS:(i + 1) * len(free) // BLOCKS]) for i in range(BLOCKS)]
    return [mask | sum(chosen) for chosen in combinations(blocks, BLOCKS - most)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A forest over sorted fingerprints, one tree per bucket; level 0 holds the fingerprints."""

    def __init__(self, bits: np.ndarray, bucket: np.ndarray):
        self.bits = bits
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        self.bucket = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(bits))))
        self.patterns, self.masks = [bits], [np.full(len(bits), _ALL, np.uint64)]
        self.children: list[np.ndarray] = []  # per level above 0, each node's first child, then the end
        self.last = [np.arange(len(bits))]  # each node's last fingerprint
        owner = self.bucket
        while len(owner) > len(first):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            place = np.arange(len(owner)) - np.repeat(begins, np.diff(np.append(begins, len(owner))))
            heads = np.flatnonzero(place % FANOUT == 0)
            sizes = np.diff(np.append(heads, len(owner)))
            pattern, mask = self.patterns[-1], self.masks[-1]
            self.patterns.append(pattern[heads])
            self.masks.append(np.bitwise_and.reduceat(mask & ~(pattern ^ np.repeat(pattern[heads], sizes)), heads))
            self.children.append(np.append(heads, len(owner)))
            self.last.append(self.last[-1][heads + sizes - 1])
            owner = owner[heads]

    def close_pairs(self, queries: np.ndarray, most: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a later fingerprint of its bucket with at most ``most`` differing bits.

        Pairs within one ``group`` are left out.
        """
        lows, highs = [group], [group]
        for child in self.children:
            lows.append(np.minimum.reduceat(lows[-1], child[:-1]))
            highs.append(np.maximum.reduceat(highs[-1], child[:-1]))
        query, node = queries, self.bucket[queries]
        differing = np.zeros(len(queries), np.uint8)
        for level in range(len(self.children) - 1, -1, -1):
            child = self.children[level]
            counts = child[node + 1] - child[node]
            above = np.repeat(self.masks[level + 1][node], counts)
            ends = np.cumsum(counts)
            query, differing = np.repeat(query, counts), np.repeat(differing, counts)
            node = np.arange(len(query)) + np.repeat(child[node] - ends + counts, counts)
            own = self.masks[level][node] & ~above
            differing = differing + np.bitwise_count((self.bits[query] ^ self.patterns[level][node]) & own)
            known = (lows[level][node] == group[query]) & (highs[level][node] == group[query])
            kept = (differing <= most) & (self.last[level][node] > query) & ~known
            query, node, differing = query[kept], node[kept], differing[kept]
        return query, node


def merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers (each the smallest member's) after linking every ``a`` with its ``b``."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(following := group[group], group):
            group = following


def groups_in_buckets(bits: np.ndarray, bucket: np.ndarray, most: int, visits: int = 1 << 22) -> np.ndarray:
    """For fingerprints sorted by bucket and Gray rank: the first member of each one's group in its bucket."""
    index, group = GrayIndex(bits, bucket), np.arange(len(bits))
    sizes = np.bincount(index.bucket)[index.bucket]
    heads = np.diff(index.bucket, prepend=-1) != 0
    # The buckets' first members go first: most groups of near copies are known after them.
    for queries in (np.flatnonzero(heads), np.flatnonzero(~heads)):
        spent = np.cumsum(sizes[queries])
        while len(queries):
            count = max(1, int(np.searchsorted(spent, visits, "right")))
            group = merged(group, *index.close_pairs(queries[:count], most, group))
            spent, queries = spent[count:] - spent[count - 1], queries[count:]
    return group


def _links(dealt: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that hold together the groups within each bucket of (mask, bits)."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = bits = np.zeros(0, np.uint64)

        def linked(mask: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            shared = mask & bits
            new = np.append(True, (np.diff(mask) != 0) | (np.diff(shared) != 0))[:len(bits)]
            bucket = np.cumsum(new)
            several = np.bincount(bucket)[bucket] > 1 if len(bits) else new
            bits, bucket = bits[several], bucket[several]
            order = np.lexsort((gray_rank(bits), bucket))
            bits, bucket = bits[order], bucket[order]
            group = groups_in_buckets(bits, bucket, most)
            joined = np.flatnonzero(group != np.arange(len(group)))
            return pa.RecordBatch.from_arrays([pa.array(bits[joined].view(np.int64)),
                                               pa.array(bits[group[joined]].view(np.int64))], ["a", "b"])

        for batch in batches:
            mask = np.append(mask, batch.column(0).to_numpy().view(np.uint64))
            bits = np.append(bits, batch.column(1).to_numpy().view(np.uint64))
            if len(bits) > 2 * BUCKET:
                # The last bucket may go on in the next batch.
                whole = np.flatnonzero((mask != mask[-1]) | (mask & bits != mask[-1] & bits[-1]))
                end = int(whole[-1]) + 1 if len(whole) else 0
                if end:
                    yield linked(mask[:end], bits[:end])
                    mask, bits = mask[end:], bits[end:]
        yield linked(mask, bits)

    shared = F.col("bits").bitwiseAND(F.col("mask"))
    return (dealt.repartition("mask", shared).sortWithinPartitions("mask", shared).select("mask", "bits")
            .mapInArrow(search, "a long, b long"))


def close_fingerprints(distinct: DataFrame, most: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``bits`` that join all that differ in at most ``most`` bits.

    Fingerprints are dealt by ever finer masks until each bucket fits a task. After three rounds at most 2^19
    fingerprints can share a bucket.
    """
    spark = distinct.sparkSession
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    found, masks = None, [0]
    rows = distinct.select(F.lit(0).cast("bigint").alias("mask"), "bits")
    for last in (False, False, True):
        finer = [(signed(m), signed(f)) for m in masks for f in finer_masks(m, most)]
        masks = sorted({f & _ALL for _, f in finer})
        # At most 15 ** 3 rows.
        steps = F.broadcast(spark.createDataFrame(finer, "mask long, finer long"))
        dealt = rows.join(steps, "mask").select(F.col("finer").alias("mask"), "bits")
        crowded = None
        if not last:
            key = F.col("bits").bitwiseAND(F.col("mask")).alias("shared")
            crowded = materialize(dealt.groupBy("mask", key).count().where(F.col("count") > BUCKET)
                                  .select(F.col("mask").alias("_mask"), "shared"), "crowded-buckets")
            if crowded.isEmpty():
                crowded = None
        if crowded is not None:
            same = (F.col("mask") == F.col("_mask")) & (F.col("bits").bitwiseAND(F.col("mask")) == F.col("shared"))
            rows, dealt = dealt.join(crowded, same, "left_semi"), dealt.join(crowded, same, "left_anti")
        links = _links(dealt, most)
        found = links if found is None else found.union(links)
        if crowded is None:
            break
    return found


def fingerprint_groups(documents: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of its group."""
    with intermediate_tables() as kept:
        marked = materialize(with_fingerprints(documents, shingle), "fingerprints")
        kept.append(marked)
        distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")),
                               "distinct-fingerprints")
        groups = connected_components(close_fingerprints(distinct.select("bits"), most))
        members = distinct.join(groups.withColumnRenamed("id", "bits"), "bits", "left").withColumn(
            "component", F.coalesce("component", "bits"))
        firsts = members.groupBy("component").agg(F.min("first").alias("component_id"))
        named = materialize(members.join(firsts, "component").select("bits", "copies", "component_id"), "named-fingerprints")
        kept.append(named)
    fingerprint_text = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    # At most 256 fingerprints can each be on more than a 256th of all rows; their rows skip the shuffle.
    common = named.where(F.col("copies") * 256 > F.lit(marked.count()))
    common = F.broadcast(common.select("bits", F.col("component_id").alias("_id"), F.lit(True).alias("_common")))
    split = marked.join(common, "bits", "left")
    return (split.where("_common").select("doc_id", fingerprint_text, F.col("_id").alias("component_id"))
            .union(split.where("_common is null").join(named, "bits").select("doc_id", fingerprint_text, "component_id")))
