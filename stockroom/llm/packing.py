"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces (the first piece takes
the remainder); all others stay whole. Pieces are dealt into groups of bounded
size, and each group is packed by itself: best fit from the longest piece down,
then a local search that tries to empty the least filled sequences. It moves a
piece to a fuller sequence, or exchanges one piece there for a longer one or two
for one, whenever that raises the sum of squared fills; the least filled
sequence so drains until it is gone. A group can waste at most the fill that
its last sequence lacks, so the loss against one global packing is about one
sequence per group.

Null and odd input: a null or empty text is one piece that holds only the end
token. Repeated rows and null ids are packed row by row. An empty table gives no
sequences.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tokens import encode_texts
from stockroom.session import materialize, share_code

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def slices(batch: pa.RecordBatch, column: int, most: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice's texts have about ``most`` bytes at most."""
    ends = np.cumsum([len(v.as_buffer() or b"") if v.is_valid else 0 for v in batch.column(column)])
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def tokenised_pieces(documents: DataFrame, vocabulary: str, sequence_length: int = 2048,
                     end_token: int = 0) -> DataFrame:
    """One row per piece: doc_id, its number, the tokens before it, its length and the CRC-32 of its ids.

    The CRC is taken over the ids as little-endian unsigned 32-bit numbers.
    """
    share_code(documents.sparkSession)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1, 1 << 21)):
            ids, starts = encode_texts(batch.column(1), vocabulary)
            rows = []
            for doc_id, begin, end in zip(batch.column(0).to_pylist(), starts[:-1], starts[1:], strict=True):
                own = np.append(ids[begin:end], end_token).astype("<u4")
                first = (len(own) - 1) % sequence_length + 1
                at = [0, *range(first, len(own) + 1, sequence_length)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in
                         enumerate(zip(at, at[1:], strict=False))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                         pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(pieces, PIECES)


def best_fit(lengths: Sequence[int], size: int) -> list[list[int]]:
    """Best fit decreasing: bins of piece numbers, each piece in the fullest bin that can still take it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set when some bin has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, len(bins)
            bins.append([])
        bins[chosen].append(i)
        by_room[room - need].append(chosen)
        if room > need:
            rooms |= 1 << (room - need)
    return bins


def drain_bins(bins: list[list[int]], lengths: Sequence[int], size: int, patience: int = 64) -> list[list[int]]:
    """Local search among underfull bins: move and exchange pieces towards fuller bins until no bin empties.

    Every step raises the sum of squared fills, so the search ends; ``patience`` bins in a row that
    cannot be emptied end it early.
    """
    fewest = -(-sum(lengths) // size)
    fill = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((b for b in range(len(bins)) if fill[b] < size), key=lambda b: fill[b])
    # Pieces of underfull bins by length, to find exchange partners quickly.
    pool = sorted((lengths[i], i, b) for b in order for i in bins[b])
    left, failed = len(bins), 0

    def shift(i: int, source: int, target: int) -> None:
        bins[source].remove(i)
        bins[target].append(i)
        fill[source] -= lengths[i]
        fill[target] += lengths[i]
        pool.remove((lengths[i], i, source))
        bisect.insort(pool, (lengths[i], i, target))

    def place(i: int, source: int) -> bool:
        """Get piece ``i`` out of ``source``, or a shorter piece in its stead."""
        room = {b: size - fill[b] for b in order if b != source and fill[b] and fill[b] >= fill[source]}
        fits = [b for b in room if room[b] >= lengths[i]]
        if fits:
            shift(i, source, min(fits, key=room.get))
            return True
        for _, other, b in reversed(pool[:bisect.bisect_left(pool, (lengths[i],))]):  # one for one
            if b in room and lengths[i] - lengths[other] <= room[b]:
                shift(i, source, b)
                shift(other, b, source)
                return True
        for b in room:  # one for two
            own = sorted(bins[b], key=lambda k: lengths[k])[:2]
            gain = lengths[i] - sum(lengths[k] for k in own)
            if len(own) == 2 and 0 < gain <= room[b]:
                shift(i, source, b)
                for other in own:
                    shift(other, b, source)
                return True
        return False

    for source in order:
        if left <= fewest or failed >= patience:
            break
        while any(place(i, source) for i in sorted(bins[source], key=lambda i: -lengths[i])):
            pass
        left, failed = (left - 1, 0) if not bins[source] else (left, failed + 1)
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048, group_size: int = 16384) -> DataFrame:
    """Add sequence_id and offset (the piece's place in its sequence, without gaps) to pieces with a length."""
    share_code(pieces.sparkSession)
    pieces = materialize(pieces, "pieces")
    groups = -(-pieces.count() // group_size) or 1
    columns = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        group = table.column("_group")[0].as_py()
        bins = drain_bins(best_fit(lengths, sequence_length), lengths, sequence_length)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = (group << 32) + number, at
                at += lengths[i]
        return table.select(columns).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the search finds."""
    return pack_pieces(tokenised_pieces(documents, vocabulary, sequence_length), sequence_length)
