"""Removal of lines that many documents share, with two Bloom filters.

1. Every task puts the hashes of its documents' lines into two filters: one for
   hashes seen once, one for hashes seen again. The filters of all tasks are
   merged piece by piece; a hash seen by two tasks moves to the second filter.
2. The second filter names every repeated line (and, rarely, others). Only
   those suspects are shuffled, as 128-bit digests, to count their documents
   and to choose the one that keeps them.
3. The digests to drop are joined to the documents, which are then rewritten.

The filters grow with the number of lines up to ``max_filter_bits``. Beyond
that they fill up and more lines are suspected; the result stays exact, since
only the counts of step 2 decide.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
Null and odd input: a null or empty text is one empty line. A row without
doc_id keeps all its lines and does not count as a document; rows that repeat a
doc_id count each. Extra columns are kept, but for those this operator writes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import discard, materialize, share_code

_PIECE_BITS = 1 << 16
_PIECES = pa.schema([("piece", pa.int32()), ("once", pa.binary()), ("again", pa.binary())])


def line_keys(text: bytes, min_chars: int) -> list[bytes]:
    """The key of each line, or an empty one for lines shorter than ``min_chars`` code points."""
    keys = []
    for line in text.split(b"\n"):
        key = line.strip().lower()
        short = len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars)
        keys.append(b"" if short else key)
    return keys


class _Filter:
    """A Bloom filter with two probes per 64-bit hash, as a bit array."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _probes(self, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        probes = []
        for at in (hashes & self.mask, (hashes >> np.uint64(31)) & self.mask):
            probes.append(((at >> np.uint64(3)).astype(np.int64),
                           np.left_shift(np.uint8(1), (at & np.uint64(7)).astype(np.uint8))))
        return probes

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._probes(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        (a, bit_a), (b, bit_b) = self._probes(hashes)
        return ((self.data[a] & bit_a) != 0) & ((self.data[b] & bit_b) != 0)


def _document_hashes(texts: pa.Array, min_chars: int) -> np.ndarray:
    """Hashes of the distinct long lines of each document, one document after the other."""
    found: list[int] = []
    for text in texts:
        found += [xxhash.xxh3_64_intdigest(k) for k in set(line_keys(text.as_py() or b"", min_chars)) if k]
    return np.array(found, np.uint64)


def repeated_line_filter(documents: DataFrame, bits: int, min_chars: int, builders: int) -> np.ndarray:
    """The merged filter of line hashes that occur in more than one document, ``bits`` / 8 bytes."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = _Filter(bits), _Filter(bits)
        for batch in batches:
            hashes, counts = np.unique(_document_hashes(batch.column(0), min_chars), return_counts=True)
            again.add(hashes[(counts > 1) | once.holds(hashes)])
            once.add(hashes)
        width = min(bits, _PIECE_BITS) // 8
        for start in range(0, bits // 8, width * 256):
            at = range(start, min(start + width * 256, bits // 8), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([i // width for i in at], pa.int32()),
                 *(pa.array([f.data[i:i + width].tobytes() for i in at], pa.binary()) for f in (once, again))],
                schema=_PIECES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, once, again = None, None, None
        for batch in batches:
            for key, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if once is None:
                    piece, once, again = key, a.copy(), b.copy()
                else:
                    again |= b | (once & a)
                    once |= a
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([again.tobytes()], pa.binary())],
                                         ["piece", "again"])

    pieces = (documents.select(F.col("text").cast("binary")).coalesce(builders)
              .mapInArrow(build, "piece int, once binary, again binary")
              .groupBy("piece").applyInArrow(merge, "piece int, again binary").toArrow())
    merged = np.zeros(bits // 8, np.uint8)
    width = min(bits, _PIECE_BITS) // 8
    for piece, data in zip(pieces.column(0).to_pylist(), pieces.column(1), strict=True):
        merged[piece * width:(piece + 1) * width] = np.frombuffer(data.as_buffer(), np.uint8)
    return merged


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3,
                        max_filter_bits: int = 1 << 28) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the largest doc_id that holds them.

    Returns the documents with their remaining ``text``, ``n_lines`` (before) and ``n_dropped``.
    """
    share_code(documents.sparkSession)
    spark = documents.sparkSession
    with_id = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    lines = with_id.agg(F.sum(breaks)).first()[0] or 0
    bits = min(max_filter_bits, 1 << max(16, int(lines * 10).bit_length()))
    again = spark.sparkContext.broadcast(
        repeated_line_filter(with_id, bits, min_chars, spark.sparkContext.defaultParallelism))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = _Filter(bits, again.value)
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = [k for k in set(line_keys(text.as_py(), min_chars)) if k]
                held = repeated.holds(np.array([xxhash.xxh3_64_intdigest(k) for k in own], np.uint64))
                found = [xxhash.xxh3_128_digest(k) for k, is_held in zip(own, held, strict=True) if is_held]
                ids += [doc_id] * len(found)
                keys += found
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                                             ["doc_id", "line"])

    seen = materialize(with_id.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
                       .mapInArrow(suspects, "doc_id long, line binary"), "repeated-lines")
    confirmed = (seen.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
                 .where(F.col("documents") >= min_documents).drop("documents"))
    drops = materialize(seen.join(confirmed, "line").where("doc_id <> keeper")
                        .groupBy("doc_id").agg(F.collect_set("line").alias("_drop")), "dropped-lines")
    discard(seen)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, dropped, strict=True):
            if drop is None or text is None:
                rows.append((text, 1 if text is None else text.count("\n") + 1, 0))
                continue
            drop, data = set(drop), text.encode()
            kept = [line for line, key in zip(data.split(b"\n"), line_keys(data, min_chars), strict=True)
                    if not key or xxhash.xxh3_128_digest(key) not in drop]
            n = data.count(b"\n") + 1
            rows.append((b"\n".join(kept).decode(), n, n - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = documents.join(drops, "doc_id", "left")
    return (joined.withColumn("_kept", without("text", "_drop"))
            .withColumns({name: F.col(f"_kept.{name}") for name in ("text", "n_lines", "n_dropped")})
            .select(*documents.columns, "n_lines", "n_dropped"))
