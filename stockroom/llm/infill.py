"""Fill-in-the-middle transformation of documents, over piece tables.

Models learn to fill a gap when the middle of a text is moved behind its end.
A document here is a piece table: a list of descriptors (buffer, start, end)
over immutable buffers, which are the text's UTF-8 bytes and the sentinels.
Cutting a document splits a descriptor, arranging its parts permutes
descriptors, and digests stream over descriptors, so no step copies text. The
inverse permutation, applied to a written output, restores the text.

A document is cut between lines (a line ends with its newline). Where it is cut
and which form it takes follow from a digest of its doc_id, so reruns and other
machines agree:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
* ``plain``: the text as it is.

Null and odd input: a null text is an empty one. Empty texts and texts that
hold a sentinel stay plain. A null doc_id is read as no digits. Repeated rows
give repeated results. Texts are handled whole, however long, in slices of
bounded size. Other columns are left out. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.packing import slices
from stockroom.session import share_code

PREFIX, MIDDLE, SUFFIX = range(3)
SENTINELS = {PREFIX: b"<P>", SUFFIX: b"<S>", MIDDLE: b"<M>"}
#: The order in which each form holds the parts of a text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

#: A piece table: parts of buffers that together make up a text.
Pieces = list[tuple[memoryview, int, int]]


def whole(buffer: bytes | memoryview) -> Pieces:
    view = memoryview(buffer)
    return [(view, 0, len(view))]


def cut(pieces: Pieces, at: int) -> tuple[Pieces, Pieces]:
    """Split a piece table after its first ``at`` bytes."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at < end - start:
            return pieces[:i] + [(buffer, start, start + at)], [(buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    return pieces, []


def arranged(parts: dict[int, Pieces], form: str) -> Pieces:
    """The parts of a text in the order of ``form``, each behind its sentinel."""
    return [piece for part in FORMS[form] for piece in whole(SENTINELS[part]) + parts[part]]


def restored(output: bytes | memoryview, form: str) -> Pieces:
    """The original text of an output in ``form``."""
    if form == "plain":
        return whole(output)
    data, parts, at = bytes(output), {}, 0
    begins = []
    for part in FORMS[form]:
        at = data.index(SENTINELS[part], at)
        begins.append((at, at + len(SENTINELS[part])))
        at += len(SENTINELS[part])
    ends = [*[begin for begin, _ in begins[1:]], len(data)]
    view = memoryview(data)
    for part, (_, start), end in zip(FORMS[form], begins, ends, strict=True):
        parts[part] = [(view, start, end)]
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def digest(pieces: Pieces) -> str:
    running = hashlib.sha256()
    for buffer, start, end in pieces:
        running.update(buffer[start:end])
    return running.hexdigest()


def line_ends(text: memoryview) -> np.ndarray:
    """Byte positions just behind each line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not len(text) or (len(ends) and ends[-1] == len(text)) else np.append(ends, len(text))


def characters(pieces: Pieces) -> int:
    """Code points of a piece table whose cuts lie between code points."""
    return sum(int(np.count_nonzero((np.frombuffer(buffer[start:end], np.uint8) & 0xC0) != 0x80))
               for buffer, start, end in pieces)


def fill_in_middle(documents: DataFrame, rate: int = 100, suffix_first: int = 50, salt: str = "7",
                   with_output: bool = True) -> DataFrame:
    """Rearrange documents so that their middle comes last.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent of those into ``spm``. Returns
    doc_id, n (lines), form, prefix_chars and middle_chars (null for plain), the SHA-256 of the output and of the
    text restored from it, and the ``output`` itself unless ``with_output`` is false.
    """
    share_code(documents.sparkSession)
    schema = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, "
              "restored_sha256 string" + (", output string" if with_output else ""))
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def transformed(doc_id: int | None, text: memoryview) -> tuple:
        draws = hashlib.sha256(f"{salt}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
        ends, data = line_ends(text), bytes(text)
        n = len(ends)
        if not n or h3 % 100 >= rate or any(s in data for s in SENTINELS.values()):
            form, pieces, counts = "plain", whole(data), (None, None)
        else:
            first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
            bytes_before = [int(ends[k - 1]) if k else 0 for k in (first, second)]
            rest, suffix = cut(whole(data), bytes_before[1])
            prefix, middle = cut(rest, bytes_before[0])
            form = "spm" if h4 % 100 < suffix_first else "psm"
            pieces = arranged({PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}, form)
            counts = characters(prefix), characters(middle)
        output = b"".join(buffer[start:end] for buffer, start, end in pieces)
        return doc_id, n, form, *counts, digest(pieces), digest(restored(output, form)), output

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for full in batches for part in slices(full, 1)):
            rows = [transformed(doc_id.as_py(), memoryview(text.as_buffer() or b"") if text.is_valid else memoryview(b""))
                    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)]
            columns = list(zip(*rows, strict=True))[:len(types) - (not with_output)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary()).cast(t) if i == 7 else pa.array(c, t)
                 for i, (c, t) in enumerate(zip(columns, types, strict=False))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256",
                 "output"][:len(columns)])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(rearrange, schema)
