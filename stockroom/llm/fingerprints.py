"""Document fingerprints from closed syncmers over words.

A text's k-mers are its runs of ``K`` words; its start and end also give the one or
two words that a run reaching past them holds. A k-mer is an anchor when its smallest
word (by hash) is its first or its last, as in all of one or two words. That depends on the k-mer alone, so a passage gives the same
anchors in whatever text and place it stands, and anchors shared by two texts
line up their common passages. Of ``K - 1`` neighbouring k-mers at least one is an
anchor, so any shared passage of ``2 * K - 2`` words shows. The fingerprint is the sequence of
distinct anchors in text order, as 8 hexadecimal digits each.

Everything here is column expressions.

Null and odd input: a null text is an empty one. A text's first and last word are always
anchors, so only texts without words have an empty fingerprint. Two empty
fingerprints are alike (1), an empty and another one are not (0). Equal texts
have equal fingerprints wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text import computed_once, words

K = 3


def with_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the distinct anchors of ``text`` in order, as 32-bit numbers."""
    hashed = computed_once(df, _hashes=F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))

    short = lambda run: F.call_function("shiftright", F.xxhash64(run), F.lit(32)).cast("int")

    def anchor(first: Column, i: Column) -> Column:
        run = F.slice("_hashes", i + 1, K)
        return F.when(F.array_min(run).isin(first, F.element_at(run, -1)), short(run))

    start = F.transform(F.slice("_hashes", 1, K - 1), lambda _, i: short(F.slice("_hashes", 1, i + 1)))
    anchors = F.concat(start, F.array_compact(F.transform("_hashes", anchor)))
    return computed_once(hashed, **{out: F.array_distinct(anchors)}).drop("_hashes")


def fingerprint_text(anchors: Column) -> Column:
    """Anchors as one string of 8 hexadecimal digits each."""
    return F.array_join(F.transform(anchors, lambda a: F.right(F.hex(a.cast("bigint") + (1 << 32)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a part of the larger set."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(most, F.lit(1)))


def with_next(documents: DataFrame, columns: list[str], ids: DataFrame, prepare: Callable[[DataFrame], DataFrame],
              stretches: int | None = None) -> DataFrame:
    """Add ``_next``: a struct of ``columns`` of the row with the next larger doc_id; the last row gets the first's.

    ``prepare`` derives further columns once the rows have reached their stretch, so only ``documents`` travels.

    Rows are cut into stretches of doc_ids, and each stretch also gets a copy of the row that follows it, so
    the neighbour is found within a stretch and no task holds the whole order. Only the stretches' first ids
    pass through the driver; they are found on ``ids``, the table that ``documents`` was derived from. Rows
    without doc_id come first; rows that share one are ordered by text.
    """
    n = stretches or 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = ids.select("doc_id").where("doc_id is not null")
    rough = ids.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(rough))]).cast("array<bigint>")
    stretch = lambda bounds: F.size(F.filter(bounds, lambda b: b <= F.col("doc_id")))
    firsts = sorted(first for _, first in ids.groupBy(stretch(cuts)).agg(F.min("doc_id")).collect())
    bounds = F.array(*[F.lit(f) for f in firsts[1:]]).cast("array<bigint>")
    own = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(stretch(bounds))
    last = max(0, len(firsts) - 1)
    first_row = F.col("doc_id").isNull() | (F.col("doc_id") == F.lit(firsts[0] if firsts else None))
    places = F.array_compact(F.array(
        F.struct(own.alias("stretch"), F.lit(0).alias("copy")),
        F.when(F.array_contains(bounds, F.col("doc_id")), F.struct((own - 1).alias("stretch"), F.lit(1).alias("copy"))),
        F.when(first_row, F.struct(F.lit(last).alias("stretch"), F.lit(2).alias("copy")))))
    dealt = prepare(documents.select("*", F.inline(places).alias("_stretch", "_copy")).repartition("_stretch"))
    order = Window.partitionBy("_stretch").orderBy("_copy", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    return (dealt.withColumn("_next", F.lead(F.struct(*columns)).over(order))
            .where(F.col("_copy") == 0).drop("_stretch", "_copy"))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose second half is replaced by the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: the
    likeness to the edited copy and to the next document.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(texts, ["text", "_anchors"], documents, lambda rows: with_anchors(rows, "text", "_anchors"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("_next.text", F.lit(1), half))
    halves = computed_once(marked.select("doc_id", "text", "_anchors", "_next"), _edited=edited,
                           n_chars=F.length("text").cast("bigint"), _other=F.col("_next._anchors")).drop("text", "_next")
    both = with_anchors(halves, "_edited", "_changed")
    return both.select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("_anchors")).alias("fingerprint"),
        fingerprint_text(F.col("_changed")).alias("edited_fingerprint"),
        likeness(F.col("_anchors"), F.col("_changed")).alias("near_edited"),
        likeness(F.col("_anchors"), F.col("_other")).alias("near_next"))
