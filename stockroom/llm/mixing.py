"""Mixing of sources to target weights over the course of a training run.

Each source has a weight schedule: points (progress, weight) joined by straight
lines. The area under it is the source's weight in the whole mix, its shape says
when the source is used. The steps:

1. Targets: the budget is shared by weight; a source whose share exceeds
   ``max_repeats`` times its size stops there and the excess is shared again.
2. Each source's documents are laid end to end in a fixed pseudo-random order,
   as many times over as the target needs. Of the last one only the words up to
   the target count, but the mixed corpus holds it whole.
3. A use of a document starts after some share of its source's demand. Inverting
   the schedule's integral gives the progress at which that share is reached:
   the use's training position. Sorting all uses by position gives the order.

Null and odd input: null text has size 0 and is never taken; a null source is a
source of its own, last in order. Rows that repeat a doc_id are mixed one by
one. An empty table gives an empty mix. Columns that this operator adds replace
columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from stockroom.llm.text import word_count
from stockroom.operators.prefix import positions, running_sums
from stockroom.session import intermediate_tables, materialize

Schedule = Sequence[tuple[float, float]]

#: Dealt to the sources in turn: even use, rising use, falling use; areas 3, 1 and 2.
SCHEDULES: tuple[Schedule, ...] = (((0, 3), (1, 3)), ((0, 0.5), (1, 1.5)), ((0, 3), (1, 1)))


def area(schedule: Schedule) -> float:
    """The integral of a schedule over the whole run: the source's weight."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def progress_at(share: Column, schedule: Schedule) -> Column:
    """The progress at which a source has used up ``share`` of its demand: the inverse of the integral."""
    total, done, result = area(schedule), 0.0, F.lit(float(schedule[-1][0]))
    segments = []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        rest, slope = share * total - done, (w1 - w0) / (t1 - t0)
        # w0 * x + slope * x^2 / 2 = rest, solved for x without dividing by a slope of 0.
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        done += (t1 - t0) * (w0 + w1) / 2
        segments.append((done, t0 + F.coalesce(F.try_divide(2 * rest, w0 + root), F.lit(0.0))))
    for end, at in reversed(segments):
        result = F.when(share * total <= end, at).otherwise(result)
    return result


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], budget: float, max_repeats: float) -> DataFrame:
    """Share ``budget`` times all words among the sources; adds source_size, schedule (its number) and target.

    ``sizes`` has the columns source and size. The share per unit of weight rises from round to round as
    sources reach their limit, so only that number passes through the driver.
    """
    ranked = positions(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                       [F.col("source").asc_nulls_last()], "place")
    number = ((F.col("place") - 1) % len(schedules)).cast("int")
    weights = F.array(*[F.lit(float(area(s))) for s in schedules])
    sources = materialize(ranked.select("source", "source_size", number.alias("schedule"),
                                        F.get(weights, number).alias("weight")), "sources")
    limit = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        total, used, free = sources.agg(F.sum("source_size"), F.sum(F.when(full, limit)),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        raised = ((total or 0) * budget - (used or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")


def _turn(seed: int) -> Column:
    """The place of a document in its source's fixed pseudo-random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_sources(documents: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, budget: float = 1.5,
                max_repeats: float = 2, seed: int = 7, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Decide how many words of each document the mix takes and when.

    Returns the ``keep`` columns with source, size, source_size, target, taken and ``uses``: an array of
    (position, words) for every use of the document, position being the training progress at its start.
    """
    sized = documents.select(*keep, "source", word_count(F.col("text")).alias("size"),
                             _turn(seed).alias("_order"))
    with intermediate_tables() as kept:
        placed = materialize(running_sums(sized, ["source"], ["_order"], {"_end": F.col("size")}), "placed")
        kept.append(placed)
    targets = source_targets(placed.select("source", "size"), schedules, budget, max_repeats)
    joined = placed.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    # In pass p a document's words lie at p * source_size + [end - size, end) of the source's demand.
    words = F.round("target").cast("bigint")

    def use(pass_no: Column) -> Column:
        start = pass_no * F.col("source_size") + F.col("_end") - F.col("size")
        share = start / F.greatest(words, F.lit(1))
        at = F.lit(0.0)
        for i, schedule in enumerate(schedules):
            at = F.when(F.col("schedule") == i, progress_at(share, schedule)).otherwise(at)
        return F.struct(at.alias("position"),
                        F.greatest(F.least(F.col("size"), words - start), F.lit(0)).alias("words"))

    passes = F.sequence(F.lit(0), F.lit(max(0, int(-(-max_repeats // 1)) - 1)))
    uses = F.filter(F.transform(passes, use), lambda u: u.words > 0)
    taken = F.aggregate("uses", F.lit(0).cast("bigint"), lambda total, u: total + u.words)
    return (joined.withColumn("uses", uses).withColumn("taken", taken)
            .select(*keep, "source", "size", "source_size", "target", "taken", "uses"))


def _row_hash(documents: DataFrame) -> Column:
    """A hash over all columns; nested ones are hashed as JSON, since maps have no hash."""
    return F.xxhash64(*[F.col(f.name) if isinstance(f.dataType, AtomicType) else F.to_json(F.struct(f.name))
                        for f in documents.schema.fields])


def training_order(documents: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus itself: one row per use of a document, sorted by training position.

    Every use holds the whole text, so a source exceeds its target by less than one document. The mix is decided on
    hashes of the rows, and its uses are cut into parts by position. Documents of a source are used in the order of
    their hashes, so each part takes one range of them per pass. A text finds its parts by these few ranges and moves
    once, to meet its uses and to be sorted there. Equal rows are mixed one by one: one of them stands for all and
    meets the uses of each.
    """
    columns = documents.columns
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = documents.withColumn("_row", _row_hash(documents)).withColumn("_turn", _turn(seed))
    with intermediate_tables() as kept:
        mixed = materialize(mix_sources(marked, seed=seed, keep=("doc_id", "_row", "_turn"), **options).select(
            F.col("doc_id").alias("_id"), F.col("_row").alias("_mixed"), F.col("source").alias("_from"),
            F.col("_turn").alias("_used_turn"), "uses"), "mixed")
        repeated = materialize(mixed.groupBy(F.col("_id").alias("_again_id"), F.col("_mixed").alias("_again"))
                               .agg(F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"), "repeated")
        mixed_again = F.col("_id").eqNullSafe(F.col("_again_id")) & (F.col("_mixed") == F.col("_again"))
        uses = mixed.join(repeated, mixed_again, "left").select(
            "_id", "_mixed", "_from", "_used_turn", F.col("_again").isNotNull().alias("_shared"),
            F.posexplode("uses").alias("_pass", "_use"))
        # Written once, so that every reader sees the same parts.
        uses = materialize(uses.repartitionByRange(parts, "_use.position").withColumn("_part", F.spark_partition_id()), "uses")
        ranges = materialize(uses.groupBy("_from", F.col("_pass").alias("_in_pass"), F.col("_part").alias("_to")).agg(
            F.min("_used_turn").alias("_first"), F.max("_used_turn").alias("_last")), "ranges")
        kept.extend([repeated, uses, ranges])
    row_again = F.col("doc_id").eqNullSafe(F.col("_again_id")) & (F.col("_row") == F.col("_again"))
    stand_in = marked.join(repeated, row_again, "left_semi").dropDuplicates(["doc_id", "_row"])
    texts = marked.withColumn("_stands", F.lit(False)).unionByName(stand_in.withColumn("_stands", F.lit(True)))
    in_range = F.col("source").eqNullSafe(F.col("_from")) & F.col("_turn").between(F.col("_first"), F.col("_last"))
    texts = texts.join(ranges, in_range).drop("_from", "_first", "_last", "_turn").repartitionById(parts, F.col("_to"))
    # Both sides lie in their parts already, so this join and the sorting move nothing.
    same = ((F.col("_to") == F.col("_part")) & (F.col("_in_pass") == F.col("_pass")) & (F.col("_row") == F.col("_mixed"))
            & (F.col("_stands") == F.col("_shared")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    uses = uses.drop("_from", "_used_turn").repartitionById(parts, F.col("_part")).hint("shuffle_hash")
    return texts.join(uses, same).sortWithinPartitions("_use.position", "doc_id").select(*columns)
