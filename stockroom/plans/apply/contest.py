"""Verdicts that depend on earlier verdicts, found block by block along the log.

What a document asks of earlier ones and leaves to later ones is told in steps (``STEP``):

* ``claim``: it names what only one document may take, and takes it if ``units`` is 1;
* ``new``: a shipment line of a barcode that is not stored, whose first accepted line creates the product;
* ``edit``: a product gets a name, in place of the one ``held``;
* ``read``: a line needs ``units`` of a barcode's stock;
* ``move``: a line adds ``units`` to it.

One document's verdict can hang on a long chain of earlier ones, so the log is cut into blocks of bounded size in order of seq.
Within a block one task judges documents one after the other. It starts from what earlier blocks left, which is a guess at first:
all blocks are judged at once, and again with what the others left, until that stays the same. Each round settles at least
one more block, so there are never more rounds than blocks (and one to confirm), however long the chains are.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import discard, intermediate_tables, materialize, share_code

#: Stages of a document's rules.
HEADER, LINE, WHOLE = range(3)
#: Place of the rules that depend on earlier documents among a stage's rules.
TAKEN = 8
#: Columns of a step. ``stored`` is the stored stock, or how many stored products hold the name (null: nobody else wants it).
STEP = {"seq": "bigint", "kind": "string", "candidate": "boolean", "step": "string", "line_no": "int", "key": "string",
        "name": "string", "held": "string", "stored": "bigint", "units": "bigint"}
#: Steps in a block, which one task holds in memory.
BLOCK_STEPS = 250_000

_FAILURE = pa.struct([("stage", pa.int32()), ("line", pa.int32()), ("rule", pa.int32()), ("reason", pa.string())])
_JUDGED = pa.schema([("block", pa.int32()), ("seq", pa.int64()), ("failure", _FAILURE),
                     ("about", pa.string()), ("key", pa.string()), ("units", pa.int64()), ("text", pa.string())])
_JUDGED_SQL = ("block int, seq bigint, failure struct<stage: int, line: int, rule: int, reason: string>, "
               "about string, key string, units bigint, text string")
_BEFORE_SQL = "asked_by int, about string, key string, units bigint, text string"
_TAKEN_BY = {"close": "closed", "refuse": "refused"}


def _failures(steps: list[tuple], units: Counter, texts: dict) -> list[tuple]:
    """The rules that a document breaks in the state that earlier ones left: sums of ``units`` and last ``texts``."""
    found, own_names = [], set()
    for _, kind, _, step, line, key, name, held, stored, need in steps:
        if step == "claim" and ("claim", key) in texts:
            found.append((WHOLE if kind == "shipment" else HEADER, -1, 0 if kind == "shipment" else TAKEN, texts["claim", key]))
        elif step == "new" and not units["new", key]:
            if stored is not None and stored + units["name", name] + (name in own_names) > 0:
                found.append((LINE, line, 2, "name_taken"))
            own_names.add(name)
        elif step == "edit":
            held = texts.get(("edit", key), held)
            if None not in (stored, held) and stored + units["name", name] - (held == name) > 0:
                found.append((HEADER, -1, TAKEN, "name_taken"))
        elif step == "read":
            if stored is None and not units["new", key]:
                found.append((LINE, line, 0, "unknown_barcode"))
            if need is not None and (stored or 0) + units["stock", key] < need:
                found.append((LINE, line, 1, "short_stock"))
    return found


def _effects(steps: list[tuple], units: Counter, texts: dict) -> list[tuple]:
    """What an accepted document leaves, as (about, key, units, text)."""
    left = []
    for _, kind, _, step, _, key, name, held, _, amount in steps:
        if step == "claim" and amount:
            left.append(("claim", key, 0, _TAKEN_BY.get(kind, "date_taken")))
        elif step == "new" and not units["new", key]:
            left += [("new", key, 1, None), ("name", name, 1, None)]
        elif step == "edit":
            left += [("name", texts.get(("edit", key), held), -1, None), ("name", name, 1, None), ("edit", key, 0, name)]
        elif step == "move":
            left.append(("stock", key, amount, None))
    return left


def judge_block(steps: pa.Table, before: pa.Table) -> pa.Table:
    """Judge a block's documents in order of seq: one row per failing document, and one per key with what the block leaves."""
    block = steps["block"][0].as_py() if steps.num_rows else None
    units, texts = Counter(), {}
    for row in before.to_pylist():
        units[row["about"], row["key"]] = row["units"]
        if row["text"] is not None:
            texts[row["about"], row["key"]] = row["text"]
    out, left, left_texts = [], Counter(), {}
    rows = zip(*[c.to_pylist() for c in steps.select(list(STEP)).sort_by([("seq", "ascending"), ("line_no", "ascending")]).columns])
    for seq, own in groupby(rows, itemgetter(0)):
        own = list(own)
        failures = _failures(own, units, texts)
        if failures:
            out.append({"block": block, "seq": seq, "failure": dict(zip(_FAILURE.names, min(failures)))})
        elif own[0][2]:
            for about, key, amount, text in _effects(own, units, texts):
                units[about, key] += amount
                left[about, key] += amount
                if text is not None:
                    texts[about, key] = left_texts[about, key] = text
    out += [{"block": block, "about": about, "key": key, "units": n, "text": left_texts.get((about, key))}
            for (about, key), n in left.items() if n or (about, key) in left_texts]
    return pa.Table.from_pylist(out, _JUDGED)


def settle(steps: DataFrame) -> DataFrame:
    """(seq, failure) of the documents that fail as earlier ones are accepted or not."""
    share_code(steps.sparkSession)
    with intermediate_tables() as kept:
        steps = materialize(steps, "steps")
        blocks = -(-steps.count() // BLOCK_STEPS)
        if blocks > 1:
            steps = materialize(steps.repartitionByRange(blocks, "seq").withColumn("block", F.spark_partition_id()), "blocks")
        else:
            steps = steps.withColumn("block", F.lit(0))
        asked = steps.select(F.col("block").alias("asked_by"), F.explode(F.array("key", "name")).alias("key")).distinct()
        judged, seen = None, None
        while True:
            before = _left_before(judged, asked) if judged is not None else steps.sparkSession.createDataFrame([], _BEFORE_SQL)
            following = materialize(steps.groupBy("block").cogroup(before.groupBy("asked_by")).applyInArrow(judge_block, _JUDGED_SQL),
                                    "judged-blocks")
            discard(judged)
            judged = following
            if blocks <= 1:
                break
            # Equal counts and sums of hashes mean that the blocks left the same.
            now = tuple(judged.where("seq is null").agg(F.count("*"), F.sum(F.xxhash64(
                "block", "about", "key", "units", "text").cast("decimal(38,0)"))).first())
            if now == seen:
                break
            seen = now
        kept.append(judged)
    return judged.where("seq is not null").select("seq", "failure")


def _left_before(judged: DataFrame, asked: DataFrame) -> DataFrame:
    """What earlier blocks left of the keys that each block asks for."""
    left = judged.where("seq is null").select(F.col("block").alias("made_in"), "about", "key", "units", "text")
    # Totals up to each block come first, so that a block meets a key once, however many blocks changed it.
    so_far = Window.partitionBy("about", "key").orderBy("made_in")
    totals = left.select("about", "key", "made_in", F.sum("units").over(so_far).alias("units"),
                         F.last("text", True).over(so_far).alias("text"),
                         F.lead("made_in").over(so_far).alias("changed_in"))
    met = (F.col("asked_by") > F.col("made_in")) & (F.col("changed_in").isNull() | (F.col("asked_by") <= F.col("changed_in")))
    return asked.join(totals, "key").where(met).select("asked_by", "about", "key", "units", "text")
