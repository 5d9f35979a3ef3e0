"""The Merkle manifest against trees built by plain recursion."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stockroom.llm.manifest import LEAF_COLUMNS, Parent, prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, copied string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests):
    """(top, siblings of each digest up to the top)."""
    siblings, owner, nodes = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owner[i]:
                    siblings[leaf] += [nodes[j] for j in run if j != i]
        owner = [[leaf for i in run for leaf in owner[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def test_resumed_states_equal_full_hashes():
    children = [sha(str(i)) for i in range(5)]
    parent = Parent(children)
    for slot in range(5):
        changed = children[:slot] + ["x"] + children[slot + 1:]
        assert parent.folded(slot, "x") == sha("".join(changed))


@pytest.mark.parametrize("block", [4096, 8])
def test_equals_plain_trees(spark, block):  # small blocks need trees of trees
    draw = random.Random(5)
    langs = ["en"] * 130 + [None] * 9 + ["de", "ünï", ""] + ["fr"] * 64
    rows = [(i, draw.choice(["a", None]), lang, draw.choice([None, 3]), draw.choice([None, "", "Ab é", "x" * 99]),
             "clash") for i, lang in enumerate(langs)]
    rows += [(None, None, "en", None, "no id", "clash"), (7, "a", "en", 1, "same id", "clash")]
    rows = [(*r, r[4] if r[0] is None or r[0] % 3 else "changed") for r in rows]
    got = {r.leaf: r for r in prove_documents(spark.createDataFrame(rows, SCHEMA).repartition(3),
                                              copy={"text": "copied"}, block=block).collect()}
    of_lang = {}
    for r in rows:
        of_lang.setdefault(r[2], []).append((r[0] is not None, r[0], leaf_of(r[:5]), leaf_of((*r[:4], r[6]))))
    order = sorted(of_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        of_lang[lang].sort(key=lambda r: (r[0], r[1] or 0, r[2]))
    tops = {lang: climb([r[2] for r in of_lang[lang]]) for lang in order}
    root, above = climb([tops[lang][0] for lang in order])
    assert len(got) == len(rows)
    for lang, upper in zip(order, above, strict=True):
        for (_, doc_id, leaf, copied), siblings in zip(of_lang[lang], tops[lang][1], strict=True):
            r = got[leaf]
            assert (r.doc_id, r.subroot, r.root) == (doc_id, tops[lang][0], root)
            assert r.proof_sha256 == sha("".join(siblings + upper))
            assert r.verified == (leaf == copied) == (r.folded_root == root)
            if leaf != copied:
                changed = {k: [copied if d[2] == leaf else d[2] for d in v] for k, v in of_lang.items()}
                assert r.folded_root == climb([climb(changed[k])[0] for k in order])[0]


def test_empty_table_and_single_document(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prove_documents(empty).collect() == []
    one = spark.range(1).select(F.lit(4).alias("doc_id"), *[F.lit(None).cast("string").alias(c) for c in LEAF_COLUMNS[1:]])
    row = prove_documents(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((4, None, None, None, None))
    assert row.proof_sha256 == sha("") and row.verified
