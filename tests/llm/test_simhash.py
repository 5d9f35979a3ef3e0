"""SimHash groups against every pair compared."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockroom.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\r", " ")
             .replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, most=4):
    """The first place of each fingerprint's group, all pairs compared."""
    group = list(range(len(bits)))
    for i in range(len(bits)):
        for j in range(i):
            if bin(bits[i] ^ bits[j]).count("1") <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def flipped(draw, code, most):
    for b in draw.sample(range(64), draw.randint(0, most)):
        code ^= 1 << b
    return code


def test_groups_of_documents(spark):
    draw = random.Random(7)
    base = [[f"w{draw.randint(0, 9999)}" for _ in range(400)] for _ in range(25)]
    texts = [None, "", " \n\t", "One", "one two", "É é", "A b\x0bc D e", "x " * 5000]
    for words in base:
        for _ in range(4):
            copy = list(words)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(400)] = "changed"
            texts.append("  ".join(copy).upper() if draw.random() < 0.3 else "\n".join(copy))
    ids = [3 * i for i in range(len(texts))]
    rows = [*zip(ids, texts, strict=True), (ids[3], texts[3]), (None, "nobody's text of five words")]
    got = simhash.fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")
                                     .withColumn("bits", F.lit("clash"))).collect()
    bits = [plain_fingerprint(t) for t in texts]
    expected = {(i, f"{b:016x}", ids[g]) for i, b, g in zip(ids, bits, plain_groups(bits), strict=True)}
    assert {tuple(r) for r in got if r.doc_id is not None} == expected and len(got) == len(rows)
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert len({r.component_id for r in got}) < len(texts) * 3 / 4


@pytest.mark.parametrize("spread", [3, 12, 64])
def test_index_finds_every_link_of_a_bucket(spread):
    draw = random.Random(spread)
    centres = [draw.getrandbits(64) for _ in range(6)]
    codes = sorted({flipped(draw, draw.choice(centres), spread) for _ in range(600)})
    bits = np.array(codes, np.uint64)
    bits = bits[np.argsort(simhash.gray_rank(bits))]
    found = simhash.groups_in_buckets(bits, np.zeros(len(bits), np.int64), 4, visits=1 << 12)
    assert found.tolist() == plain_groups(bits.tolist())


def test_crowded_buckets_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 20)
    draw = random.Random(1)
    # All share 44 bits, so whole tables of buckets hold every fingerprint.
    codes = sorted({draw.getrandbits(20) << 30 | 5 for _ in range(400)})
    links = simhash.close_fingerprints(spark.createDataFrame([(c,) for c in codes], "bits long")).collect()
    group = simhash.merged(np.arange(len(codes)), *[np.array([codes.index(r[k]) for r in links]) for k in (0, 1)])
    assert group.tolist() == plain_groups(codes)


def test_finer_masks_keep_links_together():
    draw = random.Random(2)
    for mask in (0, simhash.finer_masks(0, 4)[3]):
        for _ in range(300):
            a = draw.getrandbits(64)
            b = a ^ sum(1 << k for k in draw.sample([k for k in range(64) if not mask >> k & 1], 4))
            assert any(a & m == b & m for m in simhash.finer_masks(mask, 4))


def test_empty_table(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
