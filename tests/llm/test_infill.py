"""The fill-in-the-middle transformation against a plain string version."""

import hashlib
import random
import re

from stockroom.llm.infill import fill_in_middle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text, rate, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_equals_plain_version(spark):
    draw = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "no newline", "a\r\nb\x0bc\n", "has <M> inside\nand more", "é\nü\n😀 <\n<S\n>M>",
             "x" * 300_000 + "\n" + "y\n" * 100_000]
    texts += ["".join(draw.choice(["ab", "é", "\n", " ", "<"]) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    rows = [(None if i == 5 else i, t, "clash") for i, t in enumerate(texts)] + [(8, "again\nand again", "clash")] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for rate, suffix_first in ((100, 50), (60, 0)):
        got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.output_sha256,
                       r.restored_sha256) for r in fill_in_middle(documents, rate, suffix_first).collect()), key=repr)
        expected = []
        for doc_id, text, _ in rows:
            *counts, output = plain_version(doc_id, text, rate, suffix_first)
            expected.append((doc_id, *counts, output, sha(output), sha(text or "")))
        assert got == sorted(expected, key=repr)
        assert {r[2] for r in got} == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), with_output=False).collect() == []
