"""The corpus tools against plain Python versions, on small rows with nulls, empty texts, ties and repeats."""

import hashlib
import io
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

import corpus_pipeline
from stockroom.llm import fingerprints, line_dedup, mixing, near_duplicates, packing, quality_rules, resharding
from stockroom.llm import shingles, tokens, toxicity, url_filter, warc
from stockroom.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = "This line stands in many documents."
    near = sentence(1, 200)
    return [None, "", " \n ", "one", near, near, near + " end", near.upper(), sentence(2, 300),
            *[f"{shared}\n{sentence(k, 60)}\n  {shared} " for k in range(3, 8)], "é ü " * 40]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ b", "x"), (1, None, "x"), (2, "http://b", None), (5, "http://c", "é" * 5000), (4, "u", "")]
    got = {r.record_id: r for r in warc.archive_round_trip(
        spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        "1": ("response", None, 1), "3": ("revisit", "1", 1), "2": ("response", None, 0), "4": ("revisit", "2", 0),
        "5": ("response", None, 10000)}


def test_broken_archive_is_reported():
    data = warc.record_bytes("1", None, b"page", warc.base32_sha1(hashlib.sha1(b"page").digest()), None, "2020")
    assert next(warc.read_records(io.BytesIO(data * 2)))["digest_ok"]
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(data[:-12])))


def test_quality_counts(spark, documents, texts):
    trusted = spark.createDataFrame([(8,)], "doc_id long")
    for r in quality_rules.apply_quality_rules(documents, trusted).collect():
        words = WORD.findall(r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in (r.text or "").split("\n") if WORD.search(line)]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))


def test_every_trusted_document_counts(spark):
    documents = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    judged = quality_rules.apply_quality_rules(documents, documents.select("doc_id"), keep=["doc_id"])
    assert judged.where("abs(score) > 1e-9").count() == 0  # trusted and raw text are the same


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents, keep=["doc_id", "source"][:1]).collect()
    assert len(rows) == documents.count()
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    for own in by_source.values():
        assert sum(r.taken for r in own) == round(own[0].target)


def test_training_order_holds_every_use(documents):
    again = documents.where("doc_id between 3 and 6")
    repeated = documents.unionByName(again).withColumn("tags", F.create_map(F.lit("a"), "lang"))
    expected = sorted((str(r.doc_id), r.size) for r in mixing.mix_sources(repeated).collect() for _ in r.uses)
    rows = mixing.training_order(repeated).collect()
    assert sorted((str(r.doc_id), len(WORD.findall(r.text))) for r in rows) == expected
    assert rows[0].__fields__ == repeated.columns


def test_training_order_moves_each_text_once(spark, capsys):
    """Texts move to their place in the order and nowhere before, though their uses are too many to broadcast."""
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), "id")
                                    .alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        order = mixing.training_order(many)
        order.explain("formatted")
        got = [r.doc_id for r in order.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[[^]]*\btext#", capsys.readouterr().out)
    assert len(moves) == 1
    uses = sorted((u.position, r.doc_id) for r in mixing.mix_sources(many).collect() for u in r.uses)
    assert got == [doc_id for _, doc_id in uses]


def test_near_duplicates(documents):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents, 3, 85).collect()}
    assert [groups[i] for i in (0, 1, 2, 3, 4, 5, 6, 7, 8)] == [0, 1, 2, 3, 4, 4, 4, 4, 8]


def test_large_group_near_the_limit(spark, monkeypatch):
    """Copies of one text with some words replaced: part of the pairs are links, part just are not."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)  # several blocks a side
    draw, base = random.Random(5), sentence(1, 300).split()
    texts = []
    for i in range(400):
        words = list(base)
        for at in draw.sample(range(300), draw.choice([5, 6])):
            words[at] = f"w{i}x{at}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    component = list(range(len(texts)))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    links = 0
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if 100 * both >= 85 * (len(x) + len(sets[j]) - both):
                links += 1
                low, high = sorted((root(i), root(j)))
                component[high] = low
    expected = [root(i) for i in range(len(texts))]
    assert links and len(set(expected)) > 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(rows, 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_pair_at_the_limit_with_few_equal_minhashes(spark):
    text = sentence(252, 42)  # 40 of 50 shingles are shared, but only 182 of 256 MinHash values
    rows = spark.createDataFrame([(1, text), (2, f"{text} {sentence(253, 10)}")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicate_groups(rows, 3, 80).collect()] == [1, 1]


def test_signing_a_part_takes_little_memory():
    whole = pa.record_batch({"doc_id": range(2000), "text": [sentence(k, 350).encode() for k in range(2000)]})
    tracemalloc.start()
    try:
        for part in packing.slices(whole, 1, near_duplicates.PART):
            sets = shingles.shingle_sets(part.column(1).to_pylist(), 5)
            shingles.minhashes(sets, near_duplicates.VALUES)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()


def test_one_row_of_each_group_stays(spark):
    near, other = sentence(1, 200), sentence(2, 200)
    rows = [(7, near), (7, near), (3, near + " end"), (None, near), (None, other), (None, other), (9, sentence(3, 50)),
            (9, sentence(4, 50)), (5, None)]
    documents = materialize(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, "").collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [rows[2], rows[4], *rows[6:]])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:-1]])
def test_stages_keep_columns_named_like_their_own(spark, documents, stage):
    names = ["uses", "n_lines", "row_key", "old_shard", "size", "component_id", "target", "position"]
    wide = materialize(documents.select("*", *[F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in names]))
    rows = stage(spark, wide, "").collect()
    assert rows and rows[0].__fields__ == wide.columns
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_severity_rises_with_marked_words():
    # Made-up insults for the test.
    texts = [f"{sentence(k, 20)} {'zork blarg ' * (k % 4)}" for k in range(200)]
    model = toxicity.fit_severity(texts, [k % 4 and 1 for k in range(200)])
    low, high = model.expected(toxicity.np.array([model.score("a quiet text"), model.score("you zork blarg")]))
    assert low < 0.5 < high


def test_flow_moves_the_fewest_bytes():
    old, new = [50, 10, 30, 10], [25, 25, 25, 25]
    cuts = resharding.blocks_to_send(old, new)
    assert sum(b - a for i, a, b, j in cuts if i != j) == 30
    assert [sum(b - a for _, a, b, j in cuts if j == k) for k in range(4)] == new


def test_resharding_keeps_every_row_of_a_partitioned_table(spark, tmp_path):
    rows = [(i % 37, None if i % 9 == 0 else sentence(i, i % 50), "abc"[i % 3], i) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, old_shard long").repartition(1)
    table.write.partitionBy("lang").parquet(str(tmp_path / "documents"))
    numbered = resharding.numbered_files(spark.read.parquet(str(tmp_path / "documents")))
    got = resharding.reshard(numbered, "old_shard", "row_key", 4).collect()
    assert sorted((r.doc_id, str(r.text)) for r in got) == sorted((r[0], str(r[1])) for r in rows)
    shards = [[r for r in got if r.shard == k] for k in range(4)]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards)
    sizes = [sum(r.size for r in own) for own in shards]
    assert sum(sizes) == sum(len(r[1] or "") + 1 for r in rows) and max(sizes) - min(sizes) < 1000


@pytest.mark.parametrize("step", [1, 3])
def test_texts_that_stay_are_not_shuffled(spark, capsys, step):
    """Old shards 0 and 1 have the right size already; keys with gaps give the same shards."""
    counts = [100, 100, 150, 50]
    # Made-up rows: some texts are null, doc_ids repeat.
    rows = [(i % 7, None if i % 50 == 9 else "x" * 39, shard, (shard << 20) + i * step) for shard, n in enumerate(counts) for i in range(n)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, old int, key long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        resharded = resharding.reshard(documents, "old", "key", 4, tolerance=0.05)
        resharded.explain()
        got = resharded.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted((r.key, r.doc_id, str(r.text), r.old) for r in got) == sorted((k, d, str(t), o) for d, t, o, k in rows)
    shards = [sorted((r for r in got if r.shard == k), key=lambda r: r.key) for k in range(4)]
    assert all([r.slot for r in own] == list(range(len(own))) for own in shards)
    assert all(r.size == len(r.text or "") + 1 and r.moved == (r.old != r.shard) for r in got)
    assert {r.old for r in got if r.moved} == {2} and {r.shard for r in got if r.moved} == {3}
    assert ("Exchange hashpartitioning(key" in capsys.readouterr().out) == (step > 1)


def test_shared_lines_stay_in_one_document(documents, texts):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert [got[i].n_dropped for i in range(9, 14)] == [2, 2, 2, 2, 0]
    assert got[9].text == texts[9].split("\n")[1] and got[0].text is None and got[0].n_lines == 1


def test_packing_fills_sequences():
    lengths = [random.Random(k).randint(1, 100) for k in range(500)]
    bins = packing.drain_bins(packing.best_fit(lengths, 100), lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(bins) <= -(-sum(lengths) // 100) + 1


def test_url_verdicts(spark):
    urls = ["http://a.net/x", "https://B.example.net/en/1?q", "http://casino.org/", "http://free-bets.org/", None,
            "http://essex.org/free"]
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("net/", "block"), ("example.net/en/", "allow"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow")]


def test_fingerprints_of_edited_copies(documents, texts):
    rows = sorted(fingerprints.compare_with_edited(documents).collect())
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        text, following = text or "", following or ""
        half = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1


def test_fingerprints_of_short_texts(spark):
    texts = [sentence(k, k % 25 + 1) for k in range(200)] + ["", None, " \n"]
    rows = fingerprints.compare_with_edited(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in rows.collect():
        n = len(WORD.findall(texts[r.doc_id] or ""))
        assert (r.fingerprint == "") == (n == 0)
        assert r.near_next == (r.doc_id in (200, 201))  # made of unrelated words
        assert r.near_edited > 0 or n < 2


def test_added_tokens_keep_their_id(tmp_path):
    letters = {letter: i for i, letter in enumerate(sorted(tokens._byte_letters()))}
    tokenizer = Tokenizer(models.BPE(vocab=letters | {"ab": 256, "Ġab": 257}, merges=[("a", "b"), ("Ġ", "ab")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens(["<|endoftext|>"])
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    # Made up for the test.
    texts = ["ab ab", "ab <|endoftext|> ab", "<|endoftext|>", None, "ab<|endoftext|><|endoftext|>  ab\n", "<|endoftext| >"]
    ids, starts = tokens.encode_texts(tokens.pa.array(texts), str(tmp_path / "vocabulary.json"))
    got = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got[2] == [258]
