"""Quality rules: counts that expose broken texts, and a likelihood ratio between trusted text and the raw corpus.

Every text is read as a bag of hashed n-grams (words and pairs of neighbouring
words). Two multinomials are counted over the same buckets: one from trusted
documents, one from the whole corpus. A document's score is its mean log ratio
of the two, so long and short texts compare; it is kept when the score reaches a
fixed threshold. Text of a kind that the trusted documents never show scores far
below 0.

Everything here is column expressions: one pass splits and hashes the texts and
stores counts and bucket numbers, two light passes over those count the buckets
and score the documents. Only the bucket weights (``buckets`` numbers) pass
through the driver.

Null and odd input: a null text has no words and fails the base rules. Without
trusted documents every score is 0 and only the base rules decide. Repeated rows
get equal results. Input columns named like an output are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.text import SPACES, computed_once, words
from stockroom.session import discard, materialize

SYMBOLS = r"[#*$%&|<>]+"
#: Up to this many trusted ids (64 MB) go to every executor, so that texts stay where they are.
SENT_IDS = 1 << 23


def _shift(way: str, value: Column, bits: Column) -> Column:
    return F.call_function(way, value, bits)


def base_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ``_hashes`` (of the words, in order).

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words the words that lie in a
    3-word window found more than once in the text. Windows are compared by 64-bit hash, less the bits that
    number the text's words.
    """
    split = computed_once(documents, _words=words(F.col(text)))
    hashed = computed_once(
        split, n_words=F.size("_words").cast("bigint"), _hashes=F.transform("_words", lambda w: F.xxhash64(w)),
        word_chars=F.length(F.concat_ws("", "_words")).cast("bigint")).drop("_words")
    hashes = F.col("_hashes")
    windows = F.slice(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))),
                      F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
    keyed = computed_once(hashed, _windows=windows, _bits=F.length(F.bin("n_words")))

    # Sorted keys hold a window's hash above and its position below, so repeats are neighbours.
    bits, keys = F.col("_bits"), F.col("_keys")
    key = lambda h, i: _shift("shiftleft", _shift("shiftright", h, bits), bits) + i
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = computed_once(keyed, _keys=F.when(repeats, F.sort_array(F.transform("_windows", key))), _width=bits)
    group = lambda k: _shift("shiftright", k, F.col("_width"))
    spot = lambda k: (k - _shift("shiftleft", group(k), F.col("_width"))).cast("int")
    twice = F.filter(keys, lambda k, i: F.coalesce(group(k) == group(F.get(keys, i - 1)), F.lit(False))
                     | F.coalesce(group(k) == group(F.get(keys, i + 1)), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda k: F.sequence(spot(k), spot(k) + 2))))

    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(line, F.lit(SPACES))) > 0)
    counted = computed_once(ordered, _lines=lines)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (counted.withColumns({
        "n_symbols": number(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))),
        "n_dup_lines": number(F.size("_lines") - F.size(F.array_distinct("_lines"))),
        "n_repeat_words": F.when(keys.isNull(), F.lit(0)).otherwise(F.size(covered)).cast("bigint")})
        .drop("_bits", "_width", "_keys", "_windows", "_lines"))


def likelihood_weights(profiles: DataFrame, buckets: int, caution: float = 5.0) -> list[float]:
    """Log ratio of trusted to raw frequency for each n-gram bucket, from columns ``_trusted`` and ``_grams``.

    ``caution`` imagined trusted occurrences at the raw rate pull the weights of rare buckets towards 0.
    """
    grams = profiles.select(F.col("_trusted").cast("int").alias("t"), F.explode("_grams").alias("bucket"))
    counts = {b: (t, n) for b, t, n in grams.groupBy("bucket").agg(F.sum("t"), F.count("*")).collect()}
    target, raw = (sum(c[k] for c in counts.values()) for k in (0, 1))
    if not target:
        return [0.0] * buckets
    return [math.log((t + caution) / (n * target / raw + caution)) for t, n in
            (counts.get(b, (0, 0)) for b in range(buckets))]


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, keep: Sequence[str] | None = None,
                        min_score: float = -0.09, min_words: int = 50, max_repeat_percent: int = 50,
                        buckets: int = 1 << 16) -> DataFrame:
    """Return the ``keep`` columns (default all) with the base counts, base_failed, ``score`` and ``kept``.

    ``trusted`` lists the doc_ids of trusted documents; all of them are counted. The raw counts cover all
    documents. Beyond ``SENT_IDS`` trusted ids texts are shuffled to meet them. The ``keep`` columns are written
    twice, so leave out the text of a large corpus and join the verdicts to it.
    """
    chosen = trusted.select(F.col("doc_id").alias("_trusted_id")).where("_trusted_id is not null").distinct()
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    keep = list(documents.columns if keep is None else keep)
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keep = [c for c in keep if c not in (*made, "base_failed", "score", "kept")]
    marked = documents.select(*dict.fromkeys(["doc_id", "text", *keep])).join(
        chosen, F.col("doc_id") == F.col("_trusted_id"), "left")
    hashes = F.col("_hashes")
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    grams = F.concat(F.transform(hashes, bucket),
                     F.transform(hashes, lambda h, i: bucket(F.xxhash64(h, F.get(hashes, i + 1)))))
    profiles = materialize(base_counts(marked).select(
        *keep, *made, F.col("_trusted_id").isNotNull().alias("_trusted"), grams.alias("_grams")), "profiles")

    weights = likelihood_weights(profiles, buckets)
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")  # folded to a constant
    total = F.aggregate("_grams", F.lit(0.0), lambda acc, g: acc + F.get(table, g))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = materialize(
        profiles.withColumn("score", F.coalesce(F.try_divide(total, F.size("_grams")), F.lit(0.0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)).drop("_grams", "_trusted"), "judged")
    discard(profiles)
    return judged
