"""Toxicity severity by ordinal regression with a cumulative link.

A text's features are its distinct words and the first letters of longer words,
so inflected and compound forms share a weight. One weight vector gives a text's
score; ordered thresholds turn it into the chances that its severity exceeds
each grade. The expected severity is the sum of those chances.

The model is fitted on a bounded, fixed pseudo-random sample of graded texts.
Only terms that clearly go with high or low grades get a weight, which keeps the
rare words of long texts from adding up to noise.

Null and odd input: a null or empty text has no features and gets the severity
of an unremarkable text. Ungraded rows do not train the model; without graded
texts of two grades every severity is 0. Repeated rows get equal severities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import share_code

WORD = re.compile(r"\w+")
STEM = 4


def text_terms(text: str | None) -> set[str]:
    """Distinct lower-cased words, and the stem of each longer word marked with ``*``."""
    found = set(WORD.findall((text or "").lower()))
    return found | {w[:STEM] + "*" for w in found if len(w) > STEM}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Term weights shared by all thresholds; ``thresholds[k]`` parts grade k from grade k + 1."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def expected(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(scores[:, None] - self.thresholds[None, :]).sum(1)

    def score(self, text: str | None) -> float:
        return sum(self.weights[t] for t in text_terms(text) & self.weights.keys())


def telling_terms(terms: Sequence[set[str]], marked: np.ndarray, min_texts: int = 3, min_z: float = 4.0) -> list[str]:
    """Terms whose share of marked texts differs clearly from the overall share."""
    everywhere = Counter(t for own in terms for t in own)
    inside = Counter(t for own, is_marked in zip(terms, marked, strict=True) if is_marked for t in own)
    share = marked.mean()
    chosen = []
    for term, n in everywhere.items():
        spread = (n * share * (1 - share)) ** 0.5
        if n >= min_texts and abs(inside[term] - n * share) >= min_z * spread:
            chosen.append(term)
    return sorted(chosen)


def fit_severity(texts: Sequence[str | None], grades: Sequence[int], steps: int = 300, rate: float = 0.1,
                 shrink: float = 1e-3) -> SeverityModel:
    """Fit the weights and thresholds by gradient steps on the likelihood of the graded texts."""
    grade = np.array(grades, int)
    top = int(grade.max(initial=0))
    if not len(grade) or grade.min() == top:
        return SeverityModel({}, np.full(max(top, 1), 40.0))
    terms = [text_terms(t) for t in texts]
    place = {t: i for i, t in enumerate(telling_terms(terms, grade > 0))}
    pairs = [(row, place[t]) for row, own in enumerate(terms) for t in own & place.keys()]
    row, column = np.array(pairs, int).reshape(-1, 2).T
    weights = np.zeros(len(place))
    # Thresholds rise by construction: the first is free, the gaps are exponentials.
    free = np.zeros(top)
    moments = [np.zeros(len(place) + top), np.zeros(len(place) + top)]
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        cuts = np.concatenate([[-np.inf], free[0] + np.append(0, np.cumsum(gaps)), [np.inf]])
        score = np.bincount(row, weights[column], len(grade))
        upper, lower = _sigmoid(cuts[grade + 1] - score), _sigmoid(cuts[grade] - score)
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (d_upper - d_lower) / len(grade)  # of the loss by the score
        by_cut = (np.bincount(grade, d_lower, top + 1)[1:] - np.bincount(grade, d_upper, top + 1)[:-1]) / len(grade)
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, slope[row], len(place)) + shrink * weights,
                                   later[:1], later[1:] * gaps])
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        move = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
        weights -= move[:len(place)]
        free -= move[len(place):]
    return SeverityModel({t: float(weights[i]) for t, i in place.items()},
                         free[0] + np.append(0, np.cumsum(np.exp(free[1:]))))


def grades_from_flags(texts: Sequence[str | None], toxic: Sequence[int], grades: int = 3) -> list[int]:
    """Grade flagged texts 1 to ``grades`` by how many of their terms go with the flag; others are 0."""
    marked = np.array(toxic, bool)
    terms = [text_terms(t) for t in texts]
    if not marked.any() or marked.all():
        return [int(m) for m in marked]
    inside = Counter(t for own, m in zip(terms, marked, strict=True) if m for t in own)
    outside = Counter(t for own, m in zip(terms, marked, strict=True) if not m for t in own)
    typical = {t for t in telling_terms(terms, marked) if inside[t] > 10 * outside[t]}
    density = np.array([len(own & typical) / max(1, len(own)) for own in terms])
    bounds = np.quantile(density[marked], [k / grades for k in range(1, grades)])
    return [int(1 + np.searchsorted(bounds, d, "right")) if m else 0 for m, d in zip(marked, density, strict=True)]


def fit_from_labels(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents, half of them toxic if there are enough."""
    flags = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [flags.where(F.col("toxic") == v).orderBy(*order).limit(sample // 2) for v in (1, 0)]
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .orderBy("doc_id", "toxic").select("text", "toxic").toArrow())
    texts, toxic = (rows.column(c).to_pylist() for c in ("text", "toxic"))
    return fit_severity(texts, grades_from_flags(texts, toxic))


def score_severity(documents: DataFrame, model: SeverityModel, toxic_from: float = 0.5) -> DataFrame:
    """Return doc_id, expected ``severity`` and the verdict ``toxic`` for every document."""
    share_code(documents.sparkSession)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.expected(scores))],
                                             ["doc_id", "severity"])

    return (documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id long, severity double")
            .withColumn("toxic", F.col("severity") >= toxic_from))
