"""Severity of toxic language: ordinal regression on the words of a text.

Grades 0, 1, 2, ... are modelled with cumulative links: one weight per feature, shared by all
grades, and an increasing threshold between each grade and the next. Features are words and
word beginnings. The chance that a text
is graded above k is logistic(sum of its features' weights - threshold k), so the expected grade
is the sum of these chances. The model is fitted on a bounded sample of labelled documents;
every document is then scored where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents to fit on, at most; the model stops gaining from more.
SAMPLE_DOCUMENTS = 7_000
#: A feature needs so many documents of the sample to get a weight.
MIN_DOCUMENTS = 5
#: Lengths of the word beginnings that are features besides whole words.
STEM_LETTERS = (5, 6, 7)
CACHE_WORDS = 300_000
#: Chance from which on a text counts as graded above a threshold.
MIN_CHANCE = 0.3

_words = re.compile(r"[^\W\d_]+").findall


def features(word: str) -> list[int]:
    """Stable 63-bit numbers for a word and for its first letters, which inflected forms share."""
    stems = (word[:n] + "-" for n in STEM_LETTERS if n < len(word))
    return [xxhash.xxh3_64_intdigest(text) >> 1 for text in (word, *stems)]


@dataclass
class SeverityModel:
    """Weights by feature, and the increasing thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Chance of each text (row) to be graded above each threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[:, None], -40, 40)))


def fit(keys: np.ndarray, sizes: np.ndarray, grades: np.ndarray, rounds: int = 400, rate: float = 0.2, penalty: float = 3e-4) -> SeverityModel:
    """Fit by gradient steps. ``keys`` has the distinct features of all texts, one text after
    the other, ``sizes`` how many belong to each text.

    Each feature has to earn its weight: one whose pull on the fit stays below ``penalty`` gets 0,
    so the many that are rare in the sample don't add noise.

    With a single grade in the sample every text gets that grade: there are no thresholds
    for the grades that never occur above it.
    """
    grades = np.asarray(grades, np.int64)
    top = int(grades.max(initial=0))
    n_texts = len(grades)
    rows = np.repeat(np.arange(n_texts), sizes)
    known, count = np.unique(keys, return_counts=True)
    known = known[count >= MIN_DOCUMENTS]
    at = np.searchsorted(known, keys)
    valid = at < len(known)
    valid[valid] = known[at[valid]] == keys[valid]
    at, rows = at[valid], rows[valid]
    # thresholds = first + sums of positive steps, so they stay in order
    higher = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(top)])
    start = np.log((1 - higher) / higher)
    params = np.concatenate([np.zeros(len(known)), start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    mean, square, n = np.zeros_like(params), np.zeros_like(params), len(known)
    for t in range(1, (rounds if top else 0) + 1):
        weights, steps = params[:n], np.exp(params[n + 1 :])
        thresholds = params[n] + np.concatenate([[0.0], np.cumsum(steps)])
        score = np.bincount(rows, weights[at], n_texts)
        above = SeverityModel({}, thresholds).above(score)
        full = np.hstack([np.ones((n_texts, 1)), above, np.zeros((n_texts, 1))])
        slope = full * (1 - full)
        own = np.arange(n_texts)
        chance = np.maximum(full[own, grades] - full[own, grades + 1], 1e-9)
        pull = (slope[own, grades] - slope[own, grades + 1]) / chance / n_texts  # of the score
        at_threshold = np.zeros(top)
        for k in range(top):
            at_threshold[k] = -(slope[:, k + 1] / chance * ((grades == k + 1) * 1.0 - (grades == k))).sum() / n_texts
        gradient = np.concatenate([
            np.bincount(at, pull[rows], n),
            [at_threshold.sum()],
            np.cumsum(at_threshold[::-1])[::-1][1:] * steps,
        ])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        size = rate / (np.sqrt(square / (1 - 0.999**t)) + 1e-4)
        params = params + size * mean / (1 - 0.9**t)
        params[:n] = np.sign(params[:n]) * np.maximum(np.abs(params[:n]) - size[:n] * penalty, 0)
    thresholds = params[n : n + 1] + np.concatenate([[0.0], np.cumsum(np.exp(params[n + 1 :]))]) if top else np.empty(0)
    return SeverityModel({k: w for k, w in zip(known.tolist(), params[:n].tolist(), strict=True) if w}, thresholds)


def fit_on(documents: DataFrame, grades: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SeverityModel:
    """Fit on at most ``sample`` of the documents that ``grades`` (doc_id, grade) covers.

    A document with several grades counts with the highest; null ids and grades are ignored.
    """
    graded = grades.filter("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.max("grade").alias("grade"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in set(_words((text or "").lower())) for f in features(w)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["grade", "features"])

    rows = texts.mapInArrow(keys, "grade long, features array<long>").toArrow().combine_chunks()
    sizes = pc.list_value_length(rows["features"]).to_numpy()
    return fit(pc.list_flatten(rows["features"]).to_numpy(), sizes, rows["grade"].to_numpy())


class _Weighted(dict):
    """The features of a word that have a weight, worked out as words turn up."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = found = tuple(f for f in features(word) if f in self.weights)
        return found

    def score(self, text: str) -> float:
        """Sum of the weights of the distinct features in the text."""
        words = set(_words(text.lower()))
        return sum(map(self.weights.__getitem__, set(chain.from_iterable(map(self.__getitem__, words)))))


def severity(documents: DataFrame, model: SeverityModel, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Expected grade of every document, one row per input row.

    Returns doc_id, expected_severity, grade (the number of thresholds passed with a chance of
    ``min_chance`` or more) and toxic (grade above 0). A null text has no words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weighted = _Weighted(model.weights)
        for batch in batches:
            above = model.above(np.array([weighted.score(text or "") for text in batch.column(1).to_pylist()], float))
            grade = (above >= min_chance).sum(axis=1)
            columns = [batch.column(0), pa.array(above.sum(axis=1), pa.float64()), pa.array(grade, pa.int32()), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "expected_severity", "grade", "toxic"])

    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, expected_severity double, grade int, toxic boolean"
    return rows.mapInArrow(score, schema)
