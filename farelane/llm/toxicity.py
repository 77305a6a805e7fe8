"""Toxicity as an ordered severity grade.

A cumulative-link model has one weight for every (hashed) word and ordered
thresholds between the grades: the chance of a grade above ``k`` is
``sigmoid(weights . counts - threshold[k])``. All thresholds share the
weights, so the rare severe documents help to recognise the mild ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelane.llm.labelled import class_totals, training_sample

#: Hashed word features.
FEATURES = 1 << 18
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_PER_CLASS = 3000
#: Words and beginnings of words that get a weight, a parameter of the model: those that tell most about the label.
SCREENED = 400
#: Bytes that separate words: all of ASCII but letters, digits and the apostrophe. A-Z are lower-cased.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 or c == 39 else 32 for c in range(256)
)


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word features of a whole text and how often each occurs.

    A word counts as itself and as its beginnings of 4 and 5 bytes, so that
    inflected and compound forms of an insult share a feature.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    parts = words + [w[:4] + b"-" for w in words] + [w[:5] + b"-" for w in words]
    hashed = np.fromiter(map(crc32, parts), np.int64, len(parts)) % FEATURES
    return np.unique(hashed, return_counts=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Shared word weights and the ordered thresholds between ``len(thresholds) + 1`` grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """Chance of a grade above 0, above 1 and so on."""
        features, counts = word_counts(text)
        return _sigmoid(self.weights[features] @ np.log1p(counts) - self.thresholds)


def screen(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """The ``SCREENED`` features whose presence tells most about the label, by the chi-squared statistic.

    Without this, a long text sums up thousands of small chance weights.
    """
    seen = [np.bincount(np.concatenate([b[0] for b, t in zip(bags, toxic) if t == k]), minlength=FEATURES) for k in (0, 1)]
    n = [(toxic == k).sum() for k in (0, 1)]
    both = seen[0] + seen[1]
    expected = both * n[1] / (n[0] + n[1])
    score = (seen[1] - expected) ** 2 / np.maximum(expected * (1 - both / (n[0] + n[1])), 1e-9)
    score[both < 5] = 0
    best = np.argsort(-score, kind="stable")[:SCREENED]
    return np.sort(best[score[best] > 0])


def fit(bags: list[tuple[np.ndarray, np.ndarray]], grade: np.ndarray, weight: np.ndarray, steps: int = 1000, sparsity: float = 1e-4) -> OrdinalModel:
    """Fit by maximum likelihood with an L1 penalty, which leaves few words with a weight."""
    levels = int(grade.max())
    doc = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    words, feature = np.unique(np.concatenate([b[0] for b in bags]), return_inverse=True)
    value = np.log1p(np.concatenate([b[1] for b in bags]))
    w, w_seen = np.zeros(len(words)), np.zeros(len(words))
    steps_up, s_seen = np.concatenate(([1.0], np.zeros(levels - 1))), np.zeros(levels)
    weight = weight / weight.sum()
    for step in range(steps):
        # The first threshold is free; the others lie a positive step higher.
        thresholds = np.cumsum(np.concatenate((steps_up[:1], np.exp(steps_up[1:]))))
        reach = _sigmoid(thresholds[None, :] - np.bincount(doc, w[feature] * value, len(bags))[:, None])
        reach = np.hstack((np.zeros((len(bags), 1)), reach, np.ones((len(bags), 1))))
        low, high = reach[np.arange(len(bags)), grade], reach[np.arange(len(bags)), grade + 1]
        pull = weight * (1 - high - low)
        slope = np.zeros((len(bags), levels + 2))
        chance = np.maximum(high - low, 1e-12)
        slope[np.arange(len(bags)), grade + 1] -= weight * high * (1 - high) / chance
        slope[np.arange(len(bags)), grade] += weight * low * (1 - low) / chance
        to_threshold = slope[:, 1:-1].sum(axis=0)
        to_steps = np.cumsum(to_threshold[::-1])[::-1] * np.concatenate(([1.0], np.exp(steps_up[1:])))
        to_w = np.bincount(feature, value * pull[doc], len(words))
        w_seen = 0.98 * w_seen + 0.02 * to_w**2
        s_seen = 0.98 * s_seen + 0.02 * to_steps**2
        rate = 0.05 * (1 - step / steps)
        pace = rate / np.sqrt(w_seen + 1e-10)
        w = w - pace * to_w
        w = np.sign(w) * np.maximum(np.abs(w) - pace * sparsity, 0)
        steps_up = steps_up - rate * to_steps / np.sqrt(s_seen + 1e-10)
    weights = np.zeros(FEATURES)
    weights[words] = w
    return OrdinalModel(weights, np.cumsum(np.concatenate((steps_up[:1], np.exp(steps_up[1:])))))


def grade_by_markers(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (clean), 1 (toxic) and 2 (severe) from labels that only say toxic or not.

    Marker words are those in at least a fiftieth of the toxic documents and
    there twenty times as common as in clean ones. The toxic documents with
    more marker words than the median toxic one are graded severe.
    """
    seen = [np.bincount(np.concatenate([b[0] for b, t in zip(bags, toxic) if t == k]), minlength=FEATURES) / (toxic == k).sum() for k in (0, 1)]
    marker = (seen[1] >= 0.02) & (seen[1] >= 20 * seen[0])
    found = np.array([np.log1p(b[1][marker[b[0]]]).sum() for b in bags])
    return toxic + ((toxic == 1) & (found > np.median(found[toxic == 1])))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> OrdinalModel | None:
    """Model from a bounded sample of rows labelled 0 or 1; None if one of the classes is missing.

    Only word counts of the sampled documents reach the driver.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [word_counts(t.as_py()) for t in batch.column(0)]
            parts = [pa.array([b[k].astype(np.int32).tobytes() for b in bags], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*parts, batch.column(1).cast(pa.int32())], names=["word", "n", "label"])

    totals = class_totals(labels, label, id_col)
    rows = training_sample(docs, labels, label, per_class, id_col, text_col).mapInArrow(encode, "word binary, n binary, label int").collect()
    toxic = np.array([r[2] for r in rows], np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    bags = [(np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.int32)) for r in rows]
    weight = np.array([totals[k] / (toxic == k).sum() for k in (0, 1)])[toxic]
    grades, useful = grade_by_markers(bags, toxic), screen(bags, toxic)
    kept = [np.isin(b[0], useful) for b in bags]
    return fit([(b[0][k], b[1][k]) for b, k in zip(bags, kept)], grades, weight)


def severity(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, expected_severity, grade, toxic`` for every row, from its whole text.

    ``expected_severity`` is the mean grade under the model, ``grade`` the
    highest that is likelier reached than not, ``toxic`` whether it is above 0.
    Null counts as the empty text. Without a model all rows are clean.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(t.as_py()) if model else np.zeros(1) for t in batch.column(1)]
            grades = [int((a >= 0.5).sum()) for a in above]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(a.sum()) for a in above], pa.float64()), pa.array(grades, pa.int32()), pa.array([g > 0 for g in grades], pa.bool_())],
                names=[id_col, "expected_severity", "grade", "toxic"],
            )

    docs = docs.select(id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(scan, f"`{id_col}` {kind}, expected_severity double, grade int, toxic boolean")
