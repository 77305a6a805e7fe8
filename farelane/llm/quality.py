"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label. Every
passage is encoded on its own, a gated attention layer learns from the
document labels how much each passage counts, and the weighted passage
representation is scored. A page of prose with one block of debris is thus
judged by the block that gives it away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.labelled import class_totals, training_sample

#: Words of a passage.
PASSAGE_WORDS = 100
#: Labelled documents of each class that the model is fitted on at most, and passages that these have together.
SAMPLE_PER_CLASS = 2000
SAMPLE_PASSAGES = 100_000

# Classes of bytes: other, space, line break, lower case, upper case, digit, sentence mark, symbol, non-ASCII letter.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[[32, 9]] = 1
_CLASSES[[10, 13]] = 2
_CLASSES[97:123] = 3
_CLASSES[65:91] = 4
_CLASSES[48:58] = 5
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 6
_CLASSES[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 7
_CLASSES[128:] = 8
_KINDS = 9
FEATURES = _KINDS * _KINDS + 4


def passages(text: str | None) -> np.ndarray:
    """Features of every passage of a whole text, one row each; an empty text is one empty passage.

    They are the shares of neighbouring byte classes, the share of distinct
    words and of words that repeat the one before, the mean word length and
    the passage's length.
    """
    words = (text or "").encode("utf-8", "surrogatepass").replace(b"\n", b" \n").split(b" ")
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    for row, at in zip(out, range(0, len(words), PASSAGE_WORDS)):
        part = words[at : at + PASSAGE_WORDS]
        kinds = _CLASSES[np.frombuffer(b" ".join(part), np.uint8)]
        if len(kinds) > 1:
            row[: _KINDS * _KINDS] = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS) / (len(kinds) - 1)
        same = sum(a == b for a, b in zip(part, part[1:]))
        row[-4:] = len(set(part)) / len(part), same / len(part), min(len(kinds) / len(part), 50) / 10, len(part) / PASSAGE_WORDS
    return out


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, rows: np.ndarray, starts: np.ndarray, doc: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        energy = (view * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
        share = energy / np.add.reduceat(energy, starts)[doc]
        pooled = np.add.reduceat(code * share[:, None], starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out0"], -30, 30)))
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Score between 0 and 1 of each document, given the features of its passages."""
        sizes = np.array([len(b) for b in bags])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        return self._forward(np.concatenate(bags), starts, np.repeat(np.arange(len(bags)), sizes))["score"]

    def gradient(self, rows: np.ndarray, starts: np.ndarray, doc: np.ndarray, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss with respect to every weight."""
        w, f = self.weights, self._forward(rows, starts, doc)
        error = (f["score"] - target) * weight / weight.sum()
        to_pooled = error[:, None] * w["out"][None, :]
        to_share = (f["code"] * to_pooled[doc]).sum(axis=1)
        to_energy = f["share"] * (to_share - np.add.reduceat(f["share"] * to_share, starts)[doc])
        gated = to_energy[:, None] * w["attend"][None, :]
        to_view = gated * f["gate"] * (1 - f["view"] ** 2)
        to_gate = gated * f["view"] * f["gate"] * (1 - f["gate"])
        to_code = f["share"][:, None] * to_pooled[doc] + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ to_code,
            "encode0": to_code.sum(axis=0),
            "view": f["code"].T @ to_view,
            "gate": f["code"].T @ to_gate,
            "attend": (f["view"] * f["gate"]).T @ to_energy,
            "out": f["pooled"].T @ error,
            "out0": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], target: np.ndarray, weight: np.ndarray, width: int = 24, steps: int = 1500, seed: int = 1) -> AttentionModel:
    """Fit by Adam on mini-batches of documents; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": draw(FEATURES, width), "encode0": np.zeros(width), "view": draw(width, 12), "gate": draw(width, 12),
        "attend": draw(12), "out": draw(width), "out0": np.zeros(1),
    }
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 1e-3, weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(bags), 128)
        sizes = np.array([len(bags[i]) for i in pick])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        doc = np.repeat(np.arange(len(pick)), sizes)
        grads = model.gradient(np.concatenate([bags[i] for i in pick]), starts, doc, target[pick], weight[pick])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in grads.items():
            g = g + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> AttentionModel | None:
    """Model of ``label`` from a bounded sample; None if the labels hold fewer than two classes.

    Executors turn the sampled texts into passage features, and only those
    reach the driver. Of every document that is learned from, all passages
    are: where a class has more than ``SAMPLE_PASSAGES``, it has fewer
    documents. Both classes weigh as much as their share of the labels.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, value in zip(batch.column(0), batch.column(1).cast(pa.int32())):
                bag = passages(text.as_py()).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"bag": [bag.tobytes()], "size": [len(bag)], "label": pa.array([value.as_py()], pa.int32())})

    totals = class_totals(labels, label, id_col)
    bags = training_sample(docs, labels, label, per_class, id_col, text_col).mapInArrow(encode, "bag binary, size long, label int")
    # At most 2 * per_class rows.
    so_far = F.sum("size").over(Window.partitionBy("label").orderBy(F.xxhash64("bag")).rowsBetween(Window.unboundedPreceding, 0))
    sample = bags.where(F.col("size") <= SAMPLE_PASSAGES).withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_PASSAGES).select("bag", "label").collect()
    target = np.array([r[1] for r in sample], float)
    if len(set(target)) < 2:
        return None
    counts = np.bincount(target.astype(int), minlength=2)
    weight = np.array([totals[0] / counts[0], totals[1] / counts[1]])[target.astype(int)]
    return fit([np.frombuffer(r[0], np.float32).reshape(-1, FEATURES).astype(float) for r in sample], target, weight)


def quality_scores(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: near 1 where the model expects label 1.

    The whole text is read. Null counts as the empty text, which is scored
    like any other. Without a model every row scores 0.5.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.score([passages(t.as_py())])[0]) if model else 0.5 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    docs = docs.select(id_col, text_col)
    return docs.mapInArrow(scan, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: AttentionModel | None, least: float, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` scored ``least`` or more, with all their columns; all rows without a model.

    Rows are dropped where they are read, so no text is shuffled.
    """
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score([passages(t.as_py())])[0] >= least for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema) if model else docs
