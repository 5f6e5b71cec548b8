"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features, those of its neighbours
and the labels next to it. A document's quality is the average of its lines'
probabilities of being good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridecast.llm.columns import text_slices, uniform_hash

# Byte classes: space, letter (all bytes beyond ASCII count as such), capital, digit, stop, other sign.
CLASSES = 6


def _byte_classes() -> np.ndarray:
    table = np.full(256, 5, np.uint8)
    table[128:] = 1
    for code in range(128):
        sign = chr(code)
        if sign.isspace():
            table[code] = 0
        elif sign.isalpha():
            table[code] = 2 if sign.isupper() else 1
        elif sign.isdigit():
            table[code] = 3
        elif sign in ".,;:'?-":
            table[code] = 4
    return table


BYTE_CLASS = _byte_classes()
ODD = np.uint64(0x9E3779B97F4A7C15)
# The description of a text's bytes takes some fifty times their size, so few are described at once.
CHARS_AT_ONCE = 200_000


@dataclass
class Lines:
    """Lines of several texts: one feature row each, their lengths, and the first line of each text."""
    features: np.ndarray
    length: np.ndarray
    first: np.ndarray  # one more entry than texts


def line_table(texts: list[str]) -> Lines:
    """Split texts at line feeds and describe every line; an empty text is one empty line."""
    coded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in coded]))
    kind = BYTE_CLASS[data]
    counts = np.stack([np.add.reduceat(kind == c, starts, dtype=np.int64) for c in range(CLASSES)], axis=1)
    counts[:, 0] -= 1
    length = ends - starts

    begins = np.flatnonzero((kind != 0) & np.concatenate([[True], kind[:-1] == 0]))
    words = np.zeros(len(starts))
    repeats = np.zeros(len(starts))
    if len(begins):
        # Words are compared by length and by a sum of their bytes, weighted by position.
        size = np.add.reduceat(kind != 0, begins, dtype=np.int64)
        here = np.arange(len(data))
        marks = np.zeros(len(data), np.int64)
        marks[begins] = begins
        place = here - np.maximum.accumulate(marks)
        mixed = np.where(kind != 0, (data.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * ODD + ODD), 0)
        value = np.add.reduceat(mixed, begins)
        line = np.searchsorted(starts, begins, "right") - 1
        again = np.concatenate([[False], (value[1:] == value[:-1]) & (size[1:] == size[:-1]) & (line[1:] == line[:-1])])
        words = np.bincount(line, minlength=len(starts)).astype(float)
        repeats = np.bincount(line[again], minlength=len(starts)).astype(float)
    total = np.maximum(length, 1)
    own = np.column_stack([counts / total[:, None], counts[:, 2] / np.maximum(counts[:, 1] + counts[:, 2], 1),
                           repeats / np.maximum(words, 1), np.log1p(length / np.maximum(words, 1)), np.log1p(length),
                           length == 0])
    outside = np.zeros((1, own.shape[1]))
    before, after = np.vstack([outside, own[:-1]]), np.vstack([own[1:], outside])
    head, tail = np.zeros(len(own), bool), np.zeros(len(own), bool)
    head[first[:-1]], tail[first[1:] - 1] = True, True
    before[head], after[tail] = 0, 0
    return Lines(np.column_stack([own, before, after, head, tail, np.ones(len(own))]), length, first)


def line_table_in_parts(texts: list[str]) -> Lines:
    """The same as :func:`line_table`, described part by part so that less memory is taken at once."""
    parts = [line_table(part) for part in text_slices(texts, CHARS_AT_ONCE)]
    begins = np.cumsum([0] + [len(part.length) for part in parts])
    return Lines(np.concatenate([part.features for part in parts]), np.concatenate([part.length for part in parts]),
                 np.concatenate([*[part.first[:-1] + begin for part, begin in zip(parts, begins)], begins[-1:]]))


@dataclass
class LineModel:
    """Weights of line features for ``good``, and scores of label pairs on neighbouring lines."""
    weights: np.ndarray
    pairs: np.ndarray  # 2 x 2: label before, label after

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Probability of ``good`` per line, and the expected label pairs over all texts.

        Forward and backward messages of all texts advance together, line by line.
        """
        score = np.clip(lines.features @ self.weights, -30, 30)
        good = 1 / (1 + np.exp(-score))
        local = np.column_stack([1 - good, good]) + 1e-300
        step = np.exp(self.pairs - self.pairs.max())
        sizes = np.diff(lines.first)
        order = np.argsort(-sizes, kind="stable")
        begin, sizes = lines.first[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
        forward, backward = local / local.sum(axis=1, keepdims=True), np.ones_like(local)
        for t in range(1, len(active)):
            at = begin[:active[t]] + t
            message = (forward[at - 1] @ step) * local[at]
            forward[at] = message / message.sum(axis=1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = begin[:active[t]] + t
            message = (backward[at] * local[at]) @ step.T
            backward[at - 1] = message / message.sum(axis=1, keepdims=True)
        both = forward * backward
        inner = np.ones(len(local), bool)
        inner[lines.first[:-1]] = False
        later = np.flatnonzero(inner)
        joint = forward[later - 1][:, :, None] * step * (local[later] * backward[later])[:, None, :]
        return both[:, 1] / both.sum(axis=1), (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)

    def quality(self, texts: list[str]) -> np.ndarray:
        """Quality of each text between 0 and 1."""
        if not texts:
            return np.zeros(0)
        lines = line_table(texts)
        good, _ = self.marginals(lines)
        weight = lines.length + 1.0
        return np.clip(np.add.reduceat(good * weight, lines.first[:-1])
                       / np.add.reduceat(weight, lines.first[:-1]), 0, 1)


def fit_line_model(texts: list[str], good: np.ndarray, steps: int = 200, rate: float = 0.1,
                   penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of labels that every line has from its document."""
    lines = line_table_in_parts(texts)
    centre, spread = lines.features.mean(axis=0), lines.features.std(axis=0)
    spread[spread < 1e-9], centre[-1] = 1, 0
    scaled = Lines((lines.features - centre) / spread, lines.length, lines.first)
    sizes = np.diff(lines.first)
    label = np.repeat(good.astype(float), sizes)
    observed = np.diag([(sizes - 1)[good == 0].sum(), (sizes - 1)[good == 1].sum()]).astype(float)
    n = scaled.features.shape[1]
    theta, mean, square = np.zeros(n + 4), np.zeros(n + 4), np.zeros(n + 4)
    for k in range(1, steps + 1):
        likely, expected = LineModel(theta[:n], theta[n:].reshape(2, 2)).marginals(scaled)
        gradient = np.concatenate([scaled.features.T @ (likely - label), (expected - observed).ravel()]) / len(label)
        gradient += penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta = theta - rate * mean / (1 - 0.9 ** k) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    weights = theta[:n] / spread
    weights[-1] -= weights @ centre
    return LineModel(weights, theta[n:].reshape(2, 2))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", texts_per_label: int = 1500) -> LineModel:
    """Learn from documents with a label of 0 or 1; others teach nothing.

    About ``texts_per_label`` documents of each label, chosen by a hash of their ids,
    are used. Without any, every document scores one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_good"))
    sizes = {row["_good"]: row["count"] for row in known.groupBy("_good").count().collect()}
    chance = F.when(F.col("_good") == 1, texts_per_label / sizes.get(1, 1)).otherwise(texts_per_label / sizes.get(0, 1))
    chosen = (known.where(uniform_hash(F.col("_id"), "quality sample") < chance)
              .orderBy(uniform_hash(F.col("_id"), "order"), "_id", "_good").limit(3 * texts_per_label))
    rows = (docs.select(F.col(id_col).alias("_doc"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
            .join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "_text", "_good")
            .orderBy("_id", "_text").collect())
    if not rows:
        return LineModel(np.zeros(line_table([""]).features.shape[1]), np.zeros((2, 2)))
    return fit_line_model([row["_text"] for row in rows], np.array([row["_good"] for row in rows]))


def quality_score(model: LineModel, text: Column) -> Column:
    """Quality of each whole text between 0 and 1; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.quality(part) for part in text_slices([text.as_py() or "" for text in texts], CHARS_AT_ONCE)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())
    return score(text)
