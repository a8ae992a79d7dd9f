"""Document quality from a conditional random field over lines.

Each line is good or bad.  What speaks for good is a weighted sum of features of
the line and of its neighbours, and neighbouring lines tend to agree: a linear
chain with one coupling.  Forward and backward passes give every line's
probability given all lines, and a document's score is their mean, weighted by
length and put on the scale of the labels by a logistic curve.  The model is
fitted to documents with a known label, which each of their lines takes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import chunks, split_words

SAMPLE_DOCUMENTS = 4000
_CLASSES = [b"#*$%&|<>{}[]=~^@_\\", b"!?", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", bytes(range(128, 256))]
_IN_CLASS = np.array([[b in c for b in range(256)] for c in _CLASSES])
FEATURES = 12


def line_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: features and length in bytes of each line with words, and
    where each text's lines begin.  A text without words has one line of length
    1, with all features zero."""
    for part in chunks(texts):
        words = split_words(part)
        counts = np.diff(words.first)
        text = np.repeat(np.arange(len(counts)), counts)
        line = np.cumsum(part.data == 0x0A, dtype=np.int64)[words.starts] + text if len(text) else text
        first = np.flatnonzero(np.diff(line, prepend=-1))
        own = np.zeros((len(first), FEATURES))
        if len(first):
            n = np.diff(first, append=len(line))
            sizes = words.ends - words.starts
            length = np.add.reduceat(sizes, first)
            for k, mask in enumerate(_IN_CLASS):
                own[:, k] = np.add.reduceat(mask[part.data].view(np.uint8), words.starts[first], dtype=np.int64) / length
            again = np.zeros(len(line), np.int64)
            again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
            own[:, 6] = np.add.reduceat(again, first) / n
            own[:, 7] = length / n / 10
            own[:, 8] = np.add.reduceat(sizes == 1, first, dtype=np.int64) / n
            own[:, 9] = np.log1p(n) / 5
            own[:, 10] = np.maximum(own[:, 0] - 0.05, 0) > 0
            own[:, 11] = own[:, 2] > 0.5
        lines = np.bincount(text[first], minlength=len(counts))
        at = np.concatenate([[0], np.cumsum(np.maximum(lines, 1))])
        x, size = np.zeros((at[-1], FEATURES)), np.ones(at[-1])
        full = np.repeat(lines > 0, np.maximum(lines, 1))
        x[full] = own
        if len(first):
            size[full] = length
        yield with_neighbours(x, at), size, at


def with_neighbours(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A constant, each line's features, and those of the lines before and after
    it in its text; at the ends, its own."""
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    before[at[:-1]], after[at[1:] - 1] = x[at[:-1]], x[at[1:] - 1]
    return np.concatenate([np.ones((len(x), 1)), x, before, after], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def marginals(support: np.ndarray, at: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good given its whole text, and each line's
    probability of agreeing with the next one of its text (1 for the last).

    ``support``: log odds of good for each line alone.  Texts are handled side by
    side, line by line: ``forward`` and ``backward`` hold log odds from one side."""
    lines = np.diff(at)
    order = np.argsort(-lines, kind="stable")
    begins, ends = at[:-1][order], at[1:][order] - 1
    alive = np.searchsorted(-lines[order], -np.arange(1, lines.max(initial=0) + 1), "right")
    passed = lambda a: np.logaddexp(a + coupling, 0) - np.logaddexp(a, coupling)
    forward, backward = support.copy(), np.zeros_like(support)
    for t, n in enumerate(alive[1:], 1):
        here = begins[:n] + t
        forward[here] += passed(forward[here - 1])
        here = ends[:n] - t
        backward[here] = passed(backward[here + 1] + support[here + 1])
    agree = np.ones_like(support)
    inner = np.ones(len(support), bool)
    inner[at[1:] - 1] = False
    i = np.flatnonzero(inner)
    a, c = forward[i], support[i + 1] + backward[i + 1]
    same = np.logaddexp(a + c, 0) + coupling
    agree[i] = _sigmoid(same - np.logaddexp(a, c))
    return _sigmoid(forward + backward), agree


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    coupling: float
    scale: tuple[float, float] = (0.0, 1.0)

    def odds(self, x: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted mean of the lines' probabilities, per text."""
        good, _ = marginals(x @ self.weights, at, self.coupling)
        mean = np.clip(np.add.reduceat(good * size, at[:-1]) / np.add.reduceat(size, at[:-1]), 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def score(self, x: np.ndarray, size: np.ndarray, at: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale[0] + self.scale[1] * self.odds(x, size, at))


def fit(x: np.ndarray, size: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 0.002) -> LineModel:
    """Maximum conditional likelihood of the texts' labels on all of their lines,
    each text with the same weight, less a quadratic penalty, by Adam."""
    lines = np.diff(at)
    y, share = np.repeat(labels, lines).astype(float), np.repeat(1 / lines, lines) / max(1, len(lines))
    w, m, v = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        good, agree = marginals(x @ w[:-1], at, w[-1])
        slope = np.append(((y - good) * share) @ x, ((1 - agree) * share).sum()) - penalty * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w = w + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    lines = LineModel(w[:-1], float(w[-1]))
    return LineModel(lines.weights, lines.coupling, logistic(lines.odds(x, size, at), labels))


def logistic(x: np.ndarray, labels: np.ndarray, penalty: float = 0.01, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of the most likely logistic curve, by Newton steps,
    held near slope 1 by a small penalty."""
    basis, start = np.stack([np.ones_like(x), x], 1), np.array([0.0, 1.0])
    w = start.copy()
    for _ in range(steps):
        p = _sigmoid(basis @ w)
        slope = basis.T @ (labels - p) - penalty * (w - start)
        w = w + np.clip(np.linalg.solve((basis * (p * (1 - p))[:, None]).T @ basis + penalty * np.eye(2), slope), -1, 1)
    return float(w[0]), float(w[1])


def fold(id_column: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
          folds: int = 5, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """A model of ``labels`` (ids and 0 or 1), from at most ``sample`` labelled
    documents outside fold 0, drawn by a hash of their ids.  Rows with a null id
    or label are not used; with no rows left, every score is one half."""
    drawn = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna().filter(fold("id", folds) != 0)
             .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(drawn), "id").select("id", "text", "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for x, size, at in line_features(batch.column(1)):
                n = len(at) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n).cast(pa.string()), batch.column(2).slice(row, n).cast(pa.float64()), pa.array(np.diff(at)),
                     pa.array([np.concatenate([size[a:b, None], x[a:b]], 1).astype("<f4").tobytes() for a, b in zip(at[:-1], at[1:])])], ["id", "label", "lines", "x"])
                row += n

    found = rows.mapInArrow(features, "id string, label double, lines long, x binary").toArrow().sort_by("id")
    if not found.num_rows:
        return LineModel(np.zeros(1 + 3 * FEATURES), 0.0)
    x = np.frombuffer(b"".join(found["x"].to_pylist()), "<f4").reshape(-1, 2 + 3 * FEATURES).astype(float)
    return fit(x[:, 1:], x[:, 0], np.concatenate([[0], np.cumsum(found["lines"].to_numpy())]), found["label"].to_numpy())


def scored(documents: DataFrame, model: LineModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``documents`` with the score of each text, from 0 (bad) to 1 (good).  Null
    and empty texts get the score of a line without content."""
    if score_column in documents.columns:
        raise ValueError(f"column {score_column!r} is already there")
    names = documents.columns
    position = names.index(text_column)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(*lines) for lines in line_features(batch.column(position))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], [*names, score_column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(add, f"{schema}, `{score_column}` double")
