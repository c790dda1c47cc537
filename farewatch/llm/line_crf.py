"""A linear-chain conditional random field with two labels: 1 for a good line, 0 for a bad one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.line_features import WIDTH, line_features

CHAIN = 16
EPOCHS = 100


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass(frozen=True)
class LineCrf:
    weights: np.ndarray  # features and bias, for the log-odds of label 1
    moves: np.ndarray  # 2 x 2, from a line's label to the next one's

    def odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each line, by the forward-backward algorithm."""
        if len(features) == 0:
            return np.zeros(0)
        odds = self.odds(features)
        ((a, b), (c, d)) = np.exp(self.moves - self.moves.max()).tolist()
        ahead, back, value = [0.0] * len(odds), [0.0] * len(odds), 0.0
        scores = np.clip(odds, -30, 30).tolist()
        for t in range(1, len(scores)):
            x = np.exp(min(max(value + scores[t - 1], -60.0), 60.0))
            value = ahead[t] = float(np.log((b + d * x) / (a + c * x)))
        value = 0.0
        for t in range(len(scores) - 2, -1, -1):
            x = np.exp(min(max(value + scores[t + 1], -60.0), 60.0))
            value = back[t] = float(np.log((c + d * x) / (a + b * x)))
        return 1 / (1 + np.exp(-np.clip(odds + ahead + back, -60, 60)))

    def best_labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely sequence of labels, by the Viterbi algorithm; label 1 wins ties."""
        scores = self.odds(features).tolist()
        ((a, b), (c, d)) = self.moves.tolist()
        bad, good, came = 0.0, 0.0, []
        for t, score in enumerate(scores):
            if t:
                from_bad, from_good = good + c <= bad + a and good + c != bad + a, good + d >= bad + b
                came.append((0 if from_bad else 1, 1 if from_good else 0))
                bad, good = max(bad + a, good + c), max(bad + b, good + d)
            good += score
        labels = np.zeros(len(scores), np.int8)
        if scores:
            labels[-1] = good >= bad
            for t in range(len(scores) - 1, 0, -1):
                labels[t - 1] = came[t - 1][labels[t]]
        return labels


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineCrf:
    """Maximise the likelihood of chains (chain x line x feature, zero-padded) of which every line has its chain's label."""
    n, steps, width = features.shape
    inside = np.arange(steps) < lengths[:, None]
    weights, moves = np.zeros(width + 1), np.zeros((2, 2))
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6)) / max(inside.sum(), 1)
    states = [np.zeros_like(x) for x in (weights, weights, moves, moves)]
    same = labels.astype(int)
    for epoch in range(1, EPOCHS + 1):
        odds = features @ weights[:-1] + weights[-1]
        node = np.stack((np.zeros_like(odds), odds), axis=2)
        forward, backward = np.zeros_like(node), np.zeros_like(node)
        forward[:, 0] = node[:, 0]
        for t in range(1, steps):
            forward[:, t] = node[:, t] + _log_sum(forward[:, t - 1, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            after = _log_sum(moves + (node[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(inside[:, t + 1, None], after, 0)
        total = _log_sum(forward[:, 0] + backward[:, 0], 1)
        good = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])
        error = (labels[:, None] - good) * inside * share[:, None]
        pairs = np.exp(
            forward[:, :-1, :, None] + moves + (node + backward)[:, 1:, None] - total[:, None, None, None]
        ) * (inside[:, 1:] * share[:, None])[..., None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (same, same), (inside[:, 1:] * share[:, None]).sum(1))
        slopes = (
            np.append(np.einsum("nt,ntf->f", error, features), error.sum()) - 1e-4 * weights,
            seen - pairs.sum((0, 1)) - 1e-2 * moves,
        )
        for x, slope, mean, square in zip((weights, moves), slopes, states[::2], states[1::2]):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x += 0.1 * (mean / (1 - 0.9**epoch)) / (np.sqrt(square / (1 - 0.99**epoch)) + 1e-8)
    return LineCrf(weights, moves)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 2000, max_chains: int = 6000) -> LineCrf:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1) which lines are good.

    Every line counts as good or bad as its document. At most ``max_docs``
    labelled documents and ``max_chains`` runs of up to 16 lines of them, chosen by
    hashes, reach the driver, as features. No document gives another run before each
    has given as many, so a long one does not crowd out the others. Rows without id,
    text or label are left out; without any rows the model gives each line even odds.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("long").alias("quality"))
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            rows = []
            for text, quality, seed in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
                features = line_features(text.as_py())[0]
                places = ((xxh64_intdigest(str(at), seed % (1 << 64)) >> 1, at) for at in range(0, len(features), CHAIN))
                for turn, (place, at) in enumerate(nsmallest(max_chains, places)):
                    rows.append((features[at : at + CHAIN].tobytes(), quality, turn, place))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ([],) * 4, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["lines", "quality", "turn", "place"])

    found = (
        texts.select("text", "quality", F.xxhash64("doc_id"))
        .mapInArrow(chains, "lines binary, quality long, turn long, place long")
        .orderBy("turn", "place", "lines", "quality").limit(max_chains).select("lines", "quality").collect()
    )
    if not found:
        return LineCrf(np.zeros(3 * WIDTH + 1), np.zeros((2, 2)))
    read = [np.frombuffer(r.lines, np.float32).reshape(-1, 3 * WIDTH) for r in found]
    lengths = np.array([len(x) for x in read])
    features = np.zeros((len(read), lengths.max(), 3 * WIDTH), np.float32)
    for row, own in zip(features, read):
        row[: len(own)] = own
    return fit(features, lengths, np.array([r.quality for r in found]))
