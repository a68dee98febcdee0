"""Quality scores learnt from pairs of documents (Bradley-Terry).

The model never learns what is good, only which of two documents is better: the chance that one
beats the other is the logistic function of the difference of their scores, a weighted sum of
features of the text.  A quantile of the scores then separates good from bad.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, small_batches, stored, word_list
from eventlens.llm.labelled import held_out, training_labels, whole_texts

THRESHOLD = 0.3
_BINS = 1024


def text_features(text: bytes) -> np.ndarray:
    """Shares of characters, repetition and lengths; the same for a text and its copy."""
    codes = np.frombuffer(text, np.uint8)
    share = np.bincount(codes, minlength=256) / max(len(codes), 1)
    upper, lower, digits, other = (share[a:b].sum() for a, b in ((65, 91), (97, 123), (48, 58), (128, 256)))
    words, lines = word_list(text), text.split(b"\n")
    return np.r_[np.sqrt(share[32:65]), np.sqrt(share[91:97]), np.sqrt(share[123:127]),
                 upper, np.sqrt(upper), lower, digits, other,
                 np.log1p(len(codes)) / 10, np.log1p(len(lines)) / 5, len(set(lines)) / len(lines),
                 len(set(words)) / max(len(words), 1), min(len(codes) / max(len(words), 1) / 10, 10)]


@dataclass
class PairModel:
    """Weights for standardized features, and the raw score that maps to ``THRESHOLD``."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; documents at the cut have exactly the threshold."""
        at = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut + at, -30, 30)))


def _opponents(counts: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weight of every score bin in the slope and in the curvature, by kind, and the mean loss of all pairs.

    ``counts`` has the bad documents of every bin in row 0 and the good ones in row 1;
    ``ahead[i, j]`` is by how much the score of bin i exceeds that of bin j.
    """
    bad, good = counts / counts.sum(1, keepdims=True)
    upset = 1 / (1 + np.exp(ahead))  # the bad one of bin j beats the good one of bin i
    bend = upset * (1 - upset)
    return (np.stack([good @ upset, upset @ bad]) / counts.sum(1)[:, None],
            np.stack([good @ bend, bend @ bad]) / counts.sum(1)[:, None],
            float(good @ np.logaddexp(0, -ahead) @ bad))


def _at_ranks(total: Callable, score: Callable, ranks: list[int], low: float, high: float) -> np.ndarray:
    """The scores that have the given ranks (from 0) among all, by counting in ever narrower ranges."""
    low, high, before = (np.array([v] * len(ranks), float) for v in (low, high, 0))
    while (high - low).max() > 1e-9:
        edges = np.linspace(low, high, _BINS + 1, axis=1)
        below = total(lambda x, y: np.stack([np.searchsorted(np.sort(score(x)), e) for e in edges]).astype(float))
        at = np.array([np.searchsorted(b, r, side="right") for b, r in zip(below, ranks)]).clip(1, _BINS)
        low, high = edges[np.arange(len(ranks)), at - 1], edges[np.arange(len(ranks)), at]
    return (low + high) / 2


def learn_pairs(total: Callable[[Callable], np.ndarray], width: int, steps: int = 30, penalty: float = 1e-3) -> PairModel:
    """Learn from all pairs of a good and a bad document.

    ``total`` sums a function of features and labels over all documents.  A document's weight
    depends on its opponents' scores only, so counts of these by score stand for all pairs.  Each step is a
    Newton step, halved while the loss does not fall.

    The cut is the quantile of all scores at the share of bad documents, moved to the
    middle of the gap between the scores on either side.  With labels of one kind only, every
    document gets that kind.
    """
    sums = total(lambda x, y: np.concatenate([[(y == 0).sum(), (y == 1).sum()], x.sum(0), (x ** 2).sum(0)]))
    (bad, good), first, second = sums[:2], sums[2:2 + width], sums[2 + width:]
    n = max(bad + good, 1)
    mean = first / n
    scale = np.sqrt(np.maximum(second / n - mean ** 2, 0)) + 1e-3
    model = PairModel(mean, scale, np.zeros(width), 0.0)
    if not good or not bad:
        model.cut = 1.0 if bad else -1.0
        return model

    def counted(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of either kind by score; one between two bins counts in both by nearness."""
        reach = 8 * np.abs(weights).sum() + 1e-6
        trial = PairModel(mean, scale, weights, 0.0)

        def count(x, y):
            place = (trial.raw(x) + reach) / (2 * reach) * (_BINS - 1)
            left = np.clip(place.astype(int), 0, _BINS - 2)
            return np.stack([np.bincount(left[y == k], 1 - (place - left)[y == k], _BINS)
                             + np.bincount(left[y == k] + 1, (place - left)[y == k], _BINS) for k in (0, 1)])
        return np.linspace(-reach, reach, _BINS), total(count)

    def judged(weights: np.ndarray) -> tuple:
        bins, counts = counted(weights)
        slope, bend, loss = _opponents(counts, np.clip(bins[:, None] - bins, -500, 500))
        return bins, slope, bend, loss + penalty / 2 * weights @ weights

    bins, slope, bend, loss = judged(model.weights)
    for _ in range(steps):
        def bends(x, y):
            x, s = np.clip((x - mean) / scale, -8, 8), model.raw(x)
            out = []
            for k in (0, 1):
                rows, h = x[y == k], np.interp(s[y == k], bins, bend[k])
                out += [np.interp(s[y == k], bins, slope[k]) @ rows, h @ rows, [h.sum()], ((rows * h[:, None]).T @ rows).ravel()]
            return np.concatenate(out)

        (up, low, share, square), (down, high, _, other) = (
            np.split(part, [width, 2 * width, 2 * width + 1]) for part in np.split(total(bends), 2))
        gradient = up - down + penalty * model.weights
        cross = np.outer(low, high) / max(share[0], 1e-300)
        curve = (square + other).reshape(width, width) - cross - cross.T + penalty * np.eye(width)
        move = np.linalg.solve(curve, gradient)
        size = 1.0
        while size > 1e-3:
            bins_, slope_, bend_, loss_ = judged(model.weights - size * move)
            if loss_ < loss:
                break
            size /= 4
        else:
            break
        gain, model.weights = loss - loss_, model.weights - size * move
        bins, slope, bend, loss = bins_, slope_, bend_, loss_
        if gain < 1e-3 * loss:
            break
    reach = 8 * np.abs(model.weights).sum() + 1e-6
    model.cut = float(_at_ranks(total, model.raw, [int(bad) - 1, int(bad)], -reach, reach).mean())
    return model


def fit_pairs(features: np.ndarray, y: np.ndarray, **settings) -> PairModel:
    """:func:`learn_pairs` from arrays."""
    return learn_pairs(lambda f: f(features, y), features.shape[1], **settings)


def labelled_features(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Features ``x`` and labels ``y`` of the documents to learn from.

    Texts become features where they are read, so only these are shuffled to meet the labels.
    """
    def features(batches):
        for batch in batches:
            rows = [text_features(t).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))], names=["id", "x"])

    texts = whole_texts(docs, id_col, text_col).filter(F.col("id").isNotNull() & ~held_out(F.col("id")))
    known = training_labels(labels, "quality", id_col=id_col)
    return (texts.mapInArrow(features, f"id {texts.schema['id'].dataType.simpleString()}, x array<double>")
            .join(known, F.col("id") == F.col("__id")).select(F.col("__y").alias("y"), "x"))


def train_quality(docs: DataFrame, labels: DataFrame, **columns) -> PairModel:
    """Fit on all labelled documents that are not held out; only sums over them reach the driver."""
    small_batches(docs.sparkSession)
    width = len(text_features(b""))
    known = stored(labelled_features(docs, labels, **columns))

    def total(f: Callable) -> np.ndarray:
        def add(batches):
            result = f(np.empty((0, width)), np.empty(0, int))
            for batch in batches:
                result = result + f(batch.column("x").flatten().to_numpy().reshape(-1, width), batch.column("y").to_numpy())
            yield pa.RecordBatch.from_pydict({"sums": [result.ravel().astype(float)]})

        parts = known.mapInArrow(add, "sums array<double>").collect()
        empty = f(np.empty((0, width)), np.empty(0, int))
        return sum((np.array(p.sums).reshape(empty.shape) for p in parts), empty)

    return learn_pairs(total, width)


def score_quality(docs: DataFrame, model: PairModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add the quality score of every whole text; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        rows = np.array([text_features(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.score(rows))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.withColumn(score_col, score(text))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    prepare(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
