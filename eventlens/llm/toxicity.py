"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model has a short vector per term; the inner product of two terms'
vectors is the weight of their meeting in one text.  So an insult counts for more beside the
mention of a group, though each may be harmless alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, word_list
from eventlens.llm.labelled import held_out, training_texts

THRESHOLD = 0.5
MAX_TRAINING_DOCS = 20_000
TERM_BITS = 18
_EDGES = b".,;:!?\"'()[]{}<>|*#$%&-_=+~/\\"


def terms(text: bytes) -> np.ndarray:
    """Distinct hashed terms of a text: its words without case and outer punctuation."""
    words = {w.strip(_EDGES) for w in word_list(text.lower())}
    words.discard(b"")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)


@dataclass
class FactorModel:
    """Bias, term weights and term vectors (one row each)."""
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        """Logit of each row of terms."""
        sizes = np.array([len(r) for r in rows])
        out = np.full(len(rows), self.bias)
        if sizes.sum():
            ids, full = np.concatenate(rows), np.flatnonzero(sizes)
            starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
            v = self.vectors[ids]
            total = np.add.reduceat(v, starts)
            out[full] += (np.add.reduceat(self.weights[ids], starts)
                          + 0.5 * (total ** 2 - np.add.reduceat(v ** 2, starts)).sum(1))
        return out

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -30, 30)))


def telling_terms(rows: list[np.ndarray], y: np.ndarray, least_docs: int, evidence: float) -> np.ndarray:
    """True for terms whose share of toxic documents differs from the overall one beyond chance.

    ``evidence`` is the least log-likelihood ratio (G).  The thousands of other terms would
    let a small sample be learnt by heart.
    """
    size = 1 << TERM_BITS
    n = np.bincount(np.concatenate(rows), minlength=size).astype(float)
    toxic = np.bincount(np.concatenate([r for r, label in zip(rows, y) if label]), minlength=size)
    ratio = np.zeros(size)
    for count, share in ((toxic, y.mean()), (n - toxic, 1 - y.mean())):
        some = count > 0
        ratio[some] += 2 * count[some] * np.log(count[some] / (n[some] * share))
    return (n >= least_docs) & (ratio >= evidence)


def _likelihood_gain(hits: np.ndarray, n: np.ndarray, other_hits: np.ndarray, other_n: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio (G) of two shares against one common share; 0 where a side is empty."""
    def entropy(k, total):
        k, total = np.maximum(k, 0), np.maximum(total, 1)
        rest = total - k
        return k * np.log(np.maximum(k, 1) / total) + rest * np.log(np.maximum(rest, 1) / total)
    gain = 2 * (entropy(hits, n) + entropy(other_hits, other_n) - entropy(hits + other_hits, n + other_n))
    return np.where((n > 0) & (other_n > 0), gain, 0)


def meeting_terms(rows: list[np.ndarray], y: np.ndarray, evidence: float, most: int) -> np.ndarray:
    """True for terms that tell something beside another one that neither of them tells alone.

    Documents with both terms are compared with those that lack one of them, either way round.  The
    ``most`` frequent terms are tried, all pairs of them.
    """
    size = 1 << TERM_BITS
    counts = np.bincount(np.concatenate(rows), minlength=size)
    tried = np.argsort(-counts, kind="stable")[:most]
    tried = tried[counts[tried] > 0]
    if not len(tried):
        return np.zeros(size, bool)
    column = np.full(size, -1)
    column[tried] = np.arange(len(tried))
    both = {kind: np.zeros((len(tried), len(tried)), np.float32) for kind in (0, 1)}
    for kind, total in both.items():
        mine = [column[r] for r, label in zip(rows, y) if label == kind]
        for at in range(0, len(mine), 1000):
            x = np.zeros((len(mine[at:at + 1000]), len(tried)), np.float32)
            for i, ids in enumerate(mine[at:at + 1000]):
                x[i, ids[ids >= 0]] = 1
            total += x.T @ x
    toxic, alone, found = both[1], both[0].diagonal() + both[1].diagonal(), np.zeros(size, bool)
    for at in range(0, len(tried), 256):
        part = slice(at, at + 256)
        hits, n = toxic[part].astype(float), (both[0][part] + toxic[part]).astype(float)
        without_second = _likelihood_gain(hits, n, toxic.diagonal()[part, None] - hits, alone[part, None] - n)
        without_first = _likelihood_gain(hits, n, toxic.diagonal()[None] - hits, alone[None] - n)
        a, b = np.nonzero(np.minimum(without_second, without_first) >= evidence)
        found[tried[a + at]] = found[tried[b]] = True
    return found


def fit_factors(rows: list[np.ndarray], y: np.ndarray, rank: int = 4, epochs: int = 8, batch: int = 128,
                rate: float = 0.04, least_docs: int = 3, evidence: float = 10.0, pair_evidence: float = 40.0,
                pair_terms: int = 2000, pair_rate: float = 0.2,
                least_steps: int = 2000) -> FactorModel:
    """Logistic loss with a step size per parameter that shrinks as its term is seen.

    Terms in fewer than ``least_docs`` documents and those that tell nothing, neither by themselves
    (see :func:`telling_terms`) nor together with another (see :func:`meeting_terms`), are ignored.  Only
    the latter have vectors and learn at ``pair_rate``.  Their threshold is higher, as millions of pairs
    are tried; with such pairs the model is trained for ``least_steps`` batches at least.  With labels of one kind only the
    bias alone decides.
    """
    size = 1 << TERM_BITS
    rng = np.random.default_rng(0)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = FactorModel(float(np.log(share / (1 - share))), np.zeros(size), np.zeros((size, rank)))
    if len(set(y.tolist())) < 2:
        return model
    meeting = meeting_terms(rows, y, pair_evidence, pair_terms)
    seen = telling_terms(rows, y, least_docs, evidence) | meeting
    rows = [r[seen[r]] for r in rows]
    model.vectors[meeting] = rng.normal(0, 0.1, (int(meeting.sum()), rank))
    if meeting.any():
        epochs = max(epochs, -(-least_steps * batch // len(rows)))
    sum_w, sum_v = np.full(size, 1e-2), np.full((size, rank), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = [i for i in order[at:at + batch] if len(rows[i])]
            if not part:
                continue
            chosen = [rows[i] for i in part]
            error = model.score(chosen) - y[part]
            sizes = np.array([len(r) for r in chosen])
            ids, where = np.unique(np.concatenate(chosen), return_inverse=True)
            v = model.vectors[ids][where]
            total = np.add.reduceat(v, np.r_[0, np.cumsum(sizes)[:-1]])
            each = np.repeat(error, sizes)
            slope_w = np.bincount(where, each, len(ids))
            pull = each[:, None] * (np.repeat(total, sizes, 0) - v)
            slope_v = np.stack([np.bincount(where, pull[:, k], len(ids)) for k in range(rank)], 1) * meeting[ids, None]
            slope_w, slope_v = slope_w / batch, slope_v / batch + 1e-4 * model.vectors[ids]
            sum_w[ids] += slope_w ** 2
            sum_v[ids] += slope_v ** 2
            model.weights[ids] -= np.where(meeting[ids], pair_rate, rate) * slope_w / np.sqrt(sum_w[ids])
            model.vectors[ids] -= pair_rate * slope_v / np.sqrt(sum_v[ids])
            model.bias -= (pair_rate if meeting.any() else rate) * error.mean()
    return model


def calibrate(model: FactorModel, rows: list[np.ndarray], y: np.ndarray, least: int = 5) -> None:
    """Move the bias so that a score of one half separates documents not trained on best (by F1).

    Fewer than ``least`` documents of either kind leave the model as it is.
    """
    if min(y.sum(), len(y) - y.sum()) < least:
        return
    raw = model.raw(rows)
    order = np.argsort(-raw, kind="stable")
    hits = np.cumsum(y[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(y) + 1) + y.sum())))
    model.bias -= float(raw[order[best:best + 2]].mean())


def fit_best(rows: list[np.ndarray], y: np.ndarray, check: list[np.ndarray], check_y: np.ndarray) -> FactorModel:
    """The model with pairs of terms, unless one without them does better on the documents ``check``.

    Copies in the sample can make chance meetings look telling; those should not count.
    """
    models = [fit_factors(rows, y)]
    if models[0].vectors.any():
        models.append(fit_factors(rows, y, pair_terms=0))
    for model in models:
        calibrate(model, check, check_y)
    wrong = [((model.score(check) >= THRESHOLD) != check_y).sum() for model in models]
    return models[int(np.argmin(wrong))]


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_DOCS, **columns) -> FactorModel:
    """Fit on at most ``limit`` labelled documents; only their hashed terms reach the driver."""
    def hashed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.string()), batch.column("y"),
                 pa.array([terms(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())],
                names=["id", "y", "x"])

    sample = (training_texts(docs, labels, "toxic", limit, **columns)
              .mapInArrow(hashed, "id string, y int, x binary").toPandas().sort_values("id"))
    rows, y = [np.frombuffer(x, np.int32) for x in sample["x"]], sample["y"].to_numpy()
    check = np.arange(len(rows)) % 5 == 0
    return fit_best([r for r, c in zip(rows, check) if not c], y[~check], [r for r, c in zip(rows, check) if c], y[check])


def score_toxicity(docs: DataFrame, model: FactorModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add the toxicity score of every whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by TERM_BITS

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        return pd.Series(shared.value.score([terms(t) for t in texts]), dtype=float)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return docs.withColumn(score_col, score(text))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    prepare(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
