"""Toxicity scores from bags of subword embeddings.

The model is a shallow text classifier: the character n-grams of a stretch of
words are looked up in a table of embeddings, averaged, and put through a
linear softmax. Misspellings share most of their n-grams with the word they
stand for, so words never seen in training are scored too. Embeddings and
softmax are trained together, in numpy, on a bounded sample of labelled texts.

A long text can be toxic in a single sentence. A text is therefore scored in
stretches of a few words, and its score is that of the worst one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from tallyhouse.llm import words
from tallyhouse.llm.frames import free_name

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)
STRETCH = 4
DIMENSIONS = 8
# Labelled texts of each class that the model is fitted on.
SAMPLE = 1000
EPOCHS = 2
BATCHES = 32
RATE = 0.02
# Subwords in less than this share of the sample are left out.
RARE = 0.01
TOXIC_FROM = 0.7

_CODES = np.random.default_rng(55).integers(1, 2**31, (max(GRAMS), 256), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def subwords(texts: list[str | None], stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and stretch of every character n-gram of ``texts`` (bytes in lower case), and the text of each stretch.

    The white space before and after a word counts as its edges. Stretches of
    text without words do not exist.
    """
    got = words.split([(t or "").lower() for t in texts])
    raw = np.frombuffer(got.data, np.uint8)
    space = words.is_space(raw)
    raw = np.where(space, np.uint8(0x20), raw)
    count = np.diff(got.first)
    parts = np.maximum(count // stretch, count > 0)  # what is left over joins the last stretch
    owner = np.repeat(np.arange(len(texts)), parts)
    base = np.cumsum(parts) - parts
    within = np.arange(len(got.start)) - np.repeat(got.first[:-1], count)
    of_word = np.repeat(base, count) + np.minimum(within // stretch, np.repeat(parts, count) - 1)
    # The edge before a word belongs to it, the one after it to no n-gram's beginning but the next word's.
    word = np.searchsorted(got.start, np.arange(len(raw)) + 1, side="right") - 1 if len(got.start) else np.zeros(0, int)
    spaces = np.concatenate([[0], np.cumsum(space)])
    buckets, where = [], []
    for n in GRAMS:
        size = len(raw) - n + 1
        if size <= 0 or not len(got.start):
            continue
        inside = np.flatnonzero(spaces[n - 1:n - 1 + size] == spaces[1:1 + size])
        code = np.full(len(inside), n, np.uint32)
        for j in range(n):
            code += _CODES[j][raw[inside + j]]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        keep = word[inside] >= 0
        buckets.append((code >> np.uint32(15))[keep].astype(np.int32))
        where.append(of_word[word[inside][keep]].astype(np.int32))
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), owner
    return np.concatenate(buckets), np.concatenate(where), owner


@dataclass
class Model:
    """What scoring needs of the network: each subword's pull towards toxic, and the bias."""

    pull: np.ndarray
    bias: float

    def stretches(self, buckets: np.ndarray, where: np.ndarray, n: int) -> np.ndarray:
        size = np.maximum(np.bincount(where, minlength=n), 1)
        return np.bincount(where, self.pull[buckets], n) / size + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words has the bias alone."""
        buckets, where, owner = subwords(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, self.stretches(buckets, where, len(owner)))
        worst[np.isinf(worst)] = self.bias
        return 1 / (1 + np.exp(-np.clip(worst, -50, 50)))


def train(texts: list[str | None], toxic: list[int], prior: float, epochs: int = EPOCHS, seed: int = 11) -> Model:
    """Fit embeddings and softmax together by gradient descent (Adam) on the log loss.

    Every stretch is first taught its text's label: what stands in toxic texts
    alone gains weight, and harmless stretches of toxic texts even out. Then
    two numbers, a scale and a bias, fit the worst stretch of each whole text
    to its label. ``prior`` is the share of toxic texts where the model is
    used; the classes are weighted to match it.
    """
    target = np.asarray(toxic, np.float64)
    share = target.mean() if len(target) else 0.0
    flat = Model(np.zeros(BUCKETS, np.float32), float(np.log(max(prior, 1e-3) / max(1 - prior, 1e-3))))
    if share in (0.0, 1.0):
        return flat
    balance = np.where(target == 1, prior / share, (1 - prior) / (1 - share))
    rng = np.random.default_rng(seed)
    batches, seen = [], np.zeros(BUCKETS, np.int64)
    for part in np.array_split(rng.permutation(len(texts)), min(BATCHES, len(texts))):
        buckets, where, owner = subwords([texts[i] for i in part])
        if len(owner):
            batches.append((buckets, where, part[owner], np.maximum(np.bincount(where, minlength=len(owner)), 1)))
            seen += np.bincount(np.unique(owner[where].astype(np.int64) * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
    # Subwords of a handful of texts would only learn these texts by heart.
    usual = seen >= max(2, RARE * len(texts))
    batches = [(b[usual[b]], w[usual[b]], owner, size) for b, w, owner, size in batches]
    parameters = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32), rng.normal(0, 0.5, DIMENSIONS).astype(np.float32),
                  np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        for buckets, where, owner, size in batches:
            step += 1
            embeddings, toward, bias = parameters
            logits = np.bincount(where, (embeddings @ toward)[buckets], len(owner)) / size + bias
            error = balance[owner] * (1 / (1 + np.exp(-logits)) - target[owner]) / len(owner)
            pull = np.bincount(buckets, (error / size)[where], BUCKETS).astype(np.float32)
            slopes = [pull[:, None] * toward, pull @ embeddings, np.array([error.sum()], np.float32)]
            for p, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                p -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    pull = np.where(usual, parameters[0] @ parameters[1], 0).astype(np.float32)
    worst = np.full(len(texts), -np.inf)
    for buckets, where, owner, size in batches:
        np.maximum.at(worst, owner, np.bincount(where, pull[buckets], len(owner)) / size)
    used = np.isfinite(worst)
    scale, bias = _calibrate(worst[used], target[used], balance[used])
    return Model(pull * np.float32(scale), bias)


def _calibrate(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """Scale (not negative) and bias of a weighted logistic regression on one number, by Newton's method."""
    centre, spread = x.mean(), x.std() + 1e-9
    z = np.stack([(x - centre) / spread, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        slope = z.T @ (w * (p - y)) + 1e-3 * len(x) * beta * [1, 0]
        curve = (z * (w * p * (1 - p))[:, None]).T @ z + 1e-3 * len(x) * np.eye(2)
        beta -= np.linalg.solve(curve, slope)
    scale = max(0.0, beta[0] / spread)
    return scale, float(beta[1] - scale * centre)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on at most ``sample`` labelled texts of each class, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows
    with a null are ignored). With labels of one class only, or none, every
    text gets the share of toxic labels as its score.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = [r for kind in (0, 1) for r in known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]
    prior = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or "", r.toxic))
    return train([r.text for r in rows], [r.toxic for r in rows], prior)


def score(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole ``text`` in ``column`` (replaced if it exists); nothing else is looked at."""
    docs = docs.drop(column)
    result = StructType([*docs.schema.fields]).add(column, DoubleType())
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch):
                scores = pa.array(model.score(part.column("text").to_pylist()), pa.float64())
                columns = [c.cast(f.type) for c, f in zip([*part.columns, scores], arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return docs.mapInArrow(run, result)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, by a model fitted on ``labels``."""
    column = free_name(docs, "toxicity")
    return score(docs, fit(docs, labels), column).filter(F.col(column) < threshold).drop(column)
