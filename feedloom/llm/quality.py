"""A quality classifier learned from good examples and unlabelled text.

Only trusted good documents are labelled; the rest of the corpus is unlabelled
and holds good and bad ones. The share of good ones in it (the class prior) is
estimated first, from how much thinner the unlabelled documents lie than the
good ones where a first model finds the good ones. The classifier then
minimises the non-negative unbiased risk of positive-unlabelled learning
(Kiryo et al., 2017): the unlabelled risk minus the share that good documents
cause in it, never below zero.

Features describe the style of the whole text: shares of characters by kind,
repeated words, word lengths and capitals. They are computed for every document
of the corpus; training uses at most ``SAMPLE`` good and ``SAMPLE`` unlabelled
ones, drawn by a hash of the text's features.

Defined results: NULL and empty texts get a score like any other (all their
shares are zero); without good examples every score is 0.5; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import hinted, stored
from .words import Words, text_chunks

SAMPLE = 20_000
STEPS = 600
RATE = 0.05
PENALTY = 1e-3
KEEP_SCORE = 0.3

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Kinds of bytes: lower case, upper case, digits, spaces, line ends, other ASCII, beyond ASCII, then each mark.
_KIND = np.full(256, 5)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10], _KIND[128:] = 0, 1, 2, 3, 4, 6
_KIND[list(_MARKS)] = 7 + np.arange(len(_MARKS))
KINDS = 7 + len(_MARKS)
FEATURES = KINDS + 7


def style_features(column: pa.Array) -> np.ndarray:
    """A row of features for each text."""
    w = Words(column)
    n = len(w.bounds) - 1
    offsets = np.concatenate((np.cumsum([0]), np.cumsum(np.diff(_byte_bounds(column)))))
    length = np.diff(offsets)
    owner = np.repeat(np.arange(n), length)
    kinds = np.bincount(owner * KINDS + _KIND[w.data], minlength=n * KINDS).reshape(n, KINDS)
    counts = np.diff(w.bounds)
    doc = w.text_of_word()
    each = np.maximum(counts, 1)

    def share(mask: np.ndarray, of: np.ndarray = doc) -> np.ndarray:
        return np.bincount(of[mask], minlength=n) / each

    follows = np.concatenate(([False], w.hashes[1:] == w.hashes[:-1])) if len(w) else np.zeros(0, bool)
    pairs = np.unique(w.hashes * np.uint64(31) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                      return_index=True)[1]
    size = w.ends - w.starts
    first, last = w.data[w.starts], w.data[w.ends - 1]
    capital = (first >= 65) & (first <= 90)
    return np.column_stack([
        np.sqrt(kinds / np.maximum(length, 1)[:, None]),
        share(follows), np.bincount(doc[pairs], minlength=n) / each, np.bincount(doc, size, n) / each / 10,
        share(capital & (last >= 65) & (last <= 90)), share((_KIND[last] >= 7)), share((size == 1) & (_KIND[first] >= 7)),
        np.log1p(counts) / 10]).astype(np.float32)


def _byte_bounds(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_string()).fill_null("")
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        return x @ self.weights[:-1] + self.weights[-1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -500, 500)))


def _fit(good: np.ndarray, other: np.ndarray, prior: float | None) -> Model:
    """Minimise the non-negative risk for a class prior, or tell the two sets apart if there is none."""
    both = np.concatenate((good, other)).astype(np.float64)
    model = Model(both.mean(0), both.std(0) + 0.03, np.zeros(both.shape[1] + 1))
    p, u = (np.column_stack((np.clip((x - model.mean) / model.scale, -5, 5), np.ones(len(x)))) for x in (good, other))
    w = model.weights
    m, v = np.zeros_like(w), np.zeros_like(w)

    def low(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    for step in range(1, STEPS + 1):
        zp, zu = p @ w, u @ w
        up = -(p.T @ low(-zp)) / len(p)
        bad = (u.T @ low(zu)) / len(u)
        if prior is None:
            slope = up + bad
        else:
            rest = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            bad -= prior * (p.T @ low(zp)) / len(p)
            slope = prior * up + bad if rest >= 0 else -bad
        slope[:-1] += PENALTY * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _prior(features: DataFrame, first: Model, good: np.ndarray) -> float:
    """The share of good documents among all unlabelled ones.

    Above any score there are at most as many good documents as documents;
    the tightest of these bounds is the estimate. Both shares count every row.
    """
    cuts = np.quantile(first.margin(good), np.linspace(0.01, 0.6, 60))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column("features"))
            place = np.searchsorted(cuts, first.margin(x), side="right")
            code, n = np.unique(place * 2 + b.column("good").to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.record_batch([pa.array(code, pa.int64()), pa.array(n, pa.int64())], names=["code", "n"])

    table = np.zeros((len(cuts) + 1, 2))
    for r in features.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        table[r.code // 2, r.code % 2] = r.n
    above = table[::-1].cumsum(0)[::-1][1:] / np.maximum(table.sum(0), 1)
    return float(np.clip((above[:, 0] / np.maximum(above[:, 1], 1e-9)).min(), 0.01, 0.99))


def _matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def train(docs: DataFrame, good: Column, sample: int = SAMPLE) -> Model:
    """Learn from the documents for which ``good`` is true; all others count as unlabelled."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            x = style_features(chunk.column("text"))
            yield pa.record_batch([chunk.column("good"), pa.FixedSizeListArray.from_arrays(x.ravel(), FEATURES)
                                  .cast(pa.list_(pa.float32()))], names=["good", "features"])

    rows = stored(docs.select("text", F.coalesce(good, F.lit(False)).alias("good"))
                      .mapInArrow(describe, "good boolean, features array<float>"), "features")
    order = F.xxhash64("features")
    p, u = (_matrix(rows.filter(side).orderBy(order).limit(sample).select("features").toArrow()["features"])
            for side in (F.col("good"), ~F.col("good")))
    if not len(p) or not len(u):
        return Model(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1))
    return _fit(p, u, _prior(rows, _fit(p, u, None), p))


def quality_score(model: Model, text: str = "text") -> Column:
    """How likely a text is good, from 0 to 1."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(style_features(c.column("text")))
                 for c in text_chunks([pa.record_batch([column], names=["text"])])]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text))


def in_held_out_fold(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the documents that ``labels`` marks as good, without the held-out fold."""
    good = stored(labels.filter("quality = 1").select(F.col("doc_id").alias("labelled_id")).distinct(), "good")
    rows = docs.select("doc_id", "text").filter(~in_held_out_fold())
    return train(rows.join(hinted(good, 16), F.col("doc_id") == F.col("labelled_id"), "left"), F.col("labelled_id").isNotNull())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality by a classifier learned from the labelled good ones."""
    docs = read_table(spark, base_dir, "documents")
    model = train_on_labels(docs, read_table(spark, base_dir, "labels"))
    return (docs.select("doc_id", in_held_out_fold().alias("held_out"), quality_score(model).alias("score"))
                .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
