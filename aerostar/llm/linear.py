"""Sparse logistic regression trained with follow-the-regularised-leader updates.

Texts become hashed features (numpy arrays over many texts at once). Training
reads a bounded sample of labelled texts: Spark deals it into shards of
bounded size, each task fits one shard, and the shards' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.words import slices

BITS = 20
SAMPLE_ROWS = 16_384
SHARD_ROWS = 8_192
# Bytes of text whose features are worked out at once. They take about fifty times as much memory.
SLICE_BYTES = 1_000_000

# Of many texts: feature numbers, values, and the text that each belongs to, in order.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 5, alpha: float = 0.3, beta: float = 1.0,
         l1: float = 0.5, l2: float = 1.0) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate FTRL-proximal updates.

    Both labels weigh the same in total. The last feature is the intercept.
    """
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)
    positive = sum(y for *_, y in rows)
    share = {1: len(rows) / 2 / max(positive, 1), 0: len(rows) / 2 / max(len(rows) - positive, 1)}

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, x, y = rows[k]
            w = weights(z[at], n[at])
            g = share[y] * (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def fit(texts: DataFrame, labels: DataFrame, features: Features, sample: int = SAMPLE_ROWS, **settings: float) -> np.ndarray:
    """Weights learned from ``texts`` (id, text) and ``labels`` (id, label 0 or 1).

    At most ``sample`` labels are used, those whose id has the smallest hash;
    of an id labelled twice the larger label counts. Without rows of both
    labels every score is near the label there is (one half without any rows).
    ``settings`` go to ``ftrl``.
    """
    chosen = (labels.where("label in (0, 1)").groupBy("id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    keep = (texts.select("id", "text").join(F.broadcast(chosen), "id")
            .repartition(-(-sample // SHARD_ROWS), F.xxhash64("id")).select("text", "label"))

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels, done = batch.column("label").to_numpy(zero_copy_only=False), 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                at, x, owner = features(texts)
                order = np.argsort(owner, kind="stable")
                at, x, owner = at[order], x[order], owner[order]
                ends = np.searchsorted(owner, np.arange(len(texts) + 1))
                for i, y in enumerate(labels[done:done + len(texts)]):
                    own = slice(ends[i], ends[i + 1])
                    used, place = np.unique(at[own], return_inverse=True)
                    rows.append((np.append(used, 2**BITS).astype(np.int32), np.append(np.bincount(place, x[own], len(used)), 1.0).astype(np.float32), int(y)))
                done += len(texts)
        if rows:
            w = ftrl(rows, **settings)
            used = np.flatnonzero(w)
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(rows)], pa.int64()), "at": pa.array([used], pa.list_(pa.int32())),
                                              "w": pa.array([w[used]], pa.list_(pa.float64()))})

    total, seen = np.zeros(2**BITS + 1), 0
    for n, at, w in keep.mapInArrow(fit_shard, "n long, at array<int>, w array<double>").collect():
        total[np.array(at, np.int64)] += n * np.array(w)
        seen += n
    return (total / max(seen, 1)).astype(np.float32)


def score(text: Column, features: Features, weights: np.ndarray, spark) -> Column:
    """The probability of label 1 for each whole text, from 0 to 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        w, parts = shared.value, []
        for part in slices(texts, SLICE_BYTES):
            at, x, owner = features(part)
            sums = np.bincount(owner, w[at] * x, len(part)) + w[-1]
            parts.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scored(text)
