"""Compress vectors to short codes, with exact whole-number arithmetic.

Vectors are cut into equal parts, and each part becomes the number of the
nearest entry in its position's codebook. The nearest entry is found by
equal-average search: entries are sorted by the sum of their components, and
the search moves outward from the part's own sum. By the Cauchy-Schwarz
inequality, the square of the gap between the sums over the dimension is at
most the squared distance, so it ends once that exceeds the best distance.

Codebooks improve in rounds. A round sends only sums and counts from each task,
so what is exchanged depends on the codebooks' size, not on the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.lineage import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Vectors with a larger component times length could overflow 64-bit distances.
LARGEST = 2.0**17
# Farther from any sum than those are from each other.
BEYOND = 7 * 2**28


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest entry, the lowest of equally near ones, and the squared distance."""
    sums = entries.sum(1)
    order = np.argsort(sums, kind="stable")
    sums = np.concatenate([[-BEYOND], sums[order], [BEYOND]])
    own = parts.sum(1)
    right = np.searchsorted(sums[1:-1], own) + 1
    left = right - 1
    found, best = np.full(len(parts), len(entries)), np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    for _ in range(len(entries)):
        to_left, to_right = own[rows] - sums[left[rows]], sums[right[rows]] - own[rows]
        gap = np.minimum(to_left, to_right)
        # gap^2 / dimension > best, without a division that rounds or a product that overflows.
        going = (gap * gap - 1) // parts.shape[1] < best[rows]
        rows, is_left = rows[going], (to_left <= to_right)[going]
        if not len(rows):
            break
        at = order[np.where(is_left, left[rows], right[rows]) - 1]
        left[rows] -= is_left
        right[rows] += ~is_left
        distance = ((parts[rows] - entries[at]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (at < found[rows]))
        found[rows[better]], best[rows[better]] = at[better], distance[better]
    return found, best


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: (rows, parts, dimension of a part)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), parts, -1)


def usable(vectors: DataFrame, embedding: str, parts: int) -> DataFrame:
    """Rows whose vector is filled, finite, not too large and divides into ``parts``."""
    size = F.size(embedding)
    fits = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * size < LARGEST))
    return vectors.where(F.coalesce((size > 0) & (size % parts == 0) & fits, F.lit(False)))


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, dimension = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, dimension + 1), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column(0), parts)
            for part in range(parts):
                found, _ = nearest(rows[:, part], books[part])
                np.add.at(totals, part * entries + found, np.insert(rows[:, part], dimension, 1, axis=1))
        place = np.flatnonzero(totals.any(1).repeat(dimension + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], ["place", "total"])

    sums = vectors.mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = np.zeros(parts * entries * (dimension + 1), object)
    for place, total in sums.collect():  # one number for each component of the codebooks
        totals[place] = int(total)
    totals = totals.reshape(parts, entries, dimension + 1)
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.int64)


def train(vectors: DataFrame, id_column: str, embedding: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts, entries, dimension), starting from the vectors with the smallest ids. ``vectors`` are usable and of one length."""
    first = vectors.select(embedding).orderBy(id_column, embedding).limit(entries).toArrow()[embedding].combine_chunks()
    books = whole_numbers(first, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = improved(vectors.select(embedding), books)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, books: np.ndarray, embedding: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance to what the code stands for, instead of the vector."""
    parts = len(books)
    kept = [f for f in vectors.schema.fields if f.name not in (embedding, "code", "error")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column(len(kept)), parts)
            found = [nearest(rows[:, part], books[part]) for part in range(parts)]
            code = np.stack([index for index, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([row.tobytes().hex() for row in code], pa.string()), pa.array(sum(distance for _, distance in found), pa.int64())],
                [*(f.name for f in kept), "code", "error"])

    schema = vectors.select(*(f.name for f in kept)).schema.add("code", "string").add("error", "long")
    return vectors.select(*(f.name for f in kept), embedding).mapInArrow(coded, schema)


def compress(vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Each usable vector's id, label, ``code``, ``error``, the ``label_error`` summed over its label, and the codebooks' digest.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite
    component or one so large that distances would overflow, do not divide
    into equal parts, or differ in length from the vector with the smallest id.
    """
    rows = usable(vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("embedding")), "embedding", PARTS)
    first = rows.orderBy("id", "embedding").select(F.size("embedding")).first()
    rows = rows.where(F.size("embedding") == (first[0] if first else 0))
    books = train(rows, "id", "embedding") if first else np.zeros((PARTS, ENTRIES, 1), np.int64)
    coded = stored(encode(rows, books))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_column), F.col("label").alias(label), "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")))
