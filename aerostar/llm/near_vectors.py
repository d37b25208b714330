"""Link embeddings of the same label whose cosine is high, by lattice hashing.

Each table projects the unit vectors at random to eight dimensions and rounds
them to the nearest point of the E8 lattice, the densest there is. Vectors
meet in a table if they fall into the same cell, or if one falls into the
other's second nearest cell. Every meeting is checked by the exact cosine.

Equal vectors count once, with their number. A crowded cell is cut into blocks
that are compared pair by pair, so no task holds more than two blocks, and
links are counted and joined into classes on the spot rather than written out
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.llm.components import components
from aerostar.llm.grouped import groups
from aerostar.llm.lineage import cut
from aerostar.llm.words import MIX, mix

COSINE = 0.98
# At a cosine of 0.98 a pair meets in one table with probability 0.73, so eight tables miss 3 in 100,000.
TABLES = 8
SCALE = 0.6
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 200_000


def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, and the nearest of the other half of the lattice.

    E8 is D8, the whole-number points with an even sum, together with D8 moved by one half.
    """
    def even(x: np.ndarray) -> np.ndarray:
        whole = np.round(x)
        error = x - whole
        odd = np.flatnonzero(whole.sum(1).astype(np.int64) % 2)
        worst = np.abs(error[odd]).argmax(1)
        whole[odd, worst] += np.where(error[odd, worst] > 0, 1, -1)
        return whole

    a, b = even(x), even(x - 0.5) + 0.5
    first = (((x - a) ** 2).sum(1) <= ((x - b) ** 2).sum(1))[:, None]
    return np.where(first, a, b), np.where(first, b, a)


def cells(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each unit vector's own and second cell in every table."""
    keys = np.zeros((2, len(vectors), TABLES), np.uint64)
    for table in range(TABLES):
        turn = np.random.default_rng(table).normal(size=(vectors.shape[1], 8)) * SCALE
        for side, points in enumerate(nearest(vectors @ turn)):
            key = np.full(len(vectors), table, np.uint64)
            for corner in (2 * points).astype(np.int64).astype(np.uint64).T:
                key = mix(key * MIX + corner)
            keys[side, :, table] = key
    return keys.view(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def cell_keys(embedding: Column) -> Column:
    """The own cells of all tables, then the second cells. All vectors have one length."""
    @F.arrow_udf("array<bigint>")
    def keyed(lists: pa.Array) -> pa.Array:
        sizes = np.diff(lists.offsets.to_numpy())
        values, first = lists.flatten().to_numpy().astype(np.float64), np.cumsum(sizes) - sizes
        out = np.zeros((len(lists), 2 * TABLES), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            out[rows] = np.concatenate(cells(unit(values[first[rows][:, None] + np.arange(size)])), axis=1)
        return pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * 2 * TABLES, out.ravel())

    return keyed(embedding)


def met_here(own: np.ndarray, second: np.ndarray, i: np.ndarray, j: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the first cell in which the vectors i and j meet, so that each pair counts once."""
    by_i = (own[i] == own[j]) | (own[i] == second[j])
    by_j = second[i] == own[j]
    table = (by_i | by_j).argmax(1)
    rows = np.arange(len(i))
    return np.where(by_i[rows, table], own[i, table], own[j, table]) == cell


def compare(cell: int, ids: np.ndarray, times: np.ndarray, vectors: np.ndarray, own: np.ndarray, second: np.ndarray,
            block: np.ndarray, across: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids of one cell, how many rows each links to that it met here first, and the smallest id each can reach here."""
    order = np.argsort(ids)
    ids, times, vectors, own, second, block = (x[order] for x in (ids, times, unit(vectors), own, second, block))
    home = (own == cell).any(1)
    near = vectors @ vectors.T >= cosine
    near &= home[:, None] | home[None, :]
    if across:
        near &= block[:, None] != block[None, :]
    np.fill_diagonal(near, False)
    links = np.zeros(len(ids), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(ids), step):
        i, j = np.nonzero(np.triu(near[start:start + step], start + 1))
        i += start
        new = met_here(own, second, i, j, cell)
        links += np.bincount(i[new], times[j[new]], len(ids)).astype(np.int64) + np.bincount(j[new], times[i[new]], len(ids)).astype(np.int64)
    root = np.arange(len(ids))
    while True:
        lower = np.minimum(root, np.where(near, root, len(ids)).min(1))
        if (lower == root).all():
            break
        root = lower
    linked = near.any(1)
    return ids[linked], links[linked], ids[root[linked]]


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 cosine: float = COSINE) -> DataFrame:
    """For each row its id, ``n_links``, the number of other rows linked to it, and ``component``, the smallest id it can reach.

    Only rows of the same label are linked, and only vectors of the same
    length. Vectors that are NULL, empty, zero or hold a NULL or non-finite
    number, and rows without a label, are linked to nothing. Ids are distinct
    integers. The cell size is made for cosines of about 0.98 and more.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("v"))
    size = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    good = rows.where("label is not null").where(F.coalesce((size > 0) & (size < float("inf")), F.lit(False)))
    good = good.withColumn("h1", F.xxhash64("label", "v")).withColumn("h2", F.xxhash64(F.lit(1), "v", "label"))
    classes = good.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("times"), F.first("label").alias("label"), F.first("v").alias("v"))
    keyed = cut(classes.select("h1", "h2", "id", "times", "label", "v", cell_keys(F.col("v")).alias("cells")))
    # Labels and lengths part the cells without being part of their keys.
    spread = keyed.select("id", "times", "v", "cells", F.explode("cells").alias("cell"), F.xxhash64("label", F.size("v")).alias("kind"))
    crowded = spread.groupBy("cell", "kind").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    spread = (spread.join(crowded, ["cell", "kind"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    group = ["cell", "kind", "low", "high"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0
        for (cell, _, low, high), part in groups(batches, group):
            numbers = lambda c: part[c].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)
            places = numbers("cells")
            found.append(compare(cell, part["id"].to_numpy(), part["times"].to_numpy(), numbers("v").astype(np.float64),
                                 places[:, :TABLES], places[:, TABLES:], part["block"].to_numpy(), low != high, cosine))
            rows += len(found[-1][0])
            if rows > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "root"])
                found, rows = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "root"])

    met = cut(spread.select(*group, "id", "times", "v", "cells", "block").repartition(*group).sortWithinPartitions(*group)
              .mapInArrow(linked, "id long, links long, root long"))
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    reach = components(met.select("id", "root"))
    classes = (keyed.select("h1", "h2", "id", "times").join(counts, "id", "left")
               .join(reach.withColumnRenamed("node", "id"), "id", "left")
               .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    found = good.select("id", "h1", "h2").join(classes, ["h1", "h2"]).select("id", "n_links", "component")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))

