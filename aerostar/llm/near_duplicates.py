"""Near-duplicate texts by ProbMinHash, banding and an exact check.

Each text is a set of five-word shingles. The signature keeps, for each
register, the shingle that a random process reaches first; two texts agree in a
register with their probability Jaccard similarity. All shingles weigh the
same, however often they occur, which makes this the similarity of the sets.
Texts that agree in a whole band of registers are candidates, and only those
whose sets are at least 0.8 alike are linked. Of pairs just 0.8 alike, one in
2,800 agrees in no band.

No bucket of candidates is expanded into all its pairs. Equal texts count
once. The members of a bucket are first compared with one of them and joined
into classes. Only members that are still in different classes are then
compared with each other, inside the tasks, so no link between classes is lost.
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
from aerostar.llm.words import MIX, mix, shingles, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
BLOCK_ROWS = 512
TEXTS_AT_ONCE = 64
SHINGLES_AT_ONCE = 16_384


def weighted(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text with their counts and texts, in order."""
    hashes, owner = shingles(*word_hashes(texts), SHINGLE_WORDS)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)])
    return hashes[fresh], np.diff(np.append(fresh, len(hashes))), owner[fresh]


def signatures(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash: for each text and register, the shingle whose point comes first.

    Every shingle sends points at exponential distances, denser with its
    weight, to random registers. A shingle stops as soon as its next point
    comes later than the last of its text's registers.
    """
    first = np.full((texts, registers), np.inf)
    chosen = np.zeros((texts, registers), np.uint64)
    time, step = np.zeros(len(hashes)), 0
    while len(hashes):
        step += 1
        random = mix(hashes + np.uint64(step * int(MIX) % 2**64))
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        place = (mix(random) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(time < first[owner, place])
        sooner = sooner[np.argsort(-time[sooner], kind="stable")]
        first[owner[sooner], place[sooner]] = time[sooner]
        chosen[owner[sooner], place[sooner]] = hashes[sooner]
        on = time < first.max(1)[owner]
        hashes, weights, owner, time = hashes[on], weights[on], owner[on], time[on]
    return chosen


def bands(text: Column) -> Column:
    """A key for each band of the text's signature; a text without words has none."""
    @F.arrow_udf("array<bigint>")
    def banded(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            hashes, _, owner = weighted(part)
            chosen = signatures(hashes, np.ones(len(hashes)), owner, len(part), BANDS * ROWS).reshape(len(part), BANDS, ROWS)
            keys = np.zeros((len(part), BANDS), np.uint64)
            for row in range(ROWS):
                keys = mix(keys * MIX + chosen[:, :, row])
            keys += np.arange(BANDS, dtype=np.uint64)
            full = np.bincount(owner, minlength=len(part)) > 0
            ends = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(ends, keys[full].ravel().view(np.int64)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return banded(text)


def shingle_set(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            hashes, _, owner = weighted(part)
            out.append(pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32), hashes.view(np.int64)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return sets(text)


def jaccard(a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.zeros(len(left))
        for i, (x, y) in enumerate(zip(left, right)):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            out[i] = both / max(len(x) + len(y) - both, 1)
        return pa.array(out)

    return alike(a, b)


def shingled(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of those ``texts`` (id, text) whose id is in ``ids``."""
    return texts.join(ids.distinct(), "id", "left_semi").select("id", shingle_set(F.col("text")).alias("shingles"))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (id, other) whose texts are alike enough."""
    sets = shingled(texts, pairs.select("id").union(pairs.select("other")))
    others = sets.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
    return (pairs.join(sets, "id").join(others, "other")
            .where(jaccard(F.col("shingles"), F.col("other_shingles")) >= SIMILARITY).select("id", "other"))


def shared_counts(few: pa.ListArray, many: pa.ListArray) -> np.ndarray:
    """How many shingles each set of ``few`` shares with each of ``many``."""
    known = np.unique(few.flatten().to_numpy())
    rows = [np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy())) for x in (few, many)]
    values = [x.flatten().to_numpy() for x in (few, many)]
    total = np.zeros((len(few), len(many)), np.float32)
    for start in range(0, len(known), SHINGLES_AT_ONCE):
        part, sides = known[start:start + SHINGLES_AT_ONCE], []
        for row, value, size in zip(rows, values, total.shape):
            place = np.minimum(np.searchsorted(part, value), len(part) - 1)
            hit = part[place] == value
            side = np.zeros((size, len(part)), np.float32)
            side[row[hit], place[hit]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def joined_parts(members: DataFrame) -> DataFrame:
    """Links between different components of a bucket: (id, other), where ``other`` is a component.

    ``members`` holds for each place in a bucket (band, id) its ``component``,
    whether that is the bucket's ``main`` one, the bucket's ``size``, and the
    shingles. Every member outside of the main component is compared with all
    members of other components. Large buckets are cut into blocks, and every
    two blocks are compared by a task of their own.
    """
    group = ["band", "low", "high"]
    spread = (members.withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
              .select("band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "id", "component", "main", "shingles"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in groups(batches, group):
            part = part.combine_chunks()
            component, sets = part["component"].to_numpy(), part["shingles"].combine_chunks()
            sizes = np.diff(sets.offsets.to_numpy())
            apart = np.flatnonzero(~part["main"].to_numpy())
            for start in range(0, len(apart), TEXTS_AT_ONCE):
                some = apart[start:start + TEXTS_AT_ONCE]
                both = shared_counts(sets.take(pa.array(some)), sets)
                near = both >= SIMILARITY * (sizes[some][:, None] + sizes[None, :] - both)
                i, j = np.nonzero(near & (component[some][:, None] != component[None, :]))
                if len(i):
                    links = np.unique(np.stack([part["id"].to_numpy()[some[i]], component[j]], 1), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["id", "other"])

    return spread.repartition(*group).sortWithinPartitions(*group).mapInArrow(compared, "id long, other long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, and ``component``, the smallest id of its class of near duplicates.

    Equal texts are in one class, NULL and empty texts too. Ids are distinct integers.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    signed = cut(texts.select("id", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"), bands(F.col("text")).alias("bands")))
    classes = signed.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.count("*").alias("n"))
    member = classes.select(F.col("first").alias("id"), F.explode("bands").alias("band"))
    # Each bucket has a pivot of its own choice, so that a text meets several of its neighbours.
    pivots = (member.groupBy("band").agg(F.count("*").alias("size"), F.min_by("id", F.xxhash64("band", "id")).alias("pivot")).where("size > 1"))
    buckets = cut(member.join(pivots, "band"))
    pairs = buckets.where("id != pivot").select(F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("other")).distinct()
    links = cut(verified(cut(pairs), texts))

    # Where a bucket of three or more is still in parts, compare the parts with each other.
    placed = (buckets.where("size > 2").join(components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("band", "size", "id", F.coalesce("component", "id").alias("component")))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("band").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
    open_buckets = cut(placed.join(largest.where("parts > 1"), "band").select("band", "size", "id", "component", (F.col("component") == F.col("largest")).alias("main")))
    links = links.union(joined_parts(open_buckets.join(shingled(texts, open_buckets.select("id")), "id")))
    copies = signed.join(classes.where("n > 1").select("h1", "h2", "first"), ["h1", "h2"]).where("id > first").select("id", F.col("first").alias("other"))
    found = components(links.union(copies))
    return (docs.select(F.col(id_column)).join(found.withColumnRenamed("node", id_column), id_column, "left")
            .withColumn("component", F.coalesce("component", id_column)))
