"""Rank all documents for each query, passing queries from one owner of terms to the next.

The index is cut by document into blocks and by term among owners. For every
block, the queries travel as a bundle: it carries what each document has scored
so far, and visits the owners one after another. An owner adds the
contributions of its own terms. Owners hold bands of document frequency, the
rarest terms first, so bundles stay light until the last stop, which keeps only
the best documents of its block.

Scores are whole numbers, so they do not depend on the order of addition. A
frequent word's list is spread over all blocks, and no task holds more than one
block's documents for a bounded number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.lineage import stored
from aerostar.llm.words import slices

BEST = 10
# Each owner but the last holds the terms that at most this share of the documents contain.
OWNERS = (1 / 64, 1 / 8)
QUERIES_IN_A_BUNDLE = 256

# Terms are runs of ASCII letters and digits and of all bytes of other characters; only A-Z change to small letters.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
POSTINGS = "block long, term string, docs array<long>, counts array<int>"


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the number of each term in order of appearance, and the terms by number."""
    plain = pa.array([t.translate(TERM_BYTES) for t in texts.cast(pa.binary()).to_pylist()], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(plain)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = split.flatten().dictionary_encode()
    code = words.indices.to_numpy()
    empty = pc.index(words.dictionary, "").as_py()
    return owner[code != empty], code[code != empty], words.dictionary


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def index(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """An inverted index of the whole texts, kept in the shared checkpoint folder.

    One row for each term of a block: the places in the block of the documents
    that hold it, ascending, and how often they do. A row without a term gives
    the block's document ids and numbers of terms. Documents without terms, NULL
    and empty texts among them, are left out.
    """
    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                ids = batch.column(0).slice(done, len(part)).to_numpy(zero_copy_only=False)
                done += len(part)
                owner, code, words = terms(part)
                if not len(owner):
                    continue
                full, place, size = np.unique(owner, return_inverse=True, return_counts=True)
                pairs, times = np.unique(code.astype(np.int64) * len(full) + place, return_counts=True)
                term, place = np.divmod(pairs, len(full))
                starts = np.flatnonzero(np.diff(term, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts) + 1, block)), pa.concat_arrays([pa.nulls(1, pa.string()), words.take(pa.array(term[starts]))]),
                     lists(np.concatenate([ids[full], place]), np.append(0, starts + len(full))),
                     lists(np.concatenate([size, times]).astype(np.int32), np.append(0, starts + len(full)))],
                    ["block", "term", "docs", "counts"])
                block += 1

    return stored(docs.select(F.col(id_column).cast("long"), text).mapInArrow(posted, POSTINGS))


def query_terms(queries: DataFrame, id_column: str, text: str) -> DataFrame:
    """The distinct terms of each query: (query, term)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, code, words = terms(pc.fill_null(batch.column(1), ""))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), words.take(pa.array(code))], ["query", "term"])

    return queries.select(F.col(id_column).cast("long"), text).mapInArrow(split, "query long, term string").where("query is not null").distinct()


def visit(bundle: dict, postings: pa.Table, documents: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bundle's queries and their scores (queries x documents) after one owner has added its terms."""
    column = lambda name: postings[name].combine_chunks()
    asked = column("queries")
    queries = np.union1d(np.asarray(bundle["queries"], np.int64), asked.flatten().to_numpy())
    scores = np.zeros((len(queries), len(bundle["docs"])), np.int64)
    scores[np.repeat(np.searchsorted(queries, bundle["queries"]), bundle["sizes"]).astype(np.int64), bundle["places"]] = bundle["scores"]
    m = 10 + 90 * np.asarray(bundle["lengths"], np.int64) * documents // max(length, 1)
    for owners, places, counts, holders in zip(asked, column("docs"), column("counts"), column("holders").to_pylist()):
        weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        places, times = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
        gain = weight * (1_000_000_000 * times // (1000 * times + 8 * m[places]))
        for row in np.searchsorted(queries, owners.values.to_numpy()):
            scores[row, places] += gain
    return queries, scores


def best(queries: np.ndarray, scores: np.ndarray, docs: np.ndarray, most: int) -> pa.Table:
    """For each query the documents with the highest scores above 0; of equal ones those with the smallest ids."""
    found = []
    for query, row in zip(queries, scores):
        least = max(1, np.partition(row, -most)[-most]) if len(row) > most else 1
        at = np.flatnonzero(row >= least)
        at = at[np.lexsort((docs[at], -row[at]))][:most]
        found.append((np.full(len(at), query), docs[at], row[at]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(["query", "doc", "score"], columns)))


def search(index: DataFrame, queries: DataFrame, id_column: str = "item_id", text: str = "text", most: int = BEST) -> DataFrame:
    """The ``most`` best documents of each query: (id_column, rank, doc_id, score).

    A document's score sums, over the query's distinct terms that it holds, the
    term's weight times a share that grows with its occurrences and shrinks
    with the document's length. Only scores above 0 count; equal ones are ranked
    by ascending id. Query ids are whole numbers; rows with the same id are one
    query, and queries without known terms have no rows.
    """
    blocks = index.where("term is null").select(F.col("block").alias("block"), F.col("docs").alias("docs"), F.col("counts").alias("lengths"))
    documents, length = blocks.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0)),
                                   F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)), F.lit(0))).first()
    parts = max(1, -(-queries.count() // QUERIES_IN_A_BUNDLE))
    asked = (query_terms(queries, id_column, text).withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))
             .groupBy("part", "term").agg(F.collect_list("query").alias("queries")))
    lists = index.where("term is not null").join(asked, "term")
    holders = lists.groupBy("part", "term").agg(F.sum(F.size("docs")).alias("holders"))
    asked = stored(asked.join(holders, ["part", "term"]))
    lists = index.where("term is not null").join(asked, "term").select("block", "part", "docs", "counts", "queries", "holders")

    state = "block long, part int, docs array<long>, lengths array<int>, queries array<long>, sizes array<int>, places array<int>, scores array<long>"
    none = F.array()
    bundles = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "docs", "lengths",
                            none.cast("array<long>").alias("queries"), none.cast("array<int>").alias("sizes"),
                            none.cast("array<int>").alias("places"), none.cast("array<long>").alias("scores"))

    def read(bundle: pa.Table) -> dict:
        return {name: bundle[name].combine_chunks().flatten().to_numpy() for name in bundle.column_names[2:]}

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        if not postings.num_rows:
            return bundle
        found, scores = visit(read(bundle), postings, documents, length)
        row, place = np.nonzero(scores)
        new = {"queries": found, "sizes": np.bincount(row, minlength=len(found)).astype(np.int32), "places": place.astype(np.int32), "scores": scores[row, place]}
        return pa.table([bundle[c] if c not in new else lists_of_one(new[c]) for c in bundle.column_names], names=bundle.column_names)

    def lists_of_one(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))

    def finish(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        held = read(bundle)
        return best(*visit(held, postings, documents, length), held["docs"], most)

    low = 0.0
    for high in [*OWNERS, 1.0]:
        owned = lists.where((F.col("holders") > low * documents) & (F.col("holders") <= high * documents))
        met = bundles.groupBy("block", "part").cogroup(owned.groupBy("block", "part"))
        bundles = met.applyInArrow(add, state) if high < 1 else met.applyInArrow(finish, "query long, doc long, score long")
        low = high
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (bundles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("query").alias(id_column), "rank", F.col("doc").alias("doc_id"), "score"))
