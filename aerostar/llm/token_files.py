"""Store token ids of a corpus as compact files, in the order of the documents.

Ids are numbered by frequency, so that the commonest take one byte and nearly
all others two. A value's bytes stand in a data stream and its length in two
bits of a separate control stream. A reader therefore finds all values of a
document at once: a table gives the four lengths of each control byte, and
their running sum the place of each value.

A folder of token files holds two Parquet tables. ``tokens`` has one row for
each document, ordered by ``part`` and then as stored: the number of ids before it in
its part, its id, its number of ids, and both streams. ``ranks`` lists the
vocabulary's ids by frequency.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerostar.llm.lineage import stored
from aerostar.llm.words import slices

LITTLE = np.dtype("<u4")
# The lengths of the four values of each control byte, and the bits that values of a length fill.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], LITTLE)
# How many words are remembered, the first ones met, and their greatest length.
KNOWN_WORDS = 500_000
KNOWN_CHARS = 64
# What the vocabulary adds to the last token of a word.
WORD_END = "</w>"


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """The control and data streams of whole numbers below 2**32."""
    values = values.astype(LITTLE)
    length = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    bits = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    bits[:len(values)] = length - 1
    control = (bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values of two streams."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    four_bytes = np.ndarray(len(data), LITTLE, data + b"\0\0\0", strides=(1,))
    return four_bytes[np.cumsum(length) - length] & BITS[length]


class Words:
    """A vocabulary of the tokenizers library, with the ids of words met before.

    The vocabulary ignores white space and the case of letters, and parts
    letters from full stops and commas. So a text's ids are those of its words
    in turn, and each distinct word is encoded once.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        self.ends[[i for token, i in self.library.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _library_ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without the places of tokens, which cost the library more time than the ids."""
        return [np.array(found.ids, LITTLE) for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words. Those of small letters alone end with the first word end, so they share a text."""
        plain = [w for w in words if w.isalpha() and w.islower()]
        others = list(words.difference(plain))
        ids, *apart = self._library_ids([" ".join(plain), *others])
        stops = ((np.flatnonzero(self.ends[ids]) + 1) * LITTLE.itemsize).tolist()
        together = ids.tobytes()
        self.known.update((w, together[a:b]) for w, a, b in zip(plain, [0, *stops], stops))
        self.known.update((w, found.tobytes()) for w, found in zip(others, apart))

    def _ids(self, words: list[str]) -> list[bytes]:
        known = self.known
        ids = list(map(known.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        # Special tokens keep their case, and so do letters that might join with a mark.
        small = [w.lower() if w.isascii() and "<" not in w else w for w in map(words.__getitem__, missing)]
        self._learn(new := {w for w in small if w not in known})
        for i, word in zip(missing, small):
            ids[i] = known[word]
        full = len(known) > KNOWN_WORDS
        for word in new:
            if full or len(word) > KNOWN_CHARS:
                del known[word]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and how many each text has."""
        for space in "\n\t\r":
            texts = pc.replace_substring(texts, space, " ")
        split = pc.split_pattern(pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2"), " ")
        words = split.flatten().dictionary_encode()
        pieces = self._ids(words.dictionary.to_pylist())
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int32, len(pieces)) // LITTLE.itemsize, dtype=np.int32)
        by_word = pa.ListArray.from_arrays(np.append(np.int32(0), ends), pa.array(np.frombuffer(b"".join(pieces), LITTLE)))
        ids = by_word.take(words.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()])


@functools.cache
def _words(name: str) -> Words:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Words(SparkFiles.get(name))


def token_ids(text: Column, vocabulary: str, end: int, number: np.dtype) -> Column:
    """Each whole text's ids and ``end`` as the bytes of ``number``. NULL and empty texts have only ``end``."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            ids, counts = _words(vocabulary).encode(part)
            last = np.array(end, number).tobytes()
            out += [x.tobytes() + last for x in np.split(ids.astype(number), np.cumsum(counts)[:-1])]
        return pa.array(out, pa.binary())

    return encoded(text)


def ids_by_frequency(documents: DataFrame, number: np.dtype) -> np.ndarray:
    """All ids that occur, the most frequent first; there are no more than the vocabulary has."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                count = np.bincount(np.frombuffer(ids.as_buffer(), number), minlength=len(total))
                count[:len(total)] += total
                total = count
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "times"])

    counts = documents.select("ids").mapInArrow(counted, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    return np.array([row["id"] for row in counts.orderBy(F.desc("times"), "id").collect()], LITTLE)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add the id ``end`` to each, and save them in ``folder`` in ascending order of ``id_column``.

    ``vocabulary`` is a file of the tokenizers library that the driver reads;
    Spark ships it to every executor. Documents with equal ids all stay.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    number = np.dtype("<u2") if max(Tokenizer.from_file(vocabulary).get_vocab_size(), end) < 2**16 else LITTLE
    encoded = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"), token_ids(F.col(text), os.path.basename(vocabulary), end, number).alias("ids")))
    by_rank = ids_by_frequency(encoded, number)
    spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank = np.zeros(int(by_rank.max(initial=0)) + 1, LITTLE)
    rank[by_rank] = np.arange(len(by_rank))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.frombuffer(x.as_buffer(), number) for x in batch["ids"]]
            counts = np.array([len(x) for x in ids], np.int64)
            streams = [pack(rank[x]) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), pa.array(before + np.cumsum(counts) - counts), batch["doc_id"], pa.array(counts),
                 pa.array([control for control, _ in streams], pa.binary()), pa.array([data for _, data in streams], pa.binary())],
                ["part", "before", "doc_id", "n_tokens", "control", "data"])
            before += int(counts.sum())

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(packed, "part int, before long, doc_id long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's id, ``start``, the number of ids before it, ``n_tokens``, and ``ids``, its ids as little-endian 32-bit numbers."""
    by_rank = np.array([row["id"] for row in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], LITTLE)

    @F.arrow_udf("binary")
    def ids(control: pa.Array, data: pa.Array, count: pa.Array) -> pa.Array:
        return pa.array([by_rank[unpack(c, d, n)].tobytes() for c, d, n in zip(control.to_pylist(), data.to_pylist(), count.to_pylist())], pa.binary())

    tokens = spark.read.parquet(f"{folder}/tokens")
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row for each task that wrote
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"))
    return (tokens.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", ids("control", "data", "n_tokens").alias("ids")))
