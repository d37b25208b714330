"""Vector codes, ranked search and token files, each against a plain Python version. All texts and vectors are made up."""

import hashlib
import math
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aerostar.llm import ranked_search, token_files, vector_codes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = [None, "", "  ", "the cat", "The CAT sat. the cat", "ÄÖ äö x", "a,b;a", "<|endoftext|>it's  2024!!\x1cx y\r\n", "x" * 5000, "the cat"]


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def compressed(vectors, parts=8, entries=16, rounds=6):
    """(code, error) of each vector and the codebooks' digest, by exhaustive search."""
    size = len(vectors[0]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * size:(p + 1) * size]] for v in vectors] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            members = {}
            for v in part:
                members.setdefault(nearest(v, book)[1], []).append(v)
            for i, near in members.items():
                book[i] = [sum(x) // len(near) for x in zip(*near)]
    found = [[nearest(part[i], book) for part, book in zip(cut, books)] for i in range(len(vectors))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], digest


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("count", [3, 200])
def test_vector_codes_equal_exhaustive_search(spark, count):
    rng = np.random.default_rng(count)
    good = np.round(rng.normal(size=(count, 16)), 2).astype(np.float32)
    good[1] = good[0]
    labels = [None if i % 7 == 0 else i % 3 for i in range(count)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 16, [nan] * 16, [inf] + [0.0] * 15, [0.0] * 8, [0.0] * 3, [3e38] * 16]
    rows = [(i + 10, v.tolist(), label) for i, (v, label) in enumerate(zip(good, labels))] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in vector_codes.compress(spark.createDataFrame(rows, VECTORS)).collect()}
    codes, digest = compressed([list(map(float, v)) for v in good])
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == {i + 10: c for i, c in enumerate(codes)}
    assert {r["codebooks_sha256"] for r in found.values()} == {digest}
    errors = Counter()
    for label, (_, error) in zip(labels, codes):
        errors[label] += error
    assert all(r["label_error"] == errors[r["label"]] for r in found.values())


def test_search_for_the_nearest_entry_keeps_ties_and_large_numbers():
    rng = np.random.default_rng(1)
    for spread in (2, 2**25):
        parts, book = rng.integers(-spread, spread, (500, 8)), rng.integers(-spread, spread, (16, 8))
        book[9] = book[4]
        index, distance = vector_codes.nearest(parts, book)
        assert list(zip(distance.tolist(), index.tolist())) == [nearest(p, book.tolist()) for p in parts.tolist()]


def test_no_vectors_have_no_codes(spark):
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1)], VECTORS)).count() == 0


def ranked(docs, queries, most=10):
    """The best documents of each query, by scoring every document."""
    split = lambda text: TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    terms = {i: Counter(split(t)) for i, t in docs if split(t)}
    documents, length = len(terms), sum(c.total() for c in terms.values())
    out = []
    for query, text in queries:
        scores = Counter()
        for term in set(split(text)):
            holders = [i for i in terms if term in terms[i]]
            weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(holders) + 1)))
            for i in holders:
                times, m = terms[i][term], 10 + 90 * terms[i].total() * documents // length
                scores[i] += weight * (1_000_000_000 * times // (1000 * times + 8 * m))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:most]
        out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    return sorted(out)


DOCS = "doc_id long, text string, item_id string"


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_IN_A_BUNDLE", 10)
    rng = random.Random(3)
    word = lambda: f"w{int(rng.paretovariate(0.5)) % 300}"
    texts = TEXTS + [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    texts += [texts[20]] * 15
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    queries = [(i, t) for i, t in enumerate([None, "", "unknown", "THE the Cat", "w1", "äö x"] + texts[30:60])]
    df = spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(5)
    found = ranked_search.search(ranked_search.index(df), spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(docs, queries)


def test_ranked_search_over_nothing(spark):
    none, queries = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "cat")], "item_id long, text string")
    some = spark.createDataFrame([(1, "cat", "")], DOCS)
    assert ranked_search.search(ranked_search.index(none), queries).count() == 0
    assert ranked_search.search(ranked_search.index(some), queries.limit(0)).count() == 0


def test_streams_return_what_was_packed():
    for size in (0, 1, 4, 5, 1000):
        values = np.random.default_rng(size).integers(0, 2**32, size) >> np.random.default_rng(size).integers(0, 32, size)
        control, data = token_files.pack(values)
        assert len(control) == -(-size // 4) and (token_files.unpack(control, data, size) == values).all()


def test_token_files_hold_the_librarys_ids_in_order(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("abc '\n\t,.é😀1Í") for _ in range(rng.randrange(80))) for _ in range(300)]
    docs = [(7 * i - 100, t, "clash") for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string, ids string").repartition(6), folder, VOCABULARY, 1)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, folder).collect()}
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for i, text, _ in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[i]["start"], found[i]["n_tokens"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    # The commonest ids take one byte: fewer than two bytes an id with their control bits.
    size = sum(len(r["control"]) + len(r["data"]) for r in spark.read.parquet(f"{folder}/tokens").collect())
    assert size < 2 * start


def test_new_words_share_a_call_of_the_library():
    words, calls = token_files.Words(VOCABULARY), []

    class Counted:
        def __init__(self, library):
            self.library = library

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.library, name)

    library, words.library = words.library, Counted(words.library)
    texts = ["Tea 4 two, A1 b2 it's", "", "É <|endoftext|> A1 tea", " ".join(f"x{i}" for i in range(300))]
    for _ in range(2):  # with new words, and with known ones
        ids, counts = words.encode(pa.array(texts))
        expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(map(len, expected))
    assert len(calls) <= 2


def test_token_files_of_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, VOCABULARY, 1)
    assert token_files.read_token_files(spark, folder).count() == 0
