"""Every corpus query and pipeline stage on a small folder of tables, and on empty ones. All rows are made up for the test."""

import random

import pytest

import corpus_pipeline
from aerostar.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}
QUERIES = {
    "doc_id": ["toxic_documents", "document_quality", "tokenized_documents", "near_duplicate_documents", "documents_without_boilerplate",
               "documents_with_personal_data", "stored_token_ids"],
    "page_id": ["judged_pages"],
    "vec_id": ["linked_vectors"],
}


def tables():
    rng = random.Random(0)
    text = lambda n: " ".join(rng.choice(["river", "stone", "night", "train", "paper", "green", "seven", "cloud"]) + str(rng.randrange(30)) for _ in range(n))
    good = [text(60) for _ in range(60)]
    bad = ["$$$ buy buy now!!! " * 10 + text(5) for _ in range(30)]
    texts = [*good, *bad, None, "", good[0], good[0] + " end", "mail me at ann@example.com"]
    docs = [(i, t, ["en", "de", None][i % 3], ["src1", "web9"][i % 2], len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), int(60 <= i < 90)) for i in range(0, 90)]
    pages = [(1, "http://Casino.example.net/a?b", "x"), (2, "https://a.org/fr/", None), (3, None, ""), (4, "no address", "y")]
    vectors = [(i, [float(rng.random()) for _ in range(16)], i % 2) for i in range(30)] + [(30, None, 1)]
    return {"documents": docs, "labels": labels, "pages": pages, "embeddings": vectors, "benchmark": [(1, good[3]), (2, None)]}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    made = {"filled": tables(), "empty": {name: [] for name in SCHEMAS}}
    for kind, rows in made.items():
        folder = made[kind] = str(tmp_path_factory.mktemp(kind))
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows[name], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return made


@pytest.mark.parametrize("key,name", [(key, name) for key, names in QUERIES.items() for name in names])
def test_a_query_returns_every_row_once(spark, folders, key, name):
    table = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}[key]
    found = getattr(queries, name)(spark, folders["filled"])
    assert sorted(r[0] for r in found.select(key).collect()) == [row[0] for row in tables()[table]]
    assert getattr(queries, name)(spark, folders["empty"]).count() == 0


def test_queries_that_return_other_rows(spark, folders):
    assert queries.compressed_vectors(spark, folders["filled"]).count() == 30
    best = queries.ranked_documents(spark, folders["filled"]).where("rank = 1").collect()
    assert [(r["item_id"], r["doc_id"]) for r in best] == [(1, 3)]
    assert queries.mixed_documents(spark, folders["filled"]).count() > 0
    for name in ("compressed_vectors", "ranked_documents", "mixed_documents"):
        assert getattr(queries, name)(spark, folders["empty"]).count() == 0


def test_the_pipeline_drops_bad_texts_and_copies(spark, folders):
    docs = queries.read(spark, folders["filled"], "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folders["filled"])
        assert docs.columns == SCHEMAS["documents"].replace(" long", "").replace(" string", "").split(", ")
    found = corpus_pipeline.run(spark, folders["filled"]).collect()
    kept = {r["doc_id"] for r in found}
    assert not kept & set(range(60, 90)) and not kept & {92, 93} and len(kept & set(range(60))) >= 57
    assert all(r["n_tokens"] == len(r["ids"]) for r in found)


def test_the_pipeline_takes_no_documents(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0
