"""The operators applied to the stored tables with their production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import bpe, mixing, quality, ranked_search, toxicity
from aerostar.llm.boilerplate import without_boilerplate
from aerostar.llm.lineage import shared_folder
from aerostar.llm.near_duplicates import near_duplicates
from aerostar.llm.near_vectors import near_vectors
from aerostar.llm.personal_data import KINDS, personal_data
from aerostar.llm.token_files import read_token_files, write_token_files
from aerostar.llm.url_filter import host, judge, path
from aerostar.llm.vector_codes import compress

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUALITY_CUT = 0.5
TOXICITY_CUT = 0.7

# The tree of a training mix: kinds of sites, their languages and the sites themselves.
LEVELS = {"domain": "CASE WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'reference' ELSE 'web' END", "lang": "lang", "source": "source"}
WEIGHTS = {"domain": {"reference": 0.2, "web": 0.8}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}}


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out() -> Column:
    """A fixed third of the documents, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def known_labels(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    return read(spark, sf_dir, "labels").where(~held_out()).select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def judged(docs: DataFrame, score: Column, cut: float) -> DataFrame:
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity after its disguised words are spelled out."""
    docs = read(spark, sf_dir, "documents")
    letters = toxicity.count_trigrams(docs, "text")
    weights = toxicity.fit(docs.select(F.col("doc_id").alias("id"), "text"), known_labels(spark, sf_dir, "toxic"), letters)
    return judged(docs, toxicity.score(F.col("text"), weights, letters, spark), TOXICITY_CUT)


def quality_weights(docs: DataFrame, sf_dir: str):
    return quality.fit(docs.select(F.col("doc_id").alias("id"), "text"), known_labels(docs.sparkSession, sf_dir, "quality"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality by its hashed word n-grams."""
    docs = read(spark, sf_dir, "documents")
    return judged(docs, quality.score(F.col("text"), quality_weights(docs, sf_dir), spark), QUALITY_CUT)


def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids and their decoding, as digests."""
    tokens = tokenizer(spark)
    ids = read(spark, sf_dir, "documents").select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(tokens.spell(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id of its near duplicates; that one is kept."""
    found = near_duplicates(read(spark, sf_dir, "documents"))
    return found.select("doc_id", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return without_boilerplate(read(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As many tokens as the documents hold, dealt to sites and languages by their target weights."""
    docs = read(spark, sf_dir, "documents")
    supply = docs.agg(F.sum(mixing.tokens(F.col("text")))).first()[0] or 0
    return mixing.mix(docs, LEVELS, WEIGHTS, budget=supply).select("doc_id", "lang", "source", "epoch", mixing.tokens(F.col("text")).alias("tokens"))


ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]
# Marks that machine-made filler puts after its words.
UNWANTED_SITES = r"(^|[.-])(casino|bets|pills|adult|spam|ads)([.-]|$)"
FILLER = r"(\*\*\*|%%%|###|\$\$\$).*(\*\*\*|%%%|###|\$\$\$)"


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict: by the site rules, else by the list of addresses on unwanted sites or that served filler."""
    pages = read(spark, sf_dir, "pages")
    listed = pages.where(host(F.col("url")).rlike(UNWANTED_SITES) | F.col("html").rlike(FILLER)).select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    return judge(pages, listed, ALLOWED_SITES, BLOCKED_SITES)


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and places of personal data."""
    found = personal_data(read(spark, sf_dir, "documents"))
    listing = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listing("base"), 256).alias("base_sha256"), listing("spans").alias("spans"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding with its number of near copies; the smallest id of each class is kept."""
    found = near_vectors(read(spark, sf_dir, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's short code and what it loses."""
    return compress(read(spark, sf_dir, "embeddings")).drop("label")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_search.search(ranked_search.index(read(spark, sf_dir, "documents")), read(spark, sf_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum in newly written token files."""
    folder = f"{shared_folder(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_token_files(read(spark, sf_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
