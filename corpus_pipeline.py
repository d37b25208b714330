"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes all documents that the one before it kept and returns a
DataFrame; ``run`` writes it as Parquet and reads it again for the next one.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm import mixing, queries, quality
from aerostar.llm.boilerplate import without_boilerplate
from aerostar.llm.lineage import shared_folder
from aerostar.llm.near_duplicates import near_duplicates


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = queries.quality_weights(docs, sf_dir)
    return docs.where(quality.score(F.col("text"), weights, spark) >= queries.QUALITY_CUT)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many of them."""
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    copies = near_duplicates(docs).where("doc_id != component").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, some of them repeated so that sites and languages reach their target weights."""
    return mixing.mix(docs, queries.LEVELS, queries.WEIGHTS).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they stand for."""
    tokens = queries.tokenizer(spark)
    ids = docs.select("doc_id", "lang", "source", tokens.encode(F.col("text")).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long")).withColumn("decoded", tokens.decode(F.col("ids")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over all documents. What each stage keeps stays in the shared checkpoint folder."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
