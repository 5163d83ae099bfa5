"""Prepares a documents table for training a language model, stage by stage.

Each stage takes what the previous one kept and writes its result to the shared folder: toxic documents
go, of exact copies and of near duplicates one document stays, documents that contain benchmark questions
go, and the rest is encoded into token ids. NULL texts count as empty, of which exact deduplication leaves
one; further columns are carried along, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, decontamination, exact_dedup, ngram_join, toxicity
from marketlens.llm.common import read_documents, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``dropped``.

    Rows without an id stay. Rows that share an id are one document: they stay or go together.
    """
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model, fitted on the labels table, doesn't reject."""
    model = toxicity.fit_on_tables(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model, into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the longest document of those whose texts differ in white space only."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _without(docs, ngram_join.near_duplicates(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that contain no question of the benchmark table."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.contaminated(docs, benchmark))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, with their number and digests of the ids and of the decoded text."""
    return byte_bpe.encoded_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table below ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
