"""Exact duplicates: texts that are equal once white space is removed.

Copies are merged in three steps, and the whole normalised text is part of the grouping key in each, so
texts are compared in full and never by digest alone: Spark combines the copies within each input
partition, the groups of one digest are merged under a salt, and the winners of the salts are merged
into one. A group that holds a large share of the corpus therefore reaches any task as a few rows, and
its copies learn which one stays salt by salt.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, text_or_empty

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"
SALTS = 64  # one for each bit of a long
_ID_RANGE = Decimal(10**20)  # wider than the range of a 64-bit id
_ID_TOP = Decimal(2**63)


def normalised(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.regexp_replace(text, WHITE_SPACE, "")


def _digest(content: Column, bits: int = 256) -> Column:
    """SHA-2 in binary form; never NULL, so that joins on it need no extra filter over the text."""
    return F.coalesce(F.unhex(F.sha2(content, bits)), F.lit(b""))


def _rank(chars: Column, key: Column) -> Column:
    """One number that orders the copies of a text: more characters first, then the smaller id.

    A decimal fits Spark's hash aggregation, which a struct would not. A NULL id comes last.
    """
    place = F.coalesce(F.lit(_ID_TOP) - key.cast("decimal(20,0)"), F.lit(Decimal(0)))
    return (chars.cast("decimal(11,0)") * F.lit(_ID_RANGE) + place).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    place = rank % F.lit(_ID_RANGE)
    return F.when(place > 0, (F.lit(_ID_TOP) - place).cast("long"))


def _ranked_chars(rank: Column) -> Column:
    return F.floor(rank / F.lit(_ID_RANGE)).cast("long")


def _salt() -> Column:
    """The part of its group that a document belongs to."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")


def duplicate_groups(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """One row per distinct normalised text: digest, keep_id, keep_chars, group_size and salts.

    ``salts`` has a bit for each salt that the group's documents have.
    ``digest_bits`` is the SHA-2 length. Should two different texts ever share a digest, the full
    comparison finds it and the job stops instead of merging them.
    """
    content = normalised(text_or_empty())
    rows = docs.select(
        _digest(content, digest_bits).alias("digest"),
        content.alias("content"),
        _rank(F.length(text_or_empty()), F.col("doc_id")).alias("rank"),
        _salt().alias("salt"),
    )
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.max("rank").alias("rank"), F.count(F.lit(1)).alias("copies")
    )
    merged = salted.groupBy("digest", "content").agg(
        F.max("rank").alias("rank"),
        F.sum("copies").alias("copies"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
    )
    alone = merged.groupBy("digest").agg(
        F.max("rank").alias("rank"),
        F.sum("copies").alias("copies"),
        F.bit_or("salts").alias("salts"),
        F.count(F.lit(1)).alias("texts"),
    )
    clash = F.raise_error(F.lit("two different texts share a digest; use a longer one"))
    rank = F.when(F.col("texts") > 1, clash.cast("decimal(38,0)")).otherwise(F.col("rank"))
    return alone.select("digest", rank.alias("rank"), F.col("copies").alias("group_size"), "salts").select(
        "digest",
        _ranked_id(F.col("rank")).alias("keep_id"),
        F.coalesce(_ranked_chars(F.col("rank")), F.lit(0)).alias("keep_chars"),
        "group_size",
        "salts",
    )


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays for its text, the group's size and the text's digest.

    NULL texts count as empty; empty texts are copies of each other. Rows that repeat both id and text
    are all reported as kept, as they are one record; ``drop_duplicates`` leaves one of them.
    """
    members = docs.select("doc_id", _digest(normalised(text_or_empty())).alias("digest"), _salt().alias("salt"))
    met = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda salt: F.bit_get("salts", salt) == 1)
    groups = duplicate_groups(docs).withColumn("salt", F.explode(met)).drop("salts")
    return members.join(groups, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    ours = {
        "_digest": _digest(normalised(text_or_empty())),
        "_chars": F.length(text_or_empty()).cast("long"),
        "_id": F.coalesce(F.col("doc_id"), F.lit(0)).cast("long"),
        "_no_id": F.col("doc_id").isNull(),
    }
    winners = duplicate_groups(docs).select(
        F.col("digest").alias("_digest"),
        F.col("keep_chars").alias("_chars"),
        F.coalesce("keep_id", F.lit(0)).alias("_id"),
        F.col("keep_id").isNull().alias("_no_id"),
    )
    keys = list(ours)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("_row"), *[value.alias(name) for name, value in ours.items()])
    once = Window.partitionBy(*keys).orderBy(F.lit(1))  # a record that the table repeats stays once
    return (
        rows.join(winners, keys, "left_semi")
        .withColumn("_copy", F.row_number().over(once))
        .where("_copy = 1")
        .select("_row.*")
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate report over the whole documents table."""
    return duplicate_report(read_documents(spark, tables_dir))
