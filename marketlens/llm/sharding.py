"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a score for each key and the highest score takes the record. The scores of the
existing shards do not depend on how many others there are, so a new shard takes records only into
itself and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import read_documents, text_or_empty

SHARDS = 16
_BUCKET_BITS = 12  # buckets per shard in which records are numbered: 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that a key belongs to; a shard gets records in proportion to its weight.

    Ties go to the higher shard number. A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (drawn + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.lit(float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with ``shard`` and a gapless ``slot`` (0, 1, ...) within the shard.

    Slots follow a hash of the key, so a shard is in shuffled order whatever the input's order. They
    come from record counts of small hash ranges and a numbering within each range, which keeps every
    task small however large a shard is. The counts are one row per range, a fixed number. Columns
    of these names are replaced; an empty table gives an empty result.
    """
    place = F.xxhash64(F.col(key), F.lit("slot"))
    bucket = F.shiftrightunsigned(place, 64 - _BUCKET_BITS)
    shard = rendezvous_shard(F.col(key), weights)
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        records.select(shard.alias("_shard"), bucket.alias("_bucket"))
        .groupBy("_shard", "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_shard", "_bucket").orderBy("_place", key)
    return (
        records.drop("shard", "slot")
        .withColumns({"_shard": shard, "_bucket": bucket, "_place": place})
        .withColumn("_number", F.row_number().over(within))
        .join(F.broadcast(offsets), ["_shard", "_bucket"])
        .withColumns({"shard": F.col("_shard"), "slot": F.col("_offset") + F.col("_number") - 1})
        .drop("_shard", "_bucket", "_place", "_number", "_offset")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard into its own folder ``shard=N`` below ``path``, which must not exist yet."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 equal ones, and its shard once a seventeenth is added."""
    text = text_or_empty()
    sizes = read_documents(spark, tables_dir).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(sizes, "doc_id", [1.0] * SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
