"""What the text operators share: the documents table, written intermediate tables, bounded caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_workspace

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def text_or_empty(text: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    Several later steps can then read it without repeating the work, and lost executors cost nothing.
    The shuffle files behind it are freed at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class Remembered(dict):
    """A dictionary that computes missing values and forgets everything beyond ``limit`` entries.

    The limit bounds memory only; a forgotten value is computed again.
    """

    def __init__(self, compute: Callable, limit: int = 700_000):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key: Hashable):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


def tokenizer_file(name: str) -> str:
    """``name`` below the folder that TOKENIZER_DIR names; an absolute path stays as it is."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` neighbouring values."""
    size = max(0, len(values) - width + 1)
    total, odd = np.zeros(size, np.uint64), np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for i in range(width if size else 0):
            total = (total ^ (total >> np.uint64(29))) * odd + values[i : i + size].astype(np.uint64)
        total = (total ^ (total >> np.uint64(32))) * odd
    return total ^ (total >> np.uint64(29))
