"""Readers of the raw tables with declared schemas (no inference, so types never drift)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema.

    Parquet column pruning and filter pushdown apply to whatever the caller selects and filters.
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def scan_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read only ``columns`` of a raw table."""
    return read_raw(spark, tables_dir, name).select(*columns)


class Tables:
    """Lazy access to the raw tables in one folder: ``Tables(spark, d).price_bars``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.dir, name)
        raise AttributeError(name)
