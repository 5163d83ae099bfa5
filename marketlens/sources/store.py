"""Parquet table store: the sink of every model and of the loaders.

Tables are folders of Parquet files. Large tables are partitioned by month so that an incremental
change rewrites only the months it touches (dynamic partition overwrite). Writes are single-writer and
not atomic across partitions; a rerun of the same step rewrites the same partitions with the same
rows, which is what makes the jobs resumable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MONTH_COLUMN = "month_start"
DAY_COLUMN = "day"
PERIOD_COLUMNS = {"month": MONTH_COLUMN, "day": DAY_COLUMN}


def period_of(date: Column, period: str) -> Column:
    """The partition value of a date: the first day of its month, or the day itself."""
    return F.trunc(date, "month") if period == "month" else date


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add the partition column: the first day of ``date_col``'s month."""
    return df.withColumn(MONTH_COLUMN, F.trunc(F.col(date_col), "month"))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    compression: str | None = None,
) -> None:
    """Write a table; ``compression`` names a Parquet codec other than the session's."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered_by_month(df: DataFrame, date_col: str) -> DataFrame:
    """Rows grouped by month for a partitioned write, sorted by date inside each file.

    The rebalance hint hashes rows by month but lets adaptive execution split a month that is larger
    than the advisory partition size, so no single task writes a whole month of a large table.
    """
    return with_month(df, date_col).hint("rebalance", MONTH_COLUMN).sortWithinPartitions(MONTH_COLUMN, date_col)


def write_monthly(df: DataFrame, path: str, date_col: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by month of ``date_col``, rows clustered by that date."""
    write_table(clustered_by_month(df, date_col), path, [MONTH_COLUMN], mode)


def overwrite_months(df: DataFrame, path: str, date_col: str) -> None:
    """Replace only the month partitions present in ``df``; other months stay as they are."""
    overwrite_periods(df, path, date_col, "month")


def write_periods(df: DataFrame, path: str, date_col: str, period: str = "month") -> None:
    """Replace the whole table with ``df`` partitioned by month (or day) of ``date_col``."""
    column = PERIOD_COLUMNS[period]
    staged = df.withColumn(column, period_of(F.col(date_col), period)).hint("rebalance", column)
    write_table(staged.sortWithinPartitions(column, date_col), path, [column])


def overwrite_periods(df: DataFrame, path: str, date_col: str, period: str = "month") -> None:
    """Replace only the month (or day) partitions present in ``df``; the others stay as they are.

    Rows are rebalanced by partition value, so adaptive execution splits a large period across tasks.
    """
    column = PERIOD_COLUMNS[period]
    staged = (
        df.withColumn(column, period_of(F.col(date_col), period))
        .hint("rebalance", column)
        .sortWithinPartitions(column, date_col)
    )
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
