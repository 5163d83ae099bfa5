"""Loads that must be complete or must not repeat anything: required profiles and ticker news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import workspace
from marketlens.sources import files
from marketlens.sources.store import read_table, table_exists, write_table
from marketlens.sources.tables import Tables

PROFILE_RECORD_COLUMNS = ["symbol", "fetched_at", "long_name", "sector", "industry", "market_cap", "country"]
NEWS_COLUMNS = ["article_id", "symbol", "published_at", "fetched_at", "source", "headline", "sentiment_score", "row_id"]
NEWS_HOURS = 14 * 24  # how far back each fetch of the news feed reaches


def load_required_profiles(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Load the latest profile record of each symbol in ``keys`` (default: of every symbol that has one).

    A record is a response that is a JSON object. If any key has none, the job stops with an error that
    names all such keys, before anything is written.
    """
    payloads = Tables(spark, tables_dir).profile_payloads
    objects = payloads.where(files.parse_object(F.col("payload"))[1])
    records = objects.groupBy("symbol").agg(F.max(F.struct("fetched_at", "payload")).alias("_r")).select("symbol", "_r.*")
    if keys is not None:
        wanted = spark.createDataFrame([(key,) for key in keys], "symbol string").distinct()
        missing = sorted(row["symbol"] for row in files.missing_keys(wanted, records, "symbol").collect())
        if missing:
            raise ValueError(f"no profile record for {', '.join(missing)}")
        records = records.join(wanted, "symbol", "left_semi")
    path = f"{workspace(spark, tables_dir, 'required_profiles')}/profiles"
    write_table(files.flatten_profile_payloads(records).select(*PROFILE_RECORD_COLUMNS), path)
    return read_table(spark, path)


def new_articles(news: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The first delivery of each (article, symbol) that ``stored`` doesn't hold yet.

    A delivery counts if the article was published within the 14 days before the fetch.
    """
    age = F.unix_micros("fetched_at") - F.unix_micros("published_at")
    counted = news.where(age.between(0, NEWS_HOURS * 3_600_000_000))
    first = F.struct(-F.unix_micros("fetched_at"), F.col("row_id"))
    values = F.max_by(F.struct(*NEWS_COLUMNS[2:]), first).alias("_v")
    articles = counted.groupBy("article_id", "symbol").agg(values).select("article_id", "symbol", "_v.*")
    if stored is None:
        return articles
    known = stored.select(F.col("article_id").alias("_article"), F.col("symbol").alias("_symbol"))
    same = F.col("article_id").eqNullSafe(F.col("_article")) & F.col("symbol").eqNullSafe(F.col("_symbol"))
    return articles.join(known, same, "left_anti")


def ingest_ticker_news(spark: SparkSession, tables_dir: str, until: str | None = None) -> DataFrame:
    """Append the articles that are new to the news table, from fetches up to ``until`` (default: all).

    What the table holds is never added again, so a run after a stop, or over the same fetches, completes
    the table and changes nothing else.
    """
    news = Tables(spark, tables_dir).news_articles
    if until is not None:
        news = news.where(F.col("fetched_at") <= F.lit(until).cast("timestamp"))
    path = f"{workspace(spark, tables_dir, 'ticker_news')}/news"
    stored = read_table(spark, path) if table_exists(spark, path) else None
    write_table(new_articles(news, stored), path, mode="append")
    return read_table(spark, path, NEWS_COLUMNS)


TICKER_NEWS_SQL = """SELECT article_id, symbol, published_at, fetched_at, source, headline, sentiment_score, row_id
FROM news_articles
WHERE published_at BETWEEN fetched_at - INTERVAL 336 HOUR AND fetched_at
QUALIFY row_number() OVER (PARTITION BY article_id, symbol ORDER BY fetched_at, row_id DESC) = 1"""
