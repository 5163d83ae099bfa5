"""Publishes the models under a destination: staging and intermediate ones as views, marts as stored tables.

A destination is a folder that the caller names, such as one for production and one for each developer. Each
publication of the marts goes into a folder of its own, and one line in the destination's log then makes it
the one that is read. So readers never see half a table, and nothing stored is deleted.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import marts
from marketlens.plans import models
from marketlens.session import fresh_workspace
from marketlens.sources.store import MONTH_COLUMN, read_table, table_exists, write_monthly, write_table
from marketlens.sources.tables import Tables

Model = Callable[[SparkSession, str], DataFrame]


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fact_frame(spark, tables_dir).select(*marts.FACT_COLUMNS)


def _companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.company_dimension(Tables(spark, tables_dir).company_profiles)


def _sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sector_dimension(Tables(spark, tables_dir).company_profiles)


VIEWS: dict[str, Model] = {
    "stg_prices": models.stage_prices,
    "stg_companies": models.stage_companies,
    "stg_runs": models.stage_runs,
    "int_price_metrics": models.price_metrics,
    "int_trend_metrics": models.trend_metrics,
    "int_volatility_metrics": models.volatility_metrics,
}
TABLES: dict[str, Model] = {"dim_company": _companies, "dim_sector": _sectors, "fct_daily_performance": _fact}
BY_MONTH = {"fct_daily_performance": "price_date"}
LOG_SCHEMA = "version string, published_at timestamp"


def dataset_of(model: str) -> str:
    """The dataset a model belongs to, by the start of its name."""
    return {"stg": "staging", "int": "intermediate"}.get(model.split("_")[0], "marts")


class Destination:
    """The models published under the folder ``root``, built from the raw tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str):
        self.spark, self.tables_dir, self.root = spark, tables_dir, root.rstrip("/")

    def publish(self) -> None:
        """Write the marts anew and define the views; other destinations are not touched."""
        version = uuid.uuid4().hex
        for name, model in TABLES.items():
            rows, path = model(self.spark, self.tables_dir), self._table_path(name, version)
            if name in BY_MONTH:
                write_monthly(rows, path, BY_MONTH[name])
            else:
                write_table(rows, path)
        entry = self.spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
        write_table(entry, f"{self.root}/publications", mode="append")
        for name in VIEWS:
            self.read(name)

    def read(self, model: str) -> DataFrame:
        """A published model. Views are worked out from the raw tables as they are now.

        A view is also defined in the session under :meth:`view_name`; reading it here again makes that name
        see files that have landed since.
        """
        if model in VIEWS:
            rows = VIEWS[model](self.spark, self.tables_dir)
            rows.createOrReplaceTempView(self.view_name(model))
            return rows
        schema = TABLES[model](self.spark, self.tables_dir).schema
        stored = schema.add(MONTH_COLUMN, "date") if model in BY_MONTH else schema
        return read_table(self.spark, self._table_path(model, self._latest()), schema=stored).drop(MONTH_COLUMN)

    def view_name(self, model: str) -> str:
        """The name of a view in SQL, different for every destination."""
        last = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower()
        return f"{last}_{hashlib.sha1(self.root.encode()).hexdigest()[:8]}_{dataset_of(model)}_{model}"

    def _table_path(self, model: str, version: str) -> str:
        return f"{self.root}/{dataset_of(model)}/{model}/{version}"

    def _latest(self) -> str:
        log = f"{self.root}/publications"
        if not table_exists(self.spark, log):
            raise ValueError(f"nothing was published under {self.root}")
        return read_table(self.spark, log, schema=LOG_SCHEMA).agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]


def publish_models(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Publish all models under ``destination`` (default: a new folder) and count the rows that are read back."""
    published = Destination(spark, tables_dir, destination or fresh_workspace(spark, "published"))
    published.publish()

    def counted(name: str, kind: str) -> DataFrame:
        labels = {"dataset": dataset_of(name), "model_name": name, "kind": kind}
        return published.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(*(F.lit(v).alias(k) for k, v in labels.items()), "row_count")

    return reduce(DataFrame.union, [counted(name, "view") for name in VIEWS] + [counted(name, "table") for name in TABLES])
