"""A model of whether a symbol's close rises on its next trading day, from that day's indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["return_1", "return_5", "return_20", "intraday", "from_ma_20", "from_ma_50", "volatility"]
_LIMIT = 100.0  # percent; single absurd prices must not steer the model


def direction_features(panel: DataFrame) -> DataFrame:
    """Features of every indicator row, and ``rose``: whether the next close is higher (NULL on the last day).

    Every feature comes from the row and those before it. Missing ones are 0, the value that tells nothing.
    """
    days = Window.partitionBy("stock_symbol").orderBy("price_date")
    close = F.col("close_price").cast("double")

    def change(to, since):
        percent = F.coalesce(F.try_divide(to - since, since) * 100, F.lit(0.0))
        return F.greatest(F.lit(-_LIMIT), F.least(F.lit(_LIMIT), percent))

    features = {
        "return_1": change(close, F.lag(close, 1).over(days)),
        "return_5": change(close, F.lag(close, 5).over(days)),
        "return_20": change(close, F.lag(close, 20).over(days)),
        "intraday": change(close, F.col("open_price").cast("double")),
        "from_ma_20": change(close, F.col("ma_20").cast("double")),
        "from_ma_50": change(close, F.col("ma_50").cast("double")),
        "volatility": F.least(F.lit(_LIMIT), F.coalesce("volatility_20d", F.lit(0.0))),
    }
    return panel.select(
        "stock_symbol", "price_date", "close_price", *(value.alias(name) for name, value in features.items()),
        (F.lead(close, 1).over(days) > close).alias("rose"), F.lead("price_date", 1).over(days).alias("_next_date"),
    )


def fit_direction(features: DataFrame, before: dt.date) -> PipelineModel:
    """Logistic regression over all rows whose next trading day is before ``before``, trained where the rows are."""
    known = features.where((F.col("_next_date") < F.lit(before)) & F.col("rose").isNotNull()).withColumn("label", F.col("rose").cast("double"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", maxIter=20, regParam=0.001, probabilityCol="_probability", predictionCol="_class", rawPredictionCol="_margin"),
    ]
    return Pipeline(stages=stages).fit(known)


def predict_direction(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The probability that the next close is higher, the prediction, and what happened."""
    chance = F.get(vector_to_array("_probability"), F.lit(1))
    return model.transform(features).select(
        "stock_symbol", "price_date", "close_price", chance.alias("probability"), (chance >= 0.5).alias("predicted_rise"), "rose"
    )


def direction_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: known outcomes, the share predicted right, and the share of the more frequent outcome."""
    known = predictions.where("rose IS NOT NULL")
    rises = F.avg(F.col("rose").cast("double"))
    right = F.avg((F.col("rose") == F.col("predicted_rise")).cast("double"))
    return known.agg(F.count(F.lit(1)).alias("days"), right.alias("accuracy"), F.greatest(rises, 1 - rises).alias("base_rate"))
