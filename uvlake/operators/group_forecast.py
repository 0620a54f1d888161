"""One UV forecast per group of rows, such as a station or the history before a month.

Each group's rows are first reduced to distinct features with mean label and weight, so
a task holds days and hours of one group and never its raw rows. A model is one row of
a table: the scaler and the forest of a group are stored and read together.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uvlake.functions.forest import fit_forest, predict_forest
from uvlake.operators import forecast as FC

_NUMBERS = T.ArrayType(T.DoubleType())
MODEL_FIELDS = [T.StructField("center", _NUMBERS), T.StructField("scale", _NUMBERS),
                T.StructField("lowest", T.DoubleType()), T.StructField("highest", T.DoubleType()),
                T.StructField("training_rows", T.LongType()), T.StructField("mean_label", T.DoubleType()),
                T.StructField("feature", T.ArrayType(T.IntegerType())), T.StructField("cut", _NUMBERS),
                T.StructField("value", _NUMBERS)]

RESULTS = ["prediction", "training_rows", "mean_label"]


def weighted_rows(train: DataFrame, group: str) -> DataFrame:
    """Per group and features: total, lowest and highest label, and the number of rows as weight."""
    return (train.groupBy(group, *FC.FEATURES)
            .agg(F.sum(FC.LABEL).alias("total"), F.count(F.lit(1)).cast("double").alias(FC.WEIGHT),
                 F.min(FC.LABEL).alias("lowest"), F.max(FC.LABEL).alias("highest")))


def fit_groups(weighted: DataFrame, group: str, trees: int = FC.NUM_TREES, depth: int = FC.MAX_DEPTH,
               max_bins: int = FC.MAX_BINS, seed: int = FC.SEED) -> DataFrame:
    """One model per group: features centred and scaled, then a regression forest."""
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(FC.FEATURES)
        features, weight = rows[FC.FEATURES].to_numpy(float), rows[FC.WEIGHT].to_numpy()
        center = np.average(features, axis=0, weights=weight)
        spread = np.sqrt(np.average((features - center) ** 2, axis=0, weights=weight))
        scale = np.where(spread > 0, spread, 1.0)
        label = rows["total"].to_numpy() / weight
        forest = fit_forest((features - center) / scale, label, weight, trees, depth, max_bins, seed)
        return pd.DataFrame([{group: key[0], "center": center, "scale": scale, "lowest": rows["lowest"].min(),
                              "highest": rows["highest"].max(), "training_rows": int(weight.sum()),
                              "mean_label": rows["total"].sum() / weight.sum(), **forest}])

    schema = T.StructType([T.StructField(group, weighted.schema[group].dataType), *MODEL_FIELDS])
    return weighted.groupBy(group).applyInPandas(fit, schema)


def score_groups(models: DataFrame, rows: DataFrame, group: str) -> DataFrame:
    """``rows`` whose group has a model, with its ``prediction``, ``training_rows`` and ``mean_label``.

    Each combination of features is predicted once per group, then joined back.
    """
    def predict(model: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if model.empty or asked.empty:
            return asked.iloc[:0].assign(prediction=0.0, training_rows=0, mean_label=0.0)
        forest = model.iloc[0]
        features = (asked[FC.FEATURES].to_numpy(float) - forest["center"]) / forest["scale"]
        trees = len(forest["value"]) // (2 ** (FC.MAX_DEPTH + 1) - 1)
        prediction = predict_forest(forest, features, trees)
        return asked.assign(prediction=prediction.clip(forest["lowest"], forest["highest"]),
                            training_rows=forest["training_rows"], mean_label=forest["mean_label"])

    asked = rows.select(group, *FC.FEATURES).distinct()
    schema = T.StructType([*asked.schema.fields, T.StructField("prediction", T.DoubleType()),
                           T.StructField("training_rows", T.LongType()), T.StructField("mean_label", T.DoubleType())])
    predicted = models.groupBy(group).cogroup(asked.groupBy(group)).applyInPandas(predict, schema)
    named = predicted.toDF(*[f"_{name}" for name in asked.columns], *RESULTS)
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in asked.columns]
    return rows.join(named, same).select(*rows.columns, *RESULTS)


def group_errors(scored: DataFrame, group: str) -> DataFrame:
    """Mean squared error per group: of the model, and of always predicting the training mean."""
    def squared(column: str) -> Column:
        return F.avg(F.pow(F.col(FC.LABEL) - F.col(column), 2))
    return scored.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), squared("prediction").alias("mse"),
                                     squared("mean_label").alias("mean_predictor_mse"))


def with_month(rows: DataFrame) -> DataFrame:
    """Training rows with the first day of their ``month``."""
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("day_ordinal").cast("int") - dt.date(1970, 1, 1).toordinal())
    return rows.withColumn("month", F.trunc(day, "month"))


def earlier_rows(rows: DataFrame) -> DataFrame:
    """The weighted rows before each ``month`` of ``rows``, under that month.

    The months are a dozen rows for each year of history, so they are broadcast.
    """
    months = rows.select(F.col("month").alias("later")).distinct()
    return (weighted_rows(rows, "month").join(F.broadcast(months), F.col("month") < F.col("later"))
            .drop("month").withColumnRenamed("later", "month"))
