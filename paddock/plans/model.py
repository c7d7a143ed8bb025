"""Predicting classified finishing positions.

Features, built with Spark from processed tables:

* ``grid``: the starting slot (a pit-lane start, slot 0, counts as behind the last slot of its race);
* ``quali_gap``: the driver's best qualifying lap over the race's best, 1.0 for the fastest,
  with ``has_quali`` telling whether the race had qualifying times;
* ``form``: the driver's mean finishing order in earlier races of the same season
  (0 with ``has_form`` = 0 in a season's first race). Keeping form within a season keeps
  each window to one driver's season, never a whole career.

A gradient-boosted tree regressor from Spark ML is fitted on every season before the
latest one and scores the latest. Training and scoring are distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms

FEATURES = ["grid_slot", "quali_gap", "has_quali", "form", "has_form"]


def finish_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per classified result with the features above and the finishing position as label."""
    r = results.join(races.select("race_id", "race_year", "round", "race_timestamp"), "race_id")
    last_slot = F.max("grid").over(Window.partitionBy("race_id"))
    r = r.withColumn("grid_slot", F.when(F.col("grid") > 0, F.col("grid")).otherwise(last_slot + 1)
                     .cast("double"))
    best = qualifying.select("race_id", "driver_id", F.least(lap_time_ms("q1"), lap_time_ms("q2"),
                                                             lap_time_ms("q3")).alias("best_ms")) \
        .groupBy("race_id", "driver_id").agg(F.min("best_ms").alias("best_ms"))
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    gaps = best.join(pole, "race_id").select("race_id", "driver_id",
                                             (F.col("best_ms") / F.col("pole_ms")).alias("quali_gap"))
    r = r.join(gaps, ["race_id", "driver_id"], "left")
    season = Window.partitionBy("driver_id", "race_year").orderBy("round", "race_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    form = F.avg("position_order").over(season)
    r = r.withColumn("form", form)
    return r.select(
        "result_id", "race_id", "driver_id", "race_year", "round", "grid_slot",
        F.coalesce("quali_gap", F.lit(1.0)).alias("quali_gap"),
        F.col("quali_gap").isNotNull().cast("double").alias("has_quali"),
        F.coalesce("form", F.lit(0.0)).alias("form"),
        F.col("form").isNotNull().cast("double").alias("has_form"),
        F.col("position").cast("double").alias("position"))


def finish_position_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                          max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Fit on all seasons before the latest; predicted and actual places of the latest season's finishers."""
    data = finish_features(results, races, qualifying).filter(F.col("position").isNotNull())
    latest = data.agg(F.max("race_year")).scalar()
    train = data.filter(F.col("race_year") < latest)
    test = data.filter(F.col("race_year") == latest)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="position", predictionCol="predicted_position",
                       maxIter=max_iter, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(test)
    return scored.select("race_id", "driver_id", "race_year", "round", "grid_slot", "quali_gap", "form",
                         F.col("position").cast("int").alias("position"), "predicted_position",
                         F.abs(F.col("predicted_position") - F.col("position")).alias("abs_error"))
