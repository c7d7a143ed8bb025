"""Stored summaries of seasons, from which any run of seasons is described.

Each delivery leaves a few small rows behind, one per season: a sketch of its
drivers, the number of its laps and a sketch of their times. Sketches of several
deliveries and seasons can be merged, so a span of seasons is described without
reading results or laps again, and a new delivery is added without reading old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.layout import Lakehouse

DRIVER_SKETCH = 14  # distinct drivers: a standard error of under 1 %
TIME_SKETCH = 1_000  # lap times: places are off by some 0.3 % of all laps
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


class SeasonSummaries:
    """Summaries kept under ``lake``, in one folder per delivery; adding a delivery again replaces its own.

    Deliveries have to be added in date order, as a race counts for the season that its
    first delivery names. What arrives before its race waits under the race's id.
    """

    def __init__(self, spark: SparkSession, lake: Lakehouse):
        self.spark = spark
        self.races_path = lake.path("presentation", "season_races")
        self.path = lake.path("presentation", "season_summaries")

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.repartition("file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("file_date").parquet(path)

    def seasons(self) -> DataFrame:
        """``race_id`` and ``race_year`` of every race delivered so far."""
        stored = self.spark.read.schema("race_id bigint, race_year int, file_date string").parquet(self.races_path)
        first = F.min(F.struct("file_date", "race_year"))
        return stored.groupBy("race_id").agg(first.alias("_first")).select("race_id", "_first.race_year")

    def add(self, source, file_dates) -> None:
        """Summarise the results, laps and races of some deliveries."""
        self._write(source.deliveries("races", file_dates).where("raceId IS NOT NULL").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "file_date"), self.races_path)
        results = source.deliveries("results", file_dates).select("file_date", "raceId", "driverId").distinct()
        laps = source.deliveries("lap_times", file_dates).distinct()
        rows = results.select("file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver"),
                              F.lit(0).alias("lap"), F.lit(None).cast("bigint").alias("ms")).unionByName(
            laps.select("file_date", F.col("raceId").alias("race_id"), F.lit(None).cast("bigint").alias("driver"),
                        F.lit(1).alias("lap"), F.col("milliseconds").cast("bigint").alias("ms")))
        placed = rows.join(self.seasons().withColumn("known", F.lit(True)), "race_id", "left") \
            .withColumn("race_id", F.when(F.col("known").isNull(), F.col("race_id")))
        self._write(placed.groupBy("file_date", "race_year", "race_id").agg(
            F.hll_sketch_agg("driver", DRIVER_SKETCH).alias("drivers"), F.sum("lap").alias("laps"),
            F.kll_sketch_agg_bigint("ms", TIME_SKETCH).alias("times")), self.path)

    def profiles(self, length: int = 10) -> DataFrame:
        """Drivers, laps and lap-time percentiles of every ``length`` seasons in a row."""
        seasons = self.seasons()
        stored = self.spark.read.schema("race_year int, race_id bigint, drivers binary, laps bigint, times binary, "
                                        "file_date string").parquet(self.path)
        waited = stored.where("race_id IS NOT NULL").drop("race_year").join(seasons, "race_id")
        merged = stored.where("race_id IS NULL").unionByName(waited).where("race_year IS NOT NULL") \
            .groupBy("race_year").agg(F.hll_union_agg("drivers").alias("drivers"), F.sum("laps").alias("laps"),
                                      F.kll_merge_agg_bigint("times").alias("times"))
        spans = seasons.agg(F.min("race_year").alias("low"), F.max("race_year").alias("high")) \
            .where(F.col("high") - F.col("low") >= length - 1) \
            .select(F.explode(F.sequence("low", F.col("high") - (length - 1))).alias("first_season"))
        years = spans.select("first_season", F.explode(F.sequence(
            "first_season", F.col("first_season") + (length - 1))).alias("race_year"))
        out = years.join(merged, "race_year", "left").groupBy("first_season").agg(
            F.hll_union_agg("drivers").alias("drivers"), F.coalesce(F.sum("laps"), F.lit(0)).alias("laps"),
            F.kll_merge_agg_bigint("times").alias("times"))
        timed = F.kll_sketch_get_n_bigint("times") > 0
        return out.select(
            "first_season", (F.col("first_season") + (length - 1)).alias("last_season"),
            F.coalesce(F.hll_sketch_estimate("drivers"), F.lit(0)).cast("bigint").alias("drivers"), "laps",
            *[F.when(timed, F.kll_sketch_get_quantile_bigint("times", F.lit(q))).cast("int").alias(name)
              for name, q in PERCENTILES.items()])
