"""Large feeds are dealt to more tasks than the session asks for, with a race's rows still together."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from paddock.plans import processed
from paddock.plans.laps import qualifying_to_race_pace


def test_tasks_grow_with_the_feed(spark, monkeypatch):
    monkeypatch.setattr(processed, "ROWS_PER_TASK", 100)
    feed = spark.range(2_000).withColumn("raceId", F.col("id") % 50)
    dealt = processed.by_race(feed)
    assert dealt.rdd.getNumPartitions() == 21
    assert dealt.select("raceId", F.spark_partition_id().alias("task")).distinct().count() == 50
    assert processed.by_race(feed, 32).rdd.getNumPartitions() == 32  # enough already


def test_feeds_dealt_to_unequal_tasks_are_joined_right(spark, monkeypatch):
    """Made-up qualifying and lap times: ten laps per driver and race, so laps get more tasks."""
    monkeypatch.setattr(processed, "ROWS_PER_TASK", 100)
    drivers = spark.range(400).select((F.col("id") % 40).alias("raceId"), F.col("id").alias("driverId"))

    def of(name, rows, **values):
        known = {**{c: F.col(c) for c in rows.columns}, **values, "file_date": F.lit("2024-01-01")}
        fields = processed.FEEDS[name].schema.fields
        return rows.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields], known["file_date"].alias("file_date"))

    laps = drivers.withColumn("lap", F.explode(F.sequence(F.lit(1), F.lit(10))))
    feeds = {"qualifying": of("qualifying", drivers, qualifyId=F.col("driverId"), q1=F.lit("1:20.000")),
             "lap_times": of("lap_times", laps, milliseconds=80_000 + F.col("lap") * 1_000)}
    state = processed.ProcessedState(SimpleNamespace(feed=feeds.get))
    timed = state.lap_times(["race_id", "driver_id", "lap", "milliseconds"])
    assert timed.rdd.getNumPartitions() == 41
    pace = qualifying_to_race_pace(state.qualifying(), timed)
    assert pace.groupBy("best_quali_ms", "best_race_lap_ms").count().collect() == [(80_000, 81_000, 400)]
