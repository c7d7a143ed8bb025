"""Tables with a folder per race: few files, written and listed by a suitable number of tasks."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.layout import LISTING_TASKS, run_lakehouse
from paddock.plans.ingest import Loader
from paddock.sinks.writers import folder_tasks
from paddock.sources.feeds import FEEDS
from paddock.sources.readers import LandedTables


@pytest.fixture
def unmerged(spark):
    """A session that leaves small tasks as they are, as on a large table."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def _feed(spark, name):
    """Made-up rows of one feed: 40 entries in each of three races."""
    rows = spark.range(120).withColumn("race", F.col("id") % 3 + 1)
    ids = {"raceId": F.col("race"), "driverId": F.col("id"), "qualifyId": F.col("id"), "resultId": F.col("id")}
    return rows.select(*[ids.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FEEDS[name].schema.fields],
                       F.lit("2024-01-01").alias("file_date"))


def _files_by_race(spark, name, folder, mode):
    _feed(spark, name).write.parquet(f"{folder}/{name}.parquet")
    loader = Loader(spark, LandedTables(spark, str(folder)), run_lakehouse(spark, "race_folders"))
    loader.ingest(name, ["2024-01-01"], mode)
    stored = spark.table(loader.table_name(name)).select("race_id", F.input_file_name().alias("file")).groupBy(
        "race_id").agg(F.count_distinct("file"), F.count("*"))
    return sorted(tuple(r) for r in stored.collect())


def test_qualifying_of_a_race_is_one_file(unmerged, tmp_path):
    assert _files_by_race(unmerged, "qualifying", tmp_path, "upsert") == [(1, 1, 40), (2, 1, 40), (3, 1, 40)]


def test_folders_are_listed_by_few_tasks_unless_the_session_says_otherwise(spark):
    lake = run_lakehouse(spark, "listing")
    before = spark.conf.get(LISTING_TASKS, None)
    try:
        spark.conf.unset(LISTING_TASKS)
        lake.ensure(spark, "processed")
        assert int(spark.conf.get(LISTING_TASKS)) == 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(LISTING_TASKS, "7")
        lake.ensure(spark, "processed")
        assert spark.conf.get(LISTING_TASKS) == "7"
    finally:
        spark.conf.set(LISTING_TASKS, before) if before else spark.conf.unset(LISTING_TASKS)


@pytest.mark.parametrize("mode", ["upsert", "replace_partitions"])
def test_small_races_are_written_by_all_cores(spark, tmp_path, mode):
    _feed(spark, "results").write.parquet(f"{tmp_path}/results.parquet")
    loader = Loader(spark, LandedTables(spark, str(tmp_path)), run_lakehouse(spark, "all_cores"))
    assert loader.batch("results", ["2024-01-01"], mode).rdd.getNumPartitions() == folder_tasks(spark)


def test_races_that_share_a_folder_share_its_file(unmerged, tmp_path):
    _feed(unmerged, "results").write.parquet(f"{tmp_path}/results.parquet")
    loader = Loader(unmerged, LandedTables(unmerged, str(tmp_path)), run_lakehouse(unmerged, "shared"), race_bucket_size=100)
    loader.ingest("results", ["2024-01-01"])
    folder = Path(loader.lake.path("processed", "results").removeprefix("file:"))
    assert len(list(folder.glob("race_bucket=0/*.parquet"))) == 1
    assert loader.read("results").count() == 120


# Races per folder of the processed tables and of the race results.
@pytest.mark.parametrize("job, loaded, mart", [
    ("calculated_results_incremental", 100, 100),
    ("driver_standings_incremental", 100, 100),
    ("constructor_standings_incremental", 100, 100),
    ("incremental_equivalence_check", 100, 100),
    ("refresh_presentation", 100, None),
    ("repair_presentation", 100, 100),
    ("withdraw_delivery", 100, 100),
])
def test_jobs_make_few_folders_where_results_do_not_depend_on_them(monkeypatch, job, loaded, mart):
    made = []

    class Stopped(Exception):
        pass

    def refresher(spark, source, lake, **sizes):
        made.append((sizes.get("loaded_bucket_size") or sizes["race_bucket_size"], sizes["race_bucket_size"]))
        raise Stopped

    monkeypatch.setattr(jobs, "_loader", lambda spark, tables, label, size=None: made.append(size) or SimpleNamespace(
        source=None, lake=None))
    monkeypatch.setattr(jobs, "Refresher", refresher)
    with pytest.raises(Stopped):
        getattr(jobs, job)(None, "")
    assert made == [loaded, (loaded, mart)]
