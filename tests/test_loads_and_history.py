"""Loads, row changes, history and incremental marts match their SQL statements over the landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.layout import run_lakehouse
from paddock.plans import  reference_history, reports
from paddock.plans.processed_sql import (DELETE_RESULTS_WHERE_SQL, INGESTED_TABLE_SQL, RESCORE_IN_PLACE_SQL,
                                         RESULTS_APPEND_LOG_SQL, RESULTS_AS_OF_DELIVERY_SQL,
                                         RESULTS_REPLACE_PARTITIONS_SQL)

from .conftest import duck


def test_counts_of_stored_tables(spark, sf001):
    replay = {r.table: r.rows for r in jobs.replay_deliveries(spark, sf001).collect()}
    full = {r.table: r.rows for r in jobs.rebuild_processed_full(spark, sf001).collect()}
    single = {r.table: r.rows for r in jobs.ingest_delivery(spark, sf001).collect()}
    con = duck(sf001)
    want = {name: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
            for name, sql in INGESTED_TABLE_SQL.items()}
    assert replay == want and full == want and single == want


def test_raw_catalog_counts(spark, sf001):
    got = {r.table: (r.rows, r.columns) for r in jobs.raw_catalog_tables(spark, sf001).collect()}
    con = duck(sf001)
    for name in got:
        rows = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        cols = len(con.execute(f"SELECT * FROM {name} LIMIT 0").df().columns)
        assert got[name] == (rows, cols)


def test_reference_history_takes_each_delivery_once_and_in_order(spark):
    teams = spark.createDataFrame(
        [(1, "a", "A", None, "u", "2024-01-01"), (2, "b", "B", "x", "u", "2024-01-01"),
         (1, "a", "A", None, "u", "2024-01-08"), (2, "b", "B", "x", "u", "2024-01-08"),
         (1, "a", "A ", "y", "u", "2024-01-15"), (3, "c", "C", None, None, "2024-01-15")],
        "constructorId long, constructorRef string, name string, nationality string, url string, file_date string")
    lake = run_lakehouse(spark, "history_by_delivery")
    add = lambda date: reference_history.add_deliveries(spark, lake, "constructors", teams.where(F.col("file_date") == date))
    for date in ("2024-01-01", "2024-01-08", "2024-01-08", "2024-01-15", "2024-01-01"):
        add(date)
    got = reference_history.changed_attributes(spark, lake, "constructors").orderBy("version", "id").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, 0, "2024-01-01", "insert", None), (2, 0, "2024-01-01", "insert", None),
        (1, 2, "2024-01-15", "update", ["name", "nationality"]), (2, 2, "2024-01-15", "delete", None),
        (3, 2, "2024-01-15", "insert", None)]
    late = teams.limit(1).withColumn("file_date", F.lit("2024-01-10"))
    with pytest.raises(ValueError, match="older"):
        reference_history.add_deliveries(spark, lake, "constructors", late)


def test_reports_follow_the_stored_table(spark):
    lake = run_lakehouse(spark, "published")
    lake.ensure(spark, "presentation")
    table = lake.table("presentation", "calculated_race_results")
    rows = "race_year int, driver_name string, team_name string, calculated_points int"
    for names in (["A", "B"], ["A"]):
        spark.createDataFrame([(2015, n, "T", 5) for n in names], rows).write.mode("overwrite").saveAsTable(table)
        out = reports.publish_dominance(spark, lake, (2015, 2015), 1, 1, 1, 1)
        assert {r.name for r in out.where("report LIKE '%drivers%'").collect()} == set(names)
        assert out.where("report = 'dominant_teams'").first().total_races == len(names)
