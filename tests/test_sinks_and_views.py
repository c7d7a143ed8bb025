"""Sinks write what they promise; the three view kinds and parameterised SQL read the same rows."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paddock import jobs
from paddock.layout import Lakehouse
from paddock.plans import reports
from paddock.sinks import writers


@pytest.fixture()
def lake(spark):
    token = uuid.uuid4().hex[:8]
    root = tempfile.mkdtemp(prefix="paddock-test-lake-")
    lk = Lakehouse(root, raw_db=f"raw_{token}", processed_db=f"processed_{token}",
                   presentation_db=f"presentation_{token}")
    lk.ensure(spark, "processed")
    return lk


def _rows(spark):
    return spark.createDataFrame([(1, 2020, "a"), (2, 2020, "b"), (3, 2021, "c")],
                                 "race_id BIGINT, race_year INT, name STRING")


def test_write_path_fails_when_present_unless_overwritten(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-test-"), "races")
    writers.write_path(_rows(spark), path, partition_by=["race_year"])
    assert {"_SUCCESS", "race_year=2020", "race_year=2021"} <= set(os.listdir(path))
    with pytest.raises(AnalysisException):
        writers.write_path(_rows(spark), path)
    writers.write_path(_rows(spark).limit(1), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 1


def test_external_table_over_existing_files_and_ctas(spark, lake):
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-test-"), "races")
    _rows(spark).write.parquet(path)
    table = lake.table("processed", "races_ext")
    writers.register_external(spark, table, path, "race_id BIGINT, race_year INT, name STRING")
    assert spark.table(table).count() == 3
    ctas = lake.table("processed", "seasons")
    writers.create_table_as(spark, ctas, f"SELECT race_year, count(*) AS races FROM {table} GROUP BY race_year")
    writers.create_table_as(spark, ctas, f"SELECT race_year, count(*) AS races FROM {table} GROUP BY race_year")
    assert sorted(spark.table(ctas).collect()) == [(2020, 2), (2021, 1)]
    spark.sql(f"DROP TABLE {table}")
    assert len(glob.glob(os.path.join(path, "*.parquet"))) > 0  # dropping the declaration keeps the files


def test_insert_select_appends_by_position_and_keeps_repeats(spark, lake):
    table = lake.table("processed", "log")
    writers.insert_select(spark, _rows(spark), table)
    writers.insert_select(spark, _rows(spark), table)
    assert spark.table(table).count() == 6


def test_overwrite_partitions_leaves_other_partitions_untouched(spark, lake):
    table = lake.table("processed", "races_by_year")
    writers.overwrite_partitions(spark, _rows(spark), table, ["race_year"])
    location = lake.path("processed", "races_by_year")
    other = sorted(glob.glob(os.path.join(location, "race_year=2021", "*.parquet")))
    stamps = [os.stat(f).st_mtime_ns for f in other]
    batch = spark.createDataFrame([(1, 2020, "A")], "race_id BIGINT, race_year INT, name STRING")
    writers.overwrite_partitions(spark, batch, table, ["race_year"])
    assert sorted(spark.table(table).select("race_id", "name").collect()) == [(1, "A"), (3, "c")]
    assert sorted(glob.glob(os.path.join(location, "race_year=2021", "*.parquet"))) == other
    assert [os.stat(f).st_mtime_ns for f in other] == stamps
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    writers.drop_partitions(spark, table, "race_year", [2021])
    assert spark.table(table).count() == 1


def test_three_views_and_parameterised_sql_agree(spark, sf0001):
    rows = jobs.season_slice_views(spark, sf0001)
    through_permanent = sorted(map(str, rows.drop("created_date").collect()))
    assert through_permanent
    session_views = [t.name for t in spark.catalog.listTables() if t.name.startswith("v_race_results_")]
    assert session_views
    for name in session_views[-1:]:
        via_session = sorted(map(str, reports.season_slice(spark, name, jobs.DEFAULT_SEASON)
                                 .drop("created_date").collect()))
        token = name.rsplit("_", 1)[-1]
        via_global = sorted(map(str, spark.table(f"global_temp.gv_race_results_{token}")
                                .drop("created_date").collect()))
        assert via_session == via_global == through_permanent
    assert rows.filter(F.col("race_year") != jobs.DEFAULT_SEASON).count() == 0
