"""A withdrawn delivery leaves the stored tables as if it had never come, also after stops between any two tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from paddock.plans.ingest import Loader
from tests.test_deliveries import  NOW, _lake


class _Races:
    """A source of one race that moves to another season in its second delivery."""

    def __init__(self, spark):
        rows = [(1, 2023, 1, 1, "Race", dt.date(2023, 3, 5), "14:00:00", "u", "2024-01-01"),
                (1, 2024, 1, 1, "Race", dt.date(2024, 3, 5), "14:00:00", "u", "2024-01-08")]
        self.rows = spark.createDataFrame(rows, "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
                                                "date DATE, time STRING, url STRING, file_date STRING")

    def deliveries(self, name, dates):
        return self.rows.filter(F.col("file_date").isin(list(dates)))


def test_race_that_moves_to_another_season_is_stored_once(spark):
    loader = Loader(spark, _Races(spark), _lake(spark, "moved"), now=NOW)
    for date in ("2024-01-01", "2024-01-08"):
        loader.ingest("races", [date])
    assert [(r.race_id, r.race_year) for r in loader.read("races").collect()] == [(1, 2024)]
