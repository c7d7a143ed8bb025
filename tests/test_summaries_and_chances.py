"""Stored season summaries keep their error bounds; title chances equal the count over every possible ending."""

from __future__ import annotations

import itertools
import math
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.layout import run_lakehouse
from paddock.plans import titles
from paddock.plans.summaries import SeasonSummaries
from paddock.sources.readers import LandedTables

from .conftest import duck

# The season of a race, the drivers and the laps of every season, straight from the feeds.
SEASON_ROWS_SQL = """
WITH first AS (SELECT raceId, min_by(year, file_date) AS year FROM races GROUP BY raceId)
SELECT year, driverId, NULL AS ms, 0 AS lap FROM results JOIN first USING (raceId)
UNION ALL
SELECT year, NULL, milliseconds, 1 FROM (SELECT DISTINCT * FROM lap_times) JOIN first USING (raceId)
"""


def _within_bounds(profiles, rows, length):
    years = [y for y in rows["year"].dropna().unique()]
    assert sorted(r.first_season for r in profiles) == list(range(int(min(years)), int(max(years)) - length + 2))
    for r in profiles:
        own = rows[rows["year"].between(r.first_season, r.last_season)]
        drivers, times = own["driverId"].nunique(), sorted(own["ms"].dropna())
        assert abs(r.drivers - drivers) <= max(1, 0.05 * drivers) and r.laps == own["lap"].sum()
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not times:
                assert got is None
                continue
            places = [i + 1 for i, t in enumerate(times) if t == got]
            want, slack = math.ceil(q * len(times)), 0.01 * len(times)
            assert places and places[0] - slack <= want <= places[-1] + slack


def test_profiles_keep_their_bounds(spark, sf0001):
    rows = duck(sf0001).execute(SEASON_ROWS_SQL).df()
    _within_bounds(jobs.decade_profiles(spark, sf0001).collect(), rows, 10)


class _Feeds:
    """Made-up deliveries: a result and laps that arrive before their race, a race that changes its season."""

    def __init__(self, spark):
        make = spark.createDataFrame
        self.feeds = {
            "races": make([(1, 2000, "a"), (1, 2003, "b"), (2, 2002, "b"), (None, None, "b")],
                          "raceId bigint, year int, file_date string"),
            "results": make([(1, 7, "a"), (2, 8, "a"), (2, 7, "b"), (9, 9, "b"), (None, None, "b")],
                            "raceId bigint, driverId bigint, file_date string"),
            "lap_times": make([(2, 7, 1, 900, "a"), (2, 7, 1, 900, "a"), (2, 7, 1, 900, "b"), (1, 7, 1, None, "b"),
                               (9, 7, 1, 5, "b")],
                              "raceId bigint, driverId bigint, lap int, milliseconds int, file_date string")}

    def deliveries(self, name, file_dates):
        return self.feeds[name].where(F.col("file_date").isin(file_dates))


@pytest.mark.parametrize("batches", [(["a", "b"],), (["a"], ["b"]), (["a"], ["b"], ["b"])])
def test_early_rows_wait_for_their_race(spark, batches):
    kept = SeasonSummaries(spark, run_lakehouse(spark, "summaries"))
    for batch in batches:
        kept.add(_Feeds(spark), batch)
    got = sorted(map(tuple, kept.profiles(1).collect()))
    assert got == [(2000, 2000, 1, 1, None, None, None), (2001, 2001, 0, 0, None, None, None),
                   (2002, 2002, 2, 2, 900, 900, 900)]
    assert kept.profiles(4).count() == 0


def _by_every_ending(scores, left):
    """Chances from every way in which each driver can repeat the races run."""
    finals = [[sum(own) + sum(draw) for draw in itertools.product(own, repeat=left)] for own in scores]
    wins, n = [0.0] * len(scores), 0
    for ending in itertools.product(*finals):
        best, n = max(ending), n + 1
        for i, total in enumerate(ending):
            wins[i] += (total == best) / ending.count(best)
    return [w / n for w in wins]


def test_title_chances_equal_every_ending(spark):
    # Race 5 has no result, so it isn't one of the season's races; driver 4 joins too late to count.
    races = [(i, 2020, f"2020-0{i}-01") for i in range(1, 6)] + [(9, 2021, None)]
    scores = {1: [25, 0, 2.5], 2: [18, 18, 0], 3: [0, 15, 25]}
    results = [(r + 1, d, float(p)) for d, own in scores.items() for r, p in enumerate(own) if p] + [(4, 4, 25.0)]
    results += [(2, 1, None), (9, 5, None), (9, 6, 0.0), (77, 1, 25.0)]
    got = titles.title_chances(
        spark.createDataFrame(results, "race_id bigint, driver_id bigint, points float"),
        spark.createDataFrame(races, "race_id bigint, race_year int, race_date string"), share=0.5).collect()
    found = {(r.race_year, r.driver_id): (r.points, r.chance) for r in got}
    want = _by_every_ending([own[:2] for own in scores.values()], left=2)
    assert len(found) == 5 and found[2021, 5] == found[2021, 6] == (0.0, pytest.approx(0.5))
    for (driver, own), chance in zip(scores.items(), want):
        assert found[2020, driver] == (sum(own[:2]), pytest.approx(chance, abs=1e-6))


def test_title_chances_of_a_season_add_up(spark, sf0001):
    sums = jobs.title_chances(spark, sf0001).groupBy("race_year").agg(F.sum("chance").alias("all"), F.min("chance").alias("low"))
    assert all(r["all"] == pytest.approx(1) and r.low >= 0 for r in sums.collect())


def test_chances_of_a_long_season_need_little_memory():
    """Made-up season: 100 drivers who all score 0, 10 or 25 points, with 1,000 races to come."""
    season = pd.DataFrame({"race_year": 2000, "races": 2000, "run": 1000, "driver_id": [str(i) for i in range(100)],
                           "scores": [[10.0, 25.0]] * 100, "times": [[300 + i % 2, 300] for i in range(100)]})
    tracemalloc.start()
    try:
        chances = titles._chances(season)["chance"].to_numpy()
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
    assert abs(chances.sum() - 1) < 1e-9
    assert chances[1] > chances[0] > 0 and abs(chances[0] - chances[98]) < 1e-9
