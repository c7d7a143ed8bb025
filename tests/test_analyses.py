"""Result, lap and quality analyses match their SQL statements; approximate ones stay in their bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import deliveries, laps, reports, titles
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL

from .conftest import duck


def test_approx_distinct_drivers_within_bounds(spark, sf001):
    got = {r.race_year: r.drivers for r in jobs.approx_distinct_drivers_per_season(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "WITH " + PROCESSED_TABLES_SQL + " SELECT race_year, count(DISTINCT driver_id) FROM p_results r JOIN p_races ra USING (race_id) "
        "GROUP BY race_year").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n < 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, sf001):
    got = jobs.approx_lap_time_quantiles(spark, sf001).toPandas().set_index("circuit_id")
    laps_pdf = duck(sf001).execute(
        f"WITH {PROCESSED_TABLES_SQL} SELECT circuit_id, milliseconds FROM p_lap_times l "
        "JOIN p_races r USING (race_id) WHERE milliseconds IS NOT NULL").df()
    for circuit, group in laps_pdf.groupby("circuit_id"):
        values = sorted(group.milliseconds.tolist())
        n = len(values)
        assert got.loc[circuit, "laps"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got.loc[circuit, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (circuit, col, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_race_classification_is_one_race_by_points(spark, sf001):
    df = jobs.race_classification(spark, sf001)
    rows = df.collect()
    assert rows, "the last race of the season has results"
    assert len({(r.race_year, r.race_name) for r in rows}) == 1
    pts = [r.points for r in rows if r.points is not None]
    assert pts == sorted(pts, reverse=True)


def test_single_driver_totals_one_row(spark, sf001):
    rows = jobs.single_driver_totals(spark, sf001).collect()
    assert len(rows) == 1 and rows[0].number_of_races > 0


def test_single_driver_totals_unknown_name(spark, sf001):
    rr = jobs.race_results_mart(spark, sf001)
    row = reports.single_driver_totals(rr, "Nobody At All").collect()[0]
    assert row.total_points is None and row.number_of_races == 0


def test_season_champions_are_rank_one(spark, sf001):
    df = jobs.season_champions(spark, sf001)
    standings = jobs.driver_standings_view(spark, sf001).filter(F.col("rank") == 1)
    assert df.filter(F.col("kind") == "driver").count() == standings.count()
    assert df.filter((F.col("kind") == "team") & F.col("nationality").isNotNull()).count() == 0


def test_season_ratings_equal_a_plain_loop(spark):
    entries = [(1, 1, 10, 1), (1, 1, 11, 2), (1, 1, 12, 3), (1, 1, 12, 5), (2, 1, 10, 2), (2, 1, 12, 2),
               (3, 1, 11, 1), (4, 2, 10, 4), (4, 2, 11, 1), (9, 1, 10, 1)]
    results = spark.createDataFrame([(r, d, p) for r, _, d, p in entries], "race_id long, driver_id long, position_order int")
    days = spark.createDataFrame([(1, 2001, "2001-05-01"), (2, 2001, "2001-03-01"), (3, 2001, "2001-06-01"),
                                  (4, 2002, "2002-01-01")], "race_id long, race_year int, race_date string")
    got = {(r.race_year, r.driver_id): (r.rating, r.races, r.peak)
           for r in titles.season_elo_ratings(results, days).collect()}
    want = {}
    for year, races in ((2001, [{10: 2, 12: 2}, {10: 1, 11: 2, 12: 3}, {11: 1}]), (2002, [{10: 4, 11: 1}])):
        rating, seen = dict.fromkeys((d for race in races for d in race), 1500.0), {}
        for race in races:
            old = dict(rating)
            for a in race:
                for b in race:
                    if a != b:
                        score = 1 if race[a] < race[b] else 0.5 if race[a] == race[b] else 0
                        rating[a] += 32 / (len(race) - 1) * (score - 1 / (1 + 10 ** ((old[b] - old[a]) / 400)))
            for a in race:
                seen.setdefault(a, []).append(rating[a])
        want |= {(year, d): (rating[d], len(x), max(x)) for d, x in seen.items()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
