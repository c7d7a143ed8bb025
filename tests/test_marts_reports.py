"""Marts and reports match their SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import marts, reports

from .conftest import assert_same_rows, duck

CASES = [
    (jobs.race_results, marts.RACE_RESULTS_MART_SQL),
    (jobs.driver_standings, marts.DRIVER_STANDINGS_SQL),
    (jobs.constructor_standings, marts.CONSTRUCTOR_STANDINGS_SQL),
    (jobs.calculated_race_results, marts.CALCULATED_RACE_RESULTS_MART_SQL),
    (jobs.dominant_drivers, reports.DOMINANT_DRIVERS_SQL),
    (jobs.dominant_drivers_era, reports.DOMINANT_DRIVERS_ERA_SQL),
    (jobs.dominant_teams, reports.DOMINANT_TEAMS_SQL),
    (jobs.dominant_teams_era, reports.DOMINANT_TEAMS_ERA_SQL),
    (jobs.driver_dominance_rank, reports.DRIVER_DOMINANCE_RANK_SQL),
    (jobs.team_dominance_rank, reports.TEAM_DOMINANCE_RANK_SQL),
    (jobs.top_drivers_by_season, reports.TOP_DRIVERS_BY_SEASON_SQL),
    (jobs.top_teams_by_season, reports.TOP_TEAMS_BY_SEASON_SQL),
    (jobs.driver_season_totals, reports.DRIVER_SEASON_TOTALS_SQL),
    (jobs.season_race_name_count, reports.SEASON_RACE_NAME_COUNT_SQL),
    (jobs.season_points_rank, reports.SEASON_POINTS_RANK_SQL),
    (jobs.circuits_with_season_races, reports.CIRCUITS_WITH_SEASON_RACES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001).execute(sql).df())


def test_driver_standings_rows_per_scale(spark, sf0001):
    df = jobs.driver_standings_view(spark, sf0001)
    assert df.count() > 0
    assert df.columns == ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
