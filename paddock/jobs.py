"""Ready-to-run jobs over a folder of landed feeds.

Each function takes a Spark session and the folder that holds the eight feeds
as Parquet datasets (``circuits.parquet`` … ``qualifying.parquet``, every row
tagged with its delivery's ``file_date``) and returns a DataFrame. Jobs that
store tables create a fresh lakehouse for the run under the session's
warehouse folder and return the stored table read back.

Run one from the command line with ``python -m paddock <job> <tables_dir>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.layout import run_lakehouse
from paddock.operators import audits, merge
from paddock.operators import history as history_ops
from paddock.plans import (analysis, changes, deliveries, laps, marts, model, names, networks, phases, quality,
                           reference_history, repair, reports, titles)
from paddock.plans.incremental import Refresher
from paddock.plans.ingest import DeliveryLog, Loader, rebuild_full, replay, results_log_rows
from paddock.plans.processed import ProcessedState, project, resolve_feed
from paddock.plans.summaries import SeasonSummaries
from paddock.plans.withdrawal import Withdrawal
from paddock.sinks.writers import folder_tasks, insert_select, save_table, staged
from paddock.sources import raw_catalog
from paddock.sources.feeds import FEEDS
from paddock.sources.readers import LandedTables
from paddock.streaming import timing

# Season used by the season-slice jobs when none is given.
DEFAULT_SEASON = 2020
# Delivery, version and moment used by the as-of jobs when none is given.
AS_OF_DELIVERY = "2024-06-03"
AS_OF_VERSION = 1
WITHDRAWN_DELIVERY = "2024-03-11"
AS_OF_TIME = "2024-06-01 00:00:00"
DRIVER_STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"]
# Races that share a folder in jobs whose results don't depend on how tables are stored. Making a folder takes
# longer than filling it.
RACES_PER_FOLDER = 100
CONSTRUCTOR_STANDINGS_COLUMNS = ["race_year", "team", "total_points", "wins", "rank"]


def processed(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> ProcessedState:
    """Processed tables derived from the landed feeds (every delivery, or those up to ``as_of``)."""
    return ProcessedState(LandedTables(spark, tables_dir), as_of=as_of)


# Processed columns each mart reads; the rest never leave the Parquet scan.
MART_INPUTS = {
    "race_results": {
        "results": ["result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap", "time", "points",
                    "position", "file_date"],
        "races": ["race_id", "race_year", "name", "race_timestamp", "circuit_id"],
        "circuits": ["circuit_id", "location"],
        "drivers": ["driver_id", "name", "number", "nationality"],
        "constructors": ["constructor_id", "name"],
    },
    "calculated_race_results": {
        "results": ["race_id", "driver_id", "constructor_id", "position", "points", "file_date"],
        "races": ["race_id", "race_year"],
        "drivers": ["driver_id", "name"],
        "constructors": ["constructor_id", "name"],
    },
}
SEASON_COLUMNS = ["race_id", "race_year", "round"]


def race_results_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race results mart over the processed tables, reading only the columns it uses."""
    st = processed(spark, tables_dir)
    cols = MART_INPUTS["race_results"]
    return marts.race_results(st.results(cols["results"]), st.races(cols["races"]), st.circuits(cols["circuits"]),
                              st.drivers(cols["drivers"]), st.constructors(cols["constructors"]))


def calculated_results_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-ten finishes rescored as 11 - position, reading only the columns they use."""
    st = processed(spark, tables_dir)
    cols = MART_INPUTS["calculated_race_results"]
    return marts.calculated_race_results(st.results(cols["results"]), st.races(cols["races"]),
                                         st.drivers(cols["drivers"]), st.constructors(cols["constructors"]))


def _store(spark: SparkSession, label: str, df: DataFrame, table: str, partition_by=None) -> DataFrame:
    """Store ``df`` as a presentation table of a fresh lakehouse and return it read back."""
    lake = run_lakehouse(spark, label)
    lake.ensure(spark, "presentation")
    name = lake.table("presentation", table)
    save_table(df, name, partition_by=partition_by)
    return spark.table(name).select(*df.columns)


# ---------------------------------------------------------------- marts


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race results mart, stored as the presentation table ``race_results``."""
    return _store(spark, "race_results", race_results_mart(spark, tables_dir), "race_results")


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings, stored partitioned by season."""
    df = marts.driver_standings(race_results_mart(spark, tables_dir))
    return _store(spark, "driver_standings", df, "driver_standings", ["race_year"])


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season team standings, stored partitioned by season."""
    df = marts.constructor_standings(race_results_mart(spark, tables_dir))
    return _store(spark, "constructor_standings", df, "constructor_standings", ["race_year"])


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored top-ten finishes, stored as ``calculated_race_results`` (replaced whole)."""
    return _store(spark, "calculated_race_results", calculated_results_mart(spark, tables_dir),
                  "calculated_race_results")


def driver_standings_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season driver standings without storing them: the flagship read-only query."""
    return marts.driver_standings(race_results_mart(spark, tables_dir))


# ---------------------------------------------------------------- reports


def dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time dominant drivers: at least 50 top-ten finishes, best mean rescored points first."""
    return reports.dominance(calculated_results_mart(spark, tables_dir), "driver_name", 50)


def dominant_drivers_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant drivers of the 2011-2020 seasons, the threshold applied after the season filter."""
    return reports.dominance(calculated_results_mart(spark, tables_dir), "driver_name", 50, years=(2011, 2020))


def dominant_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time dominant teams: at least 100 top-ten finishes of their cars, best mean first."""
    return reports.dominance(calculated_results_mart(spark, tables_dir), "team_name", 100)


def dominant_teams_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant teams of the 2011-2020 seasons, the threshold applied after the season filter."""
    return reports.dominance(calculated_results_mart(spark, tables_dir), "team_name", 100, years=(2011, 2020))


def driver_dominance_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant drivers ranked by exact mean rescored points; equal means share a rank."""
    return reports.dominance_rank(calculated_results_mart(spark, tables_dir), "driver_name", "driver_rank", 50)


def team_dominance_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant teams ranked by exact mean rescored points; equal means share a rank."""
    return reports.dominance_rank(calculated_results_mart(spark, tables_dir), "team_name", "team_rank", 100)


def top_drivers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-by-season measures of the all-time top ten drivers (ties at tenth kept), for charts."""
    return reports.top_by_season(calculated_results_mart(spark, tables_dir), "driver_name", 10, 50)


def top_teams_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-by-season measures of the all-time top five teams (ties at fifth kept), for charts."""
    return reports.top_by_season(calculated_results_mart(spark, tables_dir), "team_name", 5, 100)


def publish_reports(spark: SparkSession, tables_dir: str, first_season: int = 2011, last_season: int = 2020,
                    min_driver_races: int = 50, min_team_races: int = 100, top_drivers: int = 10,
                    top_teams: int = 5) -> DataFrame:
    """All dominance reports, stored as presentation tables from the stored rescored results."""
    lake = run_lakehouse(spark, "publish_reports")
    lake.ensure(spark, "presentation")
    save_table(calculated_results_mart(spark, tables_dir), lake.table("presentation", "calculated_race_results"))
    return reports.publish_dominance(spark, lake, (first_season, last_season), min_driver_races, min_team_races,
                                     top_drivers, top_teams)


def _last_race_name(rr: DataFrame, year: int):
    """Name of the season's last race in the mart (greatest race date, then name), as a scalar subquery."""
    season = rr.filter(F.col("race_year") == year)
    return season.agg(F.max_by("race_name", F.struct("race_date", "race_name"))).scalar()


def race_classification(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON,
                        race_name: str | None = None) -> DataFrame:
    """Classification of a race, by default the season's last one, most points first."""
    rr = race_results_mart(spark, tables_dir)
    name = _last_race_name(rr, season) if race_name is None else F.lit(race_name)
    return reports.race_classification(rr, season, name)


def driver_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and distinct race names per season and driver name."""
    return reports.driver_season_totals(race_results_mart(spark, tables_dir))


def season_race_name_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct race names per season."""
    return reports.season_race_name_count(race_results_mart(spark, tables_dir))


def season_points_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked within each season by points alone."""
    return reports.season_points_rank(race_results_mart(spark, tables_dir))


def _champion_name(rr: DataFrame, year: int):
    """Name of the season's driver champion (first by name on a tie), as a scalar subquery."""
    top = marts.driver_standings(rr).filter((F.col("race_year") == year) & (F.col("rank") == 1))
    return top.agg(F.min("driver_name")).scalar()


def single_driver_totals(spark: SparkSession, tables_dir: str, driver_name: str | None = None) -> DataFrame:
    """Career points and distinct race names of a driver, by default the 2020 champion."""
    rr = race_results_mart(spark, tables_dir)
    name = _champion_name(rr, DEFAULT_SEASON) if driver_name is None else F.lit(driver_name)
    return reports.single_driver_totals(rr, name)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season's driver and team champions, ties included."""
    rr = race_results_mart(spark, tables_dir)
    return reports.season_champions(marts.driver_standings(rr), marts.constructor_standings(rr))


def circuits_with_season_races(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Every current circuit with its races of a season; circuits without one keep a row of NULLs."""
    st = processed(spark, tables_dir)
    return reports.circuits_with_season_races(st.circuits(), st.races(), season)


def season_slice_views(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """A season published as session, global and permanent views; rows read through the permanent one."""
    lake = run_lakehouse(spark, "season_slice_views")
    db = lake.ensure(spark, "presentation")
    mart = f"{db}.race_results"
    save_table(race_results_mart(spark, tables_dir), mart)
    token = db.split("_")[-1]
    return reports.publish_season_views(
        spark, spark.table(mart), season, session_view=f"v_race_results_{token}",
        global_view=f"gv_race_results_{token}", catalog_view=f"{db}.pv_race_results",
        catalog_source_table=mart)


# ---------------------------------------------------------------- result analyses

STANDINGS_ROUND = 5  # round used by the standings-after-a-round job when none is given


def pole_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: starts from grid slot 1, wins, wins from slot 1 and the conversion rate."""
    return analysis.pole_conversion(processed(spark, tables_dir).results(["driver_id", "grid", "position"]))


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, team and pair of its drivers: races they met in and who finished ahead."""
    st = processed(spark, tables_dir)
    return analysis.teammate_head_to_head(st.results(["race_id", "driver_id", "constructor_id", "position_order"]),
                                          st.races(SEASON_COLUMNS))


def constructor_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retirement rate of each team in each season."""
    st = processed(spark, tables_dir)
    return analysis.constructor_reliability(st.results(["race_id", "constructor_id", "position", "position_text"]),
                                            st.races(SEASON_COLUMNS))


def driver_career_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career summary per driver id: starts, wins, podiums, points, front-row starts, fastest laps."""
    st = processed(spark, tables_dir)
    return analysis.driver_career_stats(st.results(["race_id", "driver_id", "grid", "position", "points", "rank"]),
                                        st.races(SEASON_COLUMNS))


def race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per race: entries, finishers, retirements, winner, grid slot 1 and fastest lap."""
    st = processed(spark, tables_dir)
    return analysis.race_summary(st.results(["race_id", "driver_id", "grid", "position", "position_text", "rank"]),
                                 st.races())


def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained from the grid per season and driver id."""
    st = processed(spark, tables_dir)
    return analysis.grid_to_finish_gain(st.results(["race_id", "driver_id", "grid", "position"]),
                                        st.races(SEASON_COLUMNS))


def points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running championship points per season and driver id, round by round."""
    st = processed(spark, tables_dir)
    return analysis.points_progression(st.results(["race_id", "driver_id", "points"]), st.races(SEASON_COLUMNS))


def standings_after_round(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON,
                          after: int = STANDINGS_ROUND) -> DataFrame:
    """Driver standings of a season as they stood after one of its rounds."""
    st = processed(spark, tables_dir)
    return analysis.standings_after_round(st.results(["race_id", "driver_id", "position", "points"]),
                                          st.races(), st.drivers(), season, after)


def constructor_standings_after_round(spark: SparkSession, tables_dir: str, season: int = DEFAULT_SEASON,
                                      after: int = STANDINGS_ROUND) -> DataFrame:
    """Team standings of a season after one of its rounds, by constructor id."""
    st = processed(spark, tables_dir)
    return analysis.constructor_standings_after_round(st.results(["race_id", "constructor_id", "position", "points"]),
                                                      st.races(), st.constructors(), season, after)


def approx_distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers per season, from mergeable sketches."""
    st = processed(spark, tables_dir)
    return analysis.approx_distinct_drivers_per_season(st.results(["race_id", "driver_id"]), st.races(SEASON_COLUMNS))


def title_decided(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each season's drivers' title was decided, and for whom."""
    st = processed(spark, tables_dir)
    return titles.title_decided(st.results(["race_id", "driver_id", "points"]), titles.race_days(st))


def title_chances(spark: SparkSession, tables_dir: str, share: float = 0.5) -> DataFrame:
    """Each driver's chance of the title with part of the season still to run."""
    st = processed(spark, tables_dir)
    return titles.title_chances(st.results(["race_id", "driver_id", "points"]), titles.race_days(st), share)


def season_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo-style driver ratings that start afresh every season."""
    st = processed(spark, tables_dir)
    return titles.season_elo_ratings(st.results(["race_id", "driver_id", "position_order"]), titles.race_days(st))


def driver_car_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver and car told apart: each driver's score in an average car, and its cars' with an average driver."""
    st = processed(spark, tables_dir)
    return networks.driver_car_effects(st.results(["race_id", "driver_id", "constructor_id", "position"]),
                                       st.races(SEASON_COLUMNS))


def driver_strength_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of all drivers of all eras from who beat whom."""
    return networks.driver_strength_network(processed(spark, tables_dir).results(["race_id", "driver_id", "position_order"]))


def unsurpassed_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whom no other driver matches or betters on every measure."""
    return analysis.unsurpassed_drivers(processed(spark, tables_dir).results(["driver_id", "position"]))


def points_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and wins by season, team and driver nationality, with all subtotals."""
    return reports.points_breakdown(race_results_mart(spark, tables_dir))


# ---------------------------------------------------------------- lap timing and pit stops


def race_pace_phases(spark: SparkSession, tables_dir: str, penalty_ms: int = 10_000) -> DataFrame:
    """Phases of steady pace of every driver in every race."""
    return phases.race_pace_phases(processed(spark, tables_dir).lap_times(
        ["race_id", "driver_id", "lap", "milliseconds"]), penalty_ms)


def fastest_laps_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest lap(s) of every race with driver and lap number."""
    return laps.fastest_laps_per_race(processed(spark, tables_dir).lap_times(
        ["race_id", "driver_id", "lap", "time", "milliseconds"]))


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time lap record(s) of every circuit with race, season, driver and lap."""
    st = processed(spark, tables_dir)
    return laps.circuit_lap_records(st.lap_times(["race_id", "driver_id", "lap", "milliseconds"]), st.races())


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places gained and lost on track per race and driver."""
    return laps.lap_position_changes(processed(spark, tables_dir).lap_times(
        ["race_id", "driver_id", "lap", "position"]))


def race_gaps_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running race time after every lap and the gap to that lap's leader."""
    return laps.race_gaps_to_leader(processed(spark, tables_dir).lap_times(
        ["race_id", "driver_id", "lap", "milliseconds"]))


def stint_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints between pit stops per race and driver, with lengths and mean lap times."""
    st = processed(spark, tables_dir)
    return laps.stint_lengths(st.lap_times(["race_id", "driver_id", "lap", "milliseconds"]), st.pit_stops())


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit stops per race and driver: count, total, fastest and slowest, first stop lap."""
    return laps.pit_stop_summary(processed(spark, tables_dir).pit_stops())


def pit_stop_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each pit stop cost against the driver's usual clean lap."""
    st = processed(spark, tables_dir)
    return laps.pit_stop_loss(st.lap_times(["race_id", "driver_id", "lap", "milliseconds"]),
                              st.pit_stops(["race_id", "driver_id", "stop", "lap", "milliseconds"]))


def lap_results_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap counts and lead-lap race times from lap timing against the classified results."""
    st = processed(spark, tables_dir)
    return laps.lap_results_reconciliation(st.lap_times(["race_id", "driver_id", "lap", "milliseconds"]),
                                           st.results(["result_id", "race_id", "driver_id", "laps", "milliseconds"]))


def lap_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps slower than 1.5 times the driver's median lap of that race."""
    return laps.lap_time_outliers(processed(spark, tables_dir).lap_times(
        ["race_id", "driver_id", "lap", "milliseconds"]))


def lap_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistency of each driver's clean laps in each race."""
    return laps.lap_consistency(processed(spark, tables_dir).lap_times(["race_id", "driver_id", "lap", "milliseconds"]))


def qualifying_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying times in milliseconds with each driver's best and its session."""
    return laps.qualifying_best_times(processed(spark, tables_dir).qualifying())


def qualifying_to_race_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best qualifying lap against best race lap per race and driver."""
    st = processed(spark, tables_dir)
    return laps.qualifying_to_race_pace(st.qualifying(), st.lap_times(["race_id", "driver_id", "lap", "milliseconds"]))


def pit_duration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit-lane duration text parsed and checked against the milliseconds column."""
    return laps.pit_duration_check(LandedTables(spark, tables_dir).feed("pit_stops"))


def approx_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit."""
    st = processed(spark, tables_dir)
    return laps.approx_lap_time_quantiles(st.lap_times(["race_id", "lap", "milliseconds"]), st.races())


# ---------------------------------------------------------------- checks and audits


def results_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results rows that reference nothing known, stored in a quarantine table with their reason."""
    src = LandedTables(spark, tables_dir)
    classified = quality.classify_results(src.feed("results"), src.feed("races"), src.feed("drivers"),
                                          src.feed("constructors"))
    lake = run_lakehouse(spark, "results_quarantine")
    table = lake.table("processed", "results_quarantine")
    lake.ensure(spark, "processed")
    save_table(quality.results_quarantine(classified), table)
    # Only rows that passed every check reach the processed results.
    valid = resolve_feed("results", quality.valid_results(classified), folder_tasks(spark))
    save_table(project("results", valid), lake.table("processed", "results"), partition_by=["race_id"])
    return spark.table(table)


def reference_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ids point at nothing (or are NULL), per table and column."""
    src = LandedTables(spark, tables_dir)
    return quality.reference_integrity_report({name: src.feed(name) for name in FEEDS})


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results arriving after their race's delivery, new ones and resent ones."""
    src = LandedTables(spark, tables_dir)
    return quality.late_arrivals(src.feed("results"), src.feed("races"))


def delivery_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, unchanged and missing entries of every delivery and feed."""
    src = LandedTables(spark, tables_dir)
    return deliveries.delivery_change_report({name: src.feed(name) for name in FEEDS})


def likely_duplicate_names(spark: SparkSession, tables_dir: str, min_similarity: float = 0.6) -> DataFrame:
    """Drivers, teams and circuits under different ids with very similar names."""
    return names.likely_duplicate_names(names.known_names(LandedTables(spark, tables_dir)), min_similarity)


def audit_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results per race, highest race id first."""
    return audits.partition_counts(processed(spark, tables_dir).results(["race_id"]), "race_id")


def audit_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs sent under more than one result id."""
    feed = LandedTables(spark, tables_dir).feed("results")
    return audits.duplicate_keys(feed, ["raceId", "driverId"], "resultId", out_keys=["race_id", "driver_id"])


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every numeric results column."""
    return audits.profile_columns(LandedTables(spark, tables_dir).feed("results"), quality.PROFILE_COLUMNS)


# ---------------------------------------------------------------- ingest


def _loader(spark: SparkSession, tables_dir: str, label: str, race_bucket_size: int | None = None) -> Loader:
    """A loader into a fresh lakehouse for one run."""
    return Loader(spark, LandedTables(spark, tables_dir), run_lakehouse(spark, label), race_bucket_size=race_bucket_size)


def _ingest_feed(spark: SparkSession, tables_dir: str, name: str, mode: str = "upsert") -> DataFrame:
    """Load every delivery of one feed, oldest first, as one batch; return the processed table."""
    loader = _loader(spark, tables_dir, f"ingest_{name}")
    loader.ingest(name, loader.source.file_dates(), mode)
    return loader.read(name)


def ingest_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed circuits after the latest delivery: that delivery's rows, renamed and stamped."""
    return _ingest_feed(spark, tables_dir, "circuits")


def ingest_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed constructors after the latest delivery: its rows, renamed and stamped."""
    return _ingest_feed(spark, tables_dir, "constructors")


def ingest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed drivers after the latest delivery, the name flattened to one text."""
    return _ingest_feed(spark, tables_dir, "drivers")


def ingest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed races: the latest row per race with its start timestamp, by season."""
    return _ingest_feed(spark, tables_dir, "races")


def ingest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results: per-delivery de-duplication, then upserted by result id, by race."""
    return _ingest_feed(spark, tables_dir, "results")


def ingest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed pit stops upserted by race, driver and stop."""
    return _ingest_feed(spark, tables_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed lap times upserted by race, driver and lap."""
    return _ingest_feed(spark, tables_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed qualifying upserted by qualifying id."""
    return _ingest_feed(spark, tables_dir, "qualifying")


def load_results_replace_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results loaded by replacing whole race partitions with each race's latest delivery."""
    return _ingest_feed(spark, tables_dir, "results", mode="replace_partitions")


def ingest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest delivery on its own, after catching up on all earlier ones; row count per table."""
    loader = _loader(spark, tables_dir, "ingest_delivery")
    dates = loader.source.file_dates()
    if len(dates) > 1:
        loader.ingest_delivery(dates[:-1])
    loader.ingest_delivery(dates[-1:])
    return loader.counts()


def replay_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pending delivery loaded in date order with a completion log; row count per table."""
    loader = _loader(spark, tables_dir, "replay_deliveries")
    replay(loader, DeliveryLog(spark, loader.lake.state_path("replay")))
    return loader.counts()


def rebuild_processed_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight processed tables rebuilt from every delivery at once; row count per table."""
    loader = _loader(spark, tables_dir, "rebuild_processed_full")
    rebuild_full(loader)
    return loader.counts()


def raw_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight landed feeds declared as tables of a raw database over their files; rows and columns."""
    lake = run_lakehouse(spark, "raw_catalog_tables")
    return raw_catalog.register_landed(spark, lake, tables_dir)


def results_append_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's raw results appended, duplicates kept, to a landing log table."""
    src = LandedTables(spark, tables_dir)
    lake = run_lakehouse(spark, "results_append_log")
    table = lake.table("raw", "results_log")
    lake.ensure(spark, "raw")
    insert_select(spark, results_log_rows(src, src.file_dates(["results"])), table)
    return spark.table(table)


# ---------------------------------------------------------------- row changes


def _stored_results(spark: SparkSession, tables_dir: str, label: str):
    """Processed results built from all deliveries and stored, partitioned by race, in a fresh lakehouse."""
    loader = _loader(spark, tables_dir, label)
    loader.ingest("results", loader.source.file_dates(["results"]))
    return loader


def rescore_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results with top-ten points rescored as 11 - position, stored in place of the old table."""
    loader = _stored_results(spark, tables_dir, "rescore_in_place")
    table = loader.table_name("results")
    changes.rescore_results(spark, loader.lake, table, base=11)
    return loader.read("results")


def delete_results_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed results without finishes outside the top ten; emptied race partitions dropped."""
    loader = _stored_results(spark, tables_dir, "delete_results_where")
    table = loader.table_name("results")
    changes.delete_results(spark, loader.lake, table, F.col("position") > 10)
    return loader.read("results")


def drivers_upsert_stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers merged delivery by delivery by id, with creation and update stamps."""
    return changes.drivers_upsert_stamped(LandedTables(spark, tables_dir).feed("drivers"))


def restore_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged drivers with the smallest driver id deleted, then restored from the earlier state."""
    earlier = changes.drivers_upsert_stamped(LandedTables(spark, tables_dir).feed("drivers"))
    lake = run_lakehouse(spark, "restore_deleted_rows")
    earlier = staged(spark, lake, earlier, "drivers_merged")
    smallest = earlier.agg(F.min("driver_id")).scalar()
    current = merge.delete_where(earlier, F.col("driver_id") == smallest)
    return merge.restore_missing(current, earlier, ["driver_id"])


def results_as_of_delivery(spark: SparkSession, tables_dir: str, delivery: str = AS_OF_DELIVERY) -> DataFrame:
    """Processed results as they stood right after a delivery."""
    return processed(spark, tables_dir, as_of=delivery).results()


# ---------------------------------------------------------------- history


def constructor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The constructors snapshots as a change history, one row per team per changing version."""
    history, _ = changes.constructor_history(spark, LandedTables(spark, tables_dir).feed("constructors"))
    return history


def append_reference_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored change histories of circuits, constructors and drivers: all deliveries but the last
    in one first load, then the last one added on its own."""
    src, lake = LandedTables(spark, tables_dir), run_lakehouse(spark, "reference_history")
    for name in reference_history.ATTRIBUTES:
        dates = src.file_dates([name])
        for batch in filter(None, (dates[:-1], dates[-1:])):
            reference_history.add_deliveries(spark, lake, name, src.deliveries(name, batch))
    return reference_history.reference_changes(spark, lake)


def constructors_as_of_version(spark: SparkSession, tables_dir: str, version: int = AS_OF_VERSION) -> DataFrame:
    """Constructors as they stood at a version, by default 1, the first delivery after the cutover."""
    history, versions = changes.constructor_history(spark, LandedTables(spark, tables_dir).feed("constructors"))
    last = versions.agg(F.max("version")).collect()[0][0]
    return changes.constructors_as_of_version(history, version, last)


def constructors_as_of_time(spark: SparkSession, tables_dir: str, at: str = AS_OF_TIME) -> DataFrame:
    """Constructors as they stood at a moment, in UTC."""
    history, versions = changes.constructor_history(spark, LandedTables(spark, tables_dir).feed("constructors"))
    return changes.constructors_as_of_time(history, versions, at)


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version of the constructors history: when, and rows inserted, updated, deleted."""
    history, versions = changes.constructor_history(spark, LandedTables(spark, tables_dir).feed("constructors"))
    return history_ops.change_summary(history, versions)


def purge_history(spark: SparkSession, tables_dir: str, cutoff: str = AS_OF_TIME) -> DataFrame:
    """Constructor history purged of rows superseded by a moment in UTC, with the cutoff recorded."""
    history, _ = changes.constructor_history(spark, LandedTables(spark, tables_dir).feed("constructors"))
    lake = run_lakehouse(spark, "purge_history")
    return changes.purge_and_record(spark, lake, history, cutoff)


def driver_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver validity ranges from every drivers snapshot, stored as a history table."""
    scd = changes.driver_scd2(spark, LandedTables(spark, tables_dir).feed("drivers"))
    lake = run_lakehouse(spark, "driver_scd2")
    lake.ensure(spark, "processed")
    table = lake.table("processed", "driver_history")
    save_table(scd, table)
    return spark.table(table)


# ---------------------------------------------------------------- incremental marts


def _refreshed(spark: SparkSession, tables_dir: str, label: str, loaded: int | None = None,
               mart: int | None = None) -> Refresher:
    """Processed layer and marts brought up to date: all but the last delivery as one catch-up batch,
    then the last delivery ingested and refreshed on its own.

    ``loaded`` and ``mart`` are the races per folder of the processed tables and of the race results, 1 unless given.
    """
    loader = _loader(spark, tables_dir, label, loaded)
    refresher = Refresher(spark, loader.source, loader.lake, race_bucket_size=mart, loaded_bucket_size=loaded)
    dates = loader.source.file_dates()
    for batch in ([dates[:-1]] if len(dates) > 1 else []) + [dates[-1:]]:
        loader.ingest_delivery(batch)
        refresher.refresh(batch)
    return refresher


def race_results_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race results mart kept delivery by delivery, keyed by driver name and race."""
    return _refreshed(spark, tables_dir, "race_results_incremental").read("race_results")


def driver_standings_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings recomputed for exactly the seasons each delivery touched."""
    r = _refreshed(spark, tables_dir, "driver_standings_incremental", loaded=RACES_PER_FOLDER, mart=RACES_PER_FOLDER)
    return r.read("driver_standings").select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team standings recomputed for exactly the seasons each delivery touched."""
    r = _refreshed(spark, tables_dir, "constructor_standings_incremental", loaded=RACES_PER_FOLDER, mart=RACES_PER_FOLDER)
    return r.read("constructor_standings").select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def calculated_results_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescored top-ten finishes merged delivery by delivery, with stamps."""
    return _refreshed(spark, tables_dir, "calculated_results_incremental", loaded=RACES_PER_FOLDER,
                      mart=RACES_PER_FOLDER).read("calculated_race_results")


def refresh_presentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each mart after refreshing the latest delivery (earlier ones refreshed first)."""
    return _refreshed(spark, tables_dir, "refresh_presentation", loaded=RACES_PER_FOLDER).counts()


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest and refresh every pending delivery with a completion log; row count per stored table."""
    loader = _loader(spark, tables_dir, "end_to_end_refresh")
    refresher = Refresher(spark, loader.source, loader.lake)
    replay(loader, DeliveryLog(spark, loader.lake.state_path("end_to_end")), on_batch=refresher.refresh)
    processed_counts = loader.counts().select(F.lit("processed").alias("layer"), "table", "rows")
    marts_counts = refresher.counts().select(F.lit("presentation").alias("layer"),
                                             F.col("mart").alias("table"), "rows")
    return processed_counts.unionByName(marts_counts)


def withdraw_delivery(spark: SparkSession, tables_dir: str, delivery: str = WITHDRAWN_DELIVERY) -> DataFrame:
    """All deliveries loaded and refreshed, then one taken back; rows per stored table before and after."""
    loader = _loader(spark, tables_dir, "withdraw_delivery", RACES_PER_FOLDER)
    refresher = Refresher(spark, loader.source, loader.lake, race_bucket_size=RACES_PER_FOLDER)
    log = DeliveryLog(spark, loader.lake.state_path("end_to_end"))
    replay(loader, log, on_batch=refresher.refresh)
    return Withdrawal(loader, refresher, log, delivery).run()


def repair_presentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring marts that grew delivery by delivery back to what the processed tables say; what was wrong."""
    return repair.repair_presentation(_refreshed(spark, tables_dir, "repair_presentation", loaded=RACES_PER_FOLDER,
                                                 mart=RACES_PER_FOLDER))


def decade_profiles(spark: SparkSession, tables_dir: str, length: int = 10) -> DataFrame:
    """Drivers, laps and lap times of every ten seasons in a row, from summaries stored per season and delivery."""
    source, kept = LandedTables(spark, tables_dir), SeasonSummaries(spark, run_lakehouse(spark, "decade_profiles"))
    dates = source.file_dates()
    for batch in filter(None, (dates[:-1], dates[-1:])):  # a backlog at once, then the newest delivery on its own
        kept.add(source, batch)
    return kept.profiles(length)


def incremental_equivalence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows where the incrementally kept marts and a full rebuild differ, with the reason."""
    refresher = _refreshed(spark, tables_dir, "incremental_equivalence_check", loaded=RACES_PER_FOLDER,
                           mart=RACES_PER_FOLDER)
    st = processed(spark, tables_dir)
    return changes.equivalence_report(refresher, st)


# ---------------------------------------------------------------- streams

SLOW_PIT_STOP_MS = 60000  # alert threshold of the pit stop stream when none is given


def _feed_stream(spark: SparkSession, tables_dir: str, name: str):
    """A file stream of one landed feed, stored as a single file or as a folder of parts."""
    return timing.feed_stream(spark, f"{tables_dir}/{{{name}.parquet}}", name)


def live_race_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing board from the lap stream: per race and driver the latest lap, place and running time."""
    lake = run_lakehouse(spark, "live_race_positions")
    out = lake.path("presentation", "live_positions_updates")
    timing.run_updates(timing.latest_laps(_feed_stream(spark, tables_dir, "lap_times")), out,
                       lake.state_path("streams/live_positions"))
    return timing.timing_board(timing.latest_updates(spark, out, ["race_id", "driver_id", "lap"]))


def streaming_lap_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lap stream stored without repeated rows."""
    lake = run_lakehouse(spark, "streaming_lap_dedupe")
    out = lake.path("processed", "lap_times_stream")
    timing.store_new_laps(_feed_stream(spark, tables_dir, "lap_times"), out, lake.state_path("streams/lap_dedupe"))
    return spark.read.parquet(out).select(*timing.LAP_COLUMNS)


def slow_pit_stop_alerts(spark: SparkSession, tables_dir: str, threshold_ms: int = SLOW_PIT_STOP_MS) -> DataFrame:
    """Alerts for pit stops slower than a minute (or ``threshold_ms``), appended as the pit stop stream arrives."""
    lake = run_lakehouse(spark, "slow_pit_stop_alerts")
    out = lake.path("presentation", "slow_pit_stop_alerts")
    timing.run_append(timing.slow_pit_stops(_feed_stream(spark, tables_dir, "pit_stops"), threshold_ms), out,
                      lake.state_path("streams/slow_pit_stops"))
    return spark.read.parquet(out).select("race_id", "driver_id", "stop", "lap", "milliseconds", "file_date")


def live_pit_laps(spark: SparkSession, tables_dir: str, max_days: int = 7) -> DataFrame:
    """Pit stops matched with their laps while both feeds stream in; stops whose lap never came have NULLs."""
    lake = run_lakehouse(spark, "live_pit_laps")
    out = lake.path("presentation", "pit_laps")
    matched = timing.pit_laps(_feed_stream(spark, tables_dir, "pit_stops"), _feed_stream(spark, tables_dir, "lap_times"), max_days)
    timing.run_append(matched, out, lake.state_path("streams/pit_laps"))
    return timing.with_waiting_stops(spark.read.schema(matched.schema).parquet(out),
                                     LandedTables(spark, tables_dir).feed("pit_stops"))


def streaming_driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season standings by driver id kept current from the results stream, corrections applied."""
    lake = run_lakehouse(spark, "streaming_driver_standings")
    out = lake.path("presentation", "delivered_results")
    timing.run_updates(timing.delivered_results(_feed_stream(spark, tables_dir, "results")), out,
                       lake.state_path("streams/standings"))
    results = timing.latest_updates(spark, out, ["race_id", "driver_id", "file_date"])
    return timing.standings_from_results(results, processed(spark, tables_dir).races(["race_id", "race_year"]))


# ---------------------------------------------------------------- model


def finish_position_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishing places of the latest season predicted from grid, qualifying pace and season form."""
    st = processed(spark, tables_dir)
    return model.finish_position_model(
        st.results(["result_id", "race_id", "driver_id", "grid", "position", "position_order"]),
        st.races(), st.qualifying())
