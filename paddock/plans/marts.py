"""Presentation marts: race results, driver and team standings, rescored results.

Each mart is a pure function of processed tables; storing it is the caller's
choice (see :mod:`paddock.sinks.writers`). Joins start from the fact table and
their strategy is left to Spark: a dimension is broadcast only while its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
execution re-checks with the sizes actually produced); a larger one, such as
drivers at scale, stays a sort-merge join whose hot keys adaptive execution
splits. Standings aggregate partially before the shuffle on their group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.operators.ranking import rank_within
from paddock.plans.processed import load_stamp
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL

RACE_RESULTS_COLUMNS = ["race_year", "race_name", "race_date", "circuit_location", "driver_name",
                        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                        "points", "position", "created_date"]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, now=None, keep_ids: bool = False) -> DataFrame:
    """One wide row per result whose race, circuit, driver and team are all known (inner joins).

    With ``keep_ids`` the result's ``race_id``, ``driver_id``, ``result_id`` and ``file_date`` are kept
    too, for incremental upkeep.
    """
    r = results.select("result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"), "circuit_id")
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = r.join(ra, "race_id").join(c, "circuit_id").join(d, "driver_id").join(t, "constructor_id")
    out = joined.withColumn("created_date", load_stamp(now))
    extra = ["race_id", "driver_id", "result_id", "file_date"] if keep_ids else []
    return out.select(*RACE_RESULTS_COLUMNS, *extra)


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season, driver name and nationality: total points, wins, rank by points then wins."""
    totals = race_results_df.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(totals, ["race_year"], [F.desc_nulls_last("total_points"), F.desc_nulls_last("wins")])
    return ranked.select("race_year", "driver_name", "driver_nationality", "total_points", "wins",
                         F.col("rank").cast("int").alias("rank"))


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    """Per season and team name: total points of all its cars, wins, rank by points then wins."""
    totals = race_results_df.groupBy("race_year", "team").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(totals, ["race_year"], [F.desc_nulls_last("total_points"), F.desc_nulls_last("wins")])
    return ranked.select("race_year", "team", "total_points", "wins", F.col("rank").cast("int").alias("rank"))


def calculated_race_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Top-ten finishes rescored as ``11 - position``, with season, team and driver name."""
    r = results.filter(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    ra = races.select("race_id", "race_year")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"))
    t = constructors.select("constructor_id", F.col("name").alias("team_name"))
    joined = r.join(ra, "race_id").join(d, "driver_id").join(t, "constructor_id")
    out = joined.withColumn("calculated_points", position_score("position", 11))
    cols = ["race_year", "team_name", "driver_name", "position", "points", "calculated_points"]
    if keep_ids:
        cols += ["driver_id", "race_id", "file_date"]
    return out.select(*cols)


# Race results mart over the processed tables.
RACE_RESULTS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
race_results AS (
  SELECT ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date, c.location AS circuit_location,
         d.name AS driver_name, d.number AS driver_number, d.nationality AS driver_nationality, t.name AS team,
         r.grid, r.fastest_lap, r.time AS race_time, r.points, r.position,
         CAST(current_timestamp AS TIMESTAMP) AS created_date
  FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
  JOIN p_circuits c ON ra.circuit_id = c.circuit_id
  JOIN p_drivers d ON r.driver_id = d.driver_id
  JOIN p_constructors t ON r.constructor_id = t.constructor_id)
"""

RACE_RESULTS_MART_SQL = RACE_RESULTS_SQL + "SELECT * FROM race_results"

# Season driver standings: grouped by name and nationality, ranked by points then wins.
DRIVER_STANDINGS_SQL = RACE_RESULTS_SQL + """
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM (SELECT race_year, driver_name, driver_nationality, sum(CAST(points AS DOUBLE)) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM race_results GROUP BY race_year, driver_name, driver_nationality)
"""

# Season team standings: grouped by team name, ranked by points then wins.
CONSTRUCTOR_STANDINGS_SQL = RACE_RESULTS_SQL + """
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM (SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM race_results GROUP BY race_year, team)
"""

# Top-ten finishes rescored as eleven minus the position.
CALCULATED_RACE_RESULTS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
calculated_race_results AS (
  SELECT ra.race_year, t.name AS team_name, d.name AS driver_name, r.position, r.points,
         CAST(11 - r.position AS INT) AS calculated_points
  FROM p_results r JOIN p_drivers d ON r.driver_id = d.driver_id
  JOIN p_constructors t ON r.constructor_id = t.constructor_id
  JOIN p_races ra ON r.race_id = ra.race_id
  WHERE r.position BETWEEN 1 AND 10)
"""

CALCULATED_RACE_RESULTS_MART_SQL = CALCULATED_RACE_RESULTS_SQL + "SELECT * FROM calculated_race_results"
