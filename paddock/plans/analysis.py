"""Analyses of classified results: careers, races, teams and seasons.

All read processed results (one row per result after the per-delivery
de-duplication) and, for seasons, processed races. Counts are conditional
aggregates in one grouping pass, so each analysis is one shuffle on its keys
after the processed results are built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_within
from paddock.operators.skyline import unsurpassed
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL


def with_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results with their race's season and round (inner join: results of unknown races drop out)."""
    return results.join(races.select("race_id", "race_year", "round"), "race_id")


def pole_conversion(results: DataFrame) -> DataFrame:
    """Per driver: starts from grid slot 1, wins, wins from slot 1 and the conversion rate."""
    agg = results.groupBy("driver_id").agg(
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if((F.col("grid") == 1) & (F.col("position") == 1)).alias("wins_from_pole"),
    )
    return agg.withColumn("conversion", F.when(F.col("poles") > 0,
                                               F.col("wins_from_pole").cast("double") / F.col("poles")))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of its drivers: races they met in and who finished ahead.

    A team fields a handful of cars in a race, so pairing the entries of one race and
    team is bounded by that number; each driver counts once per race (best order).
    """
    entries = with_season(results.filter(F.col("constructor_id").isNotNull()), races) \
        .groupBy("race_id", "race_year", "constructor_id", "driver_id") \
        .agg(F.min("position_order").alias("order"))
    a = entries.select("race_id", "race_year", "constructor_id", F.col("driver_id").alias("driver_a"),
                       F.col("order").alias("order_a"))
    b = entries.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"),
                       F.col("order").alias("order_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).filter(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("order_a") < F.col("order_b")).alias("a_ahead"),
        F.count_if(F.col("order_b") < F.col("order_a")).alias("b_ahead"),
    )


def constructor_reliability(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team: entries, retirements, disqualifications, finishes and the retirement rate."""
    rows = with_season(results.filter(F.col("constructor_id").isNotNull()), races)
    agg = rows.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position_text") == "R").alias("retirements"),
        F.count_if(F.col("position_text") == "D").alias("disqualified"),
        F.count("position").alias("finished"),
    )
    return agg.withColumn("retirement_rate", F.col("retirements").cast("double") / F.col("entries"))


def driver_career_stats(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per driver id: starts, wins, podiums, points, grid slot 1 starts, fastest laps, first and last season."""
    rows = with_season(results, races)
    return rows.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.count_if(F.col("rank") == 1).alias("fastest_laps"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def race_summary(results: DataFrame, races: DataFrame) -> DataFrame:
    """One line per processed race: entries, finishers, retirements, winner, grid slot 1 and fastest lap."""
    per_race = results.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("classified"),
        F.count_if(F.col("position_text") == "R").alias("retirements"),
        F.min(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winner_driver_id"),
        F.min(F.when(F.col("grid") == 1, F.col("driver_id"))).alias("pole_driver_id"),
        F.min(F.when(F.col("rank") == 1, F.col("driver_id"))).alias("fastest_lap_driver_id"),
    )
    out = races.select("race_id", "race_year", "round", "name").join(per_race, "race_id", "left")
    return out.select("race_id", "race_year", "round", "name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("entries", "classified", "retirements")],
                      "winner_driver_id", "pole_driver_id", "fastest_lap_driver_id")


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and driver: starts, finishes, pit-lane starts, mean and best places gained from the grid."""
    rows = with_season(results, races)
    gain = F.when((F.col("grid") > 0) & F.col("position").isNotNull(), F.col("grid") - F.col("position"))
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count("position").alias("classified"),
        F.count_if(F.col("grid") == 0).alias("pit_lane_starts"),
        F.avg(gain).alias("avg_gain"),
        F.max(gain).cast("int").alias("best_gain"),
    )


def points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running championship points per season and driver id, round by round."""
    per_round = with_season(results, races).groupBy("race_year", "driver_id", "round").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("round_points"),
        F.count(F.lit(1)).alias("_n"),
    )
    # A race without a round number counts after the numbered rounds of its season.
    so_far = Window.partitionBy("race_year", "driver_id").orderBy(F.asc_nulls_last("round")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_round.select(
        "race_year", "driver_id", "round", "round_points",
        F.sum("round_points").over(so_far).alias("cumulative_points"),
        F.sum("_n").over(so_far).cast("bigint").alias("races_so_far"),
    )


def standings_after_round(results: DataFrame, races: DataFrame, drivers: DataFrame, year, last_round) -> DataFrame:
    """Driver standings by driver id of one season, counting rounds up to ``last_round``."""
    season = races.filter((F.col("race_year") == year) & (F.col("round") <= last_round)).select("race_id")
    rows = results.join(season, "race_id").join(
        drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
    totals = rows.groupBy("driver_id", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(totals, [], [F.desc_nulls_last("total_points"), F.desc_nulls_last("wins")])
    return ranked.select("driver_id", "driver_name", "total_points", "wins", F.col("rank").cast("int"))


def approx_distinct_drivers_per_season(results: DataFrame, races: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per season, the number of distinct drivers from a mergeable HyperLogLog sketch.

    Sketches are built per partition and merged, so the shuffle carries one small
    sketch per season and task instead of every driver id.
    """
    rows = with_season(results.filter(F.col("driver_id").isNotNull()), races)
    return rows.groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("drivers"))


POLE_CONVERSION_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT driver_id, count(*) FILTER (WHERE grid = 1) AS poles, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE grid = 1 AND position = 1) AS wins_from_pole,
       CASE WHEN count(*) FILTER (WHERE grid = 1) > 0
            THEN (count(*) FILTER (WHERE grid = 1 AND position = 1))::DOUBLE / count(*) FILTER (WHERE grid = 1)
       END AS conversion
FROM p_results GROUP BY driver_id
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
e AS (SELECT r.race_id, ra.race_year, r.constructor_id, r.driver_id, min(r.position_order) AS o
      FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
      WHERE r.constructor_id IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS meetings,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM e a JOIN e b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
"""

CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT ra.race_year, r.constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position_text = 'R') AS retirements,
       count(*) FILTER (WHERE position_text = 'D') AS disqualified, count(position) AS finished,
       (count(*) FILTER (WHERE position_text = 'R'))::DOUBLE / count(*) AS retirement_rate
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
WHERE r.constructor_id IS NOT NULL GROUP BY ALL
"""

DRIVER_CAREER_STATS_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(points::DOUBLE) AS points,
       count(*) FILTER (WHERE grid = 1) AS poles, count(*) FILTER (WHERE rank = 1) AS fastest_laps,
       min(race_year) AS first_season, max(race_year) AS last_season
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id GROUP BY driver_id
"""

RACE_SUMMARY_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
agg AS (SELECT race_id, count(*) AS entries, count(position) AS classified,
               count(*) FILTER (WHERE position_text = 'R') AS retirements,
               min(driver_id) FILTER (WHERE position = 1) AS winner_driver_id,
               min(driver_id) FILTER (WHERE grid = 1) AS pole_driver_id,
               min(driver_id) FILTER (WHERE rank = 1) AS fastest_lap_driver_id
        FROM p_results GROUP BY race_id)
SELECT ra.race_id, ra.race_year, ra.round, ra.name, coalesce(entries, 0) AS entries,
       coalesce(classified, 0) AS classified, coalesce(retirements, 0) AS retirements,
       winner_driver_id, pole_driver_id, fastest_lap_driver_id
FROM p_races ra LEFT JOIN agg ON ra.race_id = agg.race_id
"""

GRID_TO_FINISH_GAIN_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT race_year, driver_id, count(*) AS starts, count(position) AS classified,
       count(*) FILTER (WHERE grid = 0) AS pit_lane_starts,
       avg(CASE WHEN grid > 0 AND position IS NOT NULL THEN grid - position END) AS avg_gain,
       CAST(max(CASE WHEN grid > 0 AND position IS NOT NULL THEN grid - position END) AS INT) AS best_gain
FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id GROUP BY ALL
"""

POINTS_PROGRESSION_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
pr AS (SELECT race_year, driver_id, round, sum(coalesce(points::DOUBLE, 0)) AS round_points, count(*) AS n
       FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id GROUP BY ALL)
SELECT race_year, driver_id, round, round_points,
       sum(round_points) OVER (PARTITION BY race_year, driver_id ORDER BY round NULLS LAST) AS cumulative_points,
       CAST(sum(n) OVER (PARTITION BY race_year, driver_id ORDER BY round NULLS LAST) AS BIGINT) AS races_so_far
FROM pr
"""

# Standings by driver id of season 2020 after round 5.
STANDINGS_AFTER_ROUND_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
t AS (SELECT r.driver_id, d.name AS driver_name, sum(points::DOUBLE) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id JOIN p_drivers d ON r.driver_id = d.driver_id
      WHERE ra.race_year = 2020 AND ra.round <= 5 GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank FROM t
"""


def constructor_standings_after_round(results: DataFrame, races: DataFrame, constructors: DataFrame, year,
                                      last_round) -> DataFrame:
    """Team standings by constructor id of one season, counting rounds up to ``last_round``."""
    season = races.filter((F.col("race_year") == year) & (F.col("round") <= last_round)).select("race_id")
    rows = results.join(season, "race_id").join(
        constructors.select("constructor_id", F.col("name").alias("team")), "constructor_id")
    totals = rows.groupBy("constructor_id", "team").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    ranked = rank_within(totals, [], [F.desc_nulls_last("total_points"), F.desc_nulls_last("wins")])
    return ranked.select("constructor_id", "team", "total_points", "wins", F.col("rank").cast("int"))


# Team standings by constructor id of season 2020 after round 5.
CONSTRUCTOR_STANDINGS_AFTER_ROUND_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
t AS (SELECT r.constructor_id, c.name AS team, sum(points::DOUBLE) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id
      JOIN p_constructors c ON r.constructor_id = c.constructor_id
      WHERE ra.race_year = 2020 AND ra.round <= 5 GROUP BY ALL)
SELECT *, CAST(rank() OVER (ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank FROM t
"""


def unsurpassed_drivers(results: DataFrame) -> DataFrame:
    """Drivers whom no other driver matches or betters on starts, mean score, share of wins and share of finishes."""
    place = F.col("position")
    careers = results.groupBy("driver_id").agg(
        F.count("*").alias("results"), F.sum(F.when(place.between(1, 10), 11 - place).otherwise(0)).alias("score"),
        F.count_if(place == 1).alias("wins"), F.count("position").alias("finishes")).withColumn("one", F.lit(1).cast("long"))
    best = unsurpassed(careers, [("results", "one"), ("score", "results"), ("wins", "results"), ("finishes", "results")])
    return best.select("driver_id", "results", *((F.col(c) / F.col("results")).alias(name) for c, name in (
        ("score", "avg_score"), ("wins", "win_share"), ("finishes", "finish_share"))))


# Every driver against every other.
UNSURPASSED_DRIVERS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
c AS (SELECT driver_id, count(*) AS n, CAST(sum(CASE WHEN position BETWEEN 1 AND 10 THEN 11 - position ELSE 0 END) AS BIGINT) AS s,
             count(*) FILTER (WHERE position = 1) AS w, count(position) AS f FROM p_results GROUP BY driver_id)
SELECT driver_id, n AS results, s / n AS avg_score, w / n AS win_share, f / n AS finish_share
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM c o WHERE o.n >= c.n AND o.s * c.n >= c.s * o.n AND o.w * c.n >= c.w * o.n AND o.f * c.n >= c.f * o.n
                      AND (o.n > c.n OR o.s * c.n > c.s * o.n OR o.w * c.n > c.w * o.n OR o.f * c.n > c.f * o.n))
"""
