"""Reports over the marts: dominance, season slices, champions, classifications.

Dominance measures count top-ten finishes (not starts) from the rescored
results, sum and average their scores, and keep groups with enough finishes.
Rankings across all drivers or teams run over those aggregates only.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.layout import Lakehouse
from paddock.operators.ranking import global_rank_desc, rank_within, top_k_with_ties
from paddock.plans.marts import CALCULATED_RACE_RESULTS_SQL, RACE_RESULTS_SQL
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL
from paddock.sinks.writers import save_table

BREAKDOWN = ["race_year", "team", "driver_nationality"]
DOMINANCE_COLUMNS = ["total_races", "total_points", "avg_points"]


def points_breakdown(race_results: DataFrame) -> DataFrame:
    """Results, points and wins for every choice of season, team and driver nationality, up to the grand total.

    ``level`` names the columns a row is split by; the others are NULL, as are missing values in the data. Rows are
    summed up at the finest level once, and the subtotals build on those sums.
    """
    finest = race_results.groupBy(*BREAKDOWN).agg(
        F.count("*").alias("results"), F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    level = F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in BREAKDOWN))
    totals = finest.cube(*BREAKDOWN).agg(
        level.alias("level"), F.sum("results").alias("results"), F.sum("total_points").alias("total_points"),
        F.sum("wins").alias("wins")).filter(F.col("results").isNotNull())
    named = F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level")
    return totals.select(named, *BREAKDOWN, "results", "total_points", "wins")


def dominance(calc: DataFrame, name_col: str, min_races: int, years: tuple[int, int] | None = None,
              sort: bool = True) -> DataFrame:
    """Per name: top-ten finishes, rescored points and their mean, for names with at least ``min_races``.

    A season span, when given, filters the finishes before the threshold applies.
    """
    rows = calc if years is None else calc.filter(F.col("race_year").between(years[0], years[1]))
    agg = rows.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    ).filter(F.col("total_races") >= min_races)
    return agg.orderBy(F.desc("avg_points")) if sort else agg


def dominance_rank(calc: DataFrame, name_col: str, rank_col: str, min_races: int) -> DataFrame:
    """Dominance rows ranked by exact mean score, descending; equal means share a rank."""
    ranked = global_rank_desc(dominance(calc, name_col, min_races, sort=False), "avg_points", rank_col)
    return ranked.select(name_col, *DOMINANCE_COLUMNS, rank_col).orderBy(rank_col, name_col)


def top_by_season(calc: DataFrame, name_col: str, k: int, min_races: int) -> DataFrame:
    """Per season, the dominance measures of the all-time top ``k`` names (ties at rank k kept)."""
    leaders = top_k_with_ties(dominance(calc, name_col, min_races, sort=False), [F.desc("avg_points")], k)
    # The leaders list is k names plus ties; adaptive execution sees its real size after the
    # ranking stage and broadcasts it then, so no separate counting job is needed.
    rows = calc.join(leaders.select(name_col), name_col, "left_semi")
    agg = rows.groupBy("race_year", name_col).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    return agg.orderBy("race_year", F.desc("avg_points"))


def publish_dominance(spark: SparkSession, lake: Lakehouse, years: tuple[int, int] = (2011, 2020),
                      min_driver_races: int = 50, min_team_races: int = 100, top_drivers: int = 10,
                      top_teams: int = 5) -> DataFrame:
    """Store every dominance report over the stored rescored results; returns all their rows, named by report.

    All reports read the one state of ``calculated_race_results`` that is stored when
    the run starts, never the feeds, and replace what an earlier run stored.
    """
    calc = spark.table(lake.table("presentation", "calculated_race_results"))
    driver, team = ("driver_name", min_driver_races), ("team_name", min_team_races)
    found = {
        "dominant_drivers": dominance(calc, *driver, sort=False),
        "dominant_drivers_era": dominance(calc, *driver, years=years, sort=False),
        "dominant_teams": dominance(calc, *team, sort=False),
        "dominant_teams_era": dominance(calc, *team, years=years, sort=False),
        "top_drivers_by_season": top_by_season(calc, "driver_name", top_drivers, min_driver_races),
        "top_teams_by_season": top_by_season(calc, "team_name", top_teams, min_team_races),
    }
    rows = []
    for report, df in found.items():
        save_table(df, lake.table("presentation", report))
        stored = spark.table(lake.table("presentation", report))
        year = F.col("race_year") if "race_year" in stored.columns else F.lit(None).cast("int")
        name = "driver_name" if "driver_name" in stored.columns else "team_name"
        rows.append(stored.select(F.lit(report).alias("report"), year.alias("race_year"), F.col(name).alias("name"),
                                  *DOMINANCE_COLUMNS))
    return reduce(DataFrame.unionByName, rows)


def race_classification(race_results_df: DataFrame, year, race_name) -> DataFrame:
    """All rows of the named race(s) of one season, most points first."""
    rows = race_results_df.filter((F.col("race_year") == year) & (F.col("race_name") == race_name))
    return rows.orderBy(F.desc_nulls_last("points"))


def driver_season_totals(race_results_df: DataFrame) -> DataFrame:
    """Per season and driver name: points and the number of distinct race names."""
    return race_results_df.groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def season_points_rank(race_results_df: DataFrame) -> DataFrame:
    """Driver season totals ranked within the season by points alone."""
    ranked = rank_within(driver_season_totals(race_results_df), ["race_year"], [F.desc_nulls_last("total_points")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def season_race_name_count(race_results_df: DataFrame) -> DataFrame:
    return race_results_df.groupBy("race_year").agg(F.count_distinct("race_name").alias("distinct_race_names"))


def single_driver_totals(race_results_df: DataFrame, driver_name) -> DataFrame:
    """Exactly one row for one driver name: points (NULL when no rows) and distinct race names (0 when none)."""
    rows = race_results_df.filter(F.col("driver_name") == driver_name)
    agg = rows.agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                   F.count_distinct("race_name").alias("number_of_races"))
    name = driver_name if not isinstance(driver_name, str) else F.lit(driver_name)
    return agg.select(name.cast("string").alias("driver_name"), "total_points", "number_of_races")


def season_champions(driver_standings_df: DataFrame, constructor_standings_df: DataFrame) -> DataFrame:
    """Every rank-1 standings row of each season, drivers and teams, ties included."""
    drivers = driver_standings_df.filter(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        F.col("driver_nationality").alias("nationality"), "total_points", "wins")
    teams = constructor_standings_df.filter(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        F.lit(None).cast("string").alias("nationality"), "total_points", "wins")
    return drivers.unionByName(teams)


def circuits_with_season_races(circuits: DataFrame, races: DataFrame, year) -> DataFrame:
    """Every current circuit with its races of one season; circuits without one keep a row of NULLs.

    The season filter runs before the join and reaches the races scan.
    """
    season = races.filter(F.col("race_year") == year).select(
        "circuit_id", "race_id", F.col("name").alias("race_name"), "round")
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    return c.join(season, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round")


def publish_season_views(spark: SparkSession, race_results_df: DataFrame, year: int, session_view: str,
                         global_view: str, catalog_view: str, catalog_source_table: str) -> DataFrame:
    """One season of race results as a session view, a cross-session view and a permanent catalog view.

    A permanent view may only refer to catalog objects, so it is defined over the
    stored mart ``catalog_source_table``. Returns the rows read through the permanent view.
    """
    season = race_results_df.filter(F.col("race_year") == year)
    season.createOrReplaceTempView(session_view)
    season.createOrReplaceGlobalTempView(global_view)
    # A stored view text cannot hold parameter markers; the season is an int, so it is inlined as one.
    spark.sql(f"CREATE OR REPLACE VIEW {catalog_view} AS SELECT * FROM {catalog_source_table} "
              f"WHERE race_year = {int(year)}")
    return spark.table(catalog_view)


def season_slice(spark: SparkSession, view: str, year: int) -> DataFrame:
    """A parameterised query over a registered view: the caller's season is bound, never pasted in."""
    return spark.sql(f"SELECT * FROM {view} WHERE race_year = :year", args={"year": year})


# Dominance over rescored finishes, with placeholders {name}, {span} and {min_races}.
DOMINANCE_SQL = CALCULATED_RACE_RESULTS_SQL + """
SELECT {name}, CAST(count(*) AS BIGINT) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calculated_race_results {span}
GROUP BY {name} HAVING count(*) >= {min_races}
ORDER BY avg_points DESC
"""

DOMINANT_DRIVERS_SQL = DOMINANCE_SQL.format(name="driver_name", span="", min_races=50)
DOMINANT_TEAMS_SQL = DOMINANCE_SQL.format(name="team_name", span="", min_races=100)
DOMINANT_DRIVERS_ERA_SQL = DOMINANCE_SQL.format(
    name="driver_name", span="WHERE race_year BETWEEN 2011 AND 2020", min_races=50)
DOMINANT_TEAMS_ERA_SQL = DOMINANCE_SQL.format(
    name="team_name", span="WHERE race_year BETWEEN 2011 AND 2020", min_races=100)

# Dominance ranked over all remaining names, with placeholders {name}, {rank_col} and {min_races}.
DOMINANCE_RANK_SQL = CALCULATED_RACE_RESULTS_SQL + """,
dom AS (SELECT {name}, CAST(count(*) AS BIGINT) AS total_races,
               CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
        FROM calculated_race_results GROUP BY {name} HAVING count(*) >= {min_races})
SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INT) AS {rank_col} FROM dom
"""

DRIVER_DOMINANCE_RANK_SQL = DOMINANCE_RANK_SQL.format(name="driver_name", rank_col="driver_rank", min_races=50)
TEAM_DOMINANCE_RANK_SQL = DOMINANCE_RANK_SQL.format(name="team_name", rank_col="team_rank", min_races=100)

# Season-by-season measures of the all-time top names, with placeholders {name}, {k} and {min_races}.
TOP_BY_SEASON_SQL = CALCULATED_RACE_RESULTS_SQL + """,
dom AS (SELECT {name}, avg(calculated_points) AS avg_points
        FROM calculated_race_results GROUP BY {name} HAVING count(*) >= {min_races}),
ranked AS (SELECT {name}, rank() OVER (ORDER BY avg_points DESC) AS rk FROM dom)
SELECT race_year, {name}, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results
WHERE {name} IN (SELECT {name} FROM ranked WHERE rk <= {k})
GROUP BY race_year, {name}
ORDER BY race_year, avg_points DESC
"""

TOP_DRIVERS_BY_SEASON_SQL = TOP_BY_SEASON_SQL.format(name="driver_name", k=10, min_races=50)
TOP_TEAMS_BY_SEASON_SQL = TOP_BY_SEASON_SQL.format(name="team_name", k=5, min_races=100)

# All dominance reports together, each row named by its report.
PUBLISHED_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, {year} AS race_year, {name} AS name, total_races, total_points, avg_points FROM ({sql})"
    for report, year, name, sql in (
        ("dominant_drivers", "CAST(NULL AS INT)", "driver_name", DOMINANT_DRIVERS_SQL),
        ("dominant_drivers_era", "CAST(NULL AS INT)", "driver_name", DOMINANT_DRIVERS_ERA_SQL),
        ("dominant_teams", "CAST(NULL AS INT)", "team_name", DOMINANT_TEAMS_SQL),
        ("dominant_teams_era", "CAST(NULL AS INT)", "team_name", DOMINANT_TEAMS_ERA_SQL),
        ("top_drivers_by_season", "race_year", "driver_name", TOP_DRIVERS_BY_SEASON_SQL),
        ("top_teams_by_season", "race_year", "team_name", TOP_TEAMS_BY_SEASON_SQL)))

# Per season and driver name: points and distinct race names.
DRIVER_SEASON_TOTALS_SQL = RACE_RESULTS_SQL + """
SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
       CAST(count(DISTINCT race_name) AS BIGINT) AS number_of_races
FROM race_results GROUP BY race_year, driver_name
"""

SEASON_POINTS_RANK_SQL = RACE_RESULTS_SQL + """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INT) AS rank
FROM (SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
             CAST(count(DISTINCT race_name) AS BIGINT) AS number_of_races
      FROM race_results GROUP BY race_year, driver_name)
"""

SEASON_RACE_NAME_COUNT_SQL = RACE_RESULTS_SQL + """
SELECT race_year, CAST(count(DISTINCT race_name) AS BIGINT) AS distinct_race_names
FROM race_results GROUP BY race_year
"""

# Every current circuit with the races of season 2020, circuits without one kept.
CIRCUITS_WITH_SEASON_RACES_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT c.circuit_id, c.name AS circuit_name, c.location, c.country, r.race_id, r.name AS race_name, r.round
FROM p_circuits c LEFT JOIN (SELECT * FROM p_races WHERE race_year = 2020) r ON c.circuit_id = r.circuit_id
"""

# Each level as a query of its own.
POINTS_BREAKDOWN_SQL = RACE_RESULTS_SQL + " UNION ALL ".join(
    f"SELECT '{'+'.join(c for c in BREAKDOWN if c in level) or 'all'}' AS level, "
    + ", ".join(c if c in level else f"CAST(NULL AS {kind}) AS {c}" for c, kind in zip(BREAKDOWN, ("INT", "TEXT", "TEXT")))
    + ", count(*) AS results, sum(points::DOUBLE) AS total_points, count(*) FILTER (WHERE position = 1) AS wins FROM race_results "
    + (f"GROUP BY {', '.join(level)}" if level else "HAVING count(*) > 0")
    for n in range(4) for level in combinations(BREAKDOWN, n))
