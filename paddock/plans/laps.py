"""Lap-timing and pit-stop analyses.

Processed lap rows are clustered by race when they are built, and a race's
laps are a bounded set (a few thousand rows), so windows and per-driver
aggregates below run on that clustering without further shuffles. Per-driver
statistics that need a median collect that driver's laps of one race (tens of
values) and work on the array in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import duration_ms, lap_time_ms
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL


def fastest_laps_per_race(laps: DataFrame) -> DataFrame:
    """Every lap that equals its race's fastest lap time (ties kept)."""
    timed = laps.filter(F.col("milliseconds").isNotNull())
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return timed.withColumn("_best", best).filter(F.col("milliseconds") == F.col("_best")) \
        .select("race_id", "driver_id", "lap", "milliseconds", "time")


def circuit_lap_records(laps: DataFrame, races: DataFrame) -> DataFrame:
    """All-time fastest lap(s) of each circuit with race, season, driver and lap.

    A circuit gathers laps from every season, so the minimum is a partial
    aggregate (one value per circuit and task) joined back to the laps, never a
    window holding all of a circuit's laps in one task.
    """
    timed = laps.filter(F.col("milliseconds").isNotNull()).join(
        races.select("race_id", "circuit_id", "race_year"), "race_id")
    records = timed.groupBy("circuit_id").agg(F.min("milliseconds").alias("_record")) \
        .withColumnRenamed("circuit_id", "_c")
    # A race whose circuit is unknown (NULL) forms its own group, as in grouping.
    hit = F.col("circuit_id").eqNullSafe(F.col("_c")) & (F.col("milliseconds") == F.col("_record"))
    return timed.join(records, hit).select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")


def lap_position_changes(laps: DataFrame) -> DataFrame:
    """Per race and driver: places gained and lost lap to lap, laps, first and last running place."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    change = F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position"))
    stepped = laps.withColumn("_change", change)
    return stepped.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.when(F.col("_change") > 0, F.col("_change"))), F.lit(0)).cast("bigint")
        .alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("_change") < 0, -F.col("_change"))), F.lit(0)).cast("bigint")
        .alias("places_lost"),
        F.count(F.lit(1)).alias("laps"),
        F.min_by("position", "lap").alias("first_position"),
        F.max_by("position", "lap").alias("last_position"),
    )


def race_gaps_to_leader(laps: DataFrame) -> DataFrame:
    """Running race time after each lap and the gap to that lap's leader.

    The running time is NULL once any earlier lap is missing or untimed.
    """
    upto = Window.partitionBy("race_id", "driver_id").orderBy("lap") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.col("milliseconds").cast("bigint")).over(upto)
    complete = F.count(F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), 1)).over(upto)
    elapsed = F.when(complete == F.col("lap"), running)
    timed = laps.select("race_id", "driver_id", "lap", elapsed.alias("elapsed_ms"))
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return timed.select("race_id", "driver_id", "lap", "elapsed_ms",
                        (F.col("elapsed_ms") - leader).alias("gap_ms"))


def stint_lengths(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops per race and driver: lap range, laps present and mean lap time.

    One aggregation gathers a driver's laps of a race (a bounded list) and one its stop laps;
    the stints are then cut from those lists in place.
    """
    per_driver = laps.groupBy("race_id", "driver_id").agg(
        F.collect_list(F.struct("lap", "milliseconds")).alias("_laps"), F.max("lap").alias("_last"))
    stops = pit_stops.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("_stops"))
    joined = per_driver.join(stops, ["race_id", "driver_id"], "left")
    bounds = F.array_sort(F.filter(F.coalesce("_stops", F.array().cast("array<int>")),
                                   lambda b: b < F.col("_last")))
    with_bounds = joined.select("race_id", "driver_id", "_laps", "_last", bounds.alias("_bounds"))
    n = F.size("_bounds")
    stints = with_bounds.select("race_id", "driver_id", "_laps", "_last", "_bounds",
                                F.explode(F.sequence(F.lit(1), n + 1)).alias("stint"))
    first = F.when(F.col("stint") == 1, F.lit(1)).otherwise(F.element_at("_bounds", F.col("stint") - 1) + 1)
    last = F.when(F.col("stint") == n + 1, F.col("_last")).otherwise(F.element_at("_bounds", F.col("stint")))
    ranged = stints.select("race_id", "driver_id", "stint", first.alias("first_lap"), last.alias("last_lap"), "_laps")
    inside = F.filter("_laps", lambda x: (x["lap"] >= F.col("first_lap")) & (x["lap"] <= F.col("last_lap")))
    timed = F.filter(inside, lambda x: x["milliseconds"].isNotNull())
    total = F.aggregate(timed, F.lit(0).cast("bigint"), lambda acc, x: acc + x["milliseconds"])
    return ranged.select(
        "race_id", "driver_id", F.col("stint").cast("int"), F.col("first_lap").cast("int"),
        F.col("last_lap").cast("int"), F.size(inside).cast("bigint").alias("laps"),
        F.when(F.size(timed) > 0, total / F.size(timed)).alias("avg_lap_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total, fastest and slowest time in the pit lane, first stop lap."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_pit_ms"),
        F.min("milliseconds").alias("fastest_stop_ms"),
        F.max("milliseconds").alias("slowest_stop_ms"),
        F.min("lap").alias("first_stop_lap"),
    )


def lap_results_reconciliation(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Per result of a race with lap data: lap counts and lead-lap race time against the lap rows."""
    per_driver = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.sum(F.col("milliseconds").cast("bigint")).alias("lap_ms_sum"))
    # Races with laps come from the same aggregate, so the lap table is read and reduced once.
    raced = per_driver.select("race_id").distinct()
    rows = results.join(raced, "race_id", "left_semi") \
        .join(per_driver, ["race_id", "driver_id"], "left")
    lap_rows = F.coalesce(F.col("lap_rows"), F.lit(0)).cast("bigint")
    return rows.select(
        "race_id", "driver_id", "result_id", F.col("laps").alias("result_laps"), lap_rows.alias("lap_rows"),
        F.col("milliseconds").alias("result_ms"), "lap_ms_sum",
        (F.col("laps") == lap_rows).alias("laps_match"),
        (F.col("milliseconds") == F.col("lap_ms_sum")).alias("time_match"))


def _lower_median(times: Column) -> Column:
    """The smallest value of an array with at least half of its values at or below it; NULL if it is empty."""
    ordered = F.array_sort(times)
    return F.get(ordered, F.ceil(F.size(ordered) / 2).cast("int") - 1)


def _driver_race_laps(laps: DataFrame) -> DataFrame:
    """Per race and driver (every one with a lap row), its timed laps as an array and their lower median."""
    grouped = laps.groupBy("race_id", "driver_id").agg(
        F.collect_list(F.struct("lap", "milliseconds")).alias("_all"))
    timed = F.filter("_all", lambda x: x["milliseconds"].isNotNull())
    with_timed = grouped.select("race_id", "driver_id", timed.alias("_laps"))
    return with_timed.withColumn("median_ms", _lower_median(F.transform("_laps", lambda x: x["milliseconds"])))


def lap_time_outliers(laps: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap of that race."""
    per = _driver_race_laps(laps)
    flagged = per.select("race_id", "driver_id", "median_ms", F.explode("_laps").alias("_l")) \
        .select("race_id", "driver_id", "_l.lap", "_l.milliseconds", "median_ms")
    out = flagged.filter(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
    return out.select("race_id", "driver_id", "lap", "milliseconds", "median_ms",
                      (F.col("milliseconds") / F.col("median_ms")).alias("ratio"))


def lap_consistency(laps: DataFrame, factor: float = 1.5) -> DataFrame:
    """Per race and driver: count, mean, sample deviation and best of the clean laps.

    Clean laps skip the first lap and anything slower than ``factor`` times the median.
    """
    per = _driver_race_laps(laps)
    clean = per.select("race_id", "driver_id", "median_ms", F.explode_outer("_laps").alias("_l")) \
        .withColumn("_clean", (F.col("_l.lap") > 1)
                    & (F.col("_l.milliseconds") <= F.lit(factor) * F.col("median_ms")))
    ms = F.when(F.col("_clean"), F.col("_l.milliseconds"))
    return clean.groupBy("race_id", "driver_id").agg(
        F.count_if(F.col("_clean")).alias("clean_laps"), F.avg(ms).alias("mean_ms"),
        F.stddev_samp(ms).alias("stddev_ms"), F.min(ms).alias("best_ms"))


def pit_stop_loss(laps: DataFrame, pit_stops: DataFrame, factor: float = 1.5) -> DataFrame:
    """Time each pit stop cost: the stop lap and the lap after it, less two of the driver's median clean laps.

    Clean laps skip the first lap, stop laps, the laps after them and anything slower than
    ``factor`` times the driver's median lap. The loss is NULL if either lap or any clean
    lap is missing. A driver's laps and stops of one race are short lists.
    """
    stops = pit_stops.groupBy("race_id", "driver_id").agg(
        F.collect_list(F.struct("stop", "lap", "milliseconds")).alias("_stops"), F.collect_set("lap").alias("_pitted"))
    raced = stops.join(_driver_race_laps(laps), ["race_id", "driver_id"], "left")
    clean = F.filter("_laps", lambda x: (x["lap"] > 1) & ~F.array_contains("_pitted", x["lap"])
                     & ~F.array_contains("_pitted", x["lap"] - 1)
                     & (x["milliseconds"] <= F.lit(factor) * F.col("median_ms")))
    usual = _lower_median(F.transform(clean, lambda x: x["milliseconds"]))
    each = raced.select("race_id", "driver_id", "_laps", usual.alias("median_ms"), F.explode("_stops").alias("_s"))

    def lap_time(lap: Column) -> Column:
        return F.get(F.filter("_laps", lambda x: x["lap"] == lap), 0)["milliseconds"].cast("bigint")

    return each.select("race_id", "driver_id", "_s.stop", "_s.lap", F.col("_s.milliseconds").alias("pit_ms"), "median_ms",
                       (lap_time(F.col("_s.lap")) + lap_time(F.col("_s.lap") + 1) - 2 * F.col("median_ms")).alias("loss_ms"))


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds and each driver's best, with the session it came from."""
    q = qualifying.select("qualify_id", "race_id", "driver_id", "position",
                          lap_time_ms("q1").alias("q1_ms"), lap_time_ms("q2").alias("q2_ms"),
                          lap_time_ms("q3").alias("q3_ms"))
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    q = q.withColumn("best_ms", best)
    session = (F.when(F.col("q1_ms") == F.col("best_ms"), "q1")
               .when(F.col("q2_ms") == F.col("best_ms"), "q2")
               .when(F.col("q3_ms") == F.col("best_ms"), "q3"))
    return q.withColumn("best_session", session)


def pit_duration_check(pit_feed: DataFrame) -> DataFrame:
    """Distinct pit stop rows with the duration text parsed and compared with the milliseconds column."""
    rows = pit_feed.dropDuplicates()
    parsed = rows.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop",
                         "file_date", duration_ms("duration").alias("duration_ms"), "milliseconds")
    return parsed.select("race_id", "driver_id", "stop", "file_date", "duration_ms",
                         (F.col("duration_ms") == F.col("milliseconds")).alias("matches"))


def approx_lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per circuit: exact lap count and approximate 10th, 50th and 90th percentile lap times.

    Each task keeps a bounded quantile summary per circuit and the summaries are
    merged, so a circuit's laps never gather in one place. The rank error is at
    most ``1 / accuracy`` of the circuit's lap count.
    """
    timed = laps.filter(F.col("milliseconds").isNotNull()).join(races.select("race_id", "circuit_id"), "race_id")
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], accuracy)
    agg = timed.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
    return agg.select("circuit_id", "laps", F.col("_q")[0].cast("int").alias("p10"),
                      F.col("_q")[1].cast("int").alias("p50"), F.col("_q")[2].cast("int").alias("p90"))


FASTEST_LAPS_PER_RACE_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT race_id, driver_id, lap, milliseconds, time FROM p_lap_times
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT circuit_id, l.race_id, race_year, driver_id, lap, milliseconds
FROM p_lap_times l JOIN p_races r ON l.race_id = r.race_id
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY circuit_id)
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
s AS (SELECT *, CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w - position END AS ch
      FROM p_lap_times WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id, CAST(coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-ch) FILTER (WHERE ch < 0), 0) AS BIGINT) AS places_lost, count(*) AS laps,
       arg_min_null(position, lap) AS first_position, arg_max_null(position, lap) AS last_position
FROM s GROUP BY race_id, driver_id
"""

RACE_GAPS_TO_LEADER_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
e AS (SELECT race_id, driver_id, lap,
             CASE WHEN count(milliseconds) FILTER (WHERE lap >= 1) OVER w = lap
                  THEN sum(milliseconds::BIGINT) OVER w END AS elapsed_ms
      FROM p_lap_times
      WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT race_id, driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM e
"""

PIT_STOP_SUMMARY_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT race_id, driver_id, count(*) AS stops, sum(milliseconds::BIGINT) AS total_pit_ms,
       min(milliseconds) AS fastest_stop_ms, max(milliseconds) AS slowest_stop_ms, min(lap) AS first_stop_lap
FROM p_pit_stops GROUP BY race_id, driver_id
"""

LAP_RESULTS_RECONCILIATION_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
pd AS (SELECT race_id, driver_id, count(*) AS lap_rows, sum(milliseconds::BIGINT) AS lap_ms_sum
       FROM p_lap_times GROUP BY ALL)
SELECT r.race_id, r.driver_id, r.result_id, r.laps AS result_laps, coalesce(pd.lap_rows, 0) AS lap_rows,
       r.milliseconds AS result_ms, pd.lap_ms_sum, r.laps = coalesce(pd.lap_rows, 0) AS laps_match,
       r.milliseconds = pd.lap_ms_sum AS time_match
FROM p_results r LEFT JOIN pd ON r.race_id = pd.race_id AND r.driver_id = pd.driver_id
WHERE r.race_id IN (SELECT race_id FROM p_lap_times)
"""

# Lower median per race and driver: the value at rank ceil(n / 2) of the sorted timed laps.
_LAP_MEDIANS_SQL = """
med AS (SELECT race_id, driver_id,
               list_sort(list(milliseconds))[CAST(ceil(count(*) / 2) AS INT)] AS median_ms
        FROM p_lap_times WHERE milliseconds IS NOT NULL GROUP BY ALL)
"""

LAP_TIME_OUTLIERS_SQL = f"""
WITH {PROCESSED_TABLES_SQL}, {_LAP_MEDIANS_SQL}
SELECT l.race_id, l.driver_id, lap, milliseconds, median_ms, milliseconds / median_ms AS ratio
FROM p_lap_times l JOIN med ON l.race_id = med.race_id AND l.driver_id = med.driver_id
WHERE milliseconds > 1.5 * median_ms
"""

LAP_CONSISTENCY_SQL = f"""
WITH {PROCESSED_TABLES_SQL}, {_LAP_MEDIANS_SQL},
c AS (SELECT l.race_id, l.driver_id,
             CASE WHEN lap > 1 AND milliseconds <= 1.5 * median_ms THEN milliseconds END AS ms,
             lap > 1 AND milliseconds <= 1.5 * median_ms AS clean
      FROM p_lap_times l LEFT JOIN med ON l.race_id = med.race_id AND l.driver_id = med.driver_id)
SELECT race_id, driver_id, count(*) FILTER (WHERE clean) AS clean_laps, avg(ms) AS mean_ms,
       stddev_samp(ms) AS stddev_ms, min(ms) AS best_ms
FROM c GROUP BY race_id, driver_id
"""

_QUALI_MS = "CASE WHEN regexp_full_match({c}, '([0-9]+):([0-5][0-9])\\.([0-9]{{3}})') THEN " \
            "CAST(split_part({c}, ':', 1) AS INT) * 60000 + " \
            "CAST(replace(split_part({c}, ':', 2), '.', '') AS INT) END"

QUALIFYING_BEST_TIMES_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
q AS (SELECT qualify_id, race_id, driver_id, position, {_QUALI_MS.format(c='q1')} AS q1_ms,
             {_QUALI_MS.format(c='q2')} AS q2_ms, {_QUALI_MS.format(c='q3')} AS q3_ms FROM p_qualifying),
b AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM q)
SELECT *, CASE WHEN q1_ms = best_ms THEN 'q1' WHEN q2_ms = best_ms THEN 'q2'
               WHEN q3_ms = best_ms THEN 'q3' END AS best_session
FROM b
"""

STINT_LENGTHS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
last AS (SELECT race_id, driver_id, max(lap) AS last_lap FROM p_lap_times GROUP BY ALL),
b AS (SELECT l.race_id, l.driver_id, l.last_lap,
             coalesce(list_sort(list(DISTINCT s.lap) FILTER (WHERE s.lap < l.last_lap)), []) AS bounds
      FROM last l LEFT JOIN p_pit_stops s ON l.race_id = s.race_id AND l.driver_id = s.driver_id
      GROUP BY ALL),
st AS (SELECT race_id, driver_id, unnest(range(1, len(bounds) + 2)) AS stint, bounds, last_lap FROM b),
rng AS (SELECT race_id, driver_id, stint,
               CASE WHEN stint = 1 THEN 1 ELSE bounds[stint - 1] + 1 END AS first_lap,
               CASE WHEN stint = len(bounds) + 1 THEN last_lap ELSE bounds[stint] END AS last_lap
        FROM st)
SELECT r.race_id, r.driver_id, CAST(r.stint AS INT) AS stint, CAST(r.first_lap AS INT) AS first_lap,
       CAST(r.last_lap AS INT) AS last_lap, count(l.lap) AS laps, avg(l.milliseconds) AS avg_lap_ms
FROM rng r LEFT JOIN p_lap_times l
  ON l.race_id = r.race_id AND l.driver_id = r.driver_id AND l.lap BETWEEN r.first_lap AND r.last_lap
GROUP BY ALL
"""

_DURATION_MS = ("CASE WHEN regexp_full_match(trim(duration), '[0-9]+\\.[0-9]{{3}}') "
                "THEN CAST(replace(trim(duration), '.', '') AS BIGINT) "
                "WHEN regexp_full_match(trim(duration), '([0-9]+):([0-5][0-9])\\.([0-9]{{3}})') "
                "THEN CAST(split_part(trim(duration), ':', 1) AS BIGINT) * 60000 "
                "+ CAST(replace(split_part(trim(duration), ':', 2), '.', '') AS BIGINT) END").format()

PIT_DURATION_CHECK_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, stop, file_date, {_DURATION_MS} AS duration_ms,
       {_DURATION_MS} = milliseconds AS matches
FROM (SELECT DISTINCT * FROM pit_stops)
"""


def qualifying_to_race_pace(qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Per race and driver with both: best qualifying lap, best race lap and their ratio."""
    quali = qualifying.groupBy("race_id", "driver_id").agg(
        F.min(F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))).alias("best_quali_ms"))
    race = laps.groupBy("race_id", "driver_id").agg(F.min("milliseconds").alias("best_race_lap_ms"))
    both = quali.join(race, ["race_id", "driver_id"]).filter(
        F.col("best_quali_ms").isNotNull() & F.col("best_race_lap_ms").isNotNull())
    return both.withColumn("pace_ratio", F.col("best_race_lap_ms") / F.col("best_quali_ms"))


QUALIFYING_TO_RACE_PACE_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
q AS (SELECT race_id, driver_id,
             min(least({_QUALI_MS.format(c='q1')}, {_QUALI_MS.format(c='q2')}, {_QUALI_MS.format(c='q3')}))
               AS best_quali_ms
      FROM p_qualifying GROUP BY ALL),
l AS (SELECT race_id, driver_id, min(milliseconds) AS best_race_lap_ms FROM p_lap_times GROUP BY ALL)
SELECT q.race_id, q.driver_id, best_quali_ms, best_race_lap_ms, best_race_lap_ms / best_quali_ms AS pace_ratio
FROM q JOIN l ON q.race_id = l.race_id AND q.driver_id = l.driver_id
WHERE best_quali_ms IS NOT NULL AND best_race_lap_ms IS NOT NULL
"""

# Loss per stop, with clean laps picked row by row and medians as discrete percentiles.
PIT_STOP_LOSS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
m AS (SELECT race_id, driver_id, quantile_disc(milliseconds, 0.5) AS m FROM p_lap_times GROUP BY ALL),
clean AS (SELECT l.race_id, l.driver_id, quantile_disc(l.milliseconds, 0.5) AS median_ms
          FROM p_lap_times l JOIN m USING (race_id, driver_id)
          WHERE l.lap > 1 AND l.milliseconds <= 1.5 * m AND NOT EXISTS (
            SELECT 1 FROM p_pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id
              AND l.lap IN (p.lap, p.lap + 1))
          GROUP BY ALL)
SELECT p.race_id, p.driver_id, p.stop, p.lap, p.milliseconds AS pit_ms, c.median_ms,
       a.milliseconds::BIGINT + b.milliseconds - 2 * c.median_ms AS loss_ms
FROM p_pit_stops p LEFT JOIN clean c USING (race_id, driver_id)
LEFT JOIN p_lap_times a ON a.race_id = p.race_id AND a.driver_id = p.driver_id AND a.lap = p.lap
LEFT JOIN p_lap_times b ON b.race_id = p.race_id AND b.driver_id = p.driver_id AND b.lap = p.lap + 1
"""
