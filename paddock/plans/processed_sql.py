"""The processed tables written as plain SQL over the landed feed tables.

Tests compare the Spark jobs with statements built on these common table
expressions, run by DuckDB over the same Parquet files registered as views
under the feed names.
"""

# Processed tables after every delivery: latest dimension snapshot, latest row per race and per fact key,
# results de-duplicated per delivery on race and driver (lowest result id) before taking the latest.
PROCESSED_TABLES_SQL = r"""
p_circuits AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, file_date
  FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
p_constructors AS (
  SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
  FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
p_drivers AS (
  SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
         struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name,
         dob, nationality, file_date
  FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
p_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END
           AS race_timestamp,
         file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races)
  WHERE rn = 1),
results_per_delivery AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn1
                 FROM results) WHERE rn1 = 1),
p_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
        FROM results_per_delivery) WHERE rn2 = 1),
p_pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
        FROM pit_stops) WHERE rn = 1),
p_lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
        FROM lap_times) WHERE rn = 1),
p_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, position, q1, q2, q3, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) AS rn
        FROM qualifying) WHERE rn = 1)
"""

# The label written to data_source by the loaders (see paddock.sources.feeds.DEFAULT_DATA_SOURCE).
_AUDIT = "'Ergast API' AS data_source, file_date, CAST(current_timestamp AS TIMESTAMP) AS ingestion_date"
_COLUMNS = {
    "circuits": "circuit_id, circuit_ref, name, location, country, latitude, longitude, altitude",
    "constructors": "constructor_id, constructor_ref, name, nationality",
    "drivers": "driver_id, driver_ref, number, code, name, dob, nationality",
    "results": ("result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, "
                "position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, "
                "fastest_lap_speed"),
    "pit_stops": "race_id, driver_id, stop, lap, time, duration, milliseconds",
    "lap_times": "race_id, driver_id, lap, position, time, milliseconds",
    "qualifying": "qualify_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3",
}

# Each processed table after every delivery, with the loaders' audit columns.
INGESTED_TABLE_SQL = {name: f"WITH {PROCESSED_TABLES_SQL} SELECT {cols}, {_AUDIT} FROM p_{name}"
                      for name, cols in _COLUMNS.items()}
INGESTED_TABLE_SQL["races"] = (f"WITH {PROCESSED_TABLES_SQL} SELECT race_id, race_year, round, circuit_id, name, "
                               "race_timestamp, CAST(current_timestamp AS TIMESTAMP) AS ingestion_date FROM p_races")

_RESULT_COLUMNS_FROM_FEED = (
    "resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, "
    "position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, "
    "fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed")

# Results loaded by race-partition replacement: per race, the de-duplicated rows of its latest delivery.
RESULTS_REPLACE_PARTITIONS_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT {_RESULT_COLUMNS_FROM_FEED}, {_AUDIT}
FROM results_per_delivery
QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId)
"""

# Processed results as they stood after the 2024-06-03 delivery.
RESULTS_AS_OF_DELIVERY_SQL = f"""
WITH {PROCESSED_TABLES_SQL.replace("FROM results) WHERE rn1 = 1", "FROM results WHERE file_date <= '2024-06-03') WHERE rn1 = 1")}
SELECT {_COLUMNS['results']}, {_AUDIT} FROM p_results
"""

# Every raw results row as sent, renamed, with its status code.
RESULTS_APPEND_LOG_SQL = f"""
SELECT {_RESULT_COLUMNS_FROM_FEED}, statusId AS status_id, {_AUDIT} FROM results
"""

# Processed results with top-ten points rescored as eleven minus the place.
RESCORE_IN_PLACE_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT {_COLUMNS['results'].replace('points,', "CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points,")}, {_AUDIT}
FROM p_results
"""

# Processed results without finishes outside the top ten (unknown places stay).
DELETE_RESULTS_WHERE_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT {_COLUMNS['results']}, {_AUDIT} FROM p_results WHERE NOT coalesce(position > 10, false)
"""
