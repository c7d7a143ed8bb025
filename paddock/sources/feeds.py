"""Declarative description of the eight feeds.

Each :class:`Feed` says how the feed is delivered (format, file or folder name,
reader options), its declared schema with the feed's own column names, how its
columns map to the processed table, which columns identify a row there, and
how the processed table is partitioned. One loader works from these records
instead of one script per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# The load label written to ``data_source`` when the caller gives none: the
# public results API the feeds are exported from.
DEFAULT_DATA_SOURCE = "Ergast API"


@dataclass(frozen=True)
class Feed:
    name: str
    schema_ddl: str
    raw_format: str  # csv, json
    raw_name: str  # file or folder name inside a delivery folder
    raw_options: dict = field(default_factory=dict)
    # processed column -> feed column (None for derived columns)
    columns: tuple = ()
    keys: tuple = ()  # processed key used by upserts; empty for full snapshots
    partition: str | None = None  # processed partition column
    kind: str = "fact"  # dimension, race, fact

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.schema_ddl)

    @property
    def feed_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        name="circuits",
        schema_ddl=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                    "lat DOUBLE, lng DOUBLE, alt INT, url STRING"),
        raw_format="csv", raw_name="circuits.csv", raw_options={"header": "true"},
        columns=(("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
                 ("location", "location"), ("country", "country"), ("latitude", "lat"),
                 ("longitude", "lng"), ("altitude", "alt")),
        kind="dimension",
    ),
    "races": Feed(
        name="races",
        schema_ddl=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
                    "time STRING, url STRING"),
        raw_format="csv", raw_name="races.csv", raw_options={"header": "true"},
        columns=(("race_id", "raceId"), ("race_year", "year"), ("round", "round"),
                 ("circuit_id", "circuitId"), ("name", "name"), ("race_timestamp", None)),
        keys=("race_id",), partition="race_year", kind="race",
    ),
    "constructors": Feed(
        name="constructors",
        schema_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
        raw_format="json", raw_name="constructors.json",
        columns=(("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
                 ("name", "name"), ("nationality", "nationality")),
        kind="dimension",
    ),
    "drivers": Feed(
        name="drivers",
        schema_ddl=("driverId BIGINT, driverRef STRING, number INT, code STRING, "
                    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"),
        raw_format="json", raw_name="drivers.json",
        columns=(("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
                 ("code", "code"), ("name", None), ("dob", "dob"), ("nationality", "nationality")),
        kind="dimension",
    ),
    "results": Feed(
        name="results",
        schema_ddl=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
                    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
                    "fastestLapSpeed FLOAT, statusId STRING"),
        raw_format="json", raw_name="results.json",
        columns=(("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                 ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
                 ("position", "position"), ("position_text", "positionText"),
                 ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
                 ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
                 ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
                 ("fastest_lap_speed", "fastestLapSpeed")),
        keys=("result_id", "race_id"), partition="race_id",
    ),
    "pit_stops": Feed(
        name="pit_stops",
        schema_ddl=("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
                    "milliseconds INT"),
        raw_format="json", raw_name="pit_stops.json", raw_options={"multiLine": "true"},
        columns=(("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
                 ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
        keys=("race_id", "driver_id", "stop"), partition="race_id",
    ),
    "lap_times": Feed(
        name="lap_times",
        schema_ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
        raw_format="csv", raw_name="lap_times", raw_options={"header": "false"},
        columns=(("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
                 ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
        keys=("race_id", "driver_id", "lap"), partition="race_id",
    ),
    "qualifying": Feed(
        name="qualifying",
        schema_ddl=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                    "position INT, q1 STRING, q2 STRING, q3 STRING"),
        raw_format="json", raw_name="qualifying", raw_options={"multiLine": "true"},
        columns=(("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
                 ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
                 ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
        keys=("qualify_id", "race_id"), partition="race_id",
    ),
}

# Load order of one delivery: dimensions and races before the facts that use them.
LOAD_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
