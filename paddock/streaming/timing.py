"""Structured Streaming jobs over the lap timing, pit stop and results feeds.

Feeds are read as file streams from a landing folder: every new Parquet file
is picked up once, and a checkpoint folder records what has been read and the
operators' state, so a stopped query restarts where it left off.

* :func:`store_new_laps` drops repeated lap rows before they are stored (state: the
  rows stored so far).
* :func:`slow_pit_stops` appends distinct pit stops slower than a threshold.
* :func:`latest_laps` keeps each lap's newest version; :func:`timing_board` sums them up
  to the latest lap, place and running time of every driver in a race.
* :func:`delivered_results` keeps each driver's result per race and delivery;
  :func:`standings_from_results` applies corrections by result id and sums the season.

State is one row per driver and race or per result, in a RocksDB state store. Aggregating
jobs emit updated rows per trigger through ``foreachBatch``; each batch
is written under its own ``batch_id`` folder with overwrite, so a batch redone
after a failure replaces its own output instead of adding to it. Readers take
the newest row per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.ranking import rank_within
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL
from paddock.sources.feeds import FEEDS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a feed's rows (feed columns plus ``file_date``) from Parquet files landing in ``folder``."""
    schema = StructType(FEEDS[name].schema.fields + StructType.fromDDL("file_date STRING").fields)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep operator state on disk instead of the heap, unless the session names another store."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def run_append(df: DataFrame, out_path: str, checkpoint: str) -> int:
    """Run an append-mode stream into a Parquet folder until the available input is consumed.

    Returns how many rows its state still holds.
    """
    _use_rocksdb(df.sparkSession)
    q = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_path))
    q.awaitTermination()
    return sum(s["numRowsTotal"] for s in (q.lastProgress or {}).get("stateOperators", []))


def run_updates(df: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run an update-mode stream, writing each batch's updated rows under its own batch folder."""
    _use_rocksdb(df.sparkSession)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    q = (df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def latest_updates(spark: SparkSession, out_path: str, keys) -> DataFrame:
    """Newest emitted row per key from an update log written by :func:`run_updates`."""
    log = spark.read.parquet(out_path)
    rest = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row")).select(*keys, "_row.*")


# ---------------------------------------------------------------- laps


LAP_COLUMNS = ["race_id", "driver_id", "lap", "position", "time", "milliseconds", "file_date"]
LAP_SCHEMA = "race_id long, driver_id long, lap int, position int, time string, milliseconds int, file_date string"


def store_new_laps(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Store each distinct lap row once; rows of the same lap in different deliveries are both kept.

    Rows equal in race, driver, lap and delivery are copies. The stored rows tell what came before, so no other
    state is kept. A batch is compared with what earlier ones stored of its deliveries, and a batch redone after a
    failure replaces its own rows.
    """
    spark, key = stream.sparkSession, ["race_id", "driver_id", "lap", "file_date"]
    renamed = stream.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                            "position", "time", "milliseconds", "file_date")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(key)
        if batch_id:
            sent = [r.file_date for r in batch.select("file_date").distinct().collect()]  # a batch has few deliveries
            stored = spark.read.schema(f"{LAP_SCHEMA}, batch_id long").parquet(out_path).filter(
                (F.col("batch_id") < batch_id) & (F.col("file_date").isin(sent) | F.col("file_date").isNull()))
            old = stored.select(*[F.col(c).alias(f"old_{c}") for c in key])
            same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key]
            new = new.join(old, same, "left_anti")
        new.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    q = renamed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_laps(stream: DataFrame) -> DataFrame:
    """Per race, driver and lap: place and time from the latest delivery; repeated rows count once.

    The state has one row per race and driver with all its laps, a bounded list.
    """
    driven = stream.filter(F.col("lap").isNotNull()).groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.array_sort(F.collect_set(F.struct("lap", "file_date", "position", "milliseconds"))).alias("_laps"))
    last = F.filter("_laps", lambda row, at: ~F.get("_laps", at + 1)["lap"].eqNullSafe(row["lap"]))
    return driven.select("race_id", "driver_id", F.explode(last).alias("_row")).select(
        "race_id", "driver_id", "_row.lap", "_row.position", "_row.milliseconds")


def timing_board(laps: DataFrame) -> DataFrame:
    """Per race and driver: latest completed lap, place on it, laps driven and running time."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("position"),
        F.count(F.lit(1)).alias("laps"), F.sum(F.col("milliseconds").cast("long")).alias("elapsed_ms"))


# ---------------------------------------------------------------- pit stops


def slow_pit_stops(stream: DataFrame, threshold_ms: int = 60000) -> DataFrame:
    """Distinct pit stops slower than ``threshold_ms``, as they arrive."""
    slow = stream.filter(F.col("milliseconds") > threshold_ms).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap", "milliseconds",
        "file_date")
    return slow.dropDuplicates(["race_id", "driver_id", "stop", "file_date"])


# ---------------------------------------------------------------- results


def delivered_results(stream: DataFrame) -> DataFrame:
    """Per race, driver and delivery: the result with the lowest id."""
    return stream.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "file_date").agg(
        F.min(F.struct("resultId", F.col("points").cast("double").alias("points"), "position")).alias("_row")).select(
        "race_id", "driver_id", "file_date", F.col("_row.resultId").alias("result_id"), "_row.points", "_row.position")


def standings_from_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Season standings by driver id: points, wins and rank by points then wins.

    The latest delivery of each result counts. Results of unknown races drop out.
    """
    current = results.groupBy("race_id", "result_id").agg(
        F.max(F.struct("file_date", "driver_id", "points", "position")).alias("_row")).select("race_id", "_row.*")
    totals = current.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year", "driver_id").agg(
        F.sum("points").alias("total_points"), F.count_if(F.col("position") == 1).alias("wins"))
    ranked = rank_within(totals, ["race_year"], [F.desc_nulls_last("total_points"), F.desc_nulls_last("wins")])
    return ranked.select("race_year", "driver_id", "total_points", "wins", F.col("rank").cast("int"))


# Every distinct lap row, renamed.
LAP_DEDUPE_SQL = """
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM lap_times
"""

# Distinct pit stops slower than a minute.
SLOW_PIT_STOP_ALERTS_SQL = """
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds, file_date
FROM pit_stops WHERE milliseconds > 60000
"""

# Timing board after the whole lap table: per race and driver over the latest row of each lap.
LIVE_RACE_POSITIONS_SQL = f"""
WITH {PROCESSED_TABLES_SQL}
SELECT race_id, driver_id, max(lap) AS last_lap, arg_max_null(position, lap) AS position, count(*) AS laps,
       sum(milliseconds::BIGINT) AS elapsed_ms
FROM p_lap_times GROUP BY race_id, driver_id
"""

# Season standings by driver id over the processed results.
STREAMING_DRIVER_STANDINGS_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
t AS (SELECT race_year, driver_id, sum(points::DOUBLE) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM p_results r JOIN p_races ra ON r.race_id = ra.race_id GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM t
"""


# ---------------------------------------------------------------- pit stops with their laps


def pit_laps(stops: DataFrame, laps: DataFrame, max_days: int = 7) -> DataFrame:
    """Each pit stop with the laps it may belong to, as both streams arrive in order of delivery.

    A lap belongs if race, driver and lap agree and the deliveries lie at most ``max_days`` apart, whichever
    comes first. Repeated rows count once. Deliveries older than the newest but one day are late and ignored, so
    waiting rows are forgotten after ``max_days``; a stop that is still alone then comes out with NULLs.
    """
    day = lambda column: F.to_timestamp(column, "yyyy-MM-dd")
    s = stops.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
                     F.col("file_date").alias("stop_date"), F.col("milliseconds").alias("pit_ms"), day("file_date").alias("stop_at"))
    s = s.withWatermark("stop_at", "1 day").dropDuplicates(["race_id", "driver_id", "stop", "stop_at"])
    t = driver_laps(laps).withColumn("lap_at", day("lap_date")).withWatermark("lap_at", "1 day")
    near = F.expr(f"race_id = lap_race AND driver_id = lap_driver AND array_contains(lap_nos, lap) AND "
                  f"lap_at BETWEEN stop_at - INTERVAL {int(max_days)} DAYS AND stop_at + INTERVAL {int(max_days)} DAYS")
    at = F.array_position("lap_nos", F.col("lap")).cast("int")
    matched = s.join(t, near, "left_outer").select(
        "race_id", "driver_id", "stop", "lap", "stop_date", "stop_at", "lap_date", "pit_ms",
        F.element_at("lap_mss", at).alias("lap_ms"), F.element_at("positions", at).alias("position"))
    # A lap row that was sent again may have come in another list.
    return matched.dropDuplicates(["race_id", "driver_id", "stop", "stop_at", "lap_date"]).select(*PIT_LAP_COLUMNS)


def driver_laps(laps: DataFrame) -> DataFrame:
    """A driver's laps of one race and delivery as lists, so that a waiting lap takes a few bytes and not a row.

    Lists are joined before the shuffle, as far as laps lie near each other, and again after it. Laps that still come
    apart, as in another batch, give several lists.
    """
    one = laps.select(F.col("raceId").alias("lap_race"), F.col("driverId").alias("lap_driver"), F.col("file_date").alias("lap_date"),
                      F.array("lap").alias("lap_nos"), F.array("milliseconds").alias("lap_mss"), F.array("position").alias("positions"))
    schema = ("lap_race long, lap_driver long, lap_date string, lap_nos array<int>, lap_mss array<int>, "
              "positions array<int>")
    return one.mapInArrow(_join_lists, schema).repartition("lap_race", "lap_driver").mapInArrow(_join_lists, schema)


LAPS_AT_ONCE = 500_000  # laps held in memory while their lists are joined


def _join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lists of rows that agree in all other columns, among so many laps at a time."""
    held, laps = [], 0
    for batch in batches:
        held.append(batch)
        laps += len(batch.column("lap_nos").flatten())
        if laps >= LAPS_AT_ONCE:
            yield from _joined(held)
            held, laps = [], 0
    if laps:
        yield from _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    keys = [c for c in rows.column_names if not pa.types.is_list(rows.schema.field(c).type)]
    codes = np.array([rows[c].combine_chunks().dictionary_encode("encode").indices.to_numpy() for c in keys])
    order = np.lexsort(codes)
    codes, rows = codes[:, order], rows.take(pa.array(order)).combine_chunks()
    starts = np.flatnonzero(np.r_[True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)])
    out = []
    for name in rows.column_names:
        column = pa.concat_arrays(rows[name].chunks)
        if name in keys:
            out.append(column.take(pa.array(starts)))
        else:
            ends = np.r_[0, np.cumsum(column.value_lengths().to_numpy())]
            out.append(pa.ListArray.from_arrays(pa.array(ends[np.r_[starts, len(column)]], pa.int32()), column.flatten()))
    return pa.Table.from_arrays(out, rows.column_names).to_batches(10_000)


PIT_LAP_COLUMNS = ["race_id", "driver_id", "stop", "lap", "stop_date", "lap_date", "pit_ms", "lap_ms", "position"]


def with_waiting_stops(matched: DataFrame, stops: DataFrame) -> DataFrame:
    """What :func:`pit_laps` gave, with the stops of ``stops`` that still wait for a lap now that the feeds have ended."""
    key = ["race_id", "driver_id", "stop", "stop_date"]
    waiting = stops.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
                           F.col("file_date").alias("stop_date"), F.col("milliseconds").alias("pit_ms")).dropDuplicates(key)
    return matched.unionByName(waiting.join(matched.select(*key), key, "left_anti"), allowMissingColumns=True)


# Stops and laps matched over the whole tables at once.
LIVE_PIT_LAPS_SQL = """
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, s.file_date AS stop_date, l.file_date AS lap_date,
       s.milliseconds AS pit_ms, l.milliseconds AS lap_ms, l.position
FROM (SELECT DISTINCT * FROM pit_stops) s LEFT JOIN (SELECT DISTINCT * FROM lap_times) l
  ON l.raceId = s.raceId AND l.driverId = s.driverId AND l.lap = s.lap
     AND abs(date_diff('day', CAST(s.file_date AS DATE), CAST(l.file_date AS DATE))) <= 7
"""
