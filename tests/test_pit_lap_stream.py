"""Pit stops matched with laps over many small batches, with a restart, late laps and stops left alone.

The weekly deliveries are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from paddock.streaming import timing
from tests.conftest import assert_same_rows

STOPS = pa.schema([("raceId", pa.int64()), ("driverId", pa.int64()), ("stop", pa.string()), ("lap", pa.int32()), ("time", pa.string()),
                   ("duration", pa.string()), ("milliseconds", pa.int32()), ("file_date", pa.string())])
LAPS = pa.schema([("raceId", pa.int64()), ("driverId", pa.int64()), ("lap", pa.int32()), ("position", pa.int32()),
                  ("time", pa.string()), ("milliseconds", pa.int32()), ("file_date", pa.string())])


def _deliver(folder: str, weeks: range) -> None:
    """A file per week and feed: each race's second stop has its lap a week late, the third two weeks, the fourth never."""
    for week in weeks:
        date = lambda w: str(dt.date(2024, 1, 1) + dt.timedelta(days=7 * w))
        stops = [(week, 5, str(k), 10 * k, "t", "d", 20_000 + k, date(week)) for k in range(1, 5)]
        laps = [(week - back, 5, 10 * (back + 1), None if back else 3, "t", 90_000, date(week)) for back in range(3) if week >= back]
        laps += [(week, 5, lap, 1, "t", 80_000, date(week)) for lap in range(100, 150)]
        for name, schema, rows in (("pit_stops", STOPS, [*stops, stops[0]]), ("lap_times", LAPS, [*laps, laps[0]])):
            os.makedirs(f"{folder}/{name}", exist_ok=True)
            path = f"{folder}/{name}/{week:03}.parquet"
            pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
            os.utime(path, (1_700_000_000 + week, 1_700_000_000 + week))


def test_batches_restarts_and_late_laps_do_not_matter(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")

    def run() -> int:
        stops, laps = (timing.feed_stream(spark, f"{folder}/{n}", n, max_files_per_trigger=1) for n in ("pit_stops", "lap_times"))
        return timing.run_append(timing.pit_laps(stops, laps), out, str(tmp_path / "state"))

    _deliver(folder, range(4))
    run()
    _deliver(folder, range(4, 9))
    held = run()
    stored = spark.read.parquet(out)
    assert held < 3 * 60 * 2  # rows of the last weeks, not of all nine
    alone = {(r.race_id, r.stop) for r in stored.filter("lap_date IS NULL").collect()}
    assert {(w, s) for w in range(6) for s in "34"} <= alone  # given up on in the stream itself
    con = duckdb.connect()
    for name in ("pit_stops", "lap_times"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}/*.parquet'")
    everything = timing.with_waiting_stops(stored, spark.read.parquet(f"{folder}/pit_stops"))
    assert_same_rows(everything, con.execute(timing.LIVE_PIT_LAPS_SQL).df())


def test_waiting_laps_of_a_driver_take_one_row(spark, tmp_path):
    """Laps shuffled over the file, one of them sent twice; all are made up."""
    order = [7 * k % 50 + 1 for k in range(50)] + [3]
    rows = [dict(zip(LAPS.names, (race, 5, lap, None, "t", 90_000 + lap, "2024-01-01"))) for lap in order for race in (1, 2)]
    folder = str(tmp_path / "laps")
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist(rows, LAPS), f"{folder}/1.parquet")
    lists = timing.driver_laps(spark.read.parquet(folder)).collect()
    assert sorted((r.lap_race, len(r.lap_nos)) for r in lists) == [(1, 51), (2, 51)]
    assert all(ms == 90_000 + lap for r in lists for lap, ms in zip(r.lap_nos, r.lap_mss))
    stop = dict(zip(STOPS.names, (1, 5, "1", 3, "t", "d", 20_000, "2024-01-01")))
    os.makedirs(f"{tmp_path}/stops")
    pq.write_table(pa.Table.from_pylist([stop], STOPS), f"{tmp_path}/stops/1.parquet")
    out = str(tmp_path / "out")
    held = timing.run_append(timing.pit_laps(timing.feed_stream(spark, f"{tmp_path}/stops", "pit_stops"),
                                             timing.feed_stream(spark, folder, "lap_times")), out, str(tmp_path / "state"))
    assert held < 10  # the stop, its match and a list of laps for each race
    assert [(r.lap, r.lap_ms, r.position) for r in spark.read.parquet(out).collect()] == [(3, 90_003, None)]
