"""Lap streams keep little beside the rows they store. All laps are made up."""

from __future__ import annotations

import os

from paddock.streaming import timing

LAP_FEED = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"


def _land(spark, folder: str, number: int, rows) -> None:
    """A delivery as one more file of the landing folder, later than those before it."""
    part = f"{folder}-{number}"
    spark.createDataFrame(rows, LAP_FEED).coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(f"{part}/{file}", f"{folder}/{number}.parquet")
    os.utime(f"{folder}/{number}.parquet", (1_700_000_000 + number,) * 2)


def test_timing_board_keeps_one_state_row_per_driver_and_race(spark, tmp_path):
    folder, out, state = (str(tmp_path / x) for x in ("laps", "out", "state"))
    first = [(race, 5, lap, 2, "t", 90_000, "2024-01-01") for race in (1, 2) for lap in range(1, 31)]
    _land(spark, folder, 1, first + first[:3])
    timing.run_updates(timing.latest_laps(timing.feed_stream(spark, folder, "lap_times")), out, state)
    _land(spark, folder, 2, [(1, 5, 30, None, "t", 80_000, "2024-01-08"), (1, 5, 29, 1, "t", 1, "2023-12-01")])
    timing.run_updates(timing.latest_laps(timing.feed_stream(spark, folder, "lap_times")), out, state)
    assert spark.read.format("statestore").load(state).count() == 2
    board = timing.timing_board(timing.latest_updates(spark, out, ["race_id", "driver_id", "lap"]))
    assert sorted(tuple(r) for r in board.collect()) == [(1, 5, 30, None, 30, 2_690_000), (2, 5, 30, 2, 30, 2_700_000)]


def test_stored_laps_are_the_only_state_of_the_lap_log(spark, tmp_path):
    folder, out, state = (str(tmp_path / x) for x in ("laps", "out", "state"))
    first = [(1, driver, 1, 2, "t", 90_000, "2024-01-01") for driver in (5, 6)]
    _land(spark, folder, 1, first + first)
    timing.store_new_laps(timing.feed_stream(spark, folder, "lap_times"), out, state)
    again = (1, 5, 1, 2, "t", 90_000, "2024-01-08")
    _land(spark, folder, 2, [first[0], again, again, (1, 7, 1, 3, "t", 95_000, "2024-01-01")])
    for _ in range(2):  # resumes with the new file, then finds nothing new
        timing.store_new_laps(timing.feed_stream(spark, folder, "lap_times"), out, state)
    stored = spark.read.parquet(out).select("driver_id", "file_date").collect()
    assert sorted(tuple(r) for r in stored) == [(5, "2024-01-01"), (5, "2024-01-08"), (6, "2024-01-01"), (7, "2024-01-01")]
    assert not os.path.exists(f"{state}/state")
