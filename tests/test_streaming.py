"""Streaming jobs: final results equal their SQL statements, and a stopped stream resumes without double counting."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from paddock import jobs
from paddock.plans.processed import ProcessedState
from paddock.sources.readers import LandedTables
from paddock.streaming import timing

from .conftest import assert_same_rows, duck

CASES = [
    (jobs.streaming_lap_dedupe, timing.LAP_DEDUPE_SQL),
    (jobs.slow_pit_stop_alerts, timing.SLOW_PIT_STOP_ALERTS_SQL),
    (jobs.live_race_positions, timing.LIVE_RACE_POSITIONS_SQL),
    (jobs.streaming_driver_standings, timing.STREAMING_DRIVER_STANDINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001).execute(sql).df())


def _split_by_delivery(src_file: str, folder: str) -> list[str]:
    """Write one Parquet file per delivery, newest first, so the stream sees corrections before originals."""
    table = pq.read_table(src_file)
    dates = sorted(set(table.column("file_date").to_pylist()), reverse=True)
    paths = []
    for i, d in enumerate(dates):
        part = table.filter(table.column("file_date").to_numpy(zero_copy_only=False) == d)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def _land(staging: list[str], landing: str, names) -> None:
    for name in names:
        os.link(name, os.path.join(landing, os.path.basename(name)))


@pytest.mark.parametrize("feed", ["lap_times", "results"])
def test_restart_from_checkpoint(spark, sf0001, feed):
    staging = tempfile.mkdtemp(prefix="paddock-test-staging-")
    landing = tempfile.mkdtemp(prefix="paddock-test-landing-")
    work = tempfile.mkdtemp(prefix="paddock-test-stream-")
    parts = _split_by_delivery(os.path.join(sf0001, f"{feed}.parquet"), staging)
    half = len(parts) // 2
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    state = ProcessedState(LandedTables(spark, sf0001))

    def run():
        stream = timing.feed_stream(spark, landing, feed, max_files_per_trigger=2)
        if feed == "lap_times":
            timing.run_updates(timing.latest_laps(stream), out, ckpt)
        else:
            timing.run_updates(timing.delivered_results(stream), out, ckpt)

    _land(staging, landing, parts[:half])
    run()
    _land(staging, landing, parts[half:])
    run()  # resumes from the checkpoint: only the new files are read
    run()  # nothing new: nothing changes
    if feed == "lap_times":
        got = timing.timing_board(timing.latest_updates(spark, out, ["race_id", "driver_id", "lap"]))
        want = duck(sf0001).execute(timing.LIVE_RACE_POSITIONS_SQL).df()
    else:
        got = timing.standings_from_results(
            timing.latest_updates(spark, out, ["race_id", "driver_id", "file_date"]), state.races())
        want = duck(sf0001).execute(timing.STREAMING_DRIVER_STANDINGS_SQL).df()
    assert_same_rows(got, want)


def test_streams_read_folders_of_parts(spark, sf0001, tmp_path):
    """A feed stored as a folder of part files gives the same stream as a single file."""
    from paddock import jobs

    for feed in ("pit_stops", "lap_times", "results", "races"):
        spark.read.parquet(f"{sf0001}/{feed}.parquet").repartition(3).write.parquet(f"{tmp_path}/{feed}.parquet")
    for job in (jobs.slow_pit_stop_alerts, jobs.streaming_lap_dedupe, jobs.live_race_positions,
                jobs.streaming_driver_standings):
        single, parts = job(spark, sf0001), job(spark, str(tmp_path))
        assert single.count() == parts.count() > 0
        assert single.exceptAll(parts).count() == 0
