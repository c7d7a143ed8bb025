"""Loading deliveries one by one, in one catch-up batch, after a stop, or twice, ends in the same state.

The deliveries are made up for the test: three weeks of a tiny championship with the odd rows the
real feeds carry (repeats, corrections, late results, renamed dimensions, unknown references).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock import jobs
from paddock.layout import Lakehouse
from paddock.plans import marts
from paddock.plans.ingest import DeliveryLog, Loader, processed_columns, replay
from paddock.plans.processed import ProcessedState
from paddock.sources.feeds import FEEDS, LOAD_ORDER
from paddock.sources.readers import LandedTables

D1, D2, D3 = "2024-01-01", "2024-01-08", "2024-01-15"
NOW = dt.datetime(2024, 2, 1)


def _feed_rows():
    circuits = [(1, "mon", "Monza", "monza", "Italy", 45.6, 9.3, 162, "u1"),
                (2, "spa", "Spa", "Stavelot", "Belgium", 50.4, 5.9, 401, "u2")]
    constructors = [(10, "alpha", "Team A", "Italian", "u10"), (11, "beta", "Team B", "British", "u11")]
    drivers = [(100, "alpha", 1, "ALP", ("Al", "Alpha"), dt.date(1990, 1, 1), "Italian", "u100"),
               (101, "beta", 2, "\\N", ("Bo", "Beta"), dt.date(1991, 1, 1), "British", "u101"),
               (102, "gamma", None, "GAM", (None, "Gamma"), None, "German", "u102")]
    races = [(1, 2023, 1, 1, "Opening Race", dt.date(2023, 3, 5), "14:00:00", "r1"),
             (2, 2023, 2, 2, "Second Race", dt.date(2023, 3, 12), "\\N", "r2")]

    def res(rid, race, drv, team, grid, pos, order, pts, text=None):
        return (rid, race, drv, team, 1, grid, pos, text or (str(pos) if pos else "R"), order, pts, 50,
                "\\N", None, None, None, "\\N", None, "1")

    rows = {name: [] for name in FEEDS}
    # Cutover: two races with a repeated row and a second result id for one race and driver.
    rows["circuits"] += [(*c, D1) for c in circuits]
    rows["constructors"] += [(*c, D1) for c in constructors]
    rows["drivers"] += [(*d, D1) for d in drivers]
    rows["races"] += [(*r, D1) for r in races]
    rows["results"] += [(*res(1, 1, 100, 10, 1, 1, 1, 25.0), D1), (*res(2, 1, 101, 11, 2, 2, 2, 18.0), D1),
                        (*res(3, 1, 102, 10, 3, None, 3, 0.0), D1), (*res(3, 1, 102, 10, 3, None, 3, 0.0), D1),
                        (*res(4, 2, 100, 10, 2, 2, 2, 18.0), D1), (*res(5, 2, 101, 11, 1, 1, 1, 25.0), D1),
                        (*res(7, 2, 101, 11, 1, 1, 1, 25.0), D1)]
    # Week two: a new race and driver, a NULL team, a late result of race 2, a renamed circuit.
    rows["circuits"] += [(1, "mon", "Monza", "MONZA", "Italy", 45.6, 9.3, 162, "u1", D2),
                         (*circuits[1], D2)]
    rows["constructors"] += [(*c, D2) for c in constructors]
    rows["drivers"] += [(*d, D2) for d in drivers] + [
        (103, "delta", 4, "DEL", ("Di", "Delta"), dt.date(1995, 1, 1), "French", "u103", D2)]
    rows["races"] += [(3, 2024, 1, 1, "Season Start", dt.date(2024, 1, 7), "13:00:00", "r3", D2)]
    rows["results"] += [(*res(8, 3, 100, 10, 1, 1, 1, 25.0), D2), (*res(9, 3, 103, 11, 2, 10, 2, 1.0), D2),
                        (*res(10, 3, 101, None, 3, 3, 3, 15.0), D2), (*res(11, 2, 102, 10, 3, 3, 3, 15.0), D2)]
    # Week three: race 3 resent with corrections and one row fewer, a race at an unknown circuit
    # with an invalid start time, a renamed driver and a padded team name.
    rows["circuits"] += [(1, "mon", "Monza", "MONZA", "Italy", 45.6, 9.3, 162, "u1", D3),
                         (*circuits[1], D3), (3, "new", "New Ring", "Newtown", "Nowhere", 0.0, 0.0, 5, "u3", D3)]
    rows["constructors"] += [(10, "alpha", "Team A", "Italian", "u10", D3),
                             (11, "beta", "Team B ", "British", "u11", D3)]
    rows["drivers"] += [(100, "alpha", 1, "ALP", ("Alan", "Alpha"), dt.date(1990, 1, 1), "Italian", "u100", D3)] + \
        [(*d, D3) for d in drivers[1:]] + \
        [(103, "delta", 4, "DEL", ("Di", "Delta"), dt.date(1995, 1, 1), "French", "u103", D3)]
    rows["races"] += [(3, 2024, 1, 1, "Season Start", dt.date(2024, 1, 7), "15:00:00", "r3", D3),
                      (4, 2024, 2, 9, "Far Away", dt.date(2024, 1, 14), "25:61:00", "r4", D3)]
    rows["results"] += [(*res(8, 3, 100, 10, 1, 1, 1, 26.0), D3), (*res(9, 3, 103, 11, 2, 11, 2, 0.0), D3),
                        (*res(12, 4, 100, 10, 1, 1, 1, 25.0), D3)]
    rows["pit_stops"] += [(3, 100, "1", 5, "13:20:00", "21.500", 21500, D2),
                          (3, 100, "1", 5, "13:20:00", "21.500", 21500, D2),
                          (3, 100, "2", 12, "13:40:00", "1:02.000", 62000, D2),
                          (3, 100, "2", 12, "13:40:00", "22.000", 22000, D3)]
    for lap in range(1, 16):
        rows["lap_times"].append((3, 100, lap, 1, "1:30.000", 90000, D2))
        rows["lap_times"].append((3, 103, lap, 2, "1:31.000", 91000, D2))
    rows["lap_times"].append((3, 100, 1, 1, "1:30.000", 90000, D2))
    rows["lap_times"].append((3, 100, 7, 2, "1:50.000", 110000, D3))
    rows["qualifying"] += [(1, 3, 100, 10, 1, 1, "1:20.000", "1:19.500", "1:19.000", D2),
                           (2, 3, 103, 11, 4, 2, "1:21.000", "", "\\N", D2),
                           (2, 3, 103, 11, 4, 2, "1:21.000", "", "\\N", D2)]
    return rows


@pytest.fixture(scope="module")
def landed(spark):
    folder = tempfile.mkdtemp(prefix="paddock-test-landed-")
    for name, rows in _feed_rows().items():
        schema = StructType(FEEDS[name].schema.fields + StructType.fromDDL("file_date STRING").fields)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _lake(spark, label):
    token = os.path.basename(tempfile.mkdtemp(prefix=f"{label}-")).replace("-", "_")
    root = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), token)
    return Lakehouse(root, raw_db=f"raw_{token}", processed_db=f"processed_{token}",
                     presentation_db=f"presentation_{token}")


def _same(a, b, drop=("ingestion_date", "created_date", "updated_date")):
    cols = [c for c in a.columns if c not in drop]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _loaded(spark, landed, label, **kw):
    loader = Loader(spark, LandedTables(spark, landed), _lake(spark, label), now=NOW)
    replay(loader, DeliveryLog(spark, loader.lake.state_path("log")), **kw)
    return loader


def test_one_by_one_equals_catch_up_equals_rebuild(spark, landed):
    steps = _loaded(spark, landed, "steps", batch_size=1)
    batch = _loaded(spark, landed, "batch")
    state = ProcessedState(LandedTables(spark, landed), now=NOW)
    for name in LOAD_ORDER:
        cols = processed_columns(name)
        assert _same(steps.read(name), batch.read(name)), name
        assert _same(steps.read(name), state.table(name).select(*cols)), name


def test_expected_rows_after_corrections(spark, landed):
    loader = _loaded(spark, landed, "rows")
    results = {r.result_id: r for r in loader.read("results").collect()}
    assert sorted(results) == [1, 2, 3, 4, 5, 8, 9, 10, 11, 12]  # 7 lost to 5 within the cutover
    assert results[8].points == 26.0 and results[9].position == 11 and results[8].file_date == D3
    assert results[10].file_date == D2  # kept by the upsert although week three did not resend it
    races = {r.race_id: r for r in loader.read("races").collect()}
    assert races[3].race_timestamp == dt.datetime(2024, 1, 7, 15, 0) and races[4].race_timestamp is None
    assert loader.read("drivers").filter("driver_id = 102").first().name is None
    assert loader.read("pit_stops").count() == 2 and loader.read("lap_times").count() == 30


def test_stopped_replay_resumes(spark, landed):
    loader = Loader(spark, LandedTables(spark, landed), _lake(spark, "resume"), now=NOW)
    log = DeliveryLog(spark, loader.lake.state_path("log"))
    assert replay(loader, log, batch_size=1, max_batches=1) == [D1]
    loader.ingest("results", [D2])  # a partly loaded week two, then a stop
    assert replay(loader, log, batch_size=1) == [D2, D3]
    assert replay(loader, log, batch_size=1) == []
    whole = _loaded(spark, landed, "whole", batch_size=1)
    for name in LOAD_ORDER:
        assert _same(loader.read(name), whole.read(name)), name


def test_loading_twice_equals_once(spark, landed):
    loader = _loaded(spark, landed, "twice")

    def rows(name):
        cols = [c for c in processed_columns(name) if c != "ingestion_date"]
        return sorted(str(tuple(r)) for r in loader.read(name).select(*cols).collect())

    before = {name: rows(name) for name in LOAD_ORDER}
    loader.ingest_delivery([D3])
    for name in LOAD_ORDER:
        assert rows(name) == before[name], name


def test_replace_partitions_keeps_only_resent_rows(spark, landed):
    loader = Loader(spark, LandedTables(spark, landed), _lake(spark, "replace"), now=NOW)
    for d in (D1, D2, D3):
        loader.ingest("results", [d], mode="replace_partitions")
    by_race = {}
    for r in loader.read("results").collect():
        by_race.setdefault(r.race_id, set()).add(r.result_id)
    assert by_race[3] == {8, 9}  # result 10 of race 3 was not resent in week three
    assert by_race[2] == {11}  # race 2 was last sent in week two, with one late result
    assert by_race[1] == {1, 2, 3}


@pytest.fixture(scope="module")
def delivered(landed, spark):
    """The same made-up deliveries written as the feeds are sent: CSV, JSON lines and JSON arrays."""
    import json

    root = tempfile.mkdtemp(prefix="paddock-test-incoming-")
    src = LandedTables(spark, landed)
    for d in (D1, D2, D3):
        folder = os.path.join(root, d)
        os.makedirs(folder)
        for name, feed in FEEDS.items():
            rows = src.delivery(name, d).drop("file_date")
            if rows.count() == 0:
                continue
            target = os.path.join(folder, feed.raw_name)
            if feed.raw_format == "csv":
                rows.coalesce(1).write.option("header", feed.raw_options.get("header", "false")).csv(target)
            elif feed.raw_options.get("multiLine") == "true":
                records = [r.asDict(recursive=True) for r in rows.collect()]
                if name == "qualifying":
                    os.makedirs(target)
                    for i in range(0, len(records), 2):
                        with open(os.path.join(target, f"qualifying_split_{i}.json"), "w") as f:
                            json.dump(records[i:i + 2], f, default=str)
                else:
                    with open(target, "w") as f:
                        json.dump(records, f, default=str)
            else:
                rows.coalesce(1).write.json(target)
    return root


def test_delivery_folders_load_like_landed_tables(spark, landed, delivered):
    from paddock.sources.readers import DeliveryFolders

    source = DeliveryFolders(spark, delivered)
    assert source.file_dates() == [D1, D2, D3]
    folders = Loader(spark, source, _lake(spark, "folders"), now=NOW)
    replay(folders, DeliveryLog(spark, folders.lake.state_path("log")), batch_size=1)
    tables = _loaded(spark, landed, "tables", batch_size=1)
    for name in LOAD_ORDER:
        assert _same(folders.read(name), tables.read(name)), name


def test_raw_tables_over_delivery_folders(spark, landed, delivered):
    from paddock.sources.raw_catalog import register_deliveries

    sizes = {r.table: (r.rows, r.columns) for r in register_deliveries(spark, _lake(spark, "raw"), delivered).collect()}
    src = LandedTables(spark, landed)
    for name in LOAD_ORDER:
        assert sizes[name] == (src.feed(name).count(), len(FEEDS[name].feed_columns)), name


def test_marts_over_stored_tables_equal_marts_over_feeds(spark, landed):
    from paddock.plans.processed import StoredState

    loader = _loaded(spark, landed, "stored")
    stored = StoredState(spark, loader.lake)
    derived = ProcessedState(LandedTables(spark, landed), now=NOW)
    for st_a, st_b in ((stored, derived),):
        a = marts.race_results(st_a.results(), st_a.races(), st_a.circuits(), st_a.drivers(), st_a.constructors())
        b = marts.race_results(st_b.results(), st_b.races(), st_b.circuits(), st_b.drivers(), st_b.constructors())
        assert _same(a, b)
        assert _same(marts.driver_standings(a), marts.driver_standings(b))


def test_missing_dimension_stops_the_load(spark, delivered, tmp_path):
    """A delivery without its constructors file fails and leaves the loaded table as it was."""
    import shutil

    from pyspark.errors import AnalysisException

    from paddock.sources.readers import DeliveryFolders

    root = str(tmp_path / "incoming")
    shutil.copytree(delivered, root)
    source = DeliveryFolders(spark, root)
    first, last = source.file_dates()[0], source.file_dates()[-1]
    loader = Loader(spark, source, _lake(spark, "missing-dimension"))
    loader.ingest_delivery([first], feeds=("constructors",))
    teams = loader.read("constructors").count()
    shutil.rmtree(tmp_path / "incoming" / last / "constructors.json")
    with pytest.raises(AnalysisException):
        loader.ingest_delivery([last], feeds=("constructors",))
    assert teams and loader.read("constructors").count() == teams


def test_unnamed_drivers_stay_apart_and_repeats_add_nothing(spark):
    """Rows without a driver name match nothing, but the same load twice leaves the same rows."""
    from paddock.operators.merge import upsert_all

    columns = "driver_name string, race_id long, file_date string, points int"
    batch = spark.createDataFrame([(None, 1, "d2", 5), (None, 1, "d2", 3), ("A B", 1, "d2", 9)], columns)
    target = spark.createDataFrame([(None, 1, "d1", 5), ("A B", 1, "d1", 8)], columns)
    keys, resent = ["driver_name", "race_id"], ["race_id", "file_date"]
    once = upsert_all(target, batch, keys, resent)
    twice = upsert_all(once, batch, keys, resent)
    want = [("", 1, "d1", 5), ("", 1, "d2", 3), ("", 1, "d2", 5), ("A B", 1, "d2", 9)]
    for state in (once, twice):
        assert sorted((r.driver_name or "", r.race_id, r.file_date, r.points) for r in state.collect()) == want


def test_counts_per_race_and_per_mart(spark, landed):
    """Expected rows counted by hand from the deliveries above."""
    counts = [tuple(r) for r in jobs.audit_partition_counts(spark, landed).collect()]
    assert counts == [(4, 1), (3, 3), (2, 3), (1, 3)]
    rows = {r.mart: r.rows for r in jobs.refresh_presentation(spark, landed).collect()}
    # The unknown circuit of race 4 and the missing team of result 10 keep two of ten results out. The driver
    # renamed in week three has a row under each name in race 3, as the mart is keyed by name.
    assert rows["race_results"] == 9
    names = jobs.race_results_incremental(spark, landed).filter("race_name = 'Season Start'").select("driver_name")
    assert {r.driver_name for r in names.collect()} == {"Al Alpha", "Alan Alpha", "Di Delta"}


def test_loads_leave_one_file_per_folder_and_no_staged_copies(spark, landed):
    lake = _lake(spark, "files")
    source = LandedTables(spark, landed)
    loader = Loader(spark, source, lake, now=NOW)
    for date in source.file_dates():
        loader.ingest_delivery([date])
    for name in ("qualifying", "results", "lap_times", "races"):
        files = loader.read(name).select(F.input_file_name().alias("f")).distinct()
        folders = files.select(F.regexp_replace("f", "/[^/]*$", "")).distinct()
        assert files.count() == folders.count() > 0
    staged = os.path.join(lake.root, "_staging")
    assert not os.path.exists(staged) or not os.listdir(staged)
