"""Operators on small rows built here, odd rows included (NULL keys, NULL predicates, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.__main__ import job_options
from paddock.functions.columns import duration_ms, lap_time_ms, race_timestamp
from paddock.operators import history as hist
from paddock.operators.dedupe import current_snapshot, latest_per_key, lowest_per_key
from paddock.operators.merge import delete_where, restore_missing, update_where, upsert_all, upsert_columns
from paddock.operators.partitions import restrict
from paddock.operators.ranking import global_rank_desc
from paddock.sources import readers
from paddock.sources.feeds import FEEDS

DRIVER_TARGET = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date TIMESTAMP, " \
                "updated_date TIMESTAMP"


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_upsert_all_replaces_inserts_keeps_and_never_matches_null(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k BIGINT, v STRING")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "k BIGINT, v STRING")
    out = upsert_all(target, source, ["k"])
    assert sorted(out.collect(), key=str) == sorted(
        [(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=str)


def test_upsert_all_empty_source_keeps_target(spark):
    target = spark.createDataFrame([(1, "a")], "k BIGINT, v STRING")
    out = upsert_all(target, spark.createDataFrame([], "k BIGINT, v STRING"), ["k"])
    assert out.collect() == [(1, "a")]


BORN = dt.date(1988, 4, 2)


def _roster(spark, date, **names):
    """A drivers delivery made up for the test: surname by driver id, given as ``d<id>``."""
    rows = [(int(i[1:]), BORN, ("Kim", surname), date) for i, surname in names.items()]
    return spark.createDataFrame(rows, "driverId BIGINT, dob DATE, name STRUCT<forename: STRING, surname: STRING>, "
                                       "file_date STRING")


def _rosters(spark):
    # 31 marries and later takes the old name back, 47 is sent once, 52 joins late and is corrected at once.
    return [_roster(spark, "2031-05-01", d31="Olsen", d47="Park"),
            _roster(spark, "2031-05-08", d31="Olsen-Ruiz"),
            _roster(spark, "2031-05-15", d31="Olsen", d52="Tam"),
            _roster(spark, "2031-05-22", d52="Tamm")]


def test_upsert_columns_sets_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", 10)], "k BIGINT, v STRING, n INT")
    source = spark.createDataFrame([(1, None, 20), (2, "b", 30)], "k BIGINT, v STRING, n INT")
    out = upsert_columns(target, source, ["k"], {"v": F.col("s.v")},
                         {"k": F.col("s.k"), "v": F.col("s.v"), "n": F.col("s.n")})
    assert sorted(out.collect()) == [(1, None, 10), (2, "b", 30)]


def test_update_and_delete_with_null_predicate(spark):
    df = spark.createDataFrame([(1, 5), (2, 12), (3, None)], "id INT, position INT")
    kept = delete_where(df, F.col("position") > 10)
    assert _rows(kept, "id") == [(1,), (3,)]
    updated = update_where(df, F.col("position") <= 10, {"position": F.lit(0)})
    assert sorted(updated.collect()) == [(1, 0), (2, 12), (3, None)]


def test_latest_and_lowest_per_key(spark):
    df = spark.createDataFrame([(1, "d1", "x"), (1, "d2", "y"), (1, "d2", "y"), (2, "d1", "z")],
                               "k INT, file_date STRING, v STRING")
    assert sorted(latest_per_key(df, ["k"]).collect()) == [(1, "d2", "y"), (2, "d1", "z")]
    res = spark.createDataFrame([("d1", 5, 9), ("d1", 3, 9), ("d1", 7, 8)], "file_date STRING, resultId INT, drv INT")
    assert sorted(lowest_per_key(res, ["file_date", "drv"], "resultId").collect()) == [("d1", 3, 9), ("d1", 7, 8)]
    snaps = spark.createDataFrame([(1, "d1"), (2, "d2"), (3, "d2")], "k INT, file_date STRING")
    assert _rows(current_snapshot(snaps), "k") == [(2,), (3,)]


def test_global_rank_matches_brute_force(spark):
    random.seed(3)
    values = [random.choice([None, 1.0, 2.5, 2.5, 3.0, 7.25]) if i % 7 else float(i % 13) for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v DOUBLE")
    got = {r.id: r.rank for r in global_rank_desc(df, "v", buckets=8).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        want = len(non_null) + 1 if v is None else 1 + sum(1 for x in non_null if x > v)
        assert got[i] == want


def test_column_parsers(spark):
    df = spark.createDataFrame(
        [("1:23.456", " 23.456 ", dt.date(2020, 5, 1), "14:10:00"),
         ("\\N", "1:02.003", dt.date(2020, 5, 1), "\\N"),
         ("", "bad", dt.date(2020, 5, 1), "25:00:00"),
         ("12.345", "20.5", dt.date(2020, 5, 1), "9:00")],
        "q STRING, d STRING, date DATE, time STRING")
    out = df.select(lap_time_ms("q").alias("q"), duration_ms("d").alias("d"),
                    race_timestamp("date", "time").alias("ts")).collect()
    assert [r.q for r in out] == [83456, None, None, None]
    assert [r.d for r in out] == [23456, 62003, None, None]
    assert out[0].ts == dt.datetime(2020, 5, 1, 14, 10) and out[1].ts is None and out[2].ts is None
    assert out[3].ts is None


def _snapshots(spark):
    # Made-up team snapshots over four deliveries: an update, a case-only change, a drop and a return.
    rows = [(1, "a", "d0"), (2, "b", "d0"),
            (1, "a", "d1"), (2, "B", "d1"), (3, "c", "d1"),
            (2, "B", "d2"), (3, None, "d2"),
            (1, "a", "d3"), (2, "B", "d3"), (3, None, "d3")]
    return spark.createDataFrame(rows, "id INT, name STRING, file_date STRING") \
        .withColumn("file_date", F.concat(F.lit("2024-01-0"), F.substring("file_date", 2, 1).cast("int") + 1))


def test_history_laws(spark):
    snaps = _snapshots(spark)
    history, versions = hist.record_history(spark, snaps, ["id"], ["name"])
    ops = _rows(history, "id", "version", "op")
    assert ops == [(1, 0, "insert"), (1, 2, "delete"), (1, 3, "insert"), (2, 0, "insert"), (2, 1, "update"),
                   (3, 1, "insert"), (3, 2, "update")]
    dates = [r.file_date for r in versions.orderBy("version").collect()]
    for v, d in enumerate(dates):
        want = _rows(snaps.filter(F.col("file_date") == d), "id", "name")
        assert _rows(hist.as_of_version(history, ["id"], ["name"], v, 3), "id", "name") == want
    with pytest.raises(ValueError):
        hist.as_of_version(history, ["id"], ["name"], 4, 3)
    cutoff = dt.datetime(2024, 1, 3)
    purged = hist.purge_history(history, ["id"], cutoff)
    for d in ("2024-01-03 00:00:00", "2024-01-04 12:00:00"):
        assert _rows(hist.as_of_time(purged, versions, ["id"], ["name"], d, purged_before=str(cutoff)), "id") == \
            _rows(hist.as_of_time(history, versions, ["id"], ["name"], d), "id")
    with pytest.raises(ValueError):
        hist.as_of_time(purged, versions, ["id"], ["name"], "2024-01-02 00:00:00", purged_before=str(cutoff))
    assert hist.as_of_time(history, versions, ["id"], ["name"], "2023-12-31 00:00:00").count() == 0
    summary = _rows(hist.change_summary(history, versions), "version", "inserted", "updated", "deleted")
    assert summary == [(0, 2, 0, 0), (1, 1, 1, 0), (2, 0, 1, 1), (3, 1, 0, 0)]


def test_appended_snapshots_give_the_same_history(spark):
    snaps = _snapshots(spark)
    whole, versions = hist.record_history(spark, snaps, ["id"], ["name"])
    history = None
    for v, date in enumerate(r.file_date for r in versions.orderBy("version").collect()):
        added = hist.snapshot_changes(history, snaps.filter(F.col("file_date") == date), ["id"], ["name"], v, date)
        history = added if history is None else history.unionByName(added)
    assert _rows(history, *whole.columns) == _rows(whole, *whole.columns)


def test_restrict_keeps_touched_partitions(spark):
    df = spark.createDataFrame([(k, f"v{k}") for k in (1, 2, 3, 4, None)], "k BIGINT, v STRING").select("v", "k")
    some = spark.createDataFrame([(2,), (4,), (2,), (9,), (None,)], "k BIGINT")
    assert _rows(restrict(df, "k", some), "v", "k") == [("v2", 2), ("v4", 4)]
    assert restrict(df, "k", some.limit(0)).columns == ["v", "k"] and restrict(df, "k", some.limit(0)).count() == 0


def test_job_options_are_checked_and_typed():
    assert job_options(jobs.standings_after_round, ["season=2019", "after=3"]) == {"season": 2019, "after": 3}
    assert job_options(jobs.results_as_of_delivery, ["delivery=2024-03-04"]) == {"delivery": "2024-03-04"}
    with pytest.raises(ValueError):
        job_options(jobs.race_summary, ["season=2019"])


def test_scd2_matches_brute_force_and_incremental(spark):
    snaps = _snapshots(spark)
    got = _rows(hist.scd2_from_snapshots(spark, snaps, ["id"], ["name"]),
                "id", "name", "valid_from", "valid_to", "is_current")
    assert got == [(1, "a", "2024-01-01", "2024-01-03", False), (1, "a", "2024-01-04", None, True),
                   (2, "B", "2024-01-02", None, True), (2, "b", "2024-01-01", "2024-01-02", False),
                   (3, "c", "2024-01-02", "2024-01-03", False), (3, None, "2024-01-03", None, True)]
    dates = sorted(r.file_date for r in snaps.select("file_date").distinct().collect())
    current = hist.scd2_from_snapshots(spark, snaps.filter(F.col("file_date") == dates[0]), ["id"], ["name"])
    for d in dates[1:]:
        current = hist.scd2_apply(current, snaps.filter(F.col("file_date") == d), ["id"], ["name"], d)
    assert _rows(current, "id", "name", "valid_from", "valid_to", "is_current") == got


def test_csv_and_json_round_trips_keep_missing_text(spark):
    """Feed files written in their delivery formats read back equal, with \\N kept in text columns."""
    folder = tempfile.mkdtemp(prefix="paddock-test-feeds-")
    circuits = spark.createDataFrame(
        [(1, "ref", "Name, with comma", "Zürich", "\\N", 1.5, -2.25, None, "http://x")],
        FEEDS["circuits"].schema)
    circuits.write.option("header", "true").csv(os.path.join(folder, "circuits.csv"))
    back = readers.scan_csv_header(spark, os.path.join(folder, "circuits.csv"), FEEDS["circuits"].schema)
    assert back.collect() == circuits.collect()
    laps = spark.createDataFrame([(1, 2, 3, None, "1:40.000", 100000), (1, 2, 4, 5, "\\N", None)],
                                 FEEDS["lap_times"].schema)
    laps.repartition(2).write.csv(os.path.join(folder, "lap_times"))
    back = readers.scan_csv_folder(spark, os.path.join(folder, "lap_times"), FEEDS["lap_times"].schema)
    assert sorted(back.collect()) == sorted(laps.collect())
    # A numeric field sent as the text \N becomes NULL; the row survives.
    path = os.path.join(folder, "results.json")
    with open(path, "w") as f:
        f.write('{"resultId": 1, "raceId": 2, "driverId": 3, "position": "\\\\N", "positionText": "R", '
                '"points": 0.5, "time": "\\\\N"}\n')
    row = readers.scan_json_lines(spark, path, FEEDS["results"].schema).first()
    assert row.position is None and row.positionText == "R" and row.time == "\\N" and row.points == 0.5
    path = os.path.join(folder, "pit_stops.json")
    with open(path, "w") as f:
        f.write('[{"raceId": 1, "driverId": 2, "stop": 1, "lap": 3, "duration": 20.500, "milliseconds": 20500},\n'
                ' {"raceId": 1, "driverId": 2, "stop": 2, "lap": 9, "duration": "1:02.003", "milliseconds": 62003}]')
    rows = readers.scan_json_multiline(spark, path, FEEDS["pit_stops"].schema).collect()
    assert [(r.stop, r.duration) for r in rows] == [("1", "20.500"), ("2", "1:02.003")]


def test_times_are_utc_whatever_the_session_zone(spark):
    from paddock.functions.columns import utc_instant, utc_midnight

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.date(2024, 3, 3), "14:05:00", "2024-03-04")], "d DATE, t STRING, f STRING")
        row = df.select(F.unix_micros(race_timestamp("d", "t")).alias("race"),
                        F.unix_micros(utc_midnight("f")).alias("midnight"),
                        F.unix_micros(utc_instant("2024-06-01 00:00:00")).alias("cutoff")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = dt.timezone.utc
    assert row.race == int(dt.datetime(2024, 3, 3, 14, 5, tzinfo=utc).timestamp() * 1e6)
    assert row.midnight == int(dt.datetime(2024, 3, 4, tzinfo=utc).timestamp() * 1e6)
    assert row.cutoff == int(dt.datetime(2024, 6, 1, tzinfo=utc).timestamp() * 1e6)
