"""From feed rows to processed tables.

:func:`project` turns one feed's rows into processed-table columns (snake_case
names, derived columns, audit stamps). :class:`ProcessedState` computes the
processed tables as they stand after a range of deliveries has been loaded, in
one set-based pass: dimensions keep their latest snapshot, races and facts
keep the latest delivery's row per key, and results are first de-duplicated
within each delivery. Loading the deliveries one after another with upserts
reaches the same state (see :mod:`paddock.plans.ingest`); this form is what a
backfill or a full rebuild runs, and what the marts read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, race_timestamp
from paddock.operators.dedupe import current_snapshot, latest_per_key, lowest_per_key
from paddock.sources.feeds import DEFAULT_DATA_SOURCE, FEEDS


def load_stamp(now: dt.datetime | None = None) -> Column:
    """The load time as a literal (folded once per job) or the current timestamp."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def feed_key(name: str) -> list[str]:
    """The processed key of a feed, in the feed's own column names."""
    mapping = dict(FEEDS[name].columns)
    return [mapping[k] for k in FEEDS[name].keys]


# Feed columns a derived processed column is computed from.
DERIVED_FROM = {("races", "race_timestamp"): ("date", "time"), ("drivers", "name"): ("name",)}


def project(name: str, df: DataFrame, data_source: str = DEFAULT_DATA_SOURCE, now=None,
            columns=None) -> DataFrame:
    """Rename, derive and stamp one feed's rows as processed-table columns (all, or just ``columns``)."""
    feed = FEEDS[name]
    cols = []
    for out, src in feed.columns:
        if columns is not None and out not in columns:
            continue
        if name == "races" and out == "race_timestamp":
            cols.append(race_timestamp("date", "time").alias(out))
        elif name == "drivers" and out == "name":
            cols.append(full_name("name.forename", "name.surname").alias(out))
        else:
            cols.append(F.col(src).alias(out))
    audit = {"ingestion_date": load_stamp(now).alias("ingestion_date")}
    if name != "races":
        audit = {"data_source": F.lit(data_source).alias("data_source"), "file_date": F.col("file_date"), **audit}
    cols += [c for k, c in audit.items() if columns is None or k in columns]
    return df.select(*cols)


def needed_feed_columns(name: str, columns) -> list[str]:
    """Feed columns required to build the given processed columns, keys and delivery order included."""
    feed = FEEDS[name]
    need = set(feed_key(name)) | {"file_date"}
    if name == "results":
        need |= {"resultId", "raceId", "driverId"}
    for out, src in feed.columns:
        if out in columns:
            need |= set(DERIVED_FROM.get((name, out), (src,)))
    return [c for c in feed.feed_columns + ["file_date"] if c in need]


def dedupe_results_delivery(results_feed: DataFrame) -> DataFrame:
    """Per delivery, one row per race and driver: the lowest ``resultId`` (identical rows count once)."""
    return lowest_per_key(results_feed, ["file_date", "raceId", "driverId"], "resultId")


def resolve_feed(name: str, feed_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Feed rows of one or more deliveries reduced to what the processed table keeps, feed columns.

    Rows of races and facts stay clustered by race, so that a writer makes one file per race folder.
    ``tasks`` fixes how many tasks they are dealt to; otherwise Spark merges small ones.
    """
    if FEEDS[name].kind == "dimension":
        return current_snapshot(feed_rows)
    # Clustering on the race first lets all aggregations reuse one shuffle.
    clustered = by_race(feed_rows, tasks)
    return latest_per_key(dedupe_results_delivery(clustered) if name == "results" else clustered, feed_key(name))


# Rows that one task sorts and groups at most, however large the feed; a race's own rows always stay together.
ROWS_PER_TASK = 1_000_000


def by_race(feed_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Feed rows with each race's in one task.

    A feed too large for the session's number of shuffle partitions is dealt to more tasks, so that the memory of
    one doesn't grow with the feed. Counting the rows of Parquet files reads only their footers.
    """
    needed = feed_rows.count() // ROWS_PER_TASK + 1
    if needed > (tasks or int(feed_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))):
        tasks = needed
    return feed_rows.repartition(tasks, "raceId") if tasks else feed_rows.repartition("raceId")


def processed_columns(name: str) -> list[str]:
    """Column order of a processed table, as its readers expect it."""
    cols = [out for out, _ in FEEDS[name].columns]
    return cols + (["ingestion_date"] if name == "races" else ["data_source", "file_date", "ingestion_date"])


class _Tables:
    """Named access to the eight processed tables, each optionally limited to some columns."""

    def table(self, name: str, columns=None) -> DataFrame:
        raise NotImplementedError

    def circuits(self, columns=None) -> DataFrame:
        return self.table("circuits", columns)

    def races(self, columns=None) -> DataFrame:
        return self.table("races", columns)

    def constructors(self, columns=None) -> DataFrame:
        return self.table("constructors", columns)

    def drivers(self, columns=None) -> DataFrame:
        return self.table("drivers", columns)

    def results(self, columns=None) -> DataFrame:
        return self.table("results", columns)

    def pit_stops(self, columns=None) -> DataFrame:
        return self.table("pit_stops", columns)

    def lap_times(self, columns=None) -> DataFrame:
        return self.table("lap_times", columns)

    def qualifying(self, columns=None) -> DataFrame:
        return self.table("qualifying", columns)


class StoredState(_Tables):
    """The processed tables a loader keeps in ``lake``: what scheduled marts and reports read."""

    def __init__(self, spark, lake):
        self.spark = spark
        self.lake = lake

    def table(self, name: str, columns=None) -> DataFrame:
        stored = self.spark.table(self.lake.table("processed", name))
        return stored.select(*(columns or processed_columns(name)))


class ProcessedState(_Tables):
    """Processed tables after loading every delivery up to ``as_of`` (all when None), derived from the feeds.

    This is what a backfill, a full rebuild or an as-of read computes; it re-reads every
    delivery, so scheduled jobs read :class:`StoredState` instead once the loader has run.
    """

    def __init__(self, source, as_of: str | None = None, data_source: str = DEFAULT_DATA_SOURCE, now=None):
        self.source = source
        self.as_of = as_of
        self.data_source = data_source
        self.now = now

    def feed(self, name: str) -> DataFrame:
        df = self.source.feed(name)
        if self.as_of is not None:
            df = df.filter(F.col("file_date") <= F.lit(self.as_of))
        return df

    def table(self, name: str, columns=None) -> DataFrame:
        """A processed table; with ``columns``, only those, so the scan reads only what they need."""
        rows = self.feed(name)
        if columns is not None:
            rows = rows.select(*needed_feed_columns(name, columns))
        return project(name, resolve_feed(name, rows), self.data_source, self.now, columns)
