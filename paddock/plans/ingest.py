"""Loading deliveries into the processed layer.

One :class:`Loader` handles all eight feeds from their :mod:`feed records
<paddock.sources.feeds>`. A load takes a batch of one or more deliveries:

* dimensions (circuits, constructors, drivers) are full snapshots; the table is
  replaced by the last delivery's rows;
* ``upsert`` (the default for races and facts) replaces rows whose key the batch
  carries, inserts new keys and keeps everything else; within a batch the latest
  delivery's row of a key wins, so loading deliveries one at a time or several
  at once ends in the same state;
* ``replace_partitions`` replaces every race partition the batch carries with the
  batch's rows for that race;
* ``full`` rebuilds the table from the batch alone.

Only the partitions a batch touches are rewritten: their new content is staged
under the lakehouse and then written with dynamic partition overwrite, so the
files of other partitions are never touched. :func:`replay` loads pending
deliveries in date order and records each completed batch, so a stopped run
resumes where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.layout import Lakehouse
from paddock.operators.merge import upsert_all
from paddock.operators.partitions import restrict
from paddock.plans.processed import by_race, dedupe_results_delivery, processed_columns, project, resolve_feed
from paddock.sinks.writers import (by_folder, drop_partitions, folder_tasks, overwrite_partitions, replace_table, save_table,
                                   staging, table_exists)
from paddock.sources.feeds import DEFAULT_DATA_SOURCE, FEEDS, LOAD_ORDER

MODES = ("full", "replace_partitions", "upsert")


class Loader:
    """Loads batches of deliveries from ``source`` into the processed database of ``lake``."""

    def __init__(self, spark: SparkSession, source, lake: Lakehouse, data_source: str = DEFAULT_DATA_SOURCE,
                 now: dt.datetime | None = None, race_bucket_size: int | None = None):
        """``race_bucket_size`` stores race-partitioned tables in folders of that many consecutive race
        ids (``race_bucket = race_id div size``) instead of one folder per race."""
        self.spark = spark
        self.source = source
        self.lake = lake
        self.data_source = data_source
        self.now = now
        self.race_bucket_size = race_bucket_size

    def layout(self, name: str) -> str | None:
        """The stored partition column of a processed table."""
        part = FEEDS[name].partition
        return race_layout(part, self.race_bucket_size)

    def table_name(self, name: str) -> str:
        return self.lake.table("processed", name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name)).select(*processed_columns(name))

    # -- batches

    def batch(self, name: str, file_dates, mode: str = "upsert") -> DataFrame:
        """The batch's rows as the processed table will hold them."""
        file_dates = sorted(file_dates)
        rows = self.source.deliveries(name, file_dates)
        feed = FEEDS[name]
        if feed.kind == "dimension":
            resolved = rows.filter(F.col("file_date") == F.lit(file_dates[-1]))
        elif mode == "replace_partitions" and feed.partition == "race_id":
            rows = by_race(rows, folder_tasks(self.spark))
            deduped = dedupe_results_delivery(rows) if name == "results" else rows.dropDuplicates()
            newest = F.max("file_date").over(Window.partitionBy("raceId"))
            resolved = deduped.withColumn("_newest", newest).filter(F.col("file_date") == F.col("_newest")) \
                .drop("_newest")
        else:
            resolved = resolve_feed(name, rows, folder_tasks(self.spark))
        return project(name, resolved, self.data_source, self.now).select(*processed_columns(name))

    # -- loads

    def ingest(self, name: str, file_dates, mode: str = "upsert") -> str:
        """Load one feed of the given deliveries; returns ``"Success"`` or raises."""
        if mode not in MODES:
            raise ValueError(f"unknown load mode {mode!r}")
        feed = FEEDS[name]
        self.lake.ensure(self.spark, "processed")
        table = self.table_name(name)
        part = self.layout(name)
        batch = with_race_bucket(self.batch(name, file_dates, mode), part, self.race_bucket_size)
        parts = [part] if part else None
        if part and part not in feed.keys and not (name == "results" and part == "race_id"):
            batch = by_folder(batch, part)  # results are clustered by race already
        if feed.kind == "dimension" or mode == "full":
            replace_table(self.spark, self.lake, batch, table, partition_by=parts, reads_target=False)
        elif mode == "replace_partitions" and part == "race_bucket":
            with staging(self.spark, self.lake, batch, "batch") as batch:
                replace_races(self.spark, self.lake, batch, table, part, batch.select("race_id").distinct())
        elif mode == "replace_partitions":
            overwrite_partitions(self.spark, batch, table, parts)
        else:
            upsert_table(self.spark, self.lake, batch, table, list(feed.keys), part,
                         follows_key=part == "race_bucket")
        return "Success"

    def ingest_delivery(self, file_dates, mode: str = "upsert", feeds=LOAD_ORDER) -> dict[str, str]:
        """Load the eight feeds in order; an error stops the run and leaves later feeds unloaded."""
        status = {}
        for name in feeds:
            status[name] = self.ingest(name, file_dates, mode)
        return status

    def counts(self, feeds=LOAD_ORDER) -> DataFrame:
        """Row count of each processed table, as ``(table, rows)``."""
        parts = [self.spark.table(self.table_name(n)).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(n).alias("table"), "rows") for n in feeds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def race_layout(partition: str | None, race_bucket_size: int | None) -> str | None:
    """``race_bucket`` in place of ``race_id`` when races are stored in buckets."""
    return "race_bucket" if partition == "race_id" and race_bucket_size else partition


def with_race_bucket(df: DataFrame, partition: str | None, race_bucket_size: int | None) -> DataFrame:
    """Add the stored ``race_bucket`` column (consecutive race ids share a folder) when that layout is used."""
    if partition != "race_bucket":
        return df
    return df.withColumn("race_bucket", F.expr(f"race_id div {int(race_bucket_size)}"))


def store_touched(spark: SparkSession, lake: Lakehouse, new_state: DataFrame, table: str, partition: str,
                  touched: DataFrame | None = None) -> None:
    """Store the new state of some partitions of a table; those of ``touched`` left without rows are dropped."""
    values = lambda df: {r[0] for r in df.select(partition).distinct().collect()}  # a delivery touches few partitions
    # Settled before the write, after which the table no longer tells which partitions lost rows.
    before = values(touched) if touched is not None else set()
    # Clustered by partition, so that every rewritten folder gets one file.
    with staging(spark, lake, new_state.repartition(partition), table.replace(".", "_")) as new_state:
        emptied = before - values(new_state) - {None} if before else before
        overwrite_partitions(spark, new_state, table, [partition])
    drop_partitions(spark, table, partition, emptied)


def replace_races(spark: SparkSession, lake: Lakehouse, rows: DataFrame, table: str, partition: str,
                  races: DataFrame) -> None:
    """Put ``rows`` in place of all that a partitioned table holds of ``races``; other races stay."""
    if not table_exists(spark, table):
        save_table(rows, table, partition_by=[partition])
        return
    target = spark.table(table).select(*rows.columns)
    with staging(spark, lake, rows, "races") as rows:
        held = restrict(target, "race_id", races).select(partition)
        touched = held.unionByName(rows.select(partition)).distinct()
        kept = restrict(target, partition, touched).join(races, "race_id", "left_anti").select(*rows.columns)
        store_touched(spark, lake, kept.unionByName(rows), table, partition, touched)


def upsert_table(spark: SparkSession, lake: Lakehouse, batch: DataFrame, table: str, keys, partition: str,
                 follows_key: bool = False, resent=None) -> None:
    """Upsert ``batch`` into a partitioned table, rewriting only the partitions it touches.

    Touched partitions are those of the batch rows and of the target rows they
    replace; the latter only differ when the partition column is neither part of the
    key nor computed from it (``follows_key``). ``resent`` is passed on to ``upsert_all``.
    """
    if not table_exists(spark, table):
        save_table(batch, table, partition_by=[partition])
        return
    target = spark.table(table).select(*batch.columns)
    with staging(spark, lake, batch, "batch") as batch:
        touched, moves = batch.select(partition), partition not in keys and not follows_key
        if moves:
            replaced = target.join(batch.select(*keys), keys, "left_semi").select(partition)
            touched = touched.unionByName(replaced)
        store_touched(spark, lake, upsert_all(restrict(target, partition, touched), batch, keys, resent), table,
                      partition, touched if moves else None)


class DeliveryLog:
    """Completed deliveries of one job, one small Parquet file per completed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _entries(self) -> set[tuple[str, str]]:
        try:
            log = self.spark.read.schema("file_date string, stage string, completed_at timestamp").parquet(self.path)
            return {(r.file_date, r.stage) for r in log.select("file_date", "stage").distinct().collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()  # no batch completed yet

    def completed(self) -> set[str]:
        """Deliveries that need no loading: loaded ones and withdrawn ones."""
        return {file_date for file_date, _ in self._entries()}

    def withdrawn(self) -> set[str]:
        """Deliveries taken back; give later loads and refreshes a source without them."""
        return {file_date for file_date, stage in self._entries() if stage == "withdrawn"}

    def stages(self, file_date: str) -> set[str]:
        return {stage for date, stage in self._entries() if date == file_date}

    def record(self, file_dates, stage: str = "done") -> None:
        rows = [(d, stage) for d in file_dates]
        df = self.spark.createDataFrame(rows, "file_date string, stage string") \
            .withColumn("completed_at", F.current_timestamp())
        df.coalesce(1).write.mode("append").parquet(self.path)


def chunks(items, size):
    size = size or max(len(items), 1)
    for i in range(0, len(items), size):
        yield items[i:i + size]


def replay(loader: Loader, log: DeliveryLog, mode: str = "upsert", batch_size: int | None = None,
           max_batches: int | None = None, on_batch=None) -> list[str]:
    """Load every pending delivery in date order, ``batch_size`` deliveries per batch (all at once by default).

    A batch is recorded as completed only after all eight feeds (and ``on_batch``,
    when given) succeeded, so a restart redoes a partly loaded batch and skips the
    rest. ``max_batches`` stops early, as a scheduler's time budget would.
    Returns the deliveries loaded by this call.
    """
    done = log.completed()
    pending = [d for d in loader.source.file_dates() if d not in done]
    loaded = []
    for i, chunk in enumerate(chunks(pending, batch_size)):
        if max_batches is not None and i >= max_batches:
            break
        loader.ingest_delivery(chunk, mode)
        if on_batch is not None:
            on_batch(chunk)
        log.record(chunk)
        loaded += chunk
    return loaded


def rebuild_full(loader: Loader) -> None:
    """Rebuild every processed table from all deliveries at once, replacing what is stored."""
    dates = loader.source.file_dates()
    for name in LOAD_ORDER:
        loader.ingest(name, dates, mode="full")


def results_log_rows(source, file_dates, data_source: str = DEFAULT_DATA_SOURCE, now=None) -> DataFrame:
    """Raw results of the given deliveries, every row as sent, renamed, with status and audit columns."""
    rows = source.deliveries("results", sorted(file_dates))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return rows.select(
        *[F.col(src).alias(out) for out, src in FEEDS["results"].columns],
        F.col("statusId").alias("status_id"), F.lit(data_source).alias("data_source"), F.col("file_date"),
        stamp.alias("ingestion_date"))
