"""Readers for the feed formats and for stored tables.

Every reader takes a declared schema: no inference in jobs, and a value that
does not fit its column becomes NULL while the row survives (``PERMISSIVE``).
The text ``\\N`` that the feeds send for missing values is not declared as a
null marker, so numeric columns read it as NULL and text columns keep it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.feeds import FEEDS, Feed


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_csv_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed CSV with a header row; quoted fields may hold commas and non-ASCII text."""
    return (spark.read.schema(_schema(schema)).option("header", "true").option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8").csv(path))


def scan_csv_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A folder (or glob) of headerless CSV parts; every line of every part is a row."""
    return spark.read.schema(_schema(schema)).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One JSON object per line, nested objects included; mistyped fields become NULL."""
    return spark.read.schema(_schema(schema)).option("mode", "PERMISSIVE").json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON array per file (or a folder of such files); one row per element.

    A multi-line file cannot be split, so parallelism comes from the number of files.
    """
    return spark.read.schema(_schema(schema)).option("multiLine", "true").option("mode", "PERMISSIVE").json(path)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A stored Parquet dataset, with partition discovery."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.parquet(path)


def scan_raw_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one delivered feed file or folder in its own format."""
    if feed.raw_format == "csv":
        if feed.raw_options.get("header") == "true":
            return scan_csv_header(spark, path, feed.schema)
        return scan_csv_folder(spark, path, feed.schema)
    if feed.raw_options.get("multiLine") == "true":
        return scan_json_multiline(spark, path, feed.schema)
    return scan_json_lines(spark, path, feed.schema)


class LandedTables:
    """Feeds landed as one Parquet dataset each, every row tagged with its delivery's ``file_date``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.tables_dir}/{feed}.parquet"

    def feed(self, name: str) -> DataFrame:
        """All deliveries of a feed, with the feed's column names and declared types."""
        schema = StructType(FEEDS[name].schema.fields + StructType.fromDDL("file_date STRING").fields)
        return scan_parquet(self.spark, self.path(name), schema)

    def delivery(self, name: str, file_date: str) -> DataFrame:
        """One delivery of a feed; the ``file_date`` filter reaches the Parquet scan."""
        return self.feed(name).filter(F.col("file_date") == F.lit(file_date))

    def deliveries(self, name: str, file_dates) -> DataFrame:
        return self.feed(name).filter(F.col("file_date").isin(list(file_dates)))

    def file_dates(self, feeds=None) -> list[str]:
        """Distinct delivery dates over the given feeds, ascending (a short list: one per week)."""
        names = list(feeds or FEEDS)
        dates = None
        for name in names:
            part = self.feed(name).select("file_date").distinct()
            dates = part if dates is None else dates.union(part)
        return sorted(r.file_date for r in dates.distinct().collect() if r.file_date is not None)


class RemainingDeliveries:
    """Another source without some of its deliveries, such as those withdrawn after loading."""

    def __init__(self, source, left_out):
        self.source = source
        self.left_out = sorted(left_out)

    def feed(self, name: str) -> DataFrame:
        return self.source.feed(name).filter(~F.col("file_date").isin(self.left_out))

    def delivery(self, name: str, file_date: str) -> DataFrame:
        return self.deliveries(name, [file_date])

    def deliveries(self, name: str, file_dates) -> DataFrame:
        return self.source.deliveries(name, [d for d in file_dates if d not in self.left_out])

    def file_dates(self, feeds=None) -> list[str]:
        return [d for d in self.source.file_dates(feeds) if d not in self.left_out]


class DeliveryFolders:
    """Feeds delivered as files in dated folders: ``<root>/<file_date>/<feed file or folder>``."""

    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")

    def delivery(self, name: str, file_date: str) -> DataFrame:
        return self.deliveries(name, [file_date])

    def deliveries(self, name: str, file_dates) -> DataFrame:
        """The feed's files of the given deliveries in one scan; ``file_date`` comes from each file's folder.

        A delivery may lack a fact feed and then contributes no rows. Dimensions are full
        snapshots, so the last delivery has to hold them: a missing file is an error, not
        an empty table. So is a file that can't be read.
        """
        feed = FEEDS[name]
        dates = sorted(file_dates)
        pattern = dates[0] if len(dates) == 1 else "{" + ",".join(dates) + "}"
        if feed.kind == "dimension":
            scan_raw_feed(self.spark, feed, f"{self.raw_root}/{dates[-1]}/{feed.raw_name}")
        try:
            df = scan_raw_feed(self.spark, feed, f"{self.raw_root}/{pattern}/{feed.raw_name}")
        except AnalysisException as error:
            if feed.kind == "dimension" or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], StructType(
                feed.schema.fields + StructType.fromDDL("file_date STRING").fields))
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        return df.withColumn("file_date", folder)

    def feed(self, name: str) -> DataFrame:
        return self.deliveries(name, self.file_dates())

    def file_dates(self, feeds=None) -> list[str]:
        """Dated delivery folders under the root (listed by Spark; only paths are read, not contents)."""
        try:
            listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
                .load(self.raw_root).select("path")
        except AnalysisException:
            return []
        folder = F.regexp_extract("path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
        rows = listing.select(folder.alias("d")).filter(F.col("d") != "").distinct().collect()
        return sorted(r.d for r in rows)
