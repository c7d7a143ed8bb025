"""The raw layer as SQL tables declared over the landed files, without copying them.

Each feed becomes a catalog table of the raw database with the feed's own
column names and types; dropping and recreating a table never touches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.layout import Lakehouse
from paddock.sources.feeds import FEEDS, LOAD_ORDER


def _declare(spark: SparkSession, table: str, ddl: str, fmt: str, location: str, options: dict) -> None:
    opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING {fmt} "
              f"{'OPTIONS (' + opts + ') ' if opts else ''}LOCATION '{location}'")


def register_landed(spark: SparkSession, lake: Lakehouse, tables_dir: str) -> DataFrame:
    """Declare the eight landed Parquet feeds (all deliveries, ``file_date`` included) as raw tables.

    Returns one row per feed with the rows readable through the table and its number of columns.
    """
    db = lake.ensure(spark, "raw")
    for name in LOAD_ORDER:
        ddl = FEEDS[name].schema_ddl + ", file_date STRING"
        _declare(spark, f"{db}.{name}", ddl, "parquet", f"{tables_dir.rstrip('/')}/{name}.parquet", {})
    return table_sizes(spark, db)


def register_deliveries(spark: SparkSession, lake: Lakehouse, raw_root: str) -> DataFrame:
    """Declare feeds delivered as CSV and JSON files in dated folders, every delivery included."""
    db = lake.ensure(spark, "raw")
    for name in LOAD_ORDER:
        feed = FEEDS[name]
        location = f"{raw_root.rstrip('/')}/*/{feed.raw_name}"
        options = dict(feed.raw_options)
        if feed.raw_format == "csv":
            options.setdefault("header", "false")
        _declare(spark, f"{db}.{name}", feed.schema_ddl, feed.raw_format, location, options)
    return table_sizes(spark, db)


def table_sizes(spark: SparkSession, db: str) -> DataFrame:
    parts = []
    for name in LOAD_ORDER:
        t = spark.table(f"{db}.{name}")
        parts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(t.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
