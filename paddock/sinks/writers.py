"""Writing datasets and catalog tables.

Parquet is the storage format throughout. Replacing part of a table is done
with dynamic partition overwrite, so partitions absent from the batch keep
their files. A new state computed from the table it replaces is first written
to a staging folder and then copied over, because Spark refuses to overwrite a
table that the same query reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paddock.layout import Lakehouse


# On a local disk Hadoop keeps a checksum file beside every file and starts a process to set the mode of each. With
# thousands of small files that is a third of the work, and Parquet pages carry checksums of their own. Other stores
# take no notice of these options.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_path(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a Parquet dataset; with no mode given, fail when the path exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def folder_tasks(spark: SparkSession) -> int:
    """How many tasks should write a table with a folder per race.

    Making a folder with its file takes the same time however few rows it gets. Merging small tasks, as
    Spark does by their bytes, would leave thousands of folders to a few cores.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def by_folder(df: DataFrame, partition: str) -> DataFrame:
    """Rows dealt out so that each folder gets one file and all cores make folders."""
    return df.repartition(folder_tasks(df.sparkSession), partition)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def save_table(df: DataFrame, table: str, partition_by=None, path: str | None = None,
               mode: str = "overwrite") -> None:
    """Store as a catalog table: managed, or external at ``path``; optionally partitioned."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).options(**MANY_FILES)  # kept with the table, for later writes too
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def register_external(spark: SparkSession, table: str, path: str, schema_ddl: str | None = None,
                      fmt: str = "parquet", options: dict | None = None) -> None:
    """Declare a catalog table over files that already exist; nothing is copied."""
    cols = f"({schema_ddl})" if schema_ddl else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} {cols} USING {fmt}{opts} LOCATION '{path}'")


def create_table_as(spark: SparkSession, table: str, query: str, partition_by=None, args: dict | None = None) -> None:
    """Store a query's result as a new table, replacing any earlier one (rerunnable, unlike a plain CTAS).

    The built-in catalog has no ``CREATE OR REPLACE … AS SELECT`` for Parquet tables, so the
    query runs as a DataFrame and is saved with overwrite.
    """
    save_table(spark.sql(query, args=args) if args else spark.sql(query), table, partition_by=partition_by)


def insert_select(spark: SparkSession, df: DataFrame, table: str, partition_by=None) -> None:
    """Append by column position; the table is declared from the batch's schema on first use.

    Repeated rows stay repeated: this is a log, not a merge.
    """
    if not table_exists(spark, table):
        df.limit(0).write.format("parquet").partitionBy(*(partition_by or [])).saveAsTable(table)
    df.write.insertInto(table, overwrite=False)


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, partition_by) -> None:
    """Replace only the partitions present in ``df``; create the table on first use.

    The batch's partition columns are moved last, where a positional insert expects
    them. The dynamic mode is set for this write only and restored afterwards.
    """
    partition_by = list(partition_by)
    if not table_exists(spark, table):
        save_table(df, table, partition_by=partition_by)
        return
    target_cols = spark.table(table).columns
    aligned = df.select(*[c for c in target_cols])
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        aligned.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def staged(spark: SparkSession, lake: Lakehouse, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in a fresh staging folder and return a reader of it.

    For results that are read after the caller returns; :func:`staging` is the form
    that deletes its copy.
    """
    path = lake.staging_path(name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def staging(spark: SparkSession, lake: Lakehouse, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A staged copy of ``df`` for the length of a ``with`` block.

    The copy is deleted when the block succeeds. It stays if the block fails, as a
    half-written table can be restored from it.
    """
    path = lake.staging_path(name)
    df.write.mode("errorifexists").parquet(path)
    yield spark.read.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(spark: SparkSession, lake: Lakehouse, df: DataFrame, table: str, partition_by=None,
                  reads_target: bool = True) -> None:
    """Store ``df`` in place of ``table``; staged first when ``df`` reads that table."""
    if reads_target and table_exists(spark, table):
        with staging(spark, lake, df, table.replace(".", "_")) as copy:
            save_table(copy, table, partition_by=partition_by)
    else:
        save_table(df, table, partition_by=partition_by)


def drop_partitions(spark: SparkSession, table: str, column: str, values) -> None:
    """Drop the named partitions of a table (files and catalog entries)."""
    for value in values:
        literal = f"'{value}'" if isinstance(value, str) else str(value)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = {literal})")
