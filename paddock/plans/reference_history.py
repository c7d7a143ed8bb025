"""Stored change histories of circuits, constructors and drivers, grown delivery by delivery.

Every delivery is a full snapshot and makes one version, numbered from 0. A
version's changes are one folder, written once; the list of versions is kept in a
delivery log beside it. A run that stops between the two writes its version
again, and a delivery that is stored already adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.layout import Lakehouse
from paddock.operators.history import record_history, snapshot_changes
from paddock.plans.ingest import DeliveryLog
from paddock.sources.feeds import FEEDS

ATTRIBUTES = {
    "circuits": ["circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"],
    "constructors": ["constructorRef", "name", "nationality", "url"],
    "drivers": ["driverRef", "number", "code", "forename", "surname", "dob", "nationality", "url"],
}


def _snapshot_rows(name: str, feed: DataFrame) -> DataFrame:
    """``id``, the attributes and ``file_date`` of snapshot rows; a driver's name is two attributes."""
    parts = {"forename": "name.forename", "surname": "name.surname"} if name == "drivers" else {}
    return feed.select(F.col(FEEDS[name].feed_columns[0]).alias("id"),
                       *(F.col(parts.get(c, c)).alias(c) for c in ATTRIBUTES[name]), "file_date")


def add_deliveries(spark: SparkSession, lake: Lakehouse, name: str, feed: DataFrame) -> None:
    """Add the changes of every delivery in ``feed`` that the stored history of ``name`` lacks.

    The first call stores all its deliveries at once; later ones add a version per new
    delivery and leave stored rows as they are. A delivery older than the last
    stored one is refused.
    """
    path = lake.path("processed", f"{name}_changes")
    log = DeliveryLog(spark, lake.state_path(f"{name}_versions"))
    rows, stored = _snapshot_rows(name, feed), sorted(log.completed())
    new = sorted({r.file_date for r in rows.select("file_date").distinct().collect()}.difference(stored))
    if not new:
        return
    if not stored:
        history, _ = record_history(spark, rows, ["id"], ATTRIBUTES[name])
        history.repartition("version").write.mode("overwrite").partitionBy("version").parquet(path)
        log.record(new)
        return
    if new[0] < stored[-1]:
        raise ValueError(f"{name} of {new[0]} are older than the last stored delivery, {stored[-1]}")
    for version, date in enumerate(new, len(stored)):
        changes = snapshot_changes(spark.read.parquet(path), rows.filter(F.col("file_date") == date), ["id"],
                                   ATTRIBUTES[name], version, date)
        changes.drop("version").write.mode("overwrite").parquet(f"{path}/version={version}")
        log.record([date])


def changed_attributes(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """The stored history of ``name``: ``dimension, id, version, file_date, op`` and what an update ``changed``."""
    history = spark.read.parquet(lake.path("processed", f"{name}_changes"))
    before = F.lag(F.struct(*ATTRIBUTES[name])).over(Window.partitionBy("id").orderBy("version"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in ATTRIBUTES[name])))
    return history.withColumn("_before", before).select(
        F.lit(name).alias("dimension"), "id", F.col("version").cast("int").alias("version"),
        F.date_format("changed_at", "yyyy-MM-dd").alias("file_date"), "op",
        F.when(F.col("op") == "update", differing).alias("changed"))


def reference_changes(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The stored changes of all three dimensions."""
    return reduce(DataFrame.unionByName, (changed_attributes(spark, lake, name) for name in ATTRIBUTES))


def _changes_sql(name: str) -> str:
    """Consecutive snapshots of a dimension compared by a full outer join."""
    source = {"forename": "struct_extract(name, 'forename')", "surname": "struct_extract(name, 'surname')"}
    cols = ", ".join(f"{source.get(c, c) if name == 'drivers' else c} AS a_{c}" for c in ATTRIBUTES[name])
    differing = ", ".join(f"CASE WHEN n.a_{c} IS DISTINCT FROM o.a_{c} THEN '{c}' END" for c in ATTRIBUTES[name])
    return f"""
SELECT * FROM (
  WITH v AS (SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) - 1 AS INT) AS version
             FROM (SELECT DISTINCT file_date FROM {name})),
  s AS (SELECT DISTINCT {FEEDS[name].schema_ddl.split()[0]} AS id, version, {cols} FROM {name} JOIN v USING (file_date)),
  j AS (SELECT coalesce(n.id, o.id) AS id, coalesce(n.version, o.version + 1) AS version,
               CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS op,
               list_filter([{differing}], lambda x: x IS NOT NULL) AS changed
        FROM s n FULL JOIN s o ON n.id = o.id AND n.version = o.version + 1)
  SELECT '{name}' AS dimension, id, version, file_date, op, CASE WHEN op = 'update' THEN changed END AS changed
  FROM j JOIN v USING (version) WHERE op <> 'update' OR len(changed) > 0)"""


REFERENCE_CHANGES_SQL = "\nUNION ALL\n".join(_changes_sql(name) for name in ATTRIBUTES)
