"""What each delivery brings compared with everything delivered before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.feeds import FEEDS

# Columns that name an entry of each feed.
ENTRY_KEYS = {
    "circuits": ["circuitId"],
    "races": ["raceId"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "results": ["resultId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
    "qualifying": ["qualifyId"],
}


def feed_changes(name: str, feed: DataFrame) -> DataFrame:
    """Per delivery of one feed: rows, distinct entries, and how many of them are new, changed or unchanged.

    An entry is compared with its row in the latest earlier delivery that has it; NULL
    equals NULL. For full snapshots ``missing_keys`` counts the entries of the delivery
    before that this one lacks; other feeds have NULL there. One shuffle by entry
    serves the grouping and the comparison.
    """
    keys = ENTRY_KEYS[name]
    values = F.struct(*(F.col(f"{c}.*") if c == "name" and name == "drivers" else F.col(c)
                        for c in FEEDS[name].feed_columns if c not in keys))
    sent = feed.select(*keys, "file_date", values.alias("now")).repartition(*keys).groupBy(*keys, "file_date").agg(
        F.count(F.lit(1)).alias("sent"), F.max("now").alias("now"))
    entry = Window.partitionBy(*keys).orderBy("file_date")
    seen = sent.select("file_date", "sent", F.lag("file_date").over(entry).isNotNull().alias("known"),
                       F.lag("now").over(entry).eqNullSafe(F.col("now")).alias("same"),
                       F.lead("file_date").over(entry).alias("next"))
    known, same = F.col("known"), F.col("same")
    counts = seen.groupBy("file_date").agg(
        F.sum("sent").alias("rows"), F.count(F.lit(1)).alias("keys"), F.count_if(~known).alias("new_keys"),
        F.count_if(known & ~same).alias("changed_keys"), F.count_if(known & same).alias("unchanged_keys"))
    if FEEDS[name].kind != "dimension":
        return counts.select("file_date", F.lit(name).alias("feed"), *counts.columns[1:],
                             F.lit(None).cast("bigint").alias("missing_keys"))
    # How many entries of a delivery the following one has too; the delivery list is short.
    stayed = seen.groupBy("file_date", "next").agg(F.count(F.lit(1)).alias("stayed"))
    before = Window.orderBy("file_date")
    listed = counts.withColumns({"previous": F.lag("file_date").over(before), "had": F.lag("keys").over(before)})
    kept = stayed.select(F.col("file_date").alias("previous"), F.col("next").alias("file_date"), "stayed")
    return listed.join(kept, ["previous", "file_date"], "left").select(
        "file_date", F.lit(name).alias("feed"), *counts.columns[1:],
        F.coalesce(F.col("had") - F.coalesce("stayed", F.lit(0)), F.lit(0)).alias("missing_keys"))


def delivery_change_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """The changes of every delivery and feed, one row each."""
    return reduce(DataFrame.unionByName, (feed_changes(name, feed) for name, feed in feeds.items()))


def _feed_changes_sql(name: str) -> str:
    """The same counts by looking up each entry's latest earlier row with an as-of join."""
    keys = ", ".join(ENTRY_KEYS[name])
    # A missing name is the same as one with neither part.
    names = "REPLACE (row(struct_extract(name, 'forename'), struct_extract(name, 'surname')) AS name)"
    sent = (f"(SELECT {keys}, file_date, count(*) AS n, any_value(row(*COLUMNS(* EXCLUDE (file_date)))) AS v "
            f"FROM (SELECT * {names if name == 'drivers' else ''} FROM {name}) GROUP BY {keys}, file_date)")
    same_key = " AND ".join(f"a.{k} = b.{k}" for k in ENTRY_KEYS[name])
    missing = f"""(SELECT count(*) FROM (
        SELECT {keys} FROM {name} WHERE file_date = (SELECT max(file_date) FROM {name} WHERE file_date < c.file_date)
        EXCEPT SELECT {keys} FROM {name} WHERE file_date = c.file_date))"""
    return f"""
SELECT *, {missing if FEEDS[name].kind == 'dimension' else 'CAST(NULL AS BIGINT)'} AS missing_keys FROM (
    SELECT a.file_date, '{name}' AS feed, CAST(sum(a.n) AS BIGINT) AS rows, count(*) AS keys,
           count(*) FILTER (WHERE b.file_date IS NULL) AS new_keys,
           count(*) FILTER (WHERE b.file_date IS NOT NULL AND a.v IS DISTINCT FROM b.v) AS changed_keys,
           count(*) FILTER (WHERE b.file_date IS NOT NULL AND a.v IS NOT DISTINCT FROM b.v) AS unchanged_keys
    FROM {sent} a ASOF LEFT JOIN {sent} b ON {same_key} AND a.file_date > b.file_date
    GROUP BY a.file_date) c"""


DELIVERY_CHANGE_REPORT_SQL = "\nUNION ALL\n".join(_feed_changes_sql(name) for name in FEEDS)
