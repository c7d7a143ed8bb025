"""Row history kept as ordinary data, and reads of earlier states.

A *history table* has the key, ``version``, ``changed_at``, ``op`` (``insert``,
``update`` or ``delete``) and the payload columns: one row per key per version
that changed it; delete rows carry a NULL payload. Versions number successive
full snapshots 0, 1, 2, … The snapshot list is one value per delivery, so it is
the only thing gathered on the driver and the only thing broadcast (its size is
the number of deliveries); everything per key runs as windows partitioned by
key, whose size is the number of versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import utc_instant, utc_midnight


def _same(cols, left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def _moment(value) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def snapshot_versions(spark: SparkSession, snapshots: DataFrame, order_col: str = "file_date") -> DataFrame:
    """``(order_col, version, changed_at)`` of every distinct snapshot, numbered from 0 in ascending order."""
    dates = sorted(r[0] for r in snapshots.select(order_col).distinct().collect() if r[0] is not None)
    rows = [(d, i) for i, d in enumerate(dates)]
    df = spark.createDataFrame(rows, f"{order_col} string, version int")
    return df.withColumn("changed_at", utc_midnight(F.col(order_col)))


def record_history(spark: SparkSession, snapshots: DataFrame, keys, payload, order_col: str = "file_date"):
    """Change history of a series of full snapshots; returns ``(history, versions)``.

    The first snapshot is adopted as version 0 (all its rows are inserts). A key
    present at v and absent at v-1 is an insert, present at both with any payload
    column different (NULL equal to NULL, text compared exactly) an update, and
    present at v-1 but absent at v a delete. Unchanged keys produce no row.
    """
    keys, payload = list(keys), list(payload)
    versions = snapshot_versions(spark, snapshots, order_col)
    last = versions.agg(F.max("version")).collect()[0][0]
    state = snapshots.select(*keys, *payload, order_col).dropDuplicates(keys + [order_col]) \
        .join(F.broadcast(versions), order_col).drop(order_col)
    w = Window.partitionBy(*keys).orderBy("version")
    packed = F.struct(*[F.col(c) for c in payload])
    marked = state.withColumn("_prev_v", F.lag("version").over(w)) \
        .withColumn("_prev", F.lag(packed).over(w)) \
        .withColumn("_next_v", F.lead("version").over(w))
    fresh = F.col("_prev_v").isNull() | (F.col("_prev_v") != F.col("version") - 1)
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    op = F.when(fresh, "insert").when(~same, "update")
    changes = marked.withColumn("op", op).filter(F.col("op").isNotNull()) \
        .select(*keys, "version", "op", *payload)
    gone = (F.col("_next_v").isNull() & (F.col("version") < last)) | \
        (F.col("_next_v").isNotNull() & (F.col("_next_v") != F.col("version") + 1))
    deletes = marked.filter(gone).select(
        *keys, (F.col("version") + 1).alias("version"), F.lit("delete").alias("op"),
        *[F.lit(None).cast(snapshots.schema[c].dataType).alias(c) for c in payload])
    stamped = changes.unionByName(deletes).join(
        F.broadcast(versions.select("version", "changed_at")), "version")
    return stamped.select(*keys, "version", "changed_at", "op", *payload), versions


def snapshot_changes(history: DataFrame | None, snapshot: DataFrame, keys, payload, version: int,
                     file_date: str) -> DataFrame:
    """The history rows that one new full snapshot adds, compared with the state after the version before it.

    Without a history every row is an insert. Appending these rows snapshot by snapshot
    gives the same history as :func:`record_history` over all of them.
    """
    keys, payload = list(keys), list(payload)
    new = snapshot.select(*keys, *payload).dropDuplicates(keys)
    before = new.limit(0) if history is None else as_of_version(history, keys, payload, version - 1)
    old, new = before.withColumn("_in_o", F.lit(True)).alias("o"), new.withColumn("_in_s", F.lit(True)).alias("s")
    matched = F.lit(True)
    for k in keys:
        matched = matched & (F.col(f"o.{k}") == F.col(f"s.{k}"))
    op = F.when(F.col("o._in_o").isNull(), "insert").when(F.col("s._in_s").isNull(), "delete") \
        .when(~_same(payload, "o", "s"), "update")
    return old.join(new, matched, "full_outer").withColumn("op", op).filter(F.col("op").isNotNull()).select(
        *[F.coalesce(f"o.{k}", f"s.{k}").alias(k) for k in keys], F.lit(version).alias("version"),
        utc_midnight(F.lit(file_date)).alias("changed_at"), "op", *[F.col(f"s.{c}").alias(c) for c in payload])


def as_of_version(history: DataFrame, keys, payload, version: int, last_version: int | None = None) -> DataFrame:
    """The table as it stood at ``version``: per key the latest row at or before it, deletes dropped."""
    if version < 0 or (last_version is not None and version > last_version):
        raise ValueError(f"version {version} is outside 0..{last_version}")
    keys, payload = list(keys), list(payload)
    upto = history.filter(F.col("version") <= version)
    latest = upto.groupBy(*keys).agg(F.max(F.struct("version", "op", *payload)).alias("_r"))
    return latest.filter(F.col("_r.op") != "delete").select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def as_of_time(history: DataFrame, versions: DataFrame, keys, payload, at, purged_before=None) -> DataFrame:
    """The table as it stood at time ``at``: the state of the greatest version made at or before it.

    Before version 0 the table is empty. A history purged up to ``purged_before``
    cannot answer for earlier times, so such a request is refused.
    """
    if purged_before is not None and _moment(at) < _moment(purged_before):
        raise ValueError(f"history is purged before {purged_before}; cannot read it as of {at}")
    chosen = versions.filter(F.col("changed_at") <= utc_instant(at)).agg(F.max("version")).collect()[0][0]
    if chosen is None:
        return as_of_version(history, keys, payload, 0).limit(0)
    return as_of_version(history, keys, payload, chosen)


def change_summary(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Per version, including those without changes: when it was made and rows inserted, updated, deleted."""
    counts = history.groupBy("version").agg(
        F.count_if(F.col("op") == "insert").alias("inserted"),
        F.count_if(F.col("op") == "update").alias("updated"),
        F.count_if(F.col("op") == "delete").alias("deleted"))
    out = versions.select("version", "changed_at").join(counts, "version", "left")
    return out.select("version", "changed_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                 for c in ("inserted", "updated", "deleted")]) \
        .orderBy("version")


def purge_history(history: DataFrame, keys, cutoff) -> DataFrame:
    """Drop rows superseded at or before ``cutoff``: a row goes when its key has a later row made by then.

    Every state from the cutoff on reads the same afterwards; earlier ones may not.
    """
    w = Window.partitionBy(*keys).orderBy("version")
    nxt = F.lead("changed_at").over(w)
    return history.withColumn("_next", nxt).filter(F.col("_next").isNull() | (F.col("_next") > utc_instant(cutoff))) \
        .drop("_next")


def scd2_from_snapshots(spark: SparkSession, snapshots: DataFrame, keys, attributes,
                        order_col: str = "file_date") -> DataFrame:
    """Validity ranges from a series of full snapshots: one row per key and run of identical attributes.

    A run is a maximal stretch of consecutive snapshots that carry the key with the
    same attributes (NULL equal to NULL). ``valid_from`` is its first snapshot,
    ``valid_to`` the snapshot that changed or dropped the key (NULL while current).
    """
    keys, attributes = list(keys), list(attributes)
    versions = snapshot_versions(spark, snapshots, order_col).select(order_col, "version")
    state = snapshots.select(*keys, *attributes, order_col).dropDuplicates(keys + [order_col]) \
        .join(F.broadcast(versions), order_col)
    w = Window.partitionBy(*keys).orderBy("version")
    packed = F.struct(*[F.col(c) for c in attributes])
    prev_v = F.lag("version").over(w)
    prev = F.lag(packed).over(w)
    same = F.lit(True)
    for c in attributes:
        same = same & F.col(c).eqNullSafe(prev[c])
    starts = state.withColumn("_start", F.when(prev_v.isNull() | (prev_v != F.col("version") - 1) | ~same, 1)
                              .otherwise(0))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = runs.groupBy(*keys, "_run").agg(
        F.min(F.struct("version", order_col, *attributes)).alias("_first"),
        F.max("version").alias("_last_v"))
    ends = versions.select((F.col("version") - 1).alias("_last_v"), F.col(order_col).alias("valid_to"))
    out = grouped.join(F.broadcast(ends), "_last_v", "left")
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in attributes],
                      F.col(f"_first.{order_col}").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))


def scd2_apply(current: DataFrame, snapshot: DataFrame, keys, attributes, snapshot_date: str) -> DataFrame:
    """Apply one new full snapshot to a validity-range table.

    Open rows whose attributes changed, or whose key the snapshot dropped, are
    closed at ``snapshot_date``; changed and new keys get an open row from it.
    Closed rows are carried over unchanged.
    """
    keys, attributes = list(keys), list(attributes)
    closed = current.filter(F.col("valid_to").isNotNull())
    open_rows = current.filter(F.col("valid_to").isNull()).alias("o")
    snap = snapshot.select(*keys, *attributes).withColumn("_in_s", F.lit(True)).alias("s")
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"o.{k}") == F.col(f"s.{k}"))
    joined = open_rows.withColumn("_in_o", F.lit(True)).alias("o").join(snap, cond, "full_outer")
    in_o, in_s = F.col("o._in_o").isNotNull(), F.col("s._in_s").isNotNull()
    unchanged = in_o & in_s & _same(attributes, "o", "s")
    cols = current.columns
    kept = joined.filter(unchanged).select(*[F.col(f"o.{c}") for c in cols])
    closing = joined.filter(in_o & ~unchanged).select(
        *[F.col(f"o.{c}") for c in cols if c not in ("valid_to", "is_current")],
        F.lit(snapshot_date).alias("valid_to"), F.lit(False).alias("is_current")).select(*cols)
    opening = joined.filter(in_s & ~unchanged).select(
        *[F.col(f"s.{c}") for c in keys + attributes], F.lit(snapshot_date).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"), F.lit(True).alias("is_current")).select(*cols)
    return closed.unionByName(kept).unionByName(closing).unionByName(opening)
