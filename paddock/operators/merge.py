"""Row changes as DataFrame transforms: upserts, conditional updates and deletes.

Each function returns the table's new state; a sink stores it. Keys compare
with ``=``, so a NULL key never matches and such a source row is always
inserted. A merge never deletes target rows. Sources must not repeat a key
(check with :func:`paddock.operators.audits.duplicate_keys`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_key(df: DataFrame, keys) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def upsert_all(target: DataFrame, source: DataFrame, keys, resent=None) -> DataFrame:
    """Replace matched target rows whole with the source row, insert new keys, keep the rest.

    Rows with a NULL key match nothing and are always inserted. So that loading the
    same source again does not double them, ``resent`` names columns that tell one load
    from another: target rows with a NULL key that agree with the source in these go first.
    """
    keys = list(keys)
    source = source.select(*target.columns)
    keyed = source.filter(~_null_key(source, keys)).select(*keys).distinct()
    kept = target.join(keyed, keys, "left_anti")
    if resent:
        again = source.select(*resent).distinct()
        kept = kept.filter(~_null_key(kept, keys)).unionByName(
            kept.filter(_null_key(kept, keys)).join(again, list(resent), "left_anti").select(*target.columns))
    return kept.unionByName(source)


def upsert_columns(target: DataFrame, source: DataFrame, keys, on_match: dict, on_insert: dict) -> DataFrame:
    """Matched rows get the ``on_match`` assignments, new keys are inserted with ``on_insert``.

    Assignments map a target column to an expression over ``s.<col>`` (source) and
    ``t.<col>`` (target) names; unassigned target columns keep their value on a match
    and are NULL on an insert.
    """
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"s.{k}"))
    # Presence flags tell matched, target-only and source-only rows apart after the full outer join.
    joined = target.withColumn("_in_t", F.lit(True)).alias("t").join(
        source.withColumn("_in_s", F.lit(True)).alias("s"), cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    cols = []
    for c in target.columns:
        matched_expr = on_match.get(c, F.col(f"t.{c}"))
        insert_expr = on_insert.get(c, F.lit(None))
        cols.append(F.when(in_t & in_s, matched_expr).when(in_t, F.col(f"t.{c}"))
                    .otherwise(insert_expr).cast(target.schema[c].dataType).alias(c))
    return joined.select(*cols)


def restore_missing(target: DataFrame, earlier: DataFrame, keys) -> DataFrame:
    """Insert-only merge from an earlier state: bring back every key now missing, touch nothing else."""
    keys = list(keys)
    missing = earlier.select(*target.columns).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(missing)


def update_where(df: DataFrame, predicate: Column, assignments: dict) -> DataFrame:
    """Set columns from expressions on rows where ``predicate`` is true; other rows unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
         if c in assignments else F.col(c)) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
