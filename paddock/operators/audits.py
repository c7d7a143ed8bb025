"""Checks run after a load: rows per partition, repeated keys, column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_counts(df: DataFrame, by: str) -> DataFrame:
    """Rows per value of ``by``, highest value first."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(by))


def duplicate_keys(df: DataFrame, keys, id_col: str, out_keys=None) -> DataFrame:
    """Keys sent under more than one ``id_col`` value: distinct ids and distinct rows per key.

    Rows with a NULL key are left out; identical rows count once.
    """
    keys = list(keys)
    rows = df.dropna(subset=keys).dropDuplicates()
    agg = rows.groupBy(*keys).agg(F.count_distinct(id_col).alias("result_ids"), F.count(F.lit(1)).alias("rows"))
    agg = agg.filter(F.col("result_ids") >= 2)
    if out_keys:
        agg = agg.select(*[F.col(k).alias(o) for k, o in zip(keys, out_keys)], "result_ids", "rows")
    return agg


def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Count of non-NULL values, mean, sample deviation, minimum and maximum of each column, as rows.

    All statistics of all columns come from one aggregation pass; the one result row
    is then turned into one row per column.
    """
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    one = df.agg(*stats)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("non_null"),
                                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
                        for c in columns])
    return one.select(F.inline(entries))
