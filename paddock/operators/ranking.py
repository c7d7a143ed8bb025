"""Ranking with ties: equal keys share a rank and the next rank skips (1, 1, 3)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir


def rank_within(df: DataFrame, partition_by, order_by, rank_col: str = "rank") -> DataFrame:
    """``rank()`` within each group; descending keys put NULLs last."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(window))


def top_k_with_ties(df: DataFrame, order_by, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose global rank is at most ``k``; ties at rank k are all kept, so more than k rows can come back.

    Spark plans the ``rank <= k`` filter as a per-partition group limit before the
    single global window, so only each partition's leading rows meet in one task.
    """
    ranked = df.withColumn(rank_col, F.rank().over(Window.orderBy(*order_by)))
    return ranked.filter(F.col(rank_col) <= k)


def global_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """``rank()`` over the whole table by one numeric column, descending, NULLs last, without one-task sorts.

    Rows are split into value ranges at approximate quantiles; equal values always
    fall into the same range. Each range is ranked on its own, and the number of
    rows in higher ranges (one count per range, a short list) is added as an offset.
    """
    value = F.col(value_col)
    # Bounds and ranks both read the input: store it once in the shared checkpoint folder.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(value_col, probs, 0.001) if b is not None))
    bound_array = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    bucket = F.when(value.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(bound_array, lambda b: b < value.cast("double"))))
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("_bucket"))
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_bucket", "_offset")
    local = tagged.withColumn(
        "_local", F.rank().over(Window.partitionBy("_bucket").orderBy(F.desc_nulls_last(value_col))))
    out = local.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int")) \
        .drop("_bucket", "_local", "_offset")
