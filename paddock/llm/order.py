"""Running totals over a globally sorted table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import saved


def running_totals(df: DataFrame, order: list[str], **values: Column) -> DataFrame:
    """Add, per name in ``values``, the sum of that value over all rows sorting before the row.

    The table is range-partitioned by ``order`` and stored with its partition
    numbers. One total per partition, as many rows as there are partitions, gives
    each partition its start; the sums inside partitions run side by side. Rows
    equal in every column of ``order`` may take each other's place, so ``order``
    should end in an identifier.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    placed = saved(ranged.withColumns({f"_{n}": v for n, v in values.items()}), "ordered")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in values)).select(
        "_range", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_start_{n}") for n in values))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.withColumns({n: F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0)) for n in values})
    return totals.join(F.broadcast(starts), "_range").select(
        *df.columns, *((F.col(n) + F.col(f"_start_{n}")).alias(n) for n in values))
