"""Reading only the partitions a change touches.

A weekly delivery touches a handful of neighbouring races. Their smallest and
greatest partition value become a literal range, which prunes partitions while
planning; a semi join then keeps exactly the touched ones and, when Spark
broadcasts the values, prunes the scan again at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the non-NULL values of ``values``."""
    wanted = values.select(column).distinct()
    low, high = wanted.agg(F.min(column), F.max(column)).first()
    inside = F.col(column).between(F.lit(low), F.lit(high))
    return df.filter(inside).join(wanted.filter(inside), column, "left_semi").select(*df.columns)
