"""Picking one row per key.

``max``/``min`` over a struct whose first field is the ordering column gives
a deterministic choice and runs as a hash aggregate with a map-side partial
step, so repeated rows collapse before the shuffle and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys, order_col: str, largest: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in rest])
    chosen = (F.max if largest else F.min)(packed).alias("_row")
    out = df.groupBy(*keys).agg(chosen)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in [order_col] + rest]) \
        .select(*df.columns)


def latest_per_key(df: DataFrame, keys, order_col: str = "file_date") -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (ties broken by the other columns)."""
    return _pick(df, keys, order_col, largest=True)


def lowest_per_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (ties broken by the other columns)."""
    return _pick(df, keys, order_col, largest=False)


def current_snapshot(df: DataFrame, order_col: str = "file_date") -> DataFrame:
    """Rows of the greatest ``order_col``: the latest full snapshot of a dimension.

    The greatest value is a one-row scalar subquery, evaluated once.
    """
    latest = df.agg(F.max(order_col)).scalar()
    return df.filter(F.col(order_col) == latest)
