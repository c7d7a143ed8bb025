"""The best rows by several measures at once, without weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _front(frame: pd.DataFrame, measures: list[tuple[str, str]]) -> pd.DataFrame:
    """Rows that no other row of the frame surpasses."""
    top = np.stack([frame[a].to_numpy(np.int64) for a, _ in measures], axis=1)
    under = np.stack([frame[b].to_numpy(np.int64) for _, b in measures], axis=1)
    # A row can only be surpassed by one with a greater sum of measures, which comes earlier in this order,
    # or by one that rounding puts beside it, so those kept are looked at once more in the end.
    kept: list[int] = []
    for last in (False, True):
        order = kept if last else np.argsort(-(top / under).sum(axis=1), kind="stable")
        found: list[int] = []
        for row in order:
            rivals = kept if last else found
            ours, theirs = top[row] * under[rivals], top[rivals] * under[row]
            if not ((theirs >= ours).all(axis=1) & (theirs > ours).any(axis=1)).any():
                found.append(int(row))
        kept = found
    return frame.iloc[sorted(kept)]


def unsurpassed(df: DataFrame, measures: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` such that no other row is as good on every measure and better on one.

    A measure is a pair of whole-number columns, numerator and positive denominator, and compares as an exact
    fraction; higher is better. Equal rows stay or go together. Each partition first drops rows that one of its
    own surpasses; what is left is few rows even of very large tables, unless measures exclude each other.
    """
    def prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        front = None
        for frame in frames:
            front = _front(frame if front is None else pd.concat([front, frame]), measures)
        if front is not None:
            yield front
    return df.mapInPandas(prune, df.schema).repartition(1).mapInPandas(prune, df.schema)
