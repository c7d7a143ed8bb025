"""Where a driver's pace changed during a race, from lap times alone."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_cut(times: list[int], penalty: int) -> list[int]:
    """Ends of the phases of successive laps with the lowest total cost.

    A phase costs ``penalty`` plus the sum of differences from its median. Equal cuts: fewest phases, then the longest
    first one, and so on. Worked out from the last lap back. Joining two phases never lowers their
    differences, so an end that is dearer than a cut in between is never looked at again.
    """
    n = len(times)
    cost, phases, first_end = [0] * (n + 1), [0] * (n + 1), [n] * (n + 1)  # of the best cut from each lap on
    # Per end of a phase still looked at: its lap times in order, their differences plus the cost from the end on, the end.
    open_ends: list[list] = []
    for at in range(n - 1, -1, -1):
        x = times[at]
        lowest, fewest, chosen = cost[at + 1], phases[at + 1], at + 1  # a phase of this lap alone
        for entry in open_ends:
            laps, total, end = entry
            half = len(laps) >> 1
            if x > laps[half]:
                total += x - laps[half]
                entry[1] = total
            elif x < laps[~half]:  # the lower of two middle lap times
                total += laps[~half] - x
                entry[1] = total
            insort(laps, x)
            if total <= lowest and (total < lowest or phases[end] < fewest or phases[end] == fewest and end > chosen):
                lowest, fewest, chosen = total, phases[end], end
        open_ends.append([[x], cost[at + 1], at + 1])
        cost[at], phases[at], first_end[at] = lowest + penalty, fewest + 1, chosen
        bound = lowest + penalty
        open_ends = [entry for entry in open_ends if entry[1] <= bound]
    ends, at = [], 0
    while at < n:
        at = first_end[at]
        ends.append(at)
    return ends


def race_pace_phases(laps: DataFrame, penalty_ms: int = 10_000) -> DataFrame:
    """One row per phase of steady pace of every driver in every race.

    ``median_ms`` is the smallest lap time that at least half of the phase's laps don't exceed. Laps without a time
    are left out, and the laps around a missing one count as successive. A higher ``penalty_ms`` gives fewer phases.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for race, driver, numbers, times in frame.itertuples(index=False):
                numbers, times, start = numbers.tolist(), times.tolist(), 0
                for phase, end in enumerate(best_cut(times, penalty_ms), 1):
                    own = sorted(times[start:end])
                    rows.append((race, driver, phase, numbers[start], numbers[end - 1], len(own), own[(len(own) - 1) // 2]))
                    start = end
            yield pd.DataFrame(rows, columns=["race_id", "driver_id", "phase", "first_lap", "last_lap", "laps", "median_ms"])

    # A driver's laps of one race: a bounded list.
    driven = laps.filter("milliseconds IS NOT NULL").groupBy("race_id", "driver_id").agg(
        F.array_sort(F.collect_list(F.struct("lap", "milliseconds"))).alias("laps"))
    return driven.select("race_id", "driver_id", "laps.lap", "laps.milliseconds").mapInPandas(
        cut, "race_id long, driver_id long, phase int, first_lap int, last_lap int, laps long, median_ms int")
