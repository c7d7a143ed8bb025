"""How seasons were won: when a title was decided, who could still win it, and driver ratings.

``results`` and ``races`` are processed tables; ``race_days`` names each race's
season and calendar date, as many races have no start time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.processed import ProcessedState, resolve_feed
from paddock.plans.processed_sql import PROCESSED_TABLES_SQL

START_RATING = 1500.0


def race_days(state: ProcessedState) -> DataFrame:
    """``race_id``, ``race_year`` and ``race_date`` of every processed race."""
    rows = state.feed("races").select("raceId", "year", "date", "file_date")
    return resolve_feed("races", rows).select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date"))


def title_decided(results: DataFrame, days: DataFrame) -> DataFrame:
    """Per season: the race after which nobody could still catch the leader, and that leader.

    The leader has to be ahead of every other driver by more than the season's highest
    score in one race times the races to come. Only the driver with most points in the
    end can get there and, as scores are never negative, stays there; so it suffices to
    follow that driver's total and the best total among all others. Seasons level at
    the top have NULL. Windows over a season hold one row per race.
    """
    race = ["race_year", "race_date", "race_id"]
    scores = results.join(days, "race_id").groupBy(*race, "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("score"))
    finals = scores.groupBy("race_year", "driver_id").agg(F.sum("score").alias("total"), F.max("score").alias("most"))
    seasons = finals.groupBy("race_year").agg(
        F.max_by("driver_id", F.struct("total", "driver_id")).alias("champion_id"), F.max("most").alias("top"))

    career = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id")
    totals = scores.withColumn("total", F.sum("score").over(career)).join(seasons, "race_year")
    own = F.col("driver_id").eqNullSafe(F.col("champion_id"))
    standing = totals.groupBy(*race, "champion_id", "top").agg(
        F.max(F.when(own, F.col("total"))).alias("own"), F.max(F.when(~own, F.col("total"))).alias("rival"))
    so_far = Window.partitionBy("race_year").orderBy("race_date", "race_id")
    lead = F.coalesce(F.max("own").over(so_far), F.lit(0.0)) - F.coalesce(F.max("rival").over(so_far), F.lit(0.0))
    run = standing.select("race_year", "race_id", "champion_id", "top", lead.alias("lead"),
                          F.row_number().over(so_far).cast("bigint").alias("run"),
                          F.count(F.lit(1)).over(Window.partitionBy("race_year")).alias("races"))
    decided = F.col("lead") > F.col("top") * (F.col("races") - F.col("run"))
    first = run.groupBy("race_year").agg(
        F.count(F.lit(1)).alias("races"), F.min(F.when(decided, F.struct("run", "race_id", "champion_id"))).alias("_at"))
    return first.select("race_year", "races", F.col("_at.run").alias("decided_after"),
                        F.col("_at.race_id").alias("decided_race_id"), F.col("_at.champion_id").alias("champion_id"))


def _furthest(steps: np.ndarray, chance: np.ndarray, left: int) -> int:
    """A sum of ``left`` random steps that is exceeded with a probability below 1e-15 (Chernoff's bound)."""
    top, tilt = int(steps[chance > 0].max()), np.geomspace(1e-7, 10, 200)
    growth = tilt * top + np.log(np.exp(np.outer(tilt, steps - top).clip(None, 0)) @ chance)
    return min(left * top, int(np.ceil(((left * growth + 36) / tilt).min())))


def _chances(drivers: pd.DataFrame) -> pd.DataFrame:
    """Chances of one season's drivers, from how often each of them scored how much.

    Points are counted in steps of the largest unit that all scores share. A driver's final total is
    spread as the own scores folded with themselves once per race to come. Sharing the top with k
    others counts 1 / (k + 1), which is the mean of t ** k over t from 0 to 1; so the product of all
    others' chances to stay below, or to be level times t, is averaged over t.

    Only totals from the one that somebody is sure to reach up to the highest possible one decide the title.
    Drivers are taken one at a time, so memory depends on that range and not on their number.
    """
    run, left = int(drivers["run"].iloc[0]), int(drivers["races"].iloc[0] - drivers["run"].iloc[0])
    scores = [np.rint(np.asarray(s, float) * 1000).astype(np.int64) for s in drivers["scores"]]
    unit = max(1, int(np.gcd.reduce(np.concatenate(scores))))
    scores = [s // unit for s in scores]
    now = np.array([s @ n for s, n in zip(scores, drivers["times"])])
    # Races without a result score 0.
    steps = [np.append(s, 0) for s in scores]
    odds = [np.append(n, run - np.sum(n)) / run for n in drivers["times"]]
    lows = now - [_furthest(-s, p, left) for s, p in zip(steps, odds)]
    highs = now + [_furthest(s, p, left) for s, p in zip(steps, odds)]
    totals = np.arange(lows.max(), highs.max() + 1)
    ties, shares = np.polynomial.legendre.leggauss(24)
    ties = (ties[:, None] + 1) / 2

    def final(i: int) -> tuple[np.ndarray, np.ndarray]:
        """Per total that counts: the driver's chance to end on it, and the logarithms of staying below or level."""
        size = int(highs[i] - lows[i]) + 1
        once = np.zeros(size)
        np.add.at(once, steps[i] % size, odds[i])
        # Sums beyond the bounds are as good as impossible, so folding may wrap around.
        own = np.roll(np.fft.irfft(np.fft.rfft(once) ** left, size), -int((lows[i] - now[i]) % size)).clip(0)
        own = np.append(own / own.sum(), 0)
        at = (totals - lows[i]).clip(None, size)
        below = (np.cumsum(own) - own)[at]
        return own[at], np.log((below + ties * own[at]).clip(1e-300))

    rivals = np.flatnonzero(highs >= totals[0])
    everyone = sum(final(i)[1] for i in rivals)
    chance = np.zeros(len(scores))
    for i in rivals:
        own, stays = final(i)
        chance[i] = shares / 2 @ (np.exp(everyone - stays) @ own)
    return pd.DataFrame({"race_year": drivers["race_year"], "driver_id": drivers["driver_id"],
                         "points": now * unit / 1000, "chance": chance / chance.sum()})


def title_chances(results: DataFrame, days: DataFrame, share: float = 0.5) -> DataFrame:
    """Each driver's chance of the title after the first ``share`` of a season's races.

    In every race to come, each driver repeats the score of one of the races run, all equally likely.
    Drivers without a result so far do not count; those who end level share the title. Spark reduces
    every driver to how often each score was reached, so a season's group holds a few rows a driver
    however many races there are.
    """
    race = ["race_year", "race_date", "race_id"]
    scores = results.join(days, "race_id").groupBy(*race, "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("score"))
    season = Window.partitionBy("race_year")
    order = scores.select(*race).distinct().select(
        "race_year", "race_id", F.row_number().over(season.orderBy("race_date", "race_id")).alias("place"),
        F.count(F.lit(1)).over(season).alias("races")).withColumn("run", F.ceil(F.col("races") * F.lit(share)))
    so_far = scores.drop("race_year").join(order.where("place <= run"), "race_id")
    reached = so_far.groupBy("race_year", "races", "run", "driver_id", "score").agg(F.count(F.lit(1)).alias("n"))
    drivers = reached.groupBy("race_year", "races", "run", F.col("driver_id").cast("string").alias("driver_id")).agg(
        F.collect_list(F.struct("score", "n")).alias("_of")).select(
        "race_year", "races", "run", "driver_id", F.col("_of.score").alias("scores"), F.col("_of.n").alias("times"))
    return drivers.groupBy("race_year").applyInPandas(
        _chances, "race_year int, driver_id string, points double, chance double").withColumn(
        "driver_id", F.col("driver_id").cast("bigint"))


def _rate_season(entries: pd.DataFrame, step: float) -> pd.DataFrame:
    """Ratings of one season, race by race."""
    drivers, who = np.unique(entries["driver_id"].to_numpy(), return_inverse=True)
    rating, peak = np.full(len(drivers), START_RATING), np.full(len(drivers), -np.inf)
    order = entries["position_order"].to_numpy()
    for at in entries.reset_index(drop=True).groupby(["race_date", "race_id"], sort=True).indices.values():
        own, place = who[at], order[at]
        if len(own) > 1:
            score = (place[:, None] < place) + 0.5 * (place[:, None] == place)
            expected = 1 / (1 + 10 ** ((rating[own] - rating[own][:, None]) / 400))
            gain = score - expected
            np.fill_diagonal(gain, 0)
            rating[own] += step / (len(own) - 1) * gain.sum(axis=1)
        peak[own] = np.maximum(peak[own], rating[own])
    return pd.DataFrame({"race_year": entries["race_year"].iloc[0], "driver_id": drivers, "rating": rating,
                         "races": np.bincount(who, minlength=len(drivers)), "peak": peak})


def season_elo_ratings(results: DataFrame, days: DataFrame, step: float = 32.0) -> DataFrame:
    """Elo-style rating of every driver within each season, from head-to-head places in every race.

    All start a season at 1500. A race compares each pair of its drivers and moves a
    rating by ``step`` times the mean surprise. A driver counts once per race, with the
    best place; a missing place is behind all others. Each rating depends on the race
    before, so a season is one ordered pass; seasons run side by side.
    """
    last = F.lit(2**31 - 1)
    entries = results.join(days, "race_id").groupBy("race_year", "race_date", "race_id", "driver_id").agg(
        F.min(F.coalesce("position_order", last)).alias("position_order"))
    return entries.groupBy("race_year").applyInPandas(
        lambda season: _rate_season(season, step),
        "race_year int, driver_id bigint, rating double, races bigint, peak double")


# The title race on a full grid of races and drivers: after each race, the leader's margin over the next driver.
TITLE_DECIDED_SQL = f"""
WITH {PROCESSED_TABLES_SQL},
days AS (SELECT DISTINCT raceId AS race_id, date AS race_date FROM races
         QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) = 1),
s AS (SELECT race_year, race_date, race_id, driver_id, sum(coalesce(points, 0)::DOUBLE) AS score
      FROM p_results JOIN p_races USING (race_id) JOIN days USING (race_id) GROUP BY ALL),
r AS (SELECT race_year, race_id, row_number() OVER (PARTITION BY race_year ORDER BY race_date, race_id) AS run,
             count(*) OVER (PARTITION BY race_year) AS races
      FROM (SELECT DISTINCT race_year, race_date, race_id FROM s)),
top AS (SELECT race_year, max(score) AS top FROM s GROUP BY race_year),
grid AS (SELECT r.*, d.driver_id, sum(coalesce(s.score, 0)) OVER (PARTITION BY r.race_year, d.driver_id ORDER BY run) AS total
         FROM r JOIN (SELECT DISTINCT race_year, driver_id FROM s) d USING (race_year)
         LEFT JOIN s ON s.race_id = r.race_id AND s.driver_id = d.driver_id),
margins AS (SELECT race_year, race_id, run, races, arg_max(driver_id, total) AS leader,
                   max(total) - coalesce(list_sort(list(total), 'DESC')[2], 0) AS lead
            FROM grid GROUP BY ALL),
hit AS (SELECT race_year, min(run) AS run FROM margins JOIN top USING (race_year)
        WHERE lead > top * (races - run) GROUP BY race_year)
SELECT t.race_year, (SELECT max(races) FROM r WHERE r.race_year = t.race_year) AS races, m.run AS decided_after,
       m.race_id AS decided_race_id, m.leader AS champion_id
FROM top t LEFT JOIN hit USING (race_year) LEFT JOIN margins m ON m.race_year = t.race_year AND m.run = hit.run
"""
