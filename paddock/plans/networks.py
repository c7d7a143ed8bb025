"""Drivers compared across teams and eras, through everyone they raced with.

Both measures solve a large sparse system of equations over a graph. The graph and
the unknowns are tables; every round is a join and a sum, and is checkpointed, so
lineage stays short and nothing is gathered on Spark's driver but a few totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import position_score
from paddock.session import ensure_checkpoint_dir


def driver_car_effects(results: DataFrame, races: DataFrame, weight: float = 10.0, error: float = 1e-6) -> DataFrame:
    """How drivers would score in an average car, and their cars with an average driver.

    A result's score (11 - position in the top ten, else 0) is explained as mean + driver + car, where
    a car is one team in one season. The effects minimise the squared errors plus ``weight`` times all
    squared effects. Cars are eliminated from the equations, which leaves one unknown per driver;
    conjugate gradients solve for these. As the system is at least ``weight`` times the identity, the residual
    bounds the error, and rounds end once that is below ``error``.
    """
    ensure_checkpoint_dir(results.sparkSession)
    score = F.when(F.col("position").between(1, 10), position_score("position", 11)).otherwise(0).cast("double")
    rows = results.filter("constructor_id IS NOT NULL").join(races.select("race_id", "race_year"), "race_id")
    links = rows.groupBy("driver_id", "constructor_id", "race_year").agg(
        F.count("*").alias("n"), F.sum(score).alias("score")).checkpoint()
    mean, total = links.agg(F.sum("score") / F.sum("n"), F.sum("n")).first()
    car = ["constructor_id", "race_year"]
    result = "driver_id", "results", "avg_score", "driver_score", "car_score"
    if not total:
        return links.select("driver_id", F.col("n").alias("results"), *(F.col("score").alias(c) for c in result[2:]))
    links = links.withColumn("score", F.col("score") - mean * F.col("n"))

    def cars(effects: DataFrame | None) -> DataFrame:
        """Best effect of every car for given driver effects (none: all zero)."""
        known = links if effects is None else links.join(effects, "driver_id")
        left = F.col("score") if effects is None else F.col("score") - F.col("n") * F.col("effect")
        return known.groupBy(*car).agg((F.sum(left) / (F.sum("n") + weight)).alias("car"))

    def reduced(direction: DataFrame) -> DataFrame:
        """The driver equations, cars eliminated, applied to ``p``."""
        shared = links.join(direction.select("driver_id", "p"), "driver_id").select("driver_id", *car, "n", (
            F.col("n") * F.col("p")).alias("np"))
        through = shared.groupBy(*car).agg((F.sum("np") / (F.sum("n") + weight)).alias("car"))
        return shared.join(through, car).groupBy("driver_id").agg(
            F.sum(F.col("np") - F.col("n") * F.col("car")).alias("own"))

    start = links.join(cars(None), car).groupBy("driver_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("score") - F.col("n") * F.col("car")).alias("r"))
    scaled = F.col("r") / (F.col("n") + weight)
    state = start.select("driver_id", "n", F.lit(0.0).alias("effect"), "r", scaled.alias("p")).checkpoint()
    rz, rr = state.agg(F.sum(F.col("r") * scaled), F.sum(F.col("r") * F.col("r"))).first()
    while rr ** 0.5 > weight * error:
        product = state.join(reduced(state), "driver_id").withColumn("q", F.col("own") + weight * F.col("p")).checkpoint()
        step = rz / product.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = product.select("driver_id", "n", (F.col("effect") + step * F.col("p")).alias("effect"),
                               (F.col("r") - step * F.col("q")).alias("r"), "p")
        after, rr = moved.agg(F.sum(F.col("r") * scaled), F.sum(F.col("r") * F.col("r"))).first()
        state, rz = moved.withColumn("p", scaled + after / rz * F.col("p")), after

    effects = state.select("driver_id", "effect").checkpoint()
    return links.join(effects, "driver_id").join(cars(effects), car).groupBy("driver_id").agg(
        F.sum("n").alias("results"), (F.sum("score") / F.sum("n") + mean).alias("avg_score"),
        (F.max("effect") + mean).alias("driver_score"), (F.sum(F.col("n") * F.col("car")) / F.sum("n") + mean).alias("car_score"))


def driver_strength_network(results: DataFrame, follow: float = 0.85, error: float = 1e-4) -> DataFrame:
    """Strength of every driver, passed on along defeats: beating the strong counts more than beating the weak.

    Each driver shares ``follow`` of its strength among those who beat it, by how often they did;
    unbeaten drivers share theirs among all. A driver counts once per race, with its best place, and equal
    places beat neither. Each round shrinks the remaining error by ``follow`` at least, so the last change bounds it;
    rounds end when it is below ``error`` of the smallest possible strength.
    """
    ensure_checkpoint_dir(results.sparkSession)
    places = results.groupBy("race_id", "driver_id").agg(F.min("position_order").alias("place"))
    a, b = places.alias("a"), places.alias("b")
    # Pairs within a race: a race has a bounded number of drivers.
    wins = a.join(b, (F.col("a.race_id") == F.col("b.race_id")) & (F.col("a.place") < F.col("b.place"))).groupBy(
        F.col("a.driver_id").alias("winner"), F.col("b.driver_id").alias("loser")).agg(F.count("*").alias("times")).checkpoint()
    beaten = wins.groupBy(F.col("winner").alias("driver_id")).agg(F.sum("times").alias("beaten"))
    lost = wins.groupBy(F.col("loser").alias("driver_id")).agg(F.sum("times").alias("lost"))
    drivers = places.groupBy("driver_id").agg(F.count("*").alias("races")).join(beaten, "driver_id", "left").join(
        lost, "driver_id", "left").na.fill(0, ["beaten", "lost"]).checkpoint()
    n = drivers.count()
    shares = wins.join(drivers.select(F.col("driver_id").alias("loser"), "lost"), "loser").select(
        "winner", "loser", (F.col("times") / F.col("lost")).alias("share")).repartition("loser").persist()
    state, change = drivers.select("driver_id", "lost", F.lit(1.0).alias("strength")), float("inf")
    while n and change * follow / (1 - follow) > error * (1 - follow):
        free = state.agg(F.sum(F.when(F.col("lost") == 0, F.col("strength")).otherwise(0.0))).first()[0]
        gained = shares.join(state, shares.loser == state.driver_id).select(
            F.col("winner").alias("driver_id"), (F.col("share") * F.col("strength")).alias("gain"))
        sums = gained.groupBy("driver_id").agg(F.sum("gain").alias("gain"))
        after = state.join(sums, "driver_id", "left").select(
            "driver_id", "lost", F.col("strength").alias("before"),
            (1 - follow + follow * (F.coalesce("gain", F.lit(0.0)) + free / n)).alias("strength")).checkpoint()
        change = after.agg(F.sum(F.abs(F.col("strength") - F.col("before")))).first()[0]
        state = after.drop("before")
    shares.unpersist()
    return drivers.join(state.select("driver_id", "strength"), "driver_id").select(
        "driver_id", "races", "beaten", "lost", "strength")
