"""Graph measures, pace phases, best-driver search and breakdowns against plain versions on small rows made up here."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paddock import jobs
from paddock.operators.skyline import unsurpassed
from paddock.plans import analysis, networks, phases, reports
from paddock.streaming import timing
from tests.conftest import assert_same_rows, duck

RESULTS = "race_id long, driver_id long, constructor_id long, position int, position_order int"


def made_up_results(seed: int, races: int, drivers: int) -> list[tuple]:
    r = random.Random(seed)
    rows = []
    for race in range(races):
        # Eras overlap by a few drivers only.
        field = r.sample(range(race // 4 * 3, race // 4 * 3 + drivers), drivers - 2)
        for place, driver in enumerate(field, 1):
            rows.append((race, driver, r.choice([1, 2, 3, None]), place if r.random() < 0.8 else None, place - place % 5 // 4))
        rows.append((race, field[0], 2, None, 99))
    return rows


def test_effects_equal_a_dense_solution(spark):
    rows = made_up_results(1, 30, 12)
    races = spark.createDataFrame([(i, 2000 + i // 7) for i in range(29)], "race_id long, race_year int")
    got = {r.driver_id: r for r in networks.driver_car_effects(spark.createDataFrame(rows, RESULTS), races).collect()}
    used = [(d, (c, race // 7), 11 - p if p and p <= 10 else 0) for race, d, c, p, _ in rows if c and race < 29]
    names = sorted({x[0] for x in used}), sorted({x[1] for x in used})
    a = np.zeros((len(used), sum(map(len, names))))
    for i, (d, c, _) in enumerate(used):
        a[i, names[0].index(d)] = a[i, len(names[0]) + names[1].index(c)] = 1
    y = np.array([x[2] for x in used], float)
    x = np.linalg.solve(a.T @ a + 10 * np.eye(a.shape[1]), a.T @ (y - y.mean()))
    assert sorted(got) == names[0]
    for k, d in enumerate(names[0]):
        own = a[:, k] > 0
        car = a[own, len(names[0]):] @ x[len(names[0]):]
        assert (got[d].results, got[d].avg_score) == (own.sum(), pytest.approx(y[own].mean()))
        assert got[d].driver_score == pytest.approx(y.mean() + x[k], abs=1e-5)
        assert got[d].car_score == pytest.approx(y.mean() + car.mean(), abs=1e-5)
    assert networks.driver_car_effects(spark.createDataFrame([], RESULTS), races).collect() == []


def test_strengths_equal_a_dense_solution(spark):
    rows = made_up_results(2, 24, 9)
    got = {r.driver_id: r for r in networks.driver_strength_network(spark.createDataFrame(rows, RESULTS)).collect()}
    place = {}
    for race, d, _, _, o in rows:
        place[race, d] = min(o, place.get((race, d), o))
    ids = sorted({d for _, d in place})
    w = np.zeros((len(ids), len(ids)))
    for (r1, a), (r2, b) in combinations(place, 2):
        if r1 == r2 and place[r1, a] != place[r2, b]:
            first, last = (a, b) if place[r1, a] < place[r2, b] else (b, a)
            w[ids.index(first), ids.index(last)] += 1
    lost = w.sum(axis=0)
    m = np.where(lost > 0, w / np.maximum(lost, 1), 1 / len(ids))
    s = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    races = Counter(d for _, d in place)
    for k, d in enumerate(ids):
        assert (got[d].races, got[d].beaten, got[d].lost) == (races[d], w[k].sum(), lost[k])
        assert got[d].strength == pytest.approx(s[k], rel=1e-4)
    assert networks.driver_strength_network(spark.createDataFrame([], RESULTS)).collect() == []


def test_phases_equal_every_possible_cut():
    r = random.Random(3)
    cost = lambda x: sum(abs(t - sorted(x)[(len(x) - 1) // 2]) for t in x)
    for _ in range(300):
        times, penalty = [r.choice([70, 71, 74, 90, 130]) for _ in range(r.randint(1, 9))], r.choice([0, 1, 5, 40])
        cuts = ([*c, len(times)] for n in range(len(times)) for c in combinations(range(1, len(times)), n))
        best = min(cuts, key=lambda ends: (
            sum(penalty + cost(times[a:b]) for a, b in zip([0, *ends], ends)), len(ends), [-e for e in ends]))
        assert phases.best_cut(times, penalty) == best, (times, penalty)


def test_phases_name_laps_and_medians(spark):
    laps = [(1, 5, n, t) for n, t in ((1, 90_000), (2, 90_500), (4, 91_000), (5, 150_000), (6, 151_000), (7, None))]
    got = phases.race_pace_phases(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, milliseconds int"))
    assert [tuple(r) for r in got.collect()] == [(1, 5, 1, 1, 4, 3, 90_500), (1, 5, 2, 5, 6, 2, 150_000)]


def test_unsurpassed_rows_equal_a_double_loop(spark):
    r = random.Random(4)
    rows = [(i, r.randint(0, 6), r.randint(1, 4), r.randint(0, 6), r.randint(1, 4)) for i in range(300)]
    better = lambda o, x: (a := o[1] * x[2] - x[1] * o[2], b := o[3] * x[4] - x[3] * o[4]) and min(a, b) >= 0 < max(a, b)
    table = spark.createDataFrame(rows, "id long, a long, b long, c long, d long").repartition(5)
    got = {x.id for x in unsurpassed(table, [("a", "b"), ("c", "d")]).collect()}
    assert got == {x[0] for x in rows if not any(better(o, x) for o in rows)}


@pytest.mark.parametrize("job, sql", [(jobs.unsurpassed_drivers, analysis.UNSURPASSED_DRIVERS_SQL),
                                      (jobs.points_breakdown, reports.POINTS_BREAKDOWN_SQL),
                                      (jobs.live_pit_laps, timing.LIVE_PIT_LAPS_SQL)])
def test_jobs_match_their_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), duck(sf0001).execute(sql).df())
