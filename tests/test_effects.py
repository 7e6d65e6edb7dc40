import random

import numpy as np

from podium.operators.effects import two_way_effects


def test_effects_equal_the_direct_solution(spark):
    rng = random.Random(3)
    rows = [(d, rng.randrange(6), 2020 + rng.randrange(3), rng.randrange(1, 21)) for d in range(25) for _ in range(rng.randrange(1, 12))]
    rows += [(99, 77, 2021, 5)]  # a driver and a car that meet nobody else
    mean, drivers, cars = two_way_effects(
        spark.createDataFrame(rows, "driver int, team int, year int, finish int"), "finish", ["driver"], ["team", "year"])
    names = sorted({("d", r[0]) for r in rows}) + sorted({("t", r[1], r[2]) for r in rows})
    design = np.zeros((len(rows), len(names)))
    for i, (d, t, y, _) in enumerate(rows):
        design[i, names.index(("d", d))] = design[i, names.index(("t", t, y))] = 1
    finish = np.array([r[3] for r in rows], float)
    direct = np.linalg.solve(design.T @ design + np.eye(len(names)), design.T @ (finish - finish.mean()))
    found = {("d", r.driver): (r.effect, r.n) for r in drivers.collect()} | {("t", r.team, r.year): (r.effect, r.n) for r in cars.collect()}
    assert abs(mean - finish.mean()) < 1e-12 and found.keys() == set(names)
    for name, effect, times in zip(names, direct, design.sum(0), strict=True):
        assert abs(found[name][0] - effect) < 1e-9 and found[name][1] == times


def test_effects_of_no_rows_and_of_equal_values(spark):
    rows = spark.createDataFrame([(1, 1, 4), (2, 1, 4)], "a int, b int, v int")
    mean, first, second = two_way_effects(rows, "v", ["a"], ["b"])
    assert mean == 4 and [r.effect for r in first.union(second).collect()] == [0, 0, 0]
    mean, first, second = two_way_effects(rows.limit(0), "v", ["a"], ["b"])
    assert mean == 0 and first.count() == second.count() == 0
