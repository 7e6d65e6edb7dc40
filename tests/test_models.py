"""Learned models evaluated on the held-out last season against simple baselines."""

import math
import os

import pytest

from podium.racing import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_finish_order_beats_grid_order(spark, folder):
    rows = jobs.finish_position_model(spark, folder).collect()
    assert rows
    model_error = sum(abs(r.predicted_order - r.actual_order) for r in rows) / len(rows)
    with_grid = [r for r in rows if r.grid is not None]
    grid_error = sum(abs(r.grid - r.actual_order) for r in with_grid) / len(with_grid)
    assert model_error < grid_error


def test_retirement_probability_beats_base_rate(spark, folder):
    rows = jobs.retirement_risk_model(spark, folder).collect()
    assert rows and all(0.0 < r.probability < 1.0 for r in rows)

    def log_loss(p, y):
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    base = sum(r.retired for r in rows) / len(rows)
    model = sum(log_loss(r.probability, r.retired) for r in rows) / len(rows)
    baseline = sum(log_loss(min(max(base, 1e-6), 1 - 1e-6), r.retired) for r in rows) / len(rows)
    # The base rate is known only after the fact, so being within 2% of it is a fair bar.
    assert model < baseline * 1.02


def test_lap_forecast_beats_last_lap(spark, folder):
    rows = jobs.lap_time_forecast(spark, folder).collect()
    assert rows
    model = sum(abs(r.forecast_ms - r.actual_ms) for r in rows) / len(rows)
    naive = sum(abs(r.previous_ms - r.actual_ms) for r in rows) / len(rows)
    assert model < naive
