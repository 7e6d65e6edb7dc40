"""Standings changes and renamed drivers and teams, on three small drops (made up for the tests)."""

import pytest
from podium.racing import tables as T
from podium.racing.changes import  row_changes
from podium.racing.reports import full_constructor_standings, full_driver_standings, standings_drift


def test_repeated_and_null_rows_are_counted(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "b")], "a INT, b STRING")
    after = spark.createDataFrame([(1, None), (2, "b"), (3, None)], "a INT, b STRING")
    assert {tuple(r) for r in row_changes(before, after).collect()} == {(1, None, -1), (3, None, 1)}
