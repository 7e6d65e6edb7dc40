"""Presentation jobs: widened results, season standings and scored top-ten finishes.

Each job reads the processed tables after a drop's loads and writes one presentation table.
Standings recompute only the seasons a drop touched: one new or corrected result can move
every rank of its season, and no other season.
"""

from __future__ import annotations

import threading
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.scalars import position_score, truncate_to_int
from podium.operators.conform import load_time
from podium.plans.warehouse import TableSpec, Warehouse, Write
from podium.racing import tables as T


def results_by_driver(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
    constructors: DataFrame, now: datetime | None = None,
) -> DataFrame:
    """Results joined to race, circuit, driver and team, with driver_id; rows lacking any match are dropped."""
    r = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date",
    )
    ra = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), "circuit_id",
    )
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    d = drivers.select(
        "driver_id", F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    )
    t = constructors.select("constructor_id", F.col("name").alias("team"))
    joined = (
        r.join(ra, "race_id").join(c, "circuit_id").join(d, "driver_id").join(t, "constructor_id")
    )
    return joined.select(
        "race_id", "driver_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
        "points", "position", "file_date", load_time(now).alias("created_date"),
    )


def widen_results(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
    constructors: DataFrame, now: datetime | None = None,
) -> DataFrame:
    """Results as race_results stores them, where drivers go by name."""
    return results_by_driver(results, races, circuits, drivers, constructors, now).drop("driver_id")


def season_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Points (DOUBLE, NULL if all NULL) and wins (rows with position 1) per group."""
    return rows.groupBy(*keys).agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
    )


def rank_within(df: DataFrame, partition: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Rank per ``partition``; ties share a rank and the next rank skips (1, 1, 3)."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(partition).orderBy(*order)))


def standings(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Season totals ranked by points then wins, both descending, NULL totals last."""
    totals = season_totals(rows, keys)
    return rank_within(
        totals, "race_year", [F.col("total_points").desc_nulls_last(), F.col("wins").desc()]
    )


def drop_rows(table: DataFrame, file_date: str) -> DataFrame:
    """Rows last written by drop ``file_date``; files that it did not write are skipped by their statistics."""
    return table.where(F.col("file_date") == file_date)


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons of the rows last written by drop ``file_date``."""
    return drop_rows(race_results, file_date).select("race_year").distinct()


def touched_season_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """All rows, from any drop, of the seasons the drop touched; NULL seasons never match.

    The touched seasons are few (bounded by the number of seasons), so they become a literal
    list that Parquet row-group statistics use to skip other seasons' files.
    """
    seasons = [
        r[0] for r in touched_seasons(race_results, file_date)
        .where(F.col("race_year").isNotNull()).collect()
    ]
    return race_results.where(F.col("race_year").isin(seasons))


def race_results_write(
    wh: Warehouse, file_date: str, now: datetime | None = None
) -> Write:
    def build():
        results = drop_rows(wh.read(T.RESULTS), file_date)
        rows = widen_results(
            results, wh.read(T.RACES), wh.read(T.CIRCUITS), wh.read(T.DRIVERS),
            wh.read(T.CONSTRUCTORS), now,
        )
        return wh.upsert_rows(T.RACE_RESULTS, rows)

    return Write(T.RACE_RESULTS.name, T.RACE_RESULTS, build)


class SeasonRows:
    """The touched seasons' race_results rows of one drop, read once for both standings jobs."""

    def __init__(self, wh: Warehouse, file_date: str):
        self.wh, self.file_date = wh, file_date
        self._rows: DataFrame | None = None
        self._lock = threading.Lock()

    def get(self) -> DataFrame:
        with self._lock:
            if self._rows is None:
                self._rows = touched_season_rows(
                    self.wh.read(T.RACE_RESULTS), self.file_date
                ).persist(StorageLevel.MEMORY_AND_DISK)
            return self._rows

    def release(self) -> None:
        if self._rows is not None:
            self._rows.unpersist()


def _standings_write(
    wh: Warehouse, spec: TableSpec, keys: list[str], file_date: str, shared: SeasonRows | None = None
) -> Write:
    def build():
        rows = (shared or SeasonRows(wh, file_date)).get()
        return wh.upsert_rows(spec, standings(rows, keys))

    return Write(spec.name, spec, build)


DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality"]


def season_refresh_write(wh: Warehouse, spec: TableSpec, keys: list[str], file_date: str) -> Write:
    """Recomputes the touched seasons whole and replaces their partitions (no stale rows)."""
    def build():
        rows = standings(touched_season_rows(wh.read(T.RACE_RESULTS), file_date), keys)
        return "partitions", rows

    return Write(spec.name, spec, build)


def driver_standings_write(wh: Warehouse, file_date: str, shared: SeasonRows | None = None) -> Write:
    return _standings_write(wh, T.DRIVER_STANDINGS, DRIVER_KEYS, file_date, shared)


def constructor_standings_write(wh: Warehouse, file_date: str, shared: SeasonRows | None = None) -> Write:
    return _standings_write(wh, T.CONSTRUCTOR_STANDINGS, ["race_year", "team"], file_date, shared)


def scored_finishes(
    spark: SparkSession, wh: Warehouse, file_date: str
) -> DataFrame:
    """Top-ten finishes of one drop, scored on one scale for all seasons, 10 for a win down to 1.

    Finishes without a stored race, driver or team are left out. Stored points lose their halves,
    since the scored table keeps whole points.
    """
    finishes = drop_rows(wh.read(T.RESULTS), file_date).where(F.col("position").between(1, 10)).select(
        "race_id", "driver_id", "constructor_id", "position",
        truncate_to_int("points").alias("points"), position_score("position").alias("calculated_points"),
    )
    seasons = wh.read(T.RACES).select("race_id", "race_year")
    names = wh.read(T.DRIVERS).select("driver_id", F.col("name").alias("driver_name"))
    teams = wh.read(T.CONSTRUCTORS).select("constructor_id", F.col("name").alias("team_name"))
    for lookup, key in ((seasons, "race_id"), (names, "driver_id"), (teams, "constructor_id")):
        finishes = finishes.join(lookup, key)
    return finishes.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points")


def calculated_race_results_write(
    spark: SparkSession, wh: Warehouse, file_date: str, now: datetime | None = None,
) -> Write:
    def build():
        return wh.merge_columns_rows(
            T.CALCULATED_RACE_RESULTS, scored_finishes(spark, wh, file_date),
            ["position", "points", "calculated_points"], now,
        )

    return Write(T.CALCULATED_RACE_RESULTS.name, T.CALCULATED_RACE_RESULTS, build)
