"""Inputs derived from the raw archive: every drop of every dataset, tagged with file_date.

Analyses read these instead of replaying the drops one by one:

* kept laps, stops and qualifying rows: the latest version of each natural key;
* the latest row of each race (season, circuit, date);
* the stored results table as the drop-by-drop loads leave it, computed in one pass
  (:func:`stored_results`).

Lap-level inputs are hash-partitioned by race once, so every per-race or per-driver window
downstream runs without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scalars import full_name
from podium.operators.conform import keep_first, snake_case_columns
from podium.operators.upsert import final_state

RAW_TABLES = (
    "raw_circuits", "raw_races", "raw_constructors", "raw_drivers",
    "raw_results", "raw_pit_stops", "raw_lap_times", "raw_qualifying",
)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw table of the archive in ``folder`` (a Parquet file or folder named after it)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def kept_laps(raw_lap_times: DataFrame) -> DataFrame:
    """Laps with driver and time; per (race, driver, lap) the latest drop, then the least time and position."""
    laps = raw_lap_times.where(F.col("driverId").isNotNull() & F.col("milliseconds").isNotNull())
    kept = keep_first(
        laps.repartition("raceId"), ["raceId", "driverId", "lap"],
        [F.col("file_date").desc(), F.col("milliseconds").asc(), F.col("position").asc_nulls_last()],
    )
    return snake_case_columns(kept)


def kept_stops(raw_pit_stops: DataFrame) -> DataFrame:
    """Stops with driver and time; per (race, driver, stop) the latest drop, then the least time and lap."""
    stops = raw_pit_stops.where(F.col("driverId").isNotNull() & F.col("milliseconds").isNotNull())
    kept = keep_first(
        stops.repartition("raceId"), ["raceId", "driverId", "stop"],
        [F.col("file_date").desc(), F.col("milliseconds").asc(), F.col("lap").asc_nulls_last()],
    )
    return snake_case_columns(kept)


def kept_qualifying(raw_qualifying: DataFrame, require_driver: bool = False) -> DataFrame:
    """Qualifying rows with a race; per qualifyId the latest drop."""
    rows = raw_qualifying.where(F.col("raceId").isNotNull())
    if require_driver:
        rows = rows.where(F.col("driverId").isNotNull())
    kept = keep_first(rows, ["qualifyId"], [F.col("file_date").desc()], tiebreak=False)
    return snake_case_columns(kept)


def latest_races(raw_races: DataFrame) -> DataFrame:
    """Each race's row from the latest drop: race_id, race_year, circuit_id, date, name."""
    latest = keep_first(raw_races, ["raceId"], [F.col("file_date").desc()], tiebreak=False)
    return latest.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
        F.col("circuitId").alias("circuit_id"), "date", "name",
    )


def latest_driver_names(raw_drivers: DataFrame) -> DataFrame:
    """Each driver's full name in the latest drop that lists them: driver_id, driver_name."""
    latest = keep_first(raw_drivers, ["driverId"], [F.col("file_date").desc()], tiebreak=False)
    return latest.select(
        F.col("driverId").alias("driver_id"), full_name("name.forename", "name.surname").alias("driver_name")
    )


def stored_results(raw_results: DataFrame, through: str | None = None) -> DataFrame:
    """The results table after loading every drop through ``through`` in date order.

    Each drop keeps one row per race and driver (lowest resultId); the upsert by
    (resultId, raceId) then leaves, per key, the row of the latest drop that kept it. Within a
    drop that key is unique, so the sequential loads reduce to one shuffle on the key.
    """
    rows = raw_results if through is None else raw_results.where(F.col("file_date") <= through)
    # Both steps group within a race, so one hash partitioning by race serves them and the
    # later join to races. Rows equal in (file_date, resultId) are copies, so ties need no
    # tiebreak and only the columns used downstream are read.
    by_race = rows.repartition("raceId")
    per_drop = keep_first(by_race, ["file_date", "raceId", "driverId"], [F.col("resultId").asc()], tiebreak=False)
    final = final_state(per_drop, ["resultId", "raceId"], "file_date")
    return snake_case_columns(final.drop("statusId"))


def results_with_races(results: DataFrame, races: DataFrame) -> DataFrame:
    """Stored results of races present in the latest race rows, with season, circuit and date."""
    return results.join(races.drop("name"), "race_id")


# DuckDB views of the same inputs, over the raw tables registered under their own names.
KEPT_LAPS_SQL = """
kept_laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, lap
      ORDER BY file_date DESC, milliseconds ASC, position ASC NULLS LAST, time ASC NULLS FIRST) AS rn
    FROM raw_lap_times WHERE driverId IS NOT NULL AND milliseconds IS NOT NULL)
  WHERE rn = 1)"""

KEPT_STOPS_SQL = """
kept_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY raceId, driverId, stop
      ORDER BY file_date DESC, milliseconds ASC, lap ASC NULLS LAST, time ASC NULLS FIRST) AS rn
    FROM raw_pit_stops WHERE driverId IS NOT NULL AND milliseconds IS NOT NULL)
  WHERE rn = 1)"""

KEPT_QUALIFYING_SQL = """
kept_qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) AS rn
    FROM raw_qualifying WHERE raceId IS NOT NULL)
  WHERE rn = 1)"""

LATEST_RACES_SQL = """
latest_races AS (
  SELECT raceId AS race_id, year AS race_year, circuitId AS circuit_id, date, name
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM raw_races)
  WHERE rn = 1)"""

STORED_RESULTS_SQL = """
stored_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC) AS rn2
    FROM (
      SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
      FROM raw_results)
    WHERE rn = 1)
  WHERE rn2 = 1)"""

SEASON_RESULTS_SQL = """
season_results AS (
  SELECT r.*, lr.race_year, lr.circuit_id, lr.date
  FROM stored_results r JOIN latest_races lr ON r.race_id = lr.race_id)"""
