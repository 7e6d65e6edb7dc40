"""Declarations of the racing archive: eight raw datasets, twelve stored tables and the driver history."""

from __future__ import annotations

from podium.plans.warehouse import TableSpec
from podium.sources.drops import Dataset

# -- raw datasets, as each drop delivers them ------------------------------------------------

CIRCUITS_RAW = Dataset(
    "circuits", "circuits.csv", "csv",
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    {"header": "true"},
)
RACES_RAW = Dataset(
    "races", "races.csv", "csv",
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date STRING, "
    "time STRING, url STRING",
    {"header": "true"},
)
CONSTRUCTORS_RAW = Dataset(
    "constructors", "constructors.json", "json",
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
)
DRIVERS_RAW = Dataset(
    "drivers", "drivers.json", "json",
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING",
)
RESULTS_RAW = Dataset(
    "results", "results.json", "json",
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed FLOAT, statusId STRING",
)
PIT_STOPS_RAW = Dataset(
    "pit_stops", "pit_stops.json", "json",
    "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
    "milliseconds INT",
    {"multiLine": "true"},
)
LAP_TIMES_RAW = Dataset(
    "lap_times", "lap_times", "csv",
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
)
QUALIFYING_RAW = Dataset(
    "qualifying", "qualifying", "json",
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING",
    {"multiLine": "true"},
)

RAW_DATASETS = (
    CIRCUITS_RAW, RACES_RAW, CONSTRUCTORS_RAW, DRIVERS_RAW,
    RESULTS_RAW, PIT_STOPS_RAW, LAP_TIMES_RAW, QUALIFYING_RAW,
)

# -- stored tables ------------------------------------------------------------------------

# Race ids that share a folder. A race has a few dozen results and stops and under two thousand laps, and a
# folder should hold some hundred thousand rows: a late row costs a rewrite of its folder, but files cost more.
RACES_A_FOLDER = 16_384
LAP_RACES_A_FOLDER = 256

LINEAGE = (("data_source", "STRING"), ("file_date", "STRING"), ("ingestion_date", "TIMESTAMP"))


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    return tuple(tuple(part.strip().split(" ", 1)) for part in spec.split(","))


CIRCUITS = TableSpec(
    "processed", "circuits",
    _cols("circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
          "latitude DOUBLE, longitude DOUBLE, altitude INT") + LINEAGE,
)
RACES = TableSpec(
    "processed", "races",
    _cols("race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
          "race_timestamp TIMESTAMP") + LINEAGE,
    partition="race_year",
)
CONSTRUCTORS = TableSpec(
    "processed", "constructors",
    _cols("constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING") + LINEAGE,
)
DRIVERS = TableSpec(
    "processed", "drivers",
    _cols("driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, "
          "nationality STRING") + LINEAGE,
)
RESULTS = TableSpec(
    "processed", "results",
    _cols("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
          "grid INT, position INT, position_text STRING, position_order INT, points FLOAT, "
          "laps INT, time STRING, milliseconds INT, fastest_lap INT, rank INT, "
          "fastest_lap_time STRING, fastest_lap_speed FLOAT") + LINEAGE,
    partition="race_id", keys=("result_id", "race_id"), width=RACES_A_FOLDER,
)
PIT_STOPS = TableSpec(
    "processed", "pit_stops",
    _cols("race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
          "milliseconds INT") + LINEAGE,
    partition="race_id", keys=("race_id", "driver_id", "stop"), width=RACES_A_FOLDER,
)
LAP_TIMES = TableSpec(
    "processed", "lap_times",
    _cols("race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
          "milliseconds INT") + LINEAGE,
    partition="race_id", keys=("race_id", "driver_id", "lap"), width=LAP_RACES_A_FOLDER,
)
QUALIFYING = TableSpec(
    "processed", "qualifying",
    _cols("qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
          "number INT, position INT, q1 STRING, q2 STRING, q3 STRING") + LINEAGE,
    partition="race_id", keys=("qualify_id", "race_id"), width=RACES_A_FOLDER,
)
RACE_RESULTS = TableSpec(
    "presentation", "race_results",
    _cols("race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
          "circuit_location STRING, driver_name STRING, driver_number INT, "
          "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
          "points FLOAT, position INT, file_date STRING, created_date TIMESTAMP"),
    partition="race_id", keys=("driver_name", "race_id"), width=RACES_A_FOLDER,
)
DRIVER_STANDINGS = TableSpec(
    "presentation", "driver_standings",
    _cols("race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
          "wins BIGINT, rank INT"),
    partition="race_year", keys=("driver_name", "race_year"),
)
CONSTRUCTOR_STANDINGS = TableSpec(
    "presentation", "constructor_standings",
    _cols("race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"),
    partition="race_year", keys=("team", "race_year"),
)
CALCULATED_RACE_RESULTS = TableSpec(
    "presentation", "calculated_race_results",
    _cols("race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
          "position INT, points INT, calculated_points INT, created_date TIMESTAMP, "
          "updated_date TIMESTAMP"),
    keys=("driver_id", "race_id"),
)

DRIVER_HISTORY = TableSpec(
    "presentation", "driver_history",
    _cols("driver_id BIGINT, version INT, valid_from STRING, valid_to STRING, driver_ref STRING, "
          "number INT, code STRING, forename STRING, surname STRING, dob STRING, "
          "nationality STRING, url STRING"),
    keys=("driver_id", "version"),
)

PROCESSED_TABLES = (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING,
)
PRESENTATION_TABLES = (
    RACE_RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS, CALCULATED_RACE_RESULTS,
)
ALL_TABLES = PROCESSED_TABLES + PRESENTATION_TABLES
