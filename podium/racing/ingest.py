"""Loading jobs: each reads one drop of a raw dataset, conforms it and writes its table.

Dimensions (circuits, races, constructors, drivers) arrive as full snapshots and replace their
table. Facts (results, pit stops, lap times, qualifying) arrive as new or corrected rows and are
upserted by key into tables partitioned by ranges of ``race_id``, so a drop rewrites only those it has races of.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scalars import full_name, parse_date, parse_timestamp
from podium.operators.conform import keep_first, snake_case_columns, stamp_lineage
from podium.plans.warehouse import RUN_SETTINGS, StepHook, Warehouse, Write, run_levels
from podium.racing import tables as T
from podium.session import scoped_conf
from podium.sources.drops import Dataset, DropZone


def conform_circuits(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    """Renames to ``circuit_id, circuit_ref, latitude, longitude, altitude``; drops ``url``."""
    rows = raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return stamp_lineage(rows, data_source, file_date, now)


def conform_races(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    """Builds ``race_timestamp`` from date and time text (NULL if either is bad)."""
    rows = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        parse_timestamp("date", "time").alias("race_timestamp"),
    )
    return stamp_lineage(rows, data_source, file_date, now)


def conform_constructors(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    rows = raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
    )
    return stamp_lineage(rows, data_source, file_date, now)


def conform_drivers(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    """Flattens ``name`` into one text column and reads ``dob`` as a ``yyyy-MM-dd`` date."""
    rows = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        parse_date("dob").alias("dob"),
        "nationality",
    )
    return stamp_lineage(rows, data_source, file_date, now)


def conform_results(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    """One row per race and driver (lowest ``resultId``), snake_case names, no ``statusId``."""
    first = keep_first(raw, ["raceId", "driverId"], [F.col("resultId").asc_nulls_last()])
    rows = snake_case_columns(first.drop("statusId"))
    return stamp_lineage(rows, data_source, file_date, now)


def conform_facts(raw: DataFrame, data_source: str, file_date: str, now: datetime | None = None) -> DataFrame:
    """Pit stops, lap times and qualifying: snake_case names, values unchanged."""
    return stamp_lineage(snake_case_columns(raw), data_source, file_date, now)


SNAPSHOTS = (
    (T.CIRCUITS_RAW, T.CIRCUITS, conform_circuits),
    (T.RACES_RAW, T.RACES, conform_races),
    (T.CONSTRUCTORS_RAW, T.CONSTRUCTORS, conform_constructors),
    (T.DRIVERS_RAW, T.DRIVERS, conform_drivers),
)
UPSERTS = (
    (T.RESULTS_RAW, T.RESULTS, conform_results),
    (T.PIT_STOPS_RAW, T.PIT_STOPS, conform_facts),
    (T.LAP_TIMES_RAW, T.LAP_TIMES, conform_facts),
    (T.QUALIFYING_RAW, T.QUALIFYING, conform_facts),
)
LOADS = SNAPSHOTS + UPSERTS


def load_write(
    spark: SparkSession, wh: Warehouse, zone: DropZone, dataset: Dataset, file_date: str,
    data_source: str = "", now: datetime | None = None, null_safe: bool = False,
) -> Write:
    """The journaled write that loads one dataset of drop ``file_date`` into its table."""
    for raw_ds, spec, conform in LOADS:
        if raw_ds.name == dataset.name:
            break
    else:
        raise KeyError(dataset.name)

    def build():
        rows = conform(zone.read(spark, raw_ds, file_date), data_source, file_date, now)
        if spec.keys:
            return wh.upsert_rows(spec, rows, null_safe=null_safe)
        return "full", rows

    return Write(spec.name, spec, build)


def ingest(
    spark: SparkSession, wh: Warehouse, zone: DropZone, dataset: Dataset, file_date: str,
    data_source: str = "", now: datetime | None = None, null_safe: bool = False,
    run_id: str | None = None, on_step: StepHook | None = None,
) -> str:
    """Loads one dataset of one drop; returns ``ok`` or ``failed`` (merge conflict, table kept)."""
    write = load_write(spark, wh, zone, dataset, file_date, data_source, now, null_safe)
    with scoped_conf(spark, RUN_SETTINGS):
        return wh.commit(write, run_id=run_id, on_step=on_step)


def ingest_batch(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "",
    now: datetime | None = None, run_id: str | None = None, on_step: StepHook | None = None,
) -> DataFrame:
    """Loads all eight datasets of a drop; one row per table with source and stored row counts."""
    writes = [load_write(spark, wh, zone, raw, file_date, data_source, now) for raw, _, _ in LOADS]
    run_levels(wh, [writes], run_id, on_step)
    report = [
        (spec.name, zone.read(spark, raw_ds, file_date).count(), wh.row_count(spec))
        for raw_ds, spec, _ in LOADS
    ]
    return spark.createDataFrame(
        report, "table_name STRING, source_rows BIGINT, stored_rows BIGINT"
    )


def replace_result_partitions(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "",
    now: datetime | None = None, run_id: str | None = None,
) -> str:
    """Loads a results drop by replacing every race partition it holds, whole.

    Races absent from the drop are untouched; a late single row replaces its whole race.
    """
    def build():
        rows = conform_results(zone.read(spark, T.RESULTS_RAW, file_date), data_source, file_date, now)
        return "partitions", wh.with_neighbours(T.RESULTS, rows)

    with scoped_conf(spark, RUN_SETTINGS):
        return wh.commit(Write("results_replace", T.RESULTS, build), run_id)


def drop_and_append_results(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "",
    now: datetime | None = None, run_id: str | None = None,
) -> str:
    """Repeatable reload: drops the stored partitions of the drop's races, then appends its rows.

    The partitions go only when the new rows are staged; a reload that breaks off is finished on opening.
    """
    def build():
        rows = conform_results(zone.read(spark, T.RESULTS_RAW, file_date), data_source, file_date, now)
        return "reload", wh.with_neighbours(T.RESULTS, rows)

    with scoped_conf(spark, RUN_SETTINGS):
        return wh.commit(Write("results_append", T.RESULTS, build), run_id)
