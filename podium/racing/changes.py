"""What later drops change in rows that earlier ones stored: standings rows and names."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.upsert import final_state
from podium.plans.warehouse import Warehouse, Write
from podium.racing import tables as T
from podium.racing.drops import process_drops
from podium.racing.presentation import results_by_driver
from podium.racing.reports import rebuild_constructor_standings, rebuild_driver_standings
from podium.session import materialize, new_work_folder
from podium.sources.drops import DropZone

CHANGE_SCHEMA = ("file_date STRING, table_name STRING, race_year INT, name STRING, nationality STRING, "
                 "total_points DOUBLE, wins BIGINT, rank INT, copies BIGINT")
#: What a race result shows; two results that agree in all of it are the same to a reader.
SHOWN = ("race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
         "driver_nationality", "team", "points", "position")


def all_standings(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows of both standings tables in common columns; a table that is not stored has none."""
    no_nationality = F.lit(None).cast("string")
    parts = []
    for spec, name, nationality in (
        (T.DRIVER_STANDINGS, F.col("driver_name"), F.col("driver_nationality")),
        (T.CONSTRUCTOR_STANDINGS, F.col("team"), no_nationality),
    ):
        rows = wh.read(spec) if wh.exists(spec) else spark.createDataFrame([], spec.ddl)
        parts.append(rows.select(
            F.lit(spec.name).alias("table_name"), "race_year", name.alias("name"),
            nationality.alias("nationality"), "total_points", "wins", "rank"))
    return parts[0].unionByName(parts[1])


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``copies``: those gained, or lost if negative.

    NULL equals NULL. Both sides meet in one aggregation, so no key is needed.
    """
    signed = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return signed.groupBy(*before.columns).agg(F.sum("copies").alias("copies")).where(F.col("copies") != 0)


def standings_change_feed(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_dates: list[str], data_source: str = "",
) -> DataFrame:
    """Processes drops in ascending date order; the standings rows that each took away and brought.

    A copy of the standings kept elsewhere follows by adding ``copies`` of every row; it never has
    to read the tables again. A drop whose standings did not change gives no row.
    """
    if not file_dates:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    feed = new_work_folder(spark, "standings-changes")
    # Later drops replace the files of the tables, so each state is kept until the next one is there.
    known = materialize(all_standings(spark, wh), "standings")

    def note(file_date: str, outcomes: dict[str, str]) -> None:
        nonlocal known
        now = materialize(all_standings(spark, wh), "standings")
        changes = row_changes(known, now).withColumn("file_date", F.lit(file_date))
        changes.coalesce(1).write.mode("append").parquet(feed)
        known = now

    process_drops(spark, wh, zone, file_dates, data_source, on_drop=note)
    return spark.read.schema(CHANGE_SCHEMA).parquet(feed)


def refresh_stored_names(spark: SparkSession, wh: Warehouse, now: datetime | None = None) -> DataFrame:
    """Brings race_results up to the names that drivers, teams, races and circuits have now.

    Each drop writes the names of its day into the results it delivers, so a renamed team keeps its
    old name in older races. This rebuilds race_results from the latest stored result of each race
    and driver, and both standings from that. Returns one row per result; ``stale`` marks those that
    race_results did not show in this form before. Called again, after a stop too, it ends the same.
    """
    latest = final_state(wh.read(T.RESULTS), ["race_id", "driver_id"], "file_date", [F.col("result_id")])
    rows = materialize(results_by_driver(
        latest, wh.read(T.RACES), wh.read(T.CIRCUITS), wh.read(T.DRIVERS), wh.read(T.CONSTRUCTORS), now,
    ), "current-results")
    stored = wh.read(T.RACE_RESULTS).select(*[F.col(c).alias(f"stored_{c}") for c in SHOWN]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in SHOWN])
    report = materialize(rows.join(stored, same, "left").select(
        "race_id", "driver_id", *SHOWN[1:], F.col("stored_race_id").isNull().alias("stale")), "refreshed-names")
    wh.commit(Write("race_results_refresh", T.RACE_RESULTS, lambda: ("full", rows)))
    rebuild_driver_standings(spark, wh)
    rebuild_constructor_standings(spark, wh)
    return report
