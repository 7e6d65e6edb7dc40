"""Analysis jobs over a raw archive folder, each a function of (spark, folder).

``folder`` holds the raw tables as Parquet (``raw_results.parquet`` and so on), every drop of
each dataset tagged with its ``file_date``. Jobs derive their inputs with
:mod:`podium.racing.archive` and return a DataFrame; only the driver history keeps a table of
its own, under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.warehouse import Warehouse, Write
from podium.racing import archive as A
from podium.racing import tables as T
from podium.racing import graphs as G
from podium.racing import laps as L
from podium.racing import models as M
from podium.racing import quality as Q
from podium.racing import results as R
from podium.session import new_work_folder


def _laps(spark, folder):
    return A.kept_laps(A.read_raw(spark, folder, "raw_lap_times"))


def _stops(spark, folder):
    return A.kept_stops(A.read_raw(spark, folder, "raw_pit_stops"))


def _races(spark, folder):
    return A.latest_races(A.read_raw(spark, folder, "raw_races"))


def _results(spark, folder):
    return A.stored_results(A.read_raw(spark, folder, "raw_results"))


def _season_results(spark, folder):
    return A.results_with_races(_results(spark, folder), _races(spark, folder))


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return L.fastest_lap_per_race(_laps(spark, folder))


def driver_race_lap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.driver_race_lap_stats(_laps(spark, folder))


def laps_led(spark: SparkSession, folder: str) -> DataFrame:
    return L.laps_led(_laps(spark, folder))


def lap_position_gains(spark: SparkSession, folder: str) -> DataFrame:
    return L.lap_position_gains(_laps(spark, folder))


def gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    return L.gap_to_leader(_laps(spark, folder))


def stint_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return L.stint_analysis(_laps(spark, folder), _stops(spark, folder))


def lap_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return L.lap_time_outliers(_laps(spark, folder))


def approx_heavy_lap_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return L.heavy_lap_drivers(_laps(spark, folder))


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.lap_time_quantiles(_laps(spark, folder), _races(spark, folder))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.pit_stop_summary(_stops(spark, folder))


def fastest_pit_stops_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return L.fastest_pit_stops_per_season(_stops(spark, folder), _races(spark, folder))


def pit_duration_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return L.pit_duration_mismatch(A.read_raw(spark, folder, "raw_pit_stops"))


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    return L.qualifying_gap_to_pole(A.kept_qualifying(A.read_raw(spark, folder, "raw_qualifying")))


def places_gained(spark: SparkSession, folder: str) -> DataFrame:
    return R.places_gained(_results(spark, folder))


def grid_position_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return R.grid_position_outcomes(_results(spark, folder))


def constructor_points_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.constructor_points_share(_season_results(spark, folder))


def approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_drivers_per_season(_season_results(spark, folder))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.driver_career_summary(_season_results(spark, folder))


def constructor_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.constructor_season_summary(_season_results(spark, folder))


def circuit_most_wins(spark: SparkSession, folder: str) -> DataFrame:
    return R.circuit_most_wins(_season_results(spark, folder))


def championship_progression(spark: SparkSession, folder: str) -> DataFrame:
    return R.championship_progression(_season_results(spark, folder), _races(spark, folder))


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return R.teammate_head_to_head(_season_results(spark, folder))


def qualifying_vs_finish(spark: SparkSession, folder: str) -> DataFrame:
    qualifying = A.kept_qualifying(A.read_raw(spark, folder, "raw_qualifying"), require_driver=True)
    return R.qualifying_vs_finish(qualifying, _results(spark, folder))


def race_weekend_summary(spark: SparkSession, folder: str) -> DataFrame:
    qualifying = A.kept_qualifying(A.read_raw(spark, folder, "raw_qualifying"))
    return R.race_weekend_summary(_season_results(spark, folder), qualifying, _laps(spark, folder))


def results_vs_lap_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.results_vs_lap_counts(_results(spark, folder), _laps(spark, folder))


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results checked against the dimension snapshots of the last drop."""
    dims = Q.read_tables(spark, folder, ("raw_races", "raw_circuits", "raw_drivers", "raw_constructors"))
    last = {name: df.where(F.col("file_date") == df.agg(F.max("file_date")).first()[0]) for name, df in dims.items()}
    return R.orphan_results(
        _results(spark, folder),
        last["raw_races"].select(F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id")),
        last["raw_circuits"].select(F.col("circuitId").alias("circuit_id")),
        last["raw_drivers"].select(F.col("driverId").alias("driver_id")),
        last["raw_constructors"].select(F.col("constructorId").alias("constructor_id")),
    )


def longest_winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return R.longest_winning_streaks(_season_results(spark, folder))


def namesake_seasons(spark: SparkSession, folder: str) -> DataFrame:
    names = A.latest_driver_names(A.read_raw(spark, folder, "raw_drivers"))
    return R.namesake_seasons(_season_results(spark, folder), names)


def undercut_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return L.undercut_outcomes(_laps(spark, folder), _stops(spark, folder))


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the facts of all drops into a new folder under the session's shared folder."""
    return Q.load_with_quarantine(Q.read_tables(spark, folder), new_work_folder(spark, "quarantined-load"))


def late_results(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_results(A.read_raw(spark, folder, "raw_results"))


def result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return Q.result_corrections(A.read_raw(spark, folder, "raw_results"))


def driver_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned driver history table, merged drop by drop in date order.

    The table lives in a warehouse under the session's shared folder; each drop's merge is a
    journaled, staged rewrite of the (small) history table.
    """
    raw = A.read_raw(spark, folder, "raw_drivers")
    dates = [r[0] for r in raw.select("file_date").distinct().orderBy("file_date").collect()]
    wh = Warehouse(spark, new_work_folder(spark, "history"))
    for file_date in dates:
        def build(file_date=file_date):
            history = wh.read(T.DRIVER_HISTORY) if wh.exists(T.DRIVER_HISTORY) else None
            return "full", Q.merge_driver_history(history, Q.driver_snapshot(raw, file_date), file_date)
        wh.commit(Write(f"history_{file_date.replace('-', '')}", T.DRIVER_HISTORY, build))
    return wh.read(T.DRIVER_HISTORY)


def dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dimension_changes(Q.read_tables(spark, folder, tuple(Q.DIMENSION_IDS)))


def drop_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.drop_row_counts(Q.read_tables(spark, folder))


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Checks the latest drop."""
    tables = Q.read_tables(spark, folder)
    last = tables["raw_results"].agg(F.max("file_date")).first()[0]
    return Q.null_key_rows(tables, last)


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.teammate_components(_season_results(spark, folder))


def driver_and_car_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return R.driver_and_car_ratings(_season_results(spark, folder))


def driver_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return G.driver_pagerank(_season_results(spark, folder))


def finish_position_model(spark: SparkSession, folder: str) -> DataFrame:
    qualifying = A.kept_qualifying(A.read_raw(spark, folder, "raw_qualifying"))
    return M.finish_position_model(_season_results(spark, folder), qualifying)


def retirement_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.retirement_risk_model(_season_results(spark, folder))


def lap_time_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return M.lap_time_forecast(_laps(spark, folder), _stops(spark, folder), _races(spark, folder))
