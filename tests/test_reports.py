"""Reports and analyses on small tables with answers worked out by hand; all rows are made up."""

import re

from podium.racing import laps, quality, reports, results
from podium.racing.presentation import touched_season_rows, touched_seasons
from podium.session import scoped_conf

RACE_RESULTS = (
    "race_year int, race_name string, race_id int, driver_name string, driver_nationality string, team string, "
    "grid int, position int, points float, race_time string, file_date string"
)


def race_results(spark):
    return spark.createDataFrame([
        (2000, "North", 1, "Ann", "X", "Red", 1, 2, 6.0, "+1", "d1"),
        (2000, "North", 1, "Bob", "Y", "Blue", 2, 1, 10.0, "1:00", "d1"),
        (2000, "North", 1, "Cy", "X", "Blue", 3, None, 0.0, None, "d1"),
        (2000, "South", 2, "Ann", "X", "Red", 1, 1, 10.0, "1:01", "d2"),
        (2001, "North", 3, "Bob", "Y", "Blue", 1, 1, 10.0, "1:02", "d1"),
    ], RACE_RESULTS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_one_race_is_listed_by_points(spark):
    found = reports.race_classification(race_results(spark), 2000, "North")
    assert rows(found, "place", "driver_name", "points") == [(1, "Bob", 10.0), (2, "Ann", 6.0), (3, "Cy", 0.0)]


def test_seasons_that_a_drop_touched_come_whole(spark):
    table = race_results(spark)
    assert rows(touched_seasons(table, "d2"), "race_year") == [(2000,)]
    assert rows(touched_season_rows(table, "d2"), "race_id", "driver_name") == [
        (1, "Ann"), (1, "Bob"), (1, "Cy"), (2, "Ann")]
    assert reports.season_results(table, 2001).count() == 1


def test_champions_and_standings_of_a_season(spark):
    drivers = reports.full_driver_standings(race_results(spark))
    teams = reports.full_constructor_standings(race_results(spark))
    assert rows(reports.season_champions(drivers, teams), "race_year", "kind", "name", "total_points", "wins") == [
        (2000, "constructor", "Red", 16.0, 1), (2000, "driver", "Ann", 16.0, 1),
        (2001, "constructor", "Blue", 10.0, 1), (2001, "driver", "Bob", 10.0, 1)]
    assert rows(reports.season_standings(drivers, 2001), "driver_name") == [("Bob",)]
    assert reports.standings_drift(drivers, drivers).isEmpty()


def test_points_by_nationality(spark):
    found = reports.points_by_nationality(race_results(spark))
    assert rows(found, "race_year", "driver_nationality", "points", "drivers", "result_rows") == [
        (2000, "X", 16.0, 2, 3), (2000, "Y", 10.0, 1, 1), (2001, "Y", 10.0, 1, 1)]


def test_results_are_counted_by_race_and_by_key(spark):
    table = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (2, 9), (2, 9), (2, 9)], "race_id int, driver_id int")
    assert rows(reports.results_per_race(table), "place", "race_id", "result_rows") == [(1, 2, 4), (2, 1, 3)]
    assert rows(reports.duplicate_result_keys(table), "place", "race_id", "driver_id", "row_count") == [
        (1, 1, 7, 2), (2, 2, 9, 3)]


def test_corrections_name_the_changed_columns(spark):
    sent = [(1, 5.0, None, "d1"), (1, 6.0, 3, "d2"), (1, 6.0, 3, "d3"), (2, 1.0, 1, "d1")]
    found = quality.result_corrections(spark.createDataFrame(sent, "resultId int, points float, rank int, file_date string"))
    assert rows(found, "result_id", "earlier_file_date", "later_file_date", "changed_columns") == [
        (1, "d1", "d2", ["points", "rank"]), (1, "d2", "d3", [])]


SEASON = "race_year int, date string, race_id int, driver_id int, position int, points float"


def test_longest_run_of_wins_is_the_earliest_of_equals(spark):
    won_by = {1: 1, 2: 1, 3: 2, 4: 1, 5: 1}
    table = [(2000, f"2000-01-0{r}", r, d, 1 if d == winner else 4, 0.0) for r, winner in won_by.items() for d in (1, 2, 3)]
    # Driver 4 wins two races with one in between that they do not enter.
    table += [(2001, f"2001-01-0{r}", r + 10, 4, 1, 0.0) for r in (1, 3)] + [(2001, None, 14, 4, 1, 0.0)]
    found = results.longest_winning_streaks(spark.createDataFrame(table, SEASON))
    assert rows(found, "driver_id", "wins", "first_race_id", "last_race_id") == [(1, 2, 1, 2), (2, 1, 3, 3), (4, 2, 11, 13)]


def test_namesakes_keep_their_own_points(spark):
    table = [(2000, "d", 1, 1, 1, 10.0), (2000, "d", 1, 2, 2, 6.0), (2000, "d", 2, 2, 1, 10.0), (2000, "d", 2, 3, 3, 4.0),
             (2001, "d", 3, 1, 1, 10.0)]
    names = spark.createDataFrame([(1, "Al Ott"), (2, "Al Ott"), (3, "al ott")], "driver_id int, driver_name string")
    found = results.namesake_seasons(spark.createDataFrame(table, SEASON), names)
    assert rows(found, "race_year", "driver_id", "drivers", "points", "wins") == [(2000, 1, 2, 10.0, 1), (2000, 2, 2, 16.0, 1)]


def test_stopping_first_passes_the_car_ahead(spark):
    # Places of drivers 1 to 4 at the end of laps 1 to 4.
    places = {1: [2, 3, 2, 1], 2: [1, 1, 3, 2], 3: [3, 2, 1, None], 4: [4, 4, 4, 3]}
    rounds = [(9, d, lap + 1, place) for d, laps_of in places.items() for lap, place in enumerate(laps_of) if place]
    stops = [(9, 1, "1", 2), (9, 2, "1", 3), (9, 3, "1", 4), (9, 4, "1", None), (9, 3, "2", 2)]
    found = laps.undercut_outcomes(
        spark.createDataFrame(rounds, "race_id int, driver_id int, lap int, position int"),
        spark.createDataFrame(stops, "race_id int, driver_id int, stop string, lap int"))
    assert rows(found, "driver_id", "stop_lap", "rival_id", "rival_stop_lap", "gained") == [(1, 2, 2, 3, True)]


def shuffle_keys(spark, build):
    """The columns by which each shuffle of a plan deals its rows, when no side is small enough to broadcast."""
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = build()._jdf.queryExecution().executedPlan().toString()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]


def test_undercuts_shuffle_laps_and_stops_once(spark):
    places = spark.createDataFrame([(9, 1, 1, 1)], "race_id int, driver_id int, lap int, position int").repartition("race_id")
    stops = spark.createDataFrame([(9, 1, 2)], "race_id int, driver_id int, lap int").repartition("race_id")
    assert shuffle_keys(spark, lambda: laps.undercut_outcomes(places, stops)) == [["race_id"], ["race_id"]]


def test_judging_rows_deals_them_out_by_race_and_driver_alone(spark):
    rounds = spark.createDataFrame([(1, 7, 1, "d1")], "raceId int, driverId int, lap int, file_date string")
    races = spark.createDataFrame([("d1", 1)], "file_date string, raceId int")
    drivers = spark.createDataFrame([("d1", 7)], "file_date string, driverId int")
    keys = shuffle_keys(spark, lambda: quality.judged_rows(rounds, ["raceId", "driverId", "lap"], races, drivers))
    assert {column for found in keys for column in found} == {"raceId", "driverId"}


def test_bad_rows_are_set_aside_and_good_ones_stored(spark, scratch):
    tables = {
        "raw_races": ([("d1", 1), ("d2", 1)], "file_date string, raceId int"),
        "raw_drivers": ([("d1", 7), ("d1", 8), ("d2", 7)], "file_date string, driverId int"),
        "raw_results": ([
            (1, 1, 7, "d1"), (1, 1, 7, "d1"), (2, 1, 7, "d1"), (3, 1, 9, "d1"), (4, 2, 8, "d1"), (None, 1, 8, "d1"),
            (1, 1, 7, "d2")], "resultId int, raceId int, driverId int, file_date string"),
        "raw_lap_times": ([(1, 7, 1, 90, "d1"), (1, 7, 1, 91, "d1"), (1, 7, 2, 92, "d1")],
                          "raceId int, driverId int, lap int, milliseconds int, file_date string"),
        "raw_pit_stops": ([], "raceId int, driverId int, stop string, file_date string"),
        "raw_qualifying": ([(1, 1, 7, "d1")], "qualifyId int, raceId int, driverId int, file_date string"),
    }
    tables = {name: spark.createDataFrame(*table) for name, table in tables.items()}
    found = quality.load_with_quarantine(tables, f"{scratch}/facts")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("raw_lap_times", "d1", 3, 0, 2, 1), ("raw_qualifying", "d1", 1, 0, 0, 1),
        ("raw_results", "d1", 6, 2, 3, 1), ("raw_results", "d2", 1, 0, 0, 1)]
    assert rows(spark.read.parquet(f"{scratch}/facts/stored/raw_results"), "resultId", "file_date") == [(1, "d2")]
    assert rows(spark.read.parquet(f"{scratch}/facts/quarantine/raw_results"), "resultId", "reason") == [
        (3, "unknown driver"), (4, "unknown race"), (None, "missing key")]
