"""Analyses of stored results: careers, seasons, teams, circuits and cross-checks.

Inputs are the stored results table (or its one-pass equivalent from the archive) and the
latest row of each race; see :mod:`podium.racing.archive`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.effects import two_way_effects
from podium.racing.archive import (
    KEPT_LAPS_SQL, KEPT_QUALIFYING_SQL, LATEST_RACES_SQL, SEASON_RESULTS_SQL, STORED_RESULTS_SQL,
)

WITH_SEASONS = f"WITH {STORED_RESULTS_SQL}, {LATEST_RACES_SQL}, {SEASON_RESULTS_SQL}"


def places_gained(results: DataFrame) -> DataFrame:
    """grid - position_order for grid starts; NULL for pit-lane (grid 0) or unknown grid."""
    return results.select(
        "result_id", "race_id", "driver_id", "grid", "position_order",
        F.when(F.col("grid") > 0, F.col("grid") - F.col("position_order")).alias("gained"),
    )


PLACES_GAINED_SQL = f"""WITH {STORED_RESULTS_SQL}
SELECT result_id, race_id, driver_id, grid, position_order,
       CASE WHEN grid > 0 THEN grid - position_order END AS gained
FROM stored_results"""


def constructor_points_share(season_results: DataFrame) -> DataFrame:
    team = season_results.groupBy("race_year", "constructor_id").agg(
        F.sum(F.col("points").cast("double")).alias("points")
    )
    season = F.sum("points").over(Window.partitionBy("race_year"))
    return team.withColumn("season_points", season).withColumn(
        "share",
        F.when(F.col("season_points") != 0, F.col("points") / F.col("season_points")),
    )


CONSTRUCTOR_POINTS_SHARE_SQL = f"""{WITH_SEASONS},
t AS (SELECT race_year, constructor_id, sum(CAST(points AS DOUBLE)) AS points
      FROM season_results GROUP BY race_year, constructor_id)
SELECT race_year, constructor_id, points,
       sum(points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(points) OVER (PARTITION BY race_year) <> 0
            THEN points / sum(points) OVER (PARTITION BY race_year) END AS share
FROM t"""


def distinct_drivers_per_season(season_results: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct drivers per season from mergeable HyperLogLog sketches, and exact row counts.

    With 2^12 buckets the relative error is about 1.6%; small sets are held as exact lists of
    hashed values, so small counts come out exact.
    """
    return season_results.groupBy("race_year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).cast("double").alias("drivers"),
        F.count(F.lit(1)).alias("results"),
    )


def driver_career_summary(season_results: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and seasons of every driver; several entries in a race are one start."""
    per_race = season_results.groupBy("driver_id", "race_id").agg(
        F.min("position").alias("best"),
        F.sum(F.col("points").cast("double")).alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    return per_race.groupBy("driver_id").agg(
        F.count("race_id").alias("starts"),
        F.count_if(F.col("best") == 1).alias("wins"),
        F.count_if(F.col("best") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
    )


DRIVER_CAREER_SUMMARY_SQL = f"""{WITH_SEASONS}
SELECT driver_id, count(DISTINCT race_id) AS starts,
       count(DISTINCT CASE WHEN position = 1 THEN race_id END) AS wins,
       count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN race_id END) AS podiums,
       sum(CAST(points AS DOUBLE)) AS points,
       min(race_year) AS first_season, max(race_year) AS last_season
FROM season_results GROUP BY driver_id"""


def constructor_season_summary(season_results: DataFrame) -> DataFrame:
    return (
        season_results.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
            F.count_if(F.col("position").isNull()).cast("bigint").alias("retirements"),
            F.sum(F.col("points").cast("double")).alias("points"),
        )
        .withColumn("retirement_rate", F.col("retirements") / F.col("entries"))
        .select("race_year", "constructor_id", "entries", "wins", "retirements", "retirement_rate", "points")
    )


CONSTRUCTOR_SEASON_SUMMARY_SQL = f"""{WITH_SEASONS}
SELECT race_year, constructor_id, count(*) AS entries,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position IS NULL THEN 1 END) AS retirements,
       count(CASE WHEN position IS NULL THEN 1 END) / count(*) AS retirement_rate,
       sum(CAST(points AS DOUBLE)) AS points
FROM season_results GROUP BY race_year, constructor_id"""


def circuit_most_wins(season_results: DataFrame) -> DataFrame:
    wins = (
        season_results.where(F.col("position") == 1)
        .groupBy("circuit_id", "driver_id")
        .agg(F.countDistinct("race_id").alias("wins"))
    )
    best = F.max("wins").over(Window.partitionBy("circuit_id"))
    return wins.withColumn("_best", best).where(F.col("wins") == F.col("_best")).drop("_best")


CIRCUIT_MOST_WINS_SQL = f"""{WITH_SEASONS},
w AS (SELECT circuit_id, driver_id, count(DISTINCT race_id) AS wins
      FROM season_results WHERE position = 1 GROUP BY circuit_id, driver_id)
SELECT circuit_id, driver_id, wins FROM w
WHERE wins = (SELECT max(wins) FROM w w2 WHERE w2.circuit_id IS NOT DISTINCT FROM w.circuit_id)"""


def championship_progression(season_results: DataFrame, races: DataFrame) -> DataFrame:
    """Running points per driver through each season, races ordered by date text then id."""
    order = races.select(
        "race_id",
        F.row_number().over(Window.partitionBy("race_year").orderBy("date", "race_id")).cast("int").alias("race_order"),
    )
    per_race = season_results.groupBy("race_year", "driver_id", "race_id").agg(
        F.sum(F.col("points").cast("double")).alias("points")
    )
    running = (
        Window.partitionBy("race_year", "driver_id").orderBy("race_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.join(order, "race_id").select(
        "race_year", "driver_id", "race_id", "race_order", "points",
        F.sum("points").over(running).alias("cumulative_points"),
    )


CHAMPIONSHIP_PROGRESSION_SQL = f"""{WITH_SEASONS},
o AS (SELECT race_id, CAST(row_number() OVER (PARTITION BY race_year ORDER BY date ASC NULLS FIRST, race_id) AS INT) AS race_order
      FROM latest_races),
p AS (SELECT race_year, driver_id, race_id, sum(CAST(points AS DOUBLE)) AS points
      FROM season_results GROUP BY race_year, driver_id, race_id)
SELECT p.race_year, p.driver_id, p.race_id, o.race_order, p.points,
       sum(p.points) OVER (PARTITION BY p.race_year, p.driver_id ORDER BY o.race_order
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM p JOIN o ON p.race_id = o.race_id"""


def teammate_head_to_head(season_results: DataFrame) -> DataFrame:
    """Pairwise finishes of teammates per season and team (driver_a < driver_b).

    Pairs form inside one race and team, a group of two or three entries, so the self-join
    stays linear in the number of results.
    """
    finishes = season_results.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("finish")
    )
    a = finishes.select("race_year", "race_id", "constructor_id",
                        F.col("driver_id").alias("driver_a"), F.col("finish").alias("fa"))
    b = finishes.select("race_id", "constructor_id",
                        F.col("driver_id").alias("driver_b"), F.col("finish").alias("fb"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races_together"),
        F.count_if(F.col("fa") < F.col("fb")).cast("bigint").alias("a_ahead"),
        F.count_if(F.col("fb") < F.col("fa")).cast("bigint").alias("b_ahead"),
    )


TEAMMATE_HEAD_TO_HEAD_SQL = f"""{WITH_SEASONS},
f AS (SELECT race_year, race_id, constructor_id, driver_id, min(position_order) AS finish
      FROM season_results GROUP BY race_year, race_id, constructor_id, driver_id)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races_together,
       count(CASE WHEN a.finish < b.finish THEN 1 END) AS a_ahead,
       count(CASE WHEN b.finish < a.finish THEN 1 END) AS b_ahead
FROM f a JOIN f b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
WHERE a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id"""


def qualifying_vs_finish(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    q = qualifying.select("race_id", "driver_id", "qualify_id", F.col("position").alias("qualify_position"))
    r = results.select("race_id", "driver_id", "result_id", "grid", "position_order")
    return q.join(r, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "qualify_id", "result_id", "qualify_position", "grid", "position_order",
        (F.col("position_order") - F.col("qualify_position")).alias("delta"),
    )


QUALIFYING_VS_FINISH_SQL = f"""WITH {STORED_RESULTS_SQL}, {KEPT_QUALIFYING_SQL}
SELECT q.race_id, q.driver_id, q.qualify_id, r.result_id, q.position AS qualify_position,
       r.grid, r.position_order, r.position_order - q.position AS delta
FROM kept_qualifying q JOIN stored_results r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
WHERE q.driver_id IS NOT NULL"""


def race_weekend_summary(season_results: DataFrame, qualifying: DataFrame, laps: DataFrame) -> DataFrame:
    """Winner, pole sitter and fastest lap of every race with a stored result."""
    winner = F.min(F.when(F.col("position") == 1, F.struct("result_id", "driver_id")))
    races = season_results.groupBy("race_id").agg(
        F.first("race_year").alias("race_year"), winner["driver_id"].alias("winner_id"))
    poles = (
        qualifying.where(F.col("position") == 1)
        .groupBy("race_id").agg(F.min_by("driver_id", "qualify_id").alias("pole_id"))
    )
    fastest = laps.groupBy("race_id").agg(F.min(F.struct("milliseconds", "driver_id")).alias("_f")).select(
        "race_id", F.col("_f.driver_id").alias("fastest_lap_id"), F.col("_f.milliseconds").alias("fastest_lap_ms")
    )
    return (
        races.join(poles, "race_id", "left")
        .join(fastest, "race_id", "left")
        .select("race_id", "race_year", "winner_id", "pole_id", "fastest_lap_id", "fastest_lap_ms")
    )


RACE_WEEKEND_SUMMARY_SQL = f"""{WITH_SEASONS}, {KEPT_QUALIFYING_SQL}, {KEPT_LAPS_SQL},
rc AS (SELECT race_id, any_value(race_year) AS race_year FROM season_results GROUP BY race_id),
w AS (SELECT race_id, arg_min(driver_id, result_id) AS winner_id FROM season_results WHERE position = 1 GROUP BY race_id),
p AS (SELECT race_id, arg_min(driver_id, qualify_id) AS pole_id FROM kept_qualifying WHERE position = 1 GROUP BY race_id),
f AS (SELECT race_id, min(milliseconds) AS fastest_lap_ms FROM kept_laps GROUP BY race_id),
fd AS (SELECT k.race_id, min(k.driver_id) AS fastest_lap_id FROM kept_laps k JOIN f ON k.race_id = f.race_id
       AND k.milliseconds = f.fastest_lap_ms GROUP BY k.race_id)
SELECT rc.race_id, rc.race_year, w.winner_id, p.pole_id, fd.fastest_lap_id, f.fastest_lap_ms
FROM rc LEFT JOIN w ON rc.race_id = w.race_id LEFT JOIN p ON rc.race_id = p.race_id
LEFT JOIN f ON rc.race_id = f.race_id LEFT JOIN fd ON rc.race_id = fd.race_id"""


def results_vs_lap_counts(results: DataFrame, laps: DataFrame) -> DataFrame:
    counts = laps.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("lap_rows"))
    joined = results.join(counts, ["race_id", "driver_id"], "left").withColumn(
        "lap_rows", F.coalesce("lap_rows", F.lit(0)).cast("bigint")
    )
    return joined.where(F.col("laps").isNull() | (F.col("laps") != F.col("lap_rows"))).select(
        "result_id", "race_id", "driver_id", F.col("laps").alias("result_laps"), "lap_rows"
    )


RESULTS_VS_LAP_COUNTS_SQL = f"""WITH {STORED_RESULTS_SQL}, {KEPT_LAPS_SQL},
c AS (SELECT race_id, driver_id, count(*) AS lap_rows FROM kept_laps GROUP BY race_id, driver_id)
SELECT r.result_id, r.race_id, r.driver_id, r.laps AS result_laps, CAST(coalesce(c.lap_rows, 0) AS BIGINT) AS lap_rows
FROM stored_results r LEFT JOIN c ON r.race_id = c.race_id AND r.driver_id = c.driver_id
WHERE r.laps IS NULL OR r.laps <> coalesce(c.lap_rows, 0)"""


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """One row per stored result and each missing dimension row (race, circuit, driver, constructor)."""
    ra = races.select(F.col("race_id"), F.col("circuit_id").alias("_circuit"), F.lit(True).alias("_race"))
    ci = circuits.select(F.col("circuit_id").alias("_circuit"), F.lit(True).alias("_has_circuit")).distinct()
    dr = drivers.select("driver_id", F.lit(True).alias("_driver")).distinct()
    co = constructors.select("constructor_id", F.lit(True).alias("_constructor")).distinct()
    joined = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .join(ra.dropDuplicates(["race_id"]), "race_id", "left")
        .join(ci, "_circuit", "left")
        .join(dr, "driver_id", "left")
        .join(co, "constructor_id", "left")
    )
    missing = F.array_compact(F.array(
        F.when(F.col("_race").isNull(), F.lit("race")),
        F.when(F.col("_race").isNotNull() & F.col("_has_circuit").isNull(), F.lit("circuit")),
        F.when(F.col("_driver").isNull(), F.lit("driver")),
        F.when(F.col("_constructor").isNull(), F.lit("constructor")),
    ))
    return joined.select("result_id", "race_id", F.explode(missing).alias("missing"))


ORPHAN_RESULTS_SQL = f"""WITH {STORED_RESULTS_SQL},
last AS (SELECT max(file_date) AS d FROM raw_races),
ra AS (SELECT DISTINCT raceId AS race_id, circuitId AS circuit_id FROM raw_races WHERE file_date = (SELECT d FROM last)),
ci AS (SELECT DISTINCT circuitId AS circuit_id FROM raw_circuits WHERE file_date = (SELECT max(file_date) FROM raw_circuits)),
dr AS (SELECT DISTINCT driverId AS driver_id FROM raw_drivers WHERE file_date = (SELECT max(file_date) FROM raw_drivers)),
co AS (SELECT DISTINCT constructorId AS constructor_id FROM raw_constructors WHERE file_date = (SELECT max(file_date) FROM raw_constructors))
SELECT result_id, race_id, 'race' AS missing FROM stored_results r
  WHERE NOT EXISTS (SELECT 1 FROM ra WHERE ra.race_id = r.race_id)
UNION ALL
SELECT result_id, race_id, 'circuit' FROM stored_results r
  WHERE EXISTS (SELECT 1 FROM ra WHERE ra.race_id = r.race_id)
    AND NOT EXISTS (SELECT 1 FROM ra JOIN ci ON ra.circuit_id = ci.circuit_id WHERE ra.race_id = r.race_id)
UNION ALL
SELECT result_id, race_id, 'driver' FROM stored_results r
  WHERE NOT EXISTS (SELECT 1 FROM dr WHERE dr.driver_id = r.driver_id)
UNION ALL
SELECT result_id, race_id, 'constructor' FROM stored_results r
  WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.constructor_id = r.constructor_id)"""


def grid_position_outcomes(results: DataFrame) -> DataFrame:
    """Per starting slot (grid 0 is the pit lane): entries, wins, podiums, classified finishes,
    their rates and the mean finishing order, over every stored result."""
    return (
        results.groupBy("grid")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("position") == 1).cast("bigint").alias("wins"),
            F.count_if(F.col("position").between(1, 3)).cast("bigint").alias("podiums"),
            F.count_if(F.col("position").isNotNull()).cast("bigint").alias("finishes"),
            F.avg("position_order").alias("mean_order"),
        )
        .select(
            "grid", "entries", "wins", "podiums", "finishes",
            (F.col("wins") / F.col("entries")).alias("win_rate"),
            (F.col("podiums") / F.col("entries")).alias("podium_rate"),
            (F.col("finishes") / F.col("entries")).alias("finish_rate"),
            "mean_order",
        )
    )


GRID_POSITION_OUTCOMES_SQL = f"""WITH {STORED_RESULTS_SQL}
SELECT grid, count(*) AS entries,
       count(CASE WHEN position = 1 THEN 1 END) AS wins,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
       count(position) AS finishes,
       count(CASE WHEN position = 1 THEN 1 END) / count(*) AS win_rate,
       count(CASE WHEN position BETWEEN 1 AND 3 THEN 1 END) / count(*) AS podium_rate,
       count(position) / count(*) AS finish_rate,
       avg(position_order) AS mean_order
FROM stored_results GROUP BY grid"""


def longest_winning_streaks(season_results: DataFrame) -> DataFrame:
    """Each winner's longest run of won races, the earliest of equally long ones.

    A driver's races follow each other by date across seasons; races they did not enter do not
    break a run. Wins of one run share the number of races lost before them.
    """
    by_date = Window.partitionBy("driver_id").orderBy("date", "race_id")
    races = (
        season_results.where("date is not null and driver_id is not null")
        .groupBy("driver_id", "race_id", "date")
        .agg(F.coalesce(F.max(F.col("position") == 1), F.lit(False)).alias("won"))
        .withColumns({"nth": F.row_number().over(by_date), "lost": F.count_if(~F.col("won")).over(by_date)})
    )
    runs = races.where("won").groupBy("driver_id", "lost").agg(
        F.count(F.lit(1)).alias("wins"),
        F.min_by("race_id", "nth").alias("first_race_id"),
        F.max_by("race_id", "nth").alias("last_race_id"),
    )
    longest = F.max_by(F.struct("wins", "first_race_id", "last_race_id"), F.struct("wins", -F.col("lost")))
    return runs.groupBy("driver_id").agg(longest.alias("run")).select("driver_id", "run.*")


LONGEST_WINNING_STREAKS_SQL = f"""{WITH_SEASONS},
races AS (SELECT driver_id, race_id, date, bool_or(coalesce(position = 1, false)) AS won
          FROM season_results WHERE date IS NOT NULL AND driver_id IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) AS n,
                    row_number() OVER (PARTITION BY driver_id, won ORDER BY date, race_id) AS k
             FROM races),
runs AS (SELECT driver_id, count(*) AS wins, min(n) AS a, max(n) AS b
         FROM numbered WHERE won GROUP BY driver_id, n - k),
best AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY wins DESC, a) AS pick FROM runs)
SELECT b.driver_id, b.wins, f.race_id AS first_race_id, l.race_id AS last_race_id
FROM best b JOIN numbered f ON f.driver_id = b.driver_id AND f.n = b.a
JOIN numbered l ON l.driver_id = b.driver_id AND l.n = b.b
WHERE b.pick = 1"""


def namesake_seasons(season_results: DataFrame, names: DataFrame) -> DataFrame:
    """Drivers who share a full name with another driver of the season, with their own points and wins.

    Standings are kept by name and add namesakes up; this tells them apart. ``names`` holds
    driver_id and driver_name.
    """
    season = season_results.where("race_year is not null")
    own = (
        season.groupBy("race_year", "driver_id", "race_id")
        .agg(F.sum(F.col("points").cast("double")).alias("points"), F.max(F.col("position") == 1).alias("won"))
        .groupBy("race_year", "driver_id")
        .agg(F.sum("points").alias("points"), F.count_if("won").cast("bigint").alias("wins"))
        .join(names, "driver_id")
    )
    same_name = Window.partitionBy("race_year", "driver_name")
    return (
        own.withColumn("drivers", F.count(F.lit(1)).over(same_name)).where("drivers > 1")
        .select("race_year", "driver_name", "driver_id", "drivers", "points", "wins")
    )


NAMESAKE_SEASONS_SQL = f"""{WITH_SEASONS},
names AS (SELECT driverId AS driver_id, concat_ws(' ', name.forename, name.surname) AS driver_name
          FROM (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY file_date DESC) AS rn
                FROM raw_drivers) WHERE rn = 1),
own AS (SELECT race_year, driver_name, driver_id, sum(CAST(points AS DOUBLE)) AS points,
               count(DISTINCT CASE WHEN position = 1 THEN race_id END) AS wins
        FROM season_results JOIN names USING (driver_id) WHERE race_year IS NOT NULL GROUP BY ALL)
SELECT race_year, driver_name, driver_id, drivers, points, wins
FROM (SELECT *, count(*) OVER (PARTITION BY race_year, driver_name) AS drivers FROM own)
WHERE drivers > 1"""


def driver_and_car_ratings(season_results: DataFrame) -> DataFrame:
    """How much of every finishing order is owed to the driver and how much to the team's car.

    One row per driver (all seasons) and per team and season, with the finish to expect from an average
    partner; lower is better.
    """
    entries = season_results.where("position is not null and race_year is not null").groupBy(
        "race_id", "race_year", "driver_id", "constructor_id").agg(F.min("position_order").alias("finish"))
    mean, drivers, cars = two_way_effects(entries, "finish", ["driver_id"], ["constructor_id", "race_year"])
    expected = (F.lit(mean) + F.col("effect")).alias("expected_finish")
    return drivers.select(
        F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.lit(None).cast("int").alias("race_year"), expected,
        F.col("n").alias("entries"),
    ).union(cars.select(F.lit("team"), "constructor_id", "race_year", expected, "n"))
