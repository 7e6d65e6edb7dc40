"""Reports over the stored tables: leaderboards, season reads, load checks and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.analytics import number_rows, top_rows
from podium.plans.warehouse import Warehouse, Write
from podium.racing import tables as T
from podium.racing.presentation import standings


def _year_range(df: DataFrame, from_year: int | None, to_year: int | None) -> DataFrame:
    if from_year is not None:
        df = df.where(F.col("race_year") >= from_year)
    if to_year is not None:
        df = df.where(F.col("race_year") <= to_year)
    return df


def leaderboard(
    scored: DataFrame, keys: list[str], from_year: int | None = None, to_year: int | None = None,
    min_finishes: int = 1, n: int | None = None,
) -> DataFrame:
    """Groups ranked by average, then total calculated points; ``place`` has no ties.

    The average is per scoring finish (the input holds top-ten finishes only), not per start.
    """
    totals = (
        _year_range(scored, from_year, to_year)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("finishes"),
            F.sum("calculated_points").cast("bigint").alias("total_points"),
        )
        .where(F.col("finishes") >= min_finishes)
        .withColumn("avg_points", F.col("total_points") / F.col("finishes"))
    )
    order = [F.col("avg_points").desc(), F.col("total_points").desc()] + [F.col(k).asc() for k in keys]
    ranked = number_rows(totals, order) if n is None else top_rows(totals, order, n)
    return ranked.select("place", *keys, "finishes", "total_points", "avg_points")


def top_drivers(scored: DataFrame, from_year: int | None = None, to_year: int | None = None,
                min_finishes: int = 1, n: int = 10) -> DataFrame:
    """Top ``n`` drivers (by id and name; namesakes stay apart) over a range of seasons."""
    return leaderboard(scored, ["driver_id", "driver_name"], from_year, to_year, min_finishes, n)


def best_constructors(scored: DataFrame, from_year: int | None = None, to_year: int | None = None,
                      min_finishes: int = 1) -> DataFrame:
    """Every team over a range of seasons, best first."""
    return leaderboard(scored, ["team_name"], from_year, to_year, min_finishes)


#: The seasons behind two named rankings, from the scored finishes of the years wanted.
DOMINANCE_SQL = """
SELECT 'driver' AS kind, place, d.driver_name AS name, race_year, count(*) AS finishes,
       sum(calculated_points) AS total_points, sum(calculated_points) / count(*) AS avg_points
FROM dominant_drivers d JOIN scored_finishes s
  ON s.driver_id IS NOT DISTINCT FROM d.driver_id AND s.driver_name IS NOT DISTINCT FROM d.driver_name
GROUP BY place, d.driver_name, race_year
UNION ALL
SELECT 'team', place, d.team_name, race_year, count(*), sum(calculated_points), sum(calculated_points) / count(*)
FROM dominant_teams d JOIN scored_finishes s ON s.team_name IS NOT DISTINCT FROM d.team_name
GROUP BY place, d.team_name, race_year"""


def dominance_by_season(
    spark: SparkSession, wh: Warehouse, from_year: int | None = None, to_year: int | None = None,
    min_finishes: int = 1, n: int = 10,
) -> DataFrame:
    """Season by season, how the most dominant drivers and teams scored.

    The rankings stay queryable in this session as ``dominant_drivers`` and ``dominant_teams``, and
    the stored finishes of the years wanted as ``scored_finishes``.
    """
    wh.name_view(T.CALCULATED_RACE_RESULTS, T.CALCULATED_RACE_RESULTS.name)
    scored = spark.table(T.CALCULATED_RACE_RESULTS.name)
    top_drivers(scored, from_year, to_year, min_finishes, n).createOrReplaceTempView("dominant_drivers")
    best_constructors(scored, from_year, to_year, min_finishes).where(F.col("place") <= n).createOrReplaceTempView("dominant_teams")
    _year_range(scored, from_year, to_year).createOrReplaceTempView("scored_finishes")
    return spark.sql(DOMINANCE_SQL).withColumn("total_points", F.col("total_points").cast("bigint"))


def season_results(race_results: DataFrame, year: int) -> DataFrame:
    return race_results.where(F.col("race_year") == year)


def race_classification(race_results: DataFrame, year: int, race_name: str) -> DataFrame:
    """One race's rows by points descending; ``place`` numbers them."""
    rows = race_results.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
    order = [F.col("points").desc_nulls_last(), F.col("race_id").asc(),
             F.col("position").asc_nulls_last(), F.col("driver_name").asc()]
    return number_rows(rows, order).select(
        "place", "race_id", "driver_name", "team", "grid", "position", "points", "race_time",
    )


def season_standings(table: DataFrame, from_year: int, to_year: int | None = None) -> DataFrame:
    """Stored standings of one season or a range; ``to_year`` None means no upper bound."""
    return _year_range(table, from_year, to_year)


def results_per_race(results: DataFrame) -> DataFrame:
    counts = results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))
    return number_rows(counts, [F.col("race_id").desc_nulls_last()])


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    counts = (
        results.groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    order = [F.col("race_id").asc(), F.col("driver_id").desc()]
    return number_rows(counts, order)


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    drivers = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        "total_points", "wins",
    )
    teams = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("constructor").alias("kind"), F.col("team").alias("name"),
        "total_points", "wins",
    )
    return drivers.unionByName(teams)


def points_by_nationality(race_results: DataFrame) -> DataFrame:
    return race_results.groupBy("race_year", "driver_nationality").agg(
        F.sum(F.col("points").cast("double")).alias("points"),
        F.countDistinct("driver_name").alias("drivers"),
        F.count(F.lit(1)).alias("result_rows"),
    )


DRIVER_KEYS = ["race_year", "driver_name", "driver_nationality"]
TEAM_KEYS = ["race_year", "team"]


def full_driver_standings(race_results: DataFrame) -> DataFrame:
    """Standings of every season from all race_results rows."""
    return standings(race_results, DRIVER_KEYS).select(*T.DRIVER_STANDINGS.names)


def full_constructor_standings(race_results: DataFrame) -> DataFrame:
    """Team standings of every season from all race_results rows."""
    return standings(race_results, TEAM_KEYS).select(*T.CONSTRUCTOR_STANDINGS.names)


def rebuild_driver_standings(spark: SparkSession, wh: Warehouse, run_id: str | None = None) -> str:
    """Replaces every season partition of driver_standings with a full recompute.

    A full replace drops the rows of vanished names and old nationalities that keyed upserts
    leave behind.
    """
    rows = full_driver_standings(wh.read(T.RACE_RESULTS))
    write = Write("driver_standings_rebuild", T.DRIVER_STANDINGS, lambda: ("full", rows))
    return wh.commit(write, run_id)


def rebuild_constructor_standings(spark: SparkSession, wh: Warehouse, run_id: str | None = None) -> str:
    """Replaces every season of constructor_standings; rows of renamed teams' old names go."""
    rows = full_constructor_standings(wh.read(T.RACE_RESULTS))
    write = Write("constructor_standings_rebuild", T.CONSTRUCTOR_STANDINGS, lambda: ("full", rows))
    return wh.commit(write, run_id)


def standings_drift(
    incremental: DataFrame, recomputed: DataFrame, keys: list[str] = DRIVER_KEYS
) -> DataFrame:
    """Rows only in the incremental table (stale), only in the recompute (missing), or unequal."""
    inc = incremental.select(*[F.col(c).alias(f"i_{c}") for c in incremental.columns],
                             F.lit(True).alias("in_inc"))
    rec = recomputed.select(*[F.col(c).alias(f"r_{c}") for c in recomputed.columns],
                            F.lit(True).alias("in_rec"))
    cond = reduce(lambda a, b: a & b, [inc[f"i_{k}"].eqNullSafe(rec[f"r_{k}"]) for k in keys])
    joined = inc.join(rec, cond, "full_outer")
    in_inc = F.col("in_inc").isNotNull()
    in_rec = F.col("in_rec").isNotNull()
    differs = ~(
        F.col("i_total_points").eqNullSafe(F.col("r_total_points"))
        & F.col("i_wins").eqNullSafe(F.col("r_wins"))
        & F.col("i_rank").eqNullSafe(F.col("r_rank"))
    )
    side = (
        F.when(in_inc & ~in_rec, "stale")
        .when(in_rec & ~in_inc, "missing")
        .when(differs, "differs")
    )
    return (
        joined.select(
            *[F.when(in_inc, F.col(f"i_{k}")).otherwise(F.col(f"r_{k}")).alias(k) for k in keys],
            side.alias("side"),
            F.col("i_total_points").alias("incremental_points"),
            F.col("r_total_points").alias("recomputed_points"),
        )
        .where(F.col("side").isNotNull())
    )


def describe_columns(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, as one row per column.

    All statistics come from one aggregation pass; the wide row is then unpivoted.
    """
    aggs = []
    for c in numeric:
        aggs += [
            F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    for c in text:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__tmin"), F.max(c).alias(f"{c}__tmax")]
    wide = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = []
    for c in df.columns:
        if c in numeric:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                                 F.col(f"{c}__min").alias("min_number"), F.col(f"{c}__max").alias("max_number"),
                                 null_s.alias("min_text"), null_s.alias("max_text")))
        elif c in text:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                                 null_d.alias("mean"), null_d.alias("stddev"),
                                 null_d.alias("min_number"), null_d.alias("max_number"),
                                 F.col(f"{c}__tmin").alias("min_text"), F.col(f"{c}__tmax").alias("max_text")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


CIRCUIT_NUMERIC = ["circuit_id", "latitude", "longitude", "altitude"]
CIRCUIT_TEXT = ["circuit_ref", "name", "location", "country"]


def describe_circuits(circuits: DataFrame) -> DataFrame:
    return describe_columns(circuits.select(*T.CIRCUITS.names[:8]), CIRCUIT_NUMERIC, CIRCUIT_TEXT)


def first_circuits(circuits: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest circuit ids, ties broken by ref then name; a repeatable preview."""
    return circuits.drop("ingestion_date").orderBy("circuit_id", "circuit_ref", "name").limit(n)


def scan_partitioned_races(spark: SparkSession, location: str) -> DataFrame:
    """The season-partitioned races folder read by path; ``race_year`` typed INT from the folders."""
    return spark.read.schema(T.RACES.ddl).parquet(location).select(*T.RACES.names)
