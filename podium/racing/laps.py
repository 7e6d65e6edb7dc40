"""Lap and pit-stop analyses over kept laps and stops (see :mod:`podium.racing.archive`).

Inputs arrive hash-partitioned by race, so the per-race and per-driver windows below add no
shuffle. No analysis pairs laps with laps or stops: running windows replace range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.scalars import clock_to_ms
from podium.racing.archive import KEPT_LAPS_SQL, KEPT_QUALIFYING_SQL, KEPT_STOPS_SQL, LATEST_RACES_SQL



def _race_driver() -> Window:
    return Window.partitionBy("race_id", "driver_id")


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Every lap equal to its race's least time; ties all appear."""
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return (
        laps.withColumn("_best", best)
        .where(F.col("milliseconds") == F.col("_best"))
        .select("race_id", "driver_id", "lap", "milliseconds")
    )


FASTEST_LAP_PER_RACE_SQL = f"""WITH {KEPT_LAPS_SQL}
SELECT race_id, driver_id, lap, milliseconds FROM kept_laps k
WHERE milliseconds = (SELECT min(milliseconds) FROM kept_laps b WHERE b.race_id = k.race_id)"""


def driver_race_lap_stats(laps: DataFrame) -> DataFrame:
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
    )


DRIVER_RACE_LAP_STATS_SQL = f"""WITH {KEPT_LAPS_SQL}
SELECT race_id, driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM kept_laps GROUP BY race_id, driver_id"""


def laps_led(laps: DataFrame) -> DataFrame:
    return (
        laps.where(F.col("position") == 1)
        .groupBy("race_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_led"))
    )


LAPS_LED_SQL = f"""WITH {KEPT_LAPS_SQL}
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_led
FROM kept_laps WHERE position = 1 GROUP BY race_id, driver_id"""


def lap_position_gains(laps: DataFrame) -> DataFrame:
    """Places won and lost between consecutive kept laps (lap n-1 to lap n) of each driver."""
    w = _race_driver().orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    change = F.when(
        (prev_lap == F.col("lap") - 1) & prev_pos.isNotNull() & F.col("position").isNotNull(),
        prev_pos - F.col("position"),
    )
    return (
        laps.withColumn("_change", change)
        .groupBy("race_id", "driver_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_change") > 0, F.col("_change"))), F.lit(0)).cast("bigint").alias("places_won"),
            F.coalesce(F.sum(F.when(F.col("_change") < 0, -F.col("_change"))), F.lit(0)).cast("bigint").alias("places_lost"),
        )
    )


LAP_POSITION_GAINS_SQL = f"""WITH {KEPT_LAPS_SQL},
ch AS (
  SELECT race_id, driver_id,
    CASE WHEN lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL AND position IS NOT NULL
         THEN lag(position) OVER w - position END AS c
  FROM kept_laps WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ASC NULLS FIRST))
SELECT race_id, driver_id,
  CAST(coalesce(sum(CASE WHEN c > 0 THEN c END), 0) AS BIGINT) AS places_won,
  CAST(coalesce(sum(CASE WHEN c < 0 THEN -c END), 0) AS BIGINT) AS places_lost
FROM ch GROUP BY race_id, driver_id"""


def gap_to_leader(laps: DataFrame) -> DataFrame:
    """Cumulative race time per driver and lap, and its gap to the least on the same lap."""
    running = _race_driver().orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = laps.withColumn(
        "cumulative_ms", F.sum(F.col("milliseconds").cast("bigint")).over(running)
    )
    leader = F.min("cumulative_ms").over(Window.partitionBy("race_id", "lap"))
    return cumulative.select(
        "race_id", "driver_id", "lap", "cumulative_ms",
        (F.col("cumulative_ms") - leader).alias("gap_ms"),
    )


GAP_TO_LEADER_SQL = f"""WITH {KEPT_LAPS_SQL},
cum AS (
  SELECT race_id, driver_id, lap, CAST(sum(milliseconds) OVER (
    PARTITION BY race_id, driver_id ORDER BY lap ASC NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_ms
  FROM kept_laps)
SELECT race_id, driver_id, lap, cumulative_ms,
  CAST(cumulative_ms - min(cumulative_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM cum"""


def stint_analysis(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: a lap's stint is 1 + the driver's stops on earlier laps.

    Laps and stops form one event stream per race and driver, ordered by lap with a stop after
    the lap it was made on; a running count of stops then numbers the stints.
    """
    lap_events = laps.select("race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("_kind"))
    stop_events = stops.where(F.col("lap").isNotNull()).select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_kind")
    )
    w = _race_driver().orderBy(F.col("lap").asc_nulls_first(), "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = lap_events.unionByName(stop_events).withColumn(
        "stint", (F.sum("_kind").over(w) + 1).cast("int")
    )
    return (
        events.where(F.col("_kind") == 0)
        .groupBy("race_id", "driver_id", "stint")
        .agg(
            F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        )
    )


STINT_ANALYSIS_SQL = f"""WITH {KEPT_LAPS_SQL}, {KEPT_STOPS_SQL},
st AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
    CAST(1 + (SELECT count(*) FROM kept_stops s WHERE s.race_id = l.race_id
              AND s.driver_id = l.driver_id AND s.lap < l.lap) AS INT) AS stint
  FROM kept_laps l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, avg(milliseconds) AS mean_ms
FROM st GROUP BY race_id, driver_id, stint"""


def lap_time_outliers(laps: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times their race's median lap (exact median per race)."""
    medians = laps.groupBy("race_id").agg(F.median("milliseconds").alias("race_median_ms"))
    return (
        laps.join(medians, "race_id")
        .where(F.col("milliseconds") > F.lit(factor) * F.col("race_median_ms"))
        .select(
            "race_id", "driver_id", "lap", "milliseconds", "race_median_ms",
            (F.col("milliseconds") / F.col("race_median_ms")).alias("ratio"),
        )
    )


LAP_TIME_OUTLIERS_SQL = f"""WITH {KEPT_LAPS_SQL},
med AS (SELECT race_id, CAST(median(milliseconds) AS DOUBLE) AS race_median_ms FROM kept_laps GROUP BY race_id)
SELECT k.race_id, k.driver_id, k.lap, k.milliseconds, m.race_median_ms,
       k.milliseconds / m.race_median_ms AS ratio
FROM kept_laps k JOIN med m ON k.race_id = m.race_id
WHERE k.milliseconds > 1.5 * m.race_median_ms"""


def heavy_lap_drivers(laps: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all kept laps, with their lap counts.

    Counting per driver is a map-side combined aggregation whose output has one row per
    driver, so the exact count is as cheap as a sketch; a hot driver costs nothing extra.
    """
    per_driver = laps.groupBy("driver_id").agg(F.count(F.lit(1)).alias("laps"))
    total = per_driver.agg(F.sum("laps")).scalar()
    return per_driver.where(F.col("laps") >= F.lit(share) * total).select(
        "driver_id", F.col("laps").cast("double").alias("laps"))


HEAVY_LAP_DRIVERS_SQL = f"""WITH {KEPT_LAPS_SQL},
pd AS (SELECT driver_id, count(*) AS laps FROM kept_laps GROUP BY driver_id)
SELECT driver_id, CAST(laps AS DOUBLE) AS laps FROM pd
WHERE laps >= 0.01 * (SELECT count(*) FROM kept_laps)"""


def lap_time_quantiles(laps: DataFrame, races: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile lap time per circuit, from a mergeable quantile sketch.

    ``percentile_approx`` returns values of actual laps with rank error at most
    laps / ``accuracy``; partial sketches combine before the shuffle.
    """
    by_circuit = laps.join(races.select("race_id", "circuit_id"), "race_id")
    return by_circuit.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "circuit_id", "laps",
        F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p90_ms"),
    )


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("lap").alias("last_lap"),
    )


PIT_STOP_SUMMARY_SQL = f"""WITH {KEPT_STOPS_SQL}
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(lap) AS last_lap
FROM kept_stops GROUP BY race_id, driver_id"""


def fastest_pit_stops_per_season(stops: DataFrame, races: DataFrame, top: int = 10) -> DataFrame:
    """Stops ranked by time within each season, rank <= ``top`` (ties may add rows).

    Spark plans the rank filter with a group limit on each side of the shuffle, so only each
    partition's candidates travel.
    """
    seasons = stops.join(races.select("race_id", "race_year"), "race_id")
    rank = F.rank().over(Window.partitionBy("race_year").orderBy("milliseconds"))
    return (
        seasons.withColumn("rank", rank)
        .where(F.col("rank") <= top)
        .select("race_year", F.col("rank").cast("int"), "race_id", "driver_id", "stop", "milliseconds")
    )


FASTEST_PIT_STOPS_PER_SEASON_SQL = f"""WITH {KEPT_STOPS_SQL}, {LATEST_RACES_SQL},
r AS (
  SELECT lr.race_year, CAST(rank() OVER (PARTITION BY lr.race_year ORDER BY s.milliseconds) AS INT) AS rank,
         s.race_id, s.driver_id, s.stop, s.milliseconds
  FROM kept_stops s JOIN latest_races lr ON s.race_id = lr.race_id)
SELECT * FROM r WHERE rank <= 10"""


def pit_duration_mismatch(raw_pit_stops: DataFrame) -> DataFrame:
    """Distinct stops whose duration text does not parse or disagrees with milliseconds."""
    rows = raw_pit_stops.distinct().withColumn("parsed_ms", clock_to_ms("duration"))
    bad = (
        F.col("parsed_ms").isNull() | F.col("milliseconds").isNull()
        | (F.col("parsed_ms") != F.col("milliseconds"))
    )
    return rows.where(bad).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop",
        "file_date", "duration", "milliseconds", "parsed_ms",
    )


PIT_DURATION_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_pit_stops),
p AS (
  SELECT *, CASE
    WHEN regexp_full_match(duration, '[0-9]+\\.[0-9]{3}')
      THEN CAST(CAST(split_part(duration, '.', 1) AS BIGINT) * 1000 + CAST(split_part(duration, '.', 2) AS BIGINT) AS INT)
    WHEN regexp_full_match(duration, '[0-9]+:[0-9]{2}\\.[0-9]{3}')
      THEN CAST(CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
                + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
                + CAST(split_part(duration, '.', 2) AS BIGINT) AS INT)
    END AS parsed_ms
  FROM d)
SELECT raceId AS race_id, driverId AS driver_id, stop, file_date, duration, milliseconds, parsed_ms
FROM p WHERE parsed_ms IS NULL OR milliseconds IS NULL OR parsed_ms <> milliseconds"""


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Best session time of each kept qualifying row and its gap to the race's pole time."""
    times = [clock_to_ms(F.col(q), minutes_required=True) for q in ("q1", "q2", "q3")]
    best = qualifying.select("race_id", "driver_id", "qualify_id", F.least(*times).alias("best_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return best.withColumn("gap_ms", F.col("best_ms") - pole)


QUALIFYING_GAP_TO_POLE_SQL = f"""WITH {KEPT_QUALIFYING_SQL},
t AS (
  SELECT race_id, driver_id, qualify_id,
    least(
      CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN CAST(CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q1, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q1, '.', 2) AS BIGINT) AS INT) END,
      CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN CAST(CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q2, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q2, '.', 2) AS BIGINT) AS INT) END,
      CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{{2}}\\.[0-9]{{3}}') THEN CAST(CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(split_part(split_part(q3, ':', 2), '.', 1) AS BIGINT) * 1000 + CAST(split_part(q3, '.', 2) AS BIGINT) AS INT) END
    ) AS best_ms
  FROM kept_qualifying)
SELECT race_id, driver_id, qualify_id, best_ms, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms FROM t"""


def undercut_outcomes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Attempts to pass the car one place ahead by stopping before it does, and whether they worked.

    ``gained`` compares both cars a lap after the rival's own stop; it is NULL if either has no
    position there. Cars and stops are gathered by race, so that laps dealt out by race already are
    not shuffled again.
    """
    numbered = laps.where("lap is not null").select("race_id", "driver_id", F.col("lap").cast("bigint").alias("lap"), "position")
    cars = numbered.groupBy("race_id", "driver_id").agg(
        F.map_from_entries(F.collect_list(F.struct("lap", "position"))).alias("places"),
    ).groupBy("race_id").agg(F.collect_list(F.struct("driver_id", "places")).alias("cars"))
    pits = stops.where("lap is not null").groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("laps")).groupBy(
        "race_id").agg(F.map_from_entries(F.collect_list(F.struct("driver_id", "laps"))).alias("pits"))

    # Positions before a stop are those of the lap before it.
    attempts = F.expr("""flatten(transform(filter(cars, own -> map_contains_key(pits, own.driver_id)), own ->
        flatten(transform(try_element_at(pits, own.driver_id), stop_lap ->
          transform(
            filter(cars, rival -> map_contains_key(pits, rival.driver_id) and
              try_element_at(rival.places, stop_lap - 1L) = try_element_at(own.places, stop_lap - 1L) - 1),
            rival -> struct(own, stop_lap, rival,
              array_min(filter(try_element_at(pits, rival.driver_id), lap -> lap >= stop_lap)) as rival_stop_lap))))))""")
    own, rival = (F.expr(f"try_element_at({car}.places, rival_stop_lap + 1L)") for car in ("own", "rival"))
    return (
        cars.join(pits, "race_id").select("race_id", F.inline(attempts).alias("own", "stop_lap", "rival", "rival_stop_lap"))
        .where("rival_stop_lap > stop_lap")
        .select("race_id", F.col("own.driver_id").alias("driver_id"), "stop_lap", F.col("rival.driver_id").alias("rival_id"),
                "rival_stop_lap", (own < rival).alias("gained"))
    )


UNDERCUT_OUTCOMES_SQL = f"""WITH {KEPT_LAPS_SQL}, {KEPT_STOPS_SQL},
pits AS (SELECT DISTINCT race_id, driver_id, lap FROM kept_stops WHERE lap IS NOT NULL),
attempts AS (
  SELECT s.race_id, s.driver_id, s.lap AS stop_lap, r.driver_id AS rival_id, min(p.lap) AS rival_stop_lap
  FROM pits s
  JOIN kept_laps a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap - 1
  JOIN kept_laps r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.position = a.position - 1
  JOIN pits p ON p.race_id = r.race_id AND p.driver_id = r.driver_id AND p.lap >= s.lap
  GROUP BY ALL HAVING min(p.lap) > s.lap)
SELECT t.*, a.position < r.position AS gained
FROM attempts t
LEFT JOIN kept_laps a ON a.race_id = t.race_id AND a.driver_id = t.driver_id AND a.lap = t.rival_stop_lap + 1
LEFT JOIN kept_laps r ON r.race_id = t.race_id AND r.driver_id = t.rival_id AND r.lap = t.rival_stop_lap + 1"""
