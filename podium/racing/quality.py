"""Checks and histories of the raw drops: volumes, NULL keys, late rows, corrections, versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.conform import keep_first
from podium.operators.upsert import is_final
from podium.racing.archive import RAW_TABLES, read_raw
from podium.session import materialize

# Columns a drop must fill, per raw table: upsert keys and fields declared non-nullable.
CHECKED_COLUMNS = {
    "raw_circuits": ["circuitId"],
    "raw_races": ["raceId"],
    "raw_constructors": ["constructorId"],
    "raw_drivers": ["driverId"],
    "raw_results": ["resultId", "raceId", "driverId", "constructorId", "grid", "positionText",
                    "positionOrder", "points", "laps"],
    "raw_pit_stops": ["raceId", "driverId", "stop"],
    "raw_lap_times": ["raceId", "driverId", "lap"],
    "raw_qualifying": ["qualifyId", "raceId"],
}

# Dimension tables and their id column.
DIMENSION_IDS = {
    "raw_circuits": "circuitId",
    "raw_constructors": "constructorId",
    "raw_drivers": "driverId",
    "raw_races": "raceId",
}


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_key_rows(tables: dict[str, DataFrame], file_date: str) -> DataFrame:
    """Per raw table, rows of one drop and how many have a NULL checked column."""
    parts = [
        df.where(F.col("file_date") == file_date).agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(_any_null(CHECKED_COLUMNS[name])).cast("bigint").alias("bad_rows"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "bad_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def drop_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "file_date", "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


DROP_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, file_date, count(*) AS row_count FROM {t} GROUP BY file_date"
    for t in RAW_TABLES
)


def late_results(raw_results: DataFrame) -> DataFrame:
    """Result rows that arrived after the first drop carrying their race."""
    first = F.min("file_date").over(Window.partitionBy("raceId"))
    return (
        raw_results.select("resultId", "raceId", "driverId", "file_date")
        .withColumn("first_file_date", first)
        .where(F.col("file_date") > F.col("first_file_date"))
        .dropDuplicates(["resultId", "file_date"])
        .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                F.col("driverId").alias("driver_id"), "file_date", "first_file_date")
    )


LATE_RESULTS_SQL = """
WITH f AS (SELECT raceId, min(file_date) AS first_file_date FROM raw_results GROUP BY raceId)
SELECT DISTINCT r.resultId AS result_id, r.raceId AS race_id, r.driverId AS driver_id,
       r.file_date, f.first_file_date
FROM raw_results r JOIN f ON r.raceId = f.raceId WHERE r.file_date > f.first_file_date"""


def _versions(df: DataFrame, key: str) -> DataFrame:
    """One row per (key, file_date): drops repeat a row only as exact copies."""
    return df.dropDuplicates([key, "file_date"])


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """For each result sent again, the columns that changed between consecutive versions."""
    columns = [c for c in raw_results.columns if c != "file_date"]
    versions = _versions(raw_results, "resultId")
    w = Window.partitionBy("resultId").orderBy("file_date")
    prev = {c: F.lag(c).over(w) for c in columns}
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in columns
    ])))
    return (
        versions.select(
            F.col("resultId").alias("result_id"),
            F.lag("file_date").over(w).alias("earlier_file_date"),
            F.col("file_date").alias("later_file_date"),
            changed.alias("changed_columns"),
        )
        .where(F.col("earlier_file_date").isNotNull())
    )


DRIVER_ATTRIBUTES = ["driver_ref", "number", "code", "forename", "surname", "dob", "nationality", "url"]


def driver_history(raw_drivers: DataFrame) -> DataFrame:
    """Versions of each driver's attributes: a new version at every drop where any changed."""
    rows = _versions(raw_drivers, "driverId").select(
        F.col("driverId").alias("driver_id"), "file_date",
        F.col("driverRef").alias("driver_ref"), "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality", "url",
    )
    w = Window.partitionBy("driver_id").orderBy("file_date")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in DRIVER_ATTRIBUTES])
    starts = rows.withColumn("_start", (F.row_number().over(w) == 1) | changed).where("_start")
    vw = Window.partitionBy("driver_id").orderBy("file_date")
    return starts.select(
        "driver_id",
        F.row_number().over(vw).cast("int").alias("version"),
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(vw).alias("valid_to"),
        *DRIVER_ATTRIBUTES,
    )


DRIVER_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT driverId AS driver_id, file_date, driverRef AS driver_ref, number, code,
         name.forename AS forename, name.surname AS surname, dob, nationality, url
  FROM raw_drivers),
c AS (
  SELECT *, row_number() OVER w = 1
     OR driver_ref IS DISTINCT FROM lag(driver_ref) OVER w OR number IS DISTINCT FROM lag(number) OVER w
     OR code IS DISTINCT FROM lag(code) OVER w OR forename IS DISTINCT FROM lag(forename) OVER w
     OR surname IS DISTINCT FROM lag(surname) OVER w OR dob IS DISTINCT FROM lag(dob) OVER w
     OR nationality IS DISTINCT FROM lag(nationality) OVER w OR url IS DISTINCT FROM lag(url) OVER w AS starts
  FROM d WINDOW w AS (PARTITION BY driver_id ORDER BY file_date)),
s AS (SELECT * FROM c WHERE starts)
SELECT driver_id, CAST(row_number() OVER v AS INT) AS version, file_date AS valid_from,
       lead(file_date) OVER v AS valid_to, driver_ref, number, code, forename, surname, dob, nationality, url
FROM s WINDOW v AS (PARTITION BY driver_id ORDER BY file_date)"""


def driver_snapshot(raw_drivers: DataFrame, file_date: str) -> DataFrame:
    """One drop's drivers with the name flattened into the history's attribute columns."""
    return (
        raw_drivers.where(F.col("file_date") == file_date)
        .dropDuplicates(["driverId"])
        .select(
            F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"), "number",
            "code", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
            "dob", "nationality", "url",
        )
    )


def merge_driver_history(history: DataFrame | None, snapshot: DataFrame, file_date: str) -> DataFrame:
    """History after one more drop (type-2 versions).

    A driver new to the history opens version 1; a driver whose attributes differ from its open
    version (NULL equal to NULL) closes it at this drop and opens the next; unchanged or absent
    drivers keep their versions.
    """
    snap = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in snapshot.columns])
    if history is None:
        return snap.select(
            F.col("s_driver_id").alias("driver_id"), F.lit(1).alias("version"),
            F.lit(file_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
            *[F.col(f"s_{a}").alias(a) for a in DRIVER_ATTRIBUTES],
        )
    open_rows = history.where(F.col("valid_to").isNull())
    joined = open_rows.join(snap, open_rows["driver_id"] == snap["s_driver_id"], "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(a).eqNullSafe(F.col(f"s_{a}")) for a in DRIVER_ATTRIBUTES])
    changed = joined.where(F.col("driver_id").isNotNull() & F.col("s_driver_id").isNotNull() & differs)
    added = joined.where(F.col("driver_id").isNull())
    opened = changed.select(
        "driver_id", (F.col("version") + 1).alias("version"), F.lit(file_date).alias("valid_from"),
        F.lit(None).cast("string").alias("valid_to"), *[F.col(f"s_{a}").alias(a) for a in DRIVER_ATTRIBUTES],
    ).unionByName(added.select(
        F.col("s_driver_id").alias("driver_id"), F.lit(1).alias("version"),
        F.lit(file_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        *[F.col(f"s_{a}").alias(a) for a in DRIVER_ATTRIBUTES],
    ))
    closing = changed.select("driver_id", F.col("version").alias("_closing"))
    kept = history.join(closing, "driver_id", "left").select(
        *[F.when((F.col("version") == F.col("_closing")) & F.col("valid_to").isNull(), F.lit(file_date))
          .otherwise(F.col("valid_to")).alias("valid_to") if c == "valid_to" else F.col(c)
          for c in history.columns]
    )
    return kept.unionByName(opened)


def _flat_attributes(df: DataFrame, id_column: str) -> tuple[DataFrame, list[str]]:
    cols = []
    for field in df.schema.fields:
        if field.name in (id_column, "file_date"):
            continue
        if field.dataType.typeName() == "struct":
            cols += [F.col(f"{field.name}.{sub.name}").alias(f"{field.name}_{sub.name}")
                     for sub in field.dataType.fields]
        else:
            cols.append(F.col(field.name))
    flat = df.select(F.col(id_column).alias("id"), "file_date", *cols)
    return flat, [c for c in flat.columns if c not in ("id", "file_date")]


def dimension_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids added, removed or changed between each drop and the previous drop of its table."""
    parts = []
    for name, df in tables.items():
        flat, attrs = _flat_attributes(df, DIMENSION_IDS[name])
        flat = flat.dropDuplicates(["id", "file_date"])
        # The drop calendar of one table is a handful of dates: broadcast it.
        dates = flat.select("file_date").distinct()
        w = Window.orderBy("file_date")
        calendar = F.broadcast(dates.select(
            "file_date", F.lag("file_date").over(w).alias("prev_date"),
            F.lead("file_date").over(w).alias("next_date"),
        ))
        rows = flat.join(calendar, "file_date")
        later = rows.where(F.col("prev_date").isNotNull()).select(
            "id", F.col("prev_date").alias("_cmp"), F.col("file_date").alias("_later"),
            *[F.col(a).alias(f"l_{a}") for a in attrs], F.lit(True).alias("_in_later"))
        earlier = rows.where(F.col("next_date").isNotNull()).select(
            "id", F.col("file_date").alias("_cmp"), F.col("next_date").alias("_next"),
            *[F.col(a).alias(f"e_{a}") for a in attrs], F.lit(True).alias("_in_earlier"))
        joined = later.join(earlier, ["id", "_cmp"], "full_outer")
        differs = reduce(lambda a, b: a | b, [~F.col(f"l_{a}").eqNullSafe(F.col(f"e_{a}")) for a in attrs])
        change = (
            F.when(F.col("_in_earlier").isNull(), "added")
            .when(F.col("_in_later").isNull(), "removed")
            .when(differs, "changed")
        )
        parts.append(joined.select(
            F.lit(name).alias("table_name"), "id",
            F.coalesce("_later", "_next").alias("file_date"), change.alias("change"),
        ).where(F.col("change").isNotNull()))
    return reduce(DataFrame.unionByName, parts)


def read_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_raw(spark, folder, name) for name in names}


# Keys by which the rows of each fact table are stored.
ROW_KEYS = {
    "raw_results": ["resultId", "raceId"],
    "raw_pit_stops": ["raceId", "driverId", "stop"],
    "raw_lap_times": ["raceId", "driverId", "lap"],
    "raw_qualifying": ["qualifyId", "raceId"],
}


def judged_rows(rows: DataFrame, keys: list[str], races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Drop rows, exact repeats once, with the ``reason`` why a row cannot be stored (NULL: it can).

    A row needs all parts of its key, a race and a driver that the same drop lists, and a key that
    no other row of the drop has.
    """
    # Rows are dealt out once, by race and driver. What the drops list is brought to each such pair, so
    # that neither a repeat nor an unknown race or driver takes another shuffle of all rows.
    pairs = rows.select("raceId", "driverId").distinct()
    listed_races = races.groupBy("raceId").agg(F.collect_set("file_date").alias("_race_dates"))
    listed_drivers = drivers.groupBy("driverId").agg(F.collect_set("file_date").alias("_driver_dates"))
    listed = pairs.join(listed_races, "raceId", "left").join(listed_drivers, "driverId", "left")
    same_key = Window.partitionBy("file_date", *keys)

    def unlisted(dates: str) -> Column:
        return ~F.coalesce(F.array_contains(dates, F.col("file_date")), F.lit(False))

    reason = (
        F.when(_any_null(sorted({*keys, "raceId", "driverId"})), "missing key")
        .when(unlisted("_race_dates"), "unknown race")
        .when(unlisted("_driver_dates"), "unknown driver")
        .when(F.col("_same") > 1, "repeated key")
    )
    return (
        rows.repartition("raceId", "driverId").distinct().withColumn("_same", F.count(F.lit(1)).over(same_key))
        .join(listed, ["raceId", "driverId"], "left")
        .select(*rows.columns, reason.alias("reason"))
    )


def load_with_quarantine(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Stores the good rows of every drop by key and sets bad ones aside; counts per table and drop.

    ``folder`` gets ``stored/<table>``, where each key has its row from the latest drop, and
    ``quarantine/<table>``, whole rows with their drop and the reason. Of results that share a race
    and driver in a drop, only the lowest result id counts.
    """
    counts = []
    for name, keys in ROW_KEYS.items():
        rows = tables[name]
        once = rows
        if name == "raw_results":
            once = keep_first(rows, ["file_date", "raceId", "driverId"], [F.col("resultId").asc_nulls_last()])
        judged = judged_rows(once, keys, tables["raw_races"], tables["raw_drivers"]).withColumn("_good", F.col("reason").isNull())
        # Which good rows later drops replace is found while all versions of a key are still in one task.
        judged = materialize(judged.withColumn("_final", is_final([*keys, "_good"], "file_date")), f"judged-{name}")
        judged.where("_good and _final").select(*rows.columns).write.parquet(f"{folder}/stored/{name}")
        judged.where("not _good").select(*rows.columns, "reason").write.parquet(f"{folder}/quarantine/{name}")
        read = rows.groupBy("file_date").agg(F.count(F.lit(1)).alias("read_rows"))
        kept = judged.groupBy("file_date").agg(
            F.count("reason").alias("quarantined_rows"), F.count_if(F.col("reason").isNull()).alias("loaded_rows"))
        counts.append(read.join(kept, "file_date").select(
            F.lit(name).alias("table_name"), "file_date", "read_rows",
            (F.col("read_rows") - F.col("quarantined_rows") - F.col("loaded_rows")).alias("repeated_rows"),
            "quarantined_rows", "loaded_rows",
        ))
    return reduce(DataFrame.union, counts)
