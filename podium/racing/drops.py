"""Processing of whole drops: eight loads, then the four presentation jobs, in order.

``process_drop`` is the entry point for one drop. Every table write is journaled under a run
id, so a run that stopped partway is finished by calling it again with the same ``run_id``:
completed writes are skipped, a staged write is published, the rest run as usual. A write that
hits a merge conflict leaves its table unchanged and the run continues with the next job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.warehouse import StepHook, Warehouse, Write, run_levels
from podium.racing import presentation as P
from podium.racing import tables as T
from podium.racing.ingest import LOADS, load_write
from podium.session import ensure_checkpoint_dir
from podium.sources.drops import DropZone

log = logging.getLogger(__name__)

#: Later than any drop.
LAST_DATE = "9999-12-31"


class BrokenOff(RuntimeError):
    """A run that was stopped on purpose."""


def drop_writes(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str,
    now: datetime | None, shared: P.SeasonRows,
) -> list[list[Write]]:
    """The twelve writes of a drop in dependency levels: loads, then race_results and scored
    finishes, then the two standings (which read race_results)."""
    loads = [load_write(spark, wh, zone, raw, file_date, data_source, now) for raw, _, _ in LOADS]
    return [
        loads,
        [P.race_results_write(wh, file_date, now),
         P.calculated_race_results_write(spark, wh, file_date, now)],
        [P.driver_standings_write(wh, file_date, shared),
         P.constructor_standings_write(wh, file_date, shared)],
    ]


def process_drop(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "",
    now: datetime | None = None, run_id: str | None = None, on_step: StepHook | None = None,
) -> dict[str, str]:
    """Runs the twelve writes of one drop; returns the outcome of each (ok, failed, skipped).

    Writes of one level are independent and run concurrently as separate Spark jobs.
    """
    shared = P.SeasonRows(wh, file_date)
    levels = drop_writes(spark, wh, zone, file_date, data_source, now, shared)
    try:
        return run_levels(wh, levels, run_id, on_step, label=file_date)
    finally:
        shared.release()


def stored_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per stored table with its row count."""
    rows = [(spec.name, wh.row_count(spec)) for spec in T.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, stored_rows BIGINT")


def drop_dates(raw_tables: list[DataFrame]) -> list[str]:
    """Distinct drop dates present in any raw table, ascending."""
    dates = raw_tables[0].select("file_date")
    for df in raw_tables[1:]:
        dates = dates.union(df.select("file_date"))
    return [r[0] for r in dates.distinct().orderBy("file_date").collect()]


def process_drops(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_dates: list[str],
    data_source: str = "", now: datetime | None = None,
    on_drop: Callable[[str, dict[str, str]], None] | None = None,
) -> DataFrame:
    """Processes drops in ascending date order; one row per table with its final row count.

    A table whose write failed stays as the drop before left it, and is named in a warning.
    ``on_drop`` gets each drop's date and the outcome of every table.
    """
    for file_date in sorted(file_dates):
        outcomes = process_drop(spark, wh, zone, file_date, data_source, now)
        failed = sorted(table for table, outcome in outcomes.items() if outcome == "failed")
        if failed:
            log.warning("drop %s: several rows for one stored key, left as before: %s", file_date, ", ".join(failed))
        if on_drop:
            on_drop(file_date, outcomes)
    return stored_counts(spark, wh).withColumn("drops", F.lit(len(file_dates)).cast("int"))


def _replayed(
    spark: SparkSession, wh: Warehouse, zone: DropZone, since: str, drops: Callable[[list[str]], list[str]],
    data_source: str, now: datetime | None,
) -> DataFrame:
    """Takes back all drops from ``since`` on and processes ``drops`` of them; row counts before and after."""
    before = {spec.name: wh.row_count(spec) for spec in T.ALL_TABLES}
    for file_date in sorted(drops(wh.rewind(T.ALL_TABLES, since))):
        process_drop(spark, wh, zone, file_date, data_source, now)
    rows = [(spec.name, before[spec.name], wh.row_count(spec)) for spec in T.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT")


def withdraw_drop(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "", now: datetime | None = None,
) -> DataFrame:
    """Takes one faulty drop back, as if it had never been loaded; each table's rows before and after.

    The drop and all later ones are taken back, then the later ones are processed again. So the work
    depends on how many drops came after, not on the size of the tables. ``wh`` must have kept what
    its drops replaced. A drop that is not stored (any more) changes nothing.
    """
    stored = file_date in wh.stored_drops()
    since = file_date if stored else LAST_DATE
    return _replayed(spark, wh, zone, since, lambda taken: [d for d in taken if d != file_date], data_source, now)


def load_missed_drop(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "", now: datetime | None = None,
) -> DataFrame:
    """Loads a drop that arrives after newer ones in its proper place; each table's rows before and after.

    Newer drops are taken back first and processed again on top, so that none of their values is lost
    to an older one. A drop that is stored already changes nothing.
    """
    if file_date in wh.stored_drops():
        return _replayed(spark, wh, zone, LAST_DATE, lambda taken: taken, data_source, now)
    return _replayed(spark, wh, zone, file_date, lambda taken: [file_date, *taken], data_source, now)


def recovery_report(
    spark: SparkSession, zone: DropZone, file_date: str, before: Warehouse, complete: Warehouse,
    copy: Callable[[Warehouse], Warehouse], data_source: str = "",
) -> DataFrame:
    """Breaks off a drop while it writes each table in turn, opens the tables anew and checks them all.

    ``before`` holds the tables before the drop and ``complete`` after it; ``copy`` gives a warehouse
    of its own with another's tables. One row per table: its rows before and after the drop, and
    whether every table was found as one of the two.
    """
    states = [{spec.name: _digest(wh, spec) for spec in T.ALL_TABLES} for wh in (before, complete)]
    rows = []
    for number, broken in enumerate(T.ALL_TABLES):
        def halt(step: str, phase: str, broken=broken, phase_wanted=("staged", "published")[number % 2]) -> None:
            if (step, phase) == (broken.name, phase_wanted):
                raise BrokenOff(f"{step} {phase}")

        halted = copy(before)
        try:
            process_drop(spark, halted, zone, file_date, data_source, on_step=halt)
        except BrokenOff as stop:
            log.info("broke off: %s", stop)
        opened = Warehouse(spark, halted.root)
        whole = all(_digest(opened, spec) in [state[spec.name] for state in states] for spec in T.ALL_TABLES)
        rows.append((broken.name, before.row_count(broken), complete.row_count(broken), whole))
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_complete BIGINT, whole BOOLEAN")


def drop_outcomes(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_dates: list[str], data_source: str = "",
) -> DataFrame:
    """Processes drops in ascending date order; one row per drop and table: did its job succeed?

    ``stored_rows`` counts the table after the job; a failed job leaves it as it was.
    """
    rows = []

    def note(file_date: str, outcomes: dict[str, str]) -> None:
        rows.extend(
            (file_date, spec.name, "Failed" if outcomes[spec.name] == "failed" else "Success", wh.row_count(spec))
            for spec in T.ALL_TABLES
        )

    process_drops(spark, wh, zone, file_dates, data_source, on_drop=note)
    return spark.createDataFrame(rows, "file_date STRING, table_name STRING, status STRING, stored_rows BIGINT")


def continue_from_stored(
    spark: SparkSession, root: str, zone: DropZone, file_date: str, data_source: str = "",
) -> DataFrame:
    """Opens the tables an earlier session left under ``root`` and processes the next drop on them.

    One row per table: rows found on opening, and rows after the drop.
    """
    wh = Warehouse(spark, root)
    opened = {spec.name: wh.row_count(spec) for spec in T.ALL_TABLES}
    process_drop(spark, wh, zone, file_date, data_source)
    rows = [(spec.name, opened[spec.name], wh.row_count(spec)) for spec in T.ALL_TABLES]
    return spark.createDataFrame(rows, "table_name STRING, opened_rows BIGINT, stored_rows BIGINT")


AUDIT_COLUMNS = ("ingestion_date", "created_date", "updated_date")


def _content(wh: Warehouse, spec) -> DataFrame:
    return wh.read(spec).drop(*AUDIT_COLUMNS)


def replay_drop(
    spark: SparkSession, wh: Warehouse, zone: DropZone, file_date: str, data_source: str = "",
    now: datetime | None = None,
) -> DataFrame:
    """Processes an already processed drop again and reports how each table changed.

    changed_rows counts rows after the replay that equal no row before it, audit columns aside.
    The tables before the replay are checkpointed to the shared folder first, since the replay
    rewrites the files they were read from.
    """
    ensure_checkpoint_dir(spark)
    before = {spec.name: _content(wh, spec).checkpoint(eager=True) for spec in T.ALL_TABLES}
    outcomes = process_drop(spark, wh, zone, file_date, data_source, now)
    rows = []
    for spec in T.ALL_TABLES:
        after = _content(wh, spec)
        prior = before[spec.name]
        cond = reduce(lambda a, b: a & b, [after[c].eqNullSafe(prior[c]) for c in after.columns])
        changed = after.join(prior, cond, "left_anti").count()
        rows.append((spec.name, prior.count(), after.count(), changed,
                     "failed" if outcomes[spec.name] == "failed" else "ok"))
    return spark.createDataFrame(
        rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, changed_rows BIGINT, outcome STRING"
    )


def _digest(wh: Warehouse, spec) -> tuple | None:
    """Tells the contents of a table from others, whatever their order: row count and a sum of hashes."""
    if not wh.exists(spec):
        return None
    rows = _content(wh, spec)
    # NULLs leave a hash as it is, so their places are hashed too.
    hashed = F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns)).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _same_rows(a: DataFrame, b: DataFrame | None) -> bool:
    return b is not None and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def compare_warehouses(spark: SparkSession, wh: Warehouse, other: Warehouse) -> DataFrame:
    """Per table: row count of ``wh`` and whether its rows equal ``other``'s, audit columns aside."""
    rows = []
    for spec in T.ALL_TABLES:
        a, b = _content(wh, spec), _content(other, spec)
        rows.append((spec.name, a.count(), _same_rows(a, b)))
    return spark.createDataFrame(rows, "table_name STRING, stored_rows BIGINT, matches_clean_run BOOLEAN")
