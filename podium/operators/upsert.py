"""Keyed upsert expressed as joins, for stores without row-level MERGE.

The functions here compute the new content of the touched part of a table; storing it is the
job of :mod:`podium.plans.warehouse`. Matching follows MERGE rules:

* a target row whose key equals a source key is replaced by that source row, every column;
* a source row without a match is inserted, every copy of a repeated row included;
* nothing is deleted;
* with plain equality a NULL key part never matches, so such rows are inserted on every load;
  ``null_safe=True`` compares NULL equal to NULL instead;
* several source rows matching one target row is an error, found while the result is written, before it is stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from podium.operators.conform import load_time


class MergeConflict(RuntimeError):
    """Several source rows match the same stored row."""


class Conflicts:
    """Watches a merge for stored rows that several source rows match, while its rows are written."""

    def __init__(self) -> None:
        self._seen: Observation | None = None

    def watch(self, merged: DataFrame, matched: Column, copies: str, keys: Sequence[str]) -> DataFrame:
        self._seen = Observation()
        shown = F.when(matched & (F.col(copies) > 1), F.to_json(F.struct(*keys)))
        return merged.observe(self._seen, F.max(shown).alias("key"))

    def found(self) -> str | None:
        """One of the keys in conflict, once the merged rows are written; None if there is none."""
        return self._seen.get["key"] if self._seen else None


def _count_copies(source: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds how many source rows hold each key; the merge's join reuses this dealing of rows."""
    return source.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def merge_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False,
    conflicts: Conflicts | None = None,
) -> DataFrame:
    """New content of the touched rows: kept, replaced and inserted rows together.

    ``target`` must already hold only the touched part of the table (for a table partitioned
    by a key column, the partitions present in ``source``). Columns follow ``target``.
    ``conflicts`` learns of stored rows matched by several source rows when the result is written.
    """
    columns = target.columns

    def side(df: DataFrame, name: str, *more: str) -> DataFrame:
        return df.select(F.struct(*columns).alias(name), *[F.col(k).alias(f"{name}_{k}") for k in keys], *more)

    stored, new = side(target, "_stored"), side(_count_copies(source, keys, "_copies"), "_new", "_copies")
    pairs = [(stored[f"_stored_{k}"], new[f"_new_{k}"]) for k in keys]
    cond = reduce(lambda a, b: a & b, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])
    # A stored key held by k rows meets its new row k times, so it is replaced k times.
    merged = stored.join(new, cond, "full_outer")
    if conflicts is not None:
        matched = F.col("_stored").isNotNull() & F.col("_new").isNotNull()
        merged = conflicts.watch(merged, matched, "_copies", [f"_new_{k}" for k in keys])
    return merged.select(F.coalesce("_new", "_stored").alias("_row")).select("_row.*")


def _match(keys: Sequence[str], name: str, null_safe: bool) -> Column:
    pairs = [(F.col(k), F.col(f"{name}_{k}")) for k in keys]
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) if null_safe else a == b for a, b in pairs])


def _sent_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    return F.broadcast(source.select(*[F.col(k).alias(f"_new_{k}") for k in keys]))


def matched_keys(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Stored keys that ``source`` holds too, with ``_times``, the number of stored rows of each.

    The source's keys must fit in the memory of every executor. They are sent to the stored rows, of
    which only the keys are read and none is shuffled.
    """
    found = target.select(*keys).join(_sent_keys(source, keys), _match(keys, "_new", null_safe), "left_semi")
    return found.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("_times"))


def merge_matched(
    target: DataFrame, source: DataFrame, matched: DataFrame, keys: Sequence[str], null_safe: bool = False,
    conflicts: Conflicts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What :func:`merge_rows` gives, as the stored rows that stay and the rows of ``source``.

    ``matched`` comes from :func:`matched_keys`. ``target`` may leave out parts of the table without any of them.
    """
    stored = matched.select(*[F.col(k).alias(f"_stored_{k}") for k in keys], "_times")
    new = _count_copies(source, keys, "_copies").join(stored, _match(keys, "_stored", null_safe), "left")
    if conflicts is not None:
        new = conflicts.watch(new, F.col("_times").isNotNull(), "_copies", keys)
    # A stored key held by k rows is replaced k times.
    new = new.withColumn("_time", F.explode(F.sequence(F.lit(1), F.coalesce("_times", F.lit(1)))))
    kept = target.join(_sent_keys(source, keys), _match(keys, "_new", null_safe), "left_anti")
    return kept, new.select(*target.columns)


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    created_column: str = "created_date",
    updated_column: str = "updated_date",
    now: datetime | None = None,
    conflicts: Conflicts | None = None,
) -> DataFrame:
    """Selective merge: a match updates ``update_columns`` and stamps ``updated_column``.

    Other stored columns, ``created_column`` included, keep their values. A new key is
    inserted with ``created_column`` = run time and ``updated_column`` NULL. Values are chosen
    per side with a presence flag, never ``coalesce``: an update may set a value to NULL.
    Plain equality on keys: a source row with a NULL key part is always inserted.
    """
    columns = target.columns
    stamp = load_time(now)
    src = _count_copies(source, keys, "copies").select(
        *[F.col(c).alias(f"_s_{c}") for c in (*source.columns, "copies")], F.lit(True).alias("_s_present")
    )
    tgt = target.withColumn("_t_present", F.lit(True))
    cond = reduce(lambda a, b: a & b, [tgt[k] == src[f"_s_{k}"] for k in keys])
    joined = tgt.join(src, cond, "full_outer")
    in_source = F.col("_s_present").isNotNull()
    in_target = F.col("_t_present").isNotNull()
    if conflicts is not None:
        joined = conflicts.watch(joined, in_source & in_target, "_s_copies", [f"_s_{k}" for k in keys])

    def pick(c: str) -> Column:
        if c == created_column:
            return F.when(in_target, F.col(c)).otherwise(stamp)
        if c == updated_column:
            return F.when(in_target & in_source, stamp).when(in_target, F.col(c))
        if c in update_columns or c in keys:
            return F.when(in_source, F.col(f"_s_{c}")).otherwise(F.col(c))
        return F.when(in_target, F.col(c)).otherwise(F.col(f"_s_{c}"))

    return joined.select(*[pick(c).cast(target.schema[c].dataType).alias(c) for c in columns])


def is_final(keys: Sequence[str], batch_column: str, order: Sequence[Column] = ()) -> Column:
    """Whether a row is one that :func:`final_state` keeps."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    window = Window.partitionBy(*keys).orderBy(F.col(batch_column).desc(), *order)
    return (F.row_number().over(window) == 1) | any_null


def final_state(
    batches: DataFrame, keys: Sequence[str], batch_column: str, order: Sequence[Column] = ()
) -> DataFrame:
    """The table that upserting every batch in ``batch_column`` order would leave, in one pass.

    Valid when each batch holds a key at most once (deduplicate first). Each key keeps its row
    from the latest batch; rows with a NULL key part never match, so every one of them stays.
    This replaces a replay of all batches one after another by a single shuffle on the key.
    """
    return batches.withColumn("_latest", is_final(keys, batch_column, order)).where("_latest").drop("_latest")
