"""Conforming raw rows: names, lineage columns and per-key deduplication."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """``fastestLapSpeed`` -> ``fastest_lap_speed``; ``raceId`` -> ``race_id``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def snake_case_columns(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Renames every column to snake_case; ``overrides`` maps a source name to another target."""
    overrides = dict(overrides or {})
    mapping = {c: overrides.get(c, snake_case(c)) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def load_time(now: datetime | None = None) -> Column:
    """The load time of a run: one value for every row, fixed when ``now`` is given."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def stamp_lineage(
    df: DataFrame, data_source: str, file_date: str, now: datetime | None = None
) -> DataFrame:
    """Adds ``data_source``, ``file_date`` and ``ingestion_date`` as the last three columns."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source).cast("string"),
            "file_date": F.lit(file_date).cast("string"),
            "ingestion_date": load_time(now),
        }
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], tiebreak: bool = True
) -> DataFrame:
    """One row per key (NULL counts as a value): the first by ``order``.

    With ``tiebreak``, ties left by ``order`` are broken by every column, so the survivor is
    repeatable even between rows that differ elsewhere. Without it, only the key, the order and
    the columns used downstream are read; use that when ties can only be exact copies. Spark
    plans ``row_number() = 1`` with a group limit, so only candidate rows are sorted.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns] if tiebreak else []
    window = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return (
        df.withColumn("_keep_rank", F.row_number().over(window))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Puts ``column`` last, the order a positional insert into a partitioned table expects."""
    return df.select(*[c for c in df.columns if c != column], column)


def align(df: DataFrame, columns: Sequence[str], types: Mapping[str, str]) -> DataFrame:
    """Selects ``columns`` by name, in order, cast to the declared ``types``."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])
