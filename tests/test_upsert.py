from datetime import datetime

import pytest
from pyspark.sql import functions as F

from podium.operators.conform import keep_first
from podium.operators.upsert import Conflicts, final_state, matched_keys, merge_columns, merge_matched, merge_rows

SCHEMA = "k INT, p INT, v STRING"


def rows(df):
    """Rows in a total order that puts NULL first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def test_merge_replaces_matches_inserts_the_rest_and_keeps_untouched(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (None, 1, "n")], SCHEMA)
    source = spark.createDataFrame([(2, 1, "B"), (3, 1, "c"), (3, 1, "c"), (None, 1, "m")], SCHEMA)
    merged = merge_rows(target, source, ["k", "p"])
    # NULL keys never match: the stored one stays and the new one is inserted.
    want = [(None, 1, "m"), (None, 1, "n"), (1, 1, "a"), (2, 1, "B"), (3, 1, "c"), (3, 1, "c")]
    assert rows(merged) == want


def test_null_safe_merge_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1, "n")], SCHEMA)
    source = spark.createDataFrame([(None, 1, "m")], SCHEMA)
    assert rows(merge_rows(target, source, ["k", "p"], null_safe=True)) == [(None, 1, "m")]


def test_duplicate_stored_keys_are_each_replaced(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 1, "z")], SCHEMA)
    assert rows(merge_rows(target, source, ["k", "p"])) == [(1, 1, "z"), (1, 1, "z")]


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_by_matched_keys_equals_the_merge_of_all_rows(spark, null_safe):
    target = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (2, 1, "b"), (4, 1, "d"), (None, 1, "n")], SCHEMA)
    source = spark.createDataFrame([(1, 1, "z"), (2, 1, None), (3, 1, "c"), (3, 1, "c"), (None, 1, "m")], SCHEMA)
    matched = matched_keys(target, source, ["k", "p"], null_safe)
    kept, new = merge_matched(target, source, matched, ["k", "p"], null_safe)
    assert rows(kept.union(new)) == rows(merge_rows(target, source, ["k", "p"], null_safe))


def test_repeated_source_key_matching_a_stored_row_is_noticed(spark):
    target = spark.createDataFrame([(1, 1, "a"), (None, 1, "b")], SCHEMA)
    repeated_new = [(2, 1, "x"), (2, 1, "x"), (None, 1, "x"), (None, 1, "y")]
    repeated_stored = [(1, 1, "x"), (1, 1, "y")]
    for source, null_safe, conflict in ((repeated_new, False, False), (repeated_stored, False, True), (repeated_new, True, True)):
        conflicts = Conflicts()
        merge_rows(target, spark.createDataFrame(source, SCHEMA), ["k", "p"], null_safe, conflicts).collect()
        assert (conflicts.found() is not None) == conflict
    conflicts = Conflicts()
    merge_columns(target, spark.createDataFrame(repeated_stored, SCHEMA), ["k", "p"], ["v"], conflicts=conflicts).collect()
    assert conflicts.found()


def test_selective_merge_updates_listed_columns_and_stamps(spark):
    schema = "k INT, name STRING, pos INT, created_date TIMESTAMP, updated_date TIMESTAMP"
    then, now = datetime(2021, 1, 1), datetime(2021, 2, 1)
    target = spark.createDataFrame([(1, "Ann", 2, then, None), (2, "Bo", 3, then, None)], schema)
    source = spark.createDataFrame([(1, "Renamed", None), (3, "Cy", 1)], "k INT, name STRING, pos INT")
    merged = merge_columns(target, source, ["k"], ["pos"], now=now)
    assert rows(merged) == [
        (1, "Ann", None, then, now),   # updated to NULL; name kept
        (2, "Bo", 3, then, None),      # untouched
        (3, "Cy", 1, now, None),       # inserted
    ]


def test_one_pass_final_state_equals_batch_by_batch_merges(spark):
    batches = [
        [(1, 1, "a"), (2, 1, "b"), (None, 1, "n")],
        [(2, 1, "B"), (3, 2, "c")],
        [(1, 1, "A"), (None, 1, "n")],
    ]
    state = spark.createDataFrame(batches[0], SCHEMA)
    for batch in batches[1:]:
        state = merge_rows(state, spark.createDataFrame(batch, SCHEMA), ["k", "p"])
    tagged = spark.createDataFrame(
        [(*r, f"d{i}") for i, b in enumerate(batches) for r in b], SCHEMA + ", d STRING"
    )
    one_pass = final_state(tagged, ["k", "p"], "d").drop("d")
    assert rows(one_pass) == rows(state)


def test_keep_first_is_repeatable_with_nulls_as_values(spark):
    df = spark.createDataFrame([(1, None, 5), (1, None, 3), (1, 2, 9), (None, None, 7), (None, None, 1)],
                               "a INT, b INT, id INT")
    kept = keep_first(df, ["a", "b"], [F.col("id").asc()])
    assert rows(kept) == [(None, None, 1), (1, None, 3), (1, 2, 9)]
