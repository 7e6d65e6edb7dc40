from pyspark.sql import functions as F

from podium.functions.scalars import clock_to_ms, full_name, parse_date, parse_timestamp, truncate_to_int
from podium.operators.conform import snake_case


def test_clock_text_to_milliseconds(spark):
    rows = [("23.456",), ("1:02.003",), ("39:28.996",), ("1:2.003",), ("",), (None,), ("14.00",), ("x",)]
    df = spark.createDataFrame(rows, "t STRING")
    got = [r[0] for r in df.select(clock_to_ms("t")).collect()]
    assert got == [23456, 62003, 2368996, None, None, None, None, None]
    minutes_only = [r[0] for r in df.select(clock_to_ms("t", minutes_required=True)).collect()]
    assert minutes_only == [None, 62003, 2368996, None, None, None, None, None]


def test_bad_race_times_give_null_even_in_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    rows = [("2021-03-28", "14:00:00"), ("2021-03-28", "\\N"), ("2021-03-28", "14.00"),
            ("2021-02-30", "14:00:00"), (None, "14:00:00")]
    df = spark.createDataFrame(rows, "d STRING, t STRING")
    got = [r[0] for r in df.select(parse_timestamp("d", "t").cast("string")).collect()]
    assert got == ["2021-03-28 14:00:00", None, None, None, None]


def test_dates_only_in_iso_form(spark):
    df = spark.createDataFrame([("1990-05-17",), ("17/05/1990",), ("\\N",), (None,)], "d STRING")
    got = [r[0] for r in df.select(parse_date("d").cast("string")).collect()]
    assert got == ["1990-05-17", None, None, None]


def test_full_name_skips_null_parts_and_keeps_spaces(spark):
    rows = [("Ann", "Ames"), (None, "Diaz"), ("Bo", None), (None, None), ("Cy", " Cruz ")]
    df = spark.createDataFrame(rows, "f STRING, s STRING")
    got = [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()]
    assert got == ["Ann Ames", "Diaz", "Bo", "", "Cy  Cruz "]


def test_points_truncate_toward_zero(spark):
    df = spark.createDataFrame([(12.5,), (4.5,), (0.5,)], "p FLOAT")
    assert [r[0] for r in df.select(truncate_to_int("p")).collect()] == [12, 4, 0]


def test_snake_case_names():
    assert snake_case("fastestLapSpeed") == "fastest_lap_speed"
    assert snake_case("raceId") == "race_id"
    assert snake_case("q1") == "q1"
