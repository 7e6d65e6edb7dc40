from podium.racing.reports import describe_columns, leaderboard


def test_leaderboard_orders_by_average_then_total_then_key(spark):
    scored = spark.createDataFrame(
        [(2020, "A", 10), (2020, "A", 8), (2021, "B", 9), (2021, "C", 9), (2021, "C", 9), (2019, "D", 10)],
        "race_year INT, team_name STRING, calculated_points INT",
    )
    board = leaderboard(scored, ["team_name"], from_year=2020).orderBy("place").collect()
    assert [(r.place, r.team_name, r.finishes, r.total_points) for r in board] == [
        (1, "A", 2, 18), (2, "C", 2, 18), (3, "B", 1, 9)]
    assert [r.team_name for r in leaderboard(scored, ["team_name"], min_finishes=2).collect()] in (["C", "A"], ["A", "C"])


def test_describe_columns_numbers_and_text(spark):
    df = spark.createDataFrame([(1, "b "), (3, None), (None, "a")], "n INT, t STRING")
    rows = {r.column_name: r for r in describe_columns(df, ["n"], ["t"]).collect()}
    assert (rows["n"].non_null, rows["n"].mean, rows["n"].min_number, rows["n"].max_number) == (2, 2.0, 1.0, 3.0)
    assert abs(rows["n"].stddev - 2 ** 0.5) < 1e-12 and rows["n"].min_text is None
    assert (rows["t"].non_null, rows["t"].min_text, rows["t"].max_text, rows["t"].mean) == (2, "a", "b ", None)
