from podium.operators.components import connected_components


def test_components_of_a_long_path_a_star_and_a_pair(spark):
    path = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(path + star + [(5001, 5000), (7, 7), (None, 3)], "a bigint, b bigint")
    found = dict(map(tuple, connected_components(edges, "a", "b").collect()))
    expected = {i: 1 for i in range(1, 201)} | {1000 + i: 1000 for i in range(50)} | {5000: 5000, 5001: 5000}
    assert found == expected


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0
