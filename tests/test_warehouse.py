from dataclasses import replace

import pytest
from podium.racing import tables as T
SCHEMA = "race_id BIGINT, driver_id BIGINT, lap INT, ms INT"


def test_thousands_of_races_share_few_folders(spark):
    races = spark.range(28_000)
    for spec, most in ((T.RESULTS, 2), (T.PIT_STOPS, 2), (T.QUALIFYING, 2), (T.RACE_RESULTS, 2), (T.LAP_TIMES, 110)):
        rows = races.selectExpr("id AS race_id", *[f"CAST(NULL AS {t}) AS {c}" for c, t in spec.columns if c != "race_id"])
        assert spec.with_folder(rows).select(spec.folder).distinct().count() <= most
