"""Declared-schema reading of raw drop files: nothing inferred, bad fields become NULL."""

import json

from podium.racing import tables as T
from podium.sources.drops import Dataset, DropZone


def test_csv_rows_bind_by_position_and_keep_markers(spark, tmp_path):
    drop = tmp_path / "2024-01-01"
    drop.mkdir()
    # Made-up rows: a quoted comma, a short row, a long row, a non-numeric altitude, a marker.
    (drop / "circuits.csv").write_text(
        "id,ref,name,location,country,lat,lng,alt,url\n"
        '1,a,"Ring, North",Town,Land,1.5,2.5,10,u\n'
        "2,b,Short\n"
        "3,c,Long,T,L,1,2,3,u,extra\n"
        "4,d,Bad,T,L,1,2,high,u\n"
        "5,\\N,Marker,T,L,1,2,3,u\n"
    )
    rows = {r.circuitId: r for r in DropZone(str(tmp_path)).read(spark, T.CIRCUITS_RAW, "2024-01-01").collect()}
    assert rows[1].name == "Ring, North" and rows[1].alt == 10
    assert rows[2].name == "Short" and rows[2].location is None
    assert rows[3].url == "u"
    assert rows[4].alt is None and rows[4].name == "Bad"
    assert rows[5].circuitRef == "\\N"


def test_json_lines_bind_by_name_and_null_what_does_not_fit(spark, tmp_path):
    drop = tmp_path / "2024-01-01"
    drop.mkdir()
    lines = [
        json.dumps({"resultId": 1, "raceId": 1, "driverId": 1, "constructorId": 1, "points": 25,
                    "fastestLapSpeed": "218.3", "positionText": "1"}),
        json.dumps({"resultId": "7", "raceId": 1, "driverId": 2, "constructorId": 1}),
        "{not json",
    ]
    (drop / "results.json").write_text("\n".join(lines) + "\n")
    rows = DropZone(str(tmp_path)).read(spark, T.RESULTS_RAW, "2024-01-01").collect()
    assert len(rows) == 3
    first = [r for r in rows if r.driverId == 1][0]
    # A quoted number is not coerced: NULL, while the rest of the row stays.
    assert first.fastestLapSpeed is None and first.points == 25.0 and first.positionText == "1"
    quoted = [r for r in rows if r.driverId == 2][0]
    assert quoted.resultId is None
    assert any(all(v is None for v in r) for r in rows)


def test_multiline_json_array_and_missing_dataset(spark, tmp_path):
    drop = tmp_path / "2024-01-01"
    drop.mkdir()
    stops = [{"raceId": 1, "driverId": 7, "stop": "1", "lap": 12, "duration": "1:02.345"},
             {"raceId": 1, "driverId": 8, "stop": "1", "lap": 14, "duration": "22.100"}]
    (drop / "pit_stops.json").write_text(json.dumps(stops, indent=2))
    zone = DropZone(str(tmp_path))
    assert zone.read(spark, T.PIT_STOPS_RAW, "2024-01-01").count() == 2
    missing = zone.read(spark, T.LAP_TIMES_RAW, "2024-01-01")
    assert missing.count() == 0 and missing.columns[0] == "raceId"


def test_zone_layouts(tmp_path):
    ds = Dataset("x", "x.csv", "csv", "a INT")
    assert DropZone("/r").path(ds, "2024-01-01") == "/r/2024-01-01/x.csv"
    assert DropZone("/r/", "{file}/file_date={file_date}").path(ds, "d") == "/r/x.csv/file_date=d"
