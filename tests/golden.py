"""A three-drop racing archive small enough to check by hand, written as real raw files.

All names and values are made up for the tests. Every drop repeats the same dimensions; the
results exercise a duplicate per race and driver, an unknown driver, half points, a team change
and a result corrected out of the top ten.
"""

from __future__ import annotations

import json
from pathlib import Path

DROPS = ["2021-03-21", "2021-03-28", "2021-04-18"]

CIRCUITS = "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n" \
    "1,north,North Ring,\"Northam, East\",Aland,1.5,2.5,100,http://x/1\n" \
    "2,south,South Park,Southam,Bland,-1.5,-2.5,,http://x/2\n"

# Race 1 has no start time (the \N marker), so its timestamp is NULL.
RACES = "raceId,year,round,circuitId,name,date,time,url\n" \
    "1,2020,1,1,Opening,2020-03-01,\\N,http://r/1\n" \
    "2,2020,2,2,Second,2020-03-15,14:00:00,http://r/2\n" \
    "3,2021,1,1,Opening,2021-03-14,14:00:00,http://r/3\n" \
    "4,2021,2,2,Second,2021-03-28,15:00:00,http://r/4\n"

CONSTRUCTORS = [
    {"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "A", "url": "u"},
    {"constructorId": 2, "constructorRef": "blue", "name": "Blue", "nationality": "B", "url": "u"},
    {"constructorId": 3, "constructorRef": "green", "name": "Green", "nationality": "C", "url": "u"},
]

DRIVERS = [
    {"driverId": 1, "driverRef": "ames", "number": 7, "code": "AME",
     "name": {"forename": "Ann", "surname": "Ames"}, "dob": "1990-01-02", "nationality": "X"},
    {"driverId": 2, "driverRef": "berg", "code": "\\N",
     "name": {"forename": "Bo", "surname": "Berg"}, "dob": "02/03/1991", "nationality": "Y"},
    {"driverId": 3, "driverRef": "cruz", "number": 3, "code": "CRU",
     "name": {"forename": "Cy", "surname": "Cruz"}, "nationality": "Z"},
    {"driverId": 4, "driverRef": "diaz", "name": {"surname": "Diaz"}, "nationality": "Z"},
]

# (resultId, raceId, driverId, constructorId, position, points) per drop.
RESULTS = {
    "2021-03-21": [(1, 1, 1, 1, 1, 25), (2, 1, 2, 2, 2, 18), (3, 1, 3, 3, 10, 1),
                   (4, 1, 3, 3, None, 0), (5, 1, 4, 3, 11, 0), (6, 2, 1, 1, 2, 18),
                   (7, 2, 2, 2, 1, 25), (8, 2, 3, 3, None, 0), (9, 2, 99, 1, 3, 15)],
    "2021-03-28": [(10, 3, 1, 1, 1, 12.5), (11, 3, 2, 2, 2, 9), (12, 3, 3, 3, 3, 7.5)],
    "2021-04-18": [(13, 4, 3, 2, 5, 5), (14, 4, 1, 1, None, 0), (11, 3, 2, 2, 11, 0)],
}


def result_row(r):
    result_id, race, driver, team, position, points = r
    row = {"resultId": result_id, "raceId": race, "driverId": driver, "constructorId": team,
           "grid": 1, "positionText": str(position) if position else "R",
           "positionOrder": position or 20, "points": points, "laps": 50, "statusId": "1"}
    if position is not None:
        row["position"] = position
    return row


def write_drop(root: Path, file_date: str) -> None:
    drop = root / file_date
    drop.mkdir(parents=True)
    (drop / "circuits.csv").write_text(CIRCUITS)
    (drop / "races.csv").write_text(RACES)
    (drop / "constructors.json").write_text("\n".join(json.dumps(r) for r in CONSTRUCTORS) + "\n")
    (drop / "drivers.json").write_text("\n".join(json.dumps(r) for r in DRIVERS) + "\n")
    (drop / "results.json").write_text(
        "\n".join(json.dumps(result_row(r)) for r in RESULTS[file_date]) + "\n"
    )
    races = sorted({r[1] for r in RESULTS[file_date]})
    stops = [{"raceId": race, "driverId": 1, "stop": "1", "lap": 10, "time": "14:20:00",
              "duration": "22.500", "milliseconds": 22500} for race in races]
    (drop / "pit_stops.json").write_text(json.dumps(stops, indent=2))
    (drop / "lap_times").mkdir()
    (drop / "lap_times" / "part-1.csv").write_text(
        "".join(f"{race},1,{lap},1,1:30.000,90000\n" for race in races for lap in (1, 2))
    )
    (drop / "qualifying").mkdir()
    quali = [{"qualifyId": 100 * race + 1, "raceId": race, "driverId": 1, "constructorId": 1,
              "number": 7, "position": 1, "q1": "1:20.000", "q2": "", "q3": None} for race in races]
    (drop / "qualifying" / "q.json").write_text(json.dumps(quali, indent=2))


def write_archive(root: Path) -> None:
    for file_date in DROPS:
        write_drop(root, file_date)
