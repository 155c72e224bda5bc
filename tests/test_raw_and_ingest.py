"""Raw readers on hand-written delivery files, and delivery loads on the smallest tables."""

import os

from paddock.jobs import ingest
from paddock.session import local_path, work_dir


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def raw_root(spark):
    root = work_dir(spark, "raw-test")
    base = os.path.join(local_path(root), "2026-05-03")
    # Made-up delivery files with a missing-value marker, a malformed number and a stray space.
    write(os.path.join(base, "circuits.csv"),
          "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
          "1,monza,Monza ,Monza,Italy,45.6,9.28,\\N,http://x\n"
          "2,spa,Spa,Stavelot,Belgium,50.4,5.97,401,\\N\n")
    write(os.path.join(base, "lap_times", "part-0.csv"), "1,1,1,1,1:30.100,90100\n1,1,2,1,1:29.900,\\N\n")
    write(os.path.join(base, "lap_times", "part-1.csv"), "1,2,1,2,1:31.000,91000\n")
    write(os.path.join(base, "drivers.json"),
          '{"driverId": 1, "driverRef": "ana", "number": 7, "code": "ANA", '
          '"name": {"forename": "Ana", "surname": "Lopes"}, "dob": "1990-01-02", "nationality": "X", "url": "u"}\n'
          '{"driverId": 2, "driverRef": "bo", "number": "\\\\N", "code": "\\\\N", '
          '"name": {"forename": "Bo", "surname": null}, "dob": null, "nationality": "Y", "url": "u"}\n')
    write(os.path.join(base, "pit_stops.json"),
          '[\n {"raceId": 1, "driverId": 1, "stop": "1", "lap": 20, "time": "14:00:00",\n'
          '  "duration": "22.5", "milliseconds": 22500},\n'
          ' {"raceId": 1, "driverId": 2, "stop": "1", "lap": 21, "time": "14:01:00",\n'
          '  "duration": "1:02.000", "milliseconds": 62000}\n]\n')
    return root


def test_replaying_deliveries_is_idempotent(spark, small):
    report = {r.feed: (r.rows_stored, r.rows_changed) for r in ingest.rerun_delivery(spark, small).collect()}
    assert all(changed == 0 for _, changed in report.values())
    full = {r.feed: r.rows_stored for r in ingest.load_all_deliveries(spark, small).collect()}
    assert {f: v[0] for f, v in report.items()} == full
