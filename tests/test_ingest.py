"""Typing extract lines, quarantine, manager-id repair, upsert and CSV export."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import builders
from staffline import jobs
from staffline.plans import ingest
from staffline.schema import ROSTER_COLUMNS
from staffline.sources import csv_io

T0 = dt.datetime(2019, 4, 1, 12, 0)


def test_typing_and_quarantine(spark):
    raw = builders.extract(
        spark,
        {"line_number": 2},
        {"line_number": 2},                                          # delivered twice
        {"line_number": 3, "EmpID": "2", "DateofHire": "2/30/2011"},  # impossible day
        {"line_number": 4, "EmpID": "3", "Salary": "12.345", "Absences": "x"},
        {"line_number": 5, "EmpID": "4.0", "ManagerID": "7.0", "DOB": "07/10/83", "Salary": "",
         "Employee_Name": "Roe"},
    )
    typed, quarantine = ingest.type_extract(raw)
    got = {r["line_number"]: r for r in typed.collect()}
    assert sorted(got) == [2, 5]
    assert got[2]["Employee_Name"] == " Jo Doe" and got[2]["DateofTermination"] is None
    assert got[5]["EmpID"] == 4 and got[5]["ManagerID"] == 7 and got[5]["Salary"] is None
    assert got[5]["DOB"] == dt.date(1983, 7, 10) and got[5]["Employee_Name"] is None
    bad = {r["line_number"]: r["bad_columns"] for r in quarantine.collect()}
    assert bad == {3: ["DateofHire"], 4: ["Absences", "Salary"]}


def test_manager_id_repair(spark):
    raw = builders.extract(
        spark,
        {"line_number": 2, "ManagerName": "Ann Lee", "ManagerID": "10"},
        {"line_number": 3, "ManagerName": "Ann Lee", "ManagerID": None, "EmpID": "2"},
        {"line_number": 4, "ManagerName": "Two Ids", "ManagerID": "20", "EmpID": "3"},
        {"line_number": 5, "ManagerName": "Two Ids", "ManagerID": "21", "EmpID": "4"},
        {"line_number": 6, "ManagerName": "Two Ids", "ManagerID": None, "EmpID": "5"},
        {"line_number": 7, "ManagerName": "ann lee", "ManagerID": None, "EmpID": "6"},
    )
    typed, _ = ingest.type_extract(raw)
    got = {r["EmpID"]: r["ManagerID"] for r in typed.collect()}
    assert got[2] == 10 and got[5] is None and got[6] is None
    assert ingest.missing_manager_lines(raw).count() == 6


def test_upsert_latest_wins_and_is_idempotent(spark):
    roster = builders.roster(spark, {"EmpID": 1, "Salary": 1000}, {"EmpID": 1, "Salary": 1001},
                             {"EmpID": 9, "Salary": 9000}, {"EmpID": 9, "Salary": 9000})
    raw = builders.extract(
        spark,
        {"line_number": 2, "EmpID": "1", "Salary": "2000", "extracted_at": T0},
        # a late re-send: newer file, older extraction time, must not win
        {"source_file": "f2.csv", "line_number": 2, "EmpID": "1", "Salary": "1500",
         "extracted_at": T0 - dt.timedelta(days=10)},
        {"line_number": 3, "EmpID": "5", "Salary": "5000", "extracted_at": T0},
    )
    typed, _ = ingest.type_extract(raw)
    merged = ingest.upsert_roster(roster, typed)
    got = sorted((r["EmpID"], float(r["Salary"])) for r in merged.collect())
    assert got == [(1, 2000.0), (5, 5000.0), (9, 9000.0), (9, 9000.0)]
    again = ingest.upsert_roster(merged, typed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_reconciliation(spark):
    raw = builders.extract(spark, {"line_number": 2}, {"line_number": 2}, {"line_number": 3},
                           {"source_file": "unlisted.csv", "line_number": 2})
    manifest = spark.createDataFrame(
        [("f1.csv", 2, T0, T0, "hr"), ("lost.csv", 5, T0, T0, "hr")],
        "source_file string, expected_rows long, extracted_at timestamp, delivered_at timestamp, sender_system string")
    got = {r["source_file"]: tuple(r)[1:] for r in ingest.load_reconciliation(manifest, raw).collect()}
    assert got == {"f1.csv": (2, 3, 2, 0, "PASS"), "lost.csv": (5, 0, 0, -5, "FAIL"),
                   "unlisted.csv": (None, 1, 1, None, "FAIL")}


def test_duplicates_and_profile(spark):
    raw = builders.extract(spark, {"line_number": 2}, {"line_number": 2}, {"line_number": 3, "Zip": None})
    assert [tuple(r) for r in ingest.duplicate_lines(raw).collect()] == [("f1.csv", 2, 3 - 1)]
    prof = {r["column_name"]: r for r in ingest.column_profile(raw).collect()}
    assert len(prof) == 39
    assert prof["Zip"]["null_count"] == 1 and prof["Zip"]["non_null_count"] == 2
    assert prof["extracted_at"]["data_type"] == "timestamp"


def test_csv_round_trip_keeps_spaces(spark):
    raw = builders.extract(spark, {"line_number": 2, "Position": " Lead ", "TermReason": "no-call, no-show"},
                           {"line_number": 3, "EmpID": "2", "EngagementSurvey": "", "Salary": "70000.5"})
    typed, _ = ingest.type_extract(raw)
    target = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    csv_io.write_csv(typed.select(*ROSTER_COLUMNS), target)
    back = {r["EmpID"]: r for r in csv_io.read_csv_text(spark, target, ROSTER_COLUMNS).collect()}
    assert back["1"]["Employee_Name"] == " Jo Doe" and back["1"]["Position"] == " Lead "
    assert back["1"]["TermReason"] == "no-call, no-show" and back["1"]["DateofHire"] == "2015-01-01"
    assert back["2"]["Salary"] == "70000.50" and back["2"]["EngagementSurvey"] == ""


def test_resend_request_lists_missing_files_and_unlisted_ones(spark):
    manifest = spark.createDataFrame([("gone", 4, "a"), ("part", 6, "b"), ("none", 0, "c")],
                                     "source_file string, expected_rows long, sender_system string")
    landed = spark.createDataFrame([("part", n) for n in (1, 3, 3, 4, 7, 9)] + [("new", 5), ("new", 6)], "source_file string, line_number long")
    bad = landed.where("source_file = 'new' or line_number in (4, 9)")
    assert sorted(map(tuple, ingest.resend_request(manifest, landed, bad).collect()), key=repr) == sorted([
        ("gone", 2, 5, 4, "lost", "a"), ("part", 2, 2, 1, "lost", "b"), ("part", 5, 6, 2, "lost", "b"),
        ("part", 4, 4, 1, "rejected", "b"), ("part", 9, 9, 1, "rejected", "b"), ("new", 5, 6, 2, "rejected", None)], key=repr)


def test_parsed_lines_are_kept_in_columns(spark, tmp_path):
    builders.extract(spark, {"line_number": 2}, {"line_number": 3, "Salary": "much"}).write.parquet(f"{tmp_path}/employee_extract.parquet")
    typed, quarantine = jobs.typed_and_quarantined(spark, str(tmp_path), impute=False)
    assert typed.inputFiles() and all(name.endswith(".parquet") for name in typed.inputFiles())
    assert [r["line_number"] for r in typed.collect()] == [2]
    assert [(r["line_number"], r["bad_columns"]) for r in quarantine.collect()] == [(3, ["Salary"])]
