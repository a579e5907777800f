"""Loading employees from CSV files, with records that don't fit. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import builders
from staffline import jobs
from staffline.plans import ingest
from staffline.schema import ROSTER_COLUMNS
from staffline.sources import csv_io

GOOD = ('7," Doe, ""Jo"" \\",F,Single,1,0,50000.5,"Lead\nTechnician",MA,02110,7/5/1983,US Citizen,No,White,2015-01-31,,'
        'N/A-StillEmployed,Active,Production\\,Boss One,39,Indeed,PIP,NaN,3,0,1/2/2019,0,5')


def load(spark, folder, *records):
    for number, lines in enumerate(records):
        (folder / f"part-{number}.csv").write_text("\n".join([",".join(ROSTER_COLUMNS), *lines]) + "\n")
    typed, aside = ingest.type_csv_records(csv_io.read_csv_records(spark, str(folder), ROSTER_COLUMNS))
    return typed.collect(), sorted((r["text"], r["bad_columns"]) for r in aside.collect())


def test_values_survive(spark, tmp_path):
    rows, aside = load(spark, tmp_path, [GOOD, GOOD], [GOOD], [])
    assert aside == [] and len(rows) == 3
    expected = builders.roster(spark, {
        "EmpID": 7, "Employee_Name": ' Doe, "Jo" \\', "Salary": 50000.5, "Position": "Lead\nTechnician", "DOB": dt.date(1983, 7, 5),
        "DateofHire": dt.date(2015, 1, 31), "Department": "Production\\", "ManagerID": 39, "PerformanceScore": "PIP",
        "EngagementSurvey": float("nan"), "LastPerformanceReview_Date": dt.date(2019, 1, 2)}).first()
    assert repr(rows[0]) == repr(expected)


def test_records_that_do_not_fit_are_set_aside_whole(spark, tmp_path):
    short, long = GOOD.rsplit(",", 1)[0], GOOD + ","
    wrong = GOOD.replace("7/5/1983", "2/30/1983").replace(",3,0,1/2", ",three,0,1/2")
    rows, aside = load(spark, tmp_path, [short, GOOD, "alone", "one,two", long], [wrong, GOOD.replace("50000.5", "123456789.00")])
    assert len(rows) == 1
    assert aside == sorted([(short, []), ("alone", []), ("one,two", []), (long, []), (wrong, ["DOB", "EmpSatisfaction"]),
                            (GOOD.replace("50000.5", "123456789.00"), ["Salary"])])


def test_job_writes_both_tables(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join([",".join(ROSTER_COLUMNS), GOOD, "alone"]))
    assert jobs.employee_csv_load(spark, str(tmp_path)).count() == 1
    assert spark.newSession().table("employees_set_aside").first()["text"] == "alone"
