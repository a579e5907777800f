"""Each data check finds the defects planted for it, and only those."""

from __future__ import annotations

import datetime as dt

import builders
from staffline.plans import quality


def planted(spark):
    clean = [{"EmpID": i, "ManagerID": 1, "Salary": 50000 + i} for i in range(1, 41)]
    defects = [
        {"EmpID": 5, "ManagerID": 1, "Salary": 50005},                        # repeated key
        {"EmpID": 41, "Department": None, "ManagerID": 1, "Salary": 50041},   # missing department
        {"EmpID": 42, "DateofHire": dt.date(2016, 1, 10), "DateofTermination": dt.date(2016, 1, 1),
         "EmploymentStatus": "Voluntarily Terminated", "ManagerID": 1},       # leaves before hire
        {"EmpID": 43, "DateofHire": dt.date(2019, 8, 1), "ManagerID": 1},     # hired after as-of
        {"EmpID": 44, "ManagerID": 999, "Salary": 50044},                     # unknown manager
        {"EmpID": 45, "EmploymentStatus": "active", "DateofTermination": dt.date(2018, 1, 1),
         "ManagerID": 1},                                                     # active, has a date
        {"EmpID": 46, "Salary": 5000000, "ManagerID": 1},                     # salary far out
    ]
    return builders.roster(spark, *clean, *defects)


def test_each_check_finds_its_defect(spark):
    r = planted(spark)
    assert [(x["EmpID"], x["occurrences"]) for x in quality.check_duplicate_keys(r).collect()] == [(5, 2)]
    assert quality.check_nulls(r).first()["null_department"] == 1
    assert [x["EmpID"] for x in quality.check_date_order(r).collect()] == [42]
    assert quality.check_date_order(r).first()["days_employed"] == -9
    assert [x["EmpID"] for x in quality.check_future_hires(r).collect()] == [43]
    assert [x["EmpID"] for x in quality.orphan_managers(r).collect()] == [44]
    assert [x["EmpID"] for x in quality.salary_outliers(r).collect()] == [46]
    verdicts = {(x["EmploymentStatus"], x["verdict"]): x["row_count"]
                for x in quality.check_status_consistency(r).collect()}
    assert verdicts[("active", quality.ACTIVE_WITH_TERMINATION)] == 1


def test_gate(spark):
    r = planted(spark)
    gate = {x["check_name"]: (x["failing_rows"], x["verdict"]) for x in quality.quality_gate(r).collect()}
    assert gate == {
        "row_count": (1, "FAIL"), "duplicate_keys": (1, "FAIL"), "critical_nulls": (1, "FAIL"),
        "date_order": (1, "FAIL"), "future_hires": (1, "FAIL"), "salary_outliers": (1, "REVIEW"),
        "orphan_managers": (1, "FAIL"), "status_consistency": (1, "FAIL"),
    }
    row = quality.check_row_count(r).first()
    assert (row["loaded_rows"], row["expected_rows"], row["difference"], row["result"]) == (47, 46, 1, "FAIL")


def test_clean_roster_passes(spark):
    r = builders.roster(spark, *[{"EmpID": i, "ManagerID": 1, "Salary": 50000 + i} for i in range(1, 30)])
    assert {x["verdict"] for x in quality.quality_gate(r).collect()} == {"PASS"}
