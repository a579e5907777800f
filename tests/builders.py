"""Small tables built by the tests. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from staffline.schema import EXTRACT_SCHEMA, ROSTER_COLUMNS, ROSTER_SCHEMA

BASE = {
    "EmpID": 1, "Employee_Name": " Jo Doe", "Sex": "F", "MaritalDesc": "Single", "DeptID": 1,
    "FromDiversityJobFairID": 0, "Salary": Decimal("50000.00"), "Position": "Technician",
    "State": "MA", "Zip": "02110", "DOB": dt.date(1980, 1, 1), "CitizenDesc": "US Citizen",
    "HispanicLatino": "No", "RaceDesc": "White", "DateofHire": dt.date(2015, 1, 1),
    "DateofTermination": None, "TermReason": "N/A-StillEmployed", "EmploymentStatus": "Active",
    "Department": "Production", "ManagerName": "Boss One", "ManagerID": 1, "RecruitmentSource": "Indeed",
    "PerformanceScore": "Fully Meets", "EngagementSurvey": 4.0, "EmpSatisfaction": 3,
    "SpecialProjectsCount": 0, "LastPerformanceReview_Date": dt.date(2019, 1, 1),
    "DaysLateLast30": 0, "Absences": 5,
}


def roster(spark, *rows: dict):
    """A roster of the given rows; unspecified columns take the BASE values."""
    data = []
    for r in rows:
        full = dict(BASE)
        full.update(r)
        if isinstance(full["Salary"], (int, float)):
            full["Salary"] = Decimal(str(full["Salary"])).quantize(Decimal("0.01"))
        data.append(tuple(full[c] for c in ROSTER_COLUMNS))
    return spark.createDataFrame(data, ROSTER_SCHEMA)


EXTRACT_BASE = {
    "source_file": "f1.csv", "line_number": 2, "extracted_at": dt.datetime(2019, 4, 1, 12, 0),
    "Employee_Name": "Doe, Jo", "EmpID": "1", "MarriedID": "0", "MaritalStatusID": "0", "GenderID": "0",
    "EmpStatusID": "1", "DeptID": "1", "PerfScoreID": "3", "FromDiversityJobFairID": "0",
    "Salary": "50000", "Termd": "0", "PositionID": "1", "Position": "Technician", "State": "MA",
    "Zip": "2110", "DOB": "1/1/1980", "Sex": "F", "MaritalDesc": "Single", "CitizenDesc": "US Citizen",
    "HispanicLatino": "No", "RaceDesc": "White", "DateofHire": "1/1/2015", "DateofTermination": "",
    "TermReason": "N/A-StillEmployed", "EmploymentStatus": "Active", "Department": "Production",
    "ManagerName": "Boss One", "ManagerID": "1", "RecruitmentSource": "Indeed",
    "PerformanceScore": "Fully Meets", "EngagementSurvey": "4.0", "EmpSatisfaction": "3",
    "SpecialProjectsCount": "0", "LastPerformanceReview_Date": "1/1/2019", "DaysLateLast30": "0",
    "Absences": "5",
}


def extract(spark, *rows: dict):
    """Raw extract lines; unspecified columns take the EXTRACT_BASE values."""
    names = [f.name for f in EXTRACT_SCHEMA.fields]
    data = []
    for r in rows:
        full = dict(EXTRACT_BASE)
        full.update(r)
        data.append(tuple(full[c] for c in names))
    return spark.createDataFrame(data, EXTRACT_SCHEMA)
