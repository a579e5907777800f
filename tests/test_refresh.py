"""The nightly refresh publishes the reporting layer only when the quality
gate passes, and the saved model scores new records like the roster's."""

from __future__ import annotations

import datetime as dt
import tempfile

import builders
from staffline.plans import ingest, refresh, risk
from staffline.sources.tables import Workspace

T0 = dt.datetime(2019, 4, 1, 12, 0)


def _manifest(spark, rows):
    return spark.createDataFrame(
        [(f, n, T0, T0, "hr") for f, n in rows],
        "source_file string, expected_rows long, extracted_at timestamp, delivered_at timestamp, sender_system string")


def _stages(df):
    return {r["stage"]: (r["row_count"], r["published"]) for r in df.collect()}


def test_clean_run_publishes(spark):
    roster = builders.roster(spark, *[{"EmpID": i, "ManagerID": 1, "Salary": 50000 + 10 * i}
                                      for i in range(1, 31)])
    extract = builders.extract(spark, {"line_number": 2, "EmpID": "31", "ManagerID": "1", "Salary": "50310"},
                               {"line_number": 3, "EmpID": "2", "ManagerID": "1", "Salary": "60000"})
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="refresh-"))
    got = _stages(refresh.workforce_refresh(ws, extract, roster, _manifest(spark, [("f1.csv", 2)])))
    assert got["typed_lines"] == (2, True) and got["roster_rows"] == (31, True)
    assert got["failed_checks"] == (0, True) and got["files_failing_reconciliation"] == (0, True)
    assert got["v_stg_employees"] == (31, True) and got["v_rpt_attrition"] == (1, True)
    assert spark.table("v_rpt_attrition").count() == 1


def test_failing_gate_holds_back(spark):
    roster = builders.roster(spark, *[{"EmpID": i, "ManagerID": 1} for i in range(1, 11)],
                             {"EmpID": 3, "ManagerID": 1})       # a repeated key fails the gate
    extract = builders.extract(spark, {"line_number": 2, "EmpID": "12", "ManagerID": "1"})
    ws = Workspace(spark, root=tempfile.mkdtemp(prefix="refresh-"))
    got = _stages(refresh.workforce_refresh(ws, extract, roster, _manifest(spark, [("f1.csv", 5)])))
    assert got["failed_checks"][0] >= 1 and got["files_failing_reconciliation"][0] == 1
    assert {v for v in got.values()} >= {(0, False)}
    assert all(published is False for _, published in got.values())
    assert got["v_rpt_compensation"] == (0, False)


def test_saved_codes_score_identical_records_alike(spark):
    roster = builders.roster(spark, *[{"EmpID": i, "Salary": 40000 + 1000 * i, "Absences": i % 7,
                                       "EmploymentStatus": "Active" if i % 3 else "Voluntarily Terminated",
                                       "DateofTermination": None if i % 3 else dt.date(2018, 1, 1)}
                                      for i in range(1, 41)])
    codes = risk.category_codes(risk.cohorts.dashboard_view(roster))
    model = risk.train(risk.risk_features(roster, codes), risk.ModelSettings(trees=10))
    base = {r["EmpID"]: r["RiskScore"] for r in risk.score(model, risk.risk_features(roster, codes)).collect()}
    # Made-up extract lines re-sending employees 5 and 6 unchanged.
    extract = builders.extract(spark, {"line_number": 2, "EmpID": "5", "Salary": "45000", "Absences": "5"},
                               {"line_number": 3, "EmpID": "6", "Salary": "46000", "Absences": "6",
                                "EmploymentStatus": "Voluntarily Terminated", "DateofTermination": "1/1/2018"})
    typed, _ = ingest.type_extract(extract)
    scored = {r["EmpID"]: r["RiskScore"] for r in
              risk.score(model, risk.risk_features(ingest.latest_records(typed), codes)).collect()}
    assert scored == {5: base[5], 6: base[6]}
