"""Hand-written cases for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders
from staffline.functions import dates, labels, numbers, text
from staffline.operators import cohort as cohorts
from staffline.plans import marts, metrics, quality, reports, staging, stats


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_name_flip(spark):
    df = spark.createDataFrame([("Doe, Jo",), ("Doe",), ("Doe, Jo, Jr",), (None,)], "n string")
    got = [r[0] for r in df.select(text.flip_name("n")).collect()]
    assert got == [" Jo Doe", None, " Jo Doe", None]


def test_flexible_dates(spark):
    df = spark.createDataFrame([("7/5/2011",), ("2011-07-05",), ("07/10/83",), ("",),
                                ("2/30/2011",), ("12/31/69",), ("1/2/70",)], "d string")
    got = [r[0] for r in df.select(dates.parse_flexible_date("d")).collect()]
    assert got == [dt.date(2011, 7, 5), dt.date(2011, 7, 5), dt.date(1983, 7, 10), None, None,
                   dt.date(2069, 12, 31), dt.date(1970, 1, 2)]
    back = df.select(dates.move_future_back(dates.parse_flexible_date("d"))).collect()
    assert back[5][0] == dt.date(1969, 12, 31)


def test_integer_and_money_text(spark):
    df = spark.createDataFrame([("39.0",), ("39",), ("39.5",), ("x",), ("99999999999",)], "t string")
    ints = [r[0] for r in df.select(numbers.parse_integer("t", "int")).collect()]
    assert ints == [39, 39, None, None, None]
    money = spark.createDataFrame([("100",), ("100.5",), ("100.555",), ("1e5",)], "t string")
    got = [r[0] for r in money.select(numbers.parse_money("t")).collect()]
    assert got == [Decimal("100.00"), Decimal("100.50"), None, None]


def test_half_up_percent_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (189, 2000), (1, 3), (0, 0)], "a long, b long")
    got = [r[0] for r in df.select(numbers.pct_half_up(F.col("a"), F.col("b"), 1)).collect()]
    # 12.5 exactly; 9.45 rounds up although the double 9.45 sits below it
    assert got == [12.5, 9.5, 33.3, None]


def test_termination_categories(spark):
    df = spark.createDataFrame([("Unhappy",), ("retiring",), (None,), ("NO-CALL, NO-SHOW",),
                                ("N/A-StillEmployed",)], "r string")
    got = [r[0] for r in df.select(labels.termination_category("r")).collect()]
    assert got == [labels.PREVENTABLE_LABEL, "Other", "Other", labels.INVOLUNTARY_LABEL,
                   labels.ACTIVE_LABEL]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (30.0,), (60.0,), (100.0,)], "s double")
    got = [r[0] for r in df.select(labels.risk_tier("s")).collect()]
    assert got == [None, "Low", "Low", "Medium", "High"]


def test_null_status_is_terminated_in_staging_but_passes_checks(spark):
    r = builders.roster(spark, {"EmpID": 1, "EmploymentStatus": None})
    s = one(staging.stage_employees(r))
    assert s["status_simplified"] == "Terminated" and s["is_terminated"] == 1
    assert one(quality.check_status_consistency(r))["verdict"] == "PASS"
    summary = one(quality.reconciliation_summary(r))
    assert summary["active_count"] == 0 and summary["terminated_count"] == 0


def test_termination_on_hire_day_passes(spark):
    r = builders.roster(spark, {"EmpID": 1, "DateofTermination": dt.date(2015, 1, 1),
                                "EmploymentStatus": "Voluntarily Terminated"})
    assert quality.check_date_order(r).count() == 0
    assert one(staging.stage_employees(r))["tenure_years"] == 0.0


def test_top_earners_dense_rank(spark):
    r = builders.roster(spark, *[{"EmpID": i, "Salary": s} for i, s in
                                 enumerate([100, 100, 90, 80, 70], start=1)],
                        {"EmpID": 9, "Salary": None, "Department": "Sales"})
    out = reports.top_earners(r).collect()
    assert sorted(x["EmpID"] for x in out) == [1, 2, 3, 4, 9]


def test_department_deviation_and_outliers(spark):
    r = builders.roster(spark, {"EmpID": 1, "Salary": 1, "Department": "A"},
                        {"EmpID": 2, "Salary": 3, "Department": "A"},
                        {"EmpID": 3, "Salary": 5, "Department": "B"})
    mart = {(x["department"], x["job_title"]): x for x in
            marts.compensation_mart(staging.stage_employees(r)).collect()}
    assert mart[("A", "Technician")]["salary_std_dev"] == 1.0
    assert mart[("B", "Technician")]["salary_std_dev"] == 0.0
    assert mart[("B", "Technician")]["outlier_salary_count"] == 0


def test_quartiles_and_whiskers(spark):
    r = builders.roster(spark, *[{"EmpID": i, "Salary": v} for i, v in enumerate([1, 2, 3, 4], 1)])
    b = one(stats.salary_box_stats(r))
    assert (b["q1"], b["median"], b["q3"]) == (1.75, 2.5, 3.25)
    assert (b["lower_whisker"], b["upper_whisker"], b["outlier_count"]) == (1.0, 4.0, 0)


def test_constant_column_correlation_is_null(spark):
    r = builders.roster(spark, *[{"EmpID": i, "Salary": 10 * i, "EmpSatisfaction": 3, "Absences": i}
                                 for i in range(1, 5)])
    got = {(x["var_a"], x["var_b"]): x["corr"] for x in stats.correlation_matrix(r).collect()}
    assert got[("Salary", "EmpSatisfaction")] is None
    assert got[("EmpSatisfaction", "EmpSatisfaction")] is None
    assert got[("Salary", "Absences")] == pytest.approx(1.0)
    assert got[("Salary", "Salary")] == 1.0


def test_empty_cohort(spark):
    r = builders.roster(spark, {"EmpID": 1})
    view = cohorts.dashboard_view(r)
    empty = cohorts.select_cohort(view, cohorts.Cohort("none", departments=[]))
    k = one(metrics.headline_kpis(empty))
    assert k["employees"] == 0 and k["attrition_rate_pct"] == 0.0
    assert k["active_share_pct"] is None and k["avg_salary"] is None
    assert len(metrics.salary_by_rating(empty).collect()) == 4


def test_cohort_filters(spark):
    r = builders.roster(spark, {"EmpID": 1, "Department": "Sales", "Salary": 10},
                        {"EmpID": 2, "Department": "IT/IS ", "Salary": 20},
                        {"EmpID": 3, "Department": "Sales", "Salary": 30, "EmploymentStatus": "Terminated for Cause"})
    view = cohorts.dashboard_view(r)
    c = cohorts.Cohort("x", departments=["Sales", "IT/IS"], statuses=["Active"], salary_min=15)
    assert [x["EmpID"] for x in cohorts.select_cohort(view, c).collect()] == [2]


def test_hires_and_exits_fill_zero(spark):
    r = builders.roster(spark, {"EmpID": 1, "DateofHire": dt.date(2010, 5, 1)},
                        {"EmpID": 2, "DateofHire": dt.date(2011, 5, 1), "DateofTermination": dt.date(2013, 1, 1),
                         "EmploymentStatus": "Voluntarily Terminated"})
    got = {x["year"]: (x["hires"], x["exits"]) for x in
           metrics.hires_and_exits_by_year(cohorts.dashboard_view(r)).collect()}
    assert got == {2010: (1, 0), 2011: (1, 0), 2013: (0, 1)}


def test_crosstab_zero_cells(spark):
    r = builders.roster(spark, {"EmpID": 1, "Department": "A", "EmploymentStatus": "Active"},
                        {"EmpID": 2, "Department": "B", "EmploymentStatus": "Terminated for Cause"})
    got = {(x["department"], x["status"]): x["employees"] for x in
           stats.department_status_crosstab(r).collect()}
    assert got == {("A", "Active"): 1, ("A", "Terminated for Cause"): 0,
                   ("B", "Active"): 0, ("B", "Terminated for Cause"): 1}


def test_formats(spark):
    from staffline.functions import formatting
    df = spark.createDataFrame([(Decimal("62505.50"), 3.0, 34.2)], "s decimal(10,2), t double, r double")
    row = one(df.select(formatting.dollars("s"), formatting.one_decimal("t"), formatting.percent_text("r")))
    assert tuple(row) == ("$62,506", "3.0", "34.2%")
    empty = spark.createDataFrame([(None, None, None)], "s decimal(10,2), t double, r double")
    row = one(empty.select(formatting.dollars("s"), formatting.one_decimal("t"), formatting.percent_text("r")))
    assert tuple(row) == (None, None, None)


def test_means_are_rounded_once(spark):
    ratings = spark.createDataFrame([(4,)] * 202 + [(2,)] * 199 + [(3,)] * 201 + [(None,)], "v int")
    assert one(ratings.agg(numbers.avg_half_up("v", 2)))[0] == 3.0
    ranks = spark.createDataFrame([(3,)] * 200 + [(4,)], "v int")  # 604 / 201 = 3.00497...
    assert one(ranks.agg(numbers.avg_half_up("v", 2)))[0] == 3.0
    pay = spark.range(20_001).selectExpr("cast(if(id < 100, 50001.00, 50000.00) as decimal(10,2)) p")
    assert one(pay.agg(numbers.mean_half_up("p", 2, 2)))[0] == Decimal("50000.00")
    ties = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),)], "p decimal(10,2)")
    assert one(ties.agg(numbers.mean_half_up("p", 2, 2)))[0] == Decimal("-0.01")
    assert one(ties.limit(0).agg(numbers.mean_half_up("p", 2, 2)))[0] is None


def test_crosstab_takes_any_status(spark):
    rows = [("A", "Active"), ("A", "active"), ("B", "on. leave"), ("B", "on. leave"), (None, "x")]
    got = stats.department_status_crosstab(spark.createDataFrame(rows, "Department string, EmploymentStatus string"))
    assert {(r[0], r[1]): r[2] for r in got.collect()} == {
        ("A", "Active"): 1, ("A", "active"): 1, ("A", "on. leave"): 0, ("B", "Active"): 0, ("B", "active"): 0, ("B", "on. leave"): 2}


def test_csv_quotes_survive_other_readers(spark, tmp_path):
    import glob

    import pandas as pd

    from staffline.sources import csv_io
    values = ['say "hi", twice', "ends with \\", "plain", "two\nlines"]
    path = str(tmp_path / "out")
    csv_io.write_csv(spark.createDataFrame([(v,) for v in values], "v string").coalesce(1), path)
    assert sorted(r[0] for r in csv_io.read_csv_text(spark, path, ["v"]).collect()) == sorted(values)
    assert sorted(pd.read_csv(glob.glob(f"{path}/*.csv")[0])["v"]) == sorted(values)


def test_only_outer_white_space_of_category_values_is_stripped(spark):
    # Made up: the line separator isn't white space that the view strips, so the space before it is inside.
    values = ["\t Sales \r\n", "IT \u2028", " \x0b", "a b", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    found = [r[0] for r in rows.orderBy("i").select(cohorts.strip_outer("v")).collect()]
    assert found == ["Sales", "IT \u2028", "", "a b", None]
