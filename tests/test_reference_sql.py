"""Every job with reference SQL returns exactly what DuckDB computes from the
same tables, on the small scale and on the copy with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from oracle import assert_matches
from staffline import jobs
from staffline.plans import reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert_matches(getattr(jobs, name)(spark, odd_dir), odd_dir, name)


# Reports whose rows come in a stated order: (job, sort column, descending).
ORDERED = [
    ("attrition_mart", "attrition_rate_pct", True),
    ("avg_salary_by_department", "avg_salary", True),
    ("gross_pay_summary", "total_annual_payroll_usd", True),
    ("absence_cost_summary", "estimated_absence_cost_usd", True),
    ("offboarding_list", "termination_date", True),
    ("pay_by_gender", "avg_annual_salary", True),
    ("top_absent_low_performers", "Absences", True),
    ("attrition_by_department", "attrition_rate_pct", False),
    ("exit_reasons", "leavers", True),
    ("rating_distribution", "sort_order", False),
    ("hires_by_source", "employees", True),
    ("exceeds_rate_by_source", "exceeds_rate_pct", False),
    ("tenure_by_source", "avg_tenure_years", True),
    ("active_absence_cost", "total_absence_cost", True),
]


@pytest.mark.parametrize("name,column,descending", ORDERED)
def test_stated_order(spark, odd_dir, name, column, descending):
    values = [r[column] for r in getattr(jobs, name)(spark, odd_dir).collect() if r[column] is not None]
    assert values == sorted(values, reverse=descending)
