"""Staging layer: one cleaned, labelled row per roster row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import dates, labels, numbers, text

# Staging columns in published order.
STAGED_COLUMNS = [
    "EmpID", "employee_name", "gender", "marital_status", "department",
    "job_title", "annual_salary", "monthly_salary", "daily_rate", "hire_date",
    "termination_date", "tenure_years", "hire_year", "employment_status",
    "status_simplified", "is_terminated", "termination_reason",
    "termination_category", "performance_score", "performance_rank",
    "engagement_score", "satisfaction_score", "recruitment_source",
    "diversity_hire", "total_absences", "days_late_last_30", "absence_cost_usd",
    "manager_name", "manager_emp_id", "special_projects_count", "last_review_date",
]

MONTHS_PER_YEAR = 12
WORKDAYS_PER_YEAR = 260


def stage_employees(roster: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """Clean and label every roster row (repeats kept) in one projection.

    Names, gender, department and title lose outer spaces (tabs stay); pay
    rates and absence cost are exact decimals rounded half up to cents;
    tenure runs to the termination date or ``as_of``; NULL statuses count as
    terminated; termination reasons are grouped ignoring case.
    """
    salary = F.col("Salary")
    return roster.select(
        F.col("EmpID").cast("bigint").alias("EmpID"),
        text.strip_spaces("Employee_Name").alias("employee_name"),
        text.strip_spaces("Sex").alias("gender"),
        F.col("MaritalDesc").alias("marital_status"),
        text.strip_spaces("Department").alias("department"),
        text.strip_spaces("Position").alias("job_title"),
        salary.alias("annual_salary"),
        numbers.round_money(salary / F.lit(MONTHS_PER_YEAR).cast("decimal(10,0)"), 2, 12)
        .alias("monthly_salary"),
        numbers.round_money(numbers.rate_per_day(salary, WORKDAYS_PER_YEAR), 2, 12)
        .alias("daily_rate"),
        F.col("DateofHire").alias("hire_date"),
        F.col("DateofTermination").alias("termination_date"),
        dates.tenure_years("DateofHire", "DateofTermination", as_of).alias("tenure_years"),
        F.year("DateofHire").alias("hire_year"),
        F.col("EmploymentStatus").alias("employment_status"),
        labels.status_simplified("EmploymentStatus").alias("status_simplified"),
        labels.is_terminated_flag("EmploymentStatus").alias("is_terminated"),
        F.col("TermReason").alias("termination_reason"),
        labels.termination_category("TermReason").alias("termination_category"),
        F.col("PerformanceScore").alias("performance_score"),
        labels.performance_rank("PerformanceScore").alias("performance_rank"),
        numbers.nan_to_null("EngagementSurvey").alias("engagement_score"),
        F.col("EmpSatisfaction").alias("satisfaction_score"),
        F.col("RecruitmentSource").alias("recruitment_source"),
        labels.diversity_yes_no("FromDiversityJobFairID").alias("diversity_hire"),
        F.col("Absences").alias("total_absences"),
        F.col("DaysLateLast30").alias("days_late_last_30"),
        numbers.round_money(
            numbers.rate_per_day(F.col("Absences").cast("decimal(10,0)") * salary,
                                 WORKDAYS_PER_YEAR), 2, 14).alias("absence_cost_usd"),
        F.col("ManagerName").alias("manager_name"),
        F.col("ManagerID").cast("bigint").alias("manager_emp_id"),
        F.col("SpecialProjectsCount").alias("special_projects_count"),
        F.col("LastPerformanceReview_Date").alias("last_review_date"),
    )
