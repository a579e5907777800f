"""Reporting marts built on the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import labels, numbers


def attrition_mart(staged: DataFrame, by: str = "department") -> DataFrame:
    """Attrition per department: headcount, leavers, rates, tenure, engagement
    and absence cost, highest attrition first.

    One hash aggregation; its partial (map-side) stage collapses each task's
    rows to one row per department before the shuffle, so a department
    holding most employees costs no more to move than a small one.
    Voluntary and involuntary counts come from the termination category,
    whatever the status, so they need not add up to the terminations.
    """
    active = F.col("status_simplified") == "Active"
    leaver = F.col("is_terminated") == 1
    # tenure_years is whole days / 365; recover the days to average exactly
    days = F.round(F.col("tenure_years") * F.lit(365.0)).cast("bigint")
    agg = staged.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_headcount"),
        F.count_if(active).alias("active_headcount"),
        F.sum("is_terminated").cast("bigint").alias("total_terminations"),
        F.count_if(F.col("termination_category") == labels.PREVENTABLE_LABEL)
        .alias("voluntary_terminations"),
        F.count_if(F.col("termination_category") == labels.INVOLUNTARY_LABEL)
        .alias("involuntary_terminations"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_days_n"),
        F.sum(F.when(leaver, days)).alias("_exit_days"),
        F.count(F.when(leaver, days)).alias("_exit_n"),
        numbers.avg_half_up(F.when(active, F.col("engagement_score")), 2, 6)
        .alias("avg_engagement_active"),
        numbers.avg_half_up(F.when(active, F.col("satisfaction_score")), 2)
        .alias("avg_satisfaction_active"),
        F.sum("absence_cost_usd").alias("total_absence_cost_usd"),
        numbers.avg_half_up("total_absences", 1).alias("avg_absences_per_employee"),
    )
    return agg.select(
        F.col(by).alias("department"),
        "total_headcount",
        "active_headcount",
        "total_terminations",
        numbers.pct_half_up(F.col("total_terminations"), F.col("total_headcount"), 1)
        .alias("attrition_rate_pct"),
        "voluntary_terminations",
        "involuntary_terminations",
        numbers.pct_half_up(F.col("voluntary_terminations"), F.col("total_headcount"), 1)
        .alias("preventable_attrition_rate_pct"),
        numbers.ratio_half_up(F.col("_days"), F.col("_days_n") * 365, 1).alias("avg_tenure_years"),
        numbers.ratio_half_up(F.col("_exit_days"), F.col("_exit_n") * 365, 1)
        .alias("avg_tenure_at_exit_years"),
        "avg_engagement_active",
        "avg_satisfaction_active",
        F.col("total_absence_cost_usd").cast("decimal(24,2)").alias("total_absence_cost_usd"),
        "avg_absences_per_employee",
    ).orderBy(F.col("attrition_rate_pct").desc_nulls_last(), F.col("department").asc_nulls_last())


def department_salary_stats(staged: DataFrame) -> DataFrame:
    """Mean and population deviation of salary per non-NULL department."""
    return (staged.where(F.col("department").isNotNull())
            .groupBy("department")
            .agg(F.avg(F.col("annual_salary").cast("double")).alias("dept_avg_salary"),
                 F.stddev_pop(F.col("annual_salary").cast("double")).alias("dept_std_salary")))


def compensation_mart(staged: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Pay, payroll and absence cost by department, gender, title and status,
    with salary outliers counted against the whole department.

    The department statistics are a small aggregate (one row per department)
    joined back on the department; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise. Rows without a department drop out here.
    """
    stats = department_salary_stats(staged)
    salary = F.col("annual_salary")
    salary_d = salary.cast("double")
    beyond = F.abs(salary_d - F.col("dept_avg_salary")) > F.lit(sigmas) * F.col("dept_std_salary")
    keys = ["department", "gender", "job_title", "employment_status"]
    joined = staged.join(stats, on="department", how="inner")
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("headcount"),
        numbers.mean_half_up(salary, 0, 2).alias("_avg"),
        F.min(salary).alias("_min"),
        F.max(salary).alias("_max"),
        F.stddev_pop(salary_d).alias("_std"),
        F.sum("monthly_salary").alias("_monthly"),
        F.sum(salary).alias("_annual"),
        F.sum("absence_cost_usd").alias("_absence"),
        F.count_if(beyond).alias("outlier_salary_count"),
        numbers.avg_half_up("performance_rank", 2).alias("avg_performance_rank"),
        F.count_if(F.lower("performance_score") == "exceeds").alias("exceeds_count"),
    )
    return agg.select(
        *keys,
        "headcount",
        F.col("_avg").cast("decimal(20,0)").alias("avg_annual_salary"),
        F.round("_min", 0).cast("decimal(20,0)").alias("min_salary"),
        F.round("_max", 0).cast("decimal(20,0)").alias("max_salary"),
        F.round("_std", 0).alias("salary_std_dev"),
        F.round("_monthly", 0).cast("decimal(24,0)").alias("total_monthly_payroll"),
        F.round("_annual", 0).cast("decimal(24,0)").alias("total_annual_payroll"),
        F.round("_absence", 0).cast("decimal(24,0)").alias("total_absence_cost_usd"),
        F.round(F.col("_annual") + F.col("_absence"), 0)
        .cast("decimal(24,0)").alias("total_adjusted_payroll_cost"),
        "outlier_salary_count",
        "avg_performance_rank",
        "exceeds_count",
    )
