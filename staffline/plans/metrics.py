"""Dashboard tables for a cohort of the dashboard view.

Every function takes rows of ``operators.cohort.dashboard_view`` (already
narrowed to a cohort) and returns a small aggregate; values are unrounded
and NULL group keys are dropped unless stated otherwise. ``by`` names extra
grouping columns, such as a cohort tag, so many cohorts are computed in one
pass over rows tagged with the cohorts they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import labels, numbers


def _active() -> Column:
    """The stripped status is exactly 'Active'."""
    return F.col("EmploymentStatus") == "Active"


def _share(df: DataFrame, count_col: str, out: str = "share_pct", by: tuple = ()) -> DataFrame:
    """Share of each row's count in the total over all rows of a small
    grouped result (one row per group, never per employee), per ``by``."""
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return df.withColumn(out, numbers.pct(F.col(count_col), total))


def cohort_domains(view: DataFrame) -> DataFrame:
    """Filter choices: sorted departments and statuses, whole-dollar salary bounds."""
    return view.agg(
        F.sort_array(F.collect_set("Department")).alias("departments"),
        F.sort_array(F.collect_set("EmploymentStatus")).alias("statuses"),
        F.min("Salary").cast("bigint").alias("salary_min"),
        F.max("Salary").cast("bigint").alias("salary_max"),
    )


def headline_kpis(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Headline cards: employees, departments, actives, attrition, means."""
    agg = cohort.groupBy(*by).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_distinct("Department").alias("departments"),
        F.count_if(_active()).alias("active_count"),
        F.sum("is_terminated").alias("_terminated"),
        F.avg(F.col("Salary").cast("double")).alias("avg_salary"),
        F.avg("EngagementSurvey").alias("avg_engagement"),
        F.avg("tenure_years").alias("avg_tenure_years"),
    )
    return agg.select(
        *by, "employees", "departments", "active_count",
        numbers.pct(F.col("active_count"), F.col("employees")).alias("active_share_pct"),
        F.coalesce(numbers.pct(F.col("_terminated"), F.col("employees")), F.lit(0.0))
        .alias("attrition_rate_pct"),
        "avg_salary", "avg_engagement", "avg_tenure_years")


def attrition_by_department(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Total, terminated and attrition rate per department, lowest rate first."""
    return (cohort.where(F.col("Department").isNotNull())
            .groupBy(*by, F.col("Department").alias("department"))
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum("is_terminated").cast("bigint").alias("terminated"))
            .withColumn("attrition_rate_pct", numbers.pct(F.col("terminated"), F.col("total")))
            .orderBy(*by, "attrition_rate_pct", "department"))


def exit_reasons(cohort: DataFrame, k: int = 8, by: tuple = ()) -> DataFrame:
    """The ``k`` most common termination reasons among leavers (per ``by``).

    Per cohort, the top ``k`` is taken by a window over the already
    aggregated reasons, one row per distinct reason, never per leaver.
    """
    counts = (cohort.where((F.col("is_terminated") == 1) & F.col("TermReason").isNotNull())
              .groupBy(*by, F.col("TermReason").alias("reason"))
              .agg(F.count(F.lit(1)).alias("leavers")))
    if not by:
        return counts.orderBy(F.col("leavers").desc(), F.col("reason").asc()).limit(k)
    w = Window.partitionBy(*by).orderBy(F.col("leavers").desc(), F.col("reason").asc())
    return (counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
            .drop("_rank").orderBy(*by, F.col("leavers").desc(), F.col("reason").asc()))


def hires_and_exits_by_year(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Hires per hire year and exits per termination year, in one aggregation.

    Each row emits up to two dated events, so hires and exits are counted
    in a single pass without a join between the two series.
    """
    events = cohort.select(*by, F.explode(F.array(
        F.struct(F.year("DateofHire").alias("year"), F.lit(1).alias("h"), F.lit(0).alias("x")),
        F.struct(F.when(F.col("is_terminated") == 1, F.year("DateofTermination")).alias("year"),
                 F.lit(0).alias("h"), F.lit(1).alias("x")),
    )).alias("e")).select(*by, "e.*").where(F.col("year").isNotNull())
    return (events.groupBy(*by, "year")
            .agg(F.sum("h").cast("bigint").alias("hires"), F.sum("x").cast("bigint").alias("exits"))
            .orderBy(*by, "year"))


def status_breakdown(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Count and share of each non-NULL status."""
    counts = (cohort.where(F.col("EmploymentStatus").isNotNull())
              .groupBy(*by, F.col("EmploymentStatus").alias("status"))
              .agg(F.count(F.lit(1)).alias("employees")))
    return _share(counts, "employees", by=by)


def active_pay_by_department_gender(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Mean salary of actives by department and gender."""
    return (cohort.where(_active() & F.col("Department").isNotNull() & F.col("Sex").isNotNull())
            .groupBy(*by, F.col("Department").alias("department"), F.col("Sex").alias("gender"))
            .agg(F.avg(F.col("Salary").cast("double")).alias("avg_salary")))


def active_absence_cost(cohort: DataFrame, workdays: int = 260, by: tuple = ()) -> DataFrame:
    """Total absence cost and mean absences of actives per department."""
    cost = F.col("Salary").cast("double") / F.lit(float(workdays)) * F.col("Absences")
    return (cohort.where(_active() & F.col("Department").isNotNull())
            .groupBy(*by, F.col("Department").alias("department"))
            .agg(F.coalesce(F.sum(cost), F.lit(0.0)).alias("total_absence_cost"),
                 F.avg("Absences").alias("avg_absences"))
            .orderBy(*by, F.col("total_absence_cost").desc()))


def rating_distribution(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Count and share of each listed rating present, in rating order."""
    counts = (cohort.where(F.col("PerformanceScore").isin(labels.RATINGS))
              .groupBy(*by, F.col("PerformanceScore").alias("rating"))
              .agg(F.count(F.lit(1)).alias("employees")))
    order = None
    for i, r in enumerate(labels.RATINGS, start=1):
        cond = F.col("rating") == r
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return (_share(counts, "employees", by=by)
            .select(*by, "rating", order.alias("sort_order"), "employees", "share_pct")
            .orderBy(*by, "sort_order"))


def engagement_satisfaction_points(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Per-row engagement and satisfaction with rating, department and salary."""
    return (cohort.where(F.col("EngagementSurvey").isNotNull() & F.col("EmpSatisfaction").isNotNull())
            .select(*by, "EmpID", "EngagementSurvey", "EmpSatisfaction", "PerformanceScore",
                    labels.performance_rank("PerformanceScore", ignore_case=False).alias("perf_rank"),
                    "Department", "Salary"))


def _by_rating(cohort: DataFrame, value: Column, out: str, by: tuple = ()) -> DataFrame:
    """One row per listed rating, even when a rating has no rows.

    The four conditional means come from one aggregation and are then laid
    out as rows, so missing ratings need no join to a category table.
    """
    agg = cohort.groupBy(*by).agg(*[F.avg(F.when(F.col("PerformanceScore") == r, value)).alias(f"_{i}")
                                    for i, r in enumerate(labels.RATINGS, start=1)])
    return agg.select(*by, F.explode(F.array(*[
        F.struct(F.lit(r).alias("rating"), F.lit(i).alias("sort_order"), F.col(f"_{i}").alias(out))
        for i, r in enumerate(labels.RATINGS, start=1)])).alias("r")).select(*by, "r.*")


def salary_by_rating(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Mean salary for each of the four ratings."""
    return _by_rating(cohort, F.col("Salary").cast("double"), "avg_salary", by)


def absences_by_rating(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Mean absences for each of the four ratings."""
    return _by_rating(cohort, F.col("Absences").cast("double"), "avg_absences", by)


def hires_by_source(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Rows per recruitment source, most first."""
    return (cohort.where(F.col("RecruitmentSource").isNotNull())
            .groupBy(*by, F.col("RecruitmentSource").alias("source"))
            .agg(F.count(F.lit(1)).alias("employees"))
            .orderBy(*by, F.col("employees").desc(), F.col("source")))


def exceeds_rate_by_source(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Percent rated Exceeds per source; unrated rows stay in the denominator."""
    return (cohort.where(F.col("RecruitmentSource").isNotNull())
            .groupBy(*by, F.col("RecruitmentSource").alias("source"))
            .agg(numbers.pct(F.count_if(F.col("PerformanceScore") == "Exceeds"), F.count(F.lit(1)))
                 .alias("exceeds_rate_pct"))
            .orderBy(*by, "exceeds_rate_pct", "source"))


def diversity_by_rating(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Rows by hiring channel label and rating, both non-NULL."""
    label = labels.hire_channel("FromDiversityJobFairID")
    return (cohort.where(label.isNotNull() & F.col("PerformanceScore").isNotNull())
            .groupBy(*by, label.alias("hire_label"), F.col("PerformanceScore").alias("rating"))
            .agg(F.count(F.lit(1)).alias("employees")))


def tenure_by_source(cohort: DataFrame, by: tuple = ()) -> DataFrame:
    """Mean tenure per source, longest first."""
    return (cohort.where(F.col("RecruitmentSource").isNotNull())
            .groupBy(*by, F.col("RecruitmentSource").alias("source"))
            .agg(F.avg("tenure_years").alias("avg_tenure_years"))
            .orderBy(*by, F.col("avg_tenure_years").desc_nulls_last(), F.col("source")))


# Every dashboard table, by name, for refreshing saved cohorts in one run.
DASHBOARD_TABLES = {
    "headline_kpis": headline_kpis,
    "attrition_by_department": attrition_by_department,
    "exit_reasons": exit_reasons,
    "hires_and_exits_by_year": hires_and_exits_by_year,
    "status_breakdown": status_breakdown,
    "active_pay_by_department_gender": active_pay_by_department_gender,
    "active_absence_cost": active_absence_cost,
    "rating_distribution": rating_distribution,
    "engagement_satisfaction_points": engagement_satisfaction_points,
    "salary_by_rating": salary_by_rating,
    "absences_by_rating": absences_by_rating,
    "hires_by_source": hires_by_source,
    "exceeds_rate_by_source": exceeds_rate_by_source,
    "diversity_by_rating": diversity_by_rating,
    "tenure_by_source": tenure_by_source,
}
