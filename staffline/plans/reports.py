"""Workforce, payroll and pay-equity reports over the employee table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import dates, labels, numbers, text


def _active(df: DataFrame) -> DataFrame:
    return df.where(labels.is_active_ci("EmploymentStatus"))


def avg_salary_by_department(roster: DataFrame) -> DataFrame:
    """Unrounded mean salary per department as stored, highest first."""
    return (roster.groupBy("Department").agg(F.avg(F.col("Salary").cast("double")).alias("avg_salary"))
            .orderBy(F.col("avg_salary").desc_nulls_last()))


def diversity_hire_count(roster: DataFrame) -> DataFrame:
    """Rows hired through a diversity job fair."""
    return roster.agg(F.count_if(F.col("FromDiversityJobFairID") == 1).alias("diversity_hires"))


def hired_in_year(roster: DataFrame, year: int = 2012) -> DataFrame:
    """Name and hire date of rows hired in ``year``.

    Written as a date range rather than ``year(DateofHire) = year`` so the
    bound reaches the Parquet scan as a pushed filter.
    """
    start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return (roster.where((F.col("DateofHire") >= F.lit(start)) & (F.col("DateofHire") < F.lit(end)))
            .select("Employee_Name", "DateofHire"))


def headcount_breakdowns(roster: DataFrame,
                         attributes: tuple[str, ...] = ("RaceDesc", "Sex", "PerformanceScore")) -> DataFrame:
    """Headcount per value of each attribute, stacked into one result.

    The attributes are unpivoted into (attribute, value) pairs and counted
    in a single aggregation, so the table is scanned once.
    """
    pairs = roster.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes])).alias("p")).select("p.*")
    return pairs.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("headcount"))


def _low_performer() -> F.Column:
    return F.lower("PerformanceScore").isin([r.lower() for r in labels.LOW_PERFORMER_RATINGS])


def low_performers(roster: DataFrame) -> DataFrame:
    """Rows rated Needs Improvement or PIP (any case), any status."""
    return roster.where(_low_performer()).select("EmpID", "Employee_Name", "PerformanceScore")


def top_absent_low_performers(roster: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` active low performers with the most absences.

    Sort-then-limit plans as a top-k that keeps ``k`` rows per task before
    the single final merge.
    """
    return (_active(roster).where(_low_performer())
            .orderBy(F.col("Absences").desc_nulls_last(), F.col("EmpID").asc(),
                     F.col("Employee_Name").asc_nulls_last())
            .limit(k)
            .select("EmpID", "Employee_Name", "Absences"))


def top_earners(roster: DataFrame, n: int = 3) -> DataFrame:
    """Every row holding one of its department's ``n`` highest distinct salaries.

    A dense rank filtered to ``n`` lets Spark insert a window group limit on
    the map side: each task keeps only its own top ``n`` salary values per
    department before the shuffle, so a department holding most rows
    moves a handful of rows rather than all of them.
    """
    w = Window.partitionBy("Department").orderBy(F.col("Salary").desc_nulls_last())
    return (roster.withColumn("_rank", F.dense_rank().over(w))
            .where(F.col("_rank") <= n)
            .select("Department", "EmpID", "Employee_Name", "Sex", "MaritalDesc",
                    "Position", "Salary"))


def termination_breakdown(roster: DataFrame) -> DataFrame:
    """Leavers by upper-cased reason and stored status."""
    return (roster.where(F.col("DateofTermination").isNotNull())
            .groupBy(F.upper("TermReason").alias("term_reason"), F.col("EmploymentStatus"))
            .agg(F.count(F.lit(1)).alias("employee_count")))


def gross_pay_summary(roster: DataFrame) -> DataFrame:
    """Payroll register of active employees by trimmed department."""
    salary = F.col("Salary")
    agg = (_active(roster).groupBy(text.strip_spaces("Department").alias("department"))
           .agg(F.count(F.lit(1)).alias("active_headcount"),
                F.sum(salary).alias("_total"),
                numbers.mean_half_up(salary, 2, 2).alias("_avg"),
                F.min(salary).alias("min_salary"),
                F.max(salary).alias("max_salary")))
    return (agg.select(
        "department", "active_headcount",
        numbers.round_money(F.col("_total"), 2, 20).alias("total_annual_payroll_usd"),
        numbers.round_money(F.col("_total") / F.lit(12).cast("decimal(10,0)"), 2, 20)
        .alias("total_monthly_payroll_usd"),
        numbers.round_money(F.col("_avg"), 2, 14).alias("avg_annual_salary"),
        F.col("min_salary").cast("decimal(10,2)"),
        F.col("max_salary").cast("decimal(10,2)"))
        .orderBy(F.col("total_annual_payroll_usd").desc_nulls_last()))


def absence_cost_summary(roster: DataFrame, workdays: int = 260) -> DataFrame:
    """Absence cost of active employees by trimmed department, and its share
    of payroll. The cost is summed exactly and rounded once."""
    salary, absences = F.col("Salary"), F.col("Absences")
    agg = (_active(roster).groupBy(text.strip_spaces("Department").alias("department"))
           .agg(F.count(F.lit(1)).alias("employee_count"),
                F.sum(absences).cast("bigint").alias("total_absence_days"),
                numbers.avg_half_up(absences, 1).alias("avg_absences_per_employee"),
                F.sum(salary * absences.cast("decimal(10,0)")).alias("_cost_days"),
                F.sum(salary).alias("_payroll")))
    cost = F.col("_cost_days") / F.lit(workdays).cast("decimal(10,0)")
    share = F.when(F.col("_payroll") != 0,
                   F.col("_cost_days") * F.lit(100).cast("decimal(10,0)")
                   / (F.col("_payroll") * F.lit(workdays).cast("decimal(10,0)")))
    return (agg.select(
        "department", "employee_count", "total_absence_days", "avg_absences_per_employee",
        numbers.round_money(cost, 2, 24).alias("estimated_absence_cost_usd"),
        numbers.round_money(F.col("_payroll"), 2, 20).alias("total_payroll_usd"),
        F.round(share, 2).cast("double").alias("absence_cost_as_pct_of_payroll"))
        .orderBy(F.col("estimated_absence_cost_usd").desc_nulls_last()))


def offboarding_list(roster: DataFrame, workdays: int = 260) -> DataFrame:
    """Terminated rows with a termination date, newest first, for final pay."""
    days = dates.days_between("DateofHire", "DateofTermination")
    return (roster.where(F.lower("EmploymentStatus").isin(labels.TERMINATED_STATUSES)
                         & F.col("DateofTermination").isNotNull())
            .select("EmpID",
                    text.strip_spaces("Employee_Name").alias("employee_name"),
                    text.strip_spaces("Department").alias("department"),
                    text.strip_spaces("Position").alias("job_title"),
                    F.col("DateofTermination").alias("termination_date"),
                    F.col("TermReason").alias("termination_reason"),
                    F.col("EmploymentStatus").alias("status"),
                    F.col("Salary").alias("annual_salary"),
                    numbers.round_money(numbers.rate_per_day(F.col("Salary"), workdays), 2, 12)
                    .alias("daily_rate_usd"),
                    days.alias("total_days_employed"),
                    numbers.ratio_half_up(days, F.lit(365), 1).alias("tenure_years"))
            .orderBy(F.col("termination_date").desc()))


def performance_watchlist(roster: DataFrame) -> DataFrame:
    """Active low performers with pay, attendance, survey scores and manager."""
    return (_active(roster).where(_low_performer())
            .select("EmpID",
                    text.strip_spaces("Employee_Name").alias("employee_name"),
                    text.strip_spaces("Department").alias("department"),
                    text.strip_spaces("Position").alias("job_title"),
                    F.col("PerformanceScore").alias("performance_score"),
                    F.col("Salary").alias("annual_salary"),
                    F.col("Absences").alias("total_absences"),
                    F.col("DaysLateLast30").alias("days_late_last_30"),
                    numbers.nan_to_null("EngagementSurvey").alias("engagement_score"),
                    F.col("EmpSatisfaction").alias("satisfaction_score"),
                    text.strip_spaces("ManagerName").alias("manager_name"),
                    F.col("LastPerformanceReview_Date").alias("last_review_date"))
            .orderBy(F.col("performance_score").asc_nulls_last(),
                     F.col("total_absences").desc_nulls_last()))


def pay_equity_by_department(roster: DataFrame) -> DataFrame:
    """Active headcount and pay by trimmed department and gender."""
    salary = F.col("Salary")
    return (_active(roster)
            .groupBy(text.strip_spaces("Department").alias("department"),
                     text.strip_spaces("Sex").alias("gender"))
            .agg(F.count(F.lit(1)).alias("headcount"),
                 numbers.mean_half_up(salary, 2, 2).cast("decimal(14,2)").alias("avg_salary"),
                 F.min(salary).alias("min_salary"),
                 F.max(salary).alias("max_salary"))
            .orderBy(F.col("department").asc_nulls_last(), F.col("avg_salary").desc_nulls_last()))


def pay_by_gender(roster: DataFrame) -> DataFrame:
    """Active headcount with mean annual and monthly pay by trimmed gender."""
    salary = F.col("Salary")
    agg = (_active(roster).groupBy(text.strip_spaces("Sex").alias("gender"))
           .agg(F.count(F.lit(1)).alias("total_active_headcount"),
                F.sum(salary).alias("_sum"), F.count(salary).alias("_n")))
    n = F.col("_n").cast("decimal(20,0)")
    mean = F.try_divide(F.col("_sum"), n)
    monthly = F.try_divide(F.col("_sum"), n * F.lit(12).cast("decimal(10,0)"))
    return (agg.select("gender", "total_active_headcount",
                       numbers.round_money(mean, 2, 14).alias("avg_annual_salary"),
                       numbers.round_money(monthly, 2, 14).alias("avg_monthly_salary"))
            .orderBy(F.col("avg_annual_salary").desc_nulls_last()))


def gender_pay_gap(roster: DataFrame) -> DataFrame:
    """Male minus female mean salary, in dollars and as % of the female mean."""
    sex = text.strip_spaces("Sex")
    salary = F.col("Salary").cast("double")
    agg = roster.agg(F.avg(F.when(sex == "M", salary)).alias("male_avg_salary"),
                     F.avg(F.when(sex == "F", salary)).alias("female_avg_salary"))
    gap = F.col("male_avg_salary") - F.col("female_avg_salary")
    return agg.select("male_avg_salary", "female_avg_salary", gap.alias("pay_gap"),
                      F.try_divide(gap * F.lit(100.0), F.col("female_avg_salary")).alias("pay_gap_pct"))


def workforce_snapshot(roster: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """One-row snapshot: status counts and shares, pay, surveys, hire range,
    departments and active tenure statistics (all unrounded)."""
    active = F.coalesce(labels.is_active_ci("EmploymentStatus"), F.lit(False))
    tenure = F.when(active, dates.days_between("DateofHire", dates.as_date(as_of)) / F.lit(365.0))
    agg = roster.agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.count_if(active).alias("active_count"),
        F.avg(F.col("Salary").cast("double")).alias("avg_salary"),
        F.avg(numbers.nan_to_null("EngagementSurvey")).alias("avg_engagement"),
        F.avg("EmpSatisfaction").alias("avg_satisfaction"),
        F.min("DateofHire").alias("first_hire_date"),
        F.max("DateofHire").alias("last_hire_date"),
        F.count_distinct(text.strip_spaces("Department")).alias("department_count"),
        F.avg(tenure).alias("avg_active_tenure_years"),
        F.median(tenure).alias("median_active_tenure_years"),
        F.min(tenure).alias("min_active_tenure_years"),
        F.max(tenure).alias("max_active_tenure_years"),
    )
    total = F.col("total_employees")
    terminated = total - F.col("active_count")
    return agg.select(
        "total_employees", "active_count", terminated.alias("terminated_count"),
        numbers.pct(F.col("active_count"), total).alias("active_share_pct"),
        numbers.pct(terminated, total).alias("attrition_rate_pct"),
        "avg_salary", "avg_engagement", "avg_satisfaction", "first_hire_date", "last_hire_date",
        "department_count", "avg_active_tenure_years", "median_active_tenure_years",
        "min_active_tenure_years", "max_active_tenure_years")


def department_share(roster: DataFrame) -> DataFrame:
    """Headcount per trimmed department and its share of all rows.

    The total is a scalar subquery over the same scan, not a join.
    """
    total = roster.agg(F.count(F.lit(1))).scalar()
    return (roster.groupBy(text.strip_spaces("Department").alias("department"))
            .agg(F.count(F.lit(1)).alias("headcount"))
            .select("department", "headcount", numbers.pct(F.col("headcount"), total)
                    .alias("pct_of_workforce")))


def attrition_by_manager(staged: DataFrame) -> DataFrame:
    """Headcount, leavers and preventable exits per manager, with the
    manager's own name from the roster (one hop up the reporting line).

    Rows are aggregated per manager id first, so a manager with a large
    share of all rows is a single row by the time the names are joined;
    the name side is reduced to one row per EmpID the same way.
    """
    per_manager = (staged.where(F.col("manager_emp_id").isNotNull())
                   .groupBy(F.col("manager_emp_id").alias("ManagerID"))
                   .agg(F.count(F.lit(1)).alias("headcount"),
                        F.sum("is_terminated").cast("bigint").alias("terminations"),
                        F.count_if(F.col("termination_category") == labels.PREVENTABLE_LABEL)
                        .alias("preventable_exits")))
    names = (staged.groupBy(F.col("EmpID").alias("ManagerID"))
             .agg(F.min("employee_name").alias("manager_name")))
    return (per_manager.join(names, "ManagerID", "left")
            .select("ManagerID", "manager_name", "headcount", "terminations",
                    numbers.pct_half_up(F.col("terminations"), F.col("headcount"), 1)
                    .alias("attrition_rate_pct"),
                    "preventable_exits",
                    numbers.pct_half_up(F.col("preventable_exits"), F.col("headcount"), 1)
                    .alias("preventable_rate_pct"))
            .orderBy(F.col("preventable_exits").desc(), F.col("ManagerID")))


def tenure_cohort_retention(roster: DataFrame, as_of=dates.DEFAULT_AS_OF,
                            years: tuple[int, ...] = (1, 2, 5)) -> DataFrame:
    """Per hire year: hires, and for each horizon k the rows whose k-th
    anniversary falls on or before ``as_of`` (eligible) and the share of
    them not terminated on or before that anniversary.

    One aggregation over the roster, grouped by hire year.
    """
    hire, term = F.col("DateofHire"), F.col("DateofTermination")
    aggs = [F.count(F.lit(1)).alias("hires")]
    outs = []
    for k in years:
        anniversary = F.add_months(hire, 12 * k)
        eligible = anniversary <= dates.as_date(as_of)
        retained = eligible & (term.isNull() | (term > anniversary))
        aggs += [F.count_if(eligible).alias(f"eligible_{k}y"), F.count_if(retained).alias(f"_kept_{k}")]
        outs += [F.col(f"eligible_{k}y"),
                 numbers.pct(F.col(f"_kept_{k}"), F.col(f"eligible_{k}y")).alias(f"retained_{k}y_pct")]
    return (roster.where(hire.isNotNull())
            .groupBy(F.year(hire).alias("hire_year"))
            .agg(*aggs)
            .select("hire_year", "hires", *outs)
            .orderBy("hire_year"))


def absence_by_manager(roster: DataFrame) -> DataFrame:
    """Mean absences of each manager's active team against what its mix of
    departments would lead one to expect.

    A team's expected value is the mean of its members' department norms. Rows are
    reduced to (manager, department) sums before they meet the norms.
    """
    active = F.lower(text.strip_whitespace("EmploymentStatus")) == "active"
    counted = roster.where(active & F.col("Absences").isNotNull())
    teams = (counted.groupBy("ManagerID", text.strip_whitespace("Department").alias("department"))
             .agg(F.count("*").alias("members"), F.sum("Absences").alias("absences")))
    norms = teams.groupBy(F.col("department").alias("norm_department")).agg(
        (F.sum("absences") / F.sum("members")).alias("norm"))
    sums = (teams.where("ManagerID is not null").join(norms, F.col("department").eqNullSafe(F.col("norm_department")))
            .groupBy("ManagerID").agg(F.sum("members").alias("team_size"), F.sum("absences").alias("absences"),
                                      F.sum(F.col("members") * F.col("norm")).alias("expected")))
    means = sums.select("ManagerID", "team_size", (F.col("absences") / F.col("team_size")).alias("avg_absences"),
                        (F.col("expected") / F.col("team_size")).alias("expected_absences"))
    return means.withColumn("absence_ratio", F.try_divide("avg_absences", "expected_absences"))


def controlled_pay_equity(roster: DataFrame, as_of=dates.DEFAULT_AS_OF, threshold: float = 5.0) -> DataFrame:
    """Gender pay gap per department and position, raw and for equal service.

    For the controlled gap each woman is compared with the mean salary of the men of her
    department and position with as many full years of service; women without such
    men are left out. The sums per year of service say all that is needed, so no two
    persons are ever joined. ``review`` marks gaps over ``threshold`` percent.
    """
    sex = F.upper(text.strip_whitespace("Sex"))
    service = F.floor(dates.days_between("DateofHire", dates.as_date(as_of)) / 365)
    rows = roster.where(F.lower(text.strip_whitespace("EmploymentStatus")) == "active").select(
        text.strip_whitespace("Department").alias("department"), text.strip_whitespace("Position").alias("job_title"),
        service.alias("service"), F.when(sex == "F", F.col("Salary")).alias("woman"), F.when(sex == "M", F.col("Salary")).alias("man"))
    years = (rows.dropna(subset=["department", "job_title", "service"]).where("woman is not null or man is not null")
             .groupBy("department", "job_title", "service")
             .agg(F.count("woman").alias("women"), F.count("man").alias("men"),
                  F.coalesce(F.sum("woman"), F.lit(0)).cast("double").alias("women_pay"),
                  F.coalesce(F.sum("man"), F.lit(0)).cast("double").alias("men_pay")))
    both = (F.col("women") > 0) & (F.col("men") > 0)
    roles = years.groupBy("department", "job_title").agg(
        *[F.sum(c).alias(c) for c in ("women", "men", "women_pay", "men_pay")],
        F.sum(F.when(both, F.col("women")).otherwise(0)).alias("compared_women"),
        F.sum(F.when(both, F.col("women_pay"))).alias("compared_pay"),
        F.sum(F.when(both, F.col("men_pay") / F.col("men") * F.col("women"))).alias("equal_pay"))
    women_mean, men_mean = (F.try_divide(F.col(f"{who}_pay"), F.col(who)) for who in ("women", "men"))
    gap = F.try_divide(100 * (F.col("equal_pay") - F.col("compared_pay")), F.col("compared_pay"))
    return roles.select("department", "job_title", "women", "men", "compared_women",
                        F.round(F.try_divide(100 * (men_mean - women_mean), women_mean), 2).alias("raw_gap_pct"),
                        F.round(gap, 2).alias("controlled_gap_pct"), F.coalesce(gap > threshold, F.lit(False)).alias("review"))


def monthly_headcount(roster: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """Joiners, leavers, headcount and yearly turnover per department and month, from its
    first hire to the last month that ended before ``as_of``, quiet months included.

    Rows shrink to monthly sums first; headcounts are running totals of these. Rows that
    end before they start are left out. Turnover is the leavers of twelve months in percent of
    their mean closing headcount, NULL until there are twelve months.
    """
    hired, left = F.col("DateofHire"), F.col("DateofTermination")
    moves = (roster.where(hired.isNotNull() & (left.isNull() | (left >= hired)))
             .select(text.strip_whitespace("Department").alias("department"), F.inline(F.array(
                 F.struct(F.trunc(hired, "month").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("gone")),
                 F.struct(F.trunc(left, "month").alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("gone")))))
             .where("month is not null").groupBy("department", "month").agg(F.sum("joined").alias("joined"), F.sum("gone").alias("gone")))
    last = F.add_months(F.trunc(dates.as_date(as_of), "month"), -1)
    quiet = (moves.groupBy("department").agg(F.min("month").alias("first")).where(F.col("first") <= last)
             .select("department", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"),
                     F.lit(0).alias("joined"), F.lit(0).alias("gone")))
    months = (moves.where(F.col("month") <= last).unionByName(quiet).groupBy("department", "month")
              .agg(F.sum("joined").alias("joiners"), F.sum("gone").alias("leavers")))
    in_order = Window.partitionBy("department").orderBy("month")
    year = in_order.rowsBetween(-11, 0)
    closing = months.withColumn("closing_headcount", F.sum(F.col("joiners") - F.col("leavers")).over(in_order))
    turnover = F.try_divide(100 * F.sum("leavers").over(year), F.avg("closing_headcount").over(year))
    return closing.select("department", "month", (F.col("closing_headcount") - F.col("joiners") + F.col("leavers")).alias("opening_headcount"),
                          "joiners", "leavers", "closing_headcount",
                          F.when(F.count("*").over(year) == 12, turnover).alias("turnover_12m_pct"))
