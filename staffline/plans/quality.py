"""Data-quality checks on the employee table and the gate built from them.

Each row-level rule is a predicate, so the gate evaluates all of them in a
single aggregation pass; only the key, orphan and outlier checks need a
second look at the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import dates, numbers, text

# Fields that reporting depends on, with the names of their NULL counts.
CRITICAL_FIELDS = [
    ("EmpID", "null_emp_id"),
    ("Employee_Name", "null_employee_name"),
    ("Department", "null_department"),
    ("Salary", "null_salary"),
    ("EmploymentStatus", "null_employment_status"),
    ("DateofHire", "null_hire_date"),
    ("PerformanceScore", "null_performance_score"),
    ("ManagerID", "null_manager_id"),
    ("RecruitmentSource", "null_recruitment_source"),
]

ACTIVE_WITH_TERMINATION = "FAIL — Active employee has termination date"
TERMINATED_WITHOUT_DATE = "FAIL — Terminated employee missing termination date"

# Check names of the quality gate, in report order.
GATE_CHECKS = ["row_count", "duplicate_keys", "critical_nulls", "date_order",
               "future_hires", "salary_outliers", "orphan_managers", "status_consistency"]


def _active(status: Column) -> Column:
    return F.lower(status) == "active"


def status_verdict(df: DataFrame) -> Column:
    status = F.col("EmploymentStatus")
    term = F.col("DateofTermination")
    return (F.when(_active(status) & term.isNotNull(), F.lit(ACTIVE_WITH_TERMINATION))
            .when(status.isNotNull() & ~_active(status) & term.isNull(),
                  F.lit(TERMINATED_WITHOUT_DATE))
            .otherwise(F.lit("PASS")))


def terminated_before_hire() -> Column:
    return F.coalesce(F.col("DateofTermination") < F.col("DateofHire"), F.lit(False))


def hired_after(as_of) -> Column:
    return F.coalesce(F.col("DateofHire") > dates.as_date(as_of), F.lit(False))


def any_critical_null() -> Column:
    out = F.lit(False)
    for column, _ in CRITICAL_FIELDS:
        out = out | F.col(column).isNull()
    return out


def check_row_count(roster: DataFrame, expected=None) -> DataFrame:
    """Loaded rows against the expected count (default: distinct EmpIDs)."""
    agg = roster.agg(F.count(F.lit(1)).alias("loaded_rows"),
                     F.count_distinct("EmpID").alias("_distinct"))
    exp = F.col("_distinct") if expected is None else F.lit(int(expected))
    return agg.select(
        F.lit("row_count").alias("check_name"),
        F.col("loaded_rows"),
        exp.cast("bigint").alias("expected_rows"),
        (F.col("loaded_rows") - exp).cast("bigint").alias("difference"),
        F.when(F.col("loaded_rows") == exp, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
    )


def check_duplicate_keys(roster: DataFrame, key: str = "EmpID") -> DataFrame:
    """Keys held by more than one row, with their row counts."""
    return (roster.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_nulls(roster: DataFrame) -> DataFrame:
    """One row of NULL counts over the critical fields."""
    return roster.agg(*[F.count_if(F.col(c).isNull()).alias(alias) for c, alias in CRITICAL_FIELDS])


def check_date_order(roster: DataFrame) -> DataFrame:
    """Rows terminated strictly before they were hired."""
    return roster.where(terminated_before_hire()).select(
        "EmpID", "Employee_Name", "DateofHire", "DateofTermination",
        dates.days_between("DateofHire", "DateofTermination").alias("days_employed"))


def check_future_hires(roster: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """Rows hired after ``as_of``."""
    return roster.where(hired_after(as_of)).select("EmpID", "Employee_Name", "DateofHire")


def salary_stats(roster: DataFrame) -> Column:
    """Scalar subquery: mean, population deviation and rounded mean of
    non-NULL salaries, as one struct computed once per query."""
    s = F.col("Salary").cast("double")
    return roster.agg(F.struct(
        F.avg(s).alias("mean"),
        F.stddev_pop(s).alias("std"),
        numbers.avg_half_up("Salary", 2, 2).alias("mean_2dp"),
    )).scalar()


def salary_outliers(roster: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows more than ``sigmas`` population deviations from the mean salary.

    The statistics are a scalar subquery evaluated once, so the roster is
    filtered in place without any join or shuffle.
    """
    stats = salary_stats(roster)
    mean, std = stats.getField("mean"), stats.getField("std")
    dev = F.abs(F.col("Salary").cast("double") - mean)
    return (roster.where((std > 0) & (dev > F.lit(sigmas) * std))
            .select("EmpID", "Employee_Name", "Department", "Salary",
                    stats.getField("mean_2dp").alias("avg_salary"),
                    F.round(dev / std, 2).alias("z_score")))


def orphan_managers(roster: DataFrame) -> DataFrame:
    """Rows whose non-NULL ManagerID matches no EmpID.

    Manager ids are reduced to distinct values before they meet the EmpIDs,
    so a manager named on a large share of rows costs one row in the
    anti-join; the roster is then filtered by the (small) orphan id set.
    """
    manager_ids = (roster.where(F.col("ManagerID").isNotNull())
                   .select(F.col("ManagerID").alias("_mid")).distinct())
    known = roster.select(F.col("EmpID").alias("_mid")).distinct()
    orphan_ids = manager_ids.join(known, on="_mid", how="left_anti")
    return (roster.join(orphan_ids, roster["ManagerID"] == orphan_ids["_mid"], "left_semi")
            .select("EmpID", "Employee_Name", "ManagerID", "ManagerName"))


def check_status_consistency(roster: DataFrame) -> DataFrame:
    """Row counts per stored status and verdict."""
    return (roster.groupBy(F.col("EmploymentStatus"), status_verdict(roster).alias("verdict"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def reconciliation_summary(roster: DataFrame) -> DataFrame:
    """One-row health summary for reconciliation against the source."""
    status = F.col("EmploymentStatus")
    return roster.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(_active(status)).alias("active_count"),
        F.count_if(status.isNotNull() & ~_active(status)).alias("terminated_count"),
        F.count_if(F.col("Salary").isNull()).alias("missing_salary"),
        F.count_if(F.col("Department").isNull()).alias("missing_department"),
        F.count_if(F.col("ManagerID").isNull()).alias("missing_manager_id"),
        numbers.mean_half_up("Salary", 2, 2).cast("decimal(14,2)").alias("avg_salary"),
        F.min("DateofHire").alias("first_hire_date"),
        F.max("DateofHire").alias("last_hire_date"),
        F.count_distinct("Department").alias("distinct_departments"),
        F.count_distinct("RecruitmentSource").alias("distinct_sources"),
    )


def quality_gate(roster: DataFrame, as_of=dates.DEFAULT_AS_OF, expected=None,
                 sigmas: float = 3.0) -> DataFrame:
    """One verdict per check: PASS, FAIL, or REVIEW for salary outliers.

    Row rules, the row count, the distinct key count and the salary
    statistics come from one aggregation; duplicate keys, orphans and
    outliers each add one aggregation over the same scan.
    """
    status = F.col("EmploymentStatus")
    status_fail = ((_active(status) & F.col("DateofTermination").isNotNull())
                   | (status.isNotNull() & ~_active(status) & F.col("DateofTermination").isNull()))
    rules = roster.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_distinct("EmpID").alias("distinct_keys"),
        F.count_if(any_critical_null()).alias("critical_nulls"),
        F.count_if(terminated_before_hire()).alias("date_order"),
        F.count_if(hired_after(as_of)).alias("future_hires"),
        F.count_if(status_fail).alias("status_consistency"),
    )
    expected_col = F.col("distinct_keys") if expected is None else F.lit(int(expected))
    rule_rows = rules.select(F.explode(F.array(
        F.struct(F.lit("row_count").alias("check_name"),
                 F.abs(F.col("loaded") - expected_col).cast("bigint").alias("failing_rows")),
        *[F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("failing_rows"))
          for name in ["critical_nulls", "date_order", "future_hires", "status_consistency"]],
    )).alias("c")).select("c.*")

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows")

    stacked = (rule_rows
               .unionByName(counted(check_duplicate_keys(roster), "duplicate_keys"))
               .unionByName(counted(salary_outliers(roster, sigmas), "salary_outliers"))
               .unionByName(counted(orphan_managers(roster), "orphan_managers")))
    verdict = (F.when(F.col("failing_rows") == 0, F.lit("PASS"))
               .when(F.col("check_name") == "salary_outliers", F.lit("REVIEW"))
               .otherwise(F.lit("FAIL")))
    return stacked.select("check_name", "failing_rows", verdict.alias("verdict"))


# What the data dictionary allows: listed values of text columns, ranges of numbers.
ACCEPTED_VALUES = {
    "Sex": ["M", "F"],
    "MaritalDesc": ["Single", "Married", "Divorced", "Widowed", "Separated"],
    "HispanicLatino": ["Yes", "No"],
    "EmploymentStatus": ["Active", "Voluntarily Terminated", "Terminated for Cause"],
    "Department": ["Production", "IT/IS", "Sales", "Software Engineering", "Admin Offices", "Executive Office"],
    "RecruitmentSource": ["Indeed", "LinkedIn", "Google Search", "Employee Referral", "Diversity Job Fair",
                          "CareerBuilder", "Website", "Other"],
    "PerformanceScore": ["Exceeds", "Fully Meets", "Needs Improvement", "PIP"],
}
ACCEPTED_RANGES = {"FromDiversityJobFairID": (0, 1), "EngagementSurvey": (1, 5), "EmpSatisfaction": (1, 5)}


def check_accepted_values(roster: DataFrame, values=ACCEPTED_VALUES, ranges=ACCEPTED_RANGES) -> DataFrame:
    """Every value outside the dictionary, with the number of rows that have it.

    Texts are compared without outer white space. Numbers out of range, NaN among
    them, share one row for each column. NULL is accepted everywhere.
    """
    faults = []
    for name, accepted in values.items():
        value = text.strip_whitespace(name)
        faults.append(F.when(~value.isin(accepted), F.struct(F.lit(name).alias("column_name"), value.alias("value"))))
    for name, (low, high) in ranges.items():
        # NaN is greater than every number in Spark, so it is out of range.
        faults.append(F.when(~F.col(name).between(low, high),
                             F.struct(F.lit(name).alias("column_name"), F.lit("out of range").alias("value"))))
    return (roster.select(F.explode(F.filter(F.array(*faults), lambda f: f.isNotNull())).alias("f"))
            .groupBy("f.column_name", "f.value").agg(F.count("*").alias("row_count")))
