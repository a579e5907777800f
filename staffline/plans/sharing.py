"""A copy of the roster for analysts outside HR, in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions import numbers
from staffline.operators.cohort import strip_outer
from staffline.session import shared_dir

# What outsiders may know of a person; later rounds hide one more, from the last.
DESCRIPTION = ["department", "job_title", "sex", "hire_year", "birth_decade", "race"]
HIDDEN_IN_ORDER = ["race", "birth_decade", "hire_year", "sex", "job_title"]


def _described(roster: DataFrame) -> DataFrame:
    decade = (F.floor(F.year("DOB") / 10) * 10).cast("int")
    return roster.select(
        "EmpID", strip_outer("Department").alias("department"), strip_outer("Position").alias("job_title"),
        strip_outer("Sex").alias("sex"), F.year("DateofHire").alias("hire_year"), decade.alias("birth_decade"),
        strip_outer("RaceDesc").alias("race"),
        F.round(F.col("Salary") / 1000, 0).cast("int").alias("salary_thousands"),
        F.col("EmploymentStatus").alias("employment_status"), F.col("PerformanceScore").alias("performance_score"),
        numbers.nan_to_null("EngagementSurvey").alias("engagement_score"),
        F.col("EmpSatisfaction").alias("satisfaction_score"), F.col("Absences").alias("absences"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition: equal in all ``columns``, where NULL equals NULL."""
    condition = F.lit(True)
    for column in columns:
        condition &= left[column].eqNullSafe(right[f"_{column}"])
    return condition


def release_rounds(rows: DataFrame, k: int) -> DataFrame:
    """The round in which each description is released (``hidden``), without those withheld.

    Rows with one description are released together, so rounds work on distinct pairs
    of description and employee. Those left after the first round belong to rare descriptions.
    """
    shared_dir(rows.sparkSession)
    left = rows.select(*DESCRIPTION, "EmpID").distinct().checkpoint()
    released = None
    for hidden in range(len(HIDDEN_IN_ORDER) + 1):
        shown = [c for c in DESCRIPTION if c not in HIDDEN_IN_ORDER[:hidden]]
        common = (left.select(*shown, "EmpID").distinct().groupBy(*shown).count().where(F.col("count") >= k)
                  .select(*[F.col(c).alias(f"_{c}") for c in shown], F.lit(hidden).alias("hidden")))
        tried = left.join(common, _same(left, common, shown), "left").select(*left.columns, "hidden").checkpoint()
        found = tried.where("hidden is not null").select(*DESCRIPTION, "hidden").distinct()
        released = found if released is None else released.union(found)
        left = tried.where("hidden is null").drop("hidden")
    return released


def shareable_roster(roster: DataFrame, k: int = 5) -> DataFrame:
    """Rows whose description at least ``k`` employees share, without ids and names.

    Where fewer share it, race, birth decade, hire year, sex and job title are hidden one
    after another (``hidden`` says how many) until enough of the rows left over do. Rows
    that are rare even by department alone are withheld.
    """
    rows = _described(roster)
    rounds = release_rounds(rows, k).select(*[F.col(c).alias(f"_{c}") for c in DESCRIPTION], "hidden")
    shown = [F.when(F.col("hidden") <= HIDDEN_IN_ORDER.index(c), F.col(c)).alias(c) if c in HIDDEN_IN_ORDER else F.col(c)
             for c in DESCRIPTION]
    details = [c for c in rows.columns if c not in ("EmpID", *DESCRIPTION)]
    return rows.join(rounds, _same(rows, rounds, DESCRIPTION)).select("hidden", *shown, *details)
