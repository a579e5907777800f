"""The dashboard view of the roster and cohort selection over it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions import dates, numbers

# Columns the dashboard strips of outer white space (tabs included).
STRIPPED_COLUMNS = ["Department", "Sex", "PerformanceScore", "RecruitmentSource", "EmploymentStatus"]
# Outer white space as the dashboard strips it: space, tab, line breaks, form feed, vertical tab.
_OUTER = " \t\n\r\f\x0B"


def strip_outer(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_OUTER))


def dashboard_view(roster: DataFrame, as_of=dates.DEFAULT_AS_OF) -> DataFrame:
    """Roster rows with the dashboard's derived columns.

    Five category columns are stripped; ``is_terminated`` is 1 unless the
    stripped status is exactly 'Active' (NULL counts as terminated);
    ``tenure_years`` runs to the termination date or ``as_of`` over 365
    days; NaN engagement scores become NULL.
    """
    out = roster
    for name in STRIPPED_COLUMNS:
        out = out.withColumn(name, strip_outer(name))
    active = F.coalesce(F.col("EmploymentStatus") == "Active", F.lit(False))
    return (out
            .withColumn("EngagementSurvey", numbers.nan_to_null("EngagementSurvey"))
            .withColumn("is_terminated", F.when(active, F.lit(0)).otherwise(F.lit(1)))
            .withColumn("tenure_years",
                        dates.tenure_years("DateofHire", "DateofTermination", as_of)))


@dataclass(frozen=True)
class Cohort:
    """A saved cohort: ``None`` leaves a dimension unrestricted, while an
    empty list selects nothing, as the dashboard's multi-selects do."""

    name: str = "all"
    departments: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    ratings: Sequence[str] | None = None
    salary_min: float | None = None
    salary_max: float | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        for column, values in (("Department", self.departments),
                               ("EmploymentStatus", self.statuses),
                               ("PerformanceScore", self.ratings)):
            if values is not None:
                cond = cond & (F.col(column).isin(list(values)) if values else F.lit(False))
        if self.salary_min is not None or self.salary_max is not None:
            lo = self.salary_min if self.salary_min is not None else float("-inf")
            hi = self.salary_max if self.salary_max is not None else float("inf")
            cond = cond & F.col("Salary").cast("double").between(lo, hi)
        return cond


def select_cohort(view: DataFrame, cohort: Cohort | None = None) -> DataFrame:
    """Rows of the dashboard view inside ``cohort`` (all rows by default)."""
    if cohort is None:
        return view
    return view.where(cohort.predicate())
