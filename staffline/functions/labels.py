"""Business labels: status flags, termination categories, ratings and tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Termination reasons (lower case) that count as voluntary and potentially
# preventable, and those that count as involuntary for performance or conduct.
PREVENTABLE_REASONS = [
    "another position", "more money", "career change", "hours",
    "return to school", "relocation out of area", "unhappy",
]
INVOLUNTARY_REASONS = ["no-call, no-show", "attendance", "performance"]
STILL_EMPLOYED_REASON = "n/a-stillemployed"

# Category labels written into the staging layer.
PREVENTABLE_LABEL = "Voluntary — Potentially Preventable"
INVOLUNTARY_LABEL = "Involuntary — Performance/Conduct"
ACTIVE_LABEL = "N/A — Active"
OTHER_LABEL = "Other"

# Performance ratings from best to worst, with the rank used in reports.
RATINGS = ["Exceeds", "Fully Meets", "Needs Improvement", "PIP"]
RATING_RANK = {"Exceeds": 4, "Fully Meets": 3, "Needs Improvement": 2, "PIP": 1}
# Model ordinal of a rating: PIP lowest; unknown ratings sit at 1.
RATING_ORDINAL = {"PIP": 0, "Needs Improvement": 1, "Fully Meets": 2, "Exceeds": 3}
UNKNOWN_RATING_ORDINAL = 1
LOW_PERFORMER_RATINGS = ["Needs Improvement", "PIP"]

# Risk tiers: half-open score ranges (low, high].
RISK_TIERS = [("Low", 0.0, 30.0), ("Medium", 30.0, 60.0), ("High", 60.0, 100.0)]
HIGH_RISK_THRESHOLD = 60.0

TERMINATED_STATUSES = ["voluntarily terminated", "terminated for cause"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_active_ci(status: Column | str) -> Column:
    """Status equals 'Active' ignoring case; NULL stays NULL."""
    return F.lower(_c(status)) == F.lit("active")


def status_simplified(status: Column | str) -> Column:
    """'Active' for an Active status (any case), else 'Terminated', NULL included."""
    return F.when(F.coalesce(is_active_ci(status), F.lit(False)), F.lit("Active")) \
        .otherwise(F.lit("Terminated"))


def is_terminated_flag(status: Column | str) -> Column:
    """0 for an Active status (any case), 1 otherwise, NULL included."""
    return F.when(F.coalesce(is_active_ci(status), F.lit(False)), F.lit(0)).otherwise(F.lit(1))


def termination_category(reason: Column | str) -> Column:
    """Group a termination reason, ignoring case, into four categories."""
    r = F.lower(_c(reason))
    return (F.when(r.isin(PREVENTABLE_REASONS), F.lit(PREVENTABLE_LABEL))
            .when(r.isin(INVOLUNTARY_REASONS), F.lit(INVOLUNTARY_LABEL))
            .when(r == F.lit(STILL_EMPLOYED_REASON), F.lit(ACTIVE_LABEL))
            .otherwise(F.lit(OTHER_LABEL)))


def performance_rank(score: Column | str, ignore_case: bool = True) -> Column:
    """Exceeds 4, Fully Meets 3, Needs Improvement 2, PIP 1, else NULL."""
    s = _c(score)
    out = None
    for label, rank in RATING_RANK.items():
        cond = (F.lower(s) == label.lower()) if ignore_case else (s == label)
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return out


def rating_ordinal(score: Column | str) -> Column:
    """PIP 0, Needs Improvement 1, Fully Meets 2, Exceeds 3, anything else 1."""
    s = _c(score)
    out = None
    for label, value in RATING_ORDINAL.items():
        out = F.when(s == label, F.lit(value)) if out is None else out.when(s == label, F.lit(value))
    return out.otherwise(F.lit(UNKNOWN_RATING_ORDINAL))


def diversity_yes_no(flag: Column | str) -> Column:
    """'Yes' when the job-fair flag is 1, else 'No'."""
    return F.when(_c(flag) == 1, F.lit("Yes")).otherwise(F.lit("No"))


def hire_channel(flag: Column | str) -> Column:
    """'Standard Hire' for 0, 'Diversity Hire' for 1, NULL otherwise."""
    f = _c(flag)
    return F.when(f == 0, F.lit("Standard Hire")).when(f == 1, F.lit("Diversity Hire"))


def risk_tier(score: Column | str) -> Column:
    """Low (0, 30], Medium (30, 60], High (60, 100]; a score of 0 has no tier."""
    s = _c(score)
    out = None
    for label, low, high in RISK_TIERS:
        cond = (s > low) & (s <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
