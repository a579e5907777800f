"""Forecast of who leaves within a year, from what was known before.

The risk model scores employees whose exit it may have seen. Here the model learns from those
employed a year before a cutoff day and is tested on those employed on that day, so
neither its features nor its labels know what happened later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import dates
from staffline.operators.cohort import strip_outer
from staffline.plans import risk

CUTOFF = dt.date(2017, 12, 31)


def employed_rows(roster: DataFrame, day, codes: DataFrame, keep: tuple = ()) -> DataFrame:
    """Model features, as of ``day``, of the rows employed on it, with the label
    whether they left within the year after it and the columns to ``keep``."""
    leaves = F.col("DateofTermination")
    employed = roster.where((F.col("DateofHire") <= day) & (leaves.isNull() | (leaves > day)))
    left = F.when(leaves <= F.add_months(day, 12), 1).otherwise(0)
    known = employed.withColumn("left", left).withColumn("DateofTermination", F.lit(None).cast("date"))
    return risk.risk_features(known, codes, as_of=day, keep=("left", *keep)).withColumn(risk.LABEL, F.col("left")).drop("left")


def learning_rows(roster: DataFrame, codes: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """What the forecast learns from: rows employed a year before ``cutoff``."""
    return employed_rows(roster, F.add_months(dates.as_date(cutoff), -12), codes)


def forecast(model, roster: DataFrame, codes: DataFrame, cutoff=CUTOFF, keep: tuple = ()) -> DataFrame:
    """EmpID, ``RiskScore`` (100 x probability of leaving within a year of ``cutoff``) and
    ``LeftWithinYear`` of every row employed on that day, and its columns to ``keep``."""
    scored = risk.score(model, employed_rows(roster, dates.as_date(cutoff), codes, keep))
    return scored.select("EmpID", "RiskScore", F.col(risk.LABEL).cast("int").alias("LeftWithinYear"),
                         *[c for c in scored.columns if c not in ("EmpID", "RiskScore", risk.LABEL, *risk.FEATURES)])


def personal_groups(cutoff=CUTOFF) -> tuple:
    """The text of sex, race and marital status, and whether someone is 40 on ``cutoff``."""
    of_age = F.add_months("DOB", 12 * 40) <= dates.as_date(cutoff)
    return (*[strip_outer(c).alias(f"group_{c}") for c in ("Sex", "RaceDesc", "MaritalDesc")],
            F.when(of_age, "40 and over").when(~of_age, "under 40").alias("group_AgeBand"))


def fairness_audit(scored: DataFrame) -> DataFrame:
    """How the forecast treats the groups in the ``group_`` columns of ``scored``.

    One row per ``attribute`` and ``group_value``, NULL included: how many left and how
    many were expected to (``score_gap`` above 0: forecast too high), and ``roc_auc``,
    the chance that a leaver scores above a stayer. Rows are first counted by score, of which
    there are a thousand at most, so a group with most employees costs no more than others.
    """
    attributes = [c for c in scored.columns if c.startswith("group_")]
    counts = (scored.select("RiskScore", "LeftWithinYear", F.explode(F.array(*[
        F.struct(F.lit(c.removeprefix("group_")).alias("attribute"), F.col(c).alias("group_value")) for c in attributes])).alias("g"))
        .groupBy("g.attribute", "g.group_value", "RiskScore")
        .agg(F.sum("LeftWithinYear").alias("left"), F.sum(1 - F.col("LeftWithinYear")).alias("stayed")))
    up_to = Window.partitionBy("attribute", "group_value").orderBy("RiskScore")
    ranked = counts.withColumn("above", F.col("left") * (F.sum("stayed").over(up_to) - F.col("stayed") / 2))
    rows, leavers = F.sum(F.col("left") + F.col("stayed")), F.sum("left")
    mean, share = F.sum(F.col("RiskScore") * (F.col("left") + F.col("stayed"))) / rows, 100 * leavers / rows
    pairs = leavers * F.sum("stayed")
    return ranked.groupBy("attribute", "group_value").agg(
        rows.alias("scored_rows"), leavers.alias("leavers"), share.alias("leaver_pct"), mean.alias("avg_score"),
        (mean - share).alias("score_gap"), F.when(pairs > 0, F.sum("above") / pairs).alias("roc_auc"))
