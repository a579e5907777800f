"""People who hold several employee ids, such as rehires entered as new."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staffline.functions import labels
from staffline.operators.cohort import strip_outer
from staffline.operators.linked import linked_groups


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Letters and digits of names in lower case, without accents."""
    decomposed = names.map(lambda name: unicodedata.normalize("NFKD", name), na_action="ignore")
    return decomposed.str.replace(r"[\W_]", "", regex=True).str.lower()


def alike_names(people: DataFrame) -> DataFrame:
    """Pairs (``EmpID``, ``other``) that link all rows of ``people`` (EmpID, DOB, name) with
    the same birth date whose names differ by one character at most.

    No two names are compared. Names that differ in one character are equal without the
    character at that place; a name with one more is equal to the other without it. So
    each name is looked up by itself and by what is left without each character, and
    those who share a key are linked with the smallest id among them.
    """
    same = people.groupBy("DOB", "name").agg(F.min("EmpID").alias("other"))
    shorter = same.select("DOB", F.col("other").alias("EmpID"), F.explode(F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda at: F.struct(at.alias("at"), F.concat(F.expr("name").substr(F.lit(1), at - 1),
                                                     F.expr("name").substr(at + 1, F.length("name"))).alias("name")))).alias("cut"))
    shorter = shorter.select("DOB", "EmpID", "cut.*")
    replaced = shorter.groupBy("DOB", "at", "name").agg(F.min("EmpID").alias("other"), F.max("EmpID").alias("last")).where("other <> last")
    return (people.join(same, ["DOB", "name"]).select("EmpID", "other")
            .union(shorter.join(replaced, ["DOB", "at", "name"]).select("EmpID", "other"))
            .union(shorter.join(same, ["DOB", "name"]).select("EmpID", "other")))


def duplicate_people(roster: DataFrame) -> DataFrame:
    """One row per EmpID of a person who has several: ``person_id`` (the smallest),
    ``id_count``, and ``active_ids``, more than one of which may mean double pay.

    Rows with the same birth date and alike names are one person, and so are those linked
    through others. Rows without a birth date, or without a letter or digit in
    the name, take no part.
    """
    people = (roster.where("DOB is not null and Employee_Name is not null").select("EmpID", "DOB", "Employee_Name").distinct()
              .select("EmpID", "DOB", plain_name("Employee_Name").alias("name")).where("name <> ''").distinct().checkpoint())
    groups = linked_groups(alike_names(people), "EmpID", "other")
    status = roster.groupBy(F.col("EmpID").alias("id")).agg(
        F.max(F.coalesce(labels.is_active_ci(strip_outer("EmploymentStatus")), F.lit(False)).cast("int")).alias("active"))
    # A merge join at every size: the status of all employees is never sent around whole.
    persons = groups.join(status.hint("merge"), "id").groupBy("group").agg(F.count("*").alias("id_count"), F.sum("active").alias("active_ids"))
    return groups.join(persons, "group").select(
        F.col("id").cast("bigint").alias("EmpID"), F.col("group").cast("bigint").alias("person_id"), "id_count", "active_ids")
