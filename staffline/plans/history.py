"""Dated history of each employee from the lines that were re-sent about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions import text


def employee_job_history(typed: DataFrame) -> DataFrame:
    """One row per period in which an employee's department, position, salary and status
    stayed the same, from typed extract lines.

    A period starts with the first line that states something new and ends where the next
    one starts; the last has no end. Of several lines with the same time the one in the
    greatest file, then line, counts. The order in which lines arrive and repeated
    deliveries change nothing. NULL equals NULL.
    """
    stated = {"department": text.strip_whitespace("Department"), "position": text.strip_whitespace("Position"),
              "salary": F.col("Salary"), "employment_status": text.strip_whitespace("EmploymentStatus")}
    lines = (typed.where("EmpID is not null").groupBy("EmpID", "extracted_at")
             .agg(F.max(F.struct("source_file", "line_number", F.struct(*[c.alias(n) for n, c in stated.items()]).alias("job"))).alias("line"))
             .select("EmpID", "extracted_at", "line.job"))
    in_time = Window.partitionBy("EmpID").orderBy("extracted_at")
    # The line before is never NULL itself, so the first line always differs from it.
    starts = lines.withColumn("before", F.lag("job").over(in_time)).where(~F.col("job").eqNullSafe(F.col("before")))
    return starts.select("EmpID", F.col("extracted_at").alias("valid_from"),
                         F.lead("extracted_at").over(in_time).alias("valid_to"), "job.*")
