"""Reading a whole table from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database_table(spark: SparkSession, url: str, table: str, user: str, password: str,
                        partition_column: str = "EmpID", num_partitions: int = 8,
                        lower_bound: int | None = None, upper_bound: int | None = None,
                        driver: str | None = None, fetch_size: int = 10000) -> DataFrame:
    """The whole of ``table``, read in parallel ranges of ``partition_column``.

    Credentials come from the caller. When no bounds are given they are
    asked of the database itself with one small aggregate query. Spark's
    range partitioning leaves the first and last ranges open and puts NULL
    keys in the first one, so every row is read exactly once whatever the
    bounds.
    """
    options = {"url": url, "user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        options["driver"] = driver
    if lower_bound is None or upper_bound is None:
        bounds = (spark.read.format("jdbc").options(**options)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}")
                  .load().first())
        lower_bound = bounds[0] if lower_bound is None else lower_bound
        upper_bound = bounds[1] if upper_bound is None else upper_bound
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if lower_bound is None or upper_bound is None or lower_bound >= upper_bound:
        return reader.load()
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", int(lower_bound)).option("upperBound", int(upper_bound))
            .option("numPartitions", num_partitions)
            .load())
