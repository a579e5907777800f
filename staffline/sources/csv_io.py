"""Header CSV folders: the canonical export and raw CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line in every part file.

    Values keep their leading and trailing spaces (Spark trims them on
    write unless told otherwise); NULL is written as an empty field, dates
    as yyyy-MM-dd, and fields holding commas, quotes or line breaks are quoted, with quotes doubled.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a header CSV folder with every column as text, empty for NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("escape", '"')
          .option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a header CSV; without a schema every column is text unless
    ``infer`` asks Spark to guess types. Blank fields become NULL. Fields with
    line breaks need ``multi_line``, which reads each file in a single task."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every record of a header CSV folder: its file, its text as it stands there, and
    ``values``, its columns by position as text, or NULL if it has more or fewer values.

    Values may hold line breaks, so a file is read by one task; many files are read
    side by side. Quotes inside values are doubled and backslashes mean nothing.
    """
    options = {"escape": '"', "multiLine": "true", "columnNameOfCorruptRecord": "_text", "mode": "PERMISSIVE"}
    # No record has the two values asked for here but the shortest ones, so Spark hands over the text of all others.
    whole = (spark.read.schema("_a string, _b string, _text string").options(header=True, **options).csv(path)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.coalesce("_text", F.to_csv(F.struct("_a", "_b"), {"escape": '"'})).alias("text")))
    fields = ", ".join(f"`{c}` string" for c in columns)
    # Exploding the one result keeps Spark from parsing the text again for every column.
    parsed = whole.select("file", "text", F.explode(F.array(F.from_csv("text", f"{fields}, _text string", options))).alias("p"))
    values = F.struct(*[F.col("p")[c].alias(c) for c in columns])
    return parsed.select("file", "text", F.when(F.col("p._text").isNull(), values).alias("values"))
