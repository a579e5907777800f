"""Descriptive statistics of the employee table, returned as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions import dates, numbers, text
from staffline.operators import bootstrap, distributions


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType,
                          T.FloatType, T.ShortType)):
        return "number"
    if isinstance(dtype, T.DateType):
        return "date"
    return "text"


def describe_columns(df: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, range and quartiles of every numeric
    and date column (dates as days since 1970-01-01, without deviation), and
    distinct count and most frequent value of every text column.

    Columns are unpivoted to (column, value). Sums, extremes and text
    frequencies come from distinct values with counts; exact quartiles come
    from ``exact_quantiles``, which sorts them in slices, so an all-distinct column
    such as an id never lands whole in one task.
    """
    fields = df.schema.fields
    measured = [f for f in fields if _kind(f.dataType) != "text"]
    texts = [f for f in fields if _kind(f.dataType) == "text"]
    out = []
    if measured:
        def as_number(f):
            c = F.col(f.name)
            if _kind(f.dataType) == "date":
                return F.unix_date(c).cast("double")
            return numbers.nan_to_null(c.cast("double"))
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(_kind(f.dataType)).alias("kind"),
                     as_number(f).alias("x")) for f in measured])).alias("p")).select("p.*")
        values = long.where(F.col("x").isNotNull())
        counted = values.groupBy("column_name", "kind", "x").agg(F.count(F.lit(1)).alias("w"))
        wx = F.col("w") * F.col("x")
        agg = counted.groupBy("column_name", "kind").agg(
            F.sum("w").alias("count"),
            F.sum(wx).alias("_sx"),
            F.min("x").alias("min"), F.max("x").alias("max"))
        quartiles = distributions.exact_quantiles(counted, "column_name", "x", [0.25, 0.5, 0.75], weight="w") \
            .select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
        # The deviation comes from a second, centred pass over the distinct
        # values, which avoids the cancellation of a one-pass sum of squares.
        centred = (counted.join(agg.select("column_name", (F.col("_sx") / F.col("count")).alias("_m")),
                                "column_name")
                   .groupBy("column_name")
                   .agg(F.sum(F.col("w") * F.pow(F.col("x") - F.col("_m"), 2)).alias("_ss")))
        num = agg.join(centred, "column_name").join(quartiles, "column_name").select(
            "column_name", "kind", F.col("count").cast("bigint").alias("count"),
            (F.col("_sx") / F.col("count")).alias("mean"),
            F.when((F.col("kind") == "number") & (F.col("count") >= 2),
                   F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
            "min", "q1", "median", "q3", "max",
            F.lit(None).cast("bigint").alias("distinct_count"),
            F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("bigint").alias("top_freq"))
        out.append(num)
    if texts:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("v"))
            for f in texts])).alias("p")).select("p.*")
        counted = (long.where(F.col("v").isNotNull())
                   .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("w")))
        best = F.min(F.struct((-F.col("w")).alias("nw"), F.col("v").alias("v")))
        agg = counted.groupBy("column_name").agg(
            F.sum("w").alias("count"), F.count(F.lit(1)).alias("distinct_count"), best.alias("_b"))
        txt = agg.select(
            "column_name", F.lit("text").alias("kind"), F.col("count").cast("bigint").alias("count"),
            *[F.lit(None).cast("double").alias(c)
              for c in ("mean", "std", "min", "q1", "median", "q3", "max")],
            F.col("distinct_count").cast("bigint").alias("distinct_count"),
            F.col("_b.v").alias("top"), (-F.col("_b.nw")).cast("bigint").alias("top_freq"))
        out.append(txt)
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    # Columns that hold no values at all still get their row.
    names = df.sparkSession.createDataFrame(
        [(f.name, _kind(f.dataType), i) for i, f in enumerate(fields)],
        "column_name string, kind string, _pos int")
    full = names.join(result.drop("kind"), "column_name", "left")
    return full.orderBy("_pos").select(
        "column_name", "kind", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q1", "median", "q3", "max",
        F.when(F.col("kind") == "text", F.coalesce(F.col("distinct_count"), F.lit(0)))
        .cast("bigint").alias("distinct_count"),
        "top", "top_freq")


def salary_histogram(roster: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of non-NULL salaries, empty bins included."""
    return distributions.equal_width_histogram(roster, "Salary", bins)


def tenure_histogram(roster: DataFrame, as_of=dates.DEFAULT_AS_OF, bins: int = 30) -> DataFrame:
    """Equal-width histogram of years since hire (365.25-day years, leavers included)."""
    return distributions.equal_width_histogram(
        roster, dates.tenure_years("DateofHire", None, as_of, basis="calendar"), bins)


def salary_density(roster: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of salary scaled to histogram counts."""
    return distributions.kernel_density(roster, "Salary", points, bins)


def salary_box_stats(roster: DataFrame, group: str = "Department", value: str = "Salary") -> DataFrame:
    """Box-plot statistics of ``value`` per trimmed ``group``."""
    return distributions.box_stats(roster, text.strip_spaces(group), value)


def department_status_crosstab(roster: DataFrame) -> DataFrame:
    """Department by status counts, zero cells included.

    Rows are reduced to one per pairing first; the distinct statuses are then
    gathered from those and laid out for every department.
    """
    pairs = (roster.select(text.strip_spaces("Department").alias("department"),
                           text.strip_spaces("EmploymentStatus").alias("status"))
             .where(F.col("department").isNotNull() & F.col("status").isNotNull())
             .groupBy("department", "status").count())
    statuses = F.collect_set("status").over(Window.partitionBy(F.lit(0)))
    every = (pairs.select("department", statuses.alias("statuses")).distinct()
             .select("department", F.explode("statuses").alias("status")))
    return (every.join(pairs, ["department", "status"], "left")
            .select("department", "status", F.coalesce("count", F.lit(0)).cast("bigint").alias("employees")))


CORRELATION_COLUMNS = ["Salary", "EmpSatisfaction", "Absences"]


def correlation_matrix(roster: DataFrame, columns=tuple(CORRELATION_COLUMNS)) -> DataFrame:
    """Pairwise-complete Pearson correlations, every ordered pair.

    All pair statistics come from one aggregation. A pair with fewer than
    two complete rows or a constant side has NULL correlation; the
    diagonal is exactly 1 wherever it is defined.
    """
    cols = list(columns)
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            key = f"{i}_{cols.index(b)}"
            aggs += [F.covar_samp(xa, xb).alias(f"cov_{key}"),
                     F.stddev_samp(xa).alias(f"sa_{key}"), F.stddev_samp(xb).alias(f"sb_{key}"),
                     F.count(xa).alias(f"n_{key}")]
            pairs.append((a, b, key))
    agg = roster.agg(*aggs)
    structs = []
    for a, b, key in pairs:
        defined = (F.col(f"n_{key}") >= 2) & (F.col(f"sa_{key}") > 0) & (F.col(f"sb_{key}") > 0)
        value = (F.lit(1.0) if a == b else
                 F.col(f"cov_{key}") / (F.col(f"sa_{key}") * F.col(f"sb_{key}")))
        corr = F.when(defined, value)
        structs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"), corr.alias("corr")))
    return agg.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def satisfaction_trend_bootstrap(roster: DataFrame, replicates: int = 1000,
                                 seed: int = 42) -> DataFrame:
    """Mean satisfaction by hire year with a 95% bootstrap interval."""
    out = bootstrap.bootstrap_mean_interval(roster, F.year("DateofHire"), F.col("EmpSatisfaction"),
                                            replicates=replicates, seed=seed)
    return out.select(F.col("grp").alias("hire_year"), F.col("n").cast("bigint").alias("n"),
                      F.col("mean").alias("mean_satisfaction"), "ci_low", "ci_high").orderBy("hire_year")


def approx_salary_quantiles(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quartiles and 90th percentile per trimmed department."""
    out = distributions.approx_quantiles(roster, text.strip_spaces("Department"), "Salary",
                                         accuracy=accuracy)
    return out.select(F.col("grp").alias("department"), F.col("n").cast("bigint").alias("n"),
                      *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("q_25", "q_50", "q_75", "q_90")])
