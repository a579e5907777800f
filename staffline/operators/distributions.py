"""Distribution operators: equal-width histograms, kernel density, box-plot
statistics and exact or approximate quantiles, all as distributed
aggregations whose results are small tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import shared_dir


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def equal_width_histogram(df: DataFrame, value: Column | str, bins: int = 30,
                          lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [lo, hi], empty bins included.

    Bin i covers [lo + i*w, lo + (i+1)*w); the last bin also holds ``hi``.
    When ``lo``/``hi`` are not given they are the data's minimum and
    maximum, taken in one scalar subquery. Rows are reduced to per-bin
    counts map-side, so only ``bins`` rows per task are shuffled; the bin
    grid itself is generated from a range, never from the data.
    """
    v = _c(value).cast("double")
    values = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    if lo is None or hi is None:
        bounds = values.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
        lo_c = bounds.getField("lo") if lo is None else F.lit(float(lo))
        hi_c = bounds.getField("hi") if hi is None else F.lit(float(hi))
    else:
        lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    width = (hi_c - lo_c) / F.lit(float(bins))
    raw_bin = F.when(width > 0, F.floor((F.col("_v") - lo_c) / width)).otherwise(F.lit(0))
    bin_idx = F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(bin_idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo_c + F.col("bin") * width).alias("bin_lo"),
        (lo_c + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).where(lo_c.isNotNull()).orderBy("bin")


def kernel_density(df: DataFrame, value: Column | str, points: int = 200,
                   bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth is s * n^(-1/5) with s the sample deviation. Values are first
    reduced to distinct values with their multiplicities; each distinct
    value then contributes to all grid points through a generated sequence
    and the contributions are summed per point with map-side partial sums.
    The work is (distinct values x points), with no join.
    """
    v = _c(value).cast("double")
    values = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    stats = values.agg(F.struct(
        F.min("_v").alias("lo"), F.max("_v").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.stddev_samp("_v").alias("s"))).scalar()
    lo, hi, n, s = (stats.getField(k) for k in ("lo", "hi", "n", "s"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = F.when(F.lit(points) > 1, (hi - lo) / F.lit(float(points - 1))).otherwise(F.lit(0.0))
    weighted = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_w"))
    contrib = (weighted
               .select("_v", "_w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .select("point",
                       (F.col("_w") * F.exp(-F.pow((lo + F.col("point") * step) - F.col("_v"), 2)
                                            / (F.lit(2.0) * h * h))).alias("_k")))
    dens = contrib.groupBy("point").agg(F.sum("_k").alias("_sum"))
    norm = F.lit(1.0) / (n * h * F.lit(math.sqrt(2 * math.pi)))
    density = F.col("_sum") * norm
    return (dens.select(
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point") * step).alias("x"),
        density.alias("density"),
        (density * n * (hi - lo) / F.lit(float(bins))).alias("scaled_count"))
        .where(h > 0)
        .orderBy("point"))


def box_stats(df: DataFrame, group: Column, value: Column | str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values
    within 1.5 IQR, and the count of values outside them, per group.

    Quartiles are exact (``exact_quantiles``); the
    whiskers and outliers are then read from (group, value, count) rows, so
    a hot group costs its distinct values, not its rows.
    """
    v = _c(value).cast("double")
    rows = (df.select(group.alias("grp"), v.alias("_v"))
            .where(F.col("grp").isNotNull() & F.col("_v").isNotNull()))
    pairs = rows.groupBy("grp", "_v").agg(F.count(F.lit(1)).alias("_w"))
    quart = exact_quantiles(pairs, "grp", "_v", [0.25, 0.5, 0.75], weight="_w").select(
        "grp", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = quart.select("grp", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lf"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_uf"))
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_uf"))
    whiskers = (pairs.join(fences, "grp")
                .groupBy("grp")
                .agg(F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
                     F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
                     F.sum(F.when(~inside, F.col("_w")).otherwise(F.lit(0))).alias("outlier_count")))
    return (quart.join(whiskers, "grp")
            .select("grp", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    (F.col("q3") - F.col("q1")).alias("iqr"), "lower_whisker", "upper_whisker",
                    F.col("outlier_count").cast("bigint").alias("outlier_count")))


def approx_quantiles(df: DataFrame, group: Column, value: Column | str,
                     probabilities=(0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group with rank error at most 1/accuracy of
    the group size; memory per group is bounded by ``accuracy``, whatever
    the group's row count. Each result is one of the group's values."""
    v = _c(value)
    agg = (df.select(group.alias("grp"), v.alias("_v"))
           .where(F.col("grp").isNotNull() & F.col("_v").isNotNull())
           .groupBy("grp")
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("_v", list(probabilities), accuracy).alias("_q")))
    return agg.select("grp", "n", *[F.col("_q")[i].alias(f"q_{int(round(p * 100))}")
                                    for i, p in enumerate(probabilities)])


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities,
                    weight: str | None = None, slices: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position p*(n-1), per group.

    The distinct values are sorted into slices of about equal size, whatever groups
    they belong to. Counts per slice tell which slices hold the ranks asked for, and only
    in these are values numbered. So no task receives more than a slice, even of a
    group with nearly all rows. ``weight`` says how often a row's value occurs, once by
    default. The slices lie in the shared checkpoint folder; Spark chooses their number
    unless ``slices`` is given.

    Returns (group, n, q0, q1, ...), one column per probability.
    """
    shared_dir(df.sparkSession)
    times = F.col(weight) if weight else F.lit(1)
    counts = (df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v"), times.alias("_w"))
              .where("_g is not null and _v is not null").groupBy("_g", "_v").agg(F.sum("_w").alias("_w")))
    ranged = counts.repartitionByRange(*([slices] if slices else []), "_g", "_v")
    values = ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()

    whole, so_far = Window.partitionBy("_g"), Window.partitionBy("_g").orderBy("_slice")
    held = (values.groupBy("_g", "_slice").agg(F.sum("_w").alias("_w"))
            .select("_g", "_slice", F.sum("_w").over(whole).alias("n"),
                    F.sum("_w").over(so_far).alias("_stop"), (F.sum("_w").over(so_far) - F.col("_w")).alias("_start")))
    wanted = []
    for i, p in enumerate(float(p) for p in probabilities):
        low = F.floor(F.lit(p) * (F.col("n") - 1))
        wanted += [F.struct(F.lit(i).alias("i"), F.lit(0).alias("upper"), low.alias("rank")),
                   F.struct(F.lit(i).alias("i"), F.lit(1).alias("upper"), F.least(low + 1, F.col("n") - 1).alias("rank"))]
    held = (held.withColumn("_wanted", F.filter(F.array(*wanted), lambda r: (r["rank"] >= F.col("_start")) & (r["rank"] < F.col("_stop"))))
            .where("size(_wanted) > 0"))

    inside = Window.partitionBy("_g", "_slice").orderBy("_v")
    numbered = values.join(held, ["_g", "_slice"]).withColumn("_to", F.col("_start") + F.sum("_w").over(inside))
    found = numbered.select("_g", "n", "_v", F.inline(F.filter(
        "_wanted", lambda r: (r["rank"] < F.col("_to")) & (r["rank"] >= F.col("_to") - F.col("_w")))))

    def quantile(i: int, p: float):
        low, high = (F.max(F.when((F.col("i") == i) & (F.col("upper") == u), F.col("_v"))) for u in (0, 1))
        position = F.lit(p) * (F.col("n") - 1)
        return (low + (position - F.floor(position)) * (high - low)).alias(f"q{i}")

    return found.groupBy("_g", "n").agg(*[quantile(i, float(p)) for i, p in enumerate(probabilities)]).withColumnRenamed("_g", group)
