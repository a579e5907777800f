"""Bootstrap confidence intervals for group means."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bootstrap_mean_interval(df: DataFrame, group: Column, value: Column,
                            replicates: int = 1000, level: float = 0.95,
                            seed: int = 42) -> DataFrame:
    """Per group: n, exact mean, and a percentile bootstrap interval of the mean.

    A resample with replacement of a group's n values is a multinomial draw
    over its distinct values, weighted by their counts. Rows are therefore
    reduced to (group, value, count) by Spark first; each group then reaches
    one pandas task as its distinct values only, however many rows it has,
    and the ``replicates`` resample means come from one vectorised
    multinomial draw. The seed is fixed per group, so reruns agree.
    """
    pairs = (df.select(group.cast("int").alias("grp"), value.cast("double").alias("v"))
             .where(F.col("grp").isNotNull() & F.col("v").isNotNull()))
    weighted = pairs.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("w"))
    exact = pairs.groupBy("grp").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg("v").alias("mean"))
    lo_q, hi_q = 100 * (1 - level) / 2, 100 * (1 + level) / 2

    def interval(pdf: pd.DataFrame) -> pd.DataFrame:
        g = int(pdf["grp"].iloc[0])
        values = pdf["v"].to_numpy(dtype=float)
        counts = pdf["w"].to_numpy(dtype=np.int64)
        n = int(counts.sum())
        rng = np.random.default_rng([seed, g & 0x7FFFFFFF])
        draws = rng.multinomial(n, counts / n, size=replicates)
        means = draws @ values / n
        low, high = np.percentile(means, [lo_q, hi_q])
        return pd.DataFrame({"grp": [g], "ci_low": [float(low)], "ci_high": [float(high)]})

    schema = T.StructType([T.StructField("grp", T.IntegerType()),
                           T.StructField("ci_low", T.DoubleType()),
                           T.StructField("ci_high", T.DoubleType())])
    ci = weighted.groupBy("grp").applyInPandas(interval, schema)
    return exact.join(ci, "grp").select("grp", "n", "mean", "ci_low", "ci_high")
