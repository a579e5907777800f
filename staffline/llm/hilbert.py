"""Shards in Hilbert-curve order of several metadata columns.

Each column is quantised to the same number of levels with about equal rows. A
row's levels are a point on a grid, and the Hilbert curve through the grid orders
the points so that neighbours in the order are close in every column. Runs of
that order make shards whose value ranges are narrow in all the columns, so a
reader's filter on any of them skips most files. Spark's own functions only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.common import stored

LEVEL_BITS = 6
PREFIX_BYTES = 6


def _numbers(df: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order. Strings count by their first bytes
    after the beginning that the smallest and the largest value have in common."""
    kinds = dict(df.dtypes)
    texts = [c for c in columns if kinds[c] in ("string", "binary")]
    ends = df.agg(*(f(F.col(c).cast("string")).alias(f"{n}_{i}") for i, c in enumerate(texts)
                    for n, f in (("low", F.min), ("high", F.max)))).first() if texts else None
    numbers = []
    for c in columns:
        if c not in texts:
            numbers.append(F.col(c).cast("double"))
            continue
        i = texts.index(c)
        low, high = ((ends[f"{n}_{i}"] or "").encode() for n in ("low", "high"))
        skip = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        cut = F.substring(F.col(c).cast("binary"), skip + 1, PREFIX_BYTES)
        numbers.append(F.conv(F.rpad(F.hex(cut), 2 * PREFIX_BYTES, "0"), 16, 10).cast("double"))
    return numbers


def hilbert_index(levels: list[Column], bits: int = LEVEL_BITS) -> Column:
    """Place on the Hilbert curve of a point with ``bits``-bit coordinates.

    Unrolls the grid's reflections and rotations from the coarsest bit to the
    finest, then reads the Gray code of the turned coordinates.
    """
    n = len(levels)
    steps = F.array(*(F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)))

    def turn(point: Column, step: Column) -> Column:
        first, own = point[0], point[step["axis"]]
        below = step["bit"] - 1
        swap = first.bitwiseXOR(own).bitwiseAND(below)
        flipped = own.bitwiseAND(step["bit"]) != 0
        return F.transform(point, lambda x, i: F.when(flipped, F.when(i == 0, x.bitwiseXOR(below)).otherwise(x))
                           .when((i == 0) | (i == step["axis"]), x.bitwiseXOR(swap)).otherwise(x))

    turned = F.aggregate(steps, F.array(*(c.cast("int") for c in levels)), turn)

    def interleaved(point: Column) -> Column:
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [point[j] for j in range(i + 1)]) for i in range(n)]
        parity = reduce(lambda a, b: a.bitwiseXOR(b), [F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0)
                                                       for b in range(1, bits)])
        digits = [F.shiftleft(F.shiftright(gray[i].bitwiseXOR(parity), b).bitwiseAND(1).cast("long"), b * n + n - 1 - i)
                  for b in range(bits) for i in range(n)]
        return reduce(lambda a, b: a + b, digits)

    return F.transform(F.array(turned), interleaved)[0]


def hilbert_shards(df: DataFrame, columns: list[str], shards: int, order_by: list[str]) -> DataFrame:
    """``df`` with ``curve_index``, ``shard`` (0 to ``shards`` - 1, row counts at most
    one apart) and ``slot`` (place in its shard, gapless from 0).

    ``columns`` are the numbers or strings to cluster by; nulls count as the lowest
    level. ``order_by`` breaks ties and should tell rows apart. Repeated rows all get
    a place. With fewer rows than shards, some shards are empty; an empty table gives
    none. Pass only the columns needed: the rows are sorted and stored once.
    """
    levels = [f"_level{i}" for i in range(len(columns))]
    numbered = df.withColumns(dict(zip(levels, _numbers(df, columns))))
    shares = [i / (1 << LEVEL_BITS) for i in range(1, 1 << LEVEL_BITS)]
    cuts = numbered.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in levels)).first()

    def level(c: str) -> Column:
        bounds = sorted(set(cuts[c] or []))
        return F.coalesce(sum((F.col(c) >= b).cast("int") for b in bounds) + 0, F.lit(0)) if bounds else F.lit(0)

    placed = numbered.withColumns({c: level(c) for c in levels})
    placed = placed.withColumn("curve_index", hilbert_index([F.col(c) for c in levels])).drop(*levels)
    keys = ["curve_index", *order_by]
    sorted_rows = stored(placed.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), "curve-order")

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_rows.groupBy("_part").agg(F.count("*").alias("_rows"))
    starts = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    total = sorted_rows.count()
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*keys)) - 1
    ranked = sorted_rows.withColumn("_place", place).join(F.broadcast(starts), "_part")
    at = F.col("_before") + F.col("_place")
    # The row at place p of n goes to shard p * shards div n, whose first place is ceil(shard * n / shards).
    return (ranked.withColumn("_at", at)
            .withColumn("shard", F.expr(f"int(_at * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
            .drop("_part", "_before", "_place", "_at"))
