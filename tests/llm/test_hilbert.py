from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staffline.llm.hilbert import hilbert_index, hilbert_shards


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2)])
def test_curve_visits_every_cell_by_single_steps(spark, axes, bits):
    side = 1 << bits
    cells = spark.range(side ** axes).select(
        *(F.expr(f"int(id div {side ** i} % {side})").alias(f"c{i}") for i in range(axes)))
    columns = [F.col(f"c{i}") for i in range(axes)]
    path = [r[:-1] for r in sorted(cells.withColumn("at", hilbert_index(columns, bits)).collect(), key=lambda r: r[-1])]
    assert len(set(path)) == side ** axes
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_shards_are_equal_gapless_and_narrow(spark):
    rows = spark.range(5003).selectExpr("id", "concat('site', string(id * 7919 % 50)) source", "id * 104729 % 1000 size",
                                        "if(id % 3 = 0, 'hot', null) lang")
    got = hilbert_shards(rows.repartition(6), ["source", "size", "lang"], 8, ["id"]).collect()
    slots, seen = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        seen[r["shard"]].add((r["source"], r["size"] // 250))
    assert sorted(r["id"] for r in got) == list(range(5003))
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} == {625, 626}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) for s in seen.values()) < 0.5 * 8 * 200  # a shard holds few of the 200 cells


@pytest.mark.parametrize("count", [0, 1, 3, 8])
def test_few_rows_ties_and_nulls(spark, count):
    rows = spark.range(count).selectExpr("1 id", "string(null) a", "'same' b", "int(null) c")
    got = hilbert_shards(rows, ["a", "b", "c"], 8, ["id"]).collect()
    assert len({r["shard"] for r in got}) == len(got) == count and all(r["slot"] == 0 for r in got)
