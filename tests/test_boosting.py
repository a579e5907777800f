"""Boosted trees against plain calculations on few rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.operators import boosting
from staffline.session import shared_dir


@pytest.fixture(scope="module")
def rows(spark):
    shared_dir(spark)
    draw = random.Random(4)
    data = [(i, float(draw.randint(0, 3)), draw.random() * 100, i % 3) for i in range(600)]
    return spark.createDataFrame([(i, a, b, int(draw.random() < (0.8 if a > 1 and b > 40 else 0.1)), f) for i, a, b, f in data],
                                 "id long, a double, b double, label int, fold int").checkpoint()


def fitted(rows, trees=3, depth=2, share=0.8, **folds):
    return boosting.fit(rows, ["a", "b"], "label", trees, 0.1, depth, share, 42, **folds)


def test_first_split_lowers_the_squared_error_most(rows):
    model = fitted(rows, trees=1, depth=1, share=1.0)[0]
    data = [((r["a"], r["b"]), 2 * r["label"] - 1) for r in rows.collect()]

    def error(column, bound):
        sides = [[y for x, y in data if (x[column] > bound) == right] for right in (False, True)]
        means = [sum(side) / len(side) for side in sides]
        return sum((y - m) ** 2 for side, m in zip(sides, means) for y in side), means

    (column, cut), = model.splits[0]
    found, means = error(column, model.bounds[column][cut])
    assert found == pytest.approx(min(error(c, b)[0] for c in (0, 1) for b in model.bounds[c]))
    assert model.leaves[0] == pytest.approx(means)
    assert model.bounds[0] == [0.5, 1.5, 2.5] and len(model.bounds[1]) == 31


def test_same_rows_stored_otherwise_give_the_same_model(spark, rows, tmp_path):
    model = fitted(rows)[0]
    assert fitted(rows.orderBy(F.col("b").desc()).repartition(5))[0] == model
    model.save(spark, str(tmp_path / "model"))
    assert boosting.BoostedTrees.load(spark, str(tmp_path / "model")) == model


def test_labels_of_the_left_out_fold_change_nothing(rows):
    plain = fitted(rows, share=1.0, fold="fold", folds=3)
    turned = rows.withColumn("label", F.when(F.col("fold") == 1, 1 - F.col("label")).otherwise(F.col("label")))
    other = fitted(turned, share=1.0, fold="fold", folds=3)
    assert other[1] == plain[1] and other[0] != plain[0] and other[2] != plain[2]


def test_sums_of_several_inputs_together_are_those_of_each_input():
    draw = np.random.default_rng(7)
    sizes, count, level = [32, 5, 1, 32, 9, 2, 32], 500, 2
    bins = np.stack([draw.integers(0, size, count).astype(np.uint8) for size in sizes])
    labels, keys = draw.choice([-1, 1], count).astype(np.int8), draw.integers(0, 2 ** 32, count).astype(np.uint32)
    block = (bins, labels, keys, np.full(count, -1, np.int16), np.zeros((1, count), np.float32))
    tree = [[0, 15], [3, 20], [1, 2]]
    together = boosting._summed_together(sizes)
    assert sorted(sum(together, [])) == list(range(len(sizes))) and len(together) < len(sizes)
    (rows, residuals), = boosting._level_sums([block, block], sizes, level, [([], [])], [tree], 5, 1.0, True)
    node = boosting.node_numbers(bins, tree, level)
    for i in range(len(sizes)):
        for at in range(1 << level):
            inside = node == at
            assert rows[0, i, at].tolist() == (2 * np.bincount(bins[i][inside], minlength=boosting.BINS)).tolist()
            wanted = 2 * boosting.STEPS * np.bincount(bins[i][inside], labels[inside], boosting.BINS)
            assert residuals[0, i, at].tolist() == wanted.tolist()


def test_changed_inputs_are_scored_as_rows_that_have_the_other_value(rows):
    model, values = fitted(rows, trees=8)[0], {"a": 2.0, "b": 55.5}
    found = model.transform_changed(rows, values, "p").select("id", "p.*").orderBy("id").collect()
    wanted = [model.transform(changed).orderBy("id").select("probability").collect()
              for changed in (rows, *[rows.withColumn(name, F.lit(value)) for name, value in values.items()])]
    for column, scores in zip(("probability", "a", "b"), wanted):
        assert [r[column] for r in found] == [r["probability"] for r in scores]
    assert len({r["a"] for r in found}) > 1
