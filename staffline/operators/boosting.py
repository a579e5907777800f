"""Gradient-boosted trees for a yes-or-no label, fitted in few light passes over the rows.

Rows are kept as small blocks of binned inputs, one byte a value, spread over all tasks. For each
level of a tree every task adds up the residuals of its rows by node, input and bin;
only these sums, whose size doesn't depend on the rows, are brought together to choose the splits.
Residuals are summed as whole numbers and rows are sampled by their content, so the
same rows give the same model however they are stored or spread.
"""

from __future__ import annotations

import json
import math
import pickle
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.distributions import exact_quantiles

BINS = 32
BLOCK_ROWS = 1 << 16
# A row adds COUNT plus its residual in steps of 1 / STEPS, so one sum holds both exactly:
# the residuals of a block stay below COUNT / 2.
STEPS, COUNT = 1 << 14, 1 << 34
# Inputs are summed together as long as their bins have no more combinations than this.
CELLS = 1 << 10
# The cut of a node that isn't split: no bin lies above it.
NO_CUT = 255


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model: the bounds of each input's bins and, tree by tree, the (input, cut) of
    each node from the root down and what each leaf adds to half the log-odds."""

    inputs: list
    bounds: list
    splits: list
    leaves: list
    importances: list

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of the label 1 to each row."""
        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            bins = binned(columns, self.bounds)
            return pd.Series(1 / (1 + np.exp(-2 * margin(bins, self.splits, self.leaves))))

        return rows.withColumn("probability", probability(*[F.col(c).cast("double") for c in self.inputs]))

    def transform_changed(self, rows: DataFrame, values: dict[str, float], out: str) -> DataFrame:
        """Add ``out``, a struct with the ``probability`` of the label 1 as ``transform`` gives it and, named after each
        input in ``values``, what it would be if only this input had that value."""
        places = [self.inputs.index(name) for name in values]
        set_to = [int(np.searchsorted(self.bounds[i], value)) for i, value in zip(places, values.values())]

        @F.pandas_udf(", ".join(f"`{name}` double" for name in ["probability", *values]))
        def probabilities(*columns: pd.Series) -> pd.DataFrame:
            margins = changed_margins(binned(columns, self.bounds), list(zip(places, set_to)), self.splits, self.leaves)
            return pd.DataFrame((1 / (1 + np.exp(-2 * margins))).T, columns=["probability", *values])

        return rows.withColumn(out, probabilities(*[F.col(c).cast("double") for c in self.inputs]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTrees:
        return BoostedTrees(**json.loads(spark.read.text(path).first()[0]))


def binned(columns, bounds) -> np.ndarray:
    """The bin of each value, a row of bytes for each column. A value on a bound lies below it."""
    return np.stack([np.searchsorted(b, np.asarray(c, dtype=float)).astype(np.uint8) for c, b in zip(columns, bounds)])


def node_numbers(bins: np.ndarray, splits, levels: int) -> np.ndarray:
    """Which node of its level each row reaches after so many ``levels`` of one tree."""
    node = np.zeros(bins.shape[1], np.uint8)
    for level in range(levels):
        right = np.zeros(len(node), bool)
        for i, (column, cut) in enumerate(splits[2 ** level - 1:2 ** (level + 1) - 1]):
            if cut != NO_CUT:
                right |= (node == i) & (bins[column] > cut)
        node = 2 * node + right
    return node


def margin(bins: np.ndarray, splits, leaves) -> np.ndarray:
    """What the trees add up to for each row: half the log-odds."""
    total = np.zeros(bins.shape[1])
    for tree, values in zip(splits, leaves):
        total += np.take(values, node_numbers(bins, tree, len(values).bit_length() - 1), mode="clip")
    return total


def changed_margins(bins: np.ndarray, changes: list, splits, leaves) -> np.ndarray:
    """The ``margin`` of each row, then for each (input, bin) of ``changes`` the margin with only this input changed.

    Only trees that ask for the input are followed again.
    """
    totals = np.zeros((1 + len(changes), bins.shape[1]))
    for tree, values in zip(splits, leaves):
        levels, asked = len(values).bit_length() - 1, {column for column, cut in tree if cut != NO_CUT}
        own = np.take(values, node_numbers(bins, tree, levels), mode="clip")
        totals[0] += own
        for total, (column, changed) in zip(totals[1:], changes):
            if column in asked:
                kept = bins[column].copy()
                bins[column] = changed
                total += np.take(values, node_numbers(bins, tree, levels), mode="clip")
                bins[column] = kept
            else:
                total += own
    return totals


def bin_bounds(rows: DataFrame, inputs: list) -> list:
    """Up to 31 bounds for each input: between all its values if they are few, else at equal shares of rows."""
    counts = (rows.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in inputs])).alias("input", "value"))
              .groupBy("input", "value").agg(F.count("*").alias("rows")).checkpoint())
    few = counts.groupBy("input").agg(F.count("*").alias("values")).where(F.col("values") <= BINS)
    bounds = {i: [] for i in range(len(inputs))}
    for i, value in counts.join(few, "input").select("input", "value").orderBy("input", "value").collect():
        bounds[i].append(value)
    bounds = {i: [(a + b) / 2 for a, b in zip(v, v[1:])] for i, v in bounds.items()}
    many = counts.join(few, "input", "left_anti")
    for i, _, *cuts in exact_quantiles(many, "input", "value", [k / BINS for k in range(1, BINS)], weight="rows").collect():
        bounds[i] = sorted(set(cuts))
    return [bounds[i] for i in range(len(inputs))]


def _blocks(rows: DataFrame, inputs: list, label: str, fold: str | None, bounds: list, models: int):
    """The rows as (bins, labels of -1 and 1, keys to sample by, folds, margins of each model)."""
    def pack(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield from cut(waiting)
                waiting, size = [], 0
        yield from cut(waiting)

    def cut(batches):
        table = pa.Table.from_batches(batches) if batches else []
        for start in range(0, len(table), BLOCK_ROWS):
            *values, labels, keys, folds = [c.to_numpy() for c in table.slice(start, BLOCK_ROWS).columns]
            block = (binned(values, bounds), np.where(labels > 0, 1, -1).astype(np.int8), keys.astype(np.uint32),
                     folds.astype(np.int16), np.zeros((models, len(labels)), np.float32))
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    content = F.xxhash64(*[F.col(c) for c in rows.columns]).bitwiseAND(F.lit(0xFFFFFFFF))
    flat = rows.select(*[F.col(c).cast("double").alias(f"i{n}") for n, c in enumerate(inputs)], F.col(label).cast("int").alias("label"),
                       content.alias("key"), (F.col(fold) if fold else F.lit(-1)).cast("int").alias("fold"))
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // BLOCK_ROWS + 1)
    return flat.mapInArrow(pack, "block binary").repartition(tasks).rdd.map(lambda row: pickle.loads(row[0]))


def _sampled(keys: np.ndarray, salt: int, share: float) -> np.ndarray:
    """Whether each row takes part in a tree, from its key mixed with the tree's ``salt``."""
    mixed = (keys ^ np.uint32(salt)) * np.uint32(0x85EBCA6B)
    mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return (mixed ^ (mixed >> np.uint32(16))) < share * 2 ** 32


def _summed_together(sizes: list[int]) -> list[list[int]]:
    """The inputs, by their numbers of bins, in groups of at most ``CELLS`` combinations of bins."""
    groups = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [g for g in groups if math.prod(sizes[j] for j in g) * sizes[i] <= CELLS]
        if fitting:
            fitting[0].append(i)
        else:
            groups.append([i])
    return groups


def _level_sums(blocks, sizes: list[int], level: int, recent: list, growing: list, salt: int, share: float, first: bool):
    """Rows and residuals by model, node, input and bin, summed over ``blocks``.

    Adding up the combinations of several inputs' bins takes one step a row instead of one for each input.
    """
    groups = [(g, [sizes[i] for i in g]) for g in _summed_together(sizes)]
    sums = None
    for bins, labels, keys, folds, margins in blocks:
        taken, found = _sampled(keys, salt, share), []
        cells = []
        for group, shape in groups:
            cell = bins[group[0]].astype(np.uint16)
            for i, size in zip(group[1:], shape[1:]):
                cell = cell * np.uint16(size) + bins[i]
            cells.append(cell)
        for k, splits in enumerate(growing):
            residual = labels
            if not first:
                before = (margins[k] + margin(bins, *recent[k])).astype(np.float32)
                residual = 4 * labels / (1 + np.exp(2 * labels * before))
            weight = (COUNT + np.rint(residual * np.float32(STEPS)).astype(float)) * (taken & (folds != k))
            node = node_numbers(bins, splits, level).astype(np.uint16)
            found += [np.bincount(node * np.uint16(math.prod(shape)) + cell, weight, math.prod(shape) << level)
                      for cell, (_, shape) in zip(cells, groups)]
        rows = [np.rint(f / COUNT) for f in found]
        found = [np.stack([n, f - n * COUNT]) for n, f in zip(rows, found)]
        sums = [a + b for a, b in zip(sums, found)] if sums else found
    if sums:
        by_input = np.zeros((2, len(growing), len(sizes), 1 << level, BINS))
        for place, cells in enumerate(sums):
            k, (group, shape) = place // len(groups), groups[place % len(groups)]
            cells = cells.reshape(2, 1 << level, *shape)
            for axis, i in enumerate(group):
                by_input[:, k, i, :, :sizes[i]] = cells.sum(tuple(a + 2 for a in range(len(group)) if a != axis))
        yield by_input


def _best_splits(rows: np.ndarray, residuals: np.ndarray):
    """For each node the (input, cut) that lowers the squared error most, by how much, and the
    mean residuals left and right of it. Both arrays are by node, input and bin."""
    n, s = rows[:, :1].sum(2, keepdims=True), residuals[:, :1].sum(2, keepdims=True)
    left_n, left_s = rows.cumsum(2)[..., :-1], residuals.cumsum(2)[..., :-1]
    right_n, right_s = n - left_n, s - left_s
    gain = left_s ** 2 / np.maximum(left_n, 1) + right_s ** 2 / np.maximum(right_n, 1) - s ** 2 / np.maximum(n, 1)
    gain = np.where((left_n > 0) & (right_n > 0), gain, 0.0)
    for node, best in enumerate(gain.reshape(len(gain), -1).argmax(1)):
        column, cut = divmod(int(best), gain.shape[2])
        at = (node, column, cut)
        if gain[at] > 1e-9 * n[node, 0, 0]:
            yield (column, cut), gain[at], (left_s[at] / left_n[at], right_s[at] / right_n[at])
        else:
            yield (0, NO_CUT), 0.0, (s[node, 0, 0] / max(n[node, 0, 0], 1),) * 2


def fit(rows: DataFrame, inputs: list, label: str, trees: int, rate: float, depth: int, share: float, seed: int,
        fold: str | None = None, folds: int = 1) -> list[BoostedTrees]:
    """Fit ``trees`` trees of ``depth`` levels (4 at most), each on a ``share`` of the rows.

    With a ``fold`` column, model k learns from all rows but those of fold k, and all ``folds``
    models grow side by side in the same passes. Otherwise there is one model of all rows.
    """
    bounds = bin_bounds(rows, inputs)
    state = _blocks(rows, inputs, label, fold, bounds, folds).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    splits, leaves = [[] for _ in range(folds)], [[] for _ in range(folds)]
    gains = np.zeros((folds, len(inputs)))
    salts = np.random.default_rng(seed).integers(0, 2 ** 32, trees).tolist()
    # The margins kept with the rows are brought up to date every few trees.
    stride, kept, old = max(5, trees // 40), 0, None
    for t in range(trees):
        if t - kept == stride:
            old, state = state, _with_margins(state, [(splits[k][kept:], leaves[k][kept:]) for k in range(folds)])
            kept = t
        growing, recent = [[] for _ in range(folds)], [(splits[k][kept:], leaves[k][kept:]) for k in range(folds)]
        for level in range(depth):
            task = ([len(b) + 1 for b in bounds], level, recent, growing, salts[t], share, t == 0)
            sums = sum(state.mapPartitions(lambda blocks, task=task: _level_sums(blocks, *task)).collect(),
                       np.zeros((2, folds, len(inputs), 1 << level, BINS)))
            counts, residuals = sums.swapaxes(2, 3)
            if old:
                old.unpersist()
                old = None
            means = [[] for _ in range(folds)]
            for k in range(folds):
                for split, gain, sides in _best_splits(counts[k], residuals[k] / STEPS):
                    growing[k] = [*growing[k], list(split)]
                    gains[k, split[0]] += gain
                    means[k] += sides
        for k in range(folds):
            splits[k].append(growing[k])
            leaves[k].append([float(m) * (rate if t else 1.0) for m in means[k]])
    state.unpersist()
    return [BoostedTrees(list(inputs), bounds, splits[k], leaves[k], (gains[k] / max(gains[k].sum(), 1e-300)).tolist())
            for k in range(folds)]


def _with_margins(state, recent: list):
    """The blocks with the ``recent`` trees of each model added to their margins."""
    def add(block):
        *rest, margins = block
        return (*rest, np.stack([m + margin(rest[0], *r) for m, r in zip(margins, recent)]).astype(np.float32))

    return state.map(add).persist(StorageLevel.MEMORY_AND_DISK_DESER)
