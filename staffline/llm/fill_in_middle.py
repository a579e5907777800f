"""Cuts documents into prefix, middle and suffix and reorders them, so that a language
model learns to fill gaps.

A text is indexed in blocks of fixed size: a Fenwick tree holds how many units and code
points start in them. Walking down the tree finds the block of a cut; only that block is
searched for the place itself.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
OUTPUT_BYTES = 16 << 20


def _characters(text: np.ndarray) -> np.ndarray:
    return (text & 0xC0) != 0x80


def _after(blank: np.ndarray) -> np.ndarray:
    """Places that follow a blank one and aren't blank themselves, and the first place."""
    starts = ~blank
    starts[1:] &= blank[:-1]
    starts[:1] = True
    return starts


# Where the units of a text start. A word or line has the white space or line breaks
# behind it; those at the start of a text are a unit of their own.
UNITS = {
    "character": _characters,
    "word": lambda text: _after((text == 32) | ((text >= 9) & (text <= 13))),
    "line": lambda text: _after(text == 10),
}


class UnitIndex:
    """Finds the place of any unit of a text in UTF-8."""

    def __init__(self, text: bytes, unit: str = "character"):
        self.text = np.frombuffer(text, np.uint8)
        self.starts = UNITS[unit](self.text)
        self.points = self.starts if unit == "character" else _characters(self.text)
        blocks = np.arange(0, len(text), BLOCK)
        counts = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            counts[1:, 0] = np.add.reduceat(self.starts, blocks, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.points, blocks, dtype=np.int64)
        self.units, self.characters = counts.sum(axis=0).tolist()
        self.tree = counts.tolist()
        for at in range(1, len(self.tree)):
            above = at + (at & -at)
            if above < len(self.tree):
                self.tree[above][0] += self.tree[at][0]
                self.tree[above][1] += self.tree[at][1]

    def place(self, unit: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``unit``, counted from 0; of the whole
        text if it has no more than that."""
        if unit >= self.units:
            return len(self.text), self.characters
        block, points, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            at = block + step
            if at < len(self.tree) and self.tree[at][0] <= unit:
                block = at
                unit -= self.tree[at][0]
                points += self.tree[at][1]
            step >>= 1
        low = block * BLOCK
        place = low + int(np.flatnonzero(self.starts[low:low + BLOCK])[unit])
        return place, points + int(np.count_nonzero(self.points[low:place]))


@dataclass(frozen=True)
class Plan:
    """Which documents are cut and how: ``cut_percent`` of them, ``spm_percent`` of these
    with the suffix first. ``seed`` and the id decide."""

    unit: str = "character"
    seed: int = 1
    cut_percent: int = 90
    spm_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def apply(self, number: int | None, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        """Units, form, code points of prefix and middle, and the output."""
        index = UnitIndex(text, self.unit)
        digest = hashlib.sha256(f"{self.seed}:{number}".encode()).hexdigest()
        first, second, cut, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
        marks = [mark.encode() for mark in (self.prefix, self.suffix, self.middle)]
        if not text or cut % 100 >= self.cut_percent or any(mark in text for mark in marks):
            return index.units, "plain", None, None, text
        low, high = sorted((first % (index.units + 1), second % (index.units + 1)))
        (start, before), (stop, until) = index.place(low), index.place(high)
        prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
        if order % 100 < self.spm_percent:
            form, parts = "spm", (marks[1], suffix, marks[0], prefix, marks[2], middle)
        else:
            form, parts = "psm", (marks[0], prefix, marks[1], suffix, marks[2], middle)
        return index.units, form, before, until - before, b"".join(parts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plan: Plan = Plan()) -> DataFrame:
    """One row per input row: its id, ``n`` (units of its text), ``form``, ``prefix_chars``
    and ``middle_chars`` (their code points) and ``output``.

    The form is ``psm`` (prefix, suffix, middle, each behind its mark), ``spm`` (suffix
    first) or ``plain`` (the text as it is, without lengths). Null and empty texts are
    plain, and so are those that contain a mark. Any cut may lie at an end of the text or
    on the other cut. Rows without an id are cut alike, as rows with the same id and text
    are. Other columns of ``docs`` are ignored.
    """
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    def run(batches):
        for batch in batches:
            rows, size = [], 0
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                rows.append((number, *plan.apply(number, text.as_py())))
                size += len(rows[-1][-1])
                if size >= OUTPUT_BYTES:
                    yield made(rows)
                    rows, size = [], 0
            if rows:
                yield made(rows)

    def made(rows):
        *columns, output = zip(*rows)
        arrays = [pa.array(c, kind) for c, kind in zip(columns, schema.types)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(output, pa.binary()).cast(pa.string())], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n long, form string, prefix_chars long, middle_chars long, output string"
                           ).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column, plan: Plan = Plan()) -> Column:
    """The text that ``output`` in ``form`` was made from."""
    def between(first: str, second: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(first), F.lit(2)), F.lit(second), F.lit(1))

    middle = F.split_part(output, F.lit(plan.middle), F.lit(2))
    return (F.when(form == "psm", F.concat(between(plan.prefix, plan.suffix), middle, between(plan.suffix, plan.middle)))
            .when(form == "spm", F.concat(between(plan.prefix, plan.middle), middle, between(plan.suffix, plan.prefix)))
            .otherwise(output))
