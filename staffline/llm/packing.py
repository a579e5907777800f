"""Packing tokenised documents into fixed-length training sequences.

A bounded-space online best-fit packer: pieces are placed as they arrive, each
in the fullest open sequence that still has room. The open sequences are
filed by free space, and a bitset marks the free spaces in use. When too many are
open, the fullest closes first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.tokens import WordTokens

PACKED_SCHEMA = ("id long, piece int, start long, length long, token_ids binary, "
                 "sequence_id long, offset long")


class OpenSequences:
    """At most ``limit`` sequences of ``capacity`` tokens open at once."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s tokens of free space is open
        self.open = self.started = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open >= self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            number, space = self.started, self.capacity
            self.started += 1
        if space > length:
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number


def _pack(tokenizer_path: str, capacity: int, open_limit: int, end_id: int):
    names = ["id", "piece", "start", "length", "token_ids", "sequence_id", "offset"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        words = WordTokens(tokenizer_path)
        sequences = OpenSequences(capacity, open_limit)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = words.texts([t or "" for t in part.column("text").to_pylist()])
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), texts):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        number, offset = sequences.place(len(cut) // 4)
                        rows.append((doc, piece, at // 4, len(cut) // 4, cut, first + number, offset))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, open_limit: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: its tokens and its place in a sequence.

    A document's tokens are those of ``tokenizer_path`` (a ``tokenizers`` file
    whose pre-tokenizer drops white space) without special tokens, then ``end_id``.
    Documents longer than ``capacity`` are cut into pieces of that length, the
    last one shorter; others stay whole. Every task packs the documents it reads,
    with at most ``open_limit`` sequences open, and numbers its sequences from
    its partition's number on, so a repeated task gives the same result.

    Null and empty texts have just the end token. Repeated rows and rows with a
    null id are packed like any others. An empty table gives no rows. Other
    columns of ``docs`` are ignored. ``token_ids`` holds little-endian unsigned
    32-bit ids.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = rows.mapInArrow(_pack(tokenizer_path, capacity, open_limit, end_id), PACKED_SCHEMA)
    return packed.withColumnRenamed("id", id_col)
