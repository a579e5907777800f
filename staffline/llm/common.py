"""Helpers shared by the corpus operators: stored intermediate tables,
stable hashes of words and shingles, and runs of equal keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from staffline.session import shared_dir

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` under the session's shared checkpoint folder."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Cuts the lineage in a form that survives lost executors and that later
    steps can read column by column.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence if shorter.

    No words give no shingles.
    """
    width = min(width, len(word_hashes))
    if not width:
        return word_hashes
    count = len(word_hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total * MULTIPLIER + word_hashes[i:i + count])
    return total


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into one table for each run of equal keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)
