"""Language-model scores of documents by stupid backoff over the corpus's own counts.

Documents are dealt into units of a few megabytes. A unit sends each distinct run of one
to ``order`` words once, with how often it has it, to the part of the count table that
holds the run's hash. The part adds up the counts of all units and answers every unit in the
order it asked, so that neither words nor hashes travel back. The unit then joins the
totals to its documents' runs, takes away what the document itself has, and sums the logs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import MULTIPLIER, WordHashes, mix, runs, shingle_hashes, stored

BACKOFF = 0.4
UNSEEN = 0.5  # occurrences granted to a word that no other document has
UNIT_BYTES = 8 << 20  # text that is counted and scored in one go
SPARE_BITS = 20  # by which keys are longer than the corpus's size: one unseen run in millions passes for a seen one
ASKED_SCHEMA = "unit long, part long, keys binary, times binary"
TOTALS_SCHEMA = "unit long, part long, totals binary"
SUMS_SCHEMA = "id long, n_words long, n_pairs long, n_single long, log_sum double"


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes before all second bytes, compressed."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _words(texts: pa.ChunkedArray, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and the row each is from."""
    found = [hashes.array((text.as_py() or b"").lower().split()) for text in texts]
    return np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])


def _runs_of_words(words: np.ndarray, rows: np.ndarray, order: int, bits: int) -> np.ndarray:
    """One line for each length up to ``order``: the key of the run that ends at each
    word, 0 where the row has too few words before it. Only the first ``bits`` are set."""
    keys = np.zeros((order, len(words)), np.uint64)
    for length in range(1, min(order, len(words)) + 1):
        inside = rows[length - 1:] == rows[:len(rows) - length + 1]
        keys[length - 1, length - 1:] = np.where(inside, shingle_hashes(words, length), np.uint64(0))
    return keys & ~np.uint64((1 << 64 - bits) - 1)


def _asked(order: int, bits: int, parts: int):
    """Each unit's distinct keys and their counts, cut for the parts of the keys' range."""
    def run(batches):
        hashes = WordHashes()
        for unit in runs(batches, "unit"):
            keys, times = np.unique(_runs_of_words(*_words(unit.column("text"), hashes), order, bits), return_counts=True)
            part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            rows = [(int(part[low]), _packed(np.diff(keys[low:high], prepend=np.uint64(0))), _packed(times[low:high]))
                    for low, high in zip(starts, [*starts[1:], len(keys)])]
            if rows:
                number, sent, counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([unit.column("unit")[0].as_py()] * len(rows), pa.int64()), pa.array(number, pa.int64()),
                     pa.array(sent, pa.binary()), pa.array(counts, pa.binary())], ["unit", "part", "keys", "times"])
    return run


def _totals(batches):
    """Answers every unit with its keys' counts over all units, in the keys' order."""
    for part in runs(batches, "part"):
        keys = [np.cumsum(_unpacked(k.as_py()), dtype=np.uint64) for k in part.column("keys")]
        times = np.concatenate([_unpacked(t.as_py()) for t in part.column("times")])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, times).astype(np.int64)[place]
        ends = np.cumsum([len(k) for k in keys])
        answers = [_packed(totals[end - len(k):end]) for k, end in zip(keys, ends)]
        yield from pa.table([part.column("unit"), part.column("part"), pa.array(answers, pa.binary())],
                            ["unit", "part", "totals"]).to_batches()


def _own(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often the document that a key is from has it."""
    _, place, counts = np.unique(mix(keys + mix(owner.astype(np.uint64)) * MULTIPLIER),
                                 return_inverse=True, return_counts=True)
    return counts[place]


def _sums(order: int, bits: int):
    """Sums of logs for each document of a unit. Words scored by their own frequency are
    counted, because the size of the corpus isn't known yet."""
    def run(unit: pa.Table, answers: pa.Table) -> pa.Table:
        ids, document = np.unique(unit.column("id").to_numpy(), return_inverse=True)
        words, rows = _words(unit.column("text"), WordHashes())
        owner, logs = document[rows], np.zeros(len(words))
        pairs = single = np.zeros(len(words), bool)
        if len(words):
            keys = _runs_of_words(words, rows, order, bits)
            totals = np.concatenate([_unpacked(t.as_py()) for t in answers.sort_by("part").column("totals")]).view(np.int64)
            place = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
            others = [totals[p] - _own(k, owner) for p, k in zip(place, keys)]
            longest = (keys != 0).sum(axis=0)
            pairs = longest > 1
            single = pairs.copy()
            for length in range(order, 1, -1):
                at = np.flatnonzero(single & (longest >= length) & (others[length - 1] > 0))
                logs[at] = np.log(others[length - 1][at] / others[length - 2][at - 1]) + (longest[at] - length) * np.log(BACKOFF)
                single[at] = False
            logs[single] = np.log(np.maximum(others[0][single], UNSEEN)) + (longest[single] - 1) * np.log(BACKOFF)
        counts = [np.bincount(owner[chosen], minlength=len(ids)) for chosen in (slice(None), pairs, single)]
        return pa.table([ids, *counts, np.bincount(owner, logs, len(ids))], [c.split()[0] for c in SUMS_SCHEMA.split(", ")])
    return run


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = 3) -> DataFrame:
    """The id, ``n_pairs`` (words with a word before them) and ``log_score`` (mean natural
    logarithm over them) of every document.

    A word is scored with the ``order - 1`` words before it, or as many as there are: by
    the share of that context's occurrences in other documents that the word follows.
    Where it never does, the context loses its first word and the score is multiplied by
    0.4; without context it is the word's frequency. Words are runs without ASCII white
    space, A-Z lower-cased. Texts with fewer than two words have no pairs and a null score.
    Rows without an id are left out; rows that repeat an id are scored together and give
    one row. Other columns are ignored. Sums lie in the shared checkpoint folder.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, bits = 1 + size // UNIT_BYTES, min(64, size.bit_length() + SPARE_BITS)
    units = rows.withColumn("unit", F.pmod(F.xxhash64("id"), F.lit(parts))).repartition(parts, "unit")
    answers = (units.sortWithinPartitions("unit").mapInArrow(_asked(order, bits, parts), ASKED_SCHEMA)
               .repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_totals, TOTALS_SCHEMA)
               .repartition(parts, "unit"))
    sums = stored(units.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(_sums(order, bits), SUMS_SCHEMA),
                  "backoff-sums")
    corpus = max(sums.agg(F.sum("n_words")).first()[0] or 0, 1)
    mean = (F.col("log_sum") - F.col("n_single") * F.log(F.lit(float(corpus)))) / F.col("n_pairs")
    return sums.select(F.col("id").alias(id_col), "n_pairs", F.when(F.col("n_pairs") > 0, mean).alias("log_score"))
