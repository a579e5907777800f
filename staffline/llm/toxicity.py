"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for every term, the model learns a short vector per term, and
the products of these vectors score pairs of terms that occur together, such as
an insult and the mention of a group, which a sum of single weights misses.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEM_LETTERS = 5  # longer words also count by their beginning
_MARKS = string.punctuation.encode()


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled rows that are used for fitting."""

    bits: int = 18
    factors: int = 4
    max_rows: int = 12_000
    min_chi_square: float = 12.0
    epochs: int = 8
    rate: float = 0.2
    decay: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one for each hashed term
    factors: np.ndarray  # a row for each hashed term

    def margins(self, rows: np.ndarray, terms: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``count`` texts and the sums of their terms' vectors.

        ``rows`` says to which text each entry of ``terms`` belongs.
        """
        vectors = self.factors[terms]
        sums = np.stack([np.bincount(rows, v, count) for v in vectors.T], axis=1)
        squares = np.bincount(rows, (vectors ** 2).sum(axis=1), count)
        linear = np.bincount(rows, self.weights[terms], count)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums

    def probabilities(self, rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        return _sigmoid(self.margins(rows, terms, count)[0])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class TermHashes(dict):
    """Hashed terms of a word: the word without marks, and its beginning."""

    def __init__(self, bits: int, limit: int = 500_000):
        super().__init__()
        self.shift, self.limit = 64 - bits, limit

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        core = word.strip(_MARKS)
        terms = (xxhash.xxh64_intdigest(core) >> self.shift,) if core else ()
        letters = core.decode(errors="replace")
        if len(letters) > STEM_LETTERS:
            terms += (xxhash.xxh64_intdigest(letters[:STEM_LETTERS], seed=1) >> self.shift,)
        self[word] = terms
        return terms

    def of(self, text: bytes | None) -> set[int]:
        """The distinct hashed terms of a whole text."""
        return set().union(*map(self.__getitem__, set((text or b"").lower().split())))


def _term_rows(bits: int):
    def run(batches):
        hashes = TermHashes(bits)
        for batch in batches:
            terms = [np.fromiter(hashes.of(t.as_py()), np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([t.tobytes() for t in terms], pa.binary())],
                                             ["label", "terms"])
    return run


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
        settings: Settings = Settings(), id_col: str = "doc_id") -> FactorizationMachine:
    """Fit on ``labelled`` texts with labels 0 and 1.

    At most about ``settings.max_rows`` rows, chosen by a hash of their id (if there is
    one) and text, come to the driver as hashed terms. Terms whose chi-square with the
    label is small carry no weight. Rows without a label or text are ignored; without any
    row of either label, every score is the share of label 1, or 0.
    """
    key = F.xxhash64(*(c for c in (id_col, text_col) if c in labelled.columns))
    rows = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    share = settings.max_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.pmod(key, F.lit(1_000_000_000)) < int(share * 1_000_000_000))
    rows = rows.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text"))
    sample = rows.mapInArrow(_term_rows(settings.bits), "label int, terms binary").toArrow()
    labels = sample.column("label").to_numpy().astype(float)
    lists = [np.frombuffer(t.as_py(), np.int32) for t in sample.column("terms")]
    order = sorted(range(len(lists)), key=lambda i: (lists[i].tobytes(), labels[i]))
    return _fit(labels[order], [np.sort(lists[i]) for i in order], settings)


def _fit(labels: np.ndarray, lists: list[np.ndarray], settings: Settings) -> FactorizationMachine:
    size, draw = 1 << settings.bits, np.random.default_rng(settings.seed)
    model = FactorizationMachine(-30.0, np.zeros(size), np.zeros((size, settings.factors)))
    if not len(labels) or labels.min() == labels.max():
        return FactorizationMachine(30.0, *(model.weights, model.factors)) if labels.sum() else model
    rate = labels.mean()
    lengths = np.array([len(x) for x in lists])
    terms, owners = np.concatenate(lists), np.repeat(np.arange(len(lists)), lengths)
    seen = np.bincount(terms, minlength=size)
    hits = np.bincount(terms, labels[owners], size)
    expected = seen * rate
    chi_square = (hits - expected) ** 2 / np.maximum(expected * (1 - rate) * (1 - seen / len(labels)), 1e-9)
    useful = (chi_square > settings.min_chi_square) & (seen >= 3)
    kept = useful[terms]
    terms, owners = terms[kept], owners[kept]
    starts = np.searchsorted(owners, np.arange(len(lists) + 1))

    model = FactorizationMachine(float(np.log(rate / (1 - rate))), model.weights, model.factors)
    model.factors[useful] = draw.normal(0, 0.01, (useful.sum(), settings.factors))
    past_w, past_v = np.full(size, 1e-6), np.full(model.factors.shape, 1e-6)
    for _ in range(settings.epochs):
        shuffled = draw.permutation(len(lists))
        for low in range(0, len(lists), 64):
            batch = shuffled[low:low + 64]
            entries = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in batch])
            if not len(entries):
                continue
            rows = np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch])
            used, place = np.unique(terms[entries], return_inverse=True)
            margins, sums = model.margins(rows, terms[entries], len(batch))
            error = ((_sigmoid(margins) - labels[batch]) / len(batch))[rows]
            slope = np.bincount(place, error) + settings.decay * model.weights[used]
            past_w[used] += slope ** 2
            model.weights[used] -= settings.rate * slope / np.sqrt(past_w[used])
            pull = error[:, None] * (sums[rows] - model.factors[terms[entries]])
            slope = np.stack([np.bincount(place, p) for p in pull.T], axis=1) + settings.decay * model.factors[used]
            past_v[used] += slope ** 2
            model.factors[used] -= 0.2 * settings.rate * slope / np.sqrt(past_v[used])
    return model


def _scores(model: FactorizationMachine, bits: int):
    used = np.flatnonzero(model.weights)
    # Terms without weight share one empty slot, so tasks carry the useful ones only.
    slots = dict(zip(used.tolist(), range(len(used))))
    small = FactorizationMachine(model.bias, model.weights[used], model.factors[used])

    def run(batches):
        hashes = TermHashes(bits)
        for batch in batches:
            lists = [[slots[t] for t in hashes.of(text.as_py()) if t in slots] for text in batch.column("text")]
            rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            terms = np.fromiter((t for x in lists for t in sorted(x)), np.int64)
            scores = small.probabilities(rows, terms, len(lists))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return run


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text",
          settings: Settings = Settings()) -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every row, over its whole text.

    Null and empty texts have no terms and get the share of toxic rows among the
    labelled ones. Repeated rows and rows with a null id are scored like any others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    scored = rows.mapInArrow(_scores(model, settings.bits), "id long, score double")
    return scored.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for testing: a third of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic") -> DataFrame:
    """Ids and texts with their label, without the rows kept for testing."""
    marks = labels.where(~held_out(id_col)).select(id_col, F.col(label_col).alias("label"))
    return docs.select(id_col, text_col).join(marks, id_col).select(id_col, text_col, "label")
