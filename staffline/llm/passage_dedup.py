"""Removes passages that an earlier document already has, with suffix arrays.

A passage is a string of ``length`` bytes. It goes to the task of the 12 bytes in it
that come first in a hashed order, so all its copies meet. Passages of a text that
follow each other and share these bytes travel as one segment. Each task sorts the
suffixes of its segments. The longest previous factor of a suffix lies at the nearest
places before and after it, in suffix order, that belong to an earlier document;
where it reaches ``length`` bytes, the passage is a later copy and goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import MULTIPLIER, mix, stored

GRAM = 12  # bytes that decide where a passage is compared
CHUNK_BYTES = 4 << 20  # text that a task cuts into segments in one go
UNIT_BYTES = 16 << 20  # segments compared in one suffix array
NO_ID = (1 << 63) - 1
SENT = pa.schema([("part", pa.int32()), ("turn", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()),
                  ("sizes", pa.binary()), ("data", pa.binary()), ("spans", pa.binary())])
SENT_SCHEMA = "part int, turn int, ids binary, starts binary, sizes binary, data binary, spans binary"
SPAN = np.dtype([("id", np.int64), ("start", np.int64), ("stop", np.int64), ("crc", np.int64)])


def _words(data: bytes, order: str) -> np.ndarray:
    """The eight bytes at every place of ``data`` as one number."""
    return np.ndarray(max(0, len(data) - 7), f"{order}u8", data, strides=(1,))


def segments(data: bytes, ends: np.ndarray, length: int, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, last place and key of every run of passages with the same key.

    ``ends`` says where each text joined in ``data`` ends; no passage crosses it.
    ``turn`` picks one of many orders of the byte strings.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    words = _words(data, "<")
    least = mix(words[:8 - GRAM] * MULTIPLIER + words[GRAM - 8:] + np.uint64(turn))
    width, reach = length - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    begins = np.concatenate([[0], ends[:-1]])
    firsts = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, begins, ends - length + 1]))
    firsts = firsts[(firsts >= 0) & (firsts < len(least))]
    lasts = np.append(firsts[1:], len(least)) - 1
    inside = firsts + length <= ends[np.searchsorted(ends, firsts, "right")]
    firsts = firsts[inside]
    return firsts, lasts[inside], mix(least[firsts])  # the least numbers are small; spread them anew


def _narrow(values: np.ndarray) -> bytes:
    """Numbers byte by byte, the highest bytes first, so that they compress well."""
    return pa.compress(values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _wide(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">i8").ravel().astype(np.int64)


def _batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, SENT)


def _sent(pieces: list[tuple[int, int, bytes]], length: int, parts: int, turn: int) -> Iterator[pa.RecordBatch]:
    """The segments of some pieces of text (id, place in the text, bytes), packed for
    the parts that compare them.

    Of equal segments only that of the smallest id is sent; the others are known to be
    later copies.
    """
    if not pieces:
        return
    pieces.sort(key=lambda piece: piece[0])
    data = b"".join(piece[2] for piece in pieces)
    ends = np.cumsum([len(piece[2]) for piece in pieces])
    ids, shifts = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    firsts, lasts, keys = segments(data, ends, length, turn)
    owner = np.searchsorted(ends, firsts, "right")
    shifts = shifts[owner] - np.concatenate([[0], ends[:-1]])[owner]
    ids, stops = ids[owner], lasts + length
    seen: dict[bytes, int] = {}
    first = seen.setdefault
    content = [data[a:b] for a, b in zip(firsts.tolist(), stops.tolist())]
    copied = np.fromiter(map(first, content, ids.tolist()), np.int64, len(content)) < ids
    rows = []
    if copied.any():
        spans = _spans(data, ids[copied], shifts[copied], firsts[copied], stops[copied])
        rows.append({"part": int(spans["start"][0] % parts), "turn": turn, "spans": spans.tobytes()})
    part = (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    left = np.flatnonzero(~copied)
    left = left[np.argsort(part[left], kind="stable")]
    for group in np.split(left, np.flatnonzero(np.diff(part[left])) + 1):
        if len(group):
            rows.append({"part": int(part[group[0]]), "turn": turn, "ids": _narrow(ids[group]),
                         "starts": _narrow((firsts + shifts)[group]), "sizes": (stops - firsts)[group].tobytes(),
                         "data": pa.compress(b"".join(map(content.__getitem__, group.tolist())), "zstd", asbytes=True)})
    yield from _batches(rows)


def _spans(data: bytes, ids: np.ndarray, shifts: np.ndarray, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Join places of ``data`` that overlap or touch in the same text into spans of
    that text, with a checksum of the bytes."""
    new = np.concatenate([[True], (firsts[1:] > stops[:-1]) | (ids[1:] != ids[:-1]) | (shifts[1:] != shifts[:-1])])
    begin = np.flatnonzero(new)
    firsts, stops = firsts[begin], stops[np.append(begin[1:], len(new)) - 1]
    spans = np.empty(len(begin), SPAN)
    spans["id"], spans["start"], spans["stop"] = ids[begin], firsts + shifts[begin], stops + shifts[begin]
    spans["crc"] = [zlib.crc32(data[a:b]) for a, b in zip(firsts.tolist(), stops.tolist())]
    return spans


def _cut(length: int, parts: int):
    """Texts as packed segments."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for number, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                text = text.as_py()
                for at in range(0, len(text) - length + 1, CHUNK_BYTES):
                    held.append((number, at, text[at:at + CHUNK_BYTES + length - 1]))
                    size += len(held[-1][2])
                    if size >= CHUNK_BYTES:
                        yield from _sent(held, length, parts, 0)
                        held, size = [], 0
        if held:
            yield from _sent(held, length, parts, 0)
    return run


def not_alone(data: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """``places`` without most of those whose next ``length`` bytes occur nowhere else.

    Each place is entered in a table under a hash of its bytes; who finds another one
    there is not alone in it.
    """
    words = _words(data, "<")
    key = mix(words[places] * MULTIPLIER + words[places + (length - 8) // 2]) + words[places + length - 8]
    bits = max(8, (4 * len(places)).bit_length())
    slot = (key * MULTIPLIER) >> np.uint64(64 - bits)
    table, number = np.empty(1 << bits, np.int32), np.arange(len(places), dtype=np.int32)
    table[slot] = number
    shared = np.zeros(1 << bits, bool)
    shared[slot[table[slot] != number]] = True
    return places[shared[slot]]


def suffix_order(data: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``places`` whose next ``length`` bytes occur at another one too, in suffix
    order, and a number for each such string.

    Sorts by eight bytes at a time, and only the groups of equal beginnings that these
    bytes tell apart.
    """
    words, group = _words(data, ">"), np.zeros(len(places), np.int64)
    for at in [*range(0, length - 8, 8), length - 8]:
        if not len(places):
            break
        word = words[places + at].astype(np.uint64)
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[1:][(word[1:] != word[:-1]) & (group[1:] == group[:-1])]] = True
        todo = np.flatnonzero(mixed[group])
        order = todo[np.lexsort((word[todo], group[todo])) if at else np.argsort(word[todo])]
        places[todo], word[todo] = places[order], word[order]
        new = np.concatenate([[True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])])
        several = ~(new & np.append(new[1:], True))
        places, group = places[several], np.cumsum(new)[several]
    return places, group


def has_smaller_before(owners: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the nearest place before each one that has a smaller owner is in its group."""
    near, todo = np.arange(len(owners)) - 1, np.arange(len(owners))
    while len(todo):
        at = near[todo]
        todo = todo[(at >= 0) & (group[at] == group[todo]) & (owners[at] >= owners[todo])]
        near[todo] = near[near[todo]]
    return (near >= 0) & (group[near] == group)


def later_copies(data: bytes, ids: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``data`` the longest previous factor, the longest match with a smaller id,
    has ``length`` bytes or more, in ascending order, and the segment of each such place.

    ``data`` joins segments of the given ``ids`` and ``sizes``; matches don't cross them.
    """
    segment = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    places = np.flatnonzero(segment[length - 1:] == segment[:len(segment) - length + 1])
    ordered, group = suffix_order(data, not_alone(data, places, length), length)
    owner = ids[segment[ordered]]
    found = has_smaller_before(owner, group) | has_smaller_before(owner[::-1], group[::-1])[::-1]
    found = np.sort(ordered[found])
    return found, segment[found]


def _unpacked(rows: list[dict]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all segments in a row, and each one's id, place in its text and size."""
    sizes = [np.frombuffer(row["sizes"], np.int64) for row in rows]
    data = b"".join(pa.decompress(row["data"], int(size.sum()), "zstd", asbytes=True) for row, size in zip(rows, sizes))
    ids, starts = (np.concatenate([_wide(row[name], len(size)) for row, size in zip(rows, sizes)])
                   for name in ("ids", "starts"))
    return data, ids, starts, np.concatenate(sizes)


def _compare(length: int, parts: int, unit_bytes: int):
    """Spans of later copies. Of a unit that takes several suffix arrays, the passages
    that are left are cut anew, by another order, for the next turn."""
    def finish(rows: list[dict], over: bool) -> Iterator[pa.RecordBatch]:
        data, ids, starts, sizes = _unpacked(rows)
        shifts = starts - np.cumsum(sizes) + sizes
        found, owner = later_copies(data, ids, sizes, length)
        if len(found):
            spans = _spans(data, ids[owner], shifts[owner], found, found + length)
            yield from _batches([{"spans": spans.tobytes()}])
        if over:
            left = np.ones(len(data), bool)
            left[found] = False
            pieces, stops = [], np.cumsum(sizes)
            for number, shift, size, stop in zip(ids.tolist(), shifts.tolist(), sizes.tolist(), stops.tolist()):
                edges = np.flatnonzero(np.diff(left[stop - size:stop - length + 1], prepend=False, append=False)) + stop - size
                pieces += [(number, a + shift, data[a:b + length - 1]) for a, b in edges.reshape(-1, 2).tolist()]
            yield from _sent(pieces, length, parts, rows[0]["turn"] + 1)

    def run(batches: Iterable[pa.RecordBatch]):
        held, size, part, over = [], 0, None, False
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            if row["spans"] is not None:
                yield from _batches([row])
                continue
            if held and (row["part"] != part or size >= unit_bytes << row["turn"]):
                over |= row["part"] == part
                yield from finish(held, over)
                held, size, over = [], 0, over and row["part"] == part
            part = row["part"]
            held.append(row)
            size += int(np.frombuffer(row["sizes"], np.int64).sum())
        if held:
            yield from finish(held, over)
    return run


def _read_spans(batches):
    for batch in batches:
        for spans in batch.column("spans"):
            found = np.frombuffer(spans.as_buffer(), SPAN)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[n])) for n in SPAN.names], SPAN.names)


def _keep(batches):
    """Every text without its spans."""
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("spans")
        cuts, found = spans.offsets.to_pylist(), spans.values
        starts, stops, crcs = (found.field(name).to_numpy() for name in ("start", "stop", "crc"))
        removed, kept = [], []
        for text, low, high in zip(texts, cuts, cuts[1:]):
            text, joined = text.as_py(), []
            order = np.argsort(starts[low:high]) + low if high > low else []
            for start, stop, crc in ((int(starts[at]), int(stops[at]), crcs[at]) for at in order):
                if zlib.crc32(text[start:stop]) != crc:
                    continue
                if joined and start <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(stop, joined[-1]["stop"])
                else:
                    joined.append({"start": start, "stop": stop})
            removed.append(joined)
            edges = [0, *(edge for span in joined for edge in (span["start"], span["stop"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(removed, span_type), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                             unit_bytes: int = UNIT_BYTES) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (size of the text in UTF-8),
    ``spans`` (the byte ranges removed, ascending and apart) and ``kept`` (the other
    bytes, joined).

    Removes each byte in a string of ``length`` bytes, 20 or more, that also starts in
    a document with a smaller id. Matches never cross documents, overlaps count, and
    all is judged on the texts as given. Null texts are empty. Rows with the same id
    remove nothing from each other; rows without an id come after all others. Other
    columns of ``docs`` are ignored. The stored tables lie in the shared checkpoint folder.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be {GRAM + 8} or more")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # Segments take about four times the bytes of the text, and units are half full.
    parts = 1 + 8 * (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // unit_bytes
    sent, spans = rows.mapInArrow(_cut(length, parts), SENT_SCHEMA), None
    while True:
        found = stored(sent.repartition("part").sortWithinPartitions("part")
                       .mapInArrow(_compare(length, parts, unit_bytes), SENT_SCHEMA), "passages")
        done = found.where("spans is not null").select("spans")
        spans = done if spans is None else spans.union(done)
        sent = found.where("spans is null")
        if sent.isEmpty():
            break
    removed = (spans.mapInArrow(_read_spans, "id long, start long, stop long, crc long")
               .groupBy("id").agg(F.collect_list(F.struct("start", "stop", "crc")).alias("spans")))
    kept = rows.join(removed, "id", "left").mapInArrow(
        _keep, "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
    return kept.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_bytes", "spans", "kept")
