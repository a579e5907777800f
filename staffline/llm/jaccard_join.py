"""Set-similarity join of documents on word shingles, by vertical partitioning.

All shingles have one global order, that of their hashes, which is cut into
fragments. Two sets that are similar enough differ in fewer shingles than there
are fragments, so they agree on a certain number of whole fragments. A set that has
fewer in common with all others together has no link, as where documents only quote
the same passage. The rest that share one of their rarer fragments form a group in
which every link must lie. Inside a group the overlaps of all pairs
are counted fragment by fragment and summed per pair, and those that reach the
similarity are links. Identical sets count as one throughout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.common import MULTIPLIER, WordHashes, mix, runs, shingle_hashes, stored
from staffline.llm.components import connected_components

SIZE_RATIO = 1.4  # sets whose sizes lie in one such step share their fragments
TEXT_BYTES = 32 << 20  # text whose keys are compared in one go
SENT_SCHEMA = "part int, id long, n_shingles long, node long, agreed int, keys binary, nodes binary, known boolean"
SETS_SCHEMA = "id long, n_shingles long, node long, agreed int, key long"
LINKS_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class Similarity:
    """Link when ``100 * intersection >= percent * union`` over ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def needed(self, total: int) -> int:
        """The least overlap of two linked sets whose sizes add up to ``total``."""
        return -(-self.percent * total // (100 + self.percent))


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text, A-Z lower-cased."""
    return np.unique(shingle_hashes(hashes.array((text or b"").lower().split()), width))


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit number for a set of shingles."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _step(size: float) -> int:
    return math.floor(math.log(size) / math.log(SIZE_RATIO) + 1e-9)


@lru_cache(maxsize=None)
def _fragments(step: int, similarity: Similarity) -> tuple[int, int]:
    """Number of fragments for sets up to the end of ``step``, and how many of
    them two linked sets agree on at least, empty ones included.

    There are enough that sets hardly ever have as many empty ones as that.
    """
    low, high = SIZE_RATIO ** step * similarity.percent / 100, math.ceil(SIZE_RATIO ** (step + 1))
    differences = max(t - 2 * similarity.needed(t) for t in range(max(2, 2 * high - 40), 2 * high + 1))
    best = (2.0, 1)
    for agreed in range(1, 65 + differences):
        count = differences + agreed
        mean = count * math.exp(-low / count)
        if agreed > 64:
            if agreed > 1.25 * mean + 6 * math.sqrt(mean):
                return count, agreed
            continue
        more = 1 - sum(math.exp(-mean) * mean ** k / math.factorial(k) for k in range(agreed))
        best = min(best, (max(more, 1e-9), agreed))
        if more <= 1e-9:
            break
    return differences + best[1], best[1]


def fragment_keys(shingles: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, int]:
    """A key for the content of every fragment of a sorted set of shingles, and
    how many of the keys every linked set has too, one or more.

    The larger of two linked sets is cut for its own size, and each one also for
    the size of the largest partner it can have. Empty fragments have keys only
    where they may be all that two sets agree on.
    """
    size, found, least = len(shingles), [], []
    for step in range(_step(size), _step(size * 100 / similarity.percent) + 1):
        count, agreed = _fragments(step, similarity)
        fragment = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(fragment[1:] != fragment[:-1]) + 1])
        numbers, content = fragment[starts], np.add.reduceat(mix(shingles), starts)
        least.append(max(1, agreed - (count - len(starts))))
        if count - len(starts) >= agreed:
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), numbers)
            numbers, content = np.concatenate([numbers, empty]), np.concatenate([content, np.zeros_like(empty)])
        found.append(mix(content + mix(numbers + np.uint64((step + 1) << 32)) * MULTIPLIER))
    return np.concatenate(found).view(np.int64), min(least)


def _groups(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and node, and where the group of equal keys starts and ends
    for every place in it."""
    order = np.lexsort((nodes, keys))
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    return order, np.repeat(starts, sizes), np.repeat(starts + sizes - 1, sizes)


def _packed(sets: list[tuple[int, np.ndarray]], parts: int):
    """The keys of some sets, packed for the part of the keys' range they lie in.

    Of the sets with the same key two are sent to be compared with others. The rest
    is known to share it, so that a key in very many sets stays small.
    """
    keys = np.concatenate([k for _, k in sets])
    nodes = np.repeat(np.array([n for n, _ in sets]), [len(k) for _, k in sets])
    order, start, end = _groups(keys, nodes)
    place = np.arange(len(keys))
    known = (place != start) & (place != end)
    rest, known = np.sort(order[~known]), order[known]
    rows = [(number % parts, keys[known[low:low + 65536]], nodes[known[low:low + 65536]], True)
            for number, low in enumerate(range(0, len(known), 65536))]
    part = (((keys[rest].view(np.uint64) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
    by_part = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[by_part])) + 1
    rows += [(part[group[0]], keys[rest[group]], nodes[rest[group]], False) for group in np.split(by_part, cuts)]
    numbers, *columns, shared = zip(*rows)
    return _batch(SENT_SCHEMA, part=pa.array(numbers, pa.int32()), known=pa.array(shared), **{
        name: pa.array([c.tobytes() for c in column], pa.binary()) for name, column in zip(["keys", "nodes"], columns)})


def _batch(schema: str, **columns: pa.Array) -> pa.RecordBatch:
    """A record batch of ``schema``; columns that aren't given are null."""
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    count = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [columns[name] if name in columns else pa.nulls(count, types[kind]) for name, kind in fields],
        [name for name, _ in fields])


def _sets(similarity: Similarity, parts: int, waiting: int = 200_000):
    """Each row's set, and the keys of every set that is new to the task."""
    def run(batches):
        hashes, seen, held, size = WordHashes(), set(), [], 0
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                shingles = shingle_set(text.as_py(), similarity.width, hashes)
                node, least = set_id(shingles) if len(shingles) else None, None
                if node is not None and node not in seen:
                    seen.add(node)
                    keys, least = fragment_keys(shingles, similarity)
                    held.append((node, keys))
                    size += len(keys)
                rows.append((len(rows) % parts, doc, len(shingles), node, least))
                if size >= waiting:
                    yield _packed(held, parts)
                    held, size = [], 0
            if rows:
                names, types = ["part", "id", "n_shingles", "node", "agreed"], [pa.int32(), *[pa.int64()] * 3, pa.int32()]
                yield _batch(SENT_SCHEMA, **{n: pa.array(c, t) for n, c, t in zip(names, zip(*rows), types)})
        if held:
            yield _packed(held, parts)
    return run


def _longs(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(value.as_buffer(), np.int64) for value in column])


def _shared(batches):
    """The rows' sets as they are, and every key that several sets have, with each
    of these sets."""
    def found(keys, nodes):
        for low in range(0, len(keys), 100_000):
            part = slice(low, low + 100_000)
            yield _batch(SETS_SCHEMA, key=pa.array(keys[part]), node=pa.array(nodes[part]))

    for unit in runs(batches, "part"):
        sets = unit.filter(pc.is_null(unit.column("keys"))).select(["id", "n_shingles", "node", "agreed"])
        for batch in sets.to_batches():
            yield _batch(SETS_SCHEMA, **dict(zip(batch.schema.names, batch.columns)))
        unit = unit.filter(pc.is_valid(unit.column("keys")))
        known, unit = unit.filter(unit.column("known")), unit.filter(pc.invert(unit.column("known")))
        if known.num_rows:
            yield from found(*(_longs(known.column(c)) for c in ("keys", "nodes")))
        if unit.num_rows:
            keys, nodes = _longs(unit.column("keys")), _longs(unit.column("nodes"))
            order, start, end = _groups(keys, nodes)
            keys, nodes = keys[order], nodes[order]
            several = nodes[start] != nodes[end]
            yield from found(keys[several], nodes[several])


def overlaps(sets: list[np.ndarray], fragment: int = 4096) -> np.ndarray:
    """Overlap of every pair of sets: counted in each fragment of the shingles'
    order, ``fragment`` of those in more than one set, and summed."""
    shingles, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen > 1
    order = np.cumsum(shared) - 1
    kept = shared[column]
    column, owner = order[column[kept]], owner[kept]
    total = np.zeros((len(sets), len(sets)), np.float32)
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    for low in range(0, int(shared.sum()), fragment):
        part = slice(*np.searchsorted(column, [low, low + fragment]))
        present = np.zeros((len(sets), fragment), np.float32)
        present[owner[part], column[part] - low] = 1
        total += present @ present.T
    return total.astype(np.int64)


def _links(similarity: Similarity):
    """Links inside each unit: the nodes that have some, with a root that stands
    for all nodes reachable inside the unit."""
    def compare(unit: pa.Table, hashes: WordHashes):
        found = {}
        for text, node, block in zip(unit.column("text"), unit.column("node").to_pylist(),
                                     unit.column("block").to_pylist()):
            if node not in found:
                shingles = shingle_set(text.as_py(), similarity.width, hashes)
                if set_id(shingles) == node:
                    found[node] = shingles, block
        if len(found) < 2:
            return
        nodes = np.array(sorted(found))
        sets, blocks = zip(*(found[n] for n in nodes.tolist()))
        sizes, blocks = np.array([len(s) for s in sets]), np.array(blocks)
        common = overlaps(list(sets))
        linked = (100 + similarity.percent) * common >= similarity.percent * (sizes[:, None] + sizes)
        np.fill_diagonal(linked, False)
        if unit.column("first")[0].as_py() != unit.column("second")[0].as_py():
            linked &= blocks[:, None] != blocks
        todo = linked.any(axis=1)
        links = linked.sum(axis=1)
        while todo.any():
            root = int(np.argmax(todo))
            reached, front = np.zeros(len(nodes), bool), np.array([root])
            reached[root] = True
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & ~reached)
                reached[front] = True
            for i in np.flatnonzero(reached):
                yield int(nodes[i]), int(nodes[root]), int(links[i])
            todo &= ~reached

    def run(batches):
        hashes = WordHashes()
        for unit in runs(batches, "unit"):
            rows = list(compare(unit, hashes))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["node", "root", "links"])
    return run


def _able(keys: DataFrame, least: DataFrame) -> DataFrame:
    """The sets that share as many keys with others as a link takes (``agreed`` in
    ``least``), with the columns of these keys, rarest first."""
    found = keys.groupBy("node").agg(F.sort_array(F.collect_set(F.struct(*[c for c in keys.columns if c != "node"]))).alias("keys"))
    return found.join(least, "node").where("size(keys) >= agreed")


def candidate_groups(shared: DataFrame, least: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the sets that may have links, all of which lie inside
    a component.

    ``shared`` has every ``key`` that several sets have, with each ``node`` that has it.
    Linked sets have ``agreed`` keys in common, so if each leaves out all but one of as
    many of its most frequent keys, they still share one. What very many texts quote
    is left out that way, and does not tie them into one large group.
    """
    able = stored(_able(shared, least), "able")
    # Once more without the keys that only sets without links had in common with others.
    keys = able.select(F.explode("keys.key").alias("key"), "node")
    frequent = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    able = _able(keys.join(frequent, "key").select("sets", "key", "node"), least)
    rare = stored(able.select(F.explode(F.slice("keys.key", F.lit(1), F.size("keys") - F.col("agreed") + 1)).alias("key"), "node"),
                  "candidates")
    firsts = rare.groupBy("key").agg(F.min("node").alias("first"))
    return connected_components(rare.join(firsts, "key").select(F.col("first").alias("a"), F.col("node").alias("b")), "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: Similarity = Similarity(), block: int = 1000) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` (size of its shingle set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``n_links`` (number of other shingle sets it is linked with).

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words than a shingle is one shingle. Null texts and texts without words
    have no shingles and are linked with nothing. Rows with equal sets are linked.
    Rows without an id have the component of their text, null if no other row is in
    it; repeated rows are in one component. Other columns of ``docs`` are ignored.

    Groups of more than about ``block`` sets are compared block by block in
    separate tasks. The stored tables lie in the shared checkpoint folder.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_BYTES
    found = stored(rows.mapInArrow(_sets(similarity, parts), SENT_SCHEMA).repartition("part").sortWithinPartitions("part")
                   .mapInArrow(_shared, SETS_SCHEMA), "shingle-sets")
    sets, shared = found.where("key is null"), found.where("key is not null").select("key", "node")

    groups = candidate_groups(shared, sets.where("agreed is not null").groupBy("node").agg(F.min("agreed").alias("agreed")))

    texts = sets.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.max("n_shingles").alias("size"))
    members = stored(groups.join(texts, "node"), "members")
    # Blocks hold about as many sets as asked, and fewer of long documents.
    count = F.ceil(F.greatest(F.count("*") / block, F.sum("size") / (2000 * block))).cast("int")
    blocks = members.groupBy("component").agg(F.count("*").alias("sets"), count.alias("blocks")).where("sets > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    units = (members.join(blocks, "component").withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "node", "block", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second"), "component"))
    units = units.withColumn("unit", F.xxhash64("component", "first", "second"))
    # A merge join at every size: the texts of all groups never fit a broadcast for long.
    links = stored(rows.join(units.hint("merge"), "id").repartition("unit").sortWithinPartitions("unit")
                   .select("text", "node", "block", "first", "second", "unit")
                   .mapInArrow(_links(similarity), LINKS_SCHEMA), "links")

    components = connected_components(links.select(F.col("root").alias("a"), F.col("node").alias("b")), "linked")
    degrees = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    labelled = (texts.select("node", "id").join(components, "node", "left").join(degrees, "node", "left")
                .select("node", "id", F.coalesce("component", "node").alias("component"), "n_links"))
    firsts = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = labelled.join(firsts, "component").select("node", "component_id", "n_links")
    return (sets.select("id", "n_shingles", "node").join(labels, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
