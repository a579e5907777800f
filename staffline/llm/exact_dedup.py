"""Exact de-duplication with Patricia tries.

Texts meet in partitions chosen by their length and content hash. Each
partition inserts the full byte strings into a compressed radix trie whose
terminal nodes keep the identifier that owns the text and the number of its
copies. A trie that outgrows its memory moves its largest subtree to disk and
finishes it later on its own.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_BYTES = 250  # what a node takes besides its edge label
TEXTS_SCHEMA = "text binary, length long, hash long, owner long, copies long"
OWNERS_SCHEMA = "digest binary, keep_id long, group_size long"


class _Node:
    __slots__ = ("edge", "children", "owner", "copies", "spilled")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.copies = 0
        self.spilled = None


def _common_length(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Compressed radix trie from byte strings to (owner, copies).

    ``choose`` picks the owner of two identifiers, ``min`` by default. With
    ``memory`` set, the largest subtree goes to an unnamed temporary file
    whenever the trie holds more bytes than that.
    """

    def __init__(self, choose=min, memory: int | None = None):
        self.choose, self.memory = choose, memory
        self.root, self.bytes = _Node(b""), 0

    def insert(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key) and node.spilled is None:
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                self.bytes += len(key) - at + NODE_BYTES
                node, at = child, len(key)
            elif key.startswith(child.edge, at):
                node, at = child, at + len(child.edge)
            else:
                shared = _common_length(child.edge, key[at:at + len(child.edge)])
                upper = node.children[key[at]] = _Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                upper.children[child.edge[0]] = child
                self.bytes += NODE_BYTES
                node, at = upper, at + shared
        if node.spilled is not None:
            pickle.dump((key[at:], owner, copies), node.spilled)
            return
        node.owner = owner if node.owner is None else node.owner if owner is None else self.choose(node.owner, owner)
        node.copies += copies
        if self.memory and self.bytes > self.memory:
            self._spill()

    def _spill(self) -> None:
        """Move the largest subtree below the first fork to disk."""
        fork = self.root
        while len(fork.children) == 1:
            child = next(iter(fork.children.values()))
            if child.spilled is not None:
                return
            fork = child
        sizes = {first: sum(len(n.edge) + NODE_BYTES for n, _ in _walk(child))
                 for first, child in fork.children.items() if child.spilled is None}
        if not sizes:
            return
        first = max(sizes, key=sizes.get)
        child = fork.children[first]
        stub = _Node(child.edge)
        stub.spilled = tempfile.TemporaryFile()
        for node, path in _walk(child):
            if node.spilled is not None:
                node.spilled.seek(0)
                for suffix, owner, copies in _entries(node.spilled):
                    pickle.dump((path[len(child.edge):] + suffix, owner, copies), stub.spilled)
                node.spilled.close()
            elif node.copies:
                pickle.dump((path[len(child.edge):], node.owner, node.copies), stub.spilled)
        fork.children[first] = stub
        self.bytes -= sizes[first] - len(stub.edge) - NODE_BYTES

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every distinct string with its owner and number of copies."""
        for node, path in _walk(self.root):
            if node.spilled is not None:
                below = PatriciaTrie(self.choose, self.memory)
                node.spilled.seek(0)
                for entry in _entries(node.spilled):
                    below.insert(*entry)
                node.spilled.close()
                for suffix, owner, copies in below.items():
                    yield path + suffix, owner, copies
            elif node.copies:
                yield path, node.owner, node.copies


def _walk(top: _Node) -> Iterator[tuple[_Node, bytes]]:
    stack = [(top, top.edge)]
    while stack:
        node, path = stack.pop()
        yield node, path
        stack.extend((child, path + child.edge) for child in node.children.values())


def _entries(file) -> Iterator[tuple[bytes, int | None, int]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _chunks(rows: Iterator[tuple], size: int, names: list[str], types: list[pa.DataType]):
    """Record batches of ``rows`` that hold about ``size`` bytes of text each."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += len(row[0]) + 64
        if weight >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _combine(choose, memory: int):
    """Merge the copies that one task reads before anything is shuffled."""
    names = ["text", "length", "hash", "owner", "copies"]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def rows(trie):
        for text, owner, copies in trie.items():
            yield text, len(text), xxhash.xxh64_intdigest(text) - (1 << 63), owner, copies

    def run(batches):
        trie = PatriciaTrie(choose)
        for batch in batches:
            for text, owner in zip(batch.column("text"), batch.column("id").to_pylist()):
                trie.insert((text.as_py() or b"").lower(), owner)
                if trie.bytes > memory:
                    yield from _chunks(rows(trie), 4 << 20, names, types)
                    trie = PatriciaTrie(choose)
        yield from _chunks(rows(trie), 4 << 20, names, types)

    return run


def _own(choose, memory: int):
    names, types = ["digest", "keep_id", "group_size"], [pa.binary(), pa.int64(), pa.int64()]

    def run(batches):
        trie = PatriciaTrie(choose, memory)
        for batch in batches:
            columns = batch.column("text"), batch.column("owner").to_pylist(), batch.column("copies").to_pylist()
            for text, owner, copies in zip(*columns):
                trie.insert(text.as_py(), owner, copies)
        rows = ((hashlib.sha256(text).digest(), owner, copies) for text, owner, copies in trie.items())
        yield from _chunks(rows, 1 << 20, names, types)

    return run


def _digests(batches):
    for batch in batches:
        digests = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", memory: int = 96 << 20) -> DataFrame:
    """One row per input row: its id, the id kept for its text, the number of
    rows with that text, whether it is the one kept, and the text's SHA-256.

    Texts are equal when identical after lower-casing A-Z. A null text counts
    as empty. ``keep`` is ``smallest`` or ``largest``: which id owns a text.
    Rows without an id never own a text that a row with an id has; where no
    copy has an id, ``keep_id`` is null and none of them is kept. Repeated rows
    with the owning id are all kept. ``memory`` bounds the bytes that a trie
    holds in a task. Other columns of ``docs`` are ignored.
    """
    choose = {"smallest": min, "largest": max}[keep]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    owners = (rows.mapInArrow(_combine(choose, memory), TEXTS_SCHEMA)
              .repartition("length", "hash")
              .mapInArrow(_own(choose, memory), OWNERS_SCHEMA))
    return (rows.mapInArrow(_digests, "id long, digest binary").join(owners, "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
