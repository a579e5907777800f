from __future__ import annotations

import hashlib
import random
from collections import Counter

from staffline.llm.exact_dedup import PatriciaTrie, exact_duplicates


def lower(text):
    return (text or "").encode().lower()


def test_matches_brute_force(spark, documents):
    long = "wörd " * 60_000
    texts = ["Same", "same", "SAME ", "", None, long, long.upper().replace("Ö", "ö"), "a", "ab", "abc", "É", "é"]
    rows = list(enumerate(texts * 3))
    got = {r["doc_id"]: r for r in exact_duplicates(documents(rows).repartition(5), keep="largest").collect()}
    size, last = Counter(lower(t) for _, t in rows), {lower(t): i for i, t in rows}
    assert len(got) == len(rows)
    for i, text in rows:
        key = lower(text)
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == (
            last[key], size[key], last[key] == i, hashlib.sha256(key).hexdigest())


def test_null_and_repeated_ids(spark, documents):
    rows = exact_duplicates(documents([(None, "a"), (4, "a"), (4, "a"), (None, "b")])).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [
        (0, 0, 1, False), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]


def test_empty_table(spark, documents):
    assert exact_duplicates(documents([])).count() == 0


def test_trie_spills_subtrees_without_losing_strings():
    draw = random.Random(3)
    keys = [bytes(draw.choices(b"ab", k=draw.randint(0, 12))) * draw.randint(1, 30) for _ in range(3000)]
    trie = PatriciaTrie(memory=20_000)
    for i, key in enumerate(keys):
        trie.insert(key, i)
    first = {}
    for i, key in enumerate(keys):
        first.setdefault(key, i)
    items = list(trie.items())
    assert {k: (o, n) for k, o, n in items} == {k: (first[k], n) for k, n in Counter(keys).items()}
    assert len(items) == len(first)
