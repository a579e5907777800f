from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from staffline.llm.packing import OpenSequences, pack_documents
from staffline.llm.tokens import WordTokens


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = ["a  b\tc\n", "it's I'LL don't stop!!", "x<|endoftext|>y <|startoftext|>", "é é \u0085 z\x1cq 12a45 ...",
             "", "   ", "İstanbul ΣΑΣ ß", "word|, 'quoted' (aside) a_b", "\0 nul\0byte", "ǅ ŉ ª", "日本語 текст 🙂🙂"]


def test_word_tokens_equal_the_tokenizer(tokenizer_path):
    words, draw = WordTokens(tokenizer_path, limit=50), random.Random(5)
    letters = "etaoinshrdlcuETA.,'!-0äöüßéñ"
    made_up = [" ".join("".join(draw.choices(letters, k=draw.randint(1, 14))) for _ in range(30)) for _ in range(50)]
    for text in ODD_TEXTS + made_up:
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.texts([text])[0], "<u4").tolist() == expected, text


def test_pieces_rebuild_documents_and_fill_sequences(spark, documents, tokenizer_path):
    draw = random.Random(2)
    texts = ODD_TEXTS + [None] + [" ".join(["word"] * draw.randint(0, 150)) for _ in range(200)]
    rows = pack_documents(documents(list(enumerate(texts))).repartition(3), tokenizer_path, capacity=64).collect()
    words = WordTokens(tokenizer_path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["token_ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["token_ids"]) == 4 * r["length"]
    for i, text in enumerate(texts):
        parts = sorted(pieces[i])
        assert b"".join(p for _, _, p in parts) == words.texts([text or ""])[0] + bytes(4)
        assert [(n, at) for n, at, _ in parts] == [(n, 64 * n) for n in range(len(parts))]
        assert all(len(p) == 4 * 64 for _, _, p in parts[:-1])
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 64 + 3


def test_best_fit_and_fullest_closes_first():
    bins = OpenSequences(10, 2)
    assert bins.place(6) == (0, 0) and bins.place(7) == (1, 0)
    assert bins.place(3) == (1, 7)  # the tighter of two fits
    assert bins.place(9) == (2, 0)
    assert bins.place(8) == (3, 0)  # closes the sequence with one token left
    assert bins.place(1) == (3, 8) and bins.place(4) == (0, 6)


def test_empty_table(spark, documents, tokenizer_path):
    assert pack_documents(documents([]), tokenizer_path).count() == 0
