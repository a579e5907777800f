"""Token ids of texts, word by word.

For tokenizers that drop white space and never join words across it, the ids of
a text are the ids of its words in a row, so each distinct word is encoded once.
"""

from __future__ import annotations

import json
import re
import string

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_BLANKS = re.compile(r"[ \n\t\r]+")
_TAIL = string.punctuation.replace("'", "")  # marks that make one piece after a word
_END = "\0"  # stands for the end of a word in the rank table


def _byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _word_ranks(path: str) -> tiktoken.Encoding | None:
    """The merges of a byte-level vocabulary with word ends as a rank table, which
    encodes plain words several times faster; None for other kinds of file."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    if model.get("type") != "BPE" or model.get("end_of_word_suffix") != "</w>":
        return None
    letters, ranks = _byte_letters(), {}
    for token, number in model["vocab"].items():
        ends = token.endswith("</w>") and token != "</w>"
        core = token[:-4] if ends else token
        if all(c in letters for c in core):
            ranks.setdefault(bytes(letters[c] for c in core) + _END.encode() * ends, number)
    return tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})


def _words(text: str) -> list[str]:
    """Cut ``text`` at white space; str.split would also cut at four control codes."""
    if any(code in text for code in "\x1c\x1d\x1e\x1f"):
        return _BLANKS.split(text)
    return text.split()


class WordTokens(dict):
    """Little-endian 32-bit token ids of words, remembered up to ``limit`` words.

    Words of letters that lower-case one by one and have one normal form, with
    any marks after them, are encoded from the rank table; others by the tokenizer.
    """

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.ranks = _word_ranks(path)
        if self.ranks:
            size = self.tokenizer.get_vocab_size()
            self.ends = np.zeros(size, bool)
            self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(words, encoded))

    def _encode_plain(self, words: list[str], cores: list[str]) -> None:
        """Encode words that are letters, given on their own in ``cores``, and marks."""
        marked = [c + _END if len(c) == len(w) else f"{c}{_END}{w[len(c):]}{_END}" for w, c in zip(words, cores)]
        ids = np.array(self.ranks.encode_ordinary("".join(marked).lower()), "<u4")
        parts = np.cumsum([1 if len(c) == len(w) else 2 for w, c in zip(words, cores)])
        stops = (4 * (np.flatnonzero(self.ends[ids])[parts - 1] + 1)).tolist()
        joined, start = ids.tobytes(), 0
        for word, stop in zip(words, stops):
            self[word] = joined[start:stop]
            start = stop

    def learn(self, words: set[str]) -> None:
        new = words - self.keys()
        if len(self) + len(new) > self.limit:
            self.clear()
            new = words
        plain, cores, others = [], [], []
        for word in new:
            core = word.rstrip(_TAIL)
            if self.ranks and core.isalpha() and (core.isascii() or max(core) < "ɐ" and "İ" not in core):
                plain.append(word)
                cores.append(core)
            else:
                others.append(word)
        if plain:
            self._encode_plain(plain, cores)
        if others:
            self._encode(others)

    def texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, little-endian unsigned 32-bit."""
        split = [_words(text) for text in texts]
        self.learn(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]
