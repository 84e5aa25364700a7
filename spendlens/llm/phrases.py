"""Look up the word sequences of a few known texts in any number of other texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

#: Texts are hashed in pieces of about this many bytes.
BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
#: A random number for each byte of a word; 0 for ASCII bytes that part words.
_VALUE = np.random.default_rng(11).integers(1, 1 << 64, 256, dtype=np.uint64)
_VALUE[[b for b in range(128) if not (chr(b).isalnum() or b == 95)]] = 0
_POWER = np.full(BLOCK, _ODD, np.uint64)
_POWER[0] = 1
_POWER = np.multiply.accumulate(_POWER)
_INVERSE = np.full(BLOCK, pow(_ODD, -1, 1 << 64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.multiply.accumulate(_INVERSE)
#: Latin-1, general and CJK punctuation in UTF-8.
_PUNCTUATION = re.compile(rb"\xc2[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\x82\x88-\xa0]")


class Words(NamedTuple):
    """The words of a text: a hash of each, and where it starts and ends in the text's UTF-8 bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def words_of(text: str) -> Words:
    """Runs of letters, digits and underscores; their hashes don't depend on case."""
    raw, at, parts = _lower(text).encode("utf-8", "surrogatepass"), 0, []
    if b"\xc2" in raw or b"\xe2" in raw or b"\xe3" in raw:
        raw = _PUNCTUATION.sub(lambda m: b" " * len(m[0]), raw)
    while at < len(raw):
        end = len(raw) if len(raw) - at < BLOCK else max(raw.rfind(b" ", at, at + BLOCK - 1), at + 1 if raw[at] == 32 else at)
        end = end if end > at else at + BLOCK - 1  # one word fills the whole piece
        value = _VALUE[np.frombuffer(raw, np.uint8, end - at, at)]
        inside = np.concatenate([[False], value != 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * _POWER[: end - at], dtype=np.uint64)])
        hashes = (total[ends] - total[starts]) * _INVERSE[starts]
        parts.append((hashes ^ (hashes >> np.uint64(31)), starts + at, ends + at))
        at = end
    if not parts:
        return Words(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    return Words(*(np.concatenate(p) for p in zip(*parts, strict=True)))


def phrase_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every ``n`` words in a row."""
    count = max(0, len(words) - n + 1)
    value = np.zeros(count, np.uint64)
    for i in range(n):
        value = value * np.uint64(_ODD) + words[i : i + count]
    return value


class PhraseIndex:
    """Finds where texts share ``n`` words in a row with the known texts."""

    def __init__(self, texts: list[str | None], n: int):
        self.n = n
        self.texts = [words_of(t or "").hashes for t in texts]
        hashes = [np.empty(0, np.uint64), *[phrase_hashes(t, n) for t in self.texts]]
        owner = np.repeat(np.arange(-1, len(texts)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        flat = np.concatenate(hashes)
        order = np.argsort(flat, kind="stable")
        self.sorted, self.owner, self.place = flat[order], owner[order], place[order]

    def keep(self, kept: np.ndarray) -> None:
        self.sorted, self.owner, self.place = self.sorted[kept], self.owner[kept], self.place[kept]

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a known phrase starts in a text, and the first place of its hash in the index."""
        hashes = phrase_hashes(words, self.n)
        if not len(self.sorted):
            hashes = hashes[:0]
        first = np.searchsorted(self.sorted, hashes)
        at = np.flatnonzero(self.sorted[np.minimum(first, len(self.sorted) - 1)] == hashes) if len(hashes) else first
        return at, first[at]

    def places(self, first: int) -> list[tuple[int, int]]:
        """``(text, place)`` of all phrases whose hash comes first at ``first``."""
        end = int(np.searchsorted(self.sorted, self.sorted[first], side="right"))
        return list(zip(self.owner[first:end].tolist(), self.place[first:end].tolist(), strict=True))
