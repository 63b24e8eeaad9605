"""Words of texts in any script, and hashes of their neighbouring words.

The hashes are computed for many texts at once, by arithmetic on whole arrays of
characters. Equal pairs of words always have equal hashes; different pairs may share
one, so whoever looks for copies by them compares the words afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

WORD = re.compile(r"\w+")
#: Characters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
ANY_UNSPACED, WORD_OR_CHARACTER = re.compile(UNSPACED), re.compile(rf"(?=\w){UNSPACED}|(?:(?!{UNSPACED})\w)+")
#: Where a text may be cut without cutting a word.
BOUNDARY = re.compile(rf"\W|{UNSPACED}")
#: Stands before, between and after texts as a word of its own. No valid text has this character.
MARK = "\ud800"
#: Characters hashed at once; bounds a task's memory, not a text's length.
PIECE = 1 << 18
#: Odd 64-bit multipliers of the hashes.
BASE, SPREAD = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def split_words(text: str) -> list[str]:
    """The words of a text in lower case; in scripts written without spaces, each
    character is a word."""
    return (WORD_OR_CHARACTER if ANY_UNSPACED.search(text) else WORD).findall(text.lower())


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each character, whether it is between words (0), in a word (1) or a word of
    its own (2), and its number in a word's hash."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for found in WORD.finditer(every):
        kinds[found.start() : found.end()] = 1
    for found in re.finditer(f"{UNSPACED}+", every):
        part = kinds[found.start() : found.end()]
        part[part > 0] = 2
    kinds[ord(MARK)] = 2
    values = _mix(np.arange(1, len(every) + 1, dtype=np.uint64), np.uint64(1))
    # Lower case depends on the place in the word for this letter alone.
    values[ord("ς")] = values[ord("σ")]
    return kinds, np.where(kinds > 0, values, np.uint64(0))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of :data:`BASE` and of its inverse, modulo 2**64."""
    rows = [np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for row in rows:
        row[0] = 1
    return np.cumprod(rows[0]), np.cumprod(rows[1])


def _mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    key = (first ^ (first >> np.uint64(32))) * np.uint64(BASE) + second
    key = (key ^ (key >> np.uint64(29))) * np.uint64(SPREAD)
    return key ^ (key >> np.uint64(32))


def _hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and whether it is a :data:`MARK`."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, values = _characters()
    kind = kinds[codes]
    begins = kind > 0
    begins[1:] &= (kind[1:] == 2) | (kind[:-1] != 1)
    starts = np.flatnonzero(begins)
    power, inverse = _powers(-(-len(codes) // PIECE) * PIECE)
    sums = np.add.reduceat(values[codes] * power[: len(codes)], starts) if len(starts) else np.zeros(0, np.uint64)
    return sums * inverse[starts], codes[starts] == ord(MARK)


def neighbour_hashes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of every two words of a text that are neighbours or have one word
    between them, as arrays of ``number of the text, hash``.

    A text's start counts as its first word, and its end as a neighbour of its last, so
    texts of any length have pairs.
    """
    stream = MARK + MARK.join(texts) + MARK
    words, marks, rows = np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int64)
    start, row = 0, -1
    while start < len(stream):
        cut = BOUNDARY.search(stream, start + PIECE)
        stop = cut.start() if cut else len(stream)
        found, ends = _hash_words(stream[start:stop])
        # The last two words of the piece before have neighbours in this one.
        words, marks = np.append(words[-2:], found), np.append(marks[-2:], ends)
        rows = np.append(rows[-2:], row + np.cumsum(ends))
        start, row = stop, int(rows[-1])
        near, apart = (rows[1:] == rows[:-1]) | marks[1:], rows[2:] == rows[:-2]
        yield (
            np.append(rows[:-1][near], rows[:-2][apart]),
            np.append(_mix(words[:-1], words[1:])[near], _mix(words[:-2], words[2:])[apart]),
        )


def own_pairs(text: str, shortest: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the hashes by which to look for it: of its
    neighbouring words, and in a text of fewer than ``shortest`` words also of its start and end."""
    words = _hash_words(MARK + text + MARK)[0]
    count = len(words) - 2
    if count >= shortest:
        words = words[1:-1]
    keys = _mix(words[:-1], words[1:])
    return count, np.append(keys, _mix(words[:-2], words[2:])) if count == shortest else keys
