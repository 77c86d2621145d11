"""Whole texts as flat arrays: bytes, words and hashes of any run of them."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
#: What a character is to words: between them, a part of one, or one of its own.
BETWEEN, PART, ALONE = 0, 1, 2
#: How the names of characters begin in scripts that put no spaces between words.
UNSPACED = ("CJK ", "IDEOGRAPHIC ", "HIRAGANA ", "KATAKANA", "HALFWIDTH KATAKANA", "BOPOMOFO ", "YI ")
UNSPACED += ("THAI ", "LAO ", "KHMER ", "MYANMAR ", "TAI ", "NEW TAI ", "AHOM ")


def _kinds_of_characters() -> np.ndarray:
    """The kind of each character: letters, marks, digits and the joiners inside words make words."""
    kinds = np.full(0x110000, PART, np.uint8)
    kinds[0x20000:0x40000] = ALONE  # nothing but ideographs
    for code, character in enumerate(map(chr, range(0x20000))):
        if unicodedata.category(character)[0] in "ZPS" or unicodedata.category(character) in ("Cc", "Cf"):
            kinds[code] = BETWEEN
        elif unicodedata.name(character, "").startswith(UNSPACED):
            kinds[code] = ALONE
    kinds[[0x200C, 0x200D]] = PART
    return kinds


KINDS = _kinds_of_characters()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in one array, and the offsets of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(texts: pa.Array, most_bytes: int = BLOCK) -> Iterator[tuple[int, pa.Array]]:
    """Runs of ``texts`` of about ``most_bytes`` bytes, one text at least, and where they begin."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + most_bytes, "right")))
        yield begin, texts.slice(begin, end - begin)
        begin = end


#: By base, the powers of it and of its inverse, as many as were needed yet.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd ``base`` and of its inverse, modulo 2 ** 64."""
    if base not in _POWERS or len(_POWERS[base][0]) < size:
        found = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(1 << max(10, size.bit_length()), factor, np.uint64)
            steps[0] = 1
            found.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[base] = found[0], found[1]
    return _POWERS[base]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RunHashes:
    """Hashes of any runs of ``values`` (64-bit), each in constant time."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        power, self.inverse = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])


#: One random value for each byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def word_edges(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin and end in whole UTF-8 characters."""
    kinds = np.zeros(len(flat) + 2, np.uint8)
    kinds[1:-1] = KINDS[flat]
    lead = np.flatnonzero(flat >= 0xC0)
    size = 2 + (flat[lead] >= 0xE0) + (flat[lead] >= 0xF0)
    code = flat[lead] & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | flat[lead[more] + k] & 0x3F
    own = KINDS[code]
    for k in range(4):
        kinds[1 + lead[size > k] + k] = own[size > k]
    edges = np.diff((kinds > 0).view(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if (alone := own == ALONE).any():
        cuts = np.unique(np.concatenate([lead[alone], (lead + size)[alone]]))
        cuts = cuts[(kinds[cuts] > 0) & (kinds[cuts + 1] > 0)]
        begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
    return begin, end


def find_words(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and hash of each word in lower-cased bytes with blanks between texts.

    Words end at spaces, punctuation and symbols. In scripts without spaces,
    each character is a word.
    """
    begin, end = word_edges(flat)
    hashes = np.empty(len(begin), np.uint64)
    first = 0
    while first < len(begin):  # a block at a time, as its powers are kept
        last = max(first + 1, int(np.searchsorted(end, begin[first] + BLOCK, "right")))
        at = begin[first]
        runs = RunHashes(BYTE_VALUES[flat[at : end[last - 1]]])
        hashes[first:last] = runs.of(begin[first:last] - at, end[first:last] - at)
        first = last
    return begin, end, hashes


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the lower-cased ``texts``, and the offsets of each text's."""
    blank = pa.scalar(" ", pa.large_string())
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, offsets = flat_bytes(pc.binary_join_element_wise(lower, blank, pa.scalar("", pa.large_string())))
    begin, _, hashes = find_words(flat)
    return hashes, np.searchsorted(begin, offsets)
