"""Words of whole texts as 64-bit hashes, computed over Arrow string arrays with NumPy.

A word is a longest run of word bytes inside one text; A-Z count as a-z. Equal
words have equal hashes in every task. Different words share a hash with a
probability of about 2**-64 a pair, which the callers treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, so that memory does not follow the batch.
SLICE_BYTES = 2 << 20
_BLOCK_WORDS = 100_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHAIN = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
#: Words between white space: space and the control characters 9 to 13 separate.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words of ASCII letters and digits and every character beyond ASCII.
LETTERS_DIGITS = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
#: Codes of bytes that tell A-Z from a-z.
EXACT_CODES = _CODES.copy()
_CODES[65:91] = _CODES[97:123]


@dataclass
class Words:
    """The words of some texts, in order. Word i spans bytes start[i]:end[i] of ``data``; text r has words splits[r]:splits[r+1]."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    splits: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def text_of(self) -> np.ndarray:
        """Per word, the index of its text."""
        return np.repeat(np.arange(len(self.splits) - 1), np.diff(self.splits))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``max_bytes`` of text each; a longer text gets a range of its own."""
    sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield at, to
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and where each begins (one more entry for the end). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    o = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[o[0] : o[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return raw, o - o[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, byte_codes: np.ndarray = _CODES) -> Words:
    """Split texts into words and hash each. With EXACT_CODES, A-Z differ from a-z."""
    data, begins = text_bytes(texts)
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = np.where(word_bytes, byte_codes, np.uint64(0))
    hashes = np.empty(len(start), np.uint64)
    for i in range(0, len(start), _BLOCK_WORDS):
        s = start[i : i + _BLOCK_WORDS]
        stop = end[min(i + _BLOCK_WORDS, len(start)) - 1]
        length = np.diff(s, append=stop)
        place = np.arange(s[0], stop) - np.repeat(s, length)
        power = np.multiply.accumulate(np.full(int(length.max()) + 1, _STEP, np.uint64))
        hashes[i : i + len(s)] = np.add.reduceat(codes[data[s[0] : stop]] * power[place], s - s[0])
    return Words(mix(hashes), start, end, np.searchsorted(start, begins), data, begins)


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words, for every start that has n words left."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:m].copy()
    for i in range(1, n):
        out = out * _CHAIN + hashes[i : i + m]
    return mix(out + np.uint64(n))


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Per text its distinct n-word shingles in ascending hash order; a shorter text is one shingle, one without words has none."""
    everywhere = runs_of(words.hashes, n)
    for a, b in zip(words.splits[:-1], words.splits[1:]):
        if b - a >= n:
            yield np.unique(everywhere[a : b - n + 1])
        else:
            yield runs_of(words.hashes[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
