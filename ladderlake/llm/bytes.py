"""Words and lines of many texts at once, as numpy arrays over their joined UTF-8 bytes.

Arrow hands a batch of texts over as one byte buffer with offsets. Working on that buffer avoids
one Python object per word. White space is the six ASCII characters space, tab, line feed,
vertical tab, form feed and carriage return; everything else belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled together; a longer text is handled alone.
BLOCK = 1 << 18
WHITE_SPACE = " \t\n\x0b\f\r"
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IN_WORD = np.ones(256, bool)
IN_WORD[[ord(c) for c in WHITE_SPACE]] = False
#: A random number for each byte of a word, 0 for white space.
WORD_CODES = np.where(IN_WORD, mix(np.arange(1, 257, dtype=np.uint64) * _PRIME), np.uint64(0))
#: The same with A-Z as a-z.
FOLDED_CODES = WORD_CODES.copy()
FOLDED_CODES[65:91] = WORD_CODES[97:123]
#: A random number for every byte but the line feed.
LINE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
LINE_CODES[10] = 0


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (plus the end). Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, most: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes each, or of one longer row."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, data, offsets`` for each block of rows; offsets count from the block's start."""
    data, offsets = joined_bytes(texts)
    for first, last in row_blocks(offsets):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word begins; a word ends at white space or at the end of its text."""
    word = IN_WORD[data]
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~word[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(word & fresh)


def line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each non-empty text's lines begin, except empty last lines."""
    starts = np.concatenate([offsets[:-1][offsets[:-1] < offsets[1:]], np.flatnonzero(data == 10) + 1])
    return np.unique(starts[starts < len(data)])


def per_row(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each text."""
    return np.diff(np.searchsorted(starts, offsets))


def flagged_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(flags, offsets[:-1][full], dtype=np.int64)
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span from one start to the next; bytes with code 0 don't count."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(starts, starts[first] + BLOCK)), first + 1)
        end = int(starts[last]) if last < len(starts) else len(data)
        begin = int(starts[first])
        up = _powers(end - begin)
        at = starts[first:last] - begin
        # A polynomial in the position from the block's start, shifted back to each span's start.
        out[first:last] = np.add.reduceat(codes[data[begin:end]] * up[0][: end - begin], at) * up[1][at]
        first = last
    return mix(out)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, kept for the usual block length."""
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS
    size = max(n, 2 * BLOCK)
    both = []
    for base in (int(_PRIME), pow(int(_PRIME), -1, 1 << 64)):
        steps = np.full(size, np.uint64(base))
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    if size == 2 * BLOCK:
        _POWERS[:] = both
    return both


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive hashes, in order; ``n - 1`` fewer than given."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = out * _PRIME + hashes[i : i + len(out)]
    return mix(out)
