"""Word hashes of whole Arrow text columns, computed with numpy inside tasks.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\v\f\r"


def _byte_values() -> np.ndarray:
    """A random odd number for each byte, 0 for white space, equal for both cases of A-Z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


_VALUES = _byte_values()
_IS_SPACE = _VALUES == 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _ODD, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each row begins (one more entry than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash for each word, in text order, and where each row's words begin.

    Works through about a megabyte of text at a time, cut between words, so
    memory doesn't grow with the length of a text.
    """
    data, rows = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    at_row = rows[:-1][rows[:-1] < len(data)]
    begins[at_row] = ~space[at_row]
    begins = np.flatnonzero(begins)
    out = np.empty(len(begins), np.uint64)
    powers, i = _powers(64), 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(begins, begins[i] + _CHUNK)))
        end = begins[j] if j < len(begins) else len(data)
        here = begins[i:j] - begins[i]
        spans = np.diff(here, append=end - begins[i])
        within = np.arange(end - begins[i]) - np.repeat(here, spans)
        if (longest := int(spans.max())) > len(powers):
            powers = _powers(longest)
        out[i:j] = np.add.reduceat(_VALUES[data[begins[i]:end]] * powers[within], here)
        i = j
    return mix(out), np.searchsorted(begins, rows)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; of the whole sequence when it is shorter; none without words."""
    n = min(n, len(words))
    if not n:
        return words
    out = words[:len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * np.uint64(_ODD) + words[k:len(words) - n + 1 + k]
    return mix(out + np.uint64(n))
