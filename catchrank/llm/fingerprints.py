"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once.  The hash's high bits choose one of
``BINS`` bins, and each bin keeps its smallest hash.  An empty bin copies the
first filled bin in a random order of its own, so that two texts agree in a bin
as often as their sets are alike.  Each bin's minimum is scrambled with the bin's number before only its
low ``BITS`` bits are kept, so that copies of one minimum agree by chance no more often than different ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from catchrank.llm.words import mix, shingle_hashes, word_hashes

BINS, BITS, SHINGLE_WORDS = 512, 2, 5
_RANDOM = np.random.default_rng(5)
_ORDERS = np.argsort(_RANDOM.random((BINS, BINS)), axis=1).astype(np.int16)
_NAMES = _RANDOM.integers(0, 1 << 63, BINS, dtype=np.uint64)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def pack(words: np.ndarray) -> str:
    """Fingerprint of one text's word hashes, in hexadecimal; empty without words."""
    shingles = np.sort(shingle_hashes(words, SHINGLE_WORDS))
    if not len(shingles):
        return ""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    empty = np.flatnonzero(~filled)
    source = np.arange(BINS)
    source[empty] = _ORDERS[empty, filled[_ORDERS[empty]].argmax(axis=1)]
    least = mix(shingles[first[source]] ^ _NAMES)
    planes = (least[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8)).tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of each whole text.  Null, empty and blank texts have the empty fingerprint.

    A text of fewer than five words is one shingle.  Case of A-Z and the kind of white space don't matter.
    """
    words, rows = word_hashes(pa.array(text, pa.large_string(), from_pandas=True))
    return pd.Series([pack(words[a:b]) for a, b in zip(rows, rows[1:])], dtype=object)


def _likeness(a: str | None, b: str | None) -> float:
    if not a or not b:
        return float((a or "") == (b or ""))
    differ = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    differ = np.bitwise_or.reduce(differ.reshape(BITS, -1), axis=0)
    chance = 2.0 ** -BITS
    return max(0.0, (1 - int(np.bitwise_count(differ).sum()) / BINS - chance) / (1 - chance))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated shingle similarity of two fingerprints, 0 to 1, less what low bits agree by chance.

    Two empty (or null) fingerprints are alike, an empty and a filled one are not.
    """
    return pd.Series(map(_likeness, a, b), dtype=float)
