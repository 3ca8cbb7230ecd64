"""Words of whole Arrow text columns as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. ``bytes.split()`` cuts at the same places,
so word ``i`` of a text's hashes is ``text.encode().split()[i]``. With
``PLAIN_WORDS`` every ASCII character but letters and digits parts words, and
case is ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def _byte_codes(fold_case: bool, gaps: bytes = WHITE_SPACE) -> np.ndarray:
    """A random odd number for each byte, 0 for those that part words."""
    codes = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[list(gaps)] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
PLAIN_WORDS = _byte_codes(True, bytes(b for b in range(128) if not chr(b).isalnum()))
_powers = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``size``."""
    if len(_powers.get("up", ())) < size:
        size = max(size, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(texts) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def word_hashes(texts, fold_case: bool = False, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words begin and end.

    Row ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``. ``fold_case``
    reads A-Z as a-z; ``codes`` gives another kind of words. Texts are taken in chunks of about a megabyte; a longer
    text is a chunk of its own.
    """
    data, offsets = text_bytes(texts)
    codes, n_rows = _CODES[fold_case] if codes is None else codes, len(offsets) - 1
    parts, counts, row = [], np.zeros(n_rows + 1, np.int64), 0
    while row < n_rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        low, high = offsets[row], offsets[last]
        if high > low:
            values = codes[data[low:high]]
            solid = values != 0
            begins = solid.copy()
            begins[1:] &= ~solid[:-1]
            edges = offsets[row:last] - low
            edges = edges[edges < high - low]
            begins[edges] = solid[edges]
            at = np.flatnonzero(begins)
            if len(at):
                up, down = _power_tables(high - low)
                values *= up[:high - low]
                parts.append(scramble(np.add.reduceat(values, at) * down[at]))
                counts[row + 1:last + 1] = np.diff(np.searchsorted(at, offsets[row:last + 1] - low))
        row = last
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.cumsum(counts)


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word, across rows; the last ``n - 1`` words start none."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total *= _MULTIPLIER
        total += hashes[k:k + size]
    return scramble(total)


def starts_within_rows(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions of the words at which ``n`` words of one row start."""
    lengths = np.diff(bounds)
    keep = np.maximum(lengths - n + 1, 0)
    first = np.repeat(bounds[:-1], keep)
    return first + ranks(keep)


def ranks(counts: np.ndarray) -> np.ndarray:
    """0 to count - 1 for each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def rows_of_words(bounds: np.ndarray) -> np.ndarray:
    """Row number of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
