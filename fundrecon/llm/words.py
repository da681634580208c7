"""Words and word shingles of many texts as arrays of 64-bit hashes.

A word is a maximal run of bytes other than space and the control characters
from tab to carriage return. Hashing runs over whole byte buffers in numpy, so
a task handles millions of words a second; memory is bounded by ``WINDOW``
bytes of text at a time however long a document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
WINDOW = 1 << 20

_RNG = np.random.default_rng(20240131)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = [np.uint64(x | 1) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                                     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]
_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to size - 1, modulo 2 to the 64."""
    have = _powers.get(str(base))
    if have is None or len(have) < size:
        factors = np.full(max(size, WINDOW + 64), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[str(base)] = np.multiply.accumulate(factors)
    return have[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Sums over every beginning of ``data``, from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` up to ``ends``; equal bytes have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(sums))[starts])


def _window_words(data: np.ndarray, codes: np.ndarray, lead: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gaps = np.concatenate(([True], _IS_SPACE[data], [True]))
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    starts, ends = edges[::2], edges[1::2]
    until = ends if lead is None else np.minimum(ends, starts + lead)
    return span_hashes(running_sums(data, codes), starts, until), starts, ends


def hash_words(text: bytes, fold_case: bool = False, lead: int | None = None
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end offset of every word.

    ``fold_case`` reads A-Z as a-z. With ``lead`` only so many first bytes of a word are hashed.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    found: list[tuple[np.ndarray, ...]] = []
    at = 0
    while at < len(data):
        end = at + WINDOW
        if end < len(data):
            # Cut at white space, so that no word is split between two windows.
            spaces = np.flatnonzero(_IS_SPACE[data[at:end]])
            while not len(spaces) and end < len(data):
                spaces = np.flatnonzero(_IS_SPACE[data[end:end + WINDOW]]) + (end - at)
                end += WINDOW
            end = at + int(spaces[-1]) + 1 if len(spaces) else len(data)
        hashes, starts, ends = _window_words(data[at:end], codes, lead)
        found.append((hashes, starts + at, ends + at))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, starts, ends = map(np.concatenate, zip(*found))
    return hashes, starts, ends


def texts_of(column) -> list[bytes]:
    """UTF-8 bytes of an Arrow string column; null is empty."""
    return [x or b"" for x in column.cast("binary").to_pylist()]


def parts_of(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in parts of up to ``rows`` rows, so that few texts are copied out of Arrow at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def slices_of(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts with up to ``WINDOW`` bytes together, or one longer text."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) < WINDOW):
            size += len(texts[end]) + 1
            end += 1
        yield at, end
        at = end


def words_by_text(texts: list[bytes], fold_case: bool = False, lead: int | None = None) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order. Short texts are hashed together."""
    for at, end in slices_of(texts):
        hashes, starts, _ = hash_words(b"\n".join(texts[at:end]), fold_case, lead)
        lengths = np.fromiter((len(t) + 1 for t in texts[at:end]), np.int64, end - at)
        before = 0
        for cut in np.searchsorted(starts, np.cumsum(lengths)):
            yield hashes[before:cut]
            before = cut


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles.

    Fewer words than ``size`` make one shingle of the whole sequence; no words
    make the empty set.
    """
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _STEPS[k % len(_STEPS)] ** np.uint64(1 + k // len(_STEPS))
    return np.unique(mix(total))
