"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

Operators that compare texts by words or word shingles run inside
``mapInArrow`` and work on whole Arrow batches: no Python object is made per
word.  Equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about so many bytes, which bounds the arrays below.
SLICE_BYTES = 2_000_000
SLICE_ROWS = 4096

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PRIME_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def word_table(separators: bytes, lower: bool) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # NUL can stand in a word; no UTF-8 text holds byte 255
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words are runs of anything but blanks (space, tab, line ends), or of letters and
# digits, where every character beyond ASCII counts as a letter.
BLANK_SEPARATED = word_table(b" \t\n\v\f\r", lower=False)
LETTERS_AND_DIGITS = word_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)

LETTERS = word_table(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        with np.errstate(over="ignore"):
            for name, base in (("up", _PRIME), ("down", _PRIME_INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``rows`` texts of about ``size`` bytes together, or one longer text."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), start + rows, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each word; a word never crosses two texts."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.not_equal(table[data], 0, out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    bounds = offsets[1:-1][offsets[1:-1] < len(data)]
    first[bounds] = inside[bounds]
    last = inside[:-1] & ~inside[1:]
    cut = bounds[bounds > 0] - 1
    last[cut] = inside[cut]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the offsets of each text's words."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, table)
    return _hash_spans(data, starts, ends, table), np.searchsorted(starts, offsets)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A hash for each whole text."""
    data, offsets = text_bytes(texts)
    return _hash_spans(data, offsets[:-1], offsets[1:], np.arange(256, dtype=np.uint8))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A hash for each stretch of the data; stretches stand in order and don't overlap."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):  # blocks of words keep the 8-byte sums short for one long text
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
        base, stop = starts[i], ends[j - 1]
        up, down = _powers(max(SLICE_BYTES, int(stop - base)) + 1)
        sums = np.zeros(stop - base + 1, dtype=np.uint64)
        values = table[data[base:stop]].astype(np.uint64)
        values += np.uint64(0x51ED27)
        np.cumsum(values * up[:len(values)], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(hashes)


def shingles(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words in each text, and each text's offsets.

    A text of one to n - 1 words has one shingle: all its words.  A text without
    words has none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(runs)])
    starts = np.repeat(offsets[:-1] - out[:-1], runs) + np.arange(out[-1])
    ends = np.repeat(offsets[1:], runs)
    total = np.zeros(len(starts), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    short = bool((counts < n).any())
    for k in range(n):
        part = padded[starts + k]
        if short:
            part = np.where(starts + k < ends, part, np.uint64(k + 1))
        total *= _PRIME
        total += part
    return mix(total), out
