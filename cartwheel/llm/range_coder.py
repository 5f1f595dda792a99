"""A range coder for token ids, driven by mixed predictions.

A block of ids is coded on its own: every table starts anew.  For each id three
predictors speak: the id that last followed the same two ids (order 2), the id
that last followed the same one (order 1), and the distribution of id sizes so
far (order 0; tokenizers number frequent ids low).  How much of the range each of
them gets is learned while coding, apart for each state of confidence.  An id that
only order 0 gives takes one step of the range coder too, for its size; its lower
bits, which nothing predicts, follow as they are.

Python would be slow id by id, so all blocks of a call advance together: one
NumPy step codes the next id of every block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK = 1024
MAX_ID = (1 << 24) - 1
_ONE = 1 << 14  # the whole range, in units of probability
_SLOTS = 256  # parts of order 0's share; each size has one at least
_CONTEXTS_2, _CONTEXTS_1 = 512, 512
_U32 = np.uint32


class _Model:
    """The predictors' tables of ``lanes`` blocks, for ids of fewer than ``sizes`` bits."""

    def __init__(self, lanes: int, sizes: int):
        self.sizes = sizes
        lane = np.arange(lanes, dtype=np.int32)
        self.row2, self.row1, self.row_state = lane * _CONTEXTS_2, lane * _CONTEXTS_1, lane * 16
        self.row_size, self.row_slot = lane * sizes, lane * _SLOTS
        self.before, self.last = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        # The id that followed each context, times 4, plus how sure that is.
        self.table2 = np.zeros(lanes * _CONTEXTS_2, np.int32)
        self.table1 = np.zeros(lanes * _CONTEXTS_1, np.int32)
        # By confidence: where order 2's share of the range ends (above 16 bits), and order 1's.
        self.shares = np.full(lanes * 16, _ONE >> 5 << 16 | _ONE >> 4, np.int32)
        self.counts = np.ones((lanes, sizes), np.int64)
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0

    def look(self) -> None:
        """What the tables say about the next id of each block."""
        if self.steps % 64 == 0 or self.steps in (8, 16, 32):
            self._share_sizes()
        self.steps += 1
        self.at2 = self.row2 + ((self.before * 25 + self.last * 7919) & (_CONTEXTS_2 - 1))
        self.at1 = self.row1 + (self.last & (_CONTEXTS_1 - 1))
        self.said2, self.said1 = self.table2.take(self.at2), self.table1.take(self.at1)
        self.state = self.row_state + ((self.said2 & 3) << 2) + (self.said1 & 3)
        shares = self.shares.take(self.state)
        self.end2, self.end1 = shares >> 16, shares & 0xFFFF
        self.slot = (_ONE - self.end1) >> 8

    def _share_sizes(self) -> None:
        """Deal order 0's slots by the sizes of the ids that it had to give so far."""
        if self.seen:
            sizes, known = map(np.array, zip(*self.seen))
            sizes += self.row_size
            self.counts += 8 * np.bincount(sizes[~known], minlength=self.counts.size).reshape(self.counts.shape)
            self.seen = []
        sums = np.cumsum(self.counts, axis=1)
        starts = np.zeros((len(sums), self.sizes + 1), np.int32)
        starts[:, 1:] = sums * (_SLOTS - self.sizes) // sums[:, -1:] + np.arange(1, self.sizes + 1)
        marks = np.zeros(len(sums) * _SLOTS, np.uint8)
        marks[(self.row_slot[:, None] + starts[:, 1:-1]).reshape(-1)] = 1
        self.size_of_slot = np.cumsum(marks.reshape(-1, _SLOTS), axis=1, dtype=np.uint8).reshape(-1)
        self.spans = (starts[:, :-1] << 16 | starts[:, 1:]).reshape(-1)

    def edges(self, two: np.ndarray, one: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the part of the range that stands for order 2's id, else order 1's, else a size."""
        span = self.spans.take(self.row_size + size)
        start, stop = self.end1 + (span >> 16) * self.slot, self.end1 + (span & 0xFFFF) * self.slot
        np.copyto(start, self.end2, where=one)
        np.copyto(stop, self.end1, where=one)
        np.copyto(start, 0, where=two)
        np.copyto(stop, self.end2, where=two)
        stop -= start
        return start.view(_U32), stop.view(_U32)

    def learn(self, ids: np.ndarray, two: np.ndarray, known: np.ndarray, size: np.ndarray) -> None:
        """``two``: order 2 gave the id; ``known``: it or order 1 did."""
        end2 = self.end2 + ((two * np.int32(_ONE - 640) - self.end2 + 32) >> 5)
        end1 = self.end1 + ((known * np.int32(_ONE - 640) - self.end1 + 64) >> 5)
        self.shares[self.state] = (end2 << 16) + end1
        fresh = ids << 2
        for table, at, said in ((self.table2, self.at2, self.said2), (self.table1, self.at1, self.said1)):
            # An id that comes again is surer by one step, 0 to 1 to 3; any other id replaces it.
            again = said | ((said & 1) << 1) | 1
            table[at] = np.where((said ^ fresh) < 4, again, fresh)
        self.seen.append((size, known))
        self.before, self.last = self.last, ids


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Narrow all ranges; returns those that must shift by 16 bits."""
    unit = width >> _U32(14)
    low += start * unit
    np.multiply(part, unit, out=width)
    small = np.flatnonzero(width < _U32(1 << 16))
    a, w = low[small], width[small]
    across = (a ^ (a + w - _U32(1))) >= _U32(1 << 16)
    width[small] = np.where(across, (_U32(0) - a) & _U32(0xFFFF), w) << _U32(16)
    return small


def _bits(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float32))[1].astype(np.int32)  # 0 for id 0; exact below 2 ** 24


def _pack(values: np.ndarray, bits: np.ndarray) -> Iterator[bytes]:
    """The lowest ``bits`` of the values of each row, one after another."""
    ends = np.cumsum(bits, axis=1, dtype=np.int32)
    length = (ends[:, -1] + 7) // 8
    first = np.cumsum(length) - length
    ends -= bits
    at = (ends >> 3) + first[:, None]
    # Values that begin in the same byte don't overlap, so their sum holds them all.
    sums = np.bincount(at.reshape(-1), (values << (ends & 7)).reshape(-1), int(length.sum()) + 4).astype(np.int64)
    data = sums & 0xFF
    for k in range(1, 4):
        data[k:] += (sums >> (8 * k) & 0xFF)[:-k]
    data = data.astype(np.uint8).tobytes()
    return (data[a:a + n] for a, n in zip(first.tolist(), length.tolist()))


def encode(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Blocks of ids up to ``MAX_ID``: number of ids, their crc32 and the coded bytes.

    The bytes are the number of id sizes (1 byte), the number of 16-bit words of the
    range coder (2 bytes), these words, and the bits that nothing predicts.
    """
    if len(ids) == 0:
        return []
    if int(ids.max()) > MAX_ID:
        raise ValueError(f"token ids must not exceed {MAX_ID}")
    lanes = -(-len(ids) // BLOCK)
    table = np.zeros((lanes, BLOCK), np.int32)
    table.reshape(-1)[:len(ids)] = ids
    rows = np.ascontiguousarray(table.T)
    sizes = _bits(rows)
    n_sizes = int(sizes.max()) + 1
    model = _Model(lanes, n_sizes)
    low, width = np.zeros(lanes, _U32), np.full(lanes, 0xFFFFFFFF, _U32)
    out, used = np.zeros(lanes * (BLOCK + 2), np.uint16), np.arange(lanes) * (BLOCK + 2)
    plain = np.zeros((BLOCK, lanes), bool)
    for step in range(BLOCK):
        now, size = rows[step], sizes[step]
        model.look()
        two = (model.said2 >> 2) == now
        known = two | ((model.said1 >> 2) == now)
        small = _narrow(low, width, *model.edges(two, known, size))
        at, a = used[small], low[small]
        out[at] = a >> _U32(16)
        used[small] = at + 1
        low[small] = a << _U32(16)
        np.logical_not(known, out=plain[step])
        model.learn(now, two, known, size)
    for _ in range(2):
        out[used] = low >> _U32(16)
        used += 1
        low <<= _U32(16)
    extra = np.ascontiguousarray((np.maximum(sizes - 1, 0) * plain).T)
    rest = _pack(table & ((np.int32(1) << extra) - 1), extra)
    words, out = used - np.arange(lanes) * (BLOCK + 2), out.astype("<u2").reshape(lanes, -1)
    blocks = []
    for i, bits in enumerate(rest):
        part = np.ascontiguousarray(ids[i * BLOCK:(i + 1) * BLOCK], dtype="<u4")
        n = int(words[i])
        blocks.append((len(part), zlib.crc32(part), bytes([n_sizes]) + n.to_bytes(2, "little") + out[i, :n].tobytes() + bits))
    return blocks


def decode(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of blocks made by one call of ``encode``, or of any run of them.

    Raises ValueError where a block's ids don't have its checksum.
    """
    if not blocks:
        return np.zeros(0, np.uint32)
    lanes = len(blocks)
    n_words = np.array([int.from_bytes(b[2][1:3], "little") for b in blocks])
    longest, most = int(n_words.max()) + 1, max(len(b[2]) - 3 - 2 * int(n) for b, n in zip(blocks, n_words)) + 4
    words, raw = np.zeros((lanes, longest), np.uint16), np.zeros((lanes, most), np.uint8)
    for i, ((_, _, data), n) in enumerate(zip(blocks, n_words.tolist())):
        words[i, :n] = np.frombuffer(data, "<u2", n, 3)
        raw[i, :len(data) - 3 - 2 * n] = np.frombuffer(data, np.uint8, -1, 3 + 2 * n)
    # The four bytes from each byte on, as one number.
    four = np.zeros((lanes, most), _U32)
    for k in range(4):
        four[:, :most - k] |= raw[:, k:].astype(_U32) << _U32(8 * k)
    four, bit = four.reshape(-1), np.arange(lanes) * (most * 8)
    last_bit = len(four) * 8 - 1

    model = _Model(lanes, blocks[0][2][0])
    low, width = np.zeros(lanes, _U32), np.full(lanes, 0xFFFFFFFF, _U32)
    code = (words[:, 0].astype(_U32) << _U32(16)) | words[:, 1]
    words, used = words.reshape(-1), np.arange(lanes) * longest + 2
    top = np.array([0, *(1 << k for k in range(24))], np.int32)  # highest bit of an id of each size
    table = np.zeros((BLOCK, lanes), np.int32)
    for step in range(BLOCK):
        model.look()
        at = np.minimum((code - low) // (width >> _U32(14)), _U32(_ONE - 1)).view(np.int32)
        two, known = at < model.end2, at < model.end1
        slot = np.minimum((at - model.end1).view(_U32) // model.slot.view(_U32), _U32(_SLOTS - 1)).view(np.int32)
        size = model.size_of_slot.take(model.row_slot + slot).astype(np.int32)
        small = _narrow(low, width, *model.edges(two, known, size))
        at = used[small]
        code[small] = (code[small] << _U32(16)) | words.take(at, mode="clip")
        used[small] = at + 1
        low[small] <<= _U32(16)
        high = top.take(size)
        rest = (four.take(bit >> 3, mode="clip") >> (bit & 7).astype(_U32)).view(np.int32) & np.maximum(high - 1, 0)
        now = np.where(two, model.said2 >> 2, np.where(known, model.said1 >> 2, high + rest))
        bit += np.maximum(size - 1, 0) * ~known
        np.minimum(bit, last_bit, out=bit)
        model.learn(now, two, known, size)
        table[step] = now
    ids = np.ascontiguousarray(table.T).astype("<u4")
    for i, (n, crc, _) in enumerate(blocks):
        if zlib.crc32(ids[i, :n]) != crc:
            raise ValueError("a block of token ids is damaged")
    return ids.reshape(-1)[:(lanes - 1) * BLOCK + blocks[-1][0]]
