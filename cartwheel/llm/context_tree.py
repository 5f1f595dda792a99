"""Context-tree weighting over bytes.

The next byte is eight binary choices.  Each choice has a tree of contexts: no byte
before it, the last one, the last two, the last three.  Every context estimates the
choice from its own counts (Krichevsky-Trofimov), and weighting by how well each
depth has described the training text mixes all depths into one probability.
"""

from __future__ import annotations

import numpy as np

DEPTH = 3
OTHER = 0xFF  # never a byte of UTF-8 text: as third byte it marks counts of contexts that are kept elsewhere


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.log(x) + np.log(x + 1) + np.log(x + 2) + np.log(x + 3)
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _estimates(bytes_seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the 255 choices of each context: P(1) next, and log P of the training choices."""
    total = np.zeros((len(bytes_seen), 512))
    total[:, 256:] = bytes_seen
    for first in (128, 64, 32, 16, 8, 4, 2, 1):
        total[:, first:2 * first] = total[:, 2 * first:4 * first:2] + total[:, 2 * first + 1:4 * first:2]
    ones, both = total[:, 1:512:2].copy(), total[:, :256].copy()
    both[:, 0] = ones[:, 0] = 0
    log_p = _log_gamma(ones + 0.5) + _log_gamma(both - ones + 0.5) - _log_gamma(both + 1) - np.log(np.pi)
    return (ones + 0.5) / (both + 1), log_p


def log_p(counts: np.ndarray) -> np.ndarray:
    """For each context's counts of next bytes: log P of the training choices at its 255 nodes."""
    return _estimates(counts)[1]


def _counts(contexts: np.ndarray, row: np.ndarray, byte: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.bincount(row * 256 + byte, weights=n, minlength=len(contexts) * 256).reshape(-1, 256)


class ContextTree:
    """log10 P(byte | three bytes before) of a trained tree, as tables.

    ``grams``: four neighbouring bytes as one number, the predicted one lowest;
    ``n``: how often each occurs.  Three-byte contexts kept elsewhere take part by their counts
    with ``OTHER`` as first byte, and by the sums of their ``log_p``: ``sums`` for each two-byte
    context in ``below_of``.  ``corrections`` gives their rows.
    """

    def __init__(self, grams: np.ndarray, n: np.ndarray, below_of: np.ndarray = (), sums: np.ndarray = ()):
        byte, before = grams & 255, grams >> 8
        here = before >> 16 != OTHER
        self.contexts, of = [], []
        for depth in range(DEPTH + 1):
            found, row = np.unique((before[here] if depth == DEPTH else before) & ((1 << 8 * depth) - 1), return_inverse=True)
            self.contexts.append(found)
            of.append(row)
        if not len(grams):
            self.contexts = [np.zeros(1 if depth == 0 else 0, np.int64) for depth in range(DEPTH + 1)]
        parent = [None] + [np.searchsorted(self.contexts[d - 1], self.contexts[d] & ((1 << 8 * (d - 1)) - 1)) for d in range(1, DEPTH + 1)]
        known = [_estimates(_counts(self.contexts[d], of[d], byte, n)) for d in range(DEPTH)]

        # The deepest contexts are many: handle them in blocks, twice.
        byte, n = byte[here], n[here]
        order = np.argsort(of[DEPTH], kind="stable")
        edges = np.searchsorted(of[DEPTH][order], np.arange(0, len(self.contexts[DEPTH]) + 2048, 2048))

        def deepest():
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                rows = np.arange(k * 2048, min((k + 1) * 2048, len(self.contexts[DEPTH])))
                at = order[a:b]
                yield rows, _estimates(_counts(rows, of[DEPTH][at] - k * 2048, byte[at], n[at]))

        below = np.zeros((len(self.contexts[DEPTH - 1]), 256))
        for rows, (_, log_p) in deepest():
            np.add.at(below, parent[DEPTH][rows], log_p)
        if len(below_of):
            below[np.searchsorted(self.contexts[DEPTH - 1], below_of)] += sums
        share = [None] * DEPTH  # of a context's own estimate in the mixture
        for d in range(DEPTH - 1, -1, -1):
            weighted = np.logaddexp(known[d][1], below) - np.log(2)
            share[d] = np.exp(known[d][1] - np.log(2) - weighted)
            if d:
                below = np.zeros((len(self.contexts[d - 1]), 256))
                np.add.at(below, parent[d], weighted)

        def mixed(d: int, rows: np.ndarray, one: np.ndarray) -> np.ndarray:
            """P(1) with the estimates of all depths above ``d`` mixed in."""
            while d:
                rows, d = parent[d][rows], d - 1
                one = share[d][rows] * known[d][0][rows] + (1 - share[d][rows]) * one
            return self._bytes(one)

        # P(1) of a three-byte context is offset + weight * its own estimate.
        rows, self.offset, self.weight = np.arange(len(self.contexts[DEPTH - 1])), 0.0, 1.0
        for d in range(DEPTH - 1, -1, -1):
            own = share[d][rows]
            self.offset = own * known[d][0][rows] + (1 - own) * self.offset
            self.weight = self.weight * (1 - own)
            rows = parent[d][rows] if d else rows

        # Rows for unseen contexts follow those of the deepest: they stop at a depth seen.
        sizes = [len(c) for c in self.contexts]
        self.first = np.cumsum([0, *sizes[::-1]])[::-1][1:]  # first row of each depth
        self.table = np.zeros((sum(sizes), 256), np.float32)
        for rows, (one, _) in deepest():
            self.table[rows] = mixed(DEPTH, rows, one)
        for d in range(DEPTH):
            rows = np.arange(sizes[d])
            self.table[self.first[d] + rows] = mixed(d, rows, known[d][0])

    @staticmethod
    def _bytes(one: np.ndarray) -> np.ndarray:
        log1, log0 = np.log10(one), np.log10(1 - one)
        out = np.zeros((len(one), 1))
        for first in (1, 2, 4, 8, 16, 32, 64, 128):
            nodes = slice(first, 2 * first)
            out = np.stack([out + log0[:, nodes], out + log1[:, nodes]], axis=2).reshape(len(one), 2 * first)
        return out

    def rows(self) -> np.ndarray:
        """The table row of every three-byte context; made where it is used, as it is large."""
        code = np.zeros(1 << 24, np.min_scalar_type(len(self.table)))
        code[:] = self.first[0]
        view = code.reshape(256, 256, 256)
        one, two, three = self.contexts[1:]
        view[:, :, one] = self.first[1] + np.arange(len(one))
        view[:, two >> 8, two & 255] = self.first[2] + np.arange(len(two))
        code[three] = np.arange(len(three))
        return code

    def corrections(self, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What to add to the table's log10 P of each byte, from the row of the last two bytes,
        for three-byte contexts kept elsewhere with these ``counts`` of next bytes."""
        at = np.searchsorted(self.contexts[DEPTH - 1], contexts & 0xFFFF)
        return self._bytes(self.offset[at] + self.weight[at] * _estimates(counts)[0]) - self.table[self.first[DEPTH - 1] + at]
