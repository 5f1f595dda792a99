"""Documents packed into as few training sequences as best-two-fit finds.

Documents stay whole where they fit a sequence; only longer ones are cut, into full
sequences and a rest.  The plan works on the number of pieces of each length, which has
no more entries than a sequence has tokens, however many documents there are.  A
sequence is filled greedily, longest pieces first; then its smallest piece gives way to
two unpacked pieces that fill the widened gap more tightly.  All sequences that the
supply allows are filled alike before the next one is planned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import packing
from cartwheel.llm.cutting_stock import Pattern
from cartwheel.llm.tokens import tokenizer_file
from cartwheel.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END = 0


def _fill_greedily(left: np.ndarray, capacity: int) -> dict[int, int]:
    """Pieces of one sequence: length -> number, taking the longest piece that fits each time."""
    taken, room = {}, capacity
    while room > 0:
        fitting = np.flatnonzero(left[:room + 1])
        if not len(fitting):
            break
        length = int(fitting[-1])
        number = min(int(left[length]), room // length)
        taken[length] = number
        left[length] -= number
        room -= number * length
    return taken


def _two_that_fit(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two unpacked pieces whose lengths add up to as much of ``room`` as possible."""
    lengths = np.flatnonzero(left[:room])
    if not len(lengths):
        return None
    longest = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
    partner = longest[room - lengths]
    alone = (partner == lengths) & (left[lengths] < 2)  # one piece can't be both
    partner[alone] = longest[lengths[alone] - 1]
    sums = np.where(partner > 0, lengths + partner, 0)
    best = int(sums.argmax())
    return (int(lengths[best]), int(partner[best])) if sums[best] else None


def plan(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """How many pieces of each length, in ascending order, a sequence takes, and how many sequences do."""
    lengths = np.array(sorted(k for k, n in demand.items() if n > 0), dtype=np.int64)
    left = np.zeros(capacity + 1, dtype=np.int64)
    left[lengths] = [demand[int(k)] for k in lengths]
    patterns = []
    while left.any():
        before = left.copy()
        taken = _fill_greedily(left, capacity)
        room = capacity - sum(k * n for k, n in taken.items())
        while room > 0:
            smallest = min(taken)
            two = _two_that_fit(left, room + smallest)
            if two is None or sum(two) <= smallest:
                break
            taken[smallest] -= 1
            left[smallest] += 1
            if not taken[smallest]:
                del taken[smallest]
            for length in two:
                taken[length] = taken.get(length, 0) + 1
                left[length] -= 1
            room -= sum(two) - smallest
        used = np.array(list(taken))
        each = np.array([taken[k] for k in taken])
        copies = int((before[used] // each).min())
        left = before
        left[used] -= copies * each
        pattern = np.zeros(len(lengths), dtype=np.int64)
        pattern[np.searchsorted(lengths, used)] = each
        patterns.append((pattern, copies))
    return patterns


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, end: int = END,
         sequence: int = packing.SEQUENCE) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    A null or empty text is one piece, the end id alone.  Rows are packed one by one,
    also where they repeat an id; null ids stay null; other columns are not read.  A very
    long text is encoded by itself and becomes many full pieces.
    """
    placed = packing.fill(spark, packing.pieces(docs, tokenizer, end, sequence), plan, 1, sequence)
    return placed.select("doc_id", (F.col("start") / sequence).cast("int").alias("piece"), "start", "length",
                         "ids_crc32", "sequence_id", "offset")


def tightly_packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table packed into as few sequences of 2,048 tokens as best-two-fit finds."""
    return pack(spark, read_table(spark, sf_dir, "documents"), tokenizer or tokenizer_file(TOKENIZER_FILE))
