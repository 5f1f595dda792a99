"""Documents packed into training sequences of a fixed number of tokens.

Each text becomes token ids and one end id.  Longer documents are cut into full
sequences and a rest.  The lengths of all pieces, rounded up to ``STEP`` tokens,
are counted; a cutting-stock plan made from these counts, at most
SEQUENCE / STEP numbers whatever the corpus size, says which lengths share
a sequence.  Pieces are ranked within their length, and the rank tells a piece its
sequence.  No task sees more than its share of the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.cutting_stock import Pattern, plan
from cartwheel.llm.tokens import default_tokenizer, encoder, with_end
from cartwheel.llm.words import slices
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

SEQUENCE = 2048
STEP = 16
SHORT = 128  # shorter pieces are bundled by length, up to twice as many tokens
END = 1
PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def pieces(docs: DataFrame, tokenizer: str, end: int = END, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's ids cut into pieces of at most ``sequence``."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                ids, offsets = with_end(*tokens.encode(part.column("text")), end)
                ids, sizes = ids.astype("<u4"), np.diff(offsets)
                counts = -(-sizes // sequence)
                doc = np.repeat(np.arange(len(sizes)), counts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * sequence
                length = np.minimum(sizes[doc] - start, sequence)
                first = offsets[doc] + start
                crc = [zlib.crc32(ids[a:a + n]) for a, n in zip(first, length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(pa.array(doc)), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(sizes[doc], pa.int64())], PIECES)
    return docs.select("doc_id", "text").mapInArrow(tasks, ", ".join(f"{c} long" for c in PIECES))


def _places(patterns: list[Pattern], lengths: list[int]) -> dict[str, np.ndarray]:
    """For each pattern and length: the first rank it takes and where those pieces go."""
    rows, taken, sequence = [], dict.fromkeys(lengths, 0), 0
    for pattern, copies in patterns:
        slot = 0
        for length, n in zip(lengths, pattern.tolist()):
            if n:
                rows.append((length, taken[length], n, sequence, slot))
                taken[length] += n * copies
                slot += n
        sequence += copies
    rows.sort()
    return dict(zip(("size", "rank", "each", "sequence", "slot"), np.array(rows, dtype=np.int64).reshape(-1, 5).T))


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    A null or empty text is one piece of the end id alone.  Rows are packed one by
    one, also where they repeat an id; null ids stay null.
    """
    return fill(spark, pieces(docs, tokenizer, sequence=sequence), plan, STEP, sequence, min(SHORT, sequence // 2))


def _bundles(counts: dict[int, int], step: int, short: int) -> tuple[dict[int, int], np.ndarray]:
    """How many bundles there are of each length, in steps, and for each size of piece
    the bundle's length, the pieces in one, and the rank of the first."""
    demand: dict[int, int] = {}
    of_size = np.ones((3, max(counts, default=0) + 1), np.int64)
    for size, n in sorted(counts.items()):
        each = min(n, 2 * short // size) if size <= short else 1
        length = -(-each * size // step) if size <= short else size - short
        of_size[:, size] = length, each, demand.get(length, 0)
        demand[length] = demand.get(length, 0) - (-n // each)
    return demand, of_size


def fill(spark: SparkSession, cut: DataFrame, plan: Callable[[dict[int, int], int], list[Pattern]], step: int,
         sequence: int = SEQUENCE, short: int = 0) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``, as ``plan`` shares lengths out.

    ``plan`` gets the number of pieces of each length, in units of ``step`` tokens, and
    the length of a sequence.  Pieces of up to ``short`` tokens go in bundles of equal
    ones, so that rounding their length up to whole steps wastes little.
    """
    checkpoint_root(spark)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = (cut.withColumn("size", F.when(F.col("length") <= short, F.col("length")).otherwise(short + F.ceil(F.col("length") / step)))
           .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(salts)).cast("int"))
           .checkpoint())
    counts = cut.groupBy("size", "salt").agg(F.count("*").alias("n")).checkpoint()
    demand, of_size = _bundles({r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}, step, short)
    places = _places(plan(demand, -(-sequence // step)), sorted(demand))

    # A length can hold a third of all pieces, so they are ranked apart for each salt.
    before = counts.select("size", "salt", (F.sum("n").over(
        Window.partitionBy("size").orderBy("salt")) - F.col("n")).alias("before"))
    in_salt = F.row_number().over(Window.partitionBy("size", "salt").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = (cut.withColumn("in_salt", in_salt).join(before, ["size", "salt"])
              .select(*PIECES, "size", (F.col("before") + F.col("in_salt")).alias("rank")))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 40
        keys = places["size"] * span + places["rank"]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("size", "rank"))
            length, pieces, first = of_size[:, size]
            bundle = first + rank // pieces
            at = np.searchsorted(keys, length * span + bundle, side="right") - 1
            behind, each = bundle - places["rank"][at], places["each"][at]
            slot = (places["slot"][at] + behind % each) * (2 * short + 1) + rank % pieces
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in PIECES), pa.array(places["sequence"][at] + behind // each),
                 pa.array(slot)], [*PIECES, "sequence_id", "slot"])

    placed = ranked.mapInArrow(assign, ", ".join(f"{c} long" for c in [*PIECES, "sequence_id", "slot"]))
    in_order = Window.partitionBy("sequence_id").orderBy("slot")
    return placed.select(*PIECES, "sequence_id", (F.sum("length").over(in_order) - F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens."""
    return pack(spark, read_table(spark, sf_dir, "documents"), tokenizer or default_tokenizer())
