"""Token ids of documents in compressed, checksummed files.

A file is a Parquet table of segments, so Spark commits, splits and reads it on
any storage.  A segment holds whole documents in ascending order of their ids: the
documents' ids and numbers of token ids, and the token ids as blocks of the range
coder, each with its checksum.  Every segment can be read on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm import range_coder
from cartwheel.llm.tokens import default_tokenizer, encoder, with_end
from cartwheel.llm.words import slices
from cartwheel.session import scratch_path
from cartwheel.sources.tables import read_table

# Of text; the range coder is fastest with many blocks at once.
SEGMENT_BYTES, SEGMENT_ROWS = 12_000_000, 50_000
END = 2

SEGMENTS = ("part int, segment int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
            "block_tokens array<int>, block_crc32 array<long>, blocks array<binary>")


def write(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Write the token ids of every ``text`` with ``end`` after each, ordered by ``doc_id``.

    Rows with a null id come first; a null text is an empty one.  Rows that share an
    id stand together.  The folder must not exist.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, n = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, "text", SEGMENT_BYTES, SEGMENT_ROWS):
                ids, offsets = with_end(*tokens.encode(piece.column("text")), end)
                sizes, crcs, data = zip(*range_coder.encode(ids))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "segment": n, "doc_ids": piece.column("doc_id").to_pylist(),
                    "doc_tokens": np.diff(offsets).tolist(), "n_tokens": len(ids),
                    "block_tokens": sizes, "block_crc32": crcs, "blocks": data}], schema=schema)
                n += 1

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", longs), ("doc_tokens", longs),
                        ("n_tokens", pa.int64()), ("block_tokens", pa.list_(pa.int32())), ("block_crc32", longs),
                        ("blocks", pa.list_(pa.binary()))])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Each document in the files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` with the end id, and ``ids_crc32`` of its ids as read.

    A damaged block ends the read with an error.
    """
    files = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = range_coder.decode(list(zip(row["block_tokens"], row["block_crc32"], row["blocks"])))
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(row["doc_tokens"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    # Few rows: one for each part, then one for each segment of a part.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    segments = files.select("part", "segment", (F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")).alias("before_segment"))
    found = files.select("part", "segment", "doc_ids", "doc_tokens", "block_tokens", "block_crc32", "blocks").mapInArrow(
        documents, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return (found.join(segments, ["part", "segment"]).join(before, "part")
            .select("doc_id", (F.col("before_part") + F.col("before_segment") + F.col("within")).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token files in the shared folder and read them back."""
    path = scratch_path(spark, "token-files")
    write(read_table(spark, sf_dir, "documents"), path, tokenizer or default_tokenizer())
    return read(spark, path)
