"""Quality classifier: labelled neighbours vote on every document.

A text becomes counts of terms that tell how it is written, not what it says: runs
of four character kinds (small or capital letter, digit, blank, each mark), and
words that repeat one of the words just before them.  Latent-semantic analysis of
labelled documents turns the counts into short vectors.  Those vectors are sent to
all executors, each document is compared with every one of them in blocks of exact
cosine products, and its nearest neighbours vote, weighted by their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartwheel.llm.words import BLANK_SEPARATED, hash_words, slices, text_bytes
from cartwheel.sources.tables import read_table

LABELLED = 4000  # labelled documents used at most, which bounds what is sent to executors
DIMENSIONS = 48
NEIGHBOURS = 25
GOOD = 0.7
_RUNS, _BACK = 1024, 8


def _character_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for b in range(128):
        c = chr(b)
        kinds[b] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c.isspace() else 5 + b
    kinds[128:] = 1
    return kinds


_KINDS = _character_kinds()


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term shares for each text; zeros for an empty one."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    doc = np.repeat(np.arange(n), np.diff(offsets))
    kinds = _KINDS[data]
    count = np.zeros((n, _RUNS + _BACK), np.float32)
    if len(kinds) > 3:
        runs = ((kinds[:-3] * 131 + kinds[1:-2]) * 131 + kinds[2:-1]) * 131 + kinds[3:]
        whole = doc[:-3] == doc[3:]
        bucket = (runs * 2654435761 >> 16) % _RUNS
        count[:, :_RUNS] = np.bincount((doc[:-3] * _RUNS + bucket)[whole], minlength=n * _RUNS).reshape(n, _RUNS)
    count[:, :_RUNS] /= np.maximum(count[:, :_RUNS].sum(axis=1, keepdims=True), 1)
    words, bounds = hash_words(texts, BLANK_SEPARATED)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for back in range(1, _BACK + 1):
        same = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        count[:, _RUNS + back - 1] = np.bincount(owner[back:][same], minlength=n)
    count[:, _RUNS:] /= np.maximum(np.diff(bounds), 1)[:, None]
    return np.sqrt(count)


class NeighbourVotes:
    """The labelled documents' latent vectors and how to place other texts among them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        self.labels = labels.astype(np.float32)
        self.mean = counts.mean(axis=0) if len(counts) else np.zeros(_RUNS + _BACK, np.float32)
        spread = counts - self.mean
        values, vectors = np.linalg.eigh(spread.T @ spread)
        self.axes = vectors[:, np.argsort(values)[::-1][:dimensions]].astype(np.float32)
        self.vectors = self.place(counts)

    def place(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of good labels among the nearest neighbours, weighted by cosine."""
        k = min(NEIGHBOURS, len(self.labels))
        if k == 0:
            return np.full(len(counts), 0.5)
        cosine = self.place(counts) @ self.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-3).astype(np.float64) ** 2
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = LABELLED) -> NeighbourVotes:
    """Fit on at most ``limit`` documents of ``labels`` (``doc_id``, ``quality``) that are ``usable``.

    The sample follows a hash of the id, so it is the same in every run.  Rows
    without a label are ignored; an id labelled both ways counts as bad.
    """
    sample = (labels.where(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = term_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())], ["quality", "counts"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most ``limit`` ids
            .select("quality", "text").mapInArrow(count, "quality int, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows], np.float32).reshape(-1, _RUNS + _BACK)
    return NeighbourVotes(counts, np.array([r["quality"] for r in rows]))


def score(docs: DataFrame, model: NeighbourVotes) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better text) to every row, from ``text`` alone.

    Null and empty texts are scored like any other, by their lack of terms.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = sent.value.score(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(tasks, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def held_out() -> Column:
    """Every fourth id by its checksum: labels of these documents are never learned."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from three quarters of its labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs, read_table(spark, sf_dir, "labels"), ~held_out())
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
