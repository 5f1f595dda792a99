"""Test items of a benchmark found inside documents.

A short item inside a long document has a tiny Jaccard similarity with it, so the
search is for containment: the share of the item's five-word shingles that the
document holds.  MinHash sketches stand for the items only, the small side.
Items are partitioned by size (a power of two of shingles).  The sketch of an
item holds its smallest shingle hashes, as many as its size class needs for a
document with the wanted containment to hold one of them all but certainly.
Documents that hold one are candidates, and their exact shingles decide.

Sketches and shingles of items are sent to the executors in blocks of at most
``BLOCK_ROWS`` rows, each joined with all documents, so a benchmark of any size
works and no shuffle moves the shingles of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.expressions import let, plain_words, word_runs
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS = 1e-9  # chance that no hash of a sketch is in a document with the wanted containment
BLOCK_ROWS = 1_000_000


def _shingles(text: Column, combine=F.xxhash64, sizes=(SHINGLE_WORDS,)) -> Column:
    """All runs of as many words as each of ``sizes`` says."""
    return let(plain_words(text), lambda w: F.concat(*(word_runs(w, n, combine) for n in sizes)))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _item_shingles(text: Column) -> Column:
    """The distinct shingles of an item; one of fewer than five words is a shingle as a whole."""
    return let(plain_words(text), lambda w: F.when(
        F.size(w).between(1, SHINGLE_WORDS - 1), F.array(F.concat_ws(" ", w))).otherwise(
        F.sort_array(F.array_distinct(word_runs(w, SHINGLE_WORDS, _joined)))))


def equal_items(items: DataFrame) -> DataFrame:
    """``item_id`` of every item with words, its shingles (``all``), and the smallest id that has the same ones (``first_id``)."""
    shingled = items.select("item_id", _item_shingles(F.col("text")).alias("all")).where(F.size("all") > 0).distinct()
    return shingled.join(shingled.groupBy("all").agg(F.min("item_id").alias("first_id")), "all")


def item_shingles(equal: DataFrame) -> DataFrame:
    """A row for each shingle of each item that differs from those with smaller ids."""
    return (equal.where("item_id = first_id").select("item_id", F.size("all").alias("item_shingles"), F.explode("all").alias("shingle")))


def sketches(shingles: DataFrame, containment: float) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size class needs."""
    missing = 1 - containment
    by_chance = math.ceil(math.log(MISS) / math.log(missing)) if missing else 1
    size_class = F.floor(F.log2("item_shingles"))
    needed = F.least(F.lit(by_chance), F.floor(missing * F.pow(F.lit(2.0), size_class + 1)) + 1)
    words = F.split("shingle", " ")  # a short item has fewer, and the hash skips nulls
    hashes = F.sort_array(F.collect_set(F.xxhash64(*(F.get(words, F.lit(k)) for k in range(SHINGLE_WORDS)))))
    return (shingles.groupBy("item_id", "item_shingles").agg(hashes.alias("hashes"))
            .select("item_id", F.explode(F.slice("hashes", F.lit(1), needed.cast("int"))).alias("hash")))


def _in_blocks(small: DataFrame, join) -> DataFrame:
    """``join`` of each block of at most about ``BLOCK_ROWS`` rows, all together."""
    blocks = max(1, math.ceil(small.count() / BLOCK_ROWS))
    parts = [join(F.broadcast(small.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b))) for b in range(blocks)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def find_items(spark: SparkSession, docs: DataFrame, items: DataFrame,
               containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored, null texts hold nothing, and rows that
    repeat a ``doc_id`` count as one document.  An item of one to four words is found where
    they stand together; one without words never is.  Returns ``doc_id``, ``item_id``,
    ``item_shingles`` and ``contained``, the share found.
    """
    checkpoint_root(spark)
    equal = equal_items(items).checkpoint()
    wanted = item_shingles(equal).checkpoint()
    short = wanted.select(F.size(F.split("shingle", " ")).alias("n")).where(F.col("n") < SHINGLE_WORDS).distinct()
    sizes = (SHINGLE_WORDS, *(r["n"] for r in short.collect()))  # 5, and those of 1 to 4 that items need
    docs = docs.select("doc_id", "text")
    hashes = docs.select("doc_id", F.explode(_shingles(F.col("text"), sizes=sizes)).alias("hash"))
    candidates = _in_blocks(
        sketches(wanted, containment).checkpoint(),
        lambda sketch: hashes.join(sketch, "hash").select("doc_id", "item_id")).distinct().checkpoint()
    ids = candidates.select(F.col("doc_id").alias("id")).distinct()
    exact = (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
             .select("doc_id", F.explode(F.array_distinct(_shingles(F.col("text"), _joined, sizes))).alias("shingle")))
    found = _in_blocks(wanted, lambda block: exact.join(block, "shingle")).distinct()
    return (found.groupBy("doc_id", "item_id", "item_shingles").agg(F.count("*").alias("n"))
            .where(F.col("n") >= containment * F.col("item_shingles"))
            .withColumnRenamed("item_id", "first_id").join(equal.select("item_id", "first_id"), "first_id")
            .select("doc_id", "item_id", "item_shingles", (F.col("n") / F.col("item_shingles")).alias("contained")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table, with the items they hold."""
    return find_items(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
