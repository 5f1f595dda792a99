"""How likely a text is under a model of the training documents.

The model is a context tree over bytes: its score is the log10 probability of the
whole text, A-Z in lower case, with an end.  Beside it stands a plain baseline,
the smoothed frequency of each word.

Byte counts are summed before they are shuffled.  Executors receive the tree with its
``CONTEXTS`` most frequent three-byte contexts; all rarer ones stay in a table, and the
places in texts that need them are joined with it.  Counts of the commonest
``COMMON_WORDS`` words are sent along as well; all other words are joined with their
counts, so no frequent word becomes a hot key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.context_tree import OTHER, ContextTree, log_p
from cartwheel.llm.words import hash_words, slices, text_bytes, word_table
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

CONTEXTS = 24_000
COMMON_WORDS = 100_000
_WORDS = word_table(b" \t\n\v\f\r", lower=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it in its text, a zero byte ending the text."""
    data, offsets = text_bytes(texts)
    data = np.insert(_LOWER[data], offsets[1:], 0).astype(np.uint32)
    offsets = offsets + np.arange(len(offsets))
    grams, place = data.copy(), np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in (1, 2, 3):
        grams[back:] |= np.where(place[back:] >= back, data[:-back] << np.uint32(8 * back), np.uint32(0))
    return grams, offsets


def _sums(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights=times, minlength=len(found)).astype(np.int64)


def counts(docs: DataFrame) -> DataFrame:
    """``kind`` (word or gram), ``key`` and ``n`` over all texts."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, list] = {"word": [], "gram": []}

        def out(least: int) -> Iterator[pa.RecordBatch]:
            for kind, parts in kept.items():
                if parts and sum(len(p[0]) for p in parts) >= least:
                    keys, n = _sums(*(np.concatenate(x) for x in zip(*parts)))
                    parts.clear()
                    for a in range(0, len(keys), 100_000):
                        part = keys[a:a + 100_000]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([kind] * len(part)), pa.array(part), pa.array(n[a:a + 100_000])], ["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                words, _ = hash_words(part.column("text"), _WORDS)
                for kind, keys in (("word", words.view(np.int64)), ("gram", _grams(part.column("text"))[0])):
                    found, n = np.unique(keys, return_counts=True)
                    kept[kind].append((found.astype(np.int64), n))
                yield from out(2_000_000)
        yield from out(0)
    return docs.select("text").mapInArrow(tasks, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _next_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts and, for each, how often every byte follows."""
    for batch in batches:
        for a in range(0, batch.num_rows, 2048):
            part = batch.slice(a, 2048)
            following = part.column("next")
            entries, row = following.flatten(), np.repeat(np.arange(len(following)), following.value_lengths())
            counts = np.zeros((len(following), 256))
            counts[row, entries.field("byte")] = entries.field("n")
            yield part.column("before").to_numpy(), counts


def _sums_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two-byte context, the summed ``log_p`` of the three-byte contexts that end in it."""
    sums: dict[int, np.ndarray] = {}
    for contexts, counts in _next_bytes(batches):
        for last_two, values in zip((contexts & 0xFFFF).tolist(), log_p(counts)):
            sums[last_two] = sums.get(last_two, 0) + values
    for last_two, values in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([last_two], pa.int64()), pa.array([values.tolist()])], ["below_of", "sums"])


def fit_tree(grams: DataFrame, kept: int = CONTEXTS) -> tuple[ContextTree, DataFrame]:
    """The tree of ``key`` and ``n``, with its ``kept`` most frequent three-byte contexts, and the
    others: ``before`` and ``next``, the bytes that follow with their ``n``."""
    before = F.shiftright("key", 8)
    frequent = (grams.groupBy(before.alias("before")).agg(F.sum("n").alias("times"))
                .orderBy(F.desc("times"), "before").limit(kept).select("before", F.lit(True).alias("kept")))
    marked = grams.withColumn("before", before).join(F.broadcast(frequent), "before", "left").checkpoint()
    without_third = F.col("key").bitwiseAND(0xFFFFFF).bitwiseOR(OTHER << 24)
    rows = (marked.groupBy(F.when(F.col("kept"), F.col("key")).otherwise(without_third).alias("key"))
            .agg(F.sum("n").alias("n")).toArrow())
    rare = (marked.where("kept is null").groupBy("before")
            .agg(F.collect_list(F.struct(F.col("key").bitwiseAND(255).alias("byte"), "n")).alias("next")))
    below = (rare.repartition(F.col("before").bitwiseAND(0xFFFF))
             .mapInArrow(_sums_below, "below_of long, sums array<double>").toArrow())
    sums = below.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, 256)
    return ContextTree(rows.column("key").to_numpy(), rows.column("n").to_numpy().astype(float),
                       below.column("below_of").to_numpy(), sums), rare


@functools.lru_cache(maxsize=1)  # one model at a time in a worker's memory
def _context_rows(sent) -> np.ndarray:
    return sent.value[0].rows()


def likelihood(spark: SparkSession, docs: DataFrame, training: Column, contexts: int = CONTEXTS) -> DataFrame:
    """Score every row of ``docs`` by what its ``training`` rows teach.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of them in the
    training texts), ``train_tokens``, ``base_score`` and ``score``.  Null texts are
    empty ones: an end alone.  Each row gives a row, repeated and null ids too.
    ``contexts``: how many three-byte contexts are sent to executors; scores don't depend on it.
    """
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    learned = docs.where(training)
    table = counts(learned).checkpoint()
    words = table.where("kind = 'word'").select(F.col("key").alias("word"), F.col("n").alias("count"))
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = learned.count()
    tokens, distinct = totals["n"] + ends, totals["v"] + (ends > 0)
    common = words.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    tree, rare_contexts = fit_tree(table.where("kind = 'gram'"), contexts)
    sent = spark.sparkContext.broadcast((tree, common.column("word").to_numpy(), common.column("count").to_numpy()))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, times = sent.value
        rows, row = _context_rows(sent), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text"):
                grams, offsets = _grams(part.column("text"))
                at = rows[grams >> np.uint32(8)]
                logs = tree.table[at, grams & np.uint32(255)].astype(np.float64)
                deeper = (at >= tree.first[2]) & (at < tree.first[1])  # the third byte may be in the table
                deeper_ends = np.concatenate([[0], np.cumsum(deeper)])[offsets].astype(np.int32)
                hashes, bounds = hash_words(part.column("text"), _WORDS)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                is_common = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                value = np.zeros(len(hashes))
                value[is_common] = np.log10(times[at[is_common]] + 0.5)
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
                rare = ~is_common
                ends = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds) + 1),
                     pa.array(sums(is_common).astype(np.int64)), pa.array(sums(value)),
                     pa.array(np.add.reduceat(logs, offsets[:-1])), pa.ListArray.from_arrays(ends, hashes[rare]),
                     pa.ListArray.from_arrays(deeper_ends, grams[deeper].astype(np.int64))],
                    ["row", "doc_id", "n_tokens", "common", "common_score", "score", "rare", "deeper"])
                row += n

    scored = docs.mapInArrow(tasks, "row long, doc_id long, n_tokens long, common long, common_score double, "
                                    "score double, rare array<long>, deeper array<long>").checkpoint()
    found = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
             .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 0.5)).alias("found_score")))

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, counts in _next_bytes(batches):
            logs = sent.value[0].corrections(before, counts).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before), pa.ListArray.from_arrays(np.arange(0, logs.size + 1, 256, np.int32), logs.ravel())], ["before", "logs"])

    corrected = (scored.select("row", F.explode("deeper").alias("gram")).withColumn("before", F.shiftright("gram", 8))
                 .join(rare_contexts.mapInArrow(corrections, "before long, logs array<float>"), "before")
                 .groupBy("row").agg(F.sum(F.get("logs", F.col("gram").bitwiseAND(255).cast("int"))).alias("correction")))
    found_n, unknown = F.coalesce("found", F.lit(0)), F.size("rare") - F.coalesce("found", F.lit(0))
    base = (F.col("common_score") + F.coalesce("found_score", F.lit(0.0)) + unknown * F.log10(F.lit(0.5))
            + F.log10(F.lit(ends + 0.5)) - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1))))
    return scored.join(found, "row", "left").join(corrected, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + found_n + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("correction", F.lit(0.0))).alias("score"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihoods of the documents table, learned from four fifths of it."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    docs = read_table(spark, sf_dir, "documents")
    return likelihood(spark, docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                     "train_tokens", "base_score", "score")
