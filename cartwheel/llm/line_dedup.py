"""Passages that stood in an earlier document, deleted from the later ones.

Web text is wrapped anew wherever it is copied, so a line here is every run of
``LINE_WORDS`` neighbouring words.  Winnowing keeps the smallest line hash of each
window as a fingerprint; two texts that share ``MIN_WORDS`` words in a row are
certain to share one.  Where all places of a fingerprint have the same words around
it, all but the first are repeated.  Where the words differ, as around a common
sentence, each run of ``MIN_WORDS`` words there is looked up on its own, so a passage
is found whichever earlier document holds it.  All repeated runs are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.words import BLANK_SEPARATED, hash_words, mix, slices, text_bytes, word_spans
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

LINE_WORDS = 25
WINDOW = 25  # lines; LINE_WORDS + WINDOW - 1 words in a row always hold a fingerprint
MIN_WORDS = 50
SALTS = 32  # tasks that share the occurrences of one very common line
FILTER_WORDS = 1 << 20  # of 64 bits; bounds the broadcast of a document or line filter


def _line_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of ``LINE_WORDS`` words, put together from hashes of 1, 2, 4 ... words."""
    base = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    n_lines, part, size = len(words) - LINE_WORDS + 1, words, 1
    lines, done = np.zeros(n_lines, np.uint64), 0
    while size <= LINE_WORDS:
        if LINE_WORDS & size:
            lines = lines * power(size) + part[done:done + n_lines]
            done += size
        part = part[:-size] * power(size) + part[size:]
        size *= 2
    return mix(lines)


def _least_of_windows(lines: np.ndarray) -> np.ndarray:
    """The place of the least line of each ``WINDOW`` lines, the first one among equals."""
    least, at, size = lines, np.arange(len(lines)), 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        right = least[step:] < least[:-step]
        least, at = np.minimum(least[step:], least[:-step]), np.where(right, at[step:], at[:-step])
        size += step
    return at


def _tag(text: Column) -> Column:
    """24 bits of a hash of a text, which tell rows with the same id apart."""
    return F.shiftrightunsigned(F.xxhash64(text), 40)


def fingerprints(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each line, each window within one text, and the place of its least line."""
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lines = _line_hashes(words)
    at = _least_of_windows(lines)
    windows = len(at)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:windows] == text[LINE_WORDS + WINDOW - 2:])
    return lines, inside, at[inside]


def _stretches(lines: np.ndarray, bounds: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and hash of all runs of ``MIN_WORDS`` words that have ``place`` as least line, taken together."""
    doc = np.searchsorted(bounds, place, side="right") - 1
    start = np.maximum(place - WINDOW + 1, bounds[doc])
    stop = np.minimum(place + MIN_WORDS, bounds[doc + 1])
    shape = ((place - start) * 64 + stop - place).astype(np.uint64)
    return start, stop, mix(mix(mix(lines[start] + shape) + lines[place]) + lines[stop - LINE_WORDS])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints and the hashes of the words around them."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, bounds = hash_words(part.column("text"), BLANK_SEPARATED)
            lines, _, at = fingerprints(words, bounds)
            place = np.unique(at)
            around = _stretches(lines, bounds, place)[2]
            yield pa.RecordBatch.from_arrays([pa.array(lines[place].view(np.int64)), pa.array(around.view(np.int64))], ["line", "around"])


def _repeated(runs: DataFrame) -> DataFrame:
    """``doc_id`` and ``place`` of each run wherever it stands but for the first time."""
    # Dealt once, for the search of first places and for the join with them.
    runs = runs.repartition("run", "salt")
    # A first place goes to each salt that its run has, and to no other.
    first = (runs.groupBy("run", "salt").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
             .groupBy("run").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.expr("bit_or(shiftleft(1L, salt))").alias("salts"))
             .where("n > 1").select("run", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place"),
                                    F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                                                       lambda s: F.getbit("salts", s) == 1)).alias("salt")))
    return runs.join(first, ["run", "salt"]).where("doc_id != first_doc or place != first_place").select("doc_id", "place")


def _bitmap(lines: DataFrame) -> np.ndarray:
    """Bits of the hashes in ``lines``, of a fixed size; others may share a bit."""
    word = F.shiftrightunsigned("line", 6).bitwiseAND(FILTER_WORDS - 1)
    rows = lines.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(line & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_WORDS, np.uint64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def _has(bits: np.ndarray, lines: np.ndarray) -> np.ndarray:
    word = (lines >> np.uint64(6) & np.uint64(FILTER_WORDS - 1)).astype(np.int64)
    return (bits[word] >> (lines & np.uint64(63)) & np.uint64(1)).astype(bool)


def _cut(text: str, places: list[int]) -> tuple[str, int]:
    """The text without its repeated runs, and how many words went.

    A place is one number: the tag of the text (24 bits), the run's first word (31 bits)
    and its length, which is at most 74 (7 bits).
    """
    data = text.encode()
    starts, ends = word_spans(np.frombuffer(data, np.uint8), np.array([0, len(data)]), BLANK_SEPARATED)
    spans: list[list[int]] = []
    for run in sorted(place & (1 << 38) - 1 for place in places):
        start, stop = run >> 7, (run >> 7) + (run & 127)
        if stop - start < MIN_WORDS or stop > len(starts):
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    if not spans:
        return text, 0
    kept, at = [], 0
    for start, stop in spans:
        kept.append(data[at:starts[start]])
        at = starts[stop] if stop < len(starts) else ends[-1]
    return b"".join([*kept, data[at:]]).decode(), sum(b - a for a, b in spans)


def _split(docs: DataFrame, some: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` that may have their ``doc_id`` in ``some``, and those that surely don't.

    The filter is a bitmap of hashed ids with a fixed greatest size.  The more ids it
    holds, the more documents it takes for possible ones; none is ever missed.
    """
    bit = F.xxhash64("doc_id")
    word, place = F.pmod(F.shiftrightunsigned(bit, 6), F.lit(FILTER_WORDS)), F.pmod(bit, F.lit(64)).cast("int")
    bits = (some.select(word.alias("_word"), place.alias("_place")).groupBy("_word")
            .agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_bits")))
    marked = docs.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    hit = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return marked.where(hit).select(*docs.columns), marked.where(~hit).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``, and ``removed_words`` in each row.

    The document with the smallest id keeps a passage; a passage that repeats within
    one document stays once.  A copy of an earlier document loses all its words.  Null
    and short texts and rows without an id stay as they are.  Of rows
    that share an id each loses what it repeats; equal ones keep a first passage alike.  Columns of ``docs`` named
    ``removed_words``, ``_runs``, ``_word`` or ``_bits`` are left out.
    """
    checkpoint_root(spark)
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    lines = (texts.mapInArrow(_occurrences, "line long, around long").groupBy("line")
             .agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
             .where("n > 1").select("line", (F.col("least") == F.col("most")).alias("same")).checkpoint())
    bits = spark.sparkContext.broadcast((_bitmap(lines.where("same")), _bitmap(lines.where("not same"))))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What may be repeated: whole stretches where the words around are the same, else each run of ``MIN_WORDS`` words."""
        same, differ = bits.value
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = hash_words(part.column("text"), BLANK_SEPARATED)
                lines, single, at = fingerprints(words, bounds)
                apart = _has(differ, lines[at])
                place = np.unique(at[~apart])
                start, stop, run = _stretches(lines, bounds, place[_has(same, lines[place])])
                single = single[apart]
                single = single[single + MIN_WORDS <= bounds[np.searchsorted(bounds, single, side="right")]]
                run = np.concatenate([run, mix(mix(lines[single]) + lines[single + MIN_WORDS - LINE_WORDS])])
                length = np.concatenate([stop - start, np.full(len(single), MIN_WORDS)])
                start = np.concatenate([start, single])
                doc = np.searchsorted(bounds, start, side="right") - 1
                start, ids = start - bounds[doc], part.column("doc_id").cast(pa.int64()).to_numpy()[doc]
                place = part.column("tag").to_numpy()[doc] << 38 | start << 7 | length
                salt = mix(ids.view(np.uint64) + start.astype(np.uint64)) % np.uint64(SALTS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(place), pa.array(run.view(np.int64)), pa.array(salt.astype(np.int32))],
                    ["doc_id", "place", "run", "salt"])

    known = (_repeated(texts.withColumn("tag", _tag(F.col("text")))
                       .mapInArrow(runs, "doc_id long not null, place long not null, run long not null, salt int not null"))
             .groupBy("doc_id", F.shiftrightunsigned("place", 38).alias("tag")).agg(F.collect_list("place").alias("_runs")).checkpoint())

    names = [c for c in docs.columns if c not in ("removed_words", "_runs", "_word", "_bits")]
    schema = docs.select(*names, F.lit(0).cast("long").alias("removed_words")).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, removed = part.column("text"), np.zeros(part.num_rows, np.int64)
                hit = np.flatnonzero(part.column("_runs").is_valid().to_numpy(zero_copy_only=False))
                if len(hit):
                    new = texts.to_pylist()
                    for i in hit:
                        if new[i]:
                            new[i], removed[i] = _cut(new[i], part.column("_runs")[int(i)].as_py())
                    texts = pa.array(new, texts.type)
                yield pa.RecordBatch.from_arrays(
                    [*(texts if c == "text" else part.column(c) for c in names), pa.array(removed)], [*names, "removed_words"])

    # Only documents that may have repeated runs take their texts through a shuffle.
    touched, clean = _split(docs.select(*names), known)
    own = (touched["doc_id"] == known["doc_id"]) & (_tag(touched["text"]) == known["tag"])
    return (touched.join(known, own, "left").select(*[touched[c] for c in names], "_runs").mapInArrow(rewrite, schema)
            .union(clean.withColumn("removed_words", F.lit(0).cast("long"))))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table without passages that an earlier document holds."""
    return deduplicate(spark, read_table(spark, sf_dir, "documents")).select("doc_id", "text", "removed_words")
