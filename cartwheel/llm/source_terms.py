"""How far the sources of a language differ in the words they use.

Counts of each term in each source become shares per billion, smoothed by one.  A
source's divergence from another sums, over all terms of the language, the squared
difference of their shares over the other's share.  Most terms are missing from most
sources, so the sum is taken apart:

* every term at the shares that missing terms have: one product for each pair,
* each term that one of the two sources holds: by the distinct shares of a source,
* each term that both hold: by a frequent-pattern tree.  A term is a row of its sources
  and shares, in the sources' order; equal rows are counted once, with their number, and
  rows with the same beginning share their nodes.  A node and each of its ancestors are a
  pair of sources, corrected once for all terms below.

All sums are whole numbers, without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.words import LETTERS, slices, text_bytes
from cartwheel.session import checkpoint_root
from cartwheel.sources.tables import read_table

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
TREE_ROWS = 50_000
SLICE_BYTES = 8_000_000
_GROUP = ["lang", "source"]
_HALF = 1 << 32


# --- counting ---------------------------------------------------------------------------


def _terms(texts: pa.Array) -> pa.Array:
    """The terms of each text, with empty texts between neighbouring separators."""
    data, offsets = text_bytes(texts)
    plain = LETTERS[data]
    plain[plain == 0] = ord(" ")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(plain)]
    return pc.split_pattern(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), " ")


def _count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term in each language and source of a slice."""
    words = _terms(part.column("text"))
    coded = words.flatten().dictionary_encode()
    terms, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    document = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    real = pc.not_equal(terms, "").to_numpy(zero_copy_only=False)[code]
    key, times = np.unique(document[real] * len(terms) + code[real], return_counts=True)
    document, code = np.divmod(key, max(len(terms), 1))
    lang, source = (part.column(c).dictionary_encode() for c in _GROUP)
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    key, place = np.unique(group[document] * len(terms) + code, return_inverse=True)
    group, code = np.divmod(key, max(len(terms), 1))
    in_lang, in_source = np.divmod(group, max(len(source.dictionary), 1))
    counts = np.bincount(place, times, len(key)).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(in_lang)), source.dictionary.take(pa.array(in_source)),
         terms.take(pa.array(code)).cast(pa.string()), pa.array(counts), pa.array(np.bincount(place, minlength=len(key)))],
        [*_GROUP, "term", "n", "documents"])


def term_rows(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``total`` and ``counts`` (source, n) of the terms in enough documents of a language."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield _count_slice(part)

    found = docs.select(*_GROUP, "text").mapInArrow(tasks, "lang string, source string, term string, n long, documents long")
    # One shuffle serves both groupings.
    by_source = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("documents").alias("documents"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts")
    ).where(F.col("documents") >= min_documents).drop("documents")


# --- shares and differences ---------------------------------------------------------------


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for counts of any size."""
    scaled = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(11,0)")
    return F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _exact(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def _groups(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Every source of every language: ``total`` occurrences, ``terms`` of the language, and the
    share ``none`` of a term that the source lacks (null where the language has no terms)."""
    totals = rows.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    terms = rows.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    return (docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(terms, "lang", "left")
            .select(*_GROUP, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total")
            .withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))))


# --- the tree -------------------------------------------------------------------------------


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _tree_corrections(rows: pa.RecordBatch) -> pa.RecordBatch:
    """What the terms that two sources share change in the divergence of each from the other.

    The tree grows level by level: a node is a parent with one more source and share.
    Sums are kept in two halves, so that they can't overflow.
    """
    path = rows.column("path")
    bounds = path.offsets.to_numpy() - path.offsets[0].as_py()
    items = path.flatten()
    lengths = np.diff(bounds)
    lang = rows.column("lang").dictionary_encode()
    names = items.field("source").dictionary_encode()
    n_names = len(names.dictionary)
    source = np.repeat(lang.indices.to_numpy().astype(np.int64), lengths) * n_names + names.indices.to_numpy()
    share, none = (items.field(c).to_numpy() for c in ("share", "none"))
    _, first, item = np.unique(np.stack([source, share]), axis=1, return_index=True, return_inverse=True)
    item = item.reshape(-1)
    weight = rows.column("rows").to_numpy()

    node, alive = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
    parents, kinds, nodes = np.full(1, -1), np.full(1, -1), 1  # node 0 is the root
    keys, high, low = [], [], []
    for level in range(int(lengths.max(initial=0))):
        alive = alive[lengths[alive] > level]
        key, place = np.unique(node[alive] * len(first) + item[bounds[alive] + level], return_inverse=True)
        parent, kind = np.divmod(key, len(first))
        terms = np.zeros(len(key), np.int64)
        np.add.at(terms, place, weight[alive])
        node[alive] = nodes + place
        nodes += len(key)
        parents, kinds = np.concatenate([parents, parent]), np.concatenate([kinds, kind])
        here, above = first[kind], parent
        while level and len(above):  # all nodes of a level have equally many ancestors
            there = first[kinds[above]]
            for a, b in ((here, there), (there, here)):
                change = (_differences(share[a], share[b]) - _differences(share[a], none[b])
                          - _differences(none[a], share[b]) + _differences(none[a], none[b]))
                pair, at = np.unique(source[a] * (len(lang.dictionary) * n_names) + source[b], return_inverse=True)
                for half, out in ((change // _HALF, high), (change % _HALF, low)):
                    out.append(np.zeros(len(pair), np.int64))
                    np.add.at(out[-1], at, half * terms)
                keys.append(pair)
            above = parents[above]
            if above[0] == 0:
                break
    keys, high, low = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (keys, high, low))
    a, b = np.divmod(keys, max(len(lang.dictionary) * n_names, 1))
    return pa.RecordBatch.from_arrays(
        [lang.dictionary.take(pa.array(a // max(n_names, 1))), names.dictionary.take(pa.array(a % max(n_names, 1))),
         names.dictionary.take(pa.array(b % max(n_names, 1))), pa.array(high), pa.array(low)],
        [*_GROUP, "item", "high", "low"])


def _shared_terms(rows: DataFrame) -> DataFrame:
    """Corrections for terms that two sources share, from trees of rows with equal beginnings."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= TREE_ROWS:
                yield _tree_corrections(pa.concat_batches(waiting))
                waiting = []
        if waiting:
            yield _tree_corrections(pa.concat_batches(waiting))

    equal_rows = rows.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("rows"))
    dealt = equal_rows.repartition("lang", F.slice("path", 1, 2)).sortWithinPartitions("lang", "path")
    found = dealt.mapInArrow(tasks, "lang string, source string, item string, high long, low long")
    return found.select(*_GROUP, "item", (_exact(F.col("high")) * F.lit(_HALF).cast("decimal(11,0)") + F.col("low")).alias("value"))


# --- reports ----------------------------------------------------------------------------------


def divergence(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """For each source of a language, how far it is from each other source and which terms set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part 'pair' lists
    every other source, part 'term' the ``top`` terms that the source uses more than its language.
    Null texts, languages and sources count as empty ones.  A source without terms is
    listed with its pairs; in a language without terms all pairs are 0.  Ties are ranked by
    item.  Repeated rows count as often as they stand; other columns are not read.
    """
    checkpoint_root(spark)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in [*_GROUP, "text"]))
    rows = term_rows(docs, min_documents).checkpoint()
    groups = _groups(docs, rows).checkpoint()

    uses = (rows.select("lang", "term", F.col("total").alias("everywhere"), F.explode("counts").alias("c"))
            .select("lang", "term", "everywhere", "c.source", "c.n").join(groups, _GROUP)
            .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"))))
    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    terms = (uses.withColumn("usual", usual).where("share > usual")
             .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                     _difference(F.col("share"), F.col("usual")).alias("value")))

    a = groups.select("lang", "source", "terms", F.col("none").alias("own_none"))
    b = groups.select("lang", F.col("source").alias("item"), "none")
    pairs = a.join(b, "lang").where("source != item")
    missing = _exact(_difference(F.col("own_none"), F.col("none")))
    alike = uses.groupBy(*_GROUP, "share").agg(F.count("*").alias("n"))
    one_sided = pairs.join(alike, _GROUP).groupBy(*_GROUP, "item").agg(
        F.sum((_exact(_difference(F.col("share"), F.col("none"))) - missing) * _exact(F.col("n"))).alias("out"),
        F.sum((_exact(_difference(F.col("none"), F.col("share"))) - _exact(_difference(F.col("none"), F.col("own_none"))))
              * _exact(F.col("n"))).alias("back"))
    paths = uses.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "none"))).alias("path"))
    parts = [pairs.select(*_GROUP, "item", F.coalesce(missing * _exact(F.col("terms")), F.lit(0)).alias("value")),
             one_sided.select(*_GROUP, "item", F.col("out").alias("value")),
             one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")),
             _shared_terms(paths)]
    total = parts[0].select(*_GROUP, "item", F.col("value").cast("decimal(38,0)"))
    for part in parts[1:]:
        total = total.union(part.select(*_GROUP, "item", F.col("value").cast("decimal(38,0)")))
    distances = total.groupBy(*_GROUP, "item").agg(F.sum("value").cast("long").alias("value")).select(
        *_GROUP, F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return (distances.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of the documents table differ in their words."""
    return divergence(spark, read_table(spark, sf_dir, "documents"))
