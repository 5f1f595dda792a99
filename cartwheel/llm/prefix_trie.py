"""The trie of conversation beginnings, and what sharing them would save.

Conversations that begin with the same turns share the nodes of those turns.  Each turn
is hashed before anything moves, and a beginning is known by the sums of its turns'
hashes, so no text is shuffled.  A node is named by the smallest id among its
conversations and its depth.  The Euler tour of the trie gives each subtree's leaves and
savings as a difference of two sums along the tour.

Long conversations are numbered in blocks of turns, and the children of a node are
linked in groups of neighbouring ids, so that neither stands in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.list_ranking import subtree_sums
from cartwheel.session import checkpoint_root

TURN_BLOCK = 4096
ID_BITS = 10  # ids that differ in the last bits alone stand together
SALTS = 4096
_KEY, _PARENT = ["key1", "key2"], ["parent1", "parent2"]
_PARTS = ["a", "b", "c", "d"]
_LOW = 0xFFFFFFFF


def _running(turns: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``turns`` with the running totals of ``values`` in each conversation."""
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-1 << 62))
    turns = turns.withColumn("block", block).withColumns({f"own_{k}": v for k, v in values.items()})
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "digest")
    totals = turns.groupBy("conv_id", "block").agg(*(F.sum(f"own_{k}").alias(k) for k in values))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "block", *(F.sum(k).over(earlier).alias(f"before_{k}") for k in values)).dropna()
    inside = turns.withColumns({k: F.sum(f"own_{k}").over(order.rowsBetween(Window.unboundedPreceding, 0)) for k in values})
    return (inside.join(before, ["conv_id", "block"], "left")
            .withColumns({k: F.col(k) + F.coalesce(f"before_{k}", F.lit(0)) for k in values})
            .drop("block", *(f"before_{k}" for k in values)))


def numbered(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` from 1, in the order of ``turn``, null first; equal turns in a fixed order.

    A missing role or text becomes an empty one; turns without a ``conv_id`` are left out.
    """
    text = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    whole = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return (_running(text.where("conv_id is not null").withColumn("digest", F.md5(whole)), {"position": F.lit(1).cast("long")})
            .drop("own_position"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """A row for each turn: the beginning that it ends, the one before it, and the bytes of its text."""
    turns = numbered(turns).select("conv_id", "turn", "digest", "position", F.octet_length("text").cast("long").alias("bytes"))
    hashes = [F.xxhash64(F.lit(seed), "position", "digest") for seed in (1, 2)]
    parts = [half for h in hashes for half in (h.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(h, 32))]
    summed = _running(turns, dict(zip(_PARTS, parts)))

    def key(low: str, high: str, less: bool) -> Column:
        a, b = (F.col(c) - F.col(f"own_{c}") if less else F.col(c) for c in (low, high))
        return F.shiftleft(b, 32).bitwiseXOR(a)
    return summed.select("conv_id", F.col("position").alias("depth"), "bytes", *(
        key(*halves, less).alias(name) for names, less in ((_KEY, False), (_PARENT, True))
        for name, halves in zip(names, (_PARTS[:2], _PARTS[2:]))))


def _linked(nodes: DataFrame) -> DataFrame:
    """Nodes with their parent's id, next sibling, first child and number of children."""
    salt = F.pmod(F.xxhash64(F.shiftright("conv_id", ID_BITS)), F.lit(SALTS))
    nodes = nodes.withColumn("salt", salt)
    children = nodes.where("depth > 0").withColumn(
        "next_here", F.lead("conv_id").over(Window.partitionBy(*_PARENT, "salt").orderBy("conv_id")))
    groups = children.groupBy(*_PARENT, "salt").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    families = groups.groupBy(*_PARENT).agg(F.min_by("first", "salt").alias("first_child"), F.sum("n").alias("n_children"))
    parents = nodes.select(*(F.col(k).alias(p) for k, p in zip(_KEY, _PARENT)), F.col("conv_id").alias("parent_conv_id"))
    groups = groups.join(parents, _PARENT).withColumn(
        "next_group", F.lead("first").over(Window.partitionBy(*_PARENT).orderBy("salt"))).drop("first", "n")
    placed = children.join(groups, [*_PARENT, "salt"]).withColumn("next_sibling", F.coalesce("next_here", "next_group"))
    root = nodes.where("depth = 0").withColumns({c: F.lit(None).cast("long") for c in ("parent_conv_id", "next_sibling")})
    columns = ["conv_id", "depth", "salt", "n_convs", "bytes", *_KEY, "parent_conv_id", "next_sibling"]
    return (placed.select(columns).union(root.select(columns))
            .join(families.toDF(*_KEY, "first_child", "n_children"), _KEY, "left")
            .withColumn("n_children", F.coalesce("n_children", F.lit(0))))


def _end_hashes(lasts: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each beginning, ascending, joined by commas.

    Ids are joined in groups of neighbours; a task then reads the groups of a beginning
    in order and keeps nothing but the state of the hash.
    """
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*_KEY, "ids"])):
                if key == current:
                    state.update(b"," + ids.encode())
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*_KEY, "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, state.hexdigest())], [*_KEY, "ends_sha256"])

    near = F.shiftright("conv_id", ID_BITS).alias("near")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    joined = lasts.groupBy(*_KEY, near).agg(ids.alias("ids"))
    return joined.repartition(*_KEY).sortWithinPartitions(*_KEY, "near").select(*_KEY, "ids").mapInArrow(
        tasks, "key1 long, key2 long, ends_sha256 string")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` names further ones by ``conv_id``, which have no turns.  Returns
    ``conv_id`` (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` of the subtree, ``saved_tokens`` (bytes of text that
    the subtree shares) and ``ends_sha256`` of the ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal ones keep a fixed order, and repeated
    rows are turns of their own.  A missing role or text is an empty one, and turns
    without a ``conv_id`` are left out.  Without conversations there is no node, not even
    the root.  Very long texts are only hashed.  Other columns are not read.
    """
    checkpoint_root(spark)
    beginnings = _beginnings(turns).checkpoint()
    lasts = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", *_KEY)).alias("last")).select("conv_id", *(f"last.{k}" for k in _KEY))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(lasts, "conv_id", "left_anti")
        lasts = lasts.union(silent.select("conv_id", *(F.lit(0).cast("long") for _ in _KEY)))
    lasts = lasts.checkpoint()
    root = lasts.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(k) for k in [*_KEY, "depth"]), "conv_id", "n_convs",
        *(F.lit(0).cast("long").alias(c) for c in ["bytes", *_PARENT]))
    nodes = beginnings.groupBy(*_KEY, "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ["bytes", *_PARENT]))
    tree = _linked(nodes.union(root).checkpoint()).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}).checkpoint()
    sums = subtree_sums(tree, ["n_leaves", "saved_tokens"], ["salt"])
    return (tree.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"]).join(_end_hashes(lasts), _KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
