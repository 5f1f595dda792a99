"""Sums along a linked list that only Spark can hold.

The list is the Euler tour of a tree: each node is entered, then its children are
toured, then it is left.  Tasks first join the arcs that they hold themselves into
stretches; pointer doubling then sums up the much shorter list of stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_NODES = 250_000
_NODE = "conv_id long, depth long, in_id long, in_arc long, out_id long, out_arc long, {sums}"
_STRETCH = "id long, arc long, next_id long, next_arc long, {sums}"


class _Places:
    """Finds nodes of a chunk by id and depth."""

    def __init__(self, ids: np.ndarray, depths: np.ndarray):
        self.ids, at = np.unique(ids, return_inverse=True)
        self.deepest = int(depths.max()) + 2
        codes = at * self.deepest + depths
        self.order = np.argsort(codes)
        self.codes = codes[self.order]

    def __call__(self, ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """The row of each node, or -1 where the chunk doesn't hold it."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        codes = at * self.deepest + np.clip(depths, 0, self.deepest - 1)
        row = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = (self.ids[at] == ids) & (depths < self.deepest) & (depths >= 0) & (self.codes[row] == codes)
        return np.where(found, self.order[row], -1)


def _stretches(nodes: pa.RecordBatch, weights: list[str]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Joins the arcs of a chunk: where each node's two arcs stand in a stretch, and the stretches.

    Arc 2i enters node i and arc 2i + 1 leaves it; an arc is named by its node's id and
    depth * 2, plus one for leaving.
    """
    ids, depth = nodes.column("conv_id").to_numpy(), nodes.column("depth").to_numpy()
    n = len(ids)
    # Arcs that follow: into the first child, else out again; then into the next sibling, else out of the parent.
    follow_id, follow_arc, ends = np.empty(2 * n, np.int64), np.empty(2 * n, np.int64), np.zeros(2 * n, dtype=bool)
    child, sibling, parent = (nodes.column(c) for c in ("first_child", "next_sibling", "parent_conv_id"))
    has_child, has_sibling, has_parent = (c.is_valid().to_numpy(zero_copy_only=False) for c in (child, sibling, parent))
    child, sibling, parent = (c.fill_null(0).to_numpy() for c in (child, sibling, parent))
    follow_id[0::2] = np.where(has_child, child, ids)
    follow_arc[0::2] = np.where(has_child, 2 * depth + 2, 2 * depth + 1)
    follow_id[1::2] = np.where(has_sibling, sibling, parent)
    follow_arc[1::2] = np.where(has_sibling, 2 * depth, 2 * depth - 1)
    ends[1::2] = ~has_sibling & ~has_parent
    row = _Places(ids, depth)(follow_id, follow_arc // 2)
    after = np.where((row >= 0) & ~ends, 2 * row + follow_arc % 2, -1)

    linked = np.flatnonzero(after >= 0)
    head = np.arange(2 * n)
    head[after[linked]] = linked
    own = {w: np.zeros(2 * n, np.int64) for w in weights}
    before = {}
    for w in weights:
        own[w][0::2] = nodes.column(w).to_numpy()
        before[w] = np.zeros(2 * n, np.int64)
        before[w][after[linked]] = own[w][linked]
    while True:  # the first arc of a stretch points to itself and adds nothing
        further = head[head]
        if np.array_equal(further, head):
            break
        for w in weights:
            before[w] += before[w][head]
        head = further
    head_id, head_arc = np.repeat(ids, 2)[head], (2 * np.repeat(depth, 2) + np.arange(2 * n) % 2)[head]
    last = np.flatnonzero(after < 0)
    places = {"conv_id": ids, "depth": depth, "in_id": head_id[0::2], "in_arc": head_arc[0::2],
              "out_id": head_id[1::2], "out_arc": head_arc[1::2], **{w: before[w][1::2] - before[w][0::2] for w in weights}}
    stretches = {"id": head_id[last], "arc": head_arc[last], "next_id": np.ma.array(follow_id[last], mask=ends[last]),
                 "next_arc": np.ma.array(follow_arc[last], mask=ends[last]), **{w: (before[w] + own[w])[last] for w in weights}}
    return places, stretches


def _struct(columns: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(np.ma.getdata(c), pa.int64(), mask=np.ma.getmaskarray(c)) for c in columns.values()], list(columns))


def subtree_sums(tree: DataFrame, weights: list[str], near: list[str], chunk: int = CHUNK_NODES) -> DataFrame:
    """``conv_id``, ``depth`` and the sums of the ``weights`` (long) over the subtree of each node.

    ``tree`` names a node by ``conv_id`` and ``depth`` (from 0) and holds the ids of its
    ``first_child``, ``next_sibling`` and parent (``parent_conv_id``), null where there is none.
    Columns in ``near`` bring nodes together whose arcs often follow each other; the
    sums don't depend on them.
    """
    sums = ", ".join(f"{w} long" for w in weights)
    schema = f"node struct<{_NODE.format(sums=sums)}>, stretch struct<{_STRETCH.format(sums=sums)}>".replace(" long", ": long")
    columns = ["conv_id", "depth", "first_child", "next_sibling", "parent_conv_id", *weights]

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nodes, stretches = map(_struct, _stretches(pa.concat_batches(waiting), weights))
            yield pa.RecordBatch.from_arrays([nodes, pa.nulls(len(nodes), stretches.type)], ["node", "stretch"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(stretches), nodes.type), stretches], ["node", "stretch"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= chunk:
                yield from joined(waiting)
                waiting = []
        if waiting:
            yield from joined(waiting)

    dealt = tree.repartition(near[0]).sortWithinPartitions(*near, "conv_id", "depth").select(*columns)
    found = dealt.mapInArrow(tasks, schema).checkpoint()

    # Doubling: each stretch takes in the one that follows it, until the last is reached.
    ranked = found.where("stretch is not null").select("stretch.*")
    while not ranked.where("next_id is not null").isEmpty():
        following = ranked.select(F.col("id").alias("next_id"), F.col("arc").alias("next_arc"), F.struct(
            F.col("next_id").alias("id"), F.col("next_arc").alias("arc"), *weights).alias("f"))
        ranked = ranked.join(following, ["next_id", "next_arc"], "left").select(
            "id", "arc", F.col("f.id").alias("next_id"), F.col("f.arc").alias("next_arc"),
            *((F.col(w) + F.coalesce(f"f.{w}", F.lit(0))).alias(w) for w in weights)).checkpoint()

    nodes = found.where("node is not null").select("node.*")
    whole = nodes.where("in_id = out_id and in_arc = out_arc").select("conv_id", "depth", *weights)
    split = nodes.where("in_id != out_id or in_arc != out_arc")
    for side in ("in", "out"):
        split = split.join(ranked.select(F.col("id").alias(f"{side}_id"), F.col("arc").alias(f"{side}_arc"),
                                         F.struct(*weights).alias(side)), [f"{side}_id", f"{side}_arc"])
    return whole.union(split.select("conv_id", "depth", *(
        (F.col(w) + F.col(f"in.{w}") - F.col(f"out.{w}")).alias(w) for w in weights)))
