"""Keyed document tables rebuilt from an ordered log of write requests.

Requests: ``seq`` (order), ``target`` (table), ``action``, ``item_key``,
``attrs`` and ``cond`` (typed JSON objects), ``token`` (all-or-nothing calls).
An item is identified by (target, canonical plain key text), so keys that are
equal as typed values, numbers by value, meet in one group.

Two kinds of work:

* Order-free results are plain aggregations: the state after puts and deletes
  is the last of them per key (``max_by``), patches are the last value of each
  attribute, counters are sums, deletes look at the previous put or delete of their key.  Partial aggregation keeps a hot
  key from landing whole in one task.
* Order-dependent changes (conditional sets, list edits, token calls) run as a
  fold over each item's requests in ``seq`` order: Spark shuffles by item key
  and a small Python function replays one item's requests.  A token call that
  touches several items is settled by a fixed-point loop: every pass folds all
  items under assumed call outcomes, then each call's outcome is recomputed
  from its requests; a call depends only on earlier requests, so the
  assumptions stop changing after a few passes and the result is exact.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import documents as fd

ITEM_COLUMNS = ["target", "item_key", "item"]
# Size of the seq ranges used to find each request's predecessor in seq order
# without a single-partition window.
SEQ_BLOCK = 1 << 20


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq (copies of a request share their seq) with the canonical key."""
    return (requests.dropDuplicates(["seq"])
            .withColumn("item_key", fd.plain_object(F.col("item_key"))))


def _computed_once(df: DataFrame, name: str, value) -> DataFrame:
    """Adds the column ``name``, computed once for each row.

    A later filter on a plain column would compute it again in a Python worker of its own;
    a filter is never merged into an exploded column."""
    return df.withColumn("_value", value).select(*df.columns, F.explode(F.array("_value")).alias(name))


def _previous_in_seq_order(df: DataFrame, carry: list[str], block: int = SEQ_BLOCK) -> DataFrame:
    """Adds ``prev_<c>`` for each carried column: the values of the request just
    before in seq order.

    Rows are cut into seq ranges of ``block`` values; inside a range a window
    finds the predecessor, and the first row of a range takes the last row of
    the nearest earlier non-empty range from a small per-range table.
    """
    b = F.floor(F.col("seq") / F.lit(block))
    d = df.withColumn("_blk", b)
    w = Window.partitionBy("_blk").orderBy("seq")
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    d = d.withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy("_blk").agg(F.max_by(F.struct(*carry), F.col("seq")).alias("_last"))
    # One row per non-empty range, far fewer than requests.
    last = last.withColumn("_plast", F.lag("_last").over(Window.orderBy("_blk"))).select("_blk", "_plast")
    d = d.join(last, "_blk", "left")
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_plast")[c]).otherwise(F.col(f"prev_{c}")))
    return d.drop("_blk", "_first", "_plast")


def with_calls(reqs: DataFrame, used_tokens: DataFrame | None = None) -> DataFrame:
    """Adds ``call`` (seq of the first request of the request's token call, null
    without a token) and ``replay`` (an earlier call, or ``used_tokens``, used
    the token).  A call is a maximal run of consecutive requests sharing a token.
    """
    d = _previous_in_seq_order(reqs, ["token"])
    start = F.col("token").isNotNull() & (F.col("prev_token").isNull() | (F.col("prev_token") != F.col("token")))
    d = d.withColumn("_start", F.when(start, F.col("seq")))
    # Requests without a token are most of the log; each gets a key of its own, so they don't meet in one task.
    token = F.coalesce("token", F.concat(F.lit("\x00"), F.col("seq").cast("string")))
    wt = Window.partitionBy(token).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("call", F.when(F.col("token").isNotNull(), F.max("_start").over(wt)))
    first_call = F.min("call").over(Window.partitionBy(token))
    d = d.withColumn("replay", F.col("token").isNotNull() & (F.col("call") > first_call))
    if used_tokens is not None:
        used = used_tokens.select(F.col("token").alias("_used")).distinct().withColumn("_u", F.lit(True))
        d = (d.join(used, d["token"] == used["_used"], "left")
             .withColumn("replay", F.col("replay") | F.coalesce("_u", F.lit(False))).drop("_used", "_u"))
    return d.drop("prev_token", "_start")


# --- order-free results ------------------------------------------------------------


def effective_puts_and_deletes(reqs: DataFrame, actions=("put", "delete")) -> DataFrame:
    """Puts and deletes that take effect, with ``item`` (plain JSON, null for a
    delete).  A put without a readable item (null or malformed attrs) is a
    failed request and is left out."""
    attrs = F.when(F.col("action") == "put", F.col("attrs"))
    r = _computed_once(reqs.filter(F.col("action").isin(*actions)), "item", fd.plain_object(attrs))
    return r.filter((F.col("action") == "delete") | F.col("item").isNotNull())


def last_put_or_delete(reqs: DataFrame, actions=("put", "delete")) -> DataFrame:
    """Per item, the last effective request among ``actions``: target, item_key, action, item, seq."""
    r = effective_puts_and_deletes(reqs, actions)
    last = F.max_by(F.struct("action", "item", "seq"), F.col("seq"))
    return (r.groupBy("target", "item_key").agg(last.alias("_l"))
            .select("target", "item_key", "_l.action", "_l.item", "_l.seq"))


def loaded_items(reqs: DataFrame) -> DataFrame:
    """Items alive after all puts and deletes: target, item_key, item (plain JSON)."""
    return last_put_or_delete(reqs).filter(F.col("action") == "put").select(*ITEM_COLUMNS)


def put_items(reqs: DataFrame) -> DataFrame:
    return last_put_or_delete(reqs, ("put",)).select(*ITEM_COLUMNS)


def typed_attributes(reqs: DataFrame, action: str) -> DataFrame:
    """One row per request of ``action`` and attribute of attrs:
    seq, target, item_key, attribute, typed (the tagged value's JSON text)."""
    r = reqs.filter(F.col("action") == action)
    return r.select("seq", "target", "item_key",
                    F.explode(F.from_json("attrs", "map<string,string>")).alias("attribute", "typed"))


def typed_decode(reqs: DataFrame) -> DataFrame:
    a = typed_attributes(reqs, "put")
    return a.select("seq", "target", "attribute", fd.tag_of(F.col("typed")).alias("tag"),
                    fd.plain_value(F.col("typed")).alias("value"))


def counter_totals(reqs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Loaded numeric value (0 when missing) plus the sum of every add step."""
    added = _computed_once(reqs.filter(F.col("action") == "add"), "named", fd.plain_attributes(F.col("attrs")))
    steps = (added.select("target", "item_key", F.inline("named").alias("attribute", "plain"))
             .withColumn("step", F.col("plain").try_cast("decimal(38,10)")))
    sums = steps.groupBy("target", "item_key", "attribute").agg(
        F.sum("step").alias("total"), F.count(F.lit(1)).alias("steps"))
    cur = loaded.select(F.col("target").alias("_target"), F.col("item_key").alias("_key"), F.from_json("item", "map<string,string>").alias("_m"),
                        F.from_json("item", "map<string,variant>").alias("_typed"))
    # A plain equality would filter null keys first, and decode every key once more for that.
    j = sums.join(cur, (F.col("target") == F.col("_target")) & F.col("item_key").eqNullSafe(F.col("_key")), "left")
    is_text = F.schema_of_variant(F.col("_typed")[F.col("attribute")]) == "STRING"
    start = F.coalesce(F.when(~is_text & F.col("item_key").isNotNull(), F.col("_m")[F.col("attribute")].try_cast("decimal(38,10)")), F.lit(0).cast("decimal(38,10)"))
    return j.select("target", "item_key", "attribute",
                    (start + F.coalesce("total", F.lit(0))).cast("decimal(38,10)").alias("value"), "steps")


def _attribute_changes(reqs: DataFrame, value) -> DataFrame:
    """One row per item that ``reqs`` name, with ``changes``: each named attribute and the
    aggregate ``value`` over its requests (columns ``seq`` and ``plain``).

    Requests whose attributes can't all be read fail and change nothing."""
    read = _computed_once(reqs, "named", fd.plain_attributes(F.col("attrs")))
    named = (read.filter(F.forall("named", lambda x: x["value"].isNotNull()))
             .select("seq", "target", "item_key", F.inline_outer("named").alias("attribute", "plain")))
    return (named.groupBy("target", "item_key", "attribute").agg(value.alias("value"))
            .groupBy("target", "item_key").agg(F.collect_list(F.struct("attribute", "value")).alias("changes")))


def _with_changes(loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """Every item that is loaded or named by a change; the other side's column is null."""
    a = loaded.select("target", "item_key", "item", F.lit(None).cast(changes.schema["changes"].dataType).alias("changes"))
    b = changes.select("target", "item_key", F.lit(None).cast("string").alias("item"), "changes")
    return a.unionByName(b).groupBy("target", "item_key").agg(
        F.max("item").alias("loaded"), F.first("changes", ignorenulls=True).alias("changes"))


def patched_items(reqs: DataFrame, loaded: DataFrame, insert: bool) -> DataFrame:
    """Items after all unconditional sets: ``item`` and whether it is ``changed``.

    The last value of each attribute wins, so no request has to wait for another.  A set
    on a missing item creates it from its key and the set values if ``insert``, else it
    does nothing."""
    sets = reqs.filter((F.col("action") == "set") & F.col("cond").isNull())
    rows = _with_changes(loaded, _attribute_changes(sets, F.max_by("plain", "seq")))
    if not insert:
        rows = rows.filter(F.col("loaded").isNotNull())
    return (rows.withColumn("item", fd.overlaid(F.coalesce("loaded", "item_key"), F.col("changes")))
            .select(*ITEM_COLUMNS, (~F.col("item").eqNullSafe(F.col("loaded"))).alias("changed")))


def counted_items(reqs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Items after all add requests.  Missing items are created from their key; an
    attribute that holds no number, and a step that is none, change nothing."""
    step = F.sum(F.col("plain").try_cast("decimal(38,10)")).cast("string")
    rows = _with_changes(loaded, _attribute_changes(reqs.filter(F.col("action") == "add"), step))
    return rows.select("target", "item_key", fd.stepped(F.coalesce("loaded", "item_key"), F.col("changes")).alias("item"))


def delete_reports(reqs: DataFrame) -> DataFrame:
    """Per delete: 1 when the previous put or delete of its item was a put."""
    r = effective_puts_and_deletes(reqs)
    w = Window.partitionBy("target", "item_key").orderBy("seq")
    prev = F.lag("action").over(w)
    return (r.withColumn("_prev", prev).filter(F.col("action") == "delete")
            .select("seq", "target", "item_key",
                    F.when(F.col("_prev") == "put", 1).otherwise(0).cast("int").alias("deleted")))


# --- the per-item fold --------------------------------------------------------------

FOLD_INPUT = ["phase", "seq", "target", "item_key", "action", "attrs", "cond", "call",
              "call_items", "call_ok"]
FOLD_SCHEMA = ("kind string, target string, item_key string, item string, seq bigint, call bigint, "
               "applied boolean, failed boolean, existed boolean, changed boolean")


def _apply_one(state: dict | None, key: dict, action: str, attrs: dict | None,
               cond: dict | None) -> tuple[dict | None, bool]:
    """One request against one item; returns (new state, failed).  ``state`` is not modified.

    Every action but delete needs attributes; without them the request fails."""
    if action != "delete" and attrs is None:
        return state, True
    if action == "put":
        return dict(attrs or {}), False
    if action == "delete":
        return None, False
    if action == "set":
        if cond:
            if state is None:
                return state, True
            for k, v in cond.items():
                if k not in state or not fd.same(state[k], v):
                    return state, True
        new = dict(key) if state is None else dict(state)
        new.update(attrs or {})
        return new, False
    if action == "add":
        new = dict(key) if state is None else dict(state)
        for k, step in (attrs or {}).items():
            cur = new.get(k, Decimal(0))
            if not isinstance(cur, Decimal) or isinstance(cur, bool) or not isinstance(step, Decimal):
                return state, True
            new[k] = fd.EXACT.add(cur, step)
        return new, False
    if action == "append":
        if state is None:
            return state, True
        new = dict(state)
        for k, vals in (attrs or {}).items():
            if not isinstance(new.get(k), list) or not isinstance(vals, list):
                return state, True
            new[k] = new[k] + vals
        return new, False
    if action == "remove_at":
        if state is None:
            return state, False
        new = dict(state)
        for k, pos in (attrs or {}).items():
            cur = new.get(k)
            if not isinstance(cur, list) or not isinstance(pos, list):
                continue
            drop = {int(p) for p in pos if isinstance(p, Decimal) and p == p.to_integral_value()}
            new[k] = [x for i, x in enumerate(cur) if i not in drop]
        return new, False
    return state, True


class _ItemReplay:
    """Replays one item's requests as they arrive, sorted by (phase, seq).

    It holds only the item's state and the requests of the token call in
    progress, so an item with very many requests streams through a task
    instead of being gathered in memory.  Every request yields one 'request'
    row with the item as it stands after the request (or its call); ``finish``
    yields the 'item' row with the final state (null when the item does not
    exist).  Requests of one token call are applied together or not at all: a
    call on this item only is decided here; a call spanning items commits only
    when ``call_ok`` (its assumed outcome) holds and none of its requests fails
    on this item.  Without ``report`` only 'item' rows are made.
    """

    def __init__(self, first: dict, report: bool = True):
        self.report = report
        self.target, self.item_key = first["target"], first["item_key"]
        self.key = fd.loads(self.item_key) or {}
        self.state = self.base = None
        self.base_taken = False
        self.unit: list[dict] = []

    def _flush(self) -> list[tuple]:
        unit, self.unit = self.unit, []
        call = unit[0]["call"]
        trial, fails, befores = self.state, [], []
        for u in unit:
            befores.append(trial is not None)
            try:
                attrs = fd.untag_object(u["attrs"]) if u["attrs"] is not None else None
                cond = fd.untag_object(u["cond"]) if u["cond"] is not None else None
                trial2, failed = _apply_one(trial, self.key, u["action"], attrs, cond)
            except (ValueError, TypeError):
                trial2, failed = trial, True
            fails.append(failed)
            if not failed:
                trial = trial2
        if call is None:
            commit = True
        else:
            ok = bool(unit[0]["call_ok"]) if unit[0]["call_items"] > 1 else True
            commit = ok and not any(fails)
        if commit:
            self.state = trial
        if not self.report:
            return []
        after = None if self.state is None else fd.dumps(self.state)
        return [("request", self.target, self.item_key, after, u["seq"], call,
                 bool(commit and not f), bool(f), bool(b), None)
                for u, f, b in zip(unit, fails, befores)]

    def feed(self, r: dict) -> list[tuple]:
        out = []
        if self.unit:
            head = self.unit[0]
            if r["call"] is None or r["call"] != head["call"] or r["phase"] != head["phase"]:
                out = self._flush()
        if not self.unit and r["phase"] > 0 and not self.base_taken:
            self.base, self.base_taken = self.state, True
        self.unit.append(r)
        if r["call"] is None:
            out.extend(self._flush())
        return out

    def finish(self) -> list[tuple]:
        out = self._flush() if self.unit else []
        if not self.base_taken:
            self.base = self.state
        state, base = self.state, self.base
        final = None if state is None else fd.dumps(state)
        changed = (state is None) != (base is None) or (state is not None and not fd.same(state, base))
        out.append(("item", self.target, self.item_key, final, None, None, None, None,
                    base is not None, bool(changed)))
        return out


_FOLD_OUT = ["kind", "target", "item_key", "item", "seq", "call", "applied", "failed", "existed", "changed"]


def _records(batch: pd.DataFrame) -> list[dict]:
    cols = {c: batch[c].tolist() for c in FOLD_INPUT}
    for c in ("call",):
        cols[c] = [None if v is None or v != v else int(v) for v in cols[c]]
    return [dict(zip(FOLD_INPUT, vals)) for vals in zip(*(cols[c] for c in FOLD_INPUT))]


def _fold_partition(batches, report: bool = True):
    """Walk a partition sorted by (target, item_key, phase, seq) and replay each
    item in turn; an item cut by an Arrow batch boundary simply continues."""
    current = None
    for b in batches:
        out = []
        for r in _records(b):
            if current is not None and (r["target"] != current.target or r["item_key"] != current.item_key):
                out.extend(current.finish())
                current = None
            if current is None:
                current = _ItemReplay(r, report)
            out.extend(current.feed(r))
        if out:
            yield pd.DataFrame(out, columns=_FOLD_OUT)
    if current is not None:
        yield pd.DataFrame(current.finish(), columns=_FOLD_OUT)


def fold_items(rows: DataFrame, report: bool = True) -> DataFrame:
    """Shuffle by item and replay every item's requests (columns ``FOLD_INPUT``).

    One hash shuffle on the item key; each task sorts its rows by item, phase
    and seq and replays the items one after another.  ``report`` adds a row for each
    request with the whole item after it, which costs far more than the final items."""
    r = (rows.select(*FOLD_INPUT).repartition("target", "item_key")
         .sortWithinPartitions("target", "item_key", "phase", "seq"))
    return r.mapInPandas(lambda batches: _fold_partition(batches, report), FOLD_SCHEMA)


def fold_rows(reqs: DataFrame, phase: int) -> DataFrame:
    """Requests as fold input for one phase, outside token calls."""
    return reqs.select(F.lit(phase).alias("phase"), "seq", "target", "item_key", "action", "attrs", "cond",
                       F.lit(None).cast("bigint").alias("call"), F.lit(1).alias("call_items"),
                       F.lit(True).alias("call_ok"))


def items_as_puts(items: DataFrame, phase: int = 0) -> DataFrame:
    """Existing items (plain JSON) as fold input that recreates them."""
    return items.select(F.lit(phase).alias("phase"), F.lit(-1).cast("bigint").alias("seq"), "target", "item_key",
                        F.lit("put").alias("action"), fd.typed_object(F.col("item")).alias("attrs"),
                        F.lit(None).cast("string").alias("cond"), F.lit(None).cast("bigint").alias("call"),
                        F.lit(1).alias("call_items"), F.lit(True).alias("call_ok"))


def final_items(folded: DataFrame) -> DataFrame:
    return (folded.filter((F.col("kind") == "item") & F.col("item").isNotNull())
            .select(*ITEM_COLUMNS))


# --- whole change log with token calls ----------------------------------------------


def change_log_input(reqs: DataFrame, used_tokens: DataFrame | None = None) -> DataFrame:
    """Requests with their call, replay flag and the number of items each call touches."""
    c = with_calls(reqs, used_tokens)
    items_per_call = (c.filter(F.col("call").isNotNull())
                      .groupBy("call").agg(F.count_distinct("target", "item_key").alias("call_items")))
    return _join_call(c, items_per_call).withColumn("call_items", F.coalesce("call_items", F.lit(1)))


def _join_call(reqs: DataFrame, by_call: DataFrame) -> DataFrame:
    """Left join on ``call``; requests outside a call match nothing and spread by their seq."""
    key = F.coalesce("call", -F.col("seq") - 1)
    return (reqs.withColumn("_call", key).join(by_call.withColumnRenamed("call", "_call"), "_call", "left")
            .drop("_call"))


def settle_calls(spark, calls_in: DataFrame, base: DataFrame | None, checkpoint):
    """Fold all items until the assumed outcomes of multi-item calls stop changing.

    ``calls_in``: change_log_input rows.  ``base``: items to start from, or None.
    Returns the folded DataFrame of the last pass (already materialized).
    """
    live = calls_in.filter(~F.col("replay"))
    multi = live.filter(F.col("call_items") > 1).select("call").distinct()
    status = checkpoint(multi.withColumn("call_ok", F.lit(True)))
    rows = live.select(F.lit(1).alias("phase"), "seq", "target", "item_key", "action", "attrs", "cond",
                       "call", "call_items")
    passes = 0
    while True:
        passes += 1
        inp = (_join_call(rows, status)
               .withColumn("call_ok", F.coalesce("call_ok", F.lit(True))).select(*FOLD_INPUT))
        if base is not None:
            inp = inp.unionByName(items_as_puts(base, 0))
        folded = checkpoint(fold_items(inp))
        new = (folded.filter((F.col("kind") == "request") & F.col("call").isNotNull())
               .join(multi, "call").groupBy("call").agg((~F.bool_or("failed")).alias("call_ok")))
        new = checkpoint(new)
        diff = (status.join(new.withColumnRenamed("call_ok", "_n"), "call")
                .filter(F.col("call_ok") != F.col("_n")).limit(1).count())
        if diff == 0:
            return folded, passes
        status = new


def open_call(calls_in: DataFrame) -> DataFrame:
    """The requests of the call at the very end of the log, which later requests may
    continue; nothing when the last request has no token."""
    last = calls_in.agg(F.max_by("call", "seq").alias("call"))
    return calls_in.join(last, "call", "left_semi")


def items_before(folded: DataFrame, call: DataFrame) -> DataFrame:
    """The items that a last call touches, as they stood before it; ``item`` is null for
    those that didn't exist."""
    touched = call.select("target", "item_key").distinct()
    earlier = (folded.filter(F.col("kind") == "request").join(call.select("seq"), "seq", "left_anti")
               .join(touched, ["target", "item_key"], "left_semi").groupBy("target", "item_key")
               .agg(F.max_by(F.struct("item"), "seq").alias("_s")))
    return touched.join(earlier, ["target", "item_key"], "left").select("target", "item_key", "_s.item")


# --- positions in a global order ------------------------------------------------------


def global_positions(df: DataFrame, order: list[str], checkpoint, partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (0-based) in ascending ``order`` without a
    single-partition window: rows are range-partitioned and sorted, the
    per-partition row counts (one number per partition) give each partition's
    offset, and every task numbers its own rows from there."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = checkpoint(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    counts = dict(part.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, acc = {}, 0
    for p in range(part.rdd.getNumPartitions()):
        offsets[p] = acc
        acc += counts.get(p, 0)
    schema = part.schema.add("position", "long")

    def number(index, rows):
        pos = offsets.get(index, 0)
        for r in rows:
            yield (*r, pos)
            pos += 1

    return spark.createDataFrame(part.rdd.mapPartitionsWithIndex(number, preservesPartitioning=True), schema)
