"""Keyed-document queries, ``fn(spark, data_dir, ...)``, over the write-request log.

Items of the four tables (catalog, forum, thread, reply) are never stored by
the source; every query rebuilds what it needs from ``doc_requests``:

* loads, puts, patches, counters, deletes and ``doc_typed_decode`` are order-free
  aggregations;
* compare-and-set and list edits fold each item's requests on top of the loaded items;
* ``doc_apply_changes`` replays the whole log with token calls and keeps its
  state in a versioned folder, so a rerun applies only requests it has not seen;
* the read queries filter, rank and page the final items of the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.documents import number_value, text_value, typed_row
from cartwheel.operators import documents as ops
from cartwheel.operators import forums
from cartwheel.session import checkpoint_root, scratch_path
from cartwheel.sources.documents import append_documents, floats_to_decimal, typed_documents
from cartwheel.sources.tables import read_table


REQUEST_COLUMNS = ["seq", "token", "target", "action", "item_key", "attrs", "cond"]


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_requests(read_table(spark, base, "doc_requests"))


def _checkpointer(spark: SparkSession):
    checkpoint_root(spark)
    return lambda df: df.checkpoint(eager=True)


def doc_typed_decode(spark: SparkSession, base: str) -> DataFrame:
    return ops.typed_decode(_requests(spark, base))


def doc_load_items(spark: SparkSession, base: str) -> DataFrame:
    return ops.loaded_items(_requests(spark, base))


def doc_put_items(spark: SparkSession, base: str) -> DataFrame:
    return ops.put_items(_requests(spark, base))


def _fold_on_loaded(spark: SparkSession, base: str, which, report: bool = False) -> DataFrame:
    reqs = _requests(spark, base)
    loaded = ops.loaded_items(reqs)
    rows = ops.items_as_puts(loaded, 0).unionByName(ops.fold_rows(which(reqs), 1))
    return _checkpointer(spark)(ops.fold_items(rows, report))


def doc_patch_existing(spark: SparkSession, base: str) -> DataFrame:
    """Unconditional sets on existing items only; ``changed`` compares with the loaded item."""
    reqs = _requests(spark, base)
    return ops.patched_items(reqs, ops.loaded_items(reqs), insert=False)


def doc_patch_or_insert(spark: SparkSession, base: str) -> DataFrame:
    """Unconditional sets; a set on a missing item creates it from its key and the set values."""
    reqs = _requests(spark, base)
    return ops.patched_items(reqs, ops.loaded_items(reqs), insert=True)


def _write_items(items: DataFrame, output_dir: str) -> None:
    """One Parquet folder per target (``target=<name>``), replacing earlier output."""
    items.select(*ops.ITEM_COLUMNS).write.mode("overwrite").partitionBy("target").parquet(output_dir)


def _read_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """Items written by ``_write_items``, which may be none."""
    return spark.read.schema("target string, item_key string, item string").parquet(output_dir).select(*ops.ITEM_COLUMNS)


def doc_conditional_update(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Compare-and-set requests in order; each applies only when every condition
    attribute holds its value at that moment.  Writes the updated item tables."""
    cas = lambda r: r.filter((F.col("action") == "set") & F.col("cond").isNotNull())
    folded = _fold_on_loaded(spark, base, cas, report=True)
    _write_items(ops.final_items(folded), output_dir or scratch_path(spark, "doc_cas_items"))
    return (folded.filter((F.col("kind") == "request") & (F.col("seq") >= 0))
            .select("seq", "target", "item_key", "applied", F.col("item").alias("value_after")))


def doc_list_append(spark: SparkSession, base: str) -> DataFrame:
    return ops.final_items(_fold_on_loaded(spark, base, lambda r: r.filter(F.col("action") == "append")))


def doc_list_remove_at(spark: SparkSession, base: str) -> DataFrame:
    return ops.final_items(_fold_on_loaded(spark, base, lambda r: r.filter(F.col("action") == "remove_at")))


def doc_counter_add(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Exact counter totals (loaded value plus every step).  The updated item
    tables, with missing items created, are written to ``output_dir``."""
    reqs = _requests(spark, base)
    loaded = ops.loaded_items(reqs)
    _write_items(ops.counted_items(reqs, loaded), output_dir or scratch_path(spark, "doc_counter_items"))
    return ops.counter_totals(reqs, loaded)


def doc_delete_by_key(spark: SparkSession, base: str) -> DataFrame:
    return ops.delete_reports(_requests(spark, base))


# --- the whole log -------------------------------------------------------------------------


def _settled(spark: SparkSession, base: str):
    reqs = _requests(spark, base)
    calls = _checkpointer(spark)(ops.change_log_input(reqs))
    folded, _ = ops.settle_calls(spark, calls, None, _checkpointer(spark))
    return calls, folded


def final_items(spark: SparkSession, base: str) -> DataFrame:
    """Items after every request of the log, token calls included."""
    return ops.final_items(_settled(spark, base)[1])


def doc_transaction_groups(spark: SparkSession, base: str) -> DataFrame:
    calls, folded = _settled(spark, base)
    runs = (calls.filter(F.col("call").isNotNull()).groupBy("token", "call", "replay")
            .agg(F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("requests")))
    failed = (folded.filter((F.col("kind") == "request") & F.col("call").isNotNull())
              .groupBy("call").agg(F.bool_or("failed").alias("_failed")))
    status = (F.when(F.col("replay"), F.lit("replayed"))
              .when(F.coalesce("_failed", F.lit(False)), F.lit("failed")).otherwise(F.lit("applied")))
    return runs.join(failed, "call", "left").select(
        "token", F.col("call").alias("first_seq"), "last_seq", "requests", status.alias("status"))


def _latest_version(spark: SparkSession, state_dir: str) -> int:
    """Highest committed version under ``state_dir`` (0 when there is none).

    A version folder counts only when its last written part, ``tokens``, holds
    the ``_SUCCESS`` marker of a finished Spark write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return 0
    best = 0
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "tokens/_SUCCESS")
            if fs.exists(marker):
                best = max(best, int(name[2:]))
    return best


def apply_requests(spark: SparkSession, requests: DataFrame, state_dir: str) -> DataFrame:
    """Apply every request not applied before, commit a new state version and return its items.

    ``state_dir/v=N`` holds ``items`` (one folder per target), ``seqs`` (every applied
    seq), ``open_call`` and ``before_call`` (see below) and ``tokens`` (every token a call
    has used).  A run reads the latest committed version, drops requests whose seq it
    already holds, treats calls with a known token as replays, and writes version N+1;
    an interrupted run leaves no marker and is simply repeated.  Without new requests
    nothing is written.  New requests come after the applied ones in seq order.

    The last call of the log may go on in the next run.  It is applied, but its requests
    are kept as the open call together with the items it touched as they were before.
    The next run puts those items back and applies the call again as a whole.
    """
    ckpt = _checkpointer(spark)
    v = _latest_version(spark, state_dir)
    here, nxt = f"{state_dir}/v={v}", f"{state_dir}/v={v + 1}"
    reqs = ops.distinct_requests(requests)
    items = seqs = tokens = None
    if v:
        items = _read_items(spark, f"{here}/items")
        seqs, tokens = spark.read.parquet(f"{here}/seqs"), spark.read.parquet(f"{here}/tokens")
        reqs = ckpt(reqs.select(*REQUEST_COLUMNS).join(seqs, "seq", "left_anti"))
        if reqs.isEmpty():
            return items
        reqs = reqs.unionByName(spark.read.parquet(f"{here}/open_call"))
        before = spark.read.parquet(f"{here}/before_call")
        items = items.join(before, ["target", "item_key"], "left_anti").unionByName(before.filter("item is not null"))
    calls = ckpt(ops.change_log_input(reqs, tokens))
    folded, _ = ops.settle_calls(spark, calls, items, ckpt)
    last = ckpt(ops.open_call(calls))

    _write_items(ops.final_items(folded), f"{nxt}/items")
    all_seqs = calls.select("seq")
    used = calls.join(last, "seq", "left_anti").filter(F.col("token").isNotNull()).select("token")
    if v:
        all_seqs, used = all_seqs.unionByName(seqs), used.unionByName(tokens)
    all_seqs.distinct().write.mode("overwrite").parquet(f"{nxt}/seqs")
    last.select(*REQUEST_COLUMNS).write.mode("overwrite").parquet(f"{nxt}/open_call")
    ops.items_before(folded, last).write.mode("overwrite").parquet(f"{nxt}/before_call")
    used.distinct().write.mode("overwrite").parquet(f"{nxt}/tokens")
    return _read_items(spark, f"{nxt}/items")


def doc_apply_changes(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """The items after the whole write log; a rerun with the same ``state_dir`` applies only new requests."""
    return apply_requests(spark, read_table(spark, base, "doc_requests"), state_dir or scratch_path(spark, "doc_state"))


def doc_apply_changes_incremental(spark: SparkSession, base: str, cut: int | None = None,
                                  state_dir: str | None = None) -> DataFrame:
    """The same items from two runs that share only the saved state: requests with seq up
    to ``cut`` (about half of them when not given), then the later ones."""
    state_dir = state_dir or scratch_path(spark, "doc_state")
    log = read_table(spark, base, "doc_requests")
    if cut is None:
        cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0] or 0
    apply_requests(spark, log.filter(F.col("seq") <= cut), state_dir)
    return apply_requests(spark, log.filter(F.col("seq") > cut), state_dir)


# --- reads over the final items ------------------------------------------------------------


def _attrs(items: DataFrame, target: str) -> DataFrame:
    return items.filter(F.col("target") == target).select(F.parse_json("item").alias("v"))


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return _attrs(final_items(spark, base), "catalog")


def _replies(spark: SparkSession, base: str) -> DataFrame:
    r = _attrs(final_items(spark, base), "reply")
    return r.select(text_value("Id").alias("Id"), text_value("ReplyDateTime").alias("ReplyDateTime"),
                    text_value("Message").alias("Message"), text_value("PostedBy").alias("PostedBy"))


def doc_forum_recount(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Stored thread, message and reply counters against the items themselves.

    The forum and thread tables with corrected counters are written to ``output_dir``."""
    items = _checkpointer(spark)(final_items(spark, base))
    counters = _checkpointer(spark)(forums.recount(items))
    _write_items(forums.corrected(items, counters), output_dir or scratch_path(spark, "doc_recounted"))
    return counters


def doc_lookup_by_key(spark: SparkSession, base: str, ids: list[int] | None = None) -> DataFrame:
    """Catalog items for a list of Id numbers (every item when ``ids`` is None)."""
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Title").alias("Title"),
                                     number_value("Price", "decimal(10,2)").alias("Price"))
    if ids is None:
        return c.filter(F.col("Id").isNotNull())
    keys = spark.createDataFrame([(int(i),) for i in ids], "Id bigint").distinct()
    return c.join(keys, "Id", "left_semi")


def _busiest_thread(replies: DataFrame) -> str | None:
    top = (replies.groupBy("Id").count().orderBy(F.desc("count"), F.asc("Id")).limit(1).collect())
    return top[0]["Id"] if top else None


def _thread_positions(spark: SparkSession, replies: DataFrame) -> DataFrame:
    pos = ops.global_positions(replies, ["ReplyDateTime"], _checkpointer(spark))
    return pos.select((F.col("position") + 1).cast("int").alias("position"),
                      "Id", "ReplyDateTime", "Message", "PostedBy")


def doc_query_partition(spark: SparkSession, base: str, thread_id: str | None = None) -> DataFrame:
    """Replies of one thread (the one with most replies when not given) in time order.

    Positions are numbered by range partitions, so even a very busy thread is
    never sorted in one task."""
    r = _replies(spark, base)
    tid = thread_id if thread_id is not None else _busiest_thread(r)
    return _thread_positions(spark, r.filter(F.col("Id") == F.lit(tid)))


def doc_query_sort_range(spark: SparkSession, base: str, thread_id: str | None = None,
                         after: str = "2024-01-01T12:00:00") -> DataFrame:
    r = _replies(spark, base)
    tid = thread_id if thread_id is not None else _busiest_thread(r)
    return _thread_positions(spark, r.filter((F.col("Id") == F.lit(tid)) & (F.col("ReplyDateTime") > F.lit(after))))


def doc_query_filter_counts(spark: SparkSession, base: str, posted_by: str = "member_ana") -> DataFrame:
    r = _replies(spark, base).filter(F.col("Id").isNotNull())
    return r.groupBy("Id").agg(F.count(F.lit(1)).alias("scanned"),
                               F.count_if(F.col("PostedBy") == F.lit(posted_by)).alias("returned"))


def doc_first_last_per_key(spark: SparkSession, base: str) -> DataFrame:
    r = _replies(spark, base).filter(F.col("Id").isNotNull())
    return r.groupBy("Id").agg(
        F.min("ReplyDateTime").alias("first_time"), F.min_by("PostedBy", "ReplyDateTime").alias("first_by"),
        F.max("ReplyDateTime").alias("last_time"), F.max_by("PostedBy", "ReplyDateTime").alias("last_by"))


def doc_keyset_pages(spark: SparkSession, base: str, page_size: int = 100,
                     posted_by: str = "member_ana") -> DataFrame:
    """Pages of ``page_size`` replies in (Id, ReplyDateTime) order, filtered after the cut."""
    r = _replies(spark, base).select("Id", "ReplyDateTime", "PostedBy")
    pos = ops.global_positions(r, ["Id", "ReplyDateTime"], _checkpointer(spark))
    return (pos.filter(F.col("PostedBy") == F.lit(posted_by))
            .select(F.floor(F.col("position") / F.lit(page_size)).cast("int").alias("page"),
                    "Id", "ReplyDateTime", "PostedBy"))


def doc_filter_compare(spark: SparkSession, base: str, min_threads: int = 10, min_views: int = 100) -> DataFrame:
    f = _attrs(final_items(spark, base), "forum").select(
        text_value("Name").alias("Name"), number_value("Threads", "bigint").alias("Threads"), number_value("Views", "bigint").alias("Views"))
    return f.filter((F.col("Threads") >= min_threads) & (F.col("Views") >= min_views))


def doc_filter_between(spark: SparkSession, base: str, low: str = "10", high: str = "50") -> DataFrame:
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Title").alias("Title"),
                                     number_value("Price", "decimal(38,10)").alias("_p"))
    lo, hi = F.lit(low).cast("decimal(38,10)"), F.lit(high).cast("decimal(38,10)")
    return c.filter(F.col("_p").between(lo, hi)).select("Id", "Title", F.col("_p").cast("decimal(10,2)").alias("Price"))


def doc_filter_regex(spark: SparkSession, base: str, pattern: str = "bike") -> DataFrame:
    """Unanchored match ignoring case for every Unicode letter ((?iu), not (?i))."""
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Title").alias("Title"))
    return c.filter(F.col("Title").rlike("(?iu)" + pattern))


def doc_filter_prefix(spark: SparkSession, base: str, prefix: str = "Royal") -> DataFrame:
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Title").alias("Title"))
    return c.filter(F.col("Title").startswith(F.lit(prefix)))


def doc_filter_contains(spark: SparkSession, base: str, text: str = "display") -> DataFrame:
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Description").alias("Description"))
    return c.filter(F.col("Description").contains(F.lit(text)))


def doc_filter_equals(spark: SparkSession, base: str, category: str = "Bicycle") -> DataFrame:
    c = _catalog(spark, base).select(number_value("Id", "bigint").alias("Id"), text_value("Title").alias("Title"),
                                     text_value("ProductCategory").alias("ProductCategory"))
    return c.filter(F.col("ProductCategory") == F.lit(category))


def doc_export_documents(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Write one JSON-lines folder per target (``target=<name>``), one plain
    object per item, and report items and distinct attribute names per target."""
    items = _checkpointer(spark)(final_items(spark, base))
    out = output_dir or scratch_path(spark, "doc_export")
    items.select("target", "item").write.mode("overwrite").partitionBy("target").text(out)
    names = items.select("target", F.explode(F.json_object_keys("item")).alias("attribute"))
    counts = items.groupBy("target").agg(F.count(F.lit(1)).alias("items"))
    attrs = names.groupBy("target").agg(F.count_distinct("attribute").alias("attributes"))
    return counts.join(attrs, "target", "left").select(
        "target", "items", F.coalesce("attributes", F.lit(0)).cast("bigint").alias("attributes"))


def read_exported(spark: SparkSession, output_dir: str) -> DataFrame:
    """Exported documents back as (target, item)."""
    return spark.read.text(output_dir).select("target", F.col("value").alias("item"))


def doc_catalog_scan(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Sparse item scan: export the final items and read the catalog documents
    back as one table whose columns are the union of all item attributes
    (absent attributes are null; numbers are exact decimals)."""
    from cartwheel.sources.documents import read_json_documents

    out = output_dir or scratch_path(spark, "doc_catalog_export")
    doc_export_documents(spark, base, out)
    return read_json_documents(spark, f"{out}/target=catalog")


def product_typed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The products table as typed JSON documents, ready to be put into a keyed table."""
    products = read_table(spark, base, "products")
    return products.select("productCode", typed_row(products.schema).alias("attrs"))


def catalog_collection(spark: SparkSession, base: str) -> DataFrame:
    """Product lines and products as one collection; a field that a document lacks is null."""
    return append_documents(read_table(spark, base, "product_lines").drop("image"), read_table(spark, base, "products"))


def part_exact_prices(spark: SparkSession, base: str) -> DataFrame:
    """Parts with their floating-point price as the exact decimal that its text shows."""
    exact, _ = floats_to_decimal(read_table(spark, base, "part").select("p_partkey", "p_name", "p_retailprice"))
    return exact


def catalog_document_load(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Two product lists with different fields as one collection of typed documents.

    Written below ``output_dir``: ``documents`` (one folder per list) and ``rejected``,
    the rows of each list that hold NaN or an infinity, which documents can't.
    """
    out = output_dir or scratch_path(spark, "catalog_documents")
    for source, key in (("products", "productCode"), ("part", "p_partkey")):
        documents, rejected = typed_documents(read_table(spark, base, source), [key])
        documents.write.mode("overwrite").parquet(f"{out}/documents/source={source}")
        rejected.write.mode("overwrite").parquet(f"{out}/rejected/{source}")
    return spark.read.parquet(f"{out}/documents").select("source", "item_key", "item")


CATALOG_COLLECTION_SQL = """
SELECT * EXCLUDE (image) FROM product_lines UNION ALL BY NAME SELECT * FROM products
"""

PART_EXACT_PRICES_SQL = """
SELECT p_partkey, p_name, CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(38, 10)) AS p_retailprice FROM part
"""
