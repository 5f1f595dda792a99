"""Counters of forum items recounted from the threads and replies themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.documents import number_value, overlaid, text_value


def _keys(items: DataFrame, target: str, *names: str) -> DataFrame:
    """Items of one table with the named key attributes and the item itself as a variant."""
    return (items.filter(F.col("target") == target).withColumn("k", F.parse_json("item_key"))
            .select("target", "item_key", F.parse_json("item").alias("v"), *[text_value(n, "k").alias(n) for n in names]))


def recount(items: DataFrame) -> DataFrame:
    """``stored``, ``counted`` and their ``drift`` for each counter of a forum or thread.

    A reply belongs to the thread whose forum name, "#" and subject make up its Id; a
    thread belongs to the forum it names.  Replies are counted by Id before they meet
    their threads, and threads by name before they meet their forum, so a busy forum is
    added up in many tasks.  A counter that is missing or no number is null in ``stored``.
    """
    replies = _keys(items, "reply", "Id").groupBy("Id").agg(F.count("*").alias("Replies"))
    threads = (_keys(items, "thread", "ForumName", "Subject").withColumn("Id", F.concat("ForumName", F.lit("#"), "Subject"))
               .join(replies, "Id", "left").fillna(0, "Replies"))
    sums = threads.groupBy(F.col("ForumName").alias("Name")).agg(F.count("*").alias("Threads"), F.sum("Replies").alias("Messages"))
    forums = _keys(items, "forum", "Name").join(sums, "Name", "left").fillna(0, ["Threads", "Messages"])

    def counters(owners: DataFrame, *names: str) -> DataFrame:
        rows = [F.struct(F.lit(n).alias("attribute"), number_value(n, "decimal(38,10)").alias("stored"), F.col(n).alias("counted"))
                for n in names]
        return owners.select("target", "item_key", F.explode(F.array(*rows)).alias("c")).select("target", "item_key", "c.*")

    drift = F.col("counted") - F.coalesce("stored", F.lit(0))
    return (counters(threads, "Replies").unionByName(counters(forums, "Threads", "Messages"))
            .withColumn("drift", drift.cast("decimal(38,10)")))


def corrected(items: DataFrame, counters: DataFrame) -> DataFrame:
    """Forum and thread items that hold the counted values."""
    changes = (counters.groupBy("target", "item_key")
               .agg(F.collect_list(F.struct("attribute", F.col("counted").cast("string").alias("value"))).alias("changes")))
    return (items.join(changes, ["target", "item_key"])
            .select("target", "item_key", overlaid("item", "changes").alias("item")))
