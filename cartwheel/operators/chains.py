"""Following ``next`` links between stored pages, for many chains at once.

Pages are rows keyed by (scope..., url) with a ``next_url`` and an item count.
All chains of all scopes advance together, and the distance doubles each round:
every page knows the page ``distance`` links ahead, so the pages a chain has
reached lead to as many new ones.  A chain of n pages takes about log2(n) rounds.
A chain stops at a url without a stored page, at a null ``next_url`` or at a url
it already visited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def follow_links(starts: DataFrame, pages: DataFrame, chain_cols: list[str],
                 scope_cols: list[str]) -> DataFrame:
    """Walk every chain from its start url.

    ``starts``: chain_cols + scope_cols + ``url``.
    ``pages``: scope_cols + ``url``, ``next_url``, ``n_items`` (one row per url).
    Returns chain_cols + scope_cols + ``url``, ``page`` (0-based step) and
    ``base`` (number of items on earlier pages of the chain).
    """
    checkpoint_root(starts.sparkSession)
    cols = list(dict.fromkeys(chain_cols + scope_cols))
    # Materialized once, so the rounds do not parse the responses again.
    pages = pages.select(*scope_cols, "url", "next_url", "n_items").checkpoint()
    stored = pages.select(*scope_cols, "url")
    jumps = (pages.join(stored.withColumnRenamed("url", "next_url"), scope_cols + ["next_url"])
             .select(*scope_cols, "url", F.col("next_url").alias("ahead"), F.col("n_items").alias("items")))
    reached = (starts.select(*cols, "url").join(stored, scope_cols + ["url"])
               .select(*cols, "url", F.lit(0).alias("page"), F.lit(0).cast("bigint").alias("base")).checkpoint())
    count, distance = reached.count(), 1
    while True:
        further = (reached.join(jumps, scope_cols + ["url"])
                   .select(*cols, F.col("ahead").alias("url"), (F.col("page") + distance).alias("page"),
                           (F.col("base") + F.col("items")).alias("base")))
        # A url met again, in a circle of links, keeps its first place.
        reached = (reached.unionByName(further).groupBy(*cols, "url")
                   .agg(F.min(F.struct("page", "base")).alias("at")).select(*cols, "url", "at.*").checkpoint())
        before, count = count, reached.count()
        if count == before:
            return reached
        second = jumps.select(*scope_cols, F.col("url").alias("ahead"), F.col("ahead").alias("beyond"),
                              F.col("items").alias("more"))
        jumps = (jumps.join(second, scope_cols + ["ahead"])
                 .select(*scope_cols, "url", F.col("beyond").alias("ahead"),
                         (F.col("items") + F.col("more")).alias("items")).checkpoint())
        distance *= 2
