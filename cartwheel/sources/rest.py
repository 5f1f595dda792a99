"""Assembling crawls of a paginated music-catalog API from stored responses.

Every HTTP response of every crawl is a row: response_id, run_id,
requested_at, endpoint ('new_releases' or 'album_tracks'), url, parent_id,
status, body (JSON text).  Failed responses (expired token, rate limit, server
error) precede a retry of the same url and add nothing; for each url the latest
successful response counts.

Release pages carry ``{albums: {href, items, limit, next, offset, previous,
total}}``; track pages carry ``{items, next}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.chains import follow_links

ARTISTS = "array<struct<id:string,name:string>>"
ALBUM_ITEM = ("struct<id:string,name:string,album_type:string,release_date:string,"
              f"total_tracks:int,artists:{ARTISTS}>")
ALBUM_COLUMNS = ["album_name", "album_type", "release_date", "total_tracks"]
RELEASES_BODY = (f"struct<albums:struct<href:string,items:array<{ALBUM_ITEM}>,limit:int,"
                 "next:string,offset:int,previous:string,total:int>>")
TRACK_ITEM = ("struct<id:string,name:string,track_number:int,disc_number:int,"
              "duration_ms:bigint,explicit:boolean>")
TRACKS_BODY = f"struct<items:array<{TRACK_ITEM}>,next:string>"


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def _latest(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest response per key, by requested_at then response_id."""
    order = F.struct("requested_at", "response_id")
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select(*keys, "r.*"))


def release_pages(responses: DataFrame) -> DataFrame:
    """Parsed successful release pages: run_id, url, requested_at, response_id, albums."""
    return (_ok(responses, "new_releases")
            .select("run_id", "url", "requested_at", "response_id",
                    F.from_json("body", RELEASES_BODY).alias("b"))
            .select("run_id", "url", "requested_at", "response_id", F.col("b.albums").alias("albums")))


def release_offset_scan(responses: DataFrame) -> DataFrame:
    """Album list of each crawl from offset-paged responses (latest per offset)."""
    return release_listings(responses).select("run_id", "position", "album_id", *ALBUM_COLUMNS)


def release_listings(responses: DataFrame) -> DataFrame:
    """The album lists with each album's artists and the response that it was listed in."""
    pages = release_pages(responses).withColumn("offset", F.col("albums.offset"))
    latest = _latest(pages.filter(F.col("offset").isNotNull()), ["run_id", "offset"],
                     ["albums", "requested_at", "response_id"])
    items = latest.select("run_id", "offset", "requested_at", "response_id", F.col("albums.total").alias("total"),
                          F.posexplode("albums.items").alias("i", "item"))
    return (items.withColumn("position", (F.col("offset") + F.col("i")).cast("int"))
            .filter(F.col("position") < F.col("total"))
            .select("run_id", "position", F.col("item.id").alias("album_id"),
                    F.col("item.name").alias("album_name"), F.col("item.album_type").alias("album_type"),
                    F.col("item.release_date").alias("release_date"),
                    F.col("item.total_tracks").alias("total_tracks"),
                    F.coalesce("item.artists", F.array().cast(ARTISTS)).alias("artists"), "requested_at", "response_id"))


def merged_albums(listings: DataFrame) -> DataFrame:
    """One row per album over all crawls, as its latest listing describes it, with the
    number of crawls that list it and the place of that listing (``listed``)."""
    place = F.struct("requested_at", "response_id", "position")
    latest = F.max_by(F.struct(*ALBUM_COLUMNS, "artists", place.alias("listed")), place)
    return (listings.filter(F.col("album_id").isNotNull()).groupBy("album_id", "run_id").agg(latest.alias("a"))
            .groupBy("album_id").agg(F.max_by("a", "a.listed").alias("a"), F.count("*").alias("runs"))
            .select("album_id", "a.*", "runs"))


def merged_artists(albums: DataFrame) -> DataFrame:
    """The artists of the albums, each once, named as in the latest listing."""
    return (albums.select("listed", F.inline("artists")).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by("name", "listed").alias("name")))


def merged_tracks(tracks: DataFrame) -> DataFrame:
    """The tracks of all crawls, each once, as the crawl with the highest run_id gives them."""
    fields = ["track_name", "track_number", "disc_number", "duration_ms", "explicit"]
    return (tracks.filter(F.col("track_id").isNotNull()).groupBy("track_id")
            .agg(F.max_by(F.struct(*fields), F.struct("run_id", "album_id", "position")).alias("t")).select("track_id", "t.*"))

def release_cursor_scan(responses: DataFrame) -> DataFrame:
    """Album list of each crawl reached by following ``albums.next`` from offset 0."""
    per_url = _latest(release_pages(responses), ["run_id", "url"], ["albums"])
    pages = per_url.select("run_id", "url", F.col("albums.next").alias("next_url"),
                           F.coalesce(F.size("albums.items"), F.lit(0)).cast("bigint").alias("n_items"))
    starts = (release_pages(responses).filter(F.col("albums.offset") == 0)
              .groupBy("run_id")
              .agg(F.max_by("url", F.struct("requested_at", "response_id")).alias("url")))
    walked = follow_links(starts, pages, [], ["run_id"])
    items = (walked.join(per_url, ["run_id", "url"])
             .select("run_id", "page", F.col("albums.offset").alias("offset"),
                     F.posexplode("albums.items").alias("i", "item")))
    return items.select("run_id", F.col("page").cast("int").alias("page"),
                        (F.col("offset") + F.col("i")).cast("int").alias("position"),
                        F.col("item.id").alias("album_id"))


def _url_offset(url_col: str = "url"):
    return F.regexp_extract(F.col(url_col), r"[?&]offset=([0-9]+)", 1)


def album_tracks_fanout(responses: DataFrame, albums: DataFrame | None = None) -> DataFrame:
    """Every track of every album listed in a crawl, across the track pages.

    Parents are the distinct (run_id, album_id) of the release list; each
    album's chain starts at its latest successful page with offset 0 and
    follows ``next`` within the same run.
    """
    if albums is None:
        albums = release_offset_scan(responses)
    parents = albums.select("run_id", "album_id").distinct()
    ok = (_ok(responses, "album_tracks")
          .select("run_id", "url", "parent_id", "requested_at", "response_id",
                  F.from_json("body", TRACKS_BODY).alias("b")))
    per_url = _latest(ok, ["run_id", "url"], ["parent_id", "b"])
    pages = per_url.select("run_id", "url", F.col("b.next").alias("next_url"),
                           F.coalesce(F.size("b.items"), F.lit(0)).cast("bigint").alias("n_items"))
    firsts = (ok.filter(_url_offset() == "0")
              .groupBy("run_id", F.col("parent_id").alias("album_id"))
              .agg(F.max_by("url", F.struct("requested_at", "response_id")).alias("url")))
    starts = parents.join(firsts, ["run_id", "album_id"])
    walked = follow_links(starts, pages, ["album_id"], ["run_id"])
    items = (walked.join(per_url.select("run_id", "url", "b"), ["run_id", "url"])
             .select("run_id", "album_id", "page", "base", F.posexplode("b.items").alias("i", "t")))
    return items.select("run_id", "album_id", (F.col("base") + F.col("i")).cast("int").alias("position"),
                        F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name"),
                        F.col("t.track_number").alias("track_number"),
                        F.col("t.disc_number").alias("disc_number"),
                        F.col("t.duration_ms").alias("duration_ms"),
                        F.col("t.explicit").alias("explicit"))


def album_tracks_snapshot(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per listed (run, album) with its tracks in position order.

    Tracks are gathered per album (one album's tracks are one small list); an
    album without tracks gets an empty array through the left join.
    """
    t = (tracks.groupBy("run_id", "album_id")
         .agg(F.array_sort(F.collect_list(F.struct(
             "position", "track_id", "track_name", "track_number", "duration_ms"))).alias("ts")))
    listed = albums.select("run_id", "album_id").distinct()
    return (listed.join(t, ["run_id", "album_id"], "left")
            .select("run_id", "album_id",
                    F.coalesce(F.transform("ts", lambda x: x.dropFields("position")),
                               F.array().cast(f"array<struct<track_id:string,track_name:string,"
                                              f"track_number:int,duration_ms:bigint>>")).alias("tracks")))


def request_stats(responses: DataFrame) -> DataFrame:
    """Per (run, endpoint): request, failure and success counts, and the mean gap
    between consecutive successful responses (span / (successes - 1))."""
    ok = F.col("status") == 200
    micros = F.unix_micros("requested_at")
    agg = (responses.groupBy("run_id", "endpoint")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(~ok).alias("failed"),
                F.count_if(F.col("status") == 401).alias("expired"),
                F.count_if(ok).alias("successes"),
                F.min(F.when(ok, micros)).alias("_first"),
                F.max(F.when(ok, micros)).alias("_last")))
    gap = F.when(F.col("successes") >= 2,
                 (F.col("_last") - F.col("_first")).cast("double") / 1e6
                 / (F.col("successes") - 1).cast("double"))
    return agg.select("run_id", "endpoint", "requests", "failed", "expired", "successes",
                      gap.alias("mean_gap_seconds"))
