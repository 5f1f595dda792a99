"""Ingestion queries: the REST crawl assembled from stored responses, and the
landing-bucket inventory from its version listing.  ``fn(spark, data_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root, scratch_path, use_utc
from cartwheel.sources import landing, rest
from cartwheel.sources.tables import read_table


def release_offset_scan(spark: SparkSession, base: str) -> DataFrame:
    return rest.release_offset_scan(read_table(spark, base, "api_responses"))


def release_cursor_scan(spark: SparkSession, base: str) -> DataFrame:
    return rest.release_cursor_scan(read_table(spark, base, "api_responses"))


def album_tracks_fanout(spark: SparkSession, base: str) -> DataFrame:
    return rest.album_tracks_fanout(read_table(spark, base, "api_responses"))


def album_tracks_snapshot(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Whole ingestion job: release list, track fan-out, nested snapshot per crawl.

    A crawl's snapshot is one JSON document that maps each album id to its tracks,
    written under ``output_dir/snapshot=<UTC start of the crawl>/run_id=<crawl>/``; a
    crawl without albums produces no folder.  Returns the snapshot rows.
    """
    use_utc(spark)
    checkpoint_root(spark)
    responses = read_table(spark, base, "api_responses")
    albums = rest.release_offset_scan(responses).checkpoint()
    tracks = rest.album_tracks_fanout(responses, albums)
    snap = rest.album_tracks_snapshot(albums, tracks).checkpoint()
    started = (responses.groupBy("run_id")
               .agg(F.date_format(F.min("requested_at"), "yyyyMMdd'T'HHmmss'Z'").alias("snapshot")))
    # One document needs one row, so only here does a crawl come together in one task.
    by_album = F.map_from_entries(F.array_sort(F.collect_list(F.struct("album_id", "tracks"))))
    documents = (snap.where("album_id is not null").groupBy("run_id")
                 .agg(F.to_json(by_album, {"ignoreNullFields": "false"}).alias("value")))
    (documents.join(started, "run_id").write.mode("overwrite").partitionBy("snapshot", "run_id")
     .text(output_dir or scratch_path(spark, "album_tracks")))
    return snap


def music_catalog_load(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: all crawls merged into one catalogue; returns its albums.

    Writes the tables ``albums``, ``artists`` and ``tracks``, each id once, and the links
    ``album_artists`` (in listed order) and ``album_tracks``.  An album is complete when
    as many tracks were found as its latest listing promises.
    """
    out = output_dir or scratch_path(spark, "music_catalog")
    checkpoint_root(spark)
    responses = read_table(spark, base, "api_responses")
    listings = rest.release_listings(responses).checkpoint()
    tracks = rest.album_tracks_fanout(responses, listings).checkpoint()
    albums = rest.merged_albums(listings).checkpoint()

    links = tracks.filter("album_id is not null and track_id is not null").select("album_id", "track_id").distinct()
    counts = links.groupBy("album_id").agg(F.count("*").alias("n"))
    tables = {
        "albums": albums.join(counts, "album_id", "left").select(
            "album_id", *rest.ALBUM_COLUMNS, "artists", "runs", F.coalesce("n", F.lit(0)).alias("tracks"),
            F.coalesce(F.col("total_tracks") == F.coalesce("n", F.lit(0)), F.lit(False)).alias("complete")),
        "artists": rest.merged_artists(albums),
        "tracks": rest.merged_tracks(tracks),
        "album_artists": (albums.select("album_id", F.posexplode("artists").alias("position", "artist"))
                          .select("album_id", "position", F.col("artist.id").alias("artist_id")).filter("artist_id is not null")),
        "album_tracks": links,
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/albums")


def api_mean_success_gap(spark: SparkSession, base: str) -> DataFrame:
    return rest.request_stats(read_table(spark, base, "api_responses"))


def landing_latest_objects(spark: SparkSession, base: str) -> DataFrame:
    return landing.latest_objects(read_table(spark, base, "object_versions"))


def landing_prefix_inventory(spark: SparkSession, base: str, prefix: str = "landing/") -> DataFrame:
    return landing.prefix_inventory(read_table(spark, base, "object_versions"), prefix)


def landing_partitions(spark: SparkSession, base: str, root: str = "landing/sessions/") -> DataFrame:
    return landing.hour_partitions(read_table(spark, base, "object_versions"), root)


LANDING_LATEST_OBJECTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM object_versions),
l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_modified DESC, version_id DESC) AS rn
  FROM v WHERE is_latest
)
SELECT l.key, l.version_id, l.last_modified, l.size, l.is_delete_marker,
       (SELECT COUNT(*) FROM object_versions o WHERE o.key = l.key) AS versions
FROM l WHERE rn = 1
"""

LANDING_PREFIX_INVENTORY_SQL = """
WITH l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY last_modified DESC, version_id DESC) AS rn
  FROM object_versions WHERE is_latest
)
SELECT key, size, last_modified, etag FROM l
WHERE rn = 1 AND NOT is_delete_marker AND starts_with(key, 'landing/')
"""

API_MEAN_SUCCESS_GAP_SQL = """
SELECT run_id, endpoint, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status <> 200) AS failed,
       COUNT(*) FILTER (WHERE status = 401) AS expired,
       COUNT(*) FILTER (WHERE status = 200) AS successes,
       CASE WHEN COUNT(*) FILTER (WHERE status = 200) >= 2 THEN
         (epoch_us(MAX(requested_at) FILTER (WHERE status = 200))
          - epoch_us(MIN(requested_at) FILTER (WHERE status = 200))) / 1e6
         / (COUNT(*) FILTER (WHERE status = 200) - 1) END AS mean_gap_seconds
FROM api_responses GROUP BY run_id, endpoint
"""

RELEASE_OFFSET_SCAN_SQL = """
WITH ok AS (
  SELECT run_id, response_id, requested_at,
         CAST(json_extract(body, '$.albums.offset') AS INTEGER) AS off,
         CAST(json_extract(body, '$.albums.total') AS INTEGER) AS total,
         json_extract(body, '$.albums.items') AS items
  FROM api_responses WHERE endpoint = 'new_releases' AND status = 200
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, off ORDER BY requested_at DESC, response_id DESC) rn
    FROM ok WHERE off IS NOT NULL) WHERE rn = 1
), items AS (
  SELECT run_id, off, total, UNNEST(range(CAST(json_array_length(items) AS BIGINT))) AS i, items FROM latest
)
SELECT run_id, CAST(off + i AS INTEGER) AS position,
       json_extract_string(items, '$[' || i || '].id') AS album_id,
       json_extract_string(items, '$[' || i || '].name') AS album_name,
       json_extract_string(items, '$[' || i || '].album_type') AS album_type,
       json_extract_string(items, '$[' || i || '].release_date') AS release_date,
       CAST(json_extract(items, '$[' || i || '].total_tracks') AS INTEGER) AS total_tracks
FROM items WHERE off + i < total
"""
