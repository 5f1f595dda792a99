"""REST crawl assembly and landing inventory: SQL statements and a plain-Python walk."""

import json
import os

import pandas as pd
import pytest

from cartwheel.plans import ingest
from tests.conftest import assert_same_rows

CASES = [
    (ingest.landing_latest_objects, ingest.LANDING_LATEST_OBJECTS_SQL),
    (ingest.landing_prefix_inventory, ingest.LANDING_PREFIX_INVENTORY_SQL),
    (ingest.api_mean_success_gap, ingest.API_MEAN_SUCCESS_GAP_SQL),
    (ingest.release_offset_scan, ingest.RELEASE_OFFSET_SCAN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(fn(spark, base), base, sql)


def _latest_ok(df, endpoint):
    ok = df[(df.endpoint == endpoint) & (df.status == 200)].sort_values(["requested_at", "response_id"])
    return ok.groupby(["run_id", "url"]).tail(1).set_index(["run_id", "url"])


def _walk(pages, run, url):
    seen, page, out = set(), 0, []
    while url is not None and (run, url) in pages.index and url not in seen:
        seen.add(url)
        raw = pages.loc[(run, url), "body"]
        body = json.loads(raw) if raw else {}
        out.append((page, body))
        page += 1
        url = (body.get("albums") or body).get("next")
    return out


def brute_cursor(base):
    df = pd.read_parquet(os.path.join(base, "api_responses.parquet"))
    pages = _latest_ok(df, "new_releases")
    rows = []
    ok = df[(df.endpoint == "new_releases") & (df.status == 200)].copy()
    ok["off"] = ok.body.map(lambda b: (json.loads(b).get("albums") or {}).get("offset") if b else None)
    for run, g in ok[ok.off == 0].sort_values(["requested_at", "response_id"]).groupby("run_id"):
        for page, body in _walk(pages, run, g.iloc[-1].url):
            a = body.get("albums") or {}
            for i, it in enumerate(a.get("items") or []):
                rows.append((run, page, a["offset"] + i, it["id"]))
    return sorted(rows)


def brute_tracks(spark, base):
    df = pd.read_parquet(os.path.join(base, "api_responses.parquet"))
    albums = {(r["run_id"], r["album_id"]) for r in ingest.release_offset_scan(spark, base).collect()}
    pages = _latest_ok(df, "album_tracks")
    ok = df[(df.endpoint == "album_tracks") & (df.status == 200)]
    ok = ok[ok.url.str.contains(r"[?&]offset=0(?:&|$)", regex=True)].sort_values(["requested_at", "response_id"])
    rows = []
    for (run, parent), g in ok.groupby(["run_id", "parent_id"]):
        if (run, parent) not in albums:
            continue
        pos = 0
        for page, body in _walk(pages, run, g.iloc[-1].url):
            for t in body.get("items") or []:
                rows.append((run, parent, pos, t["id"], t["track_number"]))
                pos += 1
    return sorted(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_cursor_scan_walk(spark, request, which):
    base = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in ingest.release_cursor_scan(spark, base).collect())
    assert got == brute_cursor(base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tracks_fanout_walk(spark, request, which):
    base = request.getfixturevalue(which)
    got = sorted((r["run_id"], r["album_id"], r["position"], r["track_id"], r["track_number"])
                 for r in ingest.album_tracks_fanout(spark, base).collect())
    assert got == brute_tracks(spark, base)


def test_cursor_equals_offset_when_complete(spark, sf001):
    off = {(r["run_id"], r["position"]): r["album_id"] for r in ingest.release_offset_scan(spark, sf001).collect()}
    cur = {(r["run_id"], r["position"]): r["album_id"] for r in ingest.release_cursor_scan(spark, sf001).collect()}
    for k, v in cur.items():
        if k in off:
            assert off[k] == v


def test_snapshot_job(spark, sf001, tmp_path):
    out = str(tmp_path / "snap")
    snap = ingest.album_tracks_snapshot(spark, sf001, out)
    listed = ingest.release_offset_scan(spark, sf001).select("run_id", "album_id").distinct().count()
    assert snap.count() == listed
    want = {}
    for run, album, position, track, _ in brute_tracks(spark, sf001):
        want.setdefault((run, album), []).append(track)
    written = {}
    for path in (tmp_path / "snap").glob("snapshot=*/run_id=*/*.txt"):
        run = int(path.parent.name.removeprefix("run_id="))
        assert run not in written
        (line,) = path.read_text().splitlines()
        written[run] = json.loads(line)
    got = {(run, album): [t["track_id"] for t in tracks] for run, albums in written.items() for album, tracks in albums.items()}
    assert len(got) == listed
    assert {k: v for k, v in got.items() if v} == want
    assert got == {(r["run_id"], r["album_id"]): [t["track_id"] for t in r["tracks"]] for r in snap.collect()}


def test_links_in_circles_and_long_chains(spark):
    from cartwheel.operators.chains import follow_links
    pages = [(1, f"p{i}", f"p{i + 1}", i) for i in range(21)]  # p21 is not stored
    pages += [(2, "p0", "p1", 5), (2, "p1", "p2", 6), (2, "p2", "p1", 7), (3, "p0", None, 1)]
    pages = spark.createDataFrame(pages, "run int, url string, next_url string, n_items long")
    starts = spark.createDataFrame([(1, "p0"), (2, "p0"), (3, "p0"), (4, "p0")], "run int, url string")
    got = sorted((r["run"], r["page"], r["url"], r["base"]) for r in follow_links(starts, pages, [], ["run"]).collect())
    assert got == [*((1, i, f"p{i}", i * (i - 1) // 2) for i in range(21)),
                   (2, 0, "p0", 0), (2, 1, "p1", 5), (2, 2, "p2", 11), (3, 0, "p0", 0)]


def test_partitions(spark, sf001):
    rows = ingest.landing_partitions(spark, sf001).collect()
    assert rows
    for r in rows:
        assert f"year={r['year']:04d}" in r["folder"] or f"year={r['year']}" in r["folder"]
        assert r["folder"].startswith("landing/sessions/") and r["folder"].endswith("/")
    total = sum(r["objects"] for r in rows)
    live = ingest.landing_prefix_inventory(spark, sf001, "landing/sessions/")
    assert total <= live.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_music_catalog(spark, request, which, tmp_path):
    base, out = request.getfixturevalue(which), tmp_path / "catalog"
    albums = {r["album_id"]: r for r in ingest.music_catalog_load(spark, base, str(out)).collect()}
    listed = ingest.release_offset_scan(spark, base).filter("album_id is not null").toPandas()
    assert set(albums) == set(listed.album_id)
    tracks = {}
    for _, album, _, track, _ in brute_tracks(spark, base):
        tracks.setdefault(album, set()).add(track)
    responses = pd.read_parquet(f"{base}/api_responses.parquet")
    latest = {}
    for r in responses[(responses.endpoint == "new_releases") & (responses.status == 200)].itertuples():
        page = (json.loads(r.body) or {}).get("albums") if r.body else None
        for i, item in enumerate((page or {}).get("items") or []):
            if page["offset"] + i < page["total"]:
                latest[item["id"]] = max(latest.get(item["id"], ()), (r.requested_at, r.response_id, page["offset"] + i, json.dumps(item)))
    for album, r in albums.items():
        item = json.loads(latest[album][3])
        assert [r[c] for c in ("album_name", "album_type", "release_date", "total_tracks")] == [
            item.get(k) for k in ("name", "album_type", "release_date", "total_tracks")]
        assert [a.asDict() for a in r["artists"]] == (item.get("artists") or [])
        assert r["runs"] == listed[listed.album_id == album].run_id.nunique()
        assert r["tracks"] == len(tracks.get(album, set()) - {None})
        assert r["complete"] == (r["tracks"] == r["total_tracks"])
    read = lambda name: spark.read.parquet(str(out / name)).toPandas()
    assert read("artists").id.is_unique and read("tracks").track_id.is_unique
    assert set(read("album_tracks").track_id) == set(read("tracks").track_id)
    assert set(read("album_artists").artist_id) == set(read("artists").id)


def test_latest_listing_of_an_album_counts(spark):
    # Two made-up crawls list one album; the later one renames it and gives no artists.
    from cartwheel.sources.rest import merged_albums, merged_artists, release_listings
    def page(run, response, name, artists):
        item = {"id": "a", "name": name, "total_tracks": 1, "artists": artists}
        return (response, run, f"2025-01-0{run} 00:00:00", "new_releases", "u", None, 200,
                json.dumps({"albums": {"items": [item, {"id": None}], "offset": 0, "total": 2}}))
    rows = [page(2, 1, "new", None), page(1, 2, "old", [{"id": "x", "name": "X"}]), page(1, 3, "older", None)]
    responses = spark.createDataFrame(rows, "response_id long, run_id long, requested_at string, endpoint string, "
                                            "url string, parent_id string, status int, body string")
    albums = merged_albums(release_listings(responses))
    assert [(r["album_id"], r["album_name"], r["artists"], r["runs"]) for r in albums.collect()] == [("a", "new", [], 2)]
    assert merged_artists(albums).count() == 0
