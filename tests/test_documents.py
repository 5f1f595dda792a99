"""Keyed-document queries against a plain-Python model that replays the request
log one request at a time, in seq order, with all-or-nothing token calls."""

import json
import os
from decimal import Decimal

import pandas as pd
import pytest

from cartwheel.plans import documents as plan
from tests.conftest import assert_same_rows


def _untag(v):
    (tag, x), = v.items()
    return {"S": lambda: x, "N": lambda: Decimal(x), "BOOL": lambda: x, "NULL": lambda: None,
            "L": lambda: [_untag(e) for e in x], "M": lambda: {k: _untag(e) for k, e in x.items()}}[tag]()


def _obj(text):
    return None if text is None else {k: _untag(v) for k, v in json.loads(text).items()}


def _plain(text):
    return None if text is None else json.loads(text, parse_float=Decimal, parse_int=Decimal)


def _eq(a, b):
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_eq(a[k], b[k]) for k in a)
    return type(a) is type(b) and a == b


def _hashable(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("list", tuple(_hashable(x) for x in v))
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v else Decimal(0))
    return (type(v).__name__, v)


def load(base):
    df = pd.read_parquet(os.path.join(base, "doc_requests.parquet"))
    df = df.drop_duplicates("seq").sort_values("seq")
    out = []
    for r in df.itertuples():
        key = _obj(r.item_key)
        out.append(dict(seq=int(r.seq), token=None if pd.isna(r.token) else r.token, target=r.target,
                        action=r.action, key=key, k=(r.target, _hashable(key)),
                        attrs=_obj(r.attrs), cond=_obj(r.cond)))
    return out


def apply(state, req, mode="full"):
    """Returns (new item or None, failed) for one request against ``state``."""
    a, attrs, cond, key = req["action"], req["attrs"] or {}, req["cond"], req["key"]
    if a != "delete" and req["attrs"] is None:
        return state, True
    if a == "put":
        return dict(attrs), False
    if a == "delete":
        return None, False
    if a == "set":
        if cond:
            if state is None or any(k not in state or not _eq(state[k], v) for k, v in cond.items()):
                return state, True
        if state is None and mode == "existing":
            return None, False
        new = dict(key if state is None else state)
        new.update(attrs)
        return new, False
    if a == "add":
        new = dict(key if state is None else state)
        for k, step in attrs.items():
            cur = new.get(k, Decimal(0))
            if not isinstance(cur, Decimal):
                return state, True
            new[k] = cur + step
        return new, False
    if a == "append":
        if state is None or any(not isinstance(state.get(k), list) for k in attrs):
            return state, True
        return {**state, **{k: state[k] + v for k, v in attrs.items()}}, False
    if a == "remove_at":
        if state is None:
            return None, False
        new = dict(state)
        for k, pos in attrs.items():
            if isinstance(new.get(k), list):
                drop = {int(p) for p in pos}
                new[k] = [x for i, x in enumerate(new[k]) if i not in drop]
        return new, False
    raise AssertionError(a)


def replay_all(reqs):
    """Whole log: items and the outcome of every token call."""
    items, used, calls = {}, set(), []
    i = 0
    while i < len(reqs):
        r = reqs[i]
        if r["token"] is None:
            items[r["k"]] = apply(items.get(r["k"]), r)[0]
            i += 1
            continue
        j = i
        while j < len(reqs) and reqs[j]["token"] == r["token"]:
            j += 1
        unit = reqs[i:j]
        if r["token"] in used:
            status = "replayed"
        else:
            used.add(r["token"])
            trial, failed = dict(items), False
            for u in unit:
                new, f = apply(trial.get(u["k"]), u)
                failed |= f
                trial[u["k"]] = new
            status = "failed" if failed else "applied"
            if not failed:
                items = trial
        calls.append((r["token"], r["seq"], unit[-1]["seq"], len(unit), status))
        i = j
    return {k: v for k, v in items.items() if v is not None}, calls


def loaded(reqs):
    items = {}
    for r in reqs:
        if r["action"] in ("put", "delete"):
            items[r["k"]] = apply(items.get(r["k"]), r)[0]
    return {k: v for k, v in items.items() if v is not None}


def got_items(df):
    return {(r["target"], _hashable(_plain(r["item_key"]))): _plain(r["item"]) for r in df.collect()}


def same_items(got, want):
    assert set(got) == set(want)
    for k in want:
        assert _eq(got[k], want[k]), (k, got[k], want[k])


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    base = request.getfixturevalue(request.param)
    return base, load(base)


def test_load_and_put_items(spark, case):
    base, reqs = case
    same_items(got_items(plan.doc_load_items(spark, base)), loaded(reqs))
    puts = {}
    for r in reqs:
        if r["action"] == "put" and r["attrs"] is not None:
            puts[r["k"]] = r["attrs"]
    same_items(got_items(plan.doc_put_items(spark, base)), puts)


def test_typed_decode(spark, case):
    base, reqs = case
    want = {(r["seq"], k): v for r in reqs if r["action"] == "put" for k, v in (r["attrs"] or {}).items()}
    got = {(x["seq"], x["attribute"]): _plain(x["value"]) for x in plan.doc_typed_decode(spark, base).collect()}
    assert set(got) == set(want)
    assert all(_eq(got[k], want[k]) for k in want)


def test_apply_changes_and_calls(spark, case, tmp_path):
    base, reqs = case
    want_items, want_calls = replay_all(reqs)
    state = str(tmp_path / "state")
    same_items(got_items(plan.doc_apply_changes(spark, base, state)), want_items)
    # A rerun finds every seq applied and every token used: nothing changes.
    same_items(got_items(plan.doc_apply_changes(spark, base, state)), want_items)
    got = sorted(tuple(r) for r in plan.doc_transaction_groups(spark, base).collect())
    assert got == sorted(want_calls)


def _fold_model(reqs, action, mode="full", cond=None):
    base = loaded(reqs)
    items = dict(base)
    results = []
    for r in reqs:
        if r["action"] != action or (cond is not None and (r["cond"] is not None) != cond):
            continue
        new, failed = apply(items.get(r["k"]), r, mode)
        if not failed:
            items[r["k"]] = new
        results.append((r["seq"], not failed, items.get(r["k"])))
    return base, {k: v for k, v in items.items() if v is not None}, results


@pytest.mark.parametrize("mode,fn", [("existing", plan.doc_patch_existing), ("full", plan.doc_patch_or_insert)])
def test_patches(spark, case, mode, fn):
    base_dir, reqs = case
    base, want, _ = _fold_model(reqs, "set", mode, cond=False)
    rows = fn(spark, base_dir).collect()
    same_items({(r["target"], _hashable(_plain(r["item_key"]))): _plain(r["item"]) for r in rows}, want)
    for r in rows:
        k = (r["target"], _hashable(_plain(r["item_key"])))
        assert r["changed"] == (k not in base or not _eq(base[k], want[k]))


def test_conditional_update(spark, case, tmp_path):
    base_dir, reqs = case
    _, _, results = _fold_model(reqs, "set", cond=True)
    got = {r["seq"]: (r["applied"], _plain(r["value_after"]))
           for r in plan.doc_conditional_update(spark, base_dir, str(tmp_path / "t")).collect()}
    assert set(got) == {s for s, _, _ in results}
    for s, ok, after in results:
        assert got[s][0] == ok and _eq(got[s][1], after), s


@pytest.mark.parametrize("action,fn", [("append", plan.doc_list_append), ("remove_at", plan.doc_list_remove_at)])
def test_list_edits(spark, case, action, fn):
    base_dir, reqs = case
    _, want, _ = _fold_model(reqs, action)
    same_items(got_items(fn(spark, base_dir)), want)


def test_counter_add(spark, case, tmp_path):
    base_dir, reqs = case
    base = loaded(reqs)
    want = {}
    for r in reqs:
        if r["action"] == "add":
            for a, step in (r["attrs"] or {}).items():
                cur = want.get((r["k"], a))
                if cur is None:
                    start = (base.get(r["k"]) or {}).get(a, Decimal(0))
                    cur = (start if isinstance(start, Decimal) else Decimal(0), 0)
                want[(r["k"], a)] = (cur[0] + step, cur[1] + 1)
    got = {((r["target"], _hashable(_plain(r["item_key"]))), r["attribute"]): (r["value"], r["steps"])
           for r in plan.doc_counter_add(spark, base_dir, str(tmp_path / "c")).collect()}
    assert got == want
    written = plan._read_items(spark, str(tmp_path / "c"))
    same_items(got_items(written), _fold_model(reqs, "add")[1])


def test_patches_and_counters_of_odd_requests(spark):
    """Requests made up for the test: empty, unreadable and missing attributes, text that looks like a number."""
    from cartwheel.operators import documents as ops
    key = lambda n: json.dumps({"Id": {"N": n}})
    rows = [(1, "put", key("1"), '{"Id":{"N":"1"},"a":{"S":"7"},"n":{"N":"1.50"}}'), (2, "set", key("1.0"), '{"a":{"N":"7"}}'),
            (3, "set", key("1"), '{"a":{"X":1},"n":{"N":"9"}}'), (4, "set", key("1"), None), (5, "set", key("2"), "{}"),
            (6, "set", key("3"), '{"b":{"NULL":true}}'), (7, "add", key("1"), '{"a":{"N":"1"}}'), (8, "add", key("1"), '{"n":{"N":"-0.5"}}'),
            (9, "add", key("4"), "{}"), (10, "add", key("1"), '{"n":{"N":"2"}}')]
    reqs = ops.distinct_requests(spark.createDataFrame([(s, "catalog", a, k, x, None) for s, a, k, x in rows],
                                                       "seq long, target string, action string, item_key string, attrs string, cond string"))
    loaded = ops.loaded_items(reqs)
    got = lambda df: sorted(tuple(r)[2:] for r in df.collect())
    patched = [('{"Id":1,"a":7,"n":1.5}', True)]
    assert got(ops.patched_items(reqs, loaded, insert=False)) == patched
    assert got(ops.patched_items(reqs, loaded, insert=True)) == patched + [('{"Id":2}', True), ('{"Id":3,"b":null}', True)]
    assert got(ops.counted_items(reqs, loaded)) == [('{"Id":1,"a":"7","n":3}',), ('{"Id":4}',)]


def test_forum_recount(spark, case, tmp_path):
    base_dir, _ = case
    items = _final(case)
    of = lambda target: {k: v for k, v in items.items() if k[0] == target}
    replies = [v["Id"] for v in of("reply").values()]
    threads = {k: (v["ForumName"], replies.count(v["ForumName"] + "#" + v["Subject"])) for k, v in of("thread").items()}
    want = {(k, "Replies"): n for k, (_, n) in threads.items()}
    for k, v in of("forum").items():
        own = [n for name, n in threads.values() if name == v["Name"]]
        want |= {(k, "Threads"): len(own), (k, "Messages"): sum(own)}
    rows = plan.doc_forum_recount(spark, base_dir, str(tmp_path / "f")).collect()
    name = lambda r: (r["target"], _hashable(_plain(r["item_key"])))
    assert {(name(r), r["attribute"]): r["counted"] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        stored = items[name(r)].get(r["attribute"])
        stored = stored if isinstance(stored, Decimal) else None
        assert r["stored"] == stored and r["drift"] == r["counted"] - (stored or 0)
    written = got_items(plan._read_items(spark, str(tmp_path / "f")))
    assert set(written) == set(of("forum")) | set(of("thread"))
    assert all(written[k][a] == n for (k, a), n in want.items())


def test_recount_compares_whole_ids(spark):
    """Items made up for the test: names with "#", a thread without its forum, a reply without its thread."""
    from cartwheel.operators import forums
    items = [("forum", {"Name": "a"}, {"Threads": "many"}), ("forum", {"Name": "a#b"}, {"Threads": 4}), ("forum", {"Name": "A"}, {}),
             ("thread", {"ForumName": "a", "Subject": "b#c"}, {}), ("thread", {"ForumName": "a#b", "Subject": "c"}, {"Replies": 1}),
             ("thread", {"ForumName": "none", "Subject": ""}, {}), ("reply", {"Id": "a#b#c", "ReplyDateTime": "1"}, {}),
             ("reply", {"Id": "a#b#c", "ReplyDateTime": "2"}, {}), ("reply", {"Id": "x#y", "ReplyDateTime": "1"}, {})]
    df = spark.createDataFrame([(t, json.dumps(k), json.dumps(k | v)) for t, k, v in items], "target string, item_key string, item string")
    got = {(*json.loads(r["item_key"]).values(), r["attribute"]): (r["stored"], r["counted"], r["drift"]) for r in forums.recount(df).collect()}
    assert got == {("a", "Threads"): (None, 1, 1), ("a", "Messages"): (None, 2, 2), ("a#b", "Threads"): (4, 1, -3),
                   ("a#b", "Messages"): (None, 2, 2), ("A", "Threads"): (None, 0, 0), ("A", "Messages"): (None, 0, 0),
                   ("a", "b#c", "Replies"): (None, 2, 2), ("a#b", "c", "Replies"): (1, 2, 1), ("none", "", "Replies"): (None, 0, 0)}


def test_delete_by_key(spark, case):
    base_dir, reqs = case
    items, want = {}, {}
    for r in reqs:
        if r["action"] == "delete":
            want[r["seq"]] = int(items.get(r["k"]) is not None)
        if r["action"] in ("put", "delete"):
            items[r["k"]] = apply(items.get(r["k"]), r)[0]
    assert {r["seq"]: r["deleted"] for r in plan.doc_delete_by_key(spark, base_dir).collect()} == want


def _final(case):
    return replay_all(case[1])[0]


def test_reads(spark, case):
    base_dir, _ = case
    items = _final(case)
    catalog = [v for (t, _), v in items.items() if t == "catalog"]
    s = lambda v, a: v.get(a) if isinstance(v.get(a), str) else None
    n = lambda v, a: v.get(a) if isinstance(v.get(a), Decimal) else None
    got = {r["Id"] for r in plan.doc_filter_prefix(spark, base_dir, "Royal").collect()}
    assert got == {int(v["Id"]) for v in catalog if (s(v, "Title") or "").startswith("Royal")}
    got = {r["Id"] for r in plan.doc_filter_contains(spark, base_dir, "display").collect()}
    assert got == {int(v["Id"]) for v in catalog if "display" in (s(v, "Description") or "")}
    got = {r["Id"] for r in plan.doc_filter_between(spark, base_dir, "10", "50").collect()}
    assert got == {int(v["Id"]) for v in catalog if n(v, "Price") is not None and 10 <= n(v, "Price") <= 50}
    got = {r["Id"] for r in plan.doc_filter_equals(spark, base_dir, "Bicycle").collect()}
    assert got == {int(v["Id"]) for v in catalog if s(v, "ProductCategory") == "Bicycle"}
    got = {r["Id"] for r in plan.doc_filter_regex(spark, base_dir, "bike").collect()}
    assert got == {int(v["Id"]) for v in catalog if "bike" in (s(v, "Title") or "").casefold()}
    forums = [v for (t, _), v in items.items() if t == "forum"]
    got = {r["Name"] for r in plan.doc_filter_compare(spark, base_dir, 10, 100).collect()}
    assert got == {v["Name"] for v in forums
                   if n(v, "Threads") is not None and n(v, "Views") is not None
                   and n(v, "Threads") >= 10 and n(v, "Views") >= 100}
    ids = sorted({int(v["Id"]) for v in catalog})[:5] + [-1]
    got = {r["Id"]: (r["Title"], r["Price"]) for r in plan.doc_lookup_by_key(spark, base_dir, ids + ids[:2]).collect()}
    assert set(got) == set(ids) - {-1}


def test_reply_queries(spark, case):
    base_dir, _ = case
    items = _final(case)
    replies = sorted(((v.get("Id"), v.get("ReplyDateTime"), v.get("PostedBy")) for (t, _), v in items.items()
                      if t == "reply"), key=lambda x: (x[0].encode(), x[1].encode()))
    pages = [(i // 7, i_d, ts, by) for i, (i_d, ts, by) in enumerate(replies) if by == "member_ana"]
    got = sorted(tuple(r) for r in plan.doc_keyset_pages(spark, base_dir, 7, "member_ana").collect())
    assert got == sorted(pages)
    thread = replies[len(replies) // 2][0]
    want = [x for x in replies if x[0] == thread]
    got = plan.doc_query_partition(spark, base_dir, thread).orderBy("position").collect()
    assert [(r["position"], r["ReplyDateTime"]) for r in got] == [(i + 1, x[1]) for i, x in enumerate(want)]
    after = want[len(want) // 2][1][:10]
    got = plan.doc_query_sort_range(spark, base_dir, thread, after).orderBy("position").collect()
    assert [r["ReplyDateTime"] for r in got] == [x[1] for x in want if x[1] > after]
    counts = {}
    for i_d, _, by in replies:
        c = counts.setdefault(i_d, [0, 0])
        c[0] += 1
        c[1] += by == "member_ana"
    got = {r["Id"]: [r["scanned"], r["returned"]] for r in plan.doc_query_filter_counts(spark, base_dir).collect()}
    assert got == counts
    fl = {r["Id"]: (r["first_time"], r["first_by"], r["last_time"], r["last_by"])
          for r in plan.doc_first_last_per_key(spark, base_dir).collect()}
    for i_d in counts:
        rs = [x for x in replies if x[0] == i_d]
        assert fl[i_d] == (rs[0][1], rs[0][2], rs[-1][1], rs[-1][2])


def test_export_round_trip(spark, case, tmp_path):
    base_dir, _ = case
    items = _final(case)
    out = str(tmp_path / "export")
    res = {r["target"]: (r["items"], r["attributes"]) for r in plan.doc_export_documents(spark, base_dir, out).collect()}
    for t in {t for t, _ in items}:
        vals = [v for (tt, _), v in items.items() if tt == t]
        assert res[t] == (len(vals), len({a for v in vals for a in v}))
    back = sorted(_hashable(_plain(r["item"])) for r in plan.read_exported(spark, out).collect())
    assert back == sorted(_hashable(v) for v in items.values())


def test_catalog_scan_sparse_union(spark, case, tmp_path):
    base_dir, _ = case
    items = [v for (t, _), v in _final(case).items() if t == "catalog"]
    df = plan.doc_catalog_scan(spark, base_dir, str(tmp_path / "scan"))
    assert set(df.columns) == {a for v in items for a in v}
    rows = df.collect()
    assert len(rows) == len(items)
    by_id = {int(v["Id"]): v for v in items}
    for r in rows:
        v = by_id[int(r["Id"])]
        for c in df.columns:
            if c not in v:
                assert r[c] is None
            elif isinstance(v[c], (str, bool)):
                assert r[c] == v[c]


def _typed_json(d):
    def tag(v):
        if isinstance(v, bool):
            return {"BOOL": v}
        if isinstance(v, (int, Decimal)):
            return {"N": str(v)}
        if isinstance(v, list):
            return {"L": [tag(x) for x in v]}
        return {"S": v}
    return None if d is None else json.dumps({k: tag(v) for k, v in d.items()})


def _write_calls(spark, base):
    """A made-up request log: outcomes of multi-item token calls depend on each other."""
    fa, tt, tu = {"Name": "A"}, {"ForumName": "A", "Subject": "T"}, {"ForumName": "A", "Subject": "U"}
    log = [
        (1, None, "forum", "put", fa, {"Name": "A", "Messages": 0}, None),
        (2, None, "thread", "put", tt, {"ForumName": "A", "Subject": "T", "Replies": 0, "Tags": ["x"]}, None),
        (3, "t1", "forum", "set", fa, {"Messages": 1}, {"Messages": 0}),
        (4, "t1", "thread", "append", tt, {"Tags": ["y"]}, None),
        (5, "t2", "forum", "set", fa, {"Messages": 5}, {"Messages": 0}),
        (6, "t2", "thread", "add", tt, {"Replies": 1}, None),
        (7, "t3", "forum", "set", fa, {"Messages": 2}, {"Messages": 1}),
        (8, "t3", "thread", "append", tu, {"Tags": ["z"]}, None),
        (9, "t4", "forum", "set", fa, {"Messages": 2}, {"Messages": 1}),
        (10, "t4", "thread", "add", tt, {"Replies": 10}, None),
        (11, "t1", "forum", "put", fa, {"Name": "A", "Messages": 99}, None),
        (12, "t5", "thread", "delete", tt, None, None),
        (13, "t5", "forum", "set", fa, {"Messages": 3}, {"Messages": 2}),
        (13, "t5", "forum", "set", fa, {"Messages": 3}, {"Messages": 2}),
    ]
    rows = [(s, None, tok, tgt, act, _typed_json(k), _typed_json(a), _typed_json(c))
            for s, tok, tgt, act, k, a, c in log]
    spark.createDataFrame(rows, "seq bigint, batch_id bigint, token string, target string, action string, "
                                "item_key string, attrs string, cond string").write.parquet(
        f"{base}/doc_requests.parquet")


def test_calls_across_items_settle(spark, tmp_path):
    base = tmp_path / "data"
    _write_calls(spark, base)
    want_items, want_calls = replay_all(load(str(base)))
    assert [c[4] for c in want_calls] == ["applied", "failed", "failed", "applied", "replayed", "applied"]
    same_items(got_items(plan.doc_apply_changes(spark, str(base), str(tmp_path / "state"))), want_items)
    got = sorted(tuple(r) for r in plan.doc_transaction_groups(spark, str(base)).collect())
    assert got == sorted(want_calls)


@pytest.mark.parametrize("cut", [0, 3, 7, 10, 12])
def test_log_in_two_runs(spark, tmp_path, cut):
    """The cuts lie before the log, inside calls that apply, fail or end it, and between calls."""
    base, state = str(tmp_path / "data"), str(tmp_path / "state")
    _write_calls(spark, base)
    want, _ = replay_all(load(base))
    same_items(got_items(plan.doc_apply_changes_incremental(spark, base, cut, state)), want)
    same_items(got_items(plan.doc_apply_changes_incremental(spark, base, cut, state)), want)  # repeated: nothing changes


def test_log_in_one_run_per_request(spark, tmp_path):
    base, state = str(tmp_path / "data"), str(tmp_path / "state")
    _write_calls(spark, base)
    log = spark.read.parquet(f"{base}/doc_requests.parquet").filter("seq <= 8")
    for seq in range(1, 9):
        items = plan.apply_requests(spark, log.filter(f"seq <= {seq}"), state)
    same_items(got_items(items), replay_all([r for r in load(base) if r["seq"] <= 8])[0])


def test_log_in_halves(spark, case, tmp_path):
    base, reqs = case
    same_items(got_items(plan.doc_apply_changes_incremental(spark, base, None, str(tmp_path / "state"))), replay_all(reqs)[0])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_documents(spark, request, which):
    base = request.getfixturevalue(which)
    got = {}
    for r in plan.catalog_document_load(spark, base).collect():
        got.setdefault(r["source"], []).append((_obj(r["item_key"]), _obj(r["item"])))
    for source, key in (("products", "productCode"), ("part", "p_partkey")):
        rows = [r.asDict() for r in spark.read.parquet(os.path.join(base, f"{source}.parquet")).collect()]
        plain = lambda v: Decimal(repr(v)) if isinstance(v, float) else Decimal(v) if isinstance(v, int) else v
        text = lambda d: sorted((k, _hashable(v)) for k, v in d.items())
        assert sorted(text(item) for _, item in got[source]) == sorted(text({k: plain(v) for k, v in r.items()}) for r in rows)
        assert all(k == {key: item[key]} for k, item in got[source])


@pytest.mark.parametrize("block", [1, 3, 64])
def test_previous_request_across_seq_ranges(spark, sf001, block):
    from cartwheel.operators import documents as ops
    reqs = ops.distinct_requests(spark.read.parquet(os.path.join(sf001, "doc_requests.parquet")))
    got = {r["seq"]: r["prev_token"] for r in
           ops._previous_in_seq_order(reqs.select("seq", "token"), ["token"], block).collect()}
    seqs = sorted(got)
    tokens = {r["seq"]: r["token"] for r in reqs.select("seq", "token").collect()}
    want = {s: (tokens[seqs[i - 1]] if i else None) for i, s in enumerate(seqs)}
    assert got == want


@pytest.mark.parametrize("fn,sql", [(plan.catalog_collection, plan.CATALOG_COLLECTION_SQL),
                                    (plan.part_exact_prices, plan.PART_EXACT_PRICES_SQL)])
def test_tables_as_documents_match_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_documents_hold_the_table(spark, request, which):
    base = request.getfixturevalue(which)
    key = lambda row: sorted((k, str(v)) for k, v in row.items())
    got = sorted(key(_obj(r["attrs"])) for r in plan.product_typed_documents(spark, base).collect())
    rows = spark.read.parquet(os.path.join(base, "products.parquet")).collect()
    assert got == sorted(key(r.asDict()) for r in rows)


def test_list_edits_make_no_row_for_each_request(spark, sf0001):
    appends = lambda r: r.filter("action = 'append'")
    assert [r["kind"] for r in plan._fold_on_loaded(spark, sf0001, appends).select("kind").distinct().collect()] == ["item"]


def _python_steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


def test_load_decodes_requests_in_one_python_step(spark, sf001):
    assert _python_steps(plan.doc_load_items(spark, sf001)) == 1


def test_patches_read_their_attributes_in_one_python_step(spark, sf001):
    """One step for the load, one for the sets, one for the changed items."""
    assert _python_steps(plan.doc_patch_existing(spark, sf001)) == 3


def test_inserting_patches_read_their_attributes_in_one_python_step(spark, sf001):
    assert _python_steps(plan.doc_patch_or_insert(spark, sf001)) == 3


def test_counters_read_keys_and_steps_in_one_python_step(spark, sf001):
    """One step for the load and one for the add requests."""
    assert _python_steps(plan.doc_counter_add(spark, sf001)) == 2
