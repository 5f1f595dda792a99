"""Session decoding, enrichment, routing and the streaming job, checked against a
plain-Python reading of the same records."""

import base64
import binascii
import json
import os
import re

import pandas as pd
import pytest

from cartwheel.plans import sessions as plan

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _obj(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _text_of(data):
    if _obj(data) is not None:
        return data
    try:
        t = base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return None
    return t if _obj(t) is not None else None


def _qty_text(q):
    if q is None or isinstance(q, bool):
        return None
    return q if isinstance(q, str) else json.dumps(q)


def brute(base):
    df = pd.read_parquet(os.path.join(base, "session_records.parquet")).drop_duplicates(
        ["shard_id", "sequence_number"])
    good, bad = {}, {}
    for r in df.itertuples():
        key = (r.shard_id, r.sequence_number)
        text = _text_of(r.data)
        if text is None:
            bad[key] = "undecodable"
            continue
        o = _obj(text)
        if not all(k in o for k in ("session_id", "country", "browse_history")):
            bad[key] = "missing_field"
            continue
        hist = o["browse_history"] if isinstance(o["browse_history"], list) else []
        qs = []
        ok = True
        for e in hist:
            q = _qty_text(e.get("quantity")) if isinstance(e, dict) else None
            if q is None or not INT_TEXT.match(q):
                ok = False
                break
            qs.append((int(q.strip()), isinstance(e, dict) and e.get("in_shopping_cart") is True))
        if not ok:
            bad[key] = "bad_quantity"
            continue
        country = o.get("country") if isinstance(o.get("country"), str) else None
        good[key] = (o.get("session_id"), sum(q for q, _ in qs), sum(q for q, c in qs if c), len(hist),
                     "USA" if country == "USA" else "International")
    return good, bad


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    base = request.getfixturevalue(request.param)
    return base, brute(base)


def test_enrich_and_route(spark, case):
    base, (good, _) = case
    got = {(r["shard_id"], r["sequence_number"]): (r["session_id"], r["overall_product_quantity"],
                                                   r["overall_in_shopping_cart"], r["total_different_products"])
           for r in plan.session_enrich(spark, base).collect()}
    assert got == {k: v[:4] for k, v in good.items()}
    routes = {(r["shard_id"], r["sequence_number"]): r["route"] for r in plan.session_route(spark, base).collect()}
    assert routes == {k: v[4] for k, v in good.items()}


def test_rejects(spark, case):
    base, (_, bad) = case
    got = {(r["shard_id"], r["sequence_number"]): r["reason"] for r in plan.session_rejects(spark, base).collect()}
    assert got == bad


def test_decode_keeps_order_and_text(spark, sf001):
    rows = plan.session_decode(spark, sf001).collect()
    df = pd.read_parquet(os.path.join(sf001, "session_records.parquet")).drop_duplicates(
        ["shard_id", "sequence_number"]).set_index(["shard_id", "sequence_number"])
    for r in rows[:300]:
        o = _obj(_text_of(df.loc[(r["shard_id"], r["sequence_number"]), "data"]))
        hist = o.get("browse_history") or []
        assert [e["product_code"] for e in r["browse_history"] or []] == [e.get("product_code") for e in hist]
        assert [e["quantity"] for e in r["browse_history"] or []] == [_qty_text(e.get("quantity")) for e in hist]


def test_hourly_delivery_counts(spark, case):
    base, (good, bad) = case
    rows = plan.session_hourly_delivery(spark, base).collect()
    assert sum(r["records"] for r in rows) == len(good) + len(bad)
    assert sum(r["records"] for r in rows if r["route"] == "errors") == len(bad)


def test_publish_value(spark, sf001):
    rows = plan.session_publish(spark, sf001).collect()
    enriched = {(r["shard_id"], r["sequence_number"]): r for r in plan.session_enrich(spark, sf001).collect()}
    assert len(rows) == len(enriched)
    for r in rows[:200]:
        v = json.loads(r["value"])
        e = enriched[(r["shard_id"], r["sequence_number"])]
        assert r["message_key"] == e["session_id"] == v["session_id"]
        assert v["overall_product_quantity"] == e["overall_product_quantity"]
        assert v["total_different_products"] == e["total_different_products"]
        assert "processing_timestamp" in v and "country" in v


def test_pick_is_repeatable_and_from_history(spark, sf001):
    a = {(r["shard_id"], r["sequence_number"]): r["product_code"] for r in plan.pick_history_item(spark, sf001).collect()}
    b = {(r["shard_id"], r["sequence_number"]): r["product_code"]
         for r in plan.pick_history_item(spark, sf001).repartition(7).collect()}
    assert a == b
    hist = {(r["shard_id"], r["sequence_number"]): [e["product_code"] for e in r["browse_history"] or []]
            for r in plan.session_enrich(spark, sf001).collect()}
    for k, code in a.items():
        assert (code is None) == (len(hist[k]) == 0)
        if code is not None:
            assert code in hist[k]


def test_record_transform_hook(spark, sf001):
    out = plan.record_transform_hook(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "session_records.parquet")).count()
    rows = out.collect()
    assert len(rows) == n and all(r["result"] == "Ok" for r in rows)


def test_stream_job_restart_no_loss_no_duplicates(spark, sf001, tmp_path):
    # Split the records into several files, stream half, then the rest, with a restart between.
    recs = spark.read.parquet(os.path.join(sf001, "session_records.parquet"))
    src = tmp_path / "src"
    parts = recs.randomSplit([0.5, 0.5], seed=7)
    parts[0].repartition(3).write.parquet(str(src / "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    from cartwheel.streaming import sessions as stream
    feed = tmp_path / "feed"
    feed.mkdir()
    for f in (src / "a").glob("*.parquet"):
        os.link(f, feed / f"a-{f.name}")
    stream.run_until_caught_up(spark, str(feed), out, ckpt)
    parts[1].repartition(3).write.parquet(str(src / "b"))
    for f in (src / "b").glob("*.parquet"):
        os.link(f, feed / f"b-{f.name}")
    # Replay some records again as a new file.
    recs.limit(50).write.parquet(str(src / "c"))
    for f in (src / "c").glob("*.parquet"):
        os.link(f, feed / f"c-{f.name}")
    stream.run_until_caught_up(spark, str(feed), out, ckpt)
    delivered = stream.read_delivered(spark, out)
    keys = [(r["shard_id"], r["sequence_number"]) for r in delivered.select("shard_id", "sequence_number").collect()]
    assert len(keys) == len(set(keys))
    good, bad = brute(sf001)
    assert set(keys) == set(good)
    # A batch whose end was not recorded runs again and replaces its output.
    last = max((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink()
    stream.run_until_caught_up(spark, str(feed), out, ckpt)
    assert stream.read_delivered(spark, out).count() == len(keys)
    rej = stream.read_rejected(spark, out).collect()
    assert len(rej) == len(bad)
    assert {(r["shard_id"], r["sequence_number"]): r["reason"] for r in rej} == bad


def test_any_text_in_a_record_is_survived(spark):
    # Records made up for the test: bytes that are no UTF-8, plain text, text after an object, wrong types.
    from cartwheel.operators.sessions import decode
    good = json.dumps({"session_id": "s", "city": 5, "country": "Peru", "credit_limit": "12", "customer_number": 1.5,
                       "browse_history": [{"product_code": 5, "quantity": True, "in_shopping_cart": "true"},
                                          {"product_code": "p", "quantity": 3, "Quantity": 4}, {"quantity": " 2 "}]})
    data = [good, base64.b64encode(good.encode()).decode(), base64.b64encode(b"\xff\xfe\x00").decode(), "abcd", "hello world",
            good + " tail", good + "] tail", good + "," + good, good + good, "[1]", "", None, base64.b64encode(b"[1]").decode()]
    rows = decode(spark.createDataFrame(list(enumerate(data)), "i int, data string")).orderBy("i").collect()
    assert [r["reason"] for r in rows] == ["bad_quantity"] * 2 + ["undecodable"] * 11
    for r in rows[:2]:
        assert tuple(r["s"])[:5] == ("s", None, None, "Peru", None)
        assert [tuple(e) for e in r["s"]["browse_history"]] == [(None, None, None), ("p", "3", None), (None, " 2 ", None)]


def test_null_country_is_not_missing(spark):
    # Made-up sessions without entries, with an unexpected history, and with a null or missing country.
    from cartwheel.operators.sessions import decode
    data = ['{"session_id":"a","country":null,"browse_history":[]}', '{"session_id":"a","browse_history":[]}',
            '{"session_id":"a","country":"x","browse_history":null}', '{"session_id":"a","country":"x","browse_history":7}']
    rows = decode(spark.createDataFrame(list(enumerate(data)), "i int, data string")).orderBy("i").collect()
    assert [r["reason"] for r in rows] == [None, "missing_field", None, None]


def brute_demand(base):
    arrival = pd.read_parquet(os.path.join(base, "session_records.parquet")).drop_duplicates(
        ["shard_id", "sequence_number"]).set_index(["shard_id", "sequence_number"])["arrival_ts"]
    want = {}
    for key, (_, hist) in brute_histories(base).items():
        hour = arrival[key].floor("h").tz_localize(None)
        for code in {e.get("product_code") for e in hist} - {None}:
            entries = [e for e in hist if e.get("product_code") == code]
            row = want.setdefault((hour.to_pydatetime(), code), [0, 0, 0])
            row[0] += 1
            row[1] += sum(int(_qty_text(e["quantity"])) for e in entries)
            row[2] += sum(int(_qty_text(e["quantity"])) for e in entries if e.get("in_shopping_cart"))
    return want


def brute_histories(base):
    """Customer and history of every valid record."""
    good, _ = brute(base)
    df = pd.read_parquet(os.path.join(base, "session_records.parquet")).drop_duplicates(["shard_id", "sequence_number"])
    out = {}
    for r in df.itertuples():
        if (r.shard_id, r.sequence_number) in good:
            o = _obj(_text_of(r.data))
            hist = o["browse_history"] if isinstance(o["browse_history"], list) else []
            out[r.shard_id, r.sequence_number] = o.get("customer_number"), hist
    return out


def test_product_demand_after_a_stop_and_replays(spark, sf001, tmp_path):
    """Half of the records, then the rest with some of the first half again."""
    from cartwheel.streaming import demand
    source, out, ckpt = (str(tmp_path / d) for d in ("in", "out", "ckpt"))
    records = spark.read.parquet(os.path.join(sf001, "session_records.parquet"))
    middle = records.selectExpr("percentile_approx(arrival_ts, 0.5)").first()[0]
    late = (records.arrival_ts < middle) & records.sequence_number.endswith("7")
    for part in (records.filter((records.arrival_ts < middle) & ~late), records.filter((records.arrival_ts >= middle) | late),
                 records.filter(late)):
        part.coalesce(1).write.mode("append").parquet(source)
        demand.start_demand_job(spark, source, out, ckpt).awaitTermination()
    got = {(r["hour"].replace(tzinfo=None), r["product_code"]): list(r)[2:] for r in demand.read_demand(spark, out).collect()}
    assert got == brute_demand(sf001)


def test_product_demand_query(spark, odd):
    got = {(r["hour"].replace(tzinfo=None), r["product_code"]): list(r)[2:] for r in plan.session_product_demand(spark, odd).collect()}
    assert got == brute_demand(odd)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_profiles(spark, request, which):
    base = request.getfixturevalue(which)
    table = lambda name: pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    orders, lines, ratings = table("order_headers"), table("order_lines"), table("product_ratings").dropna(subset="productRating")
    amounts, owner = {}, dict(zip(orders.orderNumber, orders.customerNumber))
    for r in lines.itertuples():
        c = owner.get(r.orderNumber)
        amounts[c] = amounts.get(c, 0) + r.quantityOrdered * r.priceEach
    counts, last = orders.groupby("customerNumber").size(), orders.groupby("customerNumber")["orderDate"].max()
    rated = ratings.groupby("customerNumber")["productRating"].agg(["size", "mean"])
    browsed = {}
    for customer, hist in brute_histories(base).values():
        n, q = browsed.get(customer, (0, 0))
        browsed[customer] = n + 1, q + sum(int(_qty_text(e["quantity"])) for e in hist if e.get("in_shopping_cart"))
    rows = plan.customer_profiles(spark, base).collect()
    assert sorted(r[0] for r in rows) == sorted(table("shop_customers").customerNumber)
    for r in rows:
        c = r["customerNumber"]
        mean = float(rated["mean"][c]) if c in rated.index else None
        assert tuple(r)[1:] == (counts.get(c, 0), amounts.get(c, 0), last.get(c), rated["size"].get(c, 0),
                                None if mean is None else pytest.approx(mean), *browsed.get(c, (0, 0)))


def test_purchase_attribution(spark, case):
    base, (good, _) = case
    table = lambda name: pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    records = table("session_records").drop_duplicates(["shard_id", "sequence_number"])
    arrival = {(r.shard_id, r.sequence_number): r.arrival_ts for r in records.itertuples()}
    shown = {}
    for key, (customer, hist) in brute_histories(base).items():
        for code in {e.get("product_code") for e in hist} - {None}:
            carted = any(e.get("in_shopping_cart") is True for e in hist if e.get("product_code") == code)
            shown.setdefault((customer, code), []).append((arrival[key], key[1], key[0], carted))
    orders = {r.orderNumber: r for r in table("order_headers").itertuples()}
    sales, want = {}, {}
    for r in table("order_lines").itertuples():
        sales[r.orderNumber, r.productCode] = sales.get((r.orderNumber, r.productCode), 0) + r.quantityOrdered * r.priceEach
    for (number, code), amount in sales.items():
        order = orders.get(number)
        before = [s for s in shown.get((order.customerNumber, code), []) if s[0].date() <= order.orderDate] if order else []
        if before:
            at, sequence, shard, carted = max(before)
            want[number, code] = (shard, sequence, (order.orderDate - at.date()).days, carted, amount)
    rows = plan.purchase_attribution(spark, base).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want) > 0


def _json_fields(value, path=""):
    kinds = [(str, "string"), (bool, "boolean"), (int, "integer"), (float, "number"), (type(None), "null"), (list, "array"), (dict, "object")]
    inner = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
             else [(path + "[]", v) for v in value] if isinstance(value, list) else [])
    return {(p, next(name for t, name in kinds if isinstance(v, t))) for p, v in inner}.union(*(_json_fields(v, p) for p, v in inner))


def test_schema_crawl(spark, case, tmp_path):
    base, _ = case
    want = {}
    df = pd.read_parquet(os.path.join(base, "session_records.parquet")).drop_duplicates(["shard_id", "sequence_number"])
    for r in df.itertuples():
        text = _text_of(r.data)
        for field in _json_fields(json.loads(text)) if text else ():
            n, first = want.get(field, (0, r.arrival_ts))
            want[field] = n + 1, min(first, r.arrival_ts)
    table = "fields_" + os.path.basename(str(tmp_path)).replace("-", "_")
    rows = plan.session_schema_crawl(spark, base, table, str(tmp_path / "fields")).collect()
    assert {(r["path"], r["type"]): r["records"] for r in rows} == {f: n for f, (n, _) in want.items()} and len(rows) == len(want)
    assert {r["first_seen"] for r in rows} == {t.tz_convert(None).to_pydatetime() if t.tzinfo else t.to_pydatetime() for _, t in want.values()}


def test_schema_changes_are_logged(spark, tmp_path):
    # Records made up for the test: all kinds of values, then a crawl with a new field and a missing one.
    from cartwheel.operators import json_fields
    table = "fields_" + os.path.basename(str(tmp_path)).replace("-", "_")
    def crawl(*texts):
        rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
        found = json_fields.crawl(rows, "text", "i").checkpoint()
        return found, json_fields.register(found, table, str(tmp_path / "out"))
    found, changes = crawl('{"a b":1,"A b":1.0,"c":[1,[2e3],{}],"d":{"e":[]}}', '{"a b":' + "9" * 5000 + ',"c":null}', "{}", None)
    assert sorted(map(tuple, found.collect())) == [
        ("A b", "number", 1, 0), ("a b", "integer", 2, 0), ("c", "array", 1, 0), ("c", "null", 1, 1), ("c[]", "array", 1, 0),
        ("c[]", "integer", 1, 0), ("c[]", "object", 1, 0), ("c[][]", "number", 1, 0), ("d", "object", 1, 0), ("d.e", "array", 1, 0)]
    assert changes.isEmpty()
    _, changes = crawl('{"a b":1,"A b":1.5,"c":[1,[2.5],{}],"d":{"e":[true]}}')
    assert sorted(tuple(r)[:3] for r in changes.collect()) == [("c", "null", "gone"), ("d.e[]", "boolean", "new")]
    assert spark.table(table).count() == 10


def test_records_are_parsed_once(spark, sf001):
    for query in (plan.session_enrich, plan.session_route, plan.session_rejects):
        text = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("xxhash64(data") <= 6, query.__name__


def test_rejects_shuffle_no_valid_payload(spark, tmp_path):
    # Records made up for the test: long valid sessions, one of them replayed, and a short reject that comes twice.
    valid = '{"session_id":"s","country":"USA","browse_history":[],"note":"' + "".join(map(chr, range(97, 123))) * 400 + '"}'
    rows = [("a", str(i % 50), valid) for i in range(51)] + [("b", "1", "no session"), ("b", "1", "no session")]
    spark.createDataFrame(rows, "shard_id string, sequence_number string, data string").write.parquet(str(tmp_path / "session_records.parquet"))
    got = plan.session_rejects(spark, str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("b", "1", "undecodable", "no session")]
    text = got._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Aggregate") < text.index("Generate"), "replays are dropped after records are judged"
