"""Recommender queries: SQL statements, a plain-Python vector parser and brute-force
nearest neighbours."""

import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

NUM = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def brute_vectors(base, name):
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    counts = df["id"].value_counts()
    valid, rejected = {}, {}
    for r in df.itertuples():
        t = r.embedding
        m = re.match(r"^\[(.*)\]\Z", t, re.S)
        if counts[r.id] > 1:
            rejected.setdefault(r.id, []).append("duplicate_id")
        elif m and len(m.group(1).split(",")) != 32:
            rejected.setdefault(r.id, []).append("bad_length")
        elif not m or not all(NUM.match(x) for x in m.group(1).split(",")):
            rejected.setdefault(r.id, []).append("not_a_number")
        else:
            valid[r.id] = np.array([float(x) for x in m.group(1).split(",")], dtype=np.float32)
    return valid, rejected


def _brute_topk(q, c, k, metric, exclude_self):
    out = {}
    cids = sorted(c)
    for qid, qv in q.items():
        res = []
        for cid in cids:
            if exclude_self and cid == qid:
                continue
            a, b = qv.astype(np.float64), c[cid].astype(np.float64)
            if metric == "cosine":
                v = float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
                res.append((-v, cid, v))
            else:
                v = float(np.sqrt(((a - b) ** 2).sum()))
                res.append((v, cid, v))
        res.sort(key=lambda t: (t[0], t[1]))
        out[qid] = [(cid, v) for _, cid, v in res[:k]]
    return out


def test_topk_in_blocks_equals_single(spark, sf001):
    from pyspark.sql import functions as F
    from cartwheel.operators.similarity import top_k_vectors
    from cartwheel.sources.vectors import parse_vectors
    items, _ = parse_vectors(spark.read.parquet(os.path.join(sf001, "item_vectors.parquet")))
    q = items.select(F.col("id").alias("qid"), F.col("embedding").alias("vec"))
    c = items.select(F.col("id").alias("cid"), F.col("embedding").alias("vec"))
    one = sorted(tuple(r) for r in top_k_vectors(q, c, 5, "euclidean", True).collect())
    many = sorted(tuple(r) for r in top_k_vectors(q, c, 5, "euclidean", True, block_rows=50).collect())
    assert one == many


def test_topk_orders_ties_by_id_and_skips_infinite_vectors(spark):
    from cartwheel.operators.similarity import top_k_vectors
    rows = [(f"i{n:04}", [1.0, 2.0, float(n % 3)]) for n in range(3000)] + [("a", [float("inf"), 1.0, 1.0])]
    c = spark.createDataFrame(rows, "cid string, vec array<float>")
    q = spark.createDataFrame([("i0003", [1.0, 2.0, 0.0]), ("a", [1.0, 2.0, 1.0])], "qid string, vec array<float>")
    for metric in ("cosine", "euclidean"):
        found = {}
        for r in sorted(top_k_vectors(q, c, 3, metric, True, block_rows=1100).collect()):
            found.setdefault(r["qid"], []).append(r["cid"])
        assert found == {"i0003": ["i0000", "i0006", "i0009"], "a": ["i0001", "i0004", "i0007"]}


def test_large_catalog_takes_one_block(spark):
    from cartwheel.operators.similarity import top_k_vectors
    c = spark.range(30_000).select(F.col("id").alias("cid"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("vec"))
    q = c.filter("cid < 10").withColumnRenamed("cid", "qid")
    top = top_k_vectors(q, c, 2)
    assert top.count() == 20 and "sequence(0, 0" in top._jdf.queryExecution().analyzed().toString()


def _model_by_hand(base):
    """The user model computed with pandas: city mean, else country mean, else the
    global mean, plus a least-squares credit slope on the residuals."""
    cust = pd.read_parquet(os.path.join(base, "shop_customers.parquet"))
    cust["country"] = cust["country"].str.strip(" ").str.lower()
    users, _ = brute_vectors(base, "user_model_vectors")
    users = {k: v.astype(np.float64) for k, v in users.items() if np.any(v != 0)}
    credit = cust.creditLimit.dropna().astype(float)
    m, s = credit.mean(), credit.std(ddof=1)
    cust = cust.assign(z=[0.0 if pd.isna(c) else (float(c) - m) / s for c in cust.creditLimit])
    train = cust[cust.customerNumber.isin(users)]
    Y = np.vstack([users[c] for c in train.customerNumber])
    key = lambda r: (r.country, r.city)
    city_means, country_means = {}, {}
    for (ct, ci), idx in train.groupby(["country", "city"], dropna=False).indices.items():
        city_means[(ct, ci)] = Y[idx].mean(axis=0)
    for ct, idx in train.groupby("country", dropna=False).indices.items():
        country_means[ct] = Y[idx].mean(axis=0)
    g = Y.mean(axis=0)
    base_rows = np.vstack([city_means[key(r)] for r in train.itertuples()])
    z = train.z.to_numpy()
    beta = (z[:, None] * (Y - base_rows)).sum(axis=0) / (z * z).sum()
    out = {}
    for r in cust.itertuples():
        b = city_means.get(key(r), country_means.get(r.country, g))
        out[r.customerNumber] = (b + beta * r.z).astype(np.float32)
    return out


def test_search_by_groups_equals_search_of_all(spark):
    from cartwheel.operators.similarity import top_k_vectors
    rng = np.random.default_rng(5)
    items = [(f"i{i:04d}", v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))]
    items += [(f"copy{i}", items[i][1]) for i in range(20)] + [("nan", [float("nan")] * 8)]
    centres = rng.normal(size=(12, 8))
    # Group 0 is as wide as the whole space, the others are narrow; norms differ.
    users = [(f"g{i % 12}", i, ((rng.normal(size=8) if i % 12 == 0 else centres[i % 12] + rng.normal(size=8) / 50) * (1 + i)).tolist())
             for i in range(240)] + [("g1", 240, [float("inf")] * 8)]
    q = spark.createDataFrame(users, "near string, qid int, vec array<float>")
    c = spark.createDataFrame(items, "cid string, vec array<float>")
    want = sorted(map(tuple, top_k_vectors(q.select("qid", "vec"), c, 5).collect()))
    assert len(want) == 1200
    for block_rows in (100_000, 700):
        assert sorted(map(tuple, top_k_vectors(q, c, 5, block_rows=block_rows).collect())) == want
    assert top_k_vectors(q, c.limit(0)).count() == top_k_vectors(q.limit(0), c).count() == 0
