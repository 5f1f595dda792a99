"""Every text operator on small made-up tables: nulls, empty texts, ties, repeated rows, extra columns."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwheel.llm import (classify_quality, decontaminate, language_model, licenses, line_dedup, packing,
                           quality_rules, token_files, tool_calls)
from cartwheel.llm.tokens import default_tokenizer
from cartwheel.session import scratch_path

_RANDOM = random.Random(5)
_WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(_RANDOM.choices(_WORDS, k=70))
LONG = " ".join(_RANDOM.choices(_WORDS, k=300))
NEAR = LONG.replace(LONG.split()[150], "changed", 1)
OTHER = " ".join(_RANDOM.choices(_WORDS, k=90))
ROWS = [(1, LONG), (2, LONG), (3, NEAR), (4, OTHER + " " + PASSAGE), (5, PASSAGE + "\n" + OTHER[::-1]), (6, None), (7, ""),
        (8, "short text"), (9, "!!! ***"), (None, OTHER), (8, "short text")]
SCHEMA = "doc_id long, text string, score string, rank int, line string, n long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(spark, docs, no_docs):
    out = line_dedup.deduplicate(spark, docs)
    rows = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == [*docs.columns, "removed_words"] and out.count() == len(ROWS)
    assert rows[1]["text"] == LONG and rows[2]["text"].strip() == "" and rows[2]["removed_words"] == 300
    assert rows[4]["removed_words"] == 0 and PASSAGE in rows[4]["text"]
    assert rows[5]["removed_words"] == 70 and rows[5]["text"].strip() == OTHER[::-1]
    assert rows[6]["text"] is None and rows[8]["text"] == "short text"
    assert line_dedup.deduplicate(spark, no_docs).count() == 0


def test_benchmark_items(spark, docs, no_docs):
    items = spark.createDataFrame([(10, PASSAGE), (11, PASSAGE.upper()), (12, "too short"), (13, None),
                                   (14, "none of these words stands anywhere at all"), (15, "Short text!"), (16, "text"), (17, "text short")], "item_id long, text string")
    found = decontaminate.find_items(spark, docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["contained"]) for r in found) == [
        (4, 10, 1.0), (4, 11, 1.0), (5, 10, 1.0), (5, 11, 1.0), (8, 15, 1.0), (8, 16, 1.0)]
    assert decontaminate.find_items(spark, no_docs, items).count() == 0
    assert decontaminate.find_items(spark, docs, items.limit(0)).count() == 0


def test_quality_rules(spark, docs, no_docs):
    rows = {r["doc_id"]: r for r in quality_rules.judge(spark, docs).collect()}
    assert rows[1]["n_words"] == 300 and rows[6]["n_words"] == 0 and rows[9]["n_symbols"] == 3
    assert all(0 <= r["quality"] <= 1 for r in rows.values())
    assert quality_rules.judge(spark, no_docs).count() == 0


def test_token_files_and_packing(spark, docs, no_docs):
    path = scratch_path(spark, "test-tokens")
    token_files.write(docs, path, default_tokenizer())
    rows = sorted(token_files.read(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9]
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    assert rows[6]["n_tokens"] == 1 and rows[6]["ids_crc32"] == zlib.crc32(np.array([2], "<u4"))
    packed = packing.pack(spark, docs, default_tokenizer(), sequence=512).collect()
    assert sum(r["length"] for r in packed) == sum(r["n_tokens"] for r in rows)
    by = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert by.get(r["sequence_id"], 0) == r["offset"]
        by[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by.values()) <= 512
    assert packing.pack(spark, no_docs, default_tokenizer()).count() == 0


def test_short_texts_leave_little_padding(spark):
    texts = [""] * 3000 + ["a few words"] * 700 + [" ".join(_WORDS[:k]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(spark, docs, default_tokenizer()).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == len(texts) and max(filled.values()) <= 2048
    assert len(filled) <= sum(filled.values()) / 2048 * 1.1 + 1


def test_rows_with_one_id_lose_only_what_they_repeat(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE + " and more"), (2, OTHER), (2, OTHER)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["text"].strip(), r["removed_words"]) for r in line_dedup.deduplicate(spark, docs).collect())
    assert found == [(1, PASSAGE, 0), (2, "and more", 70), (2, OTHER, 0), (2, OTHER, 0)]


def test_classifier_finds_shouted_text(spark, no_docs):
    rows = [(i, " ".join(_RANDOM.choices(_WORDS, k=60))) for i in range(80)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 4 == 0 else t) for i, t in rows] + [(None, None), (99, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    model = classify_quality.fit(docs, labels, F.lit(True))
    found = {r["doc_id"]: r["score"] for r in classify_quality.score(docs, model).collect()}
    assert len(found) == 82 and all((found[i] >= 0.7) == (i % 4 != 0) for i in range(40, 80))
    assert classify_quality.score(docs, classify_quality.fit(docs, labels.limit(0), F.lit(True))).count() == 82


def test_language_model(spark, docs, no_docs):
    rows = {r["doc_id"]: r for r in language_model.likelihood(spark, docs, F.lit(True)).collect()}
    assert rows[6]["n_tokens"] == 1 and rows[6]["score"] == rows[7]["score"] < 0
    assert rows[1]["n_known"] == rows[1]["n_tokens"] == 301 and rows[1]["score"] / 300 > rows[4]["score"] / 100
    assert language_model.likelihood(spark, no_docs, F.lit(True)).count() == 0


def test_likelihood_uses_every_context(spark):
    """Scores don't depend on how many contexts are sent to the executors."""
    words = ["red", "green", "blue", "grün", "синий", "青い", "cart", "wheel"]
    texts = [" ".join(words[(i * k + k // 3) % 8] for k in range(40)) for i in range(1, 20)] + ["unseen: zebra", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every, few = ({r["doc_id"]: r["score"] for r in language_model.likelihood(spark, docs, F.col("doc_id") < 15, n).collect()}
                  for n in (24_000, 9))
    assert len(every) == len(few) == 22
    assert all(few[i] == pytest.approx(every[i], rel=1e-5) for i in every)


def test_licenses(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "GNU Lesser General Public License, all rights\nreserved", "released under the MIT License", None, "mit"]
    rows = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i]["labels"] for i in range(5)] == ["cc-by,cc-by-nc", "gpl,lgpl,reserved", "mit", "", ""]
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 2, 5)


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, "a", "add", '{"y": 2, "x": 1}', None), (1, "b", "add", '{"x": "one"}', ["a"]), (1, "c", "add", "no json", ["b", "a"]),
        (1, "d", "add", '{"x":1}', ["e"]), (1, "e", "sub", '{}', ["d"]), (1, "a", "add", '{"y": 2, "x": 1}', None), (2, None, "add", "{}", None),
    ], "conv_id long, call_id string, tool string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "a", "3"), (1, "a", "3"), (1, "z", "lost")], "conv_id long, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", False)],
                                       "tool string, name string, type string, required boolean")
    rows = {r["call_id"]: r for r in tool_calls.link(spark, calls, results, parameters).collect()}
    assert {k: r["step"] for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None}
    assert rows["a"]["valid"] and rows["a"]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","step":0,"tool":"add"}'
    assert rows["b"]["errors"] == ["wrong type x", "no result"] and "arguments are no object" in rows["c"]["errors"]
    assert "unknown tool" in rows["e"]["errors"] and "never runs" in rows["d"]["errors"]


def test_pipeline_keeps_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns, name
    assert corpus_pipeline.run(spark, sf0001).count() > 0
