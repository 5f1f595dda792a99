"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as a written table, and
returns documents with the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import classify_quality, decontaminate, line_dedup, packing, similar_texts
from cartwheel.llm.tokens import default_tokenizer
from cartwheel.session import scratch_path
from cartwheel.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels table, accepts."""
    model = classify_quality.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return classify_quality.score(docs, model).where(F.col("score") >= classify_quality.GOOD).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go."""
    left = line_dedup.deduplicate(spark, docs)
    return left.where((F.col("removed_words") == 0) | F.col("text").rlike("[^ \\t-\\r]")).select(
        *(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of similar documents."""
    others = similar_texts.classes(spark, docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    leaks = decontaminate.find_items(spark, docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All kept documents as pieces of training sequences."""
    return packing.pack(spark, docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("passages", cut_repeated_passages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the written result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
