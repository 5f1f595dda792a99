"""File-level helpers: JSON documents, appends with differing fields, exact
decimals from floats, partition discovery."""

import decimal
from cartwheel.sources import documents as docs
from cartwheel.sources.tables import discover_partitions


def test_json_documents_round_trip(spark, tmp_path):
    rows = [(1, "a", None), (2, None, 3.5), (2, None, 3.5)]
    df = spark.createDataFrame(rows, "id long, name string, price double")
    docs.write_json_documents(df, str(tmp_path / "j"), keep_nulls=True)
    back = docs.read_json_documents(spark, str(tmp_path / "j"), schema=df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_multi_line_documents_infer_union(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n {"Id": 1, "Title": "x"},\n {"Id": 2, "Price": 19.99}\n]\n')
    (tmp_path / "b.json").write_text('{\n "Id": 3, "Tags": ["p", "q"]\n}\n')
    df = docs.read_json_documents(spark, str(tmp_path / "*.json"), multi_line=True)
    assert set(df.columns) == {"Id", "Title", "Price", "Tags"}
    got = {r["Id"]: r for r in df.collect()}
    assert got[2]["Price"] == decimal.Decimal("19.99") and got[2]["Title"] is None
    assert got[3]["Tags"] == ["p", "q"]


def test_append_documents_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "id long, b double")
    out = docs.append_documents(a, b)
    assert out.count() == 3 and set(out.columns) == {"id", "a", "b"}


def test_floats_to_decimal_by_text(spark):
    df = spark.createDataFrame([(0.1, 1.5, "s"), (None, -2.25, "t")], "x double, y float, z string")
    out, rejected = docs.floats_to_decimal(df, 20, 10)
    assert rejected.count() == 0
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["decimal(20,10)", "decimal(20,10)", "string"]
    assert out.first()["x"] == decimal.Decimal("0.1")


def test_numbers_that_fit_no_decimal_are_kept_apart(spark):
    numbers = [0.25, 1.5e-12, 1.23e29, float("nan"), float("-inf"), None]
    exact, rejected = docs.floats_to_decimal(spark.createDataFrame([(x,) for x in numbers], "x double"))
    assert [r["x"] for r in exact.collect()] == [decimal.Decimal("0.25"), None]
    assert [repr(r["x"]) for r in rejected.collect()] == ["1.5e-12", "1.23e+29", "nan", "-inf"]


def test_discover_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    df.write.partitionBy("k").parquet(path)
    spark.sql(f"CREATE TABLE disc_t (v string, k int) USING parquet PARTITIONED BY (k) LOCATION '{path}'")
    assert spark.table("disc_t").count() == 0
    spark.createDataFrame([("c", 9.5)], "v string, extra double").write.parquet(f"{path}/k=3")
    new_cols = [tuple(r) for r in discover_partitions(spark, "disc_t").collect()]
    assert spark.table("disc_t").count() == 3
    assert new_cols == [("extra", "double")]
