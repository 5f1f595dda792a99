"""Rule checks and relational queries against their SQL statements."""

import pytest

from cartwheel.plans import quality, relational
from tests.conftest import assert_same_rows

CASES = [
    (quality.customer_constraint_violations, quality.CUSTOMER_CONSTRAINT_VIOLATIONS_SQL),
    (quality.order_line_key_violations, quality.ORDER_LINE_KEY_VIOLATIONS_SQL),
    (quality.foreign_key_orphans, quality.FOREIGN_KEY_ORPHANS_SQL),
    (relational.product_line_summary, relational.PRODUCT_LINE_SUMMARY_SQL),
    (relational.customers_per_product_line, relational.CUSTOMERS_PER_PRODUCT_LINE_SQL),
    (relational.revenue_by_customer_and_line, relational.REVENUE_BY_CUSTOMER_AND_LINE_SQL),
    (relational.buyers_of_top_products, relational.BUYERS_OF_TOP_PRODUCTS_SQL),
    (relational.order_line_match, relational.ORDER_LINE_MATCH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(fn(spark, base), base, sql)


def test_rule_violations_small(spark):
    from cartwheel.operators.quality import rule_violations
    df = spark.createDataFrame(
        [(1, "a", "x" * 5), (1, None, "é" * 3), (2, "b", None), (None, "c", "abcdef")],
        "k bigint, name string, code string")
    got = sorted((repr(r["k"]), r["rule"]) for r in rule_violations(
        df, ["k"], ["k", "name"], {"code": 3}, ["k"]).collect())
    want = [(1, "length:code"), (1, "not_null:name"), (None, "not_null:k"),
            (None, "length:code"), (1, "duplicate_key"), (1, "duplicate_key")]
    assert got == sorted((repr(k), r) for k, r in want)


def test_ad_hoc_sql_runs_ctes(spark, sf001):
    df = relational.ad_hoc_sql_over_tables(spark, sf001)
    assert df.columns == ["country", "month", "total_sales", "orders", "buyers"]
    assert df.count() > 0
    assert "known_lines" not in [t.name for t in spark.catalog.listTables()]


def test_product_line_edits(spark, sf001, tmp_path):
    base_lines = {r["productLine"] for r in spark.read.parquet(f"{sf001}/product_lines.parquet").collect()}
    existing = sorted(base_lines)[0]
    res = relational.product_line_edits(
        spark, sf001,
        inserts=[{"productLine": "Hovercraft", "textDescription": "Air cushion, models"},
                 {"productLine": existing, "textDescription": "dup"}],
        updates=[("textDescription", "Updated", "Hovercraft"), ("htmlDescription", "<p/>", None)],
        deletes=[existing, None],
        output_root=str(tmp_path / "pl"))
    rows = {r["productLine"]: r for r in res.collect()}
    assert rows["Hovercraft"]["textDescription"] == "Updated"
    assert existing not in rows
    assert set(rows) == (base_lines - {existing}) | {"Hovercraft"}
    assert all(r["htmlDescription"] == "<p/>" for r in rows.values())
    failed = spark.read.parquet(next((tmp_path / "pl").glob("version=*")).as_posix() + "/failed").collect()
    assert [(r["statement"], r["index"]) for r in failed] == [("insert", 1)]
