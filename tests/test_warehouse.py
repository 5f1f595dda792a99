"""Warehouse queries against their SQL statements, on regular and odd data."""

import pytest

from cartwheel.plans import warehouse as plan
from tests.conftest import assert_same_rows

CASES = [
    (plan.dim_customers, plan.DIM_CUSTOMERS_SQL),
    (plan.dim_products, plan.DIM_PRODUCTS_SQL),
    (plan.dim_locations, plan.DIM_LOCATIONS_SQL),
    (plan.fact_orders, plan.FACT_ORDERS_SQL),
    (plan.sales_by_country, plan.SALES_BY_COUNTRY_SQL),
    (plan.sales_by_country_legacy, plan.SALES_BY_COUNTRY_LEGACY_SQL),
    (plan.top_countries_by_sales, plan.TOP_COUNTRIES_BY_SALES_SQL),
    (plan.sales_detail, plan.SALES_DETAIL_SQL),
    (plan.sales_by_line_and_country, plan.SALES_BY_LINE_AND_COUNTRY_SQL),
    (plan.top_products_in_range, plan.TOP_PRODUCTS_IN_RANGE_SQL),
    (plan.report_date_bounds, plan.REPORT_DATE_BOUNDS_SQL),
    (plan.report_filter_values, plan.REPORT_FILTER_VALUES_SQL),
    (plan.fact_orders_refresh, plan.FACT_ORDERS_REFRESH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(fn(spark, base), base, sql)


def test_sales_totals_conserved(spark, sf001):
    from pyspark.sql import functions as F
    detail = plan.sales_detail(spark, sf001).agg(F.sum("total_sales")).first()[0]
    regroup = plan.sales_by_line_and_country(spark, sf001).agg(F.sum("total_sales")).first()[0]
    assert detail == regroup


def test_top_products_filters(spark, sf001):
    from pyspark.sql import functions as F
    countries = plan.report_filter_values(spark, sf001).filter("kind = 'country'").collect()
    c = countries[0]["value"]
    res = plan.top_products_in_range(spark, sf001, "2022-01-01", "2022-12-31", country=c, top_n=3)
    assert res.count() <= 3
    ranks = [r["rank"] for r in res.orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    with pytest.raises(ValueError):
        plan.top_products_in_range(spark, sf001, top_n=11)


def test_star_schema_job_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    m1 = {r["table_name"]: r["row_count"] for r in plan.star_schema_job(spark, sf0001, "star_test", out).collect()}
    m2 = {r["table_name"]: r["row_count"] for r in plan.star_schema_job(spark, sf0001, "star_test", out).collect()}
    assert m1 == m2
    assert m1["fact_orders"] == plan.fact_orders(spark, sf0001).count()
    assert m1["dim_customers"] == plan.dim_customers(spark, sf0001).count()


def test_refreshed_fact_equals_a_new_one(spark, sf001, tmp_path):
    out = str(tmp_path / "fact")
    plan.fact_orders_refresh(spark, sf001, "2023-06-30", out)
    columns = [f.name for f in plan.fact_orders(spark, sf001).schema]
    fact = spark.read.parquet(out).select(*columns)
    assert_same_rows(fact, sf001, plan.FACT_ORDERS_SQL)
    files = sorted(p.name for p in (tmp_path / "fact").rglob("*.parquet"))
    plan.refresh_fact(spark, plan._inputs(spark, sf001), out)
    assert files == sorted(p.name for p in (tmp_path / "fact").rglob("*.parquet"))
