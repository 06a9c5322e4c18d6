"""Supplier feed and rating log jobs compared with SQL, plus generated suppliers."""

from __future__ import annotations

import hashlib

import pytest
from quarry.plans import ratings as r
from quarry.plans import suppliers as s
from quarry.sources import generate
from tests.sql_check import assert_matches_sql

SQL_CHECKED = [
    (s.supplier_company_value_counts, s.SUPPLIER_COMPANY_VALUE_COUNTS_SQL),
    (s.temperature_to_fahrenheit, s.TEMPERATURE_TO_FAHRENHEIT_SQL),
    (s.supplier_sql_view, s.SUPPLIER_SQL_VIEW_SQL),
    (r.rating_line_fields, r.RATING_LINE_FIELDS_SQL),
    (r.rating_time_parse, r.RATING_TIME_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_generated_suppliers(spark, odd):
    a = s.generate_suppliers(spark, odd, n=300, seed=5)
    b = s.generate_suppliers(spark, odd, n=300, seed=5)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    companies = {x.company for x in spark.read.parquet(f"{odd}/supplier_feed.parquet").collect() if x.company is not None}
    assert len(rows) == 300 and all(x.company in companies for x in rows)
    assert all(1 <= x.share_price <= 10000 and round(x.share_price, 2) == x.share_price for x in rows)
    assert all(x.email.count("@") == 1 and all(x.email.split("@")) and x.supplier_contact for x in rows)


def test_generated_suppliers_draw_companies_without_gathering_them(spark):
    companies = spark.range(3000).selectExpr("concat('company ', id % 1000) AS company")
    table = generate.generate_suppliers(spark, 200, companies, seed=5)
    assert "collect_list" not in table._jdf.queryExecution().toString()
    names = sorted(f"company {i}" for i in range(1000))
    number = lambda i: int(hashlib.md5(f"5:company:{i}".encode()).hexdigest()[:8], 16) % 1000
    assert {r.id: r.company for r in table.collect()} == {i: names[number(i)] for i in range(200)}
