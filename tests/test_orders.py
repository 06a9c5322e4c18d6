"""Order-line jobs compared with SQL over the same tables, plus invariants without SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import orders as q
from tests.sql_check import assert_matches_sql, duckdb_result

SQL_CHECKED = [
    (q.order_total_and_average, q.ORDER_TOTAL_AND_AVERAGE_SQL),
    (q.customer_sales_sum, q.CUSTOMER_SALES_SUM_SQL),
    (q.order_quantity_fold, q.ORDER_QUANTITY_FOLD_SQL),
    (q.sales_share_by_category, q.SALES_SHARE_BY_CATEGORY_SQL),
    (q.customer_keyed_reduce, q.CUSTOMER_KEYED_REDUCE_SQL),
    (q.order_describe_numeric, q.ORDER_DESCRIBE_NUMERIC_SQL),
    (q.order_head_rows, q.ORDER_HEAD_ROWS_SQL),
    (q.order_tail_rows, q.ORDER_TAIL_ROWS_SQL),
    (q.order_lines_project_rename, q.ORDER_LINES_PROJECT_RENAME_SQL),
    (q.order_line_unit_price, q.ORDER_LINE_UNIT_PRICE_SQL),
    (q.order_arithmetic, q.ORDER_ARITHMETIC_SQL),
    (q.order_math_functions, q.ORDER_MATH_FUNCTIONS_SQL),
    (q.order_filter_compare, q.ORDER_FILTER_COMPARE_SQL),
    (q.order_filter_expression, q.ORDER_FILTER_EXPRESSION_SQL),
    (q.order_missing_sales, q.ORDER_MISSING_SALES_SQL),
    (q.order_even_lines, q.ORDER_EVEN_LINES_SQL),
    (q.order_surcharge_update, q.ORDER_SURCHARGE_UPDATE_SQL),
    (q.segment_fill_missing, q.SEGMENT_FILL_MISSING_SQL),
    (q.order_distinct_rows, q.ORDER_DISTINCT_ROWS_SQL),
    (q.lookup_table_from_rows, q.LOOKUP_TABLE_FROM_ROWS_SQL),
    (q.order_table_profile, q.ORDER_TABLE_PROFILE_SQL),
    (q.order_late_arrivals, q.ORDER_LATE_ARRIVALS_SQL),
    (q.segment_variant_counts, q.SEGMENT_VARIANT_COUNTS_SQL),
    (q.order_sales_exact_quantiles, q.ORDER_SALES_EXACT_QUANTILES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_table_profile(spark, odd):
    got = {r.column_name: r for r in q.order_table_profile(spark, odd).collect()}
    exp = duckdb_result("SELECT count(*) n, count(sales) s, count(segment) g FROM store_orders", odd)
    assert got["sales"].non_null == exp.s[0] and got["segment"].non_null == exp.g[0]
    assert got["row_id"].ordinal == 1 and got["row_id"].data_type == "bigint"
    assert got["order_ts"].data_type == "timestamp"
    assert {r.n_rows for r in got.values()} == {exp.n[0]}
    assert {r.n_columns for r in got.values()} == {18}


def test_approx_quantiles_within_rank_error(spark, odd):
    got = q.order_sales_quantiles_approx(spark, odd).collect()
    src = duckdb_result("SELECT category, sales FROM store_orders WHERE sales IS NOT NULL", odd)
    import math

    for r in got:
        vals = sorted(src[src.category == r.category].sales.tolist())
        n = len(vals)
        assert r.n == n
        for p, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "value must occur"
            assert min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_error(spark, odd):
    got = q.region_distinct_customers_approx(spark, odd).collect()
    exp = duckdb_result(
        "SELECT region, count(*) n, count(DISTINCT customer_id) d FROM store_orders GROUP BY region", odd
    ).set_index("region")
    assert len(got) == len(exp)
    for r in got:
        assert r.n_lines == exp.loc[r.region, "n"]
        assert abs(r.approx_customers - exp.loc[r.region, "d"]) <= 0.05 * exp.loc[r.region, "d"]


def test_integer_range_evens(spark, odd):
    rows = q.integer_range_evens(spark, odd).orderBy("position").collect()
    assert [(r.position, r.value) for r in rows] == [(i + 1, 2 * i) for i in range(10)]


def test_preview_rows_come_from_the_table(spark, odd):
    got = q.order_preview(spark, odd).collect()
    assert len(got) == 20
    ids = {r.row_id for r in got}
    assert spark.read.parquet(f"{odd}/store_orders.parquet").filter(F.col("row_id").isin(list(ids))).count() >= 20


def test_keyed_reduce_hot_key_and_missing_values(spark):
    from quarry.operators.aggregate import keyed_reduce

    rows = [("hot", i) for i in range(5000)] + [("hot", None), ("cold", None), ("mid", 4), ("mid", 9)]
    df = spark.createDataFrame(rows, "k string, q int").repartition(6)
    got = {r.k: r.reduced for r in keyed_reduce(df, "k", "q", max, "int").collect()}
    assert got == {"hot": 4999, "cold": None, "mid": 9}
    total = {r.k: r.reduced for r in keyed_reduce(df, "k", "q", lambda a, b: a + b, "bigint").collect()}
    assert total == {"hot": sum(range(5000)), "cold": None, "mid": 13}
