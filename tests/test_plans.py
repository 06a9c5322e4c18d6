"""Physical plans: filters reach the scan, scans read only needed columns, native jobs stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from quarry.plans import customers, orders, pos, products


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_time_range_reaches_the_scan(spark, odd):
    text = plan(pos.pos_daily_count(spark, odd))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at" in text
    assert "ReadSchema: struct<sold_at:timestamp>" in text


def test_comparison_filter_reaches_the_scan(spark, odd):
    text = plan(orders.order_filter_compare(spark, odd))
    assert "EqualTo(category,Technology)" in text and "GreaterThan(quantity,10)" in text


def test_group_sum_reads_two_columns(spark, odd):
    text = plan(orders.customer_sales_sum(spark, odd))
    assert "ReadSchema: struct<customer_id:string,sales:double>" in text
    assert "partial_sum" in text


@pytest.mark.parametrize(
    "job",
    [customers.customer_name_slices, customers.customer_greeting_template, orders.order_arithmetic,
     orders.order_math_functions, pos.document_tag_arrays, pos.document_tag_sets, products.product_name_flat_map,
     products.embedding_axis_sums, orders.order_filter_expression],
    ids=lambda j: j.__name__,
)
def test_native_jobs_run_no_python(spark, odd, job):
    text = plan(job(spark, odd))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_python_only_where_intended(spark, odd):
    assert "ArrowEvalPython" in plan(products.product_price_udf_map(spark, odd))
    assert "FlatMapCoGroups" in plan(products.product_nearest_search(spark, odd))


def test_product_vectors_need_no_shuffle_by_product(spark, odd):
    text = plan(products.build_product_vectors(products.catalog(spark, odd)))
    assert "Join" not in text and not re.search(r"hashpartitioning\(product_id", text)
