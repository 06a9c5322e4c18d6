"""Names as sold, cohorts, forecasts, the star schema, the price board, churn scores and reporting lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.asof import with_latest_event
from quarry.operators.hierarchy import measure_hierarchy
from quarry.plans import churn, order_history, price_board, responses, star_schema
from quarry.streaming.sources import parquet_stream
from quarry.workspace import read_table, scratch_name
from tests.sql_check import assert_matches_sql

JOBS = [
    (order_history.order_lines_as_sold, order_history.ORDER_LINES_AS_SOLD_SQL),
    (order_history.customer_cohort_retention, order_history.CUSTOMER_COHORT_RETENTION_SQL),
    (order_history.product_demand_forecast, order_history.PRODUCT_DEMAND_FORECAST_SQL),
    (price_board.supplier_price_board_stream, price_board.PRICE_BOARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_latest_event_across_ranges(spark):
    """One key has most rows, and many ranges of it hold no event."""
    draw = random.Random(4)
    at = lambda s: None if s is None else datetime(2024, 1, 1) + timedelta(seconds=s)
    rows = [(i, None if i % 50 == 0 else "hot" if i % 5 else f"k{i % 7}", draw.randrange(1000)) for i in range(2000)]
    events = [(i, k, None if i == 0 else draw.randrange(1000)) for k in ("hot", "k1", "k2", None) for i in range(6)] + [(9, "hot", 500), (8, "hot", 500)]
    left = spark.createDataFrame([(i, k, at(t)) for i, k, t in rows], "i long, k string, at timestamp")
    right = spark.createDataFrame([(i, k, at(t)) for i, k, t in events], "i long, k string, since timestamp")
    found = {r.i: r.event and r.event.i for r in with_latest_event(left, right, "k", "at", "since", "i", tasks=40).collect()}
    for i, k, t in rows:
        past = [(-1 if s is None else s, e) for e, x, s in events if k is not None and x == k and (s is None or s <= t)]
        assert found[i] == (max(past)[1] if past else None)
    assert with_latest_event(left, right.where("false"), "k", "at", "since", "i").where("event is null").count() == 2000


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_star_gives_the_lines_back(spark, request, folder):
    data_dir, name = request.getfixturevalue(folder), scratch_name("star_test")
    for _ in range(2):
        star = star_schema.sales_star_schema_load(spark, data_dir, name)
        assert_matches_sql(star.drop(*star_schema.KEYS), star_schema.STAR_LINES_SQL, data_dir)
    for part, columns in star_schema.DIMENSIONS.items():
        members = spark.table(f"{name}_{part}")
        n = star.select(columns).distinct().count()
        assert members.count() == members.select(f"{part}_key").distinct().count() == n == star.select(f"{part}_key", *columns).distinct().count()


def test_price_board_survives_restarts_in_any_order(spark, sf, tmp_path):
    feed = read_table(spark, sf, "supplier_feed")
    want = set(map(tuple, price_board.supplier_price_board_stream(spark, sf).collect()))
    parts = [feed.where(F.pmod(F.hash("feed_row_id"), F.lit(4)) == i).coalesce(1) for i in range(4)]
    for i in (2, 0, 3, 1):
        parts[i].write.mode("append").parquet(f"{tmp_path}/feed")
        price_board.keep_board(parquet_stream(spark, f"{tmp_path}/feed", feed.schema, 1), f"{tmp_path}/board", f"{tmp_path}/checkpoint")
    assert set(map(tuple, price_board.read_board(spark, f"{tmp_path}/board").collect())) == want and want


def test_price_board_of_an_empty_feed(spark, sf, tmp_path):
    read_table(spark, sf, "supplier_feed").limit(0).write.parquet(f"{tmp_path}/supplier_feed.parquet")
    assert price_board.supplier_price_board_stream(spark, str(tmp_path)).count() == 0


def plain_churn(rows):
    """The same model by Newton steps."""
    x = np.array([[np.nan if v is None else float(v) for v in r[2:]] for r in rows])
    x[~np.isfinite(x)] = np.nan
    known = np.array([r[1] is not None for r in rows])
    y = np.array([r[1] is not None and r[1] < 1 for r in rows], float)
    deviation = np.nanstd(x[known], axis=0, ddof=1)
    x = np.nan_to_num((x - np.nanmean(x[known], axis=0)) / np.where(deviation > 0, deviation, np.inf))
    x = np.column_stack([np.ones(len(x)), x])
    a, b, w, ridge = x[known], y[known], np.zeros(x.shape[1]), np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w += np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) / len(a) + ridge, a.T @ (b - p) / len(a) - ridge @ w)
    return 1 / (1 + np.exp(-x @ w))


def test_churn_scores_equal_a_plain_fit(spark, odd):
    draw = np.random.default_rng(3)
    rows = [(f"c{i}", [0, 1, None][int(draw.integers(0, 5)) % 3], None if i % 9 == 0 else int(draw.integers(18, 90)), [float(i * i), float("nan"), float("inf")][max(0, i % 20 - 17)], int(draw.integers(0, 9)), 5.0) for i in range(300)]
    schema = "customer_id string, is_active_member int, age int, balance double, n_orders long, total_sales double"
    profiles = spark.createDataFrame(rows, schema)
    found = {r[0]: r[1] for r in churn.score_churn(profiles).collect()}
    assert [found[r[0]] for r in rows] == pytest.approx(plain_churn(rows).tolist(), abs=1e-6)
    assert {r[1] for r in churn.score_churn(profiles.where("is_active_member = 0 or is_active_member is null")).collect()} == {1.0}
    assert {r[1] for r in churn.score_churn(profiles.where("is_active_member is null")).collect()} == {None}
    accounts = read_table(spark, odd, "customer_accounts").distinct()
    assert churn.customer_churn_scores(spark, odd).where("churn_probability between 0 and 1").count() == accounts.count()


def plain_chart(managers):
    """Level, top and number of others below, by walking every chain."""
    through = {i: set() for i in managers}
    ends = {}
    for i in managers:
        x, seen = i, []
        while x in managers and x not in seen:
            seen.append(x)
            x = managers[x]
        ends[i] = (None, None) if x in managers else (len(seen) - 1, seen[-1])
        for above in seen:
            through[above].add(i)
    return {i: (*ends[i], len(through[i] - {i})) for i in managers}


def test_hierarchies_of_any_shape(spark):
    draw = random.Random(8)
    wide = {i: None if i % 40 == 0 else draw.randrange(i) for i in range(300)}
    chain = {1000 + i: 999 + i for i in range(130)}
    circles = {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001, 2004: 2003, 2005: 2003, 2010: 2010, 2011: 2010, 2020: 2021, 2021: 2020}
    for managers in (wide | chain | circles, {1: 1}, {1: 2, 2: 1}, {5: None}, {}):
        nodes = spark.createDataFrame(list(managers.items()), "id long, manager long")
        assert {r[0]: tuple(r[1:]) for r in measure_hierarchy(nodes, "id", "manager").collect()} == plain_chart(managers)


def test_org_chart_takes_the_latest_record(spark, odd):
    records = responses.api_employee_records_ingest(spark, odd).where("id is not null").join(read_table(spark, odd, "api_responses"), "response_id")
    latest = {}
    for r in sorted(records.collect(), key=lambda r: (r.fetched_at, r.response_id, r.position)):
        latest[r.id] = r.name, r.manager_id
    plain = plain_chart({i: m for i, (_, m) in latest.items()})
    direct = lambda i: sum(m == i for x, (_, m) in latest.items() if x != i)
    found = {r[0]: tuple(r[1:]) for r in responses.employee_org_chart(spark, odd).collect()}
    assert found == {i: (*latest[i], *plain[i][:2], direct(i), plain[i][2]) for i in latest}
