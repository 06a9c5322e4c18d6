"""API responses, HTML pages and change requests: SQL checks, brute-force replays and odd inputs."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans import pages as pg
from quarry.plans import responses as r
from quarry.sources import api, html
from tests.sql_check import assert_matches_sql

SQL_CHECKED = [
    (r.api_employee_records_ingest, r.API_EMPLOYEE_RECORDS_INGEST_SQL),
    (r.api_price_quote_ingest, r.API_PRICE_QUOTE_INGEST_SQL),
    (r.order_amount_total, r.ORDER_AMOUNT_TOTAL_SQL),
    (r.quote_price_lookup, r.QUOTE_PRICE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j.__name__ for j, _ in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _replay(changes: pd.DataFrame, catalog: pd.DataFrame):
    """Run the change requests one at a time, as a product service would."""
    products = {int(k): dict(name=n, description=d, price=p) for k, n, d, p in catalog.itertuples(index=False)}
    inserted, status = [], {}
    for ch in changes.sort_values(["received_at", "change_id"]).itertuples(index=False):
        pid = None if pd.isna(ch.product_id) else int(ch.product_id)
        try:
            body = json.loads(ch.body) if ch.body is not None else None
        except ValueError:
            body = None
        if ch.op == "insert":
            b = body if isinstance(body, dict) else {}
            price = b.get("price")
            inserted.append(dict(name=b.get("name"), description=b.get("description"),
                                 price=None if price is None else int(float(price))))
            status[ch.change_id] = "applied"
        elif ch.op == "update":
            if pid is None or pid not in products:
                status[ch.change_id] = "not found"
            elif not isinstance(body, dict) or any(k != "name" for k in body):
                status[ch.change_id] = "invalid"
            else:
                if "name" in body:
                    products[pid]["name"] = body["name"]
                status[ch.change_id] = "applied"
        elif ch.op == "delete":
            if pid is None or pid not in products:
                status[ch.change_id] = "not found"
            else:
                del products[pid]
                status[ch.change_id] = "applied"
        else:
            status[ch.change_id] = "invalid"
    final = [(k, v["name"], v["description"], v["price"]) for k, v in products.items()]
    final += [(None, v["name"], v["description"], v["price"]) for v in inserted]
    return status, final


def _norm_price(p):
    return None if p is None or pd.isna(p) else int(p)


def test_quote_lookup(spark, odd):
    rows = r.quote_price_lookup(spark, odd).collect()
    assert rows
    for row in rows:
        prices = dict(row.with_override)
        assert prices["NVK"] == 1.0
        assert row.symbols == sorted(row.symbols)
        assert row.alt_or_zero is not None


def test_fetch_stores_bodies_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def fake_fetch(url):
        # A made-up service for the test: one url fails, one answers 404.
        calls.add(1)
        if url.endswith("boom"):
            raise ConnectionError("refused")
        if url.endswith("missing"):
            return 404, "<html>Not Found</html>"
        return 200, json.dumps([{"id": 1, "name": "A"}, {"id": 2, "dept": "Ops", "salary": 10}])

    urls = spark.createDataFrame([("https://h.example/v1/employees",), ("https://h.example/missing",),
                                  ("https://h.example/boom",)], "url string")
    stored = api.fetch_and_store(urls, fake_fetch, str(tmp_path / "bodies"))
    assert stored.count() == 3 and calls.value == 3
    parsed = stored.withColumn("response_id", F.monotonically_increasing_id())
    records, rejects = api.employee_records(parsed)
    assert records.count() == 2 and rejects.count() == 2
    assert calls.value == 3
    reasons = sorted(x.reason for x in rejects.collect())
    assert reasons == ["status 0", "status 404"]


# Made-up page for the test: an unclosed card, markup inside a script, entities and a bare alt text.
PAGE = """<html><head><script>var x = "<div class='card'><h5>fake</h5></div>";</script></head><body>
<div id="other"><div class="card"><h5>outside</h5></div></div>
<div class="row" id="cards">
 <div class="card"><img src="/a.jpg" alt="12 lines #Ann &amp; Bo"><h5>First &amp; best</h5><a href="/p/1">x</a></div>
 <div class="card extra"><img src="/b.jpg" alt="cover"><h5>Second</h5><p><a href="/p/2">y</a>
 <div class="card"><h5>Third</h5></div>
</div>
<table><tr><th>Name</th><th>Pts</th></tr><tr><td> Ana&nbsp;</td><td></td></tr><tr><td>Bo</td><td>3</td></tr></table>
</body></html>"""


def test_cards_from_a_messy_page(spark):
    assert html.cards(PAGE) == [
        (0, "First & best", "/p/1", "/a.jpg", "12 lines #Ann & Bo"),
        (1, "Second", "/p/2", "/b.jpg", "cover"),
        (2, "Third", None, None, None),
    ]
    pages = spark.createDataFrame([(7, PAGE), (8, "<p>none</p>")], "page_id long, html string")
    got = sorted(tuple(r) for r in html.extract_cards(pages).collect())
    assert got == [
        (7, 0, "First & best", "/p/1", "/a.jpg", "12 lines", "Ann & Bo"),
        (7, 1, "Second", "/p/2", "/b.jpg", "cover", None),
        (7, 2, "Third", None, None, None, None),
    ]


def test_tables_from_a_messy_page():
    assert html.tables(PAGE) == [(0, 0, "Name", "Ana"), (0, 0, "Pts", ""), (0, 1, "Name", "Bo"), (0, 1, "Pts", "3")]
    assert html.cards("<p>no cards</p>") == [] and html.tables("") == []


def test_page_jobs_run_on_the_tables(spark, odd):
    cards = pg.web_card_extract(spark, odd)
    assert cards.count() > 0
    assert cards.select("page_id", "card_no").distinct().count() == cards.count()
    cells = pg.web_table_extract(spark, odd)
    assert cells.count() > 0
    assert cells.select("page_id", "table_no", "row_no", "column").distinct().count() == cells.count()


def test_standard_fetcher_stores_bodies(spark, tmp_path):
    # A made-up employee list served from a local file for the test.
    body = json.dumps([{"id": 7, "name": "Ana", "dept": "Ops", "salary": 10.5, "manager_id": None}])
    page = tmp_path / "employees"
    page.write_text(body, encoding="utf-8")
    urls = spark.createDataFrame([(page.as_uri(),), ((tmp_path / "absent").as_uri(),)], "url string")
    stored = api.fetch_and_store(urls, api.http_fetcher({"Accept": "application/json"}), str(tmp_path / "bodies"))
    rows = {r.url: r for r in stored.collect()}
    assert rows[page.as_uri()].status == 200 and json.loads(rows[page.as_uri()].body)[0]["id"] == 7
    assert rows[(tmp_path / "absent").as_uri()].status == 0
    records, _ = api.employee_records(stored.withColumn("response_id", F.monotonically_increasing_id()))
    assert [(r.id, r.name, r.manager_id) for r in records.collect()] == [(7, "Ana", None)]
