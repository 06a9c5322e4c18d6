"""Customer profiles, product versions, product pairs, judged CSV lines, ranged documents and rated titles."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quarry.operators.changes import product_versions
from quarry.operators.pairs import pairs_in_groups
from quarry.plans import customers, ratings, suppliers
from quarry.sources.csv_lines import judge_csv_lines
from quarry.workspace import read_table


def test_profile_keeps_customers_found_on_one_side(spark, odd, tmp_path):
    accounts = read_table(spark, odd, "customer_accounts").where("customer_id <> 'C0000000001'")
    lines = read_table(spark, odd, "store_orders")
    some = lines.where("customer_id like '%1'")
    accounts.write.parquet(f"{tmp_path}/customer_accounts.parquet")
    some.write.parquet(f"{tmp_path}/store_orders.parquet")
    found = customers.customer_order_profile(spark, str(tmp_path))
    lone = found.where("customer_id = 'C0000000001'").first()
    assert not lone.has_account and lone.balance is None and lone.n_orders > 0
    assert found.where("has_account and n_orders = 0 and total_sales = 0 and first_order_at is null").count() > 0
    totals = [d.agg(F.sum(c)).first()[0] for d, c in ((found, "total_sales"), (some.distinct(), "sales"))]
    assert totals[0] == pytest.approx(totals[1])


def test_versions_of_one_product(spark):
    at = lambda m: datetime(2024, 1, 1, 0, m)
    catalog = spark.createDataFrame([(1, "a", "d", 5), (2, None, None, None)], "product_id long, product_name string, product_description string, product_price int")
    rows = [
        (10, "update", 1, 1, '{"name": "a"}'), (11, "update", 1, 2, '{"name": "b"}'), (12, "update", 1, 2, '{"name": null}'),
        (13, "update", 1, 3, '{"name": null}'), (14, "update", 1, 4, "{}"), (15, "delete", 1, 5, None), (16, "update", 2, 1, '{"name": null}'),
        (17, "insert", None, 6, '{"name": "n", "price": 3}'),
    ]
    assessed = spark.createDataFrame([(i, o, p, at(m), b, "applied") for i, o, p, m, b in rows], "change_id long, op string, product_id long, received_at timestamp, body string, status string")
    found = {(r.product_id, r.change_id): (r.product_name, r.product_price, r.valid_from, r.valid_to) for r in product_versions(catalog, assessed).collect()}
    assert found == {
        (1, None): ("a", 5, None, at(2)), (1, 11): ("b", 5, at(2), at(2)), (1, 12): (None, 5, at(2), at(5)),
        (2, None): (None, None, None, None), (None, 17): ("n", 3, at(6), None),
    }


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_large_groups_equal_brute_force(spark, block):
    groups = {g: {(g * i * i + i) % 40 for i in range(size)} for g, size in enumerate((1, 2, 5, 30, 40))}
    rows = [(g, i) for g, items in groups.items() for i in sorted(items)] * 2 + [(None, 1), (1, None)]
    found = pairs_in_groups(spark.createDataFrame(rows, "g int, i int"), "g", "i", block_items=block)
    pairs = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    holds = Counter(i for items in groups.values() for i in items)
    assert {(r.item_a, r.item_b): tuple(r[2:]) for r in found.collect()} == {(a, b): (n, n / holds[a], n / holds[b]) for (a, b), n in pairs.items()}


def test_csv_lines_are_loaded_or_set_aside(spark):
    good = {
        'a,b,c,1.5,2024-02-29': ("a", "b", "c", 1.5, date(2024, 2, 29)), ",,,,": (None,) * 5, '"","",,"",""': (None,) * 5,
        '"x, ""y""", b ,"c",-7,"2023-01-01"': ('x, "y"', " b ", "c", -7.0, date(2023, 1, 1)), '"""",b,c,007,': ('"', "b", "c", 7.0, None),
        '"' + '""' * 100_000 + '",b,c,1,': ('"' * 100_000, "b", "c", 1.0, None),
    }
    bad = [
        "a,b,c,1", "a,b,c,1,2024-01-01,", '"a,b,c,1,2024-01-01', 'a"b,b,c,1,', '"a"b,b,c,1,', 'a,b,c,1e3,', "a,b,c,1.,", "a,b,c,.5,", "a,b,c,+1,", "a,b,c, 1,",
        "a,b,c,NaN,", "a,b,c,1,2023-02-29", "a,b,c,1,2023-1-01", "a,b,c,1,01.02.2023", " ", '"', '""""",b,c,1,',
    ]
    lines = spark.createDataFrame([(x,) for x in [*good, *bad]], "value string").withColumn("number", F.monotonically_increasing_id())
    rows = judge_csv_lines(lines, suppliers.SUPPLIER_SCHEMA).orderBy("number").collect()
    assert [tuple(r[1:]) for r in rows] == [(*v, None) for v in good.values()] + [(*[None] * 5, x) for x in bad]


def test_rating_lines_that_cannot_be_read_go_to_a_side_table(spark, odd, tmp_path):
    found = ratings.rating_title_summary(spark, odd, rejects_dir=f"{tmp_path}/rejects")
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert found.agg(F.sum("n_ratings")).first()[0] + rejects.count() == read_table(spark, odd, "rating_lines").count()
    assert rejects.columns == ["line_id", "file_name", "value"] and rejects.count() > 0


def test_rating_fields(spark):
    good = {" 2024-01-01T10:00:00,7,The++Film +2001+,4.5 ": "the film 2001", "2024-01-01T10:00:00,007,x,4": "x"}
    bad = ["...", "", "2024-01-01T24:30:00,7,x,4", "2024-02-30T10:00:00,7,x,4", "2024-01-01T10:00:00,7a,x,4", "2024-01-01T10:00:00,7,+ +,4", "2024-01-01T10:00:00,7,x,4.", "2024-01-01T10:00:00,7,x,4,5"]
    rows = ratings.parse_ratings(spark.createDataFrame([(x,) for x in [*good, *bad]], "value string")).collect()
    assert {r.value: r.title for r in rows} == good | dict.fromkeys(bad)


def test_odd_rating_lines(spark):
    start = "2024-01-01T10:00:00"
    good = {
        f"\xa0\u3000{start},7,\xa0ÉTÉ\u2003+\t1999\u2028,4\x85\n": ("7", "été 1999", 4.0),
        f"{start}\n,0,+x+,10.50": ("0", "x", 10.5),
        f"{start},{'9' * 30},a\x1fb,{'1' * 400}": ("9" * 30, "a\x1fb", float("inf")),
    }
    bad = [None, "\xa0", ",,,", f"{start} ,7,x,4", f"{start}, 7,x,4", f"{start},7,x, 4", f"{start},٣,x,4", f"{start},7,\xa0+\u3000,4", f"{start},7,x", f"\x1f{start},7,x,4", f"{start}\u2028,7,x,4", f"{start},7,x,4,"]
    lines = [*good, *bad, *bad]
    rows = ratings.parse_ratings(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [(r.user_id, r.title, r.rating) for r in rows] == [good.get(x, (None,) * 3) for x in lines]
    assert all((r.rated_at == datetime(2024, 1, 1, 10)) if r.value in good else r.rated_at is None for r in rows)


def test_each_rating_line_is_split_once_for_the_summary(spark, tmp_path):
    # Made-up ratings for the test: a repeated line and one that can't be read.
    lines = [(1, "a", "2024-01-01T10:00:00,7,x+y,4"), (2, "a", "2024-01-01T10:00:00,7,x+y,4"), (3, "a", "2024-01-01T10:00:00,8,X+Y,1"), (4, "b", "x")]
    spark.createDataFrame(lines, "line_id long, file_name string, value string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    found = ratings.rating_title_summary(spark, str(tmp_path), rejects_dir=f"{tmp_path}/rejects")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(r) for r in found.collect()] == [("x y", 3, 2, 3.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [lines[3]]
