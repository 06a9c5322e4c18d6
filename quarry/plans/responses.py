"""Jobs over stored JSON API responses: employee lists, price quotes and order amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import maps as M
from quarry.functions.json_text import number_object_total, total_json
from quarry.operators.hierarchy import measure_hierarchy
from quarry.sources import api
from quarry.workspace import output_mode, read_table, scratch_dir

RESPONSES = "api_responses"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored API responses."""
    return read_table(spark, data_dir, RESPONSES)


def api_employee_records_ingest(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Employee records from successful list responses; failed or unreadable ones go to a side table."""
    src = responses(spark, data_dir).filter(api.url_path(F.col("url")).endswith("/employees"))
    records, rejects = api.employee_records(src)
    rejects.write.mode(output_mode(rejects_dir is not None)).parquet(rejects_dir or scratch_dir(spark, "employee-rejects"))
    return records


API_EMPLOYEE_RECORDS_INGEST_SQL = """
WITH r AS (SELECT response_id, TRY_CAST(body AS JSON) AS j FROM api_responses
           WHERE status = 200 AND regexp_extract(url, '^[a-z]+://[^/?#]*([^?#]*)', 1) LIKE '%/employees'),
a AS (SELECT response_id, j FROM r WHERE json_type(j) = 'ARRAY'),
e AS (SELECT response_id, unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS position, j FROM a)
SELECT response_id, CAST(position AS INTEGER) AS position,
       CAST(j->position->>'id' AS BIGINT) AS id, j->position->>'name' AS name, j->position->>'dept' AS dept,
       CAST(j->position->>'salary' AS DOUBLE) AS salary, CAST(j->position->>'manager_id' AS BIGINT) AS manager_id
FROM e
"""


def employee_org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's level, top manager and number of people below, from the latest record of each."""
    fetched = responses(spark, data_dir).select("response_id", "fetched_at")
    records = api_employee_records_ingest(spark, data_dir).where("id is not null").join(fetched, "response_id")
    latest = records.groupBy("id").agg(F.max(F.struct("fetched_at", "response_id", "position", "name", "manager_id")).alias("r"))
    stage = scratch_dir(spark, "employees") + "/latest"
    latest.select(F.col("id").alias("employee_id"), "r.name", "r.manager_id").write.parquet(stage)
    employees = spark.read.parquet(stage)
    direct = employees.where("manager_id <> employee_id").groupBy(F.col("manager_id").alias("employee_id")).agg(F.count("*").alias("n_direct"))
    chart = employees.join(measure_hierarchy(employees, "employee_id", "manager_id"), "employee_id").join(direct, "employee_id", "left")
    return chart.select(
        "employee_id", "name", "manager_id", "level", F.col("top").alias("top_id"), F.coalesce("n_direct", F.lit(0)).alias("n_direct"), F.col("n_below").alias("n_reports")
    )


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful price-quote responses."""
    src = responses(spark, data_dir)
    return src.filter((F.col("status") == 200) & F.col("url").contains("/quotes"))


def api_price_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote object as a table: nested price keys become rows, scalar fields repeat."""
    return api.quote_rows(quotes(spark, data_dir))


API_PRICE_QUOTE_INGEST_SQL = """
WITH r AS (SELECT response_id, TRY_CAST(body AS JSON) AS j FROM api_responses
           WHERE status = 200 AND contains(url, '/quotes')),
o AS (SELECT response_id, j FROM r WHERE json_type(j) = 'OBJECT'),
k AS (SELECT response_id, j, unnest(json_keys(j->'prices')) AS row_key FROM o)
SELECT response_id, row_key, j->>'currency' AS currency, j->>'asof' AS asof,
       CAST(j->'prices'->>row_key AS DOUBLE) AS prices
FROM k
"""


def quote_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map operations on quoted prices: lookup, lookup with default, sorted keys, overwrite."""
    prices = api.quote_prices(quotes(spark, data_dir))
    p = F.col("prices")
    return prices.select(
        "response_id",
        M.lookup(p, "NVK").alias("nvk"),
        M.lookup_or(p, "ALT", 0.0).alias("alt_or_zero"),
        M.sorted_keys(p).alias("symbols"),
        M.put(p, "NVK", 1.0).alias("with_override"),
    )


QUOTE_PRICE_LOOKUP_SQL = """
WITH r AS (SELECT response_id, TRY_CAST(body AS JSON) AS j FROM api_responses
           WHERE status = 200 AND contains(url, '/quotes')),
o AS (SELECT response_id, j->'prices' AS p FROM r WHERE json_type(j) = 'OBJECT'),
k AS (SELECT response_id, p, CASE WHEN p IS NULL THEN NULL ELSE json_keys(p) END AS ks FROM o)
SELECT response_id, CAST(p->>'NVK' AS DOUBLE) AS nvk,
       CASE WHEN list_contains(ks, 'ALT') THEN CAST(p->>'ALT' AS DOUBLE) ELSE 0.0 END AS alt_or_zero,
       list_sort(ks) AS symbols,
       map_from_entries(list_append(
           list_transform(list_filter(ks, lambda x: x <> 'NVK'), lambda x: (x, CAST(p->>x AS DOUBLE))),
           ('NVK', CAST(1.0 AS DOUBLE)))) AS with_override
FROM k
"""


def order_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's name-to-amount object summed, with the total as a JSON object."""
    src = responses(spark, data_dir).filter(
        (F.col("status") == 200) & F.col("url").endswith("/amounts") & api.is_json_object(F.col("body"))
    )
    totals = src.select("response_id", number_object_total(F.col("body")).alias("total")).filter(
        F.col("total").isNotNull()
    )
    return totals.withColumn("total_json", total_json(F.col("total")))


ORDER_AMOUNT_TOTAL_SQL = """
WITH r AS (SELECT response_id, TRY_CAST(body AS JSON) AS j FROM api_responses
           WHERE status = 200 AND url LIKE '%/amounts'),
o AS (SELECT response_id, j FROM r WHERE json_type(j) = 'OBJECT'),
v AS (SELECT response_id, unnest(json_keys(j)) AS k, j FROM o)
SELECT response_id, sum(CAST(j->>k AS DOUBLE)) AS total,
       '{"total": ' || CAST(round(sum(CAST(j->>k AS DOUBLE)), 2) AS VARCHAR) || '}' AS total_json
FROM v GROUP BY response_id
"""
