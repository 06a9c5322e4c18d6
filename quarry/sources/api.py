"""JSON API responses: fetch-and-store, then parse stored bodies into tables.

Fetching and parsing are separate steps.  ``fetch_and_store`` calls a
caller-supplied fetcher inside tasks (``mapInPandas``) and writes every
response, good or bad, to a table before anything reads it; a retried or
re-run parse then reuses the stored bodies and never fetches twice.  Parsing
is pure Spark: ``from_json`` with declared schemas, ``inline`` / ``explode``
for nested lists and objects, and ``json_object_keys`` to tell a JSON object
from anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import json_text
from quarry.workspace import ship_package

EMPLOYEE_SCHEMA = "array<struct<id:bigint,name:string,dept:string,salary:double,manager_id:bigint>>"
QUOTE_SCHEMA = "struct<currency:string,asof:string,prices:map<string,double>>"

Fetcher = Callable[[str], tuple[int, str]]


def http_fetcher(headers: dict[str, str] | None = None, timeout_s: float = 30.0) -> Fetcher:
    """A fetcher for ``fetch_and_store`` built on the standard library: GET with optional headers.

    An HTTP error status comes back as ``(status, body)`` like any answer, so
    404s and 500s are stored and reported rather than failing the task.
    """
    sent = dict(headers or {})

    def fetch(url: str) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        request = urllib.request.Request(url, headers=sent, method="GET")
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as response:
                status = getattr(response, "status", None) or 200
                return int(status), response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")

    return fetch


def fetch_and_store(urls: DataFrame, fetcher: Fetcher, out_dir: str) -> DataFrame:
    """Call ``fetcher(url) -> (status, body)`` for every url and store the responses.

    A fetcher error is stored as status 0 with the error text as body, so one
    bad url never fails the job.  Returns the stored table as read back.
    """

    def fetch(batches):
        import datetime

        import pandas as pd

        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["url"].tolist():
                try:
                    status, body = fetcher(url)
                except Exception as err:  # a failed call is data, not a job failure
                    status, body = 0, f"{type(err).__name__}: {err}"
                statuses.append(int(status))
                bodies.append(body)
                times.append(datetime.datetime.now(datetime.timezone.utc))
            yield pd.DataFrame({"url": pdf["url"], "status": statuses, "body": bodies, "fetched_at": times})

    ship_package(urls.sparkSession)
    schema = "url string, status int, body string, fetched_at timestamp"
    # Bodies go to a folder that must not exist yet: stored responses are never replaced.
    urls.select("url").mapInPandas(fetch, schema).write.mode("errorifexists").parquet(out_dir)
    return urls.sparkSession.read.parquet(out_dir)


def url_path(url: Column) -> Column:
    """The path part of a URL (null when the URL does not parse)."""
    return F.try_parse_url(url, F.lit("PATH"))


def is_json_object(body: Column) -> Column:
    """The text parses as a JSON object."""
    return json_text.is_object(body)


def employee_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects) from employee-list responses.

    A response is used when its status is 200 and its body is a JSON array of
    objects; each element becomes a row with its 0-based position.  Every
    other response becomes a reject with its url, status and reason.
    """
    parsed = responses.withColumn("__arr", F.from_json(F.col("body"), EMPLOYEE_SCHEMA))
    # A single object would parse as an array of one record, and text after the array would be ignored.
    is_list = F.col("body").rlike(r"^\s*\[") & json_text.is_one_value(F.col("body"))
    ok = (F.col("status") == 200) & F.coalesce(is_list & F.forall("__arr", lambda x: x.isNotNull()), F.lit(False))
    reason = F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string"))).otherwise(
        F.lit("body is not a JSON array of objects")
    )
    rejects = parsed.filter(~ok).select("url", "status", reason.alias("reason"))
    records = parsed.filter(ok).select("response_id", F.posexplode("__arr").alias("position", "__e"))
    records = records.select(
        "response_id",
        F.col("position").cast("int"),
        F.col("__e.id").alias("id"),
        F.col("__e.name").alias("name"),
        F.col("__e.dept").alias("dept"),
        F.col("__e.salary").alias("salary"),
        F.col("__e.manager_id").alias("manager_id"),
    )
    return records, rejects


def quote_rows(responses: DataFrame) -> DataFrame:
    """One row per key of each quote's nested ``prices`` object, scalars repeated."""
    good = responses.filter(is_json_object(F.col("body")))
    parsed = good.select("response_id", F.from_json(F.col("body"), QUOTE_SCHEMA).alias("__o"))
    return parsed.select(
        "response_id",
        F.col("__o.currency").alias("currency"),
        F.col("__o.asof").alias("asof"),
        F.explode(F.col("__o.prices")).alias("row_key", "prices"),
    ).select("response_id", "row_key", "currency", "asof", "prices")


def quote_prices(responses: DataFrame) -> DataFrame:
    """``(response_id, prices map)`` for quote bodies that parse as JSON objects."""
    good = responses.filter(is_json_object(F.col("body")))
    return good.select("response_id", F.from_json(F.col("body"), QUOTE_SCHEMA).getField("prices").alias("prices"))
