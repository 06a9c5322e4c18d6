"""Jobs over the supplier feed: company counts, SQL over a named view, conversions and generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import celsius_to_fahrenheit
from quarry.operators.aggregate import value_counts
from quarry.sources import files, generate
from quarry.sources.csv_lines import judge_csv_lines
from quarry.workspace import output_mode, read_table, scratch_dir

FEED = "supplier_feed"
SUPPLIER_QUERY = "select SUPPLIER_CONTACT, company, Email from supplier where share_price > 5000"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplier feed table."""
    return read_table(spark, data_dir, FEED)


def supplier_company_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per company, most frequent first, missing companies left out."""
    return value_counts(feed(spark, data_dir).select("company"), "company")


SUPPLIER_COMPANY_VALUE_COUNTS_SQL = """
SELECT company, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS position
FROM supplier_feed WHERE company IS NOT NULL GROUP BY company
"""


def temperature_to_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Celsius readings (the share price column stands in) converted to Fahrenheit."""
    celsius = feed(spark, data_dir).select(F.col("share_price").cast("double").alias("celsius"))
    return celsius.withColumn("fahrenheit", celsius_to_fahrenheit(F.col("celsius")))


TEMPERATURE_TO_FAHRENHEIT_SQL = """
SELECT CAST(share_price AS DOUBLE) AS celsius, CAST(share_price AS DOUBLE) * 9 / 5 + 32 AS fahrenheit FROM supplier_feed
"""


def query_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``query`` over it; output names follow the frame's spelling.

    Spark resolves column names case-insensitively, so ``SUPPLIER_CONTACT``
    finds ``supplier_contact``; the result columns are renamed back to the
    frame's own spelling.
    """
    df.createOrReplaceTempView(view)
    out = df.sparkSession.sql(query)
    canonical = {c.lower(): c for c in df.columns}
    return out.toDF(*[canonical.get(c.lower(), c) for c in out.columns])


def supplier_sql_view(spark: SparkSession, data_dir: str, query: str = SUPPLIER_QUERY) -> DataFrame:
    """The supplier frame queried in SQL through a view named ``supplier``."""
    return query_view(feed(spark, data_dir), "supplier", query)


SUPPLIER_SQL_VIEW_SQL = """
SELECT supplier_contact, company, email FROM supplier_feed WHERE share_price > 5000
"""


def generate_suppliers(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42,
                       out_dir: str | None = None) -> DataFrame:
    """A repeatable supplier table drawing companies from the feed's own names, written as CSV."""
    companies = feed(spark, data_dir).select("company").filter(F.col("company").isNotNull())
    table = generate.generate_suppliers(spark, n, companies, seed)
    target = out_dir or scratch_dir(spark, "generated-suppliers")
    files.write_csv(table, target, mode=output_mode(out_dir is not None))
    return files.read_csv_declared(spark, target, table.schema)


SUPPLIER_SCHEMA = "supplier_contact string, company string, email string, share_price float, quote_date date"


def supplier_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of supplier CSV files, loaded into a supplier table or set aside in a side table with their file name.

    Header lines and empty lines hold no data.  Returns both tables as written.
    """
    lines = read_table(spark, data_dir, "supplier_csv_lines").where((F.col("line_no") > 1) & (F.col("value") != ""))
    judged = judge_csv_lines(lines.select("line_id", "file_name", "value"), SUPPLIER_SCHEMA)
    folder, bad = scratch_dir(spark, "supplier-load"), F.col("rejected_line").isNotNull()
    judged.where(~bad).drop("rejected_line").write.parquet(f"{folder}/suppliers")
    judged.where(bad).select("line_id", "file_name", "rejected_line").write.parquet(f"{folder}/rejects")
    loaded, rejects = (spark.read.parquet(f"{folder}/{name}") for name in ("suppliers", "rejects"))
    return loaded.unionByName(rejects, allowMissingColumns=True).select(*judged.columns)


_SQL_FIELD = """("(?:[^"]|"")*"|[^",]*)"""
_SQL_LINE = ",".join([_SQL_FIELD] * 5)

SUPPLIER_CSV_REJECTS_SQL = f"""
WITH lines AS (SELECT line_id, file_name, value, regexp_full_match(value, '{_SQL_LINE}') AS fits,
                      regexp_extract(value, '^{_SQL_LINE}$', ['a', 'b', 'c', 'd', 'e']) AS f
               FROM supplier_csv_lines WHERE line_no > 1 AND value <> ''),
texts AS (SELECT line_id, file_name, value, fits,
                 list_transform([f.a, f.b, f.c, f.d, f.e],
                                lambda x: nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS t FROM lines),
judged AS (SELECT *, fits AND (t[4] IS NULL OR regexp_full_match(t[4], '-?[0-9]+(\\.[0-9]+)?'))
                  AND (t[5] IS NULL OR regexp_full_match(t[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(t[5] AS DATE) IS NOT NULL) AS good FROM texts)
SELECT line_id, file_name, CASE WHEN good THEN t[1] END AS supplier_contact, CASE WHEN good THEN t[2] END AS company,
       CASE WHEN good THEN t[3] END AS email, CASE WHEN good THEN TRY_CAST(t[4] AS FLOAT) END AS share_price,
       CASE WHEN good THEN TRY_CAST(t[5] AS DATE) END AS quote_date, CASE WHEN NOT good THEN value END AS rejected_line
FROM judged
"""
