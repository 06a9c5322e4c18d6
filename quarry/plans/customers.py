"""Jobs over customer accounts: labels, name slices, greetings, chart statistics and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import strings as S
from quarry.operators import charts, clean
from quarry.sources import files, generate
from quarry.workspace import output_mode, read_table, scratch_dir

CUSTOMERS = "customer_accounts"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer accounts table."""
    return read_table(spark, data_dir, CUSTOMERS)


def customer_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band per customer: the first matching threshold gives the label."""
    age = F.col("age")
    band = clean.label_by_threshold("age", [(age > 60, "above 60"), (age > 30, "above 30")], "up to 30")
    return customers(spark, data_dir).select("customer_id", "age", band.alias("age_band"))


CUSTOMER_AGE_BAND_SQL = """
SELECT customer_id, age, CASE WHEN age IS NULL THEN NULL WHEN age > 60 THEN 'above 60'
       WHEN age > 30 THEN 'above 30' ELSE 'up to 30' END AS age_band
FROM customer_accounts
"""


def stack_extracts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two extracts stacked by column name: kind 'all' keeps duplicates, 'distinct' keeps each row once."""
    cols = a.columns + [c for c in b.columns if c not in a.columns]
    every = clean.union_all(a, b).select(*cols)
    once = every.distinct()
    return every.select(F.lit("all").alias("kind"), *cols).unionByName(once.select(F.lit("distinct").alias("kind"), *cols))


def customer_name_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, characters, slices, concatenation and delimited join on names."""
    s = F.col("surname")
    return customers(spark, data_dir).select(
        "customer_id",
        F.length(s).alias("name_length"),
        S.char_at(s, 0).alias("first_char"),
        S.last_chars(s, 3).alias("last_three"),
        S.drop_last(s, 1).alias("without_last"),
        F.concat(F.col("given_name"), F.lit(" "), s).alias("full_name"),
        F.concat_ws("|", F.col("given_name"), s, F.col("customer_id")).alias("joined"),
    )


CUSTOMER_NAME_SLICES_SQL = """
SELECT customer_id, CAST(length(surname) AS INTEGER) AS name_length, substring(surname, 1, 1) AS first_char,
       CASE WHEN length(surname) <= 3 THEN surname ELSE substring(surname, length(surname) - 2, 3) END AS last_three,
       substring(surname, 1, greatest(length(surname) - 1, 0)) AS without_last,
       given_name || ' ' || surname AS full_name, concat_ws('|', given_name, surname, customer_id) AS joined
FROM customer_accounts
"""

GREETING = "Dear {{ given_name }} {{ surname }}, your {{ account.segment }} balance is {{ balance }}."


def customer_greeting_template(spark: SparkSession, data_dir: str, template: str = GREETING) -> DataFrame:
    """A text template filled from each row, with a dotted placeholder reading a record field."""
    src = customers(spark, data_dir)
    values = {
        "given_name": F.col("given_name"),
        "surname": F.col("surname"),
        "account": F.struct(F.col("segment").alias("segment")),
        "balance": S.plain_decimal(F.col("balance")),
    }
    return src.select("customer_id", S.render_template(template, values).alias("message"))


CUSTOMER_GREETING_TEMPLATE_SQL = """
SELECT customer_id, 'Dear ' || coalesce(given_name, '') || ' ' || coalesce(surname, '') || ', your '
       || coalesce(segment, '') || ' balance is ' || coalesce(CAST(balance AS VARCHAR), '') || '.' AS message
FROM customer_accounts
"""


def customer_age_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age: quartiles, whiskers and outlier count."""
    return charts.box_stats(customers(spark, data_dir), "age")


CUSTOMER_AGE_BOX_SQL = """
WITH q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
                  quantile_cont(age, 0.75) AS q3 FROM customer_accounts),
w AS (SELECT min(CASE WHEN age >= q1 - 1.5 * (q3 - q1) THEN age END) AS lower_whisker,
             max(CASE WHEN age <= q3 + 1.5 * (q3 - q1) THEN age END) AS upper_whisker
      FROM customer_accounts, q)
SELECT count(age) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(lower_whisker) AS lower_whisker, any_value(upper_whisker) AS upper_whisker,
       count(CASE WHEN age < lower_whisker OR age > upper_whisker THEN 1 END) AS n_outliers
FROM customer_accounts, q, w
"""


def customer_age_series(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Age chart points by row position in customer-id order, ``width`` rows per point."""
    return charts.series_points(customers(spark, data_dir), "customer_id", "age", width)


CUSTOMER_AGE_SERIES_SQL = """
WITH p AS (SELECT age, row_number() OVER (ORDER BY customer_id) - 1 AS pos FROM customer_accounts)
SELECT CAST(pos AS BIGINT) AS bucket, count(*) AS n_rows, min(age) AS min_age, avg(age) AS avg_age,
       max(age) AS max_age
FROM p GROUP BY pos
"""


def customer_numeric_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins per numeric customer column, empty bins included."""
    return charts.histogram(customers(spark, data_dir), ["age", "is_active_member", "balance"], bins)


CUSTOMER_NUMERIC_HISTOGRAM_SQL = """
WITH long AS (SELECT 'age' AS c, CAST(age AS DOUBLE) AS v FROM customer_accounts
              UNION ALL SELECT 'is_active_member', CAST(is_active_member AS DOUBLE) FROM customer_accounts
              UNION ALL SELECT 'balance', balance FROM customer_accounts),
r AS (SELECT c, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM long WHERE v IS NOT NULL GROUP BY c),
b AS (SELECT c, lo, hi, (hi - lo) / 10 AS w, unnest(range(1, 11)) AS bin FROM r),
e AS (SELECT c, bin, hi, lo + (bin - 1) * w AS lower_edge, lo + bin * w AS upper_edge FROM b)
SELECT e.c AS column_name, CAST(e.bin AS INTEGER) AS bin, e.lower_edge,
       CASE WHEN e.bin = 10 THEN e.hi ELSE e.upper_edge END AS upper_edge, count(l.v) AS count
FROM e LEFT JOIN long l ON l.c = e.c AND l.v >= e.lower_edge
     AND (l.v < e.upper_edge OR (e.bin = 10 AND l.v <= e.hi))
GROUP BY e.c, e.bin, e.lower_edge, e.upper_edge, e.hi
"""


def clean_active_customers(df: DataFrame) -> DataFrame:
    """Upper-case surnames, drop incomplete and repeated rows, keep active members."""
    upper = df.withColumn("surname", S.full_upper(F.col("surname")))
    complete = clean.drop_incomplete(upper)
    return clean.distinct_rows(complete).filter(F.col("is_active_member") >= 1)


def customer_active_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the customer export, write it as CSV with a header, and return the file read back."""
    src = customers(spark, data_dir)
    out = out_dir or scratch_dir(spark, "active-customers")
    files.write_csv(clean_active_customers(src), out, mode=output_mode(out_dir is not None))
    return files.read_csv_declared(spark, out, src.schema)


CUSTOMER_ACTIVE_EXPORT_SQL = """
SELECT DISTINCT customer_id, upper(surname) AS surname, given_name, age, is_active_member, balance, segment,
       region, city, joined_on, updated_at
FROM customer_accounts
WHERE customer_id IS NOT NULL AND surname IS NOT NULL AND given_name IS NOT NULL AND age IS NOT NULL
  AND is_active_member IS NOT NULL AND balance IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL
  AND city IS NOT NULL AND joined_on IS NOT NULL AND updated_at IS NOT NULL AND is_active_member >= 1
"""


def generate_people(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Invented people, as many as there are customer accounts unless ``n`` is given."""
    count = n if n is not None else customers(spark, data_dir).count()
    return generate.generate_people(spark, count, seed)


def customer_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with an account or an order: the account's values and the totals of its order history.

    Copies of an account or of an order line count once.  Lines are dealt out by
    customer and order, so that a customer with a large part of all lines is
    spread over many tasks until only one row is left of each order.
    """
    accounts = read_table(spark, data_dir, "customer_accounts").distinct()
    accounts = accounts.select("customer_id", F.lit(True).alias("has_account"), "age", "is_active_member", "balance", "joined_on")
    lines = read_table(spark, data_dir, "store_orders").select("customer_id", "order_id", "row_id", "sales", "order_ts")
    orders = lines.repartition("customer_id", "order_id").distinct().groupBy("customer_id", "order_id")
    orders = orders.agg(F.sum("sales").alias("sales"), F.min("order_ts").alias("first"), F.max("order_ts").alias("last"))
    history = orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"), F.sum("sales").alias("total_sales"),
        F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"),
    )
    zero = {"has_account": False, "n_orders": 0, "total_sales": 0.0}
    profile = accounts.join(history, "customer_id", "full").fillna(zero, list(zero))
    return profile.select(
        "customer_id", "has_account", "age", "is_active_member", "balance", "joined_on", "n_orders", "total_sales", "first_order_at", "last_order_at"
    )


CUSTOMER_ORDER_PROFILE_SQL = """
WITH a AS (SELECT DISTINCT * FROM customer_accounts),
h AS (SELECT customer_id, count(DISTINCT order_id) AS n_orders, sum(sales) AS total_sales, min(order_ts) AS first_order_at,
             max(order_ts) AS last_order_at
      FROM (SELECT DISTINCT * FROM store_orders) GROUP BY customer_id)
SELECT coalesce(a.customer_id, h.customer_id) AS customer_id, a.customer_id IS NOT NULL AS has_account, age, is_active_member, balance,
       joined_on, coalesce(n_orders, 0) AS n_orders, coalesce(total_sales, 0) AS total_sales, first_order_at, last_order_at
FROM a FULL JOIN h ON a.customer_id = h.customer_id
"""
