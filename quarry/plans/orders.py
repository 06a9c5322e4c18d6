"""Jobs over the order lines (``store_orders``): totals, profiles, filters and row-wise columns.

Every job is a function of ``(spark, data_dir)`` that reads the table it needs
and returns a lazy DataFrame.  Where the result can be stated in SQL, a
constant ``*_SQL`` beside the job states it over the same tables, for tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import ln_positive, power, round_half_even, safe_ratio, square
from quarry.functions.strings import full_upper
from quarry.operators import aggregate as agg
from quarry.operators import clean, order
from quarry.operators.pairs import pairs_in_groups
from quarry.workspace import read_table

ORDERS = "store_orders"
NUMERIC_ORDER_COLUMNS = ("row_id", "line_no", "product_id", "quantity", "discount", "sales", "profit")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines table."""
    return read_table(spark, data_dir, ORDERS)


# -- whole-table and per-key totals ---------------------------------------------------------------

def order_total_and_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of sales over all order lines, skipping missing values."""
    return agg.total_and_average(orders(spark, data_dir).select("sales"), "sales")


ORDER_TOTAL_AND_AVERAGE_SQL = """
SELECT sum(sales) AS total_sales, sum(sales) / count(sales) AS average_sales FROM store_orders
"""


def customer_sales_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales total per customer account (null when all its sales are missing)."""
    return agg.group_sum(orders(spark, data_dir), "customer_id", "sales", name="total_sales")


CUSTOMER_SALES_SUM_SQL = """
SELECT customer_id, sum(sales) AS total_sales FROM store_orders GROUP BY customer_id
"""


def order_quantity_fold(spark: SparkSession, data_dir: str, initial: int = 0) -> DataFrame:
    """Quantity folded into one total with an initial value added once."""
    return agg.fold_column(orders(spark, data_dir), "quantity", initial=initial)


ORDER_QUANTITY_FOLD_SQL = """
SELECT CAST(0 + coalesce(sum(quantity), 0) AS BIGINT) AS total FROM store_orders
"""


def sales_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all sales in percent, to one decimal, as a pie chart labels it."""
    from quarry.operators.charts import share_of_total

    return share_of_total(orders(spark, data_dir), "category", "sales")


SALES_SHARE_BY_CATEGORY_SQL = """
WITH t AS (SELECT category, coalesce(sum(sales), 0) AS total_sales FROM store_orders GROUP BY category)
SELECT category, total_sales,
       CASE WHEN (SELECT sum(total_sales) FROM t) = 0 THEN NULL
            ELSE round(100 * total_sales / (SELECT sum(total_sales) FROM t), 1) END AS percent
FROM t
"""


def customer_keyed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's quantities reduced with a caller's binary function (here ``max``)."""
    out = agg.keyed_reduce(orders(spark, data_dir), "customer_id", "quantity", max, "int")
    return out


CUSTOMER_KEYED_REDUCE_SQL = """
SELECT customer_id, max(quantity) AS reduced FROM store_orders GROUP BY customer_id
"""


def order_sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sales percentiles per category for tables too large for exact ranks."""
    return agg.approx_quantiles(
        orders(spark, data_dir), "category", "sales", [0.25, 0.5, 0.75, 0.95], ["p25", "p50", "p75", "p95"]
    )


def order_sales_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales quartiles and 95th percentile per category (linear interpolation), with exact n.

    The exact twin of the approximate job: ranks come from a distributed
    sort, or from scan-based narrowing for categories too large to sort.
    """
    lines = orders(spark, data_dir).select("category", "sales")
    probs, names = [0.25, 0.5, 0.75, 0.95], ["p25", "p50", "p75", "p95"]
    qs = agg.exact_quantiles(lines, "category", "sales", probs, names)
    counts = lines.filter(F.col("sales").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(qs, "category").select("category", "n", *names)


ORDER_SALES_EXACT_QUANTILES_SQL = """
SELECT category, count(sales) AS n, quantile_cont(sales, 0.25) AS p25, quantile_cont(sales, 0.5) AS p50,
       quantile_cont(sales, 0.75) AS p75, quantile_cont(sales, 0.95) AS p95
FROM store_orders WHERE sales IS NOT NULL GROUP BY category
"""


def region_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per region, with exact line counts."""
    return agg.approx_distinct(orders(spark, data_dir), "region", "customer_id")


# -- profiles -------------------------------------------------------------------------------------

def order_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile: name, type, non-null count, and table row / column counts."""
    return agg.table_profile(orders(spark, data_dir))


# Column names and Spark types of the order table, in table order.
ORDER_COLUMNS = [
    ("row_id", "bigint"), ("order_id", "string"), ("line_no", "int"), ("order_ts", "timestamp"),
    ("ship_mode", "string"), ("customer_id", "string"), ("segment", "string"), ("region", "string"),
    ("state", "string"), ("city", "string"), ("product_id", "bigint"), ("category", "string"),
    ("sub_category", "string"), ("quantity", "int"), ("discount", "double"), ("sales", "double"),
    ("profit", "double"), ("loaded_at", "timestamp"),
]

ORDER_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{name}' AS column_name, '{dtype}' AS data_type, "
    f"count({name}) AS non_null, count(*) AS n_rows, CAST({len(ORDER_COLUMNS)} AS INTEGER) AS n_columns "
    f"FROM store_orders"
    for i, (name, dtype) in enumerate(ORDER_COLUMNS)
)


def order_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each numeric order column."""
    return agg.describe_numeric(orders(spark, data_dir), NUMERIC_ORDER_COLUMNS)


ORDER_DESCRIBE_NUMERIC_SQL = """
WITH long AS (
  SELECT 'row_id' AS column_name, CAST(row_id AS DOUBLE) AS v FROM store_orders UNION ALL
  SELECT 'line_no', CAST(line_no AS DOUBLE) FROM store_orders UNION ALL
  SELECT 'product_id', CAST(product_id AS DOUBLE) FROM store_orders UNION ALL
  SELECT 'quantity', CAST(quantity AS DOUBLE) FROM store_orders UNION ALL
  SELECT 'discount', discount FROM store_orders UNION ALL
  SELECT 'sales', sales FROM store_orders UNION ALL
  SELECT 'profit', profit FROM store_orders),
shifted AS (SELECT column_name, v, v - min(v) OVER (PARTITION BY column_name) AS d FROM long)
SELECT column_name, count(v) AS count, min(v) + avg(d) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(d) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM shifted GROUP BY column_name
"""


# -- ordering -------------------------------------------------------------------------------------

def order_head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` order lines by row key."""
    src = orders(spark, data_dir).select("row_id", "sales")
    out = order.head_rows(src, "row_id", n)
    return out.select(F.col("position").cast("int"), "row_id", "sales")


ORDER_HEAD_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INT) AS position, row_id, sales
FROM store_orders ORDER BY row_id LIMIT 5
"""


def order_tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` order lines by row key, numbered in ascending order."""
    src = orders(spark, data_dir).select("row_id", "sales")
    out = order.tail_rows(src, "row_id", n)
    return out.select(F.col("position").cast("int"), "row_id", "sales")


ORDER_TAIL_ROWS_SQL = """
WITH t AS (SELECT row_id, sales FROM store_orders ORDER BY row_id DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INT) AS position, row_id, sales FROM t
"""


def order_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A few rows of the order table (which rows is left to Spark)."""
    return orders(spark, data_dir).select("row_id", "order_id", "sales").limit(n)


# -- projections and derived columns --------------------------------------------------------------

def order_lines_project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """A subset of order-line columns under new names."""
    return clean.project_rename(
        orders(spark, data_dir),
        {"line_key": "row_id", "order_ref": "order_id", "amount": "sales", "ordered_at": "order_ts"},
    )


ORDER_LINES_PROJECT_RENAME_SQL = """
SELECT row_id AS line_key, order_id AS order_ref, sales AS amount, order_ts AS ordered_at FROM store_orders
"""


def order_line_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price (sales / quantity, null on zero quantity) and the upper-cased category."""
    src = orders(spark, data_dir)
    return src.select(
        "row_id",
        safe_ratio(F.col("sales"), F.col("quantity")).alias("unit_price"),
        full_upper(F.col("category")).alias("category_upper"),
    )


ORDER_LINE_UNIT_PRICE_SQL = """
SELECT row_id, CASE WHEN quantity = 0 THEN NULL ELSE sales / quantity END AS unit_price,
       upper(category) AS category_upper
FROM store_orders
"""


def order_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise add, subtract, multiply, divide, square, power and half-even rounding."""
    s, p, d, q = F.col("sales"), F.col("profit"), F.col("discount"), F.col("quantity")
    return orders(spark, data_dir).select(
        "row_id",
        (s + p).alias("plus"),
        (s - p).alias("minus"),
        (d * q).cast("double").alias("times"),
        safe_ratio(p, s).alias("ratio"),
        square(q).alias("square"),
        power(q, 3.0).alias("cube"),
        round_half_even(s, 2).alias("rounded"),
    )


ORDER_ARITHMETIC_SQL = """
SELECT row_id, sales + profit AS plus, sales - profit AS minus, discount * quantity AS times,
       CASE WHEN sales = 0 THEN NULL ELSE profit / sales END AS ratio,
       CAST(quantity AS BIGINT) * CAST(quantity AS BIGINT) AS square,
       pow(CAST(quantity AS DOUBLE), 3) AS cube, round_even(sales, 2) AS rounded
FROM store_orders
"""


def order_math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """exp of the discount; square root, sine, cosine and natural log of the quantity."""
    x, q = F.col("discount"), F.col("quantity").cast("double")
    return orders(spark, data_dir).select(
        "row_id",
        F.exp(x).alias("exp_x"),
        F.sqrt(q).alias("sqrt_q"),
        F.sin(q).alias("sin_q"),
        F.cos(q).alias("cos_q"),
        ln_positive(q).alias("ln_q"),
    )


ORDER_MATH_FUNCTIONS_SQL = """
SELECT row_id, exp(discount) AS exp_x, sqrt(quantity) AS sqrt_q, sin(quantity) AS sin_q,
       cos(quantity) AS cos_q, CASE WHEN quantity > 0 THEN ln(quantity) END AS ln_q
FROM store_orders
"""


# -- filters and conditional updates --------------------------------------------------------------

def order_filter_compare(
    spark: SparkSession, data_dir: str, category: str = "Technology", min_quantity: int = 10
) -> DataFrame:
    """Lines of one category with a quantity above a threshold."""
    src = orders(spark, data_dir).select("row_id", "category", "quantity")
    return clean.filter_compare(src, {"category": category}, {"quantity": min_quantity})


ORDER_FILTER_COMPARE_SQL = """
SELECT row_id, category, quantity FROM store_orders WHERE category = 'Technology' AND quantity > 10
"""

ORDER_FILTER_PREDICATE = "segment IN (:segments) AND region = :region"


def order_filter_expression(
    spark: SparkSession,
    data_dir: str,
    predicate: str = ORDER_FILTER_PREDICATE,
    segments: Sequence[str] = ("Consumer", "Corporate"),
    region: str = "West",
) -> DataFrame:
    """Lines matching a SQL predicate text with bound values (list membership and equality)."""
    src = orders(spark, data_dir).select("row_id", "segment", "region")
    return clean.filter_sql(src, predicate, {"segments": list(segments), "region": region})


ORDER_FILTER_EXPRESSION_SQL = """
SELECT row_id, segment, region FROM store_orders
WHERE segment IN ('Consumer', 'Corporate') AND region = 'West'
"""


def order_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose sales value is missing (null or NaN)."""
    src = orders(spark, data_dir).select("row_id", "order_id", "line_no", "sales")
    return clean.filter_missing(src, "sales").drop("sales")


ORDER_MISSING_SALES_SQL = """
SELECT row_id, order_id, line_no FROM store_orders WHERE sales IS NULL OR isnan(sales)
"""


def order_even_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an even line number."""
    return clean.filter_even(orders(spark, data_dir).select("row_id", "line_no"), "line_no")


ORDER_EVEN_LINES_SQL = """
SELECT row_id, line_no FROM store_orders WHERE line_no % 2 = 0
"""


def order_surcharge_update(
    spark: SparkSession, data_dir: str, threshold: float = 1000.0, surcharge: float = 500.0
) -> DataFrame:
    """Adds a surcharge to sales above a threshold; other and missing values stay."""
    src = orders(spark, data_dir).select("row_id", "sales")
    return clean.update_where(src, "sales", F.col("sales") > threshold, F.col("sales") + surcharge)


ORDER_SURCHARGE_UPDATE_SQL = """
SELECT row_id, CASE WHEN sales > 1000 THEN sales + 500 ELSE sales END AS sales FROM store_orders
"""


def segment_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing segment, sales and profit replaced by per-column defaults."""
    src = orders(spark, data_dir).select("row_id", "segment", "sales", "profit")
    return clean.fill_missing(src, {"segment": "Unknown", "sales": 0.0, "profit": 0.0})


SEGMENT_FILL_MISSING_SQL = """
SELECT row_id, coalesce(segment, 'Unknown') AS segment, coalesce(sales, 0.0) AS sales,
       coalesce(profit, 0.0) AS profit
FROM store_orders
"""


def order_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with rows loaded more than once kept once."""
    cols = ["row_id", "order_id", "line_no", "order_ts", "customer_id", "segment", "product_id",
            "quantity", "sales", "profit", "loaded_at"]
    return clean.distinct_rows(orders(spark, data_dir).select(*cols))


ORDER_DISTINCT_ROWS_SQL = """
SELECT DISTINCT row_id, order_id, line_no, order_ts, customer_id, segment, product_id, quantity,
       sales, profit, loaded_at
FROM store_orders
"""


# -- ranges and literal tables --------------------------------------------------------------------

def integer_range_evens(
    spark: SparkSession, data_dir: str, start: int = 0, step: int = 1, k: int = 10
) -> DataFrame:
    """A distributed range up to the order table's row count, and its ``k`` smallest even values."""
    end = orders(spark, data_dir).count()
    values = spark.range(start, end, step).filter(F.col("id").bitwiseAND(1) == 0)
    out = order.top_rows(values, [F.col("id").asc()], k)
    return out.select(F.col("position").cast("int"), F.col("id").alias("value"))


def lookup_table_from_rows(
    spark: SparkSession,
    data_dir: str,
    rows: Sequence[tuple] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """A small lookup table from literal rows and a declared schema.

    Without explicit rows the table lists each region of the order lines once
    with no manager; those rows are derived by Spark from the orders, so the
    table grows with the data rather than passing through the driver.
    """
    schema = schema or T.StructType(
        [T.StructField("region", T.StringType(), False), T.StructField("manager", T.StringType(), True)]
    )
    if rows is not None:
        return spark.createDataFrame(list(rows), schema)
    regions = orders(spark, data_dir).select("region").distinct()
    return regions.select(F.col("region"), F.lit(None).cast("string").alias("manager"))


LOOKUP_TABLE_FROM_ROWS_SQL = """
SELECT DISTINCT region, CAST(NULL AS VARCHAR) AS manager FROM store_orders
"""


# -- load quality ---------------------------------------------------------------------------------

def order_late_arrivals(spark: SparkSession, data_dir: str, min_delay_hours: float = 24.0) -> DataFrame:
    """Order lines loaded at least ``min_delay_hours`` after they were ordered, with the delay.

    Late lines are why file order is not order time; this lists them for the
    loading team.  The delay is in hours; rows loaded twice appear twice.
    """
    src = orders(spark, data_dir).select("row_id", "order_ts", "loaded_at")
    delay = (F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("order_ts"))) / F.lit(3_600_000_000.0)
    return src.select("row_id", "order_ts", "loaded_at", delay.alias("delay_hours")).filter(
        F.col("delay_hours") >= min_delay_hours
    )


ORDER_LATE_ARRIVALS_SQL = """
SELECT row_id, order_ts, loaded_at, (epoch_us(loaded_at) - epoch_us(order_ts)) / 3600000000.0 AS delay_hours
FROM store_orders WHERE (epoch_us(loaded_at) - epoch_us(order_ts)) / 3600000000.0 >= 24
"""


def segment_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per segment after trimming and case-folding, with how many spellings each had.

    The raw segment column carries case and space variants ("consumer",
    " Home Office"); this shows what cleaning them merges.  Missing segments
    form their own row.
    """
    src = orders(spark, data_dir).select("segment")
    cleaned = F.lower(F.trim(F.col("segment")))
    return src.groupBy(cleaned.alias("segment_clean")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(F.col("segment")).alias("n_spellings")
    )


SEGMENT_VARIANT_COUNTS_SQL = """
SELECT lower(trim(segment)) AS segment_clean, count(*) AS n_lines, count(DISTINCT segment) AS n_spellings
FROM store_orders GROUP BY lower(trim(segment))
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their share of each product's orders, for recommendations."""
    pairs = pairs_in_groups(orders(spark, data_dir), "order_id", "product_id")
    return pairs.toDF("product_a", "product_b", "n_orders", "share_of_a", "share_of_b")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM store_orders),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders, n_orders / x.n AS share_of_a, n_orders / y.n AS share_of_b
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""
