"""Jobs that follow orders through time: names as sold, customer cohorts and product demand."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.operators.asof import with_latest_event
from quarry.plans.changes import PRODUCT_VERSION_HISTORY_SQL, product_version_history
from quarry.plans.orders import orders


def order_lines_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the product name that was valid when it was ordered, for invoices and complaints.

    ``was_listed`` is false, and the name null, if the product is unknown or had been deleted by then.
    """
    lines = orders(spark, data_dir).select("row_id", "order_id", "order_ts", "product_id").distinct()
    versions = product_version_history(spark, data_dir).select("product_id", "change_id", "product_name", "valid_from", "valid_to")
    sold = with_latest_event(lines, versions, "product_id", "order_ts", "valid_from", "change_id", "version")
    listed = F.col("version").isNotNull() & F.coalesce(F.col("order_ts") < F.col("version.valid_to"), F.lit(True))
    version = lambda name: F.when(listed, F.col("version")[name]).alias(name)
    return sold.select(*lines.columns, version("product_name"), version("change_id"), listed.alias("was_listed"))


ORDER_LINES_AS_SOLD_SQL = f"""
SELECT row_id, order_id, order_ts, l.product_id, product_name, change_id, v.product_id IS NOT NULL AS was_listed
FROM (SELECT DISTINCT row_id, order_id, order_ts, product_id FROM store_orders) l
LEFT JOIN ({PRODUCT_VERSION_HISTORY_SQL}) v ON v.product_id = l.product_id
     AND (valid_from IS NULL OR valid_from <= order_ts) AND (valid_to IS NULL OR order_ts < valid_to)
"""


def _month_number(day: Column) -> Column:
    return 12 * F.year(day) + F.month(day)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first ordered in a month order again in each later one, and for how much.

    Every cohort has a row for each month up to the latest of the table, also for
    those in which nobody ordered.  Lines without a customer count as one customer's.
    """
    lines = orders(spark, data_dir).select("row_id", "customer_id", "order_ts", "sales").distinct()
    months = lines.groupBy("customer_id", F.trunc(utc_day(F.col("order_ts")), "month").alias("month")).agg(F.sum("sales").alias("sales"))
    # A customer has one row for each month of the calendar at most.
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count("*").alias("n_active"), F.sum("sales").alias("total_sales"))

    every = Window.partitionBy()
    first = active.withColumn("last", F.max("month").over(every)).where("month = cohort_month")
    grid = first.select("cohort_month", F.col("n_active").alias("n_customers"), F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("month_no"),
        "n_customers",
        n_active.alias("n_active"),
        (n_active / F.col("n_customers")).alias("retention"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT customer_id, sales, CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month FROM (SELECT DISTINCT * FROM store_orders)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM l GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS n_customers FROM c GROUP BY cohort_month),
g AS (SELECT cohort_month, n_customers, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
a AS (SELECT cohort_month, month, count(DISTINCT customer_id) AS n_active, sum(sales) AS total_sales FROM l JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no, n_customers, coalesce(n_active, 0) AS n_active,
       coalesce(n_active, 0) / n_customers AS retention, coalesce(total_sales, 0) AS total_sales
FROM g LEFT JOIN a USING (cohort_month, month)
"""


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def product_demand_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    """Next week's demand of every product by exponential smoothing of its weekly quantities, with the usual error.

    Returns (negative sales) don't count, and the week of the latest order is left
    out as unfinished.  The level starts as the first week's demand, and each
    later week moves it by ``alpha`` of the difference.
    """
    lines = orders(spark, data_dir)
    latest = lines.agg(_monday(utc_day(F.max("order_ts")))).first()[0]
    last_week = F.lit(latest - timedelta(days=7) if latest else None).cast("date")
    sold = lines.where("sales is null or sales >= 0").select("row_id", "product_id", "quantity", _monday(utc_day(F.col("order_ts"))).alias("week")).distinct()
    weekly = sold.where(F.col("week") <= last_week).groupBy("product_id", "week").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("demand"))
    # A product has one entry for each week of the calendar at most.
    products = weekly.groupBy("product_id").agg(F.min("week").alias("first_week"), F.map_from_entries(F.collect_list(F.struct("week", "demand"))).alias("demand"))

    weeks = F.sequence("first_week", last_week, F.expr("interval 7 days"))
    demand = F.transform(weeks, lambda w: F.coalesce(F.try_element_at("demand", w), F.lit(0)).cast("double"))
    state = lambda level, error: F.struct(level.alias("level"), error.alias("error"))
    step = lambda s, d: state(s["level"] + alpha * (d - s["level"]), s["error"] + F.abs(d - s["level"]))
    smoothed = products.select("product_id", "first_week", demand.alias("demand")).withColumn(
        "end", F.aggregate(F.slice("demand", F.lit(2), F.size("demand")), state(F.get("demand", F.lit(0)), F.lit(0.0)), step)
    )
    later = F.size("demand") - 1
    return smoothed.select(
        "product_id", "first_week", F.size("demand").alias("n_weeks"), F.col("end.level").alias("forecast"), F.when(later > 0, F.col("end.error") / later).alias("mean_abs_error")
    )


PRODUCT_DEMAND_FORECAST_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT * FROM store_orders),
unfinished AS (SELECT CAST(date_trunc('week', max(order_ts) AT TIME ZONE 'UTC') AS DATE) AS start FROM l),
d AS (SELECT product_id, CAST(date_trunc('week', order_ts AT TIME ZONE 'UTC') AS DATE) AS week, coalesce(sum(quantity), 0) AS q
      FROM l WHERE sales IS NULL OR sales >= 0 GROUP BY ALL),
s AS (SELECT product_id, week AS first_week, week, 1 AS n_weeks, CAST(q AS DOUBLE) AS forecast, CAST(0 AS DOUBLE) AS error
      FROM d WHERE week < (SELECT start FROM unfinished) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY week) = 1
      UNION ALL
      SELECT s.product_id, first_week, s.week + 7, n_weeks + 1, forecast + 0.3 * (coalesce(q, 0) - forecast), error + abs(coalesce(q, 0) - forecast)
      FROM s LEFT JOIN d ON d.product_id = s.product_id AND d.week = s.week + 7 WHERE s.week + 7 < (SELECT start FROM unfinished))
SELECT product_id, first_week, n_weeks, forecast, CASE WHEN n_weeks > 1 THEN error / (n_weeks - 1) END AS mean_abs_error
FROM s QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY week DESC) = 1
"""
