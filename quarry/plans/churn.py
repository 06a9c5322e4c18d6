"""A churn model over customer accounts and their order history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.customers import customer_order_profile
from quarry.workspace import scratch_dir

FEATURES = ["age", "balance", "n_orders", "total_sales"]

#: Weight of the squared coefficients in the loss is half of this.
PENALTY = 0.01


def score_churn(profiles: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every row, by a logistic regression on those with a known ``is_active_member``.

    Features are scaled to mean 0 and deviation 1; missing values, those that
    aren't finite and constant features count as 0.  If all known customers are of one
    kind, so is everyone; without any, probabilities are null.
    """
    number = lambda c: F.col(c).cast("double")
    finite = {c: F.when(~F.isnan(number(c)) & (F.abs(number(c)) < float("inf")), number(c)) for c in features}
    rows = profiles.select("customer_id", (F.col("is_active_member") < 1).cast("double").alias("label"), *(x.alias(c) for c, x in finite.items()))
    known = rows.where("label is not null")
    stats = known.agg(F.min("label").alias("low"), F.max("label").alias("high"), *(f(c).alias(f"{n}_{c}") for c in features for n, f in (("mean", F.avg), ("deviation", F.stddev_samp)))).first()
    if stats.low == stats.high:
        return rows.select("customer_id", F.lit(stats.low).cast("double").alias("churn_probability"))
    scaled = [F.coalesce((F.col(c) - stats[f"mean_{c}"]) / stats[f"deviation_{c}"], F.lit(0.0)) if stats[f"deviation_{c}"] else F.lit(0.0) for c in features]
    vector = array_to_vector(F.array(*scaled)).alias("features")
    regression = LogisticRegression(regParam=PENALTY, standardization=False, tol=1e-12, maxIter=500)
    model = regression.fit(known.select("label", vector))
    return model.transform(rows.select("customer_id", vector)).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a customer is inactive, for every account."""
    stage = scratch_dir(spark, "churn") + "/profiles"
    customer_order_profile(spark, data_dir).where("has_account").write.parquet(stage)
    return score_churn(spark.read.parquet(stage))
