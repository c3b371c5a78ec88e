"""Payer retention and segmentation models."""

from datetime import date, datetime, time

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, lit, ln, stddev_pop

from paytally.functions.measures import has_status
from paytally.functions.times import SECONDS_PER_DAY, seconds_between, timestamp_literal
from paytally.models.fitting import fit_and_predict
from paytally.periods import DayRange, scheduled_period
from paytally.rules import INVOICE_SUCCESS
from paytally.session import materialize
from paytally.sources.payments import filter_by_created_date

# Payer features as of the start of a month, derived from each order's age in days.
_PAYER_FEATURES = {
    "frequency": "ln(count_if(age > 0))",
    "recent_frequency": "log1p(count_if(age > 0 AND age <= 30))",
    "single_order": "double(count_if(age > 0) = 1)",
    "idleness": "sqrt(min(if(age > 0, age, NULL)))",
    "tenure": "log1p(max(age))",
    "active_span": "log1p(max(age) - min(if(age > 0, age, NULL)))",
}


def predict_return(invoices: DataFrame, month: date) -> DataFrame:
    """Predict the probability that each payer seen before ``month`` (UTC) orders during it.

    The model is trained on the previous month to avoid data leakage from the target month.
    ``returned`` is the actual outcome.
    """
    previous_month_df = _compute_payer_features(invoices, scheduled_period(month, "M"))
    train_df = previous_month_df.selectExpr(
        "*", "double(returned) AS label", "1 AS weight"
    )
    scoring_df = _compute_payer_features(invoices, DayRange.period(month, "M"))
    assembler = VectorAssembler(inputCols=list(_PAYER_FEATURES), outputCol="features")
    estimator = LogisticRegression(maxIter=30, tol=1e-4)
    scored = fit_and_predict(
        estimator, assembler, train_df, scoring_df, penalty=1.0, default=0.5
    )
    return scored.selectExpr(
        "payer_id", "prior_orders", "predicted AS return_probability", "returned"
    )


def _compute_payer_features(invoices: DataFrame, month: DayRange) -> DataFrame:
    start = timestamp_literal(datetime.combine(month.first, time.min))
    return (
        filter_by_created_date(invoices, [DayRange(last=month.last)], "UTC")
        .where("payer_id IS NOT NULL")
        .withColumn(
            "age", seconds_between("created_at", start).cast("double") / SECONDS_PER_DAY
        )
        .groupBy("payer_id")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr("any(age <= 0) AS returned"),
            *[F.expr(expr).alias(name) for name, expr in _PAYER_FEATURES.items()],
        )
        .where("prior_orders > 0")
    )


def segment_payers(invoices: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster payers by order frequency, success rate and recency.

    Runs k-means on the three standardized features, with the order count log-transformed.
    """
    last_order_epoch = seconds_between(
        timestamp_literal(datetime(1970, 1, 1)), F.max("created_at")
    )
    payers = materialize(
        invoices.dropna(subset=["payer_id", "created_at"])
        .groupBy("payer_id")
        .agg(
            count("*").alias("orders_count"),
            (count_if(has_status(INVOICE_SUCCESS)) / count("*")).alias("success_rate"),
            last_order_epoch.alias("last_order"),
        )
    )
    features = [
        ln("orders_count"),
        F.col("success_rate"),
        -F.col("last_order").cast("double"),
    ]
    latest_epoch, *stats = payers.agg(
        F.max("last_order"), *[array(avg(col), stddev_pop(col)) for col in features]
    ).first()
    idle_days = (lit(latest_epoch) - F.col("last_order")).cast(
        "double"
    ) / SECONDS_PER_DAY
    output_cols = [
        "payer_id",
        "orders_count",
        "success_rate",
        idle_days.alias("idle_days"),
    ]
    if latest_epoch is None:
        return payers.select(*output_cols, lit(0).alias("segment"))

    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(features, stats)
    ]
    features_df = payers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, predictionCol="segment", tol=0.02, seed=seed).fit(
        features_df
    )
    return model.transform(features_df).select(*output_cols, "segment")
