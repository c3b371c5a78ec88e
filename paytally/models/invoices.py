"""Invoice outcome prediction from features available at creation time.

All features are categorical, so training data is pre-aggregated to one weighted row per
combination. The cost of each training iteration is then independent of the number of invoices.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, ln, percentile_approx, when

from paytally.functions.extra import with_issuer
from paytally.functions.measures import close_seconds
from paytally.models.fitting import fit_and_predict
from paytally.periods import DayRange, add_days
from paytally.rules import INVOICE_SUCCESS
from paytally.sources.payments import filter_by_created_date


def _split_at_cutoff(invoices: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    history_df = filter_by_created_date(
        invoices, [DayRange(last=add_days(cutoff, -1))], "UTC"
    )
    return with_issuer(history_df), with_issuer(
        filter_by_created_date(invoices, [DayRange(cutoff)], "UTC")
    )


def _build_feature_hasher(feature_cols: list[str]) -> FeatureHasher:
    """Build a feature hasher. It needs no fitting, and null or unseen values contribute nothing."""
    return FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=1 << 15,
    )


def predict_success(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Predict the success probability of invoices created on or after ``cutoff`` (UTC).

    Trains a logistic regression on earlier invoices using engine, issuing bank, client and
    per-currency amount bucket. ``succeeded`` is the actual outcome, null until it is known.
    """
    feature_cols = ["engine_id", "bank_name", "client_id", "amount_band"]
    labelled = invoices.selectExpr(
        "*",
        "concat_ws('/', currency_id, floor(ln(greatest(amount, 1)))) AS amount_band",
        f"if(finished_at IS NULL, NULL, status_id = {INVOICE_SUCCESS}) AS succeeded",
    )
    history_df, scoring_df = _split_at_cutoff(labelled, cutoff)
    train_df = (
        history_df.where("succeeded IS NOT NULL")
        .groupBy(*feature_cols, col("succeeded").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    estimator = LogisticRegression(standardization=False, maxIter=30, tol=1e-4)
    scored = fit_and_predict(
        estimator,
        _build_feature_hasher(feature_cols),
        train_df,
        scoring_df,
        5.0,
        default=0.5,
    )
    return scored.selectExpr("id", "predicted AS success_probability", "succeeded")


def predict_close_time(invoices: DataFrame, cutoff: date) -> DataFrame:
    """Predict the close time in seconds of invoices created on or after ``cutoff`` (UTC).

    Engine and bank effects are multiplicative, so the model is log-linear. It is fitted to the
    medians of earlier invoices, because the few that expire after hours would dominate a mean.
    """
    feature_cols = ["engine_id", "bank_name"]
    duration = when(close_seconds() > 0, close_seconds().cast("double"))
    history_df, scoring_df = _split_at_cutoff(
        invoices.withColumn("actual_seconds", duration), cutoff
    )
    train_df = (
        history_df.where("actual_seconds IS NOT NULL")
        .groupBy(*feature_cols)
        .agg(
            percentile_approx(ln("actual_seconds"), 0.5, 200).alias("label"),
            count("*").alias("weight"),
        )
    )
    estimator = LinearRegression(standardization=False, maxIter=30, tol=1e-4)
    scored = fit_and_predict(
        estimator,
        _build_feature_hasher(feature_cols),
        train_df,
        scoring_df,
        5.0,
        default=0.0,
    )
    return scored.selectExpr(
        "id", "exp(predicted) AS predicted_seconds", "actual_seconds"
    )
