"""Entry points to train and apply each model on a directory of Parquet tables or another source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.models.anomalies import find_anomalous_card_days
from paytally.models.forecast import forecast_volume
from paytally.models.invoices import predict_close_time, predict_success
from paytally.models.payers import predict_return, segment_payers
from paytally.models.routing import recommend_engines
from paytally.periods import DayRange
from paytally.plans.cards import card_daily
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource, Tables
from paytally.stores.layouts import CARDS

CUTOFF = date(2025, 8, 1)
FORECAST_HISTORY = DayRange(date(2025, 3, 1), date(2025, 8, 17))


def invoice_success_model(
    spark: SparkSession, tables: Tables, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the success probability of each new invoice."""
    return predict_success(PaymentSource.of(spark, tables).invoices, cutoff)


def close_time_model(
    spark: SparkSession, tables: Tables, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the close time of each new invoice."""
    return predict_close_time(PaymentSource.of(spark, tables).invoices, cutoff)


def payer_return_model(
    spark: SparkSession, tables: Tables, month: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each existing payer orders again in the given month."""
    return predict_return(PaymentSource.of(spark, tables).invoices, month)


def payer_segments(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster payers into five segments by frequency, success rate and recency."""
    return segment_payers(PaymentSource.of(spark, tables).invoices)


def daily_volume_forecast(
    spark: SparkSession,
    tables: Tables,
    history: DayRange = FORECAST_HISTORY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast two weeks of daily invoice counts per currency."""
    return forecast_volume(
        PaymentSource.of(spark, tables).invoices, history, rules=rules
    )


def card_day_anomalies(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the most anomalous 0.2% of card days, ranked for fraud review."""
    return find_anomalous_card_days(
        card_daily(PaymentSource.of(spark, tables), CARDS.slices(), rules)
    )


def engine_routing_advice(spark: SparkSession, tables: Tables) -> DataFrame:
    """Recommend an engine for each client and issuing bank."""
    return recommend_engines(PaymentSource.of(spark, tables))
