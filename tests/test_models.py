"""Evaluate models on held-out orders and check that they handle edge cases and missing input."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from paytally.models import queries
from paytally.models.anomalies import score_card_days, find_anomalous_card_days
from paytally.models.forecast import forecast_volume
from paytally.models.invoices import predict_close_time, predict_success
from paytally.models.payers import predict_return, segment_payers
from paytally.models.routing import recommend_engines
from paytally.periods import DayRange
from paytally.plans.cards import card_daily
from paytally.plans.sql import microseconds_between, moscow_period
from paytally.sources.payments import PaymentSource
from paytally.stores.layouts import CARDS
from tests.support import to_multiset, run_duckdb_query, extra, invoice, values

_NEW_ORDERS_FILTER = "created_at >= '2025-08-01'"
_HISTORY_FILTER = f"{moscow_period('day')} BETWEEN '2025-03-01' AND '2025-08-17'"


def compute_roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_success_model_auc_and_calibration(spark, folders):
    scored_pdf = (
        queries.invoice_success_model(spark, folders["sample"]).dropna().toPandas()
    )
    assert compute_roc_auc(scored_pdf.success_probability, scored_pdf.succeeded) >= 0.65
    assert scored_pdf.success_probability.mean() == pytest.approx(
        scored_pdf.succeeded.mean(), abs=0.07
    )


def test_close_time_model_beats_median_baseline(spark, folders):
    statement = f"""SELECT median({microseconds_between()} / 1e6) FROM invoice
        WHERE NOT {_NEW_ORDERS_FILTER} AND finished_at > created_at"""
    (median,) = run_duckdb_query(folders["sample"], statement).fetchone()
    scored_pdf = queries.close_time_model(spark, folders["sample"]).dropna().toPandas()
    error = (
        np.log(scored_pdf.predicted_seconds / scored_pdf.actual_seconds).abs().mean()
    )
    assert error <= 0.8 * np.log(median / scored_pdf.actual_seconds).abs().mean()


def test_return_model_auc_and_calibration(spark, folders):
    scored_pdf = queries.payer_return_model(spark, folders["sample"]).toPandas()
    assert compute_roc_auc(scored_pdf.return_probability, scored_pdf.returned) >= 0.8
    assert scored_pdf.return_probability.mean() == pytest.approx(
        scored_pdf.returned.mean(), abs=0.07
    )


def test_segments_explain_most_of_the_variance(spark, folders):
    payers_pdf = queries.payer_segments(spark, folders["sample"]).toPandas()
    features = payers_pdf[["success_rate", "idle_days"]].assign(
        frequency=np.log(payers_pdf.orders_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(payers_pdf.segment).transform("mean")
    assert set(payers_pdf.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()


def test_forecast_beats_mean_baseline(spark, folders):
    statement = f"SELECT currency_id, count(*) / 170 FROM invoice WHERE {_HISTORY_FILTER} GROUP BY 1"
    mean_by_currency = dict(run_duckdb_query(folders["sample"], statement).fetchall())
    forecasts = queries.daily_volume_forecast(spark, folders["sample"]).collect()
    error = sum(abs(row.forecast_orders - row.actual_orders) for row in forecasts)
    assert error <= 0.85 * sum(
        abs(mean_by_currency[row.currency_id] - row.actual_orders) for row in forecasts
    )


@pytest.mark.parametrize("kind", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "column", "highest", "count"),
    [
        (
            queries.invoice_success_model,
            "success_probability",
            1,
            f"count_if({_NEW_ORDERS_FILTER})",
        ),
        (
            queries.close_time_model,
            "predicted_seconds",
            math.inf,
            f"count_if({_NEW_ORDERS_FILTER})",
        ),
        (
            queries.payer_return_model,
            "return_probability",
            1,
            f"count(DISTINCT payer_id) FILTER (NOT {_NEW_ORDERS_FILTER})",
        ),
        (
            queries.payer_segments,
            "segment",
            4,
            "count(DISTINCT payer_id) FILTER (created_at IS NOT NULL)",
        ),
        (
            queries.daily_volume_forecast,
            "forecast_orders",
            math.inf,
            f"14 * count(DISTINCT currency_id) FILTER ({_HISTORY_FILTER})",
        ),
    ],
    ids=["success", "close_time", "return", "segments", "forecast"],
)
def test_predictions_are_complete_finite_and_in_range(
    spark, folders, kind, query, column, highest, count
):
    predictions = [row[column] for row in query(spark, folders[kind]).collect()]
    (expected_count,) = run_duckdb_query(
        folders[kind], f"SELECT coalesce({count}, 0) FROM invoice"
    ).fetchone()
    assert len(predictions) == expected_count
    assert all(math.isfinite(value) and 0 <= value <= highest for value in predictions)


@pytest.mark.parametrize(
    "query", [queries.card_day_anomalies, queries.engine_routing_advice]
)
def test_anomaly_and_routing_queries_return_rows_unless_input_is_empty(
    spark, folders, query
):
    assert query(spark, folders["awkward"]).collect()
    assert not query(spark, folders["empty"]).collect()


@pytest.mark.parametrize(
    ("predict", "hidden", "key", "column"),
    [
        (predict_success, "status_id", "id", "success_probability"),
        (predict_close_time, "finished_at", "id", "predicted_seconds"),
        (predict_return, "payer_id", "payer_id", "return_probability"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, folders, predict, hidden, key, column
):
    invoices_df = PaymentSource.from_parquet(spark, folders["awkward"]).invoices
    masked_df = invoices_df.withColumn(
        hidden, expr(f"if({_NEW_ORDERS_FILTER}, NULL, {hidden})")
    )
    original_predictions, masked_predictions = (
        dict(predict(df, queries.CUTOFF).select(key, column).collect())
        for df in (invoices_df, masked_df)
    )
    assert masked_predictions == pytest.approx(original_predictions, rel=1e-6)


def test_invoice_models_learn_engine_effects_and_handle_unseen_engines(make_source):
    train_orders = [
        invoice(
            n,
            "2025-07-01 12:00",
            300 if n % 2 else 3,
            engine_id=n % 2,
            status_id=2 + n % 2,
        )
        for n in range(400)
    ]
    holdout_orders = [
        invoice(-1, engine_id=0),
        invoice(-2, engine_id=1),
        invoice(-3, engine_id=77),
    ]
    holdout_orders.append(
        invoice(-4, took=None, engine_id=None, client_id=None, amount=None, extra="[")
    )
    invoices_df = make_source(invoice=train_orders + holdout_orders).invoices

    probabilities = {
        row.id: row[1] for row in predict_success(invoices_df, queries.CUTOFF).collect()
    }
    assert probabilities == pytest.approx({-1: 1, -2: 0, -3: 0.5, -4: 0.5}, abs=0.1)
    predicted_seconds = {
        row.id: row[1]
        for row in predict_close_time(invoices_df, queries.CUTOFF).collect()
    }
    assert predicted_seconds == pytest.approx({-1: 3, -2: 300, -3: 30, -4: 30}, rel=0.2)


def test_payer_models_separate_repeat_and_one_time_payers(make_source):
    payer_months = [(f"regular-{n}", month) for n in range(20) for month in (5, 6, 7)]
    payer_months += [(f"once-{n}", 5 + n % 3) for n in range(60)] + [("", 5), (None, 7)]
    orders = [
        invoice(id, f"2025-0{month}-15 12:00", payer_id=payer)
        for id, (payer, month) in enumerate(payer_months)
    ]
    invoices_df = make_source(invoice=orders).invoices

    for payer in predict_return(invoices_df, queries.CUTOFF).collect():
        assert (payer.return_probability > 0.5) == payer.payer_id.startswith("regular")
    segment_sizes = values(segment_payers(invoices_df, segments=4), "segment")
    assert sorted(segment_sizes.values()) == [20, 20, 20, 21]


def test_constant_volume_forecast_ignores_orders_after_history(make_source):
    start_ordinal = date(2025, 3, 1).toordinal()
    orders = [
        invoice(n, f"{date.fromordinal(start_ordinal + n // 4)} 12:00")
        for n in range(170 * 4)
    ]
    orders += [invoice(-n, "2025-08-20 12:00") for n in range(1, 100)]
    forecasts = forecast_volume(
        make_source(invoice=orders).invoices, queries.FORECAST_HISTORY
    ).collect()
    assert [row.forecast_orders for row in forecasts] == pytest.approx([4] * 14)


def test_forecast_uses_leading_partial_week(make_source):
    partial_week_source = make_source(
        invoice=[invoice(n, "2025-08-09 12:00") for n in range(9)]
    )
    history = DayRange(date(2025, 8, 9), date(2025, 8, 17))
    full_week_source = make_source(
        invoice=[invoice(n, f"2025-08-{11 + n % 7} 12:00") for n in range(70)]
    )
    with_partial_week, without_partial_week = (
        values(forecast_volume(invoices_df, history), "date", "forecast_orders")
        for invoices_df in (
            full_week_source.invoices.union(partial_week_source.invoices),
            full_week_source.invoices,
        )
    )
    assert with_partial_week != without_partial_week


def test_anomaly_ranking_returns_exact_top_fraction(spark, folders):
    card_days_df = card_daily(
        PaymentSource.from_parquet(spark, folders["sample"]), CARDS.slices()
    )
    scores = sorted(
        (row.anomaly_score for row in score_card_days(card_days_df).collect()),
        reverse=True,
    )
    anomalies = sorted(find_anomalous_card_days(card_days_df, one_in=500).collect())
    assert [row.anomaly_score for row in anomalies] == scores[: len(scores) // 500]


def test_injected_anomalies_rank_first_with_expected_reason(make_source):
    orders = [invoice(n, extra=extra(f"card-{n}")) for n in range(200)]
    orders += [invoice(200 + n, extra=extra("probed"), status_id=3) for n in range(20)]
    orders += [invoice(300, extra=extra("drained"), amount=90_000)]
    anomalies_df = find_anomalous_card_days(
        card_daily(make_source(invoice=orders), CARDS.slices()), one_in=100
    )
    assert values(anomalies_df, "anomaly_rank", "pan", "main_reason") == to_multiset(
        (1, "probed", "many_orders"), (2, "drained", "large_amounts")
    )


def test_anomaly_scores_match_brute_force_reference(spark, folders):
    def bin_features(row) -> list[int]:
        reject_count = row.orders_count - row.success_orders_count
        avg_amount = abs(row.amount_sum) / max(row.orders_count, 1)
        features = (row.orders_count, reject_count, avg_amount, row.avg_close_time or 0)
        return [int(4 * math.log(1 + max(feature, 0), 2)) for feature in features]

    source = PaymentSource.from_parquet(spark, folders["awkward"])
    scored_rows = score_card_days(card_daily(source, CARDS.slices())).collect()
    for row in scored_rows:
        group_key = (row.order_type, row.currency)
        peer_bins = np.array(
            [
                bin_features(peer)
                for peer in scored_rows
                if (peer.order_type, peer.currency) == group_key
            ]
        )
        assert row.anomaly_score == pytest.approx(
            -np.log((peer_bins >= bin_features(row)).mean(axis=0)).sum()
        )


def test_routing_picks_best_engine_per_bank_despite_small_sample_noise(make_source):
    rng = random.Random(0)
    success_rates = {
        ("A", 1): 0.85,
        ("A", 2): 0.4,
        ("B", 1): 0.4,
        ("B", 2): 0.85,
        ("A", 3): 1,
    }
    routes = [*list(success_rates)[:4] * 200, ("A", 3), ("A", 3)]
    orders = [
        invoice(
            id,
            engine_id=engine,
            extra=extra(bank=bank),
            status_id=2 if rng.random() < success_rates[bank, engine] else 3,
        )
        for id, (bank, engine) in enumerate(routes)
    ]
    source = make_source(invoice=orders, engine_list=[{"id": id} for id in (1, 2, 3)])
    recommendations_df = recommend_engines(source).where("expected_gain > 0.1")
    assert values(recommendations_df, "bank_name", "advised_engine_id") == to_multiset(
        ("A", 1), ("B", 2)
    )
