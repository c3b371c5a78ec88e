"""Payment engine recommendations for invoice routing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from paytally.functions.extra import with_issuer
from paytally.functions.measures import has_status
from paytally.rules import INVOICE_SUCCESS, UNKNOWN
from paytally.session import materialize
from paytally.sources.payments import PaymentSource

# Pseudo-count, in orders, given to a coarser rate when it is the prior for a finer-grained one.
_PRIOR_ORDERS = 50
# Minimum orders a client must send to an engine to make it a candidate for all the client's banks.
_ESTABLISHED_ORDERS = 10


def recommend_engines(source: PaymentSource) -> DataFrame:
    """Return the engine most likely to succeed and its expected gain per client and issuing bank.

    Each engine-bank success rate is smoothed towards a prior: the engine's overall rate plus the
    bank's effect across engines. The pair's observed rate gains weight with volume, so a small
    sample does not win by chance. Candidates are limited to known engines that the client already
    uses, and the gain is relative to its current engine mix for that bank.
    """
    finished_invoices = source.invoices.dropna(
        subset=["status_id", "finished_at", "client_id"]
    )
    route_stats = materialize(
        with_issuer(finished_invoices)
        .fillna(UNKNOWN, ["bank_name"])
        .join(source.lookup("engine_list", "engine_id", "engine"), "engine_id")
        .groupBy("client_id", "bank_name", "engine_id", "engine")
        .agg(
            count("*").alias("orders"),
            count_if(has_status(INVOICE_SUCCESS)).alias("paid"),
        )
    )
    route_keys = ["client_id", "bank_name"]
    engine_usage = route_stats.groupBy("client_id", "engine_id", "engine").agg(
        F.sum("orders").alias("used")
    )
    candidates = (
        route_stats.select(*route_keys)
        .distinct()
        .join(engine_usage, "client_id")
        .join(route_stats.drop("engine"), [*route_keys, "engine_id"], "left")
        .where(f"orders IS NOT NULL OR used >= {_ESTABLISHED_ORDERS}")
    )
    return (
        _with_success_rate(candidates, route_stats)
        .groupBy(*route_keys)
        .agg(
            expr("sum(orders) AS orders_count"),
            expr("sum(paid) / sum(orders) AS observed_rate"),
            expr("sum(rate * orders) / sum(orders) AS present_rate"),
            expr("max_by(engine_id, (orders, -engine_id)) AS main_engine_id"),
            expr("max_by((engine_id, engine, rate), (rate, -engine_id)) AS best"),
        )
        .join(
            source.lookup("client_list", "client_id", "client_name"),
            "client_id",
            "left",
        )
        .selectExpr(
            "client_id",
            "client_name",
            "bank_name",
            "orders_count",
            "observed_rate",
            "main_engine_id",
            "best.engine_id AS advised_engine_id",
            "best.engine AS advised_engine",
            "best.rate AS expected_rate",
            "greatest(best.rate - present_rate, 0) AS expected_gain",
        )
    )


def _with_success_rate(candidates: DataFrame, route_stats: DataFrame) -> DataFrame:
    """Add the smoothed success ``rate`` for each row's engine-bank pair."""
    global_rate = lit(
        route_stats.selectExpr("sum(paid) / sum(orders)").first()[0]
    ).cast("double")
    engine_rate = (F.sum("paid") + _PRIOR_ORDERS * global_rate) / (
        F.sum("orders") + _PRIOR_ORDERS
    )
    engine_rates = route_stats.groupBy("engine_id").agg(
        engine_rate.alias("engine_rate")
    )
    effect_expr = f"sum(paid - orders * engine_rate) / (sum(orders) + {_PRIOR_ORDERS}) AS bank_shift"
    bank_effects = (
        route_stats.join(engine_rates, "engine_id")
        .groupBy("bank_name")
        .agg(expr(effect_expr))
    )
    pair_stats = route_stats.groupBy("engine_id", "bank_name").agg(
        F.sum("orders").alias("pair_orders"), F.sum("paid").alias("pair_paid")
    )
    prior = "least(greatest(engine_rate + bank_shift, 0), 1)"
    smoothed_rate = (
        f"(pair_paid + {_PRIOR_ORDERS} * {prior}) / (pair_orders + {_PRIOR_ORDERS})"
    )
    return (
        candidates.join(engine_rates, "engine_id")
        .join(bank_effects, "bank_name")
        .join(pair_stats, ["engine_id", "bank_name"], "left")
        .fillna(0, ["pair_orders", "pair_paid"])
        .withColumn("rate", expr(smoothed_rate))
    )
