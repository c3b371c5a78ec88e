"""Validate orders before a load and quarantine those that would distort a summary."""

from pyspark.sql import DataFrame, SparkSession

from paytally.functions.extra import with_bad_extra_flag
from paytally.operators.frames import union_with_tag
from paytally.operators.joins import look_up
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import SCHEMAS
from paytally.stores.sizing import Partitioning
from paytally.stores.versioned import VersionedTable

_TABLE_BY_ORDER_TYPE = {"invoice": "invoice", "payout": "withdraw_engine"}

# Row-level validation rules, each mapped to its violation condition.
_VALUE_RULES = {
    "no_created_at": "created_at IS NULL",
    "no_amount": "amount IS NULL",
    "no_status": "status_id IS NULL",
    "negative_amount": "amount < 0",
    "finished_before_created": "finished_at < created_at",
    "bad_extra": "bad_extra",
}

# Foreign keys and their referenced tables by order type. Rule unknown_<x> checks column <x>_id.
_LOOKUP_TABLES = {
    "client": "client_list",
    "currency": "currency_list",
    "engine": "engine_list",
}
_FOREIGN_KEY_TABLES = {
    "invoice": {"order_type": "order_type_list", **_LOOKUP_TABLES},
    "payout": {"order": "withdraw", **_LOOKUP_TABLES},
}


def with_rule_violations(source: PaymentSource, order_type: str) -> DataFrame:
    """Return all orders of a type, with the violated rule names comma-separated in ``rules``."""
    orders = source.table(_TABLE_BY_ORDER_TYPE[order_type])
    joined, conditions = orders, dict(_VALUE_RULES)
    for entity, table in _FOREIGN_KEY_TABLES[order_type].items():
        lookup = source.table(table).selectExpr(
            f"id AS {entity}_id", f"true AS known_{entity}"
        )
        joined = look_up(joined, lookup, f"{entity}_id")
        conditions[f"unknown_{entity}"] = f"known_{entity} IS NULL"
    checks = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    rules_expr = f"concat_ws(',', {checks}) AS rules"
    return with_bad_extra_flag(joined).selectExpr(*orders.columns, rules_expr)


class ValidatedOrders:
    """Clean and quarantined orders. A single write produces both, so they never overlap."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = Partitioning("if(rules = '', 'clean', 'quarantine')")
        self._tables = {
            order_type: VersionedTable(
                spark, f"{path}/{name}", f"{SCHEMAS[name]}, rules string", partitioning
            )
            for order_type, name in _TABLE_BY_ORDER_TYPE.items()
        }

    def check(self, source: PaymentSource) -> None:
        """Revalidate all orders. Open the source with ``verify`` to fail on a missing column."""
        validated = {
            order_type: with_rule_violations(source, order_type)
            for order_type in _TABLE_BY_ORDER_TYPE
        }
        for order_type, orders in validated.items():
            self._tables[order_type].replace(orders)

    def clean(self, order_type: str) -> DataFrame:
        return self._read(order_type, "clean").drop("rules")

    def quarantined(self, order_type: str) -> DataFrame:
        return self._read(order_type, "quarantine")

    def violations(self) -> DataFrame:
        """Return one row per quarantined order and violated rule."""
        violations_by_type = {
            order_type: self.quarantined(order_type).select("id", "rules")
            for order_type in _TABLE_BY_ORDER_TYPE
        }
        return union_with_tag("order_type", **violations_by_type).selectExpr(
            "order_type", "id", "explode(split(rules, ',')) AS rule"
        )

    def _read(self, order_type: str, partition: str) -> DataFrame:
        table = self._tables[order_type]
        return table.read(table.version().pieces_of([partition]))
