"""Ad hoc SQL queries over the payment tables."""

from collections.abc import Mapping
from datetime import UTC, date, datetime
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

from paytally.functions.times import date_literal, timestamp_literal
from paytally.periods import require_choice
from paytally.sources.payments import PaymentSource
from paytally.sources.schemas import SCHEMAS


def run_query(
    source: PaymentSource, query: str, params: Mapping[str, Any]
) -> DataFrame:
    """Run a Spark SQL query that references tables as ``{invoice}`` and parameters as ``:name``.

    Parameters are bound, never interpolated. A list, tuple or set becomes an array, for use with
    ``array_contains``. Naive datetimes are treated as UTC. Escape a literal brace by doubling it.
    """
    table_names = {
        name for _, name, _, _ in Formatter().parse(query) if name is not None
    }
    for name in table_names:
        require_choice("table", name, tuple(SCHEMAS))
    bound_params = {name: _to_literal(value) for name, value in params.items()}
    table_dfs = {name: source.table(name) for name in table_names}
    return source.spark.sql(
        query if table_dfs else query.format(), args=bound_params, **table_dfs
    )


def _to_literal(value: Any) -> Column:
    if isinstance(value, datetime):
        return timestamp_literal(
            value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        )
    if isinstance(value, date):
        return date_literal(value)
    if isinstance(value, list | tuple | set):
        return array(*map(_to_literal, value))
    return lit(value)
