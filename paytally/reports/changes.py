"""Reports on the change logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    when,
)

from paytally.functions.measures import has_status, sums
from paytally.functions.times import to_local_date
from paytally.operators.changelog import is_delete
from paytally.operators.frames import union_with_tag
from paytally.operators.sequences import OrderedGroups
from paytally.rules import DEFAULT_RULES, INVOICE_SUCCESS, Rules


def build_status_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status and deletion state.

    The snapshot row starts the first validity interval and has a null ``valid_from``. Changes are
    applied in log order, so ``valid_to`` can precede ``valid_from`` if there is clock skew.
    """
    state = struct(
        when(~is_delete(), col("status_id")).alias("status_id"),
        is_delete().alias("deleted"),
    )
    events = changes.select(
        "id", "change_id", "changed_at", "op", "status_id"
    ).distinct()
    # The snapshot row has no change_id, and nulls sort first.
    versions = events.unionByName(
        snapshot.select("id", "status_id"), allowMissingColumns=True
    )
    return (
        OrderedGroups.of(versions.withColumn("state", state), ["id"], ["change_id"])
        .with_previous(state_before=col("state"))
        .where(expr("state IS DISTINCT FROM state_before"))
        .with_running_sums(spell_no=lit(1))
        .with_next(valid_to=col("changed_at"))
        .rows()
        .selectExpr("id", "spell_no", "state.*", "changed_at AS valid_from", "valid_to")
    )


def compute_age_at_change(**logs: DataFrame) -> DataFrame:
    """Compute the distribution of order age, in days, at the time of each change.

    Pass each change log as a keyword argument named after its ``order_type``. ``share_older`` is
    the fraction of changes that a lookback of ``age_days`` would miss.
    """
    age = expr("datediff(date(changed_at), date(created_at)) AS age_days")
    ages_by_type = {
        order_type: log.where(~is_delete()).select("change_id", "id", age).dropna()
        for order_type, log in logs.items()
    }
    type_window = Window.partitionBy("order_type")
    running_total = F.sum("changes").over(type_window.orderBy(desc("age_days")))
    return (
        union_with_tag("order_type", **ages_by_type)
        .distinct()
        .groupBy("order_type", "age_days")
        .agg(count("*").alias("changes"), count_distinct("id").alias("orders"))
        .withColumn(
            "share_older",
            (running_total - col("changes")) / F.sum("changes").over(type_window),
        )
    )


def compute_restatements(
    invoices: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``compute_daily_deltas`` rows that affect earlier, already reported days."""
    return compute_daily_deltas(invoices, changes, rules).where("date < change_date")


def compute_daily_deltas(
    invoices: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the net change in invoice measures by change date, invoice date and currency.

    Each invoice version is added on the day it is logged and reversed on the day the next version
    is logged, so the snapshot totals plus all deltas equal the current totals. Both dates use the
    summary's time zone.
    """
    columns = ("id", "created_at", "currency_id", "status_id", "amount")
    booked_on = to_local_date("changed_at", rules.zone).alias("booked_on")
    events = changes.select(*columns, "change_id", "op", booked_on)
    # The snapshot row has no change_id, and nulls sort first.
    versions = events.distinct().unionByName(
        invoices.select(*columns), allowMissingColumns=True
    )
    delta_columns = ("orders_change", "successes_change", "success_amount_change")
    return (
        OrderedGroups.of(versions, ["id"], ["change_id"])
        .with_next(reversed_on=col("booked_on"))
        .rows()
        .where(~is_delete())
        .withColumn("paid", has_status(INVOICE_SUCCESS).cast("int"))
        .selectExpr(
            "*", "stack(2, booked_on, 1, reversed_on, -1) AS (change_date, sign)"
        )
        .where("change_date IS NOT NULL AND created_at IS NOT NULL")
        .selectExpr(
            "*",
            "sign AS orders_change",
            "sign * paid AS successes_change",
            "sign * paid * coalesce(amount, 0) AS success_amount_change",
        )
        .groupBy(
            "change_date",
            to_local_date("created_at", rules.zone).alias("date"),
            "currency_id",
        )
        .agg(*sums(*delta_columns))
        .where(" OR ".join(f"{name} <> 0" for name in delta_columns))
    )
