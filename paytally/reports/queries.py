"""Report entry points that run on a directory of Parquet tables or any other source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paytally.periods import DayRange, Slice
from paytally.plans.extracts import with_recipient
from paytally.plans.payers import count_monthly_payer_orders
from paytally.plans.summary import payment_summary
from paytally.reports import (
    changes,
    conversion,
    engines,
    estimates,
    fraud,
    links,
    loyalty,
    money,
    quality,
)
from paytally.rules import DEFAULT_RULES, Rules
from paytally.sources.payments import PaymentSource, Tables
from paytally.stores.layouts import SUMMARY

BACKLOG_DAYS = DayRange(date(2025, 3, 1), date(2025, 9, 3))


def closed_day_loss(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the card orders per day that an extract with a 23:59:59 cutoff misses."""
    return quality.count_last_second_orders(PaymentSource.of(spark, tables), rules)


def count_unmatched(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count H2H invoices with no payer cluster, by day and reason."""
    return quality.count_unclustered_invoices(PaymentSource.of(spark, tables), rules)


def dimension_values(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each summary dimension's distinct values, for filtering and spotting misspellings."""
    source = PaymentSource.of(spark, tables)
    daily_df = payment_summary(source, SUMMARY.slices(granularities=["D"]), rules)
    return quality.profile_dimension_values(daily_df)


def summary_card_reconciliation(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile daily payin counts between the summary and the card table."""
    return quality.reconcile_payins(PaymentSource.of(spark, tables), rules)


def payer_list_near_matches(spark: SparkSession, tables: Tables) -> DataFrame:
    """Suggest fuzzy matches for listed payer IDs that match no invoice."""
    source = PaymentSource.of(spark, tables)
    return quality.fuzzy_match_payer_ids(source.invoices, source.table("payer_list"))


def amount_outliers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find invoices of at least 100 times the median amount for their client and currency."""
    return quality.find_amount_outliers(PaymentSource.of(spark, tables).invoices)


def daily_restatements(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute how much each day of the change log restated earlier days' invoice metrics."""
    source = PaymentSource.of(spark, tables)
    return changes.compute_restatements(
        source.invoices, source.table("invoice_change"), rules
    )


def invoice_status_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build each invoice's status history with validity intervals (SCD Type 2)."""
    source = PaymentSource.of(spark, tables)
    return changes.build_status_history(source.invoices, source.table("invoice_change"))


def late_change_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the age distribution of invoices and payout attempts at the time they change."""
    source = PaymentSource.of(spark, tables)
    return changes.compute_age_at_change(
        invoice=source.table("invoice_change"),
        payout=source.table("withdraw_engine_change"),
    )


def conversion_cube(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly success rate and distinct payers with subtotals over four dimensions."""
    return conversion.build_monthly_cube(PaymentSource.of(spark, tables), rules)


def top_rejecting_banks(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top five banks by rejected amount per month, client and currency."""
    return conversion.rank_banks_by_rejected_amount(
        PaymentSource.of(spark, tables), rules=rules
    )


def checkout_retry_conversion(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute checkout conversion, grouping a payer's retries into a single checkout."""
    return conversion.compute_checkout_conversion(
        PaymentSource.of(spark, tables).invoices, rules=rules
    )


def conversion_change_drivers(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute changes in the monthly success rate to clients, banks, engines and clusters."""
    source = PaymentSource.of(spark, tables)
    return conversion.compute_change_drivers(
        payment_summary(source, [Slice("invoice", "M")], rules)
    )


def engine_outages(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect consecutive days of unusually high engine failure rates and estimate lost orders."""
    return engines.detect_outages(PaymentSource.of(spark, tables).invoices, rules=rules)


def engine_peak_load(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the peak number of concurrent orders per engine and day."""
    return engines.compute_peak_concurrency(PaymentSource.of(spark, tables), rules)


def engine_success_rolling(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each engine's daily success rate with its rate over the previous seven days."""
    return engines.compute_rolling_success_rate(
        PaymentSource.of(spark, tables).invoices, rules=rules
    )


def close_time_percentiles(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact monthly median and tail percentiles of time to close per engine."""
    return engines.compute_close_time_percentiles(
        PaymentSource.of(spark, tables), rules
    )


def open_orders_backlog(
    spark: SparkSession,
    tables: Tables,
    days: DayRange = BACKLOG_DAYS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the orders still open at the end of each day, per engine."""
    return engines.compute_daily_backlog(PaymentSource.of(spark, tables), days, rules)


def payout_engine_failover(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the payout failover success rate for each pair of engines."""
    return engines.compute_failover_rates(
        PaymentSource.of(spark, tables).payout_attempts
    )


def client_net_flow(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily inflow, outflow and running balance per client and currency."""
    return money.compute_client_flow(PaymentSource.of(spark, tables), rules)


def client_payer_concentration(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how concentrated each client's monthly paid amount is among its payers."""
    return money.compute_payer_concentration(
        PaymentSource.of(spark, tables).invoices, rules
    )


def card_flow_balance(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare payin and payout totals for each card."""
    return money.compute_card_flow(PaymentSource.of(spark, tables), rules)


def payout_order_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Classify payout orders as paid, paid more than once, unpaid or never attempted."""
    source = PaymentSource.of(spark, tables)
    return money.classify_payout_outcomes(source.payout_orders, source.payout_attempts)


def duplicate_charges(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find successful payments that duplicate a charge on the same card within ten minutes."""
    return fraud.find_duplicate_charges(PaymentSource.of(spark, tables).invoices)


def card_velocity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count uses of each invoice's card over trailing 1-hour and 24-hour windows."""
    return fraud.compute_card_velocity(PaymentSource.of(spark, tables).invoices)


def card_testing_addresses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find IP addresses with three or more distinct failed cards in a single day."""
    return fraud.detect_card_testing(PaymentSource.of(spark, tables).invoices)


def payout_last_payin(spark: SparkSession, tables: Tables) -> DataFrame:
    """As-of join each payout attempt to the latest successful payin from the same card."""
    source = PaymentSource.of(spark, tables)
    return fraud.join_latest_payin(
        with_recipient(source.payout_attempts, source), source.invoices
    )


def payer_cohort_retention(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly retention for each client's cohorts of new payers."""
    return loyalty.compute_cohort_retention(
        PaymentSource.of(spark, tables).invoices, rules
    )


def payer_repeat_curve(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each client's cumulative payer repeat rate, excluding same-day repeats."""
    return loyalty.compute_repeat_curve(PaymentSource.of(spark, tables).invoices, rules)


def payer_cluster_at_order(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the payer's point-in-time cluster for each invoice."""
    return loyalty.compute_cluster_at_order(
        PaymentSource.of(spark, tables).invoices, rules
    )


def payer_cluster_transitions(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count payer transitions between clusters per month."""
    invoices = PaymentSource.of(spark, tables).invoices
    return loyalty.count_cluster_transitions(
        count_monthly_payer_orders(invoices, rules)
    )


def payer_card_components(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find connected components of payer IDs linked by shared cards."""
    invoices = PaymentSource.of(spark, tables).invoices
    return links.find_payer_components(links.build_payer_card_links(invoices))


def listed_payer_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find payers reachable from the analyst's payer list via shared cards, with their distance."""
    source = PaymentSource.of(spark, tables)
    return links.reach(
        links.build_payer_card_links(source.invoices), source.table("payer_list")
    )


def payer_risk_propagation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Propagate payer rejection rates across shared cards for ten iterations."""
    invoices = PaymentSource.of(spark, tables).invoices
    return links.propagate_risk(invoices, links.build_payer_card_links(invoices))


def approx_active_payers_rolling(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate each client's distinct payer count over the trailing 30 days."""
    invoices = PaymentSource.of(spark, tables).invoices
    return estimates.estimate_rolling_payers(
        estimates.build_daily_payer_sketches(invoices, rules)
    )


def approx_close_time_quantiles(
    spark: SparkSession, tables: Tables, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate weekly median and tail quantiles of time to close per issuing bank."""
    return estimates.estimate_close_time_quantiles(
        PaymentSource.of(spark, tables), rules
    )


def approx_heavy_cards(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find heavy-hitter cards that account for more than 0.1% of all invoices."""
    return estimates.find_heavy_hitter_cards(PaymentSource.of(spark, tables).invoices)
