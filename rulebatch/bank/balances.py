"""Running balances by loan and by client.

Transactions for each client or hot-key loan are pre-aggregated by day before windowing. Those
window partitions therefore hold at most one row per calendar day, regardless of input row count.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.money import INSTALLMENT_TOTAL_TYPE, sum_or_zero
from rulebatch.functions.rows import explode_rows
from rulebatch.operators.joins import lookup
from rulebatch.operators.keyed import union_all
from rulebatch.operators.partitions import (
    repartition_by_keys,
    register_key_for_sampling,
    get_hot_keys,
    partitions_unless_bucketed,
)
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts


@dated
def loan_running_balance(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Build each loan's statement: daily charges and payments, with the running balance.

    Installments are shuffled once, by loan, before being exploded into charges and credits. A hot
    key would skew that shuffle, so those loans are first aggregated by day on the map side.
    """
    installments = Extracts(spark, source)["installments"]
    register_key_for_sampling("loan_id", installments)
    partitions = partitions_unless_bucketed("loan_id", installments)
    is_hot_key = get_hot_keys(installments, ["loan_id"], partitions).is_hot
    due_or_paid = installments.where(
        (F.col("due_on") <= as_of) | (F.col("paid_on") <= as_of)
    )
    entries = _build_ledger_entries(
        repartition_by_keys(due_or_paid.where(~is_hot_key), ["loan_id"], partitions),
        as_of,
    )
    hot_key_daily_totals = (
        _build_ledger_entries(due_or_paid, as_of)
        .where(is_hot_key)
        .groupBy("loan_id", "entry_on")
        .agg(
            *(
                sum_or_zero(name, INSTALLMENT_TOTAL_TYPE).alias(name)
                for name in ("charged", "paid")
            )
        )
    )
    return _build_daily_statement(entries).union(
        _build_daily_statement(hot_key_daily_totals)
    )


def get_dated_loans(loans: DataFrame) -> DataFrame:
    """Return deduplicated loans with a non-null loan ID, client ID and request date."""
    return (
        loans.select("loan_id", "client_id", "requested_on")
        .dropna()
        .dropDuplicates(["loan_id"])
    )


def sum_before(name: str, offset_days: int = 0) -> Column:
    """Sum a column over a client's transactions more than ``offset_days`` before the request date.

    Use this to define measures for ``with_client_history_at_request``.
    """
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("moved_on"))
    preceding_window = client_window.rangeBetween(
        Window.unboundedPreceding, -1 - offset_days
    )
    return F.coalesce(F.sum(name).over(preceding_window), F.lit(0))


def with_client_history_at_request(
    loans: DataFrame, transactions: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add point-in-time client history measures, built with ``sum_before``, to each dated loan.

    ``transactions`` has ``client_id``, ``moved_on`` and the amount columns to sum. Each loan also
    contributes 1 to ``requests``. This avoids a self-join across each client's loans.
    """
    dated_loans = get_dated_loans(loans)
    requests = dated_loans.select(
        "client_id", F.col("requested_on").alias("moved_on"), F.lit(1).alias("requests")
    )
    events = union_all([requests, transactions])
    daily_totals = events.groupBy("client_id", "moved_on").agg(
        *(F.sum(name).alias(name) for name in events.columns[2:])
    )
    measures_at_request = (
        daily_totals.withColumns(dict(measures))
        .where(F.col("requests") > 0)
        .select("client_id", F.col("moved_on").alias("requested_on"), *measures)
    )
    join_keys = ["client_id", "requested_on"]
    return lookup(
        dated_loans,
        measures_at_request,
        join_keys,
        spread_by="loan_id",
        keys_from=loans,
    )


def client_debt_at_request(
    spark: SparkSession, source: str, recent_days: int = 365
) -> DataFrame:
    """Compute the client's prior loan counts and outstanding debt at each loan's request date."""
    extracts = Extracts(spark, source)
    loans = extracts["loans"]
    owed_installments = lookup(
        extracts["installments"],
        get_dated_loans(loans),
        ["loan_id"],
        spread_by="installment_no",
    ).where(F.isnull("paid_on") | (F.col("paid_on") > F.col("requested_on")))
    borrowed = ("requested_on", "amount")
    repaid = ("paid_on", -F.col("amount"))
    transactions = owed_installments.select(
        "client_id", explode_rows(borrowed, repaid).alias("moved_on", "debt")
    ).dropna()
    measures = {
        "earlier_loans": sum_before("requests"),
        "recent_loans": sum_before("requests") - sum_before("requests", recent_days),
        "open_debt": sum_before("debt").cast(INSTALLMENT_TOTAL_TYPE),
    }
    return with_client_history_at_request(loans, transactions, measures).select(
        "loan_id", "client_id", *measures
    )


def _build_ledger_entries(installments: DataFrame, as_of: date) -> DataFrame:
    null_amount = F.lit(None)
    charge = ("due_on", "amount", null_amount)
    credit = ("paid_on", null_amount, "paid_amount")
    entries = installments.select(
        "loan_id", explode_rows(charge, credit).alias("entry_on", "charged", "paid")
    )
    return entries.where(F.col("entry_on") <= as_of)


def _build_daily_statement(entries: DataFrame) -> DataFrame:
    """Return one row per loan and day. Window sums share one sort, avoiding a hash aggregation."""
    loan_window = Window.partitionBy("loan_id").orderBy("entry_on")
    same_day_window = loan_window.rangeBetween(Window.currentRow, Window.currentRow)
    cumulative_window = loan_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    charged, paid = (F.coalesce(name, F.lit(0)) for name in ("charged", "paid"))
    statement_lines = entries.select(
        "loan_id",
        "entry_on",
        F.sum(charged)
        .over(same_day_window)
        .cast(INSTALLMENT_TOTAL_TYPE)
        .alias("charged"),
        F.sum(paid).over(same_day_window).cast(INSTALLMENT_TOTAL_TYPE).alias("paid"),
        F.sum(charged - paid)
        .over(cumulative_window)
        .cast(INSTALLMENT_TOTAL_TYPE)
        .alias("balance"),
        F.lead("entry_on").over(loan_window).alias("next_on"),
    )
    return statement_lines.where(~F.equal_null("entry_on", "next_on")).drop("next_on")
