"""FIFO allocation of each loan's payments to its charges.

Charges and receipts are accumulated separately, so each covers an interval of its running total.
Every interval endpoint closes one allocation, which belongs to the first charge and first receipt
ending at or after it. Sorting the endpoints avoids both a loop and a receipt-by-charge cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.money import INSTALLMENT_TYPE
from rulebatch.functions.rows import explode_rows
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts


@dated
def payment_allocation(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Allocate each loan's payments to its charges, oldest first, with days late per allocation.

    Unallocated receipt amounts have a null ``charge_no``; unpaid amounts a null ``receipt_no``.
    """
    charge = (F.lit(False), "due_on", "amount")
    receipt = (F.lit(True), "paid_on", "paid_amount")
    entry = explode_rows(charge, receipt).alias("is_receipt", "day", "money")
    is_receipt = F.col("is_receipt")
    entry_date = F.col("day")
    entries = (
        Extracts(spark, source)["installments"]
        .select("loan_id", "installment_no", entry)
        .where(
            (F.col("money") > 0)
            & entry_date.isNotNull()
            & (~is_receipt | (entry_date <= as_of))
        )
    )
    ordered_entries = OrderedGroups.of(
        entries, ["loan_id", "is_receipt"], ["day", "installment_no"]
    )
    endpoints = ordered_entries.running_sums(ends_at=F.col("money")).pinned().rows()
    entry = F.struct("installment_no", "day")
    entry_by_side = {
        "receipt": F.when(is_receipt, entry),
        "charge": F.when(~is_receipt, entry),
    }
    allocations = (
        OrderedGroups.of(endpoints, ["loan_id"], ["ends_at", "is_receipt"])
        .previous(starts_at=F.col("ends_at"))
        .following(**entry_by_side)
        .rows()
        .withColumns(
            {side: F.coalesce(value, side) for side, value in entry_by_side.items()}
        )
    )
    allocation_amount = (F.col("ends_at") - F.coalesce("starts_at", F.lit(0))).cast(
        INSTALLMENT_TYPE
    )
    days_late = F.datediff(F.coalesce("receipt.day", F.lit(as_of)), "charge.day")
    return allocations.where(allocation_amount > 0).select(
        "loan_id",
        F.col("receipt.installment_no").alias("receipt_no"),
        F.col("charge.installment_no").alias("charge_no"),
        allocation_amount.alias("portion"),
        F.when(days_late < 0, 0).otherwise(days_late).alias("days_late"),
    )
